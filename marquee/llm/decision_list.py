"""Quality verdicts from a learned list of rules over document statistics.

Statistics are plain column expressions. Sequential covering learns the rules from labelled documents:
it grows a conjunction of thresholds on one part of the sample, prunes it on the other, sets the covered
documents aside and starts again. The result is an ordered conditional expression that Spark evaluates.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import all_columns, lowest_hashes, read_documents, written

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rules are learned from at most so many labelled documents, picked by a hash of their id.
SAMPLE_ROWS = 20_000
THRESHOLDS = 24
LEAST_PRECISION = 0.9
FEATURES = ["words", "symbol_share", "capital_share", "mark_share", "word_length", "repeat_share", "dup_line_share", "distinct_share"]


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text.

    Windows are compared by 64-bit hashes, sorted so that equal ones stand side by side.
    """

    def covered(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda x, i: (x["hash"] == F.get(ordered, i + 1)["hash"]) | ((i > 0) & (x["hash"] == F.get(ordered, i - 1)["hash"])),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    def windows(w: Column) -> Column:
        hashed = F.transform(
            w, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at"))
        )
        return let(F.sort_array(F.slice(hashed, 1, F.greatest(F.size(w) - 2, F.lit(0)))), covered)

    # Without three words there is no window.
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(let(words, windows))


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def statistics(docs: DataFrame, *carried: Column) -> DataFrame:
    """Counts per row of ``docs``, see ``COUNTS``, after the ``carried`` columns. A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.struct("doc_id", *carried).alias("carried"), text.alias("text"))
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(without(line, " \t\v\f\r")) > 0)
    counted = docs.select("carried", "text", words_of(text).alias("words"), lines.alias("lines"))
    size = F.length("text")
    return counted.select(
        "carried",
        F.size("words").alias("n_words"),
        F.length(without(F.col("text"), " \t\n\v\f\r")).alias("word_chars"),
        (size - F.length(without(F.col("text"), SYMBOLS))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        (size - F.length(without(F.col("text"), CAPITALS))).alias("n_capitals"),
        (size - F.length(without(F.col("text"), "!?"))).alias("n_marks"),
    ).select("carried.*", *(F.col(c).cast("long").alias(c) for c in COUNTS))


COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks",
]


def features() -> list[Column]:
    """The measures that rules put thresholds on, in the order of ``FEATURES``."""
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    values = [
        F.col("n_words").cast("double"),
        F.col("n_symbols") / words,
        F.col("n_capitals") / chars,
        F.col("n_marks") / words,
        F.col("word_chars") / words,
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / lines,
        F.col("n_distinct_words") / words,
    ]
    return [value.alias(name) for value, name in zip(values, FEATURES)]


@dataclass(frozen=True)
class Threshold:
    feature: int
    above: bool
    value: float

    def holds(self, values):
        return (operator.gt if self.above else operator.le)(values, self.value)


Rule = tuple[Threshold, ...]


def covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for t in rule:
        hit &= t.holds(x[:, t.feature])
    return hit


def _grow(x: np.ndarray, bad: np.ndarray, choices: list[Threshold]) -> Rule:
    """Add the threshold with the greatest information gain until only bad documents are covered."""
    rule: Rule = ()
    hit = np.ones(len(x), bool)
    masks = np.array([t.holds(x[:, t.feature]) for t in choices])
    while (hit & ~bad).any():
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        now_p, now_n = (masks & (hit & bad)).sum(axis=1), (masks & (hit & ~bad)).sum(axis=1)
        gain = now_p * (np.log2((now_p + 1e-9) / (now_p + now_n + 1e-9)) - np.log2(p / (p + n)))
        best = int(gain.argmax())
        if gain[best] <= 1e-6:
            break
        rule += (choices[best],)
        hit &= masks[best]
    return rule


def _worth(rule: Rule, x: np.ndarray, bad: np.ndarray) -> float:
    hit = covers(rule, x)
    return float(((hit & bad).sum() + 0.5) / (hit.sum() + 1.0))


def learn_rules(x: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """Rules that cover bad documents, most useful first; none without both kinds of documents."""
    rules: list[Rule] = []
    for_growth = np.arange(len(x)) % 3 < 2
    while bad[for_growth].any() and not bad[for_growth].all():
        edges = [np.unique(np.quantile(x[bad | (np.arange(len(x)) % 7 == 0), f], np.linspace(0, 1, THRESHOLDS))) for f in range(x.shape[1])]
        choices = [Threshold(f, above, float(v)) for f, values in enumerate(edges) for v in values for above in (True, False)]
        rule = _grow(x[for_growth], bad[for_growth], choices)
        held_x, held_bad = x[~for_growth], bad[~for_growth]
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: (_worth(r, held_x, held_bad), -len(r)))
        hit = covers(rule, x)
        if not (hit & bad).any() or (hit & bad).sum() < LEAST_PRECISION * hit.sum() or _worth(rule, held_x, held_bad) < LEAST_PRECISION * 0.9:
            break
        rules.append(rule)
        x, bad, for_growth = x[~hit], bad[~hit], for_growth[~hit]
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a row; null where none does."""
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        hit = F.lit(True)
        for t in rule:
            hit = hit & t.holds(F.col(FEATURES[t.feature]))
        number = F.when(hit, F.lit(i)).otherwise(number)
    return number


def fit(counted: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules learned from the stored statistics of documents whose ``quality`` (0 is bad) ``labels`` gives."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = counted.select("doc_id", *COUNTS).join(known, "doc_id")
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = sample.select(*features(), (F.col("quality") == 0).alias("bad")).collect()
    x = np.array([r[:-1] for r in rows], float).reshape(-1, len(FEATURES))
    return learn_rules(x, np.array([r[-1] for r in rows], bool))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every row of ``docs`` with ``rejected_by``, the number of the rule it falls under.

    Null and empty texts have zero counts; a null ``doc_id`` is judged but never learned from; without labels
    no rule is learned and nothing rejected.
    """
    counted = written(statistics(docs), "document-statistics")
    number = rule_number(fit(counted, labels))
    return counted.select("doc_id", *COUNTS, *features()).select("doc_id", *COUNTS, number.alias("rejected_by"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs``, all columns, that no learned rule covers.

    The rules are learned from a sample of the labelled documents first, so all documents are read and judged in
    one pass and stored nowhere on the way.
    """
    labelled = docs.select("doc_id", "text").join(labels.where("quality is not null").select("doc_id").distinct(), "doc_id", "left_semi")
    number = rule_number(fit(written(statistics(lowest_hashes(labelled, SAMPLE_ROWS, "doc_id")), "sample-statistics"), labels))
    every = statistics(docs, F.struct(*all_columns(docs)).alias("document"))
    # Rows come out of the list of one as they are, so that the counts are not worked out again in each rule.
    judged = every.select(F.inline(F.array(F.struct("document", *features()))))
    return judged.where(number.isNull()).select("document.*")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of all documents: kept if long, varied and covered by no rule."""
    judged = judge(read_documents(spark, tables_dir), read_labels(spark, tables_dir))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return judged.select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept")
    )
