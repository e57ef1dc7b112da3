"""A hierarchical Pitman-Yor language model of words, and the log-probability of every text under it.

Every word is a context with a restaurant of its own, where customers are the words that followed it and
dishes are what they were; a new table orders its dish from the parent restaurant, which all contexts share.
Each restaurant holds its expected number of tables given the others', found in rounds: all contexts at
once, then the parent from the sum of their tables. A word never seen is one more dish of the parent, so all
probabilities sum to one.

The probability of a word after another is that of both apart, times a gain if the pair was seen. So a text's
score is a sum over its words and its pairs. Facts of the most frequent words and pairs are kept in memory and all
others joined by a shuffle; both ways give the same score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.corpus import lower_words, read_documents, text_slices, written
from marquee.llm.language_id import held_out
from marquee.llm.lexicon import count_terms, head_terms, most_frequent
from marquee.llm.near_duplicates import mixed

# Frequent words and pairs of words whose facts are kept in memory.
HEAD_SIZE = 1 << 16
HEAD_PAIRS = 1 << 20
STRENGTH = 1.0
ROUNDS = 2
# Up to so many customers of a dish all ways to seat them are weighed; later ones are added to the expected tables.
SEATED = 16
END = b""


def tokens(text: str) -> list[bytes]:
    """Lower-cased words and one end."""
    return [*lower_words(text), END]


def discount(counts_of_counts: tuple[int, int]) -> float:
    """From the numbers of dishes with one and with two customers."""
    once, twice = counts_of_counts
    return min(0.95, max(0.05, once / (once + 2 * twice) if once else 0.5))


def log_seatings(d: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: ways to seat c customers (row) at t tables (column)."""
    table = np.full((SEATED + 1, SEATED + 1), -np.inf)
    table[0, 0] = 0
    t = np.arange(SEATED + 1)
    for c in range(SEATED):
        with np.errstate(divide="ignore"):
            stay = table[c] + np.log(np.maximum(c - d * t, 0))
        table[c + 1] = np.logaddexp(stay, np.append(-np.inf, table[c, :-1]))
    return table


def expected_tables(customers: np.ndarray, opening: np.ndarray, d: float) -> np.ndarray:
    """Tables at which the ``customers`` of each dish sit, if a new table weighs ``opening`` against seated customers."""
    tables = np.minimum(customers, 1).astype(float)
    seatings, t = log_seatings(d), np.arange(1, SEATED + 1)
    for c in range(2, SEATED + 1):
        at = np.flatnonzero(np.minimum(customers, SEATED) == c)
        weight = seatings[c, 1 : c + 1] + t[:c] * np.log(opening[at])[:, None]
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        tables[at] = weight @ t[:c] / weight.sum(axis=1)
    seated, more = SEATED, np.flatnonzero(customers > SEATED)
    while len(more):
        # They come in groups of a sixteenth of those who sit already.
        group = seated // 16
        coming = np.minimum(customers[more] - seated, group)
        tables[more] += coming * opening[more] / (opening[more] + seated + coming / 2 - d * tables[more])
        seated += group
        more = more[customers[more] > seated]
    return tables


def parent_opening(words: int, dishes: int, d: float) -> float:
    """Weight of a new table of the parent restaurant, where all ``dishes`` are as likely."""
    return (STRENGTH + d * words) / dishes


def average_predictions(counts: np.ndarray) -> np.ndarray:
    """Probability of each dish (column) in each context (row) of a table that fits into memory."""
    d = discount(((counts == 1).sum(), (counts == 2).sum()))
    tables = np.minimum(counts, 1).astype(float)
    served, dishes = tables.sum(axis=0), counts.shape[1]
    top_d = discount(((served == 1).sum(), (served == 2).sum()))
    opening = parent_opening((served > 0).sum(), dishes, top_d)
    for step in range(ROUNDS + 1):
        served = tables.sum(axis=0)
        top = expected_tables(np.rint(served).astype(np.int64), np.full(dishes, opening), top_d)
        parent = (served - top_d * top + parent_opening(top.sum(), dishes, top_d)) / (served.sum() + STRENGTH)
        new = (STRENGTH + d * tables.sum(axis=1))[:, None] * parent
        if step < ROUNDS:
            tables = expected_tables(counts.ravel(), new.ravel(), d).reshape(counts.shape)
    return (counts - d * tables + new) / (counts.sum(axis=1) + STRENGTH)[:, None]


@dataclass
class Words:
    """Numbers of all words: frequent ones by rank from 0, any other by its hash, below 0."""

    places: dict[bytes, int]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        from xxhash import xxh64_intdigest

        found = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(found < 0)
        found[rare] = [-1 - (xxh64_intdigest(words[i]) >> 1) for i in rare.tolist()]
        return found

    def pairs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each of ``words`` with its context, the word before it. The end of a text is the context of the next one's start."""
        followers = self.numbers(words)
        return np.append(self.numbers([END]), followers[:-1]), followers


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(mixed(contexts.view(np.uint64)) + words.view(np.uint64)).view(np.int64)


@dataclass
class Model:
    """What scoring keeps in memory of a trained model: facts of frequent words (by number) and pairs (by sorted key)."""

    words: Words
    head_freq: np.ndarray
    head_apart: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray
    total: int
    distinct: int
    unseen: float


def pair_counts(docs: DataFrame, words: Words) -> DataFrame:
    """``freq`` of every ``word`` after every ``context``."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, size=1 << 22):
            contexts, followers = shared.value.pairs([word for text in texts for word in tokens(text)])
            _, first, freq = np.unique(pair_keys(contexts, followers), return_index=True, return_counts=True)
            columns = [pa.array(contexts[first]), pa.array(followers[first]), pa.array(freq)]
            yield pa.RecordBatch.from_arrays(columns, names=["context", "word", "freq"])

    counted = docs.select("text").mapInArrow(count, "context long, word long, freq long")
    return counted.groupBy("context", "word").agg(F.sum("freq").alias("freq"))


def tables_by_word(cells: DataFrame) -> DataFrame:
    """Per ``number`` of a word: tables that have it as their dish (``served``), and tables in its own restaurant (``opened``)."""
    none = F.lit(0.0)
    served = cells.groupBy(F.col("word").alias("number")).agg(F.sum("tables").alias("served")).withColumn("opened", none)
    opened = cells.groupBy(F.col("context").alias("number")).agg(F.sum("tables").alias("opened")).withColumn("served", none)
    return served.unionByName(opened)


def looked_up(cells: DataFrame, side: str, state: DataFrame, fact: str) -> DataFrame:
    """``cells`` with a ``fact`` of their word or context; only cells of rare ones are shuffled."""
    facts, frequent = state.select(F.col("number").alias(side), fact), F.col(side) >= 0
    near = cells.where(frequent).join(F.broadcast(facts.where(frequent)), side)
    return near.unionByName(cells.where(~frequent).join(facts.where(~frequent), side))


def with_openings(cells: DataFrame, state: DataFrame) -> DataFrame:
    """``cells`` with the weight of a new table, ``opening``."""
    both = looked_up(looked_up(cells, "context", state, "reach"), "word", state, "shared")
    return both.withColumn("opening", F.col("reach") * F.col("shared")).drop("reach", "shared")


def with_tables(rows: DataFrame, customers: str, opening: str, d: float, out: str) -> DataFrame:
    """``rows`` with the expected tables of ``customers`` as ``out``."""

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seated = np.rint(batch[customers].to_numpy()).astype(np.int64)
            tables = expected_tables(seated, batch[opening].to_numpy(), d)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables)], names=[*batch.schema.names, out])

    return rows.mapInArrow(seat, T.StructType([*rows.schema.fields, T.StructField(out, T.DoubleType())]))


def seat_all(cells: DataFrame, distinct: int) -> tuple[DataFrame, DataFrame, float, float]:
    """Seat the customers of all ``cells``, a stored table of pair counts.

    Returns the cells with their ``tables``; per ``number`` of a word its probability in the parent restaurant
    (``shared``) and the weight of new tables in its own (``reach``); the discount; and an unseen word's probability.
    """
    once, twice = (F.count_if(F.col("freq") == n) for n in (1, 2))
    d = discount(cells.agg(once, twice).first())
    # A single customer has one table in every round.
    single = cells.where("freq = 1").withColumn("tables", F.lit(1.0))
    several = cells.where("freq > 1").withColumn("tables", F.lit(1.0))
    of_single = written(tables_by_word(single), "single-tables")
    top_d = None
    for step in range(ROUNDS + 1):
        sums = of_single.unionByName(tables_by_word(several)).groupBy("number")
        sums = written(sums.agg(F.sum("served").alias("served"), F.sum("opened").alias("opened")), "tables")
        if top_d is None:
            top_d = discount(sums.agg(*(F.count_if(F.col("served") == n) for n in (1, 2))).first())
        opening = parent_opening(distinct, distinct + 1, top_d)
        state = written(with_tables(sums.withColumn("opening", F.lit(opening)), "served", "opening", top_d, "top"), "parent-tables")
        served, top = state.agg(F.coalesce(F.sum("served"), F.lit(0.0)), F.coalesce(F.sum("top"), F.lit(0.0))).first()
        new = parent_opening(top, distinct + 1, top_d)
        state = state.select(
            "number",
            ((F.col("served") - top_d * F.col("top") + new) / (served + STRENGTH)).alias("shared"),
            (STRENGTH + d * F.col("opened")).alias("reach"),
        )
        if step < ROUNDS:
            seated = with_tables(with_openings(several.drop("tables"), state), "freq", "opening", d, "tables")
            several = written(seated.drop("opening"), "seated-pairs")
    return single.unionByName(several), state, d, new / (served + STRENGTH)


def pair_gains(cells: DataFrame, state: DataFrame, d: float) -> DataFrame:
    """``pair`` (a key) and ``value``, the logarithm of how much likelier its word is for having followed its context."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, freq, tables, opening = (batch[x].to_numpy() for x in ("context", "word", "freq", "tables", "opening"))
            columns = [pa.array(pair_keys(context, word)), pa.array(np.log10(1 + (freq - d * tables) / opening))]
            yield pa.RecordBatch.from_arrays(columns, names=["pair", "value"])

    return with_openings(cells, state).mapInArrow(compute, "pair long, value double")


def train(docs: DataFrame, head_size: int = HEAD_SIZE, head_pairs: int = HEAD_PAIRS) -> tuple[Model, DataFrame]:
    """The model of ``docs``, and the facts that scoring joins: ``term`` or ``pair``, ``freq`` of a term, ``value``."""
    lexicon = written(count_terms(docs, tokens), "lexicon")
    head = head_terms(lexicon, head_size).toArrow().to_pylist()
    head.sort(key=lambda r: (-r["freq"], r["term"]))
    words = Words({r["term"].encode(): i for i, r in enumerate(head)})
    total, distinct = lexicon.agg(F.coalesce(F.sum("freq"), F.lit(0)), F.count(F.lit(1))).first()

    pairs = written(pair_counts(docs, words), "word-pairs")
    cells, state, d, unseen = seat_all(pairs, distinct)

    shared = docs.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = shared.value.numbers([term.encode() for term in batch["term"].to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], names=["term", "freq", "number"])

    # A word is as often a context as it is a word: the end of a text counts as a start.
    apart = F.log10(F.col("shared") * F.col("reach") / (F.col("freq") + STRENGTH))
    numbered = lexicon.mapInArrow(number, "term string, freq long, number long").join(state, "number")
    terms = written(numbered.select("number", "term", "freq", apart.alias("value")), "word-facts")
    known = terms.where("number >= 0").select("number", "value").toArrow()
    head_apart = np.zeros(len(head))
    head_apart[known["number"].to_numpy()] = known["value"].to_numpy()

    least = most_frequent(pairs, head_pairs)
    frequent = pair_gains(cells.where(F.col("freq") >= least), state, d).toArrow().sort_by("pair")
    model = Model(
        words,
        np.array([r["freq"] for r in head], float),
        head_apart,
        frequent["pair"].to_numpy(),
        frequent["value"].to_numpy(),
        total,
        distinct,
        float(np.log10(unseen)),
    )
    rare = pair_gains(cells.where(F.col("freq") < least), state, d)
    facts = terms.where("number < 0").select("term", F.lit(0).cast("long").alias("pair"), "freq", "value")
    return model, facts.unionByName(rare.select(F.lit("").alias("term"), "pair", F.lit(None).cast("long").alias("freq"), "value"))


def score(docs: DataFrame, model: Model, facts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (base 10) of every row of ``docs``.

    ``base_score`` is that of single words with half a count added to each. A null or empty text is its end
    alone; repeated rows stay repeated; without training texts every token is unknown.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    numbers = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())]
    keys = [("term", T.StringType()), ("pair", T.LongType()), ("times", T.LongType())]
    columns = [("row", T.LongType()), ("doc_id", docs.schema["doc_id"].dataType), *numbers, *keys]
    schema = T.StructType([T.StructField(name, kind) for name, kind in columns])
    log_base = float(np.log10(model.total + 0.5 * (model.distinct + 1)))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with what the frequent words and pairs of a document give, then one for each other word and pair."""
        model = shared.value
        head_base = np.log10(model.head_freq + 0.5)
        for rows, texts in text_slices(batches):
            split = [tokens(text) for text in texts]
            sizes = np.array([len(words) for words in split])
            words = [word for words in split for word in words]
            at = np.repeat(np.arange(len(texts)), sizes)
            contexts, followers = model.words.pairs(words)

            frequent = followers >= 0
            in_head, head = at[frequent], followers[frequent]
            known = np.bincount(in_head, minlength=len(texts))
            base = np.bincount(in_head, head_base[head], len(texts)) - sizes * log_base
            value = np.zeros(len(texts)) + np.bincount(in_head, model.head_apart[head], len(texts))
            rare = np.flatnonzero(~frequent)
            _, first, times = np.unique(pair_keys(at[rare], followers[rare]), return_index=True, return_counts=True)
            rare = rare[first]

            pairs = pair_keys(contexts, followers)
            held = np.zeros(len(pairs), bool)
            if len(model.pairs):
                place = np.minimum(np.searchsorted(model.pairs, pairs), len(model.pairs) - 1)
                held = model.pairs[place] == pairs
                value = value + np.bincount(at[held], model.gains[place[held]], len(texts))
            others, pair_at, pair_times = np.unique(pair_keys(at[~held], pairs[~held]), return_index=True, return_counts=True)
            pair_at = np.flatnonzero(~held)[pair_at]

            n, more = len(texts), len(rare) + len(others)
            # The document's own row matches nothing; its term spreads such rows over the tasks.
            terms = [b" %d" % i for i in range(n)] + [words[i] for i in rare.tolist()] + [b""] * len(others)
            own = [pa.array(np.append(x, np.zeros(more, x.dtype))) for x in (sizes, known, base, value)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows["row"].take(pa.array(np.concatenate([np.arange(n), at[rare], at[pair_at]]))),
                    pa.concat_arrays([rows["doc_id"], pa.nulls(more, rows["doc_id"].type)]),
                    *own,
                    pa.array(terms, pa.string()),
                    pa.array(np.concatenate([np.zeros(n + len(rare), np.int64), pairs[pair_at]])),
                    pa.array(np.concatenate([np.zeros(n, np.int64), times, pair_times])),
                ],
                names=schema.names,
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(compute, schema)
    joined = rows.join(facts, ["term", "pair"], "left")
    times, is_term = F.col("times"), F.col("pair") == 0
    freq = F.coalesce("freq", F.lit(0))
    value = F.coalesce("value", F.when(is_term, F.lit(model.unseen)).otherwise(0.0))
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(freq > 0, times).otherwise(0)).alias("n_known"),
            F.sum(F.col("base_score") + F.when(is_term, times * F.log10(freq + 0.5)).otherwise(0.0)).alias("base_score"),
            F.sum(F.col("score") + times * value).alias("score"),
        )
        .drop("row")
    )


def perplexity(score: float, n_tokens: int) -> float:
    """Of a text, from its score and number of tokens."""
    return 10 ** (-score / n_tokens)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of four fifths of them."""
    docs = read_documents(spark, tables_dir)
    apart = held_out(F.col("doc_id"), 5, 1)
    model, facts = train(docs.where(~apart))
    scored = score(docs, model, facts)
    return scored.select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
