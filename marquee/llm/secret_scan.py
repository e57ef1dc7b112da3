"""Find secrets in texts by fixed patterns and by reading assignments as source code would.

The fixed patterns find long values after telling words, access keys and hexadecimal runs. Beside them a
small lexer reads ``name = "literal"`` pairs as they stand in source and configuration files, and lines
like ``name=value`` or ``name: value`` without quotes. It follows constants that are joined or copied into
other names, and scores a literal by how sensitive the names it reaches are and how random it looks. This
finds split secrets and names the patterns don't know.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.corpus import all_columns, read_documents

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "literal"]
SPAN_FIELDS = [("start", T.IntegerType()), ("end", T.IntegerType()), ("kind", T.StringType())]
SPANS = T.ArrayType(T.StructType([T.StructField(name, kind) for name, kind in SPAN_FIELDS]))
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Parts of names that hold credentials, with their weight.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "apikey": 3, "api_key": 3, "private_key": 3,
    "credential": 2, "token": 2, "auth": 1, "access": 1, "signing": 1, "key": 1,
}
# A name, an assignment sign, then quoted literals and names joined by plus signs.
STATEMENT = re.compile(
    r"""(?<![\w.-])([A-Za-z_][\w.-]*)["']?[\x20\t]*(?::=|=>|[=:])[\x20\t]*((?:"[^"\n]*"|'[^'\n]*'|[A-Za-z_]\w*)"""
    r"""(?:[\x20\t]*\+[\x20\t]*(?:"[^"\n]*"|'[^'\n]*'|[A-Za-z_]\w*))*)""",
    re.ASCII,
)
OPERAND = re.compile(r""""([^"\n]*)"|'([^'\n]*)'|([A-Za-z_]\w*)""", re.ASCII)
# A line that sets a name to a value without quotes, perhaps commented out or an item of a list.
SETTING = re.compile(
    r"""^[\x20\t#;/-]*(?:(?:export|set|ENV)[\x20\t]+)?["']?([A-Za-z_][\w.-]*)["']?([\x20\t]*)(?::=|=>|[=:])[\x20\t]*"""
    r"""([^\s"'][^\r\n]*)""",
    re.ASCII | re.MULTILINE,
)
COMMENT = re.compile(r"[\x20\t](?:[#;]|//)")
JOINED = re.compile(r"""(?:"[^"]*"|'[^']*'|[A-Za-z_]\w*)(?:\+(?:"[^"]*"|'[^']*'|[A-Za-z_]\w*))*[,;]?""", re.ASCII)
# Values that are computed: calls and lookups, or variables and attributes of several words.
COMPUTED = re.compile(r"[A-Za-z_][\w.]*[(\[].*[)\]][,;]?|[A-Za-z]*[._][A-Za-z._]*[,;]?", re.ASCII)
VARIABLE = re.compile(r"\$(?:[A-Z_][A-Z0-9_]*|\{[^{}]*\}|\(.*\))", re.ASCII)
LEAST_CHARS, LEAST_SCORE = 8, 5.0


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the fixed patterns; cheap tests rule most texts out."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


@dataclass(eq=False)
class Value:
    """What a name stands for: a literal at ``place``, or other values joined. Their letters are counted, not copied."""

    letters: Counter[str]
    place: tuple[int, int] | None = None
    parts: list[Value] = field(default_factory=list)
    told: bool = False

    def untold(self) -> Iterator[tuple[int, int]]:
        """Places of the literals it is made of, without those that an earlier call gave."""
        left = [self]
        while left:
            value = left.pop()
            if not value.told:
                value.told = True
                left += value.parts
                if value.place:
                    yield value.place


def literal(text: str, start: int, end: int) -> Value:
    return Value(Counter(text[start:end]), (start, end))


def joined(parts: list[Value]) -> Value:
    if len(parts) == 1:
        return parts[0]
    letters: Counter[str] = Counter()
    for part in parts:
        letters.update(part.letters)
    return Value(letters, parts=parts)


def entropy(letters: Counter[str]) -> float:
    """Bits per character of a value with so many of each letter."""
    size = letters.total()
    return -sum(n / size * math.log2(n / size) for n in letters.values() if n / size) if size else 0.0


def sensitivity(name: str) -> int:
    name = name.lower().replace("-", "_")
    return max((weight for part, weight in SENSITIVE.items() if part in name), default=0)


def unquoted_value(text: str, setting: re.Match, constants: dict[str, Value]) -> tuple[int, int] | None:
    """Where the value of ``setting`` stands, up to a comment; None if it has blanks or refers to something else."""
    start = setting.start(3)
    comment = COMMENT.search(text, start, setting.end())
    value = text[start : comment.start() if comment else setting.end()].rstrip()
    if " " in value or VARIABLE.fullmatch(value):
        return None
    if JOINED.fullmatch(value) and ('"' in value or "'" in value or all(name in constants for name in value.rstrip(",;").split("+"))):
        return None
    # Source code has blanks before the sign, or a comma or semicolon after the value.
    if (setting[2] or value.endswith((",", ";"))) and COMPUTED.fullmatch(value) and ("(" in value or "[" in value or sensitivity(value)):
        return None
    return start, start + len(value)


def literal_spans(text: str) -> list[tuple[int, int, str]]:
    """Literals that reach a sensitive name, directly or through constants, and look random enough."""
    lower = text.lower()
    if not any(part in lower for part in SENSITIVE) or ("=" not in text and ":" not in text):
        return []
    constants: dict[str, Value] = {}
    found: set[tuple[int, int]] = set()
    # By the place of the name; a line without quotes comes before the same line read as source code.
    statements = sorted([*SETTING.finditer(text), *STATEMENT.finditer(text)], key=lambda m: m.start(1))
    read = -1
    for statement in statements:
        if statement.start(1) == read:
            continue
        if statement.re is SETTING:
            value_span = unquoted_value(text, statement, constants)
            if not value_span:
                continue
            value = literal(text, *value_span)
            read = statement.start(1)
        else:
            parts = []
            for operand in OPERAND.finditer(text, statement.start(2), statement.end(2)):
                if not operand[3]:
                    parts.append(literal(text, *operand.span(1 if operand[1] is not None else 2)))
                elif operand[3] in constants:
                    parts.append(constants[operand[3]])
            value = joined(parts)
        constants[statement[1]] = value
        weight, letters = sensitivity(statement[1]), value.letters
        if weight and letters.total() >= LEAST_CHARS and " " not in letters and weight + entropy(letters) >= LEAST_SCORE:
            found.update(place for place in value.untold() if place[0] < place[1])
    return [(start, end, "literal") for start, end in found]


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """All spans of ``text`` by start, then kind; literals inside a pattern's span add nothing new."""
    if not text:
        return []
    fixed = sorted(fixed_spans(text))
    starts, reached = [start for start, _, _ in fixed], [0, *accumulate((end for _, end, _ in fixed), max)]
    extra = [x for x in literal_spans(text) if x[1] > reached[bisect_right(starts, x[0])]]
    return sorted(fixed + extra, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


@F.pandas_udf(SPANS)
def find_secrets(texts: pd.Series) -> pd.Series:
    """Spans in code points, the end exclusive; none for null or empty texts."""
    return pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(t)] for t in texts], dtype=object)


@F.pandas_udf(T.StringType())
def mask_secrets(texts: pd.Series) -> pd.Series:
    """Texts with every secret replaced by ``[secret]``; null stays null."""
    masked = []
    for text in texts:
        spans, at, kept = secret_spans(text), 0, []
        for start, end, _ in spans:
            if end > at:
                if start >= at:
                    kept += [text[at:start], "[secret]"]
                at = end
        masked.append("".join([*kept, text[at:]]) if spans else text)
    return pd.Series(masked, dtype=object)


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``; null and empty texts have none, repeated rows stay repeated."""
    return docs.select("doc_id", find_secrets("text").alias("spans"))


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` masked and ``n_chars``, where there is one, counted anew."""
    masked = docs.withColumn("text", mask_secrets("text"))
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", length)
    return masked.select(*all_columns(docs))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts per pattern, a digest of the patterns' spans, and all spans as text."""
    found = scan_documents(read_documents(spark, tables_dir))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(counted(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
