"""Column functions against plain-Python statements of the same rules, on random messy text.

The strings are random combinations of made-up tokens: genre-like words, separators, blanks,
brackets, digits and non-ASCII letters. All cases run through Spark in a single job.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.functions.genres import genre_list, prose, prose_reversed, prose_rotated
from marquee.functions.text import strip_title_year, trim_control

TOKENS = ["A", "B", "Drama", "drama", "Sci-Fi", "|", "||", " ", "\t", "é", "(", ")", "1999", "(12)", "!", ",", "x1", ""]
SPACE = "".join(chr(c) for c in range(0x21))


def py_trim(s):
    return None if s is None else s.strip(SPACE)


def py_items(s):
    if s is None:
        return None
    t = re.sub(r"\|+$", "", s)
    return [] if t == "" else t.split("|")


def py_english(items, conj):
    if items is None:
        return None
    if not items:
        return ""
    if len(items) == 1:
        return items[0]
    return ",".join(items[:-1]) + conj + items[-1]


def py_strip_year(s):
    return None if s is None else py_trim(re.sub(r"[^A-Za-z0-9_]+\([0-9]+\)", "", s))


@pytest.fixture(scope="module")
def cases(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(TOKENS) for _ in range(rng.randint(0, 8))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = df.select(
        "i", "s",
        genre_list("s").alias("items"),
        prose("s").alias("p1"),
        prose_reversed("s").alias("p2"),
        prose_rotated("s").alias("p3"),
        strip_title_year("s").alias("short"),
        trim_control("s").alias("trimmed"),
        F.size(genre_list("s")).alias("n"),
    ).collect()
    return got


def test_genre_lists_and_prose(cases):
    for r in cases:
        items = py_items(r.s)
        assert r.items == items, r.s
        assert r.p1 == (py_english(items, ", and ") or ""), r.s
        assert r.p2 == py_english(None if items is None else items[::-1], " and "), r.s
        rotated = None if items is None else (items if len(items) <= 1 else items[-1:] + items[:-1])
        assert r.p3 == py_english(rotated, " and "), r.s


def test_title_stripping_and_trimming(cases):
    for r in cases:
        assert r.short == py_strip_year(r.s), r.s
        assert r.trimmed == py_trim(r.s), r.s
