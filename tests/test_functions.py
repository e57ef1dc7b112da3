"""Column functions on small rows built here, including odd ones (nulls, blanks, separators only)."""

import pytest
from pyspark.sql import functions as F

from marquee.functions.genres import genre_list, prose, prose_reversed, prose_rotated
from marquee.functions.members import equals_ignore_case
from marquee.functions.text import field, is_decimal_number, is_whole_number, split_fields, strip_title_year, trim_control

TITLES = [
    ("Red Kite (1995)", "Red Kite"),
    ("Harbor, The (1972)", "Harbor, The"),
    ("Liftoff! (1980)", "Liftoff"),
    ("Nine (N9ne) (1995)", "Nine (N9ne"),
    ("Café (2001)", "Caf"),
    ("Twice (1) Told (1990)", "Twice Told"),
    ("Tight(1999)", "Tight(1999)"),
    ("No Year", "No Year"),
    ("  Stray Blanks (2000)  ", "Stray Blanks"),
    (None, None),
]

# input, stored order, reversed, rotated
PROSE = [
    ("A", "A", "A", "A"),
    ("A|B", "A, and B", "B and A", "B and A"),
    ("A|B|C", "A,B, and C", "C,B and A", "C,A and B"),
    ("A|B|C|D", "A,B,C, and D", "D,C,B and A", "D,A,B and C"),
    ("A|B|", "A, and B", "B and A", "B and A"),
    ("|A", ", and A", "A and ", "A and "),
    ("A||B", "A,, and B", "B, and A", "B,A and "),
    ("", "", "", ""),
    ("|", "", "", ""),
    (None, "", None, None),
]


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_title_year(spark):
    df = one_column(spark, [t for t, _ in TITLES]).select(strip_title_year("v").alias("s"))
    assert [r.s for r in df.collect()] == [s for _, s in TITLES]


def test_genre_prose_variants(spark):
    df = one_column(spark, [p[0] for p in PROSE]).select(
        prose("v").alias("a"), prose_reversed("v").alias("b"), prose_rotated("v").alias("c")
    )
    assert [(r.a, r.b, r.c) for r in df.collect()] == [p[1:] for p in PROSE]


def test_genre_list_keeps_inner_empty_items(spark):
    df = one_column(spark, ["A||B", "A|B|", "", "|", "Drama|drama", None]).select(genre_list("v").alias("g"))
    assert [r.g for r in df.collect()] == [["A", "", "B"], ["A", "B"], [], [], ["Drama", "drama"], None]


def test_trim_control_strips_tabs_and_line_ends_only_at_the_ends(spark):
    df = one_column(spark, ["\t a b \r\n", " \x00x\x01 ", "", None, " y "]).select(trim_control("v").alias("t"))
    assert [r.t for r in df.collect()] == ["a b", "x", "", None, " y "]


def test_gender_test_ignores_case_and_blanks(spark):
    df = one_column(spark, ["M", "m", " M ", "F", "U", "", None]).select(equals_ignore_case("v", "M").alias("t"))
    assert [r.t for r in df.collect()] == [True, True, True, False, False, False, False]


@pytest.mark.parametrize(
    "text,whole,decimal",
    [("12", True, True), ("+7", True, True), ("-3", True, True), ("#123", False, False), ("456a", False, False),
     ("4.5", False, True), ("4,5", False, False), (".5", False, True), ("", False, False), ("x", False, False),
     ("99999999999999999999", False, True)],
)
def test_number_checks(spark, text, whole, decimal):
    r = one_column(spark, [text]).select(is_whole_number("v").alias("w"), is_decimal_number("v").alias("d")).first()
    assert (r.w, r.d) == (whole, decimal)


def test_fields_are_trimmed_and_empty_ones_kept(spark):
    parts = split_fields("v")
    r = one_column(spark, [" 1 :: 2::::4\r"]).select(F.size(parts).alias("n"), *[field(parts, i).alias(f"f{i}") for i in range(5)]).first()
    assert tuple(r) == (4, "1", "2", "", "4", None)
    tabs = split_fields(F.col("v"), "\t")
    r = one_column(spark, ["a\tb\t"]).select(F.size(tabs).alias("n"), field(tabs, 1).alias("b")).first()
    assert (r.n, r.b) == (3, "b")
