"""Allow and block rules for web pages, carried over to the other addresses of the same page.

A rule names a host and a path prefix. Addresses that redirect to each other, name each other as canonical
or differ only in spelling (scheme, ``www.`` or ``m.``, closing slash, tracking parameters, fragment)
form one group. A page that no rule fits takes the decision of its group, where an explicit allow
outweighs any block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import written
from marquee.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Verdict, host, path prefix.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
CANONICAL = (
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
)
REFRESH = r"""(?is)<meta\b(?=[^>]*http-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["'][^"'>]*url=([^"'\s>]+)"""
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    """Host with A to Z lower-cased; empty for null or an address without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The spelling shared by all addresses of one page; null without a host."""
    host = F.regexp_replace(host_of(url), r"\A(?:www|m)\.", "")
    query = F.regexp_extract(_after_scheme(url), r"\A[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]+\z", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"/+\z", ""), query))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null where none does."""
    choices = []
    for verdict, domain, prefix in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(prefix))
        choices.append(
            F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
        )
    return F.coalesce(*choices)


def without_dots(path: Column) -> Column:
    """``path`` with its steps ``.`` and ``..`` taken."""

    def step(kept: Column, part: Column) -> Column:
        up = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(part == ".", kept).when(part == "..", up).otherwise(F.concat(kept, F.array(part)))

    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")


def resolved(url: Column, target: Column) -> Column:
    """The address that a link to ``target`` on the page ``url`` leads to."""
    own, path = F.concat(F.lit("http://"), host_of(url)), path_of(url)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)\A/(.*/)?", 1))
    place, query = F.regexp_extract(target, r"\A[^?#]*", 0), F.regexp_extract(target, r"(?s)\A[^?#]*(.*)", 1)
    return (
        F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
        .when(F.startswith(target, F.lit("#")), F.concat(F.regexp_extract(url, r"\A[^#]*", 0), target))
        .when(place == "", F.concat(own, path, query))
        .when(F.startswith(target, F.lit("/")), F.concat(own, without_dots(place), query))
        .otherwise(F.concat(own, without_dots(F.concat(folder, place)), query))
    )


def link_edges(pages: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between addresses: where a page redirects to, and what it calls canonical."""
    targets = F.array(*(F.regexp_extract("html", pattern, 1) for pattern in (CANONICAL, REFRESH)))
    links = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", F.explode(targets).alias("target"))
    url, target = F.col("url"), F.col("target")
    links = links.where("target <> ''").select(address_of(url).alias("a"), address_of(resolved(url, target)).alias("b"))
    return links.where("a is not null and b is not null")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (with url, html).

    Null or unreadable addresses have an empty host and path, no group and the default verdict; repeated
    rows stay repeated; null html has no links.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))
    judged = judged.withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    components = connected_components(link_edges(pages), written).withColumnRenamed("node", "address")
    allowed, blocked = (F.max(F.coalesce(F.col("own.verdict") == v, F.lit(False))) for v in ("allow", "block"))
    addresses = judged.where("address is not null").groupBy("address").agg(allowed.alias("allowed"), blocked.alias("blocked"))
    grouped = addresses.join(components, "address", "left").withColumn("group", F.coalesce("component", "address"))
    groups = grouped.groupBy("group").agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
    known = grouped.select("address", "group").join(groups.where("blocked and not allowed"), "group")
    undecided = known.select("address", F.lit("block").alias("inherited"))
    return judged.join(undecided, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the standing rules."""
    return judge_pages(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), RULES)
