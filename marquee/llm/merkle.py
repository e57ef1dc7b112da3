"""A content-addressed manifest of a dataset, with proofs that single rows belong to it.

Every row is a leaf: the digest of its values. Each group of rows forms a tree of its own, in which every
eight neighbouring nodes become one whose digest covers theirs; the groups' top nodes form one more tree.
What is stored are records from a digest to its children, so equal branches are stored once. To prove rows,
requests go down from the root: the digits of a row's place, to base eight, tell which child to follow, and
the other children are collected on the way. Requests for rows under one branch travel as one as long as
they share it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import written
from marquee.operators.joins import bounded_broadcast, broadcast_if_small
from marquee.operators.ranking import number_rows

DIGIT_BITS = 3
CHILDREN = 1 << DIGIT_BITS
# Frontiers of up to so many branches are sent to all tasks; their paths take a few kilobytes each.
SENT_BRANCHES = 4096


class Manifest(NamedTuple):
    """``rows``: the leaves with ``tree`` and ``place``; ``tops``: one row per group (``tree``, ``digest``, ``levels``);
    ``records``: ``digest`` and ``children``; ``root``: the digest over everything, None without rows."""

    rows: DataFrame
    tops: DataFrame
    records: DataFrame
    root: str | None


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row's values, each with its length in bytes before it, so that no two rows read alike."""

    def field(value):
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, values))


def levels_above(nodes: int) -> int:
    """Levels between ``nodes`` neighbours and the one node over them."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // CHILDREN), levels + 1
    return levels


def grown(nodes: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """The top node of every tree (``tree``, ``digest``, ``levels``), and the records of each level.

    ``nodes`` has ``tree``, ``place`` from 0 without gaps, ``digest`` and ``n``, the nodes of its tree;
    ``most`` is the greatest ``n``.
    """

    def finished(level: int) -> DataFrame:
        return nodes.where("n = 1").select("tree", "digest", F.lit(level).alias("levels"))

    tops, records = finished(0), []
    for level in range(1, levels_above(most) + 1):
        run = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
        parents = nodes.where("n > 1").groupBy("tree", F.shiftright("place", DIGIT_BITS).alias("place"), "n").agg(run.alias("children"))
        parents = parents.withColumn("n", F.ceil(F.col("n") / CHILDREN)).withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        nodes = written(parents, "manifest-level")
        tops = tops.unionByName(finished(level))
        records.append(nodes.select("digest", "children"))
    return tops, records


def build_manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> Manifest:
    """Trees over the digests in ``leaf``: one per value of ``group``, its rows by ``order``, nulls first.

    The columns of ``leaves`` stay in ``rows``; they must not be named ``tree``, ``place`` or ``n``. Rows that
    share ``order`` stand by their digests, so the root depends on the rows alone; repeated rows are leaves of
    their own. Without rows there are no trees and no root.
    """
    numbered = number_rows(written(leaves, "manifest-leaves"), group, order, leaf, out="place")
    groups = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("n"))
    groups = written(number_rows(groups, "_first", out="tree"), "manifest-groups")
    n_groups, most = groups.agg(F.count(F.lit(1)), F.max("n")).first()
    # Usually a few groups; beyond the bound the rows are joined by a shuffle that splits large groups.
    small = broadcast_if_small(groups, 10_000)
    rows = numbered.join(small, numbered[group].eqNullSafe(F.col("_group"))).withColumn("place", F.col("place") - F.col("_first"))
    rows = written(rows.drop("_group", "_first"), "manifest-rows")

    tops, records = grown(rows.select("tree", "place", F.col(leaf).alias("digest"), "n"), most or 0)
    tops = written(tops, "manifest-tops")
    last, more = grown(
        tops.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), "digest", F.lit(n_groups).alias("n")), n_groups
    )
    found = last.first()
    every = [*records, *more] or [tops.select("digest", F.array("digest").alias("children")).limit(0)]
    stored = every[0]
    for level in every[1:]:
        stored = stored.unionByName(level)
    return Manifest(rows.drop("n"), tops, written(stored.dropDuplicates(["digest"]), "manifest-records"), found and found.digest)


def _others(children: str, at: Column) -> Column:
    """The children before and after the one ``at``, each as one text: a segment of a path."""
    before = F.array_join(F.slice(F.col(children), F.lit(1), at), "")
    after = F.array_join(F.slice(F.col(children), at + 2, F.lit(CHILDREN)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def _step(frontier: DataFrame, records: DataFrame, bound: int, wanted: DataFrame | None) -> DataFrame:
    """Follow every branch to its children, or to those that lead to a ``wanted`` ``tree`` and ``place``."""
    opened = records.join(bounded_broadcast(frontier, bound) if bound <= SENT_BRANCHES else frontier, "digest")
    kept = [c for c in frontier.columns if c not in ("digest", "place", "path")]
    children = opened.select(*kept, "place", "path", "children", F.posexplode("children").alias("_digit", "digest"))
    below = children.select(
        *kept,
        (F.col("place") * CHILDREN + F.col("_digit")).alias("place"),
        "digest",
        F.concat("path", F.array(_others("children", F.col("_digit")))).alias("path"),
    )
    return below if wanted is None else below.join(wanted, ["tree", "place"], "left_semi")


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """``requests``, rows of the manifest (all by default), each with ``subroot``, ``root`` and ``path``.

    ``subroot`` is the top of the row's group. ``path`` leads from the row up to the root: on each level the
    siblings of its branch, as the text of the digests before and of those after it.
    """
    rows, zero = manifest.rows if requests is None else requests, F.lit(0).cast("long")
    n_groups, deepest = manifest.tops.agg(F.count(F.lit(1)), F.coalesce(F.max("levels"), F.lit(0))).first()

    def wanted(tree: Column, place: Column, level: int) -> DataFrame | None:
        branch = F.shiftright(place, DIGIT_BITS * level)
        return None if requests is None else rows.select(tree.alias("tree"), branch.alias("place")).distinct()

    no_path = F.array().cast("array<struct<before:string,after:string>>")
    over = manifest.tops.limit(1).select(
        zero.alias("tree"), zero.alias("place"), F.lit(manifest.root).alias("digest"), no_path.alias("path")
    )
    height = levels_above(n_groups)
    for level in reversed(range(height)):
        over = _step(over, manifest.records, CHILDREN ** (height - level - 1), wanted(zero, F.col("tree") - 1, level))
    begun = over.select((F.col("place") + 1).alias("tree"), "path").join(manifest.tops, "tree")
    begun = written(begun.select("tree", zero.alias("place"), "digest", F.col("digest").alias("subroot"), "path", "levels"), "manifest-tops")

    def of_height(level: int) -> DataFrame:
        return begun.where(F.col("levels") == level).drop("levels")

    def answered(found: DataFrame, path: Column) -> DataFrame:
        return found.select(*rows.columns, "subroot", F.lit(manifest.root).alias("root"), F.reverse(path).alias("path"))

    # A row alone in its group is the top of its tree.
    alone = answered(rows.join(of_height(0).drop("place", "digest"), "tree"), F.col("path"))
    if not deepest:
        return alone
    # Down to the nodes right above the rows; groups join in where their own trees begin.
    frontier = of_height(deepest)
    for level in reversed(range(1, deepest)):
        bound = n_groups * CHILDREN ** (deepest - level - 1)
        below = _step(frontier, manifest.records, bound, wanted(F.col("tree"), F.col("place"), level))
        frontier = below.unionByName(of_height(level))
    parents = frontier.join(manifest.records, "digest").select("tree", F.col("place").alias("_above"), "subroot", "path", "children")
    under = rows.withColumn("_above", F.shiftright("place", DIGIT_BITS)).join(parents, ["tree", "_above"])
    digit = F.col("place").bitwiseAND(F.lit(CHILDREN - 1)).cast("int")
    return answered(under, F.concat("path", F.array(_others("children", digit)))).unionByName(alone)


def siblings_digest(path: Column) -> Column:
    """Digest of a path's siblings, from the row up, left to right: fixes the proof without keeping it."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, s: digest(s["before"], below, s["after"]))
