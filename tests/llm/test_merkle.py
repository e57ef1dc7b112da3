"""Manifests and proofs against trees built one node at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm.merkle import build_manifest, fold, leaf_digest, levels_above, prove, siblings_digest


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """Root, and for each leaf the siblings of its branch from the leaf up, as pairs of texts."""
    paths, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, above_owners = [], []
        for start in range(0, len(digests), 8):
            run = digests[start : start + 8]
            for at, leaves in enumerate(owners[start : start + 8]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append(sha(run))
            above_owners.append(sum(owners[start : start + 8], []))
        digests, owners = above, above_owners
    return digests[0], paths


def plain_proofs(rows):
    """(group, id, leaf) to (subroot, root, path), for rows whose ids are unique or that are equal."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = {g: plain_tree([r[2] for r in members]) for g, members in groups.items()}
    root, over = plain_tree([top for top, _ in trees.values()])
    return sorted(
        (row[2], trees[g][0], root, path + over[i])
        for i, (g, members) in enumerate(groups.items())
        for row, path in zip(members, trees[g][1])
    )


# Made up: how many rows each group has. Trees of different heights, single rows, runs of one node, many groups.
SHAPES = [
    {"a": 1}, {"a": 8}, {"a": 9, None: 1}, {"b": 65, "a": 70, "": 3, "é": 513, None: 2}, {f"g{i}": 1 + i % 10 for i in range(20)}
]


@pytest.mark.parametrize("shape", SHAPES, ids=range(len(SHAPES)))
def test_proofs_equal_plain_trees(spark, shape):
    rows = [(g, i * 7 % n if n > 1 else None, sha([str(g), str(i)])) for g, n in shape.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(5)
    manifest = build_manifest(leaves, "lang", "doc_id")
    proven = prove(manifest).withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()
    assert all(r.folded == r.root for r in proven)
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in proven) == plain_proofs(rows)
    some = prove(manifest, manifest.rows.where("place % 5 = 0")).collect()
    assert sorted(r.leaf for r in some) == sorted(r.leaf for r in proven if r.place % 5 == 0)
    assert {r.leaf: r.path for r in some}.items() <= {r.leaf: r.path for r in proven}.items()


def test_repeated_rows_and_missing_ids(spark):
    rows = [("a", None, sha("x"))] * 20 + [("a", 5, sha("y")), ("a", 5, sha("z"))] + [(None, None, sha("x"))] * 9
    leaves = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(3)
    proven = prove(build_manifest(leaves, "lang", "doc_id")).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in proven) == plain_proofs(rows)


def test_empty_table(spark):
    manifest = build_manifest(spark.createDataFrame([], "lang string, doc_id long, leaf string"), "lang", "doc_id")
    assert manifest.root is None and prove(manifest).count() == 0


def test_changed_values_do_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}", None) for i in range(30)], "doc_id long, text string, lang string")
    leaves = docs.select("*", leaf_digest("doc_id", "lang", "text").alias("leaf"))
    changed = leaf_digest("doc_id", "lang", F.concat("text", F.lit("!")))
    rows = prove(build_manifest(leaves, "lang", "doc_id")).withColumn("folded", fold(changed, F.col("path"))).collect()
    assert all(r.folded != r.root for r in rows)
    assert rows[0].leaf == sha([f"1:{rows[0].doc_id}" if rows[0].doc_id < 10 else f"2:{rows[0].doc_id}", "-", f"{len(rows[0].text)}:{rows[0].text}"])


def test_siblings_digest_and_levels(spark):
    path = F.expr("array(named_struct('before', 'ab', 'after', 'c'), named_struct('before', '', 'after', 'd'))")
    assert spark.range(1).select(siblings_digest(path)).first()[0] == sha(["abcd"])
    assert [levels_above(n) for n in (0, 1, 2, 8, 9, 64, 65)] == [0, 0, 1, 1, 2, 2, 3]
