"""The stages together: they keep clean documents, drop junk and repeats, and mask secrets."""

from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import decision_list, near_duplicates, secret_scan
from marquee.llm.corpus import read_documents


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = read_documents(spark, folder)
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], folder).cache())
        assert kept[-1].columns == docs.columns
    counts = [frame.count() for frame in kept]
    assert counts[0] >= counts[1] > 0.95 * counts[0]
    assert counts[1] > counts[2] > 0.7 * counts[1]
    assert counts[2] > counts[3] == counts[4]
    assert kept[4].where("text rlike 'token = \"[0-9a-f]{40}'").count() == 0
    packed = corpus_pipeline.packed(spark, kept[4], folder)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_empty_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_documents(spark, folder).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_columns_with_dots_pass_through(make_documents):
    docs = make_documents(["password = 'abcdefgh12345678'", None, "one two three"]).withColumn("meta.url", F.col("doc_id"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    for kept in (decision_list.keep_good(docs, labels), near_duplicates.keep_one_of_each(docs), secret_scan.mask_documents(docs)):
        assert kept.columns == docs.columns and all(r["meta.url"] == r.doc_id for r in kept.collect())
