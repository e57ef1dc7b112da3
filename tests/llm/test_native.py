"""Column-expression operators against plain statements of what they compute."""

import re
import time

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import decision_list, winnowing
from marquee.llm.corpus import read_documents
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    seen = {}
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def check_statistics(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = decision_list.statistics(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[1:6]) == plain_statistics(texts[r.doc_id]), r.doc_id


def test_statistics_of_odd_texts(odd_documents, make_documents):
    check_statistics(odd_documents)
    check_statistics(make_documents(["a b c a b c", "a b c d a b c", "x x x x", "l\nl\n\n l\nl", "a b", "# $\n# $"]))


def test_statistics_and_verdicts_of_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    check_statistics(read_documents(spark, folder))
    verdicts = decision_list.document_quality(spark, folder).join(decision_list.read_labels(spark, folder), "doc_id")
    long_enough = [(r.quality, r.kept) for r in verdicts.collect() if not r.base_failed]
    good = [kept for quality, kept in long_enough if quality == 1]
    bad = [kept for quality, kept in long_enough if quality == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.4


def test_rules_find_a_planted_conjunction():
    chance = np.random.default_rng(3)
    x = chance.random((3000, len(decision_list.FEATURES)))
    bad = ((x[:, 1] > 0.7) & (x[:, 4] <= 0.5)) | (x[:, 2] > 0.9)
    rules = decision_list.learn_rules(x, bad)
    hit = np.any([decision_list.covers(rule, x) for rule in rules], axis=0)
    assert (hit & bad).sum() > 0.9 * bad.sum() and (hit & ~bad).sum() < 0.03 * (~bad).sum()
    assert decision_list.learn_rules(x[:0], bad[:0]) == [] and decision_list.learn_rules(x, bad & False) == []


def test_no_labels_reject_nothing(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = decision_list.judge(odd_documents, labels).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.rejected_by is None for r in rows)
    assert decision_list.judge(odd_documents.limit(0), labels).count() == 0


def plain_selection(hashes):
    """Position of the rightmost least order value of every window."""
    order = [(h & 0x7FFFFFFF00000000) >> 32 for h in hashes]
    width, found = winnowing.WINDOW_HASHES, []
    for start in range(max(1, len(hashes) - width + 1)):
        window = range(start, min(start + width, len(hashes)))
        least = min(window, key=lambda i: (order[i], -i))
        if least not in found:
            found.append(least)
    return found


def test_winnowing_selects_rightmost_minima(spark, odd_documents):
    one_gram_each = odd_documents.select("doc_id", "text", winnowing.fingerprints(F.col("text")).alias("f")).collect()
    for r in one_gram_each:
        chars = "".join(WORD.findall(r.text or ""))
        grams = [chars[i : i + 8] for i in range(max(1, len(chars) - 7))] if chars else []
        hashed = spark.createDataFrame(list(enumerate(grams)), "i int, g string").select("i", F.xxhash64("g").alias("h"))
        hashes = [x.h for x in sorted(hashed.collect(), key=lambda x: x.i)]
        want = [(p, hashes[p]) for p in plain_selection(hashes)] if hashes else []
        assert [tuple(x) for x in r.f] == want, r.doc_id


def test_shared_passage_shares_a_fingerprint(make_documents):
    long = " ".join(f"p{i}" for i in range(20))
    for passage in (long, "a short line of only seven words", "没有空格的文字也要能找到共同的段落所以按字符计算指纹"):
        texts = [" ".join(f"{side}{i}" for i in range(40)) + passage + " ".join(f"{side}{i}" for i in range(40, 70)) for side in "ab"]
        rows = make_documents(texts).select(winnowing.fingerprints(F.col("text"))["hash"].alias("h")).collect()
        assert set(rows[0].h) & set(rows[1].h), passage


def test_spliced_fingerprints_equal_those_of_the_joined_text(make_documents):
    """Beginnings of made-up texts of many lengths, with repeated characters for ties."""
    chance = np.random.default_rng(8)
    texts = ["", " \n ", "ab", "x" * 90, "没有空格的文字也要能找到" * 5, *("".join(chance.choice(list("ab c"), n)) for n in (7, 8, 21, 22, 23, 24, 45, 46, 300))]
    docs = make_documents(texts).select("doc_id", "text", winnowing.fingerprints(F.col("text")).alias("found"))
    pairs = docs.crossJoin(docs.select(F.col("text").alias("next"), F.col("found").alias("next_found")))
    for share in (0.0, 0.4, 1.0):
        head, tail = F.left("text", F.ceil(F.length("text") * (1 - share / 2))), F.left("next", F.floor(F.length("next") * share))
        both = pairs.select(
            F.concat(head, tail).alias("joined"),
            winnowing.spliced(F.col("found"), head, F.col("next_found"), tail).alias("got"),
            winnowing.fingerprints(F.concat(head, tail)).alias("want"),
        )
        rows = both.collect()
        assert len(rows) == len(texts) ** 2
        for r in rows:
            assert r.got == r.want, r.joined


def test_splicing_long_texts_takes_time_in_proportion(make_documents):
    """Made-up text of many distinct words; comparing all of its hashes with each other would take minutes."""
    text = " ".join(f"{i * 7919 % 1000003:x}" for i in range(120_000))
    docs = make_documents([text], partitions=1).select("text", winnowing.fingerprints(F.col("text")).alias("found"))
    spliced = winnowing.spliced(F.col("found"), F.col("text"), F.col("found"), F.col("text"))
    start = time.monotonic()
    row = docs.select(F.size("found").alias("n"), F.size(spliced).alias("joined")).first()
    assert 2 * row.n - 20 < row.joined < 2 * row.n + 20 and row.n > 50_000
    assert time.monotonic() - start < 40
