"""Removed passages against every window compared with every other. The texts are made up for the tests."""

import random

import numpy as np

from marquee.llm import repeated_passages
from marquee.llm.corpus import read_documents
from marquee.llm.repeated_passages import WINDOW_WORDS, WordHasher, remove_repeated_passages
from tests.llm.conftest import ODD_TEXTS


def brute_force(texts):
    words = [(text or "").encode().split() for text in texts]
    seen = {}
    for doc, of_doc in enumerate(words):
        for i in range(len(of_doc) - WINDOW_WORDS + 1):
            seen.setdefault(tuple(of_doc[i : i + WINDOW_WORDS]), []).append((doc, i))
    gone = {(doc, i + k) for places in seen.values() if len(places) > 1 for doc, i in places for k in range(WINDOW_WORDS)}
    left = [[w for i, w in enumerate(of_doc) if (doc, i) not in gone] for doc, of_doc in enumerate(words)]
    return [(len(a), len(a) - len(b), b" ".join(b).decode()) for a, b in zip(words, left)]


def made_texts():
    chance = random.Random(3)

    def new(n):
        return [f"w{chance.randrange(5000)}" for _ in range(n)]

    shared = [new(n) for n in (34, 35, 36, 60, 200, 900)]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        parts = []
        for _ in range(chance.randrange(1, 4)):
            passage = chance.choice(shared)
            # Whole passages, or parts of them that end anywhere.
            start = chance.choice([0, chance.randrange(len(passage))])
            parts += new(chance.choice([0, 1, 30, 80])) + passage[start : start + chance.choice([1000, 50])]
        texts.append(" ".join(parts))
    texts += [texts[-1]] * 30 + ["la " * 40, "la " * 500, "do re mi " * 30, " ".join(new(300))]
    return texts


def check(docs, texts):
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == len(texts)
    want = brute_force(texts)
    assert all(tuple(r)[1:] == want[r.doc_id] for r in rows)


def test_removed_passages_equal_brute_force(make_documents):
    texts = made_texts()
    check(make_documents(texts), texts)


def test_nothing_is_lost_if_the_sketch_is_full(make_documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "repeated_cells", lambda docs: np.full(1 << 25, 255, np.uint8))
    texts = made_texts()
    check(make_documents(texts), texts)


def test_removed_passages_of_a_table(spark, data_root):
    docs = read_documents(spark, f"{data_root}/odd")
    known = docs.select("doc_id", "text").collect()
    want = sorted(zip((r.doc_id for r in known), brute_force([r.text for r in known])))
    assert sorted((r[0], tuple(r)[1:]) for r in remove_repeated_passages(docs).collect()) == want


def test_sketch_keeps_few_unique_anchors(make_documents):
    chance = random.Random(9)
    texts = [" ".join(f"w{chance.randrange(10**6)}" for _ in range(400)) for _ in range(200)]
    bits = repeated_passages.repeated_cells(make_documents(texts))
    anchors = sum(len(WordHasher().stretches(text).anchors) for text in texts)
    # One anchor to about ten words, and hardly two in a cell.
    assert anchors < 0.12 * 80_000 and np.unpackbits(bits).sum() < 0.01 * anchors


def test_missing_ids_and_empty_table(make_documents):
    passage = " ".join(f"p{i}" for i in range(50))
    rows = remove_repeated_passages(make_documents([passage, passage + " end", "other"], ids=[None, 4, 4])).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in rows) == [(0, 50, ""), (4, 0, "other"), (4, 50, "end")]
    assert remove_repeated_passages(make_documents(["x"]).limit(0)).count() == 0
