"""Groups of near-duplicates against all pairs compared by brute force."""

import random

import pytest

from marquee.llm import near_duplicates
from marquee.llm.corpus import read_documents
from tests.llm.conftest import ODD_TEXTS


def brute_force(texts, percent):
    sets = {}
    for doc_id, text in texts:
        words = tuple((text or "").encode().lower().split())
        sets[doc_id] = {words[i : i + 5] for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (small + large - common):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def copies(chance, words, edits):
    changed = list(words)
    for place in chance.sample(range(len(words)), edits):
        changed[place] = f"new{chance.randrange(10**6)}"
    return " ".join(changed)


@pytest.fixture(scope="module")
def texts():
    """Made up: groups of copies with more and more edited words, and short texts."""
    chance = random.Random(11)
    made = list(ODD_TEXTS)
    for length in (12, 60, 150, 400):
        words = [f"w{chance.randrange(3000)}" for _ in range(length)]
        made += [copies(chance, words, chance.randrange(1 + length // 30)) for _ in range(40)]
    made += ["a b c", "A B C", "a b c d", "a b c d e", "a b c d e f"]
    chance.shuffle(made)
    return made


@pytest.mark.parametrize("paired", [near_duplicates.PAIRED_MEMBERS, 0])
def test_groups_equal_brute_force(make_documents, texts, monkeypatch, paired):
    monkeypatch.setattr(near_duplicates, "PAIRED_MEMBERS", paired)
    rows = near_duplicates.near_duplicate_groups(make_documents(texts), percent=85).collect()
    want = brute_force(list(enumerate(texts)), 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_texts_of_one_form_are_not_paired(make_documents, monkeypatch):
    """Made-up pages with one long form and contents of their own, some of them nearly the same."""
    chance = random.Random(4)
    form = [f"f{i}" for i in range(160)]
    contents = [[f"c{chance.randrange(10**6)}" for _ in range(36)] for _ in range(400)]
    pages = [" ".join([*form, *c]) for c in contents] + [" ".join([*form, *c[:-2], "x", "y"]) for c in contents[::10]]
    compared = []
    confirm = near_duplicates.confirmed
    monkeypatch.setattr(near_duplicates, "confirmed", lambda pairs, *rest: (compared.append(pairs.distinct().count()), confirm(pairs, *rest))[1])
    rows = near_duplicates.near_duplicate_groups(make_documents(pages), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(list(enumerate(pages)), 85)
    assert sum(not r.kept for r in rows) == 40 and sum(compared) < 5 * len(pages)


def test_groups_of_a_table(spark, data_root):
    docs = [(r.doc_id, r.text) for r in read_documents(spark, f"{data_root}/odd").collect()]
    rows = near_duplicates.document_components(spark, f"{data_root}/odd").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs, 85)


def test_repeated_and_missing_ids(make_documents):
    docs = make_documents(["a b c d e f"] * 4 + ["other words stand here"], ids=[None, 5, 5, 9, None])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.component_id or 0, r.kept) for r in rows) == [(0, True), (5, False), (5, False), (5, False), (5, True)]


def test_empty_table(make_documents):
    assert near_duplicates.near_duplicate_groups(make_documents(["x"]).limit(0)).count() == 0
