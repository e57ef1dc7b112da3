"""The language model: a proper distribution, better than single words on held-out texts, exact counts."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from marquee.llm import pitman_yor as py
from marquee.llm.corpus import read_documents


def test_seatings_count_partitions():
    """With discount 0 they are the Stirling numbers of the first kind: permutations by cycles."""

    def cycles(p):
        seen, n = set(), 0
        for i in range(len(p)):
            n += i not in seen
            while i not in seen:
                seen.add(i)
                i = p[i]
        return n

    counted = Counter(cycles(p) for p in permutations(range(5)))
    assert np.exp(py.log_seatings(0.0)[5, 1:6]).round() == pytest.approx([counted[t] for t in range(1, 6)])


def test_predictions_sum_to_one_and_follow_contexts():
    chance = np.random.default_rng(1)
    counts = chance.poisson(np.outer([5, 1, 0], chance.random(40) * 8)).astype(np.int64)
    counts[1, 7] = 3000
    served = py.average_predictions(counts)
    assert served.sum(axis=1) == pytest.approx(np.ones(3))
    assert served[1].argmax() == 7 and served[0, 7] < 0.2


@pytest.mark.parametrize("head_size", [50, py.HEAD_SIZE])
def test_scores(spark, data_root, head_size):
    docs = read_documents(spark, f"{data_root}/odd")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    train = docs.where("doc_id % 5 <> 1")
    model, lexicon = py.train(train, head_size)
    counts = Counter(w for r in train.collect() for w in py.tokens(r.text or ""))
    total = sum(counts.values())
    assert (model.total, model.distinct) == (total, len(counts))
    rows = py.score(docs, model, lexicon).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = py.tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.base_score == pytest.approx(base)
    apart = [r for r in rows if r.doc_id % 5 == 1]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)
    everything = sum(py.perplexity(r.score, r.n_tokens) < py.perplexity(r.base_score, r.n_tokens) for r in apart)
    assert everything > 0.8 * len(apart)


def test_nothing_to_learn_from(odd_documents):
    model, lexicon = py.train(odd_documents.limit(0))
    rows = py.score(odd_documents, model, lexicon).collect()
    assert all(r.n_known == 0 and r.score <= 0 and math.isfinite(r.score) for r in rows)


@pytest.mark.parametrize("head_size, head_pairs", [(0, 0), (3, 4), (100, 100)])
def test_every_word_is_a_context(make_documents, head_size, head_pairs):
    """Scores equal those of a table with all pairs of words, however few of them are kept in memory."""
    texts = ["a b a b c", "b c d", None, "a b", "d d d d e", "a b " * 40, *(f"w{i} v{i} a" for i in range(50))]
    split = [py.tokens(text or "") for text in texts]
    places = {word: i for i, word in enumerate(sorted({word for words in split for word in words}))}
    counts = np.zeros((len(places) + 1, len(places) + 1), np.int64)
    for words in split:
        for context, word in zip([py.END, *words], words):
            counts[places[context], places[word]] += 1
    served = np.log10(py.average_predictions(counts))
    model, facts = py.train(make_documents(texts), head_size, head_pairs)
    asked = ["w7 v7 a b", "w7 v8 never seen a", "", "b a b a d e"]
    scores = {r.doc_id: r.score for r in py.score(make_documents(asked), model, facts).collect()}
    for i, text in enumerate(asked):
        numbers = [places.get(word, len(places)) for word in [py.END, *py.tokens(text)]]
        assert scores[i] == pytest.approx(sum(served[u, w] for u, w in zip(numbers, numbers[1:])))
