"""The byte network: its gradients, its accuracy on held-out documents, and odd texts."""

import numpy as np
import pytest

from marquee.llm import language_id
from marquee.llm.corpus import read_documents
from tests.llm.conftest import ODD_TEXTS


def test_gradients_equal_differences():
    network = language_id.ByteNetwork(["a", "b", "c"]).initialise()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words, labels = [b"abca", b"b", b"cabba"], np.array([0, 2, 1])
    codes, lengths = language_id.padded(words)
    inside = (np.arange(codes.shape[1]) < lengths[:, None]).astype(np.float64)

    def loss():
        found = network.probabilities(codes, inside)[0]
        return -(np.log(found[np.arange(3), :, labels]) * inside).sum() / inside.sum()

    slopes = network.gradients(words, labels)
    for name, place in [("xf", (97, 3)), ("xb", (98, 20)), ("hf", (2, 40)), ("hb", (5, 7)), ("out", (4, 1)), ("bias", (2,))]:
        before = network.weights[name][place]
        network.weights[name][place] = before + 1e-3
        above = loss()
        network.weights[name][place] = before - 1e-3
        below = loss()
        network.weights[name][place] = before
        assert slopes[name][place] == pytest.approx((above - below) / 2e-3, rel=2e-2, abs=2e-5)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    true = {r.doc_id: r.lang for r in read_documents(spark, folder).collect()}
    rows = [r for r in language_id.document_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == true[r.doc_id] for r in rows) > 0.95 * len(rows) > 100
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_no_labels(spark, odd_documents):
    network = language_id.ByteNetwork(["en", "fr"]).initialise()
    got = {r.doc_id: r.lang_pred for r in language_id.detect_languages(odd_documents, network).collect()}
    assert len(got) == len(ODD_TEXTS)
    assert {i for i, lang in got.items() if lang == "und"} == {0, 1, 2, 3}
    kept = language_id.keep_known_languages(odd_documents, network)
    assert kept.columns == odd_documents.columns and kept.count() == len(ODD_TEXTS) - 4
    nothing = language_id.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language_id.detect_languages(odd_documents, nothing).collect()} == {"und"}
