"""Language of texts by a bidirectional gated recurrent network over bytes.

The network reads a word byte by byte in both directions and gives every position a probability for each
language; a document's probabilities are the means over all positions of all its words. As its state
starts anew at each word, the positions of a word met before need not be read again. It is trained here
with numpy, by backpropagation through time, on the words of a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import lowest_hashes, read_documents, spare_name

UNKNOWN = "und"
# Labelled documents the network is trained on, picked by a hash of their id.
SAMPLE_DOCUMENTS = 3000
UNITS, STEPS, BATCH, RATE = 16, 1200, 256, 0.01
# Longer words are read in parts of so many bytes.
PART_BYTES = 32
REMEMBERED_WORDS = 500_000
LETTERS = re.compile(r"[^\W\d_]+")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words, one row each and filled up with zeros, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max())
    codes = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    return codes, lengths


@dataclass
class ByteNetwork:
    """Weights of both directions and of the output, and the languages it tells apart."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def initialise(self, seed: int = 1) -> ByteNetwork:
        random = np.random.default_rng(seed)
        for way in "fb":
            self.weights[f"x{way}"] = random.normal(0, 0.3, (256, 3 * UNITS)).astype(np.float32)
            self.weights[f"h{way}"] = random.normal(0, 0.25, (UNITS, 3 * UNITS)).astype(np.float32)
        self.weights["out"] = random.normal(0, 0.2, (2 * UNITS, len(self.languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(self.languages), np.float32)
        return self

    def _run(self, codes: np.ndarray, inside: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """States of one direction at every position; beyond a word's end the state stays as it was."""
        n, width = codes.shape
        x, h = self.weights[f"x{way}"], self.weights[f"h{way}"]
        state, states, trace = np.zeros((n, UNITS), np.float32), np.zeros((n, width, UNITS), np.float32), []
        for t in range(width) if way == "f" else reversed(range(width)):
            given, fed = x[codes[:, t]], state @ h
            gates = sigmoid(given[:, : 2 * UNITS] + fed[:, : 2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS :] + reset * fed[:, 2 * UNITS :])
            moved = inside[:, t, None] * update
            if keep:
                trace.append((t, state, fed[:, 2 * UNITS :], update, reset, new))
            state = state + moved * (new - state)
            states[:, t] = state
        return states, trace

    def probabilities(self, codes: np.ndarray, inside: np.ndarray, keep: bool = False):
        forward, forward_trace = self._run(codes, inside, "f", keep)
        backward, backward_trace = self._run(codes, inside, "b", keep)
        both = np.concatenate([forward, backward], axis=2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), both, {"f": forward_trace, "b": backward_trace}

    def gradients(self, words: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions."""
        codes, lengths = padded(words)
        inside = (np.arange(codes.shape[1]) < lengths[:, None]).astype(np.float32)
        found, both, traces = self.probabilities(codes, inside, keep=True)
        error = found.copy()
        error[np.arange(len(words)), :, labels] -= 1
        error *= inside[:, :, None] / inside.sum()
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        slopes["out"] = np.einsum("ntu,ntl->ul", both, error)
        slopes["bias"] = error.sum(axis=(0, 1))
        at_states = error @ self.weights["out"].T
        for way, part in (("f", slice(0, UNITS)), ("b", slice(UNITS, None))):
            h, later = self.weights[f"h{way}"], np.zeros((len(words), UNITS), np.float32)
            for t, state, fed, update, reset, new in reversed(traces[way]):
                total = later + at_states[:, t, part]
                here = inside[:, t, None]
                to_new = total * here * update * (1 - new**2)
                to_update = total * here * (new - state) * update * (1 - update)
                to_reset = to_new * fed * reset * (1 - reset)
                to_given = np.concatenate([to_update, to_reset, to_new], axis=1)
                to_fed = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                np.add.at(slopes[f"x{way}"], codes[:, t], to_given)
                slopes[f"h{way}"] += state.T @ to_fed
                later = total * (1 - here * update) + to_fed @ h.T
        return slopes

    def train(self, words: list[bytes], labels: np.ndarray, weights: np.ndarray, steps: int = STEPS) -> ByteNetwork:
        """Adam on batches of words drawn by ``weights``, each language as often as any other."""
        random = np.random.default_rng(2)
        share = weights / np.bincount(labels, weights, len(self.languages))[labels] / len(np.unique(labels))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        drawn = random.choice(len(words), (steps, BATCH), p=share)
        for step, batch in enumerate(drawn, 1):
            rate = RATE * (1 - step / (steps + 1))
            for k, slope in self.gradients([words[i] for i in batch], labels[batch]).items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
        return self

    def word_sums(self, words: list[str]) -> np.ndarray:
        """For each word, the probabilities of its positions summed, then their number; zeros without letters."""
        sums = np.zeros((len(words), len(self.languages) + 1), np.float32)
        if not self.languages:
            return sums
        parts = [(i, part) for i, word in enumerate(words) if any(map(str.isalpha, word)) for part in word_parts(word)]
        parts.sort(key=lambda x: len(x[1]))
        for at in range(0, len(parts), 4096):
            owners, texts = zip(*parts[at : at + 4096])
            codes, lengths = padded(list(texts))
            inside = (np.arange(codes.shape[1]) < lengths[:, None]).astype(np.float32)
            found = np.einsum("ntl,nt->nl", self.probabilities(codes, inside)[0], inside)
            np.add.at(sums, np.array(owners), np.column_stack([found, lengths]))
        return sums


def word_parts(word: str) -> list[bytes]:
    raw = word.encode()
    return [raw[i : i + PART_BYTES] for i in range(0, len(raw), PART_BYTES)]


def fit(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ByteNetwork:
    """Train on ``text`` and ``lang`` of up to ``sample_documents`` rows; without any, no language is known."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = lowest_hashes(known, sample_documents, "doc_id", "lang").select("text", "lang")
    counts: Counter[tuple[bytes, str]] = Counter()
    for row in sample.toLocalIterator():
        for word, n in Counter(LETTERS.findall(row.text.lower())).items():
            for part in word_parts(word):
                counts[part, row.lang] += n
    languages = sorted({lang for _, lang in counts})
    network = ByteNetwork(languages)
    if languages:
        pairs = sorted(counts)
        labels = np.array([languages.index(lang) for _, lang in pairs])
        # Frequent words count less than in proportion, so rare ones are learned too.
        network.initialise().train([word for word, _ in pairs], labels, np.array([counts[p] for p in pairs]) ** 0.75)
    return network


class LanguageReader:
    """Probabilities of texts, remembering the sums of words met before."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.places: dict[str, int] = {}
        self.sums = np.zeros((0, len(network.languages) + 1), np.float32)

    def read(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        cut = [LETTERS.findall((text or "").lower()) for text in texts]
        if len(self.places) > REMEMBERED_WORDS:
            self.places, self.sums = {}, self.sums[:0]
        new = list(set().union(*cut).difference(self.places))
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.sums = np.concatenate([self.sums, self.network.word_sums(new)])
        for words in cut:
            places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
            total = self.sums[places].sum(axis=0, dtype=np.float64)
            if not self.network.languages or not total[-1]:
                yield UNKNOWN, 0.0
            else:
                best = int(total[:-1].argmax())
                yield self.network.languages[best], min(1.0, float(total[best] / total[-1]))


def detector(spark: SparkSession, network: ByteNetwork):
    """A column function from texts to a struct of ``lang`` and ``score``."""
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double")
    def detect(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = LanguageReader(shared.value)
        for batch in texts:
            found: list[tuple[str, float]] = []
            for at in range(0, len(batch), 1000):
                found += reader.read(list(batch[at : at + 1000]))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return detect


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models don't learn from; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def detect_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    Texts that are null or have no letter are ``und`` with score 0. Repeated rows stay repeated.
    """
    found = docs.select("doc_id", detector(docs.sparkSession, network)("text").alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_known_languages(docs: DataFrame, network: ByteNetwork, least_score: float = 0.4) -> DataFrame:
    """Rows of ``docs``, all columns, whose language is told with at least ``least_score``."""
    name = spare_name(docs, "detected")
    found = docs.withColumn(name, detector(docs.sparkSession, network)("text"))
    return found.where((F.col(name)["lang"] != UNKNOWN) & (F.col(name)["score"] >= least_score)).drop(name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, told by a network that three quarters of them may train."""
    docs = read_documents(spark, tables_dir)
    apart = held_out(F.col("doc_id"), 4, 2)
    found = detect_languages(docs, fit(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
