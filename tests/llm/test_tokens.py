"""Packing, token counts and byte-level coding, against the tokenizer libraries themselves."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import byte_codec, packing, token_counts
from marquee.llm.corpus import read_documents, tokenizer_file
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def library_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("head_size", [0, 5, 1 << 18])
def test_token_counts_equal_the_library(odd_documents, tokenizer, head_size):
    rows = token_counts.count_tokens(odd_documents, tokenizer_file("byte_bpe_50k.json"), head_size).collect()
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows}
    assert len(rows) == len(ODD_TEXTS)
    assert got == {i: (len((t or "").encode()), len(library_ids(tokenizer, t))) for i, t in enumerate(ODD_TEXTS)}


def test_token_counts_of_a_table(spark, data_root, tokenizer):
    docs = read_documents(spark, f"{data_root}/odd")
    got = sorted((r.doc_id, r.n_tokens) for r in token_counts.document_token_counts(spark, f"{data_root}/odd").collect())
    assert got == sorted((r.doc_id, len(library_ids(tokenizer, r.text))) for r in docs.collect())


def test_packing_is_gapless_and_complete(odd_documents, tokenizer):
    pieces = packing.pack(odd_documents, tokenizer_file("byte_bpe_50k.tiktoken"), window=64)
    rows = pieces.collect()
    for doc_id, text in enumerate(ODD_TEXTS):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*library_ids(tokenizer, text), 0]
        assert {r.doc_tokens for r in own} == {len(ids)}
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert sorted(filled) == list(range(len(filled)))
    assert all(filled[s] == 64 for s in range(len(filled) - 1))
    whole = {r.sequence_id: r for r in packing.sequences(pieces, 64).collect()}
    assert {s: r.n_tokens for s, r in whole.items()} == filled
    assert all(sum(len(i) for i in r.ids) == 4 * r.n_tokens for r in whole.values())


def test_packed_documents_carry_checksums(spark, data_root, tokenizer):
    rows = packing.packed_documents(spark, f"{data_root}/sf0.001").collect()
    texts = {r.doc_id: r.text for r in read_documents(spark, f"{data_root}/sf0.001").collect()}
    for r in rows[:50]:
        ids = [*library_ids(tokenizer, texts[r.doc_id]), 0][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("chunk", [3, 16, 1000, byte_codec.CHUNK_CHARS])
def test_coding_in_chunks_equals_coding_at_once(spark, odd_documents, chunk):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    whole = byte_codec.load_encoding(ranks, byte_codec.SPLIT_PATTERN)
    encoded = byte_codec.encode(odd_documents, ranks, chunk_chars=chunk)
    rows = encoded.withColumn("back", byte_codec.decode(spark, ranks)("ids")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        text = ODD_TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(r.back).decode() == text


@pytest.mark.parametrize("special", [(), packing.SPECIAL])
def test_runs_of_blanks_encoded_apart_give_the_same_ids(special):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    whole = byte_codec.load_encoding(ranks, byte_codec.SPLIT_PATTERN, special)
    for text in [*filter(None, ODD_TEXTS), "a    b", "    ", " \n\n  x   ", "a   <|endoftext|>    b", "\u3000\u3000\t\t c \x1c\x1c\x1c d"]:
        ids = byte_codec.text_ids(text, ranks, byte_codec.SPLIT_PATTERN, special, long_run=2)
        assert ids.tolist() == whole.encode(text, allowed_special="all", disallowed_special=())


def test_millions_of_blanks(make_documents):
    text = "a" + " " * 2_000_000 + "b" + "\n" * 1_500_000
    docs, ranks = make_documents([text]), tokenizer_file("byte_bpe_50k.tiktoken")
    (row,) = byte_codec.encode(docs, ranks).collect()
    assert b"".join(map(byte_codec.bytes_by_id(ranks).__getitem__, np.frombuffer(row.ids, "<u4").tolist())) == text.encode()
    n_tokens = len(row.ids) // 4
    assert packing.pack(docs, ranks).agg(F.sum("length")).first()[0] == n_tokens + 1
    (counted,) = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert counted.n_tokens == n_tokens


def test_empty_table(spark, odd_documents):
    none = odd_documents.where(F.lit(False))
    assert packing.pack(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert byte_codec.encode(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
