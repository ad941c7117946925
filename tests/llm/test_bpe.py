"""Byte-pair encoding against an established tokenizer library, and exact round trips."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from touchline.llm import bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# Texts made up for the test.
ODD_TEXTS = ["", " ", "\n\n  \t x", "a", "it's we'll 'S", "naïve Überprüfung 漢字 😀‍👩", "<|endoftext|> x", "a" * 5000,
             "ab" * 3000 + "?" * 4001, "0123456789" * 400, " " * 3000, "\r\n\x0b\x0c\x1c\x85 z", "\x00�́"]


def library():
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(VOCABULARY),
                             special_tokens={})


def unpacked(ids):
    return list(memoryview(ids).cast("I")) if ids else []


def test_encoder_equals_library():
    encoder, reference = bpe.Encoder(bpe.read_ranks(VOCABULARY)), library()
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices("aab the,.é漢 \n19'", k=rng.randint(1, 300))) for _ in range(500)]
    for text in texts:
        ids = encoder.encode(text)
        assert unpacked(ids) == reference.encode_ordinary(text), text[:40]
        assert encoder.decode_all(pa.array([ids], pa.binary())).to_pylist() == [text.encode()]
    assert list(map(unpacked, encoder.encode_all(pa.array([*texts, None])))) == [*map(reference.encode_ordinary, texts), []]


def test_lower_rank_first_then_leftmost():
    """A vocabulary made up so that merges depend on their order, with a longer token of lower rank."""
    ranks = {bytes([c]): 1000 + c for c in range(256)} | {b"bc": 3, b"ab": 4, b"abc": 2, b"aa": 700, b"aaa": 1}
    encoder = bpe.Encoder(ranks)
    reference = tiktoken.Encoding("test", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    for size in range(1, 60):
        text = "".join(rng.choices("aaabc", k=size))
        assert unpacked(encoder.merge(text.encode())) == reference.encode_ordinary(text), text
    texts = ["".join(rng.choices("aaabc", k=rng.randint(1, 60))) for _ in range(500)]
    together = encoder.merge_together([text.encode() for text in texts])
    assert list(map(unpacked, together)) == list(map(reference.encode_ordinary, texts))


def test_cache_generations(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED", 3)
    encoder, reference = bpe.Encoder(bpe.read_ranks(VOCABULARY)), library()
    text = "qwoe rtyy uiop asdf qwoe zxcv rtyy bnmq " * 4
    assert unpacked(encoder.encode(text)) == reference.encode_ordinary(text)
    monkeypatch.setattr(bpe, "_TOGETHER", 30)
    for _ in range(2):
        assert list(map(unpacked, encoder.encode_all(pa.array([text, "new words", text])))) == [
            reference.encode_ordinary(t) for t in (text, "new words", text)]


def test_long_text_is_split_lazily(monkeypatch):
    encoder = bpe.Encoder(bpe.read_ranks(VOCABULARY))
    text = "some words, and 12 more " * 50
    whole = encoder.encode(text)
    monkeypatch.setattr(bpe, "_LONG_TEXT", 10)
    assert encoder.encode(text) == whole


def test_unknown_ids_are_an_error():
    encoder = bpe.Encoder({bytes([c]): 2 * c for c in range(256)})
    with pytest.raises(ValueError, match="vocabulary"):
        encoder.decode_all(pa.array([(3).to_bytes(4, "little")], pa.binary()))


def test_document_digests(spark, odd):
    got = {r.doc_id: r for r in bpe.document_token_digests(spark, odd, VOCABULARY).collect()}
    docs, reference = spark.read.parquet(f"{odd}/documents.parquet").collect(), library()
    assert len(got) == len({d.doc_id for d in docs})
    for d in docs:
        ids = reference.encode_ordinary(d.text or "")
        assert got[d.doc_id].n_tokens == len(ids)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert got[d.doc_id].ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert got[d.doc_id].decoded_sha256 == hashlib.sha256((d.text or "").encode()).hexdigest()


def test_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", 7), (None, None, 8)], "doc_id long, text string, token_ids int")
    rows = bpe.encode_documents(docs, VOCABULARY).withColumn("array", bpe.unpack_ids(F.col("token_ids"))).collect()
    assert [(r.doc_id, r.text, list(r.array)) for r in rows] == [(1, "a b", library().encode_ordinary("a b")),
                                                                (None, None, [])]
    assert bpe.encode_documents(docs.limit(0), VOCABULARY).count() == 0


def test_encoded_rows_are_passed_on_in_parts():
    encoder = bpe.Encoder(bpe.read_ranks(VOCABULARY))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": [" a" * 1_500_000, " b" * 1_500_000, None, " c"]})
    parts = list(bpe._encode_batches(iter([batch]), encoder, "text", "ids", ["doc_id", "text", "ids"]))
    assert [part["doc_id"].to_pylist() for part in parts] == [[1], [2], [3, 4]]
    assert [len(ids) // 4 for part in parts for ids in part["ids"].to_pylist()] == [1_500_000, 1_500_000, 0, 1]
