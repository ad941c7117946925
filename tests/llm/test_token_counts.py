"""Token counts against the tokenizer library itself."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from touchline.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Texts made up for the test.
ODD_TEXTS = [None, "", " ", "  ", "   a", "a ", "a  ", "a  b", "<s> x </s><unk>", "a▁b", "▁", "▁ ▁a ▁",
             "x\ny\t z\r\n", "\x00a b\x00", "<0x0A> 漢字 😀‍👩 ﬁ ½", "a" * 5000, " " * 3000, "ab " * 3000, "é" * 700 + " é",
             "the the the the the"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_counts_equal_library(spark, library):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("aab the,.é漢 \n▁ 19'", k=rng.randint(1, 300))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(docs, MODEL).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_counts_do_not_depend_on_the_tables(library, monkeypatch):
    """With room for two words the cache starts afresh again and again."""
    monkeypatch.setattr(token_counts, "_REMEMBERED", 2)
    cache = token_counts.LengthCache(MODEL)
    words = ["one", "two", "threefold", "one", " two", "fourfold"]
    for _ in range(3):
        assert cache.lengths([w.encode() for w in words]) == [len(library.encode(w)) for w in words]


def test_first_of_two_words_in_a_slot_stays():
    words = [f"w{i}".encode() for i in range(300_000)]
    table = token_counts.make_table(words, MODEL)
    data, starts, ends, _ = token_counts.pre_tokens(pa.array([b" ".join(words)], pa.binary()))
    found = table.find(token_counts.span_hashes(data, starts, ends))
    assert found[0] == 2 and 0 < (found == 0).sum() < len(words)


def test_documents(spark, odd, library):
    got = {r.doc_id: r for r in token_counts.document_token_counts(spark, odd, MODEL, limit=300).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    assert len(got) == len({d.doc_id for d in docs})
    for d in docs:
        size = len(library.encode(d.text or ""))
        assert got[d.doc_id][1:] == (len((d.text or "").encode()), size, size > 300)


def test_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, "y")], "doc_id long, text string, n_tokens string")
    assert sorted(token_counts.with_token_counts(docs, MODEL).collect(), key=str) == [(1, "a b", 2), (None, None, 0)]
    assert token_counts.with_token_counts(docs.limit(0), MODEL).count() == 0
