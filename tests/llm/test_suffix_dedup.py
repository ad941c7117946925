"""Removed bytes against a count of all windows."""

import random
from collections import Counter

import pytest

from touchline.llm import suffix_dedup as d


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(t)))
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), spans))
    return out


def quoting_texts():
    """Texts made up so that passages, halves and edited copies of one another occur in several places."""
    rng = random.Random(9)
    words = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}é" for _ in range(n))
    passages = [words(n) for n in (20, 25, 60, 90, 200)]
    texts = [None, "", "x", "a" * 900, "ab" * 300, passages[3], passages[3]]
    for _ in range(60):
        parts = [words(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            begin = rng.choice([0, 0, rng.randint(0, len(passage) // 2)])
            parts += [passage[begin:begin + rng.choice([10_000, rng.randint(100, 500)])], words(rng.randint(0, 40))]
        texts.append("".join(parts))
    texts += [texts[20][:300] + "!" + texts[20][300:], texts[20]]
    return texts


@pytest.mark.parametrize(("length", "many"), [(100, 256), (100, 2), (400, 256)])
def test_equals_brute_force(spark, monkeypatch, length, many):
    monkeypatch.setattr(d, "MANY_CONTEXTS", many)
    monkeypatch.setattr(d, "_SEGMENT", 3000)
    texts = quoting_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in d.remove_repeats(docs, length=length).collect()}
    want = dict(enumerate(brute_force(texts, length)))
    assert sum(w[1] > 0 for w in want.values()) > 10
    assert {k: (got[k][1:], w[1:]) for k, w in want.items() if got[k] != w} == {}


def test_documents(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").limit(250).collect()
    docs = spark.createDataFrame([(r.doc_id, r.text) for r in rows], "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in d.remove_repeats(docs).collect()}
    assert got == dict(zip([r.doc_id for r in rows], brute_force([r.text for r in rows], 400)))


def test_sorting():
    rng = random.Random(2)
    strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 30))) * rng.randint(1, 4) for _ in range(400)]
    strings += [b"a" * 100 + s for s in strings]
    for shallow in (0, 8, 64):
        assert [strings[i] for i in d.deep_shallow_order(strings, shallow)] == sorted(strings)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in d.remove_repeats(docs).collect()) == [0, len(text), len(text)]
    assert d.remove_repeats(docs.limit(0)).count() == 0
