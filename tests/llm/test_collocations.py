"""Phrases of each language against a plain count of all phrases."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from touchline.llm import collocations

SCHEMA = "lang string, text string, w1 long, word string"


def plain(rows, least, covered=80, top=2000):
    totals, counts = Counter(), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = set()
    for (lang, *words), a in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i:i + size])
                if 100 * a >= covered * found[part]:
                    inside.add(part)
    rows = []
    for phrase in found.keys() - inside:
        (lang, *words), a = phrase, found[phrase]
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, ranks = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


@pytest.fixture(scope="module")
def texts():
    """Random words with a few fixed phrases, made up for the test."""
    rng = random.Random(11)
    pieces = ["new York city", "of the", "naïve É é", "a b c d e", "x", "\x01 odd", "Zed"]
    rows = [(rng.choice(["en", "de", None, "und", ""]),
             "".join(rng.choice(pieces) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randint(0, 60))))
            for _ in range(200)]
    return rows + [("en", None), ("fr", ""), ("en", "of the " * 500), ("en", "of the new york city, " * 300)] + rows[:20]


def test_equals_plain_counts(spark, texts):
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], SCHEMA).repartition(3)
    assert rows_of(collocations.collocations(docs, least=30, top=6)) == sorted(plain(texts, 30, top=6))
    # Phrases lie across the edges of many small batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert rows_of(collocations.collocations(docs, least=5)) == sorted(plain(texts, 5))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_cutting_texts_keeps_pieces(texts, monkeypatch):
    def words(size):
        monkeypatch.setattr(collocations, "_SLICE", size)
        batch = pa.record_batch({"lang": pa.array([(lang or "und").encode() for lang, _ in texts], pa.binary()),
                                 "text": pa.array([(text or "").encode() for _, text in texts], pa.binary())})
        return [(langs[int(owner)].as_py(), data[a:b].tobytes(), int(word), bool(more))
                for langs, data, starts, ends, owners, found, joined in collocations._parts(batch)
                for a, b, owner, word, more in zip(starts, ends, owners, found, joined)]

    assert words(50) == words(1 << 20)


def test_exact_beyond_64_bits(spark):
    a = 9_000_000_000_000_000
    score = f"{collocations._times('n', 2_000_000)} div (n + n + 1)"
    assert spark.range(1).selectExpr(f"{a}L AS n").selectExpr(score).first()[0] == 2_000_000 * a // (2 * a + 1)


def test_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text")
    got = rows_of(collocations.document_collocations(spark, odd))
    assert got and got == sorted(plain([tuple(r) for r in docs.collect()], 30))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
