"""Targets against a plain water-filling, and what the selection takes."""

import re

import pytest

from touchline.llm import mixing


def plain_targets(sizes, weights, epochs):
    """sizes: by source, null as None."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left, share = total - sum(capped.values()), sum(weight[s] for s in free)
        targets = capped | {s: left * weight[s] / share for s in free}
        over = [s for s in free if targets[s] > epochs * sizes[s]]
        if not over:
            return targets
        capped |= {s: epochs * sizes[s] for s in over}


@pytest.fixture(scope="module")
def rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source").collect()
    small = [(10_000 + i, "w " * (i % 7), s) for i, s in enumerate(["", "Z", "é", "😀", "a", "a", None, None] * 4)]
    return [tuple(r) for r in docs] + small


def test_mix(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes = {}
    for r in rows:
        sizes[r[2]] = sizes.get(r[2], 0) + words[r[0]]
    targets, taken = plain_targets(sizes, (1, 2, 3), 3), dict.fromkeys(sizes, 0)
    assert len(got) == len(rows)
    for r in got:
        assert r["size"] == words[r.doc_id] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
    for source in sizes:
        largest = max(words[r[0]] for r in rows if r[2] == source)
        assert abs(taken[source] - targets[source]) <= largest / 2 + 1e-6, source
    again = mixing.mix_sources(docs.repartition(5)).select("doc_id", "mix.copies").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.copies) for r in got}


def test_repeated_rows_and_columns(spark, rows):
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows],
                                 "doc_id long, text string, source string, mix int, copy int, plan int, _plan int")
    mixed = mixing.mix_sources(docs)
    copies = {r[0]: r[-1].copies for r in mixed.select("doc_id", mixed.columns[-1]).collect()}
    repeated = mixing.repeat_documents(docs)
    assert repeated.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()}
    assert counts == {k: v for k, v in copies.items() if v}


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert {r.mix.copies for r in mixing.mix_sources(docs).collect()} == {0}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
