"""Neighbours against brute force."""

import numpy as np
import pytest

from touchline.llm import hashing as h


def brute_force(ids, vectors, queries, k):
    out = {}
    for i in queries:
        scores = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[ids[i]] = [(int(ids[j]), scores[j]) for j in order]
    return out


def recall(got, want):
    return np.mean([len({v for v, _ in got[q]} & {v for v, _ in w}) / len(w) for q, w in want.items()])


def collect(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(h, "INDEX_BLOCK", 700)
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").toPandas()
    good = table[[v is not None and np.isfinite(np.array(v, float)).all() and np.any(v) for v in table["embedding"]]]
    ids, vectors = good["vec_id"].to_numpy(), np.stack(good["embedding"]).astype(float)
    want = brute_force(ids, vectors, np.flatnonzero(ids % 20 == 0), 20)
    got = collect(h.embedding_neighbours(spark, f"{data_root}/{folder}"))
    assert got.keys() == want.keys() and recall(got, want) >= 0.9
    for q in want:
        assert len(got[q]) == 20 and got[q][0][1] == pytest.approx(want[q][0][1], abs=0.2)


def test_lengths_differ_and_vectors_repeat(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 12)) * rng.uniform(0.2, 5, size=(300, 1))
    vectors[100:200] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] + [1.0] * 11), (904, [1.0]), (905, [])]
    frame = spark.createDataFrame(rows + bad, "id long, vector array<double>")
    got = collect(h.nearest_neighbours(frame, frame, 20))
    want = brute_force(np.arange(300), vectors, range(300), 20)
    assert got.keys() == want.keys() and recall(got, want) >= 0.9
    for near in got.values():
        assert near == sorted(near, key=lambda pair: (-pair[1], pair[0]))


def test_repeated_rows_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    frame = spark.createDataFrame(rows + rows[2:5] + [(8, [-9.0, 1.0])], "id long, vector array<double>")
    got = collect(h.nearest_neighbours(frame, frame, 3))
    assert [v for v, _ in got[1]] == [7, 6, 5] and [v for v, _ in got[8]] == [1, 2, 3] and len(got) == 8


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0])], "id long, vector array<float>")
    assert [v for v, _ in collect(h.nearest_neighbours(frame, frame))[2]] == [1, 3]
    assert collect(h.nearest_neighbours(frame.limit(1), frame.limit(1))) == {}
    assert h.nearest_neighbours(frame.limit(0), frame).count() == 0


def test_probing_finds_every_code_within_the_radius():
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 1 << 16, (500, 8)).astype(np.uint16)
    tables = h.CodeTables(codes)
    for radius in (0, 5, 7, 8, 9, 45, 55, 67):
        near = codes[3].copy()
        near[:3] ^= 5
        apart = h._ONES[codes ^ near].sum(axis=1, dtype=int)
        assert tables.within(near, radius).tolist() == np.flatnonzero(apart <= radius).tolist()
