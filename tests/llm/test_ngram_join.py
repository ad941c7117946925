"""Components against all pairs, compared one by one."""

import random
import re

import numpy as np
import pytest

from touchline.llm import ngram_join as n
from touchline.llm.components import connected_components


def shingles(text, length):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def brute_force(rows, length, percent):
    sets = {k: shingles(t, length) for k, t in rows}
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted(k for k in sets if sets[k])
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= percent * large and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {k: (len(s), root(k)) for k, s in sets.items()}


def edited_texts(seed):
    """Chains of edited copies of invented texts, from a few words to a few thousand."""
    rng = random.Random(seed)
    rows = []
    for size in [1, 2, 3, 9, 11, 12, 14, 20, 22, 25, 40, 60, 90, 130, 300, 700, 3000] * 3:
        words = [f"w{rng.randint(0, 4000)}" for _ in range(size)]
        for _ in range(6):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice([0, 1, 1, max(1, size // 60), max(1, size // 30)])):
                at = rng.randrange(len(words) + 1)
                words[at:at + rng.randint(0, 1)] = [f"x{rng.randint(0, 99)}"] * rng.randint(0, 1)
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, odd, length, percent):
    own = [(k + 100_000, t) for k, t in edited_texts(length)] + [(-1, None), (-2, ""), (-3, " \n"), (-4, "A"), (-5, "a ")]
    rows = own + [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in n.group_similar(docs, length, percent).collect()}
    want = brute_force(rows, length, percent)
    assert {k: (got[k], w) for k, w in want.items() if got[k] != w} == {}


def test_large_clusters_are_split(spark, monkeypatch):
    monkeypatch.setattr(n, "TILE_SHINGLES", 500)
    rows = [(i, " ".join(f"w{k}" for k in range(100) if k != i)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in n.group_similar(docs, 3, 90).collect()} == {0}


def test_tree_loses_no_pair():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 6, (700, 8))
    sizes = counts.sum(axis=1)
    tree = n.CountTree(counts, sizes)
    for i in range(0, 700, 7):
        overlap = np.minimum(counts, counts[i]).sum(axis=1)
        near = np.flatnonzero(180 * overlap >= 80 * (sizes + sizes[i]))
        assert sorted(tree.search(counts[i], sizes[i], 80)) == near.tolist()


def test_keep_one_of_each(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(2, text, 0), (1, text + " x", 0), (1, text + " x", 0), (None, text, 1), (3, None, 2), (4, "", 3), (5, "b", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = n.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.component_id, r.doc_id or -1) for r in kept.collect()) == [(0, 1), (1, -1), (2, 3), (3, 4), (4, 5)]
    assert n.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 50)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 1 for i in range(1, 50)}
