"""Counts and the base score against a plain recount; the class model on held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import classlm as c


@pytest.mark.parametrize("frequent", [100_000, 300])
def test_scores(spark, odd, monkeypatch, frequent):
    monkeypatch.setattr(c, "FREQUENT", frequent)
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [0] for r in
             spark.read.parquet(f"{odd}/documents.parquet").collect()}
    held = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k in texts}
    counts = Counter(t for k, words in texts.items() if not held[k] for t in words)
    total = sum(counts.values())
    spread = math.log10(total + 0.5 * (len(counts) + 1))
    got = c.document_scores(spark, odd).collect()
    assert len(got) == len(texts)
    for r in got:
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - spread for w in words))
    unseen = [r for r in got if r.held_out]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    print("log10 gain per held-out token", gain)
    assert gain > 0.1


def test_class_model_against_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(c, "FREQUENT", 6)
    monkeypatch.setattr(c, "SEED_WORDS", 4)
    learned = []
    learn = c.learn_classes
    monkeypatch.setattr(c, "learn_classes", lambda *args: learned.append(learn(*args)) or learned[0])
    rng = np.random.default_rng(5)
    names = [f"w{i}" for i in range(40)]
    texts = [" ".join(names[min(39, int(x))] for x in rng.exponential(7, rng.integers(0, 30))) for _ in range(60)]
    texts += ["never seen w0 before w1", "", "W0 w0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in c.score_documents(docs, F.col("doc_id") >= 50).collect()}

    frequent, words, _ = learned[0]
    hashes = lambda text: [int(h) for h in c.tokens(c.pa.array([text.encode()]))[0].view(np.int64)]
    classes = {r.key: r["class"] for r in words.collect()}
    classes.update(zip(frequent.words.view(np.int64).tolist(), frequent.classes.tolist()))
    near = set(frequent.words.view(np.int64).tolist()) - {int(c.END)}
    assert len(near) == 6 and len(classes) > 30 and {classes[w] for w in classes} == {*range(frequent.size), frequent.size}
    train = [hashes(t) for t in texts[:50]]
    count = Counter(w for t in train for w in t)
    once = [w for w in count if count[w] == 1]
    contexts = lambda t: ["start"] + [classes[w] if w in near else "other" for w in t[:-1]]
    steps = Counter((classes[w], b) for t in train for w, b in zip(t, contexts(t)))
    steps.update(("unseen", b) for t in train for w, b in zip(t, contexts(t)) if w in once)
    kinds = [*range(frequent.size + 1), "unseen"]
    for i, text in enumerate(texts):
        want, t = 0.0, hashes(text)
        for w, b in zip(t, contexts(t)):
            kind = classes.get(w, "unseen")
            share = count[w] / sum(count[v] for v in count if classes[v] == kind) if w in count else 1 / (len(once) + 1)
            overall = (sum(n for (k, _), n in steps.items() if k == kind) + 0.5) / (steps.total() + 0.5 * len(kinds))
            seen = sum(steps[k, b] for k in kinds)
            want += math.log10((steps[kind, b] + c.PRIOR * overall) / (seen + c.PRIOR) * share)
        assert got[i] == pytest.approx(want)


def test_exchange_finds_planted_classes():
    rng = np.random.default_rng(0)
    planted = rng.integers(0, 3, 60)
    step = np.array([[1, 40, 1], [1, 1, 40], [40, 1, 1]])
    pairs = rng.poisson(step[planted][:, planted]).astype(float)
    found = c.exchange_classes(pairs, 3)
    assert len({(a, b) for a, b in zip(planted, found)}) == 3


def test_few_or_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "a b a")], "doc_id long, text string")
    rows = c.score_documents(docs, F.lit(True)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 4] and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)
    rows = c.score_documents(docs, F.lit(False)).collect()
    assert all(r.n_known == r.n_tokens and math.isfinite(r.score) for r in rows)
    assert c.score_documents(docs.limit(0), F.lit(False)).count() == 0
