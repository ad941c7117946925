"""Text counts against a plain recount, and learned rules on held-out labels."""

import re

import numpy as np
from pyspark.sql import functions as F

from touchline.llm import quality_rules as q


def recount(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def test_counts_equal_recount(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("coalesce(length(text), 0) < 2500")
    extra = spark.createDataFrame([(-1, ""), (-2, " \n\t"), (-3, "a b c d e f g h " * 3), (-4, "x\n\x0bx\n \nx"),
                                   (-5, "é|é # é")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(extra)
    got = q.judge_documents(docs, []).select("text", "text_counts.*").collect()
    assert len(got) > 500
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == recount(r.text), r.text


def test_rules_hold_on_unseen_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").dropDuplicates(["doc_id"])
    seen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rules = q.fit_quality_rules(docs, labels.where(seen))
    unseen = docs.join(labels.where(~seen), "doc_id")
    judged = q.judge_documents(unseen, rules).select(
        "quality", (~q.base_failed(F.col("text_counts")) & F.col("quality_rule").isNull()).alias("kept")).toPandas()
    good = judged[judged.quality == 1]["kept"].mean()
    bad = judged[judged.quality == 0]["kept"].mean()
    print(rules, good, bad)
    assert good > 0.93 and bad < 0.05


def test_filter_keeps_columns_and_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, text, 6), (2, None, 7), (3, "", 8), (4, "a", 9)],
                                 "doc_id long, text string, text_counts int")
    labels = spark.createDataFrame([(1, 1), (None, 0), (3, None)], "doc_id long, quality int")
    kept = q.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.text_counts for r in kept.collect()) == [5, 5, 6]
    assert q.keep_good_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_learning_finds_planted_rules():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, len(q.MEASURES)))
    bad = (rows[:, 2] > 0.8) | ((rows[:, 0] <= 0.2) & (rows[:, 5] > 0.5))
    rules = q.learn_rules(rows, bad)
    found = np.any([q._covered(rule, rows) for rule in rules], axis=0)
    assert (found == bad).mean() > 0.98
    assert q.learn_rules(rows, np.zeros(4000, dtype=bool)) == []


def test_documents_without_words_are_judged(spark, odd):
    """Every row gets its counts and a verdict that the reported rule explains."""
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = q.document_quality(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(docs) and any(r.n_words == 0 for r in rows)
    rules = q.fit_quality_rules(spark.read.parquet(f"{odd}/documents.parquet"), spark.read.parquet(f"{odd}/labels.parquet"))
    for r in rows:
        if len(docs[r.doc_id] or "") < 2500:
            assert r[1:6] == recount(docs[r.doc_id])
        failed = r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words
        assert r.base_failed == failed and r.kept == (not failed and r.quality_rule is None)
        assert r.quality_rule is None or r.quality_rule <= len(rules)
    assert any(r.kept for r in rows)
