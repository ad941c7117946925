"""Marks take in every wanted key and few others."""

from touchline.llm.marks import with_mark
from touchline.llm.ngram_join import keep_one_of_each


def test_every_key_is_marked_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id - 10 AS k", "'t' AS _word").union(spark.sql("SELECT CAST(NULL AS long), 't'"))
    marked = with_mark(rows, "k", spark.range(0, 20_000, 16).toDF("k"), "near")
    assert marked.columns == ["k", "_word", "near"]
    found = {r.k for r in marked.where("near").collect()}
    wanted = set(range(0, 19_990, 16))
    assert wanted <= found and len(found) < len(wanted) + 100 and None not in found
    assert marked.count() == 20_001


def test_documents_without_likeness_stay_in_place(spark):
    # Invented texts: each document has words of its own, but for one copy.
    texts = [(k, " ".join(f"w{k}x{i}" for i in range(30))) for k in range(60, 0, -1)]
    docs = spark.createDataFrame([*texts, (99, texts[5][1])], "doc_id long, text string").coalesce(1)
    kept = [r.doc_id for r in keep_one_of_each(docs).collect()]
    assert sorted(kept) == list(range(1, 61))
    assert kept == [k for k, _ in texts]
