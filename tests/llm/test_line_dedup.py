"""Boilerplate lines against a plain recount."""

import random
from collections import Counter

from touchline.llm import line_dedup as d


def test_documents_equal_recount(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = docs.collect()
    lines = lambda r: None if r.text is None else tuple(dict.fromkeys(x.strip(" \t\v\f\r") for x in r.text.split("\n")))
    distinct = {(r.source, lines(r)) for r in rows}
    pages, shared, counts = Counter(source for source, _ in distinct), Counter(), Counter()
    often = lambda counts, source, x: x and counts[source, x] >= 3 and counts[source, x] > 0.05 * pages[source]
    for source, found in distinct:
        shared.update((source, x) for x in found or ())
    for source, found in distinct:
        inside = [x for x in found or () if often(shared, source, x)]
        if sum(map(len, inside)) <= 0.5 * sum(map(len, found or ())):
            counts.update((source, x) for x in inside)
    got = {r.doc_id: r for r in d.clean_documents(docs, share=0.05, min_pages=3, frame=0.5).collect()}
    changed = 0
    for r in rows:
        common = lambda x: often(counts, r.source, x)
        want = None if r.text is None else "\n".join(x for x in r.text.split("\n") if not common(x.strip(" \t\v\f\r")))
        assert got[r.doc_id].text == want
        changed += want != r.text
        assert got[r.doc_id].n_chars == (r.n_chars if want == r.text else len(want))
    assert changed > 20


def test_copies_keep_their_text(spark):
    """Pages made up for the test: 25 copies of one text among others that share only a footer."""
    copied = "first line\nsecond line"
    rows = [(i, f"{copied}\nfooter", "s", 0) for i in range(25)] + [(i, f"own text number {i}\nfooter", "s", 0) for i in range(25, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: r.text for r in d.clean_documents(docs).collect()}
    assert got == {i: copied if i < 25 else f"own text number {i}" for i in range(60)}


def test_near_copies_keep_their_text(spark):
    """20 near copies of one text among 500 pages that share a notice; all made up for the test."""
    rng = random.Random(6)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(25))
    copied = [sentence() for _ in range(9)]
    texts = []
    for i in range(500):
        body = list(copied) if i < 20 else [sentence() for _ in range(6)]
        if i < 20:
            for at in rng.sample(range(9), 3):
                body[at] = body[at].replace(" ", f" {i} ", 1)
        texts.append("\n".join(body))
    docs = spark.createDataFrame([(i, f"{t}\nall rights reserved", "s", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_chars long")
    assert {r.doc_id: r.text for r in d.clean_documents(docs).collect()} == dict(enumerate(texts))


def test_odd_rows(spark):
    own = "own text number %d\n\n"
    rows = [(i, "menu\n" + own % i, None, 0, "x", 0, 0) for i in range(6)] + [(9, None, None, 0, "y", 1, 1), (10, "menu", "s", 4, "z", 2, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, lines string, _site int, _common int")
    cleaned = d.clean_documents(docs)
    assert cleaned.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in cleaned.collect()}
    assert got == {i: (own % i, 19) for i in range(6)} | {9: (None, 0), 10: ("menu", 4)}
    assert d.clean_documents(docs.limit(0)).count() == 0


def test_visible_lines(spark):
    html = "<head><title>T</title></head><body><p>a <b>b</b></p><script>x<p>y</script><!-- <p>c --><div>\n</div>d</body>"
    frame = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    assert [r[0] for r in frame.select(d.visible_lines(frame.html)).collect()] == [["a b", "d"], None, []]


def test_pages(spark, odd, data_root):
    assert d.site_boilerplate(spark, odd).count() == spark.read.parquet(f"{odd}/pages.parquet").count()
    pages = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    rows = d.site_boilerplate(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == pages.count() and sum(r.n_removed for r in rows) > 0
