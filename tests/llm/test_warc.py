"""Archives: exact round trips, revisits, and lookups that cross index blocks."""

import glob
import gzip
import hashlib

from pyspark.sql import functions as F

from touchline.llm import warc


def expected(rows):
    payloads = {r.page_id: (r.html or "").encode() for r in rows}
    kept = {}
    for page, data in payloads.items():
        kept[data] = max(page, kept.get(data, page))
    out = {}
    for page, data in payloads.items():
        revisit = len(data) >= 1000 and kept[data] != page
        out[page] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                     kept[data] if revisit else None)
    return out


def test_all_pages_come_back(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    rows = warc.archived_pages(spark, odd).collect()
    assert len(rows) == len(pages)
    assert {r.page_id: tuple(r)[1:] for r in rows} == expected(pages)


def test_payloads_and_lookups(spark, scratch_dir, monkeypatch):
    """Pages made up for the test: one URL captured often, shared payloads, line ends in the payload."""
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 4)
    long = "x\r\n\r\n" * 300
    data = [(i, "http://A.example.com/p", f"v{i}") for i in range(15)]
    data += [(20, "https://u@b.example.org:8080/q?a=1#f", long), (21, "https://c.example.org/é b\n", long), (22, None, None),
             (23, "", ""), (24, "http://a.example.com/p2", "é\r\n\r\n"), (25, "mailto:x", long)]
    pages = spark.createDataFrame(data, "page_id long, url string, html string")
    folder = f"{scratch_dir}/archive"
    warc.write_archive(pages, folder)
    ask = lambda *urls: warc.find_captures(
        spark.createDataFrame([(u,) for u in urls], "u string").select(warc.url_key(F.col("u")).alias("url_key")), folder)
    assert {r.page_id for r in ask("http://a.example.com/p").collect()} == set(range(15))
    assert ask("http://a.example.com/none", "http://zz.example.com/").count() == 0
    every = warc.read_records(ask(*[d[1] for d in data]), folder).collect()
    got = {r.page_id: r for r in every}
    assert len(every) == len(data)
    for page, _, html in data:
        if page in (20, 21):
            assert got[page].payload is None and got[page].refers_to == 25 and got[page].payload_bytes == len(long)
        else:
            assert bytes(got[page].payload).decode() == (html or "")


def test_keys_after_a_hot_key(spark, scratch_dir):
    """URLs made up for the test: two with captures in many index files, each followed by one with a single capture."""
    data = [(i, f"http://a.example.com/{'hot' if i % 2 else 'warm'}", "") for i in range(600)]
    data += [(-1, "http://a.example.com/hot2", ""), (None, "http://a.example.com/warm2", "")]
    pages = spark.createDataFrame(data, "page_id long, url string, html string")
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        warc.write_archive(pages, f"{scratch_dir}/hot")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert spark.read.parquet(f"{scratch_dir}/hot/directory").select("file").distinct().count() > 10
    found = warc.find_captures(pages.select(warc.url_key(F.col("url")).alias("url_key")), f"{scratch_dir}/hot")
    assert sorted(str(r.page_id) for r in found.collect()) == sorted(str(d[0]) for d in data)


def test_record_is_plain_warc():
    data = gzip.decompress(warc.record_bytes(5, "http://a/ b", b"hi", hashlib.sha1(b"hi").hexdigest(), None, "D"))
    head, body = data.split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Target-URI: http://a/%20b" in head
    assert body.endswith(b"\r\n\r\nhi\r\n\r\n")


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch_dir}/none")
    assert warc.find_captures(pages.select(warc.url_key(F.col("url")).alias("url_key")), f"{scratch_dir}/none").count() == 0


def test_one_page_id_with_two_payloads(spark, scratch_dir):
    """Pages made up for the test: page 1 holds a copy of page 2 and, in another row, a text of its own."""
    copy, own = "c" * 1500, "o" * 1500
    pages = spark.createDataFrame([(1, "http://a.example/1", copy), (1, "http://a.example/1", own), (2, "http://a.example/2", copy)],
                                  "page_id long, url string, html string")
    folder = f"{scratch_dir}/archive"
    warc.write_archive(pages, folder)
    stored = b"".join(gzip.decompress(open(f, "rb").read()) for f in glob.glob(f"{folder}/records-*.warc.gz"))
    assert stored.count(own.encode()) == 1 and stored.count(copy.encode()) == 1
