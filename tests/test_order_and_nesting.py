"""Ordering, dense ids, nesting and feed round trips."""

import os

from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.nested import flatten, nest
from touchline.operators.order import assign_ids, dedupe_first, dedupe_last
from touchline.sources.feeds import read_feed, read_keyed_feed, write_feed, write_keyed_feed


def test_assign_ids_dense_and_layout_independent(spark):
    rows = [(f"k{i % 97:03d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b int")
    one = {(r["a"], r["b"]): r["id"] for r in assign_ids(df.coalesce(1), "id", ["a", "b"], partitions=1).collect()}
    seven = {(r["a"], r["b"]): r["id"] for r in assign_ids(df.repartition(7), "id", ["a", "b"], partitions=7).collect()}
    assert sorted(one.values()) == list(range(500))
    assert one == seven
    ordered = sorted(one)
    assert [one[k] for k in ordered] == list(range(500))


def test_dedupe_first_and_last(spark):
    df = spark.createDataFrame([("u", 1, 0, "a"), ("u", 1, 1, "b"), ("u", 0, 5, "c"), ("v", 3, 0, "d")],
                               "key string, seq int, pos int, val string")
    first = {r["key"]: r["val"] for r in dedupe_first(df, ["key"], ["seq", "pos"]).collect()}
    last = {r["key"]: r["val"] for r in dedupe_last(df, ["key"], ["seq", "pos"]).collect()}
    assert first == {"u": "c", "v": "d"} and last == {"u": "b", "v": "d"}


def test_flatten_and_nest_round_trip(spark):
    docs = spark.createDataFrame(
        [(1, "A", [("x", "1"), ("y", "2")]), (2, "B", []), (3, "C", [("z", "3")])],
        "doc int, name string, items array<struct<item: string, n: string>>")
    flat = flatten(docs, "items", ["doc", "name"])
    assert flat.count() == 3 and set(flat.columns) == {"doc", "name", "position", "item", "n"}
    back = nest(flat, ["doc", "name"], "items", ["item", "n"], ["position"])
    got = {r["doc"]: [tuple(i) for i in r["items"]] for r in back.collect()}
    assert got == {1: [("x", "1"), ("y", "2")], 3: [("z", "3")]}


def test_feed_round_trip(spark, scratch_dir, odd):
    feed = spark.read.schema(schemas.TEAM_FEED).parquet(os.path.join(odd, "team_feed.parquet"))
    path = os.path.join(scratch_dir, "teams")
    write_feed(feed.drop("item_seq", "scraped_at"), path)
    schema = schemas.TEAM_FEED.replace("item_seq bigint, scraped_at timestamp, ", "")
    back = read_feed(spark, path, schema)
    assert back.exceptAll(feed.drop("item_seq", "scraped_at")).count() == 0
    assert feed.drop("item_seq", "scraped_at").exceptAll(back).count() == 0
    empty = read_feed(spark, os.path.join(scratch_dir, "absent"), schema, missing_ok=True)
    assert empty.count() == 0


def test_keyed_feed_round_trip(spark, scratch_dir, odd):
    detail = spark.read.schema(schemas.DETAIL_FEED).parquet(os.path.join(odd, "detail_feed.parquet"))
    one_per_key = detail.groupBy("entry_key").agg(F.max_by(F.struct("league_name", "country_name", "season", "teams"),
                                                           "scraped_at").alias("v")).select("entry_key", "v.*")
    path = os.path.join(scratch_dir, "details")
    write_keyed_feed(one_per_key, "entry_key", path)
    back = read_keyed_feed(spark, path, schemas.DETAIL_VALUE)
    assert back.exceptAll(one_per_key).count() == 0 and one_per_key.exceptAll(back).count() == 0


def test_unstride_and_zip_records(spark):
    from touchline.operators.nested import unstride, zip_records
    df = spark.createDataFrame([(["a1", "a2", "b1", "b2", "c1", "c2"],)], "cells array<string>")
    split = unstride(df, "cells", 2, {"first": 0, "second": 1}).first()
    assert split["first"] == ["a1", "b1", "c1"] and split["second"] == ["a2", "b2", "c2"]
    rows = spark.createDataFrame([(["a", "b"], [1], [7, 8, 9])], "names array<string>, xs array<int>, ys array<int>")
    out = zip_records(rows, "names", ["xs", "ys"]).orderBy("position").collect()
    assert [(r["names"], r["xs"], r["ys"]) for r in out] == [("a", 1, 7), ("b", None, 8)]
