"""Merges into stored state are idempotent and independent of arrival order."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans import incremental
from touchline.sources.state import VersionedStore, state_of_table
from touchline.streaming import league_stats, team_extraction


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_store_commits_versions(spark, scratch_dir):
    store = VersionedStore(spark, os.path.join(scratch_dir, "s"))
    assert store.current_version() is None and store.read("t") is None
    store.commit({"t": spark.range(3)})
    store.commit({"t": spark.range(5)})
    assert store.current_version() == 2 and store.read("t").count() == 5
    assert store.read("t", version=1).count() == 3


JOBS = {incremental.current_pages: ("crawl_pages", "page_id"), incremental.upsert_team_records: ("team_feed", "item_seq"),
        incremental.incremental_player_load: ("detail_feed", "season")}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stored_tables_do_not_depend_on_the_order_of_arrival(spark, scratch_dir, odd, job):
    """Files arrive late half first, then the early half, then some rows once more."""
    table, number = JOBS[job]
    rows, root, state = spark.read.parquet(f"{odd}/{table}.parquet"), f"{scratch_dir}/in", f"{scratch_dir}/state"
    for part in (f"{number} % 2 = 0", f"coalesce({number} % 2, 1) = 1", f"{number} % 10 = 4"):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        got = sorted(map(str, job(spark, root, state_dir=state).collect()))
    whole = sorted(map(str, job(spark, odd, state_dir=f"{scratch_dir}/whole").collect()))
    assert got == whole != []


def test_a_small_batch_saves_little(spark, scratch_dir, sf01):
    """What a batch adds to the stored state depends on its own rows, not on those stored before."""
    pages, root, sizes = spark.read.parquet(f"{sf01}/crawl_pages.parquet").drop("html").withColumn("html", F.lit("x")), f"{scratch_dir}/in", []
    for part in (pages, pages.limit(1).withColumn("page_id", F.lit(-1).cast("bigint"))):
        part.coalesce(1).write.mode("append").parquet(f"{root}/crawl_pages.parquet")
        incremental.current_pages(spark, root, state_dir=f"{scratch_dir}/state")
        files = glob.glob(f"{scratch_dir}/state/*/stream/state/**/*.*", recursive=True)
        sizes.append(sum(os.path.getsize(f) for f in files) - sum(sizes))
    assert 0 < sizes[1] < sizes[0] / 3


def test_streaming_jobs_resume_without_repeating(spark, scratch_dir, sf01):
    state = os.path.join(scratch_dir, "teams")
    first = team_extraction.streaming_team_extraction(spark, sf01, state_dir=state)
    cols = first.columns
    before = _rows(first, cols)
    again = team_extraction.streaming_team_extraction(spark, sf01, state_dir=state)
    assert _rows(again, cols) == before

    stats_state = os.path.join(scratch_dir, "stats")
    s1 = _rows(league_stats.streaming_league_team_stats(spark, sf01, state_dir=stats_state),
               ["country_name", "league_name", "measure", "n"])
    s2 = _rows(league_stats.streaming_league_team_stats(spark, sf01, state_dir=stats_state),
               ["country_name", "league_name", "measure", "n"])
    assert s1 == s2


def test_publish_tables_replaces_the_set(spark, scratch_dir):
    from touchline.sources.warehouse import publish_tables, read_published
    wh = os.path.join(scratch_dir, "wh")
    parents = spark.createDataFrame([(1, "Northland")], "country_id int, country_name string")
    children = spark.createDataFrame([(0, 1, "First Tier")], "league_id bigint, country_id int, league_name string")
    v1 = publish_tables(spark, {"countries": parents, "leagues": children}, "touchline_test", wh)
    v2 = publish_tables(spark, {"countries": parents.union(parents.withColumn("country_id", F.lit(2))),
                                "leagues": children}, "touchline_test", wh)
    assert (v1, v2) == (1, 2)
    assert read_published(spark, "touchline_test", "countries", wh).count() == 2
    assert spark.table("touchline_test.countries").count() == 2
    assert spark.table("touchline_test.leagues").count() == 1

    # A run that stops while it writes the second table leaves both tables as they were.
    broken = children.withColumn("league_name", F.raise_error(F.lit("stopped for the test")).cast("string"))
    with pytest.raises(Exception, match="stopped for the test"):
        publish_tables(spark, {"countries": parents, "leagues": broken}, "touchline_test", wh)
    assert spark.table("touchline_test.countries").count() == 2
    assert read_published(spark, "touchline_test", "leagues", wh).count() == 1
    assert publish_tables(spark, {"countries": parents, "leagues": children}, "touchline_test", wh) == 3
    assert spark.table("touchline_test.countries").count() == 1


def test_publish_warehouse_holds_back_on_violations(spark, scratch_dir, sf001):
    from touchline.plans import load
    from touchline.sources.warehouse import read_published
    wh = os.path.join(scratch_dir, "wh")
    status = {r["table_name"]: r for r in load.publish_warehouse(spark, sf001, "touchline_check", wh).collect()}
    assert list(status) == ["countries", "leagues", "teams", "players"]
    total = sum(r["violations"] for r in status.values())
    assert all(r["published"] == (total == 0) for r in status.values())
    if total:
        assert read_published(spark, "touchline_check", "players", wh) is None
    violations = load.warehouse_constraint_violations(spark, sf001)
    assert violations.count() == total
    assert violations.filter(~F.col("rule").isin("not_null", "max_length", "primary_key", "foreign_key")).count() == 0


def test_streaming_stats_over_many_batches(spark, scratch_dir, odd):
    from touchline.plans import team_profile
    items = spark.read.schema(schemas.TEAM_FEED).parquet(os.path.join(odd, "team_feed.parquet"))
    arrivals = os.path.join(scratch_dir, "arrivals")
    # Items arrive in three files, newest export first, to exercise out-of-order merges.
    for i, part in enumerate([2, 1, 0]):
        items.filter(F.col("item_seq") % 3 == part).coalesce(1).write.parquet(os.path.join(arrivals, f"batch{i}"))
    flat = os.path.join(scratch_dir, "flat")
    for i in range(3):
        spark.read.parquet(os.path.join(arrivals, f"batch{i}")).coalesce(1).write.mode("append").parquet(flat)
    got = league_stats.streaming_league_team_stats(spark, odd, state_dir=os.path.join(scratch_dir, "s"),
                                                   arrivals=flat, files_per_batch=1)
    want = team_profile.league_team_stats(spark, odd)
    cols = ["country_name", "league_name", "measure", "n", "mean", "median", "stddev"]

    def rounded(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in _rows(df, cols))

    assert rounded(got) == rounded(want)


def test_table_stored_as_one_file_or_as_parts(spark, scratch_dir, odd):
    parts = os.path.join(scratch_dir, "parts")
    spark.read.parquet(f"{odd}/team_feed.parquet").repartition(3).write.parquet(f"{parts}/team_feed.parquet")
    results = [sorted(map(str, incremental.upsert_team_records(spark, root, state_dir=f"{scratch_dir}/{k}").collect()))
               for k, root in enumerate((odd, parts))]
    assert results[0] and results[0] == results[1]


def test_replaced_table_is_read_again(spark, scratch_dir, odd):
    items = spark.read.schema(schemas.TEAM_FEED).parquet(f"{odd}/team_feed.parquet")
    root, state = f"{scratch_dir}/in", f"{scratch_dir}/state"
    for part in (items.where("item_seq % 2 = 0"), items.where("item_seq % 3 = 0"), items):
        part.coalesce(2).write.mode("overwrite").parquet(f"{root}/team_feed.parquet")
        got = incremental.upsert_team_records(spark, root, state_dir=state)
        part.coalesce(1).write.parquet(f"{scratch_dir}/fresh{part.count()}/team_feed.parquet")
        want = incremental.upsert_team_records(spark, f"{scratch_dir}/fresh{part.count()}", f"{scratch_dir}/state{part.count()}")
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def test_added_files_continue_the_state(spark, scratch_dir, odd):
    items = spark.read.schema(schemas.TEAM_FEED).parquet(f"{odd}/team_feed.parquet")
    root, folders = f"{scratch_dir}/in", []
    for rest in (0, 1):
        items.where(f"item_seq % 2 = {rest}").coalesce(1).write.mode("append").parquet(f"{root}/team_feed.parquet")
        folders.append(state_of_table(spark, f"{scratch_dir}/state", f"{root}/team_feed.parquet"))
    assert folders[0] == folders[1]
