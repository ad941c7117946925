"""Request tables built from small made-up rows."""

from pyspark.sql import functions as F

from touchline.plans.requests import (
    attach_pages, follow_links, restrict_requests, season_requests, stats_url, team_requests,
)


def test_attach_pages_latest_success_and_missing(spark):
    pages = spark.createDataFrame(
        [(1, "https://h.example/a", 200, "2024-07-01 10:00:00"), (2, "https://h.example/a", 200, "2024-07-03 10:00:00"),
         (3, "https://h.example/a", 500, "2024-07-05 10:00:00"), (4, "https://h.example/b", 404, "2024-07-02 10:00:00")],
        "page_id bigint, url string, status int, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    reqs = spark.createDataFrame([("https://h.example/a", "x"), ("https://h.example/b", "y")], "url string, ctx string")
    found, missing = attach_pages(reqs, pages)
    assert [(r["url"], r["page_id"], r["ctx"]) for r in found.collect()] == [("https://h.example/a", 2, "x")]
    assert [r["url"] for r in missing.collect()] == ["https://h.example/b"]


def test_follow_links_and_stats_urls(spark):
    links = spark.createDataFrame([("/a/squad/club/1",), (None,), ("https://other.example/x",)], "href string")
    out = [r["url"] for r in follow_links(links, "href", "https://h.example").collect()]
    assert out == ["https://h.example/a/squad/club/1", "https://other.example/x"]
    teams = spark.createDataFrame([(" https://h/harbour/startpage/club/11/saison_id/2022 ",), ("short/url",), (None,)],
                                  "team_url string")
    got = {r["team_url"]: r["stats_url"] for r in team_requests(teams).collect()}
    assert got == {"https://h/harbour/startpage/club/11/saison_id/2022":
                   "https://h/harbour/leistungsdaten/club/11/reldata/%262022/plus/1", "short/url": None}
    assert spark.range(1).select(stats_url(F.lit("a/b")).alias("s")).first()["s"] is None


def test_restrict_and_season_requests(spark):
    urls = spark.createDataFrame([("https://www.site.example/p",), ("HTTPS://Sub.Site.Example:8080/q",),
                                  ("https://notsite.example/r",), ("ftp://site.example/s",), ("https://www.site.example/p",)],
                                 "url string")
    got = {r["url"]: (r["host"], r["fetches"]) for r in restrict_requests(urls, "site.example").collect()}
    assert got == {"https://www.site.example/p": ("www.site.example", 2),
                   "HTTPS://Sub.Site.Example:8080/q": ("sub.site.example", 1)}
    leagues = spark.createDataFrame([("https://h/l1", "C", "L1"), ("https://h/l2", "C", "L2")],
                                    "league_url string, country_name string, league_name string")
    assert season_requests(leagues, 2022, 2023).count() == 2
    assert season_requests(leagues, 2022, 2022).count() == 0
    assert {r["url"] for r in season_requests(leagues, 2022, 2024).collect()} >= {"https://h/l1/plus/?saison_id=2023"}
