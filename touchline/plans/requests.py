"""Request tables: which pages a crawl needs, and which of them the page store lacks.

Fetching is replaced by lookups in the stored pages, so these jobs compute
the URLs and their context columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import strip_ws
from touchline.plans import _sql
from touchline.operators.order import latest_ids
from touchline.plans.feeds import flatten_teams
from touchline.sources.tables import read_pages, read_table

BASE_URL = "https://www.matchfacts.example"
DOMAIN = "matchfacts.example"


def country_requests(countries: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """One country page URL per country row: ``<base>/competitions/national/<id>``."""
    return countries.select(
        "country_id", strip_ws(F.col("country_name")).alias("country_name"),
        F.concat(F.lit(base_url.rstrip("/") + "/competitions/national/"), F.col("country_id").cast("string")).alias("url"))


def country_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """The country page request list built from the country list."""
    return country_requests(read_table(spark, root, "country_list"))


def season_requests(leagues: DataFrame, start: int = 2022, end: int = 2023) -> DataFrame:
    """Every league crossed with the seasons start <= s < end; a fixed small season range is broadcast."""
    seasons = leagues.sparkSession.range(start, max(start, end)).select(F.col("id").cast("int").alias("season"))
    out = leagues.crossJoin(F.broadcast(seasons))
    return out.select("league_url", "season", "country_name", "league_name",
                      F.concat(F.col("league_url"), F.lit("/plus/?saison_id="), F.col("season").cast("string"))
                      .alias("url"))


def season_page_requests(spark: SparkSession, root: str, start: int = 2022, end: int = 2023) -> DataFrame:
    """League season page requests for the kept leagues of the crawl."""
    from touchline.plans.crawl import crawl_leagues
    return season_requests(crawl_leagues(spark, root), start, end)


def stats_url(team_url: F.Column) -> F.Column:
    """Statistics page of a team page URL: parts 0-3, 'leistungsdaten', parts 5-6, 'reldata',
    '%26' + last part, 'plus/1', joined by '/'; NULL with fewer than seven parts."""
    parts = F.split(team_url, "/")
    built = F.concat_ws("/", F.slice(parts, 1, 4), F.lit("leistungsdaten"), F.slice(parts, 6, 2),
                        F.lit("reldata"), F.concat(F.lit("%26"), F.element_at(parts, -1)), F.lit("plus/1"))
    return F.when(F.size(parts) >= 7, built)


def team_requests(teams: DataFrame) -> DataFrame:
    """Each distinct team URL with its statistics page URL."""
    urls = teams.select(strip_ws(F.col("team_url")).alias("team_url")).filter(F.col("team_url").isNotNull()).distinct()
    return urls.select("team_url", stats_url(F.col("team_url")).alias("stats_url"))


def team_page_requests(spark: SparkSession, root: str) -> DataFrame:
    """Statistics page URL of every team URL in the team feed."""
    return team_requests(flatten_teams(spark, root))


def host_of(url: F.Column) -> F.Column:
    """Lower-case host of an absolute http(s) URL: between '://' and the next '/', ':' or '?'."""
    return F.lower(F.regexp_extract(url, r"^[hH][tT][tT][pP][sS]?://([^/:?]+)", 1))


def restrict_requests(urls: DataFrame, domain: str = DOMAIN) -> DataFrame:
    """URLs on ``domain`` or its subdomains, each once, with how often each was fetched."""
    d = domain.lower()
    hosted = urls.withColumn("host", host_of(F.col("url")))
    allowed = hosted.filter((F.col("host") != "") & ((F.col("host") == d) | F.col("host").endswith("." + d)))
    return allowed.groupBy("url").agg(F.first("host").alias("host"), F.count(F.lit(1)).alias("fetches"))


def allowed_page_requests(spark: SparkSession, root: str, domain: str = DOMAIN) -> DataFrame:
    """Stored URLs on the allowed site and its subdomains, each once."""
    return restrict_requests(read_pages(spark, root).select("url"), domain)


def missing_requests(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests (url, kind) with no status-200 fetch, with fetch count and last status."""
    fetched = pages.select("url", "status", "fetched_at", "page_id")
    ok_urls = fetched.filter(F.col("status") == 200).select("url").distinct()
    wanted = requests.join(ok_urls, "url", "left_anti")
    last = fetched.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.struct("fetched_at", "page_id", "status"))["status"].alias("last_status"))
    return wanted.join(last, "url", "left").select(
        "url", "kind", F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches"), "last_status")


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Team and statistics page requests that have no successful stored fetch."""
    req = team_page_requests(spark, root)
    wanted = (req.select(F.col("team_url").alias("url"), F.lit("team").alias("kind"))
              .unionByName(req.filter(F.col("stats_url").isNotNull())
                           .select(F.col("stats_url").alias("url"), F.lit("stats").alias("kind"))))
    return missing_requests(wanted.dropDuplicates(["url"]), read_pages(spark, root))


def attach_pages(requests: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair each request (a ``url`` plus context columns) with its latest successful stored fetch.

    Returns ``(found, missing)``: requests with the fetch's ``page_id``, and
    requests without one.  Only (url, status, fetched_at, page_id) of the
    pages are read; callers join the page ids to extracted rows.
    """
    latest = latest_page_ids(pages)
    return requests.join(latest, "url"), requests.join(latest.select("url"), "url", "left_anti")


def follow_links(links: DataFrame, link_col: str, base_url: str = BASE_URL) -> DataFrame:
    """Requests for extracted links: relative links are made absolute, missing links make no request."""
    link = F.col(link_col)
    url = F.when(link.startswith("/"), F.concat(F.lit(base_url.rstrip("/")), link)).otherwise(link)
    return links.filter(F.col(link_col).isNotNull()).withColumn("url", url)


def latest_page_ids(pages: DataFrame) -> DataFrame:
    """(url, page_id) of the latest status-200 fetch of every URL."""
    ok = pages.filter(F.col("status") == 200).select("url", "fetched_at", "page_id")
    return latest_ids(ok, ["url"], ["fetched_at", "page_id"], "page_id")


# ---------------------------------------------------------------- reference SQL

COUNTRY_PAGE_REQUESTS_SQL = f"""
SELECT country_id, {_sql.strip('country_name')} AS country_name,
       '{BASE_URL}/competitions/national/' || CAST(country_id AS VARCHAR) AS url
FROM country_list
"""

_TEAM_URLS = f"""
SELECT DISTINCT {_sql.strip('team_url')} AS team_url FROM ({_sql.FLAT_TEAMS}) f WHERE team_url IS NOT NULL
"""

TEAM_PAGE_REQUESTS_SQL = f"""
SELECT team_url,
       CASE WHEN len(p) >= 7 THEN array_to_string(list_concat(p[1:4], ['leistungsdaten'], p[6:7],
                                                               ['reldata', '%26' || p[-1], 'plus/1']), '/') END
         AS stats_url
FROM (SELECT team_url, string_split(team_url, '/') AS p FROM ({_TEAM_URLS}) u) s
"""

ALLOWED_PAGE_REQUESTS_SQL = f"""
SELECT url, any_value(host) AS host, CAST(count(*) AS BIGINT) AS fetches
FROM (SELECT url, lower(regexp_extract(url, '^[hH][tT][tT][pP][sS]?://([^/:?]+)', 1)) AS host FROM crawl_pages) h
WHERE host <> '' AND (host = '{DOMAIN}' OR ends_with(host, '.{DOMAIN}'))
GROUP BY url
"""

MISSING_PAGES_SQL = f"""
WITH r AS (SELECT team_url AS url, 'team' AS kind FROM ({TEAM_PAGE_REQUESTS_SQL}) a
           UNION ALL SELECT stats_url, 'stats' FROM ({TEAM_PAGE_REQUESTS_SQL}) b WHERE stats_url IS NOT NULL),
     f AS (SELECT url, count(*) AS fetches, arg_max(status, (fetched_at, page_id)) AS last_status,
                  count(*) FILTER (WHERE status = 200) AS ok FROM crawl_pages GROUP BY url)
SELECT r.url, any_value(r.kind) AS kind, CAST(coalesce(any_value(f.fetches), 0) AS BIGINT) AS fetches,
       any_value(f.last_status) AS last_status
FROM r LEFT JOIN f ON f.url = r.url
WHERE coalesce(f.ok, 0) = 0
GROUP BY r.url
"""
