"""Dropping boilerplate lines: those that many pages of the same site repeat.

For each site, the number of pages that hold a line is divided by the number
of pages of the site.  Lines above the allowed share are dropped from all
pages of that site.  Copies of a page count once, as a text stored many times
is content that repeats, not boilerplate.  A site of p pages with l lines each
can have at most l / share such lines, so a site's list stays short however
large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.columns import free_name

# Up to this many boilerplate lines in all, the sites' lists are broadcast (8 bytes a line).
BROADCAST_LINES = 1_000_000

_SPACE = " \t\v\f\r"
# What separates lines of a page: block elements, comments, and elements whose content is not shown.
_BREAK = (r"(?is)</?(?:p|div|br|li|ul|ol|nav|tr|td|th|table|h[1-6]|article|section|header|footer|body|html)\b[^>]*>"
          r"|<(?:script|style|head)\b.*?</(?:script|style|head)\s*>|<!--.*?-->")


def _keys(lines: Column) -> Column:
    """Keys of lines without outer white space: 48 bits of hash, 16 of length; 0 for blank lines, never boilerplate."""

    def key(line: Column) -> Column:
        size = F.least(F.length(line), F.lit(65_535)).cast("bigint")
        return F.when(line == "", F.lit(0).cast("bigint")).otherwise(F.xxhash64(line).bitwiseAND(F.lit(-65_536)).bitwiseOR(size))

    return F.transform(F.transform(lines, lambda x: F.btrim(x, F.lit(_SPACE))), key)


def _length(keys: Column) -> Column:
    return F.aggregate(keys, F.lit(0).cast("bigint"), lambda total, key: total + key.bitwiseAND(F.lit(65_535)))


def _site_lists(lines: DataFrame) -> DataFrame:
    """The lines (site, line) of each site as one row (_site, _common), broadcast if they are few."""
    lists = lines.groupBy(F.col("site").alias("_site")).agg(F.collect_list("line").alias("_common"))
    return F.broadcast(lists) if lines.count() <= BROADCAST_LINES else lists


def boilerplate_lines(pages: DataFrame, site: str, lines: str, share: float, min_pages: int, frame: float) -> DataFrame:
    """Keys of the lines that at least ``min_pages`` pages and more than ``share`` of a site's pages hold.

    Three pages are enough if they are over half of the site.  Pages of a site with the same lines are one page here.  A page of which
    more than ``frame`` consists of such lines is a near copy of others and
    does not count, so its text is not taken for boilerplate.  The result is
    persisted.
    """
    own = pages.select(F.col(site).alias("site"), F.array_distinct(_keys(F.col(lines))).alias("keys")).distinct().persist()
    totals = own.groupBy("site").agg(F.count(F.lit(1)).alias("pages")).withColumnRenamed("site", "_site")

    def frequent(found: DataFrame) -> DataFrame:
        counts = found.where("line != 0").groupBy("site", "line").count().where(F.col("count") >= min(min_pages, 3))
        joined = counts.join(totals, F.col("_site").eqNullSafe(F.col("site")))
        # On a small site, most of its pages must agree.
        often = (F.col("count") >= min_pages) | (2 * F.col("count") > F.col("pages"))
        return joined.where(often & (F.col("count") > share * F.col("pages"))).select("site", "line").persist()

    shared = frequent(own.select("site", F.explode("keys").alias("line")))
    framed = (own.join(_site_lists(shared), F.col("site").eqNullSafe(F.col("_site")))
              .select("site", _length(F.col("keys")).alias("length"), F.array_intersect("keys", "_common").alias("common"))
              .where(_length(F.col("common")) <= frame * F.col("length")))
    boilerplate = frequent(framed.select("site", F.explode("common").alias("line")))
    boilerplate.count()
    shared.unpersist()
    own.unpersist()
    return boilerplate


def drop_boilerplate(pages: DataFrame, site: str, lines: str, share: float = 0.01, min_pages: int = 5,
                     frame: float = 0.3) -> DataFrame:
    """``pages`` with the boilerplate taken out of ``lines``, an array of strings.

    Null sites form a site of their own, null lines stay null, blank lines
    stay.  All copies of a page are cleaned alike, but count as one page, and
    near copies do not count (see ``boilerplate_lines``).
    """
    lists = _site_lists(boilerplate_lines(pages, site, lines, share, min_pages, frame))
    own_site, common = free_name(pages, "site_of_lines"), free_name(pages, "common_lines")
    lists = lists.toDF(own_site, common)
    joined = pages.join(lists, pages[site].eqNullSafe(lists[own_site]), "left")
    pairs = F.arrays_zip(F.col(lines).alias("text"), _keys(F.col(lines)).alias("key"))
    kept = F.filter(pairs, lambda x: ~F.array_contains(common, x["key"]))
    cleaned = F.when(F.col(common).isNull(), F.col(lines)).otherwise(F.transform(kept, lambda x: x["text"]))
    return joined.withColumn(lines, cleaned).drop(own_site, common)


def clean_documents(docs: DataFrame, site: str = "source", text: str = "text", length: str = "n_chars",
                    **limits) -> DataFrame:
    """``docs`` without the boilerplate lines of their site; ``length`` is brought up to date where a text changes."""
    lines = free_name(docs, "lines")
    cleaned = drop_boilerplate(docs.withColumn(lines, F.split(text, "\n", -1)), site, lines, **limits)
    joined = F.array_join(lines, "\n")
    kind = docs.schema[length].dataType
    changed = F.length(joined) != F.length(text)
    return (cleaned.withColumn(length, F.when(changed, F.length(joined).cast(kind)).otherwise(F.col(length)))
            .withColumn(text, joined).select(docs.columns))


def visible_lines(html: Column) -> Column:
    """The text between block elements of a page, one entry for each piece that is not blank."""
    inline = lambda x: F.when(F.contains(x, F.lit("<")), F.regexp_replace(x, "<[^>]*>", "")).otherwise(x)
    pieces = F.transform(F.split(html, _BREAK), lambda x: F.btrim(inline(x), F.lit(_SPACE + "\n")))
    return F.filter(pieces, lambda x: x != "")


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every page's visible text without the navigation, notices and footers that its host repeats."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    pages = pages.select("page_id", host.alias("host"), visible_lines(F.col("html")).alias("lines"))
    cleaned = drop_boilerplate(pages.withColumn("n_lines", F.coalesce(F.size("lines"), F.lit(0))), "host", "lines", frame=0.5)
    return cleaned.select("page_id", "host", "n_lines",
                          (F.col("n_lines") - F.coalesce(F.size("lines"), F.lit(0))).alias("n_removed"),
                          F.array_join("lines", "\n").alias("text"))
