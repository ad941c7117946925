"""Reading the stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.text import strip_ws


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """The page store: one row per fetch (page_id, url, status, fetched_at, html)."""
    return read_table(spark, root, "crawl_pages")


# The five countries a crawl starts from when no list is given: site id and name.
SEED_COUNTRIES = [(189, "England"), (50, "France"), (40, "Germany"), (75, "Italy"), (157, "Spain")]


def read_countries(spark: SparkSession, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Country dimension ``(country_id, country_name)`` with stripped names.

    ``path`` may be a parquet table or a headed CSV (``fmt="csv"``); without a
    path the built-in seed list is used.
    """
    if path is None:
        df = spark.createDataFrame(SEED_COUNTRIES, schemas.COUNTRY_LIST)
    elif fmt == "csv":
        df = spark.read.schema(schemas.COUNTRY_LIST).option("header", True).csv(path)
    else:
        df = spark.read.schema(schemas.COUNTRY_LIST).parquet(path)
    return df.select("country_id", strip_ws(F.col("country_name")).alias("country_name"))
