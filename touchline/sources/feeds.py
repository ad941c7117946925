"""Reading and writing the scraper's JSON feeds.

Feeds are written as JSON Lines (one document per line) so they split
across tasks on read; whole-array files written by other tools are read
with ``multiLine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_feed(spark: SparkSession, path: str, schema: str, multiline: bool = False,
              missing_ok: bool = False) -> DataFrame:
    """Nested documents from JSON (Lines by default, or a JSON array with ``multiline``).

    With ``missing_ok`` a missing path gives an empty table instead of an error.
    """
    try:
        return spark.read.schema(schema).option("multiLine", multiline).json(path)
    except AnalysisException:
        if missing_ok:
            return spark.createDataFrame([], schema)
        raise


def write_feed(docs: DataFrame, path: str) -> None:
    """Documents as UTF-8 JSON Lines in a new folder, NULL fields kept."""
    docs.write.option("ignoreNullFields", False).json(path)


def write_keyed_feed(docs: DataFrame, key: str, path: str) -> None:
    """One ``{"<key>": {...document...}}`` object per line, in a new folder."""
    value = F.struct(*[c for c in docs.columns if c != key])
    line = F.to_json(F.create_map(F.col(key), value), {"ignoreNullFields": "false"})
    docs.select(line.alias("value")).write.text(path)


def read_keyed_feed(spark: SparkSession, path: str, value_type: str, key: str = "entry_key",
                    whole_file: bool = False) -> DataFrame:
    """Entries of JSON objects whose keys are data: one row per entry with the key as a column.

    ``value_type`` is the entry's struct type string (``schemas.DETAIL_VALUE``).

    ``whole_file`` reads one object per file (the form a single dump takes);
    otherwise each line holds one object, as written by ``write_keyed_feed``.
    """
    text = spark.read.text(path, wholetext=whole_file)
    parsed = text.select(F.from_json("value", f"map<string, {value_type}>").alias("m"))
    entries = parsed.select(F.explode("m").alias(key, "v"))
    return entries.select(key, "v.*")
