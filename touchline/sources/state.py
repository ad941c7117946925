"""Versioned tables for jobs that merge into stored state.

A store is a folder holding numbered versions; each version holds one or
more named parts (Parquet tables) written together.  A version becomes
visible only when its number is appended to the store's log, after all of
its parts are written, so a failed run leaves the last good version in
place and readers never see a half-written set.  Merges read the current
version and commit the next one, so the source of a write is never the
folder being overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.path}/_log"

    def current_version(self) -> int | None:
        try:
            row = self.spark.read.parquet(self._log).agg(F.max("version").alias("v")).first()
        except AnalysisException:
            return None
        return None if row is None or row["v"] is None else int(row["v"])

    def part_path(self, version: int, part: str) -> str:
        return f"{self.path}/v{version:06d}/{part}"

    def read(self, part: str, version: int | None = None) -> DataFrame | None:
        """A part of the given (default: current) version, or None when nothing is committed."""
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.part_path(v, part))

    def commit(self, parts: dict[str, DataFrame]) -> int:
        """Write every part as the next version, then publish it in the log."""
        v = (self.current_version() or 0) + 1
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(self.part_path(v, name))
        entry = self.spark.createDataFrame([(v,)], "version int").withColumn("committed_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self._log)
        return v


def state_of_table(spark: SparkSession, base: str, table: str) -> str:
    """The folder below ``base`` for what a job gathered from the files of ``table``.

    A stream reads every file once, by its name, so it misses a file that was
    replaced, and state keeps rows of files that are gone.  The files seen are
    therefore listed with their sizes and times; once one of them has changed
    or vanished, the job gets a new folder and reads the whole table again.
    New files alone leave the folder as it is.
    """
    files = spark.read.format("binaryFile").load(table).select("path", "modificationTime", "length")
    log = VersionedStore(spark, f"{base}/files")
    known, number = log.read("files"), 0
    if known is not None:
        number = log.read("generation").first()["number"]
        if not known.join(files, files.columns, "left_anti").isEmpty():
            number += 1
        elif files.join(known, files.columns, "left_anti").isEmpty():
            return f"{base}/{number}"
    log.commit({"files": files, "generation": spark.createDataFrame([(number,)], "number int")})
    return f"{base}/{number}"
