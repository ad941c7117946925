"""Publishing the relational tables: a catalog namespace, and copies over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: The log whose newest row names the set of tables that readers see.
PUBLISHED = "published"


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def _folder(spark: SparkSession, namespace: str, warehouse_dir: str | None) -> str:
    root = (warehouse_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    return f"{root}/{namespace}.sets"


def _published(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and name of the newest published set; 0 and None before the first."""
    try:
        row = spark.read.parquet(f"{folder}/{PUBLISHED}").orderBy(F.desc("number")).first()
    except AnalysisException:
        return 0, None
    return (row["number"], row["table_set"]) if row else (0, None)


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], namespace: str,
                   warehouse_dir: str | None = None) -> int:
    """Replace all tables of ``namespace`` in one step, and return the number of the published set.

    The new tables are written beside the old ones.  Then one row is added to
    a log, in one file, and that alone makes all of them visible: the catalog
    holds a view per table that shows the rows of the set which the log names
    last.  A run that stops earlier leaves the old set as it was.
    """
    folder, name = _folder(spark, namespace, warehouse_dir), f"set-{uuid.uuid4()}"
    create_namespace(spark, namespace)
    for table, rows in tables.items():
        rows.write.parquet(f"{folder}/{table}/table_set={name}")
    number = _published(spark, folder)[0] + 1
    entry = spark.createDataFrame([(number, name)], "number int, table_set string")
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/{PUBLISHED}")
    newest = f"(SELECT max_by(table_set, number) FROM parquet.`{folder}/{PUBLISHED}`)"
    for table, rows in tables.items():
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        # The text of a view never changes, so later sets need no change to the catalog.
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{namespace}`.`{table}` AS "
                  f"SELECT {columns} FROM parquet.`{folder}/{table}` WHERE table_set = {newest}")
    return number


def read_published(spark: SparkSession, namespace: str, name: str, warehouse_dir: str | None = None) -> DataFrame | None:
    """The currently published version of one table, or None."""
    folder = _folder(spark, namespace, warehouse_dir)
    table_set = _published(spark, folder)[1]
    return None if table_set is None else spark.read.parquet(f"{folder}/{name}/table_set={table_set}")


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None, batch_size: int = 50,
               properties: Mapping[str, str] | None = None) -> None:
    """Replace ``table`` in a relational database with typed multi-row inserts.

    ``column_types`` is a DDL column list used when the table is created;
    rows are inserted ``batch_size`` at a time by each task.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if column_types:
        props["createTableColumnTypes"] = column_types
    df.write.jdbc(url, table, mode="overwrite", properties=props)
