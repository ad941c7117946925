"""Order-dependent operators: keeping one row per key, dense ids, previews.

The row to keep is chosen with a ``min``/``max`` over a struct whose leading
fields are the ordering columns.  That is an ordinary aggregate, so Spark
combines map-side before the shuffle and a hot key (a page polled thousands
of times) never lands whole in one task, unlike a ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                       F.struct(*payload).alias("_row"))
    picked = df.groupBy(*keys).agg(agg(ordered).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick._row")[c].alias(c) for c in payload])


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row that comes first by ``order_by`` (ascending)."""
    return _pick(df, keys, order_by, F.min)


def dedupe_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row that comes last by ``order_by``."""
    return _pick(df, keys, order_by, F.max)


def latest_ids(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], id_col: str) -> DataFrame:
    """Per ``keys``, the ``id_col`` of the row that is last by ``order_by``.

    Only the key, order and id columns are read, so wide payloads (page HTML)
    are neither scanned nor shuffled.
    """
    best = F.max(F.struct(*[F.col(c) for c in order_by], F.col(id_col).alias("_id")))
    return df.groupBy(*keys).agg(best["_id"].alias(id_col))


def assign_ids(df: DataFrame, name: str, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add a dense id 0..n-1 in the order of ``order_by``, which must be unique.

    The rows are range-partitioned on the order, sorted inside each range and
    numbered locally; each range then adds the sizes of the ranges before it.
    The numbered ranges are checkpointed first, so the local numbers and the
    range sizes come from the same materialised data even if a task is
    retried.  Only one small row per range reaches the join (broadcast).
    The id is the global rank of the row, so it does not depend on layout.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranged = ranged.withColumn("_part", F.shiftright("_mid", 33))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range, so this unpartitioned running sum is tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_offset") + local).cast("bigint"))
    return out.drop("_mid", "_part", "_offset")


def preview(df: DataFrame, n: int = 3, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, not a sample)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
