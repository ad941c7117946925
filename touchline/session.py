"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "touchline",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    AQE stays on so joins whose sides turn out small at run time become
    broadcast joins and skewed shuffle partitions are split.  Page rows carry
    tens of kilobytes of HTML, so column and Arrow batches hold some hundred
    rows.  Checkpoints go when nothing refers to them any more.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.parquet.columnarReaderBatchSize", "256")
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context).
    Jobs keep their durable state below it, so it must be storage every
    executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running stateful jobs")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


# Bumped whenever the layout of stored state changes, so old state is never resumed.
STATE_LAYOUT = "layout-4"


def state_path(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job's state over one input location."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/touchline-state/{STATE_LAYOUT}/{job}/{digest}"
