"""Reading stored tables as streams, and keeping grouped results current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_stream(spark: SparkSession, folder: str, schema: str, name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files arriving in ``folder``.

    ``name`` picks the table ``<name>.parquet`` in a folder of several tables,
    stored as one file or as a folder of part files; without it every Parquet
    file in the folder is a new part of the stream.
    """
    reader = spark.readStream.schema(schema)
    if name:
        # As a pattern, the path may be that of a single file.
        folder = f"{folder.rstrip('/')}/{name}.parque[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


#: Settings of stored groups: state on disk, of which each micro-batch saves only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stored_groups(grouped: DataFrame, checkpoint: str) -> DataFrame:
    """Fold everything available now into the stored groups of a streaming aggregate, and return all groups.

    ``grouped`` may use ``count``, ``sum`` and ``max``, each once: they are
    stored as they are returned, under the function's name.  The groups live in the stream's state below ``checkpoint``
    together with its progress, so a stopped run resumes with both as they
    were after its last batch, and a batch changes only the groups it touches.
    """
    spark = grouped.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (grouped.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except AnalysisException:
        # Nothing has arrived yet.
        return spark.createDataFrame([], grouped.schema)
    return state.select("key.*", "value.*").toDF(*grouped.columns)
