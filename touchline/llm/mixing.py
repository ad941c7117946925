"""Mixing sources to target weights, with a limit on repetition.

The words of all sources are shared out by weight.  A source may be repeated
at most ``max_epochs`` times; what it cannot fill is shared among the others
by weight until no source is above its limit (capped water-filling).  A
source that has to supply 2.3 times its size contributes every document
twice and a seeded selection, 0.3 of its words, once more.

Everything is done with DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from touchline.llm.columns import free_name
from touchline.operators.order import assign_ids
from touchline.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"

# Sources whose plan is broadcast; with more, the plan is joined by a shuffle.
BROADCAST_SOURCES = 100_000
# Selection keys are 63 bits; their top 12 bits form the slices that locate a source's cut.
_SLICE_SHIFT = 51


def word_count(text: Column) -> Column:
    """Words of a text, as runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the rows of ``sources`` the weights in turn, by source name in code point order, null last."""
    ranked = assign_ids(sources.withColumn("_null", F.col("source").isNull()), "_rank", ["_null", "source"])
    turn = (F.col("_rank") % len(weights) + 1).cast("int")
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn)).drop(
        "_null", "_rank")


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    The common level (words per unit of weight) rises with each pass over the
    table, as sources above their limit are clamped to it, and stops when a
    pass clamps no further source.
    """
    limit, clamped = F.col("source_size") * float(max_epochs), -1
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = total / weights if weights else 0.0
    while True:
        above = F.col("weight") * level > limit
        n, held, free = sources.agg(F.count_if(above), F.sum(F.when(above, limit)),
                                    F.sum(F.when(~above, F.col("weight")))).first()
        if n == clamped or not free:
            return sources.withColumn("target", F.when(above, limit).otherwise(F.col("weight") * level))
        clamped, level = n, (total - (held or 0.0)) / free


def plan_mix(sizes: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """How often each source is taken.

    ``sizes`` has (source, pick, size) per document, where ``pick`` is its
    selection key.  Returns (source, source_size, target, whole, cut): each
    document is taken ``whole`` times, and once more if its key is at most
    ``cut``.  The cut is found from the sizes of 4096 slices of the key range,
    then from the documents of the one slice that holds it, so no source is
    ever sorted as a whole.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    slices = (sizes.groupBy("source", F.shiftright("pick", _SLICE_SHIFT).alias("slice"))
              .agg(F.sum("size").alias("slice_size")).checkpoint())
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    sources = fill_targets(cyclic_weights(sources, weights), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (sources.withColumn("whole", F.floor(epochs)).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
        .select("source", "source_size", "target", "whole", "rest"))

    # The slice in which the running size passes the rest, per source (at most 4096 rows each).
    so_far = Window.partitionBy("source").orderBy("slice")
    edges = (_join_sources(slices, sources).withColumn("end", F.sum("slice_size").over(so_far))
             .where("end > rest").groupBy("source")
             .agg(F.min(F.struct("slice", (F.col("end") - F.col("slice_size")).alias("before"))).alias("edge"))
             .select("source", "edge.*"))
    plan = _join_sources(sources, edges).checkpoint()

    inside = (_join_sources(sizes, _small(plan).select("source", "slice", "before", "rest"))
              .where(F.shiftright("pick", _SLICE_SHIFT) == F.col("slice"))
              .groupBy("source", "before", "rest", "pick").agg(F.sum("size").alias("size")))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("pick")) - F.col("size") / 2
    cuts = (inside.withColumn("middle", middle).where("middle <= rest").groupBy("source")
            .agg(F.max("pick").alias("cut")))
    first = F.shiftleft(F.col("slice"), _SLICE_SHIFT) - 1
    return (_join_sources(plan, cuts).withColumn("cut", F.when(F.col("rest") > 0, F.coalesce("cut", first)).otherwise(-1))
            .select("source", "source_size", "target", "whole", "cut").checkpoint())


def _small(plan: DataFrame) -> DataFrame:
    return F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan


def _join_sources(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join by source, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), "left").drop("_source")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 11,
                text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with a struct ``mix``: size, source_size, target and copies of each document.

    Weights go to the sources in turn, by name; null is a source of its own.
    The extra copies of a source come to within half a document of its target.
    Selection depends on ``seed`` and the key only, so reruns agree, and rows
    with the same key are taken alike.  Texts without words have size 0.
    """
    name = free_name(docs, "mix")
    pick = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)
    sizes = docs.select(F.col(source).alias("source"), pick.alias("pick"), word_count(F.col(text)).alias("size"))
    own = free_name(docs, "plan")
    plan = plan_mix(sizes, weights, max_epochs).select(F.struct("*").alias(own))
    joined = docs.join(_small(plan), docs[source].eqNullSafe(F.col(own)["source"]), "left")
    copies = F.col(own)["whole"] + (pick <= F.col(own)["cut"]).cast("int")
    return joined.withColumn(name, F.struct(word_count(F.col(text)).alias("size"), f"{own}.source_size", f"{own}.target",
                                            copies.alias("copies"))).drop(own)


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it, columns unchanged."""
    mixed = mix_sources(docs, **options)
    name = mixed.columns[-1]
    copies = F.explode(F.array_repeat(F.lit(True), F.col(name)["copies"].cast("int")))
    return mixed.select("*", copies.alias(free_name(mixed, "copy"))).select(docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn and repeated at most three times, takes of each document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                                    (F.col("mix.size") * F.col("mix.copies")).cast("bigint").alias("taken"))
