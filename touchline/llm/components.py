"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Alternating star contraction: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones, until all nodes hang on the
    smallest node of their component.  Minima are aggregates, so a node with
    very many neighbours is no burden; the driver sees only two numbers per round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("high != low").distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        edges = both.where("other > node").join(least, "node").select(F.col("other").alias("high"),
                                                                      F.col("least").alias("low"))
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = (edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .where("high != low").union(least).distinct().checkpoint())
    return edges.toDF("node", "component").union(edges.select("low", "low").distinct())
