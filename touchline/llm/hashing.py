"""Nearest neighbours by inner product, through multi-index hashing.

Vectors are turned into 128-bit codes: principal components, rotated so that
rounding to signs loses little (iterative quantisation), several times with
different rotations.  Codes are cut into 8 substrings of 16 bits, each with
a table of its own.  Two codes that differ in at most r bits differ in at
most r // 8 bits in some substring, so probing every table within that
distance finds every code within r.  Those are ranked by the inner product of
the original vectors in double precision.

The radius is set from a sample so that it takes in nearly all true
neighbours there; in the full table neighbours are closer still.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS, PART = 128, 16
TABLES = BITS // PART
# Vectors of the index, and queries, that meet in one task.
INDEX_BLOCK, QUERY_BLOCK = 65_536, 1024

_ONES = np.array([bin(v).count("1") for v in range(1 << PART)], dtype=np.uint8)
_MASKS = np.argsort(_ONES, kind="stable").astype(np.uint16)  # by the number of bits they flip
_REACH = np.cumsum(np.bincount(_ONES))


@dataclass(frozen=True)
class Codes:
    """A learned coding: codes are the signs of ``(x - centre) @ axes``."""

    centre: np.ndarray
    axes: np.ndarray
    norm: float
    radius: int

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """(n, 8) substrings of 16 bits."""
        bits = (_lift(vectors, self.norm, queries) - self.centre) @ self.axes > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def _lift(vectors: np.ndarray, norm: float, queries: bool) -> np.ndarray:
    """Unit vectors with one more coordinate, whose angles order indexed vectors as inner products do."""
    if queries:
        return np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros((len(vectors), 1))])
    scaled = vectors / norm
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1, keepdims=True)))])


def learn_codes(sample: np.ndarray, norm: float, k: int, share: float = 0.97, seed: int = 3) -> Codes:
    """Fit rotations on a sample; the radius takes in ``share`` of the sample's true neighbours."""
    rng = np.random.default_rng(seed)
    lifted = _lift(sample, norm, False)
    centre = lifted.mean(axis=0)
    _, directions = np.linalg.eigh(np.cov((lifted - centre).T, bias=True))
    directions = directions[:, ::-1][:, :min(64, sample.shape[1])]
    projected, axes = (lifted - centre) @ directions, []
    while sum(a.shape[1] for a in axes) < BITS:
        rotation = np.linalg.qr(rng.normal(size=(directions.shape[1],) * 2))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        axes.append(directions @ rotation)
    codes = Codes(centre, np.hstack(axes)[:, :BITS], norm, 0)
    chosen = rng.permutation(len(sample))[:500]
    scores = sample[chosen] @ sample.T
    scores[np.arange(len(chosen)), chosen] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    apart = _ONES[codes.encode(sample[chosen], True)[:, None] ^ codes.encode(sample)[near]].sum(axis=2, dtype=int)
    radius = int(np.quantile(apart, share)) if apart.size else BITS
    return Codes(centre, codes.axes, norm, radius)


class CodeTables:
    """One table per substring, from its value to the codes that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(codes[:, t], kind="stable") for t in range(TABLES)]
        self.starts = [np.searchsorted(codes[o, t], np.arange((1 << PART) + 1)).astype(np.int32) for t, o in enumerate(self.orders)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        deep, more = divmod(radius, TABLES)
        for t in range(TABLES):
            # Differences of at most deep in the first more + 1 tables, and one less in the others, suffice.
            reach = min(PART, deep if t <= more else deep - 1)
            if reach < 0:
                break
            buckets = code[t] ^ _MASKS[:_REACH[reach]]
            starts, ends = self.starts[t][buckets], self.starts[t][buckets.astype(np.int64) + 1]
            used = ends > starts
            starts, sizes = starts[used], (ends - starts)[used]
            places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found[self.orders[t][places]] = True
        near = np.flatnonzero(found)
        return near[_ONES[self.codes[near] ^ code].sum(axis=1, dtype=int) <= radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _rows_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, each id once; of several vectors with one id, the first in order."""
    ids, vectors = table["id"].to_numpy(), _matrix(table["vector"])
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.unique(ids[order], return_index=True)[1]]
        ids, vectors = ids[order], vectors[order]
    return ids, vectors


def _search_block(codes: Codes, k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if index.num_rows and queries.num_rows:
            (ids, vectors), (asked, wanted) = _rows_by_id(index), _rows_by_id(queries)
            tables = CodeTables(codes.encode(vectors))
            for vector, code, query in zip(wanted, codes.encode(wanted, True), asked):
                near = tables.within(code, codes.radius)
                near = near[ids[near] != query]
                if len(near) < k:
                    near = np.flatnonzero(ids != query)
                # Summed row by row, so that equal vectors have equal scores.
                scores = (vectors[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                rows.append((np.full(len(best), query), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return search


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` (id, vector) with the largest inner product for each of ``queries`` (id, vector).

    Returns (query_id, rank, vec_id, score), ranks from 1, ties to the smaller
    id.  A query's own id is no candidate, and an id that is repeated counts once.  Vectors that are null, zero or not
    finite take no part, nor do those whose length differs from the most
    common one.  Codes are learned from at most ``sample_rows`` vectors (the
    lowest id hashes); all vectors are indexed.  Queries meet the index block
    by block, so memory depends on neither table's size.
    """
    vectors, queries = (t.where(usable(F.col("vector"))) for t in (vectors, queries))
    shape = vectors.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("norm"))
    shape = shape.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (t.where(F.size("vector") == shape["size"]) for t in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    codes = learn_codes(_matrix(sample["vector"]), float(shape["norm"]) ** 0.5, k)
    index_blocks = -(-shape["n"] // INDEX_BLOCK)
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(index_blocks)).cast("int").alias("part"),
                          every(query_blocks).alias("ask"))
    right = queries.select("id", "vector", every(index_blocks).alias("part"),
                           F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("ask"))
    found = left.groupBy("part", "ask").cogroup(right.groupBy("part", "ask")).applyInArrow(_search_block(codes, k), schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector (those whose id is divisible by 20)."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("id % 20 = 0"))
