"""Scaling, clustering, projection and regression on Spark.

Fits run in MLlib or as distributed aggregates; only fixed-size results
(centroids, a d x d covariance matrix, coefficients) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.mllib.clustering import KMeans as VectorKMeans, KMeansModel
from pyspark.mllib.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.order import assign_ids


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every one of ``cols`` is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Z-scores with the population deviation; a constant column scores 0.

    The means and deviations are one aggregate row, broadcast back.
    """
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    zs = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0))
          .alias(f"{prefix}{c}") for c in cols]
    keep = [c for c in df.columns]
    return joined.select(*keep, *zs)


def _vectors(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)


def _for_passes(points: DataFrame) -> DataFrame:
    """``points`` in one partition per core.

    Every pass of an iterative fit sends one result per partition to the driver,
    so the many small partitions that a shuffle leaves would take most of its time.
    """
    return points.coalesce(points.sparkSession.sparkContext.defaultParallelism)


def _fit_kmeans(points: DataFrame, k: int, seed: int, max_iter: int):
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                  predictionCol="cluster").fit(points)


def distinct_points_at_least(df: DataFrame, cols: Sequence[str], k: int) -> int:
    """min(k, number of distinct points): a bounded probe, never a full count of distinct rows."""
    return df.select(*cols).distinct().limit(k).count()


def _cost_and_furthest(points: DataFrame, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """The summed squared distance of points from their nearest centre, and the point furthest from its own."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([column.to_numpy() for column in batch.columns], axis=1)
            apart = ((x[:, None, :] - centres) ** 2).sum(axis=2).min(axis=1)
            if len(x):
                yield pa.RecordBatch.from_pydict({"cost": [apart.sum()], "apart": [apart.max()], "far": [x[apart.argmax()].tolist()]})

    measured = points.mapInArrow(measure, "cost double, apart double, far array<double>")
    cost, far = measured.agg(F.sum("cost"), F.max_by("far", "apart")).first()
    return float(cost), np.array(far)


def kmeans_elbow(df: DataFrame, cols: Sequence[str], ks: Sequence[int] = range(1, 11), max_iter: int = 300,
                 tolerance: float = 1e-9) -> DataFrame:
    """Within-cluster sum of squares for each k.

    The clusters of k start from those of k - 1 and the point that is
    furthest from its centre there, and are then improved until no centre
    moves.  Neither step can raise the cost, so it never rises with k.  Ks
    above the number of distinct points are left out.
    """
    spark = df.sparkSession
    points = _for_passes(df.select(*[F.col(c).cast("double").alias(c) for c in cols])).persist()
    # Only the RDD version of k-means takes centres to start from.
    vectors = points.rdd.map(lambda row: Vectors.dense(list(row))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        limit = distinct_points_at_least(points, cols, max(ks))
        costs: dict[int, float] = {}
        for k in range(1, limit + 1):
            if k == 1:
                centres = np.array([points.agg(*[F.avg(c) for c in cols]).first()])
            else:
                start = KMeansModel([*centres, far])
                centres = np.array(VectorKMeans.train(vectors, k, max_iter, epsilon=tolerance, initialModel=start).clusterCenters)
            costs[k], far = _cost_and_furthest(points, centres)
        return spark.createDataFrame([(k, costs[k]) for k in ks if k in costs], "k int, wcss double")
    finally:
        vectors.unpersist()
        points.unpersist()


def kmeans_assign(df: DataFrame, cols: Sequence[str], k: int = 3, seed: int = 42, max_iter: int = 300,
                  order_by: str | None = None) -> tuple[DataFrame, list[list[float]]]:
    """Add ``cluster`` from a k-means fit; clusters renumbered by ascending centroid ``order_by``.

    Returns the labelled rows and the centroids in the new numbering.  Where several
    clusterings are stable, the seed and the partitions of the points decide which is found.
    """
    vec = _for_passes(_vectors(df, cols).select("features")).persist()
    try:
        model = _fit_kmeans(vec, k, seed, max_iter)
    finally:
        vec.unpersist()
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    axis = list(cols).index(order_by) if order_by else 0
    order = sorted(range(len(centers)), key=lambda i: (centers[i][axis], i))
    relabel = {old: new for new, old in enumerate(order)}
    mapping = F.create_map(*[F.lit(x) for kv in relabel.items() for x in kv])
    labelled = (model.transform(_vectors(df, cols))
                .withColumn("cluster", mapping[F.col("cluster")].cast("int")).drop("features"))
    return labelled, [centers[i] for i in order]


def pca_project(df: DataFrame, cols: Sequence[str], k: int = 2, prefix: str = "pc") -> DataFrame:
    """Scores on the first ``k`` principal components of ``cols``.

    The covariance matrix is one distributed aggregate (d x d numbers); its
    eigenvectors are found on the driver, each signed so its largest-magnitude
    loading is positive, and the scores are projections of the centred rows.
    Adds ``pc1..pck`` and ``explained1..explainedk`` (share of total variance).
    """
    d = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).first()
    means = [row[f"m{i}"] for i in range(d)]
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    total = float(vals.sum())
    out = df
    for rank in range(k):
        v = vecs[:, order[rank]]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        score = sum((F.col(c) - F.lit(means[i])) * F.lit(float(v[i])) for i, c in enumerate(cols))
        share = float(vals[order[rank]]) / total if total > 0 else None
        out = out.withColumn(f"{prefix}{rank + 1}", score).withColumn(f"explained{rank + 1}", F.lit(share))
    return out


def train_test_split(df: DataFrame, key_cols: Sequence[str], test_size: float = 0.2, seed: int = 42,
                     flag: str = "is_test") -> DataFrame:
    """Repeatable split with exactly ceil(test_size * n) test rows.

    Rows are ordered by a seeded hash of their key (ties by the key) and the
    first ceil(test_size * n) positions are the test rows, so the choice does
    not depend on partitioning.  Positions are assigned range by range.
    """
    n = df.count()
    n_test = math.ceil(test_size * n)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *key_cols))
    positioned = assign_ids(hashed, "_pos", ["_h", *key_cols])
    return positioned.withColumn(flag, F.col("_pos") < n_test).drop("_h", "_pos")


def linear_fit(train: DataFrame, features: Sequence[str], target: str) -> tuple[float, list[float], int]:
    """Ordinary least squares with intercept (normal equations, no regularisation or scaling)."""
    data = _vectors(train, features).select("features", F.col(target).alias("label"))
    model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
                             fitIntercept=True).fit(data)
    return float(model.intercept), [float(c) for c in model.coefficients], int(model.summary.numInstances)


def linear_predict(df: DataFrame, features: Sequence[str], intercept: float, coefficients: Sequence[float],
                   out: str = "predicted") -> DataFrame:
    """intercept + sum of coefficient * feature, as a native expression."""
    pred = F.lit(intercept) + sum((F.col(f) * F.lit(c) for f, c in zip(features, coefficients)), F.lit(0.0))
    return df.withColumn(out, pred)


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """n, mean squared error and R squared about the mean of ``actual``."""
    err = F.col(actual) - F.col(predicted)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.var_pop(actual).alias("_v"))
    return stats.select(F.col("n").cast("bigint"), "mse",
                        F.when(F.col("_v") > 0, 1.0 - F.col("mse") / F.col("_v")).alias("r2"))
