"""k-means customer clusters on standardized features (MLlib)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.operators.models import in_fixed_order
from winback.operators.segments import feature_columns, standardized

SEED = 42
#: iterations of the first attempt (MLlib stops at 20 by default)
MAX_ITER = 300
#: centre movement below which a fit counts as converged
TOL = 1e-9


def points(features: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``visitorid`` and a vector of z-scores (constant columns and NULLs give 0)."""
    cols = list(cols or feature_columns(features))
    z = standardized(features.select("visitorid", *cols), cols)
    return VectorAssembler(inputCols=cols, outputCol="features").transform(z).select("visitorid", "features")


def _fit(pts: DataFrame, k: int, seed: int):
    """A fit that has converged: one that ran out of iterations is repeated with more."""
    iterations = MAX_ITER
    while True:
        model = KMeans(k=k, seed=seed, maxIter=iterations, tol=TOL, featuresCol="features",
                       predictionCol="cluster", initMode="k-means||").fit(pts)
        if model.summary.numIter < iterations:
            return model
        iterations *= 4


def kmeans_clusters(features: DataFrame, k: int = 5, seed: int = SEED, cols: Sequence[str] | None = None) -> DataFrame:
    """Cluster 0..k-1 per customer from a converged k-means fit."""
    pts = in_fixed_order(points(features, cols)).persist()
    model = _fit(pts, k, seed)
    pts.unpersist()
    return model.transform(points(features, cols)).select("visitorid", F.col("cluster").cast("int").alias("cluster"))


def kmeans_elbow(features: DataFrame, max_k: int = 10, seed: int = SEED, cols: Sequence[str] | None = None) -> DataFrame:
    """Within-cluster sum of squares for k = 2..max_k on the same cached points."""
    pts = in_fixed_order(points(features, cols)).persist()
    rows = []
    for k in range(2, max_k + 1):
        model = _fit(pts, k, seed)
        rows.append((k, float(model.summary.trainingCost)))
    pts.unpersist()
    return features.sparkSession.createDataFrame(rows, "k int, wssse double")
