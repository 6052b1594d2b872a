"""Turn churn risks into honest probabilities.

Class weights push a model's risks up, so their sum overstates the churners that a campaign will meet.  Isotonic
regression finds the non-decreasing curve from risk to churn rate with the least squared error: neighbouring risks
whose churn rates fall are merged until none do.  MLlib merges inside range partitions first and then
joins what is left of them, a few steps each.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The curve from ``risk`` to churn rate over rows that the risks' model has not seen.

    Equal risks count as one point with their share of churners.  Rows without a risk or label are left out.
    """
    points = scored.where(F.col("risk").isNotNull() & ~F.isnan("risk") & F.col("churned").isNotNull()).groupBy("risk").agg(
        F.avg(F.col("churned").cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("n")
    )
    return IsotonicRegression(featuresCol="risk", labelCol="rate", weightCol="n", predictionCol="calibrated_risk").fit(points)


def calibrated(scored: DataFrame, curve: IsotonicRegressionModel) -> DataFrame:
    """Add ``calibrated_risk``: the curve at ``risk``, linear between its points and level beyond the outermost."""
    return curve.transform(scored)
