"""Segmentation jobs: RFM scores and segments, standardization, clusters, churn per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.operators import clustering, models, segments
from winback.plans.common import default_labels, events, out_path
from winback.plans.modeling import feature_table
from winback.sources.storage import write_table


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.balanced_weights(default_labels(spark, source_dir)).select("visitorid", "churned", "weight")


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.rfm_scores(feature_table(spark, source_dir))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.rfm_segments(segments.rfm_scores(feature_table(spark, source_dir)))


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.standardize_features(feature_table(spark, source_dir))


def kmeans_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.kmeans_clusters(feature_table(spark, source_dir))


def kmeans_elbow(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.kmeans_elbow(feature_table(spark, source_dir))


def segment_churn_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    seg = segments.rfm_segments(segments.rfm_scores(feature_table(spark, source_dir)))
    return segments.segment_churn_rates(seg, default_labels(spark, source_dir))


def customer_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, label, featurize, score RFM, assign and store segments and their profiles."""
    events(spark, source_dir)
    feats = feature_table(spark, source_dir)
    seg = write_table(
        segments.rfm_segments(segments.rfm_scores(feats)), out_path(spark, source_dir, "customer_segments")
    )
    write_table(segments.segment_profiles(feats, seg, None), out_path(spark, source_dir, "segment_profiles"))
    return seg.select("visitorid", "R", "F", "M", "RFM", "RFM_str", "segment")
