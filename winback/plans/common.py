"""Shared steps of the jobs: clean events, default labels, features, output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.operators import features as feats
from winback.operators import labels as lab
from winback.sources import storage
from winback.sources.events import clean_event_table


def events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events, ingested once per source and reused."""
    return clean_event_table(spark, source_dir)


def out_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder of the stored table ``name`` derived from ``source_dir``."""
    return storage.join_path(storage.table_root(spark, source_dir), name)


def default_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab.churn_labels(events(spark, source_dir))


def default_features(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = events(spark, source_dir)
    return feats.feature_matrix(ev, lab.churn_labels(ev))


def split_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of all three temporal splits in one pass, keyed by ``(split, visitorid)``."""
    ev = events(spark, source_dir)
    return feats.feature_matrix(ev, lab.temporal_splits(ev), keys=["split", "visitorid"])
