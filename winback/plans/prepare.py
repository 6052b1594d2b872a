"""Ingest, profiling and item-fact jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.operators import items, profiling
from winback.plans.common import events, out_path
from winback.sources import storage
from winback.sources.events import CLEAN_COLUMNS, ingest_events, read_raw_events
from winback.sources.items import load_category_tree, property_paths, read_item_properties as _read_props
from winback.sources.items import read_category_tree, read_raw_properties


def event_ingest(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """Clean ``shop_events`` into the date-partitioned clean event table."""
    src = storage.join_path(source_dir, "shop_events.parquet")
    return ingest_events(spark, src, out_path(spark, source_dir, "clean_events"), refresh).select(*CLEAN_COLUMNS)


def csv_load(spark: SparkSession, export: str) -> DataFrame:
    """Load a shop's CSV export into the stored tables of that folder and report what was read.

    ``export`` holds ``shop_events.csv``, ``item_properties_a.csv``, ``item_properties_b.csv`` and ``category_tree.csv``,
    each a file or a folder of files with a header line.
    """
    paths = {n: storage.join_path(export, f"{n}.csv") for n in ("shop_events", "item_properties_a", "item_properties_b", "category_tree")}
    properties = [paths["item_properties_a"], paths["item_properties_b"]]
    tables = {
        "shop_events": read_raw_events(spark, paths["shop_events"], "csv"),
        **{n: read_raw_properties(spark, [paths[n]], "csv") for n in ("item_properties_a", "item_properties_b")},
        "category_tree": read_category_tree(spark, paths["category_tree"], "csv"),
    }
    ingest_events(spark, paths["shop_events"], out_path(spark, export, "clean_events"), fmt="csv")
    items.build_item_snapshot(spark, properties, out_path(spark, export, "item_snapshot"), fmt="csv")
    load_category_tree(spark, paths["category_tree"], out_path(spark, export, "category_tree"), fmt="csv")
    reports = [profiling.column_report(t).select(F.lit(n).alias("source"), "*") for n, t in tables.items()]
    return reduce(DataFrame.unionAll, reports)


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.dataset_summary(events(spark, source_dir))


def approx_dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_dataset_summary(events(spark, source_dir))


def event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.event_type_counts(events(spark, source_dir))


def sample_events(spark: SparkSession, source_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return profiling.sample_events(events(spark, source_dir), fraction, seed)


def read_item_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return _read_props(spark, property_paths(source_dir))


def latest_item_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return items.latest_item_properties(read_raw_properties(spark, property_paths(source_dir)))


def item_snapshot_build(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    return items.build_item_snapshot(
        spark, property_paths(source_dir), out_path(spark, source_dir, "item_snapshot"), refresh
    )


def item_snapshot_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the current facts of the first file, then merge the second file as one batch."""
    a, b = property_paths(source_dir)
    root = out_path(spark, source_dir, f"item_facts_{dt.datetime.now():%Y%m%d%H%M%S%f}")
    table = items.fact_table(spark, root)
    items.upsert_item_facts(table, read_raw_properties(spark, [a]))
    return items.upsert_item_facts(table, read_raw_properties(spark, [b]))


#: the moment of the point-in-time fact query
AS_OF = dt.datetime(2025, 7, 1)


def item_facts_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return items.item_facts_as_of(read_raw_properties(spark, property_paths(source_dir)), as_of)


def category_tree_load(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    src = storage.join_path(source_dir, "category_tree.parquet")
    return load_category_tree(spark, src, out_path(spark, source_dir, "category_tree"), refresh)
