"""Item fact change log (two files), category tree and campaign scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.functions.columns import epoch_ms_to_ts
from winback.sources import storage
from winback.sources.events import read_typed

#: declared schema of the item property files
RAW_PROPERTY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CATEGORY_SCHEMA = T.StructType(
    [T.StructField("categoryid", T.LongType()), T.StructField("parentid", T.LongType())]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
        T.StructField("response", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("top_pct", T.DoubleType()),
    ]
)

PROPERTY_FILES = ("item_properties_a.parquet", "item_properties_b.parquet")


def read_raw_properties(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Union of whichever property files exist, every row kept; none existing is an error."""
    present = [p for p in paths if storage.path_exists(spark, p)]
    if not present:
        raise FileNotFoundError(f"none of the item property files exist: {paths}")
    parts = [read_typed(spark, p, RAW_PROPERTY_SCHEMA, fmt) for p in present]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def property_paths(source_dir: str) -> list[str]:
    return [storage.join_path(source_dir, f) for f in PROPERTY_FILES]


def read_item_properties(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The long fact table with ``ts`` as a zone-less timestamp; values copied unchanged."""
    raw = read_raw_properties(spark, paths)
    return raw.select(epoch_ms_to_ts("timestamp").alias("ts"), "itemid", "property", "value")


def read_category_tree(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The category tree with its declared types; rows are kept as they are."""
    return read_typed(spark, path, CATEGORY_SCHEMA, fmt)


def load_category_tree(
    spark: SparkSession, path: str, target: str, refresh: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Store the category tree as a table for later joins (reused until the source changes)."""
    if not storage.path_exists(spark, path):
        raise FileNotFoundError(path)
    return storage.stored(spark, target, lambda: read_category_tree(spark, path, fmt), [path], refresh)


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    """Campaign scenarios with their declared types, in the file's order."""
    return read_typed(spark, path, SCENARIO_SCHEMA)


__all__ = [
    "CATEGORY_SCHEMA", "RAW_PROPERTY_SCHEMA", "SCENARIO_SCHEMA", "load_category_tree", "property_paths",
    "read_category_tree", "read_item_properties", "read_raw_properties", "read_scenarios", "F",
]
