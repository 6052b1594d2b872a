"""Current and point-in-time item facts from the property change log.

The newest row per ``(itemid, property)`` wins: greatest timestamp, then
greatest value (text compared by code points, NULL lowest).  That is one
``max`` over a ``(timestamp, value)`` struct, aggregated partially on the
map side, so popular items do not concentrate in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.functions.columns import epoch_ms_to_ts, ts_to_epoch_ms
from winback.sources import storage
from winback.sources.parts import PartedTable


def latest_item_properties(raw: DataFrame) -> DataFrame:
    """One row per (itemid, property): value and ``updated_at`` of the newest row."""
    best = raw.groupBy("itemid", "property").agg(F.max(F.struct("timestamp", "value")).alias("b"))
    return best.select(
        "itemid", "property", F.col("b.value").alias("value"), epoch_ms_to_ts("b.timestamp").alias("updated_at")
    )


def item_facts_as_of(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Facts as they stood at ``as_of``: only rows at or before it count.

    The bound is a literal on the raw millisecond column, so it reaches the
    Parquet scan as a pushed filter.
    """
    return latest_item_properties(raw.where(F.col("timestamp") <= F.lit(ts_to_epoch_ms(as_of))))


def item_snapshot(latest: DataFrame) -> DataFrame:
    """One row per item: a map of all current properties plus category and availability."""
    return latest.groupBy("itemid").agg(
        F.map_from_entries(F.collect_list(F.struct("property", "value"))).alias("properties"),
        F.max(F.when(F.col("property") == "categoryid", F.col("value"))).alias("category"),
        F.max(F.when(F.col("property") == "available", F.col("value"))).alias("available"),
    )


def build_item_snapshot(
    spark: SparkSession, raw_paths: list[str], target: str, refresh: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Store the item snapshot; reused while the property files are unchanged."""
    from winback.sources.items import read_raw_properties

    def build() -> DataFrame:
        return item_snapshot(latest_item_properties(read_raw_properties(spark, raw_paths, fmt)))

    if not any(storage.path_exists(spark, p) for p in raw_paths):
        raise FileNotFoundError(f"none of the item property files exist: {raw_paths}")
    return storage.stored(spark, target, build, raw_paths, refresh)


def top_categories(tree: DataFrame) -> DataFrame:
    """``categoryid`` and the ``top_category`` that its parents lead to.

    Categories whose parents are missing from the tree or run in a circle are left out.  Every turn
    doubles the number of steps taken, so the turns grow with the logarithm of the depth.
    """
    storage.shared_root(tree.sparkSession)  # checkpoints need the session's checkpoint directory
    known = tree.select("categoryid", "parentid").distinct()
    found = known.where(F.col("parentid").isNull()).select("categoryid", F.col("categoryid").alias("top_category"))
    ahead = known.where(F.col("parentid").isNotNull()).select("categoryid", F.col("parentid").alias("at"))
    for _ in range(max(1, known.count()).bit_length()):
        reached = ahead.join(found.withColumnRenamed("categoryid", "at"), "at").select("categoryid", "top_category")
        ahead = ahead.join(ahead.select(F.col("categoryid").alias("at"), F.col("at").alias("next")), "at").select(
            "categoryid", F.col("next").alias("at")
        ).checkpoint()
        found = found.union(reached).distinct().checkpoint()
        if ahead.isEmpty():
            break
    return found


def category_affinity(events: DataFrame, snapshot: DataFrame, tree: DataFrame) -> DataFrame:
    """Share of each customer's ``events`` per top-level category; NULL gathers items without one.

    ``snapshot`` has each item's current ``category`` as text, which must be the number of one in the tree.
    """
    tops = top_categories(tree).select(F.col("categoryid").cast("string").alias("category"), "top_category")
    items = snapshot.select("itemid", "category").join(tops, "category").select("itemid", "top_category")
    counts = events.join(items, "itemid", "left").groupBy("visitorid", "top_category").agg(F.count(F.lit(1)).alias("n_events"))
    everything = F.sum("n_events").over(Window.partitionBy("visitorid"))  # one row per category of the customer
    return counts.withColumn("share", F.col("n_events") / everything)


def merge_latest(current: DataFrame, batch_latest: DataFrame) -> DataFrame:
    """Current-value table merged with a batch's best rows; a row is replaced only by a newer one.

    Union then ``max`` per key equals "replace when newer, insert when new,
    keep otherwise", and merging the same batch twice changes nothing.
    """
    cols = ["itemid", "property", "value", "updated_at"]
    both = current.select(*cols).unionByName(batch_latest.select(*cols))
    best = both.groupBy("itemid", "property").agg(F.max(F.struct("updated_at", "value")).alias("b"))
    return best.select("itemid", "property", F.col("b.value").alias("value"), F.col("b.updated_at").alias("updated_at"))


#: columns of a stored table of current facts
FACT_SCHEMA = "itemid bigint, property string, value string, updated_at timestamp_ntz"


def fact_table(spark: SparkSession, root: str, parts: int = 64) -> PartedTable:
    """The stored current value of every item property, in parts of whole items."""
    return PartedTable(spark, root, FACT_SCHEMA, ["itemid"], parts)


def upsert_item_facts(table: PartedTable, batch_raw: DataFrame) -> DataFrame:
    """Merge a batch of raw fact rows into the stored current values; parts without an item of the batch stay as they are."""
    return table.change(latest_item_properties(batch_raw), merge_latest)
