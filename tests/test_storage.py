"""Stored tables: reuse across sessions, rebuilds, and logs without rows."""

import tempfile

from pyspark.sql import functions as F

from winback.plans import churn, prepare
from winback.sources import storage
from winback.sources.events import RAW_EVENT_SCHEMA


def test_root_is_the_configured_folder(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = storage.shared_root(spark)
    spark.sparkContext.setCheckpointDir(folder)  # as each new session does: Spark adds a random name
    first = storage.shared_root(spark)
    spark.sparkContext.setCheckpointDir(folder)
    assert storage.shared_root(spark) == first and first.endswith(folder)
    spark.sparkContext.setCheckpointDir(before)


def test_rebuilt_when_settings_change(spark):
    path, built = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", []

    def build():
        built.append(1)
        return spark.range(3)

    for settings in ({"a": 1}, {"a": 1}, {"a": 2}):
        assert storage.stored(spark, path, build, [], settings=settings).count() == 3
    assert len(built) == 2


def test_log_without_rows(spark):
    shop = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], RAW_EVENT_SCHEMA).write.parquet(f"{shop}/shop_events.parquet")
    assert prepare.event_ingest(spark, shop).count() == 0
    assert prepare.dataset_summary(spark, shop).first().n_events == 0
    assert churn.window_bounds(spark, shop).count() == churn.churn_labeling(spark, shop).count() == 0
    assert churn.cohort_churn_rate(spark, shop).first().n_customers == 0


def test_clean_log_has_few_files(spark):
    shop = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(4000).select(
        (F.lit(1_700_000_000_000) + F.col("id") % 5 * 86_400_000).alias("timestamp"), (F.col("id") + 1).alias("visitorid"),
        F.lit("view").alias("event"), F.lit(1).cast("long").alias("itemid"), F.lit(None).cast("long").alias("transactionid"),
    )
    rows.repartition(8).write.parquet(f"{shop}/shop_events.parquet")
    clean = prepare.event_ingest(spark, shop)
    assert clean.count() == 4000 and len(clean.inputFiles()) == 5


def test_approximate_counts_ignore_row_order(spark):
    from winback.operators.profiling import approx_dataset_summary

    ids = spark.range(60_000).select(
        F.lit(None).cast("timestamp_ntz").alias("ts"), F.col("id").alias("visitorid"), F.lit("view").alias("event"),
        F.col("id").alias("itemid"), F.col("id").alias("transactionid"),
    ).coalesce(1)
    orders = [ids, ids.sortWithinPartitions(F.desc("visitorid")), ids.sortWithinPartitions(F.hash("visitorid"))]
    found = {approx_dataset_summary(x).first().n_visitors for x in orders}
    assert len(found) == 1 and abs(found.pop() - 60_000) < 1200
