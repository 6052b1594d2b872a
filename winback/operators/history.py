"""How the customer base changes: churn per week, retention per month, moves between segments, feature drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.functions.tasks import in_even_tasks, tasks_for
from winback.operators.features import FEATURE_COLUMNS, feature_matrix
from winback.operators.labels import LABEL_DAYS, Bounds, labels_at, rolling_snapshots
from winback.operators.segments import rfm_scores, rfm_segments
from winback.sources.events import PURCHASE


def churn_trend(events: DataFrame, days: Mapping[str, int] = LABEL_DAYS) -> DataFrame:
    """Cohort size and churn rate at every weekly snapshot; an empty cohort keeps its row."""
    spark, snapshots = events.sparkSession, rolling_snapshots(events, days)
    weeks = spark.createDataFrame([(s,) for s in snapshots], "snapshot timestamp_ntz")
    if not snapshots:
        return weeks.selectExpr("snapshot", "0L n_customers", "0L n_churned", "double(NULL) churn_rate")
    labels = labels_at(events, [(s.isoformat(), Bounds.at(s, days)) for s in snapshots], tag=None)
    counts = labels.groupBy("snapshot").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("churned").cast("long")).alias("c"))
    return weeks.join(counts, "snapshot", "left").select(
        "snapshot", F.coalesce("n", F.lit(0)).alias("n_customers"), F.coalesce("c", F.lit(0)).alias("n_churned"),
        (F.col("c") / F.col("n")).alias("churn_rate"),
    )


def monthly_retention(events: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each month since.

    Runs to the month of the latest event of any kind; months in which nobody of a cohort bought are kept.
    """
    bought = events.where(F.col("event") == PURCHASE).select("visitorid", F.to_date(F.date_trunc("month", "event_date")).alias("month"))
    bought = bought.distinct()
    first = bought.groupBy("visitorid").agg(F.min("month").alias("cohort_month"))
    active = bought.join(first, "visitorid").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))
    last = events.agg(F.to_date(F.date_trunc("month", F.max("event_date"))).alias("last"))
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("n").alias("cohort_size"))
    grid = cohorts.crossJoin(F.broadcast(last)).select(  # one row
        "cohort_month", "cohort_size", F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")
    )
    n = F.coalesce("n", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        n.alias("n_active"), (n / F.col("cohort_size")).alias("retention"),
    )


def repurchase_curve(events: DataFrame) -> DataFrame:
    """Share of customers who have bought again, for each number of days since a purchase (Kaplan-Meier estimate).

    Every day on which a customer buys starts a wait for the next one.  Waits that are still open when the log ends count as
    long as they have been seen, so recent buyers don't pass for lost ones.  There is a row for every day up to the longest wait.
    """
    bought = events.where(F.col("event") == PURCHASE).select("visitorid", "event_date").distinct()
    last = F.broadcast(events.agg(F.max("event_date").alias("last")))  # one row
    again = F.lead("event_date").over(Window.partitionBy("visitorid").orderBy("event_date"))  # at most one row per day
    waits = bought.withColumn("again", again).crossJoin(last).groupBy(
        F.datediff(F.coalesce("again", "last"), "event_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("n"), F.count("again").alias("n_returned"))
    days = waits.agg(F.max("day").alias("longest")).where("longest > 0").select(F.explode(F.expr("sequence(1, longest)")).alias("day"))
    # from here on there is one row per day of the log
    filled = days.join(waits, "day", "left").fillna(0, ["n", "n_returned"])
    counted = filled.withColumn("n_waiting", F.sum("n").over(Window.orderBy(F.desc("day"))))
    still = F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(Window.orderBy("day"))
    return counted.select("day", "n_waiting", "n_returned", (1 - still).alias("share_returned"))


def segment_migration(events: DataFrame, days: Mapping[str, int] = LABEL_DAYS) -> DataFrame:
    """Customers per move between segments from each weekly snapshot to the next.

    Every cohort is scored on its own, all of them in the same three sorts.  NULL stands for customers outside the cohort of that week.
    """
    snapshots = rolling_snapshots(events, days)
    schema = "snapshot timestamp_ntz, from_segment string, to_segment string, n_customers bigint"
    if len(snapshots) < 2:
        return events.sparkSession.createDataFrame([], schema)
    labels = labels_at(events, [(str(i), Bounds.at(s, days)) for i, s in enumerate(snapshots)], tag="week")
    features = feature_matrix(events, labels, ["recency", "frequency", "monetary"], ["week", "visitorid"]).checkpoint()
    segments = rfm_segments(rfm_scores(features, within=["week"])).select(
        F.col("week").cast("int").alias("week"), "visitorid", "segment"
    ).checkpoint()
    earlier = segments.where(F.col("week") < len(snapshots) - 1).select(
        (F.col("week") + 1).alias("week"), "visitorid", F.col("segment").alias("from_segment")
    )
    later = segments.where("week > 0").withColumnRenamed("segment", "to_segment")
    times = events.sparkSession.createDataFrame(list(enumerate(snapshots)), "week int, snapshot timestamp_ntz")
    tasks, customer = tasks_for(segments), ["week", "visitorid"]
    moves = in_even_tasks(earlier, tasks, customer).join(in_even_tasks(later, tasks, customer), customer, "full").groupBy("week", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("n_customers")
    )
    return moves.join(F.broadcast(times), "week").select("snapshot", "from_segment", "to_segment", "n_customers")


def feature_drift(split_features: DataFrame, splits: tuple[str, ...] = ("train", "val", "test")) -> DataFrame:
    """Mean and population deviation of every feature in each split; an empty split keeps its rows."""
    values = split_features.select("split", *(F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS))
    long = values.unpivot("split", FEATURE_COLUMNS, "feature", "value")
    constant = F.min("value") == F.max("value")
    stats = long.groupBy("split", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.when(constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
        F.when(constant, 0.0).otherwise(F.stddev_pop("value")).alias("std"),
    )
    every = split_features.sparkSession.createDataFrame([(s, c) for s in splits for c in FEATURE_COLUMNS], "split string, feature string")
    return every.join(stats, ["split", "feature"], "left").select(
        "split", "feature", F.coalesce("n", F.lit(0)).alias("n_customers"), "mean", "std"
    )
