"""Labelling and feature jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.functions.columns import epoch_ms_to_ts
from winback.operators import features as feats
from winback.operators import baskets, campaigns, history, items, lifetime
from winback.operators import labels as lab
from winback.plans import prepare
from winback.plans.common import default_labels, events, out_path
from winback.sources.items import property_paths, read_raw_properties, read_scenarios
from winback.sources.storage import join_path, write_table

log = logging.getLogger(__name__)


def window_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab.window_bounds(events(spark, source_dir))


def churn_labeling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label the default cohort, store the labels and log cohort size and churn rate."""
    labels = write_table(default_labels(spark, source_dir), out_path(spark, source_dir, "labels"))
    r = lab.cohort_churn_rate(labels).collect()[0]
    log.info("cohort: %d customers, churn rate %s", r["n_customers"], r["churn_rate"])
    return labels.select(*lab.LABEL_COLUMNS)


def cohort_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab.cohort_churn_rate(default_labels(spark, source_dir))


def temporal_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab.temporal_splits(events(spark, source_dir))


def rolling_churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return lab.rolling_churn_labels(events(spark, source_dir))


def churn_trend_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly churn rates for a retention dashboard."""
    return history.churn_trend(events(spark, source_dir))


def monthly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat purchases by month of first purchase."""
    return history.monthly_retention(events(spark, source_dir))


def repurchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How soon customers buy again, to choose windows that tell churn from an ordinary pause."""
    return history.repurchase_curve(events(spark, source_dir))


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly moves of customers between RFM segments."""
    return history.segment_migration(events(spark, source_dir))


def item_category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """What kinds of items each customer of the default cohort cares about."""
    snapshot = prepare.item_snapshot_build(spark, source_dir)
    return items.category_affinity(observation_events(spark, source_dir), snapshot, prepare.category_tree_load(spark, source_dir))


def revenue_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer of the default cohort spent, at the prices of the time."""
    ev = events(spark, source_dir)
    labels = lab.churn_labels(ev)
    facts = read_raw_properties(spark, property_paths(source_dir))
    return baskets.revenue_features(feats.observation_events(ev, labels), labels, facts)


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items that returning customers often buy together."""
    return baskets.basket_pairs(events(spark, source_dir))


def winback_offers(spark: SparkSession, source_dir: str, targets: DataFrame) -> DataFrame:
    """Content of a win-back campaign: what the customers on a target list left in the cart."""
    end = F.broadcast(window_bounds(spark, source_dir).select("obs_end"))  # one row
    facts = read_raw_properties(spark, property_paths(source_dir))
    known = facts.join(end, epoch_ms_to_ts("timestamp") <= F.col("obs_end"), "left_semi")
    return baskets.winback_offers(targets, observation_events(spark, source_dir), known)


def offer_plan(spark: SparkSession, source_dir: str, scored: DataFrame) -> DataFrame:
    """The stored campaign that earns most on each scored customer, given what they spent."""
    scenarios = read_scenarios(spark, join_path(source_dir, "campaign_scenarios.parquet"))
    return campaigns.offer_plan(scored, revenue_features(spark, source_dir), scenarios)


def buy_till_you_die(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which buyers are still active, forecast from their purchase dates without training labels."""
    return lifetime.active_customers(events(spark, source_dir))


def observation_events(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = events(spark, source_dir)
    return feats.observation_events(ev, lab.churn_labels(ev))


def sessionize(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = events(spark, source_dir)
    return feats.sessionize(ev, lab.churn_labels(ev))


def session_features(spark: SparkSession, source_dir: str) -> DataFrame:
    ev = events(spark, source_dir)
    return feats.session_features(feats.sessionize(ev, lab.churn_labels(ev)))


def feature_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the 28-column feature matrix of the default cohort and store it."""
    ev = events(spark, source_dir)
    fm = feats.feature_matrix(ev, lab.churn_labels(ev))
    return write_table(fm, out_path(spark, source_dir, "features")).select("visitorid", "churned", *feats.FEATURE_COLUMNS)


def _family(spark: SparkSession, source_dir: str, families: list[str], cols: list[str]) -> DataFrame:
    ev = events(spark, source_dir)
    return feats.feature_matrix(ev, lab.churn_labels(ev), families=families).select("visitorid", *cols)


def recency_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _family(spark, source_dir, ["recency"], feats.FAMILIES["recency"])


def event_count_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _family(spark, source_dir, ["frequency"], ["view_count", "addtocart_count", "transaction_count", "total_events"])


def distinct_item_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _family(spark, source_dir, ["frequency"], ["uniq_view", "uniq_addtocart", "uniq_transaction"])


def active_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return _family(spark, source_dir, ["frequency"], ["active_days"])


def monetary_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _family(spark, source_dir, ["monetary"], feats.FAMILIES["monetary"])


def funnel_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _family(spark, source_dir, ["engagement"], feats.FAMILIES["engagement"])


def trend_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _family(spark, source_dir, ["trend"], feats.FAMILIES["trend"])


def diversity_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _family(spark, source_dir, ["category"], feats.FAMILIES["category"])
