"""The end-to-end job: raw log to a ranked list of customers worth a retention offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.config import DEFAULT_CAMPAIGN, DEFAULT_LTV, Campaign
from winback.operators import campaigns
from winback.plans import modeling, prepare, segmentation
from winback.plans.common import out_path
from winback.sources.storage import write_table


def campaign_planning(
    spark: SparkSession,
    source_dir: str,
    scored: DataFrame,
    segments: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    ltv: float = DEFAULT_LTV,
) -> DataFrame:
    """Price the thresholds, store that table, and store the target list at the best one."""
    opt, targets = campaigns.campaign_plan(scored, segments, campaign, ltv)
    write_table(opt, out_path(spark, source_dir, "threshold_table"))
    return write_table(targets, out_path(spark, source_dir, "target_list")).select(
        "position", "visitorid", "risk", "segment", "priority", "exp_value", "threshold"
    )


def retention_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, train and save the model, score, segment, price and write the target list."""
    prepare.event_ingest(spark, source_dir)
    modeling.churn_model_training(spark, source_dir)
    scores = modeling.churn_batch_scoring(spark, source_dir)
    seg = segmentation.customer_segmentation(spark, source_dir)
    return campaign_planning(spark, source_dir, scores.select("visitorid", "risk"), seg).orderBy(F.col("position"))
