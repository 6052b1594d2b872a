"""Every exact job equals its plain-SQL statement on the sf0.01 tables."""

import pytest

from tests.compare import assert_same
from winback.plans import churn, prepare, segmentation
from winback.plans import sql_statements as R

CASES = [
    (prepare.event_ingest, R.EVENT_INGEST),
    (prepare.event_type_counts, R.EVENT_TYPE_COUNTS),
    (prepare.dataset_summary, R.DATASET_SUMMARY),
    (prepare.read_item_properties, R.READ_ITEM_PROPERTIES),
    (prepare.latest_item_properties, R.LATEST_ITEM_PROPERTIES),
    (prepare.item_snapshot_upsert, R.LATEST_ITEM_PROPERTIES),
    (prepare.item_facts_as_of, R.ITEM_FACTS_AS_OF),
    (prepare.category_tree_load, R.CATEGORY_TREE_LOAD),
    (churn.window_bounds, R.WINDOW_BOUNDS),
    (churn.churn_labeling, R.CHURN_LABELS),
    (churn.cohort_churn_rate, R.COHORT_CHURN_RATE),
    (churn.temporal_splits, R.TEMPORAL_SPLITS),
    (churn.rolling_churn_labels, R.ROLLING_CHURN_LABELS),
    (churn.observation_events, R.OBSERVATION_EVENTS),
    (churn.sessionize, R.SESSIONIZE),
    (churn.session_features, R.SESSION_FEATURES),
    (churn.feature_build, R.FEATURE_BUILD),
    (churn.recency_features, R.RECENCY_FEATURES),
    (churn.event_count_features, R.EVENT_COUNT_FEATURES),
    (churn.distinct_item_features, R.DISTINCT_ITEM_FEATURES),
    (churn.active_days, R.ACTIVE_DAYS),
    (churn.monetary_features, R.MONETARY_FEATURES),
    (churn.funnel_features, R.FUNNEL_FEATURES),
    (churn.trend_features, R.TREND_FEATURES),
    (churn.diversity_features, R.DIVERSITY_FEATURES),
    (segmentation.rfm_scores, R.RFM_SCORES),
    (segmentation.rfm_segments, R.RFM_SEGMENTS),
    (segmentation.segment_churn_rates, R.SEGMENT_CHURN_RATES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sql, sf01)


ODD_CASES = [
    (prepare.event_ingest, R.EVENT_INGEST),
    (prepare.latest_item_properties, R.LATEST_ITEM_PROPERTIES),
    (churn.churn_labeling, R.CHURN_LABELS),
    (churn.rolling_churn_labels, R.ROLLING_CHURN_LABELS),
    (churn.sessionize, R.SESSIONIZE),
    (churn.feature_build, R.FEATURE_BUILD),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_statement_on_odd_rows(spark, data_dir, job, sql):
    import os

    odd = os.path.join(data_dir, "odd")
    assert_same(job(spark, odd), sql, odd)
