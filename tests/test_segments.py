"""RFM scores, the segment rule table and segment summaries."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from winback.operators import profiling
from winback.operators import segments as S

CELLS = {
    "Champions": 8, "Loyal": 19, "PotentialLoyalist": 10, "Recent": 6, "Promising": 4, "AboutToSleep": 3,
    "AtRisk": 17, "CantLose": 0,
}


def test_all_125_triples(spark):
    rows = [(i, r, f, m) for i, (r, f, m) in enumerate(itertools.product(range(1, 6), repeat=3))]
    df = spark.createDataFrame(rows, "visitorid bigint, R int, F int, M int")
    counts = {r.segment: r["count"] for r in S.rfm_segments(df).groupBy("segment").count().collect()}
    for name, n in CELLS.items():
        assert counts.get(name, 0) == n
    assert counts["NeedsAttn"] == 6 + 26
    assert counts["Hibernating"] == 4 + 22


def test_rfm_scores_bins(spark):
    rows = [(i, 10 - i, i, i % 3) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "visitorid bigint, days_since_purchase bigint, transaction_count bigint, total_items bigint")
    got = {r.visitorid: r for r in S.rfm_scores(df).collect()}
    assert [got[i].F for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]
    assert [got[i].R for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]
    assert got[1].RFM_str == f"{got[1].R}{got[1].F}{got[1].M}"
    none = S.rfm_scores(df, r_col=None)
    assert {r.R for r in none.collect()} == {3}
    with pytest.raises(ValueError):
        S.rfm_scores(df, m_col="unknown")


def test_summary_formatting(spark):
    rows = [("Loyal", 8, 0.125, 0.0, 14.5, 2.25, 0.05, "x" * 60)]
    prof = spark.createDataFrame(
        rows, "segment string, n_customers bigint, share double, avg_risk double, avg_recency double, "
              "avg_frequency double, avg_value double, action string",
    )
    r = S.segment_summary(prof).collect()[0]
    assert (r.pct, r.churn, r.recency, r.freq, r.monetary) == ("12.5%", "-", "14d", "2.2", "0.1")
    assert r.action == "x" * 50 + "..."


def test_standardize_long(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "visitorid bigint, a double, b double")
    got = {(r.visitorid, r.feature): r.z for r in S.standardize_features(df).collect()}
    assert got == {(1, "a"): -1.0, (2, "a"): 1.0, (1, "b"): 0.0, (2, "b"): 0.0}


def test_groups_are_scored_among_themselves(spark):
    draw = random.Random(4)
    rows = [(week, i, draw.randint(0, 9), draw.randint(1, 4), draw.randint(1, 30)) for week in "abc" for i in range(draw.randint(1, 40))]
    table = spark.createDataFrame(
        rows, "week string, visitorid bigint, days_since_purchase bigint, transaction_count bigint, total_items bigint"
    )
    together = S.rfm_scores(table, within=["week"]).collect()
    for week in "abc":
        alone = S.rfm_scores(table.where(F.col("week") == week)).collect()
        assert sorted(tuple(r)[1:] for r in together if r.week == week) == sorted(map(tuple, alone))


def test_distinct_ids_of_any_sign(spark):
    ids = [None, 0, 1, -1, 32768, 32769, -32768, 2**62, -(2**62), 1, 2**62]
    table = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(4)
    assert profiling.distinct_ids(table, "id").first().id == len(set(ids)) - 1
    assert profiling.distinct_ids(table.where("false"), "id").first().id == 0
