"""Evaluation and campaign operators on small scored tables with known answers."""

import pytest
from pyspark.sql import functions as F

from winback.operators import campaigns as C
from winback.operators import evaluation as E
from winback.operators import models as M

SCHEMA = "visitorid bigint, churned int, risk double"


@pytest.fixture(scope="module")
def four(spark):
    return spark.createDataFrame([(1, 1, 0.875), (2, 0, 0.5), (3, 1, 0.5), (4, 0, 0.125)], SCHEMA)


def test_auc_ap_threshold_metrics(four):
    assert E.roc_auc(four).collect()[0].auc == pytest.approx(0.875)
    assert E.average_precision(four).collect()[0][0] == pytest.approx(5 / 6)
    t = E.threshold_metrics(four, 0.5).collect()[0]
    assert (t.tp, t.fp, t.tn, t.fn) == (2, 1, 1, 0)
    assert (t.precision, t.recall, t.f1) == pytest.approx((2 / 3, 1.0, 0.8))


def test_auc_single_class_is_null(spark):
    one = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.4)], SCHEMA)
    assert E.roc_auc(one).collect()[0].auc is None
    assert E.approx_roc_auc(one).collect()[0].auc_approx is None


def test_approx_auc_within_one_percent(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    rows = [(i, int(rng.random() < 0.4), float(rng.random())) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = E.roc_auc(df).collect()[0].auc
    approx = E.approx_roc_auc(df).collect()[0].auc_approx
    assert abs(approx - exact) <= 0.01 * exact


def test_approx_auc_divides_crowded_cells(spark):
    # all but one risk lie so close together that the first histogram sees one cell
    rows = [(i, i * 7 % 3 % 2, 1e-9 * i) for i in range(500)] + [(500, 1, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert E.approx_roc_auc(df).first().auc_approx == pytest.approx(E.roc_auc(df).first().auc, rel=0.01)


def test_every_scenario_keeps_its_row(spark, four):
    plans = spark.createDataFrame(
        [("b", 1.0, 0.0, 0.5, 1.0, None, 50.0), ("a", 1.0, 0.0, 0.5, 1.0, 0.9, None), ("c", 1.0, 0.0, 0.5, 1.0, None, None)],
        "name string, cost double, discount double, lift double, response double, threshold double, top_pct double",
    )
    got = C.compare_campaigns(four, plans).collect()
    assert [(r.campaign, r.n_total, r.n_targeted, r.total_cost) for r in got] == [("b", 4, 3, 3.0), ("a", 4, 0, 0.0), ("c", 4, 3, 3.0)]
    nobody = four.where("false")
    assert [(r.campaign, r.n_total) for r in C.compare_campaigns(nobody, plans).collect()] == [("b", 0), ("a", 0), ("c", 0)]
    assert C.campaign_roi(nobody).first().n_total == 0
    assert C.optimize_threshold(nobody).count() == 9 and C.roi_sensitivity(nobody).count() == 19
    groups = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, "y")], "visitorid bigint, segment string")
    assert {(r.segment, r.n_total, r.n_targeted) for r in C.campaign_by_segment(four, groups).collect()} == {("x", 2, 2), ("y", 2, 1)}


def test_precision_lift_and_report(spark):
    rows = [(i, int(i <= 3), 1.0 - i / 100) for i in range(1, 21)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: r for r in E.precision_lift_at_k(df).collect()}
    assert got[5].n_top == 1 and got[5].precision == 1.0 and got[5].lift == pytest.approx(1 / 0.15)
    assert got[20].n_top == 4 and got[20].precision == 0.75
    rep = {r.label: r for r in E.classification_report(df, 0.9).collect()}
    assert rep["accuracy"].support == 20 and rep["1"].support == 3 and rep["0"].support == 17


def test_calibration_right_closed(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (2, 0, 0.0), (3, 1, 0.55), (4, 0, 1.0)], SCHEMA)
    got = {r.bin: r.n for r in E.calibration_curve(df).collect()}
    assert got == {4: 1, 0: 1, 5: 1, 9: 1}


@pytest.fixture(scope="module")
def two_groups(spark):
    rows = [(i, 1, 0.75) for i in range(100)] + [(100 + i, 0, 0.25) for i in range(100)]
    return spark.createDataFrame(rows, SCHEMA)


def test_campaign_roi_default(two_groups):
    r = C.campaign_roi(two_groups, ltv=100.0).collect()[0]
    assert (r.n_targeted, r.churners_baseline, r.saves) == (100, 75, 4)
    assert (r.total_cost, r.inc_rev, r.roi, r.cps) == pytest.approx((800.0, -400.0, -0.5, 200.0))
    assert r.be_lift == pytest.approx(800 / 2250)


def test_campaign_roi_empty_audience(two_groups):
    r = C.campaign_roi(two_groups, ltv=100.0, threshold=0.9).collect()[0]
    assert (r.n_targeted, r.roi, r.cps, r.be_lift) == (0, 0.0, 1e9, 1e9)


def test_top_pct_keeps_ties(spark):
    df = spark.createDataFrame([(i, 0, float(v)) for i, v in enumerate([1, 2, 3, 3, 3, 4])], SCHEMA)
    got = sorted(r.visitorid for r in C.campaign_audience(df, top_pct=50).collect())
    assert got == [2, 3, 4, 5]
    approx = sorted(r.visitorid for r in C.approx_top_pct_audience(df, 50).collect())
    assert approx == got


def test_targeting_terciles(spark):
    rows = [(i, 0, 0.5 + i / 100) for i in range(1, 8)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r.position, r.visitorid, r.priority) for r in C.targeting_list(df).orderBy("position").collect()]
    assert [p for p, _, _ in got] == list(range(1, 8))
    assert [v for _, v, _ in got] == [7, 6, 5, 4, 3, 2, 1]
    # ascending ranks 1..7 fall in bins 1,1,1,2,2,3,3
    assert [t for _, _, t in got] == ["Critical", "Critical", "Hi", "Hi", "Med", "Med", "Med"]


def test_optimize_marks_one_best(spark, two_groups):
    opt = C.optimize_threshold(two_groups, ltv=1000.0).collect()
    assert sum(r.best for r in opt) == 1
    none = C.optimize_threshold(two_groups, ltv=1.0).collect()
    assert sum(r.best for r in none) == 0 and len(none) == 9


def test_sensitivity_grid(two_groups):
    out = C.roi_sensitivity(two_groups)
    assert out.count() == 19
    assert out.groupBy("parameter").count().orderBy("parameter").collect()[0]["count"] == 6


def test_predict_and_weights(spark, four):
    p = {r.visitorid: r.predicted for r in M.predict_churn(four).collect()}
    assert p == {1: 1, 2: 1, 3: 1, 4: 0}
    w = M.balanced_weights(spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0)], "visitorid bigint, churned int"))
    got = {r.visitorid: r.weight for r in w.collect()}
    assert got == pytest.approx({1: 2.0, 2: 4 / 6, 3: 4 / 6, 4: 4 / 6})
    assert sum(v for k, v in got.items() if k != 1) == pytest.approx(2.0)
    assert F is not None


def test_approx_top_pct_matches_exact_interpolation(spark):
    import numpy as np

    vals = [float(v) for v in np.random.default_rng(11).random(427)]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(vals)], SCHEMA)
    lo, hi = np.percentile(vals, 89.9), np.percentile(vals, 90.1)
    got = {r.visitorid for r in C.approx_top_pct_audience(df, 10.0).collect()}
    assert {i for i, v in enumerate(vals) if v > hi} <= got
    assert not {i for i, v in enumerate(vals) if v < lo} & got
    exact = {r.visitorid for r in C.campaign_audience(df, top_pct=10.0).collect()}
    assert got == exact


def test_offer_plan_takes_the_best_open_campaign(spark):
    scored = spark.createDataFrame(
        [(1, 1, 0.9), (2, 0, 0.6), (3, 0, 0.2), (4, 0, None), (5, 0, float("nan")), (6, 1, 0.9), (7, 1, 0.9)], SCHEMA
    )
    revenue = spark.createDataFrame([(1, 100.0), (2, 100.0), (3, 900.0), (4, 9.0), (5, 9.0), (6, 0.0), (7, float("nan"))], "visitorid bigint, revenue double")
    scenarios = spark.createDataFrame(
        [("rich", 5.0, 10.0, 1.0, 0.5, 0.8, None), ("plain", 1.0, 0.0, 0.5, 0.5, 0.5, None), ("Plain", 1.0, 0.0, 0.5, 0.5, None, None)],
        "name string, cost double, discount double, lift double, response double, threshold double, top_pct double",
    )
    got = {r.visitorid: (r.campaign, r.exp_gain) for r in C.offer_plan(scored, revenue, scenarios).collect()}
    assert got[1] == ("rich", pytest.approx(0.9 * 0.5 * 100 - 10)) and got[2] == ("Plain", pytest.approx(14.0))
    assert all(got[i] == (None, 0.0) for i in (3, 4, 5, 6, 7))
    fewer = {r.visitorid: r.exp_gain for r in C.offer_plan(scored, revenue, scenarios.where("name != 'rich'")).collect()}
    assert all(fewer[i] <= got[i][1] for i in got)
