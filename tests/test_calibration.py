"""Calibrated risks equal a brute-force isotonic fit; tuned and held-out risks see no row twice."""

import random

import pytest
from pyspark.sql import functions as F

from winback.operators import calibration, evaluation, models


def isotonic(points: list[tuple[float, int]]) -> dict[float, float]:
    """Least-squares non-decreasing fit by its min-max formula, one value per distinct risk."""
    risks = sorted({r for r, _ in points})
    sums = [sum(c for r, c in points if r == x) for x in risks]
    sizes = [sum(1 for r, _ in points if r == x) for x in risks]

    def mean(i, j):
        return sum(sums[i : j + 1]) / sum(sizes[i : j + 1])

    last = len(risks)
    return {
        x: max(min(mean(j, k) for k in range(i, last)) for j in range(i + 1))
        for i, x in enumerate(risks)
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_calibration_equals_brute_force(spark, seed):
    draw = random.Random(seed)
    risks = [round(draw.random(), 2) for _ in range(150)]
    points = [(r, int(draw.random() < r * r)) for r in risks]
    rows = spark.createDataFrame([(i, c, r) for i, (r, c) in enumerate(points)], "visitorid bigint, churned int, risk double")
    curve = calibration.fit_calibration(rows.repartition(7))
    got = calibration.calibrated(rows, curve).collect()
    want = isotonic(points)
    for r in got:
        assert r.calibrated_risk == pytest.approx(want[r.risk], abs=1e-12)
    assert sum(r.calibrated_risk for r in got) == pytest.approx(sum(c for _, c in points))


def test_calibration_between_and_beyond_known_risks(spark):
    known = spark.createDataFrame([(1, 0, 0.2), (2, 1, 0.6), (3, None, 0.1), (4, 1, None), (5, 1, float("nan"))],
                                  "visitorid bigint, churned int, risk double")
    curve = calibration.fit_calibration(known)
    asked = spark.createDataFrame([(0.0,), (0.2,), (0.3,), (0.6,), (0.9,)], "risk double")
    got = {r.risk: r.calibrated_risk for r in calibration.calibrated(asked, curve).collect()}
    assert got == pytest.approx({0.0: 0.0, 0.2: 0.0, 0.3: 0.25, 0.6: 1.0, 0.9: 1.0})


def test_held_out_risks_and_auc_per_group(spark):
    draw = random.Random(3)
    rows = [(i, i % 2, i % 2 + draw.gauss(0, 1)) for i in range(120)]
    folded = models.stratified_folds(spark.createDataFrame(rows, "visitorid bigint, churned int, a double"), 3).checkpoint()
    grid = [{"maxIter": 2, "maxDepth": 2}, {"maxIter": 3, "maxDepth": 1}]
    risks = models.held_out_risks(folded, ["a"], grid).checkpoint()
    assert risks.groupBy("candidate").count().collect() and risks.count() == 240
    assert risks.select("candidate", "visitorid").distinct().count() == 240

    alone = models.fit(folded.where("fold <> 2"), ["a"], **grid[1])
    want = {r.visitorid: r.risk for r in models.score(alone, folded.where("fold = 2")).collect()}
    assert {r.visitorid: r.risk for r in risks.where("candidate = 1 AND fold = 2").collect()} == want

    groups = {(r.candidate, r.fold): r.auc for r in evaluation.roc_auc_by(risks, ["candidate", "fold"]).collect()}
    assert len(groups) == 6
    for (candidate, fold), auc in groups.items():
        part = risks.where((F.col("candidate") == candidate) & (F.col("fold") == fold))
        assert auc == pytest.approx(evaluation.roc_auc(part).first().auc)


def test_auc_of_a_group_without_a_class_is_null(spark):
    rows = spark.createDataFrame([(1, 1, 0.5, 1), (2, 1, 0.7, 1), (1, 0, 0.5, 2), (2, 1, 0.7, 2)],
                                 "visitorid bigint, churned int, risk double, fold int")
    assert {r.fold: r.auc for r in evaluation.roc_auc_by(rows, ["fold"]).collect()} == {1: None, 2: 1.0}
