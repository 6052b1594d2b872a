"""Model invariants on a seeded planted signal (small ensembles keep the tests quick)."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from winback.operators import clustering, evaluation, models

COLS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 600
    X = rng.normal(size=(n, 4))
    logit = 2.5 * X[:, 0] - 1.5 * X[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, int(y[i]), *map(float, X[i])) for i in range(n)]
    return spark.createDataFrame(rows, "visitorid bigint, churned int, a double, b double, c double, d double")


@pytest.mark.parametrize("kind,params", [
    ("logistic", {}),
    ("random_forest", {"numTrees": 10, "maxDepth": 4}),
    ("gbt", {"maxIter": 8, "maxDepth": 3}),
    ("balanced_gbt", {"maxIter": 8, "maxDepth": 3}),
])
def test_models_learn_the_signal(planted, kind, params):
    model = models.fit(planted, COLS, kind, **params)
    scored = models.score(model, planted, keep=("visitorid", "churned"))
    risks = [r.risk for r in scored.collect()]
    assert all(0.0 <= r <= 1.0 for r in risks)
    assert evaluation.roc_auc(scored).collect()[0].auc > 0.8
    again = {r.visitorid: r.risk for r in models.score(model, planted).collect()}
    assert again == {r.visitorid: r.risk for r in scored.collect()}


@pytest.mark.parametrize("kind", ["logistic", "random_forest"])
def test_models_work_in_a_session_that_observed_a_query(planted, kind):
    seen = Observation("rows")
    planted.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 600
    params = {"numTrees": 3, "maxDepth": 2} if kind == "random_forest" else {}
    assert models.score(models.fit(planted, COLS, kind, **params), planted).count() == 600


def test_unknown_model_type(planted):
    with pytest.raises(ValueError):
        models.fit(planted, COLS, "lightgbm")


def test_fits_do_not_depend_on_partitioning(planted):
    def risks(rows):
        model = models.fit(rows, COLS, "random_forest", numTrees=5, maxDepth=4)
        return {r.visitorid: r.risk for r in models.score(model, planted).collect()}

    assert risks(planted.repartition(2, "a")) == risks(planted.repartition(5, "b").orderBy("c"))
    columns = planted.select("visitorid", *COLS)
    first, second = (
        {r.visitorid: r.cluster for r in clustering.kmeans_clusters(rows, k=3).collect()}
        for rows in (columns.repartition(2, "a"), columns.repartition(5, "b"))
    )
    assert first == second


def test_stratified_folds(planted):
    folds = models.stratified_folds(planted, 5).collect()
    assert len(folds) == 600 and len({r.visitorid for r in folds}) == 600
    for cls in (0, 1):
        sizes = [sum(1 for r in folds if r.churned == cls and r.fold == f) for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def test_kmeans_laws(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [8, 8], [-8, 8]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(50, 2)) for c in centres])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "visitorid bigint, x double, y double")
    got = clustering.kmeans_clusters(df, k=3).collect()
    labels = {r.visitorid: r.cluster for r in got}
    groups = {labels[i * 50] for i in range(3)}
    assert len(groups) == 3
    for g in range(3):
        assert len({labels[i] for i in range(g * 50, g * 50 + 50)}) == 1
    elbow = {r.k: r.wssse for r in clustering.kmeans_elbow(df, max_k=4).collect()}
    assert elbow[3] < elbow[2] and elbow[2] <= 150 * 2


def test_fits_of_some_ten_thousand_rows_take_one_task_a_step(spark):
    rows = spark.range(60_000).withColumnRenamed("id", "visitorid")
    assert models.in_fixed_order(rows).rdd.getNumPartitions() == 1
