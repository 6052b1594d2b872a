"""Jobs and operators that build on each other, checked by plain counting or by their laws."""

import datetime as dt
import random
import threading
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from winback.operators import evaluation, history, items, models, profiling, segments
from winback.operators.features import FEATURE_COLUMNS
from winback.plans import modeling


@pytest.fixture()
def small_models(monkeypatch):
    """Few and shallow trees, so that whole jobs run in seconds."""
    for kind, params in (("random_forest", {"numTrees": 5, "maxDepth": 3}), ("gbt", {"maxIter": 3}), ("balanced_gbt", {"maxIter": 3})):
        monkeypatch.setitem(models.DEFAULT_PARAMS, kind, {**models.DEFAULT_PARAMS[kind], **params})


def test_model_jobs(spark, sf01, small_models):
    compared = modeling.compare_models(spark, sf01).collect()
    assert sorted(r["rank"] for r in compared) == [1, 2, 3]
    assert all(r.error is None and 0.5 < r.auc <= 1 for r in compared)

    splits = {r.split: r for r in modeling.churn_model_training(spark, sf01).collect()}
    sizes = {r.split: r["count"] for r in modeling.split_feature_table(spark, sf01).groupBy("split").count().collect()}
    assert {s: r.n_customers for s, r in splits.items()} == sizes and splits["train"].auc > 0.6

    scores = modeling.churn_batch_scoring(spark, sf01)
    assert scores.count() == scores.select("visitorid").distinct().count() == modeling.feature_table(spark, sf01).count()
    assert scores.where("predicted <> int(risk >= 0.5) OR risk < 0 OR risk > 1").count() == 0


def test_cross_validation_fits_folds_side_by_side(spark, sf01, small_models, monkeypatch):
    fit, together = models.fit, threading.Barrier(2)

    def met(*args, **settings):
        together.wait(timeout=60)  # breaks unless another fit begins meanwhile
        return fit(*args, **settings)

    monkeypatch.setattr(models, "fit", met)
    folds = sorted(modeling.cross_validate(spark, sf01, k=4).collect())
    assert [r.fold for r in folds] == [1, 2, 3, 4] and all(0.5 < r.auc <= 1 for r in folds)
    assert sum(r.n_customers for r in folds) == modeling.feature_table(spark, sf01).count()


def test_calibration_and_tuning_jobs(spark, sf01, small_models, monkeypatch):
    calibrated = sorted(modeling.risk_calibration(spark, sf01).collect(), key=lambda r: r.risk)
    assert len(calibrated) == modeling.split_feature_table(spark, sf01).where("split = 'test'").count()
    assert all(a.calibrated_risk <= b.calibrated_risk + 1e-12 for a, b in zip(calibrated, calibrated[1:], strict=False))
    assert all(0 <= r.calibrated_risk <= 1 for r in calibrated)

    monkeypatch.setattr(modeling, "TUNED_RATES", (0.1,))
    tuned = modeling.model_tuning(spark, sf01).collect()
    assert [r.max_depth for r in tuned] == [3, 6] and sum(r.chosen for r in tuned) == 1
    assert all((r.test_auc is not None) == r.chosen for r in tuned)
    assert max(tuned, key=lambda r: (r.cv_auc, -r.max_depth)).chosen


def test_sample_has_exact_size_and_only_known_rows(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [(start + dt.timedelta(minutes=i % 40), i % 7 + 1, "view", i % 5 + 1, None) for i in range(500)]
    events = spark.createDataFrame(rows, "ts timestamp_ntz, visitorid bigint, event string, itemid bigint, transactionid bigint")
    sample = [tuple(r) for r in profiling.sample_events(events, 0.25).collect()]
    assert len(sample) == 125 and not Counter(sample) - Counter(rows)
    assert Counter(sample) == Counter(tuple(r) for r in profiling.sample_events(events.repartition(7, "itemid"), 0.25).collect())


def test_item_snapshot(spark):
    latest = spark.createDataFrame(
        [(1, "categoryid", "5"), (1, "available", "0"), (1, "p1", None), (2, "price", "3,50")], "itemid bigint, property string, value string"
    )
    got = {r.itemid: (r.properties, r.category, r.available) for r in items.item_snapshot(latest).collect()}
    assert got == {1: ({"categoryid": "5", "available": "0", "p1": None}, "5", "0"), 2: ({"price": "3,50"}, None, None)}


@pytest.fixture(scope="module")
def customers(spark):
    draw = random.Random(8)
    rows = [(i, draw.randint(0, 60), draw.randint(1, 9), draw.randint(1, 40), draw.choice(["Loyal", "AtRisk", "Recent"]), draw.random(), draw.randint(0, 1)) for i in range(90)]
    table = spark.createDataFrame(
        rows, "visitorid bigint, days_since_purchase bigint, transaction_count bigint, total_items bigint, segment string, risk double, churned int"
    )
    return rows, table


def test_segment_profiles(customers):
    rows, table = customers
    groups = defaultdict(list)
    for r in rows:
        groups[r[4]].append(r)
    got = segments.segment_profiles(table, table, table).collect()
    order = sorted(groups, key=lambda s: (-len(groups[s]), s))
    assert [r.segment for r in sorted(got, key=lambda r: r["rank"])] == order
    for r in got:
        mine = groups[r.segment]
        assert r.n_customers == len(mine) and r.share == pytest.approx(len(mine) / len(rows))
        assert (r.avg_recency, r.avg_frequency, r.avg_value, r.avg_risk) == pytest.approx(tuple(sum(m[k] for m in mine) / len(mine) for k in (1, 2, 3, 5)))


def test_high_value_at_risk(customers):
    rows, table = customers
    values = sorted(r[3] for r in rows)
    place = 0.75 * (len(values) - 1)
    cut = values[int(place)] + (place - int(place)) * (values[int(place) + 1] - values[int(place)])
    want = [(r[0], r[4]) for r in sorted(rows, key=lambda r: -r[5]) if r[5] >= 0.5 and r[3] >= cut]
    got = sorted(segments.high_value_at_risk(table, table, table).collect(), key=lambda r: r["rank"])
    assert [(r.visitorid, r.segment) for r in got] == want and want


def test_evaluation_summary_repeats_its_parts(customers):
    _, table = customers
    summary = evaluation.evaluation_summary(table).first()
    assert summary.auc == evaluation.roc_auc(table).first().auc
    assert summary.average_precision == evaluation.average_precision(table).first()[0]
    metrics = evaluation.threshold_metrics(table).first()
    assert (summary.precision, summary.recall, summary.f1) == (metrics.precision, metrics.recall, metrics.f1)


def test_feature_drift(spark):
    rows = [(s, *(i * k % 11 for k in range(1, len(FEATURE_COLUMNS) + 1))) for s, n in (("train", 5), ("val", 3)) for i in range(n)]
    table = spark.createDataFrame(rows, ["split", *FEATURE_COLUMNS])
    got = {(r.split, r.feature): r for r in history.feature_drift(table).collect()}
    assert len(got) == 3 * len(FEATURE_COLUMNS) and got["test", FEATURE_COLUMNS[0]].n_customers == 0
    for k, name in enumerate(FEATURE_COLUMNS, 1):
        mine = [r[k] for r in rows if r[0] == "train"]
        assert got["train", name].mean == pytest.approx(sum(mine) / 5)
    assert table.agg(F.count("*")).first()[0] == 8
