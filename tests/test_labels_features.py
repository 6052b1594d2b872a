"""Exact labels and features on small hand-built event logs."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from winback.functions import tasks
from winback.operators import features as FE
from winback.operators import labels as L
from winback.sources.storage import stored_step

D0 = dt.datetime(2024, 1, 1)
SCHEMA = "ts timestamp_ntz, visitorid bigint, event string, itemid bigint, transactionid bigint"


def day(d: float) -> dt.datetime:
    return D0 + dt.timedelta(days=d)


@pytest.fixture(scope="module")
def label_log():
    """Purchases around every bound of the windows of a snapshot at day 80, and other customers' views."""
    draw = random.Random(11)
    edges = [13, 73, 80, 110]  # observation from 13 to 73, check from 80 to 110
    rows = [(day(d + shift), v, "transaction", v, v) for v, (d, shift) in enumerate(itertools.product(edges, (-0.001, 0, 0.001)))]
    for v in range(20, 60):
        rows += [(day(draw.uniform(0, 115)), v, draw.choice(["transaction", "view"]), 1, None) for _ in range(draw.randint(1, 6))]
    return [*rows, (day(115), 99, "view", 1, None)]


def _expected_labels(log, snapshot, least=1):
    counts = {}
    for ts, v, event, _, _ in log:
        if event == "transaction":
            seen, again = counts.setdefault(v, [0, 0]), (ts - snapshot) / dt.timedelta(days=1)
            seen[0] += -67 <= again < -7
            seen[1] += 0 <= again < 30
    return {v: (a, b, int(b == 0)) for v, (a, b) in counts.items() if a >= least}


@pytest.mark.parametrize("snapshot", [dt.date(2024, 3, 21), dt.date(2024, 3, 1), None])
def test_labels_by_snapshot(spark, label_log, snapshot):
    got = L.churn_labels(spark.createDataFrame(label_log, SCHEMA), snapshot=snapshot)
    when = day(115) - dt.timedelta(days=30) if snapshot is None else dt.datetime.combine(snapshot, dt.time())
    want = _expected_labels(label_log, when)
    assert {r.visitorid: (r.n_obs, r.n_chk, r.churned) for r in got.collect()} == want and want


def test_fewer_purchases_than_asked_for(spark, label_log):
    events = spark.createDataFrame(label_log, SCHEMA)
    got = L.churn_labels(events, snapshot=dt.date(2024, 3, 21), min_txns=2)
    assert {r.visitorid for r in got.collect()} == set(_expected_labels(label_log, day(80), 2))
    assert L.churn_labels(events, snapshot=dt.date(2024, 3, 21), min_txns=50).count() == 0


def test_short_log_cannot_be_split(spark):
    with pytest.raises(ValueError):
        L.temporal_splits(spark.createDataFrame([(day(d), 1, "view", 1, None) for d in (0, 97)], SCHEMA))


def test_empty_and_view_only_logs_give_no_labels(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert L.churn_labels(empty, snapshot=dt.date(2024, 3, 1)).count() == 0
    assert L.churn_labels(empty).count() == 0
    views = spark.createDataFrame([(day(d), 7, "view", 1, None) for d in range(10)], SCHEMA)
    assert L.churn_labels(views, snapshot=dt.date(2024, 2, 1)).count() == 0


def test_window_bounds_are_half_open(spark):
    b = L.Bounds.at(dt.datetime(2024, 3, 1))
    assert (b.obs_start, b.obs_end, b.chk_start, b.chk_end) == (
        day(-7), day(53), day(60), day(90)
    )


LABEL_SCHEMA = "visitorid bigint, churned int, obs_start timestamp_ntz, obs_end timestamp_ntz"
START, END = day(3.25), day(40.5)


@pytest.fixture(scope="module")
def feature_log():
    """Bursts of events of six customers; the first has most rows, the last has none inside the window."""
    draw = random.Random(12)
    rows = []
    for v, bursts in ((1, 150), (2, 12), (3, 6), (4, 3), (5, 1)):
        for _ in range(bursts):
            ts = day(draw.uniform(0, 44))
            for _ in range(draw.randint(1, 9)):
                ts += dt.timedelta(minutes=draw.choice([0, 0, 3, 29, 30, 31]))
                event = draw.choice(["view"] * 4 + ["addtocart", "transaction", "View"] if v < 4 else ["view"])
                rows.append((ts, v, event, draw.randint(1, 9), draw.choice([None, v, 7]) if event == "transaction" else None))
    return [*rows, (day(1), 6, "transaction", 1, 1)]


def _expected_features(log, v):
    """All features of one customer by plain counting; None stands for a missing recency."""
    rows = sorted((r for r in log if r[1] == v and START <= r[0] < END), key=lambda r: r[0])
    views, carts, bought = ([r for r in rows if r[2] == e] for e in ("view", "addtocart", "transaction"))
    n, nv, nc, np_ = map(len, (rows, views, carts, bought))

    def days(part):
        return (END - max(r[0] for r in part)) // dt.timedelta(days=1) if part else None

    def share(a, b):
        return min(a / b, 1.0) if b else 0.0

    def trend(part):
        late = sum(r[0] >= START + (END - START) / 2 for r in part)
        early = len(part) - late
        return max(-10.0, min(10.0, (late - early) / (early + 1e-6)))

    breaks = sum(b[0] - a[0] > dt.timedelta(minutes=30) for a, b in itertools.pairwise(rows))
    items, orders = Counter(r[3] for r in rows), len({r[4] for r in bought} - {None})
    found = {
        "days_view": days(views), "days_since_cart": days(carts), "days_since_purchase": days(bought), "days_since_any": days(rows),
        "view_count": nv, "addtocart_count": nc, "transaction_count": np_, "total_events": n,
        "uniq_view": len({r[3] for r in views}), "uniq_addtocart": len({r[3] for r in carts}),
        "uniq_transaction": len({r[3] for r in bought}), "active_days": len({r[0].date() for r in rows}),
        "session_count": breaks + 1, "avg_evts_per_sess": n / (breaks + 1), "txn_count": orders, "total_items": np_,
        "avg_items_per_txn": np_ / orders if orders else 0, "v2c_rate": share(nc, nv), "c2p_rate": share(np_, nc),
        "v2p_rate": share(np_, nv), "cart_abandon": 1 - share(np_, nc), "activity_trend": trend(rows),
        "purchase_trend": trend(bought), "is_declining": int(trend(rows) < -0.2), "uniq_items": len(items),
        "diversity_ratio": len(items) / max(n, 1), "fav_item_visits": max(items.values(), default=0),
        "repeat_rate": 1 - len(items) / max(n, 1),
    }
    return found if rows else {c: None if "days_" in c else 0 for c in found}


@pytest.fixture(scope="module")
def feature_inputs(spark, feature_log):
    labels = spark.createDataFrame([(v, v % 2, START, END) for v in range(1, 7)], LABEL_SCHEMA)
    return spark.createDataFrame(feature_log, SCHEMA), labels


def test_feature_matrix_exact_values(feature_inputs, feature_log):
    got = {r.visitorid: r.asDict() for r in FE.feature_matrix(*feature_inputs).collect()}
    want = {v: _expected_features(feature_log, v) for v in range(1, 7)}
    assert set(got) == set(want)
    for column in FE.FEATURE_COLUMNS:
        missing = max((w[column] for w in want.values() if w[column] is not None), default=999)
        for v, w in want.items():
            assert got[v][column] == pytest.approx(missing if w[column] is None else w[column], rel=1e-12, abs=1e-12), (column, v)
    assert all(got[v]["churned"] == v % 2 for v in want)


def test_events_meet_labels_once(feature_inputs, capsys):
    events, labels = feature_inputs
    plan = FE.feature_matrix(events, labels)._jdf.queryExecution().toString()
    assert "event_date" not in plan  # what is left reads the stored table


def test_feature_families_are_a_projection(feature_inputs):
    events, labels = feature_inputs
    full = {r.visitorid: r.asDict() for r in FE.feature_matrix(events, labels).collect()}
    part = FE.feature_matrix(events, labels, families=["trend", "monetary"])
    assert part.columns == ["visitorid", "churned", *FE.FAMILIES["monetary"], *FE.FAMILIES["trend"]]
    for r in part.collect():
        for c in FE.FAMILIES["monetary"] + FE.FAMILIES["trend"]:
            assert r[c] == full[r.visitorid][c]
    with pytest.raises(ValueError):
        FE.feature_matrix(events, labels, families=["nonsense"])


def test_session_gap_boundary(spark):
    t0 = dt.datetime(2024, 1, 1, 23, 30)
    rows = [
        (t0, 1, "view", 1, None),
        (t0 + dt.timedelta(minutes=30), 1, "view", 1, None),  # exactly 30 minutes, next calendar day
        (t0 + dt.timedelta(minutes=30), 1, "view", 2, None),  # same time: same session
        (t0 + dt.timedelta(minutes=60, microseconds=1000), 1, "view", 1, None),
        (t0 + dt.timedelta(hours=5), 1, "view", 1, None),
    ]
    ev = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(1, 0, t0, t0 + dt.timedelta(days=2))],
                                   "visitorid bigint, churned int, obs_start timestamp_ntz, obs_end timestamp_ntz")
    got = sorted((r.ts, r.itemid, r.sess_id) for r in FE.sessionize(ev, labels).collect())
    assert [s for _, _, s in got] == [1, 1, 1, 2, 3]


def test_recency_counts_whole_days(spark):
    end = dt.datetime(2024, 2, 1)
    ev = spark.createDataFrame([(end - dt.timedelta(hours=1), 1, "transaction", 5, 9)], SCHEMA)
    labels = spark.createDataFrame([(1, 0, end - dt.timedelta(days=31), end)],
                                   "visitorid bigint, churned int, obs_start timestamp_ntz, obs_end timestamp_ntz")
    r = FE.feature_matrix(ev, labels).collect()[0]
    assert (r.days_since_purchase, r.days_view, r.days_since_cart) == (0, 999, 999)


def test_customer_without_events_gets_defaults(spark):
    ev = spark.createDataFrame([(day(74), 1, "transaction", 5, 9)], SCHEMA)
    labels = spark.createDataFrame([(1, 0, D0, day(31))],
                                   "visitorid bigint, churned int, obs_start timestamp_ntz, obs_end timestamp_ntz")
    r = FE.feature_matrix(ev, labels).collect()[0].asDict()
    assert all(r[c] == 999 for c in FE.FAMILIES["recency"])
    assert all(r[c] == 0 for c in FE.FEATURE_COLUMNS if c not in FE.FAMILIES["recency"])


def test_trend_epsilon_and_clip(spark):
    rows = [(day(d), 1, "view", 1, None) for d in (1, 2, 3, 4, 5)]
    rows += [(day(d), 1, "view", 1, None) for d in (20, 21, 22, 23)]
    rows += [(day(25), 2, "view", 1, None)]
    ev = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(1, 0, D0, day(30)), (2, 0, D0, day(30))],
                                   "visitorid bigint, churned int, obs_start timestamp_ntz, obs_end timestamp_ntz")
    got = {r.visitorid: r for r in FE.feature_matrix(ev, labels, families=["trend"]).collect()}
    assert got[1].is_declining == 0 and got[1].activity_trend == pytest.approx(-1 / 5.000001)
    assert got[2].activity_trend == 10.0


def test_tasks_follow_the_number_of_events(spark, label_log, monkeypatch):
    events = spark.createDataFrame(label_log * 3, SCHEMA)
    labels = L.churn_labels(events, snapshot=dt.date(2024, 3, 21))
    want = sorted(FE.feature_matrix(events, labels).collect())
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 5)
    parts = tasks.tasks_for(events)
    assert FE.windowed_events(events, labels).rdd.getNumPartitions() == parts > spark.sparkContext.defaultParallelism
    assert sorted(FE.feature_matrix(events, labels).collect()) == want and want


def test_labels_are_spread_before_they_become_a_row_per_date(spark, label_log, monkeypatch):
    events = spark.createDataFrame(label_log * 3, SCHEMA)
    labels = L.churn_labels(events, snapshot=dt.date(2024, 3, 21))
    want = sorted(map(str, FE.windowed_events(events, labels).collect()))
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(FE, "EVENT_TASKS_PER_LABEL_TASK", 1)
    spread = FE.windowed_events(events, labels)
    below = spread._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")[1]
    assert "RepartitionByExpression [visitorid" in below
    assert sorted(map(str, spread.collect())) == want and want


def test_labels_spread_over_dates_are_not_broadcast(spark, label_log):
    events = spark.createDataFrame(label_log, SCHEMA)
    labels = stored_step(L.churn_labels(events, snapshot=dt.date(2024, 3, 21)))  # a small file, which Spark likes to broadcast
    plan = FE.windowed_events(events, labels)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "SortMergeJoin" in plan


def test_features_are_put_together_in_even_tasks(spark, label_log, monkeypatch):
    events = spark.createDataFrame(label_log * 3, SCHEMA)
    labels = L.churn_labels(events, snapshot=dt.date(2024, 3, 21))
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 5)
    parts = tasks.tasks_for(FE.windowed_events(events, labels))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        assert FE.feature_matrix(events, labels).rdd.getNumPartitions() == parts > spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_items_are_counted_in_even_tasks(spark):
    seen = spark.createDataFrame([(v, i, e) for v in range(4) for i in range(5) for e in ("view", "transaction")], "visitorid long, itemid long, event string")
    parts = spark.sparkContext.defaultParallelism + 3  # another number than the shuffle setting
    counts = FE._item_counts(seen, ["visitorid"], parts)
    assert counts.rdd.getNumPartitions() == parts
    assert {tuple(r) for r in counts.collect()} == {(v, i, 2, True, False, 1) for v in range(4) for i in range(5)}
