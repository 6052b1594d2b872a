"""Trends over time by plain counting, on a made-up log."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from winback.operators import history, items
from winback.operators import labels as L

SCHEMA = "ts timestamp_ntz, visitorid bigint, event string, itemid bigint, transactionid bigint"


@pytest.fixture(scope="module")
def log():
    draw = random.Random(3)
    rows = [
        (dt.datetime(2024, 1, 10) + dt.timedelta(days=draw.uniform(0, 112)), v, draw.choice(["transaction", "view"]), draw.randint(1, 5), None)
        for v in range(40) for _ in range(draw.randint(1, 12))
    ]
    return [*rows, (dt.datetime(2024, 5, 2), 1, "view", 1, None), (dt.datetime(2024, 1, 9, 12), 1, "view", 1, None)]


@pytest.fixture(scope="module")
def events(spark, log):
    return spark.createDataFrame(log, SCHEMA).withColumn("event_date", F.to_date("ts"))


def test_churn_trend_repeats_each_snapshot(events):
    trend = sorted(history.churn_trend(events).collect())
    assert len(trend) == len(L.rolling_snapshots(events)) > 1
    for row in trend:
        assert tuple(row)[1:] == tuple(L.cohort_churn_rate(L.churn_labels(events, snapshot=row.snapshot)).first())
    assert history.churn_trend(events.where("false")).count() == 0


def test_monthly_retention(events, log):
    months = {}
    for ts, v, event, _, _ in log:
        if event == "transaction":
            months.setdefault(v, set()).add(ts.month)
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    want = {(c, k): (active[c, 0], active[c, k]) for c in {min(m) for m in months.values()} for k in range(5 - c + 1)}
    got = {(r.cohort_month.month, r.months_since): (r.cohort_size, r.n_active) for r in history.monthly_retention(events).collect()}
    assert got == want


def test_repurchase_curve(events, log):
    days = {}
    for ts, v, event, _, _ in log:
        if event == "transaction":
            days.setdefault(v, set()).add(ts.date())
    end, waits = max(r[0] for r in log).date(), []
    for mine in map(sorted, days.values()):
        waits += [((b - a).days, True) for a, b in zip(mine, mine[1:], strict=False)] + [((end - mine[-1]).days, False)]
    want, still = {}, 1.0
    for day in range(1, max(n for n, _ in waits) + 1):
        waiting, returned = sum(n >= day for n, _ in waits), waits.count((day, True))
        still *= 1 - returned / waiting
        want[day] = (waiting, returned, pytest.approx(1 - still))
    got = history.repurchase_curve(events.union(events)).collect()
    assert {r.day: (r.n_waiting, r.n_returned, r.share_returned) for r in got} == want and len(got) == len(want)
    assert history.repurchase_curve(events.where("false")).count() == 0


def test_segment_moves_add_up_to_the_cohorts(events):
    sizes = {r.snapshot: r.n_customers for r in history.churn_trend(events).collect()}
    moves, weeks = history.segment_migration(events).collect(), sorted(sizes)
    for before, week in zip(weeks, weeks[1:], strict=False):
        assert sum(r.n_customers for r in moves if r.snapshot == week and r.to_segment) == sizes[week]
        assert sum(r.n_customers for r in moves if r.snapshot == week and r.from_segment) == sizes[before]


def test_categories_lead_to_their_top(spark, events):
    pairs = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 99), (7, 6), (8, 9), (9, 8), (10, 10)]  # 6 lacks its parent; 8, 9, 10 run in circles
    tree = spark.createDataFrame(pairs, "categoryid long, parentid long")
    assert {tuple(r) for r in items.top_categories(tree).collect()} == {(i, 1) for i in range(1, 6)}
    facts = spark.createDataFrame([(1, "5"), (2, "1"), (3, "05"), (4, None)], "itemid long, category string")
    got = items.category_affinity(events, facts, tree).collect()
    totals = Counter()
    for r in got:
        totals[r.visitorid] += r.share
    assert all(v == pytest.approx(1) for v in totals.values())
    assert sum(r.n_events for r in got if r.top_category == 1) == events.where("itemid <= 2").count()
