"""Forecasts from purchase dates: the fit finds the parameters that drew the purchases."""

import datetime as dt
import math

import numpy as np
import pytest

from winback.operators import lifetime

SCHEMA = "visitorid bigint, event string, itemid bigint, ts timestamp_ntz, event_date date"
START = dt.datetime(2025, 1, 1, 12)


def log_of(rows):
    times = [(v, e, START + dt.timedelta(days=d)) for v, e, d in rows]
    return [(v, e, 1, t, t.date()) for v, e, t in times]


def test_dates_count_once(spark):
    rows = [(1, "transaction", d) for d in (0, 0.1, 3, 9, 9)] + [(1, "view", 12), (2, "transaction", 10), (3, "transaction", 25), (1, "transaction", 21)]
    got = lifetime.purchase_histories(spark.createDataFrame(log_of(rows), SCHEMA), START + dt.timedelta(20), START + dt.timedelta(30))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 9, 20, 0), (2, 0, 0, 10, 1)]


def test_likelihood_of_a_single_history():
    # with whole-number parameters the gamma and beta functions are factorials
    r, alpha, a, b, x, last, days = 2.0, 10.0, 1.0, 3.0, 2, 8, 20
    rate = math.gamma(r + x) * alpha**r / math.gamma(r)
    stay = math.gamma(a + b) * math.gamma(b + x) / (math.gamma(b) * math.gamma(a + b + x))
    want = rate * stay * ((alpha + days) ** -(r + x) + a / (b + x - 1) * (alpha + last) ** -(r + x))
    got = lifetime.log_likelihood(np.log([[r, alpha, a, b]]), np.array([x]), np.array([last]), np.array([days]))
    assert got[0, 0] == pytest.approx(math.log(want))


def test_fit_reaches_the_maximum(spark):
    draw = np.random.default_rng(7)
    rows = []
    for _ in range(6000):
        rate, stop, days = draw.gamma(0.8, 1 / 12), draw.beta(1.2, 3), int(draw.integers(20, 200))
        at, dates = 0.0, [0]
        while (at := at + draw.exponential(1 / rate)) < days:
            dates.append(int(at))
            if draw.random() < stop:
                break
        dates = sorted(set(dates))
        rows.append((len(dates) - 1, dates[-1], days))
    table = spark.createDataFrame(rows, "n_repeat long, last_day int, days int")
    found = lifetime.fit_lifetimes(table)
    columns = np.array(rows).T
    here = np.log([list(found.values())])
    best = lifetime.log_likelihood(here, *columns).sum()
    for move in np.r_[np.eye(4), -np.eye(4)] * 0.02:
        assert lifetime.log_likelihood(here + move, *columns).sum() < best
    assert found["r"] / found["alpha"] == pytest.approx(0.8 / 12, rel=0.2)
    assert found["a"] / (found["a"] + found["b"]) == pytest.approx(1.2 / 4.2, rel=0.2)


def test_customers_without_repeats_and_repeated_rows(spark):
    rows = [(v, "transaction", d) for v in range(40) for d in range(0, 60, 5 + v % 7) if d < 20 + v] + [(99, "transaction", 1), (98, "view", 100)]
    events = spark.createDataFrame(log_of(rows), SCHEMA)
    got = {r.visitorid: r for r in lifetime.active_customers(events).collect()}
    again = {r.visitorid: r for r in lifetime.active_customers(events.union(events)).collect()}
    assert got[99].p_active == 1 and got[99].n_repeat == 0 and 98 not in got
    for key, row in got.items():
        assert 0 <= row.p_active <= 1 and 0 <= row.risk <= 1
        assert again[key].risk == pytest.approx(row.risk, rel=1e-2)
    assert lifetime.active_customers(events.where("false")).count() == 0
    assert lifetime.active_customers(events.where("event = 'view'")).count() == 0
