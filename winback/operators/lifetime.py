"""Who is still a customer, forecast from purchase dates alone.

While active, a customer buys at random at a constant personal rate; after each repeat purchase they
may stop for good, with a personal probability.  Rates follow a gamma distribution over the customers,
stopping probabilities a beta distribution (the BG/NBD model).  No churn labels are needed, so the
forecast also works for a shop too young to have any.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions.columns import ts_literal
from winback.operators.labels import LABEL_DAYS, prune_to, resolve_bounds
from winback.sources.events import PURCHASE
from winback.sources.storage import shared_root

#: parameters whose logarithms are sought: shape and scale of the rates, then the two of the stopping probabilities
PARAMETERS = ("r", "alpha", "a", "b")
#: logarithms are kept within this distance from 0; where the likelihood has no maximum, its limit lies there
FARTHEST = 14.0
_STEP = 1e-3


def purchase_histories(events: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per customer with purchases before ``start``: repeat dates, days to the last and to ``start``, and the outcome.

    Several purchases on one date count once.  ``churned`` is 1 if none lies between ``start`` and ``end``.
    """
    early = F.col("ts") < ts_literal(start)
    dates = prune_to(events.where(F.col("event") == PURCHASE), dt.datetime.min.replace(year=1900), end).groupBy(
        "visitorid", F.to_date("ts").alias("date")
    ).agg(F.bool_or(early).alias("before"), F.bool_or(~early).alias("after"))
    date = F.when(F.col("before"), F.col("date"))
    return dates.groupBy("visitorid").agg(
        (F.count(date) - 1).alias("n_repeat"), F.datediff(F.max(date), F.min(date)).alias("last_day"),
        F.datediff(F.lit(start.date()), F.min(date)).alias("days"), (~F.bool_or("after")).cast("int").alias("churned"),
    ).where("n_repeat >= 0")


def log_likelihood(points: np.ndarray, repeats: np.ndarray, last: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Log-likelihood of each history at each point, given as logarithms of ``PARAMETERS``."""
    r, alpha, a, b = np.exp(points.T)[:, :, None]
    earlier = np.arange(repeats.max(initial=0))

    def up_to(terms: np.ndarray) -> np.ndarray:
        return np.pad(np.cumsum(terms, 1), ((0, 0), (1, 0)))[:, repeats]

    active = up_to(np.log(r + earlier)) - r * np.log1p(days / alpha) - repeats * np.log(alpha + days) - up_to(np.log1p(a / (b + earlier)))
    odds = np.log(a) - np.log(b + np.maximum(repeats, 1) - 1) + (r + repeats) * np.log1p((days - last) / (alpha + last))
    return active + np.where(repeats > 0, np.logaddexp(0, odds), 0)


def fit_lifetimes(histories: DataFrame, rounds: int = 100) -> dict[str, float]:
    """The parameters that make all histories most likely.

    Equal histories are counted together once.  Every step sums the likelihood at a few dozen points in one job,
    so only these sums reach the driver.
    """
    shared_root(histories.sparkSession)
    counted = histories.groupBy("n_repeat", "last_day", "days").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def losses(points: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 10_000):
                    repeats, last, days, n = (c.to_numpy() for c in batch.slice(at, 10_000).columns)
                    sums = log_likelihood(points, repeats, last, days) @ n
                    yield pa.RecordBatch.from_pydict({"point": np.arange(len(points)), "total": sums})

        rows = counted.mapInArrow(add_up, "point long, total double").groupBy("point").agg(F.sum("total")).collect()
        return -np.array([total for _, total in sorted(rows)])

    size = counted.agg(F.sum("n")).first()[0]
    if not size:
        return dict.fromkeys(PARAMETERS, 1.0)
    starts = np.log(list(itertools.product((0.2, 1, 5), (3, 20, 120), (0.1, 1), (0.3, 3))))
    here = starts[np.argmin(losses(starts))]
    moves = _STEP * np.eye(len(here))
    pairs = list(itertools.combinations_with_replacement(range(len(here)), 2))
    for _ in range(rounds):
        corners = [here + s * moves[i] + t * moves[j] for i, j in pairs for s, t in ((1, 1), (1, -1), (-1, 1), (-1, -1))]
        found = losses(np.array([here, *(here + moves), *(here - moves), *corners]))
        slope = (found[1:5] - found[5:9]) / (2 * _STEP)
        bend = np.zeros((4, 4))
        for (i, j), (pp, pm, mp, mm) in zip(pairs, found[9:].reshape(-1, 4), strict=True):
            bend[i, j] = bend[j, i] = (pp - pm - mp + mm) / (4 * _STEP**2)
        free = (np.abs(here) < FARTHEST) | (np.sign(slope) == np.sign(here))  # others press against the border
        slope, bend = slope * free, bend * np.outer(free, free)
        values, axes = np.linalg.eigh(bend)
        damped = np.abs(values) + size * np.logspace(-10, 1, 12)[:, None]
        trials = np.clip(here - (axes.T @ slope / damped) @ axes.T, -FARTHEST, FARTHEST)
        tried = losses(trials)
        best = np.argmin(tried)
        if not found[0] - tried[best] > 1e-10 * size:
            break
        here = trials[best]
    return dict(zip(PARAMETERS, np.exp(here).tolist(), strict=True))


def active_customers(events: DataFrame, days: Mapping[str, int] = LABEL_DAYS) -> DataFrame:
    """How likely each buyer is still active at the start of the check window, and to stay away in it.

    Returns ``visitorid``, ``n_repeat``, ``p_active``, ``risk`` and what happened, ``churned``, which the fit doesn't use.
    """
    bounds = resolve_bounds(events, days)
    if bounds is None:
        return events.sparkSession.createDataFrame([], "visitorid bigint, n_repeat bigint, p_active double, risk double, churned int")
    histories = purchase_histories(events, bounds.chk_start, bounds.chk_end)
    r, alpha, a, b = map(F.lit, fit_lifetimes(histories).values())
    shape, seen = r + F.col("n_repeat"), alpha + F.col("days")
    stopped = a / (b + F.col("n_repeat") - 1) * F.exp(shape * F.log(seen / (alpha + F.col("last_day"))))
    silent = F.exp(-shape * F.log1p((bounds.chk_end - bounds.chk_start).days / seen))
    active = F.when(F.col("n_repeat") > 0, 1 / (1 + stopped)).otherwise(1.0)
    return histories.withColumn("p_active", active).select(
        "visitorid", "n_repeat", "p_active", (1 - F.col("p_active") * (1 - silent)).alias("risk"), "churned"
    )
