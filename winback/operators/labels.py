"""Churn labels: who bought in an observation window and whether they bought again.

Windows are half-open: observation ``[obs_start, obs_end)``, an ignored gap
``[obs_end, snapshot)`` and the check window ``[snapshot, snapshot + chk)``.
A customer enters the cohort with at least ``max(1, min_txns)`` purchase
rows in observation and is ``churned`` when the check window has none.

Several snapshots are labelled in one pass: each purchase row is tagged
with the snapshots whose windows contain it (a literal array, filtered and
exploded), then one aggregation by ``(snapshot, visitorid)`` counts both
windows.  Aggregation is partial on the map side, so a customer holding a
large share of rows does not make one task large.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.functions.columns import ts_literal
from winback.sources.events import PURCHASE

DAY = dt.timedelta(days=1)


#: where the windows begin and end, in days from the snapshot
LABEL_DAYS = {"obs_start": -67, "obs_end": -7, "chk_start": 0, "chk_end": 30}


@dataclass(frozen=True)
class Bounds:
    """The window bounds of one snapshot."""

    snapshot: dt.datetime
    obs_start: dt.datetime
    obs_end: dt.datetime
    chk_start: dt.datetime
    chk_end: dt.datetime

    @classmethod
    def at(cls, snapshot: dt.datetime, days: Mapping[str, int] = LABEL_DAYS) -> Bounds:
        """The bounds around ``snapshot``; ``days`` places each, as ``LABEL_DAYS`` does."""
        return cls(snapshot, **{name: snapshot + n * DAY for name, n in days.items()})


def midnight(value: dt.datetime | dt.date) -> dt.datetime:
    return dt.datetime(value.year, value.month, value.day)


def time_range(events: DataFrame) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Earliest and latest ``ts`` (one small aggregate)."""
    r = events.agg(F.min("ts").alias("a"), F.max("ts").alias("b")).collect()[0]
    return r["a"], r["b"]


def default_snapshot(events: DataFrame, days: Mapping[str, int] = LABEL_DAYS) -> dt.datetime | None:
    """Latest ``ts`` over all event values minus the check window; the time of day is kept."""
    latest = events.agg(F.max("ts")).collect()[0][0]
    return None if latest is None else latest - days["chk_end"] * DAY


def resolve_bounds(
    events: DataFrame,
    days: Mapping[str, int] = LABEL_DAYS,
    snapshot: dt.datetime | dt.date | None = None,
) -> Bounds | None:
    """Bounds at ``snapshot`` (a date means its midnight) or at the default snapshot."""
    if snapshot is None:
        snap = default_snapshot(events, days)
        return None if snap is None else Bounds.at(snap, days)
    if not isinstance(snapshot, dt.datetime):
        snapshot = midnight(snapshot)
    return Bounds.at(snapshot, days)


def window_bounds(
    events: DataFrame,
    days: Mapping[str, int] = LABEL_DAYS,
    snapshot: dt.datetime | dt.date | None = None,
) -> DataFrame:
    """One row of window bounds; no row for an empty input without a snapshot."""
    if snapshot is not None:
        if not isinstance(snapshot, dt.datetime):
            snapshot = midnight(snapshot)
        snap = events.sparkSession.range(1).select(ts_literal(snapshot).alias("snapshot"))
    else:
        snap = (
            events.agg(F.max("ts").alias("m"))
            .where(F.col("m").isNotNull())
            .select(F.timestamp_add("DAY", F.lit(-days["chk_end"]), "m").alias("snapshot"))
        )
    return snap.select("snapshot", *(F.timestamp_add("DAY", F.lit(n), "snapshot").alias(name) for name, n in days.items()))


def _within(col: Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    return (col >= ts_literal(lo)) & (col < ts_literal(hi))


def prune_to(events: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Rows with ``lo <= ts < hi``; the date predicate prunes date partitions."""
    cond = _within(F.col("ts"), lo, hi)
    if "event_date" in events.columns:
        cond = cond & F.col("event_date").between(F.lit(lo.date()), F.lit(hi.date()))
    return events.where(cond)


def labels_at(
    events: DataFrame,
    snapshots: list[tuple[str, Bounds]],
    min_txns: int = 1,
    tag: str | None = "snapshot_tag",
) -> DataFrame:
    """Labels for several snapshots at once, one row per (tag, cohort customer).

    ``snapshots`` pairs a tag (kept in column ``tag``) with its bounds.
    Columns: tag, visitorid, n_obs, n_chk, churned, snapshot and the four bounds.
    """
    spark = events.sparkSession
    need = max(1, int(min_txns))
    if not snapshots:
        raise ValueError("no snapshots to label")
    lo = min(b.obs_start for _, b in snapshots)
    hi = max(b.chk_end for _, b in snapshots)
    purchases = prune_to(events.where(F.col("event") == F.lit(PURCHASE)), lo, hi)
    grid = F.array(
        *[
            F.struct(
                F.lit(t).alias("tag"),
                ts_literal(b.snapshot).alias("snapshot"),
                ts_literal(b.obs_start).alias("obs_start"),
                ts_literal(b.obs_end).alias("obs_end"),
                ts_literal(b.chk_start).alias("chk_start"),
                ts_literal(b.chk_end).alias("chk_end"),
            )
            for t, b in snapshots
        ]
    )
    ts = F.col("ts")
    hits = F.filter(
        grid,
        lambda b: ((ts >= b["obs_start"]) & (ts < b["obs_end"]))
        | ((ts >= b["chk_start"]) & (ts < b["chk_end"])),
    )
    tagged = purchases.select("visitorid", "ts", F.explode(hits).alias("b"))
    counts = tagged.groupBy(F.col("b").alias("b"), "visitorid").agg(
        F.count_if((ts >= F.col("b.obs_start")) & (ts < F.col("b.obs_end"))).alias("n_obs"),
        F.count_if((ts >= F.col("b.chk_start")) & (ts < F.col("b.chk_end"))).alias("n_chk"),
    )
    out = counts.where(F.col("n_obs") >= need).select(
        F.col("b.tag").alias(tag or "snapshot_tag"),
        "visitorid",
        "n_obs",
        "n_chk",
        (F.col("n_chk") == 0).cast("int").alias("churned"),
        F.col("b.snapshot").alias("snapshot"),
        F.col("b.obs_start").alias("obs_start"),
        F.col("b.obs_end").alias("obs_end"),
        F.col("b.chk_start").alias("chk_start"),
        F.col("b.chk_end").alias("chk_end"),
    )
    del spark
    return out if tag else out.drop("snapshot_tag")


LABEL_COLUMNS = ["visitorid", "n_obs", "n_chk", "churned", "obs_start", "obs_end", "chk_start", "chk_end"]


def empty_labels(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """A typed empty label table."""
    ddl = ", ".join(
        [f"{c} string" for c in (extra or [])]
        + [
            "visitorid bigint", "n_obs bigint", "n_chk bigint", "churned int",
            "obs_start timestamp_ntz", "obs_end timestamp_ntz",
            "chk_start timestamp_ntz", "chk_end timestamp_ntz",
        ]
    )
    return events.sparkSession.createDataFrame([], ddl)


def churn_labels(
    events: DataFrame,
    days: Mapping[str, int] = LABEL_DAYS,
    snapshot: dt.datetime | dt.date | None = None,
    min_txns: int = 1,
) -> DataFrame:
    """One row per cohort customer at one snapshot (the default: latest time minus ``chk``)."""
    b = resolve_bounds(events, days, snapshot)
    if b is None:
        return empty_labels(events)
    return labels_at(events, [("s", b)], min_txns, tag=None).select(*LABEL_COLUMNS)


def cohort_churn_rate(labels: DataFrame) -> DataFrame:
    """Cohort size, churned count and churn rate (NULL for an empty cohort)."""
    return labels.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.coalesce(F.sum(F.col("churned").cast("long")), F.lit(0)).cast("long").alias("n_churned"),
        F.try_divide(F.sum("churned").cast("double"), F.count(F.lit(1)).cast("double")).alias("churn_rate"),
    )


@dataclass(frozen=True)
class SplitSnapshots:
    train: dt.datetime
    val: dt.datetime
    test: dt.datetime


def split_snapshots(
    events: DataFrame,
    days: Mapping[str, int] = LABEL_DAYS,
    test_size: float = 0.2,
    val_size: float = 0.1,
) -> SplitSnapshots:
    """Three successively later snapshots; fails when the log spans too few days.

    ``usable = whole days spanned - total window``; the test snapshot is the
    latest time minus ``chk``, validation ``floor(usable * test_size)`` days
    earlier, training ``floor(usable * val_size)`` days before that, each
    cut to midnight.  Splits may share customers and overlapping windows.
    """
    first, last = time_range(events)
    if first is None:
        raise ValueError("temporal splits need a non-empty event log")
    span = (last - first) // DAY
    total = days["chk_end"] - days["obs_start"]
    usable = span - total
    if usable <= 0:
        raise ValueError(f"the log spans {span} days, not more than the {total}-day window")
    test_days = int(usable * test_size)
    val_days = int(usable * val_size)
    test_snap = last - days["chk_end"] * DAY
    val_snap = test_snap - test_days * DAY
    train_snap = val_snap - val_days * DAY
    return SplitSnapshots(midnight(train_snap), midnight(val_snap), midnight(test_snap))


def temporal_splits(
    events: DataFrame,
    days: Mapping[str, int] = LABEL_DAYS,
    test_size: float = 0.2,
    val_size: float = 0.1,
    min_txns: int = 1,
) -> DataFrame:
    """Train, validation and test labels in one pass, tagged by ``split``."""
    s = split_snapshots(events, days, test_size, val_size)
    snaps = [("train", Bounds.at(s.train, days)), ("val", Bounds.at(s.val, days)),
             ("test", Bounds.at(s.test, days))]
    return labels_at(events, snaps, min_txns, tag="split").select("split", *LABEL_COLUMNS)


def rolling_snapshots(events: DataFrame, days: Mapping[str, int] = LABEL_DAYS, step_days: int = 7) -> list[dt.datetime]:
    """Midnights ``M + k * step``, the first late enough for a whole observation window, whose check window ends by the last event."""
    first, last = time_range(events)
    if first is None:
        return []
    m = midnight(first)
    if m < first:
        m += DAY
    out = []
    s = m - days["obs_start"] * DAY
    while s + days["chk_end"] * DAY <= last:
        out.append(s)
        s += step_days * DAY
    return out


def rolling_churn_labels(
    events: DataFrame,
    days: Mapping[str, int] = LABEL_DAYS,
    step_days: int = 7,
    min_txns: int = 1,
) -> DataFrame:
    """Labels at every weekly snapshot the log supports, one row per (snapshot, visitor)."""
    snaps = rolling_snapshots(events, days, step_days)
    cols = ["snapshot", "visitorid", "n_obs", "n_chk", "churned"]
    if not snaps:
        return events.sparkSession.createDataFrame(
            [], "snapshot timestamp_ntz, visitorid bigint, n_obs bigint, n_chk bigint, churned int"
        )
    pairs = [(s.isoformat(), Bounds.at(s, days)) for s in snaps]
    return labels_at(events, pairs, min_txns, tag=None).select(*cols)
