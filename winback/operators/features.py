"""Behavioural features of labelled customers from their observation-window events.

Plan shape, chosen so that a customer holding a large share of all rows
never lands in one task:

1. Events meet the labels on ``(visitorid, event_date)``: each customer gets a
   row for every date of their observation windows, so the join shuffles
   on the pair and a heavy customer spreads over its active days.  Events
   outside all windows are left out before that.  The labels are never broadcast:
   a small file of them grows many times over when it is spread over the dates.
2. Sessions are found by a window over ``(keys, event_date, hour)``, plus a small
   per-hour table that carries the last time of the previous active hour, so
   that one task gets no more than an hour of a customer.
3. The observed events are stored once, in compressed columns.  Three aggregations
   read only what they need: per hour (counts, latest times and sessions), per
   item and per order.  Their results meet in tasks whose number follows the events.

``keys`` is the customer key of the label table: ``["visitorid"]``, or for
example ``["split", "visitorid"]`` to build several label sets in one pass;
missing-value maxima are then taken per label set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.config import SESSION_TIMEOUT_MINUTES
from winback.functions.columns import clip, ratio_or, whole_days
from winback.functions.tasks import in_even_tasks, tasks_for
from winback.sources.events import CART, PURCHASE, VIEW
from winback.sources.storage import shared_root, stored_step

#: the stretch of time that one task sees of a customer
SLOT = ["event_date", "hour"]
EVENT_COLUMNS = ["ts", "visitorid", "event", "itemid", "transactionid"]
#: labels are far fewer than events, so one task expands those of several event tasks
EVENT_TASKS_PER_LABEL_TASK = 10

FAMILIES = {
    "recency": ["days_view", "days_since_cart", "days_since_purchase", "days_since_any"],
    "frequency": [
        "view_count", "addtocart_count", "transaction_count", "total_events",
        "uniq_view", "uniq_addtocart", "uniq_transaction", "active_days",
        "session_count", "avg_evts_per_sess",
    ],
    "monetary": ["txn_count", "total_items", "avg_items_per_txn"],
    "engagement": ["v2c_rate", "c2p_rate", "v2p_rate", "cart_abandon"],
    "trend": ["activity_trend", "purchase_trend", "is_declining"],
    "category": ["uniq_items", "diversity_ratio", "fav_item_visits", "repeat_rate"],
}
FEATURE_COLUMNS = [c for cols in FAMILIES.values() for c in cols]
#: recency columns: a missing value becomes the cohort maximum, or this when none exists
MISSING_DAYS = 999

_LONG_COLS = {
    "days_view", "days_since_cart", "days_since_purchase", "days_since_any",
    "view_count", "addtocart_count", "transaction_count", "total_events",
    "uniq_view", "uniq_addtocart", "uniq_transaction", "active_days", "session_count",
    "txn_count", "total_items", "uniq_items", "fav_item_visits",
}


def _timeout(minutes: int) -> Column:
    return F.expr(f"INTERVAL {int(minutes)} MINUTES")


def _label_bounds(labels: DataFrame) -> DataFrame:
    """Accept the long bound names as aliases of ``obs_start`` / ``obs_end``."""
    if "obs_start" not in labels.columns and "observation_start" in labels.columns:
        labels = labels.withColumnRenamed("observation_start", "obs_start")
    if "obs_end" not in labels.columns and "observation_end" in labels.columns:
        labels = labels.withColumnRenamed("observation_end", "obs_end")
    for c in ("visitorid", "obs_start", "obs_end"):
        if c not in labels.columns:
            raise ValueError(f"labels need column {c!r}")
    return labels


def windowed_events(events: DataFrame, labels: DataFrame, keys: Sequence[str] = ("visitorid",)) -> DataFrame:
    """Events of labelled customers inside each label's observation window.

    Output: ``keys``, ``obs_start``, ``obs_end``, ``event_date`` and the event
    columns.  A customer's windows travel together, one row for each of their
    dates, so that the join key is ``(visitorid, event_date)``.
    """
    keys = list(keys)
    labels = _label_bounds(labels)
    if "event_date" not in events.columns:
        events = events.withColumn("event_date", F.to_date("ts"))
    tasks = tasks_for(events)
    first, last = labels.agg(F.to_date(F.min("obs_start")), F.to_date(F.max("obs_end"))).first()
    other, day = [k for k in keys if k != "visitorid"], ["visitorid", "event_date"]
    # few bytes hold many labels, and each customer becomes a row for every date
    spans = in_even_tasks(labels, tasks // EVENT_TASKS_PER_LABEL_TASK + 1, ["visitorid"]).groupBy("visitorid").agg(
        F.collect_list(F.struct(*other, "obs_start", "obs_end")).alias("windows"),
        F.to_date(F.min("obs_start")).alias("first"), F.to_date(F.max("obs_end")).alias("last"),
    ).select("visitorid", "windows", F.explode(F.sequence("first", "last")).alias("event_date"))
    ev = events.select(*EVENT_COLUMNS, "event_date").where(F.col("event_date").between(F.lit(first), F.lit(last)))
    ts = F.col("ts")
    around = F.filter("windows", lambda w: (ts >= w["obs_start"]) & (ts < w["obs_end"]))
    joined = in_even_tasks(ev, tasks, day).join(in_even_tasks(spans, tasks, day).hint("merge"), day).select(
        *EVENT_COLUMNS, "event_date", F.inline(around)
    )
    return joined.select(*other, *EVENT_COLUMNS, "event_date", "obs_start", "obs_end")


def observation_events(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean events of cohort customers inside their observation window; repeats kept."""
    return windowed_events(events, labels).select(*EVENT_COLUMNS)


def _with_inner_starts(obs: DataFrame, keys: list[str], timeout: int) -> DataFrame:
    """Rows with whether they start a session after another row of their ``hour``.

    A row starts a session when its time is strictly more than ``timeout``
    after the customer's previous row; rows with equal times share one.
    """
    prev = F.lag("ts").over(Window.partitionBy(*keys, *SLOT).orderBy("ts"))
    return obs.withColumn("_inner_start", (prev.isNotNull() & (F.col("ts") > prev + _timeout(timeout))).cast("int"))


def _slot_starts(slots: DataFrame, keys: list[str], timeout: int) -> DataFrame:
    """Add ``slot_start`` (1 if the hour's first row starts a session) and ``starts`` to the per-hour table.

    ``slots`` has the first and last time and the ``inner_starts`` of each active hour.
    """
    prev_last = F.lag("last_ts").over(Window.partitionBy(*keys).orderBy(*SLOT))
    slot_start = (prev_last.isNull() | (F.col("first_ts") > prev_last + _timeout(timeout))).cast("long")
    return slots.withColumn("slot_start", slot_start).withColumn("starts", F.col("inner_starts") + F.col("slot_start"))


def number_sessions(
    rows: DataFrame, keys: Sequence[str] = ("visitorid",), timeout_minutes: int = SESSION_TIMEOUT_MINUTES, tasks: int = 1
) -> DataFrame:
    """Add ``hour`` and ``sess_id`` (1, 2, ... per customer in time order) to rows with ``ts`` and ``event_date``.

    ``tasks`` says how many the rows ask for; without it, Spark's settings decide.
    """
    keys = list(keys)
    slot = [*keys, *SLOT]
    flagged = _with_inner_starts(in_even_tasks(rows.withColumn("hour", F.hour("ts")), tasks, slot), keys, timeout_minutes)
    hours = flagged.groupBy(*slot).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum("_inner_start").alias("inner_starts")
    )
    slots = _slot_starts(in_even_tasks(hours, tasks, keys), keys, timeout_minutes)
    earlier = Window.partitionBy(*keys).orderBy(*SLOT).rowsBetween(Window.unboundedPreceding, -1)
    before = (F.coalesce(F.sum("starts").over(earlier), F.lit(0)) + F.col("slot_start")).alias("_before")
    w = Window.partitionBy(*slot).orderBy("ts")  # rows of equal time count together
    out = flagged.withColumn("_in_slot", F.sum("_inner_start").over(w)).join(
        in_even_tasks(slots.select(*slot, before), tasks, slot), slot
    ).withColumn("sess_id", (F.col("_before") + F.col("_in_slot")).cast("int"))
    return out.select(*rows.columns, "hour", "sess_id")


def sessionize(
    events: DataFrame,
    labels: DataFrame,
    keys: Sequence[str] = ("visitorid",),
    timeout_minutes: int = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """Observation events with ``sess_id`` numbering each customer's sessions from 1."""
    keys = list(keys)
    out = number_sessions(windowed_events(events, labels, keys), keys, timeout_minutes)
    other = [k for k in keys if k != "visitorid"]
    return out.select(*other, *EVENT_COLUMNS, "sess_id")


def session_summary(
    events: DataFrame, keys: Sequence[str] = ("visitorid",), timeout_minutes: int = SESSION_TIMEOUT_MINUTES
) -> DataFrame:
    """One row per session of every customer: start, end and counts by event type."""
    keys = list(keys)
    if "event_date" not in events.columns:
        events = events.withColumn("event_date", F.to_date("ts"))
    tasks, ev = tasks_for(events), F.col("event")
    rows = number_sessions(events, keys, timeout_minutes, tasks)
    counts = {
        "n_events": F.count(F.lit(1)), "n_views": F.count_if(ev == F.lit(VIEW)), "n_carts": F.count_if(ev == F.lit(CART)),
        "n_purchases": F.count_if(ev == F.lit(PURCHASE)),
    }
    # each hour's share of a session first: one session may hold a good part of all events
    shares = rows.groupBy(*keys, *SLOT, "sess_id").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), *(c.alias(n) for n, c in counts.items())
    )
    return in_even_tasks(shares, tasks, [*keys, "sess_id"]).groupBy(*keys, "sess_id").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *(F.sum(n).alias(n) for n in counts)
    ).drop("sess_id")


def _families(families: Sequence[str] | None) -> list[str]:
    if not families:
        return list(FAMILIES)
    unknown = [f for f in families if f not in FAMILIES]
    if unknown:
        raise ValueError(f"unknown feature families {unknown}; known: {list(FAMILIES)}")
    return [f for f in FAMILIES if f in families]


def _item_counts(seen: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """How often each customer met each item, and in what ways.

    Few events of a customer share an item, so there are nearly as many rows as events, and they need as many tasks.
    """
    ev, item = F.col("event"), [*keys, "itemid"]
    return in_even_tasks(seen.select(*item, "event"), tasks, item).groupBy(*item).agg(
        F.count(F.lit(1)).alias("n"), F.max(ev == F.lit(VIEW)).alias("viewed"), F.max(ev == F.lit(CART)).alias("carted"),
        F.count_if(ev == F.lit(PURCHASE)).alias("bought"),
    )


def feature_matrix(
    events: DataFrame,
    labels: DataFrame,
    families: Sequence[str] | None = None,
    keys: Sequence[str] = ("visitorid",),
    timeout_minutes: int = SESSION_TIMEOUT_MINUTES,
) -> DataFrame:
    """One row per label row: ``keys``, ``churned`` and the requested feature columns.

    Missing values: a NULL in a column whose name contains ``days`` becomes
    that column's maximum over the label set (999 when all are NULL), except
    ``active_days``, which becomes 0; any other NULL becomes 0.
    """
    keys = list(keys)
    fams = _families(families)
    wanted = [c for f in fams for c in FAMILIES[f]]
    labels = stored_step(_label_bounds(labels).select(*keys, "churned", "obs_start", "obs_end"))
    obs = windowed_events(events, labels, keys)

    ev = F.col("event")
    is_v, is_c, is_p = ev == F.lit(VIEW), ev == F.lit(CART), ev == F.lit(PURCHASE)
    ts = F.col("ts")
    mid = F.col("obs_start") + (F.col("obs_end") - F.col("obs_start")) / 2

    counts = {
        "total_events": F.count(F.lit(1)), "view_count": F.count_if(is_v), "addtocart_count": F.count_if(is_c),
        "transaction_count": F.count_if(is_p), "a1": F.count_if(F.col("first_half")), "p1": F.count_if(F.col("first_half") & is_p),
    }
    latest = {
        "last_v": F.max(F.when(is_v, ts)), "last_c": F.max(F.when(is_c, ts)), "last_p": F.max(F.when(is_p, ts)),
        "last_any": F.max(ts),
    }
    totals = [c.alias(k) for k, c in {**counts, **latest}.items()]
    halved = obs.withColumn("first_half", ts < mid).withColumn("hour", F.hour("ts"))
    fine = bool({"frequency", "monetary", "category"} & set(fams))
    if fine:
        # several aggregates read this table: it is stored, so that events meet labels once
        seen = stored_step(_with_inner_starts(halved, keys, timeout_minutes).select(
            *keys, *SLOT, "ts", "event", "itemid", "transactionid", "first_half", "_inner_start"
        ))
        tasks = tasks_for(seen)
        slots = in_even_tasks(seen, tasks, [*keys, "event_date"]).groupBy(*keys, *SLOT).agg(
            *totals, F.min("ts").alias("first_ts"), F.sum("_inner_start").alias("inner_starts")
        )
        slots = in_even_tasks(slots, tasks, keys)
        previous_date = F.lag("event_date").over(Window.partitionBy(*keys).orderBy(*SLOT))
        per_cust = _slot_starts(slots.withColumn("last_ts", F.col("last_any")), keys, timeout_minutes).withColumn(
            "new_date", previous_date.isNull() | (previous_date != F.col("event_date"))
        ).groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in counts), *(F.max(c).alias(c) for c in latest),
            F.sum("starts").alias("session_count"), F.count_if("new_date").alias("active_days"),
        )
        has_item = F.col("itemid").isNotNull()
        per_item = in_even_tasks(_item_counts(seen, keys, tasks), tasks, keys).groupBy(*keys).agg(
            F.count_if(has_item & F.col("viewed")).alias("uniq_view"), F.count_if(has_item & F.col("carted")).alias("uniq_addtocart"),
            F.count_if(has_item & (F.col("bought") > 0)).alias("uniq_transaction"),
            F.sum(F.when(has_item, F.col("bought")).otherwise(0)).alias("total_items"),
            F.count("itemid").alias("uniq_items"), F.max("n").alias("fav_item_visits"),
        )
        per_cust = per_cust.join(per_item, keys, "left")
    else:
        tasks = tasks_for(events)
        per_cust = halved.groupBy(*keys).agg(*totals)
    cohort = labels.select(*keys, F.col("churned").cast("int").alias("churned"), "obs_end")
    out = in_even_tasks(cohort, tasks, keys).join(per_cust, keys, "left")

    if "monetary" in fams:
        orders = seen.where(is_p & F.col("transactionid").isNotNull()).select(*keys, "transactionid")
        orders = in_even_tasks(orders, tasks, [*keys, "transactionid"]).distinct()
        out = out.join(in_even_tasks(orders, tasks, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("txn_count")), keys, "left")

    n = F.col("total_events")
    V, C, P = F.col("view_count"), F.col("addtocart_count"), F.col("transaction_count")
    a1, p1 = F.col("a1"), F.col("p1")
    a2, p2 = n - a1, P - p1
    eps = F.lit(1e-6)
    activity = clip((a2 - a1) / (a1 + eps), -10.0, 10.0)
    has_rows = n.isNotNull()

    def when_rows(c: Column) -> Column:
        return F.when(has_rows, c)

    exprs: dict[str, Column] = {
        "days_view": whole_days(F.col("last_v"), F.col("obs_end")),
        "days_since_cart": whole_days(F.col("last_c"), F.col("obs_end")),
        "days_since_purchase": whole_days(F.col("last_p"), F.col("obs_end")),
        "days_since_any": whole_days(F.col("last_any"), F.col("obs_end")),
        "view_count": V, "addtocart_count": C, "transaction_count": P, "total_events": n,
        **{c: F.col(c) for c in ("uniq_view", "uniq_addtocart", "uniq_transaction") if fine},
        "active_days": F.col("active_days") if "frequency" in fams else None,
        "session_count": F.col("session_count") if "frequency" in fams else None,
        "avg_evts_per_sess": (
            F.when(F.col("session_count") > 0, n / F.col("session_count")) if "frequency" in fams else None
        ),
        "txn_count": F.col("txn_count") if "monetary" in fams else None,
        "total_items": F.col("total_items") if fine else None,
        "avg_items_per_txn": (
            F.when(has_rows, ratio_or(F.col("total_items"), F.coalesce(F.col("txn_count"), F.lit(0))))
            if "monetary" in fams else None
        ),
        "v2c_rate": when_rows(clip(ratio_or(C, V), 0.0, 1.0)),
        "c2p_rate": when_rows(clip(ratio_or(P, C), 0.0, 1.0)),
        "v2p_rate": when_rows(clip(ratio_or(P, V), 0.0, 1.0)),
        "cart_abandon": when_rows(clip(F.lit(1.0) - ratio_or(P, C, default=0.0), 0.0, 1.0)),
        "activity_trend": activity,
        "purchase_trend": clip((p2 - p1) / (p1 + eps), -10.0, 10.0),
        "is_declining": F.when(has_rows, (activity < F.lit(-0.2)).cast("int")),
    }
    if "category" in fams:
        exprs |= {
            "uniq_items": F.col("uniq_items"),
            "diversity_ratio": F.when(n > 0, F.col("uniq_items") / n),
            "fav_item_visits": F.col("fav_item_visits"),
            "repeat_rate": F.when(n > 0, F.lit(1.0) - F.col("uniq_items") / n),
        }
    raw = out.select(
        *keys, "churned",
        *[
            exprs[c].cast("long" if c in _LONG_COLS else "int" if c == "is_declining" else "double").alias(c)
            for c in wanted
        ],
    )
    # the per-customer table is read twice (cohort maxima, then the fill): materialize it once
    shared_root(raw.sparkSession)
    return _fill_missing(raw.checkpoint(eager=True), keys, wanted)


def _fill_missing(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Recency NULLs take the label set's maximum (999 if none); other NULLs become 0."""
    days = [c for c in cols if "days" in c and c != "active_days"]
    group = [k for k in keys if k != "visitorid"]
    out = df
    if days:
        maxima = df.groupBy(*group).agg(*[F.max(c).alias(f"_max_{c}") for c in days])
        # one row per label set: a fixed, tiny table
        out = out.crossJoin(F.broadcast(maxima)) if not group else out.join(F.broadcast(maxima), group, "left")
        for c in days:
            out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_max_{c}"), F.lit(MISSING_DAYS).cast("long")))
        out = out.drop(*[f"_max_{c}" for c in days])
    rest = [c for c in cols if c not in days]
    out = out.fillna(0, subset=rest)
    return out.select(*keys, "churned", *cols)


def family_columns(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a feature matrix onto ``visitorid`` and ``columns``."""
    return features.select("visitorid", *columns)


def session_features(sessions: DataFrame, keys: Sequence[str] = ("visitorid",)) -> DataFrame:
    """Session count and mean rows per session from ``sessionize``'s output."""
    keys = list(keys)
    per_sess = sessions.groupBy(*keys, "sess_id").agg(F.count(F.lit(1)).alias("n"))
    return per_sess.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("session_count"),
        (F.sum("n") / F.count(F.lit(1))).alias("avg_evts_per_sess"),
    )
