"""Customer segments: RFM scores and named segments, profiles and value-at-risk lists."""

from __future__ import annotations

import sys

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Code of this module runs inside Python workers; ship it with the tasks so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from winback.functions.ranking import exact_percentile, quantile_bin, ranked, ranked_within

#: default RFM measures: recency, frequency and value columns of the feature matrix
RFM_MEASURES = ("days_since_purchase", "transaction_count", "total_items")

#: ordered segment rules: name, R range, F range, M range (inclusive); the first match wins
SEGMENT_RULES = (
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal", (3, 5), (3, 5), (3, 5)),
    ("PotentialLoyalist", (4, 5), (2, 4), (2, 4)),
    ("Recent", (4, 5), (1, 2), (1, 2)),
    ("Promising", (3, 4), (1, 2), (1, 2)),
    ("NeedsAttn", (2, 3), (2, 3), (2, 3)),
    ("AboutToSleep", (2, 3), (1, 2), (1, 2)),
    ("AtRisk", (1, 2), (3, 5), (3, 5)),
    ("CantLose", (1, 2), (4, 5), (4, 5)),
    ("Hibernating", (1, 2), (1, 2), (1, 2)),
)

GENERIC_TEXT = ("Customers of this group", "Review the group and choose an action")


def segment_texts(rules=SEGMENT_RULES) -> dict[str, tuple[str, str]]:
    """Description and suggested action of each segment, worded from the middle of its score ranges."""
    texts = {}
    for name, *ranges in rules:
        recent, often, much = (sum(r) / 2 for r in ranges)
        last = "lately" if recent > 3 else "some time ago" if recent > 2 else "long ago"
        orders = "many" if often > 3 else "some" if often > 2 else "few"
        amount = "large" if much > 3 else "medium" if much > 2 else "small"
        aim = "Keep" if recent > 3 else "Win back"
        means = "with personal service" if often + much > 6 else "with an offer" if often + much > 3 else "at low cost"
        texts[name] = (f"Last bought {last}: {orders} orders, {amount} volume", f"{aim} {means}")
    return texts


def rfm_scores(
    features: DataFrame,
    r_col: str | None = RFM_MEASURES[0],
    f_col: str | None = RFM_MEASURES[1],
    m_col: str | None = RFM_MEASURES[2],
    q: int = 5,
    within: Sequence[str] = (),
) -> DataFrame:
    """Recency, frequency and value scores 1..q from quantile bins of exact ranks.

    Each measure is ranked ascending with ties by ``visitorid``; the rank is
    cut into ``q`` equal-count bins; recency is reversed so recent buyers
    score high.  A measure given as None scores the middle value 3.  With ``within``, the customers of
    each group (say, of each week) are scored among themselves; all groups share the three sorts.
    """
    for c in (r_col, f_col, m_col):
        if c is not None and c not in features.columns:
            raise ValueError(f"unknown measure column {c!r}")
    scores: dict[str, Column] = {}
    cur = features.select(*within, "visitorid", *[c for c in {r_col, f_col, m_col} if c is not None])
    for name, col in (("R", r_col), ("F", f_col), ("M", m_col)):
        if col is None:
            scores[name] = F.lit(3)
            continue
        order = [F.col(col).asc(), F.col("visitorid").asc()]
        if within:
            cur = ranked_within(cur, within, order, f"_rk_{name}", f"_n_{name}")
            n = F.col(f"_n_{name}")
        else:
            cur, n = ranked(cur, order, f"_rk_{name}")
        b = quantile_bin(F.col(f"_rk_{name}"), n, q)
        scores[name] = (F.lit(q + 1) - b) if name == "R" else b
    out = cur.select(*within, "visitorid", *[scores[k].cast("int").alias(k) for k in ("R", "F", "M")])
    return out.select(
        *within, "visitorid", "R", "F", "M",
        (F.col("R") + F.col("F") + F.col("M")).cast("int").alias("RFM"),
        F.concat(F.col("R").cast("string"), F.col("F").cast("string"), F.col("M").cast("string")).alias("RFM_str"),
    )


def segment_expr(rules=SEGMENT_RULES) -> Column:
    """The first matching rule's name; otherwise NeedsAttn for R >= 3, else Hibernating."""
    R, Fq, M = F.col("R"), F.col("F"), F.col("M")
    expr = None
    for name, (r0, r1), (f0, f1), (m0, m1) in rules:
        cond = R.between(r0, r1) & Fq.between(f0, f1) & M.between(m0, m1)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(R >= 3, F.lit("NeedsAttn")).otherwise(F.lit("Hibernating"))


def rfm_segments(scores: DataFrame, rules=SEGMENT_RULES) -> DataFrame:
    """Named segment per customer, score columns copied."""
    return scores.withColumn("segment", segment_expr(rules))


def _text_lookup(seg: Column, which: int) -> Column:
    m = F.create_map(*[x for k, v in segment_texts().items() for x in (F.lit(k), F.lit(v[which]))])
    return F.coalesce(F.element_at(m, seg), F.lit(GENERIC_TEXT[which]))


def group_profiles(
    features: DataFrame,
    groups: DataFrame,
    scored: DataFrame | None,
    group_col: str,
) -> DataFrame:
    """Size, share and mean risk, recency, frequency and value per group (inner joins on visitorid)."""
    j = features.select("visitorid", *RFM_MEASURES).join(groups.select("visitorid", group_col), "visitorid")
    if scored is not None:
        j = j.join(scored.select("visitorid", "risk"), "visitorid")
        risk = F.avg("risk")
    else:
        risk = F.lit(None).cast("double")
    agg = j.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_customers"),
        risk.alias("avg_risk"),
        F.avg(RFM_MEASURES[0]).alias("avg_recency"),
        F.avg(RFM_MEASURES[1]).alias("avg_frequency"),
        F.avg(RFM_MEASURES[2]).alias("avg_value"),
    )
    total = j.agg(F.count(F.lit(1)).alias("_all"))
    # one row per group joined to a one-row total
    return agg.crossJoin(F.broadcast(total)).withColumn(
        "share", F.col("n_customers") / F.col("_all")
    ).drop("_all")


def segment_profiles(
    features: DataFrame,
    segments: DataFrame,
    scored: DataFrame | None = None,
    seg_col: str = "segment",
) -> DataFrame:
    """Profile per segment with description, action and rank by size (ties by name)."""
    p = group_profiles(features, segments, scored, seg_col)
    # ``p`` has one row per segment (a bounded handful), so one ordered window is cheap
    p = p.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_customers").desc(), F.col(seg_col).asc())))
    return p.select(
        F.col(seg_col).alias("segment"), "n_customers", "share", "avg_risk", "avg_recency", "avg_frequency",
        "avg_value", _text_lookup(F.col(seg_col), 0).alias("description"),
        _text_lookup(F.col(seg_col), 1).alias("action"), F.col("rank").cast("int").alias("rank"),
    )


def cluster_profiles(features: DataFrame, clusters: DataFrame, scored: DataFrame | None = None) -> DataFrame:
    """Profile per k-means cluster."""
    p = group_profiles(features, clusters, scored, "cluster")
    return p.select(
        F.col("cluster").cast("int").alias("cluster"), "n_customers", "share", "avg_risk", "avg_recency",
        "avg_frequency", "avg_value",
    )


@pandas_udf(StringType())
def _fmt_pct(x: pd.Series) -> pd.Series:
    return x.map(lambda v: None if v is None or pd.isna(v) else f"{v:.1%}")


@pandas_udf(StringType())
def _fmt_churn(x: pd.Series) -> pd.Series:
    return x.map(lambda v: "-" if v is None or pd.isna(v) or v == 0 else f"{v:.1%}")


@pandas_udf(StringType())
def _fmt_days(x: pd.Series) -> pd.Series:
    return x.map(lambda v: None if v is None or pd.isna(v) else f"{v:.0f}d")


@pandas_udf(StringType())
def _fmt_one(x: pd.Series) -> pd.Series:
    return x.map(lambda v: None if v is None or pd.isna(v) else f"{v:.1f}")


def segment_summary(profiles: DataFrame, action_width: int = 50) -> DataFrame:
    """Display strings of segment profiles.

    Numbers are rounded from the double's exact binary value with halves to
    even, which Java's formatter does not do, so the handful of display rows
    is formatted by Python's own float formatting.
    """
    action = F.col("action")
    cut = F.when(F.length(action) > action_width, F.concat(F.substring(action, 1, action_width), F.lit("..."))).otherwise(action)
    return profiles.select(
        "segment", F.col("n_customers").alias("n"),
        _fmt_pct("share").alias("pct"), _fmt_churn("avg_risk").alias("churn"),
        _fmt_days("avg_recency").alias("recency"), _fmt_one("avg_frequency").alias("freq"),
        _fmt_one("avg_value").alias("monetary"), cut.alias("action"),
    )


def high_value_at_risk(
    features: DataFrame,
    segments: DataFrame,
    scored: DataFrame,
    risk_t: float = 0.5,
    val_pct: float = 0.75,
    value_col: str = RFM_MEASURES[2],
) -> DataFrame:
    """Customers with ``risk >= risk_t`` and value at or above the interpolated ``val_pct`` quantile."""
    j = (
        features.select("visitorid", value_col)
        .join(segments.select("visitorid", "segment"), "visitorid")
        .join(scored.select("visitorid", "risk"), "visitorid")
    )
    cut = exact_percentile(j, value_col, val_pct)
    if cut is None:
        kept = j.where(F.lit(False))
    else:
        kept = j.where((F.col("risk") >= F.lit(risk_t)) & (F.col(value_col) >= F.lit(cut)))
    r, _ = ranked(kept, [F.col("risk").desc(), F.col("visitorid").asc()], "rank")
    return r.select("visitorid", "segment", "risk", F.col(value_col).alias(value_col), F.col("rank").cast("int").alias("rank"))


def segment_churn_rates(segments: DataFrame, labels: DataFrame, seg_col: str = "segment") -> DataFrame:
    """Observed churn rate per segment."""
    j = segments.select("visitorid", seg_col).join(labels.select("visitorid", "churned"), "visitorid")
    return j.groupBy(F.col(seg_col).alias("segment")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(F.col("churned") == 1).alias("n_churned"),
        (F.count_if(F.col("churned") == 1) / F.count(F.lit(1))).alias("churn_rate"),
    )


def standardize_stats(features: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row of mean and population deviation per column."""
    return features.agg(
        *[F.avg(c).alias(f"_mu_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols]
    )


def standardized(features: DataFrame, cols: Sequence[str], stats: DataFrame | None = None) -> DataFrame:
    """Wide z-scores: ``(x - mean) / population sd``; constant columns and NULLs give 0.

    ``stats`` (from ``standardize_stats``) may come from other rows, such
    as a training split; it is one row and is broadcast.
    """
    stats = stats if stats is not None else standardize_stats(features, cols)
    j = features.crossJoin(F.broadcast(stats))
    zs = []
    for c in cols:
        sd, mu = F.col(f"_sd_{c}"), F.col(f"_mu_{c}")
        z = F.when((sd > 0) & F.col(c).isNotNull(), (F.col(c) - mu) / sd).otherwise(F.lit(0.0))
        zs.append(z.alias(c))
    others = [c for c in features.columns if c not in cols]
    return j.select(*others, *zs)


def feature_columns(features: DataFrame, exclude: Sequence[str] = ("visitorid", "churned", "segment", "split")) -> list[str]:
    """Every numeric column except keys and labels."""
    from pyspark.sql.types import NumericType

    return [f.name for f in features.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def standardize_features(features: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Long z-scores: one row per (visitorid, feature)."""
    cols = list(cols or feature_columns(features))
    wide = standardized(features.select("visitorid", *cols), cols)
    return wide.unpivot("visitorid", cols, "feature", "z")
