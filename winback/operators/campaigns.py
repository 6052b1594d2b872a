"""Campaign economics and targeting on a scored customer table ``(visitorid, risk, ...)``.

A campaign contacts an audience (``risk >= threshold``, or ``risk >=`` the
exact ``100 - top_pct`` percentile), expects ``floor(sum of audience risk)``
churners, saves a share ``lift * response`` of them and pays per contact
and per responding customer.  Many scenarios are priced in one pass: every customer
is counted once, under the highest cut that their risk passes, and a scenario adds up
the few counts at and above its own cut.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.config import DEFAULT_CAMPAIGN, DEFAULT_LTV, Campaign
from winback.functions.ranking import exact_percentile, exact_percentiles, quantile_bin, ranked

#: "undefined" marker of cost per save and break-even lift
UNDEFINED = 1e9

ROI_COLUMNS = [
    "n_total", "n_targeted", "pct_targeted", "churners_baseline", "churn_rate_target", "saves",
    "saves_rev", "contact_cost", "discount_cost", "total_cost", "inc_rev", "roi", "cps", "be_lift",
]


def _risk(scored: DataFrame) -> Column:
    return F.when(F.isnan("risk"), F.lit(None)).otherwise(F.col("risk"))


def audience_cut(scored: DataFrame, threshold: float = 0.5, top_pct: float | None = None) -> float | None:
    """The risk cut: ``threshold``, or the exact ``100 - top_pct`` percentile of risk."""
    if top_pct is None:
        return threshold
    return exact_percentile(scored.select(_risk(scored).alias("risk")), "risk", (100.0 - top_pct) / 100.0)


def campaign_audience(
    scored: DataFrame,
    threshold: float = 0.5,
    top_pct: float | None = None,
    mask: Column | None = None,
) -> DataFrame:
    """Customers to contact; the mask is applied before the percentile is taken."""
    s = scored.where(mask) if mask is not None else scored
    cut = audience_cut(s, threshold, top_pct)
    if cut is None:
        return s.select("visitorid", "risk").where(F.lit(False))
    return s.where(_risk(s) >= F.lit(cut)).select("visitorid", "risk")


def roi_columns(
    n_total: Column, n_targeted: Column, risk_sum: Column, risk_mean: Column,
    cost: Column, discount: Column, lift: Column, response: Column, ltv: Column,
) -> list[Column]:
    """The campaign result fields from audience statistics, keeping the truncations."""
    T = n_targeted.cast("double")
    cb = F.when(n_targeted > 0, F.floor(risk_sum)).otherwise(F.lit(0)).cast("long")
    saves = F.floor((cb.cast("double") * lift) * response).cast("long")
    saves_rev = saves.cast("double") * ltv
    contact = T * cost
    disc = (T * response) * discount
    total = contact + disc
    inc = saves_rev - total
    be_div = (cb.cast("double") * response) * ltv
    return [
        n_total.cast("long").alias("n_total"),
        n_targeted.cast("long").alias("n_targeted"),
        F.when(n_total > 0, T / n_total.cast("double")).otherwise(F.lit(0.0)).alias("pct_targeted"),
        cb.alias("churners_baseline"),
        F.when(n_targeted > 0, risk_mean).otherwise(F.lit(0.0)).cast("double").alias("churn_rate_target"),
        saves.alias("saves"),
        saves_rev.alias("saves_rev"),
        contact.alias("contact_cost"),
        disc.alias("discount_cost"),
        total.alias("total_cost"),
        inc.alias("inc_rev"),
        F.when(total != 0, inc / total).otherwise(F.lit(0.0)).alias("roi"),
        F.when(saves != 0, total / saves.cast("double")).otherwise(F.lit(UNDEFINED)).alias("cps"),
        F.when(be_div != 0, total / be_div).otherwise(F.lit(UNDEFINED)).alias("be_lift"),
    ]


def audience_stats(scored: DataFrame, grid: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per grid row (and ``group``): customers, audience size and exact risk sum at the row's ``cut``.

    ``grid`` has a ``cut`` column (NULL: nobody targeted) plus any scenario
    columns.  Every row of it is returned, also when there are no customers; with ``group``, once
    per group that has any.  Risks are summed as ``decimal(38,18)`` so that truncating the sum does
    not depend on the order of addition.
    """
    cuts = sorted(r["cut"] for r in grid.select("cut").where(F.col("cut").isNotNull()).distinct().collect())
    passes = F.array(*map(F.lit, cuts)).cast("array<double>")

    def level(value: Column) -> Column:
        return F.size(F.filter(passes, lambda cut: cut <= value))

    risk = F.col("risk")
    levels = scored.select(*group, _risk(scored).alias("risk")).groupBy(*group, level(risk).alias("_level")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(risk.cast("decimal(38,18)")).alias("_exact"), F.sum(risk).alias("_risks")
    )
    wanted = grid.withColumn("_from", F.when(F.col("cut").isNotNull(), level(F.col("cut"))))
    if group:
        wanted = wanted.crossJoin(levels.select(*group).distinct())  # scenarios and groups, no customers
    same = F.lit(True)
    for name in group:
        levels = levels.withColumnRenamed(name, f"_of_{name}")
        same = same & F.col(name).eqNullSafe(F.col(f"_of_{name}"))
    hit = F.col("_level") >= F.col("_from")
    return (
        wanted.join(levels, same, "left")
        .groupBy(*grid.columns, *group)
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("_n"),
            F.coalesce(F.sum(F.when(hit, F.col("_rows"))), F.lit(0)).alias("_t"),
            F.sum(F.when(hit, F.col("_exact"))).alias("_sum"),
            F.try_divide(F.sum(F.when(hit, F.col("_risks"))), F.sum(F.when(hit, F.col("_rows")))).alias("_mean"),
        )
    )


def _priced(stats: DataFrame, keep: Sequence[str], cost="cost", discount="discount", lift="lift",
            response="response", ltv="ltv") -> DataFrame:
    c = F.col
    return stats.select(
        *keep,
        *roi_columns(c("_n"), c("_t"), c("_sum"), c("_mean"), c(cost), c(discount), c(lift), c(response), c(ltv)),
    )


def _campaign_grid(spark, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "scenario_id int, campaign string, cut double, cost double, discount double, lift double, "
              "response double, ltv double",
    )


def campaign_roi(
    scored: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    ltv: float = DEFAULT_LTV,
    threshold: float = 0.5,
    top_pct: float | None = None,
    mask: Column | None = None,
) -> DataFrame:
    """The one-row result of one campaign."""
    s = scored.where(mask) if mask is not None else scored
    cut = audience_cut(s, threshold, top_pct)
    grid = _campaign_grid(
        scored.sparkSession,
        [(0, campaign.name, cut, campaign.cost, campaign.discount, campaign.lift,
          campaign.response, ltv)],
    )
    return _priced(audience_stats(s, grid), ["campaign"]).select("campaign", *ROI_COLUMNS)


def scenario_cuts(scored: DataFrame, scenarios: DataFrame) -> DataFrame:
    """``campaign``, ``cut`` (the risk from which on it contacts customers) and the prices of every scenario.

    Scenario columns: ``name, cost, discount, lift, response, threshold, top_pct``;
    ``top_pct`` wins over ``threshold``, and 0.5 applies when both are NULL.
    All percentile cuts come from one histogram of risk.
    """
    shares = [r[0] for r in scenarios.select("top_pct").where(F.col("top_pct").isNotNull()).distinct().collect()]
    found = exact_percentiles(scored.select(_risk(scored).alias("risk")), "risk", [(100.0 - p) / 100.0 for p in shares])
    cut = F.when(F.col("top_pct").isNull(), F.coalesce(F.col("threshold"), F.lit(0.5)))
    for share, value in zip(shares, found, strict=True):
        cut = cut.when(F.col("top_pct") == F.lit(share), F.lit(value).cast("double"))
    return scenarios.select(
        F.monotonically_increasing_id().alias("scenario_id"), F.col("name").alias("campaign"), cut.cast("double").alias("cut"),
        *(F.col(c).cast("double").alias(c) for c in ("cost", "discount", "lift", "response")),
    )


def compare_campaigns(scored: DataFrame, scenarios: DataFrame, ltv: float = DEFAULT_LTV) -> DataFrame:
    """Each scenario row (see ``scenario_cuts``) priced on the same customers, in the scenarios' order."""
    grid = scenario_cuts(scored, scenarios).withColumn("ltv", F.lit(float(ltv)))
    out = _priced(audience_stats(scored, grid), ["scenario_id", "campaign"])
    return out.orderBy("scenario_id").select("campaign", *ROI_COLUMNS)


def offer_plan(scored: DataFrame, revenue: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The campaign that earns most on each customer, and what it is expected to gain.

    Only campaigns whose audience includes the customer are open to them.  A customer's own ``revenue`` takes the
    place of the common lifetime value.  Where every campaign would lose money, ``campaign`` is NULL and the
    gain 0.  Of equal gains the first name counts.
    """
    offers = scenario_cuts(scored, scenarios).agg(
        F.collect_list(F.struct("campaign", "cut", "cost", "discount", "lift", "response")).alias("offers")
    )
    risk, spent = F.col("risk"), F.col("revenue")

    def loss(offer: Column) -> Column:
        gain = risk * offer["lift"] * offer["response"] * spent - offer["cost"] - offer["response"] * offer["discount"]
        return F.struct((-gain).alias("loss"), offer["campaign"].alias("campaign"))

    reached = F.filter("offers", lambda offer: _risk(scored) >= offer["cut"])
    best = F.array_min(F.filter(F.transform(reached, loss), lambda offer: offer["loss"] < 0))  # never true of NaN
    return (
        scored.select("visitorid", "risk").join(revenue.select("visitorid", "revenue"), "visitorid", "left")
        .crossJoin(F.broadcast(offers))  # one row
        .withColumn("best", best)
        .select("visitorid", "risk", "revenue", F.col("best.campaign"), F.coalesce(-F.col("best.loss"), F.lit(0.0)).alias("exp_gain"))
    )


#: default threshold grid, written as exact decimal literals
THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def optimize_threshold(
    scored: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    ltv: float = DEFAULT_LTV,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Campaign result per threshold; ``best`` marks the highest ROI among rows that gain revenue."""
    grid = _campaign_grid(
        scored.sparkSession,
        [(i, campaign.name, float(t), campaign.cost, campaign.discount, campaign.lift,
          campaign.response, ltv) for i, t in enumerate(thresholds)],
    )
    priced = _priced(audience_stats(scored, grid), ["scenario_id", F.col("cut").alias("threshold")])
    # the grid is a handful of rows: pick the best one with a global aggregate
    best = priced.where(F.col("inc_rev") > 0).agg(
        F.max_by("threshold", F.struct(F.col("roi"), -F.col("threshold"))).alias("best_t")
    )
    return (
        priced.crossJoin(best)
        .select(
            "threshold", "pct_targeted", "n_targeted", "saves", "total_cost", "inc_rev", "roi", "cps",
            F.coalesce(F.col("threshold") == F.col("best_t"), F.lit(False)).alias("best"),
        )
        .orderBy("threshold")
    )


#: values tried for each campaign parameter, one parameter at a time
SENSITIVITY_RANGES = {
    "lift": (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4),
    "cost": (1.0, 2.0, 5.0, 10.0, 15.0, 20.0),
    "ltv": (50.0, 75.0, 100.0, 150.0, 200.0, 300.0),
}


def roi_sensitivity(
    scored: DataFrame,
    base: Campaign = DEFAULT_CAMPAIGN,
    ltv: float = DEFAULT_LTV,
    threshold: float = 0.5,
    ranges: dict[str, Sequence[float]] | None = None,
) -> DataFrame:
    """ROI as one parameter varies while the others stay at base; the audience is aggregated once."""
    ranges = ranges or SENSITIVITY_RANGES
    rows = []
    for param, values in ranges.items():
        for v in values:
            rows.append((
                param, float(v),
                float(v) if param == "cost" else base.cost,
                base.discount,
                float(v) if param == "lift" else base.lift,
                base.response,
                float(v) if param == "ltv" else ltv,
            ))
    spark = scored.sparkSession
    params = spark.createDataFrame(
        rows, "parameter string, value double, cost double, discount double, lift double, response double, ltv double"
    )
    one = _campaign_grid(spark, [(0, base.name, float(threshold), 0.0, 0.0, 0.0, 0.0, 0.0)])
    stats = audience_stats(scored, one).select("_n", "_t", "_sum", "_mean")
    priced = _priced(stats.crossJoin(F.broadcast(params)), ["parameter", "value"])
    return priced.select("parameter", "value", "roi", "inc_rev", "saves", "total_cost", "saves_rev")


def campaign_by_segment(
    scored: DataFrame,
    segments: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    ltv: float = DEFAULT_LTV,
    threshold: float = 0.5,
    seg_col: str = "segment",
) -> DataFrame:
    """The campaign priced within each segment (the segment is the mask)."""
    joined = scored.join(segments.select("visitorid", seg_col), "visitorid")
    grid = _campaign_grid(
        scored.sparkSession,
        [(0, campaign.name, float(threshold), campaign.cost, campaign.discount, campaign.lift,
          campaign.response, ltv)],
    )
    stats = audience_stats(joined, grid, group=[seg_col])
    return _priced(stats, [seg_col]).select(seg_col, *ROI_COLUMNS)


PRIORITIES = ("Med", "Hi", "Critical")


def targeting_list(
    scored: DataFrame,
    segments: DataFrame | None = None,
    threshold: float = 0.5,
    top_n: int | None = None,
    ltv: float = DEFAULT_LTV,
) -> DataFrame:
    """Customers at ``risk >= threshold``, riskiest first, with tercile priority and expected value."""
    s = scored.select("visitorid", _risk(scored).alias("risk")).where(F.col("risk") >= F.lit(threshold))
    r, m = ranked(s, [F.col("risk").desc(), F.col("visitorid").asc()], "position")
    if top_n:
        r = r.where(F.col("position") <= F.lit(int(top_n)))
        m = min(m, int(top_n))
    r2, _ = ranked(r, [F.col("risk").asc(), F.col("visitorid").asc()], "_asc")
    tier = quantile_bin(F.col("_asc"), m, len(PRIORITIES))
    prio = F.element_at(F.array(*[F.lit(p) for p in PRIORITIES]), tier)
    out = r2.select("position", "visitorid", "risk", prio.alias("priority"),
                    (F.col("risk") * F.lit(float(ltv))).alias("exp_value"))
    if segments is not None:
        out = out.join(segments.select("visitorid", "segment"), "visitorid", "left")
    else:
        out = out.withColumn("segment", F.lit(None).cast("string"))
    return out.select("position", "visitorid", "risk", "segment", "priority", "exp_value")


def approx_top_pct_audience(
    scored: DataFrame, top_pct: float = 10.0, slack_pct: float = 0.1, accuracy: int = 100_000
) -> DataFrame:
    """The riskiest ``top_pct`` percent with a cut from a quantile sketch (no global sort).

    The exact cut interpolates between the sorted values at 0-based ranks
    ``i = floor(pos)`` and ``i + 1``, ``pos = (1 - top_pct/100) * (n - 1)``.
    Both values are read from one ``percentile_approx`` sketch, whose rank
    error is at most ``n / accuracy``; with the defaults that stays inside
    the ``slack_pct`` band of ranks either side, so the cut lies between the
    exact percentiles ``slack_pct`` below and above.  Equal risks are in or
    out together.
    """
    if 1.0 / accuracy > slack_pct / 100.0:
        raise ValueError("accuracy too low for the stated slack")
    s = scored.select("visitorid", _risk(scored).alias("risk"))
    n = s.where(F.col("risk").isNotNull()).count()
    if n == 0:
        return s.where(F.lit(False))
    pos = (1.0 - top_pct / 100.0) * (n - 1)
    i = int(pos)
    frac = pos - i
    # percentile_approx returns the value at 1-based rank ceil(p * n)
    p_lo, p_hi = (i + 0.5) / n, min(1.0, (i + 1.5) / n)
    qs = s.agg(F.percentile_approx("risk", F.array(F.lit(p_lo), F.lit(p_hi)), accuracy).alias("q"))
    cut = qs.select((F.col("q")[0] + F.lit(frac) * (F.col("q")[1] - F.col("q")[0])).alias("c"))
    return s.crossJoin(F.broadcast(cut)).where(F.col("risk") >= F.col("c")).select("visitorid", "risk")


@dataclass(frozen=True)
class Plan:
    """The chosen threshold of a campaign plan (None: no threshold gains revenue)."""

    threshold: float | None


def best_threshold(optimized: DataFrame) -> float | None:
    r = optimized.where(F.col("best")).select("threshold").collect()
    return float(r[0][0]) if r else None


def campaign_plan(
    scored: DataFrame,
    segments: DataFrame | None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    ltv: float = DEFAULT_LTV,
) -> tuple[DataFrame, DataFrame]:
    """Threshold table and the target list at its best threshold (empty when none is best)."""
    opt = optimize_threshold(scored, campaign, ltv)
    t = best_threshold(opt)
    if t is None:
        empty = targeting_list(scored.where(F.lit(False)), segments, 0.5, None, ltv)
        return opt, empty.withColumn("threshold", F.lit(None).cast("double"))
    tl = targeting_list(scored, segments, t, None, ltv)
    return opt, tl.withColumn("threshold", F.lit(t))
