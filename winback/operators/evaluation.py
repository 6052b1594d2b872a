"""Evaluation of churn risk against observed churn on any ``(visitorid, churned, risk)`` table.

Rank-based metrics work on the histogram of distinct risks (one row per
value, map-side combined) with distributed running sums, so no step sorts
the whole table in one task.  Integer products are summed as decimals so
that results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.functions.ranking import ranked, ranked_within, running_sums
from winback.sources.storage import shared_root


def _clean(scored: DataFrame) -> DataFrame:
    """NaN risks count as missing; rows without a risk or label are left out."""
    risk = F.when(F.isnan("risk"), F.lit(None)).otherwise(F.col("risk"))
    return scored.select("visitorid", F.col("churned").cast("int").alias("churned"), risk.alias("risk")).where(
        F.col("risk").isNotNull() & F.col("churned").isNotNull()
    )


def risk_histogram(scored: DataFrame) -> DataFrame:
    """Positives and negatives per distinct risk."""
    return _clean(scored).groupBy("risk").agg(
        F.count_if(F.col("churned") == 1).alias("pos"),
        F.count_if(F.col("churned") == 0).alias("neg"),
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting half.

    ``auc = sum(pos * (neg_below + neg / 2)) / (P * N)``; NULL when a class is empty.
    """
    hist = risk_histogram(scored)
    cum, _ = running_sums(hist, [F.col("risk").asc()], {"cneg": F.col("neg")})
    two_x = (F.col("pos") * (2 * (F.col("cneg") - F.col("neg")) + F.col("neg"))).cast("decimal(38,0)")
    agg = cum.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.sum(two_x).alias("_twice"),
    )
    pairs = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        "n_pos", "n_neg",
        F.when(pairs > 0, F.col("_twice").cast("double") / F.lit(2.0) / pairs).alias("auc"),
    )


def roc_auc_by(scored: DataFrame, groups: list[str]) -> DataFrame:
    """``roc_auc`` of each group of rows, say of each fold, with one sort for all groups."""
    hist = scored.where(F.col("risk").isNotNull() & F.col("churned").isNotNull()).groupBy(*groups, "risk").agg(
        F.count_if(F.col("churned") == 1).alias("pos"), F.count_if(F.col("churned") == 0).alias("neg")
    )
    cum, _ = running_sums(hist, [*groups, "risk"], {"cneg": F.col("neg")})
    below = F.col("cneg") - F.col("neg")  # negatives of earlier groups included
    twice = F.sum((F.col("pos") * (2 * below + F.col("neg"))).cast("decimal(38,0)")) - 2 * F.min(below).cast("decimal(38,0)") * F.sum("pos")
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return cum.groupBy(*groups).agg(F.when(pairs > 0, twice.cast("double") / 2.0 / pairs).alias("auc"))


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-wise average precision over distinct risks, highest first; NULL without positives."""
    hist = risk_histogram(scored)
    cum, totals = running_sums(
        hist, [F.col("risk").desc()], {"cpos": F.col("pos"), "ctot": F.col("pos") + F.col("neg")}
    )
    n_pos = totals["cpos"]
    if not n_pos:
        return scored.sparkSession.createDataFrame([(None,)], "average_precision double")
    term = F.col("pos").cast("double") * F.col("cpos") / F.col("ctot")
    return cum.agg((F.coalesce(F.sum(term), F.lit(0.0)) / F.lit(float(n_pos))).alias("average_precision"))


def _prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    prec = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    rec = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    return prec, rec, f1


def confusion_counts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    s = _clean_keep_all(scored)
    pred = F.col("risk") >= F.lit(threshold)
    pos = F.col("churned") == 1
    return s.agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
    )


def _clean_keep_all(scored: DataFrame) -> DataFrame:
    return _clean(scored)


def threshold_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and F1 at ``risk >= threshold``; 0 on a zero divisor."""
    c = confusion_counts(scored, threshold)
    tp, fp, fn = (F.col(x).cast("double") for x in ("tp", "fp", "fn"))
    prec, rec, f1 = _prf(tp, fp, fn)
    return c.select("tp", "fp", "tn", "fn", prec.alias("precision"), rec.alias("recall"), f1.alias("f1"))


def precision_lift_at_k(scored: DataFrame, ks: tuple[int, ...] = (5, 10, 20, 30)) -> DataFrame:
    """Churn rate and lift among the riskiest ``floor(n * k / 100)`` rows (ties by visitorid)."""
    s = _clean(scored)
    r, n = ranked(s, [F.col("risk").desc(), F.col("visitorid").asc()], "pos")
    aggs = [F.avg(F.col("churned").cast("double")).alias("base")]
    for k in ks:
        top = n * k // 100
        aggs.append(F.lit(top).cast("long").alias(f"n_{k}"))
        aggs.append(F.avg(F.when(F.col("pos") <= top, F.col("churned").cast("double"))).alias(f"p_{k}"))
    one = r.agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"n_{k}").alias("n_top"), F.col(f"p_{k}").alias("precision"))
                  for k in ks])
    ).alias("x")
    out = one.select("base", rows)
    base = F.col("base")
    prec = F.col("x.precision")
    lift = F.when(prec.isNull(), F.lit(None)).when(base > 0, prec / base).otherwise(F.lit(0.0))
    return out.select(F.col("x.k").cast("int").alias("k"), F.col("x.n_top").alias("n_top"),
                      prec.alias("precision"), lift.alias("lift"))


#: inner edges of the ten equal-width calibration bins on [0, 1]
CALIBRATION_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def precision_lift_by(scored: DataFrame, groups: list[str], k: int) -> DataFrame:
    """``precision`` and ``lift`` among the riskiest ``k`` percent of each group of rows, with one sort for all groups."""
    known = scored.where(F.col("risk").isNotNull() & F.col("churned").isNotNull())
    placed = ranked_within(known, groups, [F.col("risk").desc(), F.col("visitorid").asc()], "_nth", "_n")
    churned = F.col("churned").cast("double")
    top = placed.groupBy(*groups).agg(
        F.avg(F.when(F.col("_nth") * 100 <= F.col("_n") * k, churned)).alias("precision"), F.avg(churned).alias("_base")
    )
    lift = F.when(F.col("precision").isNotNull(), F.coalesce(F.try_divide("precision", "_base"), F.lit(0.0)))
    return top.select(*groups, "precision", lift.alias("lift"))


def calibration_curve(scored: DataFrame, edges: tuple[float, ...] = CALIBRATION_EDGES) -> DataFrame:
    """Observed churn rate and mean risk per right-closed bin; empty bins have no row."""
    s = _clean(scored)
    b = sum((F.col("risk") > F.lit(e)).cast("int") for e in edges)
    return (
        s.withColumn("bin", b.cast("int"))
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("risk").alias("mean_risk"),
            F.avg(F.col("churned").cast("double")).alias("churn_rate"),
        )
    )


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means."""
    c = confusion_counts(scored, threshold)
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    p1, r1, f1 = _prf(tp, fp, fn)
    p0, r0, f0 = _prf(tn, fn, fp)
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    n = s1 + s0
    acc = F.when(n > 0, (tp + tn) / n).otherwise(F.lit(0.0))

    def wavg(a: Column, b: Column) -> Column:
        return F.when(n > 0, (a * s0 + b * s1) / n).otherwise(F.lit(0.0))

    def row(label, p, r, f, sup):
        return F.struct(
            F.lit(label).alias("label"), p.cast("double").alias("precision"),
            r.cast("double").alias("recall"), f.cast("double").alias("f1"), sup.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


def evaluation_summary(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row: size, churn rate, AUC, AP, precision/recall/F1 and precision/lift at 10% and 20%."""
    base = _clean(scored).agg(
        F.count(F.lit(1)).alias("n_customers"), F.avg(F.col("churned").cast("double")).alias("churn_rate")
    )
    auc = roc_auc(scored).select("auc")
    ap = average_precision(scored)
    tm = threshold_metrics(scored, threshold).select("precision", "recall", "f1")
    pl = precision_lift_at_k(scored, (10, 20)).agg(
        F.max(F.when(F.col("k") == 10, F.col("precision"))).alias("precision_at_10"),
        F.max(F.when(F.col("k") == 10, F.col("lift"))).alias("lift_at_10"),
        F.max(F.when(F.col("k") == 20, F.col("precision"))).alias("precision_at_20"),
        F.max(F.when(F.col("k") == 20, F.col("lift"))).alias("lift_at_20"),
    )
    # each side is a single row
    return base.crossJoin(auc).crossJoin(ap).crossJoin(tm).crossJoin(pl)


def approx_roc_auc(scored: DataFrame, bins: int = 1 << 16, max_rel_error: float = 0.01) -> DataFrame:
    """ROC AUC from a histogram of risk, without sorting the table.

    Risks are cut into ``bins`` equal-width cells between their minimum and
    maximum; pairs inside one cell count half.  That is exact for tied risks
    and otherwise off by at most half the in-cell pairs.  While that could exceed ``max_rel_error``
    of the estimate, the cells with different risks are divided again, each between its own
    smallest and largest risk.
    """
    spark, schema = scored.sparkSession, "n_pos bigint, n_neg bigint, auc_approx double"
    rows = _clean(scored)
    counts = rows.agg(F.count_if(F.col("churned") == 1), F.count_if(F.col("churned") == 0)).first()
    n_pos, n_neg = counts
    if not n_pos or not n_neg:
        return spark.createDataFrame([(n_pos, n_neg, None)], schema)
    shared_root(spark)  # checkpoints need the session's checkpoint directory
    edges = rows.agg(F.min("risk").alias("low"), F.max("risk").alias("high"))
    rows = rows.select("risk", "churned").crossJoin(F.broadcast(edges))  # one row
    settled: DataFrame | None = None
    while True:
        share = F.try_divide(F.col("risk") - F.col("low"), F.col("high") - F.col("low"))
        rows = rows.withColumn("cell", F.least(F.floor(F.coalesce(share, F.lit(0.0)) * bins), F.lit(bins - 1)))
        cells = rows.groupBy("low", "cell").agg(
            F.count_if(F.col("churned") == 1).alias("pos"), F.count_if(F.col("churned") == 0).alias("neg"),
            F.min("risk").alias("first"), F.max("risk").alias("last"),
        ).checkpoint()
        every = cells if settled is None else settled.unionByName(cells)
        cum, _ = running_sums(every, [F.col("first").asc()], {"cneg": F.col("neg")})
        loose = (F.col("first") < F.col("last")) & (F.col("pos") > 0) & (F.col("neg") > 0)
        twice, open_pairs = cum.agg(
            F.sum((F.col("pos") * (2 * (F.col("cneg") - F.col("neg")) + F.col("neg"))).cast("decimal(38,0)")),
            F.sum(F.when(loose, F.col("pos") * F.col("neg")).otherwise(0).cast("decimal(38,0)")),
        ).first()
        if float(open_pairs) <= max_rel_error * float(twice):
            return spark.createDataFrame([(n_pos, n_neg, float(twice) / 2.0 / n_pos / n_neg)], schema)
        settled = every.where(~loose)
        again = every.where(loose).select(
            F.col("low").alias("was_low"), F.col("cell").alias("was_cell"), F.col("first").alias("low"), F.col("last").alias("high")
        )
        rows = rows.select("risk", "churned", F.col("low").alias("was_low"), F.col("cell").alias("was_cell")).join(
            again, ["was_low", "was_cell"]
        ).select("risk", "churned", "low", "high")
        bins = 64  # for each of the cells that are divided
