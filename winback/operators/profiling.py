"""Profiles and samples of the clean event log."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winback.functions.columns import whole_days
from winback.functions.ranking import ranked
from winback.sources.events import PURCHASE

SAMPLE_COLUMNS = ["ts", "visitorid", "event", "itemid", "transactionid"]


def distinct_ids(table: DataFrame, column: str) -> DataFrame:
    """One row with the exact number of distinct non-null values of a whole-number ``column``, under its name.

    Ids are marked in bitmaps of 32,768 neighbouring numbers.  Each task makes its own, which are then merged, so one
    bit per id and task is shuffled at most, and the scan reads only this column.
    """
    marked = table.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(column).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(column)).alias("ids")
    )
    return marked.agg(F.coalesce(F.sum(F.bitmap_count("ids")), F.lit(0)).alias(column))


def dataset_summary(events: DataFrame) -> DataFrame:
    """One row: rows, distinct visitors and items, time range, whole days, purchase rows, orders."""
    totals = events.agg(
        F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(F.col("event") == F.lit(PURCHASE)).alias("n_purchase_rows"),
    )
    for column in ("visitorid", "itemid", "transactionid"):
        totals = totals.crossJoin(distinct_ids(events, column))  # one row each
    return totals.select(
        "n_events", F.col("visitorid").alias("n_visitors"), F.col("itemid").alias("n_items"), "first_ts", "last_ts",
        whole_days(F.col("first_ts"), F.col("last_ts")).alias("span_days"),
        "n_purchase_rows", F.col("transactionid").alias("n_transactions"),
    )


#: log2 of the HLL sketch size: relative standard error about 1.04 / 2**8 = 0.4%, so a 2%
#: error is five standard errors away
HLL_LG_K = 16


def _approx_distinct(col: str, lg_k: int) -> Column:
    sketch = F.hll_sketch_agg(col, lg_k)
    # a sketch that was filled directly is estimated from its history; a union only from its content
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).cast("long")


def approx_dataset_summary(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Like ``dataset_summary`` but distinct counts come from mergeable HLL sketches.

    Sketches merge in any order, so estimates do not depend on row order;
    NULLs are not counted.
    """
    return events.agg(
        F.count(F.lit(1)).alias("n_events"),
        _approx_distinct("visitorid", lg_k).alias("n_visitors"),
        _approx_distinct("itemid", lg_k).alias("n_items"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("event") == F.lit(PURCHASE)).alias("n_purchase_rows"),
        _approx_distinct("transactionid", lg_k).alias("n_transactions"),
    )


def column_report(table: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs and exact number of distinct values."""
    counts = table.agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(
            F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n_null"), F.count_distinct(c).alias("n_distinct"))
            for c in table.columns
        )).alias("found"),
    )
    return counts.select(F.col("n").alias("n_rows"), F.inline("found")).select("column_name", "n_rows", "n_null", "n_distinct")


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per exact event value, odd spellings included."""
    return events.groupBy("event").agg(F.count(F.lit(1)).alias("n_rows"))


def sample_size(n: int, fraction: float) -> int:
    """``round(fraction * n)`` with exact halves to even."""
    return int((Decimal(str(fraction)) * n).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def sample_events(events: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows drawn without replacement, independent of partitioning.

    Each row gets a seeded hash of its values, read as a uniform number in
    [0, 1).  Rows below a slightly generous cut are candidates; only those
    are ranked exactly (ties by the row's values) and the first ``k`` kept.
    Identical rows get identical keys, so which copies are drawn does not
    matter: the result is the same multiset.
    """
    ev = events.select(*SAMPLE_COLUMNS)
    n = ev.count()
    k = sample_size(n, fraction)
    u = (F.xxhash64(F.lit(seed), *SAMPLE_COLUMNS).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
    keyed = ev.withColumn("_u", u)
    if k == 0:
        return ev.where(F.lit(False))
    margin = 6.0 * (fraction * (1 - fraction) / max(n, 1)) ** 0.5 + 20.0 / max(n, 1)
    cut = min(1.0, fraction + margin)
    while True:
        cand = keyed.where(F.col("_u") < F.lit(cut)) if cut < 1.0 else keyed
        if cut >= 1.0 or cand.count() >= k:
            break
        cut = min(1.0, cut + 2 * margin)
    order = [F.col("_u").asc(), *[F.col(c).asc_nulls_first() for c in SAMPLE_COLUMNS]]
    r, _ = ranked(cand, order, "_rk")
    return r.where(F.col("_rk") <= F.lit(k)).select(*SAMPLE_COLUMNS)
