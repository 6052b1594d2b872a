"""Exact global ranks, running totals and percentiles without a single-task sort.

``Window.orderBy`` with no partition moves every row into one task.  These
helpers instead range-partition on the sort key, number rows inside each
partition, and add the sizes (or sums) of all earlier partitions, which only
needs one small number per partition on the driver.  The numbered table is
checkpointed first so that both passes see the same range bounds.

Ties must be broken by a unique key (for example ``visitorid``) so that the
order, and therefore every rank, is the same under any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winback.sources.storage import shared_root

_PART = "_rk_part"
_LOCAL = "_rk_local"
_MASK = (1 << 33) - 1


def _sort_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _numbered(df: DataFrame, order: Sequence[str | Column], num_partitions: int | None) -> DataFrame:
    """Range-partition, sort inside partitions, tag partition and local row index, materialize."""
    shared_root(df.sparkSession)  # checkpoints need the session's checkpoint directory
    cols = _sort_cols(order)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    tagged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PART, (mid / F.lit(1 << 33)).cast("long"))
        .withColumn(_LOCAL, mid.bitwiseAND(F.lit(_MASK)))
    )
    return tagged.checkpoint(eager=True)


def _offsets(per_part: dict[int, float | int]) -> list:
    if not per_part:
        return [0]
    out, run = [], 0
    for p in range(max(per_part) + 1):
        out.append(run)
        run += per_part.get(p, 0)
    return out


def _lookup(values: list, index: Column, dtype: str) -> Column:
    arr = F.array(*[F.lit(v).cast(dtype) for v in values])
    return F.element_at(arr, (index + 1).cast("int"))


def ranked(
    df: DataFrame,
    order: Sequence[str | Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a 1-based global rank in ``order``; returns the table and its row count.

    The order must be total (end it with a unique key).
    """
    tagged = _numbered(df, order, num_partitions)
    sizes = {
        r[0]: r[1]
        for r in tagged.groupBy(_PART).agg(F.count(F.lit(1))).collect()
    }
    offs = _offsets(sizes)
    out = tagged.withColumn(
        rank_col, _lookup(offs, F.col(_PART), "long") + F.col(_LOCAL) + F.lit(1)
    ).drop(_PART, _LOCAL)
    return out, int(sum(sizes.values()))


def ranked_within(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], rank_col: str, size_col: str) -> DataFrame:
    """Add each row's 1-based rank inside its group, and the group's size, for all groups in one sort.

    A group may hold most of the rows: rows are numbered over all groups together, and each group's first
    number is taken off.  Within a group, ``order`` must be total.  Groups are few, such as weeks or folds: their sizes
    go to every task, because a shuffle by group would put each group's rows into one.
    """
    numbered, _ = ranked(df, [*groups, *order], "_place")
    sizes = numbered.groupBy(*groups).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias(size_col))
    return numbered.join(F.broadcast(sizes), list(groups)).withColumn(rank_col, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")


def running_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    sums: dict[str, Column],
    num_partitions: int | None = None,
) -> tuple[DataFrame, dict[str, float]]:
    """Inclusive running sums of numeric expressions along a total ``order``.

    Returns the table with one column per entry of ``sums`` and the grand
    totals.  Sums are exact for integers; use them on counts.
    """
    base = df.select("*", *[e.alias(f"_v_{k}") for k, e in sums.items()])
    tagged = _numbered(base, order, num_partitions)
    aggs = [F.sum(f"_v_{k}").alias(k) for k in sums]
    rows = tagged.groupBy(_PART).agg(*aggs).collect()
    totals = {k: 0 for k in sums}
    per_key: dict[str, dict[int, int]] = {k: {} for k in sums}
    for r in rows:
        for k in sums:
            v = r[k] or 0
            per_key[k][r[_PART]] = v
            totals[k] += v
    w = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged
    for k in sums:
        offs = _offsets(per_key[k])
        out = out.withColumn(k, _lookup(offs, F.col(_PART), "long") + F.sum(f"_v_{k}").over(w))
    return out.drop(_PART, _LOCAL, *[f"_v_{k}" for k in sums]), totals


def quantile_bin(rank: Column, n: Column | int, q: int) -> Column:
    """Equal-count bin 1..q of a 1-based rank among ``n`` rows.

    Ranks are cut at ``1 + (n - 1) * j / q`` with right-closed bins, so
    ``bin = max(1, ceil((rank - 1) * q / (n - 1)))``, in exact integers; a
    single row gets bin 1.  For ``n = 7, q = 5`` this gives 1,1,2,3,4,5,5,
    where ``ntile`` would give 1,1,2,2,3,4,5.
    """
    n_col = F.lit(n) if isinstance(n, int) else n
    num = (rank - 1) * q + n_col - 2
    ceil_div = F.floor(F.try_divide(num.cast("double"), (n_col - 1).cast("double"))).cast("int")
    return F.when(n_col <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div))


def value_counts_positions(df: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Distinct non-null values of ``col`` with ``cum`` = rows at or below each value."""
    hist = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    out, totals = running_sums(hist, [F.col(col).asc()], {"cum": F.col("_n")})
    return out, int(totals["cum"])


def exact_percentiles(df: DataFrame, col: str, shares: Sequence[float]) -> list[float | None]:
    """Linearly interpolated percentiles at positions ``p * (n - 1)`` (from 0), all from one histogram.

    Works on the distinct-value histogram, so ties shrink the work; only two
    values per percentile reach the driver.  NULLs are ignored; an empty input gives None.
    """
    if not shares:
        return []
    hist, n = value_counts_positions(df, col)
    if n == 0:
        return [None] * len(shares)
    positions = [p * (n - 1) for p in shares]
    wanted = sorted({i for x in positions for i in (math.floor(x), min(math.floor(x) + 1, n - 1))})
    # value at 0-based sorted index i: the smallest value whose cum > i
    row = hist.agg(*[F.min(F.when(F.col("cum") > F.lit(i), F.col(col))).alias(str(i)) for i in wanted]).first()
    found = []
    for x in positions:
        low = math.floor(x)
        a, b = float(row[str(low)]), float(row[str(min(low + 1, n - 1))])
        found.append(a if x == low or a == b else a + (b - a) * (x - low))
    return found


def exact_percentile(df: DataFrame, col: str, p: float) -> float | None:
    """One percentile of ``exact_percentiles``."""
    return exact_percentiles(df, col, [p])[0]
