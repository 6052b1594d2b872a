"""Small column-expression builders; all stay inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_to_ts(col: str | Column) -> Column:
    """Epoch milliseconds (BIGINT) to a zone-less timestamp, exact to the ms."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", c, F.expr(_EPOCH))


def ts_to_epoch_ms(value: dt.datetime) -> int:
    """A zone-less Python datetime as epoch milliseconds."""
    delta = value - dt.datetime(1970, 1, 1)
    return delta.days * 86_400_000 + delta.seconds * 1000 + delta.microseconds // 1000


def whole_days(start: Column, end: Column) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``, rounded down.

    ``datediff`` counts date changes (23:00 to midnight gives 1); this
    counts elapsed time (gives 0).
    """
    return F.timestamp_diff("DAY", start, end)


def ratio_or(num: Column, den: Column, default: float = 0.0) -> Column:
    """``num / den`` as a double, or ``default`` when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(default))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to ``[lo, hi]``; a NULL stays NULL (``least`` alone would skip it)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of any time zone setting."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")
