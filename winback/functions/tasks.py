"""How many tasks share the rows of a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: rows that one task gets, roughly
ROWS_PER_TASK = 100_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks that ``rows`` ask for; counting a stored table reads no column."""
    return rows.count() // ROWS_PER_TASK + 1


def in_even_tasks(rows: DataFrame, tasks: int, keys: Sequence[str]) -> DataFrame:
    """``rows`` dealt by ``keys`` to that many tasks, if these are more than run at a time.

    Spark sizes partitions by their compressed bytes.  Narrow rows that are sorted or hashed take fifty times as many in memory,
    so a partition of the usual size would fill a task's memory, and the rest would spill.
    """
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows
