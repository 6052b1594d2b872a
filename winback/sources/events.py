"""The shop's event log: typed read, cleaning and the stored clean-event table.

Raw rows carry epoch milliseconds; the clean table carries ``ts`` as a
zone-less timestamp and ``event_date`` as its calendar date, and is stored
partitioned by ``event_date`` so that window filters prune whole days.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.functions.columns import epoch_ms_to_ts
from winback.sources import storage

log = logging.getLogger(__name__)

#: declared schema of the raw event log
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("visitorid", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("transactionid", T.LongType()),
    ]
)

CLEAN_COLUMNS = ["ts", "visitorid", "event", "itemid", "transactionid", "event_date"]

#: the three event types the features know; other spellings count only in totals
VIEW, CART, PURCHASE = "view", "addtocart", "transaction"


#: stands for quoted empty text while CSV is read, which would otherwise be taken for NULL
_EMPTY = "\x00"


def check_schema(df: DataFrame, schema: T.StructType, source: str) -> None:
    """Fail when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in have:
            raise ValueError(f"{source}: missing column {f.name!r}")
        if have[f.name] != f.dataType:
            raise TypeError(
                f"{source}: column {f.name!r} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and check it against ``schema``; a missing source is an error.

    Parquet carries its own types, which are checked.  CSV columns are matched by their name in the
    header line; an empty field is NULL, a quoted empty one is text; a value that
    doesn't fit its declared type fails the job.
    """
    if not storage.path_exists(spark, path):
        raise FileNotFoundError(path)
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"').option("emptyValue", _EMPTY)
        df = reader.option("multiLine", _has_long_records(spark, path)).csv(path)
        if missing := [f.name for f in schema.fields if f.name not in df.columns]:
            raise ValueError(f"{path}: missing columns {missing}")
        return df.select(*[_converted(f, path).alias(f.name) for f in schema.fields])
    else:
        df = spark.read.format(fmt).load(path)
    check_schema(df, schema, path)
    return df.select(*[f.name for f in schema.fields])


def _has_long_records(spark: SparkSession, path: str) -> bool:
    """Whether a CSV record may go on in the next line.

    Files with such records are read whole, one task each; all others are split, so that a task's memory
    does not grow with the file.  The first line of a long record has an odd number of quotes.
    """
    line = F.col("value")
    odd_quotes = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    other_ends = F.instr(line, "\r").between(1, F.length(line) - 1)
    blank = line.rlike("^[\\x00-\\x20]+$") & (line != "\r")  # a row in whole files, skipped in split ones
    return not spark.read.option("lineSep", "\n").text(path).where(odd_quotes | other_ends | blank).isEmpty()


def _converted(field: T.StructField, source: str) -> F.Column:
    """A text column in its declared type; text that can't be read as that is an error."""
    text = F.when(F.col(field.name) == _EMPTY, "").otherwise(F.col(field.name))
    value = text.try_cast(field.dataType)
    wrong = F.raise_error(F.concat(F.lit(f"{source}: {field.name} is not {field.dataType.simpleString()}: "), text))
    return F.when(text.isNotNull() & value.isNull(), wrong.cast(field.dataType)).otherwise(value)


def read_raw_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw event log with its declared types."""
    return read_typed(spark, path, RAW_EVENT_SCHEMA, fmt)


def valid_row() -> F.Column:
    """Rows the clean table keeps: known visitor and item, and a time."""
    return (F.col("visitorid") > 0) & (F.col("itemid") > 0) & F.col("timestamp").isNotNull()


def clean_events(raw: DataFrame) -> DataFrame:
    """Keep valid rows and convert times; values are otherwise copied unchanged.

    Repeated rows stay repeated.  Nothing is sorted: order is not part of
    the result and a global sort would be a full shuffle.
    """
    ts = epoch_ms_to_ts("timestamp")
    return raw.where(valid_row()).select(
        ts.alias("ts"),
        "visitorid",
        "event",
        "itemid",
        "transactionid",
        F.to_date(ts).alias("event_date"),
    )


def ingest_events(
    spark: SparkSession,
    source: str,
    target: str,
    refresh: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Clean the raw log at ``source`` into a table at ``target`` partitioned by ``event_date``.

    The stored table is reused while its source is unchanged, unless
    ``refresh`` is set.  Rows are gathered by date before writing, so the
    number of files follows the amount of data; input and kept rows are counted in the same
    pass and reported in the log.
    """
    report = Observation("event ingest")
    built = []

    def build() -> DataFrame:
        built.append(report)
        raw = read_raw_events(spark, source, fmt).observe(
            report, F.count(F.lit(1)).alias("n_input"), F.count_if(valid_row()).alias("n_kept")
        )
        return clean_events(raw).hint("rebalance", "event_date")

    if not storage.path_exists(spark, source):
        raise FileNotFoundError(source)
    stored = storage.stored(spark, target, build, [source], refresh, partition_by=["event_date"])
    for counts in built if not stored.isEmpty() else []:  # nothing is observed in a log without rows
        n, kept = counts.get["n_input"], counts.get["n_kept"]
        log.info("event ingest: kept %d of %d rows, dropped %d (%.4f%%)", kept, n, n - kept, 100 * (n - kept) / max(n, 1))
    return stored.select(*CLEAN_COLUMNS)


def clean_event_table(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """The clean events of ``<source_dir>/shop_events.parquet``, ingested once and reused."""
    source = storage.join_path(source_dir, "shop_events.parquet")
    target = storage.join_path(storage.table_root(spark, source_dir), "clean_events")
    return ingest_events(spark, source, target, refresh)
