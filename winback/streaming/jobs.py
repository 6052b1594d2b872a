"""Streaming ingest, daily activity and per-visitor sessions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from winback.config import SESSION_TIMEOUT_MINUTES
from winback.functions.tasks import in_even_tasks, tasks_for
from winback.operators.features import session_summary
from winback.sources import storage
from winback.sources.events import CLEAN_COLUMNS, RAW_EVENT_SCHEMA, clean_events


def raw_event_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The raw log as a stream of the Parquet files at ``source``.

    ``source`` is a folder that new files arrive in, or a path with wildcards; what it matches
    may be files or folders of part files.
    """
    r = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; Spark's default holds all of it in the executors' memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stream_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append cleaned rows to ``table`` (partitioned by ``event_date``); returns the table.

    The file sink commits each micro-batch once, recorded in its own log, so
    a restart with the same checkpoint neither loses nor repeats rows.
    """
    clean = clean_events(raw_event_stream(spark, source, max_files_per_trigger))
    w = clean.writeStream.format("parquet").partitionBy("event_date").option("path", table)
    _run(w, checkpoint)
    return spark.read.schema(clean.schema).parquet(table).select(*CLEAN_COLUMNS)


def stream_daily_activity(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily row and visitor counts per event value, kept current with every micro-batch.

    Spark's state store remembers which visitors a day and event value have had, so only the first row of each
    counts as a visitor.  A batch stores what it adds to each day, a few small rows, and reads no earlier ones; the counts are
    their sum.  Late rows land on their own day however late they arrive.
    """
    day = ["event_date", "event"]
    added = storage.join_path(root, "added")

    def apply(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*day).agg(F.sum("row").alias("n_rows"), F.sum("visitor").alias("n_visitors"))
        sums.write.mode("overwrite").parquet(storage.join_path(added, f"batch_id={batch_id}"))

    rows = clean_events(raw_event_stream(spark, source, max_files_per_trigger)).select(*day, "visitorid")
    counted = rows.select(*day, F.lit(1).alias("row"), F.lit(0).alias("visitor")).union(
        rows.dropDuplicates([*day, "visitorid"]).select(*day, F.lit(0), F.lit(1))
    )
    with _state_on_disk(spark):
        _run(counted.writeStream.foreachBatch(apply), checkpoint)
    schema = "event_date date, event string, n_rows bigint, n_visitors bigint"
    return _stored_batches(spark, added, schema).groupBy(*day).agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_visitors")))


def _stored_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all batches stored at ``path``, with their ``batch_id``."""
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


_COUNTS = ("n_events", "n_views", "n_carts", "n_purchases")
_SESSIONS = "visitorid bigint, session_start timestamp_ntz, session_end timestamp_ntz, " + ", ".join(f"{c} bigint" for c in _COUNTS)


def stream_sessions(
    spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-visitor sessions kept current, with late rows merged into the sessions they belong to.

    Each batch stores the sessions of its own rows and reads nothing else, so its cost does not grow with the history.
    Pieces of one session that came in different batches are joined when the sessions are read; see ``current_sessions``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        pieces = session_summary(clean_events(batch)).select("visitorid", "session_start", "session_end", *_COUNTS)
        pieces.write.mode("overwrite").parquet(storage.join_path(root, "pieces", f"batch_id={batch_id}"))

    _run(raw_event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply), checkpoint)
    return current_sessions(spark, root)


def merge_sessions(sessions: DataFrame, timeout_minutes: int = SESSION_TIMEOUT_MINUTES) -> DataFrame:
    """Join sessions of one visitor that overlap or lie at most the timeout apart, adding up their counts."""
    mine = Window.partitionBy("visitorid").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(mine.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") > ended + F.make_dt_interval(mins=F.lit(timeout_minutes)), F.lit(True))
    numbered = in_even_tasks(sessions, tasks_for(sessions), ["visitorid"]).withColumn("apart", apart.cast("int")).withColumn(
        "number", F.sum("apart").over(mine.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("visitorid", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *(F.sum(n).alias(n) for n in _COUNTS),
    ).drop("number")


def _merged_up_to(spark: SparkSession, root: str) -> int:
    """The last batch whose pieces are in a complete merged table; -1 if there is none."""
    merged = storage.join_path(root, "merged")
    done = [n for n in storage.list_names(spark, merged) if storage.path_exists(spark, storage.join_path(merged, n, "_SUCCESS"))]
    return max((int(n.split("=")[1]) for n in done), default=-1)


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every visitor's sessions as of the latest batch: the last merged table joined with the pieces since."""
    last = _merged_up_to(spark, root)
    pieces = _stored_batches(spark, storage.join_path(root, "pieces"), _SESSIONS).where(F.col("batch_id") > last).drop("batch_id")
    if last >= 0:
        pieces = pieces.unionByName(spark.read.schema(_SESSIONS).parquet(storage.join_path(root, "merged", f"up_to={last}")))
    return merge_sessions(pieces)


def compact_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Store the sessions merged, so that later reads find few pieces; to be run between two runs of the stream."""
    last = _stored_batches(spark, storage.join_path(root, "pieces"), _SESSIONS).agg(F.max("batch_id")).first()[0]
    if last is not None and last > _merged_up_to(spark, root):
        storage.write_table(current_sessions(spark, root), storage.join_path(root, "merged", f"up_to={last}"))
    return current_sessions(spark, root)


def _paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str, str]:
    """The raw log inside a folder of shop tables, and where a stream keeps its results and progress."""
    root = storage.join_path(storage.table_root(spark, source_dir), f"stream_{name}")
    return storage.join_path(source_dir, "shop_events*.parquet"), root, storage.join_path(root, "_checkpoint")


def event_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``shop_events`` files of ``source_dir`` into the clean event table."""
    source, root, ck = _paths(spark, source_dir, "ingest")
    return stream_ingest(spark, source, storage.join_path(root, "clean_events"), ck)


def streaming_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily activity counts kept from the ``shop_events`` stream of ``source_dir``."""
    source, root, ck = _paths(spark, source_dir, "daily")
    return stream_daily_activity(spark, source, root, ck)


def streaming_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-visitor sessions kept from the ``shop_events`` stream of ``source_dir``."""
    source, root, ck = _paths(spark, source_dir, "sessions")
    return stream_sessions(spark, source, root, ck)
