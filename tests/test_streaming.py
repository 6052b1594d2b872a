"""Streaming jobs equal one batch over the whole log, also across a restart."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from winback.functions import tasks
from winback.operators.features import session_summary
from winback.sources.events import RAW_EVENT_SCHEMA, clean_events
from winback.streaming import jobs

T0 = int(dt.datetime(2024, 3, 1).timestamp() * 1000)
MIN = 60_000


def _batches():
    # made-up log: three arrival batches; the third holds a late row that joins two sessions
    a = [(T0, 1, "view", 5, None), (T0, 1, "view", 5, None), (T0 + 5 * MIN, 2, "addtocart", 6, None),
         (None, 3, "view", 1, None), (T0 + 2 * MIN, 0, "view", 1, None)]
    b = [(T0 + 50 * MIN, 1, "transaction", 5, 77), (T0 + 86_400_000, 2, "View", 7, None),
         (T0 + 3 * MIN, 4, "view", 0, None)]
    c = [(T0 + 25 * MIN, 1, "view", 9, None), (T0 - 86_400_000 * 3, 2, "view", 6, None)]
    return [a, b, c]


@pytest.fixture()
def folder(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return src


def _write(spark, folder, i, rows):
    spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    # move the single file up so that the stream sees one new file per batch
    sub = os.path.join(folder, f"part{i}")
    f = [x for x in os.listdir(sub) if x.endswith(".parquet")][0]
    os.rename(os.path.join(sub, f), os.path.join(folder, f"shop_events_{i}.parquet"))


def _all(spark):
    rows = [r for b in _batches() for r in b]
    return clean_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_daily_sessions_survive_restart(spark, folder):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    b = _batches()
    _write(spark, folder, 0, b[0])
    _write(spark, folder, 1, b[1])
    log = f"{folder}/shop_events_*.parquet"
    args = dict(max_files_per_trigger=1)
    jobs.stream_ingest(spark, log, f"{out}/ing", f"{out}/ing_ck", **args)
    jobs.stream_daily_activity(spark, log, f"{out}/day", f"{out}/day_ck", **args)
    jobs.stream_sessions(spark, log, f"{out}/ses", f"{out}/ses_ck", **args)
    jobs.compact_sessions(spark, f"{out}/ses")
    _write(spark, folder, 2, b[2])
    ing = jobs.stream_ingest(spark, log, f"{out}/ing", f"{out}/ing_ck", **args)
    day = jobs.stream_daily_activity(spark, log, f"{out}/day", f"{out}/day_ck", **args)
    ses = jobs.stream_sessions(spark, log, f"{out}/ses", f"{out}/ses_ck", **args)
    # a restart with nothing new changes nothing
    again = jobs.stream_ingest(spark, log, f"{out}/ing", f"{out}/ing_ck", **args)

    batch = _all(spark)
    assert _rows(ing) == _rows(batch) == _rows(again)
    want_day = batch.groupBy("event_date", "event").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("visitorid").alias("n_visitors")
    )
    assert _rows(day) == _rows(want_day)
    want_ses = session_summary(batch)
    assert _rows(ses) == _rows(want_ses.select(*ses.columns))
    v1 = [r for r in ses.collect() if r.visitorid == 1]
    assert len(v1) == 1 and v1[0].n_events == 4


def test_log_stored_as_folder_is_read_whole(spark):
    """A log of several part files inside one folder gives the same streams as one batch."""
    shop = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [r for b in _batches() for r in b]
    spark.createDataFrame(rows, RAW_EVENT_SCHEMA).repartition(3).write.parquet(f"{shop}/shop_events.parquet")
    assert _rows(jobs.event_stream_ingest(spark, shop)) == _rows(_all(spark))
    daily = jobs.streaming_daily_activity(spark, shop)
    assert daily.agg(F.sum("n_rows")).first()[0] == _all(spark).count()
    sessions = jobs.streaming_sessions(spark, shop)
    assert _rows(sessions) == _rows(session_summary(_all(spark)).select(*sessions.columns))


def test_small_batch_leaves_the_history_alone(spark, folder):
    """A batch after a long history reads and writes only its own rows, and merging the pieces changes no session."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log, args = f"{folder}/shop_events_*.parquet", dict(max_files_per_trigger=1)
    history = [(T0 + i * 7 * MIN, i % 9 + 1, "view", 5, None) for i in range(900)]
    _write(spark, folder, 0, history)
    for job, name in ((jobs.stream_sessions, "ses"), (jobs.stream_daily_activity, "day")):
        job(spark, log, f"{out}/{name}", f"{out}/{name}_ck", **args)
    before = {p: os.path.getmtime(p) for p in _files(out) if "_ck" not in p}
    _write(spark, folder, 1, [(T0 + 30 * MIN, 3, "view", 5, None), (T0 + 31 * MIN, 77, "view", 5, None)])
    sessions = jobs.stream_sessions(spark, log, f"{out}/ses", f"{out}/ses_ck", **args)
    daily = jobs.stream_daily_activity(spark, log, f"{out}/day", f"{out}/day_ck", **args)
    after = {p: os.path.getmtime(p) for p in _files(out) if "_ck" not in p}
    assert before.items() <= after.items()
    assert spark.read.parquet(f"{out}/ses/pieces").where("batch_id = 1").count() == 2
    assert spark.read.parquet(f"{out}/day/added").where("batch_id = 1").agg(F.sum("n_rows"), F.sum("n_visitors")).first() == (2, 1)
    assert sessions.agg(F.sum("n_events")).first()[0] == daily.agg(F.sum("n_rows")).first()[0] == 902
    want = _rows(sessions)
    assert _rows(jobs.compact_sessions(spark, f"{out}/ses")) == want == _rows(jobs.compact_sessions(spark, f"{out}/ses"))


def test_sessions_are_put_together_in_even_tasks(spark, monkeypatch):
    """The number of tasks follows the events and sessions, whatever the shuffle setting, and changes no session."""
    rows = [(T0 + i * 7 * MIN + (i // 40) * 60 * MIN, i % 3 + 1, "view", 5, None) for i in range(300)]
    events = clean_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA))
    want = _rows(session_summary(events))
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 5)
    sessions = session_summary(events)
    parts = tasks.tasks_for(events)
    shuffles = re.findall(r"hashpartitioning\(.*?, (\d+)\)", sessions._jdf.queryExecution().executedPlan().toString())
    assert {int(n) for n in shuffles} == {parts} and parts > spark.sparkContext.defaultParallelism
    assert _rows(sessions) == want and len(want) > 6
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1)
    stored = spark.createDataFrame(sessions.collect(), sessions.schema)
    merged = jobs.merge_sessions(stored)
    assert merged.rdd.getNumPartitions() == tasks.tasks_for(stored) > spark.sparkContext.defaultParallelism
    assert _rows(merged.select(*sessions.columns)) == want


def _files(folder):
    return [os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]
