"""A CSV export gives the same tables as the rows it was written from."""

import tempfile

import pytest

from winback.plans import prepare
from winback.sources.events import RAW_EVENT_SCHEMA, clean_events, read_raw_events
from winback.sources.items import CATEGORY_SCHEMA, RAW_PROPERTY_SCHEMA

EVENTS = [(1_700_000_000_000, 1, "view", 5, None), (None, 2, "View, odd", 6, 7), (1_700_000_000_000, 1, " view ", 5, None)]
FACTS = [(1, 5, "title", ' a "quoted", title\nof two lines '), (2, 5, "title", ""), (3, 6, "available", None)]


def test_export_round_trip(spark):
    export = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "shop_events": (EVENTS, RAW_EVENT_SCHEMA), "item_properties_a": (FACTS, RAW_PROPERTY_SCHEMA),
        "item_properties_b": (FACTS[:1], RAW_PROPERTY_SCHEMA), "category_tree": ([(1, None), (2, 1)], CATEGORY_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema).select(*reversed(schema.names))  # matched by name
        table.coalesce(1).write.option("header", True).option("escape", '"').option("emptyValue", '""').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{export}/{name}.csv")
    events = read_raw_events(spark, f"{export}/shop_events.csv", "csv")
    assert sorted(map(str, events.collect())) == sorted(map(str, spark.createDataFrame(EVENTS, RAW_EVENT_SCHEMA).collect()))
    report = {(r.source, r.column_name): (r.n_rows, r.n_null, r.n_distinct) for r in prepare.csv_load(spark, export).collect()}
    assert len(report) == 15 and report["item_properties_a", "value"] == (3, 1, 2) and report["shop_events", "timestamp"] == (3, 1, 1)
    clean = clean_events(spark.createDataFrame(EVENTS, RAW_EVENT_SCHEMA))
    assert prepare.ingest_events(spark, f"{export}/shop_events.csv", f"{export}/clean", fmt="csv").count() == clean.count() == 2


def test_unreadable_values_and_missing_columns_fail(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("x", 1)], "timestamp string, itemid long").write.option("header", True).csv(f"{folder}/a")
    with pytest.raises(ValueError):
        read_raw_events(spark, f"{folder}/a", "csv")
    rows = spark.createDataFrame([("soon", 1, "view", 2, 3)], "timestamp string, visitorid long, event string, itemid long, transactionid long")
    rows.write.option("header", True).csv(f"{folder}/b")
    with pytest.raises(Exception, match="timestamp is not bigint"):
        read_raw_events(spark, f"{folder}/b", "csv").collect()


def test_a_file_is_split_unless_a_record_has_several_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, i, 'a "quoted", word' if i % 7 else "", i, None) for i in range(1, 2001)]
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "8k")
    try:
        for name, more in (("short", []), ("long", [(1, 1, "two\nlines", 1, None)])):
            table = spark.createDataFrame(rows + more, RAW_EVENT_SCHEMA).coalesce(1)
            table.write.option("header", True).option("escape", '"').option("emptyValue", '""').csv(f"{folder}/{name}")
            read = read_raw_events(spark, f"{folder}/{name}", "csv")
            assert sorted(map(str, read.collect())) == sorted(map(str, table.collect()))
            assert (read.rdd.getNumPartitions() > 1) == (name == "short")
    finally:
        spark.conf.set(size, before)
