"""Stored current facts: a batch changes only the parts of its items and gives what a rebuild gives."""

import os
import random
import tempfile

import pytest

from winback.operators import items

FACTS = "timestamp bigint, itemid bigint, property string, value string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def facts():
    draw = random.Random(2)
    return [(draw.randint(0, 50) * 1000, draw.randint(1, 40), draw.choice("ab"), draw.choice([None, "x", "y"])) for _ in range(300)]


def test_upserts_equal_a_rebuild(spark, facts):
    table = items.fact_table(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts", parts=8)
    assert table.read().count() == 0
    for first in range(0, 300, 100):
        batch = spark.createDataFrame(facts[first : first + 100], FACTS)
        got = _rows(items.upsert_item_facts(table, batch))
        assert got == _rows(items.latest_item_properties(spark.createDataFrame(facts[: first + 100], FACTS)))
        assert _rows(items.upsert_item_facts(table, batch)) == got  # the same batch again changes nothing


def test_small_batch_leaves_other_parts_alone(spark, facts):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = items.fact_table(spark, root, parts=8)
    items.upsert_item_facts(table, spark.createDataFrame(facts, FACTS))
    reader = table.read()
    old = set(reader.inputFiles())
    newer = spark.createDataFrame([(99_000, 7, "a", "new")], FACTS)
    new = set(items.upsert_item_facts(table, newer).inputFiles())
    assert len(new - old) == 1 and len(old - new) == 1
    assert all(os.path.exists(f.removeprefix("file://")) for f in old)
    assert reader.where("value = 'new'").count() == 0 and table.read().where("value = 'new'").count() == 1


def test_unfinished_commit_is_not_seen(spark, facts):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = items.fact_table(spark, root, parts=4)
    before = _rows(items.upsert_item_facts(table, spark.createDataFrame(facts, FACTS)))
    with pytest.raises(ValueError):
        table.change(table.read(), lambda stored, rows: (_ for _ in ()).throw(ValueError()))
    assert _rows(table.read()) == before
    assert _rows(table.change(table.read().where("false"), lambda stored, rows: rows)) == before
