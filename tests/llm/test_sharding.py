"""Shards are balanced, complete and stable when the corpus or their number grows."""

import random
import tempfile
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from winback.llm import sharding


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    texts = [None, "", "é" * 30_000, *("ab " * draw.randint(1, 300) for _ in range(1500))]
    rows = [(i, text, "old") for i, text in enumerate(texts)] + [(None, "no id", "x"), (5, texts[5], "old"), (5, "other", "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)


def test_every_document_has_one_place(docs):
    got = sharding.shard_documents(docs, new_folder(), shards=7).collect()
    given = docs.collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (d.doc_id or -1, len((d.text or "").encode()) + 16, zlib.crc32((d.text or "").encode())) for d in given
    )
    places, loads = defaultdict(list), defaultdict(int)
    for r in got:
        places[r.shard].append(r.place)
        loads[r.shard] += r.size
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and set(places) == set(range(7))
    assert max(loads.values()) - min(loads.values()) < 1000


def test_map_is_edited_with_few_moves(spark, docs):
    folder = new_folder()
    before = {r.doc_id: r.shard for r in sharding.shard_documents(docs.where("doc_id <> 5"), folder, shards=10).collect()}
    again = {r.doc_id: r.shard for r in sharding.shard_documents(docs.where("doc_id <> 5"), folder, shards=10).collect()}
    assert before == again and sharding.latest_map(spark, folder)["version"] == 1
    grown = {r.doc_id: r.shard for r in sharding.shard_documents(docs.where("doc_id <> 5"), folder, shards=11).collect()}
    moved = [i for i in before if before[i] != grown[i]]
    assert sharding.latest_map(spark, folder)["version"] == 2
    assert len(moved) < len(before) / 7  # an eleventh has to move
    assert sum(grown[i] != 10 for i in moved) < len(moved) / 4


def test_written_shards_hold_all_columns(spark, docs):
    folder = new_folder()
    sharding.shard_documents(docs, folder, shards=3)
    slot_map = sharding.latest_map(spark, folder)
    path = f"{folder}/written"
    sharding.write_shards(docs, slot_map, path)
    back = spark.read.parquet(path)
    assert back.count() == docs.count()
    want = sharding.shard_documents(docs, folder, shards=3).groupBy("shard").agg(F.count("*").alias("n")).collect()
    assert {(r.shard, r.n) for r in want} == {(r.shard, r["count"]) for r in back.groupBy("shard").count().collect()}


def test_empty_table(docs):
    assert sharding.shard_documents(docs.where("false"), new_folder()).collect() == []


def test_one_slot_larger_than_a_shard():
    sizes = [1000, 1, 1, 1, 1]
    found = sharding.rebalanced(sizes, [None] * 5, 2)
    assert found[0] not in found[1:]
    assert sharding.rebalanced(sizes, found, 2) == found
