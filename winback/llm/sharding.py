"""Divide documents into shards of nearly equal size that can be rebalanced with few moves.

Every record is hashed into one of a few thousand virtual slots, for good.  A small stored map says which shard each
slot belongs to.  When the corpus or the number of shards changes, a new version of the map moves only as many slots as
the balance needs; all other documents stay where they are.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from winback.llm.texts import kept_apart, read_documents
from winback.sources import storage

#: virtual slots; each should hold far less than a shard
SLOTS = 4096
SHARDS = 40
#: bytes that a record takes besides its text
RECORD_BYTES = 16


def record_size() -> Column:
    """Bytes of a document's text in UTF-8 and of its record; a null text has none."""
    return F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + RECORD_BYTES


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a record, given by its id and text alone; equal records share one."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def rebalanced(sizes: list[int], known: list[int | None], shards: int) -> list[int]:
    """The shard of every slot, near to ``known``.

    ``sizes`` has the bytes of each slot.  Slots without a shard, or with one that no longer exists, are free; shards
    above the mean also give up slots that take them no further than down to it.  Free slots, largest first, go to the
    shard that has least.
    """
    mean = sum(sizes) / shards
    members: list[list[int]] = [[] for _ in range(shards)]
    free = []
    for slot, shard in enumerate(known):
        (free if shard is None or shard >= shards else members[shard]).append(slot)
    loads = []
    for mine in members:
        load = sum(sizes[s] for s in mine)
        for slot in sorted(mine, key=lambda s: (-sizes[s], s)):
            if 0 < sizes[slot] <= load - mean:
                load -= sizes[slot]
                mine.remove(slot)
                free.append(slot)
        loads.append(load)
    found = dict.fromkeys(free, 0) | {slot: shard for shard, mine in enumerate(members) for slot in mine}
    least = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(least)
    for slot in sorted(free, key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(least)
        found[slot] = shard
        heapq.heappush(least, (load + sizes[slot], shard))
    return [found[slot] for slot in range(len(sizes))]


def latest_map(spark: SparkSession, folder: str) -> dict | None:
    """The newest complete slot map in ``folder``: its ``version``, and ``shards`` and ``sizes`` by slot."""
    done = [int(n.split(".")[0]) for n in storage.list_names(spark, folder) if n.endswith(".done")]
    return json.loads(storage.read_text(spark, storage.join_path(folder, f"{max(done)}.json"))) if done else None


def balance(spark: SparkSession, folder: str, sizes: list[int], shards: int = SHARDS) -> dict:
    """The slot map for slots of these ``sizes``; an edited one is stored in ``folder`` as the next version.

    If neither the sizes nor the number of shards changed, the stored map stays.  A version counts once its marker
    file exists, so readers never see half a map.
    """
    old = latest_map(spark, folder)
    if old and old["sizes"] == sizes and old["n_shards"] == shards:
        return old
    known = old["shards"] if old and len(old["shards"]) == len(sizes) else [None] * len(sizes)
    new = {
        "version": old["version"] + 1 if old else 1, "n_shards": shards, "shards": rebalanced(sizes, known, shards), "sizes": sizes,
    }
    storage.write_text(spark, storage.join_path(folder, f"{new['version']}.json"), json.dumps(new))
    storage.write_text(spark, storage.join_path(folder, f"{new['version']}.done"), "")
    return new


def _by_slot(values: list[int], slot: Column, kind: str) -> Column:
    """Look up a slot's number in a constant array."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")[slot]


def with_shard(docs: DataFrame, slot_map: dict) -> DataFrame:
    """``docs`` with the column ``shard``, in place of one of that name if there is any."""
    return docs.withColumn("shard", _by_slot(slot_map["shards"], virtual_slot(len(slot_map["shards"])), "int"))


def write_shards(docs: DataFrame, slot_map: dict, path: str) -> None:
    """Write every document into the folder ``shard=N`` of its shard, as Parquet."""
    with_shard(docs, slot_map).repartition(virtual_slot(len(slot_map["shards"]))).write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, folder: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """The shard of every document, and its place there.

    Columns: ``doc_id``, ``size`` in bytes, ``text_crc32``, ``shard``, ``place`` (0, 1, 2 ... inside the shard) and
    ``virtual_slot``.  The slot map is kept in ``folder``.  Null and empty texts take only their record's bytes and
    have checksum 0; null ids are hashed like any value; repeated rows keep a place each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    records = kept_apart(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), virtual_slot(slots).alias("virtual_slot"),
    ))
    sizes, counts = [0] * slots, [0] * slots
    per_slot = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    for slot, size, n in per_slot.collect():  # one row per slot
        sizes[slot], counts[slot] = size, n
    slot_map = balance(spark, folder, sizes, shards)

    first, filled = [], [0] * shards
    for shard, n in zip(slot_map["shards"], counts, strict=True):
        first.append(filled[shard])
        filled[shard] += n
    slot = F.col("virtual_slot")
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return records.select(
        "doc_id", "size", "text_crc32", _by_slot(slot_map["shards"], slot, "int").alias("shard"),
        (_by_slot(first, slot, "bigint") + F.row_number().over(inside) - 1).alias("place"), "virtual_slot",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of nearly equal bytes; later runs edit the stored slot map."""
    maps = storage.join_path(storage.table_root(spark, folder), "shard_map")
    return shard_documents(read_documents(spark, folder), maps).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
