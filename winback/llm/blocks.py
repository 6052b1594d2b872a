"""Counts shared between blocks of documents, without a row per count.

Documents are dealt into blocks of a few megabytes.  To learn how often its n-grams occur in the
whole corpus, a block asks for each distinct key once: the sorted keys travel packed, one row per
block and key range, are added up there, and the totals come back in the same order.  A key that
fills a third of the corpus is thus asked for once per block, and no task gets its occurrences.

A block sends a bounded number of rows, however many key ranges there are.  In a large corpus it
sends wide ranges, and blocks that are neighbours are merged there and send narrower ones on.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.llm.texts import id_and_text

#: bytes of text in a block; a longer document has a block of its own size
BLOCK_BYTES = 4 << 20
#: bytes of text behind the keys of one range
RANGE_BYTES = 24 << 20
#: rows that a block, or a group of merged blocks, sends in one step at most
FAN_OUT = 512


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``block`` and packed ``documents`` (see ``in_order``), and the bytes of all texts.

    A task packs what it read for one block together, so that the texts move compressed.
    """
    texts = id_and_text(docs)
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list[tuple[int | None, bytes]]] = {}
            columns = batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)
            for doc_id, text, block in zip(*(c.to_pylist() for c in columns), strict=True):
                found.setdefault(block, []).append((doc_id, text))
            packed = [zstandard.compress(pickle.dumps(rows), 3) for rows in found.values()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(packed, pa.binary())], ["block", "documents"])

    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    return dealt.mapInArrow(pack_documents, "block long, documents binary"), size


def in_order(table: pa.Table) -> tuple[list[int | None], list[bytes]]:
    """Ids and texts of a block, sorted, so that a document's place is the same each time."""
    rows = [row for packed in table.column("documents").to_pylist() for row in pickle.loads(zstandard.decompress(packed))]
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    return [i for i, _ in rows], [t for _, t in rows]


def key_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The number, below ``ranges``, of the even part of the key space that holds each key."""
    return (keys >> np.uint64(32)).astype(np.int64) * ranges >> 32


def steps_to(ranges: int) -> tuple[int, int]:
    """In how many steps that many ranges, or a few more, are reached, and into how many parts each step cuts."""
    steps = 1
    while FAN_OUT**steps < ranges:
        steps += 1
    return steps, math.ceil(ranges ** (1 / steps))


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    edges = np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]).tolist() if len(values) else []
    return list(zip(edges, edges[1:], strict=False))


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers as all first bytes, then all second bytes, and so on: most are zeros."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as packed differences."""
    return pack_numbers(np.diff(keys, prepend=np.uint64(0)))


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed), dtype=np.uint64)


def count_shared(
    blocks: DataFrame, size: int, keys_of: Callable[[list, list[bytes]], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """What all blocks together count for each key that a block has.

    ``keys_of`` gets the ids and texts of a block and returns its distinct keys, sorted, with their
    counts there.  Returns ``block``, ``range`` and ``totals``; see ``totals_of``.  Over all rows,
    ``even_keys`` and ``even_counts`` add up to how many even keys have a count, and to their counts.
    """
    steps, fan = steps_to(size // RANGE_BYTES + 1)
    question = "block long, range long, keys binary, counts binary"
    answer = "block long, range long, totals binary, even_keys long, even_counts long"

    def questions(sender: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
        ranges = key_range(keys, parts)
        cuts = runs(ranges)
        return pa.table({
            "block": pa.array([sender] * len(cuts), pa.int64()),
            "range": pa.array([ranges[a] for a, _ in cuts], pa.int64()),
            "keys": pa.array([pack(keys[a:b]) for a, b in cuts], pa.binary()),
            "counts": pa.array([pack_numbers(counts[a:b]) for a, b in cuts], pa.binary()),
        })

    def ask(table: pa.Table) -> pa.Table:
        return questions(table.column("block")[0].as_py(), *keys_of(*in_order(table)), fan)

    def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """All keys of the senders, sorted; where each sender's keys are among them; and how many each has."""
        keys = [unpack(x) for x in table.column("keys").to_pylist()]
        return *np.unique(np.concatenate(keys), return_inverse=True), [len(k) for k in keys]

    def added(table: pa.Table, place: np.ndarray) -> np.ndarray:
        counts = np.concatenate([unpack_numbers(x) for x in table.column("counts").to_pylist()])
        return np.bincount(place, counts).astype(np.uint64)

    def answers(table: pa.Table, totals: np.ndarray, sizes: list[int], even_keys: int, even_counts: int) -> pa.Table:
        first = np.arange(len(sizes)) == 0
        return pa.table({
            "block": table.column("block"), "range": table.column("range"),
            "totals": pa.array([pack_numbers(x) for x in np.split(totals, np.cumsum(sizes)[:-1])], pa.binary()),
            "even_keys": pa.array(first * even_keys, pa.int64()), "even_counts": pa.array(first * even_counts, pa.int64()),
        })

    def add(table: pa.Table) -> pa.Table:
        every, place, sizes = merged(table)
        totals = added(table, place)
        even = totals[(every & np.uint64(1)) == 0]
        return answers(table, totals[place], sizes, int((even > 0).sum()), int(even.sum()))

    def share(table: pa.Table, found: pa.Table) -> pa.Table:
        _, place, sizes = merged(table)
        even = (sum(found.column(name).to_pylist()) for name in ("even_keys", "even_counts"))
        return answers(table, totals_of(found)[place], sizes, *even)

    def answered(asked: DataFrame, step: int) -> DataFrame:
        if step == steps:
            return asked.groupBy("range").applyInArrow(add, answer)

        def ask_on(table: pa.Table) -> pa.Table:
            every, place, _ = merged(table)
            return questions(table.column("team")[0].as_py(), every, added(table, place), fan ** (step + 1))

        teams = asked.withColumn("team", F.expr(f"block div {fan}")).groupBy("team", "range")
        found = answered(teams.applyInArrow(ask_on, question), step + 1)
        found = found.withColumnRenamed("block", "team").withColumn("wide", F.expr(f"range div {fan}"))
        return teams.cogroup(found.groupBy("team", "wide")).applyInArrow(share, answer)

    return answered(blocks.groupBy("block").applyInArrow(ask, question), 1)


def totals_of(table: pa.Table) -> np.ndarray:
    """A block's totals from ``count_shared``, in the order of its sorted keys."""
    parts = sorted(zip(table.column("range").to_pylist(), table.column("totals").to_pylist(), strict=True))
    return np.concatenate([np.zeros(0, np.uint64), *(unpack_numbers(x) for _, x in parts)])
