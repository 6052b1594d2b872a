"""A trie of the prefixes that conversations share, with what caching them would save.

Conversations are cut into shards.  In a shard, every (position, turn) has a bitmap of the conversations that have
this turn there.  Starting from the root, which has all of them, the bitmap of a node meets those of the turns that
follow: each meeting is a child, its bits are its members.  The nodes of all shards are then added up
by a hash of their path, so a prefix that fills a third of the corpus costs one row per shard.

Sums over subtrees need no walk through the merged trie.  A node belongs to its smallest member, who then owns every
later node of its path too.  So each conversation owns one branch, and a subtree is made of the rest of one
branch and of the whole branches that leave it, which the shards find in a second turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from winback.llm.blocks import pack, unpack
from winback.llm.texts import kept_apart

WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
#: conversations of a shard, and turns that end it earlier; a longer conversation is a shard of its own
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 16
#: turns behind one task
TASK_TURNS = 500_000

#: a conversation in a shard: id, hashes and word counts of its turns, and what it is known to own
Conversation = tuple[int, list[bytes], list[int], tuple | None]


def shard_nodes(shard: list[Conversation]) -> Iterator[tuple[int, int, bytes, int, int, int]]:
    """The trie of a shard, parents before children.

    Yields the parent's number in this order (-1 for the root), depth, path hash, the first member's place in the
    shard, and the members and those that end here as bitmaps.
    """
    postings: dict[tuple[int, bytes], int] = {}
    longer: list[int] = []  # conversations with a turn at each position
    for i, (_, turns, _, _) in enumerate(shard):
        longer.extend([0] * (len(turns) - len(longer)))
        for position, turn in enumerate(turns):
            postings[position, turn] = postings.get((position, turn), 0) | 1 << i
            longer[position] |= 1 << i
    stack = [(-1, 0, ROOT, (1 << len(shard)) - 1)]
    number = 0
    while stack:
        parent, depth, path, members = stack.pop()
        rest = members & longer[depth] if depth < len(longer) else 0
        yield parent, depth, path, (members & -members).bit_length() - 1, members, members ^ rest
        while rest:
            turn = shard[(rest & -rest).bit_length() - 1][1][depth]
            child = members & postings[depth, turn]
            stack.append((number, depth + 1, xxhash.xxh3_128_digest(path + turn), child))
            rest &= ~child
        number += 1


def _places(bits: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8), bitorder="little"))


def _end_list(shard: list[Conversation], ends: int) -> dict | None:
    """Ids of the conversations that end at a node; a single id stays as its 8 bytes."""
    if not ends:
        return None
    ids = np.array([shard[i][0] for i in _places(ends)] if ends & (ends - 1) else [shard[ends.bit_length() - 1][0]], np.int64)
    return {"first": int(ids[0]), "ids": ids.tobytes() if len(ids) == 1 else pack(ids.view(np.uint64))}


def _count_members(shard: list[Conversation]) -> pa.Table:
    """Members, ends and words of each node; ``held`` counts the words that all members have from it on."""
    nodes = list(shard_nodes(shard))
    words = [shard[first][2][depth - 1] if depth else 0 for _, depth, _, first, _, _ in nodes]
    held = [members.bit_count() * w for (*_, members, _), w in zip(nodes, words, strict=True)]
    for i in range(len(nodes) - 1, 0, -1):
        held[nodes[i][0]] += held[i]
    return pa.table({
        "node": pa.array([n[2] for n in nodes], pa.binary()),
        "parent": pa.array([nodes[n[0]][2] if n[1] else None for n in nodes], pa.binary()),
        "depth": pa.array([n[1] for n in nodes], pa.int64()),
        "conv_id": pa.array([shard[n[3]][0] for n in nodes], pa.int64()),
        "n_convs": pa.array([n[4].bit_count() for n in nodes], pa.int64()),
        "n_ends": pa.array([n[5].bit_count() for n in nodes], pa.int64()),
        "words": pa.array(words, pa.int64()), "held": pa.array(held, pa.int64()),
        "ends": pa.array([_end_list(shard, n[5]) for n in nodes], pa.struct([("first", pa.int64()), ("ids", pa.binary())])),
    })


_COUNTED = (
    "node binary, parent binary, depth long, conv_id long, n_convs long, n_ends long, words long, held long, "
    "ends struct<first:long,ids:binary>"
)


def _add_branches(shard: list[Conversation]) -> pa.Table:
    """What leaves each node or one below it: branches (only from the node itself), their words and their leaves."""
    nodes = list(shard_nodes(shard))
    sums = [[0, 0, 0] for _ in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        parent, depth, _, first, _, _ = nodes[i]
        _, words, leaves = sums[i]
        owned = shard[first][3]
        if owned and owned[0] == depth:  # this conversation's own branch starts here
            sums[parent][0] += 1
            words, leaves = words + owned[1], leaves + owned[2]
        sums[parent][1] += words
        sums[parent][2] += leaves
    found = [(n[2], *s) for n, s in zip(nodes, sums, strict=True) if any(s)]
    columns = list(zip(*found, strict=True)) if found else [[]] * 4
    return pa.table({
        "node": pa.array(columns[0], pa.binary()),
        **{name: pa.array(c, pa.int64()) for name, c in zip(("branches", "branch_words", "branch_leaves"), columns[1:], strict=True)},
    })


def _per_shard(work: Callable[[list[Conversation]], pa.Table]) -> Callable:
    """Gather sorted rows into conversations, and these into shards; ``work`` turns a shard into rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[Conversation] = []
        size = 0
        for batch in batches:
            for conv_id, turn, words, owned in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turn is not None:
                    shard[-1][1].append(turn)
                    shard[-1][2].append(words)
                    size += 1
                    if size > SHARD_TURNS and len(shard) > 1:
                        yield from work(shard[:-1]).to_batches()
                        shard, size = shard[-1:], len(shard[-1][1])
                    continue
                if len(shard) == SHARD_CONVERSATIONS or size > SHARD_TURNS:
                    yield from work(shard).to_batches()
                    shard, size = [], 0
                shard.append((conv_id, [], [], tuple(owned.values()) if owned else None))
        if shard:
            yield from work(shard).to_batches()

    return run


@F.pandas_udf(StringType())
def _hash_ids(lists: pd.Series) -> pd.Series:
    """SHA-256 of all ids in ascending order, joined by commas; the lists come in order and don't overlap."""

    def digest(parts: np.ndarray) -> str:
        found, comma = hashlib.sha256(), b""
        for part in parts:
            ids = np.frombuffer(part, np.int64) if len(part) == 8 else unpack(part).view(np.int64)
            found.update(comma + b",".join(b"%d" % i for i in ids.tolist()))
            comma = b","
        return found.hexdigest()

    return lists.map(digest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow in the order of ``turn``, a null one first; equal ones are put in a fixed order.  A null role or text is
    an empty one, and repeated rows are turns of their own.  ``conversations`` may name further ones (``conv_id``) that
    have no turns.  Rows without a conversation are ignored, as are other columns; without any conversation
    there is no trie, not even a root.

    ``conv_id`` is the smallest member of a node and ``depth`` the length of its prefix; together they tell nodes apart.
    Further columns: ``parent_conv_id``; ``n_convs``, the members; ``n_children``; ``n_leaves`` below or at the node;
    ``saved_tokens``, the words that need not be read again if every prefix of the subtree is read once;
    ``ends_sha256``, a hash of the ids of the conversations that end there.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = kept_apart(turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").isNotNull(), "turn", turn).alias("place"),
        turn.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    ))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    ids = kept_apart(ids.distinct())
    tasks = (rows.count() + ids.count()) // TASK_TURNS + turns.sparkSession.sparkContext.defaultParallelism
    owned_type = "struct<first:long,words:long,leaves:long>"

    def in_shards(heads: DataFrame, work: Callable, schema: str) -> DataFrame:
        """Each conversation's row of ``heads`` goes before its turns."""
        both = heads.select("conv_id", F.lit(None).cast(rows.schema["place"].dataType).alias("place"),
                            F.lit(None).cast("binary").alias("key"), F.lit(0).cast("long").alias("words"), "owned")
        both = both.unionByName(rows.withColumn("owned", F.lit(None).cast(owned_type)))
        dealt = both.repartitionByRange(tasks, "conv_id").sortWithinPartitions("conv_id", F.col("place").asc_nulls_first())
        return dealt.select("conv_id", "key", "words", "owned").mapInArrow(_per_shard(work), schema)

    counted = in_shards(ids.withColumn("owned", F.lit(None).cast(owned_type)), _count_members, _COUNTED)
    same = (F.first(c).alias(c) for c in ("parent", "depth", "words"))
    nodes = kept_apart(counted.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *same, *(F.sum(c).alias(c) for c in ("n_convs", "n_ends", "held")),
        F.sort_array(F.collect_list("ends")).alias("ends"),
    ))
    owned = kept_apart(nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first"), F.max("depth").alias("last"), F.sum("words").alias("own_words"),
        F.max_by((F.col("n_ends") == F.col("n_convs")).cast("long"), "depth").alias("leaf"),
    ))
    heads = ids.join(owned, "conv_id", "left").select(
        "conv_id", F.when(F.col("first").isNotNull(), F.struct("first", F.col("own_words").alias("words"), F.col("leaf").alias("leaves"))).alias("owned")
    )
    sums = ("branches", "branch_words", "branch_leaves")
    leaving = in_shards(heads, _add_branches, "node binary, " + ", ".join(f"{c} long" for c in sums)).groupBy("node").agg(
        *(F.sum(c).alias(c) for c in sums)
    )

    rest = F.sum("words").over(Window.partitionBy("conv_id").orderBy(F.desc("depth")))  # of the owner's branch
    full = nodes.withColumn("rest", rest).join(owned, "conv_id").join(leaving, "node", "left").fillna(0, list(sums))
    full = full.select(
        "conv_id", "depth", "first", "parent", "n_convs", (F.col("branches") + (F.col("depth") < F.col("last")).cast("long")).alias("n_children"),
        (F.col("leaf") + F.col("branch_leaves")).alias("n_leaves"),
        (F.col("held") - F.col("rest") - F.col("branch_words")).alias("saved_tokens"), _hash_ids("ends.ids").alias("ends_sha256"),
    )
    full = kept_apart(full)
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    starts = full.where("depth = first").join(owners, "parent", "left")
    within = full.where("depth > first").withColumn("parent_conv_id", F.col("conv_id"))
    return starts.unionByName(within).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
