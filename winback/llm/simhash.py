"""Near-duplicate documents by 64-bit SimHash fingerprints and a Gray-order index.

Fingerprints at most three bits apart agree on at least one of four bands of 16 bits.  The
index holds every distinct fingerprint once per band, turned so that the band leads, sorted by
Gray rank: neighbours in that order share long bit patterns.  Eight neighbours form a node, eight
nodes the next, and every node keeps the bits on which all below it agree.  A search compares
whole nodes first and drops both groups as soon as their shared bits differ too much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.components import connected_components
from winback.llm.texts import kept_apart, map_texts, read_documents

_FAN = 8
_PAIRS = 1 << 18
#: fingerprints that one group of the index holds, roughly
_GROUP = 20_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(w), 42) for w in windows], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # a long text's bits need not lie in memory together
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the reflected Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def _hook(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of linked members; every member points at the least of its component."""
    while True:
        roots_a, roots_b = parent[a], parent[b]
        apart = roots_a != roots_b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(roots_a, roots_b)[apart], np.minimum(roots_a, roots_b)[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]


def link_near(codes: np.ndarray, most_bits: int, band_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order ``codes`` by Gray rank and link those that agree on the leading band.

    Returns the order and, for each place in it, the least place linked to it directly or through
    others.  Only codes with an equal band of ``band_bits`` leading bits are compared.
    """
    order = np.argsort(gray_rank(codes), kind="stable")
    band = np.uint64(((1 << band_bits) - 1) << (64 - band_bits))
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    levels = [(codes[order], np.full(len(codes), every))]  # shared bits, and which bits are shared
    while len(levels[-1][0]) > 1:
        bits, shared = levels[-1]
        first = np.arange(0, len(bits), _FAN)
        # a bit is shared if it is one in all members or in none
        ones = np.bitwise_and.reduceat(bits & shared, first)
        zeros = np.bitwise_and.reduceat(~bits & shared, first)
        levels.append((ones, ones | zeros))
    parent = np.arange(len(codes))
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    steps = np.arange(_FAN)
    while stack:
        level, a, b = stack.pop()
        if len(a) > _PAIRS // _FAN**2:
            half = len(a) // 2
            stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            if half > _PAIRS // _FAN**2:
                continue
            level, a, b = stack.pop()
        if level == 0:
            parent = _hook(parent, a, b)
            continue
        bits, shared = levels[level - 1]
        left = np.repeat((a[:, None] * _FAN + steps), _FAN, axis=1).ravel()
        right = np.tile((b[:, None] * _FAN + steps), (1, _FAN)).ravel()
        inside = (left <= right) & (right < len(bits))
        if level == 1:
            inside &= left != right
        left, right = left[inside], right[inside]
        apart = (bits[left] ^ bits[right]) & shared[left] & shared[right]
        near = ((apart & band) == 0) & (np.bitwise_count(apart) <= most_bits)
        if near.any():
            stack.append((level - 1, left[near], right[near]))
    return order, parent


def near_fingerprints(fingerprints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``most_bits`` apart.

    ``fingerprints`` holds each value once, in its only column.  A group of the index returns one
    link per linked fingerprint, not all pairs, so a large group of near copies stays small.
    """
    width = 64 // (most_bits + 1)
    groups = max(1, fingerprints.count() // _GROUP)
    lead = min(width, groups.bit_length() - 1)  # leading bits of a band that name its group
    code = F.col(fingerprints.columns[0])

    def search(key: tuple, table: pa.Table) -> pa.Table:
        codes = table.column("code").to_numpy().view(np.uint64)
        turn = np.uint64(key[0].as_py() * width)
        turned = codes << turn | codes >> np.uint64(64) - turn if turn else codes
        order, parent = link_near(turned, most_bits, width)
        codes = codes[order].view(np.int64)
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.table({"a": codes[linked], "b": codes[parent[linked]]})

    bands = F.explode(F.array(*(
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned(F.shiftleft(code, i * width), 64 - lead).alias("part") if lead
            else F.lit(0).cast("long").alias("part"),
        ) for i in range(most_bits + 1)
    )))
    return (
        fingerprints.select(code.alias("code"), bands.alias("key")).select("code", "key.band", "key.part")
        .groupBy("band", "part").applyInArrow(search, "a long, b long")
    )


def _with_components(docs: DataFrame, shingle: int, most_bits: int, carry: dict[str, Column]) -> DataFrame:
    """``doc_id``, ``carry``, ``code``, ``root`` (a fingerprint) and ``component_id`` for every document."""
    marked = kept_apart(map_texts(
        docs, lambda: lambda texts: [(fingerprint(t, shingle),) for t in texts], "code long", carry
    ))
    distinct = kept_apart(marked.groupBy("code").agg(F.min("doc_id").alias("first")))
    components = connected_components(near_fingerprints(distinct.select("code"), most_bits))
    rooted = distinct.join(components, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("root", "code").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(least, "root").drop("first"), "code")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits; the component
    carries the least id that links lead to.  Null and empty texts have fingerprint zero and are
    linked like any other.  Rows with a null id take part; a component without any id gets null.
    Repeated rows stay repeated; other columns of ``docs`` are ignored.
    """
    return _with_components(docs, shingle, most_bits, {}).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate component: the one with the least id, all columns kept.

    Rows are told apart by id and text, so a repeated row stays once.  A document with an id goes
    before those without.
    """
    keys = {"key": F.xxhash64("doc_id", "text"), "check": F.hash("text", "doc_id")}
    chosen = (
        _with_components(docs, shingle, most_bits, keys).groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "check")).alias("best"))
        .select("best.key", "best.check")
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), *(column.alias(name) for name, column in keys.items()))
    return rows.join(chosen, ["key", "check"], "left_semi").dropDuplicates(["key", "check"]).select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_documents(spark, folder))
