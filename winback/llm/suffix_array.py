"""Exact removal of long byte strings that an earlier document already has.

The segments that may repeat are compared through a suffix array built by two-stage sorting: only
suffixes smaller than their successors are sorted directly.  Every other suffix begins with a
byte that is not less than the next one, so its place follows from that of its successor, and one
scan over the buckets of first bytes puts all of them in order.  Neighbours in the array with a
common prefix of full length are copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from winback.llm.blocks import in_blocks, in_order
from winback.llm.passages import Windows, byte_units, compare_passages, covered_units
from winback.llm.texts import read_documents

#: bytes of segments that are sorted at a time; one anchor's segments stay together
SORTED_BYTES = 1 << 20


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    n, total = len(text), np.zeros(len(text), np.uint64)
    for i in range(8):
        total |= padded[i : i + n] << np.uint64(56 - 8 * i)
    return total


def _sort_directly(places: np.ndarray, heads: np.ndarray, depth: int) -> np.ndarray:
    """Order suffixes by their first ``depth`` bytes; later turns only touch those still tied."""
    last = len(heads) - 1
    places = places[np.argsort(heads[places], kind="stable")]
    new = np.r_[True, heads[places[1:]] != heads[places[:-1]]]
    for at in range(8, depth, 8):
        tied = np.flatnonzero(~new | ~np.r_[new[1:], True])
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        beyond = places[tied] + at > last
        head = np.where(beyond, np.uint64(0), heads[np.minimum(places[tied] + at, last)])
        order = np.lexsort((head, group))
        places[tied] = places[tied][order]
        head = head[order]
        new[tied[1:]] |= (head[1:] != head[:-1]) & (group[1:] == group[:-1])
    return places


def sort_suffixes(text: np.ndarray, heads: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, in order of at least their first ``depth`` bytes."""
    n = len(text)
    change = np.r_[np.flatnonzero(text[1:] != text[:-1]), n - 1]  # last place of each run of one byte
    rises = np.r_[text[change[:-1]] < text[change[:-1] + 1], False]
    smaller = np.repeat(rises, np.diff(change, prepend=-1))  # than the suffix that follows
    direct = _sort_directly(np.flatnonzero(smaller).astype(np.int32), heads, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[n - 1]].append(np.array([n - 1], np.int32))
    ordered = []
    for byte in range(256):
        induced = fresh = np.concatenate([*waiting[byte], np.zeros(0, np.int32)])
        while len(fresh):  # a run of one byte leads back through its own bucket
            before = fresh[fresh > 0] - 1
            fresh = before[text[before] == byte]
            induced = np.concatenate([induced, fresh])
        bucket = np.concatenate([induced, direct[cuts[byte] : cuts[byte + 1]]])
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            first = text[before]
            by_byte = np.argsort(first, kind="stable")
            before, first = before[by_byte], first[by_byte]
            starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
            for part, value in zip(np.split(before, starts[1:]), first[starts].tolist(), strict=True):
                waiting[value].append(part)
    return np.concatenate(ordered)


def earliest_owner(contents: list[bytes], owners: np.ndarray, length: int) -> np.ndarray:
    """Least owner of each ``length``-byte window of the joined contents; windows lie inside one content.

    Places where no window starts get the largest integer.
    """
    text = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.array([len(c) for c in contents])
    ends = np.repeat(np.cumsum(sizes), sizes)
    heads = eight_bytes(text)
    order = sort_suffixes(text, heads, length)
    order = order[order + length <= ends[order]]
    same = np.ones(len(order) - 1, bool)  # as the neighbour before, over the whole length
    for at in [*range(0, length - 8, 8), length - 8]:
        head = heads[order + at]
        same &= head[1:] == head[:-1]
    first = np.flatnonzero(np.r_[True, ~same])
    least = np.minimum.reduceat(np.repeat(owners, sizes)[order], first)
    found = np.full(len(text), np.iinfo(np.int64).max)
    found[order] = np.repeat(least, np.diff(np.r_[first, len(order)]))
    return found


def earlier_copies(length: int):
    """Judge of ``compare_passages``: spans whose windows also start in a document with a smaller id."""

    def judge(keys: np.ndarray, ids: np.ndarray, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        part = np.cumsum([len(contents[i]) for i in order.tolist()])[first] // SORTED_BYTES
        cuts = first[np.r_[False, part[1:] != part[:-1]]]
        spans = []
        for chosen in np.split(order, cuts):
            segment, begin, end = judge_part(ids[chosen], [contents[i] for i in chosen.tolist()])
            spans.append((chosen[segment], begin, end))
        return tuple(np.concatenate(x) for x in zip(*spans, strict=True))

    def judge_part(ids: np.ndarray, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number: dict[bytes, int] = {}
        kind = np.array([number.setdefault(c, len(number)) for c in contents])
        owners = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(owners, kind, ids)
        sizes = np.array([len(c) for c in contents])
        later = np.flatnonzero(ids > owners[kind])  # all of the segment lies in an earlier document too
        distinct = list(number)
        least = earliest_owner(distinct, owners, length)
        starts = np.cumsum([0, *map(len, distinct)])
        hit = least < np.repeat(owners, np.diff(starts))
        # runs of such windows inside a content, for the documents that have it first
        edge = np.diff(np.r_[0, hit.astype(np.int8), 0])
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1 + length
        content = np.searchsorted(starts, begin, "right") - 1
        first = np.flatnonzero(ids == owners[kind])
        first = first[np.argsort(kind[first], kind="stable")]
        low, high = (np.searchsorted(kind[first], content, side) for side in ("left", "right"))
        run = np.repeat(np.arange(len(begin)), high - low)
        segment = first[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[run]]
        return (
            np.r_[later, segment], np.r_[np.zeros(len(later), int), (begin - starts[content])[run]],
            np.r_[sizes[later], (end - starts[content])[run]],
        )

    return judge


def remove_earlier_strings(docs: DataFrame, length: int = 50, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and the
    SHA-256 of what is left; ``with_text`` adds the remaining bytes as ``kept``.  Strings are judged on
    the input.  A null text counts as empty; rows with one id never affect each other; a null id
    counts as larger than all others; other columns of ``docs`` are ignored.
    """
    blocks, size = in_blocks(docs)
    windows = Windows(byte_units, bytes, length, min(20, length), per_document=True)
    spans = compare_passages(blocks, size, windows, earlier_copies(length))

    def cut(block: pa.Table, found: pa.Table) -> pa.Table:
        ids, texts = in_order(block)
        rows = []
        for number, text, gone in zip(ids, texts, covered_units(found, list(map(len, texts)), length), strict=True):
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if gone.any() else text
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((number, len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True))[: 5 + with_text]
        return pa.table(dict(zip(names, columns, strict=True)), schema=pa.schema(list(zip(names, types, strict=True))))

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64()] * 4 + [pa.string(), pa.binary()][: 1 + with_text]
    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, schema)


def document_remains(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings that earlier documents have."""
    return remove_earlier_strings(read_documents(spark, folder))
