"""Passages that occur more than once in a corpus: how candidates are found and brought together.

A window of fixed length contains a run of units (bytes or words) whose hash is the least in that
window, its anchor.  Equal windows have equal anchors, so windows whose anchor occurs once in the
corpus need no further look.  The others go, as segments of consecutive windows with one anchor, to
the range of their anchor's hash, where an operator compares the contents themselves.

Two things keep a frequent anchor from filling one task.  Its segments are cut again by longer
anchors, which differ where the surroundings do, and so spread over all ranges.  And of equal
segments in a block only the first travels, as the block itself can tell that the others are copies.

Segments reach their range, and spans their block, in as many steps as the size of the corpus asks
for, so that each task sends a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.llm.blocks import BLOCK_BYTES, count_shared, in_order, key_range, runs, steps_to, totals_of
from winback.llm.texts import portions

#: bytes of text that are hashed at a time, as hashes need many times the memory of the text
HASHED_BYTES = 1 << 19
#: segments with one anchor beyond which they are cut again by longer anchors
FREQUENT = 10_000
_BASE = 0x9E3779B97F4A7C15
_LAST = np.iinfo(np.int64).max


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _ahead(values: np.ndarray, by: int, fill: int = 0) -> np.ndarray:
    """``values`` moved forward, so that place i holds what was at i + ``by``."""
    return np.concatenate([values[by:], np.full(min(by, len(values)), fill, values.dtype)])


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` units from each place on, built by doubling."""
    total, done, run, size = np.zeros_like(units), 0, units, 1
    while True:
        if length & size:
            total = total + _ahead(run, done) * _power(done)
            done += size
        if done == length:
            return scramble(total)
        run = run + _ahead(run, size) * _power(size)
        size *= 2


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the least of the ``width`` hashes from each place on, the first one among equals."""
    low, place, size = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while size < width:
        by = min(size, width - size)
        other = _ahead(low, by, np.iinfo(np.uint64).max)
        better = other < low
        low, place = np.where(better, other, low), np.where(better, _ahead(place, by), place)
        size += by
    return place


def byte_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random-looking value, first byte and last byte of every unit of joined texts: its bytes."""
    values = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    raw = np.frombuffer(b"".join(texts), np.uint8)
    places = np.arange(len(raw) + 1)
    return values[raw], places[:-1], places[1:]


def word_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for words; in each text they must be separated and followed by one blank."""
    joined = b"".join(texts)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    if not len(ends):
        return np.zeros(0, np.uint64), ends, ends
    starts = np.r_[0, ends[:-1] + 1]
    powers = np.multiply.accumulate(np.full(int((ends - starts).max()) + 1, _BASE, np.uint64))
    hashes = []
    for a, b in runs(starts // HASHED_BYTES):
        values, inside, _ = byte_units([joined[starts[a] : ends[b - 1] + 1]])
        inside = inside - np.repeat(starts[a:b] - starts[a], ends[a:b] - starts[a:b] + 1)
        hashes.append(np.add.reduceat(values * powers[inside], starts[a:b] - starts[a]))
    return scramble(np.concatenate(hashes)), starts, ends


@dataclass(frozen=True)
class Windows:
    """What a window is made of and how its anchors are chosen."""

    units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]
    prepare: Callable[[bytes], bytes]
    length: int
    anchor: int
    per_document: bool  # whether repeats inside one document count once


def _pieces(windows: Windows, text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """A prepared text in pieces, with the first unit and byte of each; every window lies in exactly one."""
    unit = at = 0
    while len(text) - at > HASHED_BYTES:
        end = at + HASHED_BYTES
        following = end - windows.length + 1
        if windows.units is word_units:
            least = at
            for _ in range(windows.length):
                least = text.find(b" ", least) + 1 or len(text)
            end = max(least, text.find(b" ", end) + 1)
            following = end
            for _ in range(windows.length - 1):
                following = text.rfind(b" ", 0, following - 1) + 1
        if end == len(text):
            break
        yield unit, at, text[at:end]
        unit += text.count(b" ", at, following) if windows.units is word_units else following - at
        at = following
    yield unit, at, text[at:]


def _segments(windows: Windows, texts: list[bytes]) -> tuple:
    """Runs of windows with one anchor, sorted by its hash.

    Returns the hashes, the place of each segment's document, its first unit there and the unit
    behind it, its first and last byte in the joined texts, and these.  Texts are worked through in
    portions, and a long one in overlapping pieces.
    """
    texts = [windows.prepare(t) for t in texts]
    offsets = np.cumsum([0, *map(len, texts)])
    pieces = [(i, unit, offsets[i] + at, piece) for i, t in enumerate(texts) for unit, at, piece in _pieces(windows, t)]
    found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 5)]
    for part in portions([len(piece) for *_, piece in pieces], HASHED_BYTES):
        document, unit, offset = np.array([p[:3] for p in pieces[part]], np.int64).T
        inside = [p[3] for p in pieces[part]]
        keys, piece, start, end, first, last = _portion_segments(windows, inside)
        moved = (offset - np.cumsum([0, *map(len, inside)])[:-1])[piece]
        found.append((keys, document[piece], start + unit[piece], end + unit[piece], first + moved, last + moved))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    order = np.argsort(columns[0], kind="stable")
    return *(c[order] for c in columns), b"".join(texts)


def _portion_segments(windows: Windows, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    values, first, last = windows.units(texts)
    before = np.searchsorted(first, np.cumsum([0, *map(len, texts)]))  # units of earlier documents
    document = np.repeat(np.arange(len(texts)), np.diff(before))
    n = len(values) - windows.length + 1
    starts = np.flatnonzero(document[: max(n, 0)] == document[windows.length - 1 :]) if n > 0 else np.zeros(0, int)
    if not len(starts):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 5)
    hashes = run_hashes(values, windows.anchor)
    anchors = least_places(hashes, windows.length - windows.anchor + 1)[starts]
    new = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    begin, end = starts[new], starts[np.r_[new[1:], len(starts)] - 1] + windows.length
    keys = scramble(hashes[anchors[new]])  # least hashes are small ones; keys must spread over all ranges
    skipped = before[document[begin]]
    return keys, document[begin], begin - skipped, end - skipped, first[begin], last[end - 1]


def _cut_again(windows: Windows, segments: tuple) -> tuple:
    """``segments`` of ``_segments`` cut by anchors that are almost as long as a window."""
    _, document, start, _, first, last, raw = segments
    longer = replace(windows, anchor=max(windows.anchor, windows.length - 2))
    contents = [raw[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    keys, segment, begin, end, low, high, joined = _segments(longer, contents)
    return keys, document[segment], start[segment] + begin, start[segment] + end, low, high, joined


def _copies(
    contents: list[bytes], ids: np.ndarray, document: np.ndarray, per_document: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which segments of a block must travel, which are known to be copies, and which share the fate of another.

    Segments come in the order of their ids.  If repeats inside a document count once, a segment is a copy of
    one with a smaller id; else both are copies of each other.  A repeat inside a document that counts once, as in
    a word written a thousand times, shares the fate of the first one; the last array has the place of that.
    """
    earliest: dict[bytes, int] = {}
    of = np.array([earliest.setdefault(c, i) for i, c in enumerate(contents)], np.int64)
    later = ids > ids[of] if per_document else of != np.arange(len(of))
    copies = later.copy()
    if not per_document:
        copies[of[later]] = True
    repeats = ~later & (of != np.arange(len(of))) & (document == document[of])
    return ~later & ~repeats, copies, repeats, of


def _distinct(keys: np.ndarray, document: np.ndarray, per_document: bool) -> tuple[np.ndarray, np.ndarray]:
    if per_document and len(keys):
        order = np.lexsort((document, keys))
        keys, document = keys[order], document[order]
        keys = keys[np.r_[True, (keys[1:] != keys[:-1]) | (document[1:] != document[:-1])]]
    return np.unique(keys, return_counts=True)


def compare_passages(
    blocks: DataFrame, size: int, windows: Windows,
    judge: Callable[[np.ndarray, np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> DataFrame:
    """Spans that ``judge`` finds in the segments whose anchors recur: ``block`` and packed ``spans``.

    ``judge`` gets the anchor hashes, document ids (the largest integer for null) and contents of the
    segments of one hash range and returns spans: number of the segment, first unit and end unit in
    it.  ``covered_units`` unpacks them.
    """
    steps, fan = steps_to(size // BLOCK_BYTES + 1)  # hash ranges, and as many blocks
    segment = "sender long, range long, keys binary, ids binary, sizes binary, places binary, contents binary, known binary"
    span = "sender long, block long, spans binary"

    def keys_of(ids: list, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        keys, document, *_ = _segments(windows, texts)
        return _distinct(keys, document, windows.per_document)

    def recurring(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = in_order(block)
        *columns, raw = _segments(windows, texts)
        keys, document = columns[:2]
        every, _ = _distinct(keys, document, windows.per_document)
        totals = totals_of(answers)[np.searchsorted(every, keys)] if len(keys) else keys
        seldom, often = ([c[chosen] for c in columns] for chosen in ((totals > 1) & (totals <= FREQUENT), totals > FREQUENT))
        numbers = np.array([_LAST if i is None else i for i in ids], "<i8")
        sender = block.column("block")[0].as_py()
        return pa.concat_tables(
            travelling(sender, *columns, raw, numbers) for *columns, raw in ((*seldom, raw), _cut_again(windows, (*often, raw)))
        )

    def travelling(sender: int, keys, document, start, end, first, last, raw: bytes, numbers: np.ndarray) -> pa.Table:
        contents = [raw[x:y] for x, y in zip(first.tolist(), last.tolist(), strict=True)]
        travel, copies, repeats, of = _copies(contents, numbers[document], document, windows.per_document)
        block = np.full(len(keys), sender)
        contents = [c for c, go in zip(contents, travel.tolist(), strict=True) if go]
        known = np.c_[block, document, start, end, np.where(repeats, start[of], -1)][copies | repeats]
        return by_range(sender, keys[travel], numbers[document[travel]], np.c_[block, document, start][travel], contents, known, fan)

    def by_range(sender: int, keys, ids, places, contents: list[bytes], known, parts: int) -> pa.Table:
        """Sorted segments as one row for each hash range that has any.

        Known spans go with one of them, another for each sender, so that no range gets those of the whole corpus.
        """
        ranges = key_range(keys, parts)
        cuts = runs(ranges)
        carrier = cuts[sender % len(cuts)][0] if cuts else 0
        return pa.Table.from_pylist([
            {
                "sender": sender, "range": int(ranges[a]), "keys": keys[a:b].astype("<u8").tobytes(), "ids": ids[a:b].tobytes(),
                "sizes": np.array([len(c) for c in contents[a:b]], "<u4").tobytes(), "places": places[a:b].astype("<i4").tobytes(),
                "contents": zstandard.compress(b"".join(contents[a:b]), 1), "known": known.astype("<i4").tobytes() if a == carrier else b"",
            }
            for a, b in cuts
        ], schema=pa.schema(
            [("sender", pa.int64()), ("range", pa.int64())]
            + [(x, pa.binary()) for x in ("keys", "ids", "sizes", "places", "contents", "known")]
        ))

    def opened(table: pa.Table) -> tuple:
        """Keys, ids, places, contents and known spans of all rows."""
        keys, ids, places, known = (
            np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
            for name, kind in (("keys", "<u8"), ("ids", "<i8"), ("places", "<i4"), ("known", "<i4"))
        )
        contents: list[bytes] = []
        for packed, sizes in zip(table.column("contents").to_pylist(), table.column("sizes").to_pylist(), strict=True):
            raw, ends = zstandard.ZstdDecompressor().decompress(packed), np.cumsum(np.frombuffer(sizes, "<u4"))
            contents += [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        return keys, ids, places.reshape(-1, 3), contents, known.reshape(-1, 5)

    def by_block(sender: int, spans: np.ndarray, width: int) -> pa.Table:
        """Spans as one row for each run of ``width`` blocks that has any."""
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        cuts = runs(spans[:, 0] // width)
        return pa.table({
            "sender": pa.array([sender] * len(cuts), pa.int64()),
            "block": pa.array([int(spans[a, 0]) // width for a, _ in cuts], pa.int64()),
            "spans": pa.array([spans[a:b].astype("<i4").tobytes() for a, b in cuts], pa.binary()),
        })

    def compare(table: pa.Table) -> pa.Table:
        keys, ids, places, contents, known = opened(table)
        number, begin, end = judge(keys, ids, contents)
        block, document, start = places[number].T
        spans = np.concatenate([known, np.c_[block, document, start + begin, start + end, np.full(len(number), -1)]])
        return by_block(table.column("range")[0].as_py(), spans, fan ** (steps - 1))

    def narrower_ranges(parts: int) -> Callable[[pa.Table], pa.Table]:
        def send_on(table: pa.Table) -> pa.Table:
            keys, ids, places, contents, known = opened(table)
            order = np.argsort(keys, kind="stable")
            contents = [contents[i] for i in order.tolist()]
            return by_range(table.column("team")[0].as_py(), keys[order], ids[order], places[order], contents, known, parts)

        return send_on

    def fewer_blocks(width: int) -> Callable[[pa.Table], pa.Table]:
        return lambda table: by_block(table.column("team")[0].as_py(), _spans(table), width)

    answers = count_shared(blocks, size, keys_of).select("block", "range", "totals")
    moved = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(recurring, segment)
    team = F.expr(f"sender div {fan}")
    for step in range(2, steps + 1):
        moved = moved.withColumn("team", team).groupBy("team", "range").applyInArrow(narrower_ranges(fan**step), segment)
    found = moved.groupBy("range").applyInArrow(compare, span)
    for step in range(2, steps + 1):
        found = found.withColumn("team", team).groupBy("team", "block").applyInArrow(fewer_blocks(fan ** (steps - step)), span)
    return found.select("block", "spans")


def _spans(table: pa.Table) -> np.ndarray:
    """Block, document, first unit and end unit of all packed spans, and for a repeat where its first one starts, else -1."""
    return np.frombuffer(b"".join(table.column("spans").to_pylist()), "<i4").reshape(-1, 5).astype(np.int64)


def _painted(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    return np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size)) > 0


def covered_units(spans: pa.Table, lengths: list[int], window: int) -> list[np.ndarray]:
    """For each document of a block, which of its units the spans cover; ``window`` is the length of the windows."""
    _, document, start, end, source = _spans(spans).T
    offsets = np.cumsum([0, *(n + 1 for n in lengths)])
    start, end, source, repeats = offsets[document] + start, offsets[document] + end, offsets[document] + source, source >= 0
    again = np.zeros(0, int)
    if repeats.any():  # a window of a repeat is covered if the same one of the first is
        starts = _painted(start[~repeats], end[~repeats] - window + 1, offsets[-1])
        windows = (end - start)[repeats] - window + 1
        inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        again = (np.repeat(start[repeats], windows) + inside)[starts[np.repeat(source[repeats], windows) + inside]]
    depth = _painted(np.r_[start[~repeats], again], np.r_[end[~repeats], again + window], offsets[-1])
    return [depth[a : a + n] for a, n in zip(offsets[:-1].tolist(), lengths, strict=True)]
