"""Removal of repeated strings and passages equals brute force, in one block or many."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import odd_rows, ordered, table
from winback.llm import automaton, blocks, passages, suffix_array


def test_suffixes_are_sorted():
    draw = random.Random(1)
    for _ in range(100):
        text = bytes(draw.choices(b"aabc "[: draw.randint(1, 5)], k=draw.randint(1, 200)))
        array = np.frombuffer(text, np.uint8)
        order = suffix_array.sort_suffixes(array, suffix_array.eight_bytes(array), 16)
        heads = [text[i : i + 16] for i in order]
        assert sorted(order.tolist()) == list(range(len(text))) and heads == sorted(heads)


def test_automaton_counts_windows():
    draw = random.Random(2)
    for _ in range(30):
        texts = [[bytes([c]) for c in draw.choices(b"ab", k=draw.randint(3, 20))] for _ in range(4)]
        machine, counts = automaton.SuffixAutomaton(), Counter()
        for times, words in enumerate(texts, 1):
            machine.add(words, times)
            for i in range(len(words) - 2):
                counts[tuple(words[i : i + 3])] += times
        machine.finish()
        for words in texts:
            assert machine.occurrences(words, 3) == [counts[tuple(words[i : i + 3])] for i in range(len(words) - 2)]


def without(units, gone):
    return [u for u, out in zip(units, gone, strict=True) if not out]


def earlier_strings(rows, length=50):
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for k in range(len(text) - length + 1):
            window = text[k : k + length]
            first[window] = min(first.get(window, i), i)
    found = []
    for (i, text), (doc_id, _) in zip(texts, rows, strict=True):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < i:
                gone[k : k + length] = True
        runs = int((gone[:-1] & ~np.r_[False, gone[:-2]][: len(text)]).sum()) if text else 0
        kept = bytes(without(text, gone[:-1]))
        found.append((doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return found


def recurring(rows, length=35):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    counts = Counter(tuple(w[k : k + length]) for _, w in texts for k in range(len(w) - length + 1))
    found = []
    for i, words in texts:
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - length + 1):
            if counts[tuple(words[k : k + length])] > 1:
                gone[k : k + length] = True
        found.append((i, len(words), int(gone.sum()), hashlib.sha256(b" ".join(without(words, gone))).hexdigest()))
    return found


def windows_of(kind, texts):
    """Anchor, document and place of every window, from its segments."""
    keys, document, start, end, first, last, raw = passages._segments(kind, texts)
    contents = [raw[a:b] for a, b in zip(first, last, strict=True)]
    found = []
    for key, i, a, b, content in zip(keys.tolist(), document.tolist(), start.tolist(), end.tolist(), contents, strict=True):
        units = content.split() if kind.units is passages.word_units else content
        assert len(units) == b - a
        found += [(i, a + k, key, units[k : k + kind.length]) for k in range(b - a - kind.length + 1)]
    return sorted(found)


@pytest.mark.parametrize(("units", "prepare", "length", "anchor"), [
    (passages.byte_units, bytes, 50, 20), (passages.word_units, automaton.one_blank, 35, 14),
])
def test_long_texts_are_hashed_in_pieces(monkeypatch, units, prepare, length, anchor):
    draw = random.Random(3)
    words = [bytes(draw.choices(b"abcdef", k=draw.choice([1, 3, 9, 700]))) for _ in range(40)]
    texts = [b" ".join(draw.choices(words, k=k)) for k in (0, 20, 34, 35, 36, 300, 900)] + [b"x" * 5000]
    kind = passages.Windows(units, prepare, length, anchor, per_document=False)
    whole = windows_of(kind, texts)
    assert len(whole) == sum(max(len(t.split() if length == 35 else t) - length + 1, 0) for t in texts)
    monkeypatch.setattr(passages, "HASHED_BYTES", 600)
    assert windows_of(kind, texts) == whole


def test_rows_sent_by_a_block_stay_bounded():
    for ranges in (1, 7, 512, 513, 8000, 300_000, 25_000_000):
        steps, parts = blocks.steps_to(ranges)
        assert parts <= blocks.FAN_OUT and parts**steps >= ranges and steps <= 3


@pytest.mark.parametrize(
    ("block_bytes", "frequent", "fan_out"), [(4 << 20, 1000, 512), (3000, 1000, 512), (3000, 2, 512), (3000, 1000, 3), (3000, 2, 7)]
)
def test_whole_tables(spark, monkeypatch, block_bytes, frequent, fan_out):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(blocks, "RANGE_BYTES", 2 * block_bytes)
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rows = [(i, t if len(t or "") < 10_000 else t[:5000]) for i, t in odd_rows()]
    assert ordered(suffix_array.remove_earlier_strings(table(spark, rows)).collect()) == ordered(earlier_strings(rows))
    assert ordered(automaton.remove_recurring_passages(table(spark, rows)).collect()) == ordered(recurring(rows))


def test_a_word_written_often_travels_once():
    kind = passages.Windows(passages.byte_units, bytes, 50, 20, per_document=True)
    keys, document, _, _, first, last, raw = passages._segments(kind, [b"the " * 3000])
    contents = [raw[a:b] for a, b in zip(first, last, strict=True)]
    travel, copies, repeats, of = passages._copies(contents, np.zeros(len(keys), int), document, per_document=True)
    assert travel.sum() == len(set(contents)) < 10 < repeats.sum() and not copies.any()
    assert [contents[i] for i in of] == contents


@pytest.mark.parametrize(("block_bytes", "frequent", "fan_out"), [(4 << 20, 1000, 512), (2000, 2, 3)])
def test_words_written_often(spark, monkeypatch, block_bytes, frequent, fan_out):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    draw = random.Random(4)
    often = [w * draw.randint(5, 60) for w in ("the ", "a ", "of it ", "x", "thing, ") for _ in range(12)]
    rows = [(i // 2 * 2 if i % 9 else i, "".join(draw.choices(often, k=draw.randint(1, 5)))) for i in range(60)]
    assert ordered(suffix_array.remove_earlier_strings(table(spark, rows)).collect()) == ordered(earlier_strings(rows))


def test_copies_known_to_their_blocks_are_spread(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        text = " ".join(map(str, range(100, 200)))
        packed, size = blocks.in_blocks(table(spark, [(i, text) for i in range(200)]))
        kind = passages.Windows(passages.byte_units, bytes, 50, 20, per_document=True)
        nothing = np.zeros(0, int)
        found = passages.compare_passages(packed, size, kind, lambda keys, ids, contents: (nothing, nothing, nothing))
        assert found.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_empty_tables(spark):
    assert suffix_array.remove_earlier_strings(table(spark, [])).count() == 0
    assert automaton.remove_recurring_passages(table(spark, [])).count() == 0
