"""Removal of word passages that occur more than once anywhere in the corpus.

The passages that may recur are dealt into reference shards by the hash of an anchor inside them.
A shard's task builds suffix automata of its distinct passages and streams every passage through:
the state reached after each word tells how often the last words occur in the shard.  Spans of
words whose whole window occurs at least twice are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from winback.llm.blocks import in_blocks, in_order
from winback.llm.passages import Windows, compare_passages, covered_units, word_units
from winback.llm.texts import read_documents


class SuffixAutomaton:
    """All substrings of several word sequences, with how often each occurs."""

    def __init__(self) -> None:
        self.following: list[dict[bytes, int]] = [{}]
        self.shorter = [-1]  # state of the longest suffix that occurs elsewhere too
        self.length = [0]
        self.count = [0]

    def _state(self, length: int, following: dict[bytes, int], shorter: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.shorter.append(shorter)
        self.count.append(0)
        return len(self.length) - 1

    def _exact(self, before: int, word: bytes) -> int:
        """The state behind ``before`` for ``word`` that is just one word longer, split off if need be."""
        target = self.following[before][word]
        if self.length[target] == self.length[before] + 1:
            return target
        copy = self._state(self.length[before] + 1, dict(self.following[target]), self.shorter[target])
        self.shorter[target] = copy
        while before >= 0 and self.following[before].get(word) == target:
            self.following[before][word] = copy
            before = self.shorter[before]
        return copy

    def add(self, words: list[bytes], times: int) -> None:
        last = 0
        for word in words:
            if word in self.following[last]:
                last = self._exact(last, word)
            else:
                new = self._state(self.length[last] + 1, {}, 0)
                while last >= 0 and word not in self.following[last]:
                    self.following[last][word] = new
                    last = self.shorter[last]
                if last >= 0:
                    self.shorter[new] = self._exact(last, word)
                last = new
            self.count[last] += times

    def finish(self) -> None:
        """Add the counts of longer strings to those of their suffixes."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.count[self.shorter[state]] += self.count[state]

    def occurrences(self, words: list[bytes], length: int) -> list[int]:
        """How often each window of ``length`` words occurs; all of ``words`` must have been added."""
        state, found = 0, []
        for i, word in enumerate(words):
            state = self.following[state][word]
            while self.length[self.shorter[state]] >= length:
                state = self.shorter[state]
            if i >= length - 1:
                found.append(self.count[state])
        return found


def recurring_passages(length: int):
    """Judge of ``compare_passages``: spans of words whose windows occur at least twice."""

    def runs(windows: list[int]) -> list[tuple[int, int]]:
        edge = np.diff(np.r_[0, np.array(windows) > 1, 0])
        return [(a, b - 1 + length) for a, b in zip(np.flatnonzero(edge > 0).tolist(), np.flatnonzero(edge < 0).tolist(), strict=True)]

    def judge(keys: np.ndarray, ids: np.ndarray, contents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        groups: dict[int, dict[bytes, list[int]]] = {}
        for i, (key, content) in enumerate(zip(keys.tolist(), contents, strict=True)):
            groups.setdefault(key, {}).setdefault(content, []).append(i)
        spans = []
        for passages in groups.values():  # equal windows have equal keys
            automaton, split = SuffixAutomaton(), {c: c.split() for c in passages}
            for content, places in passages.items():
                automaton.add(split[content], len(places))
            automaton.finish()
            for content, places in passages.items():
                found = runs(automaton.occurrences(split[content], length))
                spans += [(i, a, b) for i in places for a, b in found]
        return tuple(np.array(spans, np.int64).reshape(-1, 3).T)

    return judge


def one_blank(text: bytes) -> bytes:
    """The words of a text, each followed by one blank."""
    words = text.split()
    return b" ".join([*words, b""])


def remove_recurring_passages(docs: DataFrame, length: int = 35, with_text: bool = False) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts anywhere else.

    Returns per document ``doc_id``, ``n_words``, ``n_removed`` and the SHA-256 of the kept words joined by
    one blank; ``with_text`` adds these as ``kept``.  Windows are judged on the input, and all copies go.
    A null text has no words; repeated rows are copies of each other; other columns are ignored.
    """
    blocks, size = in_blocks(docs)
    windows = Windows(word_units, one_blank, length, min(14, length), per_document=False)
    spans = compare_passages(blocks, size, windows, recurring_passages(length))

    def cut(block: pa.Table, found: pa.Table) -> pa.Table:
        ids, texts = in_order(block)
        split = [t.split() for t in texts]
        rows = []
        for number, words, gone in zip(ids, split, covered_units(found, list(map(len, split)), length), strict=True):
            kept = b" ".join([w for w, out in zip(words, gone.tolist(), strict=True) if not out] if gone.any() else words)
            rows.append((number, len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
        columns = list(zip(*rows, strict=True))[: 4 + with_text]
        return pa.table(dict(zip(names, columns, strict=True)), schema=pa.schema(list(zip(names, types, strict=True))))

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_text
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64()] * 3 + [pa.string()] * (1 + with_text)
    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, schema)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that recur."""
    return remove_recurring_passages(read_documents(spark, folder))
