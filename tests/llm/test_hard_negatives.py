"""Mined negatives equal those of comparing every anchor with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from winback.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, low string, score string"


def slow_negatives(rows, is_anchor, positives=5, negatives=10):
    """All scores of an anchor, sorted."""
    kept = {}
    for i, vector, label, *_ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = tuple(math.floor(256 * float(np.float32(x))) for x in vector)
        kept[i] = min(kept.get(i, (label, whole)), (label, whole))
    found = set()
    for a, (label, vector) in kept.items():
        if is_anchor(a):
            scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in kept.items() if i != a)
            for p, positive, _ in [s for s in scores if s[2]][:positives]:
                near = [(-s, i) for s, i, same in scores if not same and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
                found |= {(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(near, 1)}
    return found


def made_up_rows(seed, n=700, width=6):
    """Clustered vectors with wrong labels, equal vectors, and rows that can't be scored."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(5, width))
    rows = []
    for i in range(n):
        vector = centres[i % 5] + draw.normal(scale=0.6, size=width)
        rows.append((i, (vector / np.linalg.norm(vector)).astype(float).tolist(), int(i % 5 if i % 7 else draw.integers(5))))
    rows += [(n + i, rows[3][1], i % 3) for i in range(60)]  # many equal vectors
    odd = [(None, rows[0][1], 1), (2000, None, 1), (2001, rows[0][1], None), (2002, [None] * width, 1), (2003, [math.nan] * width, 1),
           (2004, [math.inf] * width, 1), (2005, [1.0, 0.5], 2), (2006, [], 2), rows[10], (10, rows[20][1], 4), (40, rows[2][1], 0)]
    return [(*r, *"xyz") for r in rows + odd]


@pytest.mark.parametrize("seed,leaf,fan", [(1, 512, 12), (2, 20, 4), (3, 8, 3)])
def test_equal_to_all_pairs(spark, monkeypatch, seed, leaf, fan):
    monkeypatch.setattr(hn, "LEAF", leaf)
    monkeypatch.setattr(hn, "FAN", fan)
    monkeypatch.setattr(hn, "TOGETHER", 7)
    monkeypatch.setattr(hn, "BLOCK_QUERIES", 30)
    rows = made_up_rows(seed)
    random.Random(seed).shuffle(rows)
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == slow_negatives(rows, lambda i: i % 20 == 0)


def test_tree_leaves_out_far_subtrees():
    draw = np.random.default_rng(4)
    vectors = np.concatenate([c + draw.normal(scale=3, size=(900, 8)).round() for c in 400 * np.eye(8)])
    root, order = hn.build_tree(vectors)
    assert sorted(order.tolist()) == list(range(len(vectors))) and root.children
    search = hn.Search(vectors[:1], np.array([[150_000]]), np.array([[10**9]]), 3)
    assert 0 < search.meets(root, np.array([0])).sum() < len(root.children) / 2


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(none, F.col("vec_id") % 2 == 0).collect() == []
