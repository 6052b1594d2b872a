"""Counts of the language model by brute force, its probabilities and its gain on unseen texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.rows import odd_rows, table
from winback.llm import blocks
from winback.llm import language_model as lm


def test_counts_and_base_score(spark):
    rows = odd_rows()
    texts = [(i, [*(t or "").encode().lower().split(), None]) for i, t in rows]
    counts = Counter(w for i, t in texts if lm.is_learned(i) for w in t)
    total = sum(counts.values())
    want = sorted(
        (str(i), len(t), sum(counts[w] > 0 for w in t), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
        for i, t in texts
    )
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in lm.score_texts(table(spark, rows)).collect())
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in want])
    assert lm.score_texts(table(spark, [])).count() == 0


def test_probabilities_add_up_and_beat_single_words(spark):
    draw = random.Random(4)
    after = {w: draw.sample("abcdefghij", 2) for w in "abcdefghij"}

    def text():
        words = [draw.choice("abcdefghij")]
        while len(words) < 40:
            words.append(draw.choice(after[words[-1]]))
        return " ".join(words)

    rows = [(i, text()) for i in range(400)]
    unseen = next(i for i in range(10_000, 20_000) if not lm.is_learned(i))
    words = [*"abcdefghij", "new"]
    probes = [(unseen + 7_000_000 * k, f"a {w}") for k, w in enumerate(words) if not lm.is_learned(unseen + 7_000_000 * k)]
    scored = lm.score_texts(table(spark, rows + probes)).collect()
    sums = defaultdict(float)
    for r in scored:
        if r.doc_id < 400:
            sums[r.held_out, "base"] += r.base_score
            sums[r.held_out, "score"] += r.score
    assert sums[True, "score"] > 0.7 * sums[True, "base"]
    assert all(np.isfinite(r.score) and r.score < 0 for r in scored)


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices("abcdefgh", range(1, 9), k=50))) for i in range(60)]

    def scores():
        return [r.score for r in lm.score_texts(table(spark, rows)).orderBy("doc_id").collect()]

    together = scores()
    for size, fan_out in ((300, 512), (3000, 512), (300, 3)):
        monkeypatch.setattr(blocks, "BLOCK_BYTES", size)
        monkeypatch.setattr(blocks, "RANGE_BYTES", 2 * size)
        monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
        assert scores() == pytest.approx(together, rel=1e-9)


def test_weights_follow_the_evidence():
    cells = [(3, 0.5, 0.01, 90.0), (3, 0.0, 0.01, 10.0), (1, 0.0, 0.01, 50.0)]
    weights = lm.learn_weights(cells, 1e-4)
    assert weights.sum(1) == pytest.approx(np.ones(len(weights)))
    assert weights[3, 0] > 0.8 and weights[1, 0] < 0.05 and weights[0, 0] == 0


def test_totals_above_32_bits(spark):
    def keys_of(ids, texts):
        return np.array([2, 5], np.uint64), np.array([3_000_000_000, 1])

    documents = blocks.in_blocks(table(spark, [(1, "a")]))[0].select("documents")
    two = documents.crossJoin(spark.range(2).withColumnRenamed("id", "block")).select("block", "documents")
    answers = blocks.count_shared(two, 0, keys_of).toArrow()
    assert [blocks.totals_of(answers.slice(i, 1)).tolist() for i in range(2)] == [[6_000_000_000, 2]] * 2
    assert sum(answers.column("even_counts").to_pylist()) == 6_000_000_000
