"""Probability of texts under a word-pair model with deleted interpolation.

The probability of a word after another mixes three estimates: how often it followed that word, how
often it occurs at all, and an even share for every word, one unseen word included.  How much each
counts depends on how often the earlier word was seen.  These weights are learned by
expectation-maximisation on counts from which the predicted word itself has been deleted, so that
every estimate is judged on a word that it has not seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.blocks import count_shared, in_blocks, in_order, pack_numbers, totals_of, unpack_numbers
from winback.llm.passages import scramble, word_units
from winback.llm.texts import kept_apart, read_documents

#: contexts are told apart by the power of two below their count
BUCKETS = 40
#: steps per power of two in which estimates are gathered for learning the weights
_STEPS = 4
_END = b"\n"  # can't be a word


def is_learned(doc_id: int | None) -> bool:
    """Whether the model learns from a document: six in seven, by the checksum of the id."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 7 != 2


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys (even), pair keys (odd) and document of every token; each text ends with an end token.

    Pairs are told apart by 56 bits, which takes a byte less to move for each.
    """
    lines = [b" ".join([*t.lower().split(), _END, b""]) for t in texts]
    values, first, _ = word_units(lines)
    cuts = np.searchsorted(first, np.cumsum([0, *map(len, lines)]))
    before = np.roll(values, 1)  # a text's first word follows an end
    before[cuts[:-1]] = values[-1]
    pairs = scramble(before * np.uint64(0x9E3779B97F4A7C15) + values)
    one = np.uint64(1)
    return values & ~one, pairs & ~np.uint64(0xFF) | one, np.repeat(np.arange(len(texts)), np.diff(cuts))


def _distinct_keys(ids: list, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, pairs, document = _tokens(texts)
    learned = np.array([is_learned(i) for i in ids])[document]
    keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return keys, np.bincount(place, np.tile(learned, 2), len(keys)).astype(np.int64)


def _count_tokens(table: pa.Table, answers: pa.Table) -> pa.Table:
    """One row for a block: its ids, their numbers of tokens, and the corpus counts of every token's word, then pair."""
    ids, texts = in_order(table)
    words, pairs, document = _tokens(texts)
    _, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return pa.table({
        "ids": pa.array([ids], pa.list_(pa.int64())),
        "tokens": pa.array([np.bincount(document, minlength=len(ids))], pa.list_(pa.int64())),
        "counts": pa.array([pack_numbers(totals_of(answers)[place])], pa.binary()),
        **{name: pa.array([sum(answers.column(name).to_pylist())], pa.int64()) for name in ("even_keys", "even_counts")},
    })


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids of each block, and for every token its document and the corpus counts of its word, context and pair."""
    for batch in batches:
        for ids, tokens, counts in zip(*(batch.column(i) for i in range(3)), strict=True):
            ids, document = ids.as_py(), np.repeat(np.arange(len(tokens)), tokens.as_py())
            word, pair = unpack_numbers(counts.as_py()).astype(np.int64).reshape(2, -1)
            context = np.roll(word, 1)
            start = np.flatnonzero(np.r_[True, document[1:] != document[:-1]])
            context[start] = word[-1]  # the count of ends
            yield ids, document, word, context, pair


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, then one bucket for each power of two."""
    return np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1)


def learn_weights(cells: list[tuple[int, float, float, float]], even_share: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, even) of each bucket by expectation-maximisation.

    ``cells`` holds bucket, pair estimate, word estimate and how many predictions had them.  Buckets
    without any take the weights that fit all predictions together.
    """
    bucket, pair, word, count = (np.array(x, float) for x in zip(*cells, strict=True)) if cells else [np.zeros(0)] * 4
    estimates = np.c_[pair, word, np.full(len(pair), even_share)]

    def fit(weights: np.ndarray, group: np.ndarray) -> np.ndarray:
        for _ in range(rounds):
            share = estimates * weights[group]
            share *= (count / share.sum(1))[:, None]
            sums = np.stack([np.bincount(group, share[:, i], len(weights)) for i in range(3)], 1) + 1e-3
            weights = sums / sums.sum(1, keepdims=True)
        return weights

    overall = fit(np.full((1, 3), 1 / 3), np.zeros(len(pair), int))
    weights = fit(np.repeat(overall, BUCKETS, 0), bucket.astype(int))
    seen = np.bincount(bucket.astype(int), count, BUCKETS) > 0
    weights = np.where(seen[:, None], weights, overall)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]  # nothing ever followed an unseen context
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text, learned from the documents that ``is_learned`` names.

    Returns ``doc_id``, ``held_out`` (not learned from), ``n_tokens`` (words and one end), ``n_known`` (seen in
    learning), ``train_tokens``, ``base_score`` (single words with one added to each count) and ``score``.
    A null text is only an end; repeated rows count each time; a null id is learned from; other
    columns of ``docs`` are ignored.
    """
    blocks, size = in_blocks(docs)
    answers = count_shared(blocks, size, _distinct_keys)
    # kept, as the weights and the scores both need every token's counts
    counted = kept_apart(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _count_tokens, "ids array<long>, tokens array<long>, counts binary, even_keys long, even_counts long"
    ))
    found = counted.agg(F.sum("even_keys"), F.sum("even_counts")).first()
    distinct, total = found[0] or 0, found[1] or 0
    even_share = 1 / (distinct + 1)
    counted = counted.select("ids", "tokens", "counts")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, document, word, context, pair in _counts(batches):
            learned = np.array([is_learned(i) for i in ids])[document]
            word, context, pair = word[learned] - 1, context[learned] - 1, pair[learned] - 1  # less the word itself
            with np.errstate(divide="ignore", invalid="ignore"):
                steps = [
                    np.where(x > 0, np.round(np.log2(x / np.maximum(of, 1)) * _STEPS), 1).astype(np.int64)
                    for x, of in ((pair, context), (word, np.full(len(word), total - 1)))
                ]
            cells, counts = np.unique(np.c_[_bucket(context), *steps], axis=0, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "bucket": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": counts.astype(np.int64),
            })

    cells = (
        counted.mapInArrow(gather, "bucket long, pair long, word long, n long")
        .groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()  # bounded by the steps between 1 and 1 / total
    )

    def estimate(step: int) -> float:
        return 0.0 if step > 0 else 2.0 ** (step / _STEPS)

    weights = learn_weights([(b, estimate(p), estimate(w), n) for b, p, w, n in cells], even_share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, document, word, context, pair in _counts(batches):
            weight = weights[_bucket(context)]
            mixed = weight[:, 0] * pair / np.maximum(context, 1) + weight[:, 1] * word / max(total, 1) + weight[:, 2] * even_share
            n = len(ids)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "held_out": [not is_learned(i) for i in ids],
                "n_tokens": np.bincount(document, minlength=n), "n_known": np.bincount(document, word > 0, n).astype(np.int64),
                "train_tokens": np.full(n, total),
                "base_score": np.bincount(document, np.log10((word + 1) / (total + distinct + 1)), n),
                "score": np.bincount(document, np.log10(mixed), n),
            })

    return counted.mapInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(read_documents(spark, folder))
