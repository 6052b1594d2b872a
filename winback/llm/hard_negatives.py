"""Hard negatives for contrastive training: rows of another label that score almost like a true match.

All rows are dealt into blocks, and every block indexes its rows in a tree.  A node has a handful of split points; each
row goes to the subtree of the nearest one.  For every split point the node keeps the least and greatest
distance to the rows of each subtree.  A search asks for scores inside a window, which is a ring of distances around
the query.  By the triangle inequality, a subtree whose distances can't meet the ring is left out; rows in the remaining
leaves are scored exactly, so the result is that of comparing every query with every row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winback.llm.texts import kept_apart

#: a component is multiplied by this and rounded down, so that scores are whole numbers
SCALE = 256
#: components from here on are too large for exact scores
LARGEST = 1024
#: split points of a node, rows of a leaf, and queries that go through a tree together
FAN, LEAF, TOGETHER = 12, 512, 1024
#: most rows of a block, and most queries that meet it at once
BLOCK_ROWS, BLOCK_QUERIES = 200_000, 100_000
_NONE = -np.iinfo(np.int64).max
#: room for a row's place beside its score
_PLACES = 1 << 20
_FOUND = ("anchor_id", "window", "found_id", "score")


@dataclass
class Node:
    """A node of the tree, or a leaf if it has no split points; ``rows`` is its stretch of the sorted rows."""

    rows: slice
    points: np.ndarray | None = None
    nearest: np.ndarray | None = None  # [split point, subtree]: least distance to its rows
    farthest: np.ndarray | None = None
    norms: np.ndarray | None = None  # [subtree]: least and greatest squared length of its rows
    children: list[Node] = field(default_factory=list)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T), 0)


def _split_points(vectors: np.ndarray) -> np.ndarray:
    """Candidates spread over the rows, thinned to those farthest from each other."""
    candidates = vectors[np.linspace(0, len(vectors) - 1, 4 * FAN).astype(int)]
    apart = squared_distances(candidates, candidates)
    chosen = [0]
    while len(chosen) < FAN:
        far = apart[chosen].min(0)
        if not far.max():
            break
        chosen.append(int(far.argmax()))
    return candidates[chosen]


def build_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """The root, and the order of rows in which every subtree is one stretch."""
    order = np.arange(len(vectors))
    root = Node(slice(0, len(vectors)))
    stack = [root]
    while stack:
        node = stack.pop()
        mine = vectors[order[node.rows]]
        points = _split_points(mine) if len(mine) > LEAF else mine[:1]
        if len(points) < 2:  # few rows, or all alike
            continue
        distances = squared_distances(mine, points)
        home = distances.argmin(1)
        by_home = np.argsort(home, kind="stable")
        order[node.rows] = order[node.rows][by_home]
        cuts = np.searchsorted(home[by_home], np.arange(len(points) + 1))
        distances, norms = np.sqrt(distances[by_home]), (mine[by_home] ** 2).sum(1)
        starts = cuts[:-1]  # every split point is a row, so no subtree is empty
        node.points = points
        node.nearest, node.farthest = np.minimum.reduceat(distances, starts).T, np.maximum.reduceat(distances, starts).T
        node.norms = np.stack([np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)])
        first = node.rows.start
        node.children = [Node(slice(first + a, first + b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        stack += node.children
    return root, order


class Search:
    """The best rows of one tree inside each window of some queries."""

    def __init__(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, most: int):
        self.queries, self.low, self.high = queries, low.astype(float), high.astype(float)  # [query, window]
        self.norms = (queries**2).sum(1)
        self.best = np.full((*low.shape, most), _NONE)  # score and place in one number, largest first

    def meets(self, node: Node, active: np.ndarray) -> np.ndarray:
        """Which subtrees of ``node`` can hold a score that an active query still needs, as [query, subtree]."""
        distance = np.sqrt(squared_distances(self.queries[active], node.points))[:, :, None]
        least = np.maximum(np.maximum(distance - node.farthest, node.nearest - distance).max(1), 0)
        most = (distance + node.farthest).min(1)
        norms = self.norms[active, None]
        top = (norms + node.norms[1] - least**2) / 2 + 1  # one more than the best score, for rounding
        bottom = (norms + node.norms[0] - most**2) / 2 - 1
        low, high = self.low[active, None], self.high[active, None]
        return ((top[..., None] >= low) & (bottom[..., None] <= high)).any(2)

    def add(self, active: np.ndarray, scores: np.ndarray, allowed: np.ndarray, places: np.ndarray) -> None:
        """Take in the scores [query, row] of a leaf."""
        wanted = (scores >= self.low[active].min(1)[:, None]) & (scores <= self.high[active].max(1)[:, None]) & allowed
        query, row = np.nonzero(wanted)
        values = scores[query, row]
        coded = values.astype(np.int64) * _PLACES + (_PLACES - 1 - places[row])
        query = active[query]
        for window in range(self.low.shape[1]):
            inside = (values >= self.low[query, window]) & (values <= self.high[query, window])
            if not inside.any():
                continue
            some, old = np.unique(query[inside]), self.best.shape[2]
            who = np.concatenate([query[inside], np.repeat(some, old)])
            what = np.concatenate([coded[inside], self.best[some, window].ravel()])
            by_best = np.lexsort((-what, who))
            who, what = who[by_best], what[by_best]
            rank = np.arange(len(who)) - np.searchsorted(who, some)[np.searchsorted(some, who)]
            self.best[some, window] = what[rank < old].reshape(-1, old)
            last = self.best[some, window, -1]  # a worse score no longer counts
            self.low[some, window] = np.where(last == _NONE, self.low[some, window], np.maximum(self.low[some, window], last // _PLACES))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as the rows of a matrix; short ones end in zeros."""
    sizes = np.array(column.combine_chunks().value_lengths())
    found = np.zeros((len(sizes), width))
    found[np.arange(width) < sizes[:, None]] = column.combine_chunks().flatten().to_numpy()
    return found


def _search_block(rows: pa.Table, queries: pa.Table, same_label: bool, most: int) -> pa.Table:
    """``most`` best rows of a block in each window of every query, with an equal or another label."""
    if not rows.num_rows or not queries.num_rows:
        return pa.table({n: pa.array([], pa.int64()) for n in _FOUND})
    width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (rows, queries))
    ids, labels, vectors = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), width)
    # in order of ids; of rows that share one, the least label and vector counts
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    order = order[np.append(True, np.diff(ids[order]) != 0)]
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    root, placed = build_tree(vectors)
    sorted_vectors = vectors[placed]
    asked, asked_label = queries.column("vec_id").to_numpy(), queries.column("label").to_numpy()
    low, high = (np.array(queries.column(c).to_pylist(), np.int64) for c in ("low", "high"))
    query_vectors = _matrix(queries.column("vector"), width)
    found = []
    for start in range(0, len(asked), TOGETHER):
        part = slice(start, start + TOGETHER)
        search = Search(query_vectors[part], low[part], high[part], most)
        stack = [(root, np.arange(len(search.queries)))]
        while stack:
            node, active = stack.pop()
            if node.children:
                meets = search.meets(node, active).T
                stack += [(child, active[m]) for child, m in zip(node.children, meets, strict=True) if m.any()]
                continue
            for first in range(node.rows.start, node.rows.stop, LEAF * 4):  # rows that are all alike may fill a large leaf
                mine = slice(first, min(first + LEAF * 4, node.rows.stop))
                places = placed[mine]
                equal = asked_label[part][active, None] == labels[places]
                allowed = (equal if same_label else ~equal) & (asked[part][active, None] != ids[places])
                search.add(active, search.queries[active] @ sorted_vectors[mine].T, allowed, places)
        query, window, rank = np.nonzero(search.best != _NONE)
        coded = search.best[query, window, rank]
        found.append((asked[part][query], window, ids[_PLACES - 1 - coded % _PLACES], coded // _PLACES))
    return pa.table({n: pa.array(np.concatenate(c), pa.int64()) for n, c in zip(_FOUND, zip(*found, strict=True), strict=True)})


def best_in_windows(rows: DataFrame, queries: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` highest scores in each window of every query: ``anchor_id``, ``window``, ``found_id``, ``score``, ``rank``.

    ``rows`` and ``queries`` have ``vec_id``, ``label`` and ``vector``; queries also have the bounds of their windows, as
    arrays ``low`` and ``high`` of one length.  Equal scores go by the smaller id; a query never finds itself.
    """
    n, asked = rows.count(), queries.count()
    tasks = min(2 * rows.sparkSession.sparkContext.defaultParallelism, n // LEAF)
    blocks, parts = max(n // BLOCK_ROWS, tasks, 0) + 1, asked // BLOCK_QUERIES + 1
    key = ["block", "part"]
    placed = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    sent = queries.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
    )

    def search(mine: pa.Table, asking: pa.Table) -> pa.Table:
        return _search_block(mine, asking, same_label, most)

    found = placed.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(search, ", ".join(f"{n} long" for n in _FOUND))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """For each anchor and each of its best matches of the same label, rows of other labels that score a bit less.

    ``rows`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``.  The score of two rows is the inner product
    of their vectors in whole numbers.  A negative scores between ``least_percent`` and ``most_percent`` of the positive.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a complete finite vector take no part, nor do those with a component of 1024 or more.
    Short vectors count as ending in zeros.  Of rows that share an id, the one with the least label and vector counts.  Other columns
    are ignored.  An anchor without a match, or a match without a negative, has no rows; nor has an empty table.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    vectors = kept_apart(rows.where(complete).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("asks")
    ))
    anchors = vectors.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    vectors = vectors.drop("asks")
    anywhere = anchors.select("*", *(F.array(F.lit(x).cast("long")).alias(c) for c, x in (("low", -(1 << 42)), ("high", 1 << 42))))
    matches = kept_apart(best_in_windows(vectors, anywhere, True, positives))

    score = F.col("score")
    windows = matches.select(
        "anchor_id", F.struct("rank", F.ceil(score * least_percent / 100).alias("low"), F.floor(score * most_percent / 100).alias("high")).alias("w")
    ).groupBy("anchor_id").agg(F.sort_array(F.collect_list("w")).alias("w"))  # at most one per positive
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(positives) - F.size("w"))
    queries = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).select(
        "vec_id", "label", "vector", F.concat("w.low", F.transform(missing, lambda _: F.lit(1).cast("long"))).alias("low"),
        F.concat("w.high", missing).alias("high"),  # a window from 1 to 0 is empty
    )
    found = best_in_windows(vectors, kept_apart(queries), False, negatives)
    match = matches.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("found_id").alias("positive_id"), score.alias("positive_score"))
    return found.join(match, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
