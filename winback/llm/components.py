"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.llm.texts import kept_apart


def _centred(edges: DataFrame) -> DataFrame:
    """Least neighbour of every node, itself included."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.where("b > a").join(_centred(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = _centred(edges)
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every linked node but the roots.

    ``links`` has two columns of comparable values; a link of a node with itself is ignored.
    Large-star and small-star turns alternate until nothing changes.  Each turn is a minimum
    with map-side combining and a join, so a node with very many links needs no task of its own.
    """
    first, second = links.columns
    edges = kept_apart(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a <> b").distinct()
    )
    before = None
    while True:
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = kept_apart(_small_star(_large_star(edges).distinct()).distinct())
