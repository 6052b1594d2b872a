"""Distributed ranks, running sums, bins and percentiles against direct computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from winback.functions.ranking import exact_percentile, quantile_bin, ranked, ranked_within, running_sums


def test_rank_equals_sorted_position_for_any_partitioning(spark):
    rng = np.random.default_rng(1)
    vals = [(int(i), int(v)) for i, v in enumerate(rng.integers(0, 7, size=500))]
    df = spark.createDataFrame(vals, "id bigint, v bigint")
    want = {i: p + 1 for p, (i, _) in enumerate(sorted(vals, key=lambda t: (-t[1], t[0])))}
    for parts in (1, 3, 16):
        r, n = ranked(df.repartition(parts), [F.col("v").desc(), F.col("id").asc()], "rk", num_partitions=parts)
        assert n == 500
        assert {x.id: x.rk for x in r.collect()} == want


def test_running_sums(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "k bigint, x bigint")
    out, totals = running_sums(df, [F.col("k").asc()], {"c": F.col("x")}, num_partitions=5)
    got = {r.k: r.c for r in out.collect()}
    run = 0
    for i in range(100):
        run += i % 3
        assert got[i] == run
    assert totals["c"] == sum(i % 3 for i in range(100))


def test_a_large_group_is_not_gathered_to_be_ranked(spark):
    rows = spark.range(100).select((F.col("id") % 10 == 0).cast("int").alias("g"), "id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as when Spark can't tell that the groups are few
    try:
        placed = ranked_within(rows, ["g"], [F.col("id").asc()], "nth", "n")
        most = placed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert most < 50
    want = [(int(i % 10 == 0), i, i // 10 + 1 if i % 10 == 0 else i - i // 10, 10 if i % 10 == 0 else 90) for i in range(100)]
    assert sorted((r.g, r.id, r.nth, r.n) for r in placed.collect()) == sorted(want)


def test_quantile_bins_seven_rows(spark):
    df = spark.range(1, 8).select(quantile_bin(F.col("id"), 7, 5).alias("b"))
    assert [r.b for r in df.orderBy(F.monotonically_increasing_id()).collect()] == [1, 1, 2, 3, 4, 5, 5]
    one = spark.range(1, 2).select(quantile_bin(F.col("id"), 1, 5).alias("b"))
    assert one.collect()[0].b == 1


@pytest.mark.parametrize("p", [0.0, 0.25, 0.75, 0.9, 1.0])
def test_percentile_interpolates(spark, p):
    vals = [1.0, 2.0, 3.0, 10.0, 3.0, 7.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert exact_percentile(df, "x", p) == pytest.approx(float(np.percentile(vals, p * 100)))
    assert exact_percentile(df.where("x < 0"), "x", p) is None
