"""Storage helpers: tables in buckets, spreading of small scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from polarity.session import bucket_count, bucketed, spread_small_scan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_steps_by_the_key_of_buckets_need_no_shuffle(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("v"))
    kept = bucketed(df, "numbers", "k", 3)
    other = bucketed(kept.groupBy("k").agg(F.sum("v").alias("v")), "sums", "k", 3)
    assert "Exchange" not in _plan(kept.groupBy("k", "v").count()) and "Exchange" not in _plan(kept.join(other.hint("merge"), "k"))
    assert sorted(r["k"] for r in other.collect()) == sorted(str(i) for i in range(500))


def test_buckets_follow_the_size(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [bucket_count(spark, size, 10) for size in (0, 10 * cores + 1, 10 ** 9)] == [cores, cores + 1, 100_000]


def test_small_scans_are_spread_and_large_ones_kept(spark):
    cores = spark.sparkContext.defaultParallelism
    small = spark.range(100).coalesce(1).select(F.col("id").cast("string").alias("path"))
    spread = spread_small_scan(small, "path")
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r["path"] for r in spread.collect()) == sorted(str(i) for i in range(100))
    large = spark.range(0, 100, 1, cores).select(F.col("id").cast("string").alias("path"))
    assert spread_small_scan(large, "path") is large
