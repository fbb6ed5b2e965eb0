"""Exact ranks within groups of any size, none of which has to fit into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def _before(group: list[str]) -> Column:
    """Rows of a group in the buckets before this one."""
    w = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n").over(w), F.lit(0)).alias("before")


def rank_in_buckets(rows: DataFrame, bucket: Column, order: list[Column], group: str | None = None) -> DataFrame:
    """Add ``rank`` (gapless from 0 in each ``group``, or overall) and ``total`` (the group's rows).

    ``bucket`` is a number that never falls along ``order``. Each bucket is
    sorted by itself; a small table with one row per group and bucket says how many
    rows lie before it. The group must not be null.
    """
    keys = [group] if group else []
    rows = rows.withColumn("bucket", bucket)
    counts = rows.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys)).alias("total")
    offsets = materialize(counts.select(*keys, "bucket", _before(keys), total), "rank-offsets")
    within = Window.partitionBy(*keys, "bucket").orderBy(*order)
    return (
        rows.withColumn("at", F.row_number().over(within) - 1)
        .join(offsets, [*keys, "bucket"])
        .withColumn("rank", F.col("before") + F.col("at"))
        .drop("bucket", "at", "before")
    )


def shuffled_ranks(rows: DataFrame, group: str, key: list[Column], seed: int) -> DataFrame:
    """Add ``rank`` and ``total`` of each row in a random order of its ``group`` fixed by ``seed`` and ``key``.

    Rows with equal keys are interchangeable. A group's buckets grow in number with
    the session's shuffle partitions, so a group with a third of all rows is
    spread over all tasks.
    """
    n = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draw = F.xxhash64(F.lit(seed), *key)
    rows = rows.withColumn("draw", draw)
    bucket = F.floor((F.shiftright("draw", 32) + 2**31) * n / 2**32)
    ordered = [F.col("draw"), *key]
    return rank_in_buckets(rows, bucket, ordered, group).drop("draw")
