"""Exact medians per group that do not hold a whole group in one task's memory.

Spark's exact ``median`` keeps every distinct value of a group in one buffer,
which fails once one group (one environment, one job) holds billions of
values. ``median_by`` finds the exact median in three steps:

1. equal values are counted together, so a group of mostly equal values is a
   handful of rows;
2. a mergeable quantile sketch (``percentile_approx``) gives, per group, two
   values whose ranks bracket the middle rank with a margin larger than the
   sketch's rank error, and one aggregate counts what lies below and between;
3. running counts over the distinct values inside the bracket find the middle
   one or two.

Should a bracket miss the middle ranks, step 3 runs over all distinct values of that
group, so the answer is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_by(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000, out: str = "median") -> DataFrame:
    """Exact median of non-NULL ``value`` per ``keys`` group (even count: mean of the two middle values)."""
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    margin = 3.0 / accuracy
    bounds = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", max(0.0, 0.5 - margin), accuracy).alias("_lo"),
        F.percentile_approx("_v", min(1.0, 0.5 + margin), accuracy).alias("_hi"),
    )
    counted = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).join(bounds, keys)
    within = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    k1, k2 = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    placed = counted.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        F.coalesce(F.sum(F.when(F.col("_v") < F.col("_lo"), F.col("_c"))), F.lit(0)).alias("_below"),
        F.coalesce(F.sum(F.when(within, F.col("_c"))), F.lit(0)).alias("_inside"),
    ).select(
        *keys, k1.alias("_k1"), k2.alias("_k2"), "_below",
        ((F.col("_below") < k1) & (F.col("_below") + F.col("_inside") >= k2)).alias("_hit"),
    )
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.when(F.col("_hit"), F.col("_below")).otherwise(0) + F.sum("_c").over(w)
    ranked = counted.join(placed, keys).filter(~F.col("_hit") | within).withColumn("_upto", upto)

    def at(rank: str):
        here = (F.col(rank) <= F.col("_upto")) & (F.col(rank) > F.col("_upto") - F.col("_c"))
        return F.max(F.when(here, F.col("_v")))

    return ranked.groupBy(*keys).agg(((at("_k1") + at("_k2")) / 2).alias(out))
