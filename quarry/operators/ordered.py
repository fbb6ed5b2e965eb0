"""Ordered operators: running "last value" and nearest-in-time matching.

A plain window partitioned by a key puts every row of that key into one task.
When one key can hold a large share of all rows (one never-ending run, one hot
entity, one very long sheet), that task becomes the job. ``carry_last`` splits
each key into buckets of an order column (hours of time, blocks of row
numbers), computes the running value inside each bucket in parallel, and fills
the gap at the start of a bucket from a small table holding one row per
(key, bucket). The result equals the single-window answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

_BKT, _REAL, _BLAST, _CARRY = "__bucket", "__real", "__bucket_last", "__carry"


def carry_last(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    bucket: Column | None = None,
    descending: bool = False,
    rising: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row within ``keys``.

    Rows are ordered by the ``order`` columns (which must be non-NULL and break
    all ties). With ``descending`` the scan runs the other way, giving the first
    non-NULL value at or after each row. ``bucket`` must be non-decreasing in the
    order (for example the hour of a timestamp); it bounds how many rows of one
    key a single task sorts. Without it, a key's rows are sorted together.
    Rows with a NULL key form a group of their own. ``rising`` says that the values
    never fall along the scan: a bucket's last one is then its largest, which is found without sorting.
    ``tasks`` is how many tasks share the buckets; by default Spark's number of shuffle partitions.
    """
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))

    base = df.withColumn(_BKT, bucket)
    order_key = F.struct(*[F.col(c) for c in order])
    extreme = F.min_by if descending else F.max_by
    last = F.max(value) if rising else extreme(F.col(value), F.when(F.col(value).isNotNull(), order_key))
    per_bucket = base.groupBy(*keys, _BKT).agg(last.alias(_BLAST))
    w_b = (
        Window.partitionBy(*keys)
        .orderBy(F.col(_BKT).desc() if descending else F.col(_BKT).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = per_bucket.withColumn(_CARRY, F.last(_BLAST, ignorenulls=True).over(w_b)).filter(F.col(_CARRY).isNotNull())
    # What a bucket starts with becomes its first row, so that the rows themselves are dealt once.
    rows = base.withColumn(_REAL, F.lit(True)).unionByName(
        carried.select(*keys, _BKT, _CARRY, F.lit(False).alias(_REAL)), allowMissingColumns=True)
    if tasks:
        rows = rows.repartition(tasks, *keys, _BKT)
    w_in = (
        Window.partitionBy(*keys, _BKT).orderBy(F.col(_REAL), *sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = F.last(F.coalesce(F.col(_CARRY), F.col(value)), ignorenulls=True).over(w_in)
    return rows.withColumn(out, found).filter(_REAL).drop(_BKT, _CARRY, _REAL)


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    on: str,
    right_value: str,
    out: str,
    bucket_seconds: int | None = 3600,
) -> DataFrame:
    """Attach to each left row the ``right_value`` of the right row nearest in time.

    Matching is within equal ``by`` keys and has no tolerance. When the previous
    and the next right row are equally far, the earlier one wins. A left row with
    no right row of its key gets NULL. NULL keys match each other.
    """
    side, rts, rval = "__side", "__rts", "__rval"
    prev_c, next_c = "__prev", "__next"
    lcols = left.columns
    l = left.select(*lcols, F.lit(1).alias(side), F.lit(None).cast("timestamp").alias(rts),
                    F.lit(None).cast("double").alias(rval))
    r = right.select(
        *[F.col(c) for c in by],
        F.col(on),
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols if c not in by and c != on],
        F.lit(0).alias(side),
        F.col(on).alias(rts),
        F.col(right_value).cast("double").alias(rval),
    ).select(*lcols, side, rts, rval)
    both = l.unionByName(r)
    packed = F.when(F.col(side) == 0, F.struct(F.col(rts).alias("t"), F.col(rval).alias("v")))
    both = both.withColumn("__pack", packed).withColumn("__tie", F.coalesce(F.col(rval), F.lit(0.0)))
    bucket = F.floor(F.unix_seconds(F.col(on)) / bucket_seconds) if bucket_seconds else None
    # Right rows sort before left rows at the same instant, so an exact hit is found
    # by the backward scan; the forward scan then only sees strictly later rows.
    both = carry_last(both, by, [on, side, "__tie"], "__pack", prev_c, bucket=bucket)
    both = carry_last(both, by, [on, side, "__tie"], "__pack", next_c, bucket=bucket, descending=True)
    dist_prev = F.unix_micros(F.col(on)) - F.unix_micros(F.col(f"{prev_c}.t"))
    dist_next = F.unix_micros(F.col(f"{next_c}.t")) - F.unix_micros(F.col(on))
    chosen = (
        F.when(F.col(prev_c).isNull(), F.col(f"{next_c}.v"))
        .when(F.col(next_c).isNull(), F.col(f"{prev_c}.v"))
        .when(dist_prev <= dist_next, F.col(f"{prev_c}.v"))
        .otherwise(F.col(f"{next_c}.v"))
    )
    return both.filter(F.col(side) == 1).withColumn(out, chosen).select(*lcols, out)


def running_sums(df: DataFrame, keys: list[str], order: list[Column], value: str | None = None) -> DataFrame:
    """Add ``rows_before``, and with a ``value`` column ``sum_before`` and ``sum_all``, of each row within ``keys``.

    Rows follow one another by ``order``, which must break all ties; without ``keys`` all rows are one group. ``keys`` must not
    be NULL. Rows are dealt over tasks by ranges of keys and order, and a small table with one row per group
    and range says what lies before it, so no task sorts a whole group.
    """
    first = [F.col(k) for k in keys]
    # Written out, as a repeated deal could draw other bounds.
    dealt = materialize(
        df.repartitionByRange(*first, *order).withColumn("_range", F.spark_partition_id()), "ordered-ranges")
    amount = F.col(value) if value else F.lit(0)
    ranges = dealt.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_sum"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        *keys, "_range",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(group).alias("sum_all"),
    )
    within = Window.partitionBy(*keys, "_range").orderBy(*order)
    inside = F.coalesce(F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (
        dealt.withColumn("_at", F.row_number().over(within) - 1)
        .withColumn("_inside", inside)
        .join(offsets, [*keys, "_range"])
        .withColumn("rows_before", F.col("_rows_before") + F.col("_at"))
        .withColumn("sum_before", F.col("_sum_before") + F.col("_inside"))
    )
    return placed.select(*df.columns, "rows_before", *(["sum_before", "sum_all"] if value else []))
