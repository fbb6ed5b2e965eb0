"""Type-2 slowly changing dimensions.

A dimension holds one row per version of a natural key: a surrogate key, the
tracked attributes and timestamps of the row that opened the version, an
``effective_date``, an ``end_date`` (NULL while open) and ``is_current``
('Y' or 'N').

Applying a feed day by day is expressed as one windowed pass: each key's rows
are reduced to the latest row per day (a map-side-combined aggregate), and a
version opens on each day whose tracked values differ, null-safely, from the
previous day's. Because "not different" is an equivalence, comparing with the
previous day's row is the same as comparing with the current version. The
window is per key and holds at most one row per calendar day, so no key can
overload one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import surrogate_key


@dataclass(frozen=True)
class DimensionSpec:
    """What makes a dimension: its key, surrogate key name and tracked columns."""

    key: str
    sk: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ("created_at", "updated_at")
    updated_col: str = "updated_at"

    @property
    def attributes(self) -> list[str]:
        return [*self.tracked, *[c for c in self.carried if c not in self.tracked]]

    @property
    def columns(self) -> list[str]:
        return [self.sk, self.key, *self.tracked, "effective_date", "end_date", "is_current", *self.carried]


CUSTOMER_DIMENSION = DimensionSpec(
    key="customer_id",
    sk="customer_sk",
    tracked=("first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code", "status"),
)
PRODUCT_DIMENSION = DimensionSpec(
    key="product_id",
    sk="product_sk",
    tracked=("name", "category", "price", "cost", "supplier", "status"),
)


def version_key(spec: DimensionSpec, effective_date: Column | str = "effective_date") -> Column:
    """Surrogate key of a version: a hash of the natural key and its effective date."""
    eff = F.col(effective_date) if isinstance(effective_date, str) else effective_date
    return surrogate_key(F.col(spec.key), F.date_format(eff, "yyyy-MM-dd"))


def latest_rows(df: DataFrame, spec: DimensionSpec, by: list[str] | None = None,
                order_cols: tuple[str, ...] | None = None) -> DataFrame:
    """Each key's latest row: greatest ``updated_at``, ties broken by greatest tracked values.

    Rows with NULL ``updated_at`` are ignored. ``by`` adds grouping columns (such
    as a day). The reduction is an aggregate, so Spark combines map-side before
    shuffling and a hot key never travels whole.
    """
    groups = [spec.key, *(by or [])]
    keep = [c for c in df.columns if c not in groups]
    ordered = order_cols if order_cols is not None else (spec.updated_col, *spec.tracked)
    rest = [c for c in keep if c not in ordered]
    packed = F.struct(*[F.col(c) for c in (*ordered, *rest)])
    return (
        df.filter(F.col(spec.updated_col).isNotNull())
        .groupBy(*groups)
        .agg(F.max(packed).alias("_row"))
        .select(*groups, *[F.col(f"_row.{c}").alias(c) for c in keep])
    )


def daily_latest(feed: DataFrame, spec: DimensionSpec, after=None) -> DataFrame:
    """Each key's latest row per UTC day of ``updated_at``, as the day's batch row.

    ``after`` (a date) skips days already applied.
    """
    rows = feed.select(spec.key, *spec.attributes).withColumn("batch_date", F.to_date(spec.updated_col))
    if after is not None:
        rows = rows.filter(F.col("batch_date") > F.lit(after).cast("date"))
    return latest_rows(rows, spec, by=["batch_date"])


def _changed(spec: DimensionSpec, prev: str) -> Column:
    """True where a row's tracked values differ null-safely from the struct ``prev``."""
    same = F.lit(True)
    for c in spec.tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"{prev}.{c}"))
    return F.col(prev).isNull() | ~same


def build_history(feed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The whole dimension from a feed, as if applied in daily batches in date order."""
    return apply_batches(None, feed, spec)


def apply_batches(dim: DataFrame | None, feed: DataFrame, spec: DimensionSpec, after=None) -> DataFrame:
    """Apply every daily batch of ``feed`` after ``after`` to ``dim`` and return the new dimension.

    Each batch has ``as_of`` equal to its date. A key without versions opens
    one; a key whose latest row of the day differs in a tracked column closes
    its current version (``end_date = as_of``) and opens a new one; otherwise
    nothing changes. Keys absent from the feed stay as they are. Applying a day
    that is already in ``dim`` (``after`` not before it) changes nothing.
    """
    if dim is not None and after is None:
        after = applied_through(dim)
    batches = daily_latest(feed, spec, after=after)
    tracked_struct = F.struct(*[F.col(c) for c in spec.tracked])
    if dim is None:
        candidates = batches.select(spec.key, "batch_date", *spec.attributes, F.lit(False).alias("_existing"))
    else:
        current = dim.filter(F.col("is_current") == "Y")
        seeds = current.select(
            spec.key,
            F.col("effective_date").alias("batch_date"),
            *spec.attributes,
            F.lit(True).alias("_existing"),
        )
        candidates = batches.select(spec.key, "batch_date", *spec.attributes, F.lit(False).alias("_existing"))
        candidates = seeds.unionByName(candidates)

    w = Window.partitionBy(spec.key).orderBy("batch_date", F.col("_existing").desc())
    flagged = candidates.withColumn("_prev", F.lag(tracked_struct).over(w)).withColumn(
        "_opens", F.col("_existing") | _changed(spec, "_prev")
    )
    versions = flagged.filter("_opens").drop("_prev", "_opens")
    wv = Window.partitionBy(spec.key).orderBy("batch_date")
    versions = versions.withColumn("end_date", F.lead("batch_date").over(wv))
    new_versions = versions.filter(~F.col("_existing")).select(
        version_key(spec, "batch_date").alias(spec.sk),
        spec.key,
        *spec.tracked,
        F.col("batch_date").alias("effective_date"),
        F.col("end_date"),
        F.when(F.col("end_date").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("is_current"),
        *[c for c in spec.carried if c not in spec.tracked],
    )
    if dim is None:
        return new_versions

    # Existing current versions that a later batch closed.
    closings = versions.filter(F.col("_existing") & F.col("end_date").isNotNull()).select(
        spec.key, F.col("end_date").alias("_closed_on")
    )
    current = dim.filter(F.col("is_current") == "Y")
    history = dim.filter(F.col("is_current") != "Y")
    updated_current = current.join(closings, spec.key, "left").select(
        *[
            F.when(F.col("_closed_on").isNotNull(), F.col("_closed_on")).otherwise(F.col("end_date")).alias(c)
            if c == "end_date"
            else F.when(F.col("_closed_on").isNotNull(), F.lit("N")).otherwise(F.col("is_current")).alias(c)
            if c == "is_current"
            else F.col(c)
            for c in spec.columns
        ]
    )
    return history.select(*spec.columns).unionByName(updated_current).unionByName(new_versions.select(*spec.columns))


def applied_through(dim: DataFrame):
    """The last batch date already reflected in a dimension (latest opening or closing)."""
    row = dim.agg(F.greatest(F.max("effective_date"), F.max("end_date")).alias("d")).first()
    return row["d"] if row is not None else None


def initial_load(staged: DataFrame, spec: DimensionSpec, as_of) -> DataFrame:
    """First load of a dimension: every staged row opens a version at ``as_of``."""
    as_of_col = F.lit(as_of).cast("date")
    return staged.select(
        version_key(spec, as_of_col).alias(spec.sk),
        spec.key,
        *spec.tracked,
        as_of_col.alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit("Y").alias("is_current"),
        *[c for c in spec.carried if c not in spec.tracked],
    )


def changed_rows(source: DataFrame, current: DataFrame, spec: DimensionSpec, null_safe: bool = False) -> DataFrame:
    """Source rows whose current version is older or differs in a tracked column.

    The default is the warehouse's SQL rule: a later ``updated_at`` or a plain
    inequality (a change to or from NULL is not a change). ``null_safe`` uses a
    null-safe comparison of the tracked columns instead.
    """
    s, e = source.alias("s"), current.alias("e")
    cond = F.col(f"s.{spec.updated_col}") > F.col(f"e.{spec.updated_col}")
    for c in spec.tracked:
        diff = ~F.col(f"s.{c}").eqNullSafe(F.col(f"e.{c}")) if null_safe else F.col(f"s.{c}") != F.col(f"e.{c}")
        cond = cond | diff
    return (
        s.join(e, F.col(f"s.{spec.key}") == F.col(f"e.{spec.key}"), "inner")
        .filter(F.coalesce(cond, F.lit(False)))
        .select(*[F.col(f"s.{c}").alias(c) for c in source.columns],
                *[F.col(f"e.{c}").alias(f"_cur_{c}") for c in current.columns])
    )


def change_set(source: DataFrame, current: DataFrame, spec: DimensionSpec, as_of, null_safe: bool = False) -> DataFrame:
    """The rows one load adds: expired current versions, changed versions and new keys.

    ``current`` holds the dimension's current versions; ``source`` one row per
    key. The result is the union of the closed versions (old key and values,
    ``end_date = as_of``, 'N'), the new versions of changed keys and first
    versions of keys without a current version (``effective_date = as_of``).
    """
    as_of_col = (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("date")
    changed = changed_rows(source, current, spec, null_safe=null_safe)
    out_cols = [spec.sk, spec.key, *spec.tracked, "effective_date", "end_date", "is_current", *spec.carried]
    expired = changed.select(
        *[
            (as_of_col if c == "end_date" else F.lit("N") if c == "is_current" else F.col(f"_cur_{c}")).alias(c)
            for c in out_cols
        ]
    )

    def opened(df: DataFrame) -> DataFrame:
        return df.select(
            version_key(spec, as_of_col).alias(spec.sk),
            spec.key,
            *spec.tracked,
            as_of_col.alias("effective_date"),
            F.lit(None).cast("date").alias("end_date"),
            F.lit("Y").alias("is_current"),
            *spec.carried,
        )

    new_keys = source.join(current.select(spec.key), spec.key, "left_anti")
    return expired.unionByName(opened(changed)).unionByName(opened(new_keys))


def current_rows(dim: DataFrame, keys: list[str] | None = None, key_col: str | None = None,
                 limit: int | None = None) -> DataFrame:
    """Current versions, optionally for given natural keys or only the first ``limit`` rows."""
    out = dim.filter(F.col("is_current") == "Y")
    if keys:
        out = out.filter(F.col(key_col).isin(list(keys)))
    if limit is not None:
        out = out.limit(limit)
    return out


def key_history(dim: DataFrame, spec: DimensionSpec, keys: list[str] | None = None) -> DataFrame:
    """All versions of the given keys (all keys if none), numbered from the oldest, newest first."""
    out = dim if not keys else dim.filter(F.col(spec.key).isin(list(keys)))
    w = Window.partitionBy(spec.key).orderBy("effective_date")
    return (
        out.withColumn("version_no", F.row_number().over(w).cast("int"))
        .select(spec.key, "version_no", *spec.tracked, "effective_date", "end_date", "is_current")
        .orderBy(spec.key, F.col("effective_date").desc())
    )


def change_audit(dim: DataFrame) -> DataFrame:
    """Per day with a change: versions opened, versions closed, and keys that got their first version.

    A version closes on the day its key's next one opens, so an opened version that closed none is a key's first.
    """
    opened = F.struct(F.col("effective_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(F.col("end_date").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    days = dim.select(F.inline(F.array(opened, closed))).filter("day IS NOT NULL")
    return days.groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")).withColumn(
        "new_keys", F.col("opened") - F.col("closed"))
