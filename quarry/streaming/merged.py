"""A keyed table that micro-batches add to and whose reading does not grow with their number.

A batch's rows are summaries that can be merged in any order and more than once without changing the result (such as a
minimum, or whether something was ever seen). So a batch only appends its own summaries, a repeated batch does no harm, and
reading merges what lies there. Every ``every`` batches all summaries are merged into one new base; from then on
readers open that base and the few batches after it::

    base/<n>/              everything of the batches before n * every
    batches/<n>/<batch>/   the batches from there on

Bases and batches that are no longer read stay for the storage's own clean-up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.files import is_complete, names_in


class MergedTable:
    """The table below ``root``. ``merge`` brings rows with equal keys together and keeps the columns of ``schema``."""

    def __init__(self, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], every: int = 16) -> None:
        self.root, self.schema, self.merge, self.every = root.rstrip("/"), schema, merge, every

    def folders(self, spark: SparkSession) -> list[str]:
        """The newest base and the finished batches after it."""
        bases = [int(n) for n in names_in(spark, f"{self.root}/base") if is_complete(spark, f"{self.root}/base/{n}")]
        newest = max(bases, default=0)
        groups = [n for n in names_in(spark, f"{self.root}/batches") if int(n) >= newest]
        found = [f"{self.root}/batches/{n}/{b}" for n in groups for b in names_in(spark, f"{self.root}/batches/{n}")]
        return [f"{self.root}/base/{newest}"] * bool(bases) + [f for f in found if is_complete(spark, f)]

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key."""
        folders = self.folders(spark)
        if not folders:
            return spark.createDataFrame([], self.schema)
        return self.merge(spark.read.schema(self.schema).parquet(*folders)).select(*self.schema.names)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, after merging all earlier ones if their group of batches is full."""
        spark, group = rows.sparkSession, batch_id // self.every
        if group and not is_complete(spark, f"{self.root}/base/{group}"):
            self.read(spark).write.mode("overwrite").parquet(f"{self.root}/base/{group}")
        self.merge(rows).select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/batches/{group}/{batch_id}")
