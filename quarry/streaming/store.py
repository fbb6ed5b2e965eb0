"""An exactly-once store for micro-batch outputs on plain Parquet.

``foreachBatch`` may run a batch again after a failure, with the same batch
id and the same rows. Each batch therefore writes its output to its own
``batch_id=<n>`` folder with overwrite (a rerun replaces a partial attempt)
and then appends the id to a commit log. Readers see only committed batches.
Tables whose rows are replaced by later batches (one row per key, recomputed
when the key changes) are read merge-on-read: for each key, the rows of the
newest committed batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


class BatchStore:
    """Per-batch output folders under ``root`` plus a commit log."""

    def __init__(self, root: str, schema: T.StructType, bucket: str | None = None):
        """``bucket`` names an integer column of ``schema`` to partition each batch by.

        ``read`` opens only the buckets it is asked for instead of all history.
        """
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket = bucket

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def write(self, df: DataFrame, batch_id: int, dealt: bool = False) -> None:
        """Write one batch's rows, replacing whatever an earlier attempt of this batch left.

        ``dealt`` says that the rows of a bucket lie in few tasks already.
        """
        rows = df.select(*self.schema.fieldNames())
        if self.bucket and not dealt:
            # One file per bucket instead of one per task and bucket; a large bucket is split over several tasks.
            rows = rows.hint("rebalance", self.bucket)
        writer = rows.write.mode("overwrite")
        if self.bucket:
            writer = writer.partitionBy(self.bucket)
        writer.parquet(f"{self.data_path}/batch_id={batch_id}")

    def commit(self, spark: SparkSession, batch_id: int) -> None:
        spark.createDataFrame([(batch_id,)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.commits_path)

    def committed(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path).distinct()
        except AnalysisException:
            return None

    def is_empty(self, spark: SparkSession, before: int) -> bool:
        """Whether no batch before ``before`` was committed."""
        done = self.committed(spark)
        return done is None or done.filter(F.col("batch_id") < before).isEmpty()

    def read(self, spark: SparkSession, before: int | None = None, include: int | None = None,
             like: DataFrame | None = None) -> DataFrame:
        """Rows of committed batches (those before ``before`` if given), plus batch ``include``.

        With ``like``, only the buckets that its rows fall into are read.
        """
        fields = [f for f in self.schema.fields if f.name != self.bucket]
        if self.bucket:
            fields.append(self.schema[self.bucket])
        full = T.StructType([*fields, T.StructField("batch_id", T.LongType())])
        try:
            rows = spark.read.schema(full).option("basePath", self.data_path).parquet(self.data_path)
        except AnalysisException:
            return spark.createDataFrame([], full)
        if like is not None:
            rows = rows.filter(F.col(self.bucket).isin([r[0] for r in like.select(self.bucket).distinct().collect()]))
        done = self.committed(spark)
        ids = done if done is not None else spark.createDataFrame([], COMMIT_SCHEMA)
        if before is not None:
            ids = ids.filter(F.col("batch_id") < before)
        if include is not None:
            ids = ids.unionByName(spark.createDataFrame([(include,)], COMMIT_SCHEMA))
        # Sent to all tasks: a join dealt by batch would put a whole batch into one of them.
        return rows.join(F.broadcast(ids.distinct()), "batch_id", "left_semi")

    def latest_by(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """Merge-on-read: for each key, the rows of the newest committed batch that wrote it."""
        rows = self.read(spark)
        newest = rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(F.max("batch_id").alias("_newest"))
        cond = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys] + [F.col("batch_id") == F.col("_newest")]
        return rows.join(newest, cond, "left_semi").select(*self.schema.fieldNames())
