"""A versioned Parquet table: each write goes to a new version folder and is published last.

Layout under ``root``::

    v=00000001/ ...          one folder per version (optionally partitioned)
    _commits/                 append-only log: version, applied_through, rows, source_rows

A version becomes visible only when its commit row is appended, after its data
is completely written, so readers never see a half-written version and a job
stopped mid-write leaves the previous version in place. Plain Parquet has no
``MERGE``; writing a new version is how a job safely replaces a table that it
also reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("applied_through", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_rows", T.LongType()),
])


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def read_commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log, or None if nothing was ever published."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(root))
    except AnalysisException:
        return None


def latest_commit(spark: SparkSession, root: str):
    """The newest commit row (version, applied_through, rows, batch_id), or None."""
    commits = read_commits(spark, root)
    if commits is None:
        return None
    return commits.orderBy(F.col("version").desc()).first()


def read_version(spark: SparkSession, root: str, schema: T.StructType | None, version: int | None = None
                 ) -> DataFrame | None:
    """The published table (the newest version unless one is named), or None."""
    if version is None:
        last = latest_commit(spark, root)
        if last is None:
            return None
        version = last["version"]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, version))


def write_version(df: DataFrame, root: str, applied_through=None, partition_by: list[str] | None = None,
                  batch_id: int | None = None, source_rows: int | None = None) -> int:
    """Write ``df`` as the next version, then publish it; returns the new version number.

    ``source_rows`` notes how many rows of its source the version covers.
    """
    spark = df.sparkSession
    last = latest_commit(spark, root)
    version = 1 if last is None else last["version"] + 1
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, version))
    rows = spark.read.parquet(version_path(root, version)).count()
    commit = spark.createDataFrame([(version, applied_through, rows, batch_id, source_rows)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(_commits_path(root))
    return version
