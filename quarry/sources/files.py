"""What a folder on any storage that Spark can reach holds."""

from __future__ import annotations

from pyspark.sql import SparkSession


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in storage.listStatus(path)) if storage.exists(path) else []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark job finished writing ``folder``."""
    return "_SUCCESS" in names_in(spark, folder)
