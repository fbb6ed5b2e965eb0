"""A table of parsed run-log lines by date, so that a log is parsed once and not for each analysis.

A log grows by new files. ``extend`` parses those that the table does not know yet and ``read`` opens the dates of a
time range. Layout below the table's folder::

    <generation>/lines/part=.../date=.../   the lines that one call of ``extend`` parsed
    <generation>/files/                   which files each finished part covers

A part counts once its files are noted, after its lines are written, so a job that stops on the way leaves nothing that is
read. If a known file has changed, a new generation starts and the whole log is parsed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.runlog import parse_events
from quarry.session import use_utc
from quarry.sources.files import names_in
from quarry.sources.schemas import LOG_EVENTS

FILES = "path string, modified timestamp, part string"


class ParsedLog:
    """The table below ``root``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = use_utc(spark), root.rstrip("/")

    def _generation(self) -> int:
        return max(map(int, names_in(self.spark, self.root)), default=0)

    def _files(self, generation: int) -> DataFrame:
        """The files that the finished parts of a generation cover."""
        folder = f"{self.root}/{generation}/files"
        if not names_in(self.spark, folder):
            return self.spark.createDataFrame([], FILES)
        return self.spark.read.schema(FILES).parquet(folder)

    def extend(self, log: DataFrame) -> int:
        """Parse the files of ``log``, a scan of all log lines, that are new; returns how many those are."""
        generation = self._generation()
        found = log.select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified")
        ).distinct()
        known = self._files(generation).select("path", F.col("modified").alias("before"))
        states = found.join(known, "path", "left").filter("before IS NULL OR before <> modified").collect()
        if any(r["before"] is not None for r in states):
            generation, states = generation + 1, found.collect()
        if not states:
            return 0
        paths, part = [r["path"] for r in states], uuid.uuid4().hex
        # Spark opens only the files that a filter on their path leaves.
        lines = parse_events(log.filter(F.col("_metadata.file_path").isin(paths)), dated=True)
        # Events come in ranges of time, so dates of many lines are split over several files and those of few lines have one or two.
        lines.write.partitionBy("date").parquet(f"{self.root}/{generation}/lines/part={part}")
        noted = self.spark.createDataFrame([(r["path"], r["modified"], part) for r in states], FILES)
        noted.coalesce(1).write.mode("append").parquet(f"{self.root}/{generation}/files")
        return len(states)

    def read(self, since=None, until=None) -> DataFrame:
        """Run events, each once, of the lines exported from ``since`` to ``until``, as ``parse_events`` gives them."""
        generation = self._generation()
        parts = [r["part"] for r in self._files(generation).select("part").distinct().collect()]
        schema = parse_events(self.spark.createDataFrame([], LOG_EVENTS), tasks=1).schema
        if not parts:
            return self.spark.createDataFrame([], schema)
        lines = self.spark.read.schema(T.StructType([*schema, T.StructField("date", T.DateType())])).option(
            "basePath", f"{self.root}/{generation}/lines"
        ).parquet(*[f"{self.root}/{generation}/lines/part={p}" for p in parts])
        for bound, below in ((since, False), (until, True)):
            if bound is not None:
                at = F.lit(bound).cast("timestamp")
                lines = lines.filter((F.col("ts") <= at) & (F.col("date") <= F.to_date(at)) if below
                                     else (F.col("ts") >= at) & (F.col("date") >= F.to_date(at)))
        lines = lines.select(*schema.names)
        # Copies of a line may have come with different parts.
        return lines.dropDuplicates(["seq"]) if len(parts) > 1 else lines
