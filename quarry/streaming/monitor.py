"""Progress of transformation runs, kept up to date while their log arrives.

What is stored per run and node are times and flags that only ever grow, so the result does not depend on how lines are split
into batches, on their order, on copies or on restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import map_node_status
from quarry.operators import runlog as R
from quarry.streaming.merged import MergedTable

FLAGS = ("started", "finished", "failed", "ended")
NODE_PROGRESS = T.StructType([
    T.StructField("invocation_id", T.StringType()), T.StructField("unique_id", T.StringType()),
    T.StructField("first_event", T.TimestampType()), T.StructField("last_event", T.TimestampType()),
    *[T.StructField(f, T.BooleanType()) for f in FLAGS],
])


def node_progress(lines: DataFrame) -> DataFrame:
    """What each log line says about its run and node; lines of other kinds are left out."""
    code = F.col("code")
    done = code.isin(R.CODE_NODE_END, R.CODE_TEST_RESULT)
    named = F.coalesce(F.col("unique_id"), F.lit("")) != ""
    events = R.parse_json_messages(lines).filter(
        (F.coalesce(F.col("invocation_id"), F.lit("")) != "")
        & code.isin(R.CODE_NODE_START, R.CODE_NODE_END, R.CODE_TEST_RESULT, R.CODE_RUN_END))
    return events.select(
        "invocation_id", F.when(named, F.col("unique_id")).alias("unique_id"),
        F.col("event_time").alias("first_event"), F.col("event_time").alias("last_event"),
        (named & (code == R.CODE_NODE_START)).alias("started"), (named & done).alias("finished"),
        (named & done & (map_node_status("node_status") == "error")).alias("failed"), (code == R.CODE_RUN_END).alias("ended"))


def merge_progress(rows: DataFrame) -> DataFrame:
    """One row per run and node from any number of partial ones."""
    return rows.groupBy("invocation_id", "unique_id").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        *[F.bool_or(f).alias(f) for f in FLAGS])


def run_progress(nodes: DataFrame) -> DataFrame:
    """One line per run: its time span, how many nodes started, finished and failed, and whether it ended."""
    return nodes.groupBy("invocation_id").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"),
        *[F.count_if(f).alias(f) for f in FLAGS[:3]], F.bool_or("ended").alias("ended"))


class RunMonitor:
    """A stream over log lines whose progress lines can be read at any time.

    ``refresh`` is the interval between batches (such as "10 seconds"); the stream then runs until ``stop``.
    Without it, it ends with the lines that are there. A new monitor on the same ``root`` goes on where the last one ended.
    """

    def __init__(self, source: DataFrame, root: str, refresh: str | None = None, merge_every: int = 16) -> None:
        self.spark = source.sparkSession
        self.nodes = MergedTable(f"{root}/nodes", NODE_PROGRESS, merge_progress, merge_every)
        trigger = {"processingTime": refresh} if refresh else {"availableNow": True}
        self.query = (
            source.writeStream.foreachBatch(lambda lines, batch_id: self.nodes.add(node_progress(lines), batch_id))
            .option("checkpointLocation", f"{root}/_checkpoint").trigger(**trigger).start())

    def lines(self) -> DataFrame:
        """The progress line of every run seen so far."""
        return run_progress(self.nodes.read(self.spark))

    def wait(self) -> DataFrame:
        """Wait for the stream's end and return the progress lines."""
        self.query.awaitTermination()
        return self.lines()

    def stop(self) -> None:
        """Finish the batch being worked on and end the stream."""
        self.query.stop()

    def watch(self, show: Callable[[DataFrame], None], until: Callable[[], bool], seconds: float = 10) -> None:
        """Hand the progress lines to ``show`` every so many seconds until ``until`` says so, then stop.

        An error in the stream is raised here.
        """
        try:
            while not until() and not self.query.awaitTermination(seconds):
                show(self.lines())
        finally:
            self.stop()


def log_lines_between(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Lines whose envelope time lies in a range; both ends belong to it and either may be missing."""
    if start is not None:
        lines = lines.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        lines = lines.filter(F.col("ts") <= F.lit(end).cast("timestamp"))
    return lines


def watch_log(spark: SparkSession, source: DataFrame, root: str, start=None, end=None, refresh: str | None = None) -> RunMonitor:
    """Start a monitor over the log lines of ``source`` in a time range."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return RunMonitor(log_lines_between(source, start, end), root, refresh)
