"""Streaming jobs over a folder of tables, run until the data present has been processed.

Each function starts a Structured Streaming query with an ``availableNow``
trigger and a checkpoint below ``root`` (by default a new folder under the
cluster's checkpoint folder), waits for it, and returns the job's output
table. Rerunning with the same ``root`` resumes from the checkpoint and reads
only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import runstats as A
from quarry.session import scratch_path, use_utc
from quarry.sources.tables import read_table
from quarry.plans.runlog import RUN_RECORDS_CTE
from quarry.streaming import jobs as S
from quarry.streaming.monitor import watch_log


def log_event_dedupe_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Read run-log lines incrementally and keep each delivered line once."""
    use_utc(spark)
    root = root or scratch_path(spark, "log_dedupe")
    source = S.stream_log_events(spark, data_dir, max_files_per_trigger, file_glob)
    return S.dedupe_log_stream(spark, source, root)


def node_status_stream(spark: SparkSession, data_dir: str, root: str | None = None, now=None,
                       stale_minutes: int = 30, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None) -> DataFrame:
    """One status per node run, kept up to date while run-log lines stream in.

    ``now`` defaults to the latest envelope time of the lines present.
    """
    use_utc(spark)
    root = root or scratch_path(spark, "node_status")
    if now is None:
        lines = spark.read.schema(read_table(spark, data_dir, "log_events").schema).parquet(
            S.table_glob(data_dir, "log_events", file_glob))
        now = lines.agg(F.max("ts").alias("n")).first()["n"]
    source = S.stream_log_events(spark, data_dir, max_files_per_trigger, file_glob)
    return S.node_status_stream(spark, source, root, now, stale_minutes)


def metric_window_alarm_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                               max_files_per_trigger: int | None = None, file_glob: str | None = None,
                               period_seconds: int = 300) -> DataFrame:
    """Five-minute alarm windows computed while run-result artifacts stream in.

    Finished windows come from the stream. Because a bounded run ends before
    the watermark passes its last windows, those are flushed at the end from the
    rows after the last emitted window.
    """
    use_utc(spark)
    root = root or scratch_path(spark, "alarm_windows")
    source = S.stream_table(spark, data_dir, "run_results", max_files_per_trigger, file_glob)
    emitted = S.alarm_window_stream(spark, source, root, period_seconds=period_seconds)
    last = emitted.agg(F.max("window_start").alias("m")).first()["m"]
    rows = spark.read.schema(source.schema).parquet(S.table_glob(data_dir, "run_results", file_glob))
    if last is not None:
        boundary = F.lit(last).cast("timestamp") + F.make_dt_interval(secs=F.lit(period_seconds))
        rows = rows.filter(F.col("generated_at") >= boundary)
    tail = A.threshold_alarms(A.run_result_metrics(rows), period_seconds)
    return emitted.unionByName(tail)


def run_monitor_stream(spark: SparkSession, data_dir: str, root: str | None = None, start=None, end=None,
                       max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """One progress line per transformation run after all log lines present; ``watch_log`` keeps such a monitor running."""
    root = root or scratch_path(spark, "run_monitor")
    source = S.stream_log_events(spark, data_dir, max_files_per_trigger, file_glob)
    return watch_log(spark, source, root, start, end).wait()


def customer_dimension_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """The customer dimension kept current while the customer feed streams in."""
    use_utc(spark)
    root = root or scratch_path(spark, "customer_stream")
    source = S.stream_table(spark, data_dir, "customer_feed", max_files_per_trigger, file_glob)
    return S.customer_dimension_stream(spark, source, root)


def customer_dimension_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension's current rows computed in one batch pass (what the stream converges to)."""
    use_utc(spark)
    return S.customer_snapshot(read_table(spark, data_dir, "customer_feed")).select(*S.DIMENSION_STREAM_COLUMNS)


# SQL (DuckDB) stating what the customer dimension stream converges to, over the ``customer_feed`` view.
_TRACKED = ["first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code", "status"]
CUSTOMER_DIMENSION_STREAM_SQL = f"""
WITH rows_ AS (SELECT DISTINCT customer_id, updated_at, {", ".join(_TRACKED)}, created_at
               FROM customer_feed WHERE updated_at IS NOT NULL),
f_ AS (SELECT *, row_number() OVER w AS k, {", ".join(f"lag({c}) OVER w AS p_{c}" for c in _TRACKED)}
       FROM rows_
       WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, {", ".join(f"{c} ASC NULLS FIRST" for c in _TRACKED)})),
per_ AS (SELECT customer_id, count(*) AS versions, max(updated_at) AS last_start FROM f_
         WHERE k = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in _TRACKED)} GROUP BY customer_id),
latest_ AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
                                   {", ".join(f"{c} DESC NULLS LAST" for c in _TRACKED)}) AS rn FROM rows_) WHERE rn = 1)
SELECT l.customer_id, {", ".join(f"l.{c}" for c in _TRACKED)},
       CAST(timezone('UTC', p.last_start) AS DATE) AS effective_date, p.versions
FROM latest_ l JOIN per_ p ON p.customer_id = l.customer_id"""
CUSTOMER_DIMENSION_SNAPSHOT_SQL = CUSTOMER_DIMENSION_STREAM_SQL
LOG_EVENT_DEDUPE_STREAM_SQL = """
SELECT ts, message, log_stream, seq
FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY ts) AS rn FROM log_events) WHERE rn = 1"""
RUN_MONITOR_STREAM_SQL = f"""WITH {RUN_RECORDS_CTE}
SELECT invocation_id, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT nullif(unique_id, '')) FILTER (WHERE code = 'Q011') AS started,
       count(DISTINCT nullif(unique_id, '')) FILTER (WHERE code IN ('Q012', 'Q007')) AS finished,
       count(DISTINCT nullif(unique_id, '')) FILTER (
         WHERE code IN ('Q012', 'Q007') AND lower(node_status) IN ('error', 'fail')) AS failed,
       bool_or(code = 'Z038') AS ended
FROM events WHERE invocation_id <> '' AND code IN ('Q011', 'Q012', 'Q007', 'Z038')
GROUP BY invocation_id"""
