"""Run-log analyses over a folder holding the exported ``log_events`` and ``run_results`` tables.

Analyses that depend on the current time take ``now``; by default it is the
latest envelope time in the log, i.e. the moment the export was taken, so the
same export always gives the same answer.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import runlog as R
from quarry.operators import runstats as A
from quarry.operators.parsed_log import ParsedLog
from quarry.session import checkpoint_dir, scratch_path, use_utc
from quarry.sources.sinks import write_csv
from quarry.sources.tables import read_log_events, read_table, table_path


def _log(spark: SparkSession, data_dir: str, since=None, until=None) -> DataFrame:
    use_utc(spark)
    return read_log_events(spark, data_dir, since, until, codes=None)


def latest_log_time(raw: DataFrame):
    """The latest envelope time of a log: the default 'now' of time-dependent analyses."""
    return raw.agg(F.max("ts").alias("now")).first()["now"]


def records(spark: SparkSession, data_dir: str, since=None, until=None) -> DataFrame:
    """Run records of the lines exported from ``since`` to ``until``.

    Parsed lines are kept in a table below the session's checkpoint folder, which all its analyses of a log share.
    Only files that are new since the last analysis are parsed, and a time range opens only its dates.
    """
    name = hashlib.sha256(table_path(data_dir, "log_events").encode()).hexdigest()[:16]
    parsed = ParsedLog(spark, f"{checkpoint_dir(spark)}/parsed-log-{name}")
    parsed.extend(_log(spark, data_dir))
    return R.records_of_events(parsed.read(since, until))


def _nodes(spark: SparkSession, data_dir: str, now=None, stale_minutes: int = 30, include_tests: bool = False,
           tests_only: bool = False) -> DataFrame:
    raw = _log(spark, data_dir)
    now = now if now is not None else latest_log_time(raw)
    return R.classify_nodes(records(spark, data_dir), now, stale_minutes=stale_minutes,
                            include_tests=include_tests, tests_only=tests_only)


def run_log_extract(spark: SparkSession, data_dir: str, output: str | None = None, since=None, until=None) -> DataFrame:
    """Raw run-log lines, all or those of a time range, to typed run records; optionally also written as headered CSV."""
    out = records(spark, data_dir, since, until)
    if output is not None:
        write_csv(out, output)
    return out


def run_log_export(spark: SparkSession, data_dir: str, output: str | None = None, since=None, until=None) -> DataFrame:
    """Run records written as headered UTF-8 CSV (to a new folder unless one is given), read back."""
    from quarry.sources.sinks import read_csv
    from quarry.sources.schemas import RUN_RECORDS

    output = output or scratch_path(spark, "run_records_csv")
    write_csv(records(spark, data_dir, since, until), output)
    return read_csv(spark, output, RUN_RECORDS)


def run_records_window(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Run records whose start lies in [start, end], keeping records without a start."""
    return R.filter_window(records(spark, data_dir), "start_time", start, end, keep_null=True)


def recent_records_retention(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Run records trimmed to the last 15 minutes when the oldest start is over 30 minutes old."""
    raw = _log(spark, data_dir)
    now = now if now is not None else latest_log_time(raw)
    recs = records(spark, data_dir)
    return R.retain_recent(recs, now, oldest=R.oldest_start(recs))


def completed_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invocations that reached a run-level status or duration record."""
    return R.ended_invocations(_log(spark, data_dir))


def stale_models(spark: SparkSession, data_dir: str, days: int = 7, now=None) -> DataFrame:
    """Models whose latest successful run is older than ``days`` days: candidates for a broken schedule."""
    raw = _log(spark, data_dir)
    now = now if now is not None else latest_log_time(raw)
    return R.stale_models(records(spark, data_dir), now, days)


def node_run_status(spark: SparkSession, data_dir: str, now=None, stale_minutes: int = 30,
                    include_tests: bool = False) -> DataFrame:
    """Final status of each node run of each invocation."""
    return _nodes(spark, data_dir, now, stale_minutes, include_tests)


def run_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed, failed and skipped node counts per invocation."""
    return R.run_outcome_counts(records(spark, data_dir))


def execution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per finished invocation: short id, span, duration and first status message."""
    return R.execution_summary(records(spark, data_dir))


def invocation_labels(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """A readable label per invocation: its entities, first start to the minute and a short id."""
    return R.invocation_labels(_nodes(spark, data_dir, now))


def run_config_effective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective container configuration: the last value seen for each key."""
    return R.run_config(_log(spark, data_dir))


def run_error_events(spark: SparkSession, data_dir: str, start=None, hours: int = 24) -> DataFrame:
    """Error-level events in [start, start + hours]; by default the last ``hours`` before the export."""
    raw = _log(spark, data_dir)
    if start is None:
        start = latest_log_time(raw) - timedelta(hours=hours)
    end = start + timedelta(hours=hours)
    return R.error_events(raw, start, end)


def failed_node_details(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Failed node runs with the last non-empty error text of that model in that invocation."""
    raw = _log(spark, data_dir)
    now = now if now is not None else latest_log_time(raw)
    recs = records(spark, data_dir)
    return R.failed_node_details(R.classify_nodes(recs, now), recs)


def run_kpis(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Headline run figures over all node runs."""
    return A.run_kpis(_nodes(spark, data_dir, now))


def test_kpis(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Test outcome figures: tests in total, passed, failed and the rest."""
    return A.test_kpis(_nodes(spark, data_dir, now, tests_only=True))


def completed_nodes(spark: SparkSession, data_dir: str, invocation: str | None = None,
                    entity: str | None = None, now=None) -> DataFrame:
    """Completed node runs, optionally for one invocation or entity, by entity and longest first."""
    return A.completed_nodes(_nodes(spark, data_dir, now), invocation, entity)


def node_status_distribution(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Completed node runs per final status."""
    return A.node_status_distribution(_nodes(spark, data_dir, now))


def entity_wall_clock(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Wall-clock figures per entity across its invocations."""
    return A.entity_wall_clock(_nodes(spark, data_dir, now))


def entity_summary(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Per entity: errors, distinct models and wall-clock figures."""
    return A.entity_summary(_nodes(spark, data_dir, now))


def model_duration_stats(spark: SparkSession, data_dir: str, entity: str | None = None, now=None) -> DataFrame:
    """Per model duration statistics and the invocations it ran in, slowest first."""
    return A.model_duration_stats(_nodes(spark, data_dir, now), entity)


def entity_timeline(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """One span per invocation and entity with counts and an overall status."""
    raw = _log(spark, data_dir)
    now = now if now is not None else latest_log_time(raw)
    return A.entity_timeline(R.classify_nodes(records(spark, data_dir), now), now)


def live_nodes(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Node runs still running, with elapsed time, progress and a running count per entity."""
    raw = _log(spark, data_dir)
    now = now if now is not None else latest_log_time(raw)
    return A.live_nodes(R.classify_nodes(records(spark, data_dir), now), now)


def _run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "run_results")


def run_metrics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-result artifacts as metric rows: run summary counts and per-node time and success."""
    return A.run_result_metrics(_run_results(spark, data_dir))


def threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows with a failed model or a total run time of 1800 s or more."""
    return A.threshold_alarms(A.run_result_metrics(_run_results(spark, data_dir)))


# SQL (DuckDB) stating what these analyses return, over the ``log_events`` and ``run_results`` views.

def _j(path: str) -> str:
    return f"json_extract_string(jmsg, '{path}')"


def _seconds_half_up(start: str, end: str) -> str:
    """Seconds between two instants, rounded half up to 2 decimals, from whole microseconds."""
    m = f"(epoch_us({end}) - epoch_us({start}))"
    return f"(sign({m}) * ((abs({m}) + 5000) // 10000) / 100.0)"


def _entity_sql(uid: str) -> str:
    parts = f"string_split({uid}, '.')"
    return (f"CASE WHEN len({parts}) >= 5 THEN regexp_replace({parts}[len({parts}) - 1], '_transform$', '') "
            f"WHEN len({parts}) >= 3 THEN regexp_replace({parts}[len({parts})], '^(stg_|int_|dim_|fact_)', '') END")


_STATUS_SQL = """CASE WHEN lower(node_status) IN ('success', 'pass') THEN 'OK'
     WHEN lower(node_status) IN ('error', 'fail') THEN 'error'
     WHEN lower(node_status) = 'skipped' THEN 'skipped'
     WHEN node_status IS NULL OR node_status = '' THEN 'OK' ELSE node_status END"""

_INFO_TS = _j("$.info.ts")
_EVENT_TIME = (f"coalesce(CASE WHEN regexp_matches({_INFO_TS}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
               f"THEN try_cast({_INFO_TS} AS TIMESTAMPTZ) "
               f"ELSE timezone('UTC', try_cast({_INFO_TS} AS TIMESTAMP)) END, ts)")

RUN_RECORDS_CTE = f"""
lines AS (SELECT *, CASE WHEN json_valid(message) THEN message END AS jmsg
          FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY ts) AS rn_ FROM log_events) WHERE rn_ = 1),
parsed AS (
  SELECT seq, ts, message, {_EVENT_TIME} AS event_time,
         {_j('$.event')} AS event, {_j('$.info.invocation_id')} AS invocation_id, {_j('$.info.code')} AS code,
         {_j('$.info.level')} AS level, {_j('$.info.thread_name')} AS thread_name, {_j('$.info.msg')} AS msg,
         {_j('$.data.node_info.unique_id')} AS unique_id, {_j('$.data.node_info.node_name')} AS node_name,
         {_j('$.data.node_info.resource_type')} AS resource_type,
         {_j('$.data.node_info.materialized')} AS materialized,
         {_j('$.data.node_info.node_status')} AS node_status,
         {_j('$.data.run_result.message')} AS rr_msg, {_j('$.data.description')} AS description,
         {_j('$.data.stat_line')} AS stat_line, {_j('$.data.exc')} AS exc
  FROM lines WHERE json_type(jmsg) = 'OBJECT'
),
events AS (SELECT * FROM parsed WHERE event = 'container_start' OR coalesce(invocation_id, '') <> ''),
node_lines AS (
  SELECT *, last_value(CASE WHEN code = 'Q011' THEN event_time END IGNORE NULLS) OVER (
           PARTITION BY invocation_id, unique_id ORDER BY event_time, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS matched_start,
         string_split(unique_id, '.')[len(string_split(unique_id, '.'))] AS model_name_,
         {_entity_sql('unique_id')} AS entity_,
         {_STATUS_SQL} AS status_,
         coalesce(nullif(resource_type, ''), CASE WHEN code = 'Q007' THEN 'test' ELSE 'model' END) AS rtype_
  FROM events
  WHERE coalesce(unique_id, '') <> '' AND code IN ('Q011', 'Q012', 'Q007')
    AND coalesce(event, '') <> 'container_start'
),
ends AS (
  SELECT *, coalesce(matched_start, event_time) AS start_,
         CASE WHEN status_ = 'error' THEN coalesce(nullif(CASE WHEN code = 'Q012' THEN rr_msg END, ''),
                                                  nullif(description, ''), nullif(msg, '')) END AS err_
  FROM node_lines WHERE code IN ('Q012', 'Q007')
),
spans AS (
  SELECT invocation_id, min(event_time) AS first_ts, max(event_time) AS last_ts, bool_or(code = 'Z038') AS ended
  FROM events WHERE coalesce(event, '') <> 'container_start' GROUP BY invocation_id
),
records AS (
  SELECT invocation_id, event_time AS timestamp, entity_ AS entity, model_name_ AS model_name,
         event_time AS start_time, NULL::TIMESTAMPTZ AS end_time, NULL::DOUBLE AS duration, NULL::VARCHAR AS status,
         'MODEL_START' AS record_type, 'Starting ' || model_name_ AS message, thread_name AS thread_info,
         rtype_ AS resource_type, nullif(materialized, '') AS materialized, NULL::VARCHAR AS error_message, seq
  FROM node_lines WHERE code = 'Q011'
  UNION ALL
  SELECT invocation_id, event_time, entity_, model_name_, start_, event_time,
         {_seconds_half_up('start_', 'event_time')}, status_, 'MODEL_END', 'Completed ' || model_name_, thread_name,
         rtype_, nullif(materialized, ''), err_, seq
  FROM ends
  UNION ALL
  SELECT invocation_id, event_time, entity_, model_name_, start_, event_time,
         {_seconds_half_up('start_', 'event_time')}, status_, 'STATUS', upper(status_) || ' - ' || model_name_,
         thread_name, rtype_, nullif(materialized, ''), err_, seq
  FROM ends
  UNION ALL
  SELECT NULL, ts, NULL, NULL, NULL, NULL, NULL, 'RUN_CONFIG', 'RUN_CONFIG', message, 'MainThread',
         NULL, NULL, NULL, seq
  FROM events WHERE event = 'container_start'
  UNION ALL
  SELECT invocation_id, event_time, NULL, NULL, NULL, NULL, NULL, 'EXECUTION_STATUS', 'EXECUTION_STATUS',
         coalesce(nullif(stat_line, ''), nullif(msg, '')), 'MainThread', NULL, NULL, NULL, seq
  FROM events WHERE code = 'Z038' AND coalesce(event, '') <> 'container_start'
  UNION ALL
  SELECT invocation_id, first_ts, NULL, NULL, first_ts, last_ts, {_seconds_half_up('first_ts', 'last_ts')},
         'EXECUTION_DURATION', 'EXECUTION_DURATION',
         'Total execution time: ' || CAST({_seconds_half_up('first_ts', 'last_ts')} AS VARCHAR) || 's',
         'MainThread', NULL, NULL, NULL, NULL::BIGINT
  FROM spans WHERE ended
)"""


def node_runs_cte(now_sql: str = "(SELECT max(ts) FROM log_events)", stale_minutes: int = 30,
                  test_filter: str = "resource_type IS DISTINCT FROM 'test'") -> str:
    """CTE ``node_runs`` classifying node runs from ``records`` (which must precede it)."""
    return f"""
done AS (SELECT DISTINCT invocation_id FROM records
         WHERE record_type IN ('EXECUTION_STATUS', 'EXECUTION_DURATION') AND invocation_id IS NOT NULL),
node_groups AS (
  SELECT invocation_id, entity, model_name,
         arg_max(status, (timestamp, seq, record_type)) FILTER (WHERE record_type = 'STATUS') AS last_status,
         bool_or(record_type = 'STATUS') AS has_status,
         bool_or(record_type = 'MODEL_START') AS has_start,
         bool_or(record_type = 'MODEL_END') AS has_end,
         min(start_time) AS start_time,
         max(end_time) FILTER (WHERE record_type = 'MODEL_END') AS end_time,
         max(duration) FILTER (WHERE record_type = 'MODEL_END') AS duration_s,
         arg_min(thread_info, (timestamp, seq, record_type)) AS thread
  FROM records
  WHERE record_type IN ('MODEL_START', 'MODEL_END', 'STATUS') AND model_name IS NOT NULL AND model_name <> ''
    AND {test_filter}
  GROUP BY invocation_id, entity, model_name
),
node_runs AS (
  SELECT g.invocation_id, g.entity, g.model_name,
         CASE WHEN has_status THEN last_status
              WHEN has_start AND NOT has_end THEN
                CASE WHEN d.invocation_id IS NOT NULL
                       OR g.start_time < {now_sql} - INTERVAL {stale_minutes} MINUTE THEN 'unknown'
                     ELSE 'running' END
              WHEN has_end THEN 'OK' ELSE 'unknown' END AS final_status,
         g.start_time, CASE WHEN has_end THEN g.end_time END AS end_time,
         CASE WHEN has_end THEN g.duration_s END AS duration_s, g.thread
  FROM node_groups g LEFT JOIN done d ON d.invocation_id = g.invocation_id
)"""


_NODES = f"WITH {RUN_RECORDS_CTE}, {node_runs_cte()}"
_NOW = "(SELECT max(ts) FROM log_events)"

RUN_LOG_EXTRACT_SQL = f"WITH {RUN_RECORDS_CTE} SELECT * FROM records"
RUN_RECORDS_WINDOW_SQL = RUN_LOG_EXTRACT_SQL
COMPLETED_INVOCATIONS_SQL = f"""WITH {RUN_RECORDS_CTE}
SELECT DISTINCT invocation_id FROM records
WHERE record_type IN ('EXECUTION_STATUS', 'EXECUTION_DURATION') AND invocation_id IS NOT NULL"""
NODE_RUN_STATUS_SQL = f"{_NODES} SELECT * FROM node_runs"
RUN_OUTCOME_COUNTS_SQL = f"""WITH {RUN_RECORDS_CTE}
SELECT invocation_id, count(*) FILTER (WHERE status IN ('OK', 'pass')) AS passed,
       count(*) FILTER (WHERE status = 'error') AS failed, count(*) FILTER (WHERE status = 'skipped') AS skipped
FROM records WHERE record_type = 'STATUS' GROUP BY invocation_id"""
EXECUTION_SUMMARY_SQL = f"""WITH {RUN_RECORDS_CTE},
first_status AS (SELECT invocation_id, arg_min(message, (timestamp, seq)) AS status_message
                 FROM records WHERE record_type = 'EXECUTION_STATUS' GROUP BY invocation_id)
SELECT substr(r.invocation_id, 1, 12) || '...' AS invocation_short, r.invocation_id, r.start_time, r.end_time,
       r.duration AS total_duration_s, coalesce(f.status_message, 'N/A') AS status_message
FROM records r LEFT JOIN first_status f ON f.invocation_id = r.invocation_id
WHERE r.record_type = 'EXECUTION_DURATION'"""
INVOCATION_LABELS_SQL = f"""{_NODES}
SELECT invocation_id,
       coalesce(string_agg(DISTINCT entity, ', ' ORDER BY entity) FILTER (WHERE entity IS NOT NULL), 'unknown')
       || ' | ' || coalesce(strftime(timezone('UTC', min(start_time)), '%Y-%m-%d %H:%M'), '—')
       || ' | ' || substr(invocation_id, 1, 10) AS label
FROM node_runs GROUP BY invocation_id"""
RUN_KPIS_SQL = f"""{_NODES}
SELECT count(*) AS total, count(*) FILTER (WHERE final_status IN ('OK', 'pass')) AS succeeded,
       count(*) FILTER (WHERE final_status = 'error') AS failed,
       count(*) FILTER (WHERE final_status = 'skipped') AS skipped,
       count(*) FILTER (WHERE final_status = 'running') AS running,
       count(*) FILTER (WHERE final_status = 'unknown') AS unknown,
       count(DISTINCT entity) AS entities, min(start_time) AS earliest_start, max(end_time) AS latest_end
FROM node_runs"""
TEST_KPIS_SQL = f"""WITH {RUN_RECORDS_CTE}, {node_runs_cte(test_filter="resource_type = 'test'")}
SELECT count(*) AS total, count(*) FILTER (WHERE final_status IN ('OK', 'pass')) AS passed,
       count(*) FILTER (WHERE final_status IN ('error', 'fail')) AS failed,
       count(*) - count(*) FILTER (WHERE final_status IN ('OK', 'pass'))
                - count(*) FILTER (WHERE final_status IN ('error', 'fail')) AS other
FROM node_runs"""
COMPLETED_NODES_SQL = f"{_NODES} SELECT * FROM node_runs WHERE final_status <> 'running'"
NODE_STATUS_DISTRIBUTION_SQL = f"""{_NODES}
SELECT final_status, count(*) AS runs FROM node_runs WHERE final_status <> 'running' GROUP BY final_status"""
_SPANS = """spans_ AS (
  SELECT entity, invocation_id, (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1e6 AS span_s
  FROM node_runs GROUP BY entity, invocation_id
  HAVING min(start_time) IS NOT NULL AND max(end_time) IS NOT NULL),
wall_ AS (SELECT entity, avg(span_s) AS avg_s, min(span_s) AS min_s, max(span_s) AS max_s, count(*) AS runs
          FROM spans_ GROUP BY entity)"""
ENTITY_WALL_CLOCK_SQL = f"{_NODES}, {_SPANS} SELECT * FROM wall_"
ENTITY_SUMMARY_SQL = f"""{_NODES}, {_SPANS},
base_ AS (SELECT entity, count(*) FILTER (WHERE final_status = 'error') AS errors,
                 count(DISTINCT model_name) AS models FROM node_runs GROUP BY entity)
SELECT b.entity, b.errors, b.models, w.avg_s, w.min_s, w.max_s, coalesce(w.runs, 0) AS runs
FROM base_ b LEFT JOIN wall_ w ON w.entity IS NOT DISTINCT FROM b.entity"""
MODEL_DURATION_STATS_SQL = f"""{_NODES}
SELECT entity, model_name, avg(duration_s) AS avg_s, min(duration_s) AS min_s, max(duration_s) AS max_s,
       count(*) AS runs, string_agg(DISTINCT invocation_id, ', ' ORDER BY invocation_id) AS invocations
FROM node_runs WHERE duration_s IS NOT NULL GROUP BY entity, model_name"""
ENTITY_TIMELINE_SQL = f"""{_NODES}
SELECT invocation_id, entity, min(start_time) AS span_start, coalesce(max(end_time), {_NOW}) AS span_end,
       count(*) AS models, count(*) FILTER (WHERE final_status = 'error') AS errors,
       CASE WHEN count(*) FILTER (WHERE final_status = 'error') > 0 THEN 'error'
            WHEN bool_or(final_status = 'running') THEN 'running'
            WHEN bool_and(final_status IN ('OK', 'pass', 'skipped')) THEN 'OK' ELSE 'unknown' END AS status
FROM node_runs GROUP BY invocation_id, entity"""
LIVE_NODES_SQL = f"""{_NODES},
running_ AS (SELECT * FROM node_runs WHERE final_status = 'running')
SELECT invocation_id, entity, model_name, start_time,
       (epoch_us({_NOW}) - epoch_us(start_time)) / 1e6 AS elapsed_s,
       least((epoch_us({_NOW}) - epoch_us(start_time)) / 1e6 / 120.0, 1.0) AS progress,
       count(*) OVER (PARTITION BY entity) AS running_in_entity
FROM running_"""
FAILED_NODE_DETAILS_SQL = f"""{_NODES},
errs_ AS (SELECT invocation_id, model_name, arg_max(error_message, (timestamp, seq, record_type)) AS error_message
          FROM records WHERE coalesce(error_message, '') <> '' GROUP BY invocation_id, model_name)
SELECT n.invocation_id, n.entity, n.model_name, n.start_time, n.end_time, n.duration_s, e.error_message
FROM node_runs n LEFT JOIN errs_ e ON e.invocation_id = n.invocation_id AND e.model_name = n.model_name
WHERE n.final_status = 'error'"""
RUN_ERROR_EVENTS_SQL = f"""WITH {RUN_RECORDS_CTE}
SELECT event_time, seq, invocation_id, code,
       coalesce(nullif(node_name, ''), CASE WHEN unique_id IS NOT NULL
                THEN string_split(unique_id, '.')[len(string_split(unique_id, '.'))] END) AS node_name,
       coalesce(nullif(rr_msg, ''), nullif(exc, ''), nullif(msg, '')) AS error_text
FROM parsed
WHERE level = 'error' AND event_time BETWEEN {_NOW} - INTERVAL 24 HOUR AND {_NOW}"""
RUN_CONFIG_EFFECTIVE_SQL = """
WITH valid AS (SELECT ts, seq, CASE WHEN json_valid(message) THEN message END AS message FROM log_events),
lines AS (SELECT * FROM valid
          WHERE json_type(message) = 'OBJECT' AND json_extract_string(message, '$.event') = 'container_start'),
kv AS (SELECT ts, seq, unnest(json_keys(message)) AS config_key, message FROM lines)
SELECT config_key,
       arg_max(CASE WHEN json_type(message, '$."' || config_key || '"') = 'NULL' THEN NULL
                    ELSE json_extract_string(message, '$."' || config_key || '"') END, (ts, seq)) AS config_value,
       arg_max(ts, (ts, seq)) AS last_seen
FROM kv WHERE config_key <> 'event' GROUP BY config_key"""
_RESULTS = """results_ AS (SELECT invocation_id, generated_at, coalesce(results, []) AS items FROM run_results),
per_run_ AS (
  SELECT invocation_id, generated_at, len(items) AS total,
         len(list_filter(items, lambda r: r.status IN ('success', 'pass'))) AS passed,
         len(list_filter(items, lambda r: r.status IN ('error', 'fail'))) AS failed,
         len(list_filter(items, lambda r: r.status = 'skipped')) AS skipped,
         coalesce(list_sum(list_transform(items, lambda r: coalesce(r.execution_time, 0.0))), 0.0) AS time_
  FROM results_),
nodes_ AS (SELECT invocation_id, generated_at, unnest(items) AS r FROM results_),
metrics_ AS (
  SELECT invocation_id, generated_at AS timestamp, 'ModelsTotal' AS metric_name, NULL::VARCHAR AS model_name,
         NULL::VARCHAR AS resource_type, NULL::VARCHAR AS status, total::DOUBLE AS value FROM per_run_
  UNION ALL SELECT invocation_id, generated_at, 'ModelsPassed', NULL, NULL, NULL, passed FROM per_run_
  UNION ALL SELECT invocation_id, generated_at, 'ModelsFailed', NULL, NULL, NULL, failed FROM per_run_
  UNION ALL SELECT invocation_id, generated_at, 'ModelsSkipped', NULL, NULL, NULL, skipped FROM per_run_
  UNION ALL SELECT invocation_id, generated_at, 'TotalExecutionTime', NULL, NULL, NULL, time_ FROM per_run_
  UNION ALL
  SELECT invocation_id, generated_at, 'ModelExecutionTime',
         CASE WHEN contains(coalesce(r.unique_id, 'unknown'), '.')
              THEN string_split(r.unique_id, '.')[len(string_split(r.unique_id, '.'))]
              ELSE coalesce(r.unique_id, 'unknown') END,
         CASE WHEN contains(coalesce(r.unique_id, 'unknown'), '.') THEN string_split(r.unique_id, '.')[1]
              ELSE 'unknown' END,
         NULL, coalesce(r.execution_time, 0.0) FROM nodes_
  UNION ALL
  SELECT invocation_id, generated_at, 'ModelStatus',
         CASE WHEN contains(coalesce(r.unique_id, 'unknown'), '.')
              THEN string_split(r.unique_id, '.')[len(string_split(r.unique_id, '.'))]
              ELSE coalesce(r.unique_id, 'unknown') END,
         NULL, coalesce(r.status, 'unknown'),
         CASE WHEN r.status IN ('success', 'pass') THEN 1.0 ELSE 0.0 END FROM nodes_
)"""
RUN_METRICS_PUBLISH_SQL = f"WITH {_RESULTS} SELECT * FROM metrics_"
THRESHOLD_ALARMS_SQL = f"""WITH {_RESULTS},
windows_ AS (
  SELECT to_timestamp(floor(epoch(timestamp) / 300) * 300) AS window_start, metric_name, max(value) AS max_value
  FROM metrics_ WHERE metric_name IN ('ModelsFailed', 'TotalExecutionTime')
  GROUP BY 1, 2)
SELECT window_start, CASE WHEN metric_name = 'ModelsFailed' THEN 'failed_models' ELSE 'slow_run' END AS rule,
       max_value
FROM windows_
WHERE (metric_name = 'ModelsFailed' AND max_value >= 1) OR (metric_name = 'TotalExecutionTime' AND max_value >= 1800)"""
RECENT_RECORDS_RETENTION_SQL = f"""WITH {RUN_RECORDS_CTE},
oldest_ AS (SELECT min(start_time) AS m FROM records)
SELECT r.* FROM records r, oldest_ o
WHERE o.m IS NULL OR NOT (o.m < {_NOW} - INTERVAL 30 MINUTE)
   OR r.start_time IS NULL OR r.start_time >= {_NOW} - INTERVAL 15 MINUTE"""

STALE_MODELS_SQL = f"""WITH {RUN_RECORDS_CTE},
ok_ AS (SELECT entity, model_name, max(timestamp) AS last_success FROM records
        WHERE record_type = 'STATUS' AND resource_type = 'model' AND status = 'OK' GROUP BY entity, model_name),
aged_ AS (SELECT *, epoch_us((SELECT max(ts) FROM log_events)) - epoch_us(last_success) AS age FROM ok_)
SELECT entity, model_name, last_success, age // 86400000000 AS age_days
FROM aged_ WHERE age > 7 * 86400000000"""
