"""Workflow, job and resource-metric analyses over a folder of exported operations tables.

Reads ``workflow_executions``, ``job_runs`` and ``metric_results``. Loading
steps take an optional inclusive time window; the analyses run over the whole
table. ``now`` defaults to the latest time seen in the table, the moment the
export was taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import jobs as J
from quarry.operators import metrics as M
from quarry.operators import workflows as WF
from quarry.session import scratch_path, use_utc
from quarry.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _executions(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return WF.load_executions(_raw(spark, data_dir, "workflow_executions"), start, end)


def workflow_execution_load(spark: SparkSession, data_dir: str, start=None, end=None,
                            output: str | None = None) -> DataFrame:
    """Typed executions started in [start, end]; optionally written as an executions table."""
    out = _executions(spark, data_dir, start, end)
    if output is not None:
        out.write.mode("overwrite").parquet(output)
        return spark.read.schema(out.schema).parquet(output)
    return out


def workflow_execution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The executions table written to a new folder and read back."""
    return workflow_execution_load(spark, data_dir, output=scratch_path(spark, "executions"))


def resource_match(spark: SparkSession, data_dir: str, glob: str = "*-prod-*") -> DataFrame:
    """State machines whose names match a glob pattern, with their environment."""
    return WF.match_resources(WF.state_machines(_raw(spark, data_dir, "workflow_executions")), glob)


def execution_kpis(spark: SparkSession, data_dir: str, envs: list[str] | None = None) -> DataFrame:
    """Execution totals by status, optionally for chosen environments."""
    return WF.execution_kpis(WF.filter_environments(_executions(spark, data_dir), envs))


def error_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and timed-out executions per error name, most frequent first."""
    return WF.error_frequency(_executions(spark, data_dir))


def failed_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and timed-out executions with error and cause, newest first."""
    return WF.failed_executions(_executions(spark, data_dir))


def execution_history(spark: SparkSession, data_dir: str, entity: str | None = None) -> DataFrame:
    """All executions, or those of one entity, newest first."""
    return WF.execution_history(_executions(spark, data_dir), entity)


def duration_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics of finished executions per environment, with an exact median."""
    return WF.duration_by_environment(_executions(spark, data_dir))


def execution_duration_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median duration per environment, for very large histories."""
    return WF.duration_by_environment_approx(_executions(spark, data_dir), accuracy)


def status_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execution counts per environment and status, and per status overall."""
    return WF.status_by_environment(_executions(spark, data_dir))


def entity_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per execution entity: duration statistics of finished runs and success rate over all runs."""
    return WF.entity_performance(_executions(spark, data_dir))


def live_executions(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Executions still running, with elapsed seconds and a running count per entity."""
    execs = _executions(spark, data_dir)
    if now is None:
        now = execs.agg(F.greatest(F.max("start_time"), F.max("stop_time")).alias("n")).first()["n"]
    return WF.live_executions(execs, now)


def _job_runs(spark: SparkSession, data_dir: str, start=None, end=None, rate: float = J.DPU_HOUR_RATE) -> DataFrame:
    return J.load_job_runs(_raw(spark, data_dir, "job_runs"), start, end, rate)


def job_run_load(spark: SparkSession, data_dir: str, start=None, end=None, rate: float = J.DPU_HOUR_RATE,
                 jobs: list[str] | None = None) -> DataFrame:
    """Typed job runs started in [start, end] with capacity, run time and cost; all jobs unless chosen."""
    raw = _raw(spark, data_dir, "job_runs")
    if jobs:
        raw = J.combine_job_runs({j: raw.filter(F.col("job_name") == j).drop("job_name") for j in jobs})
    return J.load_job_runs(raw, start, end, rate)


def job_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: total runs and counts per status."""
    return J.job_status_counts(_job_runs(spark, data_dir))


def job_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: run-time statistics with an exact median over runs that took time."""
    return J.job_duration_stats(_job_runs(spark, data_dir))


def failed_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and timed-out job runs, newest first."""
    return J.failed_job_runs(_job_runs(spark, data_dir))


def job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All job runs, newest first."""
    return J.job_history(_job_runs(spark, data_dir))


def job_cost_summary(spark: SparkSession, data_dir: str, rate: float = J.DPU_HOUR_RATE) -> DataFrame:
    """Per job: total estimated cost, run count and average cost per run."""
    return J.job_cost_summary(_job_runs(spark, data_dir, rate=rate))


def job_cost_by_worker_type(spark: SparkSession, data_dir: str, rate: float = J.DPU_HOUR_RATE) -> DataFrame:
    """What each job costs on each worker type, to compare capacity choices."""
    raw = _raw(spark, data_dir, "job_runs")
    return J.job_cost_by_worker_type(J.load_job_runs(raw, rate=rate, extra=("worker_type",)))


def _points(spark: SparkSession, data_dir: str, prefix: str = "wh_sess") -> DataFrame:
    return M.load_metric_points(_raw(spark, data_dir, "metric_results"), prefix)


def metric_point_load(spark: SparkSession, data_dir: str, prefix: str = "wh_sess") -> DataFrame:
    """Metric query results unpacked into one point per timestamp with session, entity and run-id type."""
    return _points(spark, data_dir, prefix).select(*M.POINT_COLUMNS)


def metric_catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric points with label, unit, category and description from the fixed catalog."""
    return M.enrich_metrics(_points(spark, data_dir))


def metric_sessions(spark: SparkSession, data_dir: str, prefixes: list[str] | None = None,
                    entity: str | None = None) -> DataFrame:
    """Sessions reporting heap usage whose run id starts with a chosen prefix, with their entity."""
    return M.discover_sessions(_points(spark, data_dir), prefixes or ["wh_sess_"], entity)


def metric_buckets(spark: SparkSession, data_dir: str, period: int = 300) -> DataFrame:
    """Metric statistics per session, metric and five-minute period."""
    return M.bucket_metrics(_points(spark, data_dir), period)


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and metric: mean, peak, total and samples, preferring job-wide series."""
    return M.metric_summary(_points(spark, data_dir))


def health_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, six health figures from the metric summary."""
    return M.health_kpis(M.metric_summary(_points(spark, data_dir)))


def category_series(spark: SparkSession, data_dir: str, category: str = "Resource Utilization") -> DataFrame:
    """Time series of one metric category per entity, preferring job-wide series."""
    return M.category_series(_points(spark, data_dir), category)


def entity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities with their number of distinct sessions."""
    return M.entity_sessions(_points(spark, data_dir))


def session_cost(spark: SparkSession, data_dir: str, worker_type: str = "G.1X", rate: float = 0.44) -> DataFrame:
    """Estimated DPU-hours and cost per entity from active-executor points."""
    return M.session_cost(_points(spark, data_dir), worker_type, rate)


def provisioning_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity, findings on memory, CPU, spill, task failures and executor scaling."""
    return M.provisioning_findings(_points(spark, data_dir))


def executor_demand_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-executor points paired with the nearest demand point in time, in long form."""
    return M.executor_demand_series(_points(spark, data_dir))


def entity_comparison(spark: SparkSession, data_dir: str, metric: str = M.HEAP_USAGE) -> DataFrame:
    """Entities compared on one metric, largest first."""
    return M.compare_entities(_points(spark, data_dir), metric)


# SQL (DuckDB) stating what these analyses return, over the ``workflow_executions``, ``job_runs`` and ``metric_results`` views.

_ENV_1, _ENV_2 = r"^raw-to-base-(.+)-eu-west-1$", r"^base-to-prepared-(.+)-eu-west-1$"
_ENTITY_RE = r"^(.+)_(\d+)_([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}.*)$"


def _env_sql(name: str) -> str:
    return (f"CASE WHEN regexp_matches({name}, '{_ENV_1}') THEN regexp_extract({name}, '{_ENV_1}', 1) "
            f"WHEN regexp_matches({name}, '{_ENV_2}') THEN regexp_extract({name}, '{_ENV_2}', 1) ELSE '' END")


def _exec_entity_sql(name: str) -> str:
    return (f"CASE WHEN regexp_matches({name}, '{_ENTITY_RE}') THEN regexp_extract({name}, '{_ENTITY_RE}', 1) "
            f"ELSE {name} END")


EXECUTIONS_CTE = f"""execs AS (
  SELECT state_machine_arn, {_env_sql("regexp_extract(state_machine_arn, '[^:]*$')")} AS environment,
         execution_arn, name AS execution_name, status, start_date AS start_time, stop_date AS stop_time,
         (epoch_us(stop_date) - epoch_us(start_date)) / 1e6 AS duration_seconds,
         CASE WHEN status IN ('FAILED', 'TIMED_OUT') THEN
              CASE WHEN details IS NULL THEN 'Error retrieving details' ELSE details.error END END AS error_name,
         CASE WHEN status IN ('FAILED', 'TIMED_OUT') AND details IS NOT NULL THEN details.cause END AS error_cause
  FROM (SELECT DISTINCT * FROM workflow_executions))"""
_EX = f"WITH {EXECUTIONS_CTE}"

WORKFLOW_EXECUTION_LOAD_SQL = f"{_EX} SELECT * FROM execs"
WORKFLOW_EXECUTION_TABLE_SQL = WORKFLOW_EXECUTION_LOAD_SQL
EXECUTION_KPIS_SQL = f"""{_EX}
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'RUNNING') AS running,
       count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'TIMED_OUT') AS timed_out, count(*) FILTER (WHERE status = 'ABORTED') AS aborted
FROM execs"""
ERROR_FREQUENCY_SQL = f"""{_EX}
SELECT error_name, count(*) AS executions FROM execs WHERE status IN ('FAILED', 'TIMED_OUT') GROUP BY error_name"""
FAILED_EXECUTIONS_SQL = f"{_EX} SELECT * FROM execs WHERE status IN ('FAILED', 'TIMED_OUT')"
EXECUTION_HISTORY_SQL = f"{_EX} SELECT *, {_exec_entity_sql('execution_name')} AS entity FROM execs"
DURATION_BY_ENVIRONMENT_SQL = f"""{_EX}
SELECT environment, count(*) AS executions, min(duration_seconds) AS min_s, max(duration_seconds) AS max_s,
       avg(duration_seconds) AS mean_s, median(duration_seconds) AS median_s
FROM execs WHERE duration_seconds IS NOT NULL GROUP BY environment"""
STATUS_BY_ENVIRONMENT_SQL = f"""{_EX}
SELECT 'environment' AS scope, environment, status, count(*) AS executions FROM execs GROUP BY environment, status
UNION ALL
SELECT 'all', NULL, status, count(*) FROM execs GROUP BY status"""
ENTITY_PERFORMANCE_SQL = f"""{_EX},
ent AS (SELECT *, {_exec_entity_sql('execution_name')} AS entity FROM execs)
SELECT entity, count(duration_seconds) AS finished, avg(duration_seconds) AS mean_s, min(duration_seconds) AS min_s,
       max(duration_seconds) AS max_s, median(duration_seconds) AS median_s,
       100.0 * count(*) FILTER (WHERE status = 'SUCCEEDED') / count(*) AS success_pct
FROM ent GROUP BY entity HAVING count(duration_seconds) > 0"""
LIVE_EXECUTIONS_SQL = f"""{_EX},
now_ AS (SELECT greatest(max(start_time), max(stop_time)) AS n FROM execs),
running AS (SELECT *, {_exec_entity_sql('execution_name')} AS entity FROM execs WHERE status = 'RUNNING')
SELECT execution_arn, entity, start_time, (epoch_us((SELECT n FROM now_)) - epoch_us(start_time)) / 1e6 AS elapsed_s,
       count(*) OVER (PARTITION BY entity) AS running_in_entity
FROM running"""
RESOURCE_MATCH_SQL = f"""
SELECT DISTINCT regexp_extract(state_machine_arn, '[^:]*$') AS name,
       {_env_sql("regexp_extract(state_machine_arn, '[^:]*$')")} AS environment
FROM workflow_executions WHERE regexp_extract(state_machine_arn, '[^:]*$') GLOB '*-prod-*'"""

_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"


def _iso_sql(col: str) -> str:
    t = col
    return (f"CASE WHEN regexp_matches({t}, '{_ISO}') THEN "
            f"CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN try_cast({t} AS TIMESTAMPTZ) "
            f"ELSE timezone('UTC', try_cast({t} AS TIMESTAMP)) END END")


JOB_RUNS_CTE = f"""runs AS (
  SELECT job_name, id AS job_run_id, job_run_state AS status, {_iso_sql('started_on')} AS start_time,
         {_iso_sql('completed_on')} AS completion_time,
         coalesce(execution_time, 0)::DOUBLE AS execution_time_sec,
         coalesce(max_capacity, number_of_workers::DOUBLE, 0.0) AS dpu_count, error_message,
         coalesce(max_capacity, number_of_workers::DOUBLE, 0.0) * coalesce(execution_time, 0)::DOUBLE / 3600.0 * 0.44
           AS cost_usd, worker_type
  FROM (SELECT DISTINCT * FROM job_runs)),
ok_runs AS (SELECT * EXCLUDE (worker_type) FROM runs WHERE start_time IS NOT NULL)"""
_JR = f"WITH {JOB_RUNS_CTE}"

JOB_RUN_LOAD_SQL = f"{_JR} SELECT * FROM ok_runs"
JOB_HISTORY_SQL = JOB_RUN_LOAD_SQL
JOB_STATUS_COUNTS_SQL = f"""{_JR}
SELECT job_name, count(*) AS total, count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'TIMEOUT') AS timeout,
       count(*) FILTER (WHERE status = 'RUNNING') AS running, count(*) FILTER (WHERE status = 'STOPPED') AS stopped
FROM ok_runs GROUP BY job_name"""
JOB_DURATION_STATS_SQL = f"""{_JR}
SELECT job_name, count(*) AS runs, min(execution_time_sec) AS min_s, max(execution_time_sec) AS max_s,
       avg(execution_time_sec) AS mean_s, median(execution_time_sec) AS median_s
FROM ok_runs WHERE execution_time_sec > 0 GROUP BY job_name"""
FAILED_JOB_RUNS_SQL = f"{_JR} SELECT * FROM ok_runs WHERE status IN ('FAILED', 'TIMEOUT')"
JOB_COST_SUMMARY_SQL = f"""{_JR}
SELECT job_name, sum(cost_usd) AS total_cost, count(*) AS runs, sum(cost_usd) / count(*) AS avg_cost
FROM ok_runs GROUP BY job_name"""
JOB_COST_BY_WORKER_TYPE_SQL = f"""{_JR}
SELECT worker_type, job_name, count(*) AS runs, sum(dpu_count * execution_time_sec / 3600) AS dpu_hours,
       sum(cost_usd) AS total_cost, sum(cost_usd) / count(*) AS avg_cost, avg(execution_time_sec) AS avg_run_s
FROM runs WHERE start_time IS NOT NULL GROUP BY worker_type, job_name"""

_PREFIX = "wh_sess_"
_SRC = f"CASE WHEN starts_with(job_run_id, '{_PREFIX}') THEN job_run_id ELSE job_name END"
_POINT_ENTITY = (
    f"CASE WHEN coalesce(starts_with(job_run_id, '{_PREFIX}'), false) OR coalesce(starts_with(job_name, '{_PREFIX}'), false) "
    f"THEN coalesce(nullif(regexp_replace(substr({_SRC}, {len(_PREFIX) + 1}), '_[0-9]{{8}}$', ''), ''), {_SRC}) "
    f"WHEN coalesce(starts_with(job_run_id, 'etl-dbt-session__'), false) THEN 'etl-dbt-session' ELSE job_name END"
)
POINTS_CTE = f"""points AS (
  SELECT query_id, job_name, job_run_id, {_POINT_ENTITY} AS entity, metric_name, metric_type,
         CASE WHEN job_run_id = 'ALL' THEN 'ALL' ELSE 'session' END AS run_id_type,
         timestamps[i] AS timestamp,
         CASE WHEN isnan(values[i]) THEN NULL ELSE values[i] END AS average,
         CASE WHEN isnan(values[i]) THEN NULL ELSE values[i] END AS maximum,
         CASE WHEN isnan(values[i]) THEN NULL ELSE values[i] END AS minimum,
         CASE WHEN isnan(values[i]) THEN NULL ELSE values[i] END AS sum
  FROM (SELECT *, unnest(range(1, least(len(timestamps), len(values)) + 1)) AS i
        FROM metric_results WHERE metric_name IS NOT NULL))"""
_PT = f"WITH {POINTS_CTE}"

METRIC_POINT_LOAD_SQL = f"{_PT} SELECT * FROM points"
_CATALOG_VALUES = ",\n".join(
    "(" + ", ".join("'" + str(v).replace("'", "''") + "'" for v in row) + ")" for row in M.METRIC_CATALOG)
METRIC_CATALOG_ENRICH_SQL = f"""{_PT},
catalog AS (SELECT * FROM (VALUES {_CATALOG_VALUES}) t(metric_name, label, unit, category, description))
SELECT p.*, coalesce(c.label, p.metric_name) AS label, coalesce(c.unit, '') AS unit,
       coalesce(c.category, 'Other') AS category, coalesce(c.description, '') AS description
FROM points p LEFT JOIN catalog c ON c.metric_name = p.metric_name"""
METRIC_SESSIONS_SQL = f"""{_PT}
SELECT DISTINCT job_name, job_run_id, entity FROM points
WHERE ends_with(metric_name, 'jvm.heap.usage') AND starts_with(job_run_id, '{_PREFIX}')"""
METRIC_BUCKETS_SQL = f"""{_PT}
SELECT job_name, job_run_id, metric_name, to_timestamp(floor(epoch(timestamp) / 300) * 300) AS period_start,
       avg(average) AS avg_value, max(average) AS max_value, min(average) AS min_value, sum(average) AS sum_value,
       count(*) AS samples
FROM points WHERE average IS NOT NULL GROUP BY 1, 2, 3, 4"""


def _pref(agg: str, col: str, flag: str = "run_id_type = 'ALL'") -> str:
    return f"CASE WHEN bool_or({flag}) THEN {agg}({col}) FILTER (WHERE {flag}) ELSE {agg}({col}) END"


SUMMARY_CTE = f"""summary AS (
  SELECT entity, metric_name, {_pref('avg', 'average')} AS mean_value, {_pref('max', 'maximum')} AS peak,
         {_pref('sum', 'sum')} AS total, {_pref('count', 'average')} AS samples
  FROM points GROUP BY entity, metric_name)"""
METRIC_SUMMARY_SQL = f"{_PT}, {SUMMARY_CTE} SELECT * FROM summary"
HEALTH_KPIS_SQL = f"""{_PT}, {SUMMARY_CTE}
SELECT entity, {", ".join(f"max(peak) FILTER (WHERE metric_name = '{m}') AS {n}" for n, m in M.HEALTH_FIGURES)}
FROM summary GROUP BY entity"""
CATEGORY_SERIES_SQL = f"""{_PT},
cat AS (SELECT *, CASE WHEN contains(metric_name, 'ExecutorAllocationManager') THEN 'Executor Scaling'
          WHEN contains(metric_name, 'jvm.heap') OR contains(metric_name, 'cpuSystemLoad')
            OR contains(metric_name, 'diskSpaceUsed_MB') THEN 'Resource Utilization'
          WHEN contains(metric_name, 's3.filesystem') OR ends_with(metric_name, 'aggregate.bytesRead')
            OR ends_with(metric_name, 'aggregate.recordsRead') THEN 'I/O & Data Volume'
          WHEN starts_with(metric_name, 'glue.driver.aggregate.') THEN 'Shuffle & Task Performance'
          ELSE 'Other' END AS category FROM points),
picked AS (SELECT *, bool_or(run_id_type = 'ALL') OVER (PARTITION BY entity, metric_name) AS has_all
           FROM cat WHERE category = 'Resource Utilization')
SELECT entity, metric_name, job_run_id, timestamp, average FROM picked WHERE NOT has_all OR run_id_type = 'ALL'"""
ENTITY_SESSIONS_SQL = f"""{_PT}
SELECT entity, count(DISTINCT job_run_id) FILTER (WHERE run_id_type = 'session') AS sessions
FROM points GROUP BY entity"""
_EXEC = "glue.driver.ExecutorAllocationManager.executors.numberAllExecutors"
_NEED = "glue.driver.ExecutorAllocationManager.executors.numberMaxNeededExecutors"
SESSION_COST_SQL = f"""{_PT},
e AS (SELECT *, (average + 1) * {300 / 3600.0 * 1.0!r} AS dpu_h FROM points WHERE metric_name = '{_EXEC}'),
g AS (SELECT entity, {_pref('sum', 'dpu_h', "run_id_type = 'session'")} AS dpu_hours,
             {_pref('avg', 'average', "run_id_type = 'session'")} AS avg_executors,
             {_pref('max', 'maximum', "run_id_type = 'session'")} AS peak_executors
      FROM e GROUP BY entity)
SELECT entity, dpu_hours, dpu_hours * 0.44 AS cost, avg_executors, peak_executors FROM g"""
PROVISIONING_FINDINGS_SQL = f"""{_PT},
f AS (
  SELECT entity,
    coalesce(max(maximum) FILTER (WHERE metric_name = '{M.HEAP_USAGE}'), 0.0) AS heap,
    coalesce(max(maximum) FILTER (WHERE metric_name = '{M.CPU_LOAD}'), 0.0) AS cpu,
    coalesce(sum(sum) FILTER (WHERE metric_name = '{M.DISK_SPILL}'), 0.0) AS spill,
    coalesce(sum(sum) FILTER (WHERE metric_name = '{M.FAILED_TASKS}'), 0.0) AS failed,
    coalesce(CASE WHEN bool_or(metric_name = '{_EXEC}' AND run_id_type = 'session')
                  THEN avg(average) FILTER (WHERE metric_name = '{_EXEC}' AND run_id_type = 'session')
                  ELSE avg(average) FILTER (WHERE metric_name = '{_EXEC}') END, 0.0) AS ex,
    coalesce(avg(average) FILTER (WHERE metric_name = '{_NEED}'), 0.0) AS need,
    bool_or(metric_name = '{_EXEC}') AS has_exec
  FROM points GROUP BY entity),
findings AS (
  SELECT entity, CASE WHEN heap > 0.9 THEN 'Memory Critical' WHEN heap > 0.75 THEN 'Memory Elevated'
                      WHEN heap > 0 AND heap < 0.4 THEN 'Memory Under-utilized' WHEN heap > 0 THEN 'Memory OK' END AS finding
  FROM f WHERE has_exec
  UNION ALL SELECT entity, CASE WHEN cpu > 0.85 THEN 'CPU Saturated' WHEN cpu > 0 AND cpu < 0.2 THEN 'CPU Under-utilized'
                                WHEN cpu > 0 THEN 'CPU OK' END FROM f WHERE has_exec
  UNION ALL SELECT entity, CASE WHEN spill > 0 THEN 'Disk Spill Detected' END FROM f WHERE has_exec
  UNION ALL SELECT entity, CASE WHEN failed > 0 THEN 'Task Failures' END FROM f WHERE has_exec
  UNION ALL SELECT entity, CASE WHEN ex > 0 AND need > 0 THEN
                                  CASE WHEN ex / need < 0.5 THEN 'Scaling Lag'
                                       WHEN need < 0.5 * ex THEN 'Over-provisioned Executors' END END
            FROM f WHERE has_exec)
SELECT entity, finding FROM findings WHERE finding IS NOT NULL"""
ENTITY_COMPARISON_SQL = f"""{_PT},
m AS (SELECT * FROM points WHERE metric_name = '{M.HEAP_USAGE}'),
picked AS (SELECT * FROM m WHERE run_id_type = 'ALL' OR NOT EXISTS (SELECT 1 FROM m WHERE run_id_type = 'ALL'))
SELECT entity, avg(average) AS value FROM picked GROUP BY entity"""
