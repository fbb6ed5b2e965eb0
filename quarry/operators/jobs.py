"""Job runs: typed loading with capacity and cost, and the job analytics built on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import parse_iso_timestamp
from quarry.operators.stats import median_by

# Price of one capacity unit (DPU) for one hour, in US dollars.
DPU_HOUR_RATE = 0.44
JOB_STATUSES = ("SUCCEEDED", "FAILED", "TIMEOUT", "RUNNING", "STOPPED")
FAILED_JOB_STATUSES = ("FAILED", "TIMEOUT")

JOB_RUN_COLUMNS = ["job_name", "job_run_id", "status", "start_time", "completion_time",
                   "execution_time_sec", "dpu_count", "error_message", "cost_usd"]


def run_cost(dpu, seconds, rate: float = DPU_HOUR_RATE):
    """Capacity units times seconds, in hours, times the hourly rate."""
    return dpu * seconds / F.lit(3600.0) * F.lit(rate)


def load_job_runs(raw: DataFrame, start=None, end=None, rate: float = DPU_HOUR_RATE,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Exported job runs to typed runs in [start, end] on start time, with capacity and cost.

    Identical rows count once; runs whose start does not parse are dropped and
    an unparsable completion becomes NULL. Run time defaults to 0; capacity is
    the maximum capacity, else the number of workers, else 0. ``extra`` names
    further columns of ``raw`` to keep.
    """
    rows = raw.distinct().select(
        "job_name",
        F.col("id").alias("job_run_id"),
        F.col("job_run_state").alias("status"),
        parse_iso_timestamp(F.col("started_on")).alias("start_time"),
        parse_iso_timestamp(F.col("completed_on")).alias("completion_time"),
        F.coalesce(F.col("execution_time"), F.lit(0)).cast("double").alias("execution_time_sec"),
        F.coalesce(F.col("max_capacity"), F.col("number_of_workers").cast("double"), F.lit(0.0)).alias("dpu_count"),
        "error_message",
        *extra,
    ).filter(F.col("start_time").isNotNull())
    if start is not None:
        rows = rows.filter(F.col("start_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.filter(F.col("start_time") <= F.lit(end).cast("timestamp"))
    return rows.withColumn("cost_usd", run_cost(F.col("dpu_count"), F.col("execution_time_sec"), rate)).select(
        *JOB_RUN_COLUMNS, *extra
    )


def combine_job_runs(runs_by_job: dict[str, DataFrame]) -> DataFrame:
    """Stack the runs of several jobs, tagging each with its job name."""
    tagged = [df.withColumn("job_name", F.lit(name)) for name, df in runs_by_job.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def job_status_counts(runs: DataFrame) -> DataFrame:
    """Per job: total runs and counts per status; other statuses count only in the total."""
    s = F.col("status")
    return runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(s == st).alias(st.lower()) for st in JOB_STATUSES],
    )


def job_duration_stats(runs: DataFrame) -> DataFrame:
    """Per job: count, minimum, maximum, mean and exact median run time of runs that took time."""
    timed = runs.filter(F.col("execution_time_sec") > 0)
    stats = timed.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("execution_time_sec").alias("min_s"),
        F.max("execution_time_sec").alias("max_s"),
        F.avg("execution_time_sec").alias("mean_s"),
    )
    med = median_by(timed, ["job_name"], "execution_time_sec", out="median_s")
    return stats.join(med, "job_name").select("job_name", "runs", "min_s", "max_s", "mean_s", "median_s")


def failed_job_runs(runs: DataFrame) -> DataFrame:
    """Failed and timed-out runs, newest first."""
    return runs.filter(F.col("status").isin(*FAILED_JOB_STATUSES)).orderBy(F.col("start_time").desc())


def job_history(runs: DataFrame) -> DataFrame:
    """All runs, newest first."""
    return runs.orderBy(F.col("start_time").desc())


def job_cost_summary(runs: DataFrame) -> DataFrame:
    """Per job: total cost, number of runs (zero-time runs included) and average cost per run."""
    return runs.groupBy("job_name").agg(
        F.sum("cost_usd").alias("total_cost"),
        F.count(F.lit(1)).alias("runs"),
    ).withColumn("avg_cost", F.col("total_cost") / F.col("runs"))


def job_cost_by_worker_type(runs: DataFrame) -> DataFrame:
    """Per worker type and job: runs, capacity hours, cost and mean run time; no worker type is a group of its own."""
    n = F.count(F.lit(1))
    return runs.groupBy("worker_type", "job_name").agg(
        n.alias("runs"),
        F.sum(F.col("dpu_count") * F.col("execution_time_sec") / 3600).alias("dpu_hours"),
        F.sum("cost_usd").alias("total_cost"),
        (F.sum("cost_usd") / n).alias("avg_cost"),
        F.avg("execution_time_sec").alias("avg_run_s"),
    )
