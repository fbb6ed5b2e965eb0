"""Workflow executions: typed loading and the execution analytics built on it.

An execution row has the state machine, its environment, the execution's
ARN and name, status, start and stop times, duration in seconds (NULL while
running) and error name and cause (only for failed and timed-out runs).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import environment, execution_entity
from quarry.operators.stats import median_by
from quarry.sources.schemas import EXECUTIONS

FAILED_STATUSES = ("FAILED", "TIMED_OUT")
EXECUTION_STATUSES = ("RUNNING", "SUCCEEDED", "FAILED", "TIMED_OUT", "ABORTED")
# Error name used when an execution's detail lookup failed.
DETAILS_MISSING = "Error retrieving details"


def machine_name(arn: Column) -> Column:
    """A state machine's name: the text after the last ':' of its ARN."""
    return F.substring_index(arn, ":", -1)


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def load_executions(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Exported execution records to typed executions, starts in [start, end] (both inclusive).

    Identical rows count once. Error name and cause are filled only for failed
    and timed-out executions; a missing detail record gives the fallback name.
    """
    rows = raw.distinct()
    if start is not None:
        rows = rows.filter(F.col("start_date") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.filter(F.col("start_date") <= F.lit(end).cast("timestamp"))
    failed = F.col("status").isin(*FAILED_STATUSES)
    return rows.select(
        "state_machine_arn",
        environment(machine_name(F.col("state_machine_arn"))).alias("environment"),
        "execution_arn",
        F.col("name").alias("execution_name"),
        "status",
        F.col("start_date").alias("start_time"),
        F.col("stop_date").alias("stop_time"),
        _seconds(F.col("start_date"), F.col("stop_date")).alias("duration_seconds"),
        F.when(failed, F.coalesce(F.col("details.error"), F.when(F.col("details").isNull(), F.lit(DETAILS_MISSING))))
        .alias("error_name"),
        F.when(failed & F.col("details").isNotNull(), F.col("details.cause")).alias("error_cause"),
    ).select(*[f.name for f in EXECUTIONS.fields])


def glob_to_regex(glob: str) -> str:
    """An anchored regular expression for a glob: '*' any run, '?' one character, the rest literal."""
    parts = [".*" if ch == "*" else "." if ch == "?" else re.escape(ch) for ch in glob]
    return "(?s)^" + "".join(parts) + "$"


def match_resources(names: DataFrame, glob: str, name_col: str = "name") -> DataFrame:
    """Names matching a glob (whole name, case-sensitive), with their environment."""
    return names.filter(F.col(name_col).rlike(glob_to_regex(glob))).select(
        F.col(name_col).alias("name"), environment(F.col(name_col)).alias("environment")
    )


def state_machines(raw: DataFrame) -> DataFrame:
    """Distinct state machine names seen in execution records."""
    return raw.select(machine_name(F.col("state_machine_arn")).alias("name")).distinct()


def filter_environments(execs: DataFrame, envs: list[str] | None = None) -> DataFrame:
    """Executions of the chosen environments; an empty choice keeps all."""
    return execs.filter(F.col("environment").isin(list(envs))) if envs else execs


def execution_kpis(execs: DataFrame) -> DataFrame:
    """Total executions and counts per status."""
    s = F.col("status")
    return execs.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(s == st).alias(st.lower()) for st in EXECUTION_STATUSES],
    )


def error_frequency(execs: DataFrame) -> DataFrame:
    """Failed and timed-out executions per error name (NULL a group), most frequent first."""
    return (
        execs.filter(F.col("status").isin(*FAILED_STATUSES))
        .groupBy("error_name")
        .agg(F.count(F.lit(1)).alias("executions"))
        .orderBy(F.col("executions").desc())
    )


def failed_executions(execs: DataFrame) -> DataFrame:
    """Failed and timed-out executions with error and cause, newest first."""
    return execs.filter(F.col("status").isin(*FAILED_STATUSES)).orderBy(F.col("start_time").desc())


def with_entity(execs: DataFrame) -> DataFrame:
    return execs.withColumn("entity", execution_entity(F.col("execution_name")))


def execution_history(execs: DataFrame, entity: str | None = None) -> DataFrame:
    """All executions (or one entity's) with their entity, newest first."""
    out = with_entity(execs)
    if entity is not None:
        out = out.filter(F.col("entity") == entity)
    return out.orderBy(F.col("start_time").desc())


def duration_by_environment(execs: DataFrame) -> DataFrame:
    """Per environment: count, minimum, maximum, mean and exact median duration of finished executions."""
    done = execs.filter(F.col("duration_seconds").isNotNull())
    stats = done.groupBy("environment").agg(
        F.count(F.lit(1)).alias("executions"),
        F.min("duration_seconds").alias("min_s"),
        F.max("duration_seconds").alias("max_s"),
        F.avg("duration_seconds").alias("mean_s"),
    )
    med = median_by(done, ["environment"], "duration_seconds", out="median_s")
    return stats.join(med, "environment").select("environment", "executions", "min_s", "max_s", "mean_s", "median_s")


def duration_by_environment_approx(execs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per environment: exact count and an approximate median duration (rank error at most n / accuracy)."""
    done = execs.filter(F.col("duration_seconds").isNotNull())
    return done.groupBy("environment").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_seconds", 0.5, accuracy).alias("approx_median_s"),
    )


def status_by_environment(execs: DataFrame) -> DataFrame:
    """Counts per (environment, status) and per status over all environments, in one aggregate."""
    rolled = execs.rollup("status", "environment").agg(F.count(F.lit(1)).alias("executions"),
                                                        F.grouping_id().alias("_g"))
    return rolled.filter(F.col("_g") < 2).select(
        F.when(F.col("_g") == 0, F.lit("environment")).otherwise(F.lit("all")).alias("scope"),
        F.when(F.col("_g") == 0, F.col("environment")).alias("environment"),
        "status",
        "executions",
    )


def entity_performance(execs: DataFrame) -> DataFrame:
    """Per entity: finished count, mean, minimum, maximum and median duration, and success rate over all runs."""
    ent = with_entity(execs)
    finished = F.col("duration_seconds").isNotNull()
    stats = ent.groupBy("entity").agg(
        F.count_if(finished).alias("finished"),
        F.avg("duration_seconds").alias("mean_s"),
        F.min("duration_seconds").alias("min_s"),
        F.max("duration_seconds").alias("max_s"),
        (F.lit(100.0) * F.count_if(F.col("status") == "SUCCEEDED") / F.count(F.lit(1))).alias("success_pct"),
    ).filter(F.col("finished") > 0)
    med = median_by(ent.filter(finished), ["entity"], "duration_seconds", out="median_s")
    return stats.join(med, "entity").select("entity", "finished", "mean_s", "min_s", "max_s", "median_s",
                                            "success_pct")


def live_executions(execs: DataFrame, now) -> DataFrame:
    """Running executions with elapsed seconds and the number running per entity."""
    now_col = F.lit(now).cast("timestamp")
    running = with_entity(execs).filter(F.col("status") == "RUNNING")
    per_entity = running.groupBy(F.col("entity").alias("_e")).agg(F.count(F.lit(1)).alias("running_in_entity"))
    return running.join(per_entity, running["entity"].eqNullSafe(per_entity["_e"]), "left").select(
        "execution_arn", "entity", "start_time",
        _seconds(F.col("start_time"), now_col).alias("elapsed_s"),
        "running_in_entity",
    )
