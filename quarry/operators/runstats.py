"""Run analytics over classified node runs and over run-result artifacts.

"Completed" means any final status except ``running``, so ``unknown`` counts
as completed. Node-run frames have the columns invocation_id, entity,
model_name, final_status, start_time, end_time, duration_s and thread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import node_name

SUCCESS_STATUSES = ("OK", "pass")


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def _ts(now) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def run_kpis(nodes: DataFrame) -> DataFrame:
    """One row of headline figures; counts are 0 and times NULL when there are no node runs."""
    s = F.col("final_status")
    return nodes.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s.isin(*SUCCESS_STATUSES)).alias("succeeded"),
        F.count_if(s == "error").alias("failed"),
        F.count_if(s == "skipped").alias("skipped"),
        F.count_if(s == "running").alias("running"),
        F.count_if(s == "unknown").alias("unknown"),
        F.count_distinct("entity").alias("entities"),
        F.min("start_time").alias("earliest_start"),
        F.max("end_time").alias("latest_end"),
    )


def data_range(records: DataFrame) -> DataFrame:
    """Earliest start and latest end of a set of run records or node runs."""
    return records.agg(F.min("start_time").alias("earliest_start"), F.max("end_time").alias("latest_end"))


def test_kpis(test_nodes: DataFrame) -> DataFrame:
    """Tests in total, passed, failed (error or fail) and the rest."""
    s = F.col("final_status")
    out = test_nodes.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s.isin(*SUCCESS_STATUSES)).alias("passed"),
        F.count_if(s.isin("error", "fail")).alias("failed"),
    )
    return out.withColumn("other", F.col("total") - F.col("passed") - F.col("failed"))


def completed_nodes(nodes: DataFrame, invocation: str | None = None, entity: str | None = None) -> DataFrame:
    """Completed node runs, optionally of one invocation or entity, by entity then longest first."""
    out = nodes.filter(F.col("final_status") != "running")
    if invocation is not None:
        out = out.filter(F.col("invocation_id") == invocation)
    if entity is not None:
        out = out.filter(F.col("entity") == entity)
    return out.orderBy(F.col("entity").asc(), F.col("duration_s").desc_nulls_last())


def node_status_distribution(nodes: DataFrame) -> DataFrame:
    """Completed node runs per final status."""
    return (
        nodes.filter(F.col("final_status") != "running")
        .groupBy("final_status")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


def invocation_spans(nodes: DataFrame) -> DataFrame:
    """Latest end minus earliest start, in seconds, per (entity, invocation) with both."""
    return (
        nodes.groupBy("entity", "invocation_id")
        .agg(F.min("start_time").alias("first_start"), F.max("end_time").alias("last_end"))
        .filter(F.col("first_start").isNotNull() & F.col("last_end").isNotNull())
        .withColumn("span_s", _seconds_between(F.col("first_start"), F.col("last_end")))
    )


def entity_wall_clock(nodes: DataFrame) -> DataFrame:
    """Per entity: average, minimum and maximum invocation span, and the number of spans."""
    return invocation_spans(nodes).groupBy("entity").agg(
        F.avg("span_s").alias("avg_s"),
        F.min("span_s").alias("min_s"),
        F.max("span_s").alias("max_s"),
        F.count(F.lit(1)).alias("runs"),
    )


def entity_summary(nodes: DataFrame) -> DataFrame:
    """Per entity: errors, distinct models and wall-clock figures (NULL, runs 0, without spans)."""
    base = nodes.groupBy("entity").agg(
        F.count_if(F.col("final_status") == "error").alias("errors"),
        F.count_distinct("model_name").alias("models"),
    )
    wall = entity_wall_clock(nodes).withColumnRenamed("entity", "_wall_entity")
    return base.join(wall, base["entity"].eqNullSafe(wall["_wall_entity"]), "left").select(
        "entity", "errors", "models", "avg_s", "min_s", "max_s",
        F.coalesce(F.col("runs"), F.lit(0)).alias("runs"),
    )


def model_duration_stats(nodes: DataFrame, entity: str | None = None) -> DataFrame:
    """Per (entity, model): duration statistics and its sorted distinct invocations; slowest first."""
    timed = nodes.filter(F.col("duration_s").isNotNull())
    if entity is not None:
        timed = timed.filter(F.col("entity") == entity)
    return (
        timed.groupBy("entity", "model_name")
        .agg(
            F.avg("duration_s").alias("avg_s"),
            F.min("duration_s").alias("min_s"),
            F.max("duration_s").alias("max_s"),
            F.count(F.lit(1)).alias("runs"),
            F.array_join(F.array_sort(F.collect_set("invocation_id")), ", ").alias("invocations"),
        )
        .orderBy(F.col("avg_s").desc())
    )


def entity_timeline(nodes: DataFrame, now) -> DataFrame:
    """One span per (invocation, entity) with model and error counts and an overall status.

    Status precedence: ``error``, then ``running``, then ``OK`` if every run is
    OK, pass or skipped, else ``unknown``. A span with no end runs to ``now``.
    """
    s = F.col("final_status")
    grouped = nodes.groupBy("invocation_id", "entity").agg(
        F.min("start_time").alias("span_start"),
        F.max("end_time").alias("last_end"),
        F.count(F.lit(1)).alias("models"),
        F.count_if(s == "error").alias("errors"),
        F.bool_or(s == "running").alias("any_running"),
        F.bool_and(s.isin("OK", "pass", "skipped")).alias("all_ok"),
    )
    status = (
        F.when(F.col("errors") > 0, F.lit("error"))
        .when(F.col("any_running"), F.lit("running"))
        .when(F.col("all_ok"), F.lit("OK"))
        .otherwise(F.lit("unknown"))
    )
    return grouped.select(
        "invocation_id", "entity", "span_start",
        F.coalesce(F.col("last_end"), _ts(now)).alias("span_end"),
        "models", "errors", status.alias("status"),
    )


def live_nodes(nodes: DataFrame, now, expected_seconds: float = 120.0) -> DataFrame:
    """Running node runs with elapsed seconds, a progress estimate and a running count per entity."""
    running = nodes.filter(F.col("final_status") == "running")
    per_entity = running.groupBy(F.col("entity").alias("_run_entity")).agg(
        F.count(F.lit(1)).alias("running_in_entity"))
    elapsed = _seconds_between(F.col("start_time"), _ts(now))
    return running.join(per_entity, running["entity"].eqNullSafe(per_entity["_run_entity"]), "left").select(
        "invocation_id", "entity", "model_name", "start_time",
        elapsed.alias("elapsed_s"),
        F.least(elapsed / F.lit(expected_seconds), F.lit(1.0)).alias("progress"),
        "running_in_entity",
    )


METRIC_COLUMNS = ["invocation_id", "timestamp", "metric_name", "model_name", "resource_type", "status", "value"]


def run_result_metrics(results: DataFrame) -> DataFrame:
    """Metric rows of run-result artifacts: five summary rows per run and two rows per node result.

    Summary rows count results, passes (success, pass), failures (error, fail)
    and skips, and sum execution times (NULL as 0). Per result, the execution
    time carries the model name and resource type, and the 1/0 success flag the
    model name and status, as they are published.
    """
    items = F.coalesce(F.col("results"), F.array())
    st = F.col("r.status")
    summary = results.select(
        "invocation_id", F.col("generated_at").alias("timestamp"),
        F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, r: acc + 1).alias("total"),
        F.size(F.filter(items, lambda r: r["status"].isin("success", "pass"))).alias("passed"),
        F.size(F.filter(items, lambda r: r["status"].isin("error", "fail"))).alias("failed"),
        F.size(F.filter(items, lambda r: r["status"] == "skipped")).alias("skipped"),
        F.aggregate(items, F.lit(0.0), lambda acc, r: acc + F.coalesce(r["execution_time"], F.lit(0.0))).alias("time"),
    )
    summary_rows = summary.select(
        "invocation_id", "timestamp",
        F.inline(F.array(
            F.struct(F.lit("ModelsTotal").alias("metric_name"), F.col("total").cast("double").alias("value")),
            F.struct(F.lit("ModelsPassed").alias("metric_name"), F.col("passed").cast("double").alias("value")),
            F.struct(F.lit("ModelsFailed").alias("metric_name"), F.col("failed").cast("double").alias("value")),
            F.struct(F.lit("ModelsSkipped").alias("metric_name"), F.col("skipped").cast("double").alias("value")),
            F.struct(F.lit("TotalExecutionTime").alias("metric_name"), F.col("time").cast("double").alias("value")),
        )),
    ).select(
        "invocation_id", "timestamp", "metric_name",
        F.lit(None).cast("string").alias("model_name"),
        F.lit(None).cast("string").alias("resource_type"),
        F.lit(None).cast("string").alias("status"),
        "value",
    )
    per_node = results.select("invocation_id", F.col("generated_at").alias("timestamp"),
                              F.explode(items).alias("r"))
    uid = F.coalesce(F.col("r.unique_id"), F.lit("unknown"))
    has_dot = uid.contains(".")
    model = F.when(has_dot, node_name(uid)).otherwise(uid)
    rtype = F.when(has_dot, F.substring_index(uid, ".", 1)).otherwise(F.lit("unknown"))
    status = F.coalesce(st, F.lit("unknown"))
    node_rows = per_node.select(
        "invocation_id", "timestamp",
        F.inline(F.array(
            F.struct(
                F.lit("ModelExecutionTime").alias("metric_name"), model.alias("model_name"),
                rtype.alias("resource_type"), F.lit(None).cast("string").alias("status"),
                F.coalesce(F.col("r.execution_time"), F.lit(0.0)).alias("value"),
            ),
            F.struct(
                F.lit("ModelStatus").alias("metric_name"), model.alias("model_name"),
                F.lit(None).cast("string").alias("resource_type"), status.alias("status"),
                F.when(st.isin("success", "pass"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
            ),
        )),
    )
    return summary_rows.unionByName(node_rows).select(*METRIC_COLUMNS)


def publish_in_batches(metrics: DataFrame, send: Callable[[list[dict]], None], batch_size: int = 25) -> None:
    """Send metric rows from the executors in requests of at most ``batch_size`` rows."""

    def send_partition(rows: Iterable) -> None:
        batch = []
        for row in rows:
            batch.append(row.asDict())
            if len(batch) == batch_size:
                send(batch)
                batch = []
        if batch:
            send(batch)

    metrics.foreachPartition(send_partition)


# Alarm rules: metric, threshold, and the rule's name.
ALARM_RULES = [
    ("failed_models", "ModelsFailed", 1.0),
    ("slow_run", "TotalExecutionTime", 1800.0),
]


def threshold_alarms(metrics: DataFrame, period_seconds: int = 300, rules=ALARM_RULES) -> DataFrame:
    """Tumbling windows in which a rule's metric reaches its threshold, with the maximum.

    Values are aggregated over all dimensions of a metric; a window without
    data never breaches.
    """
    rule_df = metrics.sparkSession.createDataFrame(rules, "rule string, metric_name string, threshold double")
    window = F.window("timestamp", f"{period_seconds} seconds")
    maxima = (
        metrics.filter(F.col("metric_name").isin(*[m for _, m, _ in rules]))
        .groupBy(window.alias("w"), "metric_name")
        .agg(F.max("value").alias("max_value"))
    )
    return (
        maxima.join(F.broadcast(rule_df), "metric_name")
        .filter(F.col("max_value") >= F.col("threshold"))
        .select(F.col("w.start").alias("window_start"), "rule", "max_value")
    )
