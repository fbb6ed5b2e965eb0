"""Workflow executions, job runs and resource metrics against SQL, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from row_comparison import assert_same
from quarry.operators import jobs as J
from quarry.operators import workflows as WF
from quarry.operators.ordered import asof_nearest, carry_last, running_sums
from quarry.operators.stats import median_by
from quarry.plans import operations as P

ORACLES = [
    ("workflow_execution_load", P.WORKFLOW_EXECUTION_LOAD_SQL),
    ("workflow_execution_table", P.WORKFLOW_EXECUTION_TABLE_SQL),
    ("execution_kpis", P.EXECUTION_KPIS_SQL),
    ("error_frequency", P.ERROR_FREQUENCY_SQL),
    ("failed_executions", P.FAILED_EXECUTIONS_SQL),
    ("execution_history", P.EXECUTION_HISTORY_SQL),
    ("duration_by_environment", P.DURATION_BY_ENVIRONMENT_SQL),
    ("status_by_environment", P.STATUS_BY_ENVIRONMENT_SQL),
    ("entity_performance", P.ENTITY_PERFORMANCE_SQL),
    ("live_executions", P.LIVE_EXECUTIONS_SQL),
    ("resource_match", P.RESOURCE_MATCH_SQL),
    ("job_run_load", P.JOB_RUN_LOAD_SQL),
    ("job_history", P.JOB_HISTORY_SQL),
    ("job_status_counts", P.JOB_STATUS_COUNTS_SQL),
    ("job_duration_stats", P.JOB_DURATION_STATS_SQL),
    ("failed_job_runs", P.FAILED_JOB_RUNS_SQL),
    ("job_cost_summary", P.JOB_COST_SUMMARY_SQL),
    ("job_cost_by_worker_type", P.JOB_COST_BY_WORKER_TYPE_SQL),
    ("metric_point_load", P.METRIC_POINT_LOAD_SQL),
    ("metric_catalog_enrich", P.METRIC_CATALOG_ENRICH_SQL),
    ("metric_sessions", P.METRIC_SESSIONS_SQL),
    ("metric_buckets", P.METRIC_BUCKETS_SQL),
    ("metric_summary", P.METRIC_SUMMARY_SQL),
    ("health_kpis", P.HEALTH_KPIS_SQL),
    ("category_series", P.CATEGORY_SERIES_SQL),
    ("entity_sessions", P.ENTITY_SESSIONS_SQL),
    ("session_cost", P.SESSION_COST_SQL),
    ("provisioning_findings", P.PROVISIONING_FINDINGS_SQL),
    ("entity_comparison", P.ENTITY_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_sql(spark, duck, data_dir, name, sql):
    assert_same(getattr(P, name)(spark, data_dir), duck, sql)


def test_median_is_exact_for_odd_even_and_duplicates(spark):
    rnd = random.Random(7)
    rows = [("a", float(v)) for v in range(1, 11)] + [("b", 5.0)] * 3 + [("b", 1.0)]
    rows += [("c", rnd.random()) for _ in range(5001)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in median_by(df, ["k"], "v", accuracy=100).collect()}
    import statistics

    for k in "abc":
        assert got[k] == pytest.approx(statistics.median([v for kk, v in rows if kk == k]))


def test_execution_duration_approx_is_within_rank_bound(spark, data_dir):
    execs = P._executions(spark, data_dir).filter(F.col("duration_seconds").isNotNull())
    approx = {r["environment"]: (r["n"], r["approx_median_s"]) for r in P.execution_duration_approx(spark, data_dir).collect()}
    for env, (n, value) in approx.items():
        vals = sorted(r[0] for r in execs.filter(F.col("environment") == env).select("duration_seconds").collect())
        ranks = [i + 1 for i, v in enumerate(vals) if v == value]
        assert any(abs(rk - n / 2) <= max(0.01 * n, 1) for rk in ranks)


def test_glob_is_anchored_and_literal(spark):
    names = spark.createDataFrame([("raw-to-base-prod-eu-west-1",), ("x.prod-1",), ("xprod",)], "name string")
    assert [r["name"] for r in WF.match_resources(names, "*-prod-*").collect()] == ["raw-to-base-prod-eu-west-1"]
    assert [r["name"] for r in WF.match_resources(names, "x.prod-?").collect()] == ["x.prod-1"]


def test_job_cost_and_unparsable_start(spark):
    # Made-up job runs for the test.
    raw = spark.createDataFrame([
        ("jr_1", "j", "SUCCEEDED", "2026-01-01T00:00:00Z", None, 1800, 2.0, None, "G.1X", None),
        ("jr_2", "j", "FAILED", "not a date", None, 10, None, 3, "G.1X", "x"),
        ("jr_3", "j", "RUNNING", "2026-01-02 00:00:00", None, None, None, None, None, None),
    ], "id string, job_name string, job_run_state string, started_on string, completed_on string, "
       "execution_time bigint, max_capacity double, number_of_workers int, worker_type string, error_message string")
    runs = {r["job_run_id"]: r for r in J.load_job_runs(raw).collect()}
    assert set(runs) == {"jr_1", "jr_3"}
    assert runs["jr_1"]["cost_usd"] == pytest.approx(0.44)
    assert runs["jr_3"]["dpu_count"] == 0.0 and runs["jr_3"]["execution_time_sec"] == 0.0


def test_nearest_match_equals_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    left = [("e", base + dt.timedelta(seconds=rnd.randrange(0, 50000)), float(i)) for i in range(200)]
    right_times = rnd.sample(range(0, 50000), 150)
    right = [("e", base + dt.timedelta(seconds=t), float(t)) for t in right_times]
    right += [("f", base, 1.0)]
    ldf = spark.createDataFrame(left + [("g", base, 9.0)], "entity string, timestamp timestamp, average double")
    rdf = spark.createDataFrame(right, "entity string, timestamp timestamp, average double")
    for bucket_seconds in (None, 600):
        matched = asof_nearest(ldf, rdf, ["entity"], "timestamp", "average", "needed", bucket_seconds=bucket_seconds)
        got = {(r["entity"], r["timestamp"], r["average"]): r["needed"] for r in matched.collect()}
        for ent, t, v in left:
            cands = [(abs((rt - t).total_seconds()), rt, rv) for e, rt, rv in right if e == ent]
            best = min(cands, key=lambda c: (c[0], c[1]))
            assert got[(ent, t, v)] == best[2]
        assert got[("g", base, 9.0)] is None


def test_bucketed_carry_equals_single_window(spark):

    rnd = random.Random(5)
    rows = [(k, i, rnd.choice([None, None, float(i)])) for k in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, pos int, v double")
    plain = carry_last(df, ["k"], ["pos"], "v", "out", bucket=None)
    split = carry_last(df, ["k"], ["pos"], "v", "out", bucket=F.floor(F.col("pos") / 17))
    back = carry_last(df, ["k"], ["pos"], "v", "out", bucket=F.floor(F.col("pos") / 17),
                      descending=True)
    back_plain = carry_last(df, ["k"], ["pos"], "v", "out", descending=True)

    def key(d):
        return sorted((r["k"], r["pos"], r["out"]) for r in d.collect())

    assert key(plain) == key(split)
    assert key(back) == key(back_plain)


def test_running_sums_equal_one_window(spark):
    # One group holds most rows; equal amounts are ordered by name.
    df = spark.range(3000).select(
        F.when(F.col("id") % 10 < 8, "large").otherwise(F.concat(F.lit("k"), F.col("id") % 7)).alias("k"),
        (F.hash("id") % 50).cast("bigint").alias("v"), F.col("id").alias("name"))
    order = [F.col("v").desc(), F.col("name").asc()]
    group = Window.partitionBy("k")
    before = group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "*", (F.row_number().over(group.orderBy(*order)) - 1).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("v").over(before), F.lit(0)).alias("sum_before"), F.sum("v").over(group).alias("sum_all"))
    found = running_sums(df, ["k"], order, "v")
    assert found.columns == plain.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
    ids = running_sums(df, [], [F.col("name")]).collect()
    assert all(r["rows_before"] == r["name"] for r in ids) and len(ids) == 3000
    assert running_sums(df.limit(0), ["k"], order, "v").count() == 0
