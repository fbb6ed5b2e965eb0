"""Run-log records, node classification and run analytics against SQL, plus hand-built cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from row_comparison import assert_same
from quarry.operators import runlog as R
from quarry.operators import runstats as A
from quarry.plans import runlog as P
from quarry.sources.schemas import LOG_EVENTS
from quarry.sources.tables import read_log_events

ORACLES = [
    ("run_log_extract", P.RUN_LOG_EXTRACT_SQL),
    ("run_records_window", P.RUN_RECORDS_WINDOW_SQL),
    ("recent_records_retention", P.RECENT_RECORDS_RETENTION_SQL),
    ("completed_invocations", P.COMPLETED_INVOCATIONS_SQL),
    ("node_run_status", P.NODE_RUN_STATUS_SQL),
    ("run_outcome_counts", P.RUN_OUTCOME_COUNTS_SQL),
    ("execution_summary", P.EXECUTION_SUMMARY_SQL),
    ("invocation_labels", P.INVOCATION_LABELS_SQL),
    ("run_kpis", P.RUN_KPIS_SQL),
    ("test_kpis", P.TEST_KPIS_SQL),
    ("completed_nodes", P.COMPLETED_NODES_SQL),
    ("node_status_distribution", P.NODE_STATUS_DISTRIBUTION_SQL),
    ("entity_wall_clock", P.ENTITY_WALL_CLOCK_SQL),
    ("entity_summary", P.ENTITY_SUMMARY_SQL),
    ("model_duration_stats", P.MODEL_DURATION_STATS_SQL),
    ("entity_timeline", P.ENTITY_TIMELINE_SQL),
    ("live_nodes", P.LIVE_NODES_SQL),
    ("failed_node_details", P.FAILED_NODE_DETAILS_SQL),
    ("run_error_events", P.RUN_ERROR_EVENTS_SQL),
    ("run_config_effective", P.RUN_CONFIG_EFFECTIVE_SQL),
    ("run_metrics_publish", P.RUN_METRICS_PUBLISH_SQL),
    ("threshold_alarms", P.THRESHOLD_ALARMS_SQL),
    ("stale_models", P.STALE_MODELS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_sql(spark, duck, data_dir, name, sql):
    assert_same(getattr(P, name)(spark, data_dir), duck, sql)


def test_extract_of_a_time_range_reads_only_its_lines(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/log_events.parquet")
    since, until = lines.selectExpr("percentile_approx(ts, 0.4)", "percentile_approx(ts, 0.6)").first()
    found = P.run_log_extract(spark, data_dir, since=since, until=until)
    expected = R.run_records(lines.filter(lines.ts.between(since, until)))
    assert 0 < found.count() < P.run_log_extract(spark, data_dir).count()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


INV = "11111111-2222-3333-4444-555555555555"


def line(seq, code, ts, uid=None, status=None, **extra):
    # Made-up run-log lines for the test.
    info = {"code": code, "invocation_id": INV, "ts": ts, "thread_name": "T1", "level": extra.pop("level", "info"),
            "msg": extra.pop("msg", "")}
    data = {}
    if uid:
        data["node_info"] = {"unique_id": uid, "node_status": status, **extra.pop("node", {})}
    data.update(extra)
    envelope = dt.datetime.fromisoformat(ts.replace("Z", ""))
    return (envelope, json.dumps({"info": info, "data": data}), "stream", seq)


def frame(spark, rows):
    return spark.createDataFrame(rows, LOG_EVENTS)


def test_end_pairs_with_latest_earlier_start_and_copies_count_once(spark):
    uid = "model.p.stg_orders"
    rows = [
        line(1, "Q011", "2026-01-01T00:00:00Z", uid),
        line(2, "Q011", "2026-01-01T00:00:10Z", uid),
        line(3, "Q012", "2026-01-01T00:00:12.345Z", uid, "success"),
        line(3, "Q012", "2026-01-01T00:00:12.345Z", uid, "success"),
        line(4, "Q012", "2026-01-01T00:01:00", "model.p.x.pay_transform.m", "ERROR",
             run_result={"message": ""}, description="boom"),
        (dt.datetime(2026, 1, 1), '{"info": {"code": "Q011"', "stream", 5),
    ]
    recs = R.run_records(frame(spark, rows)).collect()
    ends = {r["seq"]: r for r in recs if r["record_type"] == "MODEL_END"}
    assert len([r for r in recs if r["record_type"] == "MODEL_END"]) == 2
    assert ends[3]["duration"] == 2.35 and ends[3]["entity"] == "orders" and ends[3]["status"] == "OK"
    assert ends[4]["duration"] == 0.0 and ends[4]["entity"] == "pay" and ends[4]["error_message"] == "boom"
    assert not [r for r in recs if r["record_type"] == "EXECUTION_DURATION"]


def test_classification_rules(spark):
    now = dt.datetime(2026, 1, 1, 1, 0, 0)
    rows = [
        line(1, "Q011", "2026-01-01T00:30:00Z", "model.p.stg_a"),
        line(2, "Q011", "2026-01-01T00:29:59Z", "model.p.stg_b"),
        line(3, "Q012", "2026-01-01T00:40:00Z", "model.p.stg_c", "skipped"),
    ]
    nodes = {r["model_name"]: r["final_status"] for r in R.classify_nodes(R.run_records(frame(spark, rows)), now).collect()}
    assert nodes == {"stg_a": "running", "stg_b": "unknown", "stg_c": "skipped"}
    finished = rows + [line(4, "Z038", "2026-01-01T00:50:00Z", stat_line="Done.")]
    recs = R.run_records(frame(spark, finished))
    nodes = {r["model_name"]: r["final_status"] for r in R.classify_nodes(recs, now).collect()}
    assert nodes["stg_a"] == "unknown"
    assert [r["message"] for r in recs.filter("record_type = 'EXECUTION_STATUS'").collect()] == ["Done."]


def test_entity_rules(spark):
    from pyspark.sql import functions as F
    from quarry.functions import node_entity

    ids = [("model.p.stg_orders",), ("model.p.x.pay_transform.m",), ("a.b",), ("model.p.q.fact_sales",)]
    got = [r[0] for r in spark.createDataFrame(ids, "u string").select(node_entity(F.col("u"))).collect()]
    assert got == ["orders", "pay", None, "sales"]


def test_empty_log_keeps_columns(spark):
    recs = R.run_records(frame(spark, []))
    assert recs.count() == 0 and len(recs.columns) == 15
    kpis = A.run_kpis(R.classify_nodes(recs, dt.datetime(2026, 1, 1))).first()
    assert kpis["total"] == 0 and kpis["earliest_start"] is None


def test_lines_with_text_for_data_are_kept(spark):
    # Log lines made up for the test.
    info = {"invocation_id": "i", "code": "A001", "msg": "m"}
    datas = [{"run_result": {"message": "done"}}, "plain text", {"run_result": "plain text", "status": "ok"}]
    rows = [(i, json.dumps({"info": info, "data": d})) for i, d in enumerate(datas)]
    raw = spark.createDataFrame(rows, "seq long, message string").selectExpr(
        "seq", "timestamp'2026-01-05 00:00:00' AS ts", "message")
    found = {r["seq"]: r["run_result_message"] for r in R.parse_events(raw).collect()}
    assert found == {0: "done", 1: None, 2: None}


def test_configuration_keeps_numbers_as_written(spark):
    message = '{"event": "container_start", "a": 0.00001, "b": 12345678901234567890.5, "c": null, "d": "x", "e": [1, 2], "f": true}'
    lines = spark.createDataFrame([(None, message, "s", 1), (None, "container_start {", "s", 2)], "ts timestamp, message string, log_stream string, seq long")
    found = {r["config_key"]: r["config_value"] for r in R.run_config(lines).collect()}
    assert found == {"a": "0.00001", "b": "12345678901234567890.5", "c": None, "d": "x", "e": "[1,2]", "f": "true"}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_dealt_before_any_are_sorted(spark, small_dir):
    plan = plan_of(R.parse_events(read_log_events(spark, small_dir, codes=None)))
    assert plan.count("Exchange ") == 1
    read = plan[plan.index("Exchange "):]
    assert "Sort" not in read and "from_json" not in read


def test_a_task_gets_no_more_lines_of_a_longer_log(spark, small_dir, monkeypatch):
    from pyspark.sql import functions as F

    raw = read_log_events(spark, small_dir, codes=None)
    text = raw.agg(F.sum(F.octet_length("message"))).first()[0]
    # As if the log had forty times the text that one task gets.
    monkeypatch.setattr(R, "TASK_TEXT_BYTES", text // 40, raising=False)
    each = R.parse_events(raw).groupBy(F.spark_partition_id()).count()
    assert each.agg(F.max("count")).first()[0] < raw.count() / 15
    nodes = R.run_records(raw).filter("record_type = 'MODEL_END'")
    sorted_for_matching = nodes.select("*", F.spark_partition_id().alias("task")).select("task").distinct().count()
    assert sorted_for_matching > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_starts_are_matched_without_sorting_what_is_read(spark, small_dir):
    events = R.parse_events(read_log_events(spark, small_dir, codes=None)).localCheckpoint()
    # A sorting aggregate would hold all node lines that a task reads.
    assert "SortAggregate" not in plan_of(R.records_of_events(events).filter("record_type = 'MODEL_END'"))


def test_oldest_start_needs_no_matched_starts(spark, small_dir):
    from pyspark.sql import functions as F

    events = R.parse_events(read_log_events(spark, small_dir, codes=None)).localCheckpoint()
    for some in (events, events.filter("code <> 'Q011'"), events.filter("code = 'Z038'"), events.filter("false")):
        recs = R.records_of_events(some)
        found = R.oldest_start(recs)
        assert found.first()["oldest"] == recs.agg(F.min("start_time")).first()[0]
        assert "Window" not in plan_of(found)
