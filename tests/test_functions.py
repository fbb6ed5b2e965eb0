"""Column functions on hand-built values, edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry import functions as QF
from quarry.operators import runlog as R
from quarry.sources.tables import read_log_events


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def test_format_bytes_and_metric(spark):
    cases = {None: "0 B", 0.0: "0 B", 512.0: "512.0 B", 1536.0: "1.5 KB", 1048576.0: "1.0 MB",
             1024.0 ** 5 * 3: "3.0 PB"}
    for value, text in cases.items():
        assert _one(spark, QF.format_bytes, value, "double") == text
    df = spark.createDataFrame([(0.456, "ratio"), (1234567.0, "count"), (2048.0, "bytes")], "v double, u string")
    got = [r[0] for r in df.select(QF.format_metric("v", "u")).collect()]
    assert got == ["45.6%", "1,234,567", "2.0 KB"]
    assert _one(spark, QF.format_duration, 412.0, "double") == "412s (6.9m)"


def test_status_mapping(spark):
    cases = {"SUCCESS": "OK", "pass": "OK", "Fail": "error", "ERROR": "error", "skipped": "skipped", "": "OK",
             None: "OK", "warn": "warn"}
    for value, mapped in cases.items():
        assert _one(spark, QF.map_node_status, value) == mapped


def test_environment_and_execution_entity(spark):
    assert _one(spark, QF.environment, "raw-to-base-prod-eu-west-1") == "prod"
    assert _one(spark, QF.environment, "base-to-prepared-uat-2-eu-west-1") == "uat-2"
    assert _one(spark, QF.environment, "Raw-To-Base-prod-eu-west-1") == ""
    name = "orders_1735689600000_0f3c2a1b-1111-2222-3333-444455556666-retry"
    assert _one(spark, QF.execution_entity, name) == "orders"
    assert _one(spark, QF.execution_entity, "manual run") == "manual run"


def test_session_entity(spark):
    rows = [("job", "wh_sess_orders_05012026"), ("wh_sess_pay_01022026", "ALL"), ("job", "etl-dbt-session__x__y"),
            ("job", "other"), ("job", "wh_sess__12345678")]
    df = spark.createDataFrame(rows, "j string, r string")
    got = [r[0] for r in df.select(QF.session_entity("j", "r")).collect()]
    assert got == ["orders", "pay", "etl-dbt-session", "job", "wh_sess__12345678"]


def test_iso_timestamps(spark):
    cases = {"2026-01-02T03:04:05Z": dt.datetime(2026, 1, 2, 3, 4, 5),
             "2026-01-02 03:04:05": dt.datetime(2026, 1, 2, 3, 4, 5),
             "2026-01-02T05:04:05.5+02:00": dt.datetime(2026, 1, 2, 3, 4, 5, 500000),
             "2026-02-30T00:00:00Z": None, "2026-01-02T03:04:05Z\n": None, "2026-01-02": None, "soon": None, "": None}
    for text, expected in cases.items():
        assert _one(spark, QF.parse_iso_timestamp, text) == expected


def test_keys_and_labels(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    md5_key, xx, mm = df.select(QF.surrogate_key("x", "y"), QF.surrogate_key("x", "y", method="xxhash64"),
                                QF.surrogate_key("x", "y", method="murmur3")).first()
    assert 0 <= md5_key < 2 ** 60 and isinstance(xx, int) and mm >= 0
    labels = spark.createDataFrame([("", "model.p.orders", "mart"), ("n", "x", None)], "n string, u string, s string")
    assert [r[0] for r in labels.select(QF.entity_label("n", "u", "s")).collect()] == ["orders\nmart", "n"]
    parts = spark.createDataFrame([("db", "", "t")], "a string, b string, c string")
    assert parts.select(QF.dotted_name("a", "b", "c")).first()[0] == "db.t"


def test_round_half_up(spark):
    got = [r[0] for r in spark.createDataFrame([(2.675,), (1.005,), (-2.675,)], "v double")
           .select(QF.round_half_up(F.col("v"))).collect()]
    assert got == [2.68, 1.01, -2.68]


def test_log_reader_keeps_chosen_codes_and_container_starts(spark, small_dir):
    lines = read_log_events(spark, small_dir, codes=("Z038",))
    codes = {r[0] for r in lines.select(F.get_json_object("message", "$.info.code")).distinct().collect()}
    assert codes <= {"Z038", None}
    assert lines.filter(F.col("message").contains("container_start")).count() > 0


def test_coerce_records_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("2026-01-01T00:00:00Z", "x", None, "1.5"), ("bad", None, None, "nope")],
                               "timestamp string, start_time string, end_time string, duration string")
    rows = R.coerce_records(df).collect()
    assert rows[0]["timestamp"] == dt.datetime(2026, 1, 1) and rows[0]["duration"] == 1.5
    assert rows[1]["timestamp"] is None and rows[1]["duration"] is None
