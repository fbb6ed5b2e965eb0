"""Warehouse models, type-2 dimensions and facts against SQL, plus hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from row_comparison import assert_same, rows_of_spark
from quarry.operators import quality as Q
from quarry.operators import scd
from quarry.operators import warehouse as W
from quarry.plans import warehouse as P
from quarry.sources.schemas import CUSTOMER_FEED


@pytest.mark.parametrize("name,sql", [
    ("order_totals", P.ORDER_TOTALS_SQL),
    ("payable_orders", P.PAYABLE_ORDERS_SQL),
    ("order_item_counts", P.ORDER_ITEM_COUNTS_SQL),
    ("dimension_change_audit", P.DIMENSION_CHANGE_AUDIT_SQL),
    ("order_analysis", P.ORDER_ANALYSIS_SQL),
    ("current_customers", P.CURRENT_CUSTOMERS_SQL),
    ("customer_dimension", P.CUSTOMER_DIMENSION_SQL),
    ("product_dimension", P.PRODUCT_DIMENSION_SQL),
    ("customer_key_history", P.CUSTOMER_KEY_HISTORY_SQL),
    ("fact_orders", P.FACT_ORDERS_SQL),
    ("fact_order_items", P.FACT_ORDER_ITEMS_SQL),
    ("mart_quality_report", P.MART_QUALITY_REPORT_SQL),
    ("customer_change_set", P.CUSTOMER_CHANGE_SET_SQL),
])
def test_matches_sql(spark, duck, data_dir, name, sql):
    assert_same(getattr(P, name)(spark, data_dir), duck, sql)


def test_ingest_and_build_match_sql(spark, duck, data_dir, workdir):
    assert_same(P.source_feed_ingest(spark, data_dir, root=f"{workdir}/src"), duck, P.SOURCE_FEED_INGEST_SQL)
    assert_same(P.warehouse_build(spark, data_dir, root=f"{workdir}/wh"), duck, P.WAREHOUSE_BUILD_SQL)


def test_refresh_matches_one_pass_and_resumes(spark, data_dir, workdir):
    one_pass = P.customer_dimension(spark, data_dir)
    chunked = P.customer_dimension_refresh(spark, data_dir, root=f"{workdir}/dim", days_per_version=60)
    assert rows_of_spark(chunked) == rows_of_spark(one_pass)
    again = P.customer_dimension_refresh(spark, data_dir, root=f"{workdir}/dim")
    assert rows_of_spark(again) == rows_of_spark(one_pass)
    written = spark.read.parquet(f"{workdir}/dim")
    assert "is_current" in written.columns


def _feed(spark, rows):
    # Made-up customer versions for the test.
    full = []
    for r in rows:
        base = dict.fromkeys(CUSTOMER_FEED.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in CUSTOMER_FEED.fieldNames()))
    return spark.createDataFrame(full, CUSTOMER_FEED)


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_scd_insert_change_and_replay(spark):
    spec = scd.CUSTOMER_DIMENSION
    day1 = _feed(spark, [{"customer_id": "C1", "address": "a", "updated_at": ts(1)}])
    dim1 = scd.build_history(day1, spec)
    assert dim1.count() == 1
    day2 = _feed(spark, [{"customer_id": "C1", "address": "b", "updated_at": ts(2)}])
    dim2 = scd.apply_batches(dim1, day2, spec)
    assert dim2.count() == 2
    assert dim2.filter("is_current = 'Y'").count() == 1
    closed = dim2.filter("is_current = 'N'").first()
    assert closed["end_date"] == dt.date(2026, 1, 2) and closed["address"] == "a"
    replay = scd.apply_batches(dim2, day2, spec)
    assert rows_of_spark(replay) == rows_of_spark(dim2)


def test_scd_null_to_value_is_a_change_and_same_values_are_not(spark):
    spec = scd.CUSTOMER_DIMENSION
    feed = _feed(spark, [
        {"customer_id": "C1", "phone": None, "updated_at": ts(1)},
        {"customer_id": "C1", "phone": "1", "updated_at": ts(2)},
        {"customer_id": "C1", "phone": "1", "updated_at": ts(3)},
        {"customer_id": "C2", "phone": "9", "updated_at": None},
    ])
    dim = scd.build_history(feed, spec)
    assert dim.filter("customer_id = 'C1'").count() == 2
    assert dim.filter("customer_id = 'C2'").count() == 0


def test_scd_same_day_latest_wins_with_value_tiebreak(spark):
    spec = scd.CUSTOMER_DIMENSION
    feed = _feed(spark, [
        {"customer_id": "C1", "first_name": "Ann", "updated_at": ts(1, 5)},
        {"customer_id": "C1", "first_name": "Bob", "updated_at": ts(1, 5)},
        {"customer_id": "C1", "first_name": "Cid", "updated_at": ts(1, 1)},
    ])
    dim = scd.build_history(feed, spec)
    assert [r["first_name"] for r in dim.collect()] == ["Bob"]


def test_change_set_rule_ignores_null_changes(spark):
    spec = scd.CUSTOMER_DIMENSION
    cur = _feed(spark, [{"customer_id": "C1", "phone": None, "updated_at": ts(1)},
                        {"customer_id": "C2", "phone": "5", "updated_at": ts(1)}])
    cur = cur.withColumn("effective_date", F.to_date("updated_at")).withColumn("customer_sk", scd.version_key(spec))
    src = _feed(spark, [{"customer_id": "C1", "phone": "1", "updated_at": ts(1)},
                        {"customer_id": "C2", "phone": "6", "updated_at": ts(1)},
                        {"customer_id": "C3", "phone": "7", "updated_at": ts(2)}])
    out = scd.change_set(src, cur, spec, dt.date(2026, 1, 5))
    got = sorted((r["customer_id"], r["is_current"]) for r in out.collect())
    assert got == [("C2", "N"), ("C2", "Y"), ("C3", "Y")]


def test_facts_keep_every_row(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/order_headers.parquet")
    lines = spark.read.parquet(f"{data_dir}/order_lines.parquet")
    assert P.fact_orders(spark, data_dir).count() == orders.count()
    assert P.fact_order_items(spark, data_dir).count() == lines.count()


SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("query,keeps", [(P.fact_orders, "every order"), (P.order_analysis, "known customers")])
def test_orders_of_one_large_customer_are_split(spark, data_dir, workdir, query, keeps):
    # Made up for the test: one customer placed nine of ten orders.
    for name in ("customer_feed", "order_lines"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    orders = spark.read.parquet(f"{data_dir}/order_headers.parquet")
    large = orders.first()["customer_id"]
    hot = F.pmod(F.xxhash64("order_id"), F.lit(10)) > 0
    orders.withColumn("customer_id", F.when(hot, large).otherwise(F.col("customer_id"))).repartition(8).write.parquet(
        f"{workdir}/order_headers.parquet")
    expected = spark.read.parquet(f"{workdir}/order_headers.parquet")
    if keeps == "known customers":
        expected = expected.join(spark.read.parquet(f"{workdir}/customer_feed.parquet"), "customer_id", "left_semi")
    expected = expected.count()
    before = {key: spark.conf.get(key, None) for key in SPLIT_EARLY}
    try:
        for key, value in SPLIT_EARLY.items():
            spark.conf.set(key, value)
        found = query(spark, workdir)
        assert len(found.collect()) == expected
        assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_one_current_version_per_key(spark, data_dir):
    dim = P.customer_dimension(spark, data_dir)
    per_key = dim.groupBy("customer_id").agg(F.count_if(F.col("is_current") == "Y").alias("n"))
    assert per_key.filter("n != 1").count() == 0


def test_demotion_ties_demote_all_unless_tiebreak(spark):
    rows = [("A", "t", "s", dt.date(2026, 1, 2), "CASH_BALANCE", "Y", "Y", 1),
            ("A", "t", "s", dt.date(2026, 1, 2), "CASH_BALANCE", "Y", "Y", 2),
            ("A", "t", "s", dt.date(2026, 1, 1), "CASH_BALANCE", "Y", "Y", 3),
            ("B", "t", "s", dt.date(2026, 1, 3), "CASH_BALANCE", "Y", "Y", 4),
            ("B", "t", "s", dt.date(2026, 1, 1), "CASH_BALANCE", "Y", "Y", 5),
            ("C", None, "s", dt.date(2026, 1, 1), "CASH_BALANCE", "Y", "Y", 6),
            ("C", None, "s", dt.date(2026, 1, 2), "CASH_BALANCE", "Y", "Y", 7)]
    df = spark.createDataFrame(rows, "account_nk string, valuation_date_type string, source_system string, "
                                     "effective_date date, valuation_entity_type string, is_current string, "
                                     "is_latest_balance string, id int")
    keys = ["account_nk", "valuation_date_type", "source_system"]
    flags = {r["id"]: r["is_latest_balance"] for r in W.demote_stale_latest(df, keys).collect()}
    assert flags == {1: "N", 2: "N", 3: "N", 4: "Y", 5: "N", 6: "Y", 7: "Y"}
    once = {r["id"]: r["is_latest_balance"] for r in W.demote_stale_latest(df, keys, tiebreak="id").collect()}
    assert once == {1: "N", 2: "Y", 3: "N", 4: "Y", 5: "N", 6: "Y", 7: "Y"}


def test_quality_checks_find_offending_rows(spark):
    df = spark.createDataFrame([(1, "Y"), (1, "N"), (None, "X"), (2, None)], "k int, flag string")
    parent = spark.createDataFrame([(1,)], "k int")
    assert Q.check_unique(df, "k").collect()[0]["count"] == 2
    assert Q.check_not_null(df, "k").count() == 1
    assert [r["flag"] for r in Q.check_accepted_values(df, "flag", ["Y", "N"]).collect()] == ["X"]
    assert Q.check_relationships(df, "k", parent, "k").count() == 1


def test_report_counts_every_kind_of_check(spark):
    tables = {
        "m": spark.createDataFrame([(1, "Y"), (1, "N"), (None, "X"), (2, None)], "k int, flag string"),
        "p": spark.createDataFrame([(1,)], "k int"),
    }
    checks = [Q.Check("m", "unique", "k"), Q.Check("m", "not_null", "k"), Q.Check("p", "not_null", "k"),
              Q.Check("m", "accepted_values", "flag", values=("Y", "N")),
              Q.Check("m", "relationships", "k", parent="p", parent_field="k")]
    found = {(r["model"], r["check_name"]): (r["failures"], r["status"]) for r in Q.quality_report(tables, checks).collect()}
    assert found == {("m", "unique"): (1, "fail"), ("m", "not_null"): (1, "fail"), ("p", "not_null"): (0, "pass"),
                     ("m", "accepted_values"): (1, "fail"), ("m", "relationships"): (1, "fail")}


def test_failing_checks_stop_the_run_after_the_report(spark, data_dir, workdir):
    # Made up for the test: a product without an id.
    for name in ("customer_feed", "order_lines", "order_headers", "product_feed"):
        feed = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if name == "product_feed":
            feed = feed.withColumn("product_id", F.when(F.col("product_id") != feed.first()["product_id"], F.col("product_id")))
        feed.write.parquet(f"{workdir}/{name}.parquet")
    with pytest.raises(Q.QualityCheckFailed):
        P.quality_gate(spark, workdir, f"{workdir}/report")
    assert spark.read.parquet(f"{workdir}/report").filter("status = 'fail'").count() > 0


def test_ingest_quarantines_and_is_idempotent(spark, data_dir, workdir):
    first = {r["source_table"]: r for r in P.source_feed_ingest(spark, data_dir, root=workdir).collect()}
    lines = spark.read.parquet(f"{data_dir}/order_lines.parquet").count()
    assert first["order_items"]["rows_appended"] + first["order_items"]["rows_quarantined"] == lines
    again = {r["source_table"]: r for r in P.source_feed_ingest(spark, data_dir, root=workdir).collect()}
    assert all(r["rows_appended"] == 0 for r in again.values())


def test_rows_of_an_applied_day_that_arrive_late_count(spark, small_dir, workdir):
    feed = spark.read.parquet(f"{small_dir}/customer_feed.parquet")
    early = feed.filter(F.xxhash64("customer_id", "updated_at", "status") % 2 == 0)
    P.refresh_dimension(spark, early, scd.CUSTOMER_DIMENSION, f"{workdir}/dim")
    found = P.refresh_dimension(spark, feed, scd.CUSTOMER_DIMENSION, f"{workdir}/dim")
    assert rows_of_spark(found) == rows_of_spark(scd.build_history(feed, scd.CUSTOMER_DIMENSION).select(*found.columns))
    again = P.refresh_dimension(spark, early, scd.CUSTOMER_DIMENSION, f"{workdir}/dim")
    assert again.count() == found.count()
