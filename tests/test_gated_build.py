"""The gated build: order, skipping, published tables; and margins by the product version in force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry.operators import quality as Q
from quarry.operators.warehouse import monthly_category_margin
from quarry.plans import gated_build as B
from quarry.plans import warehouse as WP
from quarry.sources.schemas import ORDER_HEADERS, ORDER_LINES
from row_comparison import assert_same


def test_build_matches_sql(spark, duck, data_dir):
    assert_same(B.gated_warehouse_build(spark, data_dir), duck, B.GATED_WAREHOUSE_BUILD_SQL)


def test_a_failing_dimension_leaves_the_facts_as_they_were(spark, small_dir, workdir):
    place = {"database": "gated_test", "root": f"{workdir}/tables"}
    few = [c for c in Q.MART_CHECKS if c.kind == "not_null" and c.column != "customer_id"]
    first = {r["model"]: r for r in B.gated_warehouse_build(spark, small_dir, checks=few, **place).collect()}
    assert {r["status"] for r in first.values()} == {"pass"}
    before = spark.table("gated_test.fact_orders").inputFiles()
    assert spark.table("gated_test.fact_orders").count() == first["fact_orders"]["row_count"]
    bad = [*few, Q.Check("dim_customers", "accepted_values", "is_current", values=("no",))]
    with pytest.raises(Q.QualityCheckFailed, match="dim_customers"):
        B.gated_warehouse_build(spark, small_dir, checks=bad, must_pass=True, **place)
    assert spark.table("gated_test.fact_orders").inputFiles() == before
    failures = {r["column_name"]: r["failures"] for r in spark.table("gated_test.check_results").collect()}
    assert failures["is_current"] == spark.table("gated_test.dim_customers").count()
    again = {r["model"]: tuple(r)[1:] for r in B.gated_warehouse_build(spark, small_dir, checks=bad, **place).collect()}
    assert again["dim_customers"][:3] == ("fail", 2, 1) and again["dim_products"][0] == "pass"
    assert again["fact_orders"] == ("skipped", 2, None, None) and again["fact_order_items"] == ("skipped", 1, None, None)


def test_models_that_read_each_other_are_an_error():
    with pytest.raises(ValueError, match="a, b"):
        B.build_models([B.Model("a", None, ("b",)), B.Model("b", None, ("a",))], [], None)


def test_margin_matches_sql(spark, duck, data_dir):
    assert_same(WP.monthly_category_margin(spark, data_dir), duck, WP.MONTHLY_CATEGORY_MARGIN_SQL)


def test_margin_keeps_every_line_once(spark):
    day = dt.datetime(2026, 1, 31, 23)
    orders = [("o", day), ("o", day + dt.timedelta(days=40)), ("none", None), ("early", day - dt.timedelta(days=31))]
    lines = [("1", "o", "p", 2, "5.00"), ("1", "o", "p", 2, "5.00"), ("2", "o", "p", None, "1.00"), ("3", "o", "q", 1, "7.00"),
             ("4", "none", "p", 1, "1.00"), ("5", "lost", "p", 1, None), ("6", "early", "p", 1, "1.00"), ("7", None, None, 3, "1.00")]
    headers = spark.createDataFrame([(o, None, d, *[None] * 8) for o, d in orders], ORDER_HEADERS)
    items = spark.createDataFrame([(i, o, p, q, Decimal(u) if u else None, None, None, None) for i, o, p, q, u in lines], ORDER_LINES)
    versions = spark.createDataFrame([
        ("p", "old", Decimal("1.50"), dt.date(2026, 1, 1), dt.date(2026, 1, 31)), ("p", "new", Decimal("2.00"), dt.date(2026, 1, 31), None),
        ("q", "free", None, dt.date(2026, 1, 1), None)],
        "product_id string, category string, cost decimal(10,2), effective_date date, end_date date")
    found = {(str(r[0]), r[1]): tuple(map(float, r[2:])) for r in monthly_category_margin(headers, items, versions).collect()}
    assert found == {("2026-01-01", "new"): (2, 10, 4, 6), ("2026-01-01", "free"): (1, 7, 0, 0), ("None", None): (3, 4, 0, 0),
                     ("2025-12-01", None): (1, 1, 0, 0)}
