"""The retail star schema built model by model, each checked before another one reads it, and published as named tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import quality as Q
from quarry.operators import scd
from quarry.operators import warehouse as W
from quarry.plans.warehouse import MART_QUALITY_REPORT_SQL, WAREHOUSE_BUILD_SQL, concurrently
from quarry.session import scratch_path, use_utc
from quarry.sources.tables import publish_model, read_table

Tables = dict[str, DataFrame]
REPORT = "model string, status string, checks bigint, failed_checks bigint, row_count bigint"


@dataclass(frozen=True)
class Model:
    """A named table, the models it reads, and how it is built from them."""

    name: str
    build: Callable[[Tables], DataFrame]
    reads: tuple[str, ...] = ()


def build_models(models: list[Model], checks: list[Q.Check], publish: Callable[[DataFrame, str], DataFrame]) -> tuple[list, list]:
    """Build each model once all that it reads have passed their checks; skip it if one of those failed or was skipped.

    Models that wait for nothing are built at the same time. Returned are a row of ``REPORT`` for each model and the results
    of all checks that ran. ``publish`` writes a model under its name and returns the written table.
    """
    status, tables, report, results, waiting = {}, {}, {}, [], list(models)

    def build(model: Model) -> tuple[int, list]:
        tables[model.name] = publish(model.build(tables), model.name)
        own = [c for c in checks if c.model == model.name]
        return tables[model.name].count(), Q.quality_report(tables, own).collect() if own else []

    while waiting:
        ready = [m for m in waiting if all(r in status for r in m.reads)]
        if not ready:
            raise ValueError(f"models read each other or unknown ones: {', '.join(m.name for m in waiting)}")
        due = [m for m in ready if all(status[r] == "pass" for r in m.reads)]
        for model, (rows, found) in zip(due, concurrently([lambda m=m: build(m) for m in due])):
            failed = sum(r["status"] != "pass" for r in found)
            status[model.name] = "fail" if failed else "pass"
            report[model.name] = (failed, rows)
            results += found
        for model in ready:
            status.setdefault(model.name, "skipped")
        waiting = [m for m in waiting if m.name not in status]
    return [(m.name, status[m.name], sum(c.model == m.name for c in checks), *report.get(m.name, (None, None))) for m in models], results


def retail_models(feeds: Tables) -> list[Model]:
    """Staging, dimensions and facts of the retail star schema, from the four feeds."""
    return [
        Model("stg_customers", lambda t: W.stg_customers(feeds["customer_feed"])),
        Model("stg_products", lambda t: W.stg_products(feeds["product_feed"])),
        Model("stg_orders", lambda t: W.stg_orders(feeds["order_headers"])),
        Model("stg_order_items", lambda t: W.stg_order_items(feeds["order_lines"])),
        Model("dim_customers", lambda t: scd.build_history(t["stg_customers"], scd.CUSTOMER_DIMENSION), ("stg_customers",)),
        Model("dim_products", lambda t: scd.build_history(t["stg_products"], scd.PRODUCT_DIMENSION), ("stg_products",)),
        Model("fact_orders", lambda t: W.fact_orders(t["stg_orders"], t["stg_order_items"], scd.current_rows(t["dim_customers"])),
              ("stg_orders", "stg_order_items", "dim_customers")),
        Model("fact_order_items", lambda t: W.fact_order_items(t["stg_order_items"], t["fact_orders"], scd.current_rows(t["dim_products"])),
              ("stg_order_items", "fact_orders", "dim_products")),
    ]


def gated_warehouse_build(spark: SparkSession, data_dir: str, database: str | None = None, root: str | None = None,
                          must_pass: bool = False, checks: list[Q.Check] = Q.MART_CHECKS) -> DataFrame:
    """Build the star schema into named tables of ``database`` and report each model's status, checks and rows.

    What reads a model with a failed check is skipped, and its table stays as the last build left it. The failures of every
    check are in the table ``check_results``. With ``must_pass`` the job ends with an error after that report if a check
    failed. Files go below ``root``; the defaults are a new folder and a new database.
    """
    use_utc(spark)
    root = root or scratch_path(spark, "gated_warehouse")
    database = database or f"retail_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    feeds = {name: read_table(spark, data_dir, name) for name in ("customer_feed", "product_feed", "order_headers", "order_lines")}

    def publish(df: DataFrame, name: str) -> DataFrame:
        return publish_model(df, f"{database}.{name}", f"{root}/{name}")

    report, results = build_models(retail_models(feeds), checks, publish)
    publish(spark.createDataFrame(results, "model string, check_name string, column_name string, failures bigint, status string")
            .coalesce(1), "check_results")
    if must_pass:
        Q.enforce(results)
    return spark.createDataFrame(report, REPORT)


GATED_WAREHOUSE_BUILD_SQL = f"""
WITH checks_ AS (SELECT model, count(*) AS checks, count(*) FILTER (WHERE status = 'fail') AS failed
                 FROM ({MART_QUALITY_REPORT_SQL}) GROUP BY model),
built_ AS (SELECT b.model, b.row_count, coalesce(c.checks, 0) AS checks, coalesce(c.failed, 0) AS failed
           FROM ({WAREHOUSE_BUILD_SQL}) b LEFT JOIN checks_ c ON c.model = b.model),
failed_ AS (SELECT coalesce(max(failed) FILTER (WHERE model = 'dim_customers'), 0) > 0 AS customers,
                   coalesce(max(failed) FILTER (WHERE model = 'dim_products'), 0) > 0 AS products,
                   coalesce(max(failed) FILTER (WHERE model = 'fact_orders'), 0) > 0 AS orders FROM built_),
judged_ AS (SELECT b.*, CASE WHEN model = 'fact_orders' THEN f.customers
                             WHEN model = 'fact_order_items' THEN f.customers OR f.orders OR f.products
                             ELSE false END AS skip FROM built_ b, failed_ f)
SELECT model, CASE WHEN skip THEN 'skipped' WHEN failed > 0 THEN 'fail' ELSE 'pass' END AS status, checks,
       CASE WHEN NOT skip THEN failed END AS failed_checks, CASE WHEN NOT skip THEN row_count END AS row_count
FROM judged_"""
