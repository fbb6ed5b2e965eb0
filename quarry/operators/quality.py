"""Declared data checks on tables; each check's offending rows and a report of all checks.

A check passes when it finds no offending rows. The report evaluates all checks
that look at single rows of a table in one pass over it; checks for repeated
values and missing parents are one aggregate each.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their counts."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).groupBy(col).count()


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row with that ``field_name``."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    return child.filter(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("__parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Check:
    """One declared check of a model's column."""

    model: str
    kind: str
    column: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    name: str = field(default="")

    @property
    def check_name(self) -> str:
        return self.name or self.kind


def _result(check: Check, count: Column) -> list[Column]:
    return [
        F.lit(check.model).alias("model"),
        F.lit(check.check_name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
        count.cast("bigint").alias("failures"),
    ]


def row_failures(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Offending rows of every ``not_null`` and ``accepted_values`` check of one table, counted in one pass."""
    results = []
    for check in checks:
        c = F.col(check.column)
        offends = c.isNull() if check.kind == "not_null" else c.isNotNull() & ~c.isin(list(check.values))
        results.append(F.struct(*_result(check, F.count_if(offends))))
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def set_failures(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct repeated values of a ``unique`` check, or rows without a parent of a ``relationships`` check."""
    if check.kind == "unique":
        offending = check_unique(tables[check.model], check.column)
    elif check.kind == "relationships":
        offending = check_relationships(tables[check.model], check.column, tables[check.parent], check.parent_field)
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    return offending.agg(F.count(F.lit(1)).alias("n")).select(*_result(check, F.col("n")))


def quality_report(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per declared check: model, check, column, failure count and pass/fail status."""
    of_rows: dict[str, list[Check]] = {}
    parts = []
    for check in checks:
        if check.kind in ("not_null", "accepted_values"):
            of_rows.setdefault(check.model, []).append(check)
        else:
            parts.append(set_failures(check, tables))
    parts += [row_failures(tables[model], found) for model, found in of_rows.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


class QualityCheckFailed(RuntimeError):
    """Raised after a report when at least one declared check failed."""


def enforce(report_rows: list) -> None:
    """Fail a job run when any reported check failed (call after the report is written)."""
    failed = [r for r in report_rows if r["status"] != "pass"]
    if failed:
        names = ", ".join(f"{r['model']}.{r['check_name']}({r['column_name']})={r['failures']}" for r in failed)
        raise QualityCheckFailed(f"{len(failed)} data check(s) failed: {names}")


# The checks declared on the four marts.
MART_CHECKS = [
    Check("dim_customers", "unique", "customer_sk"),
    Check("dim_customers", "not_null", "customer_sk"),
    Check("dim_customers", "not_null", "customer_id"),
    Check("dim_customers", "accepted_values", "is_current", values=("Y", "N")),
    Check("dim_products", "unique", "product_sk"),
    Check("dim_products", "not_null", "product_sk"),
    Check("dim_products", "not_null", "product_id"),
    Check("dim_products", "accepted_values", "is_current", values=("Y", "N")),
    Check("fact_orders", "unique", "order_sk"),
    Check("fact_orders", "not_null", "order_sk"),
    Check("fact_orders", "not_null", "order_id"),
    Check("fact_orders", "relationships", "customer_sk", parent="dim_customers", parent_field="customer_sk"),
    Check("fact_order_items", "unique", "order_item_sk"),
    Check("fact_order_items", "not_null", "order_item_sk"),
    Check("fact_order_items", "relationships", "order_sk", parent="fact_orders", parent_field="order_sk"),
    Check("fact_order_items", "relationships", "product_sk", parent="dim_products", parent_field="product_sk"),
]
