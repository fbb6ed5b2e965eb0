"""Staging models, facts and order analyses of the retail star schema.

Staging models project the declared source columns unchanged. Facts keep
every row of their driving table: joins go to one row per key (current
dimension versions, distinct order ids, per-order line counts), so they can
never multiply or drop rows. Aggregates are computed before the joins so the
shuffled side is one row per key. Join strategies are left to adaptive
execution: small sides become broadcasts at run time once their real size is
known, and skewed keys (one customer or product with a large share of rows)
are split by the skew-join optimisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import surrogate_key
from quarry.sources.schemas import CUSTOMER_FEED, ORDER_HEADERS, ORDER_LINES, PAYMENTS, PRODUCT_FEED

STAGING_COLUMNS = {
    "stg_customers": [f.name for f in CUSTOMER_FEED.fields],
    "stg_products": [f.name for f in PRODUCT_FEED.fields],
    "stg_orders": [f.name for f in ORDER_HEADERS.fields],
    "stg_order_items": [f.name for f in ORDER_LINES.fields],
    "stg_payments": [f.name for f in PAYMENTS.fields],
}


def stage(df: DataFrame, model: str) -> DataFrame:
    """A staging model: the source's declared columns, no cast and no filter."""
    return df.select(*STAGING_COLUMNS[model])


def stg_customers(src: DataFrame) -> DataFrame:
    return stage(src, "stg_customers")


def stg_products(src: DataFrame) -> DataFrame:
    return stage(src, "stg_products")


def stg_orders(src: DataFrame) -> DataFrame:
    return stage(src, "stg_orders")


def stg_order_items(src: DataFrame) -> DataFrame:
    return stage(src, "stg_order_items")


def stg_payments(src: DataFrame) -> DataFrame:
    return stage(src, "stg_payments")


def order_item_counts(items: DataFrame) -> DataFrame:
    """Number of order lines (not quantity) per order id; duplicate lines count."""
    return items.groupBy("order_id").agg(F.count(F.lit(1)).alias("total_items"))


def fact_orders(orders: DataFrame, items: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Order fact: every order row, the current customer key (or NULL) and its line count (or 0)."""
    cust = customers_current.select("customer_id", "customer_sk")
    counts = order_item_counts(items)
    return (
        orders.join(cust, "customer_id", "left")
        .join(counts, "order_id", "left")
        .select(
            surrogate_key(F.col("order_id")).alias("order_sk"),
            "order_id",
            "customer_sk",
            "order_date",
            "order_status",
            "total_amount",
            F.coalesce(F.col("total_items"), F.lit(0)).cast("bigint").alias("total_items"),
            "shipping_city",
            "shipping_state",
            "created_at",
        )
    )


def fact_order_items(items: DataFrame, orders: DataFrame, products_current: DataFrame) -> DataFrame:
    """Order-line fact: every line with its order key (NULL without a header) and current product key."""
    known_orders = orders.select("order_id").distinct().withColumn("_has_header", F.lit(True))
    prod = products_current.select("product_id", "product_sk")
    return (
        items.join(known_orders, "order_id", "left")
        .join(prod, "product_id", "left")
        .select(
            surrogate_key(F.col("order_item_id")).alias("order_item_sk"),
            F.when(F.col("_has_header"), surrogate_key(F.col("order_id"))).alias("order_sk"),
            "product_sk",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "line_total",
            "discount",
            "created_at",
        )
    )


def order_analysis(orders: DataFrame, items: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Orders of customers with a current version: name, order date, amount and line count."""
    names = customers_current.select("customer_id", "first_name", "last_name")
    counts = order_item_counts(items)
    return (
        orders.join(names, "customer_id", "inner")
        .join(counts, "order_id", "left")
        .select(
            "first_name",
            "last_name",
            "order_date",
            "total_amount",
            F.coalesce(F.col("total_items"), F.lit(0)).cast("bigint").alias("total_items"),
        )
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each distinct order's line count and exact total of price times quantity, ignoring discounts."""
    line_value = (F.col("unit_price") * F.col("quantity").cast("decimal(10,0)"))
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_value).cast("decimal(38,2)").alias("order_total"),
    )
    return (
        orders.select("order_id").distinct()
        .join(per_order, "order_id", "left")
        .select(
            "order_id",
            F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
            "order_total",
        )
    )


def monthly_category_margin(orders: DataFrame, items: DataFrame, versions: DataFrame) -> DataFrame:
    """Revenue, cost and margin per month and category, from the product version in force on each line's order date.

    Lines of equal id count once; no line is left out, and one without an order date or version has NULL in its place.
    Lines are added up per product and day before they meet the versions: a product's cost does not change within a day. So a
    product that is in a large share of all lines comes to the join as one row per day.
    """
    days = orders.groupBy("order_id").agg(F.to_date(F.min("order_date")).alias("day"))
    quantity = F.col("quantity").cast("decimal(10,0)")
    per_day = (
        items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price").dropDuplicates(["order_item_id"])
        .join(days, "order_id", "left")
        .groupBy("product_id", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("unit_price") * quantity).alias("revenue"),
            F.sum(quantity).alias("units"),
            F.sum(F.when(F.col("unit_price").isNotNull(), quantity)).alias("priced_units"),
        )
    )
    v = versions.select(F.col("product_id").alias("version_of"), "category", F.col("cost").alias("unit_cost"), "effective_date", "end_date")
    in_force = (
        (F.col("product_id") == F.col("version_of")) & (F.col("effective_date") <= F.col("day"))
        & (F.col("end_date").isNull() | (F.col("end_date") > F.col("day")))
    )

    def total(amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(amount.cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)").alias(name)

    def cost_of(units: str) -> Column:
        return F.col("unit_cost") * F.col(units).cast("decimal(20,0)")

    return per_day.join(v, in_force, "left").groupBy(F.trunc("day", "month").alias("month"), "category").agg(
        F.sum("lines").alias("lines"), total(F.col("revenue"), "revenue"), total(cost_of("units"), "cost"),
        total(F.when(F.col("unit_cost").isNotNull(), F.col("revenue")) - cost_of("priced_units"), "margin"))


# Order statuses that cannot be paid yet or at all.
UNPAYABLE_STATUSES = ("cancelled", "pending")


def payable_orders(orders: DataFrame) -> DataFrame:
    """Orders with a status that is neither cancelled nor pending (exact), with their total as amount."""
    return orders.filter(
        F.col("order_status").isNotNull() & ~F.col("order_status").isin(*UNPAYABLE_STATUSES)
    ).select("order_id", "order_status", F.col("total_amount").alias("amount"))


def row_count_audit(models: dict[str, DataFrame]) -> DataFrame:
    """Row count of each model, as one (model, row_count) row each, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
             for name, df in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def demote_stale_latest(df: DataFrame, keys: list[str], order_by: str = "effective_date",
                        flag: str = "is_latest_balance", scope=None, tiebreak: str | None = None) -> DataFrame:
    """Keep the latest flag only on the newest row of each key group; demote the rest to 'N'.

    Among rows in ``scope`` (by default all) flagged 'Y', a group's rows are
    ranked by ``order_by`` descending. Without ``tiebreak`` every row whose date
    equals that of a row ranked second or later is demoted, so a tie on the
    newest date demotes all tied rows; rows with a NULL key or NULL date never
    match and keep their flag. With ``tiebreak`` exactly one newest row keeps it.
    Computed with one grouped aggregate joined back, so no group is sorted whole.
    """
    in_scope = F.col(flag) == "Y"
    if scope is not None:
        in_scope = in_scope & scope
    cand = df.filter(in_scope & F.col(order_by).isNotNull())
    for k in keys:
        cand = cand.filter(F.col(k).isNotNull())
    if tiebreak is None:
        tops = cand.groupBy(*keys).agg(F.max(order_by).alias("_top"))
        at_top = cand.join(tops, keys).filter(F.col(order_by) == F.col("_top")).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n_top"), F.first("_top").alias("_top"))
        keep = at_top.filter(F.col("_n_top") == 1).select(*keys, F.col("_top").alias("_keep_date"))
        joined = df.join(tops.withColumnRenamed("_top", "_group_top"), keys, "left").join(keep, keys, "left")
        demote = (
            in_scope & F.col("_group_top").isNotNull() & F.col(order_by).isNotNull()
            & ~F.coalesce(F.col(order_by) == F.col("_keep_date"), F.lit(False))
        )
        return joined.withColumn(flag, F.when(demote, F.lit("N")).otherwise(F.col(flag))).select(*df.columns)
    best = cand.groupBy(*keys).agg(F.max(F.struct(order_by, tiebreak)).alias("_best"))
    joined = df.join(best, keys, "left")
    is_best = (F.col(order_by) == F.col(f"_best.{order_by}")) & (F.col(tiebreak) == F.col(f"_best.{tiebreak}"))
    demote = in_scope & F.col("_best").isNotNull() & ~F.coalesce(is_best, F.lit(False))
    return joined.withColumn(flag, F.when(demote, F.lit("N")).otherwise(F.col(flag))).select(*df.columns)
