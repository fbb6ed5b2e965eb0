"""Warehouse analyses and jobs over a folder of raw feed tables.

Each function takes the session and the folder holding the feeds, plus
parameters, and returns a DataFrame. Jobs that must persist (ingest, dimension
refresh, full build) write below a root folder; when none is given they take a
new folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import quality as Q
from quarry.operators import scd
from quarry.operators import warehouse as W
from quarry.session import materialize, scratch_path, use_utc
from quarry.sources import versioned
from quarry.sources.tables import SOURCE_FEEDS, ensure_table, read_table
from quarry.sources.schemas import TABLES


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer type-2 dimension as the feed applied day by day (lazy, nothing written)."""
    return scd.build_history(_feed(spark, data_dir, "customer_feed"), scd.CUSTOMER_DIMENSION)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product type-2 dimension as the feed applied day by day; stock is not tracked."""
    return scd.build_history(_feed(spark, data_dir, "product_feed"), scd.PRODUCT_DIMENSION)


def current_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's current version (key and attributes) without building the history.

    The current version's tracked values are those of the customer's latest row,
    and its surrogate key is that of the version opened when those values first
    appeared in the latest run of equal values; both follow from the history, so
    this reuses it.
    """
    return scd.current_rows(customer_dimension(spark, data_dir))


def refresh_dimension(spark: SparkSession, feed: DataFrame, spec: scd.DimensionSpec, root: str,
                      days_per_version: int | None = None) -> DataFrame:
    """Apply the unapplied daily batches of ``feed`` to the dimension stored at ``root``.

    The store's commit log says through which date batches were applied, so a
    restart resumes at the first unapplied date and replaying an applied batch
    changes nothing. Each step writes the whole new dimension as a new version,
    partitioned by ``is_current``, and publishes it last. ``days_per_version``
    bounds how many days one version applies (all remaining days by default).
    If ``feed`` has more rows of applied days than when they were applied, some arrived late, and
    the dimension is built anew from the whole feed. Returns the published dimension.
    """
    schema = _dimension_schema(spec)
    last = versioned.latest_commit(spark, root)
    dim = versioned.read_version(spark, root, schema) if last is not None else None
    after = last["applied_through"] if last is not None else None

    def rows_through(day) -> int:
        return feed.filter(F.to_date(spec.updated_col) <= F.lit(day)).count()

    if after is not None and last["source_rows"] is not None and rows_through(after) > last["source_rows"]:
        dim = after = None
    pending = feed.filter(F.col(spec.updated_col).isNotNull()).select(F.to_date(spec.updated_col).alias("d"))
    if after is not None:
        pending = pending.filter(F.col("d") > F.lit(after))
    bounds = pending.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if bounds["hi"] is None:
        return dim.select(*spec.columns) if dim is not None else spark.createDataFrame([], schema)
    if days_per_version is None:
        stops = [bounds["hi"]]
    else:
        days = [r["d"] for r in pending.distinct().orderBy("d").collect()]
        stops = [days[min(i + days_per_version, len(days)) - 1] for i in range(0, len(days), days_per_version)]
    for stop in stops:
        chunk = feed.filter(F.to_date(spec.updated_col) <= F.lit(stop))
        new_dim = scd.apply_batches(dim, chunk, spec, after=after) if dim is not None else scd.build_history(chunk, spec)
        versioned.write_version(new_dim.select(*spec.columns), root, applied_through=stop, partition_by=["is_current"],
                               source_rows=rows_through(stop))
        dim = versioned.read_version(spark, root, schema)
        after = stop
    return dim.select(*spec.columns)


def _dimension_schema(spec: scd.DimensionSpec) -> T.StructType:
    feed_schema = TABLES["customer_feed" if spec.key == "customer_id" else "product_feed"]
    by_name = {f.name: f.dataType for f in feed_schema.fields}
    fields = []
    for c in spec.columns:
        if c == spec.sk:
            dtype = T.LongType()
        elif c in ("effective_date", "end_date"):
            dtype = T.DateType()
        elif c == "is_current":
            dtype = T.StringType()
        else:
            dtype = by_name[c]
        fields.append(T.StructField(c, dtype))
    return T.StructType(fields)


def customer_dimension_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                               days_per_version: int | None = None) -> DataFrame:
    """Rebuild the customer type-2 dimension by applying the customer feed day by day."""
    root = root or scratch_path(spark, "dim_customers")
    feed = _feed(spark, data_dir, "customer_feed")
    return refresh_dimension(spark, feed, scd.CUSTOMER_DIMENSION, root, days_per_version)


def product_dimension_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                              days_per_version: int | None = None) -> DataFrame:
    """Rebuild the product type-2 dimension by applying the product feed day by day."""
    root = root or scratch_path(spark, "dim_products")
    feed = _feed(spark, data_dir, "product_feed")
    return refresh_dimension(spark, feed, scd.PRODUCT_DIMENSION, root, days_per_version)


CUSTOMER_ATTRIBUTES = ["customer_id", *scd.CUSTOMER_DIMENSION.tracked, "updated_at"]


def current_customers(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Each customer's latest row (greatest updated_at, ties by greatest tracked values), optionally for keys."""
    feed = _feed(spark, data_dir, "customer_feed").select(*CUSTOMER_ATTRIBUTES)
    if keys:
        feed = feed.filter(F.col("customer_id").isin(list(keys)))
    return scd.latest_rows(feed, scd.CUSTOMER_DIMENSION).select(*CUSTOMER_ATTRIBUTES)


def customer_key_history(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """All versions of the given customers (every customer if none), newest first."""
    feed = _feed(spark, data_dir, "customer_feed")
    if keys:
        feed = feed.filter(F.col("customer_id").isin(list(keys)))
    dim = scd.build_history(feed, scd.CUSTOMER_DIMENSION)
    return scd.key_history(dim, scd.CUSTOMER_DIMENSION)


def _default_cutoff(feed: DataFrame):
    """Start of the feed's last calendar month: the load of the latest month's deliveries."""
    first_of_month = F.date_trunc("month", F.max("updated_at"))
    return feed.agg(F.date_format(first_of_month, "yyyy-MM-dd HH:mm:ss").alias("c")).first()["c"]


CHANGE_SET_COLUMNS = ["customer_sk", "customer_id", *scd.CUSTOMER_DIMENSION.tracked,
                      "effective_date", "end_date", "is_current", "updated_at"]


def customer_change_set(spark: SparkSession, data_dir: str, cutoff=None, as_of=None) -> DataFrame:
    """Change set of loading the feed rows from ``cutoff`` on into a dimension built from earlier rows.

    The existing dimension's current version of a key is its latest row before
    ``cutoff``, effective from that row's UTC date; the incoming source is each
    key's latest row from ``cutoff`` on. Changes follow the warehouse's SQL rule
    (a later ``updated_at`` or a plain inequality of a tracked column).
    """
    spec = scd.CUSTOMER_DIMENSION
    feed = _feed(spark, data_dir, "customer_feed").filter(F.col("updated_at").isNotNull())
    if cutoff is None:
        cutoff = _default_cutoff(feed)
    cut = F.lit(cutoff).cast("timestamp")
    if as_of is None:
        as_of = F.to_date(cut)
    before = scd.latest_rows(feed.filter(F.col("updated_at") < cut), spec)
    current = before.withColumn("effective_date", F.to_date("updated_at")).withColumn(
        "customer_sk", scd.version_key(spec)
    )
    source = scd.latest_rows(feed.filter(F.col("updated_at") >= cut), spec)
    return scd.change_set(source, current, spec, as_of).select(*CHANGE_SET_COLUMNS)


def _marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The two dimensions and the two facts, each built once into the checkpoint folder."""
    orders = _feed(spark, data_dir, "order_headers")
    items = _feed(spark, data_dir, "order_lines")
    dim_c = materialize(customer_dimension(spark, data_dir), "dim_customers")
    dim_p = materialize(product_dimension(spark, data_dir), "dim_products")
    return {
        "dim_customers": dim_c,
        "dim_products": dim_p,
        "fact_orders": materialize(W.fact_orders(orders, items, scd.current_rows(dim_c)), "fact_orders"),
        "fact_order_items": materialize(W.fact_order_items(items, orders, scd.current_rows(dim_p)), "fact_order_items"),
    }


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact: every order row with the current customer key and its line count.

    The current keys are written first. A join with a table that was just aggregated by the same
    key has no shuffle on that side, and then Spark can't split a customer with very many orders.
    """
    current = scd.current_rows(customer_dimension(spark, data_dir)).select("customer_id", "customer_sk")
    return W.fact_orders(_feed(spark, data_dir, "order_headers"), _feed(spark, data_dir, "order_lines"),
                         materialize(current, "current_customers"))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line fact: every line with its order key and the current product key, written first as for orders."""
    current = scd.current_rows(product_dimension(spark, data_dir)).select("product_id", "product_sk")
    return W.fact_order_items(_feed(spark, data_dir, "order_lines"), _feed(spark, data_dir, "order_headers"),
                              materialize(current, "current_products"))


def order_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of customers with a current version: customer name, order date, amount and line count."""
    orders = _feed(spark, data_dir, "order_headers")
    items = _feed(spark, data_dir, "order_lines")
    feed = _feed(spark, data_dir, "customer_feed").select(*CUSTOMER_ATTRIBUTES)
    latest = scd.latest_rows(feed, scd.CUSTOMER_DIMENSION).select("customer_id", "first_name", "last_name")
    return W.order_analysis(orders, items, materialize(latest, "current_customers"))


def order_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per order, whether or not its header has arrived."""
    return W.order_item_counts(_feed(spark, data_dir, "order_lines"))


def dimension_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension and day, versions opened and closed and keys first seen, to watch how fast dimensions grow."""
    dims = {"dim_customers": customer_dimension(spark, data_dir), "dim_products": product_dimension(spark, data_dir)}
    parts = [scd.change_audit(dim).select(F.lit(name).alias("dimension"), "*") for name, dim in dims.items()]
    return parts[0].unionByName(parts[1])


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total as the sum of price times quantity over its lines, ignoring discounts."""
    return W.order_totals(_feed(spark, data_dir, "order_headers"), _feed(spark, data_dir, "order_lines"))


def monthly_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and margin per month and category, with category and cost as they stood on the order date."""
    versions = product_dimension(spark, data_dir).select("product_id", "category", "cost", "effective_date", "end_date")
    return W.monthly_category_margin(_feed(spark, data_dir, "order_headers"), _feed(spark, data_dir, "order_lines"), versions)


def payable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that can be paid (neither cancelled nor pending), with their reported total."""
    return W.payable_orders(_feed(spark, data_dir, "order_headers"))


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 declared mart checks with failure counts and pass/fail status.

    Dimensions and facts are built once into the checkpoint folder, and the
    checks read the few columns they need of the written tables.
    """
    return Q.quality_report(_marts(spark, data_dir), Q.MART_CHECKS)


def quality_gate(spark: SparkSession, data_dir: str, report_path: str) -> DataFrame:
    """Write the mart check report to ``report_path``, then fail if any check failed."""
    report = mart_quality_report(spark, data_dir)
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    written = spark.read.parquet(report_path)
    Q.enforce(written.collect())
    return written


# Natural key of each warehouse source table.
SOURCE_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id"}


def source_feed_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                       batch_id: int = 0) -> DataFrame:
    """Append the delivered feeds to the four source tables; quarantine rows without a key.

    Each run appends one batch. A table's batch goes to its own ``batch_id=``
    folder, written with overwrite so a stopped attempt leaves nothing behind
    when retried, and is then recorded in the table's commit log. A batch
    already recorded is not appended again.
    """
    root = root or scratch_path(spark, "sources")
    results = []
    for table, feed_name in SOURCE_FEEDS.items():
        schema = TABLES[feed_name]
        key = SOURCE_KEYS[table]
        target, quarantine = f"{root}/{table}", f"{root}/{table}_quarantine"
        commits = f"{root}/_ingest_commits/{table}"
        ensure_table(spark, target, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]),
                     partition_by=["batch_id"])
        done = versioned.read_commits(spark, commits)
        if done is not None and done.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
            results.append((table, 0, 0))
            continue
        feed = read_table(spark, data_dir, feed_name)
        bad = F.col(key).isNull() | F.col(key).rlike(r"^\s*$")
        feed.filter(~bad).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        feed.filter(bad).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        appended = spark.read.schema(schema).parquet(f"{target}/batch_id={batch_id}").count()
        quarantined = spark.read.schema(schema).parquet(f"{quarantine}/batch_id={batch_id}").count()
        spark.createDataFrame([(1, None, appended, batch_id, None)], versioned.COMMIT_SCHEMA).write.mode(
            "append").parquet(f"{commits}/_commits")
        spark.catalog.refreshByPath(target)
        results.append((table, appended, quarantined))
    return spark.createDataFrame(results, "source_table string, rows_appended bigint, rows_quarantined bigint")


def concurrently(tasks: list) -> list:
    """Run independent Spark actions from several threads; results in task order, first error re-raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


WAREHOUSE_MODELS = ["stg_customers", "stg_products", "stg_orders", "stg_order_items",
                    "dim_customers", "dim_products", "fact_orders", "fact_order_items"]


def warehouse_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the star schema from the four feeds and return each model's row count.

    Staging models are written as copies of their feeds; dimensions are
    refreshed in versioned stores partitioned by ``is_current``; facts are built
    from the published current versions. The 16 mart checks are evaluated and
    written as a report next to the models; row counts are taken from the
    written tables.
    """
    root = root or scratch_path(spark, "warehouse")
    feeds = {name: _feed(spark, data_dir, name) for name in SOURCE_FEEDS.values()}
    staged = {
        "stg_customers": W.stg_customers(feeds["customer_feed"]),
        "stg_products": W.stg_products(feeds["product_feed"]),
        "stg_orders": W.stg_orders(feeds["order_headers"]),
        "stg_order_items": W.stg_order_items(feeds["order_lines"]),
    }
    # Independent writes run as concurrent Spark jobs so they share the cluster's task slots.
    concurrently([
        lambda n=name, d=df: d.write.mode("overwrite").parquet(f"{root}/{n}") for name, df in staged.items()
    ])
    stg = {name: spark.read.schema(df.schema).parquet(f"{root}/{name}") for name, df in staged.items()}
    dim_c, dim_p = concurrently([
        lambda: refresh_dimension(spark, stg["stg_customers"], scd.CUSTOMER_DIMENSION, f"{root}/dim_customers"),
        lambda: refresh_dimension(spark, stg["stg_products"], scd.PRODUCT_DIMENSION, f"{root}/dim_products"),
    ])
    f_orders = W.fact_orders(stg["stg_orders"], stg["stg_order_items"], scd.current_rows(dim_c))
    f_items = W.fact_order_items(stg["stg_order_items"], stg["stg_orders"], scd.current_rows(dim_p))
    concurrently([lambda: f_orders.write.mode("overwrite").parquet(f"{root}/fact_orders"),
                   lambda: f_items.write.mode("overwrite").parquet(f"{root}/fact_order_items")])
    f_orders = spark.read.schema(f_orders.schema).parquet(f"{root}/fact_orders")
    f_items = spark.read.schema(f_items.schema).parquet(f"{root}/fact_order_items")
    marts = {"dim_customers": dim_c, "dim_products": dim_p, "fact_orders": f_orders, "fact_order_items": f_items}
    Q.quality_report(marts, Q.MART_CHECKS).coalesce(1).write.mode("overwrite").parquet(f"{root}/_quality_report")
    counts = W.row_count_audit({**stg, **marts})
    counts.coalesce(1).write.mode("overwrite").parquet(f"{root}/_row_counts")
    return spark.read.parquet(f"{root}/_row_counts").select("model", F.col("row_count").cast("bigint"))


# SQL (DuckDB) stating what the warehouse analyses return, over the feeds as views.

def _sk_sql(expr: str) -> str:
    """The surrogate-key rule in SQL: the first 15 hex digits of an MD5, as a bigint."""
    return f"('0x' || substr(md5({expr}), 1, 15))::BIGINT"


def _utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def _latest_order_sql(tracked: tuple[str, ...], extra: tuple[str, ...] = ()) -> str:
    return ", ".join(["updated_at DESC"] + [f"{c} DESC NULLS LAST" for c in (*tracked, *extra)])


def history_sql(table: str, spec: scd.DimensionSpec) -> str:
    """CTEs ``daily``, ``flagged`` and ``dim`` building a type-2 dimension from a feed day by day."""
    tracked = spec.tracked
    attrs = ", ".join(tracked)
    changed = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    return f"""
daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {spec.key}, batch_date
                                 ORDER BY {_latest_order_sql(tracked, ('created_at',))}) AS rn
    FROM (SELECT *, {_utc_date('updated_at')} AS batch_date FROM {table} WHERE updated_at IS NOT NULL)
  ) WHERE rn = 1
),
flagged AS (
  SELECT *, row_number() OVER w AS k, {lags}
  FROM daily WINDOW w AS (PARTITION BY {spec.key} ORDER BY batch_date)
),
opened AS (SELECT * FROM flagged WHERE k = 1 OR {changed}),
dim AS (
  SELECT {_sk_sql(f"{spec.key} || '|' || strftime(batch_date, '%Y-%m-%d')")} AS {spec.sk},
         {spec.key}, {attrs},
         batch_date AS effective_date,
         lead(batch_date) OVER (PARTITION BY {spec.key} ORDER BY batch_date) AS end_date,
         CASE WHEN lead(batch_date) OVER (PARTITION BY {spec.key} ORDER BY batch_date) IS NULL
              THEN 'Y' ELSE 'N' END AS is_current,
         created_at, updated_at
  FROM opened
)"""


CUSTOMER_HISTORY_SQL = history_sql("customer_feed", scd.CUSTOMER_DIMENSION)
PRODUCT_HISTORY_SQL = history_sql("product_feed", scd.PRODUCT_DIMENSION)
_CUST_COLS = ", ".join(scd.CUSTOMER_DIMENSION.tracked)

CUSTOMER_DIMENSION_SQL = f"WITH {CUSTOMER_HISTORY_SQL} SELECT * FROM dim"
PRODUCT_DIMENSION_SQL = f"WITH {PRODUCT_HISTORY_SQL} SELECT * FROM dim"

CUSTOMER_KEY_HISTORY_SQL = f"""WITH {CUSTOMER_HISTORY_SQL}
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY effective_date) AS INTEGER) AS version_no,
       {_CUST_COLS}, effective_date, end_date, is_current
FROM dim"""

CURRENT_CUSTOMERS_SQL = f"""
SELECT customer_id, {_CUST_COLS}, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY {_latest_order_sql(scd.CUSTOMER_DIMENSION.tracked)}) AS rn
  FROM customer_feed WHERE updated_at IS NOT NULL
) WHERE rn = 1"""

ORDER_TOTALS_SQL = """
SELECT o.order_id, count(l.order_item_id) AS line_count,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS order_total
FROM (SELECT DISTINCT order_id FROM order_headers) o
LEFT JOIN order_lines l ON l.order_id = o.order_id
GROUP BY o.order_id"""

PAYABLE_ORDERS_SQL = """
SELECT order_id, order_status, total_amount AS amount
FROM order_headers
WHERE order_status IS NOT NULL AND order_status NOT IN ('cancelled', 'pending')"""

ORDER_ANALYSIS_SQL = f"""
WITH latest AS ({CURRENT_CUSTOMERS_SQL}),
counts AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT c.first_name, c.last_name, o.order_date, o.total_amount, coalesce(n.n, 0) AS total_items
FROM order_headers o
JOIN latest c ON c.customer_id = o.customer_id
LEFT JOIN counts n ON n.order_id = o.order_id"""

FACT_ORDERS_SQL = f"""WITH {CUSTOMER_HISTORY_SQL},
cur AS (SELECT customer_id, customer_sk FROM dim WHERE is_current = 'Y'),
counts AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT {_sk_sql('o.order_id')} AS order_sk, o.order_id, c.customer_sk, o.order_date, o.order_status,
       o.total_amount, coalesce(n.n, 0) AS total_items, o.shipping_city, o.shipping_state, o.created_at
FROM order_headers o
LEFT JOIN cur c ON c.customer_id = o.customer_id
LEFT JOIN counts n ON n.order_id = o.order_id"""

FACT_ORDER_ITEMS_SQL = f"""WITH {PRODUCT_HISTORY_SQL},
cur AS (SELECT product_id, product_sk FROM dim WHERE is_current = 'Y'),
known AS (SELECT DISTINCT order_id FROM order_headers)
SELECT {_sk_sql('l.order_item_id')} AS order_item_sk,
       CASE WHEN k.order_id IS NOT NULL THEN {_sk_sql('l.order_id')} END AS order_sk,
       p.product_sk, l.order_id, l.product_id, l.quantity, l.unit_price, l.line_total, l.discount, l.created_at
FROM order_lines l
LEFT JOIN known k ON k.order_id = l.order_id
LEFT JOIN cur p ON p.product_id = l.product_id"""


def _check_sql(model: str, kind: str, column: str, source: str, parent: str | None = None,
               field: str | None = None) -> str:
    if kind == "unique":
        count = f"(SELECT count(*) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL " \
                f"GROUP BY {column} HAVING count(*) > 1))"
    elif kind == "not_null":
        count = f"(SELECT count(*) FROM {source} WHERE {column} IS NULL)"
    elif kind == "accepted_values":
        count = f"(SELECT count(*) FROM {source} WHERE {column} IS NOT NULL AND {column} NOT IN ('Y', 'N'))"
    else:
        count = (f"(SELECT count(*) FROM {source} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                 f"(SELECT 1 FROM {parent} p WHERE p.{field} = c.{column}))")
    return (f"SELECT '{model}' AS model, '{kind}' AS check_name, '{column}' AS column_name, "
            f"CAST({count} AS BIGINT) AS failures")


def _mart_quality_sql() -> str:
    cust = CUSTOMER_HISTORY_SQL
    prod = PRODUCT_HISTORY_SQL.replace("daily AS", "p_daily AS").replace("FROM daily", "FROM p_daily") \
        .replace("flagged AS", "p_flagged AS").replace("FROM flagged", "FROM p_flagged") \
        .replace("opened AS", "p_opened AS").replace("FROM opened", "FROM p_opened") \
        .replace("dim AS", "dim_products AS")
    ctes = f"""WITH {cust}, {prod},
dim_customers AS (SELECT * FROM dim),
counts AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id),
fact_orders AS (
  SELECT {_sk_sql('o.order_id')} AS order_sk, o.order_id, c.customer_sk
  FROM order_headers o LEFT JOIN (SELECT customer_id, customer_sk FROM dim WHERE is_current = 'Y') c
       ON c.customer_id = o.customer_id),
fact_order_items AS (
  SELECT {_sk_sql('l.order_item_id')} AS order_item_sk,
         CASE WHEN k.order_id IS NOT NULL THEN {_sk_sql('l.order_id')} END AS order_sk, p.product_sk
  FROM order_lines l
  LEFT JOIN (SELECT DISTINCT order_id FROM order_headers) k ON k.order_id = l.order_id
  LEFT JOIN (SELECT product_id, product_sk FROM dim_products WHERE is_current = 'Y') p
       ON p.product_id = l.product_id)"""
    parts = [
        _check_sql(ch.model, ch.kind, ch.column, ch.model, ch.parent, ch.parent_field) for ch in Q.MART_CHECKS
    ]
    union = "\nUNION ALL ".join(parts)
    return f"""{ctes}
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({union})"""


MART_QUALITY_REPORT_SQL = _mart_quality_sql()

_BLANK = r"^\s*$"
SOURCE_FEED_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS source_table, "
    f"count(*) FILTER (WHERE {key} IS NOT NULL AND NOT regexp_matches({key}, '{_BLANK}')) AS rows_appended, "
    f"count(*) FILTER (WHERE {key} IS NULL OR regexp_matches({key}, '{_BLANK}')) AS rows_quarantined "
    f"FROM {feed}"
    for (table, feed), key in zip(SOURCE_FEEDS.items(), SOURCE_KEYS.values())
)
_P_HISTORY = PRODUCT_HISTORY_SQL.replace("daily AS", "p_daily AS").replace("FROM daily", "FROM p_daily") \
    .replace("flagged AS", "p_flagged AS").replace("FROM flagged", "FROM p_flagged") \
    .replace("opened AS", "p_opened AS").replace("FROM opened", "FROM p_opened").replace("dim AS", "p_dim AS")
WAREHOUSE_BUILD_SQL = f"""WITH {CUSTOMER_HISTORY_SQL}, {_P_HISTORY}
SELECT 'stg_customers' AS model, count(*) AS row_count FROM customer_feed
UNION ALL SELECT 'stg_products', count(*) FROM product_feed
UNION ALL SELECT 'stg_orders', count(*) FROM order_headers
UNION ALL SELECT 'stg_order_items', count(*) FROM order_lines
UNION ALL SELECT 'dim_customers', count(*) FROM dim
UNION ALL SELECT 'dim_products', count(*) FROM p_dim
UNION ALL SELECT 'fact_orders', count(*) FROM order_headers
UNION ALL SELECT 'fact_order_items', count(*) FROM order_lines"""

_LATEST_BY_KEY = f"ORDER BY {_latest_order_sql(scd.CUSTOMER_DIMENSION.tracked, ('created_at',))}"
_SRC_COLS = ", ".join(f"s.{c}" for c in scd.CUSTOMER_DIMENSION.tracked)
_CHANGED = " OR ".join(["s.updated_at > e.updated_at"] + [f"s.{c} <> e.{c}" for c in scd.CUSTOMER_DIMENSION.tracked])
CUSTOMER_CHANGE_SET_SQL = f"""
WITH f AS (SELECT *, timezone('UTC', updated_at) AS u FROM customer_feed WHERE updated_at IS NOT NULL),
cut AS (SELECT date_trunc('month', max(u)) AS c FROM f),
before_ AS (SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY customer_id {_LATEST_BY_KEY}) AS rn
                           FROM f, cut WHERE f.u < cut.c) WHERE rn = 1),
src AS (SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY customer_id {_LATEST_BY_KEY}) AS rn
                       FROM f, cut WHERE f.u >= cut.c) WHERE rn = 1),
cur AS (SELECT *, CAST(u AS DATE) AS effective_date,
               {_sk_sql("customer_id || '|' || strftime(CAST(u AS DATE), '%Y-%m-%d')")} AS customer_sk FROM before_),
as_of_ AS (SELECT CAST(c AS DATE) AS d FROM cut),
changed AS (SELECT s.customer_id, {_SRC_COLS}, s.updated_at, e.customer_sk AS e_sk,
                   e.effective_date AS e_eff, e.updated_at AS e_updated,
                   {", ".join(f"e.{c} AS e_{c}" for c in scd.CUSTOMER_DIMENSION.tracked)}
            FROM src s JOIN cur e ON e.customer_id = s.customer_id WHERE {_CHANGED})
SELECT e_sk AS customer_sk, customer_id, {", ".join(f"e_{c} AS {c}" for c in scd.CUSTOMER_DIMENSION.tracked)},
       e_eff AS effective_date, (SELECT d FROM as_of_) AS end_date, 'N' AS is_current, e_updated AS updated_at
FROM changed
UNION ALL
SELECT {_sk_sql("customer_id || '|' || strftime((SELECT d FROM as_of_), '%Y-%m-%d')")}, customer_id,
       {", ".join(scd.CUSTOMER_DIMENSION.tracked)}, (SELECT d FROM as_of_), NULL::DATE, 'Y', updated_at
FROM (SELECT s.* FROM src s JOIN cur e ON e.customer_id = s.customer_id WHERE {_CHANGED})
UNION ALL
SELECT {_sk_sql("customer_id || '|' || strftime((SELECT d FROM as_of_), '%Y-%m-%d')")}, customer_id,
       {", ".join(scd.CUSTOMER_DIMENSION.tracked)}, (SELECT d FROM as_of_), NULL::DATE, 'Y', updated_at
FROM src s WHERE NOT EXISTS (SELECT 1 FROM cur e WHERE e.customer_id = s.customer_id)"""

ORDER_ITEM_COUNTS_SQL = "SELECT order_id, count(*) AS total_items FROM order_lines GROUP BY order_id"


def _audit_sql(name: str, history: str) -> str:
    return f"""SELECT '{name}' AS dimension, effective_date AS day, count(*) AS opened,
       count(*) FILTER (WHERE NOT first_) AS closed, count(*) FILTER (WHERE first_) AS new_keys
FROM (WITH {history} SELECT effective_date, effective_date = min(effective_date) OVER (PARTITION BY {name[4:-1]}_id) AS first_ FROM dim)
GROUP BY effective_date"""


DIMENSION_CHANGE_AUDIT_SQL = (
    f"{_audit_sql('dim_customers', CUSTOMER_HISTORY_SQL)} UNION ALL {_audit_sql('dim_products', PRODUCT_HISTORY_SQL)}"
)

MONTHLY_CATEGORY_MARGIN_SQL = f"""WITH {PRODUCT_HISTORY_SQL},
lines_ AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
days_ AS (SELECT order_id, CAST(timezone('UTC', min(order_date)) AS DATE) AS day FROM order_headers GROUP BY order_id)
SELECT CAST(date_trunc('month', d.day) AS DATE) AS month, p.category, count(*) AS lines,
       CAST(coalesce(sum(l.unit_price * l.quantity), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(p.cost * l.quantity), 0) AS DECIMAL(38,2)) AS cost,
       CAST(coalesce(sum((l.unit_price - p.cost) * l.quantity), 0) AS DECIMAL(38,2)) AS margin
FROM lines_ l LEFT JOIN days_ d ON d.order_id = l.order_id
LEFT JOIN dim p ON p.product_id = l.product_id AND p.effective_date <= d.day AND (p.end_date > d.day OR p.end_date IS NULL)
GROUP BY ALL"""
