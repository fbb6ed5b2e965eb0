"""Declared schemas of every input table and of the fixed-shape outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, I, L, DBL = T.StringType(), T.TimestampType(), T.DateType(), T.IntegerType(), T.LongType(), T.DoubleType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_FEED = _struct(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("address", S), ("city", S), ("state", S), ("zip_code", S), ("status", S),
    ("created_at", TS), ("updated_at", TS),
)
PRODUCT_FEED = _struct(
    ("product_id", S), ("name", S), ("category", S), ("price", MONEY), ("cost", MONEY),
    ("stock_quantity", I), ("supplier", S), ("status", S), ("created_at", TS), ("updated_at", TS),
)
ORDER_HEADERS = _struct(
    ("order_id", S), ("customer_id", S), ("order_date", TS), ("order_status", S),
    ("total_amount", MONEY), ("shipping_address", S), ("shipping_city", S),
    ("shipping_state", S), ("shipping_zip", S), ("created_at", TS), ("updated_at", TS),
)
ORDER_LINES = _struct(
    ("order_item_id", S), ("order_id", S), ("product_id", S), ("quantity", I),
    ("unit_price", MONEY), ("line_total", MONEY), ("discount", MONEY), ("created_at", TS),
)
PAYMENTS = _struct(
    ("payment_id", S), ("order_id", S), ("payment_method", S), ("payment_status", S),
    ("amount", MONEY), ("payment_date", TS), ("transaction_id", S), ("created_at", TS),
)

LOG_EVENTS = _struct(("ts", TS), ("message", S), ("log_stream", S), ("seq", L))

WORKFLOW_EXECUTIONS = T.StructType([
    T.StructField("execution_arn", S), T.StructField("state_machine_arn", S),
    T.StructField("name", S), T.StructField("status", S),
    T.StructField("start_date", TS), T.StructField("stop_date", TS),
    T.StructField("details", _struct(("error", S), ("cause", S))),
])

JOB_RUNS = _struct(
    ("id", S), ("job_name", S), ("job_run_state", S), ("started_on", S), ("completed_on", S),
    ("execution_time", L), ("max_capacity", DBL), ("number_of_workers", I),
    ("worker_type", S), ("error_message", S),
)

METRIC_RESULTS = T.StructType([
    T.StructField("query_id", S), T.StructField("job_name", S), T.StructField("job_run_id", S),
    T.StructField("metric_name", S), T.StructField("metric_type", S), T.StructField("stat", S),
    T.StructField("period", I),
    T.StructField("timestamps", T.ArrayType(TS)), T.StructField("values", T.ArrayType(DBL)),
])

RUN_RESULT_ITEM = _struct(
    ("unique_id", S), ("status", S), ("execution_time", DBL), ("message", S), ("thread_id", S),
)
RUN_RESULTS = T.StructType([
    T.StructField("invocation_id", S), T.StructField("generated_at", TS),
    T.StructField("elapsed_time", DBL), T.StructField("results", T.ArrayType(RUN_RESULT_ITEM)),
])
RUN_MANIFESTS = T.StructType([
    T.StructField("invocation_id", S), T.StructField("unique_id", S), T.StructField("resource_type", S),
    T.StructField("depends_on", T.ArrayType(S)),
])

MANIFEST_NODES = T.StructType([
    T.StructField("project", S), T.StructField("unique_id", S), T.StructField("resource_type", S),
    T.StructField("name", S), T.StructField("schema", S), T.StructField("package_name", S),
    T.StructField("depends_on", T.ArrayType(S)), T.StructField("materialized", S),
    T.StructField("attached_node", S), T.StructField("column_name", S),
    T.StructField("test_name", S), T.StructField("test_field", S),
    T.StructField("refs", T.ArrayType(S)), T.StructField("sources", T.ArrayType(T.ArrayType(S))),
    T.StructField("source_name", S), T.StructField("compiled_sql", S),
])

CATALOG_COLUMN = T.StructType([
    T.StructField("key", S), T.StructField("name", S), T.StructField("type", S),
    T.StructField("index", I), T.StructField("comment", S),
])
CATALOG_NODES = T.StructType([
    T.StructField("project", S), T.StructField("unique_id", S), T.StructField("origin", S),
    T.StructField("type", S), T.StructField("database", S), T.StructField("schema", S),
    T.StructField("name", S), T.StructField("owner", S), T.StructField("comment", S),
    T.StructField("row_count", L), T.StructField("columns", T.ArrayType(CATALOG_COLUMN)),
])

DEPENDENCY_SHEET = _struct(
    ("file", S), ("sheet", S), ("row_no", I), ("entity", S), ("model", S), ("trigger_name", S),
    ("trigger_lookback", S), ("dependency_list", S), ("dependency_lookback", S),
    ("lookup_list", S), ("reference_lookup", S), ("status", S),
)

TABLES = {
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "log_events": LOG_EVENTS,
    "workflow_executions": WORKFLOW_EXECUTIONS,
    "job_runs": JOB_RUNS,
    "metric_results": METRIC_RESULTS,
    "run_results": RUN_RESULTS,
    "run_manifests": RUN_MANIFESTS,
    "manifest_nodes": MANIFEST_NODES,
    "catalog_nodes": CATALOG_NODES,
    "dependency_sheet": DEPENDENCY_SHEET,
}

# Output shapes shared by several analyses.
RUN_RECORDS = _struct(
    ("invocation_id", S), ("timestamp", TS), ("entity", S), ("model_name", S),
    ("start_time", TS), ("end_time", TS), ("duration", DBL), ("status", S),
    ("record_type", S), ("message", S), ("thread_info", S), ("resource_type", S),
    ("materialized", S), ("error_message", S), ("seq", L),
)
NODE_RUNS = _struct(
    ("invocation_id", S), ("entity", S), ("model_name", S), ("final_status", S),
    ("start_time", TS), ("end_time", TS), ("duration_s", DBL), ("thread", S),
)
EXECUTIONS = _struct(
    ("state_machine_arn", S), ("environment", S), ("execution_arn", S), ("execution_name", S),
    ("status", S), ("start_time", TS), ("stop_time", TS), ("duration_seconds", DBL),
    ("error_name", S), ("error_cause", S),
)
