"""Structured Streaming jobs: incremental log reading, node status, alarm windows and the customer dimension.

Every job checkpoints its progress under a root folder, so a restart resumes
after the last committed micro-batch without losing or repeating one. Jobs that
keep one row per key (node status, dimension rows) recompute only the keys a
batch touches, from everything stored for those keys so far, which makes the
result independent of how the input is split into batches and of arrival
order. That state lives in Parquet on shared storage, not in executor memory,
so finished or idle keys cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import runlog as R
from quarry.operators import runstats as A
from quarry.operators import scd
from quarry.sources.schemas import LOG_EVENTS, TABLES
from quarry.streaming.store import BatchStore


def table_glob(data_dir: str, name: str, file_glob: str | None = None) -> str:
    """The path pattern of a table's files, whether the table is one Parquet file or a folder of them.

    ``file_glob`` picks other files inside ``data_dir``.
    """
    # Spark looks for new files only under patterns or folders, and the plain path may be a file.
    return f"{data_dir}/{file_glob or f'{name}.parque[t]'}"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """A file stream over one table of ``data_dir``: new files are read as they arrive."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(data_dir, name, file_glob))


def stream_log_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Run-log lines as a stream; with a checkpoint, each pass reads only lines that arrived since the last."""
    return stream_table(spark, path, "log_events", max_files_per_trigger, file_glob)


def merge_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union new records with the old ones, dropping exact duplicates."""
    return old.unionByName(new).distinct()


def dedupe_stream(events: DataFrame, delay: str = "30 minutes", key: str = "seq", time_col: str = "ts") -> DataFrame:
    """Drop re-sent copies of a stream's lines within a watermark delay (bounded state)."""
    return events.withWatermark(time_col, delay).dropDuplicatesWithinWatermark([key])


def _run(stream: DataFrame, checkpoint: str, handler, trigger_available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if trigger_available_now:
        query.awaitTermination()
    return query


SEQ_RANGE = 1 << 20
SEQ_BLOCK = 1 << 16


def dedupe_log_stream(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Keep each delivered log line once across all micro-batches; returns the stored lines.

    A batch keeps one copy per ``seq`` and only lines whose ``seq`` no earlier
    committed batch stored.
    """
    schema = T.StructType([*LOG_EVENTS.fields, T.StructField("seq_range", T.LongType())])
    store = BatchStore(f"{root}/lines", schema, bucket="seq_range")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("seq_range", F.floor(F.col("seq") / SEQ_RANGE))
        if not store.is_empty(spark, before=batch_id):
            # Sequence numbers grow with delivery, so a batch touches few ranges and
            # only those ranges of earlier batches are read.
            seen = store.read(spark, before=batch_id, like=new).select("seq_range", "seq")
            new = new.join(seen, ["seq_range", "seq"], "left_anti")
        # Lines are dealt once, by blocks: copies meet there, and a range's lines are written by few tasks.
        blocks = new.withColumn("seq_block", F.floor(F.col("seq") / SEQ_BLOCK)).repartition("seq_block")
        store.write(blocks.dropDuplicates(["seq_block", "seq"]), batch_id, dealt=True)
        store.commit(spark, batch_id)

    _run(source, f"{root}/_checkpoint", handle)
    return store.read(spark).select(*LOG_EVENTS.fieldNames())


_LINE_SCHEMA = T.StructType([*LOG_EVENTS.fields, T.StructField("invocation_id", T.StringType()),
                             T.StructField("inv_bucket", T.IntegerType())])
# Stored lines are partitioned into this many buckets of the invocation id.
STATE_BUCKETS = 256


def _bucket(key: Column, buckets: int = STATE_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(key, F.lit(""))), F.lit(buckets)).cast("int")


def node_status_stream(spark: SparkSession, source: DataFrame, root: str, now, stale_minutes: int = 30) -> DataFrame:
    """Keep one final status per node run up to date while log lines stream in.

    Each batch stores its new lines (re-sent copies dropped) and recomputes the
    node runs of the invocations it touched from all of their stored lines.
    What is stored are facts; whether an unfinished node still runs is decided
    when the table is read, so a later ``now`` also reaches runs without new lines.
    """
    lines = BatchStore(f"{root}/lines", _LINE_SCHEMA, bucket="inv_bucket")
    status = BatchStore(f"{root}/status", R.NODE_FACTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Copies of a line are identical, so they share an invocation and a bucket:
        # only the touched buckets of earlier batches are read.
        # Lines without an invocation are spread over all buckets.
        tagged = batch.withColumn("invocation_id", F.get_json_object("message", "$.info.invocation_id")).withColumn(
            "inv_bucket", _bucket(F.coalesce("invocation_id", F.col("seq").cast("string"))))
        new = tagged.dropDuplicates(["seq"])
        if not lines.is_empty(spark, before=batch_id):
            seen = lines.read(spark, before=batch_id, like=tagged).select("inv_bucket", "seq")
            new = new.join(seen, ["inv_bucket", "seq"], "left_anti")
        lines.write(new, batch_id)
        touched = tagged.filter(F.col("invocation_id").isNotNull()).select("inv_bucket", "invocation_id").distinct()
        history = lines.read(spark, include=batch_id, like=touched).join(
            touched, ["inv_bucket", "invocation_id"], "left_semi")
        status.write(R.node_facts(R.run_records(history.select(*LOG_EVENTS.fieldNames()))), batch_id)
        lines.commit(spark, batch_id)
        status.commit(spark, batch_id)

    _run(source, f"{root}/_checkpoint", handle)
    return R.judge_nodes(status.latest_by(spark, ["invocation_id"]), now, stale_minutes)


def alarm_window_stream(spark: SparkSession, source: DataFrame, root: str, watermark: str = "1 hour",
                        period_seconds: int = 300) -> DataFrame:
    """Five-minute alarm windows computed as run results stream in.

    Metric rows are aggregated per tumbling window with a watermark on the
    artifact time; a window is appended to the output once the watermark passes
    its end, and the window state is kept in the checkpoint.
    """
    metrics = A.run_result_metrics(source.withWatermark("generated_at", watermark))
    rule_metric = {m: r for r, m, _ in A.ALARM_RULES}
    threshold = {m: t for _, m, t in A.ALARM_RULES}
    rule = F.coalesce(*[F.when(F.col("metric_name") == m, F.lit(r)) for m, r in rule_metric.items()])
    limit = F.coalesce(*[F.when(F.col("metric_name") == m, F.lit(t)) for m, t in threshold.items()])
    windows = (
        metrics.filter(F.col("metric_name").isin(*rule_metric))
        .groupBy(F.window("timestamp", f"{period_seconds} seconds").alias("w"), "metric_name")
        .agg(F.max("value").alias("max_value"))
        .filter(F.col("max_value") >= limit)
        .select(F.col("w.start").alias("window_start"), rule.alias("rule"), "max_value")
    )
    out = f"{root}/windows"
    query = (
        windows.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint").option("path", out)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema("window_start timestamp, rule string, max_value double").parquet(out)


DIMENSION_STREAM_COLUMNS = ["customer_id", *scd.CUSTOMER_DIMENSION.tracked, "effective_date", "versions"]


def customer_snapshot(feed: DataFrame, spec: scd.DimensionSpec = scd.CUSTOMER_DIMENSION) -> DataFrame:
    """Per key: latest tracked values, the date they took effect, and the number of value runs.

    Over the key's distinct rows ordered by ``updated_at`` (ties: tracked values
    ascending, NULL lowest), a version starts at each row whose tracked values
    differ null-safely from the previous row's. The latest row gives the
    attributes; the start of the last run gives ``effective_date``.
    """
    rows = feed.filter(F.col(spec.updated_col).isNotNull()).select(spec.key, spec.updated_col, *spec.tracked,
                                                                   "created_at").distinct()
    w = Window.partitionBy(spec.key).orderBy(F.col(spec.updated_col), *[F.col(c).asc_nulls_first()
                                                                         for c in spec.tracked])
    tracked = F.struct(*[F.col(c) for c in spec.tracked])
    same = F.lit(True)
    for c in spec.tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    flagged = rows.withColumn("_prev", F.lag(tracked).over(w)).withColumn(
        "_starts", F.col("_prev").isNull() | ~same)
    starts = flagged.filter("_starts")
    per_key = starts.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct(F.col(spec.updated_col), *[F.col(c) for c in spec.tracked])).alias("_last"),
    )
    latest = scd.latest_rows(rows.select(spec.key, spec.updated_col, *spec.tracked), spec)
    return latest.join(per_key, spec.key).select(
        spec.key, *spec.tracked,
        F.to_date(F.col(f"_last.{spec.updated_col}")).alias("effective_date"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def keep_current(spark: SparkSession, source: DataFrame, root: str, key: str,
                 build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build`` over all rows of ``source`` that arrived so far, kept up to date key by key.

    ``build`` must work on each ``key`` by itself. A batch stores its rows and
    builds the keys it touches from all of their stored rows, so late rows and the split into batches change nothing.
    """
    rows = BatchStore(f"{root}/feed", T.StructType([*source.schema.fields, T.StructField("key_bucket", T.IntegerType())]),
                      bucket="key_bucket")
    built = BatchStore(f"{root}/dimension", build(spark.createDataFrame([], source.schema)).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("key_bucket", _bucket(F.col(key)))
        rows.write(keyed, batch_id)
        touched = keyed.select("key_bucket", key).distinct()
        history = rows.read(spark, include=batch_id, like=touched).join(touched, ["key_bucket", key], "left_semi")
        built.write(build(history), batch_id)
        rows.commit(spark, batch_id)
        built.commit(spark, batch_id)

    _run(source, f"{root}/_checkpoint", handle)
    return built.latest_by(spark, [key])


def customer_dimension_stream(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Keep the customer dimension's latest rows current while the feed streams in."""
    return keep_current(spark, source, root, "customer_id", customer_snapshot).select(*DIMENSION_STREAM_COLUMNS)


def stream_scd2(spark: SparkSession, source: DataFrame, root: str, spec: scd.DimensionSpec) -> DataFrame:
    """Keep a type-2 dimension current while its feed streams in; equals ``build_history`` of all rows so far."""
    return keep_current(spark, source, root, spec.key, lambda feed: scd.build_history(feed, spec)).select(*spec.columns)
