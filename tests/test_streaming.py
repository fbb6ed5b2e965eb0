"""Streams equal their batch results whatever the split, arrival order or restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from row_comparison import rows_of_spark
from quarry.operators import runlog as R
from quarry.plans import runlog as RP
from quarry.plans import streams as S
from quarry.plans import warehouse as WP


def _split(spark, data_dir, name, workdir, parts=4, seed=1):
    """Write a table as several files in random row order; returns the files, in name order."""
    out = f"{workdir}/{name}_parts"
    spark.read.parquet(f"{data_dir}/{name}.parquet").orderBy(F.rand(seed)).repartition(parts).write.parquet(out)
    return sorted(glob.glob(f"{out}/part-*.parquet"))


def _arrive(files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def test_log_stream_dedupes_and_restarts(spark, data_dir, workdir):
    files = _split(spark, data_dir, "log_events", workdir)
    landing = f"{workdir}/landing"
    _arrive(files[:2], landing)
    root = f"{workdir}/dedupe"
    S.log_event_dedupe_stream(spark, landing, root=root, max_files_per_trigger=1, file_glob="part-*.parquet")
    _arrive(files[2:], landing)
    out = S.log_event_dedupe_stream(spark, landing, root=root, max_files_per_trigger=1, file_glob="part-*.parquet")
    raw = spark.read.parquet(f"{data_dir}/log_events.parquet")
    assert out.count() == raw.select("seq").distinct().count()
    assert out.groupBy("seq").count().filter("count > 1").count() == 0


def test_node_status_stream_equals_batch(spark, data_dir, workdir):
    files = _split(spark, data_dir, "log_events", workdir, parts=5, seed=2)
    landing = f"{workdir}/landing"
    raw = spark.read.parquet(f"{data_dir}/log_events.parquet")
    now = RP.latest_log_time(raw)
    root = f"{workdir}/status"
    _arrive(files[:3], landing)
    S.node_status_stream(spark, landing, root=root, now=now, max_files_per_trigger=2, file_glob="part-*.parquet")
    _arrive(files[3:], landing)
    streamed = S.node_status_stream(spark, landing, root=root, now=now, max_files_per_trigger=2,
                                    file_glob="part-*.parquet")
    batch = R.classify_nodes(R.run_records(raw), now)
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_alarm_stream_equals_batch(spark, data_dir, workdir):
    results = spark.read.parquet(f"{data_dir}/run_results.parquet")
    out = f"{workdir}/results_parts"
    results.repartitionByRange(4, "generated_at").sortWithinPartitions("generated_at").write.parquet(out)
    landing = f"{workdir}/landing"
    for part in sorted(glob.glob(f"{out}/part-*.parquet")):
        # Files arrive in time order; each arrival is one run resumed from the checkpoint.
        _arrive([part], landing)
        streamed = S.metric_window_alarm_stream(spark, landing, root=f"{workdir}/alarms", max_files_per_trigger=1,
                                                file_glob="part-*.parquet")
    assert rows_of_spark(streamed) == rows_of_spark(RP.threshold_alarms(spark, data_dir))


def test_dimension_stream_equals_batch_snapshot(spark, data_dir, workdir):
    files = _split(spark, data_dir, "customer_feed", workdir, parts=3, seed=3)
    landing = f"{workdir}/landing"
    _arrive(files, landing)
    streamed = S.customer_dimension_stream(spark, landing, root=f"{workdir}/dim", max_files_per_trigger=1,
                                           file_glob="part-*.parquet")
    assert rows_of_spark(streamed) == rows_of_spark(S.customer_dimension_snapshot(spark, data_dir))
    current = WP.current_customers(spark, data_dir).select("customer_id", "first_name", "status")
    assert rows_of_spark(streamed.select("customer_id", "first_name", "status")) == rows_of_spark(current)


def test_dimension_snapshot_matches_sql(spark, duck, data_dir):
    from row_comparison import assert_same

    assert_same(S.customer_dimension_snapshot(spark, data_dir), duck, S.CUSTOMER_DIMENSION_SNAPSHOT_SQL)


def test_stream_scd2_matches_day_by_day_refresh(spark, data_dir, workdir):
    from quarry.operators import scd
    from quarry.streaming import jobs as SJ

    feed = spark.read.parquet(f"{data_dir}/customer_feed.parquet")
    out = f"{workdir}/feed_by_month"
    # Files arrive month by month, in date order.
    feed.filter("updated_at IS NOT NULL").withColumn("m", F.date_format("updated_at", "yyyy-MM")) \
        .repartition("m").write.partitionBy("m").parquet(out)
    landing = f"{workdir}/landing"
    root = f"{workdir}/scd"
    os.makedirs(landing, exist_ok=True)
    for month_dir in sorted(glob.glob(f"{out}/m=*")):
        for f in glob.glob(f"{month_dir}/part-*.parquet"):
            shutil.copy(f, f"{landing}/part-{os.path.basename(month_dir)}-{os.path.basename(f)[5:]}")
        source = spark.readStream.schema(feed.schema).option("pathGlobFilter", "part-*.parquet").parquet(landing)
        dim = SJ.stream_scd2(spark, source, root, scd.CUSTOMER_DIMENSION)
    expected = scd.build_history(feed, scd.CUSTOMER_DIMENSION)
    assert rows_of_spark(dim) == rows_of_spark(expected)


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir, workdir):
    for name in ("log_events", "customer_feed"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    for query in (S.log_event_dedupe_stream, S.customer_dimension_stream):
        whole, parts = query(spark, small_dir), query(spark, workdir)
        assert whole.count() > 0
        assert rows_of_spark(parts) == rows_of_spark(whole)


def test_stream_scd2_keeps_rows_of_a_day_that_arrives_in_parts(spark, data_dir, workdir):
    from quarry.operators import scd
    from quarry.streaming import jobs as SJ

    files = _split(spark, data_dir, "customer_feed", workdir, parts=3, seed=4)
    landing = f"{workdir}/landing"
    feed = spark.read.parquet(f"{data_dir}/customer_feed.parquet")
    for f in files:
        _arrive([f], landing)
        dim = SJ.stream_scd2(spark, spark.readStream.schema(feed.schema).parquet(landing), f"{workdir}/scd",
                             scd.CUSTOMER_DIMENSION)
    assert rows_of_spark(dim) == rows_of_spark(scd.build_history(feed, scd.CUSTOMER_DIMENSION))


def test_node_status_after_a_restart_is_as_of_the_new_time(spark, small_dir, workdir):
    raw = spark.read.parquet(f"{small_dir}/log_events.parquet")
    first = RP.latest_log_time(raw)
    for now in (first - dt.timedelta(days=30), first + dt.timedelta(days=1)):
        streamed = S.node_status_stream(spark, small_dir, root=f"{workdir}/status", now=now)
        assert rows_of_spark(streamed) == rows_of_spark(R.classify_nodes(R.run_records(raw), now))


def test_a_batch_is_not_read_by_one_task(spark, tmp_path):
    from quarry.streaming.store import BatchStore

    store = BatchStore(str(tmp_path / "rows"), spark.range(1).withColumnRenamed("id", "k").schema)
    store.write(spark.range(10).withColumnRenamed("id", "k"), 0)
    store.commit(spark, 0)
    read = store.read(spark)
    assert read.count() == 10
    assert "hashpartitioning(batch_id" not in read._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in read._jdf.queryExecution().executedPlan().toString()
