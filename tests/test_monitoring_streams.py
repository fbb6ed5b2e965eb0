"""The run monitor and the delivery of run metrics: splits, restarts, stops and failing requests. All runs are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from quarry.plans import streams as S
from quarry.plans.streams import RUN_MONITOR_STREAM_SQL
from quarry.sources.schemas import LOG_EVENTS
from quarry.streaming.delivery import deliver_run_results, failed_requests, read_ledger, stream_run_results
from quarry.streaming.monitor import watch_log
from row_comparison import assert_same

T0 = dt.datetime(2026, 1, 5)


def test_progress_matches_sql_whatever_the_split(spark, duck, data_dir, workdir):
    log = spark.read.parquet(f"{data_dir}/log_events.parquet")
    log.orderBy(F.rand(4)).repartition(5).write.parquet(f"{workdir}/log_events.parquet")
    for files in (2, 1):  # the second call finds everything read and changes nothing
        found = S.run_monitor_stream(spark, workdir, f"{workdir}/monitor", max_files_per_trigger=files)
    assert_same(found, duck, RUN_MONITOR_STREAM_SQL)


def line(seq, run, code, node="", status=""):
    data = {"node_info": {"unique_id": node, "node_status": status}}
    return T0 + dt.timedelta(seconds=seq), json.dumps({"info": {"invocation_id": run, "code": code}, "data": data}), "s", seq


def write_lines(spark, folder, lines):
    spark.createDataFrame(lines, LOG_EVENTS).coalesce(1).write.mode("append").parquet(folder)


def test_monitor_runs_until_stopped_and_goes_on_later(spark, workdir):
    folder, seen = f"{workdir}/log", []
    write_lines(spark, folder, [line(1, "r", "Q011", "model.a"), line(2, "r", "Q012", "model.a", "error")])
    source = spark.readStream.schema(LOG_EVENTS).parquet(folder)
    monitor = watch_log(spark, source, f"{workdir}/m", refresh="1 second")
    deadline, added = time.time() + 60, []

    def show(lines):
        seen.extend(lines.collect())
        if seen and not added:
            added.append(True)
            write_lines(spark, folder, [line(3, "r", "Q012", "model.a", "success"), line(2, "r", "Q012", "model.a", "error")])

    monitor.watch(show, lambda: time.time() > deadline or any(r["last_event"] == T0 + dt.timedelta(seconds=3) for r in seen), 1)
    assert not monitor.query.isActive
    write_lines(spark, folder, [line(0, "r", "Q011", "model.b"), line(9, "r", "Z038"), line(90, "late", "Q011", "x")])
    found = watch_log(spark, source, f"{workdir}/m", end=T0 + dt.timedelta(seconds=30)).wait().collect()
    assert [tuple(r) for r in found] == [("r", T0, T0 + dt.timedelta(seconds=9), 2, 1, 1, True)]


def test_reading_does_not_grow_with_the_number_of_batches(spark, workdir):
    monitor = watch_log(spark, spark.readStream.schema(LOG_EVENTS).parquet(workdir), f"{workdir}/m")
    monitor.wait()
    monitor.nodes.every = 3
    progress = spark.createDataFrame([("r", "n", T0, T0, True, False, False, False)], monitor.nodes.schema)
    for batch in range(11):
        monitor.nodes.add(progress.withColumn("unique_id", F.lit(str(batch % 4))), batch)
        monitor.nodes.add(progress.withColumn("unique_id", F.lit(str(batch % 4))), batch)  # a repeated batch
        assert len(monitor.nodes.folders(spark)) <= 4
    assert monitor.lines().collect()[0]["started"] == 4


def write_run(folder, run, n, name=None):
    os.makedirs(folder, exist_ok=True)
    results = [{"unique_id": f"model.p.m{i}", "status": "success", "execution_time": 1.5} for i in range(n)]
    with open(f"{folder}/{name or run}.json", "w") as file:
        json.dump({"invocation_id": run, "generated_at": "2026-01-05T10:00:00.123456Z", "elapsed_time": 2.0, "results": results or None}, file, indent=1)


def sender(outbox, broken):
    """Writes requests into a folder; fails while a file named ``broken`` exists and the request is the second of run b."""
    def send(request_id, metrics):
        if request_id == "b/1" and os.path.exists(broken):
            raise ConnectionError("no answer")
        handle, _ = tempfile.mkstemp(dir=outbox, prefix=request_id.replace("/", "-") + "_")
        os.write(handle, json.dumps(metrics).encode())
        os.close(handle)
    return send


def test_each_run_is_delivered_once_and_failures_are_reported(spark, workdir):
    files, outbox, broken, root = (f"{workdir}/{n}" for n in ("files", "outbox", "broken", "root"))
    os.makedirs(outbox)
    open(broken, "w").close()
    write_run(files, "a", 0)
    write_run(files, "b", 30)
    send = sender(outbox, broken)
    found = deliver_run_results(stream_run_results(spark, files), root, send)
    assert sorted(map(tuple, found.collect())) == [("a", 0, 5, 1), ("b", 30, 40, 2)]
    assert [tuple(r) for r in failed_requests(spark, root).collect()] == [("b", 1, 1, "ConnectionError: no answer")]
    os.rename(broken, f"{workdir}/mended")
    write_run(files, "a", 0, "again")
    write_run(files, "c", 10)
    found = deliver_run_results(stream_run_results(spark, files, 1), root, send)
    assert sorted(map(tuple, found.collect())) == [("a", 0, 5, 1), ("b", 30, 65, 3), ("c", 10, 25, 1)]
    assert failed_requests(spark, root).count() == 0
    sent = sorted(os.listdir(outbox))
    assert [s.split("_")[0] for s in sent] == ["a-0", "b-0", "b-1", "b-2", "c-0"]
    assert [len(json.load(open(f"{outbox}/{s}"))) for s in sent] == [5, 25, 25, 15, 25]


def test_a_batch_that_runs_again_sends_nothing(spark, workdir):
    write_run(f"{workdir}/files", "a", 1)
    for checkpoint in ("one", "two"):  # a lost checkpoint makes the stream read every file again
        source = stream_run_results(spark, f"{workdir}/files")
        root = f"{workdir}/root"
        deliver_run_results(source, root, refresh=None, checkpoint=f"{workdir}/{checkpoint}")
    assert read_ledger(spark, root).count() == 1
    assert json.loads(read_ledger(spark, root).first()["body"])[0]["metric_name"] == "ModelExecutionTime"


@pytest.mark.parametrize("size", [25, 7])
def test_requests_hold_every_metric(spark, data_dir, size):
    from quarry.operators.runstats import run_result_metrics
    from quarry.streaming.delivery import metric_requests

    runs = spark.read.parquet(f"{data_dir}/run_results.parquet")
    requests = metric_requests(runs, size).toPandas()
    assert requests["metrics"].max() <= size and requests["metrics"].sum() == run_result_metrics(runs).count()
    assert (requests.sort_values("number").groupby("invocation_id")["metrics"].apply(lambda m: (m[:-1] == size).all())).all()
