"""Delivery of run metrics to a metrics service as run-result files arrive.

A ledger below ``root`` has one row per request that was tried. A request found there as delivered is not sent again,
whatever files come again and however often the job starts anew. A request that failed is noted with its error and its
metrics, the job goes on, and the next batch tries it again. If an executor is lost between sending a request and the end of its
task, that request may be sent twice; its ``id`` lets the service drop the copy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.runstats import METRIC_COLUMNS, run_result_metrics
from quarry.sources.files import names_in
from quarry.sources.schemas import RUN_RESULTS

METRICS_PER_REQUEST = 25
REQUESTS = "invocation_id string, number int, results long, metrics long, body string, day date"
LEDGER = f"{REQUESTS}, error string, delivered boolean"


def post_to(url: str, timeout: float = 30) -> Callable[[str, list[dict]], None]:
    """A sender that posts each request as JSON to ``url``; an answer other than success is an error."""
    def send(request_id: str, metrics: list[dict]) -> None:
        body = json.dumps({"id": request_id, "metrics": metrics}).encode()
        with urlopen(Request(url, body, {"Content-Type": "application/json"}), timeout=timeout):
            pass
    return send


def stream_run_results(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run-result files (one JSON object each) as a stream with declared columns."""
    reader = spark.readStream.schema(RUN_RESULTS).option("multiLine", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(folder)


def metric_requests(runs: DataFrame, size: int = METRICS_PER_REQUEST) -> DataFrame:
    """The metrics of each run in numbered requests of at most ``size``, always in the same way."""
    run = Window.partitionBy("invocation_id")
    in_order = run.orderBy(*[F.col(c) for c in METRIC_COLUMNS if c != "invocation_id"])
    metric = F.struct(*[c for c in METRIC_COLUMNS if c != "invocation_id"])
    return (
        run_result_metrics(runs)
        .withColumn("at", F.row_number().over(in_order) - 1)
        .withColumn("results", F.max(F.when(F.col("metric_name") == "ModelsTotal", F.col("value"))).over(run).cast("long"))
        .groupBy("invocation_id", F.floor(F.col("at") / size).cast("int").alias("number"))
        .agg(F.max("results").alias("results"), F.count(F.lit(1)).alias("metrics"),
             F.to_json(F.sort_array(F.collect_list(metric)), {"ignoreNullFields": "false"}).alias("body"),
             F.to_date(F.min("timestamp")).alias("day"))
    )


def _sent(requests: DataFrame, send: Callable[[str, list[dict]], None] | None) -> DataFrame:
    """Send every request from the executors; what failed keeps its error and its metrics."""
    def deliver(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            errors = []
            for run, number, body in zip(frame["invocation_id"], frame["number"], frame["body"]):
                try:
                    send(f"{run}/{number}", json.loads(body))
                    errors.append(None)
                except Exception as error:
                    errors.append(f"{type(error).__name__}: {error}")
            yield frame.assign(error=pd.Series(errors, index=frame.index, dtype=object),
                               delivered=[e is None for e in errors],
                               body=[b if e else None for b, e in zip(frame["body"], errors)])

    if send is None:
        return requests.withColumns({"error": F.lit(None).cast("string"), "delivered": F.lit(True)})
    return requests.mapInPandas(deliver, LEDGER)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All requests tried so far, one row per try."""
    ledger = f"{root}/ledger"
    return spark.read.schema(LEDGER).parquet(ledger) if names_in(spark, ledger) else spark.createDataFrame([], LEDGER)


def deliver_run_results(
    source: DataFrame, root: str, send: Callable[[str, list[dict]], None] | None = None, refresh: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Send the metrics of every run of ``source`` once and return ``delivered_runs``.

    ``send`` takes a request's id and its metrics. Without it nothing is sent: requests stay in the ledger with their
    metrics, for another process to forward. With ``refresh`` (such as "30 seconds") the job runs until it is stopped from
    outside; else it ends with the files that are there. ``checkpoint`` says which files were read (by default below ``root``).
    Files without an invocation id are left out.
    """
    spark = source.sparkSession

    def handle(runs: DataFrame, batch_id: int) -> None:
        fresh = metric_requests(runs.filter(F.col("invocation_id").isNotNull()).dropDuplicates(["invocation_id"]))
        ledger = read_ledger(spark, root)
        columns = fresh.columns
        again = ledger.filter("NOT delivered").select(*columns).dropDuplicates(["invocation_id", "number"])
        # A run keeps its day, so only the ledger's days of this batch are read.
        days = [r["day"] for r in runs.select(F.to_date("generated_at").alias("day")).union(again.select("day")).distinct().collect()]
        done = ledger.filter(F.col("delivered") & F.col("day").isin(days)).select("invocation_id", "number")
        due = fresh.unionByName(again).dropDuplicates(["invocation_id", "number"]).join(done, ["invocation_id", "number"], "left_anti")
        _sent(due.select(*columns), send).write.mode("append").partitionBy("delivered", "day").parquet(f"{root}/ledger")

    trigger = {"processingTime": refresh} if refresh else {"availableNow": True}
    stream = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint or f"{root}/_checkpoint")
    stream.trigger(**trigger).start().awaitTermination()
    return delivered_runs(spark, root)


def delivered_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per run, its results and the metrics and requests that were delivered."""
    return read_ledger(spark, root).filter("delivered").groupBy("invocation_id").agg(
        F.max("results").alias("results"), F.sum("metrics").alias("metrics"), F.count(F.lit(1)).alias("requests"))


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that have not been delivered yet, with their number of tries and latest error text."""
    ledger = read_ledger(spark, root)
    done = ledger.filter("delivered").select("invocation_id", "number")
    return ledger.filter("NOT delivered").join(done, ["invocation_id", "number"], "left_anti").groupBy("invocation_id", "number").agg(
        F.count(F.lit(1)).alias("tries"), F.max("error").alias("error"))
