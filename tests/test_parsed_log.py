"""The table of parsed run-log lines: what it parses, what it reads, and that its records equal those of the whole log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import runlog as R
from quarry.operators.parsed_log import ParsedLog
from quarry.sources.schemas import LOG_EVENTS
from quarry.sources.tables import read_log_events


def in_order(df):
    return sorted(map(str, df.collect()))


def test_new_files_are_parsed_once(spark, small_dir, workdir):
    log, source = read_log_events(spark, small_dir, codes=None), f"{workdir}/log"
    table = ParsedLog(spark, f"{workdir}/parsed")

    def scan():
        return spark.read.schema(LOG_EVENTS).parquet(source)

    # The second delivery repeats lines of the first.
    log.filter("seq % 3 < 2").coalesce(1).write.parquet(source)
    assert table.extend(scan()) == 1 and table.extend(scan()) == 0
    log.filter("seq % 3 > 0").coalesce(1).write.mode("append").parquet(source)
    assert table.extend(scan()) == 1 and table.extend(scan()) == 0
    assert in_order(R.records_of_events(table.read())) == in_order(R.run_records(log))


def test_a_time_range_opens_its_dates(spark, small_dir, workdir):
    log = read_log_events(spark, small_dir, codes=None)
    table = ParsedLog(spark, f"{workdir}/parsed")
    assert table.read().count() == 0
    table.extend(log)
    first, last = log.agg(F.min("ts"), F.max("ts")).first()
    since, until = first + (last - first) / 3, first + (last - first) / 2
    found = table.read(since, until)
    assert in_order(R.records_of_events(found)) == in_order(R.run_records(log.filter(F.col("ts").between(since, until))))
    assert len(found.inputFiles()) > 0
    assert "PartitionFilters: [isnotnull(date" in found._jdf.queryExecution().toString()


def test_a_changed_file_starts_anew(spark, small_dir, workdir):
    log, source = read_log_events(spark, small_dir, codes=None), f"{workdir}/log"
    table = ParsedLog(spark, f"{workdir}/parsed")
    log.coalesce(1).write.parquet(source)
    scan = spark.read.schema(LOG_EVENTS).parquet(source)
    table.extend(scan)
    # The same file, noted with an earlier time of change.
    noted = [(r["path"], r["modified"] - dt.timedelta(days=1), r["part"]) for r in table._files(0).collect()]
    spark.createDataFrame(noted, "path string, modified timestamp, part string").write.mode("overwrite").parquet(
        f"{workdir}/parsed/0/files")
    assert table.extend(scan) == 1 and table.extend(scan) == 0
    assert in_order(table.read()) == in_order(R.parse_events(log))


def test_the_table_is_written_after_one_shuffle(spark, small_dir):
    dated = R.parse_events(read_log_events(spark, small_dir, codes=None), dated=True)
    # In this order already, lines are not sorted again for their dates' folders.
    plan = dated.sortWithinPartitions("date")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
