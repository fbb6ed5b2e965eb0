"""Run-log processing: raw log lines to typed run records and classified node runs.

The input is the exported log of transformation runs: one row per delivered
line with the envelope time, the JSON message, the stream and a delivery
sequence number (re-sent copies repeat it). Everything here is lazy; the only
shuffles are the de-duplication by ``seq``, the per-(invocation, node) start
matching and the per-invocation aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import (
    blank_to_null,
    duration_seconds,
    first_non_empty,
    map_node_status,
    node_entity,
    node_name,
)
from quarry.operators.ordered import carry_last
from quarry.session import materialize
from quarry.sources.schemas import RUN_RECORDS

S = T.StringType()

# The fields of a log message that the run analyses read.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("event", S),
    T.StructField("info", T.StructType([
        T.StructField(n, S) for n in ("name", "code", "invocation_id", "level", "thread_name", "msg", "ts")
    ])),
    T.StructField("data", S),
    T.StructField("_corrupt", S),
])

# ``data`` and its ``run_result`` may also be plain text, so each is read as text first.
DATA_SCHEMA = T.StructType([
    T.StructField("node_info", T.StructType([
        T.StructField(n, S) for n in ("unique_id", "node_name", "resource_type", "materialized", "node_status")
    ])),
    *[T.StructField(n, S) for n in ("run_result", "status", "description", "exc", "stat_line")],
])
RUN_RESULT_SCHEMA = T.StructType([T.StructField("message", S)])

NODE_RECORD_TYPES = ("MODEL_START", "MODEL_END", "STATUS")
RUN_LEVEL_TYPES = ("EXECUTION_STATUS", "EXECUTION_DURATION")

# Node start, node finished, test result and end-of-run event codes.
CODE_NODE_START, CODE_NODE_END, CODE_TEST_RESULT, CODE_RUN_END = "Q011", "Q012", "Q007", "Z038"

NODE_FACTS = T.StructType([
    *[T.StructField(n, S) for n in ("invocation_id", "entity", "model_name", "last_status")],
    *[T.StructField(n, T.BooleanType()) for n in ("has_status", "has_start", "has_end", "finished")],
    *[T.StructField(n, T.TimestampType()) for n in ("start_time", "end_time")],
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("thread", S),
])

# For start matching, the rows of one (invocation, node) are split into hours,
# so that no task sorts all rows of a run that never ends.
START_MATCH_BUCKET_SECONDS = 3600

# Text of log lines that one task gets. A task sorts its lines, so this bounds its memory, however long the log is.
TASK_TEXT_BYTES = 64 * 2**20


def tasks_for_lines(raw: DataFrame) -> int:
    """How many tasks the lines of a log are dealt to: one per core, and more for a log with much text."""
    text = raw.agg(F.sum(F.octet_length("message"))).first()[0] or 0
    return max(raw.sparkSession.sparkContext.defaultParallelism, -(-text // TASK_TEXT_BYTES))


def parse_json_messages(raw: DataFrame, keep_exc: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each line's message where it is read; invalid JSON is dropped, re-sent copies are kept.

    Output columns: ``seq``, ``ts`` (envelope time), ``event_time`` (``info.ts``
    when it parses, naive text being UTC, else the envelope time), ``event``,
    the ``info`` fields, the node fields, ``run_result_message``,
    ``description``, ``stat_line``, ``level``, and the raw ``message`` of
    container-start lines (``exc`` too if asked), and the columns of ``raw`` to ``keep``.
    """
    parsed = raw.select(
        "seq", "ts", "message", *keep,
        F.from_json("message", MESSAGE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}).alias("j"),
    ).filter(F.col("j").isNotNull() & F.col("j._corrupt").isNull()).withColumn(
        "data", F.from_json("j.data", DATA_SCHEMA))
    info, data, node = F.col("j.info"), F.col("data"), F.col("data.node_info")
    run_result = F.from_json(data["run_result"], RUN_RESULT_SCHEMA)
    cols = [
        F.col("seq"),
        F.col("ts"),
        F.coalesce(info["ts"].try_cast("timestamp"), F.col("ts")).alias("event_time"),
        F.col("j.event").alias("event"),
        F.when(F.col("j.event") == "container_start", F.col("message")).alias("config_message"),
        info["invocation_id"].alias("invocation_id"),
        info["code"].alias("code"),
        info["level"].alias("level"),
        info["thread_name"].alias("thread_name"),
        info["msg"].alias("msg"),
        node["unique_id"].alias("unique_id"),
        node["node_name"].alias("node_name"),
        node["resource_type"].alias("resource_type"),
        node["materialized"].alias("materialized"),
        node["node_status"].alias("node_status"),
        run_result["message"].alias("run_result_message"),
        data["description"].alias("description"),
        data["stat_line"].alias("stat_line"),
    ]
    if keep_exc:
        cols.append(data["exc"].alias("exc"))
    return parsed.select(*cols, *keep)


def parse_events(raw: DataFrame, dated: bool = False, tasks: int | None = None) -> DataFrame:
    """Run events, each once: parsed lines that are container starts or carry an invocation id.

    Re-sent copies of a line are identical, so they are dropped before anything is parsed. Lines are dealt by
    ranges of time: neighbours, which are alike and take little room together, stay together, and no
    task has to sort all lines of the files it reads. Without ``tasks``, their text is measured first to tell how many
    tasks share them. With ``dated`` there is a column ``date``, by which the events of a task are in order.
    """
    dealt = raw.select("seq", "ts", "message").repartitionByRange(
        tasks or tasks_for_lines(raw), "ts", "seq").withColumn("date", F.to_date("ts"))
    events = parse_json_messages(dealt.dropDuplicates(["date", "ts", "seq"]), keep=("date",) if dated else ())
    is_container = F.coalesce(F.col("event") == "container_start", F.lit(False))
    has_invocation = F.coalesce(F.col("invocation_id"), F.lit("")) != ""
    return events.filter(is_container | has_invocation)


def _record(**cols: Column) -> list[Column]:
    """Columns in the run-record order; anything not given is NULL."""
    out = []
    for field in RUN_RECORDS.fields:
        c = cols.get(field.name)
        out.append((c if c is not None else F.lit(None)).cast(field.dataType).alias(field.name))
    return out


def _node_records(events: DataFrame, bucket_seconds: int | None, tasks: int | None) -> DataFrame:
    """MODEL_START, MODEL_END and STATUS records of node start, finish and test lines."""
    has_uid = F.coalesce(F.col("unique_id"), F.lit("")) != ""
    nodes = events.filter(has_uid & F.col("code").isin(CODE_NODE_START, CODE_NODE_END, CODE_TEST_RESULT))
    nodes = nodes.withColumn("start_mark", F.when(F.col("code") == CODE_NODE_START, F.col("event_time")))
    bucket = F.floor(F.unix_seconds(F.col("event_time")) / bucket_seconds) if bucket_seconds else None
    # The latest start of the same (invocation, node) at or before each line.
    nodes = carry_last(nodes, ["invocation_id", "unique_id"], ["event_time", "seq"], "start_mark",
                       "matched_start", bucket=bucket, rising=True, tasks=tasks)

    is_start = F.col("code") == CODE_NODE_START
    model = node_name(F.col("unique_id"))
    default_type = F.when(F.col("code") == CODE_TEST_RESULT, F.lit("test")).otherwise(F.lit("model"))
    status = map_node_status(F.col("node_status"))
    start_time = F.coalesce(F.col("matched_start"), F.col("event_time"))
    error_text = F.when(
        status == "error",
        first_non_empty(
            F.when(F.col("code") == CODE_NODE_END, F.col("run_result_message")),
            F.col("description"),
            F.col("msg"),
        ),
    )
    kinds = F.when(is_start, F.array(F.lit("MODEL_START"))).otherwise(F.array(F.lit("MODEL_END"), F.lit("STATUS")))
    exploded = nodes.select(
        "*",
        model.alias("_model"),
        status.alias("_status"),
        F.explode(kinds).alias("_rt"),
    )
    rt = F.col("_rt")
    message = (
        F.when(rt == "MODEL_START", F.concat(F.lit("Starting "), F.col("_model")))
        .when(rt == "MODEL_END", F.concat(F.lit("Completed "), F.col("_model")))
        .otherwise(F.concat(F.upper(F.col("_status")), F.lit(" - "), F.col("_model")))
    )
    return exploded.select(*_record(
        invocation_id=F.col("invocation_id"),
        timestamp=F.col("event_time"),
        entity=node_entity(F.col("unique_id")),
        model_name=F.col("_model"),
        start_time=F.when(rt == "MODEL_START", F.col("event_time")).otherwise(start_time),
        end_time=F.when(rt != "MODEL_START", F.col("event_time")),
        duration=F.when(rt != "MODEL_START", duration_seconds(start_time, F.col("event_time"))),
        status=F.when(rt != "MODEL_START", F.col("_status")),
        record_type=rt,
        message=message,
        thread_info=F.col("thread_name"),
        resource_type=F.coalesce(blank_to_null(F.col("resource_type")), default_type),
        materialized=blank_to_null(F.col("materialized")),
        error_message=F.when(rt != "MODEL_START", error_text),
        seq=F.col("seq"),
    ))


def _run_level_records(events: DataFrame) -> DataFrame:
    """RUN_CONFIG, EXECUTION_STATUS and EXECUTION_DURATION records."""
    config = events.filter(F.col("config_message").isNotNull()).select(*_record(
        timestamp=F.col("ts"),
        status=F.lit("RUN_CONFIG"),
        record_type=F.lit("RUN_CONFIG"),
        message=F.col("config_message"),
        thread_info=F.lit("MainThread"),
        seq=F.col("seq"),
    ))
    with_inv = events.filter(F.col("config_message").isNull())
    run_status = with_inv.filter(F.col("code") == CODE_RUN_END).select(*_record(
        invocation_id=F.col("invocation_id"),
        timestamp=F.col("event_time"),
        status=F.lit("EXECUTION_STATUS"),
        record_type=F.lit("EXECUTION_STATUS"),
        message=first_non_empty(F.col("stat_line"), F.col("msg")),
        thread_info=F.lit("MainThread"),
        seq=F.col("seq"),
    ))
    spans = (
        with_inv.groupBy("invocation_id")
        .agg(
            F.min("event_time").alias("first_ts"),
            F.max("event_time").alias("last_ts"),
            F.bool_or(F.col("code") == CODE_RUN_END).alias("ended"),
        )
        .filter("ended")
    )
    total = duration_seconds(F.col("first_ts"), F.col("last_ts"))
    run_duration = spans.select(*_record(
        invocation_id=F.col("invocation_id"),
        timestamp=F.col("first_ts"),
        start_time=F.col("first_ts"),
        end_time=F.col("last_ts"),
        duration=total,
        status=F.lit("EXECUTION_DURATION"),
        record_type=F.lit("EXECUTION_DURATION"),
        message=F.concat(F.lit("Total execution time: "), total.cast("string"), F.lit("s")),
        thread_info=F.lit("MainThread"),
    ))
    return config.unionByName(run_status).unionByName(run_duration)


def run_records(raw: DataFrame, bucket_seconds: int | None = START_MATCH_BUCKET_SECONDS,
                reuse: bool = True) -> DataFrame:
    """All run records of a raw log, in the 15-column run-record shape.

    Container starts give ``RUN_CONFIG``; node starts ``MODEL_START``; node
    finishes and test results a ``MODEL_END`` and a ``STATUS`` record whose
    start is the latest start of the same node in the same invocation at or
    before it (else its own time); end-of-run lines ``EXECUTION_STATUS``; and
    invocations that ended get ``EXECUTION_DURATION`` from their first to their
    last event. With ``reuse`` the parsed lines are written once to the
    checkpoint folder, so the several branches of this plan, and analyses
    built on the records, do not parse the log again.
    """
    tasks = tasks_for_lines(raw)
    events = parse_events(raw, tasks=tasks)
    if reuse:
        events = materialize(events, "log_events_parsed")
    return records_of_events(events, bucket_seconds, tasks)


def records_of_events(events: DataFrame, bucket_seconds: int | None = START_MATCH_BUCKET_SECONDS,
                      tasks: int | None = None) -> DataFrame:
    """All run records of parsed events; the events are read once for each kind of record.

    ``tasks`` is how many tasks match starts; by default Spark's number of shuffle partitions.
    """
    return _node_records(events, bucket_seconds, tasks).unionByName(_run_level_records(events))


def node_starts(records: DataFrame) -> DataFrame:
    """MODEL_START records: node start lines with a node id."""
    return records.filter(F.col("record_type") == "MODEL_START")


def node_ends(records: DataFrame) -> DataFrame:
    """MODEL_END and STATUS records of finished model, seed and snapshot nodes."""
    return records.filter(F.col("record_type").isin("MODEL_END", "STATUS") & ~F.col("resource_type").eqNullSafe("test"))


def test_results(records: DataFrame) -> DataFrame:
    """MODEL_END and STATUS records of test results."""
    return records.filter(F.col("record_type").isin("MODEL_END", "STATUS") & (F.col("resource_type") == "test"))


def run_status(records: DataFrame) -> DataFrame:
    """EXECUTION_STATUS records: one per end-of-run line."""
    return records.filter(F.col("record_type") == "EXECUTION_STATUS")


def run_duration(records: DataFrame) -> DataFrame:
    """EXECUTION_DURATION records: first to last event of each invocation that ended."""
    return records.filter(F.col("record_type") == "EXECUTION_DURATION")


def coerce_records(df: DataFrame) -> DataFrame:
    """Type run records read back as text: three timestamps (naive text is UTC) and the duration.

    Values that do not parse become NULL instead of failing the job.
    """
    out = df
    for c in ("timestamp", "start_time", "end_time"):
        if c in out.columns:
            out = out.withColumn(c, F.col(c).cast("string").try_cast("timestamp"))
    if "duration" in out.columns:
        out = out.withColumn("duration", F.col("duration").cast("string").try_cast("double"))
    return out


def model_records(records: DataFrame, include_tests: bool = False, tests_only: bool = False) -> DataFrame:
    """Node-level records (start, end, status) that name a model.

    By default test nodes are left out; a NULL resource type is kept.
    ``tests_only`` keeps only test nodes.
    """
    out = records.filter(
        F.col("record_type").isin(*NODE_RECORD_TYPES)
        & F.col("model_name").isNotNull()
        & (F.col("model_name") != "")
    )
    if tests_only:
        return out.filter(F.col("resource_type") == "test")
    if not include_tests:
        out = out.filter(~F.col("resource_type").eqNullSafe("test"))
    return out


def completed_invocations(records: DataFrame) -> DataFrame:
    """Distinct invocations that reached a run-level status or duration record."""
    return (
        records.filter(F.col("record_type").isin(*RUN_LEVEL_TYPES) & F.col("invocation_id").isNotNull())
        .select("invocation_id")
        .distinct()
    )


def ended_invocations(raw: DataFrame) -> DataFrame:
    """Distinct invocations with an end-of-run line, straight from the raw log.

    Equals ``completed_invocations`` of the log's records without building them.
    """
    ended = (F.col("code") == CODE_RUN_END) & F.col("config_message").isNull() & (F.col("invocation_id") != "")
    return parse_json_messages(raw).filter(ended).select("invocation_id").distinct()


def classify_nodes(records: DataFrame, now, stale_minutes: int = 30, include_tests: bool = False,
                   tests_only: bool = False) -> DataFrame:
    """One row per (invocation, entity, model) with its final status and timings.

    Rules, in order: the last STATUS record wins; a start without an end is
    ``unknown`` when its invocation finished or its earliest start is more than
    ``stale_minutes`` before ``now``, else ``running``; an end alone is ``OK``;
    anything else is ``unknown``. ``now`` is a timestamp literal or column.
    """
    return judge_nodes(node_facts(records, include_tests, tests_only), now, stale_minutes)


def node_facts(records: DataFrame, include_tests: bool = False, tests_only: bool = False) -> DataFrame:
    """What is known of each (invocation, entity, model) whatever the time: the columns of ``NODE_FACTS``."""
    nodes = model_records(records, include_tests=include_tests, tests_only=tests_only)
    order = F.struct(F.col("timestamp"), F.col("seq"), F.col("record_type"))
    is_status, is_end = F.col("record_type") == "STATUS", F.col("record_type") == "MODEL_END"
    grouped = nodes.groupBy("invocation_id", "entity", "model_name").agg(
        F.max_by(F.col("status"), F.when(is_status, order)).alias("last_status"),
        F.bool_or(is_status).alias("has_status"),
        F.bool_or(F.col("record_type") == "MODEL_START").alias("has_start"),
        F.bool_or(is_end).alias("has_end"),
        F.min("start_time").alias("start_time"),
        F.max(F.when(is_end, F.col("end_time"))).alias("end_time"),
        F.max(F.when(is_end, F.col("duration"))).alias("duration_s"),
        F.min_by(F.col("thread_info"), order).alias("thread"),
    )
    done = completed_invocations(records).withColumn("finished", F.lit(True))
    return grouped.join(done, "invocation_id", "left").select(
        *[F.coalesce("finished", F.lit(False)).alias(c) if c == "finished" else c for c in NODE_FACTS.fieldNames()]
    )


def judge_nodes(facts: DataFrame, now, stale_minutes: int = 30) -> DataFrame:
    """Node runs with their final status as of ``now``, by the rules of ``classify_nodes``."""
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    stale = F.col("start_time") < now_col - F.make_dt_interval(mins=F.lit(stale_minutes))
    open_status = F.when(F.col("finished") | F.coalesce(stale, F.lit(False)),
                         F.lit("unknown")).otherwise(F.lit("running"))
    final = (
        F.when(F.col("has_status"), F.col("last_status"))
        .when(F.col("has_start") & ~F.col("has_end"), open_status)
        .when(F.col("has_end"), F.lit("OK"))
        .otherwise(F.lit("unknown"))
    )
    return facts.select(
        "invocation_id", "entity", "model_name",
        final.alias("final_status"),
        "start_time",
        F.when(F.col("has_end"), F.col("end_time")).alias("end_time"),
        F.when(F.col("has_end"), F.col("duration_s")).alias("duration_s"),
        "thread",
    )


def run_outcome_counts(records: DataFrame) -> DataFrame:
    """Passed, failed and skipped node counts per invocation, from its STATUS records."""
    status = records.filter(F.col("record_type") == "STATUS")
    return status.groupBy("invocation_id").agg(
        F.count_if(F.col("status").isin("OK", "pass")).alias("passed"),
        F.count_if(F.col("status") == "error").alias("failed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )


def execution_summary(records: DataFrame) -> DataFrame:
    """One line per finished invocation with its first status message, else 'N/A'."""
    durations = records.filter(F.col("record_type") == "EXECUTION_DURATION")
    first_status = (
        records.filter(F.col("record_type") == "EXECUTION_STATUS")
        .groupBy("invocation_id")
        .agg(F.min_by("message", F.struct("timestamp", "seq")).alias("status_message"))
    )
    return durations.join(first_status, "invocation_id", "left").select(
        F.concat(F.substring("invocation_id", 1, 12), F.lit("...")).alias("invocation_short"),
        "invocation_id",
        "start_time",
        "end_time",
        F.col("duration").alias("total_duration_s"),
        F.coalesce(F.col("status_message"), F.lit("N/A")).alias("status_message"),
    )


def invocation_labels(nodes: DataFrame) -> DataFrame:
    """A label 'entities | first start to the minute | short id' for each invocation."""
    grouped = nodes.groupBy("invocation_id").agg(
        F.array_sort(F.collect_set("entity")).alias("entities"),
        F.min("start_time").alias("first_start"),
    )
    entities = F.when(F.size("entities") > 0, F.array_join("entities", ", ")).otherwise(F.lit("unknown"))
    when_txt = F.coalesce(F.date_format("first_start", "yyyy-MM-dd HH:mm"), F.lit("—"))
    return grouped.select(
        "invocation_id",
        F.concat_ws(" | ", entities, when_txt, F.substring("invocation_id", 1, 10)).alias("label"),
    )


def stale_models(records: DataFrame, now, days: int = 7) -> DataFrame:
    """Models whose latest successful run ended more than ``days`` days before ``now``, with its age in whole days.

    Models that never succeeded are not listed.
    """
    ok = (F.col("record_type") == "STATUS") & (F.col("resource_type") == "model") & (F.col("status") == "OK")
    age = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("last_success")
    day = 86_400_000_000
    return (
        records.filter(ok)
        .groupBy("entity", "model_name")
        .agg(F.max("timestamp").alias("last_success"))
        .filter(age > days * day)
        .select("entity", "model_name", "last_success", F.floor(age / day).cast("bigint").alias("age_days"))
    )


def failed_node_details(nodes: DataFrame, records: DataFrame) -> DataFrame:
    """Failed node runs with the last non-empty error text of that model in that invocation."""
    errors = (
        records.filter(F.coalesce(F.col("error_message"), F.lit("")) != "")
        .groupBy("invocation_id", "model_name")
        .agg(F.max_by("error_message", F.struct("timestamp", "seq", "record_type")).alias("error_message"))
    )
    failed = nodes.filter(F.col("final_status") == "error")
    return failed.join(errors, ["invocation_id", "model_name"], "left").select(
        "invocation_id", "entity", "model_name", "start_time", "end_time", "duration_s", "error_message"
    )


def error_events(raw: DataFrame, start, end) -> DataFrame:
    """Error-level events with event time in [start, end], with node name and best error text."""
    parsed = parse_json_messages(raw, keep_exc=True)
    in_range = F.col("event_time").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp"))
    return (
        parsed.filter((F.col("level") == "error") & in_range)
        .dropDuplicates(["seq"])
        .select(
            F.col("event_time"),
            F.col("seq"),
            F.col("invocation_id"),
            F.col("code"),
            F.coalesce(
                blank_to_null(F.col("node_name")),
                F.when(F.col("unique_id").isNotNull(), node_name(F.col("unique_id"))),
            ).alias("node_name"),
            first_non_empty(F.col("run_result_message"), F.col("exc"), F.col("msg")).alias("error_text"),
        )
        .orderBy("event_time", "seq")
    )


def run_config(raw: DataFrame) -> DataFrame:
    """Effective container configuration: the last value seen for each key.

    Each container-start line is read as a map of its top-level keys to text;
    the latest line (by envelope time, then ``seq``) containing a key gives its
    value.
    """
    lines = raw.filter(F.col("message").contains("container_start"))
    parsed = lines.select(
        "ts", "seq",
        # Variants keep numbers as they were written.
        F.from_json("message", "map<string, variant>").alias("kv"),
        F.get_json_object("message", "$.event").alias("event"),
    ).filter((F.col("event") == "container_start") & F.col("kv").isNotNull())
    pairs = parsed.select("ts", "seq", F.explode("kv").alias("config_key", "config_value")).filter(
        F.col("config_key") != "event"
    )
    return pairs.groupBy("config_key").agg(
        F.max_by(F.struct(F.col("config_value").cast("string").alias("config_value"), "ts"), F.struct("ts", "seq")).alias("v")
    ).select("config_key", F.col("v.config_value").alias("config_value"), F.col("v.ts").alias("last_seen"))


def filter_window(df: DataFrame, column: str, start=None, end=None, keep_null: bool = True) -> DataFrame:
    """Rows whose ``column`` lies in [start, end]; NULLs are kept when ``keep_null``."""
    cond = F.lit(True)
    c = F.col(column)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("timestamp"))
    if keep_null:
        cond = c.isNull() | cond
    return df.filter(cond)


def oldest_start(records: DataFrame) -> DataFrame:
    """The earliest start (``oldest``) in all records of a log.

    A start that was matched with an end has a record of its own, so the times of the records tell it, and no
    starts have to be matched for it.
    """
    started = F.col("record_type").isin("MODEL_START", "MODEL_END", "EXECUTION_DURATION")
    return records.filter(started).agg(F.min("timestamp").alias("oldest"))


def retain_recent(records: DataFrame, now, oldest_minutes: int = 30, keep_minutes: int = 15,
                  oldest: DataFrame | None = None) -> DataFrame:
    """Trim records to the last ``keep_minutes`` once the oldest start is over ``oldest_minutes`` old.

    Records without a start are always kept. The oldest start is one scalar,
    computed with a global aggregate; for all records of a log, ``oldest_start`` finds it with less work.
    """
    now_ts = F.lit(now).cast("timestamp")
    limit = now_ts - F.make_dt_interval(mins=F.lit(oldest_minutes))
    if oldest is None:
        oldest = records.agg(F.min("start_time").alias("oldest"))
    row = oldest.select((F.col("oldest") < limit).alias("old")).first()
    if row["old"]:
        cutoff = now_ts - F.make_dt_interval(mins=F.lit(keep_minutes))
        return records.filter(F.col("start_time").isNull() | (F.col("start_time") >= cutoff))
    return records


# Statuses of the older ten-column record form that also encode the record type.
LEGACY_NODE_STATUSES = ("OK", "error", "skipped", "pass")
LEGACY_TYPES = ("MODEL_START", "MODEL_END", "EXECUTION_STATUS", "EXECUTION_DURATION", "RUN_CONFIG")


def upgrade_legacy_records(df: DataFrame) -> DataFrame:
    """Give old ten-column records a ``record_type`` derived from their overloaded status.

    A status naming a record type becomes that type; a node status (``OK``, ``error``, ``skipped``,
    ``pass``) means a STATUS record. Matching is case-sensitive, so a status such
    as ``ERROR`` yields no type and the row is dropped.
    """
    status = F.col("status")
    record_type = (
        F.when(status.isin(*LEGACY_TYPES), status)
        .when(status.isin(*LEGACY_NODE_STATUSES), F.lit("STATUS"))
    )
    out = df.withColumn("record_type", record_type).filter(F.col("record_type").isNotNull())
    for name in ("resource_type", "materialized", "error_message"):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast("string"))
    return out
