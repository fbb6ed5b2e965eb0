"""Column functions.

Each returns a ``Column`` made of built-in expressions, so it runs inside
whole-stage code generation wherever an operator uses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def first_non_empty(*cols: ColumnOrName) -> Column:
    """The first argument that is neither NULL nor the empty string."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def surrogate_key(*cols: ColumnOrName, method: str = "md5") -> Column:
    """A ``bigint`` key from the natural key.

    ``md5`` (default): the first 15 hex digits of an MD5 of the parts joined as
    text with ``|`` (NULL as an empty part); 60 bits, non-negative, never NULL
    and reproducible in any engine with MD5. ``xxhash64``: Spark's 64-bit hash
    of the same text. ``murmur3``: Spark's 32-bit ``hash`` made non-negative,
    widened to ``bigint`` before ``abs`` so the minimum value cannot overflow;
    it collides far more often and suits only small dimensions.
    """
    text = F.concat_ws("|", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
    if method == "md5":
        return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
    if method == "xxhash64":
        return F.xxhash64(text)
    if method == "murmur3":
        return F.abs(F.hash(text).cast("bigint"))
    raise ValueError(f"unknown key method {method!r}")


def node_name(unique_id: ColumnOrName) -> Column:
    """Last dot-separated segment of a node id, or the whole id without dots."""
    return F.substring_index(_col(unique_id), ".", -1)


def node_entity(unique_id: ColumnOrName) -> Column:
    """The entity a node belongs to, from the shape of its id.

    With five or more segments it is the folder (second last segment) without a
    ``_transform`` suffix. With three or four it is the model name without one
    layer prefix (``stg_``, ``int_``, ``dim_`` or ``fact_``). Otherwise NULL.
    """
    uid = _col(unique_id)
    parts = F.split(uid, r"\.")
    n = F.size(parts)
    folder = F.element_at(parts, -2)
    last = F.element_at(parts, -1)
    return (
        F.when(uid.isNull(), F.lit(None))
        .when(n >= 5, F.regexp_replace(folder, "_transform$", ""))
        .when(n >= 3, F.regexp_replace(last, "^(stg_|int_|dim_|fact_)", ""))
    )


def map_node_status(status: ColumnOrName) -> Column:
    """Normalise a node status: success/pass to ``OK``, error/fail to ``error``, ``skipped``.

    Matching ignores case. A missing or empty status means ``OK``; anything else
    is kept as it was written.
    """
    s = _col(status)
    low = F.lower(s)
    return (
        F.when(low.isin("success", "pass"), F.lit("OK"))
        .when(low.isin("error", "fail"), F.lit("error"))
        .when(low == "skipped", F.lit("skipped"))
        .when(s.isNull() | (s == ""), F.lit("OK"))
        .otherwise(s)
    )


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a double half away from zero on its decimal digits, as a double."""
    return F.round(value.cast("decimal(38,9)"), scale).cast("double")


def duration_seconds(start: ColumnOrName, end: ColumnOrName, scale: int = 2) -> Column:
    """Seconds from ``start`` to ``end``, rounded half up; NULL if either is missing.

    The difference is taken in whole microseconds and divided as a decimal, so
    rounding never sees binary fractions.
    """
    micros = (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("decimal(38,0)")
    return F.round(micros / F.lit(1000000).cast("decimal(38,0)"), scale).cast("double")


# ISO 8601 date-time: 'T' or a space, seconds, optional fraction, zone 'Z', '+hh:mm' or none.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ISO 8601 text to a timestamp; text without a zone is UTC.

    Anything outside the pattern, and impossible dates, give NULL. Requires the
    session time zone to be UTC for zone-less text.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp"))


def session_entity(job_name: ColumnOrName, job_run_id: ColumnOrName, prefix: str = "wh_sess") -> Column:
    """Entity of a metric series from its session id, else its job name.

    If the run id (else the job name) starts with ``<prefix>_``, the entity is the
    rest without a trailing ``_`` and eight digits (the whole text if nothing is
    left). Legacy ``etl-dbt-session__...`` run ids map to ``etl-dbt-session``.
    Otherwise the job name is the entity.
    """
    job, run = _col(job_name), _col(job_run_id)
    start = f"{prefix}_"
    run_has = run.startswith(start)
    source = F.when(run_has, run).otherwise(job)
    rest = F.regexp_replace(F.substring(source, len(start) + 1, 1 << 30), r"_\d{8}$", "")
    stripped = F.when(rest == "", source).otherwise(rest)
    return (
        F.when(F.coalesce(run_has, F.lit(False)) | F.coalesce(job.startswith(start), F.lit(False)), stripped)
        .when(F.coalesce(run.startswith("etl-dbt-session__"), F.lit(False)), F.lit("etl-dbt-session"))
        .otherwise(job)
    )


# Workflow names look like '<stage>-<env>-<region>'; these are the two stages and the region.
ENVIRONMENT_PATTERNS = (r"^raw-to-base-(.+)-eu-west-1$", r"^base-to-prepared-(.+)-eu-west-1$")


def environment(name: ColumnOrName, patterns: tuple[str, ...] = ENVIRONMENT_PATTERNS) -> Column:
    """The environment part of a workflow name: group 1 of the first matching pattern, else ''."""
    n = _col(name)
    picks = [F.when(n.rlike(p), F.regexp_extract(n, p, 1)) for p in patterns]
    return F.coalesce(*picks, F.lit(""))


# An execution name is '<entity>_<digits>_<lower-case uuid>...'.
EXECUTION_NAME_PATTERN = (
    r"^(.+)_(\d+)_([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}.*)$"
)


def execution_entity(name: ColumnOrName) -> Column:
    """The entity of an execution name, or the name itself when it has no run suffix."""
    n = _col(name)
    return F.when(n.rlike(EXECUTION_NAME_PATTERN), F.regexp_extract(n, EXECUTION_NAME_PATTERN, 1)).otherwise(n)


def format_bytes(value: ColumnOrName) -> Column:
    """Human-readable bytes, base 1024 with one decimal, B to PB; missing or zero is '0 B'."""
    v = _col(value).cast("double")
    units = ["B", "KB", "MB", "GB", "TB"]
    expr = F.format_string("%.1f PB", v / F.pow(F.lit(1024.0), len(units)))
    for i in reversed(range(len(units))):
        scaled = v / F.pow(F.lit(1024.0), i)
        expr = F.when(F.abs(scaled) < 1024, F.format_string(f"%.1f {units[i]}", scaled)).otherwise(expr)
    return F.when(v.isNull() | F.isnan(v) | (v == 0), F.lit("0 B")).otherwise(expr)


def format_metric(value: ColumnOrName, unit: ColumnOrName) -> Column:
    """Bytes as in ``format_bytes``, ratios as a percentage, anything else as a grouped integer."""
    v, u = _col(value).cast("double"), _col(unit)
    return (
        F.when(u == "bytes", format_bytes(v))
        .when(u == "ratio", F.format_string("%.1f%%", v * 100))
        .otherwise(F.format_number(v, 0))
    )


def format_duration(seconds: ColumnOrName) -> Column:
    """Seconds and minutes, such as '412s (6.9m)'."""
    s = _col(seconds).cast("double")
    return F.format_string("%.0fs (%.1fm)", s, s / 60)


def dotted_name(*parts: ColumnOrName) -> Column:
    """Parts joined with '.', skipping missing and empty parts (such as database.schema.name)."""
    return F.concat_ws(".", *[blank_to_null(p) for p in parts])


def entity_label(name: ColumnOrName, unique_id: ColumnOrName, schema: ColumnOrName) -> Column:
    """A short node label: its name (else the id's last segment) and its schema on a new line."""
    label = F.coalesce(blank_to_null(name), node_name(unique_id))
    return F.when(blank_to_null(schema).isNotNull(), F.concat(label, F.lit("\n"), _col(schema))).otherwise(label)
