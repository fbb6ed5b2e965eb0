"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_keys(lines: Column) -> Column:
    """What makes lines equal: no white space at the ends, A to Z in lower case."""

    def fold(line: Column) -> Column:
        # The built-in lower-casing is many times faster, and does the same to ASCII text.
        ascii_only = F.octet_length(line) == F.char_length(line)
        return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))

    return F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE))), fold)


def _hashed(key: Column) -> Column:
    """128 bits of a line's key, and its length in code points."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"), F.char_length(key).alias("n"))


def drop_shared_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold.

    Lines end at ``\\n`` and are compared by ``line_keys``; keys shorter than
    ``min_length`` code points always stay. Of a shared line, the document with
    the largest id keeps all its copies; every other document loses them. The
    columns of ``docs`` come back with the new text, plus ``n_lines`` and
    ``n_dropped`` (which replace input columns of these names).

    A null or empty text is one empty line and comes back unchanged. Rows of one
    id count as one document, and so do all rows without an id. The latter lose shared
    lines to any row with one; if no holder has an id, all of them keep the
    line.

    Lines are hashed before they are shuffled. Counting combines on the map side,
    and the shared lines are written out once, so that a line that a third of all
    documents hold is split over tasks when it is joined back.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("sum"), text.alias("body")
    )
    split = F.split("body", "\n", -1)
    hashed = F.transform(line_keys(split), _hashed)
    shared = materialize(
        base.select("id", F.explode(F.array_distinct(hashed)).alias("k"))
        .filter(F.col("k.n") >= min_length)
        .groupBy("k.a", "k.b")
        .agg((F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))).alias("n"), F.max("id").alias("keeper"))
        .filter(F.col("n") >= min_documents)
        .select("a", "b", "keeper"),
        "shared-lines",
    )
    found = base.select("id", "sum", F.posexplode(hashed).alias("at", "k")).filter(
        F.col("k.n") >= min_length
    )
    dropped = (
        found.select("id", "sum", "at", "k.a", "k.b")
        .join(shared, ["a", "b"])
        .filter(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("d_id"), F.col("sum").alias("d_sum"))
        .agg(F.collect_list("at").alias("gone"))
    )
    joined = base.join(dropped, F.col("id").eqNullSafe(F.col("d_id")) & (F.col("sum") == F.col("d_sum")), "left")

    def rest(x: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(x["lines"]) - 1), x["gone"])
        return F.struct(
            F.size(x["lines"]).alias("n_lines"),
            F.size(left).alias("n_left"),
            F.array_join(F.transform(left, lambda i: x["lines"][i]), "\n").alias("text"),
        )

    # The one-element array evaluates the split once for all its uses.
    parts = F.transform(F.array(F.struct(split.alias("lines"), F.col("gone"))), rest)[0]
    done = joined.select(
        "row", F.when(F.col("gone").isNotNull(), parts).alias("new"), F.size(split).cast("long").alias("n_lines")
    )
    out = [
        F.when(F.col("new").isNotNull(), F.col("new.text")).otherwise(F.col("row")[c]).alias(c)
        if c == text_col
        else F.col("row")[c].alias(c)
        for c in docs.columns
        if c not in ("n_lines", "n_dropped")
    ]
    return done.select(
        *out, "n_lines", F.coalesce(F.col("n_lines") - F.col("new.n_left"), F.lit(0)).cast("long").alias("n_dropped")
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses to other documents, and the SHA-256 of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


SHARED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (WHERE keeper IS NOT NULL AND keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos)
                       FILTER (WHERE keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""
