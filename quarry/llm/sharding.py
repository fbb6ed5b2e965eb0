"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ranks import rank_in_buckets, shuffled_ranks


def stratified_shards(
    docs: DataFrame, n_shards: int, source_col: str = "source", key_cols: tuple[str, ...] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Deal ``docs`` into ``n_shards`` shards with row counts at most one apart and equal mixtures.

    Rows are shuffled within each source (by ``seed`` and ``key_cols``), and the row of
    rank r among a source's n rows gets the fractional rank (r + 1/2) / n. In the order of
    fractional ranks every stretch holds each source in its overall share, so
    cutting this order into equal runs gives every shard the mixture of the whole table.

    Adds ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard); they replace
    input columns of these names. A null source is a source of its own. Rows
    with equal keys take neighbouring places in either order. With fewer rows than shards,
    the others stay empty.
    """
    base = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
        *[F.col(c).alias(f"key{i}") for i, c in enumerate(key_cols)],
    )
    key = [F.col(f"key{i}") for i in range(len(key_cols))]
    ranked = shuffled_ranks(base, "source", key, seed).withColumn(
        "share", (F.col("rank") + 0.5) / F.col("total")
    )
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sources of equal size tie in every rank; the draw keeps them from always meeting in one order.
    tie = F.xxhash64(F.lit(seed), "source", "source_rank")
    placed = rank_in_buckets(
        ranked.drop("total").withColumnRenamed("rank", "source_rank"),
        F.floor(F.col("share") * n),
        [F.col("share"), tie, F.col("source"), F.col("source_rank")],
    )
    shard = F.expr(f"rank * {n_shards} div total")
    first = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    keep = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.withColumn("shard", shard).select(
        *keep, F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot")
    )


def corpus_shards(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """The shard and place of every document, with the size and checksum of its text.

    ``size`` is the text's UTF-8 bytes and eight more. Shards hold equal numbers of rows
    (law ``rows``), so no document's place follows from its id alone (``grown_shard`` is null).
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return stratified_shards(docs, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
