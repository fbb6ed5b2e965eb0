"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of ``documents``
and ``data_dir`` is the folder of input tables, and returns the documents it keeps. Mixing adds
their ``position`` in the mixture, which packing follows. The last stage returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.language_model import judge_fluency, trusted_ids
from quarry.llm.lines import drop_shared_lines
from quarry.llm.mixing import in_order, mix_sources, root_shares
from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.packing import pack_documents, read_byte_pairs
from quarry.session import materialize


def keep_fluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like the trusted text of their language."""
    trusted = trusted_ids(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge_fluency(docs, trusted).filter("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them share."""
    return drop_shared_lines(docs).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicate_groups(docs).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a ``position`` in an order that gives each source the weight of the root of its size throughout."""
    return mix_sources(docs, root_shares(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 1024 tokens that follow the documents' ``position``."""
    ordered = in_order(docs.select("doc_id", "text", "position"))
    return pack_documents(ordered, read_byte_pairs(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"))


def in_small_batches(stage):
    """``stage`` with a thousand documents, or about 8 MB of them, at a time in Python workers: some texts are very long."""

    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
        return stage(spark, docs, data_dir)

    return run_stage


STAGES = [
    ("quality classifier", in_small_batches(keep_fluent)),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", in_small_batches(keep_one_of_each_group)),
    ("source mixing", mix),
    ("packing", in_small_batches(pack)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written out before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
