"""Removal of passages that an earlier document, or an earlier place in the same one, already holds.

Every text is factored against an index of all texts, in the manner of relative Lempel-Ziv parsing. The index is split into
blocks by the hash of a seed: the five-word run with the smallest hash in a
window of ``WINDOW`` words. Equal windows have equal seeds, so each factor, a stretch of windows
with one seed, has to meet only the block of that seed, and together they meet
every block. A factor that the block holds from an earlier place is a repeat as a whole. Where factors around a
seed differ, they were cut by different surroundings, and the windows at these boundaries are checked one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import Words, mix, word_blocks
from quarry.session import materialize

WINDOW, SEED = 20, 5
_FIRST = -(2**63)


def factors(words: Words) -> tuple[np.ndarray, ...]:
    """Seed, hash, text, first window (counted in the text) and number of windows of each factor."""
    at, seeds = words.windows(SEED)
    starts, _ = words.windows(WINDOW)
    if not len(starts):
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    # Within a text, the seed at word i lies as far into ``seeds`` as word i, less what shorter tails leave out.
    row = np.searchsorted(at, starts)
    best = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW - SEED + 1)[row].argmin(axis=1) + row
    cut = np.flatnonzero((np.diff(best, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    n = np.diff(np.append(cut, len(starts)))
    first = starts[cut]
    text = words.text[first]
    begin = np.searchsorted(words.text, np.arange(words.n_texts))
    return seeds[best[cut]], words.ranges(first, first + n + WINDOW - 1), text, first - begin[text], n


def _factor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, sum, start, n, seed, hash, later) of all factors.

    Those that the batch itself holds earlier are ``later``. They need no block, and get seeds that spread them.
    """
    for batch in batches:
        ids, sums = (batch.column(i).to_numpy() for i in (0, 1))
        found = [[] for _ in range(5)]
        for words in word_blocks(batch.column(2)):
            seed, whole, text, start, n = factors(words)
            for column, part in zip(found, (seed, whole, text + words.first, start, n)):
                column.append(part)
        if not found[0]:
            continue
        seed, whole, text, start, n = map(np.concatenate, found)
        order = np.lexsort((start, sums[text], ids[text], whole, seed))
        seed, whole, text, start, n = (c[order] for c in (seed, whole, text, start, n))
        new = np.ones(len(seed), bool)
        new[1:] = (seed[1:] != seed[:-1]) | (whole[1:] != whole[:-1])
        lead = np.flatnonzero(new)[np.cumsum(new) - 1]
        # Repeated rows are one document: the same place in both is no repeat.
        same = (ids[text] == ids[text[lead]]) & (sums[text] == sums[text[lead]]) & (start == start[lead])
        later = ~same
        kept = new | later
        seed = np.where(later, mix(seed + mix(np.arange(len(seed), dtype=np.uint64))), seed)
        yield pa.record_batch(
            {
                "id": ids[text[kept]],
                "sum": sums[text[kept]],
                "start": start[kept].astype(np.int32),
                "n": n[kept].astype(np.int32),
                "seed": seed[kept].view(np.int64),
                "hash": whole[kept].view(np.int64),
                "later": later[kept],
            }
        )


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, sum, start, a, b) of single windows, with 128 bits of hash, from (id, sum, text, starts, sizes)."""
    for batch in batches:
        ids, sums = (batch.column(i).to_numpy() for i in (0, 1))
        starts, sizes = (batch.column(i).to_pylist() for i in (3, 4))
        for words in word_blocks(batch.column(2)):
            begin = np.searchsorted(words.text, np.arange(words.n_texts))
            wanted = [
                np.concatenate([np.arange(s, s + n) for s, n in zip(starts[words.first + i], sizes[words.first + i])])
                for i in range(words.n_texts)
            ]
            text = np.repeat(np.arange(words.n_texts), [len(w) for w in wanted])
            start = np.concatenate(wanted)
            at = start + begin[text]
            yield pa.record_batch(
                {
                    "id": ids[text + words.first],
                    "sum": sums[text + words.first],
                    "start": start.astype(np.int32),
                    "a": words.ranges(at, at + WINDOW).view(np.int64),
                    "b": words.ranges(at, at + WINDOW // 2).view(np.int64),
                }
            )


def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, end in zip(texts, starts, ends):
        # Bytes are split at the six ASCII white-space characters only.
        words = text.encode().split()
        n = len(words)
        if start is not None:
            depth = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:n]) == 0)]
        rows.append((b" ".join(words).decode(), n, n - len(words)))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of passages of 20 or more words that also occur earlier.

    Words are runs of characters other than ASCII white space and are compared as
    they are. A word goes if some window of 20 words around it also starts earlier: in
    a document with a smaller id (a whole number), or further up in the same one. Windows are judged on the
    input, so of every passage the first occurrence stays whole.

    The text comes back as the words that stay, joined by single spaces, with ``n_words`` (before) and
    ``n_removed``; these replace input columns of the same names. A null text is an empty one. Rows without an id count as
    earliest. Documents with the same id and text are one document; with the same id and other texts, they are ordered by a hash.

    Factors go to their block as hashes of about one row for ten words, and each batch of documents
    sends a factor once, however often it holds it. Texts are shuffled twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(id_col), F.lit(_FIRST)).cast("long").alias("id"),
        F.xxhash64(text).alias("sum"), text.alias("text"),
    )
    place = ["id", "sum", "start"]
    found = base.select("id", "sum", "text").mapInArrow(
        _factor, "id long, sum long, start int, n int, seed long, hash long, later boolean"
    )
    block = Window.partitionBy("seed")
    judged = materialize(
        found.withColumn("rank", F.rank().over(Window.partitionBy("seed", "hash").orderBy(*place)))
        .withColumn("mixed", F.min("hash").over(block) != F.max("hash").over(block))
        .withColumn("repeat", F.col("later") | (F.col("rank") > 1))
        .filter("repeat OR mixed")
        .select(*place, "n", "repeat"),
        "repeated-factors",
    )
    unclear = (
        judged.filter("NOT repeat").groupBy("id", "sum").agg(F.collect_list("start").alias("s"), F.collect_list("n").alias("n"))
    )
    windows = (
        base.select("id", "sum", "text")
        .join(unclear, ["id", "sum"])
        .select("id", "sum", "text", "s", "n")
        .mapInArrow(_windows, "id long, sum long, start int, a long, b long")
        .withColumn("rank", F.rank().over(Window.partitionBy("a", "b").orderBy(*place)))
        .filter("rank > 1")
        .select(*place, F.lit(1).alias("n"))
    )
    spans = (
        judged.filter("repeat").select(*place, "n").unionByName(windows)
        .groupBy(F.col("id").alias("s_id"), F.col("sum").alias("s_sum"))
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.col("start") + F.col("n") + (WINDOW - 1)).alias("ends"),
        )
    )
    without = F.pandas_udf(_without, "text string, n_words long, n_removed long")
    new = ("n_words", "n_removed")
    return (
        base.join(spans, (F.col("id") == F.col("s_id")) & (F.col("sum") == F.col("s_sum")), "left")
        .select("row", without("text", "starts", "ends").alias("new"))
        .select(
            *[F.col("new.text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns if c not in new],
            "new.n_words",
            "new.n_removed",
        )
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words it has and loses to earlier places, and the SHA-256 of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
