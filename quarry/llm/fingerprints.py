"""Document fingerprints that estimate how much of one text another holds."""

from __future__ import annotations

import base64
import bisect
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import mix

_U = np.uint64
SHINGLE_BYTES = 12
# Hashes are 32 bits long, and those below LIMIT are kept: one in four, so that texts of a few words keep some too.
LIMIT = 2**30
BLOCK_BYTES = 1 << 20


def fingerprints(texts: list[bytes]) -> Iterator[bytes]:
    """A fingerprint of each UTF-8 text.

    It holds a checksum of the whole text and all its shingle hashes below ``LIMIT``, in rising order.
    The hashes of a text are those of its parts united, so fingerprints merge.
    """
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= BLOCK_BYTES):
            size += len(texts[end])
            end += 1
        yield from _block(texts[at:end])
        at = end


def _block(texts: list[bytes]) -> Iterator[bytes]:
    sizes = np.array([len(t) for t in texts])
    bounds = np.cumsum(sizes)
    d = np.frombuffer(b"".join(texts) + bytes(SHINGLE_BYTES), np.uint8).astype(np.uint64)
    two = d[:-1] | d[1:] << _U(8)
    four = two[:-2] | two[2:] << _U(16)
    eight = four[:-4] | four[4:] << _U(32)
    n = int(sizes.sum())
    hashes = mix(mix(eight[:n]) + four[8 : 8 + n]) >> _U(32)
    counts = np.maximum(sizes - (SHINGLE_BYTES - 1), 0)
    text = np.repeat(np.arange(len(texts)), sizes)
    complete = np.arange(n) < (bounds - sizes + counts)[text]
    kept = np.flatnonzero(complete & (hashes < _U(LIMIT)))
    pairs = np.unique(text[kept].astype(np.uint64) << _U(32) | hashes[kept])
    parts = np.split(pairs.astype("<u4"), np.searchsorted(pairs >> _U(32), np.arange(1, len(texts))))
    for t, part in zip(texts, parts):
        yield hashlib.blake2b(t, digest_size=8).digest() + part.tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of the smaller text's shingles that the other text holds (0 to 1), from their fingerprints.

    Equal texts give 1, even if they are too short for a shingle; other texts without a kept hash give 0.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(f, "<u4", offset=8) for f in (a, b))
    if not len(x) or not len(y):
        return 0.0
    return len(np.intersect1d(x, y, assume_unique=True)) / min(len(x), len(y))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and text, followed in its partition by the document with the next larger id.

    The result has the columns ``id``, ``text`` and ``ahead``. Documents are dealt
    over partitions by ranges of their ids, and each range also gets the first row of
    the next one (after the last range: the first), marked ``ahead``. Texts are
    shuffled once. Rows without an id come before all others.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*[F.lit(i / n) for i in range(n)])
    found = docs.agg(F.percentile_approx(id_col, steps, F.lit(100 * n)).alias("b"), F.min(id_col).alias("m")).first()
    bounds = sorted({found["m"], *found["b"]}) if found["b"] else []

    @F.pandas_udf("array<int>")
    def parts(ids: pd.Series) -> pd.Series:
        def of(i: float) -> list[int]:
            if i != i or i is None:
                return [0]
            k = bisect.bisect_right(bounds, i) - 1
            return [k, (k - 1) % len(bounds)] if bounds[k] == i else [k]

        return ids.map(of)

    text = F.coalesce(F.col(text_col), F.lit(""))
    dealt = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.posexplode(parts(id_col)).alias("ahead", "part"))
    return (
        dealt.repartitionById(max(1, len(bounds)), F.col("part"))
        .select("id", "text", (F.col("ahead") == 1).alias("ahead"))
        .sortWithinPartitions("ahead", "id", "text")
    )


def edit(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last: tuple | None = None
    for batch in batches:
        rows = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
        own = [r for r in rows if not r[2]]
        ahead = [r for r in rows if r[2]][:1]
        row = ([last] if last else []) + own + ahead
        if len(row) > 1:
            yield _table(row)
        last = None if ahead else row[-1] if row else last
        if ahead:
            break


def _table(rows: list[tuple]) -> pa.RecordBatch:
    """One row for each of ``rows`` but the last, compared with the row after it."""
    texts = [r[1] for r in rows]
    edited = [edit(a, b) for a, b in zip(texts, texts[1:])]
    prints = list(fingerprints([t.encode() for t in texts]))
    edited_prints = list(fingerprints([t.encode() for t in edited]))
    own = prints[:-1]
    return pa.record_batch(
        {
            "doc_id": pa.array([r[0] for r in rows[:-1]], pa.int64()),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [base64.b64encode(p).decode() for p in own],
            "edited_fingerprint": [base64.b64encode(p).decode() for p in edited_prints],
            "near_edited": [likeness(a, b) for a, b in zip(own, edited_prints)],
            "near_next": [likeness(a, b) for a, b in zip(own, prints[1:])],
        }
    )


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edit_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell an edited copy of each document from an unrelated one.

    The edited copy takes its last quarter from the start of the next document by id.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_next(docs).mapInArrow(_compare, COMPARED)
