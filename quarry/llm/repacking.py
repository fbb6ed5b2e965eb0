"""Packing into as few sequences as possible, certified by a lower bound.

Every group of pieces is packed by best-fit decreasing and compared with a
lower bound of its number of sequences. What a group can't certify it exchanges
with other groups, and so does each group's emptiest sequence, until
the pieces left fit into one group.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.packing import OpenWindows, pack
from quarry.llm.word_pieces import WordPieces
from quarry.llm.worker_store import kept
from quarry.session import materialize

GROUP_PIECES = 100_000
GROUP_BYTES = 64 << 20
ROUNDINGS = 24


def fewest_sequences(sizes: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``sizes`` can do without.

    A dual-feasible function gives weights to sizes such that whatever fits into one sequence weighs at most 1,
    so the total weight is such a bound. For every ``small`` up to half a sequence, sizes under it weigh nothing and
    those that leave less than it weigh 1; the others weigh their share, as it is or rounded to
    parts of a sequence. The best of these bounds counts.
    """
    at = np.arange(capacity + 1)
    number = np.bincount(sizes, minlength=capacity + 1)
    small = np.arange(capacity // 2 + 1)
    large = len(sizes) - np.cumsum(number)[capacity - small]
    best = 0
    for parts in range(ROUNDINGS):
        if parts:
            whole, rest = np.divmod((parts + 1) * at, capacity)
            one, weight = parts * capacity, np.where(rest == 0, parts * at, whole * capacity)
        else:
            one, weight = capacity, at
        total = np.concatenate([[0], np.cumsum(number * weight)])
        best = max(best, int((-(-(one * large + total[capacity - small + 1] - total[small]) // one)).max()))
    return best


def settled(places: list[tuple[int, int]], sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Which pieces of a packed group may stay where they are, while the others are exchanged.

    All but the emptiest sequence stay if the bound certifies the group, and else only full sequences.
    """
    names, sequence = np.unique([window for window, _ in places], return_inverse=True)
    filled = np.bincount(sequence, sizes)
    if len(names) == fewest_sequences(sizes, capacity):
        return (sequence != filled.argmin()) | (sizes == capacity)
    return filled[sequence] == capacity


def _repack(pieces: DataFrame, size_col: str, capacity: int, step: int, last: bool) -> DataFrame:
    """One round: pack every group of pieces; those that are exchanged come back without a sequence."""

    def packed(group: list[pa.RecordBatch], new: Iterator[int]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(group)
        sizes = table[size_col].fill_null(0).to_numpy().astype(np.int64)
        if sizes.max() > capacity:
            raise ValueError(f"a piece of {sizes.max()} does not fit into a sequence of {capacity}")
        places = pack(sizes.tolist(), OpenWindows(capacity), new)
        moved = np.zeros(len(sizes), bool) if last else ~settled(places, sizes, capacity)
        for name, values in zip(("sequence_id", "offset"), zip(*places)):
            table = table.append_column(name, pa.array(np.array(values, np.int64), mask=moved))
        yield from table.to_batches(max_chunksize=10_000)

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, group = count((step << 56) + (TaskContext.get().partitionId() << 36)), []
        for batch in batches:
            if batch.num_rows:
                group.append(batch)
            if sum(b.num_rows for b in group) >= GROUP_PIECES or sum(b.nbytes for b in group) >= GROUP_BYTES:
                yield from packed(group, new)
                group = []
        if group:
            yield from packed(group, new)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(groups, f"{fields}, sequence_id long, offset long")


def fill_sequences(pieces: DataFrame, capacity: int = 4096, size_col: str = "length", rounds: int = 6) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a place for each row, in as few sequences of ``capacity`` as possible.

    ``size_col`` is an integer from 0 (also for null) to ``capacity``; a larger one is an error. Existing columns
    named like the two new ones are replaced. Rows may repeat: none is matched by its values.

    The first round packs the rows where they lie. Later rounds only shuffle what was exchanged: about one
    sequence of each group, and the sequences with gaps of groups that the bound doesn't certify. After ``rounds``
    rounds, or once one group holds the rest, every piece stays.
    """
    rest, done = pieces.drop("sequence_id", "offset"), []
    for step in range(rounds):
        last = step == rounds - 1
        if step:
            left = rest.count()
            if not left:
                break
            parts = -(-left // GROUP_PIECES)
            last = last or parts == 1
            rest = rest.repartition(parts)
        found = materialize(_repack(rest, size_col, capacity, step, last), "packed-sequences")
        done.append(found.filter(F.col("sequence_id").isNotNull()))
        rest = found.filter(F.col("sequence_id").isNull()).drop("sequence_id", "offset")
        if last:
            break
    return reduce(DataFrame.unionByName, done)


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of each text and ``end_id``, cut into pieces of ``length`` where they are longer.

    ``tokenizer`` is the text of a tokenizer's JSON file. A null text is empty. One row per piece: the id, ``piece``
    (from 0), ``start`` (ids before it), ``length`` and ``ids`` (little-endian, 32 bits each). Other columns are left out.
    """
    sent, name = docs.sparkSession.sparkContext.broadcast(tokenizer), hash(tokenizer)
    end = end_id.to_bytes(4, "little")
    kinds = [to_arrow_type(docs.schema[id_col].dataType), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = [id_col, "piece", "start", "length", "ids"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(name, lambda: WordPieces(sent.value))
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.text(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else
                                  [pa.array([], t) for t in kinds], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def tightly_packed_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in as few sequences of 4096 tokens as possible."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), file.read())
    return fill_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
