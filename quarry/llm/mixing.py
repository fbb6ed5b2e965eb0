"""Mixing of sources to target weights."""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.ranks import shuffled_ranks

# The most entries (of four bytes) of a plan of turns that is broadcast.
MOST_SENT = 4_000_000
TURNS = pa.schema([
    ("source", pa.string()), *[(c, pa.int64()) for c in ("first", "end", "start", "share", "round")], ("slots", pa.list_(pa.int32())),
])


def fair_slots(shares: dict[str, int]) -> dict[str, list[int]]:
    """The slots that each source takes in one round of ``sum(shares)`` slots.

    With weight w = share / round, block i of a source (from 1) may not start before
    slot (i - 1) / w and must be done by i / w. Taking the released block
    with the earliest deadline meets all deadlines, so at no time is a source a
    whole block ahead of its weight or behind it.
    """
    length = sum(shares.values())
    waiting = [(0, -(-length // n), s, 1) for s, n in sorted(shares.items())]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {s: [] for s in shares}
    for slot in range(length):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, i = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, source, i))
        _, source, i = heapq.heappop(ready)
        slots[source].append(slot)
        n = shares[source]
        if i < n:
            heapq.heappush(waiting, (i * length // n, -(-(i + 1) * length // n), source, i + 1))
    return slots


def schedule(blocks: dict[str, int], shares: dict[str, int]) -> list[tuple]:
    """Phases as rows (source, first block, end block, first slot, share, round, slots in a round).

    A phase ends when a source has no blocks left; the others then go on with their shares.
    """
    done, start, rows = dict.fromkeys(blocks, 0), 0, []
    while going := {s: shares[s] for s in sorted(blocks) if done[s] < blocks[s]}:
        slots, length = fair_slots(going), sum(going.values())
        last = {s: divmod(blocks[s] - done[s] - 1, n) for s, n in going.items()}
        end = min(rounds * length + slots[s][i] for s, (rounds, i) in last.items()) + 1
        for s, n in going.items():
            served = end // length * n + sum(slot < end % length for slot in slots[s])
            rows.append((s, done[s], done[s] + served, start, n, length, slots[s]))
            done[s] += served
        start += end
    return rows


def root_shares(docs: DataFrame, source_col: str = "source", scale: int = 2000) -> dict[str, int]:
    """Target shares in proportion to the root of each source's row count, about ``scale`` in total.

    Every source has its own share, at least 1. Rows without a source (null or empty) are one source, under the key "".
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    roots = {r["source"]: r["count"] ** 0.5 for r in docs.groupBy(source.alias("source")).count().collect()}
    return {s: max(1, round(scale * r / sum(roots.values()))) for s, r in roots.items()}


def in_order(rows: DataFrame, end: int | None = None) -> DataFrame:
    """``rows`` by rising ``position``, over partitions that follow one another.

    Positions lie from 0 to below ``end`` (found from the rows if it is missing). Files do not
    keep this order when they are read: Spark deals them to partitions by size.
    """
    if end is None:
        end = (rows.agg(F.max("position")).first()[0] or 0) + 1
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.expr(f"int(position * {n} div {max(1, end)})")
    return rows.repartitionById(n, part).sortWithinPartitions("position")


def mix_sources(
    docs: DataFrame,
    shares: dict[str, int],
    source_col: str = "source",
    key_cols: tuple[str, ...] = ("doc_id",),
    block_rows: int = 8,
    seed: int = 0,
) -> DataFrame:
    """All rows of ``docs`` in an order in which every stretch holds the sources by their target shares.

    Each source is shuffled (by ``seed`` and ``key_cols``) and cut into blocks of
    ``block_rows`` rows, which take turns by ``fair_slots``. ``shares`` gives whole numbers by
    source; the key "" stands for all sources not named, null among them (share 1 if
    it is missing). No row is dropped or repeated: when a source is used up, the
    rest keep their relative weights.

    Adds ``position`` (long, unique, rising; replaces an input column of this name). Rows are
    returned in that order, over partitions that follow one another.
    The plan of turns has as many entries as shares in each phase, and a phase for each source, whatever the
    size of ``docs``: a thousand sources take a few million entries. A plan beyond ``MOST_SENT`` entries is not broadcast.
    """
    if any(n < 1 for n in shares.values()):
        raise ValueError("shares must be positive whole numbers")
    spark, shares = docs.sparkSession, {"": 1, **shares}
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    base = docs.select(
        F.struct("*").alias("row"),
        F.when(source.isin(list(shares)), source).otherwise("").alias("source"),
        *[F.col(c).alias(f"key{i}") for i, c in enumerate(key_cols)],
    )
    blocks = {r["source"]: -(-r["count"] // block_rows) for r in base.groupBy("source").count().collect()}
    plan = schedule(blocks, shares)
    # An Arrow table needs no Python worker to be read, as a list of rows would.
    turns = spark.createDataFrame(pa.Table.from_pylist([dict(zip(TURNS.names, row)) for row in plan], TURNS))
    if sum(len(row[-1]) for row in plan) <= MOST_SENT:
        turns = F.broadcast(turns)
    key = [F.col(f"key{i}") for i in range(len(key_cols))]
    ranked = shuffled_ranks(base, "source", key, seed).withColumn("block", F.expr(f"rank div {block_rows}"))
    slot = F.expr("start + (block - first) div share * round + get(slots, int((block - first) % share))")
    placed = ranked.join(
        turns, (ranked.source == turns.source) & F.expr("block >= first AND block < end")
    ).withColumn("position", slot * block_rows + F.col("rank") % block_rows)
    return in_order(placed.select("row", "position"), sum(blocks.values()) * block_rows).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "position"], "position"
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mixture that gives each source the weight of the root of its size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs, root_shares(docs))
