"""The trie of what conversations have in common from their first turn on.

A node is a distinct sequence of first turns. Training or serving can compute the turns of a node once for all
conversations below it, so the trie tells how much a shared prefix saves.

A conversation becomes a path: 20 bytes for each turn, whose byte order puts conversations with the same first turns
next to each other. Tasks take ranges of this order and peel: from the greatest depth on, conversations that end there
are merged with the nodes left from the depth below, the last turn is stripped, and what has become equal is
grouped again. Only the two paths at the edges of a range may go on in another task; their nodes stay open
and are peeled in the next round, which has two rows for each task of this one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

TURN = 20
# The most conversations of a task, and the fewest for which another task pays. A task leaves two rows for the next round.
MOST_ROWS, FEWEST_ROWS = 50_000, 1_000
ID_BLOCK = 256

_FIGURES = "n_convs long, conv_id long, n_children long, n_leaves long, saved long"
_OPEN = f"path binary, nodes array<struct<depth int, {_FIGURES}>>"
_NODES = f"{_OPEN}, depth int, prefix_id binary, parent_id binary, parent_conv_id long, {_FIGURES}"
_FIGURE_TYPES = [pa.field(f.split()[0], pa.int64()) for f in _FIGURES.split(", ")]
_ARROW = pa.schema([
    ("path", pa.binary()), ("nodes", pa.list_(pa.struct([pa.field("depth", pa.int32()), *_FIGURE_TYPES]))),
    ("depth", pa.int32()), ("prefix_id", pa.binary()), ("parent_id", pa.binary()), ("parent_conv_id", pa.int64()),
    *_FIGURE_TYPES,
])


def conversation_paths(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, 20 bytes for each turn (a digest and the text's length).

    Turns are in order of ``turn_col``, null first; turns with the same number are in an order that only depends on their
    content. A null role or text is empty. Repeated rows are repeated turns. Rows without a conversation id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    record = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    found = turns.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("at"), record.alias("record")))).alias("turns"))
    return found.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["record"]), "")).alias("path"))


def _merge(into: list, other: list) -> None:
    """Add up figures of one node: members, smallest member, children, leaves below and characters saved below."""
    ids = [i for i in (into[1], other[1]) if i is not None]
    into[:] = [into[0] + other[0], min(ids, default=None), *(a + b for a, b in zip(into[2:], other[2:]))]


def _peel(batches: Iterable[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of paths, deepest first, then the edge paths with the nodes that are still open."""
    ended: dict[int, dict[bytes, list]] = {}
    first = last = None
    for batch in batches:
        for path, nodes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            first, last = min(path, path if first is None else first), max(path, last or b"")
            for node in nodes:
                depth, *figures = node.values()
                _merge(ended.setdefault(depth, {}).setdefault(path[: TURN * depth], [0, None, 0, 0, 0]), figures)
    if first is None:
        return
    edges = {first: [], last: []}
    below: list[tuple[bytes, dict]] = []
    survivors: dict[bytes, list] = {}
    for depth in range(max(ended), -1, -1):
        level = survivors
        for path, figures in ended.pop(depth, {}).items():
            _merge(level.setdefault(path, [0, None, 0, 0, 0]), figures)
        is_open = {p for p in level if not whole and (first.startswith(p) or last.startswith(p))}
        for path, row in below:
            parent = path[:-TURN]
            if parent in is_open:
                row["parent_id"] = hashlib.md5(parent).digest()
            else:
                row["parent_conv_id"] = level[parent][1]
        for at in range(0, len(below), 10_000):
            yield pa.RecordBatch.from_pylist([row for _, row in below[at : at + 10_000]], _ARROW)
        below, survivors = [], {}
        for path, (n, conv, children, leaves, saved) in level.items():
            if path in is_open:
                edges[first if first.startswith(path) else last].append(
                    {"depth": depth, "n_convs": n, "conv_id": conv, "n_children": children, "n_leaves": leaves, "saved": saved})
                continue
            leaves = leaves if children else 1
            saved += (n - 1) * int.from_bytes(path[-4:], "big")
            below.append((path, {"depth": depth, "prefix_id": hashlib.md5(path).digest(), "n_convs": n, "conv_id": conv,
                                 "n_children": children, "n_leaves": leaves, "saved": saved}))
            if depth:
                _merge(survivors.setdefault(path[:-TURN], [0, None, 0, 0, 0]), [n, conv, 1, leaves, saved])
    rest = [row for _, row in below] + [{"path": p, "nodes": nodes} for p, nodes in edges.items() if nodes]
    yield pa.RecordBatch.from_pylist(rest, _ARROW)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of ``paths`` (columns ``conv_id`` and ``path``, as from ``conversation_paths``).

    A node's members are the conversations that start with its turns; the root (depth 0) has them all, also those without
    turns. An empty table has no nodes. One row per node: ``prefix_id`` (hex; equal for equal turns in any table),
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``; null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes at or below it) and ``saved`` (over the nodes at or below it, the
    characters of the last turn times the members beyond the first).

    Equal conversations are merged before anything else, so any number of copies is one row. One path has to fit
    into memory.
    """
    spark = paths.sparkSession
    equal = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("smallest"))
    none = F.lit(0).cast("long")
    node = F.struct((F.length("path") / TURN).cast("int").alias("depth"), F.col("n").alias("n_convs"),
                    F.col("smallest").alias("conv_id"), none.alias("n_children"), none.alias("n_leaves"), none.alias("saved"))
    rows = materialize(equal.select("path", F.array(node).alias("nodes")), "conversation-paths")
    left = rows.count()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-left // MOST_ROWS))
    found = []
    while left:
        tasks = min(tasks, -(-left // FEWEST_ROWS))
        whole = tasks == 1
        dealt = rows.coalesce(1) if whole else rows.repartitionByRange(tasks, "path")
        peeled = materialize(dealt.mapInArrow(lambda batches, whole=whole: _peel(batches, whole), _NODES), "prefix-nodes")
        found.append(peeled.filter(F.col("depth").isNotNull()).drop("path", "nodes"))
        if whole:
            break
        rows = peeled.filter(F.col("depth").isNull()).select("path", "nodes")
        left = rows.count()
    if not found:
        return spark.createDataFrame([], _NODES).transform(_columns)
    nodes = reduce(DataFrame.unionByName, found)
    if len(found) == 1:
        return nodes.transform(_columns)
    # A parent that was still open when its child was done closed in a later round, of which each has few nodes.
    later = reduce(DataFrame.unionByName, found[1:]).select(
        F.col("prefix_id").alias("parent_id"), F.col("conv_id").alias("later_conv_id"))
    waiting = nodes.filter(F.col("parent_id").isNotNull()).join(later, "parent_id").withColumn(
        "parent_conv_id", F.col("later_conv_id"))
    return nodes.filter(F.col("parent_id").isNull()).transform(_columns).unionByName(waiting.transform(_columns))


def _columns(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.lower(F.hex("prefix_id")).alias("prefix_id"), "conv_id", "depth", "parent_conv_id", "n_convs",
                        "n_children", "n_leaves", "saved")


def end_checksums(paths: DataFrame) -> DataFrame:
    """Per path, ``prefix_id`` and ``ends_sha256``: SHA-256 of its conversations' ids, ascending, joined by commas.

    Ids are first joined in blocks of neighbouring ids. A task then reads the blocks of a path in order, so any number of
    equal conversations needs little memory.
    """
    blocks = paths.groupBy(F.md5("path").alias("prefix_id"), F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            rows = []
            for prefix, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if prefix == current:
                    state.update(b",")
                else:
                    if state:
                        rows.append((current, state.hexdigest()))
                    current, state = prefix, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)] or [pa.array([], pa.string())] * 2,
                                             ["prefix_id", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["prefix_id", "ends_sha256"])

    return blocks.repartition("prefix_id").sortWithinPartitions("prefix_id", "block").select("prefix_id", "ids").mapInArrow(
        checksums, "prefix_id string, ends_sha256 string")


def trie_report(paths: DataFrame) -> DataFrame:
    """The nodes of the trie with what they save and a checksum of the conversations that end at each."""
    ends = F.coalesce(F.col("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return prefix_trie(paths).join(end_checksums(paths), "prefix_id", "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), ends)
