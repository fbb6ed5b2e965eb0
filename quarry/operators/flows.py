"""Flows between the levels of path tables, for flow diagrams and weighted networks.

A path table has ``level<N>_table`` columns (at least two, gaps allowed), a
``count`` and, where reading order matters, explicit order columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordered import running_sums

LEVEL_PATTERN = re.compile(r"^level(\d+)_table$")


def detect_levels(df: DataFrame) -> list[tuple[int, str]]:
    """The ``level<N>_table`` columns as (N, column), in numeric order; at least two are needed."""
    found = sorted((int(m.group(1)), c) for c in df.columns if (m := LEVEL_PATTERN.match(c)))
    if len(found) < 2:
        raise ValueError("a path table needs at least two level<N>_table columns")
    return found


def _pairs(paths: DataFrame, count_col: str = "count") -> DataFrame:
    """One row per (path, adjacent level pair): level of the source column, source, target, count."""
    levels = detect_levels(paths)
    pairs = [
        F.struct(F.lit(n).alias("level"), F.col(a).alias("source"), F.col(b).alias("target"))
        for (n, a), (_, b) in zip(levels, levels[1:])
    ]
    return paths.select(F.col(count_col).alias("count"), F.inline(F.array(*pairs))).filter(
        F.col("source").isNotNull() & F.col("target").isNotNull()
    )


def adjacent_flows(paths: DataFrame, count_col: str = "count") -> DataFrame:
    """Summed counts per (level, source, target) of adjacent levels; pairs with a missing end dropped."""
    return _pairs(paths, count_col).groupBy("level", "source", "target").agg(
        F.sum("count").cast("bigint").alias("value"))


def level_nodes(paths: DataFrame) -> DataFrame:
    """Distinct non-NULL (level, name) nodes of the level columns."""
    levels = detect_levels(paths)
    nodes = F.array(*[F.struct(F.lit(n).alias("level"), F.col(c).alias("name")) for n, c in levels])
    return paths.select(F.inline(nodes)).filter(F.col("name").isNotNull()).distinct()


def index_flow_graph(paths: DataFrame, flows: DataFrame) -> DataFrame:
    """Flows with dense node ids: nodes numbered from 0 by level, then name."""
    ids = running_sums(level_nodes(paths), [], [F.col("level"), F.col("name")]).withColumnRenamed("rows_before", "idx")
    next_level = {a: b for (a, _), (b, _) in zip(detect_levels(paths), detect_levels(paths)[1:])}
    nl = paths.sparkSession.createDataFrame(list(next_level.items()), "level int, _next int")
    src = ids.select(F.col("level"), F.col("name").alias("source"), F.col("idx").alias("source_idx"))
    dst = ids.select(F.col("level").alias("_next"), F.col("name").alias("target"), F.col("idx").alias("target_idx"))
    return (
        flows.join(F.broadcast(nl), "level")
        .join(src, ["level", "source"])
        .join(dst, ["_next", "target"])
        .select("level", "source", "target", "value", "source_idx", "target_idx")
    )


def flow_node_totals(flows: DataFrame, gap_ratio: float = 0.02) -> DataFrame:
    """Per level and side, node totals largest first with stacked positions and a gap.

    ``y0`` of a node is the sum of the totals before it plus one gap of
    ``gap_ratio`` times the side's grand total per earlier node; ``y1 = y0 + total``.
    """
    sides = flows.select("level", F.inline(F.array(
        F.struct(F.lit("source").alias("side"), F.col("source").alias("name"), F.col("value")),
        F.struct(F.lit("target").alias("side"), F.col("target").alias("name"), F.col("value")),
    )))
    totals = sides.groupBy("level", "side", "name").agg(F.sum("value").cast("bigint").alias("total"))
    placed = running_sums(totals, ["level", "side"], [F.col("total").desc(), F.col("name").asc()], "total")
    y0 = F.col("sum_before").cast("double") + F.col("rows_before") * F.col("sum_all") * F.lit(gap_ratio)
    return placed.select("level", "side", "name", "total", y0.alias("y0")).withColumn("y1", F.col("y0") + F.col("total"))


def merged_path_edges(paths: DataFrame, count_col: str = "count") -> DataFrame:
    """Weights summed per (source, target) across all levels, with min-max scaled weights (0 if all equal)."""
    weights = _pairs(paths, count_col).groupBy("source", "target").agg(F.sum("count").cast("bigint").alias("weight"))
    bounds = weights.agg(F.min("weight").alias("lo"), F.max("weight").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or hi == lo:
        return weights.withColumn("scaled", F.lit(0.0))
    return weights.withColumn("scaled", (F.col("weight") - F.lit(lo)) / F.lit(float(hi - lo)))


def node_levels(paths: DataFrame, order_cols: list[str]) -> DataFrame:
    """The level of each node's first appearance, reading paths in ``order_cols`` order, levels in turn."""
    levels = detect_levels(paths)
    nodes = F.array(*[F.struct(F.lit(n).alias("level"), F.col(c).alias("node")) for n, c in levels])
    cells = paths.select(*order_cols, F.inline(nodes)).filter(F.col("node").isNotNull())
    first = F.struct(*[F.col(c) for c in order_cols], F.col("level"))
    return cells.groupBy("node").agg(F.min_by("level", first).cast("int").alias("level"))
