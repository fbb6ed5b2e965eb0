"""Hard negatives: rows of other labels that score close to an anchor's best rows of its own label.

A score is an inner product. Every vector is cut into segments, of which the mean and the deviation (length of what is left
after taking off the mean) are kept. In one segment the product of the means, times its length, differs from the score by at most
the product of the deviations. These bounds rule out most rows that can't be among the best; long segments are tried
first, then shorter ones, and only what is still open is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

SEGMENTS = (16, 4)
# Queries that a task holds, rows that it compares with them at once, and the fewest and most rows it reads.
QUERIES, AT_ONCE, FEWEST_ROWS, MOST_ROWS = 4096, 1024, 4096, 1 << 20
NO_WINDOW = (np.inf, -np.inf)


def usable(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that have a label and a vector of finite numbers."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.filter(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One line per vector. Shorter ones go on with zeros; what lies beyond ``width`` is multiplied by nothing and left out."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    width = width or max(SEGMENTS[0], -(-int(lengths.max(initial=1)) // SEGMENTS[0]) * SEGMENTS[0])
    found = np.zeros((len(vectors), width))
    line = np.repeat(np.arange(len(vectors)), lengths)
    at = np.arange(len(line)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found[line[at < width], at[at < width]] = vectors.flatten().to_numpy(zero_copy_only=False)[at < width]
    return found


class Summaries:
    """Vectors with the means and deviations of their segments, longest segments first."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, self.levels = vectors, []
        for length in SEGMENTS:
            parts = vectors.reshape(len(vectors), vectors.shape[1] // length, length)
            means = parts.mean(2)
            self.levels.append((length, means, np.sqrt(((parts - means[:, :, None]) ** 2).sum(2))))

    def candidates(self, rows: Summaries, wanted: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple:
        """Pairs (query, row) among ``wanted`` whose score may lie between the query's ``least`` and ``most``, and the scores."""
        queries, others = np.arange(len(self.vectors)), np.arange(len(rows.vectors))
        norm = np.sqrt((self.vectors**2).sum(1).max(initial=0) * (rows.vectors**2).sum(1).max(initial=0))
        for (length, mean, deviation), (_, row_mean, row_deviation) in zip(self.levels, rows.levels):
            middle = length * (mean[queries] @ row_mean[others].T)
            spread = deviation[queries] @ row_deviation[others].T + 1e-9 * norm
            wanted = wanted & (middle + spread >= least[queries, None]) & (middle - spread <= most[queries, None])
            some, any_row = wanted.any(1), wanted.any(0)
            queries, others, wanted = queries[some], others[any_row], wanted[some][:, any_row]
        scores = self.vectors[queries] @ rows.vectors[others].T
        query, row = np.nonzero(wanted & (scores >= least[queries, None]) & (scores <= most[queries, None]))
        return queries[query], others[row], scores[query, row]


class Best:
    """The ``k`` best rows so far for each window of each query; higher scores come first, then smaller ids."""

    def __init__(self, windows: np.ndarray, k: int) -> None:
        self.windows, self.k = windows, k
        self.least = windows[:, :, 0].copy()
        self.slot, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        n = self.windows.shape[1]
        fits = [(scores >= self.least[query, w]) & (scores <= self.windows[query, w, 1]) for w in range(n)]
        slot = np.concatenate([self.slot, *(query[f] * n + w for w, f in enumerate(fits))])
        found = np.concatenate([self.id, *(ids[f] for f in fits)])
        score = np.concatenate([self.score, *(scores[f] for f in fits)])
        order = np.lexsort((found, -score, slot))
        slot, found, score = slot[order], found[order], score[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = rank == self.k - 1
        self.least[slot[last] // n, slot[last] % n] = score[last]
        self.slot, self.id, self.score = slot[rank < self.k], found[rank < self.k], score[rank < self.k]


def _search(batches: Iterable[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The best rows of each cell for each of its queries, which come before its rows."""
    cell, held, best = None, [], None

    def result() -> pa.RecordBatch:
        n = best.windows.shape[1]
        return pa.record_batch([ids[best.slot // n], pa.array(best.slot % n, pa.int32()), best.id, best.score],
                               names=["query", "window", "id", "score"])

    for batch in batches:
        cells, is_row = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        cuts = np.flatnonzero((np.diff(cells) != 0) | np.diff(is_row)) + 1
        bounds = [0, *(c for a, b in zip([0, *cuts], [*cuts, len(cells)]) for c in [*range(a + AT_ONCE, b, AT_ONCE), b])]
        for start, end in zip(bounds, bounds[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if cells[start] != cell:
                if best:
                    yield result()
                cell, held, best = cells[start], [], None
            if not is_row[start]:
                held.append(part)
                continue
            if not held:
                continue
            if best is None:
                known = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                ids, kinds = known.column(2).to_numpy(), known.column(3).unique()
                labels = pc.index_in(known.column(3), kinds).to_numpy()
                queries = Summaries(_matrix(known.column(4)))
                windows = known.column(5).to_pylist()
                width = max(map(len, windows))
                best = Best(np.array([[(w["low"], w["high"]) for w in ws] + [NO_WINDOW] * (width - len(ws)) for ws in windows]), k)
            row_ids, row_labels = part.column(2).to_numpy(), pc.index_in(part.column(3), kinds).fill_null(-1).to_numpy()
            wanted = ((labels[:, None] == row_labels) == same_label) & (ids[:, None] != row_ids)
            query, row, scores = queries.candidates(
                Summaries(_matrix(part.column(4), queries.vectors.shape[1])), wanted, best.least.min(1), best.windows[:, :, 1].max(1))
            best.add(query, row_ids[row], scores)
    if best:
        yield result()


def best_rows(queries: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each query's ``windows`` (``low`` and ``high`` scores), its ``k`` best rows of the same label or of others.

    Queries and rows have ``id``, ``label`` and ``vector``. Both are dealt in blocks, and each task compares one block of rows with
    one of queries. Returned are ``query``, ``window`` (its place among the query's), ``id``, ``score`` and ``rank`` (from 1).
    """
    spark = rows.sparkSession
    n_queries, n_rows = queries.count(), rows.count()
    query_blocks = max(1, -(-n_queries // QUERIES))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(1, -(-n_rows // MOST_ROWS), min(tasks // query_blocks, -(-n_rows // FEWEST_ROWS)))

    def blocks(own: int, others: int, step: int, other_step: int) -> Column:
        """The cells of a row or query: its own block against each of the other side's."""
        block = F.pmod(F.xxhash64("id"), F.lit(own)) * step
        return F.explode(F.transform(F.sequence(F.lit(0), F.lit(others - 1)), lambda i: (block + i * other_step).cast("int")))

    columns = ["id", "label", "vector"]
    asked = queries.select(blocks(query_blocks, row_blocks, row_blocks, 1).alias("cell"), F.lit(False).alias("is_row"), *columns, "windows")
    found = rows.select(blocks(row_blocks, query_blocks, 1, row_blocks).alias("cell"), F.lit(True).alias("is_row"), *columns,
                        F.lit(None).cast(asked.schema["windows"].dataType).alias("windows"))
    cells = asked.unionByName(found).repartitionById(query_blocks * row_blocks, "cell").sortWithinPartitions("cell", "is_row")
    best = cells.mapInArrow(lambda batches: _search(batches, k, same_label), "query long, window int, id long, score double")
    order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of other labels within a range.

    A negative's score is at least ``low_percent`` and at most ``high_percent`` of the positive's. Higher scores come first, ties by
    smaller id. Rows without an id, without a label, without a vector or with a null or non-finite component take no part; a shorter vector
    goes on with zeros. A row never goes with an anchor of its own id. Of anchors that repeat an id one counts (the smallest
    label and vector), while other repeated rows each have their own place. Scores are exact for integer vectors.

    Returned are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    whole = usable(rows.filter(F.col(id_col).isNotNull()), id_col, label_col, vector_col)
    anchors = usable(rows.filter(is_anchor & F.col(id_col).isNotNull()), id_col, label_col, vector_col).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    anchors = materialize(anchors, "anchors")
    anywhere = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    positives = materialize(best_rows(anchors.withColumn("windows", anywhere), whole, n_positives, True).select(
        "query", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Scores of negatives are compared as 100 times the score, so that whole numbers stay exact.
    window = F.struct("rank", (low_percent * F.col("positive_score")).alias("low"), (high_percent * F.col("positive_score")).alias("high"))
    windows = positives.groupBy(F.col("query").alias("id")).agg(F.sort_array(F.collect_list(window)).alias("windows"))
    hundredfold = F.transform("vector", lambda x: 100 * x)
    asked = materialize(anchors.join(windows, "id").select("id", "label", hundredfold.alias("vector"), F.transform(
        "windows", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))).alias("windows")), "negative-windows")
    negatives = best_rows(asked, whole, n_negatives, False).select(
        "query", (F.col("window") + 1).alias("place"), F.col("rank").alias("negative_rank"), F.col("id").alias("negative_id"), "score")
    return negatives.join(positives.withColumnRenamed("rank", "place"), ["query", "place"]).select(
        F.col("query").alias("anchor_id"), "positive_id", F.col("negative_rank").alias("rank"), "negative_id", "positive_score",
        (F.col("score") / 100).alias("negative_score"))
