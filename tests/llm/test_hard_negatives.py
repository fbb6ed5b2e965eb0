"""Mining of hard negatives against scoring every pair. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, id string, cell int"


def every_pair(rows, anchors, n_positives=5, n_negatives=10, low=30, high=90):
    rows = [(i, np.array(v, float), label) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()]
    width = max((len(v) for _, v, _ in rows), default=0)
    rows = [(i, np.pad(v, (0, width - len(v))), label) for i, v, label in rows]
    found = []
    for a, x, own in (r for r in rows if anchors(r[0])):
        scored = sorted(((-float(x @ y), i, label) for i, y, label in rows if i != a), key=lambda s: s[:2])
        for positive, p, _ in [s for s in scored if s[2] == own][:n_positives]:
            fits = [s for s in scored if s[2] != own and low * -positive <= 100 * -s[0] <= high * -positive]
            found += [(a, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits[:n_negatives], 1)]
    return sorted(found)


def some_rows(seed, n=400, width=40):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 20, (6, 1)) + rng.normal(0, 6, (6, width))
    rows = [(i, np.floor(centres[i % 6] + rng.normal(0, 9, width)).tolist(), int(rng.integers(4))) for i in range(n)]
    odd = [(1000, None, 1), (1001, rows[1][1], None), (1002, [1.0, None], 2), (1003, [float("nan")] * width, 1), (1004, [], 2),
           (1005, [50.0, 60.0], 0), (1006, [float("inf")], 0), (None, rows[2][1], 1)]
    ties = [(1100 + i, rows[3][1], i % 3) for i in range(30)]
    return [(*r, "x", 1) for r in rows + odd + ties]


@pytest.mark.parametrize("at_once,queries,fewest", [(1024, 4096, 4096), (7, 9, 50)])
def test_results_equal_every_pair(spark, monkeypatch, at_once, queries, fewest):
    for name, value in {"AT_ONCE": at_once, "QUERIES": queries, "FEWEST_ROWS": fewest}.items():
        monkeypatch.setattr(H, name, value)
    rows = some_rows(at_once)
    found = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 20 == 0)
    expected = every_pair(rows, lambda i: i % 20 == 0)
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_segments_bound_scores_and_rule_rows_out():
    rng = np.random.default_rng(1)
    rows = np.repeat(rng.normal(0, 5, (300, 4)), 16, 1) + rng.normal(0, 1, (300, 64))
    queries, others = H.Summaries(rows[:20]), H.Summaries(rows)
    exact = rows[:20] @ rows.T
    for (length, mean, deviation), (_, row_mean, row_deviation) in zip(queries.levels, others.levels):
        assert (np.abs(exact - length * mean @ row_mean.T) <= deviation @ row_deviation.T + 1e-6).all()
    least = np.sort(exact, 1)[:, -5]
    query, row, score = queries.candidates(others, np.ones((20, 300), bool), least, np.full(20, np.inf))
    assert len(score) == 100 and np.allclose(score, exact[query, row])


def test_empty_tables_and_repeated_rows(spark):
    assert H.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0).count() == 0
    rows = [(0, [9.0], 1, "", 0)] * 2 + [(1, [8.0], 1, "", 0)] * 2 + [(2, [5.0], 2, "", 0)]
    found = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 72.0, 45.0)] * 2
