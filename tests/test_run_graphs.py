"""Failed nodes' impact and critical paths against exhaustive search on small graphs made up for the tests."""

from __future__ import annotations

import random

import pytest

from quarry.operators.run_graphs import failed_node_impact, invocation_critical_path, next_readers
from quarry.plans import run_graphs as P
from quarry.sources.schemas import RUN_MANIFESTS, RUN_RESULTS
from row_comparison import assert_same


def test_impact_matches_sql(spark, duck, data_dir):
    assert_same(P.failed_node_impact(spark, data_dir), duck, P.FAILED_NODE_IMPACT_SQL)


def some_runs(seed, n=12):
    """Runs with repeated and missing nodes, cycles, ties and odd times; the last has no manifest."""
    rng = random.Random(seed)
    results, manifests = [], []
    for run in range(n):
        ids = [f"n{i}" for i in range(rng.randint(1, 7))]
        items = [(rng.choice([*ids, None]), rng.choice(["success", "error", "fail", "skipped", "Error", None]),
                  rng.choice([1.0, 1.0, 2.0, 0.0005, None, -3.0, float("nan"), float("inf")]), None, None) for _ in range(rng.randint(0, 8))]
        results.append((str(run), None, 9.5, items or None))
        if run < n - 1:
            manifests += 2 * [(str(run), i, "model", rng.choice([None, [rng.choice([*ids, "gone", None]) for _ in range(3)]])) for i in ids]
    return results, manifests


def reads_of(manifests, run):
    return {i: {d for d in deps or [] if d} for r, i, _, deps in manifests if r == run}


@pytest.mark.parametrize("seed", range(3))
def test_impact_on_graphs_with_cycles(spark, seed):
    results, manifests = some_runs(seed, 25)
    # Both copies of a manifest row have to be equal.
    manifests = [m for i, m in enumerate(manifests) if manifests.index(next(x for x in manifests if x[:2] == m[:2])) <= i]
    first = {m[:2]: m for m in reversed(manifests)}
    manifests = [first[m[:2]] for m in manifests]
    expected = []
    for run, _, _, items in results:
        reads = reads_of(manifests, run)
        for failed in {i[0] for i in items or [] if i[0] and i[1] in ("error", "fail")}:
            found, todo = set(), [failed]
            while todo:
                new = {r for r, deps in reads.items() if todo[-1] in deps} - found
                todo.pop()
                found |= new
                todo += new
            found.discard(failed)
            expected.append((run, failed, len(found), len(found & {i[0] for i in items if i[1] == "skipped"})))
    got = failed_node_impact(spark.createDataFrame(results, RUN_RESULTS), spark.createDataFrame(manifests, RUN_MANIFESTS))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def every_chain(items, reads):
    """The critical path by following each item's predecessors through all earlier items."""
    runs = [(i, u, int(t * 1000 + 0.5) if t and 0 < t < float("inf") else 0) for i, (u, _, t, *_) in enumerate(items or []) if u]
    best = {}
    for i, u, ms in runs:
        before = [best[k] for k, other, _ in runs if k < i and other in reads.get(u, ())]
        top = max(before, key=lambda c: (c[-1][2], -c[-1][3]), default=[])
        best[i] = [*top, (u, ms, ms + (top[-1][2] if top else 0), i)]
    return max(best.values(), key=lambda c: (c[-1][2], -c[-1][3]), default=[])


@pytest.mark.parametrize("seed", range(3))
def test_critical_paths_with_ties(spark, seed):
    results, manifests = some_runs(100 + seed, 40)
    first = {m[:2]: m for m in reversed(manifests)}
    manifests = [first[m[:2]] for m in manifests]
    got = invocation_critical_path(spark.createDataFrame(results, RUN_RESULTS), spark.createDataFrame(manifests, RUN_MANIFESTS))
    assert got.columns == ["invocation_id", "position", "unique_id", "node_ms", "chain_ms", "elapsed_time"]
    expected = [(run, p, u, ms, chain, 9.5) for run, _, _, items in results
                for p, (u, ms, chain, _) in enumerate(every_chain(items, reads_of(manifests, run)), 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], RUN_RESULTS), spark.createDataFrame([], RUN_MANIFESTS)
    assert failed_node_impact(*empty).count() == 0 and invocation_critical_path(*empty).count() == 0


def test_the_search_sends_no_ids_through_the_driver(spark):
    latest = spark.createDataFrame([("r", "a", "a")], "invocation_id string, failed string, node string")
    edges = spark.createDataFrame([("r", "a", "b"), ("r", "a", "a"), ("s", "a", "c")], "invocation_id string, node string, reader string")
    found = next_readers(latest, edges, latest)
    assert [tuple(r) for r in found.collect()] == [("r", "a", "b")]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
