"""What the dependencies between a run's nodes say about its failures and its length.

``results`` has one row per run with the list of its node results, in the order in which they finished. ``manifests`` has one row
per node of a run with the nodes that it reads (``depends_on``). Dependencies never lead from one run to another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.lineage import Rounds
from quarry.session import materialize

FAILED = ("error", "fail")


def node_results(results: DataFrame) -> DataFrame:
    """One row per named item of a run's results, with its place in the list."""
    items = results.select("invocation_id", F.posexplode("results").alias("at", "item"))
    return items.select("invocation_id", "at", "item.unique_id", "item.status", "item.execution_time").filter(
        F.col("unique_id").isNotNull())


def run_edges(manifests: DataFrame) -> DataFrame:
    """Each dependency of a run once: ``node`` is read by ``reader``."""
    return manifests.select("invocation_id", F.explode("depends_on").alias("node"), F.col("unique_id").alias("reader")).filter(
        F.col("node").isNotNull()).distinct()


def next_readers(latest: DataFrame, edges: DataFrame, found: DataFrame) -> DataFrame:
    """What reads the ``latest`` nodes and is not among those ``found``.

    Ids repeat so much that files of a few MB hold rows of hundreds, so both joins are shuffled: judged by its
    files, a side would be sent through the Spark driver in every round.
    """
    key = ["invocation_id", "failed", "node"]
    step = latest.join(edges.hint("merge"), ["invocation_id", "node"]).select("invocation_id", "failed", F.col("reader").alias("node"))
    return step.distinct().join(found.hint("merge"), key, "left_anti").select(*key)


def failed_node_impact(results: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per failed node of a run, how many other nodes depend on it in any number of steps, and how many of those were skipped.

    The search starts from all failed nodes of all runs at once. A round takes one step from what the last one found and
    keeps what is new, so it ends on cycles too, and no task holds the graph of a run.
    """
    nodes = node_results(results)
    failed = materialize(nodes.filter(F.col("status").isin(*FAILED)).select("invocation_id", "unique_id").distinct(), "failed_nodes")
    edges = materialize(run_edges(manifests).join(failed.select("invocation_id").distinct(), "invocation_id", "left_semi"), "run_edges")
    rounds = Rounds(failed.select("invocation_id", F.col("unique_id").alias("failed"), F.col("unique_id").alias("node")))
    while not rounds.latest.isEmpty():
        rounds.add(next_readers(rounds.latest, edges, rounds.all()))
    skipped = nodes.filter(F.col("status") == "skipped").select(
        "invocation_id", F.col("unique_id").alias("node"), F.lit(True).alias("was_skipped")).distinct()
    # Every failed node was found as its own start, which does not count.
    other = F.col("failed") != F.col("node")
    return rounds.all().join(skipped, ["invocation_id", "node"], "left").groupBy("invocation_id", F.col("failed").alias("unique_id")).agg(
        F.count_if(other).alias("downstream"), F.count_if(other & F.col("was_skipped")).alias("skipped"))


def longest_chain(runs: list[dict]) -> list[tuple[int, str, int, int]]:
    """The longest chain through a run's nodes, given in order of their place: position, node, its time and the chain's so far.

    A node run follows the one with the longest chain among earlier runs of the nodes it reads. Of equal ones the first counts.
    """
    best: dict[str, int] = {}
    chain, before = [], []
    for i, run in enumerate(runs):
        known = [best[d] for d in run["reads"] if d in best]
        last = min(known, key=lambda k: (-chain[k], k), default=None)
        before.append(last)
        chain.append(run["node_ms"] + (chain[last] if last is not None else 0))
        if run["unique_id"] not in best or chain[i] > chain[best[run["unique_id"]]]:
            best[run["unique_id"]] = i
    at, path = min(range(len(runs)), key=lambda k: (-chain[k], k)), []
    while at is not None:
        path.append(at)
        at = before[at]
    return [(p, runs[k]["unique_id"], runs[k]["node_ms"], chain[k]) for p, k in enumerate(reversed(path), 1)]


def invocation_critical_path(results: DataFrame, manifests: DataFrame) -> DataFrame:
    """The longest chain of dependent node runs of each run, which bounds how fast the run can be.

    A node run can follow an earlier one in the results if it reads that node. Times are in milliseconds, rounded half up;
    missing, negative and non-finite ones are 0. A run without a manifest has a chain of one, one without results none.
    A run's results come in one row, and so do the nodes of one run here.
    """
    time = F.col("execution_time")
    millis = F.round(time.try_cast("decimal(38,9)") * 1000).try_cast("long")
    timed = node_results(results).select("invocation_id", "at", "unique_id", F.when(
        (time > 0) & (time < float("inf")), F.coalesce(millis, F.lit(0))).otherwise(F.lit(0).cast("long")).alias("node_ms"))
    reads = run_edges(manifests).groupBy("invocation_id", F.col("reader").alias("unique_id")).agg(F.collect_list("node").alias("reads"))
    run = F.struct("at", "unique_id", "node_ms", F.coalesce("reads", F.array().cast("array<string>")).alias("reads"))
    runs = timed.join(reads, ["invocation_id", "unique_id"], "left").groupBy("invocation_id").agg(F.sort_array(F.collect_list(run)).alias("runs"))

    def chains(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(i, *step) for i, nodes in zip(frame["invocation_id"], frame["runs"]) for step in longest_chain(nodes)]
            yield pd.DataFrame(found, columns=["invocation_id", "position", "unique_id", "node_ms", "chain_ms"])

    steps = runs.mapInPandas(chains, "invocation_id string, position int, unique_id string, node_ms long, chain_ms long")
    return steps.join(results.select("invocation_id", "elapsed_time"), "invocation_id")
