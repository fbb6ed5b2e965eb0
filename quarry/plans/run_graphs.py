"""Failures and length of transformation runs, from their results and the manifests they used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import run_graphs as G
from quarry.session import use_utc
from quarry.sources.tables import read_table


def failed_node_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failed node of a run, the nodes that depend on it and those the run skipped: mend the costliest failures first."""
    use_utc(spark)
    return G.failed_node_impact(read_table(spark, data_dir, "run_results"), read_table(spark, data_dir, "run_manifests"))


def invocation_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, its longest chain of dependent node runs: what to speed up so that the whole run gets faster."""
    use_utc(spark)
    return G.invocation_critical_path(read_table(spark, data_dir, "run_results"), read_table(spark, data_dir, "run_manifests"))


FAILED_NODE_IMPACT_SQL = """
WITH RECURSIVE items AS (SELECT invocation_id, unnest(results) AS r FROM run_results),
failed AS (SELECT DISTINCT invocation_id, r.unique_id AS failed FROM items
           WHERE r.unique_id IS NOT NULL AND r.status IN ('error', 'fail')),
edges AS (SELECT DISTINCT invocation_id, node, unique_id AS reader
          FROM (SELECT invocation_id, unique_id, unnest(depends_on) AS node FROM run_manifests) WHERE node IS NOT NULL),
reach AS (SELECT invocation_id, failed, failed AS node FROM failed
          UNION SELECT r.invocation_id, r.failed, e.reader FROM reach r JOIN edges e USING (invocation_id, node)),
skipped AS (SELECT DISTINCT invocation_id, r.unique_id AS node FROM items WHERE r.status = 'skipped')
SELECT r.invocation_id, r.failed AS unique_id, count(*) FILTER (WHERE r.node <> r.failed) AS downstream,
       count(*) FILTER (WHERE r.node <> r.failed AND s.node IS NOT NULL) AS skipped
FROM reach r LEFT JOIN skipped s ON s.invocation_id = r.invocation_id AND s.node = r.node
GROUP BY r.invocation_id, r.failed"""
