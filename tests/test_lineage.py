"""Lineage graphs, worksheets and path flows against SQL and hand-built cases."""

from __future__ import annotations

import json

import pytest

from row_comparison import assert_same
from quarry.operators import flows as FL
from quarry.operators import lineage as G
from quarry.plans import lineage as P
from quarry.sources.schemas import DEPENDENCY_SHEET

ORACLES = [
    ("er_extract", P.ER_EXTRACT_SQL),
    ("er_export", P.ER_EXPORT_SQL),
    ("catalog_columns", P.CATALOG_COLUMNS_SQL),
    ("lineage_edges", P.LINEAGE_EDGES_SQL),
    ("foreign_key_edges", P.FOREIGN_KEY_EDGES_SQL),
    ("graph_summary", P.GRAPH_SUMMARY_SQL),
    ("model_graph_edges", P.MODEL_GRAPH_EDGES_SQL),
    ("top_hubs", P.TOP_HUBS_SQL),
    ("table_network_contract", P.TABLE_NETWORK_CONTRACT_SQL),
    ("lineage_closure", P.LINEAGE_CLOSURE_SQL),
    ("model_sql_normalize", P.MODEL_SQL_NORMALIZE_SQL),
    ("sql_reference_edges", P.SQL_REFERENCE_EDGES_SQL),
    ("relationship_flow_graph", P.RELATIONSHIP_FLOW_GRAPH_SQL),
    ("stage_node_counts", P.STAGE_NODE_COUNTS_SQL),
    ("sheet_flatten_export", P.SHEET_FLATTEN_EXPORT_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_sql(spark, duck, data_dir, name, sql):
    assert_same(getattr(P, name)(spark, data_dir), duck, sql)


def test_closure_of_all_sources_matches_sql(spark, duck, data_dir):
    ids = [r[0] for r in duck.sql("SELECT DISTINCT unique_id FROM manifest_nodes WHERE resource_type = 'source'").fetchall()]
    assert_same(P.lineage_closure(spark, data_dir, seeds=ids), duck, P.SOURCE_CLOSURE_SQL)


def _edges(spark, pairs):
    return spark.createDataFrame([("p", a, b) for a, b in pairs], "project string, from_id string, to_id string")


def _kept(spark, ids):
    return spark.createDataFrame([("p", i) for i in ids], "project string, unique_id string")


def _links(df):
    return sorted((r["from_id"], r["to_id"]) for r in df.collect())


def test_contraction_through_views_blocks_at_tables_and_ends_on_cycles(spark):
    edges = _edges(spark, [("T1", "V1"), ("V1", "V2"), ("V2", "T2"), ("T2", "T3"), ("T3", "V3"), ("V3", "V4"),
                           ("V4", "V3"), ("V4", "T3"), ("T1", "X"), ("X", "T4")])
    kept = _kept(spark, ["T1", "T2", "T3", "T4"])
    assert _links(G.contract_to_kept(edges, kept)) == [("T1", "T2"), ("T1", "T4"), ("T2", "T3")]


def test_closure_down_and_up_with_cycle(spark):
    edges = _edges(spark, [("a", "b"), ("b", "c"), ("c", "b"), ("d", "e")])
    seeds = spark.createDataFrame([("p", "b")], "project string, node string")
    down = G.reachable_edges(edges, seeds, "down")
    assert _links(down) == [("b", "c"), ("c", "b")]
    up = G.reachable_edges(edges, seeds, "up")
    assert _links(up) == [("a", "b"), ("b", "c"), ("c", "b")]


def _sheet(spark, rows):
    # Made-up worksheet rows for the test.
    full = []
    for i, r in enumerate(rows, start=1):
        base = dict.fromkeys(DEPENDENCY_SHEET.fieldNames())
        base.update({"file": "f.xlsx", "sheet": "s", "row_no": i})
        base.update(r)
        full.append(tuple(base[c] for c in DEPENDENCY_SHEET.fieldNames()))
    return spark.createDataFrame(full, DEPENDENCY_SHEET)


def test_flows_skip_missing_levels_and_nulls(spark):
    paths = spark.createDataFrame(
        [("a", "x", 2), ("a", "y", 1), ("b", None, 5)], "level1_table string, level3_table string, count bigint")
    flows = {(r["level"], r["source"], r["target"]): r["value"] for r in FL.adjacent_flows(paths).collect()}
    assert flows == {(1, "a", "x"): 2, (1, "a", "y"): 1}
    ids = {(r["source"], r["target"]): (r["source_idx"], r["target_idx"])
           for r in FL.index_flow_graph(paths, FL.adjacent_flows(paths)).collect()}
    assert ids == {("a", "x"): (0, 2), ("a", "y"): (0, 3)}


def test_flow_totals_stack_with_gap(spark):
    flows = spark.createDataFrame([(1, "a", "x", 3), (1, "b", "x", 1)], "level int, source string, target string, value bigint")
    got = {(r["side"], r["name"]): (r["y0"], r["y1"]) for r in FL.flow_node_totals(flows).collect()}
    assert got[("source", "a")] == (0.0, 3.0)
    assert got[("source", "b")] == pytest.approx((3.08, 4.08))
    assert got[("target", "x")] == (0.0, 4.0)


def test_merged_weights_and_first_levels(spark):
    paths = spark.createDataFrame(
        [(1, "a", "b", "c", 1), (2, "b", "a", None, 2), (3, "c", "c", "a", 1)],
        "row_no int, level1_table string, level2_table string, level3_table string, count bigint")
    merged = {(r["source"], r["target"]): (r["weight"], r["scaled"]) for r in FL.merged_path_edges(paths).collect()}
    assert merged[("b", "a")] == (2, 1.0) and merged[("a", "b")] == (1, 0.0)
    levels = {r["node"]: r["level"] for r in FL.node_levels(paths, ["row_no"]).collect()}
    assert levels == {"a": 1, "b": 2, "c": 3}
    equal = spark.createDataFrame([("a", "b", 1)], "level1_table string, level2_table string, count bigint")
    assert FL.merged_path_edges(equal).first()["scaled"] == 0.0


def test_sql_wrapper_and_references(spark):
    # Made-up compiled model SQL for the test.
    rows = [("p", "m1", "model", "orders", "create or replace table x.orders\nusing parquet as\nselect 1 from raw"),
            ("p", "m2", "model", "summary", "INSERT INTO db.summary (a, b) SELECT * FROM spark_catalog.db.orders o "
                                            "join `orders` x"),
            ("p", "m3", "model", "other", "select * from Summary join db.orders")]
    manifest = spark.createDataFrame(rows, "project string, unique_id string, resource_type string, name string, "
                                           "compiled_sql string")
    bodies = {r["name"]: r["body"] for r in G.normalize_model_sql(manifest).collect()}
    assert bodies["orders"] == "select 1 from raw"
    assert bodies["summary"] == "SELECT * FROM db.orders o join `orders` x"
    refs = sorted((r["from_name"], r["to_name"]) for r in G.sql_reference_edges(G.normalize_model_sql(manifest)).collect())
    assert refs == [("orders", "other"), ("orders", "summary"), ("summary", "other")]


def test_er_document_round_trip(spark, data_dir):
    docs = P.er_document_export(spark, data_dir).collect()
    catalog = spark.read.parquet(f"{data_dir}/catalog_nodes.parquet")
    assert len(docs) == catalog.select("project").distinct().count()
    doc = json.loads(docs[0]["document"])
    assert set(doc) == {"entities", "relationships"}
    ids = [e["unique_id"] for e in doc["entities"]]
    assert ids == sorted(ids)
