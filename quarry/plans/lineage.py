"""Lineage analyses over ``catalog_nodes`` and ``manifest_nodes`` of many projects, and worksheet graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import lineage as G
from quarry.operators import sheets as SH
from quarry.session import scratch_path
from quarry.sources.sinks import write_csv, write_ndjson
from quarry.sources.tables import read_table


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_nodes")


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_nodes")


def er_extract(spark: SparkSession, data_dir: str, output: str | None = None,
               with_manifest: bool = True) -> DataFrame:
    """Entities of every project's catalog; with ``output``, entities, columns and relationships as CSV.

    Without a manifest there are entities and columns but no relationships.
    """
    catalog = _catalog(spark, data_dir)
    entities = G.catalog_entities(catalog)
    if output is not None:
        write_csv(entities, f"{output}/entities")
        write_csv(G.catalog_columns(catalog), f"{output}/columns")
        if with_manifest:
            write_csv(G.relationships(_manifest(spark, data_dir)), f"{output}/relationships")
    return entities


def er_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities, columns and relationships written as headered CSV to a new folder; returns the entities."""
    return er_extract(spark, data_dir, output=scratch_path(spark, "er"))


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalogued column, in column order within each entity."""
    return G.catalog_columns(_catalog(spark, data_dir))


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-to-child lineage edges of models, snapshots and seeds."""
    return G.lineage_edges(_manifest(spark, data_dir))


def foreign_key_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key edges from relationships tests."""
    return G.foreign_key_edges(_manifest(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node and edge counts by kind per project."""
    manifest = _manifest(spark, data_dir)
    return G.graph_summary(G.catalog_entities(_catalog(spark, data_dir)), G.relationships(manifest))


def model_graph_edges(spark: SparkSession, data_dir: str, package: str | None = None,
                      include_sources: bool = True) -> DataFrame:
    """Distinct dependency edges among models, seeds, snapshots and sources, with both names."""
    return G.model_edges(G.model_nodes(_manifest(spark, data_dir), package, include_sources))


def top_hubs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most connected nodes of each project's model graph."""
    nodes = G.model_nodes(_manifest(spark, data_dir))
    return G.top_hubs(G.model_edges(nodes), nodes, k)


def table_network_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage graph contracted to sources and base tables, with foreign keys between them."""
    manifest = _manifest(spark, data_dir)
    entities = G.catalog_entities(_catalog(spark, data_dir))
    return G.contract_views(entities, G.lineage_edges(manifest), G.foreign_key_edges(manifest))


def lineage_closure(spark: SparkSession, data_dir: str, seeds: list[str] | None = None,
                    direction: str = "down") -> DataFrame:
    """Edges inside the downstream or upstream closure of seed nodes.

    ``seeds`` are unique ids, looked up in every project. Without any, all edges are kept.
    """
    nodes = G.model_nodes(_manifest(spark, data_dir))
    edges = G.model_edges(nodes).select("project", "from_id", "to_id")
    if not seeds:
        return edges
    seed_df = nodes.filter(F.col("unique_id").isin(list(seeds))).select("project", F.col("unique_id").alias("node"))
    return G.reachable_edges(edges, seed_df, direction)


def model_sql_normalize(spark: SparkSession, data_dir: str, catalog: str = "spark_catalog") -> DataFrame:
    """Compiled model SQL without its table-creation or insert wrapper and catalog prefix."""
    return G.normalize_model_sql(_manifest(spark, data_dir), catalog)


def sql_reference_edges(spark: SparkSession, data_dir: str, catalog: str = "spark_catalog") -> DataFrame:
    """Dependency edges found in model SQL: a model read by a sibling after FROM or JOIN."""
    return G.sql_reference_edges(G.normalize_model_sql(_manifest(spark, data_dir), catalog))


def er_document_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One nested JSON document per project; with ``output`` also written as one JSON line per project."""
    catalog = _catalog(spark, data_dir)
    docs = G.er_document(G.catalog_entities(catalog), G.catalog_columns(catalog),
                         G.relationships(_manifest(spark, data_dir)))
    if output is not None:
        write_ndjson(docs, output)
    return docs


def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dependency_sheet")


def sheet_flatten_export(spark: SparkSession, data_dir: str, now=None, output: str | None = None) -> DataFrame:
    """Worksheet rows with merged cells filled, lists exploded and blanks normalised; optionally as NDJSON."""
    flat = SH.flatten_sheet(_sheet(spark, data_dir), now=now)
    if output is not None:
        write_ndjson(flat, output)
    return flat


def relationship_flow_graph(spark: SparkSession, data_dir: str, seeds: list[tuple[str, str]] | None = None,
                            direction: str = "down") -> DataFrame:
    """Weighted staged dependency edges of the worksheets, optionally within the seeds' closure."""
    return SH.relationship_flow_graph(_sheet(spark, data_dir), seeds, direction)


def stage_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes per stage and the total edge weight."""
    return SH.stage_node_counts(SH.relationship_flow_graph(_sheet(spark, data_dir)))


# SQL (DuckDB) stating what these analyses return, over the ``catalog_nodes``, ``manifest_nodes`` and ``dependency_sheet`` views.

ER_EXTRACT_SQL = """
SELECT project, unique_id, origin AS kind, type, database, schema, name, owner, row_count,
       CAST(len(coalesce(columns, [])) AS INTEGER) AS column_count, comment
FROM catalog_nodes"""
ER_EXPORT_SQL = ER_EXTRACT_SQL
CATALOG_COLUMNS_SQL = """
SELECT project, unique_id AS entity_unique_id, name AS entity_name, c.index AS column_index,
       coalesce(c.name, c.key) AS column_name, c.type AS column_type, c.comment AS column_comment
FROM (SELECT project, unique_id, name, unnest(columns) AS c FROM catalog_nodes)"""
_LINEAGE = """lineage_ AS (
  SELECT project, 'lineage' AS kind, from_id, NULL::VARCHAR AS from_column, unique_id AS to_id,
         NULL::VARCHAR AS to_column
  FROM (SELECT project, unique_id, unnest(depends_on) AS from_id FROM manifest_nodes
        WHERE resource_type IN ('model', 'snapshot', 'seed')))"""
_REF = "CASE WHEN json_valid(refs[1]) THEN coalesce(json_extract_string(refs[1], '$.name'), " \
       "json_extract_string(refs[1], '$[0]')) END"
_FK = f"""fk_tests_ AS (
  SELECT project, attached_node, column_name, test_field, len(coalesce(refs, [])) > 0 AS has_refs,
         CASE WHEN len(coalesce(refs, [])) > 0 THEN {_REF} END AS ref_name,
         sources[1][1] AS src_name, sources[1][2] AS src_table
  FROM manifest_nodes WHERE test_name = 'relationships'),
fk_models_ AS (SELECT project, name, min(unique_id) AS uid FROM manifest_nodes WHERE resource_type = 'model'
               GROUP BY project, name),
fk_sources_ AS (SELECT project, source_name, name, min(unique_id) AS uid FROM manifest_nodes
                WHERE resource_type = 'source' GROUP BY project, source_name, name),
fk_ AS (
  SELECT t.project, 'foreign_key' AS kind, t.attached_node AS from_id, t.column_name AS from_column,
         CASE WHEN t.has_refs THEN m.uid ELSE s.uid END AS to_id, t.test_field AS to_column
  FROM fk_tests_ t
  LEFT JOIN fk_models_ m ON m.project = t.project AND m.name = t.ref_name
  LEFT JOIN fk_sources_ s ON s.project = t.project AND s.source_name = t.src_name AND s.name = t.src_table
  WHERE CASE WHEN t.has_refs THEN m.uid ELSE s.uid END IS NOT NULL)"""
LINEAGE_EDGES_SQL = f"WITH {_LINEAGE} SELECT * FROM lineage_"
FOREIGN_KEY_EDGES_SQL = f"WITH {_FK} SELECT * FROM fk_"
GRAPH_SUMMARY_SQL = f"""WITH {_LINEAGE}, {_FK}
SELECT project, 'node' AS item, origin AS kind, count(*) AS count FROM catalog_nodes GROUP BY project, origin
UNION ALL
SELECT project, 'edge', kind, count(*) FROM (SELECT * FROM lineage_ UNION ALL SELECT * FROM fk_)
GROUP BY project, kind"""
_GRAPH = """g_nodes_ AS (SELECT * FROM manifest_nodes WHERE resource_type IN ('model', 'seed', 'snapshot', 'source')),
g_pairs_ AS (SELECT DISTINCT project, to_id, to_name, from_id
             FROM (SELECT project, unique_id AS to_id, name AS to_name, unnest(depends_on) AS from_id FROM g_nodes_)),
g_edges_ AS (
  SELECT p.project, p.from_id, n.name AS from_name, p.to_id, p.to_name
  FROM g_pairs_ p JOIN g_nodes_ n ON n.project = p.project AND n.unique_id = p.from_id)"""
MODEL_GRAPH_EDGES_SQL = f"WITH {_GRAPH} SELECT * FROM g_edges_"
TOP_HUBS_SQL = f"""WITH {_GRAPH},
deg_ AS (SELECT project, unique_id, count(*) AS degree
         FROM (SELECT project, from_id AS unique_id FROM g_edges_ UNION ALL SELECT project, to_id FROM g_edges_)
         GROUP BY project, unique_id),
ranked_ AS (SELECT *, CAST(row_number() OVER (PARTITION BY project ORDER BY degree DESC, unique_id) AS INTEGER) AS rank
            FROM deg_)
SELECT r.project, r.rank, r.unique_id, n.name, r.degree
FROM ranked_ r LEFT JOIN g_nodes_ n ON n.project = r.project AND n.unique_id = r.unique_id
WHERE r.rank <= 10"""
TABLE_NETWORK_CONTRACT_SQL = f"""WITH RECURSIVE {_LINEAGE}, {_FK},
kept_ AS (SELECT DISTINCT project, unique_id FROM catalog_nodes WHERE origin = 'source' OR type = 'BASE TABLE'),
e_ AS (SELECT DISTINCT project, from_id, to_id FROM lineage_),
walk_(project, origin, node) AS (
  SELECT e.project, e.from_id, e.to_id FROM e_ e JOIN kept_ k ON k.project = e.project AND k.unique_id = e.from_id
  UNION
  SELECT w.project, w.origin, e.to_id FROM walk_ w JOIN e_ e ON e.project = w.project AND e.from_id = w.node
  WHERE NOT EXISTS (SELECT 1 FROM kept_ k WHERE k.project = w.project AND k.unique_id = w.node))
SELECT DISTINCT w.project, 'lineage' AS kind, w.origin AS from_id, w.node AS to_id,
       NULL::VARCHAR AS from_column, NULL::VARCHAR AS to_column
FROM walk_ w JOIN kept_ k ON k.project = w.project AND k.unique_id = w.node
WHERE w.origin <> w.node
UNION ALL
SELECT DISTINCT f.project, 'foreign_key', f.from_id, f.to_id, f.from_column, f.to_column
FROM fk_ f
WHERE f.from_id <> f.to_id
  AND EXISTS (SELECT 1 FROM kept_ k WHERE k.project = f.project AND k.unique_id = f.from_id)
  AND EXISTS (SELECT 1 FROM kept_ k WHERE k.project = f.project AND k.unique_id = f.to_id)"""
LINEAGE_CLOSURE_SQL = f"WITH {_GRAPH} SELECT project, from_id, to_id FROM g_edges_"
SOURCE_CLOSURE_SQL = f"""WITH RECURSIVE {_GRAPH},
reach_(project, node) AS (
  SELECT project, unique_id FROM g_nodes_ WHERE resource_type = 'source'
  UNION
  SELECT r.project, e.to_id FROM reach_ r JOIN g_edges_ e ON e.project = r.project AND e.from_id = r.node)
SELECT e.project, e.from_id, e.to_id FROM g_edges_ e
WHERE EXISTS (SELECT 1 FROM reach_ r WHERE r.project = e.project AND r.node = e.from_id)
  AND EXISTS (SELECT 1 FROM reach_ r WHERE r.project = e.project AND r.node = e.to_id)"""
_BODY = r"""opened_ AS (
  SELECT *, regexp_extract(compiled_sql, '(?is)^(.*?)\bas\b', 1) AS before_as,
         regexp_extract(compiled_sql, '(?is)^(.*?)\bselect\b', 1) AS before_select
  FROM manifest_nodes WHERE resource_type = 'model' AND compiled_sql IS NOT NULL),
bodies_ AS (
  SELECT project, unique_id, name,
         regexp_replace(regexp_replace(
           CASE WHEN regexp_matches(before_as, '(?i)^\s*create(\s+or\s+replace)?\s+table\b') THEN substr(compiled_sql, length(before_as) + 3)
                WHEN regexp_matches(before_select, '(?i)^\s*insert\s+into\s+[\w.]+\s*(\([^)]*\))?\s*$')
                THEN substr(compiled_sql, length(before_select) + 1) ELSE compiled_sql END,
           '^\s+|\s+$', '', 'g'), '(?i)\bspark_catalog\.', '', 'g') AS body
  FROM opened_)"""
MODEL_SQL_NORMALIZE_SQL = f"WITH {_BODY} SELECT * FROM bodies_"
SQL_REFERENCE_EDGES_SQL = rf"""WITH {_BODY},
refs_ AS (SELECT DISTINCT project, name AS to_name, lower(part) AS key
          FROM (SELECT project, name, unnest(string_split(chain, '.')) AS part
                FROM (SELECT project, name, unnest(regexp_extract_all(body, '(?i)\b(?:from|join)\s+(\w+(?:\.\w+)*)', 1))
                      AS chain FROM bodies_))),
names_ AS (SELECT DISTINCT project, name AS from_name, lower(name) AS key FROM bodies_)
SELECT DISTINCT r.project, n.from_name, r.to_name
FROM refs_ r JOIN names_ n ON n.project = r.project AND n.key = r.key
WHERE n.from_name <> r.to_name"""
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _tokens_sql(col: str) -> str:
    trimmed = _TRIM.format(x="t")
    return (f"list_filter(list_transform(string_split(coalesce({col}, ''), ','), lambda t: {trimmed}), "
            f"lambda t: t <> '' AND upper(t) <> 'N/A')")


def _blank_sql(col: str) -> str:
    return f"nullif({_TRIM.format(x=col)}, '')"


_STAGED = f"""filled_ AS (
  SELECT *, last_value(entity IGNORE NULLS) OVER (PARTITION BY file, sheet ORDER BY row_no
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entity_f
  FROM dependency_sheet),
rows_ AS (
  SELECT {_blank_sql('entity_f')} AS entity, {_blank_sql('model')} AS model, {_blank_sql('trigger_name')} AS trig,
         {_tokens_sql('dependency_list')} AS deps, {_tokens_sql('lookup_list')} AS lookups
  FROM filled_ WHERE model IS NOT NULL),
edges_ AS (
  SELECT 'entity' AS src_stage, entity AS src, 'model' AS dst_stage, model AS dst FROM rows_
  UNION ALL SELECT 'model', model, 'trigger', trig FROM rows_
  UNION ALL SELECT 'trigger', trig, 'dependency', unnest(deps) FROM rows_
  UNION ALL SELECT 'dependency', d, 'lookup', unnest(lookups)
            FROM (SELECT unnest(deps) AS d, lookups FROM rows_)
  UNION ALL SELECT 'trigger', trig, 'lookup', unnest(lookups) FROM rows_ WHERE len(deps) = 0),
weighted_ AS (SELECT src_stage, src, dst_stage, dst, count(*) AS weight FROM edges_
              WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL)"""
RELATIONSHIP_FLOW_GRAPH_SQL = f"WITH {_STAGED} SELECT * FROM weighted_"
STAGE_NODE_COUNTS_SQL = f"""WITH {_STAGED},
names_ AS (SELECT src_stage AS stage, src AS name FROM weighted_ UNION ALL SELECT dst_stage, dst FROM weighted_),
stages_ AS (SELECT * FROM (VALUES ('entity'), ('model'), ('trigger'), ('dependency'), ('lookup')) t(stage))
SELECT s.stage, count(DISTINCT n.name) AS nodes, (SELECT coalesce(sum(weight), 0) FROM weighted_) AS edges_total
FROM stages_ s LEFT JOIN names_ n ON n.stage = s.stage GROUP BY s.stage"""


def _flat_tokens_sql(col: str) -> str:
    """A cell's tokens for flattening, or a single NULL for a blank, 'N/A' or token-less cell."""
    text = _TRIM.format(x=col)
    pieces = f"list_filter(list_transform(string_split({text}, ','), lambda t: {_TRIM.format(x='t')}), lambda t: t <> '')"
    return (f"CASE WHEN {col} IS NULL OR {text} = '' OR upper({text}) = 'N/A' OR len({pieces}) = 0 "
            f"THEN [NULL::VARCHAR] ELSE {pieces} END")


def _clean_sql(col: str) -> str:
    t = _TRIM.format(x=col)
    return f"CASE WHEN {t} IN ('', 'N/A', 'n/a') THEN NULL ELSE {t} END"


_SHEET_DATA = ["entity", "model", "trigger_name", "trigger_lookback", "dependency_list", "dependency_lookback",
               "lookup_list", "reference_lookup", "status"]
SHEET_FLATTEN_CTE = f"""filled_f AS (
  SELECT file, sheet, row_no,
         last_value(entity IGNORE NULLS) OVER w AS entity, model, trigger_name, trigger_lookback, dependency_list,
         dependency_lookback, lookup_list, reference_lookup, last_value(status IGNORE NULLS) OVER w AS status
  FROM dependency_sheet
  WINDOW w AS (PARTITION BY file, sheet ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
kept_f AS (SELECT * FROM filled_f WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in _SHEET_DATA)})),
exploded_f AS (
  SELECT k.*, d.tok AS dep_tok, d.pos - 1 AS dependency_list_no, l.tok AS lookup_tok, l.pos - 1 AS lookup_list_no
  FROM kept_f k,
       unnest({_flat_tokens_sql('k.dependency_list')}) WITH ORDINALITY AS d(tok, pos),
       unnest({_flat_tokens_sql('k.lookup_list')}) WITH ORDINALITY AS l(tok, pos)),
flat_ AS (
  SELECT {_clean_sql('file')} AS file, {_clean_sql('sheet')} AS sheet, row_no,
         {_clean_sql('entity')} AS entity, {_clean_sql('model')} AS model, {_clean_sql('trigger_name')} AS trigger_name,
         {_clean_sql('trigger_lookback')} AS trigger_lookback, {_clean_sql('dep_tok')} AS dependency_list,
         {_clean_sql('dependency_lookback')} AS dependency_lookback, {_clean_sql('lookup_tok')} AS lookup_list,
         {_clean_sql('reference_lookup')} AS reference_lookup, {_clean_sql('status')} AS status,
         CAST(dependency_list_no AS INTEGER) AS dependency_list_no, CAST(lookup_list_no AS INTEGER) AS lookup_list_no
  FROM exploded_f)"""
SHEET_FLATTEN_EXPORT_SQL = f"WITH {SHEET_FLATTEN_CTE} SELECT * FROM flat_"
