"""Lineage and dependency graphs from build catalogs and manifests of many projects.

Graphs are node and edge DataFrames keyed by ``project``, so one job handles
any number of projects. Reachability is computed by frontier loops: each round
is one join of the frontier with the edges, an anti-join with what was already
visited, and a write of what is new, which cuts the plan's lineage. A round carries only
(origin, frontier node) pairs, never whole paths, and the loop ends when the
frontier is empty, so cycles terminate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path

EDGE_COLUMNS = ["project", "kind", "from_id", "from_column", "to_id", "to_column"]
LINEAGE_PARENT_TYPES = ("model", "snapshot", "seed")
GRAPH_NODE_TYPES = ("model", "seed", "snapshot", "source")


class Rounds:
    """What a graph loop has found so far, in the shared checkpoint folder. Each round writes only its new rows."""

    def __init__(self, first: DataFrame) -> None:
        self.spark, self.schema, self.count = first.sparkSession, first.schema, 0
        self.path = scratch_path(self.spark, "graph_rounds")
        self.latest = self.add(first)

    def add(self, rows: DataFrame) -> DataFrame:
        """Write the rows of one round and return them."""
        path = f"{self.path}/round={self.count}"
        rows.write.parquet(path)
        self.count += 1
        self.latest = self.spark.read.schema(self.schema).parquet(path)
        return self.latest

    def all(self) -> DataFrame:
        """The rows of all rounds."""
        return self.spark.read.schema(self.schema).parquet(self.path).select(self.schema.names)


def catalog_entities(catalog: DataFrame) -> DataFrame:
    """One row per catalogued relation with its kind, metadata, row count and column count."""
    return catalog.select(
        "project", "unique_id",
        F.col("origin").alias("kind"),
        "type", "database", "schema", "name", "owner",
        "row_count",
        F.size(F.coalesce(F.col("columns"), F.array())).cast("int").alias("column_count"),
        "comment",
    )


def catalog_columns(catalog: DataFrame) -> DataFrame:
    """One row per catalogued column; its name falls back to the column key; in column order."""
    cols = catalog.select("project", F.col("unique_id").alias("entity_unique_id"),
                          F.col("name").alias("entity_name"), F.explode("columns").alias("c"))
    return cols.select(
        "project", "entity_unique_id", "entity_name",
        F.col("c.index").alias("column_index"),
        F.coalesce(F.col("c.name"), F.col("c.key")).alias("column_name"),
        F.col("c.type").alias("column_type"),
        F.col("c.comment").alias("column_comment"),
    ).orderBy("project", "entity_unique_id", F.col("column_index").asc_nulls_last())


def lineage_edges(manifest: DataFrame) -> DataFrame:
    """Parent-to-child edges of models, snapshots and seeds; repeated and unknown parents kept."""
    nodes = manifest.filter(F.col("resource_type").isin(*LINEAGE_PARENT_TYPES))
    return nodes.select("project", F.col("unique_id").alias("to_id"),
                        F.explode("depends_on").alias("from_id")).select(
        "project", F.lit("lineage").alias("kind"), "from_id",
        F.lit(None).cast("string").alias("from_column"), "to_id",
        F.lit(None).cast("string").alias("to_column"),
    )


def _first_ref_name(refs: Column) -> Column:
    """Model name of a test's first ref: the 'name' of a JSON object or the first item of a JSON list."""
    first = F.get(refs, 0)
    return F.coalesce(F.get_json_object(first, "$.name"), F.get_json_object(first, "$[0]"))


def foreign_key_edges(manifest: DataFrame) -> DataFrame:
    """Edges of relationships tests, from the tested model and column to the referenced node.

    With refs, the first ref names a model of the same project (several: the
    smallest unique id), even if it is the tested model itself. Without refs,
    the first source (source name, table) names a source node. Tests whose
    target does not resolve are dropped.
    """
    has_refs = F.size(F.coalesce(F.col("refs"), F.array())) > 0
    tests = manifest.filter(F.col("test_name") == "relationships").select(
        "project", "attached_node", "column_name", "test_field",
        has_refs.alias("has_refs"),
        F.when(has_refs, _first_ref_name(F.col("refs"))).alias("ref_name"),
        F.get(F.get(F.col("sources"), 0), 0).alias("src_name"),
        F.get(F.get(F.col("sources"), 0), 1).alias("src_table"),
    )
    models = (
        manifest.filter(F.col("resource_type") == "model")
        .groupBy("project", F.col("name").alias("ref_name"))
        .agg(F.min("unique_id").alias("model_target"))
    )
    sources = (
        manifest.filter(F.col("resource_type") == "source")
        .groupBy("project", F.col("source_name").alias("src_name"), F.col("name").alias("src_table"))
        .agg(F.min("unique_id").alias("source_target"))
    )
    resolved = (
        tests.join(models, ["project", "ref_name"], "left")
        .join(sources, ["project", "src_name", "src_table"], "left")
        .withColumn("target", F.when(F.col("has_refs"), F.col("model_target")).otherwise(F.col("source_target")))
    )
    return resolved.filter(F.col("target").isNotNull()).select(
        "project", F.lit("foreign_key").alias("kind"),
        F.col("attached_node").alias("from_id"), F.col("column_name").alias("from_column"),
        F.col("target").alias("to_id"), F.col("test_field").alias("to_column"),
    )


def relationships(manifest: DataFrame) -> DataFrame:
    """Lineage and foreign-key edges together."""
    return lineage_edges(manifest).unionByName(foreign_key_edges(manifest))


def graph_summary(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Node counts by entity kind and edge counts by edge kind, per project."""
    nodes = entities.groupBy("project", F.col("kind")).agg(F.count(F.lit(1)).alias("count")).select(
        "project", F.lit("node").alias("item"), "kind", "count")
    links = edges.groupBy("project", "kind").agg(F.count(F.lit(1)).alias("count")).select(
        "project", F.lit("edge").alias("item"), "kind", "count")
    return nodes.unionByName(links)


def model_nodes(manifest: DataFrame, package: str | None = None, include_sources: bool = True) -> DataFrame:
    """Models, seeds, snapshots and (optionally) sources, optionally of one package."""
    kinds = GRAPH_NODE_TYPES if include_sources else tuple(k for k in GRAPH_NODE_TYPES if k != "source")
    out = manifest.filter(F.col("resource_type").isin(*kinds))
    if package is not None:
        out = out.filter(F.col("package_name") == package)
    return out.select("project", "unique_id", "name", "resource_type", "package_name", "depends_on")


def model_edges(nodes: DataFrame) -> DataFrame:
    """Distinct (parent, child) edges between graph nodes, with both names."""
    ids = nodes.select("project", F.col("unique_id").alias("from_id"), F.col("name").alias("from_name"))
    pairs = nodes.select("project", F.col("unique_id").alias("to_id"), F.col("name").alias("to_name"),
                         F.explode("depends_on").alias("from_id")).distinct()
    return pairs.join(ids, ["project", "from_id"]).select("project", "from_id", "from_name", "to_id", "to_name")


def top_hubs(edges: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    """Per project, the ``k`` nodes with the highest in- plus out-degree; ties by unique id."""
    ends = edges.select("project", F.explode(F.array("from_id", "to_id")).alias("unique_id"))
    degree = ends.groupBy("project", "unique_id").agg(F.count(F.lit(1)).alias("degree"))
    w = Window.partitionBy("project").orderBy(F.col("degree").desc(), F.col("unique_id").asc())
    names = nodes.select("project", "unique_id", "name")
    return (
        degree.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .join(names, ["project", "unique_id"], "left")
        .select("project", "rank", "unique_id", "name", "degree")
    )


def contract_to_kept(edges: DataFrame, kept: DataFrame) -> DataFrame:
    """Links between kept nodes joined by a lineage path through non-kept nodes only.

    ``edges`` has (project, from_id, to_id); ``kept`` has (project, unique_id).
    Returns distinct (project, from_id, to_id) links, without self-loops.
    """
    e = edges.select("project", "from_id", "to_id").distinct()
    kept_ids = kept.select("project", F.col("unique_id").alias("node")).distinct().withColumn("_kept", F.lit(True))
    start = e.join(kept_ids.withColumnRenamed("node", "from_id").drop("_kept"), ["project", "from_id"], "left_semi")
    first = start.select("project", F.col("from_id").alias("origin"), F.col("to_id").alias("node")).distinct()
    rounds = Rounds(first.join(kept_ids, ["project", "node"], "left").select("project", "origin", "node", "_kept"))
    while not rounds.latest.isEmpty():
        step = (
            rounds.latest.filter(F.col("_kept").isNull())
            .join(e.withColumnRenamed("from_id", "node"), ["project", "node"])
            .select("project", "origin", F.col("to_id").alias("node"))
            .distinct()
            .join(rounds.all(), ["project", "origin", "node"], "left_anti")
        )
        rounds.add(step.join(kept_ids, ["project", "node"], "left").select("project", "origin", "node", "_kept"))
    return rounds.all().filter(F.col("_kept") & (F.col("origin") != F.col("node"))).select(
        "project", F.col("origin").alias("from_id"), F.col("node").alias("to_id"))


def contract_views(entities: DataFrame, lineage: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """The lineage graph contracted to sources and base tables, plus foreign keys between kept nodes."""
    kept = entities.filter((F.col("kind") == "source") | (F.col("type") == "BASE TABLE")).select(
        "project", "unique_id")
    links = contract_to_kept(lineage, kept).select(
        "project", F.lit("lineage").alias("kind"), "from_id", "to_id",
        F.lit(None).cast("string").alias("from_column"), F.lit(None).cast("string").alias("to_column"),
    )
    k_from = kept.withColumnRenamed("unique_id", "from_id")
    k_to = kept.withColumnRenamed("unique_id", "to_id")
    fks = (
        foreign_keys.join(k_from, ["project", "from_id"], "left_semi")
        .join(k_to, ["project", "to_id"], "left_semi")
        .filter(F.col("from_id") != F.col("to_id"))
        .select("project", F.lit("foreign_key").alias("kind"), "from_id", "to_id", "from_column", "to_column")
        .distinct()
    )
    return links.unionByName(fks)


def closure(edges: DataFrame, seeds: DataFrame, direction: str = "down") -> DataFrame:
    """The seeds and every node reachable from them along (down) or against (up) the edges.

    ``edges`` has (project, from_id, to_id); ``seeds`` has (project, node).
    """
    if direction not in ("down", "up"):
        raise ValueError("direction must be 'down' or 'up'")
    src, dst = ("from_id", "to_id") if direction == "down" else ("to_id", "from_id")
    step_edges = edges.select("project", F.col(src).alias("node"), F.col(dst).alias("next")).distinct()
    rounds = Rounds(seeds.select("project", "node").distinct())
    while not rounds.latest.isEmpty():
        found = rounds.latest.join(step_edges, ["project", "node"]).select("project", F.col("next").alias("node")).distinct()
        rounds.add(found.join(rounds.all(), ["project", "node"], "left_anti"))
    return rounds.all()


def reachable_edges(edges: DataFrame, seeds: DataFrame | None, direction: str = "down") -> DataFrame:
    """Edges inside the closure of the seeds (all edges when there are no seeds)."""
    if seeds is None:
        return edges
    reach = closure(edges, seeds, direction)
    end = "from_id" if direction == "down" else "to_id"
    other = "to_id" if direction == "down" else "from_id"
    return (
        edges.join(reach.withColumnRenamed("node", end), ["project", end], "left_semi")
        .join(reach.withColumnRenamed("node", other), ["project", other], "left_semi")
        .select(*edges.columns)
    )


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)


def _opening(sql: Column) -> Column:
    """Text up to a keyword in lower case, with single spaces."""
    return F.trim(F.regexp_replace(F.lower(sql), r"\s+", " "))


def strip_wrapper(sql: Column) -> Column:
    """The query inside a statement that creates a table from it or inserts it into one; other text only loses outer white space.

    A statement that creates a table ends with its first word "as", one that inserts with what stands before its first "select".
    """
    before_as, before_select = (F.split(sql, rf"(?i)\b{word}\b", 2)[0] for word in ("as", "select"))
    creates = _opening(before_as).rlike(r"^create (or replace )?table\b") & (F.length(before_as) < F.length(sql))
    inserts = _opening(before_select).rlike(r"^insert into [\w.]+ ?(\([^)]*\))?$") & (F.length(before_select) < F.length(sql))
    start = F.when(creates, F.length(before_as) + len("as")).when(inserts & ~_opening(sql).rlike(
        r"^create (or replace )?table\b"), F.length(before_select)).otherwise(0)
    return F.regexp_replace(F.substring(sql, start + 1, F.length(sql)), r"^\s+|\s+\z", "")


def strip_catalog(sql: Column, catalog: str = "spark_catalog") -> Column:
    """Remove every whole-word '<catalog>.' prefix, ignoring case."""
    return F.regexp_replace(sql, rf"(?i)\b{_regex_quote(catalog)}\.", "")


def normalize_model_sql(manifest: DataFrame, catalog: str = "spark_catalog") -> DataFrame:
    """Bare query bodies of the models' compiled SQL."""
    models = manifest.filter((F.col("resource_type") == "model") & F.col("compiled_sql").isNotNull())
    return models.select("project", "unique_id", "name",
                         strip_catalog(strip_wrapper(F.col("compiled_sql")), catalog).alias("body"))


# FROM or JOIN, white space, then a dotted name; every part of the name is a candidate model.
REFERENCE_PATTERN = r"(?iU)\b(?:from|join)\s+(\w+(?:\.\w+)*)"


def sql_reference_edges(bodies: DataFrame) -> DataFrame:
    """Edges from a model named after FROM or JOIN in a sibling's SQL body to that sibling.

    A sibling is named when its name (any case) is one part of the dotted name
    that follows the keyword; back-quoted names do not count. Self-references
    are left out.
    """
    refs = bodies.select(
        "project", F.col("name").alias("to_name"),
        F.explode(F.regexp_extract_all(F.col("body"), F.lit(REFERENCE_PATTERN), 1)).alias("chain"),
    ).select("project", "to_name", F.explode(F.split("chain", r"\.")).alias("part"))
    refs = refs.select("project", "to_name", F.lower("part").alias("key")).distinct()
    names = bodies.select("project", F.col("name").alias("from_name"), F.lower("name").alias("key")).distinct()
    return (
        refs.join(names, ["project", "key"])
        .filter(F.col("from_name") != F.col("to_name"))
        .select("project", "from_name", "to_name")
        .distinct()
    )


def er_document(entities: DataFrame, columns: DataFrame, edges: DataFrame) -> DataFrame:
    """One JSON document per project: entities with their ordered columns, and relationships.

    Each project's document is assembled by grouping that project's rows; the
    entity and relationship lists are sorted inside the aggregate.
    """
    col_struct = F.struct(
        F.col("column_index").alias("index"), F.col("column_name").alias("name"),
        F.col("column_type").alias("type"), F.col("column_comment").alias("comment"),
    )
    per_entity = columns.groupBy("project", F.col("entity_unique_id").alias("unique_id")).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("column_index").isNull().alias("_null_last"),
                                    F.col("column_index").alias("_i"), F.col("column_name").alias("_n"),
                                    col_struct.alias("c")))
        ).alias("_cols")
    ).select("project", "unique_id", F.transform("_cols", lambda x: x["c"]).alias("columns"))
    ent = entities.join(per_entity, ["project", "unique_id"], "left")
    ent_struct = F.struct(
        "unique_id", "kind", "type", "database", "schema", "name", "owner", "row_count", "column_count",
        "comment", F.coalesce(F.col("columns"), F.array().cast(per_entity.schema["columns"].dataType)).alias("columns"),
    )
    ents = ent.groupBy("project").agg(F.array_sort(F.collect_list(ent_struct)).alias("entities"))
    rel_struct = F.struct(
        F.col("kind"), F.col("from_id").alias("from"), F.col("to_id").alias("to"),
        F.col("from_column"), F.col("to_column"),
    )
    rels = edges.groupBy("project").agg(F.array_sort(F.collect_list(rel_struct)).alias("relationships"))
    doc = ents.join(rels, "project", "left").select(
        "project",
        F.to_json(F.struct(
            "entities",
            F.coalesce(F.col("relationships"), F.array().cast(rels.schema["relationships"].dataType))
            .alias("relationships"),
        ), {"ignoreNullFields": "false"}).alias("document"),
    )
    return doc
