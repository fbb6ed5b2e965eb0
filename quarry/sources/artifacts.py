"""Build artifacts (catalogs and manifests) read from JSON files into flat node tables.

Each artifact is one JSON object per file whose nodes are maps keyed by node
id. Files are read with a declared schema (``multiLine``), tagged with the
project they belong to (the name of the folder holding the file), and the maps
are exploded into one row per node, in the shapes of ``catalog_nodes`` and
``manifest_nodes``. Many projects are read by one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _s(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_CATALOG_NODE = _s(
    ("metadata", _s(("type", S), ("database", S), ("schema", S), ("name", S), ("comment", S), ("owner", S))),
    ("stats", _s(("row_count", _s(("value", L))))),
    ("columns", T.MapType(S, _s(("name", S), ("type", S), ("index", I), ("comment", S)))),
)
CATALOG_JSON = _s(("nodes", T.MapType(S, _CATALOG_NODE)), ("sources", T.MapType(S, _CATALOG_NODE)))

_MANIFEST_NODE = _s(
    ("resource_type", S), ("name", S), ("schema", S), ("package_name", S),
    ("depends_on", _s(("nodes", T.ArrayType(S)))),
    ("config", _s(("materialized", S))),
    ("attached_node", S), ("column_name", S),
    ("test_metadata", _s(("name", S), ("kwargs", _s(("column_name", S), ("field", S))))),
    # Each ref is kept as its raw JSON text: an object {"name": ...} or a list ["..."].
    ("refs", T.ArrayType(S)),
    ("sources", T.ArrayType(T.ArrayType(S))),
    ("compiled_code", S), ("compiled_sql", S),
)
_MANIFEST_SOURCE = _s(("resource_type", S), ("source_name", S), ("name", S), ("schema", S), ("package_name", S))
MANIFEST_JSON = _s(("nodes", T.MapType(S, _MANIFEST_NODE)), ("sources", T.MapType(S, _MANIFEST_SOURCE)))


def _project(path_col: str = "_path") -> F.Column:
    return F.regexp_extract(F.col(path_col), r"([^/]+)/[^/]+$", 1)


def read_artifacts(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read every ``kind`` ('catalog' or 'manifest') JSON file under ``path``, tagged by file."""
    schema = {"catalog": CATALOG_JSON, "manifest": MANIFEST_JSON}[kind]
    return (
        spark.read.option("multiLine", True).option("recursiveFileLookup", True).schema(schema).json(path)
        .select("*", F.col("_metadata.file_path").alias("_path"))
    )


def catalog_nodes(artifacts: DataFrame) -> DataFrame:
    """One row per catalogued node or source, in the ``catalog_nodes`` shape."""

    def flat(map_col: str, origin: str) -> DataFrame:
        rows = artifacts.select(_project().alias("project"), F.explode(map_col).alias("unique_id", "n"))
        cols = F.transform(
            F.map_entries(F.col("n.columns")),
            lambda e: F.struct(
                e["key"].alias("key"), e["value"]["name"].alias("name"), e["value"]["type"].alias("type"),
                e["value"]["index"].alias("index"), e["value"]["comment"].alias("comment"),
            ),
        )
        return rows.select(
            "project", "unique_id", F.lit(origin).alias("origin"),
            F.col("n.metadata.type").alias("type"), F.col("n.metadata.database").alias("database"),
            F.col("n.metadata.schema").alias("schema"), F.col("n.metadata.name").alias("name"),
            F.col("n.metadata.owner").alias("owner"), F.col("n.metadata.comment").alias("comment"),
            F.col("n.stats.row_count.value").alias("row_count"),
            F.coalesce(cols, F.array()).alias("columns"),
        )

    return flat("nodes", "node").unionByName(flat("sources", "source"))


def manifest_nodes(artifacts: DataFrame) -> DataFrame:
    """One row per manifest node or source, in the ``manifest_nodes`` shape."""
    nodes = artifacts.select(_project().alias("project"), F.explode("nodes").alias("unique_id", "n")).select(
        "project", "unique_id",
        F.col("n.resource_type").alias("resource_type"), F.col("n.name").alias("name"),
        F.col("n.schema").alias("schema"), F.col("n.package_name").alias("package_name"),
        F.coalesce(F.col("n.depends_on.nodes"), F.array().cast("array<string>")).alias("depends_on"),
        F.col("n.config.materialized").alias("materialized"),
        F.col("n.attached_node").alias("attached_node"),
        F.coalesce(F.col("n.column_name"), F.col("n.test_metadata.kwargs.column_name")).alias("column_name"),
        F.col("n.test_metadata.name").alias("test_name"),
        F.col("n.test_metadata.kwargs.field").alias("test_field"),
        F.col("n.refs").alias("refs"), F.col("n.sources").alias("sources"),
        F.lit(None).cast("string").alias("source_name"),
        F.coalesce(F.col("n.compiled_code"), F.col("n.compiled_sql")).alias("compiled_sql"),
    )
    sources = artifacts.select(_project().alias("project"), F.explode("sources").alias("unique_id", "n")).select(
        "project", "unique_id",
        F.coalesce(F.col("n.resource_type"), F.lit("source")).alias("resource_type"),
        F.col("n.name").alias("name"), F.col("n.schema").alias("schema"),
        F.col("n.package_name").alias("package_name"),
        F.array().cast("array<string>").alias("depends_on"),
        *[F.lit(None).cast("string").alias(c) for c in ("materialized", "attached_node", "column_name",
                                                         "test_name", "test_field")],
        F.lit(None).cast("array<string>").alias("refs"),
        F.lit(None).cast("array<array<string>>").alias("sources"),
        F.col("n.source_name").alias("source_name"),
        F.lit(None).cast("string").alias("compiled_sql"),
    )
    return nodes.unionByName(sources)
