"""Sources and sinks: artifacts, workbooks, CSV and NDJSON round trips, versioned tables."""

from __future__ import annotations

import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from row_comparison import rows_of_spark
from quarry.operators import lineage as G
from quarry.plans import runlog as RP
from quarry.sources import artifacts, versioned, workbooks
from quarry.sources.schemas import RUN_RECORDS
from quarry.sources.sinks import read_csv, write_csv, write_ndjson


def test_artifacts_flatten_catalog_and_manifest(spark, workdir):
    # Made-up build artifacts for the test.
    catalog = {"nodes": {"model.p.orders": {
        "metadata": {"type": "BASE TABLE", "schema": "s", "name": "orders", "owner": "o"},
        "stats": {"row_count": {"value": 7}},
        "columns": {"ID": {"name": "id", "type": "int", "index": 1}, "AMT": {"type": "double", "index": 2}}}},
        "sources": {"source.p.raw.orders": {"metadata": {"type": "BASE TABLE", "name": "orders"}, "columns": {}}}}
    manifest = {"nodes": {
        "model.p.orders": {"resource_type": "model", "name": "orders", "package_name": "p",
                           "depends_on": {"nodes": ["source.p.raw.orders"]}, "config": {"materialized": "table"}},
        "test.p.rel": {"resource_type": "test", "name": "rel", "attached_node": "model.p.orders",
                       "column_name": "id", "test_metadata": {"name": "relationships", "kwargs": {"field": "id"}},
                       "refs": [{"name": "orders"}], "sources": []}},
        "sources": {"source.p.raw.orders": {"source_name": "raw", "name": "orders", "package_name": "p"}}}
    os.makedirs(f"{workdir}/proj_a")
    with open(f"{workdir}/proj_a/catalog.json", "w") as fh:
        json.dump(catalog, fh, indent=2)
    with open(f"{workdir}/proj_a/manifest.json", "w") as fh:
        json.dump(manifest, fh, indent=2)
    cat = artifacts.catalog_nodes(artifacts.read_artifacts(spark, f"{workdir}/proj_a/catalog.json", "catalog"))
    man = artifacts.manifest_nodes(artifacts.read_artifacts(spark, f"{workdir}/proj_a/manifest.json", "manifest"))
    ents = {r["unique_id"]: r for r in G.catalog_entities(cat).collect()}
    assert ents["model.p.orders"]["column_count"] == 2 and ents["model.p.orders"]["project"] == "proj_a"
    cols = [(r["column_index"], r["column_name"]) for r in G.catalog_columns(cat).collect()]
    assert (2, "AMT") in cols and (1, "id") in cols
    assert [(r["from_id"], r["to_id"]) for r in G.lineage_edges(man).collect()] == [
        ("source.p.raw.orders", "model.p.orders")]
    assert [r["to_id"] for r in G.foreign_key_edges(man).collect()] == ["model.p.orders"]


def _sheet_xml(rows):
    cells = []
    for r, values in rows:
        cs = "".join(f'<c r="{col}{r}" t="inlineStr"><is><t>{v}</t></is></c>' for col, v in values)
        cells.append(f'<row r="{r}">{cs}</row>')
    return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            + "".join(cells) + "</sheetData></worksheet>")


def test_workbooks_keep_order_sparse_cells_and_spacer_rows(spark, workdir):
    # A made-up workbook for the test, with shared and inline strings.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="Deps" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>Entity</t></si><si><r><t>Model </t></r><r><t>View</t></r></si></sst>')
        sheet = _sheet_xml([(2, [("A", "orders"), ("B", "m1")]), (3, [("B", "m2")]), (5, [("B", "m3")])])
        sheet = sheet.replace("<sheetData>", '<sheetData><row r="1"><c r="A1" t="s"><v>0</v></c>'
                                             '<c r="B1" t="s"><v>1</v></c></row>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    os.makedirs(f"{workdir}/books")
    with open(f"{workdir}/books/a.xlsx", "wb") as fh:
        fh.write(buf.getvalue())
    rows = workbooks.read_workbooks(spark, f"{workdir}/books", sheet="Deps")
    flat = workbooks.sheet_columns(rows, ["Entity", "Model View"]).orderBy("row_no").collect()
    assert [(r["row_no"], r["entity"], r["model_view"]) for r in flat] == [
        (1, "orders", "m1"), (2, None, "m2"), (3, None, None), (4, None, "m3")]


def test_run_records_csv_round_trip(spark, small_dir, workdir):
    recs = RP.records(spark, small_dir)
    write_csv(recs, f"{workdir}/csv")
    back = read_csv(spark, f"{workdir}/csv", RUN_RECORDS)
    assert rows_of_spark(back) == rows_of_spark(recs)


def test_ndjson_writes_explicit_nulls(spark, workdir):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    write_ndjson(df, f"{workdir}/json")
    parts = sorted(f for f in os.listdir(f"{workdir}/json") if f.endswith(".json"))
    text = "".join(open(os.path.join(f"{workdir}/json", f)).read() for f in parts)
    assert json.loads(text.strip()) == {"a": 1, "b": None}


def test_versioned_table_publishes_last(spark, workdir):
    root = f"{workdir}/t"
    assert versioned.read_version(spark, root, "a int") is None
    versioned.write_version(spark.range(3).select(F.col("id").cast("int").alias("a")), root)
    versioned.write_version(spark.range(5).select(F.col("id").cast("int").alias("a")), root)
    assert versioned.read_version(spark, root, "a int").count() == 5
    assert versioned.read_version(spark, root, "a int", version=1).count() == 3
