"""Worksheets read from a folder of ``.xlsx``/``.xlsm`` workbooks, decoded on the executors.

A workbook is a zip of XML parts. Each file is one ``binaryFile`` row; a
``mapInPandas`` task opens it with the standard library, resolves the chosen
sheet, shared and inline strings and sparse cells, and emits one row per sheet
row below the header with explicit ``(file, sheet, row_no)``, so the sheet's
order survives the distributed read. Rows missing from the file between data
rows (blank spacer rows) are emitted empty, as a spreadsheet shows them.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sheets import snake_case

# XML namespaces of the Office Open XML spreadsheet format.
MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

ROW_SCHEMA = "file string, sheet string, row_no int, cells map<string,string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{MAIN_NS}}}t"))


def _sheet_target(z: zipfile.ZipFile, sheet) -> tuple[str, str] | None:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.findall(f"{{{MAIN_NS}}}sheets/{{{MAIN_NS}}}sheet")
    if isinstance(sheet, int):
        if sheet >= len(sheets):
            return None
        chosen = sheets[sheet]
    else:
        chosen = next((s for s in sheets if s.get("name") == sheet), None)
        if chosen is None:
            return None
    rid = chosen.get(f"{{{DOC_REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall(f"{{{PKG_REL_NS}}}Relationship") if r.get("Id") == rid)
    target = target.lstrip("/")
    return chosen.get("name"), target if target.startswith("xl/") else f"xl/{target}"


def decode_workbook(path: str, content: bytes, sheet=0) -> list[tuple]:
    """Rows of one sheet of one workbook: (file, sheet, row_no, {header: text})."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        found = _sheet_target(z, sheet)
        if found is None:
            return []
        name, part = found
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall(f"{{{MAIN_NS}}}si")]
        data = ET.fromstring(z.read(part))
    rows: dict[int, dict[int, str]] = {}
    for row in data.iter(f"{{{MAIN_NS}}}row"):
        r = int(row.get("r"))
        cells = {}
        for i, c in enumerate(row.findall(f"{{{MAIN_NS}}}c")):
            col = _column_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            v = c.find(f"{{{MAIN_NS}}}v")
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                is_el = c.find(f"{{{MAIN_NS}}}is")
                value = _text(is_el) if is_el is not None else None
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            if value is not None:
                cells[col] = value
        rows[r] = cells
    if not rows:
        return []
    header_row = min(rows)
    header = {col: text for col, text in rows[header_row].items() if text}
    out = []
    for r in range(header_row + 1, max(rows) + 1):
        cells = rows.get(r, {})
        out.append((path, name, r - header_row, {header[c]: cells.get(c) for c in header}))
    return out


def read_workbooks(spark: SparkSession, path: str, sheet=0) -> DataFrame:
    """One row per data row of the chosen sheet (name or 0-based index) of every workbook under ``path``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xls[xm]")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )

    def decode(batches):
        for pdf in batches:
            rows = []
            for p, content in zip(pdf["path"], pdf["content"]):
                rows.extend(decode_workbook(p, bytes(content), sheet))
            yield pd.DataFrame(rows, columns=["file", "sheet", "row_no", "cells"])

    return files.mapInPandas(decode, ROW_SCHEMA)


def sheet_columns(rows: DataFrame, headers: list[str]) -> DataFrame:
    """Flat columns for the given headers (matched ignoring case), named in snake case."""
    lowered = F.map_from_entries(F.transform(F.map_entries("cells"),
                                             lambda e: F.struct(F.lower(e["key"]), e["value"])))
    return rows.select("file", "sheet", "row_no",
                       *[F.try_element_at(lowered, F.lit(h.lower())).alias(snake_case(h)) for h in headers])
