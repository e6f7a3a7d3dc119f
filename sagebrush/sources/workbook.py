"""Reading the first sheet of ``.xlsx`` workbooks on the executors.

A workbook is a zip of XML parts.  The files are listed with Spark's
``binaryFile`` source and parsed in ``mapInPandas`` with the standard
library (``zipfile``, ``xml.etree``), one workbook at a time, so a folder of
many workbooks is read in parallel and no workbook passes through the
driver.  Only cell values are read: shared strings, inline strings, numbers
and booleans, each as the text written in the file.  Formulas, styles and
``.xls`` files are out of scope.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship them by value so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")

ROW_SCHEMA = "path string, row_no int, cells array<string>"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def first_sheet_rows(data: bytes) -> list[list[str | None]]:
    """Rows of the first sheet of an ``.xlsx`` file, as lists of cell text
    (``None`` for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = workbook.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS)
                      if r.get("Id") == rel_id)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(z.read(sheet_path))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            idx = _column_index(_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s":
                value = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _text(is_) if is_ is not None else None
            elif kind == "b":
                value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
            else:
                value = v.text if v is not None else None
            cells[idx] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out_path, out_row, out_cells = [], [], []
        for path, content in zip(batch["path"], batch["content"]):
            for i, cells in enumerate(first_sheet_rows(content)):
                out_path.append(path)
                out_row.append(i)
                out_cells.append(cells)
        yield pd.DataFrame({"path": out_path, "row_no": out_row, "cells": out_cells})


def read_first_sheets(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(path, row_no, cells)`` for every row of the first sheet of every
    workbook under ``paths`` (``row_no`` 0 is the sheet's first row)."""
    files = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return files.select("path", "content").mapInPandas(_parse, ROW_SCHEMA)


def sheet_table(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn first-sheet rows into a table: the first row names the columns,
    data rows are numbered from 1 per workbook.  Missing cells are null."""
    header = rows.where(F.col("row_no") == 0).select("path", F.col("cells").alias("_header"))
    data = rows.where(F.col("row_no") > 0).join(header, "path")
    names = list(columns) if columns else None
    if names is None:
        first = header.first()
        names = [n for n in first["_header"]] if first else []
    pick = [F.try_element_at(F.col("cells"), F.array_position(F.col("_header"), F.lit(n)).cast("int"))
            for n in names]
    found = [F.when(F.array_position(F.col("_header"), F.lit(n)) > 0, p).alias(n)
             for n, p in zip(names, pick)]
    return data.select("path", F.col("row_no").cast("int").alias("row_no"), *found)


def choose_workbook(names: Sequence[str], which: int = 0, contains: str = "Schema") -> str:
    """The ``which``-th workbook, by name, among ``.xlsx`` files whose name
    contains ``contains`` and does not start with ``~$`` (a lock file)."""
    candidates = sorted(n for n in names if contains in n and n.endswith(".xlsx")
                        and not n.startswith("~$"))
    if not candidates:
        raise FileNotFoundError(f"no workbook with {contains!r} in its name")
    return candidates[which]
