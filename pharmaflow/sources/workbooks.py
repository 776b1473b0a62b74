"""Spreadsheet workbooks (.xlsx) read into typed tables on the executors, columns found by header.

Each workbook is one ``binaryFile`` row with its compressed bytes; ``mapInPandas`` opens it with
``zipfile`` and reads a sheet's XML row by row, so a sheet is never held whole. The first row of a
sheet is its header. Formulas are not evaluated: the values stored in the file are read.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_RELATIONSHIP = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
# Characters that XML can't hold are stored as their code, such as _x000D_ for a carriage return.
_CODE = re.compile("_x([0-9A-Fa-f]{4})_")
# Day 0 of the dates that workbooks store as numbers.
_DAY_ZERO = "1899-12-30"
BATCH_ROWS = 20_000


class WorkbookError(ValueError):
    """A workbook lacks a sheet or a column."""


def header_key(name: str) -> str:
    """Headers are compared without case and surplus blanks."""
    return " ".join(name.split()).lower()


def _column(reference: str) -> int:
    n = 0
    for letter in reference.rstrip("0123456789"):
        n = n * 26 + ord(letter) - 64
    return n - 1


def _sheet_paths(z: zipfile.ZipFile) -> dict[str, str]:
    relations = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target").lstrip("/") for r in relations.iter(_RELATIONSHIP)}
    found = {s.get("name"): targets[s.get(_REL_ID)] for s in ET.fromstring(z.read("xl/workbook.xml")).iter(f"{_MAIN}sheet")}
    return {name: path if path.startswith("xl/") else f"xl/{path}" for name, path in found.items()}


def _items(xml: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` one after the other; each is dropped when the next is asked for."""
    above = []
    for event, element in ET.iterparse(xml, events=("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag == tag:
            yield element
            above[-1].remove(element)


def _text(element: ET.Element) -> str:
    """The text of a string item: its own or that of its formatted runs, without reading aids."""
    parts = [t.text or "" for path in (f"{_MAIN}t", f"{_MAIN}r/{_MAIN}t") for t in element.findall(path)]
    return _CODE.sub(lambda code: chr(int(code[1], 16)), "".join(parts))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    with z.open("xl/sharedStrings.xml") as xml:
        return [_text(item) for item in _items(xml, f"{_MAIN}si")]


def _value(cell: ET.Element, shared: list[str]) -> str | None:
    kind, value = cell.get("t"), cell.findtext(f"{_MAIN}v")
    if kind == "inlineStr":
        text = cell.find(f"{_MAIN}is")
        return None if text is None else _text(text)
    if value is None or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "true" if value == "1" else "false"
    return _CODE.sub(lambda code: chr(int(code[1], 16)), value) if kind == "str" else value


def _rows(z: zipfile.ZipFile, sheet_path: str, shared: list[str]) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Row number and values by column. Rows and cells without a reference follow the one before."""
    row_no = 0
    with z.open(sheet_path) as xml:
        for row in _items(xml, f"{_MAIN}row"):
            row_no, values, at = int(row.get("r", row_no + 1)), {}, -1
            for cell in row.iter(f"{_MAIN}c"):
                at = _column(cell.get("r")) if cell.get("r") else at + 1
                values[at] = _value(cell, shared)
            yield row_no, values


def _workbooks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")


def sheet_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per sheet of every workbook under ``path``: workbook, sheet and the texts of its first row."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    shared, found = _shared_strings(z), []
                    for name, sheet_path in _sheet_paths(z).items():
                        _, first = next(_rows(z, sheet_path, shared), (0, {}))
                        found.append((os.path.basename(file), name, [v for v in first.values() if v is not None]))
                yield pd.DataFrame(found, columns=["workbook", "sheet", "headers"])

    return _workbooks(spark, path).mapInPandas(read, "workbook string, sheet string, headers array<string>")


def check_sheets(spark: SparkSession, path: str, wanted: dict[str, list[str]]) -> None:
    """Fail unless every workbook has the sheets and headers of ``wanted``."""
    keys = F.transform("headers", lambda h: F.lower(F.trim(F.regexp_replace(h, r"\s+", " "))))
    books = sheet_headers(spark, path).groupBy("workbook").agg(
        F.map_from_entries(F.collect_list(F.struct("sheet", keys.alias("headers")))).alias("sheets"))
    missing = F.concat(*[F.array_except(F.array(*[F.lit(header_key(h)) for h in headers]), F.coalesce(
        F.try_element_at("sheets", F.lit(sheet)), F.array().cast("array<string>"))) for sheet, headers in wanted.items()])
    bad = books.select("workbook", missing.alias("missing")).where(F.size("missing") > 0).limit(20).collect()
    if bad:
        raise WorkbookError("missing columns: " + "; ".join(f"{r.workbook}: {', '.join(r.missing)}" for r in bad))


def _typed(text: Column, kind: T.DataType) -> Column:
    number = text.try_cast("double")
    if isinstance(kind, T.DateType):  # stored as text or as a number of days
        return F.when(number.isNull(), text.try_cast("date")).otherwise(
            F.date_add(F.lit(_DAY_ZERO).cast("date"), F.floor(number).cast("int")))
    if isinstance(kind, T.IntegralType):  # large numbers may be stored with an exponent
        return F.coalesce(text.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))
    return text.try_cast(kind)


def read_sheet(spark: SparkSession, path: str, sheet: str, columns: dict[str, T.StructField]) -> DataFrame:
    """The records of one sheet of every workbook under ``path``, with ``workbook`` and ``row_no``.

    ``columns`` maps the sheet's headers to typed columns. They are found by header, wherever they
    stand; a column without its header is NULL throughout (see ``check_sheets``). A missing cell is
    NULL, an empty text stays one. Rows without any of the columns are left out.
    """
    keys = [header_key(h) for h in columns]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    sheet_path = _sheet_paths(z).get(sheet)
                    rows = _rows(z, sheet_path, _shared_strings(z)) if sheet_path else iter(())
                    places = {header_key(v): at for at, v in next(rows, (0, {}))[1].items() if v is not None}
                    wanted, found = [places.get(k, -1) for k in keys], []
                    for row_no, values in rows:
                        cells = [values.get(at) for at in wanted]
                        if any(c is not None for c in cells):
                            found.append((os.path.basename(file), row_no, cells))
                        if len(found) == BATCH_ROWS:
                            yield pd.DataFrame(found, columns=["workbook", "row_no", "cells"])
                            found = []
                    if found:
                        yield pd.DataFrame(found, columns=["workbook", "row_no", "cells"])

    rows = _workbooks(spark, path).mapInPandas(read, "workbook string, row_no bigint, cells array<string>")
    return rows.select("workbook", "row_no", *[
        _typed(F.col("cells")[k], field.dataType).alias(field.name) for k, field in enumerate(columns.values())])
