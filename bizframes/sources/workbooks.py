"""Spreadsheet workbooks (``.xlsx``) read as Spark rows, many files in parallel.

Spark has no spreadsheet source, so the files are listed with the ``binaryFile`` source and each
task opens its workbooks with ``zipfile`` and streams the sheet XML with ``xml.etree.iterparse``:
cell values are taken as text (shared strings, inline strings, numbers, booleans), and skipped
cells are placed by their cell reference. Typing happens afterwards in Spark with ``try_cast``.
A single workbook cannot be split, but any number of workbooks spread over all tasks.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Rows that a task hands on at once. It holds no more of them, however many workbooks it reads.
ROWS_AT_ONCE = 2000


class WorkbookError(ValueError):
    """A workbook lacks what a job requires (a sheet or a column)."""


def list_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Files under ``path`` (``path``, ``modificationTime``, ``length``) without reading their content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "modificationTime", "length")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    strings = []
    for si in ET.fromstring(data).iter(f"{_MAIN}si"):
        strings.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
    return strings


def sheet_paths(book: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> part name inside the package, in workbook order."""
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = {}
    for sheet in wb.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        out[sheet.get("name")] = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    return out


def iter_rows(book: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, list[str]]]:
    """``(sheet row number, cell texts)`` for every row holding a cell; gaps become ``''`` and trailing
    empty cells are dropped."""
    with book.open(part) as fh:
        row_no = 0
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag != f"{_MAIN}row":
                continue
            cells: dict[int, str] = {}
            next_col = 0
            for c in elem.iter(f"{_MAIN}c"):
                ref = c.get("r")
                col = _column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
                next_col = col + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
                else:
                    v = c.find(f"{_MAIN}v")
                    raw = v.text if v is not None and v.text is not None else ""
                    if kind == "s" and raw != "":
                        text = shared[int(raw)]
                    elif kind == "b":
                        text = "TRUE" if raw == "1" else ("FALSE" if raw == "0" else raw)
                    else:
                        text = raw
                cells[col] = text
            row_no = int(elem.get("r")) if elem.get("r") else row_no + 1
            elem.clear()
            while cells and cells.get(max(cells), "") == "":
                cells.pop(max(cells))
            if not cells:
                continue
            width = max(cells) + 1
            yield row_no, [cells.get(i, "") for i in range(width)]


def _in_frames(rows: Iterator, columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows as frames of bounded size, each built only when the one before is handed on."""
    while some := list(itertools.islice(rows, ROWS_AT_ONCE)):
        yield pd.DataFrame(some, columns=columns)


def _file_name(path: str) -> tuple[str, str]:
    parts = path.rstrip("/").split("/")
    return parts[-2] if len(parts) > 1 else "", parts[-1]


GRID_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()), T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def _grid_reader(sheet: str):
    def grid_rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                folder, name = _file_name(path)
                try:
                    book = zipfile.ZipFile(io.BytesIO(content))
                    parts = sheet_paths(book)
                    if sheet not in parts:
                        yield folder, name, None, None, f"missing sheet {sheet!r}"
                        continue
                    shared = _shared_strings(book)
                    for r, cells in iter_rows(book, parts[sheet], shared):
                        yield folder, name, r - 1, cells, None
                except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
                    yield folder, name, None, None, f"unreadable workbook: {exc}"

    return lambda batches: _in_frames(grid_rows(batches), GRID_SCHEMA.names)


def sheet_grids(files: DataFrame, sheet: str) -> DataFrame:
    """The named sheet of each workbook in ``files`` (columns ``path`` and ``content``, as the
    ``binaryFile`` source gives them) as text grids, in the layout of :func:`read_sheet_grids`."""
    return files.select("path", "content").mapInPandas(_grid_reader(sheet), GRID_SCHEMA)


def read_sheet_grids(spark: SparkSession, path: str, sheet: str, glob: str | None = None) -> DataFrame:
    """Every workbook under ``path``: the named sheet without a header, as text grids.

    Rows: ``folder`` (the workbook's parent folder), ``file_name``, ``row_no`` (0-based sheet row),
    ``cells`` (texts up to the last non-empty cell) and ``error``; a workbook lacking the sheet or
    unreadable gives one row with ``error`` set and no cells, so the others are still read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        files = files.option("pathGlobFilter", glob)
    return sheet_grids(files.load(path), sheet)


def _table_reader(required: list[str], lower: bool):
    def table_rows(batches: Iterator[pd.DataFrame]) -> Iterator[list]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                _, name = _file_name(path)
                book = zipfile.ZipFile(io.BytesIO(content))
                shared = _shared_strings(book)
                for sheet, part in sheet_paths(book).items():
                    rows = iter_rows(book, part, shared)
                    header = next(rows, None)
                    if header is None:
                        continue
                    names = [h.lower() if lower else h for h in header[1]]
                    missing = [c for c in required if c not in names]
                    if missing:
                        raise WorkbookError(f"workbook {name!r}, sheet {sheet!r}: missing column(s) {missing}")
                    index = [names.index(c) for c in required]
                    for r, cells in rows:
                        yield [name, sheet, r] + [cells[i] if i < len(cells) and cells[i] != "" else None for i in index]

    return lambda batches: _in_frames(table_rows(batches), ["workbook", "sheet", "row_no"] + required)


def read_workbook_tables(spark: SparkSession, path: str, required, lower: bool = True,
                         glob: str | None = "*.xlsx") -> DataFrame:
    """Every sheet of every workbook under ``path`` as rows of its ``required`` columns (as text).

    The first row of a sheet is its header; headers are lower-cased first when ``lower``. A sheet
    lacking a required column fails the read, naming the workbook and sheet; other columns are
    ignored. Lineage: ``workbook`` (file name), ``sheet`` and ``row_no`` (sheet row number).
    """
    required = list(required)
    schema = T.StructType([T.StructField("workbook", T.StringType()), T.StructField("sheet", T.StringType()),
                           T.StructField("row_no", T.LongType())] +
                          [T.StructField(c, T.StringType()) for c in required])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        files = files.option("pathGlobFilter", glob)
    return files.load(path).select("path", "content").mapInPandas(_table_reader(required, lower), schema)


def typed(df: DataFrame, types: dict) -> DataFrame:
    """Cast text columns to the given types (``try_cast``: bad text gives null)."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
