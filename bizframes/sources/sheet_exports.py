"""Header-keyed sheet exports stored as CSV files: all cells as text, columns found by each file's own header.

People move, add and rename columns, so files of one folder may hold them in different orders. A file's
first record names its columns; the wanted ones are taken by name, others are ignored, and a file that
lacks one fails the read with its name and the missing header. Cells may hold commas, doubled quotes and
line breaks (RFC 4180 quoting), so files are parsed whole (``multiLine``) and text is kept byte for byte;
empty cells come back as null.

A CSV scan knows neither the files' headers nor record positions, so both are worked out right after the
scan: a multi-line CSV file is never split, and each scan task reads its files one after the other, so one
pass over each task's rows in order sees every file's header first and numbers its records (the header is
record 1; a record may span several lines) without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIRST_DATA_RECORD = 2
# Columns that a file may have. One with more fails the read instead of losing them.
MOST_COLUMNS = 64


class SheetExportError(ValueError):
    """An export file lacks a column that a job needs."""


def _cell_names() -> list[str]:
    return [f"c{i}" for i in range(MOST_COLUMNS + 1)]


def with_csv_options(reader, glob: str | None = "*.csv"):
    """Options and schema for scanning export files, batch or streaming, with headers as ordinary records."""
    reader = (reader.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in _cell_names()]))
              .option("header", False).option("multiLine", True).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("encoding", "UTF-8"))
    return reader.option("pathGlobFilter", glob) if glob else reader


def _places(name: str, header: list, columns: list[str], headers: dict) -> list[int]:
    """Where a file's header has each of the wanted columns."""
    if header[MOST_COLUMNS] is not None:
        raise SheetExportError(f"export {name!r} has more than {MOST_COLUMNS} columns")
    found: dict[str, int] = {}
    for place, text in enumerate(header):
        found.setdefault(headers.get(text, text), place)
    titles = {column: title for title, column in headers.items()}
    missing = [titles.get(c, c) for c in columns if c not in found]
    if missing:
        raise SheetExportError(f"export {name!r} lacks the header(s) {missing}")
    return [found[c] for c in columns]


def named_records(scanned: DataFrame, columns, headers: dict | None = None, file_col: str = "export_file",
                  row_col: str = "export_row") -> DataFrame:
    """The wanted ``columns`` of a scan's records, then their file's name and their record number.

    ``scanned`` comes from a reader with the options above, with the file's name added as ``file_col``.
    ``headers`` maps headers to column names; a column's own name is also accepted as its header. Must be
    applied to the scan itself (before any shuffle), where each task's rows are in file order.
    """
    columns, headers = list(columns), dict(headers or {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places: dict[str, list[int]] = {}
        seen: dict[str, int] = {}
        for pdf in batches:
            for name, rows in pdf.groupby(file_col, sort=False):
                if name not in places:
                    places[name] = _places(name, rows.iloc[0, :-1].tolist(), columns, headers)
                    seen[name], rows = FIRST_DATA_RECORD, rows.iloc[1:]
                out = rows.iloc[:, places[name]].set_axis(columns, axis=1)
                first, seen[name] = seen[name], seen[name] + len(rows)
                yield out.assign(**{file_col: name, row_col: range(first, seen[name])})

    schema = T.StructType([*[T.StructField(c, T.StringType(), True) for c in columns], T.StructField(file_col, T.StringType()), T.StructField(row_col, T.LongType())])
    records = scanned.select(*_cell_names(), file_col).mapInPandas(run, schema)
    return records.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns], file_col, row_col)


def with_file_name(df: DataFrame, file_col: str = "export_file") -> DataFrame:
    """The file each row came from, as its plain name (URL escapes decoded)."""
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.withColumn(file_col, F.url_decode(F.regexp_replace(name, r"\+", "%2B")))


def read_sheet_exports(spark: SparkSession, path: str, columns, glob: str | None = "*.csv",
                       file_col: str = "export_file", row_col: str = "export_row", headers: dict | None = None) -> DataFrame:
    """All export files under ``path``: the wanted columns as text, then file name and record number."""
    scanned = with_file_name(with_csv_options(spark.read, glob).csv(path), file_col)
    return named_records(scanned, columns, headers, file_col, row_col)
