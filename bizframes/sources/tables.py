"""Parquet table access: whole-table scans and inclusive date-range scans."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a whole table stored as ``<root>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(root, name))


def scan_date_range(df: DataFrame, col: str, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """Rows with ``start <= col <= end``; the bounds are date literals, so Parquet row groups outside the
    range are skipped by the pushed-down filter (and partitions, for a table partitioned on ``col``)."""
    lo = F.lit(str(start)).cast("date")
    hi = F.lit(str(end)).cast("date")
    return df.where((F.col(col) >= lo) & (F.col(col) <= hi))
