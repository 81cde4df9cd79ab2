"""Claim jobs against their reference SQL, and the store laws: idempotence, order independence."""

from __future__ import annotations

import csv
import os

import pytest
from bizframes.plans.claims import reference_sql

SQL = reference_sql()


def test_numbers_and_keys_keep_odd_values_apart(spark):
    from pyspark.sql import functions as F

    from bizframes.functions import composite_key, to_number
    row = spark.range(1).select(to_number(F.lit("12\n")).alias("broken"), to_number(F.lit("12")).alias("whole"),
                                composite_key(F.lit("1"), F.lit(None), F.lit("2")).alias("a"), composite_key(F.lit("1"), F.lit("2"), F.lit(None)).alias("b")).first()
    assert (row.broken, row.whole) == (0.0, 12.0) and row.a != row.b


def _write_export(folder, name, *records):
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows(records)


def _stored_files(store):
    root = store.removeprefix("file:")
    return {d: sorted(os.listdir(f"{root}/{d}")) for d in os.listdir(root) if "=" in d}
