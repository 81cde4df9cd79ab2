"""Keyed stores: interrupted writes are completed, staged copies go, and the bucket count stays."""

from __future__ import annotations

import os

import pytest

from bizframes.session import fresh_dir, work_root
from bizframes.sources import keyed_store as ks


def _rows(spark, first, last, value):
    return spark.range(first, last).selectExpr("id", f"'{value}' AS value")


def _upsert(spark, rows, store, buckets=4):
    ks.write_upsert(spark, rows, store, "id", "bucket", buckets)


def _content(spark, store):
    return sorted((r.id, r.value) for r in ks.read_store(spark, store).collect())


def _expected(*parts):
    out = {}
    for first, last, value in parts:
        out.update(dict.fromkeys(range(first, last), value))
    return sorted(out.items())


def test_bucket_count_is_the_stores_own(spark):
    store = fresh_dir(spark, "store")
    _upsert(spark, _rows(spark, 0, 200, "old"), store, buckets=4)
    _upsert(spark, _rows(spark, 190, 205, "new"), store, buckets=32)
    assert _content(spark, store) == _expected((0, 200, "old"), (190, 205, "new"))
    assert len(ks.partition_dirs(spark, store, "bucket")) == 4


def test_interrupted_first_write_is_completed(spark):
    store = fresh_dir(spark, "store")
    _upsert(spark, _rows(spark, 0, 100, "old"), store)
    # As a crash before the end of the first write leaves it: some partitions, no note.
    os.rename(f"{store}/{ks.LAYOUT_NOTE}", f"{store}/_unfinished")
    assert not ks.store_exists(spark, store)
    _upsert(spark, _rows(spark, 0, 100, "new"), store)
    assert ks.store_exists(spark, store)
    assert _content(spark, store) == _expected((0, 100, "new"))


def test_interrupted_swap_is_repeated(spark, monkeypatch):
    store = fresh_dir(spark, "store")
    _upsert(spark, _rows(spark, 0, 100, "old"), store)
    replace = ks._replace_partitions

    def crash(df, path, partition_col):
        # The old partition is gone and the merged one is not in place yet.
        name = ks.partition_dirs(spark, store, "bucket")[0]
        os.rename(f"{store}/{name}", f"{store}/_lost")
        raise RuntimeError("crash")
    monkeypatch.setattr(ks, "_replace_partitions", crash)
    with pytest.raises(RuntimeError, match="crash"):
        _upsert(spark, _rows(spark, 50, 150, "new"), store)
    monkeypatch.setattr(ks, "_replace_partitions", replace)
    assert len(_content(spark, store)) < 100
    _upsert(spark, _rows(spark, 149, 151, "last"), store)
    assert _content(spark, store) == _expected((0, 100, "old"), (50, 150, "new"), (149, 151, "last"))


def test_merges_leave_no_staged_copies_and_untouched_partitions_alone(spark):
    store = fresh_dir(spark, "store")
    _upsert(spark, _rows(spark, 0, 100, "old"), store, buckets=8)
    before = {d: sorted(os.listdir(f"{store}/{d}")) for d in ks.partition_dirs(spark, store, "bucket")}
    folders = set(os.listdir(work_root(spark).removeprefix("file:")))
    _upsert(spark, _rows(spark, 7, 8, "new"), store)
    after = {d: sorted(os.listdir(f"{store}/{d}")) for d in ks.partition_dirs(spark, store, "bucket")}
    assert sum(before[d] != after[d] for d in before) == 1
    assert set(os.listdir(work_root(spark).removeprefix("file:"))) == folders


def test_several_staged_days_into_a_missing_store(spark):
    days = [fresh_dir(spark, "day") for _ in range(2)]
    for n, day in enumerate(days):
        _rows(spark, 0, 10, f"day {n}").selectExpr("*", f"{n} AS day", "0 AS bucket").write.parquet(day)
    store = fresh_dir(spark, "store")
    ks.merge_staged(spark, days, store, "id", "bucket", order_by="day")
    assert _content(spark, store) == _expected((0, 10, "day 1"))
