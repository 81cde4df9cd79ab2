"""The streaming profit allocation: late lines, restarts, and months with conflicting unit profit."""

from __future__ import annotations

import datetime as dt

import pytest

from bizframes.operators.quality import DataQualityError
from bizframes.plans.profit.allocation import read_daily_profit
from bizframes.session import fresh_dir
from bizframes.sources import keyed_store
from bizframes.streaming.profit_allocation import restate_months, start_profit_allocation
from bizframes.streaming.sales_rollup import sales_line_stream
from tests.conftest import scratch

LINE = ("product_id long, country_id long, report_date date, quantity long, revenue decimal(18,2), quantity_fc long, "
        "revenue_fc decimal(18,2), profit_fc decimal(18,2)")
MONTH = "date date, product_id long, country_id long, quantity double, unit_profit double"


def _land(spark, landing, wave, lines):
    rows = [(product, 1, dt.date.fromisoformat(day), quantity, None, None, None, None) for product, day, quantity in lines]
    spark.createDataFrame(rows, LINE).coalesce(1).write.parquet(f"{landing}/wave{wave}")


def test_late_line_restates_its_whole_month_once(spark):
    landing, store, checkpoint = scratch(), fresh_dir(spark, "profit-stream"), fresh_dir(spark, "profit-stream-checkpoint")
    may = dt.date(2025, 5, 1)
    # Invented unit profit: 400 a unit for ten planned units, stored twice; nothing stored for product 2.
    monthly = spark.createDataFrame([(may, 1, 1, 10.0, 400.0), (dt.date(2025, 5, 9), 1, 1, 10.0, 400.0)], MONTH)

    def drain():
        lines = sales_line_stream(spark, f"{landing}/wave*", spark.createDataFrame([], LINE).schema, 1)
        start_profit_allocation(lines, monthly, store, checkpoint).awaitTermination()
        return {r.id: (r.quantity, round(r.profit, 6)) for r in read_daily_profit(spark, store).collect()}

    _land(spark, landing, 0, [(1, "2025-05-03", 4), (1, "2025-05-04", 6), (1, "2025-06-01", 1), (2, "2025-05-03", 5)])
    assert drain() == {"1_1_20250503": (4, 1600.0), "1_1_20250504": (6, 2400.0), "1_1_20250601": (1, 0.0), "2_1_20250503": (5, 0.0)}
    # Ten more units sold in May, loaded later, halve the plan's share: 400 x (1 + ln 2) / 2 for every day.
    _land(spark, landing, 1, [(1, "2025-05-04", 3), (1, "2025-05-20", 7)])
    damped = 338.629436
    for _ in range(2):
        got = drain()
        assert {k: v[0] for k, v in got.items()} == {"1_1_20250503": 4, "1_1_20250504": 9, "1_1_20250520": 7, "1_1_20250601": 1, "2_1_20250503": 5}
        assert [got[f"1_1_202505{d}"][1] for d in ("03", "04", "20")] == pytest.approx([4 * damped, 9 * damped, 7 * damped], abs=1e-4)


def test_conflicting_unit_profit_stops_the_start(spark):
    monthly = spark.createDataFrame([(dt.date(2025, 5, 1), 1, 1, 10.0, 4.0), (dt.date(2025, 5, 1), 1, 1, 10.0, 5.0)], MONTH)
    lines = sales_line_stream(spark, scratch(), spark.createDataFrame([], LINE).schema)
    with pytest.raises(DataQualityError, match="product_id=1, country_id=1, month=2025-05-01"):
        start_profit_allocation(lines, monthly, fresh_dir(spark, "profit-stream"), fresh_dir(spark, "profit-stream-checkpoint"))


def test_a_month_without_new_lines_keeps_its_profit(spark):
    store, may = fresh_dir(spark, "profit-stream"), dt.date(2025, 5, 1)
    days = "product_id long, quantity long, revenue decimal(28,2), quantity_fc long, revenue_fc decimal(28,2), profit_fc decimal(28,2), country_id long, date date"

    def restate(unit_profit, *given):
        rows = [(product, quantity, None, None, None, None, 1, dt.date(2025, 5, day)) for product, day, quantity in given]
        monthly = spark.createDataFrame([(may, product, 1, 100.0, unit_profit) for product in (1, 2)], MONTH)
        restate_months(spark, spark.createDataFrame(rows, days), monthly, store)
        return {r.id: (r.quantity, r.profit) for r in read_daily_profit(spark, store).collect()}

    restate(2.0, (1, 3, 4), (1, 4, 6), (2, 3, 5), (None, 3, 1))
    # The unit profit has changed since: it holds for product 1, whose month is restated, and not for product 2.
    assert restate(3.0, (1, 4, 7), (None, 3, 2)) == {"1_1_20250503": (4, 12.0), "1_1_20250504": (7, 21.0), "2_1_20250503": (5, 10.0),
                                                     "_1_20250503": (2, 0.0)}


def test_restating_writes_no_rows_apart_from_the_merged_months(spark, monkeypatch):
    store, written = fresh_dir(spark, "profit-stream"), []
    monthly = spark.createDataFrame([(dt.date(2025, 5, 1), 1, 1, 10.0, 2.0)], MONTH)
    day = spark.createDataFrame([(1, 4, None, None, None, None, 1, dt.date(2025, 5, 3))],
                                "product_id long, quantity long, revenue decimal(28,2), quantity_fc long, revenue_fc decimal(28,2), "
                                "profit_fc decimal(28,2), country_id long, date date")
    restate_months(spark, day, monthly, store)
    monkeypatch.setattr(keyed_store, "fresh_dir", lambda session, label: written.append(label) or fresh_dir(session, label))
    restate_months(spark, day, monthly, store)
    assert written == ["upsert-merged"]
