"""Daily sales aggregation and allocation of monthly unit profit to daily sales lines.

Allocation, per product, country and month: the plan quantity and unit profit of the month meet the
quantity actually sold that month; an outlying unit profit (above 300 while sales beat the plan) is
dampened by the log-ratio rule; each daily row then takes its month's unit profit, and its profit
is ``quantity x unit profit`` (0 when there is none). Rows are keyed
``product_id_country_id_yyyyMMdd``.

Daily rows are summed per day before any join, so a (product, country, month) key meets at most
one row per day on the daily side: the hot product's many lines never reach a join as one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizframes.functions import (composite_key, dampen, dampen_condition, format_date, line_profit,
                                 month_of, nan_to_null, require_integer)
from bizframes.operators.quality import require_unique
from bizframes.sources.keyed_store import read_store, write_upsert
from bizframes.sources.tables import scan_date_range

MEASURES = ["quantity", "revenue", "quantity_fc", "revenue_fc", "profit_fc"]
DAILY_COLUMNS = ["product_id", "quantity", "revenue", "quantity_fc", "revenue_fc", "profit_fc",
                 "country_id", "date"]
PROFIT_COLUMNS = DAILY_COLUMNS + ["profit", "id"]
MONTH_KEY = ["product_id", "country_id", "month"]
STORE_PARTITION = "month"


def daily_rollup(sales: DataFrame, start, end) -> DataFrame:
    """Sales and forecast measures summed per product, country and day in ``[start, end]``.

    Sums skip nulls; a group whose values are all null gives null. Decimal money stays decimal.
    """
    in_range = scan_date_range(sales, "report_date", start, end)
    return (in_range.groupBy("product_id", "country_id", F.col("report_date").alias("date"))
            .agg(*[F.sum(m).alias(m) for m in MEASURES])
            .select(*DAILY_COLUMNS))


def monthly_quantity(sales: DataFrame, start, end) -> DataFrame:
    """Sold quantity per product, country and month in ``[start, end]``; all-null sums give 0."""
    in_range = scan_date_range(sales, "report_date", start, end)
    return (in_range.groupBy("product_id", "country_id", month_of("report_date").alias("month"))
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")))


def monthly_versions(unit_profit: DataFrame) -> DataFrame:
    """Stored unit profit by month, NaN read as null; rows that then repeat exactly count once."""
    return unit_profit.select(month_of("date").alias("date"), "product_id", "country_id",
                              F.col("quantity").cast("double").alias("quantity"),
                              nan_to_null(F.col("unit_profit").cast("double")).alias("unit_profit")).distinct()


def stored_monthly(unit_profit: DataFrame, start, end) -> DataFrame:
    """Stored monthly unit profit dated in range, by month (see ``monthly_versions``)."""
    return monthly_versions(scan_date_range(unit_profit, "date", start, end))


def require_one_version(monthly: DataFrame) -> None:
    """Fail listing product-country-months that have more than one row, whatever day it is dated."""
    require_unique(monthly.withColumn("month", month_of("date")), MONTH_KEY, what="conflicting rows of stored monthly unit profit")


def with_unit_profit(monthly: DataFrame, days: DataFrame) -> DataFrame:
    """Daily rows with the dampened unit profit ``u`` of their month; null where none is stored.

    ``days`` has its ``month`` as a column, and each day once; its other columns stay. ``monthly`` has
    ``product_id, country_id, date, quantity`` (the plan) and ``unit_profit``. The days are gathered by
    month once, for the month's sold quantity and for the join alike.
    """
    stored = monthly.select("product_id", "country_id", month_of("date").alias("month"),
                            F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("plan"), "unit_profit")
    actual = F.sum("quantity").over(Window.partitionBy(*MONTH_KEY))
    return (days.withColumn("actual", actual).join(stored, MONTH_KEY, "left")
            .withColumn("u", dampen("unit_profit", "plan", "actual")).drop("actual", "plan", "unit_profit"))


def day_profit() -> Column:
    """Profit of a daily row that has its month's ``u``."""
    return nan_to_null(line_profit("quantity", "u").cast("double"))


def profit_rows(days: DataFrame, profit: Column) -> DataFrame:
    """Daily rows as the daily profit table holds them, with the given ``profit`` and their ``id``."""
    return days.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        "revenue", "quantity_fc", "revenue_fc", "profit_fc",
        F.col("country_id").cast("bigint").alias("country_id"), "date",
        profit.alias("profit"),
        composite_key("product_id", "country_id", format_date("date", "yyyyMMdd")).alias("id"))


def allocate(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily rows with allocated ``profit`` and ``id``."""
    return profit_rows(with_unit_profit(monthly, daily.withColumn("month", month_of("date"))), day_profit())


def complete_rows(rows: DataFrame) -> DataFrame:
    """Allocated rows, where a missing product, country or quantity stops the job that computes them."""
    needed = {"product_id", "country_id", "quantity"}
    return rows.select(*[require_integer(c) if c in needed else F.col(c) for c in rows.columns])


def allocate_stored(unit_profit: DataFrame, sales: DataFrame, start, end, check: bool = True) -> DataFrame:
    """Allocation from stored monthly unit profit over ``[start, end]``.

    With ``check`` the stored rows are first validated (one bounded action): a product-country-month
    with two different stored rows would duplicate its daily rows and their ids.
    """
    monthly = stored_monthly(unit_profit, start, end)
    if check:
        require_one_version(monthly)
    return allocate(monthly, daily_rollup(sales, start, end))


def plan_vs_actual(grid: DataFrame, sales: DataFrame, start, end) -> DataFrame:
    """Each grid row beside the quantity sold in its month (null when no sales lines)."""
    actual = (monthly_quantity(sales, start, end)
              .select("product_id", "country_id", F.col("month").alias("date"),
                      F.col("quantity").alias("actual_qty")))
    joined = grid.join(actual, ["product_id", "country_id", "date"], "left")
    return joined.select(
        "product_id", "country_id", "date",
        F.coalesce(F.col("quantity"), F.lit(0.0)).cast("double").alias("plan_qty"),
        F.col("actual_qty").cast("bigint").alias("actual_qty"), "unit_profit")


def outlier_dampening(pva: DataFrame) -> DataFrame:
    """Plan-versus-actual rows with ``adjusted_unit_profit`` and the ``dampened`` flag."""
    return pva.select("*",
                      dampen("unit_profit", "plan_qty", "actual_qty").alias("adjusted_unit_profit"),
                      dampen_condition("unit_profit", "plan_qty", "actual_qty").alias("dampened"))


def upsert_daily_profit(spark, rows: DataFrame, store_path: str) -> DataFrame:
    """Upsert allocated rows into the daily profit store (partitioned by month, keyed by ``id``).

    Only the months the rows touch are rewritten; blank text and NaN are stored as null.
    """
    clean = rows.select(*[nan_to_null(c).alias(c) if t == "double" else
                          (F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" and c != "id" else F.col(c))
                          for c, t in rows.dtypes])
    return write_upsert(spark, clean, store_path, keys="id", partition_col=STORE_PARTITION,
                        partition_value=month_of("date"))


def read_daily_profit(spark, store_path: str) -> DataFrame:
    return read_store(spark, store_path).select(*PROFIT_COLUMNS)
