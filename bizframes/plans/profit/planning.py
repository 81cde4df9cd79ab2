"""Profit-plan validation and the monthly unit-profit grid.

A plan row is one ``(sku, month, year, country_id)`` cell of a workbook sheet. A workbook is
rejected as a whole when any of its rows repeats a key somewhere in the plan (null sku equals null
sku; text compared exactly) or names a sku the product catalogue lacks (null never matches).
Downstream jobs use only rows of accepted workbooks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframes.functions import month_start, unit_rate
from bizframes.operators import timeseries as ts
from bizframes.operators.quality import DataQualityError, duplicate_rows, key_counts
from bizframes.session import stage

PLAN_KEY = ["sku", "month", "year", "country_id"]
PLAN_COLUMNS = ["workbook", "sheet", "row_no", "sku", "quantity", "revenue", "profit", "month", "year",
                "country_id"]
SERIES_KEY = ["product_id", "country_id"]
SERIES_CARRY = ["group_id", "brand_id"]
GRID_COLUMNS = ["product_id", "country_id", "group_id", "brand_id", "date", "month", "year", "sku",
                "quantity", "revenue", "profit", "unit_profit"]
FILL_LEVELS = ["group_id", "brand_id"]
FILL_WITHIN = ["year", "month", "country_id"]


def known_skus(products: DataFrame) -> DataFrame:
    return products.select(F.col("product_sku").alias("__sku")).distinct().withColumn("__known", F.lit(True))


def flag_plan_rows(plan: DataFrame, products: DataFrame) -> DataFrame:
    """Plan rows with ``occurrences`` of their key in the whole plan and ``known_sku``."""
    counts = key_counts(plan, PLAN_KEY).select(*[F.col(k).alias(f"__k_{k}") for k in PLAN_KEY], "occurrences")
    cond = [plan[k].eqNullSafe(counts[f"__k_{k}"]) for k in PLAN_KEY]
    with_counts = plan.join(counts, cond, "left").drop(*[f"__k_{k}" for k in PLAN_KEY])
    skus = known_skus(products)
    flagged = with_counts.join(skus, with_counts["sku"] == skus["__sku"], "left").drop("__sku")
    return flagged.withColumn("known_sku", F.coalesce(F.col("__known"), F.lit(False))).drop("__known")


def duplicate_plan_rows(plan: DataFrame) -> DataFrame:
    """Every plan row whose key occurs more than once, with the number of rows sharing it."""
    return duplicate_rows(plan, PLAN_KEY).select(
        "workbook", "sheet", F.col("row_no").cast("bigint").alias("row_no"), *PLAN_KEY,
        F.col("occurrences").cast("bigint").alias("occurrences"))


def unknown_skus(plan: DataFrame, products: DataFrame) -> DataFrame:
    """Per workbook, the skus the catalogue lacks (null sku included) and their row counts."""
    skus = known_skus(products)
    missing = plan.join(skus, plan["sku"] == skus["__sku"], "left_anti")
    return missing.groupBy("workbook", "sku").agg(F.count(F.lit(1)).alias("num_rows"))


def validation_report(flagged: DataFrame) -> DataFrame:
    """One row per workbook: rows, repeated-key rows, unknown-sku rows and the verdict."""
    report = flagged.groupBy("workbook").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if(F.col("occurrences") > 1).alias("duplicate_rows"),
        F.count_if(~F.col("known_sku")).alias("unknown_sku_rows"))
    return report.withColumn("accepted", (F.col("duplicate_rows") == 0) & (F.col("unknown_sku_rows") == 0))


def accepted_rows(flagged: DataFrame) -> DataFrame:
    """Plan rows of accepted workbooks (original columns)."""
    accepted = validation_report(flagged).where("accepted").select("workbook")
    return flagged.join(accepted, "workbook", "left_semi").select(*PLAN_COLUMNS)


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    """Rows of rejected workbooks, each with the reason its own row gives (or the workbook's)."""
    rejected = validation_report(flagged).where(~F.col("accepted")).select("workbook")
    rows = flagged.join(rejected, "workbook", "left_semi")
    reason = (F.when(F.col("occurrences") > 1, F.lit("duplicate_key"))
              .when(~F.col("known_sku"), F.lit("unknown_sku"))
              .otherwise(F.lit("workbook_rejected")))
    return rows.select(*PLAN_COLUMNS, reason.alias("reason"))


def monthly_unit_profit(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted plan rows joined to their products, with the month date and unit profit."""
    prod = products.select(F.col("id").alias("product_id"), F.col("product_sku").alias("__sku"),
                           "group_id", "brand_id")
    joined = accepted.join(prod, accepted["sku"] == prod["__sku"], "inner")
    return joined.select(
        F.col("product_id").cast("bigint").alias("product_id"), "sku",
        F.col("country_id").cast("bigint").alias("country_id"),
        F.col("group_id").cast("bigint").alias("group_id"), F.col("brand_id").cast("bigint").alias("brand_id"),
        month_start("year", "month").alias("date"), "month", "year", "quantity", "revenue", "profit",
        F.when(F.col("profit").isNotNull(), unit_rate("profit", "quantity")).alias("unit_profit"))


def first_month(monthly: DataFrame):
    """The earliest month of the grid as a Python date (one aggregate row), or None."""
    return monthly.agg(F.min("date")).first()[0]


def densified_grid(monthly: DataFrame, as_of, start=None) -> DataFrame:
    """Each product-country series with one row per month from the first plan month to ``as_of``'s
    month; rows after ``as_of`` stay."""
    start = start if start is not None else first_month(monthly)
    grid = monthly.select(*GRID_COLUMNS)
    if start is None:
        return grid
    return ts.densify_months(grid, SERIES_KEY, SERIES_CARRY, "date", start, as_of).select(*GRID_COLUMNS)


def trailing_median_filled(grid: DataFrame) -> DataFrame:
    return ts.fill_trailing_median(grid, "unit_profit", SERIES_KEY, "date", n=3)


def level_mean_tables(median_filled: DataFrame) -> DataFrame:
    """The group and brand means used as fallbacks, each computed on the grid as filled so far."""
    tables = []
    current = median_filled
    for level in FILL_LEVELS:
        means = ts.level_means(current, "unit_profit", level, FILL_WITHIN)
        tables.append(means.select(F.lit(level).alias("level"), F.col(level).cast("bigint").alias("level_id"),
                                   "year", "month", F.col("country_id").cast("bigint").alias("country_id"),
                                   F.col("mean_value").alias("mean_unit_profit"),
                                   F.col("num_values").cast("bigint").alias("num_values")))
        current = ts.fill_from_level(current, "unit_profit", level, FILL_WITHIN)
    return tables[0].unionByName(tables[1])


def filled_with_source(grid: DataFrame) -> DataFrame:
    """The grid with its gaps filled by the trailing median, then group and brand monthly means, and the
    ``source`` of each unit profit (``plan`` if it was there before; null where none was found).

    The median fill is staged, as each level reads it again.
    """
    source = F.when(F.col("unit_profit").isNotNull(), "plan")
    filled = trailing_median_filled(grid.withColumn("source", source))
    found = lambda name: F.coalesce("source", F.when(F.col("unit_profit").isNotNull(), name))
    filled = stage(filled.withColumn("source", found("trailing_median")), "median-filled")
    for level, name in zip(FILL_LEVELS, ["group_mean", "brand_mean"]):
        filled = ts.fill_from_level(filled, "unit_profit", level, FILL_WITHIN).withColumn("source", found(name))
    return filled.select(*GRID_COLUMNS, "source")


def gap_filled(grid: DataFrame) -> DataFrame:
    """The grid with its gaps filled."""
    return filled_with_source(grid).select(*GRID_COLUMNS)


def require_accepted(report: DataFrame) -> None:
    """Stop a refresh when no workbook is accepted."""
    if report.where("accepted").limit(1).count() == 0:
        raise DataQualityError("no profit-plan workbook passed validation; nothing to refresh")
