"""How far sales forecasts miss: errors are taken per product, country and day, and only then added up.

So a forecast that is too high on one day and too low on the next, or for one product and another, is
wrong twice instead of right on average. Lines are summed per day, days per month, and only then do
products meet their brands, in a table of product months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframes.functions import month_of

# Each measure and its forecast.
FORECASTS = {"quantity": "quantity_fc", "revenue": "revenue_fc"}


def daily_misses(sales: DataFrame) -> DataFrame:
    """Actual, forecast and ``missed`` amounts of each measure per product, country and day.

    A line counts for a measure only when both its actual and its forecast are known.
    """
    both = lambda m: F.col(m).isNotNull() & F.col(FORECASTS[m]).isNotNull()
    sums = [F.sum(F.when(both(m), F.col(c))).alias(f"{kind}_{m}") for m, fc in FORECASTS.items() for kind, c in (("actual", m), ("forecast", fc))]
    days = sales.groupBy("product_id", "country_id", "report_date").agg(*sums)
    return days.select("*", *[F.abs(F.col(f"actual_{m}") - F.col(f"forecast_{m}")).alias(f"missed_{m}") for m in FORECASTS])


def forecast_accuracy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand, country and month: actual and forecast sums, and their error as a share of the actual sum.

    Products that the catalogue lacks form the null brand; an error is null when its actual sum is 0 or null.
    """
    amounts = [f"{kind}_{m}" for m in FORECASTS for kind in ("actual", "forecast", "missed")]
    months = (daily_misses(sales).groupBy("product_id", "country_id", month_of("report_date").alias("month"))
              .agg(*[F.sum(c).alias(c) for c in amounts]))
    brands = products.select(F.col("id").alias("product_id"), F.col("brand_id").cast("bigint").alias("brand_id"))
    grouped = months.join(brands, "product_id", "left").groupBy("brand_id", "country_id", "month").agg(*[F.sum(c).alias(c) for c in amounts])
    out = []
    for m in FORECASTS:
        error = F.try_divide(F.col(f"missed_{m}").cast("double"), F.col(f"actual_{m}").cast("double"))
        out += [f"actual_{m}", f"forecast_{m}", error.alias(f"{m}_error")]
    return grouped.select("brand_id", "country_id", "month", *out)
