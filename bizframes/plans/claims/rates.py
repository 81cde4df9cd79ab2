"""How many orders end in a claim, and what the claims amount to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframes.functions import month_of
from bizframes.plans.claims.cleaning import latest_claims


def claim_rates(orders: DataFrame, sheet: DataFrame) -> DataFrame:
    """Orders, claimed orders and their amounts per sales channel and purchase month.

    An order can have several claims. They are added up per order before the join, so it meets one row
    at most and its own total counts once. Orders without a sales channel are left out, as in the claim
    load; a null purchase date forms a group of its own.
    """
    claims = (latest_claims(sheet).groupBy(F.col("order_id").alias("claimed_order"))
              .agg(F.count("*").alias("num_claims"), F.sum("case_amount").alias("case_amount")))
    sold = orders.where(F.col("sales_channel_id") != 0).join(claims, F.col("order_id") == F.col("claimed_order"), "left")
    grouped = sold.groupBy(F.col("sales_channel_id").cast("bigint").alias("sales_channel_id"), month_of("purchased_date").alias("purchase_month")).agg(
        F.count("*").alias("num_orders"), F.count("claimed_order").alias("claimed_orders"),
        F.coalesce(F.sum("num_claims"), F.lit(0)).cast("bigint").alias("num_claims"),
        F.sum("order_total").alias("order_total"), F.coalesce(F.sum("case_amount"), F.lit(0.0)).alias("case_amount"))
    return grouped.select("sales_channel_id", "purchase_month", "num_orders", "claimed_orders",
                          (F.col("claimed_orders") / F.col("num_orders")).alias("claim_rate"), "num_claims", "order_total", "case_amount")
