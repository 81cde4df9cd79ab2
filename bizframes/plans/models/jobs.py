"""Model jobs: house-price regression and subscriber churn classification.

The split is keyed: a row is a test row when the first 8 hex digits of ``md5('42:' + id)`` are below
``ceil(0.2 * 2^32)``, so it is repeatable and independent of partitioning. Each job takes
``(spark, tables_dir)``; report rows are one aggregate over the table with the fitted
coefficients as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframes.functions import rule_label
from bizframes.operators import models as md
from bizframes.sources.tables import load_table

HOUSE_FEATURES = ("sqft", "year_built")
CHURN_FEATURES = ("tenure", "monthly_spend")


def churn_rule() -> F.Column:
    """The churn label rule: tenure under 12 months and monthly spend above 50 (both strict)."""
    return rule_label((F.col("tenure") < 12) & (F.col("monthly_spend") > 50))


def _houses(spark, tables_dir) -> DataFrame:
    return load_table(spark, tables_dir, "houses")


def _fit_houses(spark, tables_dir):
    usable = _houses(spark, tables_dir).where(F.col("sqft").isNotNull() & F.col("price").isNotNull())
    train, _ = md.train_test_split(usable, "id")
    return usable, md.fit_linear(train, HOUSE_FEATURES, "price")


def house_price_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every house with its ``train``/``test`` assignment."""
    return _houses(spark, tables_dir).select(
        "id", F.when(md.is_test("id"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def house_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of price on square feet and year built: coefficients, intercept, test MSE."""
    usable, model = _fit_houses(spark, tables_dir)
    test = md.is_test("id")
    err = F.pow(F.col("price") - model.margin(), 2)
    return usable.agg(
        F.lit(model.coefficients[0]).alias("coef_sqft"), F.lit(model.coefficients[1]).alias("coef_year_built"),
        F.lit(model.intercept).alias("intercept"),
        F.avg(F.when(test, err)).alias("test_mse"),
        F.count_if(~test).alias("num_train"), F.count_if(test).alias("num_test"))


def house_price_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every house with known square feet, its predicted price and residual."""
    _, model = _fit_houses(spark, tables_dir)
    scored = _houses(spark, tables_dir).where(F.col("sqft").isNotNull())
    return scored.select("id", "price", model.margin().alias("predicted_price"),
                         (F.col("price") - model.margin()).alias("residual"))


def _subscribers(spark, tables_dir) -> DataFrame:
    return load_table(spark, tables_dir, "subscribers")


def churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber with the rule-derived churn label."""
    return _subscribers(spark, tables_dir).select("id", "tenure", "monthly_spend", churn_rule().alias("churn"))


def _fit_churn(spark, tables_dir):
    usable = _subscribers(spark, tables_dir).where(F.col("monthly_spend").isNotNull()) \
        .withColumn("churn", churn_rule())
    train, _ = md.train_test_split(usable, "id")
    return usable, md.fit_logistic(train, CHURN_FEATURES, "churn", c=1.0)


def churn_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression of the churn label: coefficients, intercept, test accuracy."""
    usable, model = _fit_churn(spark, tables_dir)
    test = md.is_test("id")
    correct = (md.predicted_class(model) == F.col("churn")).cast("double")
    return usable.agg(
        F.lit(model.coefficients[0]).alias("coef_tenure"), F.lit(model.coefficients[1]).alias("coef_monthly_spend"),
        F.lit(model.intercept).alias("intercept"),
        F.avg(F.when(test, correct)).alias("test_accuracy"),
        F.count_if(~test).alias("num_train"), F.count_if(test).alias("num_test"))


def churn_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber with known spend: rule label, fitted churn probability, predicted class."""
    usable, model = _fit_churn(spark, tables_dir)
    return usable.select("id", "churn", md.probability(model).alias("churn_probability"),
                         md.predicted_class(model).alias("predicted"))
