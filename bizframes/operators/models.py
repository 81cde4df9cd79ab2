"""Model operators: a keyed train/test split, MLlib least squares and L2 logistic regression, scoring.

Fitting runs on MLlib (one distributed pass per iteration over the training rows); only the fitted
coefficients reach the driver. Scoring is written as plain column arithmetic with the coefficients
as literals, so it stays inside whole-stage generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 42
TEST_SHARE = 0.2


def split_hash(key: str, seed: int = SPLIT_SEED) -> Column:
    """The first 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned 32-bit integer."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_threshold(test_share: float = TEST_SHARE) -> int:
    """Hash values below this are test rows: ``ceil(test_share * 2^32)``."""
    return int(math.ceil(test_share * 2 ** 32))


def is_test(key: str, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """True for the test share of keys; depends on the key only, never on partitioning or order."""
    return split_hash(key, seed) < F.lit(split_threshold(test_share))


def train_test_split(df: DataFrame, key: str, test_share: float = TEST_SHARE,
                     seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    test = is_test(key, seed, test_share)
    return df.where(~test), df.where(test)


def assemble(df: DataFrame, features, label: str | None = None, out: str = "features") -> DataFrame:
    cols = list(features) + ([label] if label else [])
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df.select(*cols))


@dataclass(frozen=True)
class LinearModel:
    features: tuple
    coefficients: tuple
    intercept: float

    def margin(self) -> Column:
        expr = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients):
            expr = expr + F.lit(coef) * F.col(name).cast("double")
        return expr


def fit_linear(train: DataFrame, features, label: str) -> LinearModel:
    """Ordinary least squares with an intercept (normal equations, no penalty, no scaling)."""
    features = tuple(features)
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    model = lr.fit(assemble(train, features, label))
    return LinearModel(features, tuple(float(c) for c in model.coefficients), float(model.intercept))


def fit_logistic(train: DataFrame, features, label: str, c: float = 1.0, num_rows: int | None = None,
                 tol: float = 1e-12, max_iter: int = 1000) -> LinearModel:
    """Binary logistic regression minimising ``0.5 * |w|^2 / c + sum of log losses`` on raw features.

    MLlib minimises the mean log loss plus ``regParam / 2 * |w|^2``, so ``regParam = 1 / (c * n)``
    with ``n`` training rows gives the same minimiser; features are not standardised and the
    intercept is not penalised. ``n`` is counted with one action unless given.
    """
    features = tuple(features)
    n = num_rows if num_rows is not None else train.count()
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=tol, maxIter=max_iter,
                            family="binomial")
    model = lr.fit(assemble(train.withColumn(label, F.col(label).cast("double")), features, label))
    return LinearModel(features, tuple(float(x) for x in model.coefficients), float(model.intercept))


def probability(model: LinearModel) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-model.margin()))


def predicted_class(model: LinearModel) -> Column:
    """1 when the fitted probability exceeds 0.5 (a positive margin), else 0."""
    return F.when(model.margin() > 0, F.lit(1)).otherwise(F.lit(0))


def mse(label: str, prediction: Column) -> Column:
    return F.avg(F.pow(F.col(label) - prediction, 2))


def accuracy(label: str, prediction: Column) -> Column:
    return F.avg((F.col(label) == prediction).cast("double"))
