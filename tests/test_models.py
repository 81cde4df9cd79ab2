"""Model jobs: SQL parity where a closed form exists, and an independent Newton solve for the logistic fit."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from bizframes.operators import models as md
from bizframes.plans.models import jobs, reference_sql
from tests.conftest import odd_dir
from tests.oracle import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, tiny_dir, name):
    assert_same(getattr(jobs, name)(spark, tiny_dir), tiny_dir, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, name):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd-rows tables")
    assert_same(getattr(jobs, name)(spark, folder), folder, SQL[name])


def test_split_hash_matches_python_md5(spark):
    df = spark.createDataFrame([(i,) for i in [0, 1, 17, 123456789, -5]], "id long")
    got = {r.id: r.h for r in df.select("id", md.split_hash("id").alias("h")).collect()}
    for key, value in got.items():
        assert value == int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
    assert md.split_threshold(0.2) == 858993460


def test_split_is_disjoint_complete_and_partition_independent(spark, tiny_dir):
    houses = spark.read.parquet(f"{tiny_dir}/houses.parquet")
    a = {r.id: r.split for r in jobs.house_price_split(spark, tiny_dir).collect()}
    b = {r.id: r.split for r in houses.repartition(7).select(
        "id", md.is_test("id").alias("t")).selectExpr("id", "if(t, 'test', 'train') AS split").collect()}
    assert a == b and len(a) == houses.count()
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.1 < share < 0.3


def _newton_logistic(x, y, iters=100):
    """Minimise 0.5*|w|^2 + sum log(1 + exp(-s (w.x + b))) by Newton steps (intercept unpenalised)."""
    n, k = x.shape
    design = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(k + 1)
    penalty = np.diag([1.0] * k + [0.0])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-design @ theta))
        grad = design.T @ (p - y) + penalty @ theta
        hess = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return theta


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01"])
def test_logistic_fit_matches_newton_solution(spark, folder_name):
    from tests.conftest import data_root
    folder = str(data_root() / folder_name)
    pdf = spark.read.parquet(f"{folder}/subscribers.parquet").toPandas()
    pdf = pdf[pdf["monthly_spend"].notna()]
    h = pdf["id"].map(lambda i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16))
    train = pdf[h >= 858993460]
    y = ((train["tenure"] < 12) & (train["monthly_spend"] > 50)).astype(float).to_numpy()
    theta = _newton_logistic(train[["tenure", "monthly_spend"]].to_numpy(float), y)
    row = jobs.churn_classification(spark, folder).first()
    assert row.coef_tenure == pytest.approx(theta[0], rel=1e-4, abs=1e-6)
    assert row.coef_monthly_spend == pytest.approx(theta[1], rel=1e-4, abs=1e-6)
    assert row.intercept == pytest.approx(theta[2], rel=1e-4, abs=1e-6)
    assert row.num_train == len(train)
    test = pdf[h < 858993460]
    margin = theta[0] * test["tenure"] + theta[1] * test["monthly_spend"] + theta[2]
    label = (test["tenure"] < 12) & (test["monthly_spend"] > 50)
    assert row.test_accuracy == pytest.approx(float(((margin > 0) == label).mean()))


def test_churn_scoring_is_consistent(spark, tiny_dir):
    rows = jobs.churn_scoring(spark, tiny_dir).collect()
    assert rows and all(0.0 < r.churn_probability < 1.0 for r in rows)
    assert all(r.predicted == (1 if r.churn_probability > 0.5 else 0) for r in rows)
