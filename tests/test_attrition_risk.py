"""Attrition risk against a separate Newton solution on features scaled with pandas."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from bizframes.plans.workforce import jobs, risk
from bizframes.session import fresh_dir
from tests.conftest import odd_dir
from tests.test_models import _newton_logistic


@pytest.mark.parametrize("odd", [False, True])
def test_probabilities_match_newton_solution(spark, tiny_dir, odd):
    folder = odd_dir() if odd else tiny_dir
    if folder is None:
        pytest.skip("no odd-rows tables")
    people, surveys, managers = (spark.read.parquet(f"{folder}/{n}.parquet").toPandas() for n in ("employees", "employee_surveys", "manager_surveys"))
    answers = surveys.groupby("EmployeeID")[["EnvironmentSatisfaction", "WorkLifeBalance"]].mean()
    people = people.merge(answers, on="EmployeeID", how="left").merge(managers[["EmployeeID", "PerformanceRating"]], on="EmployeeID", how="left")
    held_out = people["EmployeeID"].map(lambda i: int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) < 858993460)
    known = people["Attrition"].isin(["Yes", "No"])
    x = people[list(risk.FEATURES)].astype(float)
    train = x[known & ~held_out]
    x = ((x - train.mean()) / train.std(ddof=0).replace(0, np.nan)).fillna(0.0).to_numpy()
    label = (people["Attrition"] == "Yes").to_numpy(float)
    fit = (known & ~held_out).to_numpy()
    theta = _newton_logistic(x[fit], label[fit])
    margin = x @ theta[:-1] + theta[-1]
    expected = {i: 1 / (1 + np.exp(-m)) for i, m, a in zip(people["EmployeeID"], margin, people["Attrition"]) if a == "No"}

    path = fresh_dir(spark, "risk-report")
    got = {r.EmployeeID: r.leave_probability for r in jobs.attrition_risk_scoring(spark, folder, path).collect()}
    assert got == pytest.approx(expected, abs=1e-6)
    test = (known & held_out).to_numpy()
    report = spark.read.parquet(path).first()
    assert report.num_test == test.sum() and report.test_accuracy == pytest.approx(((margin > 0) == label)[test].mean())
