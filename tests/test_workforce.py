"""Workforce jobs against their reference SQL, plus the rules the SQL cannot show."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizframes.operators import attrition as att
from bizframes.plans.workforce import jobs, reference_sql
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


def test_odds_and_rate_examples(spark):
    df = spark.createDataFrame([(1, "Yes"), (2, "No"), (3, "No"), (4, "No"), (5, "No"),
                                (6, "yes"), (7, "No "), (8, None)], "EmployeeID long, Attrition string")
    assert att.attrition_odds(df).first()[0] == pytest.approx(0.25)
    row = att.attrition_by(df.withColumn("d", F.lit(1)), "d").first()
    assert (row.num_employees, row.num_employees_quit) == (8, 1)
    no_stayers = spark.createDataFrame([(1, "Yes")], "EmployeeID long, Attrition string")
    assert att.attrition_odds(no_stayers).first()[0] is None


def test_age_bands_gaps_go_to_default(spark):
    ages = [24, 25, 33, 34, 44, 53, 54, None]
    df = spark.createDataFrame([(a,) for a in ages], "Age int")
    got = [r[0] for r in df.select(att.age_band("Age")).collect()]
    assert got == ["<25", "25-34", "25-34", ">54", ">54", "45-54", ">54", ">54"]


def test_income_percentiles_within_rank_bound(spark, tiny_dir):
    out = {r.Department: r for r in jobs.monthly_income_percentiles_approx(spark, tiny_dir).collect()}
    pdf = spark.read.parquet(f"{tiny_dir}/employees.parquet").toPandas()
    for dept, group in pdf.groupby(pdf["Department"].fillna("\0null"), dropna=False):
        key = None if dept == "\0null" else dept
        incomes = sorted(group["MonthlyIncome"].tolist())
        n = len(incomes)
        row = out[key]
        assert row.num_employees == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            value = row[name]
            ranks = [i + 1 for i, v in enumerate(incomes) if v == value]
            assert ranks, f"{name} is not a value of the group"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (dept, name)
