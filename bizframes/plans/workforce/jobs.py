"""Workforce attrition jobs over ``employees``, ``employee_surveys`` and ``manager_surveys``.

Every job takes ``(spark, tables_dir)``. Joins are on ``EmployeeID``; the surveys may repeat an
employee, and every joined survey row counts. Results that the report reads in a fixed order carry
that order; the others are unordered sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframes.operators import attrition as att
from bizframes.operators.frames import top_k
from bizframes.plans.workforce import risk
from bizframes.session import fresh_dir, stage
from bizframes.sources.tables import load_table

EMPLOYEE_SURVEY_QUESTIONS = {
    "Environment Satisfaction": "EnvironmentSatisfaction",
    "Job Satisfaction": "JobSatisfaction",
    "Work Life Balance": "WorkLifeBalance",
}
MANAGER_SURVEY_QUESTIONS = {
    "Job Involvement": "JobInvolvement",
    "Performance Rating": "PerformanceRating",
}
OWN_RECORD_DIMENSIONS = {
    "Job Satisfaction": "JobSatisfaction",
    "Job Involvement": "JobInvolvement",
}


def _employees(spark, tables_dir) -> DataFrame:
    return load_table(spark, tables_dir, "employees")


def employee_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee record, all columns unchanged, in ascending ``EmployeeID`` order."""
    return _employees(spark, tables_dir).orderBy("EmployeeID")


def attrition_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of leavers (``Attrition`` exactly ``'Yes'``)."""
    return att.attrition_count(_employees(spark, tables_dir))


def attrition_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall figure as leavers / stayers (odds, not a rate); null with no stayers."""
    return att.attrition_odds(_employees(spark, tables_dir))


def _survey_profile(spark, tables_dir, max_id=None) -> DataFrame:
    emp = _employees(spark, tables_dir).select("EmployeeID")
    if max_id is not None:
        emp = emp.where(F.col("EmployeeID") <= F.lit(max_id))
    es = load_table(spark, tables_dir, "employee_surveys")
    ms = load_table(spark, tables_dir, "manager_surveys").select("EmployeeID", "JobInvolvement",
                                                                  "PerformanceRating")
    # The id filter is inferred onto both survey scans, so only matching row groups are read.
    return (emp.join(es, "EmployeeID", "inner")
            .join(ms, "EmployeeID", "inner")
            .select(*[es[c] for c in es.columns], ms["JobInvolvement"], ms["PerformanceRating"]))


def survey_profile_first_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey answers and manager ratings of employees with ``EmployeeID <= 10`` (an id filter, not a limit)."""
    return _survey_profile(spark, tables_dir, max_id=10)


def survey_profile_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee survey rows with manager ratings for the whole workforce (inner joins)."""
    return _survey_profile(spark, tables_dir)


def attrition_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leavers per age band (bands without leavers absent), ordered by band label as text."""
    return att.leavers_by_band(_employees(spark, tables_dir)).orderBy("age_group")


def attrition_rate_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, leavers and rate per age band."""
    return att.attrition_by_band(_employees(spark, tables_dir)).orderBy("age_group")


def top_income_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest monthly incomes, ties broken by ascending ``EmployeeID``."""
    return top_k(_employees(spark, tables_dir), "MonthlyIncome", 10, tie_break="EmployeeID")


def attrition_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, leavers and rate per ``YearsAtCompany`` (null first)."""
    return (att.attrition_by(_employees(spark, tables_dir), "YearsAtCompany")
            .orderBy(F.col("YearsAtCompany").asc_nulls_first()))


def attrition_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, leavers and rate per exact ``Department`` text (null is a group)."""
    return att.attrition_by(_employees(spark, tables_dir), "Department")


def attrition_by_satisfaction_involvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition per job-satisfaction and per job-involvement level of the employee record, stacked."""
    return (att.attrition_by_dimensions(_employees(spark, tables_dir), OWN_RECORD_DIMENSIONS)
            .orderBy("category", F.col("metric").asc_nulls_first()))


def attrition_by_survey_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition per answer of each survey question, over employees inner-joined to each survey.

    Both surveys are reduced to ``(EmployeeID, answers array)`` and stacked, so a single join with
    the employees' leaver flag serves all five questions; answers are exploded after the join,
    which keeps the shuffled rows narrow.
    """
    def answers(df, questions):
        return df.select("EmployeeID", F.array(*[
            F.struct(F.lit(label).alias("category"), F.col(col).cast("int").alias("metric"))
            for label, col in questions.items()]).alias("answers"))

    stacked = answers(load_table(spark, tables_dir, "employee_surveys"), EMPLOYEE_SURVEY_QUESTIONS) \
        .unionByName(answers(load_table(spark, tables_dir, "manager_surveys"), MANAGER_SURVEY_QUESTIONS))
    emp = _employees(spark, tables_dir).select("EmployeeID", "Attrition")
    joined = emp.join(stacked, "EmployeeID", "inner").select("Attrition", F.inline("answers"))
    return (joined.groupBy("category", "metric").agg(*att._rate_aggs())
            .orderBy("category", F.col("metric").asc_nulls_first()))


def monthly_income_percentiles_approx(spark: SparkSession, tables_dir: str,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate income quartiles and 90th percentile per department, with exact headcount.

    ``percentile_approx`` merges per-partition quantile sketches (relative rank error about
    ``1 / accuracy``), so a department with most of the rows costs no more than any other.
    """
    pct = F.percentile_approx("MonthlyIncome", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (_employees(spark, tables_dir).groupBy("Department")
            .agg(F.count(F.lit(1)).alias("num_employees"), pct.alias("__p"))
            .select("Department", "num_employees",
                    *[F.col("__p")[i].cast("bigint").alias(name)
                      for i, name in enumerate(["p25", "p50", "p75", "p90"])]))


def _leave_probabilities(spark, tables_dir):
    surveys = [load_table(spark, tables_dir, name) for name in ("employee_surveys", "manager_surveys")]
    return risk.leave_probabilities(stage(risk.risk_features(_employees(spark, tables_dir), *surveys), "attrition-features"))


def attrition_risk_scoring(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """How likely each current employee (``Attrition`` exactly ``'No'``) is to leave.

    The model's accuracy on held-out employees is written to ``report_path``.
    """
    scores, report = _leave_probabilities(spark, tables_dir)
    report.write.mode("overwrite").parquet(report_path or fresh_dir(spark, "attrition-risk-report"))
    return scores.where(F.col("left") == 0).select("EmployeeID", "leave_probability")


def attrition_risk_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of employees held out of the risk model's training, and the share it labels right."""
    return _leave_probabilities(spark, tables_dir)[1]
