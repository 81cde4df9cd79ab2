"""How likely each employee is to leave, learnt from those who left and those who stayed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframes.operators import models as md

OWN_FEATURES = ("Age", "MonthlyIncome", "YearsAtCompany", "JobSatisfaction", "JobInvolvement")
SURVEY_FEATURES = ("EnvironmentSatisfaction", "WorkLifeBalance")
MANAGER_FEATURES = ("PerformanceRating",)
FEATURES = OWN_FEATURES + SURVEY_FEATURES + MANAGER_FEATURES


def risk_features(employees: DataFrame, employee_surveys: DataFrame, manager_surveys: DataFrame) -> DataFrame:
    """``EmployeeID``, the eight features and ``left``: 1 for leavers, 0 for stayers, null when unknown.

    An employee who answered a survey twice has the mean of the answers; without a survey they are null.
    """
    answers = employee_surveys.groupBy("EmployeeID").agg(*[F.avg(c).alias(c) for c in SURVEY_FEATURES])
    left = F.when(F.col("Attrition") == "Yes", 1).when(F.col("Attrition") == "No", 0)
    return (employees.select("EmployeeID", *OWN_FEATURES, left.alias("left"))
            .join(answers, "EmployeeID", "left").join(manager_surveys.select("EmployeeID", *MANAGER_FEATURES), "EmployeeID", "left"))


def scaled(rows: DataFrame, train: DataFrame, features=FEATURES) -> DataFrame:
    """The features less their mean over ``train``, in standard deviations; null and constant ones are 0.

    One row of means and deviations comes back to the driver.
    """
    found = train.agg(*[f(F.col(c).cast("double")).alias(f"{kind}_{c}") for c in features for kind, f in (("mean", F.avg), ("deviation", F.stddev_pop))]).first()

    def one(c: str):
        mean, deviation = found[f"mean_{c}"], found[f"deviation_{c}"]
        return (F.coalesce((F.col(c) - F.lit(mean)) / F.lit(deviation), F.lit(0.0)) if deviation else F.lit(0.0)).alias(c)
    return rows.select(*[one(c) if c in features else F.col(c) for c in rows.columns])


def leave_probabilities(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each employee's ``leave_probability``, and a one-row report of the model on held-out employees.

    A fifth of the employees with a known label, chosen by a hash of the id, takes no part in scaling and
    fitting. The report has their number and the share whose label the model gets right.
    """
    known = F.col("left").isNotNull()
    features = scaled(rows, rows.where(known & ~md.is_test("EmployeeID")))
    train, test = md.train_test_split(features.where(known), "EmployeeID")
    model = md.fit_logistic(train, FEATURES, "left", c=1.0)
    report = test.agg(F.count("*").alias("num_test"), md.accuracy("left", md.predicted_class(model)).alias("test_accuracy"))
    return features.select("EmployeeID", "left", md.probability(model).alias("leave_probability")), report
