"""Workforce attrition aggregates.

A leaver is a row whose ``Attrition`` text is exactly ``'Yes'`` and a stayer one whose text is exactly
``'No'``: case and white space matter and null is neither. All aggregates run as Spark partial +
final aggregates, so a hot group value is pre-reduced on every mapper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizframes.functions.text import band

LEAVER = "Yes"
STAYER = "No"

# Age bands as the attrition report defines them, first match wins: [low, high) bounds. Ages 34,
# 44 and 54 fall between bands and, like null ages, land in the default '>54'.
AGE_BANDS = (("<25", None, 25), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54))
AGE_BAND_DEFAULT = ">54"


def is_leaver(col="Attrition") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(LEAVER), F.lit(False))


def is_stayer(col="Attrition") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(STAYER), F.lit(False))


def age_band(col="Age", bands=AGE_BANDS, default: str = AGE_BAND_DEFAULT) -> Column:
    return band(col, bands, default)


def attrition_count(df: DataFrame) -> DataFrame:
    """One row: ``num_employees_quit``, the number of leavers."""
    return df.agg(F.count_if(is_leaver()).alias("num_employees_quit"))


def attrition_odds(df: DataFrame) -> DataFrame:
    """One row: leavers divided by stayers (odds); null when there are no stayers."""
    return df.agg(F.try_divide(F.count_if(is_leaver()).cast("double"),
                               F.count_if(is_stayer()).cast("double")).alias("attrition_odds"))


def _rate_aggs():
    return [
        F.count(F.lit(1)).alias("num_employees"),
        F.count_if(is_leaver()).alias("num_employees_quit"),
        F.try_divide(F.count_if(is_leaver()).cast("double"), F.count(F.lit(1)).cast("double"))
         .alias("attrition_rate"),
    ]


def attrition_by(df: DataFrame, dim) -> DataFrame:
    """Per value of ``dim`` (null is its own group): headcount, leavers and leavers / headcount."""
    return df.groupBy(dim).agg(*_rate_aggs())


def leavers_by_band(df: DataFrame, col: str = "Age", bands=AGE_BANDS, default: str = AGE_BAND_DEFAULT,
                    label: str = "age_group") -> DataFrame:
    """Leavers per band; bands without leavers are absent."""
    return (df.where(is_leaver())
            .groupBy(band(col, bands, default).alias(label))
            .agg(F.count(F.lit(1)).alias("num_employees_quit")))


def attrition_by_band(df: DataFrame, col: str = "Age", bands=AGE_BANDS, default: str = AGE_BAND_DEFAULT,
                      label: str = "age_group") -> DataFrame:
    """Headcount, leavers and rate per band; bands without employees are absent."""
    return df.groupBy(band(col, bands, default).alias(label)).agg(*_rate_aggs())


def attrition_by_dimensions(df: DataFrame, dims: dict, metric_type: str = "int") -> DataFrame:
    """Stacked per-dimension attrition: ``(category, metric, num_employees, num_employees_quit, attrition_rate)``.

    ``dims`` maps a category label to a column. Rows are unpivoted into (category, metric) pairs
    with one ``explode`` of a literal-labelled array, then grouped once, so the input is scanned a
    single time whatever the number of dimensions (a ``UNION ALL`` of per-dimension queries would
    scan it once per dimension).
    """
    pairs = F.array(*[F.struct(F.lit(label).alias("category"), F.col(col).cast(metric_type).alias("metric"))
                      for label, col in dims.items()])
    stacked = df.select(F.col("Attrition"), F.inline(pairs))
    return stacked.groupBy("category", "metric").agg(*_rate_aggs())
