"""Validation operators: repeated keys and unknown references, as reports and as guards.

The reports are ordinary DataFrames. The guards run one bounded action: they fetch at most
``sample`` offending keys to the driver to build the error message, never the whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """Raised when an input breaks a rule a job depends on."""


def _as_list(cols):
    return [cols] if isinstance(cols, str) else list(cols)


def key_counts(df: DataFrame, keys) -> DataFrame:
    """Rows per key; null key parts group together (``GROUP BY`` semantics)."""
    return df.groupBy(*_as_list(keys)).agg(F.count(F.lit(1)).alias("occurrences"))


def duplicate_rows(df: DataFrame, keys) -> DataFrame:
    """Every row whose key occurs more than once, with ``occurrences``; null equals null in keys.

    The counts come from a partial aggregate (skew-safe), and only the repeated keys are joined
    back to the rows with null-safe equality, so no window has to hold a hot key in one task.
    """
    keys = _as_list(keys)
    repeated = key_counts(df, keys).where(F.col("occurrences") > 1)
    renamed = repeated.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "occurrences")
    cond = [df[k].eqNullSafe(renamed[f"__k{i}"]) for i, k in enumerate(keys)]
    return df.join(renamed, cond, "inner").drop(*[f"__k{i}" for i in range(len(keys))])


def conflicting_keys(df: DataFrame, keys, values) -> DataFrame:
    """Keys holding more than one distinct combination of ``values`` (null equals null).

    Returns the keys with ``num_rows`` and ``num_versions``; exact repeats alone never conflict.
    """
    keys, values = _as_list(keys), _as_list(values)
    versions = df.groupBy(*keys, *values).agg(F.count(F.lit(1)).alias("__n"))
    return (versions.groupBy(*keys)
            .agg(F.sum("__n").alias("num_rows"), F.count(F.lit(1)).alias("num_versions"))
            .where(F.col("num_versions") > 1))


def require_unique(df: DataFrame, keys, what: str = "input", sample: int = 20) -> None:
    """Raise listing up to ``sample`` keys that repeat."""
    keys = _as_list(keys)
    bad = key_counts(df, keys).where(F.col("occurrences") > 1).limit(sample).collect()
    if bad:
        listing = "; ".join(", ".join(f"{k}={row[k]}" for k in keys) for row in bad)
        raise DataQualityError(f"{what}: repeated key(s) {keys}: {listing}")


def require_single_version(df: DataFrame, keys, values, what: str = "input", sample: int = 20) -> None:
    """Raise listing up to ``sample`` keys that hold conflicting values."""
    keys = _as_list(keys)
    bad = conflicting_keys(df, keys, values).limit(sample).collect()
    if bad:
        listing = "; ".join(", ".join(f"{k}={row[k]}" for k in keys) for row in bad)
        raise DataQualityError(f"{what}: conflicting values for {keys}: {listing}")


def missing_keys(df: DataFrame, dim: DataFrame, on: str, dim_on: str | None = None) -> DataFrame:
    """Distinct values of ``on`` that match no ``dim`` row exactly; null never matches."""
    dim_on = dim_on or on
    ref = dim.select(F.col(dim_on).alias("__ref")).distinct()
    return (df.select(on).distinct()
            .join(ref, F.col(on) == F.col("__ref"), "left_anti"))


def require_references(df: DataFrame, dim: DataFrame, on: str, dim_on: str | None = None,
                       what: str = "input", sample: int = 20) -> None:
    """Raise listing up to ``sample`` values of ``on`` that ``dim`` lacks."""
    bad = missing_keys(df, dim, on, dim_on).limit(sample).collect()
    if bad:
        raise DataQualityError(f"{what}: unknown {on}: " + ", ".join(str(r[on]) for r in bad))
