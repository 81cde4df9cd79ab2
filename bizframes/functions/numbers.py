"""Number coercion and the profit arithmetic, as null-safe Column expressions.

Spark runs with ANSI mode on, where ``1/0`` and bad casts raise; everything here uses ``try_*``
functions so that bad input gives null (or the stated default) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizframes.functions._util import as_col

# Plain decimal text: optional sign, digits, optional decimal point and digits. Anything else
# (thousands separators, 'NaN', trailing letters, empty text) is not a number.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def to_number(col, default: float | None = 0.0) -> Column:
    """Text to double when it is plain decimal text, else ``default``."""
    c = as_col(col)
    parsed = F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
    return parsed if default is None else F.coalesce(parsed, F.lit(float(default)))


def to_int(col, default: int | None = 0) -> Column:
    """Text to a long, truncating toward zero, when it is plain decimal text, else ``default``."""
    out = to_number(col, default=None).try_cast("long")
    return out if default is None else F.coalesce(out, F.lit(int(default)))


def nan_to_null(col) -> Column:
    """Double NaN to null; other values unchanged."""
    c = as_col(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def blank_to_null(col) -> Column:
    """Empty text to null (white space is kept as text)."""
    c = as_col(col)
    return F.nullif(c, F.lit(""))


def require_integer(name: str) -> Column:
    """A column as a long under its own name; a missing value stops the job with the column's name."""
    return F.when(F.col(name).isNull(), F.raise_error(F.lit(f"missing {name} where one is required"))).otherwise(F.col(name).cast("bigint")).alias(name)


def unit_rate(amount, quantity) -> Column:
    """``amount / quantity`` when quantity is positive, else null."""
    a, q = as_col(amount), as_col(quantity)
    return F.when(q > 0, a / q)


def dampen_condition(unit, plan, actual, threshold: float = 300.0) -> Column:
    """True when unit profit is above the threshold and actual sales beat the plan; null counts as false."""
    u, p, a = as_col(unit), as_col(plan), as_col(actual)
    return F.coalesce((u > F.lit(threshold)) & (a > p), F.lit(False))


def dampen(unit, plan, actual, threshold: float = 300.0) -> Column:
    """Dampen an outlying unit profit by the log-ratio rule.

    When ``unit > threshold`` and ``actual > plan`` (both strict; a null operand means the row is
    normal) the value becomes ``unit * (1 + ln r) / r`` with ``r = actual / plan``. A plan of 0 makes
    ``r`` undefined, so the result is null and the allocated profit later becomes 0; a ratio at or
    below 0 also gives null. Other rows keep ``unit``.
    """
    u, p, a = as_col(unit), as_col(plan), as_col(actual)
    ratio = F.try_divide(a.cast("double"), p.cast("double"))
    ratio = F.when(ratio > 0, ratio)
    damped = u * (F.lit(1.0) + F.log(ratio)) / ratio
    return F.when(dampen_condition(u, p, a, threshold), damped).otherwise(u)


def line_profit(quantity, unit) -> Column:
    """Allocated profit of a sales line: ``quantity * unit``, 0 when unit profit is missing."""
    return F.coalesce(as_col(quantity) * as_col(unit), F.lit(0.0))
