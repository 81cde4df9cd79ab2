"""Monthly series operators: month densifying, trailing-median gap filling, hierarchical mean filling."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _list(cols):
    return [cols] if isinstance(cols, str) else list(cols)


def month_calendar(start: _dt.date | str, end: _dt.date | str) -> Column:
    """Array of first-of-month dates from ``start``'s month to ``end``'s month; empty when start is later."""
    lo = F.trunc(F.lit(str(start)).cast("date"), "month")
    hi = F.trunc(F.lit(str(end)).cast("date"), "month")
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<date>"))


def densify_months(df: DataFrame, keys, carry, date_col: str, start, end,
                   month_col: str | None = "month", year_col: str | None = "year") -> DataFrame:
    """Add a row for every calendar month a series lacks, from ``start`` to ``end`` (month starts).

    A series is a distinct ``keys`` value with its ``carry`` columns. Added rows carry the series
    columns, the date (and ``month``/``year`` taken from it); every other column is null. Existing
    rows are kept unchanged, including those outside the calendar.

    The calendar is generated per series with ``explode(sequence(...))`` (a generator, not a join
    against a calendar table) and existing months are removed with an anti join on the full key,
    whose sides are unique per key, so no key fans out.
    """
    keys, carry = _list(keys), _list(carry)
    series = df.select(*keys, *carry).distinct()
    generated = series.select("*", F.explode(month_calendar(start, end)).alias(date_col))
    missing = generated.join(df.select(*keys, date_col), [*keys, date_col], "left_anti")
    if month_col:
        missing = missing.withColumn(month_col, F.month(date_col))
    if year_col:
        missing = missing.withColumn(year_col, F.year(date_col))
    return df.unionByName(missing, allowMissingColumns=True)


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body`` (a one-element ``transform``)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _median_of_present(values: Column) -> Column:
    """Median of the non-null elements of a small array; null when there are none."""
    def median(p):
        k = F.size(p)
        return (F.when(k == 0, F.lit(None).cast("double"))
                .when(k % 2 == 1, F.element_at(p, ((k + 1) / 2).cast("int")))
                .otherwise((F.element_at(p, (k / 2).cast("int")) + F.element_at(p, (k / 2 + 1).cast("int"))) / 2))
    return _bind(F.array_sort(F.filter(values, lambda v: v.isNotNull())), median)


def fill_trailing_median(df: DataFrame, value: str, keys, order: str, n: int = 3) -> DataFrame:
    """Fill nulls of ``value`` with the median of the ``n`` rows before it in the series, counting fills.

    The rule is a recurrence, not a window: a filled value feeds the fills after it (``10, null, 30,
    null`` gives ``10, 10, 30, 10``, where a sliding median would end in 20). Each series is gathered
    into one array sorted by ``order`` and folded left to right with ``aggregate``; each step reads
    the last ``n`` output rows (filled values included), skips nulls among them, takes the median
    (the mean of two values; none leaves the null) and appends the row. Non-null values never change.

    Requires one row per series and ``order`` value. A series holds one row per month, so its array is
    bounded by the calendar length (a few dozen months), whatever the data volume; the fold runs
    JVM-side on the executor holding the series.
    """
    keys = _list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in [order] + [c for c in others if c != order]])
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(row)).alias("__rows"))

    vtype = dict(df.dtypes)[value]
    element_type = grouped.schema["__rows"].dataType.elementType.simpleString()

    def step(acc, x):
        previous = F.slice(acc, F.greatest(F.size(acc) - n + 1, F.lit(1)), n)
        estimate = _median_of_present(F.transform(previous, lambda e: e[value])).cast(vtype)
        return F.concat(acc, F.array(x.withField(value, F.coalesce(x[value], estimate))))

    initial = F.array().cast(f"array<{element_type}>")
    folded = grouped.select(*keys, F.aggregate("__rows", initial, step).alias("__out"))
    return folded.select(*keys, F.inline("__out")).select(*df.columns)


def level_means(df: DataFrame, value: str, level: str, within) -> DataFrame:
    """Plain mean and count of non-null ``value`` per non-null ``level`` and ``within`` columns."""
    within = _list(within)
    return (df.where(F.col(value).isNotNull() & F.col(level).isNotNull())
            .groupBy(level, *within)
            .agg(F.avg(value).alias("mean_value"), F.count(F.lit(1)).alias("num_values")))


def fill_from_level(df: DataFrame, value: str, level: str, within) -> DataFrame:
    """Fill nulls of ``value`` with the mean of its ``level`` group within ``within``; rows with a null
    level get nothing.

    The means are a partial + final aggregate joined back on the group key, so a hot group (a
    large brand) is pre-reduced on the mappers; the join's right side is unique per key and
    adaptive execution splits a skewed left side.
    """
    within = _list(within)
    means = level_means(df, value, level, within).drop("num_values")
    joined = df.join(means, [level, *within], "left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.col("mean_value"))) \
        .drop("mean_value").select(*df.columns)
