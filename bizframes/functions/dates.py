"""Date parsing and formatting as Column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizframes.functions._util import as_col

# Claim-date layouts accepted by the claims jobs, tried in this order: ISO day, US month-first day,
# ISO date-time (its date part is kept).
CLAIM_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy-MM-dd HH:mm:ss")


def parse_date(col, formats=CLAIM_DATE_FORMATS, strict: bool = False) -> Column:
    """Parse text into a date with the first format that fits the whole text.

    Text that fits no format, or names an impossible day such as ``2025-02-30``, gives null.
    With ``strict=True`` such text raises an error instead (ANSI ``to_date``), for inputs that are
    machine-written and must never be malformed.
    """
    c = as_col(col)
    attempts = []
    for fmt in formats:
        has_time = any(part in fmt for part in ("H", "m:", "s"))
        if strict:
            attempts.append(F.to_date(c, fmt))
        elif has_time:
            attempts.append(F.to_date(F.try_to_timestamp(c, F.lit(fmt))))
        else:
            attempts.append(F.try_to_date(c, fmt))
    return attempts[0] if len(attempts) == 1 else F.coalesce(*attempts)


def format_date(col, fmt: str = "yyyy-MM-dd", null_token: str | None = None) -> Column:
    """Format a date as text (``yyyy-MM-dd``, ``yyyyMM``, ``yyyyMMdd``...); null gives ``null_token``."""
    out = F.date_format(as_col(col), fmt)
    return out if null_token is None else F.coalesce(out, F.lit(null_token))


def month_start(year, month) -> Column:
    """First day of the month from year and month columns; an impossible month is an error."""
    return F.make_date(as_col(year), as_col(month), F.lit(1))


def month_of(col) -> Column:
    """First day of the month holding a date or timestamp, as a date."""
    return F.trunc(F.to_date(as_col(col)), "month")


def run_bounds(as_of: _dt.date | str | None = None) -> tuple[Column, Column]:
    """(start of month, day) for a run date: ``as_of`` when given, else today's UTC date.

    Jobs take ``as_of`` explicitly; the clock is only the default for interactive use.
    """
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.trunc(day, "month"), day
