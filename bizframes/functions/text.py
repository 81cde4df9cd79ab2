"""Text and label expressions: lookups, composite keys, bands, rule labels, report file names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizframes.functions._util import as_col


def map_values(col, mapping: dict, default=None) -> Column:
    """Look a value up in a fixed mapping; matching is exact and case-sensitive.

    The mapping becomes a literal map, so the lookup stays inside generated code. Unknown values
    (and null) give ``default``.
    """
    c = as_col(col)
    literal_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    looked_up = F.when(c.isNotNull(), F.try_element_at(literal_map, c))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def composite_key(*cols, sep: str = "_") -> Column:
    """Join key parts with ``sep`` (``A_1``, ``5_2_20250614``); parts are cast to text.

    A null part is empty text, so keys that differ in which part is null stay different.
    """
    return F.concat_ws(sep, *[F.coalesce(as_col(c).cast("string"), F.lit("")) for c in cols])


def band(col, bands, default: str) -> Column:
    """Label numeric bands; the first matching band wins and anything unmatched (null too) gets ``default``.

    ``bands`` is a sequence of ``(label, low, high)`` with ``low <= x < high``; ``None`` leaves an
    end open.
    """
    c = as_col(col)
    expr = None
    for label, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (c >= F.lit(low))
        if high is not None:
            cond = cond & (c < F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def rule_label(cond: Column) -> Column:
    """1 where a rule holds, else 0; a rule that cannot be evaluated (null) gives 0."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def report_version(name, prefix: str) -> Column:
    """Parse a report file name ``<prefix>yyyy.MM.dd[ (n)].xlsx`` into a struct.

    The name must start with ``prefix``, then a 10-character date whose separators may be any
    character, then optionally white space and ``(digits)`` or ``()``, then any character and
    ``xlsx`` in lower case, ending there. Fields: ``valid`` (the name fits and the date is a real
    ``yyyy.MM.dd`` day), ``report_date`` and ``copy_no`` (the bracket number, 0 when absent or
    empty); both are null for an invalid name. ``name_ok`` tells whether the pattern alone fits.
    """
    c = as_col(name)
    pattern = "^" + _java_quote(prefix) + r"([0-9]{4}.[0-9]{2}.[0-9]{2})(\s*\(([0-9]*)\))?.xlsx$"
    name_ok = F.coalesce(c.rlike(pattern), F.lit(False))
    date_text = F.regexp_extract(c, pattern, 1)
    parsed = F.when(name_ok, F.try_to_date(date_text, "yyyy.MM.dd"))
    digits = F.regexp_extract(c, pattern, 3)
    copy_no = F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0))
    valid = name_ok & parsed.isNotNull()
    return F.struct(
        name_ok.alias("name_ok"),
        valid.alias("valid"),
        F.when(valid, parsed).alias("report_date"),
        F.when(valid, copy_no).alias("copy_no"),
    )


def _java_quote(text: str) -> str:
    """Quote text for a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
