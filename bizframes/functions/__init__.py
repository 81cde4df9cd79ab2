"""Column expressions used by the jobs; all are built-in Spark functions, so they run JVM-side."""

from bizframes.functions.dates import (CLAIM_DATE_FORMATS, format_date, month_of, month_start,
                                       parse_date, run_bounds)
from bizframes.functions.numbers import (PLAIN_DECIMAL, blank_to_null, require_integer, dampen,
                                         dampen_condition, line_profit, nan_to_null, to_int,
                                         to_number, unit_rate)
from bizframes.functions.text import band, composite_key, map_values, report_version, rule_label

__all__ = [
    "CLAIM_DATE_FORMATS", "PLAIN_DECIMAL", "band", "blank_to_null", "require_integer", "composite_key",
    "dampen", "dampen_condition", "format_date", "line_profit", "map_values", "month_of",
    "month_start", "nan_to_null", "parse_date", "report_version", "rule_label", "run_bounds",
    "to_int", "to_number", "unit_rate",
]
