"""Column functions that type the raw report text.

Reports arrive as text, exactly as a schema-less CSV read gives them. These helpers turn
that text into days, counts, decimals, flags and state codes with built-in Spark
expressions only, so they stay inside whole-stage code generation.
"""

from wardstat.functions.parse import (
    DAY_FORMAT,
    add_measures,
    clean_state,
    has_fraction_text,
    is_decimal_text,
    is_negative_text,
    magnitude,
    month_start,
    report_day,
    scale,
    staffing_flag,
    strip_space,
    subtract_measures,
    to_count,
    to_decimal,
    week_start,
)

__all__ = [
    "DAY_FORMAT",
    "add_measures",
    "clean_state",
    "has_fraction_text",
    "is_decimal_text",
    "is_negative_text",
    "magnitude",
    "month_start",
    "report_day",
    "scale",
    "staffing_flag",
    "strip_space",
    "subtract_measures",
    "to_count",
    "to_decimal",
    "week_start",
]
