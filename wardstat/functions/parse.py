"""Typing rules for report text.

* A report day is text written exactly ``yyyy/MM/dd`` that names a real calendar date;
  anything else (other layouts, impossible dates, blanks) is NULL.
* A decimal value is text that reads as a decimal number once surrounding white space
  is removed; blanks and junk are NULL.
* A count is a decimal value truncated toward zero to a 32-bit int; values outside the
  int range are NULL.
* A staffing flag is ``y``/``yes`` (true) or ``n``/``no`` (false) in any case after
  trimming; anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DAY_FORMAT = "yyyy/MM/dd"
# Shape of a report day; the parser then rejects impossible dates such as 2021/02/30.
_DAY_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
# White space removed around free text before comparing it.
_SPACE = " \t\n\r\f\u000b"
# Twenty integer digits (beyond any int) and eighteen fractional digits; wider text is
# out of int range anyway.
_DECIMAL = DecimalType(38, 18)
# Plain or scientific notation, of any length.
_NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Removes surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(_SPACE))


def report_day(c: Column | str = "date") -> Column:
    """Parses a report day written exactly ``yyyy/MM/dd``; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(_DAY_SHAPE), F.try_to_date(c, DAY_FORMAT))


def to_decimal(c: Column | str) -> Column:
    """Reads text as a decimal number, ignoring surrounding white space; junk is NULL.

    Digits after the eighteenth fractional one are cut, not rounded.
    """
    text = _col(c).cast("string")
    cut = F.regexp_replace(text, r"(\.[0-9]{18})[0-9]+", "$1")
    return F.when(F.length(text) > 19, cut).otherwise(text).try_cast(_DECIMAL)


def is_decimal_text(c: Column | str) -> Column:
    """True when text is a decimal number, however long; false for blanks and junk."""
    return to_decimal(c).isNotNull() | strip_space(c).rlike(_NUMBER_SHAPE)


def is_negative_text(c: Column | str) -> Column:
    """True when text is a decimal number below zero, however long."""
    return is_decimal_text(c) & strip_space(c).rlike(r"^-[0-9.]*[1-9]")


def has_fraction_text(c: Column | str) -> Column:
    """True when text is a decimal number with a nonzero fractional part, however long."""
    text = strip_space(c)
    digits = F.regexp_replace(F.regexp_replace(text, "[eE].*", ""), "[+-]", "")
    exponent = F.coalesce(F.regexp_extract(text, "[eE](.*)", 1).try_cast("int"), F.lit(0))
    after_point = F.length(F.regexp_extract(digits, r"\.(.*)", 1)) - exponent
    number = F.regexp_replace(digits, r"\.", "")
    significant = F.rtrim(number, F.lit("0"))
    return is_decimal_text(c) & (significant != "") & (after_point > F.length(number) - F.length(significant))


def _whole(value: Column) -> Column:
    """Truncates a decimal toward zero to int; casting it directly can round the last digits up."""
    return F.when(value < 0, F.ceil(value)).otherwise(F.floor(value)).try_cast("int")


def to_count(c: Column | str) -> Column:
    """Reads text as a decimal number and truncates it toward zero to int.

    Blank, non-numeric and out-of-int-range text gives NULL, so a count never fails a
    query, whatever the ANSI setting.
    """
    # Nearly all counts are plain integers, which are read faster than decimals.
    return F.coalesce(_col(c).try_cast("int"), _whole(to_decimal(c)))


def add_measures(a: Column | str, b: Column | str) -> Column:
    """Adds two decimal values, then truncates to int; NULL if either side is NULL."""
    return _whole(F.try_add(to_decimal(a), to_decimal(b)))


def subtract_measures(a: Column | str, b: Column | str) -> Column:
    """``a - b`` on decimal values, truncated to int; NULL if either side is NULL.

    The result may be negative.
    """
    return _whole(F.try_subtract(to_decimal(a), to_decimal(b)))


def staffing_flag(c: Column | str) -> Column:
    """``y``/``yes`` is true and ``n``/``no`` false, in any case after trimming."""
    t = F.lower(strip_space(c))
    return F.when(t.isin("y", "yes"), F.lit(True)).when(t.isin("n", "no"), F.lit(False))


def clean_state(c: Column | str = "state") -> Column:
    """A state code trimmed and upper-cased, for matching against jurisdictions."""
    return F.upper(strip_space(c))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def scale(c: Column | str, divisor: float) -> Column:
    """Divides a series by a constant so two series can share an axis."""
    return _col(c) / F.lit(float(divisor))


def magnitude(c: Column | str, digits: int | None = None) -> Column:
    """Absolute value, rounded to ``digits`` decimals if given."""
    value = F.abs(_col(c))
    return value if digits is None else F.round(value, digits)
