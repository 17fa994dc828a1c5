"""Typing rules for raw report text."""

import datetime as dt

from pyspark.sql import functions as F

from wardstat.functions import (
    add_measures,
    clean_state,
    has_fraction_text,
    is_decimal_text,
    is_negative_text,
    report_day,
    staffing_flag,
    subtract_measures,
    to_count,
)


def test_report_day_accepts_only_exact_real_dates(spark):
    texts = ["2020/01/05", "2021/02/30", "2020/13/01", "TBD", "", "2020/1/5", "1/5/2020",
             "2020-01-05", None, "0000/00/00", " 2020/01/05", "2020/02/29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(report_day("t")).collect()]
    assert got == [dt.date(2020, 1, 5), None, None, None, None, None, None, None, None, None, None,
                   dt.date(2020, 2, 29)]


def test_counts_truncate_toward_zero_and_reject_junk(spark):
    texts = ["12.7", "-12.7", " 12 ", "12\t", "-1", "0x1F", "1,204", "n/a", "NA", "-", "unk",
             "null", "", " ", None, "2147483647", "2147483648", "0.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_count("t")).collect()]
    assert got == [12, -12, 12, 12, -1, None, None, None, None, None, None, None, None, None, None,
                   2147483647, None, 0]


def test_long_numbers_are_cut_and_still_count_as_numbers(spark):
    texts = ["0.9999999999999999999", "-0.9999999999999999999", "1" * 30, " " + "1" * 30 + ".5 ", "1.5e2", "1" * 30 + "x", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(to_count("t"), is_decimal_text("t")).collect()
    assert [tuple(r) for r in got] == [(0, True), (0, True), (None, True), (None, True), (150, True), (None, False), (None, False), (None, None)]


def test_measures_combine_as_decimals_before_truncation(spark):
    df = spark.createDataFrame([("1.6", "1.6"), ("5", None), ("2", "x"), ("10", "2.5")], "a string, b string")
    got = df.select(add_measures("a", "b"), subtract_measures("a", "b")).collect()
    assert [tuple(r) for r in got] == [(3, 0), (None, None), (None, None), (12, 7)]


def test_staffing_flags_and_state_cleaning(spark):
    df = spark.createDataFrame([(" Yes ",), ("y",), ("N",), ("no",), ("maybe",), (None,)], "t string")
    assert [r[0] for r in df.select(staffing_flag("t")).collect()] == [True, True, False, False, None, None]
    df = spark.createDataFrame([(" tx",), ("Ny\t",), (None,)], "t string")
    assert [r[0] for r in df.select(clean_state(F.col("t"))).collect()] == ["TX", "NY", None]


def _python_count(text):
    """Plain-Python statement of the count rule, for comparison."""
    import decimal
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return None
    value = int(decimal.Decimal(t))  # int() truncates toward zero
    return value if -2**31 <= value < 2**31 else None


def _python_day(text):
    import re

    if text is None or not re.fullmatch(r"\d{4}/\d{2}/\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y/%m/%d").date()
    except ValueError:
        return None


def test_typing_rules_match_plain_python_on_random_text(spark):
    import random

    rng = random.Random(7)
    pieces = ["0", "1", "7", "9", "12", "2147483647", "2147483648", ".", "-", "+", " ", "\t", "x", "5", "00"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 4))) for _ in range(600)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_count("t")).collect()]
    assert got == [_python_count(t) for t in texts]

    days = []
    for _ in range(400):
        y, m, d = rng.randint(1999, 2025), rng.randint(0, 13), rng.randint(0, 32)
        sep = rng.choice(["/", "/", "/", "-"])
        days.append(f"{y:04d}{sep}{m:02d}{sep}{d:02d}" if rng.random() < 0.9 else f"{y}/{m}/{d}")
    df = spark.createDataFrame([(t,) for t in days], "t string")
    assert [r[0] for r in df.select(report_day("t")).collect()] == [_python_day(t) for t in days]


def test_signs_and_fractions_of_long_numbers(spark):
    long = "9" * 45
    texts = ["-1", "-0.0", " -0.5 ", "1.50", "10e-1", "15e-1", "1.5e1", "1.25e1", f"-{long}", f"{long}.5", f"{long}.0", "1e-30", ".", "-", "n/a", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select("t", has_fraction_text("t"), is_negative_text("t")).collect()
    assert {r[0] for r in found if r[1]} == {" -0.5 ", "1.50", "15e-1", "1.25e1", f"{long}.5", "1e-30"}
    assert {r[0] for r in found if r[2]} == {"-1", " -0.5 ", f"-{long}"}
