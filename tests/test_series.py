"""Window and statistics operators on short series with known answers (made-up values)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardstat.operators.relational import keep_top_keys, top_k
from wardstat.operators.series import (
    above_minimum,
    calendar_fill,
    extreme_points,
    first_peak,
    mirror,
    moving_average,
    running_total,
    sign_runs,
    split_at_peak,
    time_bins,
)
from wardstat.operators.stats import pearson

D0 = dt.date(2021, 1, 1)


def series(spark, values, col="x"):
    rows = [(D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"date date, {col} bigint")


def test_pearson_zero_fill_and_skip(spark):
    rows = [(1, 2), (2, 4), (3, 7), (None, 20), (5, None)]
    df = spark.createDataFrame(rows, "x bigint, y bigint")
    r = df.agg(pearson("x", "y", zero_fill=True).alias("a"), pearson("x", "y").alias("b")).first()
    assert r["a"] == pytest.approx(-0.682264, abs=1e-6)
    assert r["b"] == pytest.approx(0.993399, abs=1e-6)
    const = spark.createDataFrame([(1, 2), (1, 3)], "x bigint, y bigint")
    assert const.agg(pearson("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1, 2)], "x bigint, y bigint")
    assert one.agg(pearson("x", "y")).first()[0] is None


def test_time_bins_fixed_width(spark):
    df = time_bins(series(spark, list(range(1, 11))), 3)
    sums = df.groupBy("bin_start").agg(F.sum("x").alias("s")).orderBy("bin_start").collect()
    assert [r["s"] for r in sums] == [10, 26, 19]
    assert (sums[1]["bin_start"] - sums[0]["bin_start"]).days == 4


def test_moving_average_rows_and_short_series(spark):
    got = moving_average(series(spark, list(range(1, 23))), "x", 20).orderBy("date").collect()
    assert [r["x_sma"] for r in got] == [10.5, 11.5, 12.5]
    assert moving_average(series(spark, list(range(1, 20))), "x", 20).count() == 0
    with_null = series(spark, [1] * 5 + [None] + [1] * 20)
    sma = [r["x_sma"] for r in moving_average(with_null, "x", 20).orderBy("date").collect()]
    assert sma[:2] == [None, None] and sma[-1] == 1.0


def test_running_total_above_minimum_and_mirror(spark):
    df = series(spark, [5, 3, 9])
    assert [r[0] for r in running_total(df, "x", name="c").orderBy("date").select("c").collect()] == [5, 8, 17]
    assert [r[0] for r in above_minimum(df, "x", name="a").orderBy("date").select("a").collect()] == [2, 0, 6]
    assert [r[0] for r in mirror(df, "x", name="m").orderBy("date").select("m").collect()] == [-9, -7, -13]


def test_peaks_extremes_and_phases(spark):
    df = series(spark, [1, 4, 2, 4, 1]).withColumn("k", F.lit("a"))
    peak = first_peak(df, "x", ["k"]).first()
    assert peak["peak_date"] == D0 + dt.timedelta(days=1) and peak["peak_x"] == 4
    kinds = sorted((r["kind"], r["date"]) for r in extreme_points(df, "x", ["k"]).collect())
    assert [k for k, _ in kinds] == ["max", "max", "min", "min"]
    phases = split_at_peak(df, "x", ["k"]).orderBy("date").collect()
    assert [r["growth"] for r in phases] == [1, None, None, None, None]
    assert [r["decline"] for r in phases] == [None, 4, 2, 4, 1]
    flat = series(spark, [3, 3]).withColumn("k", F.lit("a"))
    assert extreme_points(flat, "x", ["k"]).count() == 4


def test_sign_runs(spark):
    df = series(spark, [1, 2, 3, 3, 3, 1]).withColumn("k", F.lit("a"))
    runs = [(r["direction"], r["changes"]) for r in sign_runs(df, "x", ["k"]).orderBy("run_start").collect()]
    assert runs == [("growth", 2), ("flat", 2), ("decline", 1)]
    assert sign_runs(series(spark, [5]).withColumn("k", F.lit("a")), "x", ["k"]).count() == 0


def test_calendar_fill_marks_missing_days(spark):
    rows = [("a", D0, 1), ("a", D0 + dt.timedelta(days=3), None), ("b", D0, 2)]
    df = spark.createDataFrame(rows, "k string, date date, x bigint")
    got = calendar_fill(df, ["k"], "x").orderBy("k", "date").collect()
    assert [(r["k"], r["x"], r["reported"]) for r in got] == [
        ("a", 1, True), ("a", None, False), ("a", None, False), ("a", None, True), ("b", 2, True)]


def test_top_k_ties_and_semi_join(spark):
    totals = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 7)], "k string, v bigint")
    assert [r["k"] for r in top_k(totals, "v", "k", 3).collect()] == ["d", "a", "b"]
    detail = spark.createDataFrame([("a", 1), ("c", 2), ("d", 3)], "k string, x int")
    kept = keep_top_keys(detail, top_k(totals, "v", "k", 2), "k")
    assert sorted(r["k"] for r in kept.collect()) == ["a", "d"]


def test_sum_by_time_bin_fixed_and_calendar(spark):
    from wardstat.operators.series import sum_by_time_bin

    df = series(spark, list(range(1, 11)))
    fixed = sum_by_time_bin(df, "x", nbins=3).orderBy("date").collect()
    assert [r["x"] for r in fixed] == [10, 26, 19]
    rows = [(dt.date(2021, 1, 30), 1), (dt.date(2021, 1, 31), 2), (dt.date(2021, 2, 1), 4)]
    monthly = sum_by_time_bin(spark.createDataFrame(rows, "date date, x bigint"), "x").orderBy("date").collect()
    assert [(r["date"], r["x"]) for r in monthly] == [(dt.date(2021, 1, 1), 3), (dt.date(2021, 2, 1), 4)]


def test_project_and_sort(spark):
    from wardstat.operators.relational import project, sort_ascending

    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "k string, v int")
    out = sort_ascending(project(df, "k", doubled=F.col("v") * 2), "k").collect()
    assert [(r["k"], r["doubled"]) for r in out] == [(None, 2), ("a", 6), ("b", 4)]
