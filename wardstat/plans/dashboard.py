"""Tables behind the capacity dashboard.

The dashboard shows, for an open date range ``lo < day < hi``: a state map and ranking
of one metric (COVID ward beds, ICU beds or deaths), national deaths with bins and a
running total, and one state's drill-down history. ``common_beds`` is
``inpatient_beds_used_covid``; ``icu_beds`` is pediatric ICU occupancy plus confirmed
adult COVID ICU patients, added as decimals before truncation. The map and history use
complete rows only (all three metrics present); the death views need only deaths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.operators.relational import (
    as_date,
    check_metric,
    check_open_range,
    drop_incomplete,
    filter_key,
    skip_first,
    sum_by,
    with_position,
)
from wardstat.operators.series import running_total, time_bins
from wardstat.plans import sql
from wardstat.plans.common import reports

# Default start of the dashboard range.
DASH_LO = dt.date(2020, 4, 12)
# Dates the slider leaves out at the start of the calendar.
SLIDER_SKIP = 102
# Bins of the death chart and the drill-down.
NBINS = 80


# Typed columns every dashboard table reads.
DASH_COLUMNS = ["state", "date", "deaths_covid", "inpatient_beds_used_covid", "icu_beds"]
_METRICS = ["deaths", "common_beds", "icu_beds"]


def dashboard_reports(spark: SparkSession, tables_dir: str, lo=None, hi=None) -> DataFrame:
    """The report rows typed to ``DASH_COLUMNS``; ``lo``/``hi`` prune on the raw day text."""
    return reports(spark, tables_dir, DASH_COLUMNS, lo, hi if not isinstance(hi, Column) else None)


def latest_day(typed: DataFrame, lo) -> Column:
    """The latest valid report day, as a scalar subquery inside the calling plan.

    The query fails if that day isn't after ``lo``, as a given range would.
    """
    last = F.max("date")
    empty = F.raise_error(F.lit("empty date range: lo is not before the latest report day")).cast("date")
    return typed.agg(F.when(last <= F.lit(as_date(lo)), empty).otherwise(last)).scalar()


def _bounds(typed: DataFrame, lo, hi) -> tuple[dt.date, Column | dt.date]:
    """Resolves the range; a missing ``hi`` becomes the latest valid day of ``typed``."""
    if isinstance(hi, Column):
        return as_date(lo), hi
    if hi is not None:
        return check_open_range(lo, hi)
    return as_date(lo), latest_day(typed, lo)


def _in_open_range(df: DataFrame, lo: dt.date, hi) -> DataFrame:
    hi_col = hi if isinstance(hi, Column) else F.lit(as_date(hi))
    return df.where((F.col("date") > F.lit(lo)) & (F.col("date") < hi_col))


def complete_rows(typed: DataFrame) -> DataFrame:
    """Rows with state, day and all three dashboard metrics present."""
    rows = typed.select(
        "state", "date",
        F.col("deaths_covid").alias("deaths"),
        F.col("inpatient_beds_used_covid").alias("common_beds"),
        "icu_beds",
    )
    return drop_incomplete(rows, ["state", "date"] + _METRICS)


# ---------------------------------------------------------------- tables from typed rows

def range_totals(typed: DataFrame, lo=DASH_LO, hi=None) -> DataFrame:
    lo, hi = _bounds(typed, lo, hi)
    return sum_by(_in_open_range(complete_rows(typed), lo, hi), ["state"], _METRICS)


def daily_history(typed: DataFrame) -> DataFrame:
    return sum_by(complete_rows(typed), ["state", "date"], _METRICS)


def _valid_days(typed: DataFrame) -> DataFrame:
    return typed.select("date").where(F.col("date").isNotNull()).distinct()


def dates_ascending(typed: DataFrame) -> DataFrame:
    return _valid_days(typed).orderBy("date")


def slider_dates(typed: DataFrame, skip: int = SLIDER_SKIP) -> DataFrame:
    return skip_first(_valid_days(typed), "date", skip)


def _death_rows(typed: DataFrame, lo, hi) -> DataFrame:
    rows = drop_incomplete(typed.select("state", "date", "deaths_covid"), ["state", "date", "deaths_covid"])
    return _in_open_range(rows, lo, hi)


def daily_deaths(typed: DataFrame, lo=DASH_LO, hi=None) -> DataFrame:
    lo, hi = _bounds(typed, lo, hi)
    return sum_by(_death_rows(typed, lo, hi), ["state", "date"], ["deaths_covid"])


def deaths_trend(typed: DataFrame, lo=DASH_LO, hi=None, nbins: int = NBINS) -> DataFrame:
    """After the national sum there is one row per day, so the windows run over a
    series bounded by the calendar."""
    lo, hi = _bounds(typed, lo, hi)
    daily = sum_by(_death_rows(typed, lo, hi), ["date"], {"deaths": "deaths_covid"})
    binned = time_bins(daily, nbins)
    binned = binned.withColumn("bin_deaths", F.sum("deaths").over(Window.partitionBy("bin_start")))
    out = running_total(binned, "deaths", name="cumulative")
    return out.select(
        "date", "deaths", "bin_start", "bin_deaths", "cumulative",
        (F.col("cumulative") / F.lit(20.0)).alias("cumulative_scaled"),
    )


def metric_ranking(typed: DataFrame, lo=DASH_LO, hi=None, metric: str = "common_beds",
                   k: int | None = None) -> DataFrame:
    """The ranking runs over per-state totals, one row per state, so its single-task
    window stays small."""
    check_metric(metric)
    if k is not None and int(k) <= 0:
        raise ValueError("k must be a positive integer or None")
    totals = range_totals(typed, lo, hi).select("state", F.col(metric).alias("value"))
    ranked = with_position(totals, "value", "state").withColumn("rank", F.col("rank").cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= int(k))
    return ranked.orderBy("rank")


def metric_history(typed: DataFrame, lo=DASH_LO, hi=None, state: str = "NY",
                   metric: str = "common_beds", nbins: int | None = NBINS) -> DataFrame:
    check_metric(metric)
    lo, hi = _bounds(typed, lo, hi)
    rows = _in_open_range(filter_key(complete_rows(typed), "state", state), lo, hi)
    series = sum_by(rows, ["date"], {"value": metric})
    if nbins is None:
        return series
    binned = time_bins(series, nbins, name="bin_start")
    return sum_by(binned, ["bin_start"], ["value"]).withColumnRenamed("bin_start", "date")


# ---------------------------------------------------------------- queries over the report table

def _ranged(spark, tables_dir, lo, hi) -> tuple[DataFrame, Column | dt.date]:
    """Rows pruned to the range, and ``hi`` resolved over all rows when missing."""
    if hi is not None:
        check_open_range(lo, hi)
    else:
        hi = latest_day(reports(spark, tables_dir, ["date"]), lo)
    return dashboard_reports(spark, tables_dir, lo, hi), hi


def state_range_totals(spark: SparkSession, tables_dir: str, lo=DASH_LO, hi=None) -> DataFrame:
    """Per-state deaths, COVID ward beds and ICU beds over ``lo < day < hi``."""
    typed, hi = _ranged(spark, tables_dir, lo, hi)
    return range_totals(typed, lo, hi)


def state_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state daily deaths, COVID ward beds and ICU beds over all dates."""
    return daily_history(dashboard_reports(spark, tables_dir))


def report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct valid report day, ascending."""
    return dates_ascending(reports(spark, tables_dir, ["date"]))


def selectable_dates(spark: SparkSession, tables_dir: str, skip: int = SLIDER_SKIP) -> DataFrame:
    """Report days offered by the slider: all but the first ``skip``."""
    return slider_dates(reports(spark, tables_dir, ["date"]), skip)


def report_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last valid day, distinct valid days, and rows without a usable day."""
    days = reports(spark, tables_dir, ["date"])
    return days.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
        F.count_if(F.col("date").isNull()).alias("rows_without_day"),
    )


def state_daily_deaths(spark: SparkSession, tables_dir: str, lo=DASH_LO, hi=None) -> DataFrame:
    """COVID deaths per state and day over ``lo < day < hi``; only deaths must be present."""
    typed, hi = _ranged(spark, tables_dir, lo, hi)
    return daily_deaths(typed, lo, hi)


def national_deaths_trend(spark: SparkSession, tables_dir: str, lo=DASH_LO, hi=None,
                          nbins: int = NBINS) -> DataFrame:
    """National daily deaths with fixed-width bins and a running total scaled by 1/20."""
    typed, hi = _ranged(spark, tables_dir, lo, hi)
    return deaths_trend(typed, lo, hi, nbins)


def state_metric_ranking(spark: SparkSession, tables_dir: str, lo=DASH_LO, hi=None,
                         metric: str = "common_beds", k: int | None = None) -> DataFrame:
    """States ranked by one dashboard metric over ``lo < day < hi``: all for the map,
    10 for the table, 5 for the bars."""
    check_metric(metric)
    typed, hi = _ranged(spark, tables_dir, lo, hi)
    return metric_ranking(typed, lo, hi, metric, k)


def state_metric_history(spark: SparkSession, tables_dir: str, lo=DASH_LO, hi=None,
                         state: str = "NY", metric: str = "common_beds",
                         nbins: int | None = NBINS) -> DataFrame:
    """One state's daily series of a metric over ``lo < day < hi``, optionally binned."""
    check_metric(metric)
    typed, hi = _ranged(spark, tables_dir, lo, hi)
    return metric_history(typed, lo, hi, state, metric, nbins)


# ---------------------------------------------------------------- refresh

def dashboard_tables(typed: DataFrame, lo=DASH_LO, hi=None, metric: str = "common_beds",
                     state: str = "NY") -> dict[str, DataFrame]:
    """Every dashboard table for one range, metric and state from typed report rows.

    An unknown metric or ``lo >= hi`` is rejected before any table is computed; a
    missing ``hi`` is resolved to the latest valid day first (one small job).
    """
    check_metric(metric)
    if hi is None:
        hi = typed.agg(F.max("date")).first()[0]
        if hi is None:
            raise ValueError("no valid report day to end the range")
    lo, hi = check_open_range(lo, hi)
    return {
        "report_dates": dates_ascending(typed),
        "selectable_dates": slider_dates(typed),
        "state_range_totals": range_totals(typed, lo, hi),
        "state_daily_deaths": daily_deaths(typed, lo, hi),
        "national_deaths_trend": deaths_trend(typed, lo, hi),
        "state_metric_ranking_all": metric_ranking(typed, lo, hi, metric),
        "state_metric_ranking_10": metric_ranking(typed, lo, hi, metric, 10),
        "state_metric_ranking_5": metric_ranking(typed, lo, hi, metric, 5),
        "state_metric_history": metric_history(typed, lo, hi, state, metric, NBINS),
    }


def refresh_dashboard(spark: SparkSession, tables_dir: str, out_dir: str, lo=DASH_LO, hi=None,
                      metric: str = "common_beds", state: str = "NY") -> DataFrame:
    """Writes every dashboard table under ``out_dir``; returns their row counts.

    The dashboard columns are read and typed once into ``out_dir/typed_reports`` and
    every table is computed from that written table. Each table is published as a new
    run that replaces the previous refresh for readers of ``read_published``.
    """
    from wardstat.plans.common import count_rows
    from wardstat.sources import new_run_id, publish_all, publish_and_read

    check_metric(metric)
    if hi is not None:
        check_open_range(lo, hi)
    run = new_run_id()
    typed = publish_and_read(dashboard_reports(spark, tables_dir), f"{out_dir}/typed_reports", run)
    tables = dashboard_tables(typed, lo, hi, metric, state)
    return count_rows(publish_all(tables, out_dir, run))


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, lo=DASH_LO,
                      hi=None, metric: str = "common_beds", state: str = "NY") -> DataFrame:
    """Computes and writes the dashboard tables for one range, metric and state."""
    from wardstat.sources import shared_dir

    check_metric(metric)
    return refresh_dashboard(spark, tables_dir, out_dir or shared_dir(spark, "dashboard"),
                             lo, hi, metric, state)


# ---------------------------------------------------------------- check SQL

_LATEST_DAY_SQL = f"(SELECT max({sql.day()}) FROM hospital_reports)"

_COMPLETE_SQL = f"""
SELECT * FROM (
  SELECT state, {sql.day()} AS date, {sql.count('deaths_covid')} AS deaths,
         {sql.count('inpatient_beds_used_covid')} AS common_beds,
         {sql.add('staffed_pediatric_icu_bed_occupancy', 'staffed_icu_adult_patients_confirmed_covid')} AS icu_beds
  FROM hospital_reports)
WHERE state IS NOT NULL AND date IS NOT NULL AND deaths IS NOT NULL
  AND common_beds IS NOT NULL AND icu_beds IS NOT NULL"""

_OPEN_RANGE_SQL = f"date > DATE '{DASH_LO}' AND date < {_LATEST_DAY_SQL}"

STATE_RANGE_TOTALS_SQL = f"""
SELECT state, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(common_beds) AS BIGINT) AS common_beds,
       CAST(sum(icu_beds) AS BIGINT) AS icu_beds
FROM ({_COMPLETE_SQL}) WHERE {_OPEN_RANGE_SQL} GROUP BY state"""

STATE_DAILY_HISTORY_SQL = f"""
SELECT state, date, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(common_beds) AS BIGINT) AS common_beds,
       CAST(sum(icu_beds) AS BIGINT) AS icu_beds
FROM ({_COMPLETE_SQL}) GROUP BY state, date"""

REPORT_DATES_SQL = f"""
SELECT DISTINCT {sql.day()} AS date FROM hospital_reports WHERE {sql.day()} IS NOT NULL ORDER BY date"""

SELECTABLE_DATES_SQL = f"SELECT date FROM ({REPORT_DATES_SQL}) ORDER BY date OFFSET {SLIDER_SKIP}"

REPORT_DATE_BOUNDS_SQL = f"""
SELECT min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS days,
       count(*) FILTER (WHERE d IS NULL) AS rows_without_day
FROM (SELECT {sql.day()} AS d FROM hospital_reports)"""

STATE_DAILY_DEATHS_SQL = f"""
SELECT state, date, CAST(sum(deaths_covid) AS BIGINT) AS deaths_covid FROM (
  SELECT state, {sql.day()} AS date, {sql.count('deaths_covid')} AS deaths_covid FROM hospital_reports)
WHERE state IS NOT NULL AND date IS NOT NULL AND deaths_covid IS NOT NULL AND {_OPEN_RANGE_SQL}
GROUP BY state, date"""

NATIONAL_DEATHS_TREND_SQL = f"""
WITH d AS (SELECT date, CAST(sum(deaths_covid) AS BIGINT) AS deaths FROM ({STATE_DAILY_DEATHS_SQL}) GROUP BY date),
b AS (SELECT *, CAST(ceil((max(date) OVER () - min(date) OVER () + 1) / {NBINS}.0) AS INTEGER) AS width,
             min(date) OVER () AS first FROM d),
c AS (SELECT date, deaths,
             first + CAST(width * floor((date - first) / width) AS INTEGER) AS bin_start FROM b)
SELECT date, deaths, bin_start, CAST(sum(deaths) OVER (PARTITION BY bin_start) AS BIGINT) AS bin_deaths,
       CAST(sum(deaths) OVER (ORDER BY date) AS BIGINT) AS cumulative,
       sum(deaths) OVER (ORDER BY date) / 20.0 AS cumulative_scaled
FROM c"""


def _ranking_sql(metric: str, k: int | None) -> str:
    limit = f"WHERE rank <= {k}" if k else ""
    return f"""
SELECT * FROM (
  SELECT state, {metric} AS value,
         CAST(row_number() OVER (ORDER BY {metric} DESC NULLS LAST, state) AS INTEGER) AS rank
  FROM ({STATE_RANGE_TOTALS_SQL})) {limit}"""


STATE_METRIC_RANKING_SQL = _ranking_sql("common_beds", None)

STATE_METRIC_HISTORY_SQL = f"""
WITH s AS (SELECT date, CAST(sum(common_beds) AS BIGINT) AS value FROM ({_COMPLETE_SQL})
           WHERE state = 'NY' AND {_OPEN_RANGE_SQL} GROUP BY date),
b AS (SELECT *, CAST(ceil((max(date) OVER () - min(date) OVER () + 1) / {NBINS}.0) AS INTEGER) AS width,
             min(date) OVER () AS first FROM s)
SELECT first + CAST(width * floor((date - first) / width) AS INTEGER) AS date, CAST(sum(value) AS BIGINT) AS value
FROM b GROUP BY 1"""

DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS answer, count(*) AS rows FROM ({q})"
    for name, q in [
        ("report_dates", REPORT_DATES_SQL),
        ("selectable_dates", SELECTABLE_DATES_SQL),
        ("state_range_totals", STATE_RANGE_TOTALS_SQL),
        ("state_daily_deaths", STATE_DAILY_DEATHS_SQL),
        ("national_deaths_trend", NATIONAL_DEATHS_TREND_SQL),
        ("state_metric_ranking_all", _ranking_sql("common_beds", None)),
        ("state_metric_ranking_10", _ranking_sql("common_beds", 10)),
        ("state_metric_ranking_5", _ranking_sql("common_beds", 5)),
        ("state_metric_history", STATE_METRIC_HISTORY_SQL),
    ]
)
