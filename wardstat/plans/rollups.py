"""Views built from the latest submission of each hospital's daily report.

Here a resubmission replaces the earlier one and a repeated load counts once: only the
submission with the greatest ``(submitted_at, report_id)`` per hospital and day counts.
Unless noted, the state is then cleaned (trimmed, upper-cased) and rows outside the 56
reporting jurisdictions are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.functions import month_start, week_start
from wardstat.operators.relational import (
    sum_by,
    top_k,
    with_position,
    year_bounds,
)
from wardstat.operators.series import calendar_fill, calendar_window_mean, first_peak, running_total
from wardstat.operators.stats import pearson
from wardstat.plans import sql
from wardstat.plans.common import latest_reports
from wardstat.sources import AGE_GROUPS, TYPED_REPORT_COLUMNS, read_table

COVID_BEDS = "inpatient_beds_used_covid"
DEATHS = "deaths_covid"
ADMISSIONS = "previous_day_admission_adult_covid_confirmed"


def _ratio(num: str, den: str):
    """``sum(num) / sum(den)`` over rows with both present; NULL if that sum is 0 or absent."""
    both = F.col(num).isNotNull() & F.col(den).isNotNull()
    n = F.sum(F.when(both, F.col(num)))
    d = F.sum(F.when(both, F.col(den)))
    return F.when(d != 0, n / d)


# ---------------------------------------------------------------- deduplicated reports

def latest_submission_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed column of the latest submission per hospital and valid day.

    State stays as stored here; nothing is filtered but rows without a valid day.
    """
    latest = latest_reports(spark, tables_dir, TYPED_REPORT_COLUMNS)
    return latest.select(*TYPED_REPORT_COLUMNS)


def dedupe_latest_submissions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the latest-submission report table and returns it as written.

    ``out_dir`` defaults to a fresh folder under the session's checkpoint folder; the
    returned frame reads the written files, so later steps start from storage.
    """
    from wardstat.sources import new_run_id, publish_and_read, shared_dir

    out_dir = out_dir or shared_dir(spark, "latest_submissions")
    run = new_run_id()
    # Rows sorted by day inside each file, so readers filtering on the day can skip
    # row groups by their min/max statistics.
    table = latest_submission_table(spark, tables_dir).sortWithinPartitions("date")
    return publish_and_read(table, out_dir, run)


# ---------------------------------------------------------------- published state series

ROLLUP_MEASURES = [
    "inpatient_beds",
    "inpatient_beds_used",
    COVID_BEDS,
    DEATHS,
    "staffed_icu_adult_patients_confirmed_covid",
    "staffed_adult_icu_bed_occupancy",
    "total_staffed_adult_icu_beds",
]


def state_timeseries(latest: DataFrame) -> DataFrame:
    """The published state-by-day series from cleaned latest submissions.

    Sums with coverage counts per measure, staffing answer counts and two utilization
    ratios, in one aggregation.
    """
    flag = F.col("critical_staffing_shortage_today")
    aggs = [F.count(F.lit(1)).alias("facilities")]
    for m in ROLLUP_MEASURES:
        aggs += [F.sum(m).alias(m), F.count(m).alias(f"{m}_coverage")]
    aggs += [
        F.count_if(flag).alias("critical_staffing_shortage_today_yes"),
        F.count_if(~flag).alias("critical_staffing_shortage_today_no"),
        F.count_if(flag.isNull()).alias("critical_staffing_shortage_today_not_reported"),
        _ratio(COVID_BEDS, "inpatient_beds").alias("inpatient_bed_covid_utilization"),
        _ratio("staffed_adult_icu_bed_occupancy", "total_staffed_adult_icu_beds")
        .alias("adult_icu_bed_utilization"),
    ]
    return latest.groupBy("state", "date").agg(*aggs)


def _rollup_input(spark, tables_dir) -> DataFrame:
    return latest_reports(spark, tables_dir, ROLLUP_MEASURES + ["critical_staffing_shortage_today"],
                          jurisdictions=True)


def rollup_state_timeseries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds and writes the state-by-day capacity series; returns the written table."""
    from wardstat.sources import new_run_id, publish_and_read, shared_dir

    out_dir = out_dir or shared_dir(spark, "state_timeseries")
    run = new_run_id()
    return publish_and_read(state_timeseries(_rollup_input(spark, tables_dir)), out_dir, run)


# ---------------------------------------------------------------- rule checks

# Use-over-capacity rules: rule name, used column, capacity column.
CAPACITY_RULES = [
    ("beds_used_over_beds", "inpatient_beds_used", "inpatient_beds"),
    ("covid_over_used", COVID_BEDS, "inpatient_beds_used"),
    ("icu_numerator_over_denominator", "adult_icu_bed_utilization_numerator",
     "adult_icu_bed_utilization_denominator"),
    ("adult_icu_over_staffed", "staffed_adult_icu_bed_occupancy", "total_staffed_adult_icu_beds"),
    ("pediatric_icu_over_staffed", "staffed_pediatric_icu_bed_occupancy",
     "total_staffed_pediatric_icu_beds"),
]


def capacity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest submissions whose reported use exceeds the matching capacity, per rule."""
    cols = sorted({c for _, u, k in CAPACITY_RULES for c in (u, k)})
    latest = latest_reports(spark, tables_dir, cols)
    checks = F.array(*[
        F.when(F.col(u) > F.col(k), F.struct(F.lit(r).alias("rule"), F.col(u).alias("used"),
                                              F.col(k).alias("capacity")))
        for r, u, k in CAPACITY_RULES
    ])
    return (
        latest.select("report_id", "facility_id", "date", F.explode(checks).alias("v"))
        .where(F.col("v").isNotNull())
        .select("report_id", "facility_id", "date", "v.rule", "v.used", "v.capacity")
    )


# ---------------------------------------------------------------- facility views

def top_facilities_by_covid_bed_days(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hospitals with the most COVID bed-days, with registered name and state.

    The top-k is taken before the register is joined, so the join sees ``k`` rows.
    """
    latest = latest_reports(spark, tables_dir, [COVID_BEDS])
    totals = sum_by(latest, ["facility_id"], {"covid_bed_days": COVID_BEDS})
    top = top_k(totals.where(F.col("covid_bed_days").isNotNull()), "covid_bed_days", "facility_id", k)
    ranked = with_position(top, "covid_bed_days", "facility_id").withColumn("rank", F.col("rank").cast("int"))
    register = read_table(spark, tables_dir, "facilities").select("facility_id", "facility_name", "state")
    return (
        F.broadcast(ranked).join(register, "facility_id", "left")
        .select("facility_id", "facility_name", "state", "covid_bed_days", "rank")
    )


def facility_peak_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hospital, the earliest day its COVID bed count reached its maximum."""
    latest = latest_reports(spark, tables_dir, [COVID_BEDS])
    return first_peak(latest, COVID_BEDS, ["facility_id"]).select(
        "facility_id", "peak_date", F.col(f"peak_{COVID_BEDS}").alias("peak_beds")
    )


def facility_utilization_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hospital: days reported, COVID bed-days, bed and adult ICU utilization."""
    cols = [COVID_BEDS, "inpatient_beds_used", "inpatient_beds",
            "adult_icu_bed_utilization_numerator", "adult_icu_bed_utilization_denominator"]
    latest = latest_reports(spark, tables_dir, cols)
    return latest.groupBy("facility_id").agg(
        F.count(F.lit(1)).cast("int").alias("reported_days"),
        F.sum(COVID_BEDS).alias("covid_bed_days"),
        _ratio("inpatient_beds_used", "inpatient_beds").alias("bed_utilization"),
        _ratio("adult_icu_bed_utilization_numerator", "adult_icu_bed_utilization_denominator")
        .alias("icu_utilization"),
    )


def subtype_totals_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COVID bed-days and deaths per hospital subtype and calendar year.

    Submissions are first summed per hospital and year, so the join with the register
    carries one row per hospital-year instead of one per report.
    """
    latest = latest_reports(spark, tables_dir, [COVID_BEDS, DEATHS])
    per_facility = latest.groupBy("facility_id", F.year("date").alias("year")).agg(
        F.sum(COVID_BEDS).alias("covid_bed_days"), F.sum(DEATHS).alias("deaths"))
    register = read_table(spark, tables_dir, "facilities").select("facility_id", "subtype")
    joined = per_facility.join(register, "facility_id", "left")
    return joined.groupBy("subtype", "year").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.sum("covid_bed_days").alias("covid_bed_days"),
        F.sum("deaths").alias("deaths"),
    )


# ---------------------------------------------------------------- state views

def _state_daily_beds(spark, tables_dir) -> DataFrame:
    latest = latest_reports(spark, tables_dir, [COVID_BEDS], jurisdictions=True)
    return sum_by(latest, ["state", "date"], {"beds": COVID_BEDS})


def admissions_by_age_group(spark: SparkSession, tables_dir: str, lo=dt.date(2020, 1, 1),
                            hi=dt.date(2022, 12, 31)) -> DataFrame:
    """Confirmed adult admissions per state and age group, with each group's share."""
    cols = [f"{ADMISSIONS}_{g}" for g in AGE_GROUPS]
    latest = latest_reports(spark, tables_dir, cols, jurisdictions=True, lo=lo, hi=hi)
    totals = latest.groupBy("state").agg(*[F.sum(c).alias(g) for c, g in zip(cols, AGE_GROUPS)])
    stacked = totals.select(
        "state",
        F.explode(F.array(*[F.struct(F.lit(g).alias("age_group"), F.col(f"`{g}`").alias("admissions"))
                            for g in AGE_GROUPS])).alias("g"),
    ).select("state", "g.age_group", "g.admissions")
    state_total = F.sum("admissions").over(Window.partitionBy("state"))
    return stacked.withColumn(
        "share", F.when(state_total != 0, F.col("admissions") / state_total)
    )


def cumulative_admissions_by_state(spark: SparkSession, tables_dir: str, lo=dt.date(2020, 1, 1),
                                   hi=dt.date(2020, 6, 30)) -> DataFrame:
    """Daily confirmed COVID admissions per state with a running total from ``lo``."""
    a, p = ADMISSIONS, "previous_day_admission_pediatric_covid_confirmed"
    latest = latest_reports(spark, tables_dir, [a, p], jurisdictions=True, lo=lo, hi=hi)
    daily = latest.groupBy("state", "date").agg(
        F.when(F.count(a) + F.count(p) > 0,
               F.coalesce(F.sum(a), F.lit(0)) + F.coalesce(F.sum(p), F.lit(0))).alias("admissions"))
    out = running_total(daily, "admissions", ["state"], name="cumulative")
    return out.withColumn("cumulative", F.coalesce("cumulative", F.lit(0)).cast("bigint"))


def icu_beds_used_by_state(spark: SparkSession, tables_dir: str, year: int = 2020, k: int = 5) -> DataFrame:
    """The ``k`` states with the most occupied ICU bed-days, adult plus pediatric."""
    cols = ["staffed_adult_icu_bed_occupancy", "staffed_pediatric_icu_bed_occupancy"]
    lo, hi = year_bounds(year)
    latest = latest_reports(spark, tables_dir, cols, jurisdictions=True, lo=lo, hi=hi)
    totals = sum_by(latest, ["state"], {"adult": cols[0], "pediatric": cols[1]}).withColumn(
        "icu_bed_days", F.coalesce("adult", F.lit(0)) + F.coalesce("pediatric", F.lit(0)))
    return top_k(totals, "icu_bed_days", "state", k)


def icu_covid_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of occupied ICU beds holding confirmed COVID patients, per state."""
    cols = ["staffed_icu_adult_patients_confirmed_covid", "staffed_icu_pediatric_patients_confirmed_covid",
            "staffed_adult_icu_bed_occupancy", "staffed_pediatric_icu_bed_occupancy"]
    latest = latest_reports(spark, tables_dir, cols, jurisdictions=True).dropna(subset=cols)
    totals = latest.groupBy("state").agg(
        F.sum(F.col(cols[0]) + F.col(cols[1])).alias("confirmed"),
        F.sum(F.col(cols[2]) + F.col(cols[3])).alias("occupied"),
    )
    return totals.withColumn(
        "share_pct", F.when(F.col("occupied") != 0, F.lit(100.0) * F.col("confirmed") / F.col("occupied"))
    )


def weekly_totals(latest: DataFrame) -> DataFrame:
    return latest.withColumn("week", week_start("date")).groupBy("state", "week").agg(
        F.sum(COVID_BEDS).alias("covid_bed_days"),
        F.sum(ADMISSIONS).alias("admissions"),
        F.sum(DEATHS).alias("deaths"),
    )


def weekly_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly per-state COVID bed-days, confirmed admissions and deaths (weeks from Monday)."""
    latest = latest_reports(spark, tables_dir, [COVID_BEDS, ADMISSIONS, DEATHS], jurisdictions=True)
    return weekly_totals(latest)


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week percentage change in confirmed adult admissions per state."""
    latest = latest_reports(spark, tables_dir, [ADMISSIONS], jurisdictions=True)
    weekly = latest.withColumn("week", week_start("date")).groupBy("state", "week").agg(
        F.sum(ADMISSIONS).alias("admissions"))
    # The row exactly seven days earlier, if that week exists for the state.
    w = Window.partitionBy("state").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    out = weekly.withColumn("prev_admissions", F.max("admissions").over(w))
    return out.withColumn(
        "pct_change",
        F.when(F.col("prev_admissions") != 0,
               F.lit(100.0) * (F.col("admissions") - F.col("prev_admissions")) / F.col("prev_admissions")),
    )


def state_year_pivot(spark: SparkSession, tables_dir: str, years=(2020, 2021, 2022)) -> DataFrame:
    """COVID deaths per state with one column per calendar year.

    The years are given, so the pivot needs no extra pass to discover them.
    """
    latest = latest_reports(spark, tables_dir, [DEATHS], jurisdictions=True)
    out = latest.withColumn("year", F.year("date")).groupBy("state").pivot("year", list(years)) \
        .agg(F.sum(DEATHS))
    return out.select("state", *[F.col(str(y)).alias(f"deaths_{y}") for y in years])


def region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COVID bed-days and deaths by state, census region and nation in one result."""
    latest = latest_reports(spark, tables_dir, [COVID_BEDS, DEATHS], jurisdictions=True,
                            extra=["census_region"])
    rolled = latest.rollup("census_region", "state").agg(
        F.sum(COVID_BEDS).alias("covid_bed_days"),
        F.sum(DEATHS).alias("deaths"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "state").when(F.col("_g") == 1, "region").otherwise("nation")
    return rolled.select(level.alias("level"), "census_region", "state", "covid_bed_days", "deaths")


def daily_state_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ranking of states by COVID beds; ties share a rank.

    The window is per day, and a day holds at most one row per jurisdiction.
    """
    daily = _state_daily_beds(spark, tables_dir).where(F.col("beds").isNotNull())
    w = Window.partitionBy("date").orderBy(F.desc("beds"))
    return daily.select("date", "state", "beds", F.rank().over(w).cast("int").alias("rank"))


def _state_daily_utilization(spark, tables_dir) -> DataFrame:
    num, den = "adult_icu_bed_utilization_numerator", "adult_icu_bed_utilization_denominator"
    latest = latest_reports(spark, tables_dir, [num, den], jurisdictions=True)
    return latest.groupBy("state", "date").agg(_ratio(num, den).alias("utilization"))


def icu_strain_days(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Days per state and year on which adult ICU utilization reached ``threshold``."""
    daily = _state_daily_utilization(spark, tables_dir).where(F.col("utilization").isNotNull())
    return daily.groupBy("state", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("measured_days"),
        F.count_if(F.col("utilization") >= F.lit(float(threshold))).cast("int").alias("strained_days"),
        F.max("utilization").alias("max_utilization"),
    )


def state_icu_headroom(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Free staffed adult ICU beds per state and day, and whether headroom ran low.

    Over latest submissions reporting both staffed adult ICU beds and their occupancy:
    ``staffed`` and ``occupied`` are their sums, ``free = staffed - occupied`` (negative
    when reported use exceeds capacity), ``headroom = free / staffed`` (NULL when staffed
    is 0) and ``low_headroom`` is true when headroom is below ``threshold``.
    """
    staffed, occupied = "total_staffed_adult_icu_beds", "staffed_adult_icu_bed_occupancy"
    latest = latest_reports(spark, tables_dir, [staffed, occupied], jurisdictions=True) \
        .where(F.col(staffed).isNotNull() & F.col(occupied).isNotNull())
    daily = latest.groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.sum(staffed).alias("staffed"),
        F.sum(occupied).alias("occupied"),
    )
    headroom = F.when(F.col("staffed") != 0, (F.col("staffed") - F.col("occupied")) / F.col("staffed"))
    return daily.select(
        "state", "date", "hospitals", "staffed", "occupied",
        (F.col("staffed") - F.col("occupied")).alias("free"),
        headroom.alias("headroom"),
        (headroom < F.lit(float(threshold))).alias("low_headroom"),
    )


def worst_month_national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months ranked by national COVID deaths, with bed-days alongside."""
    latest = latest_reports(spark, tables_dir, [COVID_BEDS, DEATHS])
    months = latest.withColumn("month", month_start("date")).groupBy("month").agg(
        F.sum(DEATHS).alias("deaths"), F.sum(COVID_BEDS).alias("covid_bed_days"))
    ranked = with_position(months, "deaths", "month")
    return ranked.select("month", "deaths", "covid_bed_days", F.col("rank").cast("int"))


def staffing_shortage_vs_deaths(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """Correlation over a year's days of hospitals reporting a staffing shortage and deaths."""
    lo, hi = year_bounds(year)
    latest = latest_reports(spark, tables_dir, ["critical_staffing_shortage_today", DEATHS], lo=lo, hi=hi)
    daily = latest.groupBy("date").agg(
        F.count_if(F.col("critical_staffing_shortage_today")).alias("shortages"),
        F.coalesce(F.sum(DEATHS), F.lit(0)).alias("deaths"),
    )
    return daily.agg(F.count(F.lit(1)).alias("days"), pearson("shortages", "deaths").alias("r"))


def calendar_filled_state_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's daily COVID bed series on a gap-free calendar, missing days NULL."""
    return calendar_fill(_state_daily_beds(spark, tables_dir), ["state"], "beds") \
        .select("state", "date", "beds", "reported")


def calendar_moving_average_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-calendar-day trailing mean of each state's daily COVID beds."""
    daily = _state_daily_beds(spark, tables_dir)
    out = calendar_window_mean(daily, "beds", 7, ["state"])
    return out.where(F.col("beds").isNotNull()).select("state", "date", "beds_7d", "days_in_window")


def exponential_smoothing_state_beds(spark: SparkSession, tables_dir: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily COVID beds per state on a gap-free calendar.

    The level carries over missing days. The recursion runs per state in pandas, over
    a series bounded by the calendar (one row per day), after Spark has done the
    deduplication, sums and calendar fill.
    """
    filled = calendar_fill(_state_daily_beds(spark, tables_dir), ["state"], "beds").select("state", "date", "beds")
    a = float(alpha)

    def smooth(pdf):
        pdf = pdf.sort_values("date")
        level = None
        out = []
        for v in pdf["beds"].tolist():
            if v is not None and v == v:
                level = float(v) if level is None else a * float(v) + (1.0 - a) * level
            out.append(level)
        pdf = pdf[["state", "date"]].copy()
        pdf["smoothed"] = out
        return pdf

    return filled.groupBy("state").applyInPandas(smooth, "state string, date date, smoothed double")


def approx_icu_utilization_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hospital adult ICU utilization per state
    and month (rank error well under 1%)."""
    num, den = "adult_icu_bed_utilization_numerator", "adult_icu_bed_utilization_denominator"
    latest = latest_reports(spark, tables_dir, [num, den], jurisdictions=True)
    util = latest.where(F.col(num).isNotNull() & (F.col(den) > 0)).select(
        "state", month_start("date").alias("month"), (F.col(num) / F.col(den)).alias("u"))
    return util.groupBy("state", "month").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("u", 0.5, 10000).alias("p50"),
        F.percentile_approx("u", 0.9, 10000).alias("p90"),
    )


# ---------------------------------------------------------------- check SQL

def _c(col: str) -> str:
    return f"{sql.count(col)} AS {col}"


def _ratio_sql(num: str, den: str) -> str:
    n = f"sum(CASE WHEN {num} IS NOT NULL AND {den} IS NOT NULL THEN {num} END)"
    d = f"sum(CASE WHEN {num} IS NOT NULL AND {den} IS NOT NULL THEN {den} END)"
    return f"CASE WHEN {d} <> 0 THEN {n} / {d} END"


_L_BEDS = sql.latest_in_jurisdictions(_c(COVID_BEDS))
_STATE_DAILY_BEDS_SQL = f"""
SELECT state, day AS date, CAST(sum({COVID_BEDS}) AS BIGINT) AS beds FROM {_L_BEDS} GROUP BY state, day"""

ROLLUP_STATE_TIMESERIES_SQL = (
    "SELECT state, day AS date, count(*) AS facilities, "
    + ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}, count({m}) AS {m}_coverage" for m in ROLLUP_MEASURES)
    + ", count(*) FILTER (WHERE flag) AS critical_staffing_shortage_today_yes"
    + ", count(*) FILTER (WHERE NOT flag) AS critical_staffing_shortage_today_no"
    + ", count(*) FILTER (WHERE flag IS NULL) AS critical_staffing_shortage_today_not_reported"
    + f", {_ratio_sql(COVID_BEDS, 'inpatient_beds')} AS inpatient_bed_covid_utilization"
    + f", {_ratio_sql('staffed_adult_icu_bed_occupancy', 'total_staffed_adult_icu_beds')} AS adult_icu_bed_utilization"
    + " FROM "
    + sql.latest_in_jurisdictions(
        ", ".join(_c(m) for m in ROLLUP_MEASURES) + ", " + sql.flag("critical_staffing_shortage_today") + " AS flag")
    + " GROUP BY state, day"
)

_RULE_COLS = sorted({c for _, u, k in CAPACITY_RULES for c in (u, k)})
CAPACITY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT report_id, facility_id, day AS date, '{r}' AS rule, {u} AS used, {k} AS capacity "
    f"FROM {sql.latest(', '.join(_c(c) for c in _RULE_COLS))} WHERE {u} > {k}"
    for r, u, k in CAPACITY_RULES
)

TOP_FACILITIES_BY_COVID_BED_DAYS_SQL = f"""
SELECT t.facility_id, f.facility_name, f.state, t.covid_bed_days, t.rank FROM (
  SELECT facility_id, covid_bed_days,
         CAST(row_number() OVER (ORDER BY covid_bed_days DESC, facility_id) AS INTEGER) AS rank
  FROM (SELECT facility_id, CAST(sum({COVID_BEDS}) AS BIGINT) AS covid_bed_days
        FROM {sql.latest(_c(COVID_BEDS))} GROUP BY facility_id)
  WHERE covid_bed_days IS NOT NULL) t
LEFT JOIN facilities f USING (facility_id)
WHERE rank <= 10"""

FACILITY_PEAK_DATES_SQL = f"""
SELECT facility_id, min(day) AS peak_date, any_value({COVID_BEDS}) AS peak_beds FROM (
  SELECT *, max({COVID_BEDS}) OVER (PARTITION BY facility_id) AS m FROM {sql.latest(_c(COVID_BEDS))})
WHERE {COVID_BEDS} = m GROUP BY facility_id"""

_FU_COLS = [COVID_BEDS, "inpatient_beds_used", "inpatient_beds",
            "adult_icu_bed_utilization_numerator", "adult_icu_bed_utilization_denominator"]
FACILITY_UTILIZATION_SUMMARY_SQL = f"""
SELECT facility_id, CAST(count(*) AS INTEGER) AS reported_days,
       CAST(sum({COVID_BEDS}) AS BIGINT) AS covid_bed_days,
       {_ratio_sql('inpatient_beds_used', 'inpatient_beds')} AS bed_utilization,
       {_ratio_sql('adult_icu_bed_utilization_numerator', 'adult_icu_bed_utilization_denominator')} AS icu_utilization
FROM {sql.latest(', '.join(_c(c) for c in _FU_COLS))} GROUP BY facility_id"""

SUBTYPE_TOTALS_BY_YEAR_SQL = f"""
SELECT f.subtype, CAST(year(l.day) AS INTEGER) AS year, count(DISTINCT l.facility_id) AS hospitals,
       CAST(sum(l.{COVID_BEDS}) AS BIGINT) AS covid_bed_days, CAST(sum(l.{DEATHS}) AS BIGINT) AS deaths
FROM {sql.latest(_c(COVID_BEDS) + ', ' + _c(DEATHS))} l LEFT JOIN facilities f USING (facility_id)
GROUP BY 1, 2"""

_AGE_COLS = [f"{ADMISSIONS}_{g}" for g in AGE_GROUPS]
ADMISSIONS_BY_AGE_GROUP_SQL = f"""
WITH l AS (SELECT * FROM {sql.latest_in_jurisdictions(', '.join(_c(c) for c in _AGE_COLS))}
           WHERE day BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'),
g AS ({' UNION ALL '.join(f"SELECT state, '{g}' AS age_group, CAST(sum({ADMISSIONS}_{g}) AS BIGINT) AS admissions FROM l GROUP BY state" for g in AGE_GROUPS)})
SELECT state, age_group, admissions,
       CASE WHEN sum(admissions) OVER (PARTITION BY state) <> 0
            THEN admissions / sum(admissions) OVER (PARTITION BY state) END AS share
FROM g"""

_PED_ADM = "previous_day_admission_pediatric_covid_confirmed"
CUMULATIVE_ADMISSIONS_BY_STATE_SQL = f"""
WITH d AS (
  SELECT state, day AS date,
         CASE WHEN count({ADMISSIONS}) + count({_PED_ADM}) > 0
              THEN CAST(coalesce(sum({ADMISSIONS}), 0) + coalesce(sum({_PED_ADM}), 0) AS BIGINT) END AS admissions
  FROM {sql.latest_in_jurisdictions(_c(ADMISSIONS) + ', ' + _c(_PED_ADM))}
  WHERE day BETWEEN DATE '2020-01-01' AND DATE '2020-06-30' GROUP BY state, day)
SELECT state, date, admissions,
       CAST(coalesce(sum(admissions) OVER (PARTITION BY state ORDER BY date), 0) AS BIGINT) AS cumulative
FROM d"""

ICU_BEDS_USED_BY_STATE_SQL = f"""
SELECT state, adult, pediatric, coalesce(adult, 0) + coalesce(pediatric, 0) AS icu_bed_days FROM (
  SELECT state, CAST(sum(staffed_adult_icu_bed_occupancy) AS BIGINT) AS adult,
         CAST(sum(staffed_pediatric_icu_bed_occupancy) AS BIGINT) AS pediatric
  FROM {sql.latest_in_jurisdictions(_c('staffed_adult_icu_bed_occupancy') + ', ' + _c('staffed_pediatric_icu_bed_occupancy'))}
  WHERE year(day) = 2020 GROUP BY state)
ORDER BY icu_bed_days DESC, state LIMIT 5"""

_SHARE_COLS = ["staffed_icu_adult_patients_confirmed_covid", "staffed_icu_pediatric_patients_confirmed_covid",
               "staffed_adult_icu_bed_occupancy", "staffed_pediatric_icu_bed_occupancy"]
ICU_COVID_SHARE_BY_STATE_SQL = f"""
SELECT state, confirmed, occupied, CASE WHEN occupied <> 0 THEN 100.0 * confirmed / occupied END AS share_pct
FROM (SELECT state, CAST(sum({_SHARE_COLS[0]} + {_SHARE_COLS[1]}) AS BIGINT) AS confirmed,
             CAST(sum({_SHARE_COLS[2]} + {_SHARE_COLS[3]}) AS BIGINT) AS occupied
      FROM {sql.latest_in_jurisdictions(', '.join(_c(c) for c in _SHARE_COLS))}
      WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _SHARE_COLS)} GROUP BY state)"""

_WEEKLY_SQL = f"""
SELECT state, CAST(date_trunc('week', day) AS DATE) AS week, CAST(sum({COVID_BEDS}) AS BIGINT) AS covid_bed_days,
       CAST(sum({ADMISSIONS}) AS BIGINT) AS admissions, CAST(sum({DEATHS}) AS BIGINT) AS deaths
FROM {sql.latest_in_jurisdictions(', '.join(_c(c) for c in [COVID_BEDS, ADMISSIONS, DEATHS]))}
GROUP BY 1, 2"""
WEEKLY_STATE_TOTALS_SQL = _WEEKLY_SQL

WEEK_OVER_WEEK_CHANGE_SQL = f"""
SELECT a.state, a.week, a.admissions, b.admissions AS prev_admissions,
       CASE WHEN b.admissions <> 0 THEN 100.0 * (a.admissions - b.admissions) / b.admissions END AS pct_change
FROM ({_WEEKLY_SQL}) a LEFT JOIN ({_WEEKLY_SQL}) b ON a.state = b.state AND b.week = a.week - 7"""

STATE_YEAR_PIVOT_SQL = f"""
SELECT state, {', '.join(f'CAST(sum(CASE WHEN year(day) = {y} THEN {DEATHS} END) AS BIGINT) AS deaths_{y}' for y in (2020, 2021, 2022))}
FROM {sql.latest_in_jurisdictions(_c(DEATHS))} GROUP BY state"""

REGION_ROLLUP_SQL = f"""
WITH l AS (SELECT l.*, j.census_region FROM {sql.latest_in_jurisdictions(_c(COVID_BEDS) + ', ' + _c(DEATHS))} l
           JOIN jurisdictions j ON j.code = l.state)
SELECT 'state' AS level, census_region, state, CAST(sum({COVID_BEDS}) AS BIGINT) AS covid_bed_days,
       CAST(sum({DEATHS}) AS BIGINT) AS deaths FROM l GROUP BY census_region, state
UNION ALL
SELECT 'region', census_region, NULL, CAST(sum({COVID_BEDS}) AS BIGINT), CAST(sum({DEATHS}) AS BIGINT)
FROM l GROUP BY census_region
UNION ALL
SELECT 'nation', NULL, NULL, CAST(sum({COVID_BEDS}) AS BIGINT), CAST(sum({DEATHS}) AS BIGINT) FROM l"""

DAILY_STATE_RANK_SQL = f"""
SELECT date, state, beds, CAST(rank() OVER (PARTITION BY date ORDER BY beds DESC) AS INTEGER) AS rank
FROM ({_STATE_DAILY_BEDS_SQL}) WHERE beds IS NOT NULL"""

_NUM, _DEN = "adult_icu_bed_utilization_numerator", "adult_icu_bed_utilization_denominator"
ICU_STRAIN_DAYS_SQL = f"""
SELECT state, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS measured_days,
       CAST(count(*) FILTER (WHERE u >= 0.9) AS INTEGER) AS strained_days, max(u) AS max_utilization
FROM (SELECT state, day AS date, {_ratio_sql(_NUM, _DEN)} AS u
      FROM {sql.latest_in_jurisdictions(_c(_NUM) + ', ' + _c(_DEN))} GROUP BY state, day)
WHERE u IS NOT NULL GROUP BY 1, 2"""

WORST_MONTH_NATIONAL_SQL = f"""
SELECT month, deaths, covid_bed_days,
       CAST(row_number() OVER (ORDER BY deaths DESC NULLS LAST, month) AS INTEGER) AS rank
FROM (SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum({DEATHS}) AS BIGINT) AS deaths,
             CAST(sum({COVID_BEDS}) AS BIGINT) AS covid_bed_days
      FROM {sql.latest(_c(COVID_BEDS) + ', ' + _c(DEATHS))} GROUP BY 1)"""

STAFFING_SHORTAGE_VS_DEATHS_SQL = f"""
SELECT count(*) AS days,
       CASE WHEN count(*) >= 2 AND stddev_pop(shortages) > 0 AND stddev_pop(deaths) > 0
            THEN corr(shortages, deaths) END AS r
FROM (SELECT day, count(*) FILTER (WHERE flag) AS shortages, coalesce(sum({DEATHS}), 0) AS deaths
      FROM {sql.latest(sql.flag('critical_staffing_shortage_today') + ' AS flag, ' + _c(DEATHS))}
      WHERE year(day) = 2021 GROUP BY day)"""

CALENDAR_FILLED_STATE_SERIES_SQL = f"""
WITH d AS ({_STATE_DAILY_BEDS_SQL}),
cal AS (SELECT state, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM d GROUP BY state)
SELECT cal.state, cal.date, d.beds, d.date IS NOT NULL AS reported
FROM cal LEFT JOIN d ON d.state = cal.state AND d.date = cal.date"""

CALENDAR_MOVING_AVERAGE_7D_SQL = f"""
SELECT state, date, beds_7d, days_in_window FROM (
  SELECT state, date, beds, avg(beds) OVER w AS beds_7d, CAST(count(beds) OVER w AS INTEGER) AS days_in_window
  FROM ({_STATE_DAILY_BEDS_SQL})
  WINDOW w AS (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))
WHERE beds IS NOT NULL"""

def _typed_sql(col: str) -> str:
    if col in ("report_id", "facility_id", "state", "submitted_at", "notes"):
        return col
    if col in ("critical_staffing_shortage_today", "critical_staffing_shortage_anticipated_within_week"):
        return f"{sql.flag(col)} AS {col}"
    return _c(col)


DEDUPE_LATEST_SUBMISSIONS_SQL = (
    "SELECT " + ", ".join("day AS date" if c == "date" else c for c in TYPED_REPORT_COLUMNS)
    + " FROM " + sql.latest(", ".join(_typed_sql(c) for c in TYPED_REPORT_COLUMNS
                                      if c not in ("date", "facility_id", "submitted_at", "report_id")))
)

STATE_ICU_HEADROOM_SQL = f"""
SELECT state, date, hospitals, staffed, occupied, staffed - occupied AS free,
       CASE WHEN staffed <> 0 THEN (staffed - occupied) / staffed END AS headroom,
       CASE WHEN staffed <> 0 THEN (staffed - occupied) / staffed < 0.1 END AS low_headroom
FROM (SELECT state, day AS date, count(*) AS hospitals,
             CAST(sum(total_staffed_adult_icu_beds) AS BIGINT) AS staffed,
             CAST(sum(staffed_adult_icu_bed_occupancy) AS BIGINT) AS occupied
      FROM {sql.latest_in_jurisdictions(_c('total_staffed_adult_icu_beds') + ', ' + _c('staffed_adult_icu_bed_occupancy'))}
      WHERE total_staffed_adult_icu_beds IS NOT NULL AND staffed_adult_icu_bed_occupancy IS NOT NULL
      GROUP BY state, day)"""
