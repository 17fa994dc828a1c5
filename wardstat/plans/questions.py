"""The question reports: COVID bed occupancy, ICU load and deaths by state and nation.

Every row counts here, repeated loads and resubmissions included: these questions sum
duplicate state-days, as state-level totals are built from hospital rows. State is kept
as stored (case and white space matter) and a NULL state is a group of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import magnitude
from wardstat.operators.relational import (
    filter_dates_closed,
    filter_key,
    filter_positive,
    filter_year,
    keep_top_keys,
    rank_descending,
    sum_by,
    top_k,
    year_bounds,
)
from wardstat.operators.series import (
    above_minimum,
    extreme_points,
    mirror,
    moving_average,
    sign_runs,
    split_at_peak,
)
from wardstat.operators.stats import pearson
from wardstat.plans import sql
from wardstat.plans.common import reports

# Defaults of the first-half-2020 questions.
Q1_LO = dt.date(2020, 1, 1)
Q1_HI = dt.date(2020, 6, 30)


# ---------------------------------------------------------------- daily bed panel

def daily_beds(typed: DataFrame, lo=Q1_LO, hi=Q1_HI) -> DataFrame:
    """Positive daily COVID bed counts per state, ``lo <= day <= hi``, summed per day.

    ``typed`` holds ``state``, ``date`` and ``beds`` (typed ``inpatient_beds_used_covid``).
    """
    rows = typed.dropna(subset=["state", "date", "beds"])
    rows = filter_positive(filter_dates_closed(rows, lo, hi), "beds")
    return sum_by(rows, ["state", "date"], ["beds"])


def _bed_rows(spark: SparkSession, tables_dir: str, lo, hi) -> DataFrame:
    typed = reports(spark, tables_dir, ["state", "date", "inpatient_beds_used_covid"], lo, hi)
    return typed.withColumnRenamed("inpatient_beds_used_covid", "beds")


def daily_covid_beds(spark: SparkSession, tables_dir: str, lo=Q1_LO, hi=Q1_HI) -> DataFrame:
    """Daily COVID-occupied inpatient beds per state over ``[lo, hi]``, positive only."""
    return daily_beds(_bed_rows(spark, tables_dir, lo, hi), lo, hi)


def _daily_beds_sql(lo: dt.date = Q1_LO, hi: dt.date = Q1_HI) -> str:
    return f"""
SELECT state, day AS date, CAST(sum(beds) AS BIGINT) AS beds
FROM (SELECT state, {sql.day()} AS day, {sql.count('inpatient_beds_used_covid')} AS beds
      FROM hospital_reports)
WHERE state IS NOT NULL AND day IS NOT NULL AND beds IS NOT NULL
  AND day BETWEEN DATE '{lo}' AND DATE '{hi}' AND beds > 0
GROUP BY state, day"""


DAILY_COVID_BEDS_SQL = _daily_beds_sql()


def states_by_beds(panel: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the largest bed-day totals of a daily panel."""
    return top_k(sum_by(panel, ["state"], ["beds"]), "beds", "state", k)


def top_states_by_covid_beds(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` states with the most COVID bed-days in the first half of 2020."""
    return states_by_beds(daily_beds(_bed_rows(spark, tables_dir, Q1_LO, Q1_HI)), k)


TOP_STATES_BY_COVID_BEDS_SQL = f"""
SELECT state, CAST(sum(beds) AS BIGINT) AS beds FROM ({DAILY_COVID_BEDS_SQL})
GROUP BY state ORDER BY beds DESC, state LIMIT 5"""


def top_states_bed_series(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Daily COVID bed series of the top-``k`` states, in one plan for all of them.

    Each state carries its half-year of days along while the states are ranked, so the
    reports are read once.
    """
    panel = daily_beds(_bed_rows(spark, tables_dir, Q1_LO, Q1_HI))
    series = panel.groupBy("state").agg(F.sum("beds").alias("total"), F.collect_list(F.struct("date", "beds")).alias("days"))
    return top_k(series, "total", "state", k).select("state", F.inline("days"))


TOP_STATES_BED_SERIES_SQL = f"""
SELECT * FROM ({DAILY_COVID_BEDS_SQL})
WHERE state IN (SELECT state FROM ({TOP_STATES_BY_COVID_BEDS_SQL}))"""


# ---------------------------------------------------------------- peaks and phases

def state_bed_phases(spark: SparkSession, tables_dir: str, state: str = "NY") -> DataFrame:
    """One state's first-half-2020 series split at its first peak into growth and decline."""
    series = filter_key(daily_beds(_bed_rows(spark, tables_dir, Q1_LO, Q1_HI)), "state", state)
    return (
        split_at_peak(series, "beds", ["state"])
        .select("date", "beds", "growth", "decline")
    )


_PHASES_SQL = f"""
SELECT state, date, beds,
  CASE WHEN date < peak THEN beds END AS growth,
  CASE WHEN date >= peak THEN beds END AS decline
FROM (SELECT *, min(CASE WHEN beds = mx THEN date END) OVER (PARTITION BY state) AS peak
      FROM (SELECT *, max(beds) OVER (PARTITION BY state) AS mx FROM ({DAILY_COVID_BEDS_SQL})))"""

STATE_BED_PHASES_SQL = f"SELECT date, beds, growth, decline FROM ({_PHASES_SQL}) WHERE state = 'NY'"


def state_phases_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth and decline around the first peak for every state at once."""
    series = daily_beds(_bed_rows(spark, tables_dir, Q1_LO, Q1_HI))
    return (
        split_at_peak(series, "beds", ["state"])
        .select("state", "date", "beds", "growth", "decline")
    )


STATE_PHASES_ALL_SQL = _PHASES_SQL


def state_critical_points(spark: SparkSession, tables_dir: str, state: str = "NY") -> DataFrame:
    """Every day one state's first-half-2020 series is at its maximum or minimum."""
    series = filter_key(daily_beds(_bed_rows(spark, tables_dir, Q1_LO, Q1_HI)), "state", state)
    return extreme_points(series, "beds", ["state"]).select("kind", "date", "beds")


_EXTREMES_SQL = f"""
SELECT state, 'max' AS kind, date, beds FROM
  (SELECT *, max(beds) OVER (PARTITION BY state) AS m FROM ({DAILY_COVID_BEDS_SQL})) WHERE beds = m
UNION ALL
SELECT state, 'min' AS kind, date, beds FROM
  (SELECT *, min(beds) OVER (PARTITION BY state) AS m FROM ({DAILY_COVID_BEDS_SQL})) WHERE beds = m"""

STATE_CRITICAL_POINTS_SQL = f"SELECT kind, date, beds FROM ({_EXTREMES_SQL}) WHERE state = 'NY'"


def state_extremes_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day each state's first-half-2020 series hits its maximum or minimum."""
    series = daily_beds(_bed_rows(spark, tables_dir, Q1_LO, Q1_HI))
    return (
        extreme_points(series, "beds", ["state"])
        .select("state", "kind", "date", "beds")
    )


STATE_EXTREMES_ALL_SQL = _EXTREMES_SQL


def growth_decline_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals of sustained growth, decline or no change per state, first half of 2020."""
    series = daily_beds(_bed_rows(spark, tables_dir, Q1_LO, Q1_HI))
    return (
        sign_runs(series, "beds", ["state"])
        .select("state", "run_start", "run_end", "direction", "changes")
    )


GROWTH_DECLINE_RUNS_SQL = f"""
WITH steps AS (
  SELECT state, date, lag(date) OVER w AS prev_date,
    CASE WHEN beds - lag(beds) OVER w > 0 THEN 'growth'
         WHEN beds - lag(beds) OVER w < 0 THEN 'decline' ELSE 'flat' END AS direction
  FROM ({DAILY_COVID_BEDS_SQL}) WINDOW w AS (PARTITION BY state ORDER BY date)),
flagged AS (
  SELECT *, CASE WHEN lag(direction) OVER (PARTITION BY state ORDER BY date) = direction
                 THEN 0 ELSE 1 END AS starts
  FROM steps WHERE prev_date IS NOT NULL),
marked AS (
  SELECT *, sum(starts) OVER (PARTITION BY state ORDER BY date) AS run FROM flagged)
SELECT state, min(prev_date) AS run_start, max(date) AS run_end, any_value(direction) AS direction,
       CAST(count(*) AS INTEGER) AS changes
FROM marked GROUP BY state, run"""


# ---------------------------------------------------------------- yearly state totals

def _state_total_sql(expr: str, name: str, year: int | None) -> str:
    where = ""
    if year is not None:
        lo, hi = year_bounds(year)
        where = f"WHERE {sql.day()} BETWEEN DATE '{lo}' AND DATE '{hi}'"
    return f"""
SELECT state, CAST(sum(v) AS BIGINT) AS {name}
FROM (SELECT state, {expr} AS v FROM hospital_reports {where})
GROUP BY state"""


def state_totals(typed: DataFrame, column: str, name: str, year: int | None) -> DataFrame:
    """Sum of one typed column per state as stored, optionally within one year."""
    rows = typed if year is None else filter_year(typed, year)
    return sum_by(rows, ["state"], {name: column})


def _yearly_state_total(spark, tables_dir, column: str, name: str, year: int | None) -> DataFrame:
    if year is None:
        typed = reports(spark, tables_dir, ["state", column])
    else:
        lo, hi = year_bounds(year)
        typed = reports(spark, tables_dir, ["state", "date", column], lo, hi)
    return state_totals(typed, column, name, year)


def top_states_by_icu_capacity(spark: SparkSession, tables_dir: str, year: int = 2020,
                               k: int = 5) -> DataFrame:
    """The ``k`` states with the most staffed ICU bed-days, adult plus pediatric, in a year."""
    totals = _yearly_state_total(spark, tables_dir, "icu_capacity", "icu_beds", year)
    return top_k(totals, "icu_beds", "state", k)


TOP_STATES_BY_ICU_CAPACITY_SQL = (
    _state_total_sql(sql.add("total_staffed_pediatric_icu_beds", "total_staffed_adult_icu_beds"),
                     "icu_beds", 2020)
    + " ORDER BY icu_beds DESC NULLS LAST, state LIMIT 5"
)


def pediatric_beds_by_state(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """Bed-days of hospitalized children with confirmed COVID per state in a year."""
    totals = _yearly_state_total(
        spark, tables_dir, "total_pediatric_patients_hospitalized_confirmed_covid", "pediatric", year)
    return rank_descending(totals, "pediatric", "state")


PEDIATRIC_BEDS_BY_STATE_SQL = _state_total_sql(
    sql.count("total_pediatric_patients_hospitalized_confirmed_covid"), "pediatric", 2020)


def confirmed_icu_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed COVID ICU patient-days, adult plus pediatric, per state over all rows."""
    totals = _yearly_state_total(spark, tables_dir, "icu_confirmed", "confirmed", None)
    return rank_descending(totals, "confirmed", "state")


CONFIRMED_ICU_BY_STATE_SQL = _state_total_sql(
    sql.add("staffed_icu_pediatric_patients_confirmed_covid",
            "staffed_icu_adult_patients_confirmed_covid"), "confirmed", None)


def deaths_by_state(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """COVID deaths per state in a year."""
    totals = _yearly_state_total(spark, tables_dir, "deaths_covid", "deaths_covid", year)
    return rank_descending(totals, "deaths_covid", "state")


DEATHS_BY_STATE_SQL = _state_total_sql(sql.count("deaths_covid"), "deaths_covid", 2021)


# ---------------------------------------------------------------- ICU availability vs deaths

def availability_series(typed: DataFrame, year: int = 2021) -> DataFrame:
    """National daily sums of free adult ICU beds and deaths over one year.

    ``typed`` holds ``date``, ``icu_available`` and ``deaths_covid``. The result has one
    row per calendar day at most, so later windows over it are small.
    """
    rows = filter_year(typed, year)
    return sum_by(rows, ["date"], {"available": "icu_available", "deaths": "deaths_covid"})


def _availability(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    lo, hi = year_bounds(year)
    typed = reports(spark, tables_dir, ["date", "icu_available", "deaths_covid"], lo, hi)
    return availability_series(typed, year)


def icu_availability_and_deaths(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """National daily free adult ICU beds and COVID deaths over a year."""
    return _availability(spark, tables_dir, year)


def _availability_sql(year: int = 2021) -> str:
    lo, hi = year_bounds(year)
    return f"""
SELECT day AS date, CAST(sum(available) AS BIGINT) AS available, CAST(sum(deaths) AS BIGINT) AS deaths
FROM (SELECT {sql.day()} AS day,
             {sql.sub('adult_icu_bed_utilization_denominator', 'adult_icu_bed_utilization_numerator')} AS available,
             {sql.count('deaths_covid')} AS deaths
      FROM hospital_reports)
WHERE day BETWEEN DATE '{lo}' AND DATE '{hi}'
GROUP BY day"""


ICU_AVAILABILITY_AND_DEATHS_SQL = _availability_sql()


def availability_death_correlation(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """Pearson correlation of national free ICU beds and deaths over a year.

    ``r`` reads a missing day value as 0; ``r_skip_nulls`` uses only days with both.
    """
    s = _availability(spark, tables_dir, year)
    return s.agg(
        pearson("available", "deaths", zero_fill=True).alias("r"),
        pearson("available", "deaths").alias("r_skip_nulls"),
    ).select("r", magnitude("r").alias("abs_r"), "r_skip_nulls")


AVAILABILITY_DEATH_CORRELATION_SQL = f"""
SELECT r, abs(r) AS abs_r, r_skip_nulls FROM (
  SELECT CASE WHEN count(*) >= 2 AND stddev_pop(coalesce(available, 0)) > 0
                   AND stddev_pop(coalesce(deaths, 0)) > 0
              THEN corr(coalesce(available, 0), coalesce(deaths, 0)) END AS r,
         CASE WHEN count(available + deaths) >= 2
                   AND stddev_pop(CASE WHEN deaths IS NOT NULL THEN available END) > 0
                   AND stddev_pop(CASE WHEN available IS NOT NULL THEN deaths END) > 0
              THEN corr(available, deaths) END AS r_skip_nulls
  FROM ({ICU_AVAILABILITY_AND_DEATHS_SQL}))"""


def availability_death_moving_average(spark: SparkSession, tables_dir: str, year: int = 2021,
                                      n: int = 20) -> DataFrame:
    """Twenty-row trailing averages of national free ICU beds (a tenth) and deaths."""
    s = _availability(spark, tables_dir, year)
    s = moving_average(s, {"_a": "available", "deaths_sma": "deaths"}, n)
    return s.select(
        "date", (F.col("_a") / F.lit(10.0)).alias("available_sma_scaled"), "deaths_sma"
    )


AVAILABILITY_DEATH_MOVING_AVERAGE_SQL = f"""
SELECT date,
  CASE WHEN count(available) OVER w = 20 THEN sum(available) OVER w / 20.0 / 10.0 END AS available_sma_scaled,
  CASE WHEN count(deaths) OVER w = 20 THEN sum(deaths) OVER w / 20.0 END AS deaths_sma
FROM ({ICU_AVAILABILITY_AND_DEATHS_SQL})
WINDOW w AS (ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (ORDER BY date) >= 20"""


def availability_death_mirrored(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """Free ICU beds above their minimum and deaths mirrored below, for opposed bars."""
    s = _availability(spark, tables_dir, year)
    s = above_minimum(s, "available", name="available_above_min")
    s = mirror(s, "deaths", name="deaths_mirrored")
    return s.select("date", "available_above_min", "deaths_mirrored")


AVAILABILITY_DEATH_MIRRORED_SQL = f"""
SELECT date, available - min(available) OVER () AS available_above_min,
       -deaths - 1 - min(deaths) OVER () AS deaths_mirrored
FROM ({ICU_AVAILABILITY_AND_DEATHS_SQL})"""


# ---------------------------------------------------------------- the whole question batch

# Typed columns every question answer reads, typed once for the whole batch.
QUESTION_COLUMNS = [
    "state", "date", "inpatient_beds_used_covid", "icu_capacity",
    "total_pediatric_patients_hospitalized_confirmed_covid", "icu_confirmed", "deaths_covid",
    "icu_available",
]


def question_answers(typed: DataFrame, k: int = 5, state: str = "NY", year_icu: int = 2020,
                     year_pediatric: int = 2020, year_deaths: int = 2021, year_availability: int = 2021,
                     n: int = 20) -> dict[str, DataFrame]:
    """Every question answer from one typed report frame holding ``QUESTION_COLUMNS``."""
    beds = typed.select("state", "date", F.col("inpatient_beds_used_covid").alias("beds"))
    panel = daily_beds(beds)
    top = states_by_beds(panel, k)
    series = filter_key(panel, "state", state)
    avail = availability_series(typed.select("date", "icu_available", "deaths_covid"), year_availability)
    sma = moving_average(avail, {"_a": "available", "deaths_sma": "deaths"}, n)
    mirrored = mirror(above_minimum(avail, "available", name="available_above_min"), "deaths",
                      name="deaths_mirrored")
    return {
        "daily_covid_beds": panel,
        "top_states_by_covid_beds": top,
        "top_states_bed_series": keep_top_keys(panel, top, "state"),
        "state_bed_phases": split_at_peak(series, "beds", ["state"]).select("date", "beds", "growth", "decline"),
        "state_critical_points": extreme_points(series, "beds", ["state"]).select("kind", "date", "beds"),
        "top_states_by_icu_capacity": top_k(
            state_totals(typed, "icu_capacity", "icu_beds", year_icu), "icu_beds", "state", k),
        "pediatric_beds_by_state": state_totals(
            typed, "total_pediatric_patients_hospitalized_confirmed_covid", "pediatric", year_pediatric),
        "confirmed_icu_by_state": state_totals(typed, "icu_confirmed", "confirmed", None),
        "deaths_by_state": state_totals(typed, "deaths_covid", "deaths_covid", year_deaths),
        "icu_availability_and_deaths": avail,
        "availability_death_correlation": avail.agg(
            pearson("available", "deaths", zero_fill=True).alias("r"),
            pearson("available", "deaths").alias("r_skip_nulls"),
        ).select("r", magnitude("r").alias("abs_r"), "r_skip_nulls"),
        "availability_death_moving_average": sma.select(
            "date", (F.col("_a") / F.lit(10.0)).alias("available_sma_scaled"), "deaths_sma"),
        "availability_death_mirrored": mirrored.select("date", "available_above_min", "deaths_mirrored"),
    }


def run_question_batch(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Runs the whole question batch and writes every answer as its own table.

    The report columns are read and typed once and written to ``out_dir/typed_reports``;
    every answer then starts from that written table, which also cuts the lineage.
    Each answer goes to ``out_dir/<answer>`` as a new run that replaces the previous
    one for readers (see ``publish_table``). Returns one row per answer with its row
    count, read back from the written tables.
    """
    from wardstat.plans.common import count_rows
    from wardstat.sources import new_run_id, publish_all, publish_and_read

    run = new_run_id()
    typed_dir = f"{out_dir}/typed_reports"
    typed = publish_and_read(reports(spark, tables_dir, QUESTION_COLUMNS), typed_dir, run)
    return count_rows(publish_all(question_answers(typed), out_dir, run))


def question_answers_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report script: every question answer from raw reports, written as tables."""
    from wardstat.sources import shared_dir

    return run_question_batch(spark, tables_dir, out_dir or shared_dir(spark, "question_answers"))


QUESTION_ANSWERS_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS answer, count(*) AS rows FROM ({q})"
    for name, q in [
        ("daily_covid_beds", DAILY_COVID_BEDS_SQL),
        ("top_states_by_covid_beds", TOP_STATES_BY_COVID_BEDS_SQL),
        ("top_states_bed_series", TOP_STATES_BED_SERIES_SQL),
        ("state_bed_phases", STATE_BED_PHASES_SQL),
        ("state_critical_points", STATE_CRITICAL_POINTS_SQL),
        ("top_states_by_icu_capacity", TOP_STATES_BY_ICU_CAPACITY_SQL),
        ("pediatric_beds_by_state", PEDIATRIC_BEDS_BY_STATE_SQL),
        ("confirmed_icu_by_state", CONFIRMED_ICU_BY_STATE_SQL),
        ("deaths_by_state", DEATHS_BY_STATE_SQL),
        ("icu_availability_and_deaths", ICU_AVAILABILITY_AND_DEATHS_SQL),
        ("availability_death_correlation", AVAILABILITY_DEATH_CORRELATION_SQL),
        ("availability_death_moving_average", AVAILABILITY_DEATH_MOVING_AVERAGE_SQL),
        ("availability_death_mirrored", AVAILABILITY_DEATH_MIRRORED_SQL),
    ]
)
