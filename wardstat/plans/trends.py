"""State and national series over the whole report history.

Every row counts, repeats included, and state is grouped as stored; rows without a
valid day (and, for state series, without a state) are skipped. Each series is summed
to one row per key and day before any window runs over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions import month_start
from wardstat.operators.relational import sum_by
from wardstat.operators.series import first_peak, moving_average, running_total
from wardstat.plans import sql
from wardstat.plans.common import reports

# Measures of the national daily table.
NATIONAL_MEASURES = [
    "inpatient_beds_used_covid",
    "deaths_covid",
    "staffed_icu_adult_patients_confirmed_covid",
    "total_staffed_adult_icu_beds",
    "previous_day_admission_adult_covid_confirmed",
]


def _state_days(spark, tables_dir, column: str, name: str) -> DataFrame:
    typed = reports(spark, tables_dir, ["state", "date", column])
    typed = typed.where(F.col("state").isNotNull() & F.col("date").isNotNull())
    return sum_by(typed, ["state", "date"], {name: column})


def state_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily COVID deaths per state with the state's running total in date order."""
    days = _state_days(spark, tables_dir, "deaths_covid", "deaths")
    return running_total(days, "deaths", ["state"], name="cumulative_deaths")


def state_moving_averages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Twenty-row trailing average of daily COVID beds for every state at once."""
    days = _state_days(spark, tables_dir, "inpatient_beds_used_covid", "beds")
    return (
        moving_average(days, "beds", n, ["state"], name="beds_sma")
        .select("state", "date", "beds_sma")
    )


def state_first_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the earliest day its daily COVID bed count reached its maximum."""
    days = _state_days(spark, tables_dir, "inpatient_beds_used_covid", "beds")
    return first_peak(days, "beds", ["state"])


def national_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National daily sums of the main capacity and outcome measures."""
    typed = reports(spark, tables_dir, ["date"] + NATIONAL_MEASURES).where(F.col("date").isNotNull())
    return sum_by(typed, ["date"], NATIONAL_MEASURES)


def monthly_national_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National COVID bed-days and deaths per calendar month."""
    typed = reports(spark, tables_dir, ["date", "inpatient_beds_used_covid", "deaths_covid"])
    typed = typed.where(F.col("date").isNotNull()).withColumn("month", month_start("date"))
    return sum_by(typed, ["month"], {"covid_bed_days": "inpatient_beds_used_covid",
                                     "deaths": "deaths_covid"})


# ---------------------------------------------------------------- check SQL

def _state_days_sql(column: str, name: str) -> str:
    return f"""
SELECT state, date, CAST(sum(v) AS BIGINT) AS {name} FROM (
  SELECT state, {sql.day()} AS date, {sql.count(column)} AS v FROM hospital_reports)
WHERE state IS NOT NULL AND date IS NOT NULL GROUP BY state, date"""


STATE_RUNNING_TOTALS_SQL = f"""
SELECT state, date, deaths,
       CAST(sum(deaths) OVER (PARTITION BY state ORDER BY date) AS BIGINT) AS cumulative_deaths
FROM ({_state_days_sql('deaths_covid', 'deaths')})"""

STATE_MOVING_AVERAGES_SQL = f"""
SELECT state, date,
       CASE WHEN count(beds) OVER w = 20 THEN sum(beds) OVER w / 20.0 END AS beds_sma
FROM ({_state_days_sql('inpatient_beds_used_covid', 'beds')})
WINDOW w AS (PARTITION BY state ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY state ORDER BY date) >= 20"""

STATE_FIRST_PEAKS_SQL = f"""
SELECT state, min(date) AS peak_date, any_value(beds) AS peak_beds FROM (
  SELECT *, max(beds) OVER (PARTITION BY state) AS m
  FROM ({_state_days_sql('inpatient_beds_used_covid', 'beds')}))
WHERE beds = m GROUP BY state"""

NATIONAL_DAILY_TOTALS_SQL = (
    "SELECT date, "
    + ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in NATIONAL_MEASURES)
    + " FROM (SELECT "
    + sql.day()
    + " AS date, "
    + ", ".join(f"{sql.count(m)} AS {m}" for m in NATIONAL_MEASURES)
    + " FROM hospital_reports) WHERE date IS NOT NULL GROUP BY date"
)

MONTHLY_NATIONAL_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(sum(b) AS BIGINT) AS covid_bed_days,
       CAST(sum(x) AS BIGINT) AS deaths
FROM (SELECT {sql.day()} AS d, {sql.count('inpatient_beds_used_covid')} AS b, {sql.count('deaths_covid')} AS x
      FROM hospital_reports)
WHERE d IS NOT NULL GROUP BY 1"""
