"""State figures while reports are late, revised or missing.

Hospital-days count once, by their latest submission. The state is then cleaned, and rows
outside the reporting jurisdictions are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.functions import month_start
from wardstat.operators.relational import as_date
from wardstat.operators.series import levels_between_changes
from wardstat.operators.submissions import in_jurisdictions
from wardstat.plans import sql
from wardstat.plans.common import latest_reports, reports
from wardstat.sources import read_table

COVID_BEDS = "inpatient_beds_used_covid"
DEATHS = "deaths_covid"


# ---------------------------------------------------------------- editions

def _first_edition(submitted_at):
    """The first monthly edition that knows a submission: the next month's start."""
    return F.add_months(month_start(submitted_at), 1)


def state_totals_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State totals per report month as each monthly edition would have published them.

    An edition is the start of a month and knows the submissions received before it. A
    submission counts from the first edition that knows it until a later one replaces it, so
    it enters the running totals of its state and month twice, whatever the number of
    editions. ``completeness`` compares an edition's hospital-days with the last edition's.
    """
    rows = reports(spark, tables_dir, ["facility_id", "date", "submitted_at", "report_id", "state", COVID_BEDS, DEATHS])
    last = reports(spark, tables_dir, ["submitted_at"]).agg(_first_edition(F.max("submitted_at"))).scalar()
    of_day = Window.partitionBy("facility_id", "date").orderBy("submitted_at", "report_id")
    valid = (
        rows.where(F.col("date").isNotNull())
        .withColumn("since", _first_edition("submitted_at"))
        .withColumn("until", F.lead("since").over(of_day))
        .where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    )
    valid = in_jurisdictions(valid, read_table(spark, tables_dir, "jurisdictions"))
    sums = {"hospital_days": F.lit(1), "covid_beds": F.coalesce(COVID_BEDS, F.lit(0)), "deaths": F.coalesce(DEATHS, F.lit(0)),
            "_beds": F.col(COVID_BEDS).isNotNull().cast("int"), "_deaths": F.col(DEATHS).isNotNull().cast("int")}
    month = month_start("date")

    def change(edition: str, sign: int):
        # Editions start with the month after the reported one.
        return F.struct(F.greatest(F.col(edition), F.add_months(month, 1)).alias("edition"),
                        *[(v * sign).cast("bigint").alias(name) for name, v in sums.items()])

    changes = valid.select("state", month.alias("month"), F.explode(F.array(
        change("since", 1), F.when(F.col("until").isNotNull(), change("until", -1)))).alias("c"))
    changes = changes.select("state", "month", "c.*").where(F.col("edition") <= last)
    totals = levels_between_changes(changes, ["state", "month"], "edition", list(sums), "month", last)
    final = F.max(F.when(F.col("edition") == last, F.col("hospital_days"))).over(Window.partitionBy("state", "month"))
    return totals.withColumn("completeness", F.when(final > 0, F.col("hospital_days") / final)).where(F.col("hospital_days") > 0).select(
        "state", "month", "edition", "hospital_days", F.when(F.col("_beds") > 0, F.col("covid_beds")).alias("covid_beds"),
        F.when(F.col("_deaths") > 0, F.col("deaths")).alias("deaths"), "completeness")


STATE_TOTALS_BY_EDITION_SQL = f"""
WITH s AS (
  SELECT DISTINCT facility_id, {sql.day()} AS day, submitted_at, report_id, {sql.clean_state()} AS state,
         {sql.count(COVID_BEDS)} AS beds, {sql.count(DEATHS)} AS deaths FROM hospital_reports),
editions AS (
  SELECT CAST(unnest(generate_series(DATE '2020-01-01', (SELECT date_trunc('month', max(submitted_at)) + INTERVAL 1 MONTH FROM s),
                                     INTERVAL 1 MONTH)) AS DATE) AS edition),
known AS (
  SELECT edition, s.*, row_number() OVER (PARTITION BY edition, facility_id, day ORDER BY submitted_at DESC, report_id DESC) AS place
  FROM editions JOIN s ON submitted_at < edition WHERE day IS NOT NULL),
totals AS (
  SELECT state, CAST(date_trunc('month', day) AS DATE) AS month, edition, count(*) AS hospital_days,
         CAST(sum(beds) AS BIGINT) AS covid_beds, CAST(sum(deaths) AS BIGINT) AS deaths
  FROM known WHERE place = 1 AND state IN (SELECT code FROM jurisdictions) AND edition > date_trunc('month', day)
  GROUP BY ALL)
SELECT t.*, t.hospital_days / f.hospital_days AS completeness
FROM totals t LEFT JOIN totals f ON f.state = t.state AND f.month = t.month AND f.edition = (SELECT max(edition) FROM editions)"""


# ---------------------------------------------------------------- nowcast

def nowcast_recent_covid_beds(spark: SparkSession, tables_dir: str, as_of: dt.date | str = dt.date(2022, 1, 15),
                              days: int = 14, learn_days: int = 56, level_days: int = 5) -> DataFrame:
    """Estimates each state's COVID beds for the last ``days`` days before ``as_of``.

    Only submissions received before ``as_of`` count. ``known`` is the count so far, NULL if no
    hospital reported any. Earlier days, ``learn_days`` of them, tell what share of a day's beds
    is known after one, two or more days. While that is less than half, the missing share is
    filled with the state's level, the mean of its ``level_days`` latest days that are mostly
    known. A mostly known day keeps its count: most states then miss no hospital at all.
    """
    as_of = as_date(as_of)
    span = 2 * days
    first, yesterday = as_of - dt.timedelta(days=span), as_of - dt.timedelta(days=1)
    start = first - dt.timedelta(days=learn_days)
    rows = reports(spark, tables_dir, ["facility_id", "date", "submitted_at", "report_id", "state", COVID_BEDS], start, yesterday)
    rows = rows.where((F.col("submitted_at") < F.lit(as_of)) & F.col("date").between(F.lit(start), F.lit(yesterday)))
    hospital_days = rows.groupBy("facility_id", "date").agg(
        F.max(F.struct("submitted_at", "report_id", "state", COVID_BEDS)).alias("latest"),
        F.min(F.when(F.col(COVID_BEDS).isNotNull(), F.datediff(F.to_date("submitted_at"), "date"))).alias("delay"))
    hospital_days = in_jurisdictions(
        hospital_days.select("date", "delay", "latest.state", F.col(f"latest.{COVID_BEDS}").alias("beds")),
        read_table(spark, tables_dir, "jurisdictions"))
    by_day = hospital_days.groupBy("state", "date", "delay").agg(F.sum("beds").alias("beds"))

    past = by_day.where(F.col("date") < F.lit(first))
    ages = F.sequence(F.greatest("delay", F.lit(0)) + 1, F.lit(span))
    total = past.agg(F.sum("beds")).scalar()
    shares = past.where(F.col("delay") < span).select(F.explode(ages).alias("age"), "beds").groupBy("age").agg(
        F.least(F.try_divide(F.sum("beds"), total), F.lit(1.0)).alias("share"))

    recent = by_day.where(F.col("date") >= F.lit(first)).groupBy("state", "date").agg(F.sum("beds").alias("known"))
    states = recent.where(F.col("known").isNotNull()).select("state").distinct()
    calendar = states.select("state", F.explode(F.sequence(F.lit(first), F.lit(yesterday))).alias("date"))
    panel = calendar.join(recent, ["state", "date"], "left").withColumn("age", F.datediff(F.lit(as_of), "date"))
    panel = panel.join(shares, "age", "left").withColumn("share", F.coalesce("share", F.lit(0.0)))

    # The latest days of each state that are mostly known; its latest count if there are none.
    of_state = Window.partitionBy("state").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    complete = F.when(F.col("share") >= 0.5, F.col("known"))
    latest_days = F.slice(F.reverse(F.collect_list(complete).over(of_state)), 1, level_days)
    mean = F.aggregate(latest_days, F.lit(0.0), lambda a, b: a + b) / F.size(latest_days)
    level = F.coalesce(F.when(F.size(latest_days) > 0, mean), F.last("known", ignorenulls=True).over(of_state), F.lit(0))
    known = F.coalesce("known", F.lit(0))
    carried = F.coalesce(F.col("known"), F.last("known", ignorenulls=True).over(of_state), F.lit(0)).cast("double")
    estimate = F.when(F.col("share") < 0.5, known + (1 - F.col("share")) * level).otherwise(carried)
    return panel.select("state", "date", "known", F.greatest(estimate, F.lit(0.0)).alias("estimate")).where(
        F.col("date") >= F.lit(as_of - dt.timedelta(days=days)))


# ---------------------------------------------------------------- coverage

def coverage_adjusted_state_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily COVID beds per state with each hospital's last count on the days it skipped.

    Between two of its reports a hospital counts with the beds and state of the earlier one.
    Such a gap enters the state's running totals with its first day and leaves with the next
    report, however long it is; nothing is carried before a hospital's first or after its
    last report.
    """
    latest = latest_reports(spark, tables_dir, [COVID_BEDS, "state"], jurisdictions=True)
    latest = latest.where(F.col(COVID_BEDS).isNotNull())
    next_day = F.lead("date").over(Window.partitionBy("facility_id").orderBy("date"))
    counts = latest.select("state", "date", F.col(COVID_BEDS).cast("bigint").alias("beds"), next_day.alias("next_day"))
    reported = counts.groupBy("state", "date").agg(F.count(F.lit(1)).alias("hospitals_reported"), F.sum("beds").alias("reported_beds"))
    gap = F.array(F.struct(F.date_add("date", 1).alias("date"), F.lit(1).alias("hospitals_carried"), F.col("beds").alias("carried_beds")),
                  F.struct(F.col("next_day").alias("date"), F.lit(-1).alias("hospitals_carried"), (-F.col("beds")).alias("carried_beds")))
    changes = counts.where(F.col("next_day") > F.date_add("date", 1)).select("state", F.inline(gap))
    carried = levels_between_changes(changes, ["state"], "date", ["hospitals_carried", "carried_beds"])
    days = reported.join(carried.where(F.col("hospitals_carried") > 0), ["state", "date"], "full")
    zero = F.lit(0).cast("bigint")
    return days.select(
        "state", "date", F.coalesce("hospitals_reported", zero).alias("hospitals_reported"),
        F.coalesce("hospitals_carried", zero).alias("hospitals_carried"), "reported_beds",
        (F.coalesce("reported_beds", zero) + F.coalesce("carried_beds", zero)).alias("adjusted_beds"))


COVERAGE_ADJUSTED_STATE_BEDS_SQL = f"""
WITH r AS (SELECT facility_id, day, state, beds FROM {sql.latest_in_jurisdictions(sql.count(COVID_BEDS) + ' AS beds')} WHERE beds IS NOT NULL),
span AS (SELECT facility_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY facility_id),
filled AS (SELECT s.day, r.state, r.beds, r.day = s.day AS own FROM span s ASOF JOIN r ON r.facility_id = s.facility_id AND r.day <= s.day)
SELECT state, day AS date, count(*) FILTER (WHERE own) AS hospitals_reported, count(*) FILTER (WHERE NOT own) AS hospitals_carried,
       CAST(sum(beds) FILTER (WHERE own) AS BIGINT) AS reported_beds, CAST(sum(beds) AS BIGINT) AS adjusted_beds
FROM filled GROUP BY state, day"""
