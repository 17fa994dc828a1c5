"""How single hospitals fare: against their peers, their own warnings, and their neighbours' spare beds.

Every query starts from the latest submission per hospital and day. Windows run per hospital,
over one row per day, or over one row per state and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.functions import week_start
from wardstat.operators.relational import sum_by
from wardstat.operators.submissions import in_jurisdictions
from wardstat.plans import sql
from wardstat.plans.common import latest_reports
from wardstat.sources import read_table

COVID_BEDS = "inpatient_beds_used_covid"
BEDS_USED = "inpatient_beds_used"
ONSET = "hospital_onset_covid"
ICU_PATIENTS = "staffed_adult_icu_bed_occupancy"
ICU_BEDS = "total_staffed_adult_icu_beds"
SHORTAGE = "critical_staffing_shortage_today"
WARNING = "critical_staffing_shortage_anticipated_within_week"


# ---------------------------------------------------------------- peers

def facility_peer_outliers(spark: SparkSession, tables_dir: str, gap: float = 0.05, weeks: int = 3) -> DataFrame:
    """Hospitals whose COVID share of occupied beds stays far from their peers' median.

    Peers are the hospitals of the same registered state and subtype, in the same week. A run
    is a series of consecutive weeks at least ``gap`` above, or below, the median; runs of
    ``weeks`` weeks and more are returned, week by week.
    """
    latest = latest_reports(spark, tables_dir, [COVID_BEDS, BEDS_USED]).dropna(subset=[COVID_BEDS, BEDS_USED])
    weekly = latest.withColumn("week", week_start("date")).groupBy("facility_id", "week").agg(
        F.sum(COVID_BEDS).alias("covid"), F.sum(BEDS_USED).alias("used"))
    register = read_table(spark, tables_dir, "facilities").select("facility_id", "state", "subtype")
    shares = weekly.where(F.col("used") > 0).join(register, "facility_id").select(
        "facility_id", "week", "state", "subtype", (F.col("covid") / F.col("used")).alias("covid_share"))
    peers = ["state", "subtype", "week"]
    compared = shares.join(shares.groupBy(*peers).agg(F.median("covid_share").alias("peer_median")), peers)
    apart = F.round(F.col("covid_share") - F.col("peer_median"), 9)
    far = compared.withColumn("side", F.when(apart >= gap, 1).when(apart <= -gap, -1)).where(F.col("side").isNotNull())
    # Consecutive weeks on one side share their distance from a plain count of the weeks there.
    one_side = Window.partitionBy("facility_id", "side")
    place = F.row_number().over(one_side.orderBy("week"))
    runs = far.withColumn("run", F.date_sub("week", place * 7))
    length = F.count(F.lit(1)).over(Window.partitionBy("facility_id", "side", "run")).cast("int")
    return runs.withColumn("run_weeks", length).where(F.col("run_weeks") >= weeks).select(
        "facility_id", "week", "state", "subtype", "covid_share", "peer_median", "run_weeks")


FACILITY_PEER_OUTLIERS_SQL = f"""
WITH shares AS (
  SELECT l.facility_id, CAST(date_trunc('week', day) AS DATE) AS week, any_value(f.state) AS state, any_value(f.subtype) AS subtype,
         sum(covid) / sum(used) AS covid_share
  FROM {sql.latest(sql.count(COVID_BEDS) + ' AS covid, ' + sql.count(BEDS_USED) + ' AS used')} l
  JOIN facilities f ON f.facility_id = l.facility_id WHERE covid IS NOT NULL AND used IS NOT NULL
  GROUP BY l.facility_id, week HAVING sum(used) > 0),
sides AS (
  SELECT *, CASE WHEN round(covid_share - peer_median, 9) >= 0.05 THEN 1 WHEN round(covid_share - peer_median, 9) <= -0.05 THEN -1 ELSE 0 END AS side
  FROM (SELECT *, median(covid_share) OVER (PARTITION BY state, subtype, week) AS peer_median FROM shares)),
starts AS (
  SELECT *, CASE WHEN lag(side) OVER w = side AND lag(week) OVER w = week - 7 THEN 0 ELSE 1 END AS first
  FROM sides WINDOW w AS (PARTITION BY facility_id ORDER BY week)),
runs AS (SELECT *, sum(first) OVER (PARTITION BY facility_id ORDER BY week) AS run FROM starts)
SELECT facility_id, week, state, subtype, covid_share, peer_median, CAST(count(*) OVER (PARTITION BY facility_id, run) AS INTEGER) AS run_weeks
FROM runs WHERE side <> 0 QUALIFY run_weeks >= 3"""


# ---------------------------------------------------------------- staffing warnings

def shortage_warning_accuracy(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """How often an anticipated staffing shortage came, and how many came unannounced.

    Each day's answer on a shortage within the week is compared with what the same hospital
    reported over the following ``days`` calendar days, in whatever state; an answer without any
    later report is no forecast. Counts are per state and year of the forecast.
    """
    latest = latest_reports(spark, tables_dir, [SHORTAGE, WARNING, "state"])
    following = Window.partitionBy("facility_id").orderBy(F.unix_date("date")).rangeBetween(1, int(days))
    forecasts = latest.withColumn("came", F.max(SHORTAGE).over(following)).where(F.col("came").isNotNull() & F.col(WARNING).isNotNull())
    warned, came = F.col(WARNING), F.col("came")
    counts = forecasts.groupBy("state", F.year("date").alias("year")).agg(
        F.count_if(warned & came).alias("warned_came"), F.count_if(warned & ~came).alias("warned_not"),
        F.count_if(~warned & came).alias("unwarned_came"), F.count_if(~warned & ~came).alias("unwarned_not"))
    names = ["warned_came", "warned_not", "unwarned_came", "unwarned_not"]
    # States as typed are few; they are cleaned and matched after counting.
    totals = sum_by(in_jurisdictions(counts, read_table(spark, tables_dir, "jurisdictions")), ["state", "year"], names)
    hit = F.col("warned_came")
    return totals.select("state", "year", *names, F.try_divide(hit, hit + F.col("warned_not")).alias("precision"),
                         F.try_divide(hit, hit + F.col("unwarned_came")).alias("recall"))


SHORTAGE_WARNING_ACCURACY_SQL = f"""
WITH l AS {sql.latest(f"{sql.clean_state()} AS state, {sql.flag(SHORTAGE)} AS shortage, {sql.flag(WARNING)} AS warned")},
f AS (SELECT a.facility_id, a.day, any_value(a.state) AS state, any_value(a.warned) AS warned, bool_or(b.shortage) AS came
      FROM l a JOIN l b ON b.facility_id = a.facility_id AND b.day BETWEEN a.day + 1 AND a.day + 7
      WHERE a.warned IS NOT NULL AND b.shortage IS NOT NULL GROUP BY a.facility_id, a.day),
c AS (SELECT state, CAST(year(day) AS INTEGER) AS year, count(*) FILTER (WHERE warned AND came) AS warned_came,
             count(*) FILTER (WHERE warned AND NOT came) AS warned_not, count(*) FILTER (WHERE NOT warned AND came) AS unwarned_came,
             count(*) FILTER (WHERE NOT warned AND NOT came) AS unwarned_not
      FROM f WHERE state IN (SELECT code FROM jurisdictions) GROUP BY ALL)
SELECT *, warned_came / nullif(warned_came + warned_not, 0) AS precision, warned_came / nullif(warned_came + unwarned_came, 0) AS recall FROM c"""


# ---------------------------------------------------------------- transfers between ICUs

def icu_transfer_relief(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Whether transfers could have relieved overfull adult ICUs, per state and day.

    A hospital is overfull from ``threshold`` of its staffed beds on. ``excess`` patients above
    that limit are set against ``spare`` beds below it, first within the state; what other
    states of its census region had to spare that day, each after its own excess, is
    ``region_spare``.
    """
    latest = latest_reports(spark, tables_dir, [ICU_PATIENTS, ICU_BEDS], jurisdictions=True, extra=["census_region"])
    rows = latest.where((F.col(ICU_PATIENTS) >= 0) & (F.col(ICU_BEDS) > 0))
    # The largest whole number of patients below the threshold, in exact decimals.
    limit = F.ceil(F.col(ICU_BEDS) * F.lit(str(threshold)).cast("decimal(10,6)")) - 1
    over = F.col(ICU_PATIENTS) - limit
    days = rows.groupBy("state", "date", "census_region").agg(
        F.sum(F.greatest(over, F.lit(0))).cast("bigint").alias("excess"),
        F.sum(F.greatest(-over, F.lit(0))).cast("bigint").alias("spare"))
    left = F.greatest(F.col("spare") - F.col("excess"), F.lit(0))
    region = F.sum(left).over(Window.partitionBy("census_region", "date")) - left
    return days.select("state", "date", "excess", "spare", F.greatest(F.col("excess") - F.col("spare"), F.lit(0)).alias("unrelieved"),
                       F.when(F.col("census_region").isNotNull(), region).alias("region_spare"))


ICU_TRANSFER_RELIEF_SQL = f"""
WITH r AS (SELECT state, day, patients, CAST(ceil(beds * 0.9) AS BIGINT) - 1 AS most
           FROM {sql.latest_in_jurisdictions(f"{sql.count(ICU_PATIENTS)} AS patients, {sql.count(ICU_BEDS)} AS beds")}
           WHERE patients >= 0 AND beds > 0),
d AS (SELECT state, day, census_region, CAST(sum(greatest(patients - most, 0)) AS BIGINT) AS excess,
             CAST(sum(greatest(most - patients, 0)) AS BIGINT) AS spare
      FROM r JOIN jurisdictions ON code = state GROUP BY ALL)
SELECT a.state, a.day AS date, a.excess, a.spare, greatest(a.excess - a.spare, 0) AS unrelieved,
       CASE WHEN a.census_region IS NOT NULL THEN CAST(coalesce((SELECT sum(greatest(b.spare - b.excess, 0)) FROM d b
         WHERE b.census_region = a.census_region AND b.day = a.day AND b.state <> a.state), 0) AS BIGINT) END AS region_spare
FROM d a"""


# ---------------------------------------------------------------- outbreaks

def hospital_onset_outbreaks(spark: SparkSession, tables_dir: str, quiet_days: int = 14, least: int = 2) -> DataFrame:
    """Outbreaks inside hospitals: patients whose COVID-19 began there, cut at quiet periods.

    Days with such patients belong together while they lie at most ``quiet_days`` apart;
    episodes of fewer than ``least`` patients are left out.
    """
    rows = latest_reports(spark, tables_dir, [ONSET]).where(F.col(ONSET) > 0)
    in_order = Window.partitionBy("facility_id").orderBy("date")
    starts = F.when(F.datediff("date", F.lag("date").over(in_order)) <= quiet_days, 0).otherwise(1)
    episodes = rows.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(in_order))
    return episodes.groupBy("facility_id", "episode").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("onset_days"), F.sum(ONSET).alias("patients"),
    ).where(F.col("patients") >= least).drop("episode")


HOSPITAL_ONSET_OUTBREAKS_SQL = f"""
WITH r AS (SELECT facility_id, day, n, CASE WHEN day - lag(day) OVER (PARTITION BY facility_id ORDER BY day) <= 14 THEN 0 ELSE 1 END AS first
           FROM {sql.latest(sql.count(ONSET) + ' AS n')} WHERE n > 0),
e AS (SELECT *, sum(first) OVER (PARTITION BY facility_id ORDER BY day) AS episode FROM r)
SELECT facility_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS onset_days, CAST(sum(n) AS BIGINT) AS patients
FROM e GROUP BY facility_id, episode HAVING sum(n) >= 2"""
