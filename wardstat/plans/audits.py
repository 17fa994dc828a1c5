"""Audits of the raw report feed: validation, profiling, duplicates, lateness, gaps.

Repeated loads of a submission are identical rows sharing a ``report_id``; audits that
count submissions collapse them first with an aggregate, which combines copies inside
each task before the shuffle, so even a submission loaded a million times moves one
row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.functions import (
    clean_state,
    has_fraction_text,
    is_decimal_text,
    is_negative_text,
    month_start,
    report_day,
    strip_space,
    to_count,
)
from wardstat.plans import sql
from wardstat.sources import (
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_TEXT_COLUMNS,
    new_run_id,
    publish_and_read,
    read_table,
    shared_dir,
)

# Raw text columns profiled: every string column but the free-text notes.
PROFILED_COLUMNS = ["state", "date"] + FLAG_COLUMNS + COUNT_COLUMNS


def _raw(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "hospital_reports")


def _codes(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "jurisdictions").select(F.col("code").alias("_code"))


def _known_state(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Cleans ``state`` and keeps rows whose code is a jurisdiction."""
    return (
        df.withColumn("state", clean_state("state"))
        .join(codes, F.col("state") == F.col("_code"), "inner")
        .drop("_code")
    )


# ---------------------------------------------------------------- validation

def validation_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct ``report_id`` and offending field: reason and raw value."""
    raw = _raw(spark, tables_dir)
    codes = _codes(spark, tables_dir)
    known = codes.select(F.col("_code").alias("_known"))
    rows = raw.join(known, clean_state("state") == F.col("_known"), "left")

    def bad(field: str, reason: str, cond, value=None):
        v = F.col(field) if value is None else value
        return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(reason).alias("reason"),
                                     v.cast("string").alias("value")))

    checks = [
        bad("date", "bad_date", report_day("date").isNull()),
        bad("state", "bad_state", F.col("_known").isNull()),
    ]
    for c in MEASURE_TEXT_COLUMNS:
        # Cheapest test first: only text that does not parse is trimmed to rule out blanks.
        checks.append(bad(c, "bad_number",
                          F.col(c).isNotNull() & ~is_decimal_text(c) & (strip_space(c) != "")))
    for c in FLAG_COLUMNS:
        checks.append(bad(c, "bad_flag", F.col(c).isNotNull()
                          & ~F.lower(strip_space(c)).isin("y", "yes", "n", "no")))
    field_failures = (
        rows.select("report_id", F.explode(F.array(*checks)).alias("f"))
        .where(F.col("f").isNotNull())
        .select("report_id", "f.field", "f.reason", "f.value")
    )
    register = read_table(spark, tables_dir, "facilities").select("facility_id")
    # Compare distinct hospital ids with the register first; only the unknown ids (a
    # table bounded by the number of hospitals) are then matched back to report rows.
    unknown_ids = raw.select("facility_id").distinct().join(register, "facility_id", "left_anti")
    unknown = (
        raw.select("report_id", "facility_id")
        .join(unknown_ids, "facility_id", "left_semi")
        .select("report_id", F.lit("facility_id").alias("field"), F.lit("unknown_facility").alias("reason"),
                F.col("facility_id").cast("string").alias("value"))
    )
    # Copies of a submission are identical, so any one row per report and field will do.
    return field_failures.unionByName(unknown).dropDuplicates(["report_id", "field"])


def quarantine_bad_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the quarantine table of failed validations and returns it as written."""
    out_dir = out_dir or shared_dir(spark, "quarantine")
    run = new_run_id()
    return publish_and_read(validation_failures(spark, tables_dir), out_dir, run)


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank, numeric, fractional and negative values and distinct texts per
    raw text column.

    The columns are unpivoted into ``(column_name, value)`` pairs and first counted per
    distinct pair: repeated texts collapse map-side, so each distinct text is typed
    once, and a column with few distinct values still spreads over the tasks. The
    per-column profile then sums those counts.
    """
    raw = _raw(spark, tables_dir).select(*PROFILED_COLUMNS)
    per_text = raw.unpivot([], PROFILED_COLUMNS, "column_name", "value") \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).alias

    return per_text.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        total(F.col("value").isNull())("nulls"),
        total(F.col("value").isNotNull() & (strip_space("value") == ""))("blanks"),
        total(is_decimal_text("value"))("numeric"),
        total(has_fraction_text("value"))("fractional"),
        total(is_negative_text("value"))("negative"),
        F.count("value").alias("distinct_values"),
    )


def facility_state_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose cleaned state differs from the registered state of their hospital.

    The feed is first reduced to its distinct (hospital, cleaned state) pairs, which
    are compared with the register; report rows are then matched back only for the
    mismatching pairs, so the register never meets the raw rows in a shuffle.
    """
    raw = _raw(spark, tables_dir).select("report_id", "facility_id", F.col("state").alias("report_state")) \
        .withColumn("_clean", clean_state("report_state")).where(F.col("_clean").isNotNull())
    register = read_table(spark, tables_dir, "facilities").select(
        "facility_id", F.col("state").alias("registered_state"))
    pairs = raw.select("facility_id", "_clean").distinct().join(register, "facility_id", "inner") \
        .where(F.col("_clean") != F.col("registered_state"))
    return (
        raw.join(pairs, ["facility_id", "_clean"], "inner")
        .dropDuplicates(["report_id"])
        .select("report_id", "facility_id", "report_state", "registered_state")
    )


def orphan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital ids that submit reports but are missing from the register.

    Reports are summed per hospital before the register is consulted, so the anti
    join sees one row per hospital.
    """
    per_facility = _raw(spark, tables_dir).groupBy("facility_id").agg(
        F.count_distinct("report_id").alias("reports"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
    register = read_table(spark, tables_dir, "facilities").select("facility_id")
    return per_facility.join(register, "facility_id", "left_anti")


def duplicate_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ids loaded more than once, with the number of copies and whether they agree.

    Each row is reduced to a 64-bit fingerprint of every column, NULL markers included,
    and the aggregate keeps only the count and the least and greatest fingerprint per
    id: the copies agree when those two are equal. Only four numbers per row move in
    the shuffle, however wide the free-text notes are.
    """
    raw = _raw(spark, tables_dir)
    cols = raw.columns
    fingerprint = F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])
    per_id = raw.select("report_id", fingerprint.alias("fp")).groupBy("report_id").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        (F.min("fp") == F.max("fp")).alias("identical"),
    )
    return per_id.where(F.col("copies") > 1)


def resubmission_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For hospital-days submitted more than once, the measures that changed between the
    first and the latest submission (typed values; two NULLs are equal).

    Most hospital-days are submitted once, so the resubmitted ones are found first with
    a cheap count of distinct report ids; only their rows are then typed and reach the
    wide first/latest aggregate. The count, the join and the aggregate are all keyed by
    hospital and day, so they share one shuffle of the rows.
    """
    rows = _raw(spark, tables_dir).select(
        "facility_id", report_day("date").alias("date"), "submitted_at", "report_id", *COUNT_COLUMNS,
    ).where(F.col("date").isNotNull())
    resubmitted = rows.groupBy("facility_id", "date").agg(
        F.count_distinct("report_id").cast("int").alias("versions")).where(F.col("versions") >= 2)
    typed = rows.join(resubmitted, ["facility_id", "date"], "inner").select(
        "facility_id", "date", "versions", "submitted_at", "report_id",
        *[to_count(c).alias(c) for c in COUNT_COLUMNS])
    version = F.struct("submitted_at", "report_id", *COUNT_COLUMNS)
    per_day = typed.groupBy("facility_id", "date", "versions") \
        .agg(F.min(version).alias("first"), F.max(version).alias("latest"))
    names = sorted(COUNT_COLUMNS)
    changed = F.array(*[
        F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"latest.{c}")), F.lit(c)) for c in names
    ])
    return per_day.select(
        "facility_id", "date", "versions",
        F.col("first.report_id").alias("first_report_id"),
        F.col("latest.report_id").alias("latest_report_id"),
        F.filter(changed, lambda x: x.isNotNull()).alias("changed_fields"),
    )


# ---------------------------------------------------------------- arrival and coverage

def _distinct_submissions(spark, tables_dir) -> DataFrame:
    """One row per report id with a valid day and a jurisdiction state."""
    raw = _raw(spark, tables_dir).select(
        "report_id", "facility_id", "state", report_day("date").alias("date"), "submitted_at")
    rows = _known_state(raw.where(F.col("date").isNotNull()), _codes(spark, tables_dir))
    return rows.dropDuplicates(["report_id"])


def late_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late submissions arrive, per state and month of the report day."""
    subs = _distinct_submissions(spark, tables_dir)
    delay = F.datediff(F.to_date("submitted_at"), F.col("date"))
    return subs.withColumn("delay", delay).groupBy("state", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(F.col("delay") > 7).alias("late"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of submission delay (hours) per state."""
    subs = _distinct_submissions(spark, tables_dir)
    hours = F.timestamp_diff("MICROSECOND", F.col("date").cast("timestamp_ntz"), F.col("submitted_at")) \
        / F.lit(3.6e9)
    return subs.withColumn("h", hours).groupBy("state").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.percentile_approx("h", 0.5, 10000).alias("p50"),
        F.percentile_approx("h", 0.9, 10000).alias("p90"),
        F.percentile_approx("h", 0.99, 10000).alias("p99"),
    )


def approx_reporting_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting hospitals per state and month (HyperLogLog++)."""
    raw = _raw(spark, tables_dir).select("facility_id", "state", report_day("date").alias("date"))
    rows = _known_state(raw.where(F.col("date").isNotNull()), _codes(spark, tables_dir))
    return rows.groupBy("state", month_start("date").alias("month")).agg(
        F.approx_count_distinct("facility_id", 0.01).alias("hospitals")
    )


def state_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and day, distinct reporting hospitals against registered ones."""
    raw = _raw(spark, tables_dir).select("facility_id", "state", report_day("date").alias("date"))
    rows = _known_state(raw.where(F.col("date").isNotNull()), _codes(spark, tables_dir))
    reporting = rows.groupBy("state", "date").agg(F.count_distinct("facility_id").alias("reporting"))
    registered = read_table(spark, tables_dir, "facilities").groupBy("state").agg(
        F.count(F.lit(1)).alias("registered"))
    out = reporting.join(registered, "state", "left").withColumn(
        "registered", F.coalesce("registered", F.lit(0)).cast("bigint"))
    return out.select(
        "state", "date", "reporting", "registered",
        F.when(F.col("registered") != 0, F.col("reporting") / F.col("registered")).alias("coverage"),
    )


def facility_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing report days between each hospital's first and last report.

    Days are made distinct per hospital first, so the window per hospital is bounded
    by the calendar, not by how many times a day was submitted.
    """
    days = _raw(spark, tables_dir).select("facility_id", report_day("date").alias("date")) \
        .where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("facility_id").orderBy("date")
    prev = F.lag("date").over(w)
    return (
        days.withColumn("_prev", prev)
        .where(F.datediff("date", "_prev") > 1)
        .select(
            "facility_id",
            F.date_add("_prev", 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", "_prev") - 1).cast("int").alias("days"),
        )
    )


def facility_reporting_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How steadily each hospital reports: the share of calendar days between its first
    and last report that have a valid report, and its longest silence.

    Days are made distinct per hospital first (a table bounded by hospitals times the
    calendar); the gap window then runs per hospital over those days.
    """
    days = _raw(spark, tables_dir).select("facility_id", report_day("date").alias("date")) \
        .where(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("facility_id").orderBy("date")
    stepped = days.withColumn("_gap", F.datediff("date", F.lag("date").over(w)) - 1)
    per = stepped.groupBy("facility_id").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("reported_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return per.select(
        "facility_id", "first_day", "last_day", span.alias("span_days"), "reported_days",
        (F.col("reported_days") / span).alias("reliability"), "longest_gap_days",
    )


# ---------------------------------------------------------------- check SQL

_KNOWN = f"{sql.clean_state()} IN (SELECT code FROM jurisdictions)"


def _bad_number(c: str) -> str:
    return (f"SELECT report_id, '{c}' AS field, 'bad_number' AS reason, {c} AS value FROM hospital_reports "
            f"WHERE {c} IS NOT NULL AND trim({c}, ' ' || chr(9) || chr(10) || chr(13)) <> '' "
            f"AND {sql.dec(c)} IS NULL")


def _bad_flag(c: str) -> str:
    return (f"SELECT report_id, '{c}', 'bad_flag', {c} FROM hospital_reports WHERE {c} IS NOT NULL "
            f"AND lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13))) NOT IN ('y', 'yes', 'n', 'no')")


QUARANTINE_BAD_REPORTS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    [f"SELECT report_id, 'date' AS field, 'bad_date' AS reason, date AS value FROM hospital_reports "
     f"WHERE {sql.day()} IS NULL",
     f"SELECT report_id, 'state', 'bad_state', state FROM hospital_reports WHERE state IS NULL OR NOT {_KNOWN}",
     "SELECT report_id, 'facility_id', 'unknown_facility', CAST(facility_id AS VARCHAR) FROM hospital_reports "
     "WHERE facility_id NOT IN (SELECT facility_id FROM facilities)"]
    + [_bad_number(c) for c in MEASURE_TEXT_COLUMNS]
    + [_bad_flag(c) for c in FLAG_COLUMNS]
) + ")"


def _profile_sql(c: str) -> str:
    d = sql.dec(c)
    return (f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ' || chr(9) || chr(10) || chr(13)) = '') AS blanks, "
            f"count({d}) AS numeric, count(*) FILTER (WHERE {d} <> floor({d})) AS fractional, "
            f"count(*) FILTER (WHERE {d} < 0) AS negative, count(DISTINCT {c}) AS distinct_values "
            f"FROM hospital_reports")


COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(_profile_sql(c) for c in PROFILED_COLUMNS)

FACILITY_STATE_MISMATCH_SQL = f"""
SELECT DISTINCT r.report_id, r.facility_id, r.state AS report_state, f.state AS registered_state
FROM hospital_reports r JOIN facilities f USING (facility_id)
WHERE r.state IS NOT NULL AND {sql.clean_state('r.state')} <> f.state"""

ORPHAN_REPORTS_SQL = """
SELECT facility_id, count(DISTINCT report_id) AS reports, min(submitted_at) AS first_submitted,
       max(submitted_at) AS last_submitted
FROM hospital_reports WHERE facility_id NOT IN (SELECT facility_id FROM facilities) GROUP BY facility_id"""

DUPLICATE_LOAD_AUDIT_SQL = """
SELECT report_id, CAST(count(*) AS INTEGER) AS copies, count(DISTINCT h) = 1 AS identical
FROM (SELECT report_id, md5(CAST(to_json(r) AS VARCHAR)) AS h FROM hospital_reports r)
GROUP BY report_id HAVING count(*) > 1"""

_SUBS_SQL = f"""(SELECT DISTINCT report_id, facility_id, {sql.clean_state()} AS state, {sql.day()} AS date, submitted_at
  FROM hospital_reports WHERE {sql.day()} IS NOT NULL AND {_KNOWN})"""

LATE_REPORT_SUMMARY_SQL = f"""
SELECT state, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS submissions,
       count(*) FILTER (WHERE CAST(submitted_at AS DATE) - date > 7) AS late,
       CAST(max(CAST(submitted_at AS DATE) - date) AS INTEGER) AS max_delay_days
FROM {_SUBS_SQL} GROUP BY 1, 2"""

STATE_DAILY_COVERAGE_SQL = f"""
WITH r AS (SELECT {sql.clean_state()} AS state, {sql.day()} AS date, count(DISTINCT facility_id) AS reporting
           FROM hospital_reports WHERE {sql.day()} IS NOT NULL AND {_KNOWN} GROUP BY 1, 2),
g AS (SELECT state, count(*) AS registered FROM facilities GROUP BY state)
SELECT r.state, r.date, r.reporting, coalesce(g.registered, 0) AS registered,
       CASE WHEN coalesce(g.registered, 0) <> 0 THEN r.reporting / g.registered END AS coverage
FROM r LEFT JOIN g USING (state)"""

FACILITY_REPORTING_GAPS_SQL = f"""
SELECT facility_id, prev + 1 AS gap_start, date - 1 AS gap_end, CAST(date - prev - 1 AS INTEGER) AS days
FROM (SELECT facility_id, date, lag(date) OVER (PARTITION BY facility_id ORDER BY date) AS prev
      FROM (SELECT DISTINCT facility_id, {sql.day()} AS date FROM hospital_reports WHERE {sql.day()} IS NOT NULL))
WHERE date - prev > 1"""

FACILITY_REPORTING_RELIABILITY_SQL = f"""
WITH d AS (SELECT DISTINCT facility_id, {sql.day()} AS date FROM hospital_reports WHERE {sql.day()} IS NOT NULL),
g AS (SELECT facility_id, date, date - lag(date) OVER (PARTITION BY facility_id ORDER BY date) - 1 AS gap FROM d)
SELECT facility_id, min(date) AS first_day, max(date) AS last_day,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days, CAST(count(*) AS INTEGER) AS reported_days,
       count(*) / (max(date) - min(date) + 1) AS reliability,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY facility_id"""
