"""Queries on late, missing and outlying reports, over small feeds made up for each test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from wardstat.functions import magnitude
from wardstat.plans import hospitals, questions, revisions, rollups
from wardstat.plans.common import reports
from wardstat.plans.loaded import load_tables, loaded_table_answers
from wardstat.sources import RAW_REPORT_SCHEMA, read_table

JURISDICTIONS = [("NY", "New York", "36", "state", "Northeast"), ("MA", "Massachusetts", "25", "state", "Northeast"),
                 ("VT", "Vermont", "50", "state", "Northeast"), ("PR", "Puerto Rico", "72", "territory", None)]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture()
def feed(spark, scratch):
    """Writes a feed from (facility, day, arrival, state, measures) rows and returns its folder."""

    def write(rows, facilities=()):
        full = []
        for i, (facility, date, arrived, state, measures) in enumerate(rows):
            arrived = arrived or dt.datetime.combine(date + dt.timedelta(days=1), dt.time(9))
            values = {"report_id": i + 1, "facility_id": facility, "state": state, "date": f"{date:%Y/%m/%d}",
                      "submitted_at": arrived, **{k: None if v is None else str(v) for k, v in measures.items()}}
            full.append(tuple(values.get(f.name) for f in RAW_REPORT_SCHEMA.fields))
        spark.createDataFrame(full, RAW_REPORT_SCHEMA).write.parquet(f"{scratch}/hospital_reports.parquet")
        spark.createDataFrame(JURISDICTIONS, "code string, name string, fips string, kind string, census_region string") \
            .write.parquet(f"{scratch}/jurisdictions.parquet")
        spark.createDataFrame(list(facilities), "facility_id long, state string, subtype string") \
            .write.parquet(f"{scratch}/facilities.parquet")
        return scratch

    return write


def test_editions_know_what_had_arrived(spark, feed):
    at = dt.datetime
    tables = feed([
        (1, day("2021-01-30"), at(2021, 1, 31, 9), "NY", {"inpatient_beds_used_covid": 10}),
        (1, day("2021-01-30"), at(2021, 3, 1, 0), "ny ", {"inpatient_beds_used_covid": 12}),  # not before the March edition
        (2, day("2021-01-30"), at(2021, 2, 2, 9), "NY", {"inpatient_beds_used_covid": None}),
        (3, day("2021-01-30"), at(2021, 1, 31, 9), "XX", {"inpatient_beds_used_covid": 99}),
    ])
    assert rows_of(revisions.state_totals_by_edition(spark, tables)) == [
        ("NY", day("2021-01-01"), day("2021-02-01"), 1, 10, None, 0.5),
        ("NY", day("2021-01-01"), day("2021-03-01"), 2, 10, None, 1.0),
        ("NY", day("2021-01-01"), day("2021-04-01"), 2, 12, None, 1.0)]


def test_later_submissions_leave_earlier_editions_alone(spark, feed):
    rows = [(f, day("2021-01-01") + dt.timedelta(days=d), dt.datetime(2021, 1, 1, 20) + dt.timedelta(days=d), "NY",
             {"inpatient_beds_used_covid": f + d}) for f in (1, 2) for d in range(40)]
    late = [(1, day("2021-01-05"), dt.datetime(2021, 6, 1, 9), "MA", {"inpatient_beds_used_covid": 500})]
    after = revisions.state_totals_by_edition(spark, feed(rows + late)).where(F.col("edition") <= "2021-06-01")
    january = [r for r in rows_of(after) if r[0] == "NY" and r[1] == day("2021-01-01")]
    assert {r[2:5] for r in january} == {(day(f"2021-0{m}-01"), 62, sum(f + d for f in (1, 2) for d in range(31)))
                                         for m in range(2, 7)}


def test_gaps_carry_the_last_count_and_state(spark, feed):
    tables = feed([
        (1, day("2021-01-01"), None, "NY", {"inpatient_beds_used_covid": 5}),
        (1, day("2021-01-04"), None, "MA", {"inpatient_beds_used_covid": 7}),
        (1, day("2021-01-06"), None, "NY", {"inpatient_beds_used_covid": 9}),
        (2, day("2021-01-02"), None, "NY", {"inpatient_beds_used_covid": 1}),
    ])
    assert rows_of(revisions.coverage_adjusted_state_beds(spark, tables)) == [
        ("MA", day("2021-01-04"), 1, 0, 7, 7), ("MA", day("2021-01-05"), 0, 1, None, 7),
        ("NY", day("2021-01-01"), 1, 0, 5, 5), ("NY", day("2021-01-02"), 1, 1, 1, 6),
        ("NY", day("2021-01-03"), 0, 1, None, 5), ("NY", day("2021-01-06"), 1, 0, 9, 9)]


@pytest.mark.parametrize("as_of", ["2022-01-15", "2021-05-04"])
def test_nowcast_beats_the_known_counts(spark, tables, as_of):
    beds = "inpatient_beds_used_covid"
    actual = {(r[0], r[1]): r[2] for r in rollups.latest_reports(spark, tables["sf0.01"], [beds], jurisdictions=True)
              .groupBy("state", "date").agg(F.sum(beds)).collect()}
    errors, naive, last = [], [], {}
    rows = sorted(revisions.nowcast_recent_covid_beds(spark, tables["sf0.01"], as_of).collect())
    assert rows and len({(r.state, r.date) for r in rows}) == len(rows)
    for r in rows:
        assert r.estimate >= 0
        last[r.state] = r.known if r.known is not None else last.get(r.state, 0)
        if actual.get((r.state, r.date)) is not None:
            errors.append(abs(r.estimate - actual[r.state, r.date]))
            naive.append(abs(last[r.state] - actual[r.state, r.date]))
    assert sum(errors) <= sum(naive)


def test_a_planted_outlier_is_found_and_a_missing_week_ends_its_run(spark, feed):
    monday = day("2021-03-01")
    rows = []
    for f in range(1, 6):
        for week in range(8):
            if f == 5 and week == 3:
                continue
            share = 60 if f == 5 else 10
            rows.append((f, monday + dt.timedelta(weeks=week), None, "NY",
                         {"inpatient_beds_used_covid": share, "inpatient_beds_used": 100}))
    found = hospitals.facility_peer_outliers(spark, feed(rows, [(f, "NY", "Short Term") for f in range(1, 6)]))
    assert rows_of(found.select("facility_id", "week", "run_weeks")) == [
        (5, monday + dt.timedelta(weeks=w), 3 if w < 3 else 4) for w in (0, 1, 2, 4, 5, 6, 7)]


def test_warnings_are_matched_with_the_next_seven_days(spark, feed):
    today, ahead = "critical_staffing_shortage_today", "critical_staffing_shortage_anticipated_within_week"
    tables = feed([
        (1, day("2021-01-01"), None, "NY", {ahead: "Y", today: "N"}),
        (1, day("2021-01-08"), None, "MA", {ahead: "N", today: "Yes"}),  # seven days later, elsewhere
        (2, day("2021-01-01"), None, "NY", {ahead: "Y", today: "N"}),
        (2, day("2021-01-09"), None, "NY", {ahead: None, today: "Y"}),  # too late, and no forecast itself
        (3, day("2021-01-01"), None, "NY", {ahead: "N", today: "N"}),
        (3, day("2021-01-02"), None, "NY", {ahead: "N", today: "N"}),
    ])
    assert rows_of(hospitals.shortage_warning_accuracy(spark, tables)) == [("NY", 2021, 1, 0, 0, 1, 1.0, 1.0)]


def test_transfers_are_balanced_within_the_state_first(spark, feed):
    icu = lambda patients, beds: {"staffed_adult_icu_bed_occupancy": patients, "total_staffed_adult_icu_beds": beds}
    d = day("2021-01-01")
    tables = feed([
        (1, d, None, "NY", icu(10, 10)), (2, d, None, "NY", icu(7, 10)),  # the limit is 8 of 10 beds
        (3, d, None, "MA", icu(2, 10)), (4, d, None, "VT", icu(9, 10)), (5, d, None, "PR", icu(3, 10)),
        (6, d, None, "NY", icu(5, 0)),
    ])
    assert rows_of(hospitals.icu_transfer_relief(spark, tables)) == [
        ("MA", d, 0, 6, 0, 0), ("NY", d, 2, 1, 1, 6), ("PR", d, 0, 5, 0, None), ("VT", d, 1, 0, 1, 6)]


def test_outbreaks_end_after_a_quiet_period(spark, feed):
    n = lambda count: {"hospital_onset_covid": count}
    tables = feed([
        (1, day("2021-01-01"), None, "NY", n(1)), (1, day("2021-01-15"), None, None, n(2)),  # 14 days: the same episode
        (1, day("2021-01-20"), None, "NY", n(0)), (1, day("2021-01-30"), None, "NY", n(1)),  # 15 days: a single patient
    ])
    assert rows_of(hospitals.hospital_onset_outbreaks(spark, tables)) == [(1, day("2021-01-01"), day("2021-01-15"), 2, 3)]


def test_loaded_tables_answer_like_the_raw_feed(spark, tables, scratch):
    typed = load_tables(spark, tables["sf0.001"], f"{scratch}/typed")
    latest = load_tables(spark, tables["sf0.001"], f"{scratch}/latest", latest=True)
    answers = loaded_table_answers(spark, {"typed": typed, "latest": latest})
    read = {file.split("/hospital_reports.parquet")[0] for file in answers.inputFiles()}
    assert len(read) == 2 and all(folder.endswith((typed, latest)) for folder in read)
    answers = answers.cache()
    assert {r[0] for r in answers.select("source").distinct().collect()} == {"typed", "latest"}
    for name in ("daily_covid_beds", "top_states_bed_series", "deaths_by_state", "pediatric_beds_by_state"):
        raw = getattr(questions, name)(spark, tables["sf0.001"])
        value = raw.columns[-1]
        expected = rows_of(raw.select("state", raw["date"] if "date" in raw.columns else F.lit(None), F.lit(value), F.col(value).cast("double")))
        got = answers.where((F.col("source") == "typed") & (F.col("question") == name))
        assert rows_of(got.select("state", "date", "measure", "value")) == expected


def test_every_query_can_read_a_loaded_folder(spark, tables, scratch):
    folder = load_tables(spark, tables["sf0.001"], f"{scratch}/typed")
    for query in (rollups.weekly_state_totals, hospitals.shortage_warning_accuracy, revisions.coverage_adjusted_state_beds):
        assert rows_of(query(spark, folder)) == rows_of(query(spark, tables["sf0.001"]))


def test_latest_reports_load_from_a_loaded_folder_without_parsing(spark, tables, scratch, capsys):
    typed = load_tables(spark, tables["odd"], f"{scratch}/typed")
    reports(spark, typed, ["deaths_covid"]).explain()
    assert "decimal" not in capsys.readouterr().out
    again = load_tables(spark, typed, f"{scratch}/again", latest=True)
    latest = load_tables(spark, tables["odd"], f"{scratch}/latest", latest=True)
    assert rows_of(read_table(spark, again, "hospital_reports")) == rows_of(read_table(spark, latest, "hospital_reports"))


def test_magnitude(spark):
    row = spark.range(1).select(magnitude(F.lit(-0.126)), magnitude(F.lit(-0.126), 2), magnitude(F.lit(None).cast("double"))).first()
    assert tuple(row) == (0.126, 0.13, None)
