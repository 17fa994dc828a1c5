"""Known answers on a tiny hand-made report table.

The rows below are made up for the test: a few states and days with duplicate
state-days, a zero, a fraction, junk text, a missing value, a malformed date and an
all-NULL group.
"""

import datetime as dt
import os

import pytest

from wardstat.plans import dashboard, questions

D = dt.date
# state, date, inpatient_beds_used_covid, deaths_covid,
# staffed_icu_adult_patients_confirmed_covid, staffed_pediatric_icu_bed_occupancy
EDGE_ROWS = [
    ("NY", "2019/12/31", "9", "1", "1", "1"),
    ("NY", "2020/01/01", "10", "1", "2", "1"),
    ("NY", "2020/03/01", "30", "2", "1.6", "1.6"),
    ("NY", "2020/03/01", "20", None, "5", "1"),
    ("NY", "2020/04/01", "50", "4", "6", None),
    ("NY", "2020/06/30", "10", "1", "2", "0"),
    ("NY", "2020/07/01", "99", "9", "9", "9"),
    ("CA", "2020/03/01", "12.7", "3", "4", "1"),
    ("CA", "2020/03/02", "0", "1", "1", "1"),
    ("CA", "2020-03-03", "40", "1", "1", "1"),
    ("TX", "2020/03/01", "12", "0", "1", "0"),
    ("TX", "2020/03/02", "n/a", "2", "1", "1"),
    ("TX", "2021/01/05", "5", "7", "1", "1"),
    ("FL", "2021/01/05", "5", None, "1", "1"),
]
LO, HI = D(2020, 1, 1), D(2020, 6, 30)


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = [
        (i + 1, 100 + i, st, day, dt.datetime(2022, 1, 1, 8, 0), beds, deaths, icu, ped)
        for i, (st, day, beds, deaths, icu, ped) in enumerate(EDGE_ROWS)
    ]
    schema = ("report_id long, facility_id long, state string, date string, submitted_at timestamp_ntz, "
              "inpatient_beds_used_covid string, deaths_covid string, "
              "staffed_icu_adult_patients_confirmed_covid string, staffed_pediatric_icu_bed_occupancy string")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, "hospital_reports.parquet"))
    return folder


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _sorted(df):
    return sorted(_rows(df), key=lambda r: tuple((v is None, v) for v in r))


def test_daily_panel_uses_closed_range_and_sums_duplicates(spark, edge_dir):
    got = _sorted(questions.daily_covid_beds(spark, edge_dir))
    assert got == [
        ("CA", D(2020, 3, 1), 12), ("NY", D(2020, 1, 1), 10), ("NY", D(2020, 3, 1), 50),
        ("NY", D(2020, 4, 1), 50), ("NY", D(2020, 6, 30), 10), ("TX", D(2020, 3, 1), 12),
    ]


def test_top_states_with_fewer_states_than_k_and_ties(spark, edge_dir):
    assert _rows(questions.top_states_by_covid_beds(spark, edge_dir)) == [("NY", 120), ("CA", 12), ("TX", 12)]


def test_first_tied_peak_starts_the_decline(spark, edge_dir):
    got = _sorted(questions.state_bed_phases(spark, edge_dir, "NY"))
    assert got == [
        (D(2020, 1, 1), 10, 10, None), (D(2020, 3, 1), 50, None, 50),
        (D(2020, 4, 1), 50, None, 50), (D(2020, 6, 30), 10, None, 10),
    ]


def test_critical_points_keep_ties(spark, edge_dir):
    got = _sorted(questions.state_critical_points(spark, edge_dir, "NY"))
    assert got == [("max", D(2020, 3, 1), 50), ("max", D(2020, 4, 1), 50),
                   ("min", D(2020, 1, 1), 10), ("min", D(2020, 6, 30), 10)]


def test_all_null_group_sums_to_null(spark, edge_dir):
    assert _rows(questions.deaths_by_state(spark, edge_dir, 2021)) == [("TX", 7), ("FL", None)]


def test_dashboard_totals_use_open_range_and_complete_rows(spark, edge_dir):
    got = _sorted(dashboard.state_range_totals(spark, edge_dir, LO, HI))
    assert got == [("CA", 4, 12, 7), ("NY", 2, 30, 3), ("TX", 0, 12, 1)]


def test_report_dates_drop_malformed_days(spark, edge_dir):
    got = [r[0] for r in dashboard.report_dates(spark, edge_dir).collect()]
    assert len(got) == 8 and got[0] == D(2019, 12, 31)


def test_death_rows_need_only_deaths(spark, edge_dir):
    got = _sorted(dashboard.state_daily_deaths(spark, edge_dir, LO, HI))
    assert len(got) == 6 and sum(r[2] for r in got) == 12


def test_running_total_is_summed_by_day_first(spark, edge_dir):
    got = {r["date"]: r["cumulative"] for r in dashboard.national_deaths_trend(spark, edge_dir, LO, HI).collect()}
    assert got[D(2020, 3, 1)] == 5 and got[D(2020, 3, 2)] == 8 and got[D(2020, 4, 1)] == 12


def test_dashboard_rejects_bad_parameters(spark, edge_dir):
    with pytest.raises(ValueError):
        dashboard.state_range_totals(spark, edge_dir, HI, LO)
    with pytest.raises(ValueError):
        dashboard.state_metric_ranking(spark, edge_dir, LO, HI, metric="beds")
    with pytest.raises(ValueError):
        dashboard.dashboard_refresh(spark, edge_dir, lo=HI, hi=LO)
