"""Out-of-order arrivals, files with other column orders, typed input, ranges and finished runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from wardstat.plans import dashboard
from wardstat.sources import apply_schema, new_run_id, publish_table, read_published, read_report_csv

# Made-up submissions of one hospital: (report id, arrival), days apart.
ARRIVALS = [(1, dt.datetime(2021, 3, 1, 9)), (2, dt.datetime(2021, 3, 3, 9)), (3, dt.datetime(2021, 3, 5, 9)), (4, dt.datetime(2021, 4, 1, 9))]


def deliver(spark, folder: str, rows: list[tuple]) -> None:
    from wardstat.sources import RAW_REPORT_SCHEMA

    for report_id, at in rows:
        known = {"report_id": report_id, "facility_id": 7, "state": "NY", "date": "2021/01/01", "submitted_at": at}
        row = tuple(known.get(f.name) for f in RAW_REPORT_SCHEMA)
        spark.createDataFrame([row, row], RAW_REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_csv_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('report_id,deaths_covid,inpatient_beds,notes\n1,4,200,\\N\n')
    (tmp_path / "b.csv").write_text('report_id,notes,inpatient_beds\n2,"",300\n')
    rows = {r["report_id"]: r for r in apply_schema(read_report_csv(spark, str(tmp_path))).collect()}
    assert (rows[1]["deaths_covid"], rows[1]["inpatient_beds"], rows[1]["notes"]) == (4, 200, "\\N")
    assert (rows[2]["deaths_covid"], rows[2]["inpatient_beds"], rows[2]["notes"]) == (None, 300, "")


def test_typing_leaves_typed_columns_alone(spark, tables):
    raw = spark.read.parquet(os.path.join(tables["sf0.001"], "hospital_reports.parquet"))
    typed = apply_schema(raw)
    assert apply_schema(typed).exceptAll(typed).isEmpty()


@pytest.mark.parametrize("query", [dashboard.state_range_totals, dashboard.state_daily_deaths, dashboard.national_deaths_trend,
                                   dashboard.state_metric_ranking, dashboard.state_metric_history])
def test_a_range_after_the_latest_day_is_an_error(spark, tables, query):
    with pytest.raises(Exception, match="empty date range"):
        query(spark, tables["sf0.001"], lo="2030-01-01").collect()


def test_an_empty_run_replaces_the_one_before_and_unfinished_runs_stay_hidden(spark, scratch):
    rows = spark.createDataFrame([(1,)], "value int")
    publish_table(rows, scratch, "1-" + new_run_id())
    rows.selectExpr("value", "'3-unfinished' AS run").write.mode("append").partitionBy("run").parquet(scratch)
    assert read_published(spark, scratch).count() == 1
    publish_table(rows.limit(0), scratch, "2-" + new_run_id())
    assert read_published(spark, scratch).count() == 0
