"""CSV ingest on a small hand-written file (values made up for the test)."""

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType

from wardstat.sources import TYPED_REPORT_COLUMNS, apply_schema, ingest_report_files, sql_view

# Columns out of order, one extra column, most measures missing; an unquoted empty
# field is NULL, a quoted one is the empty string, and a note spans two lines.
CSV = (
    'deaths_covid,state,extra,report_id,date,facility_id,submitted_at,'
    'critical_staffing_shortage_today,inpatient_beds_used_covid,notes\n'
    '3," ny",zz,1,2021/03/01,7,2021-03-02 08:00:00.123456, Yes ,12.7,"first line\nsecond line"\n'
    ',"",zz,2,2021-03-01,8,2021-03-02 09:00:00.000000,n,n/a,\n'
    '-1,TX,zz,2,2021/02/30,8,2021-03-02 09:00:00.000000,maybe, 4 ,""\n'
)


def test_ingest_matches_columns_by_name_and_types_values(spark, scratch):
    src = os.path.join(scratch, "csv")
    os.makedirs(src)
    with open(os.path.join(src, "reports.csv"), "w") as f:
        f.write(CSV)
    typed = ingest_report_files(spark, src, os.path.join(scratch, "typed"), view="reports_under_test")
    assert typed.columns == TYPED_REPORT_COLUMNS
    rows = typed.collect()
    assert len(rows) == 3
    by_state = {r["state"]: r for r in rows}
    first = by_state[" ny"]
    assert first["date"] == dt.date(2021, 3, 1)
    assert first["deaths_covid"] == 3 and first["inpatient_beds_used_covid"] == 12
    assert first["critical_staffing_shortage_today"] is True
    assert first["submitted_at"] == dt.datetime(2021, 3, 2, 8, 0, 0, 123456)
    assert first["notes"] == "first line\nsecond line"
    assert first["inpatient_beds"] is None
    assert by_state[""]["date"] is None and by_state[""]["notes"] is None and by_state[""]["deaths_covid"] is None
    assert by_state[""]["critical_staffing_shortage_today"] is False
    assert by_state["TX"]["date"] is None and by_state["TX"]["deaths_covid"] == -1
    assert by_state["TX"]["inpatient_beds_used_covid"] == 4 and by_state["TX"]["notes"] == ""
    assert by_state["TX"]["critical_staffing_shortage_today"] is None
    assert spark.table("reports_under_test").count() == 3


def test_sql_view_keeps_an_existing_name(spark):
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    sql_view(first, "kept_view_under_test")
    assert sql_view(second, "kept_view_under_test").count() == 1


def test_further_declared_columns_are_typed(spark, scratch):
    # Made-up feed with a ratio, a coverage count, a day and an answer that the library doesn't know.
    src = os.path.join(scratch, "csv")
    os.makedirs(src)
    with open(os.path.join(src, "reports.csv"), "w") as f:
        f.write("report_id,beds_share,beds_coverage,checked_on,audited,ward\n1, 0.75 ,12.9,2021/03/01,yes,A\n2,NaN,many,2021-03-01,,\n3,1e-3,-4,,No,B\n")
    more = StructType.fromDDL("beds_share double, beds_coverage int, checked_on date, audited boolean, ward string, absent double")
    typed = ingest_report_files(spark, src, os.path.join(scratch, "typed"), view="declared_under_test", more=more)
    assert typed.columns == [*TYPED_REPORT_COLUMNS, *more.names]
    assert [typed.schema[name].dataType for name in more.names] == [field.dataType for field in more]
    assert {tuple(r) for r in typed.select("report_id", *more.names).collect()} == {
        (1, 0.75, 12, dt.date(2021, 3, 1), True, "A", None), (2, None, None, None, None, None, None), (3, 0.001, -4, None, False, "B", None)}
    assert apply_schema(typed, more=more).exceptAll(typed).isEmpty()
    with pytest.raises(ValueError, match="deaths_covid"):
        apply_schema(typed, more=StructType.fromDDL("deaths_covid double"))
