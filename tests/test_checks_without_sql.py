"""Queries without a SQL statement of their answer: brute-force and accuracy checks."""

import datetime as dt

import duckdb
import pandas as pd
import pytest

from wardstat.plans import audits, rollups
from wardstat.plans import sql as q


def _duck(tables_dir):
    con = duckdb.connect()
    for t in ("hospital_reports", "facilities", "jurisdictions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def test_exponential_smoothing_matches_a_plain_loop(spark, tables):
    got = rollups.exponential_smoothing_state_beds(spark, tables["odd"]).toPandas()
    filled = rollups.calendar_filled_state_series(spark, tables["odd"]).toPandas()
    expected = []
    for state, g in filled.sort_values(["state", "date"]).groupby("state"):
        level = None
        for v in g["beds"]:
            if not pd.isna(v):
                level = float(v) if level is None else 0.3 * float(v) + 0.7 * level
            expected.append(level)
    got = got.sort_values(["state", "date"])["smoothed"].tolist()
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert (a is None or pd.isna(a)) if b is None else a == pytest.approx(b)


def _differ(a, b) -> bool:
    if pd.isna(a) or pd.isna(b):
        return pd.isna(a) != pd.isna(b)
    return a != b


def test_resubmission_changes_match_brute_force(spark, tables):
    from wardstat.sources import COUNT_COLUMNS

    got = {(r["facility_id"], r["date"]): (r["versions"], r["first_report_id"], r["latest_report_id"],
                                           list(r["changed_fields"]))
           for r in audits.resubmission_changes(spark, tables["odd"]).collect()}
    con = _duck(tables["odd"])
    rows = con.sql(f"""SELECT DISTINCT facility_id, {q.day()} AS d, submitted_at, report_id,
                       {', '.join(q.count(c) + ' AS ' + c for c in COUNT_COLUMNS)}
                       FROM hospital_reports WHERE {q.day()} IS NOT NULL""").df()
    expected = {}
    for (fid, d), g in rows.groupby(["facility_id", "d"]):
        if g["report_id"].nunique() < 2:
            continue
        g = g.sort_values(["submitted_at", "report_id"])
        first, last = g.iloc[0], g.iloc[-1]
        changed = sorted(c for c in COUNT_COLUMNS if _differ(first[c], last[c]))
        expected[(fid, pd.Timestamp(d).date())] = (g["report_id"].nunique(), first["report_id"],
                                                   last["report_id"], changed)
    assert got == expected


def test_approximate_distinct_hospitals_within_bound(spark, tables):
    got = {(r["state"], r["month"]): r["hospitals"] for r in audits.approx_reporting_hospitals(spark, tables["odd"]).collect()}
    con = _duck(tables["odd"])
    exact = con.sql(f"""SELECT {q.clean_state()} s, CAST(date_trunc('month', {q.day()}) AS DATE) m,
                        count(DISTINCT facility_id) FROM hospital_reports
                        WHERE {q.day()} IS NOT NULL AND {q.clean_state()} IN (SELECT code FROM jurisdictions)
                        GROUP BY 1, 2""").fetchall()
    assert set(got) == {(s, m) for s, m, _ in exact}
    for s, m, n in exact:
        assert abs(got[(s, m)] - n) <= max(1, 0.05 * n)


def _rank_ok(values, estimate, p):
    values = sorted(values)
    n = len(values)
    exact_rank = p * (n - 1)
    ranks = [i for i, v in enumerate(values) if v == estimate]
    return ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_approximate_delay_quantiles_within_rank_bound(spark, tables):
    got = {r["state"]: r for r in audits.approx_delay_quantiles(spark, tables["odd"]).collect()}
    con = _duck(tables["odd"])
    rows = con.sql(f"""SELECT DISTINCT report_id, {q.clean_state()} s,
                       date_diff('microsecond', CAST({q.day()} AS TIMESTAMP), submitted_at) / 3.6e9 AS h
                       FROM hospital_reports WHERE {q.day()} IS NOT NULL
                       AND {q.clean_state()} IN (SELECT code FROM jurisdictions)""").df()
    for s, g in rows.groupby("s"):
        r = got[s]
        assert r["submissions"] == len(g)
        vals = [round(v, 9) for v in g["h"]]
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, round(r[col], 9), p)


def test_icu_utilization_quantiles_within_rank_bound(spark, tables):
    got = {(r["state"], r["month"]): r for r in rollups.approx_icu_utilization_quantiles(spark, tables["odd"]).collect()}
    con = _duck(tables["odd"])
    num, den = "adult_icu_bed_utilization_numerator", "adult_icu_bed_utilization_denominator"
    rows = con.sql(f"""SELECT state, CAST(date_trunc('month', day) AS DATE) m, {num} / {den} u
                       FROM {q.latest_in_jurisdictions(q.count(num) + ' AS ' + num + ', ' + q.count(den) + ' AS ' + den)}
                       WHERE {num} IS NOT NULL AND {den} > 0""").df()
    assert len(got) == rows.groupby(["state", "m"]).ngroups
    for (s, m), g in rows.groupby(["state", "m"]):
        r = got[(s, pd.Timestamp(m).date())]
        assert r["values"] == len(g)
        vals = [round(v, 9) for v in g["u"]]
        assert _rank_ok(vals, round(r["p50"], 9), 0.5) and _rank_ok(vals, round(r["p90"], 9), 0.9)
