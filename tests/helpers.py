"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(tables_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in ("hospital_reports", "facilities", "jurisdictions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(query)
    cols = rel.columns
    return cols, sorted((tuple(normalize(v) for v in r) for r in rel.fetchall()), key=_sort_key)
