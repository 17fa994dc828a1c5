"""Pieces of the SQL statements that check the queries.

The SQL runs on DuckDB over views named after the tables. These helpers spell the
report typing rules once, in SQL, so every check applies them the same way.
"""

from __future__ import annotations

# White space removed around text: space, tab, line feed, carriage return.
_WS = "' ' || chr(9) || chr(10) || chr(13)"


def day(c: str = "date") -> str:
    """SQL for a report day: text exactly yyyy/MM/dd naming a real date, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) END"
    )


def dec(c: str) -> str:
    """SQL for a decimal value: trimmed text read as a decimal number, else NULL."""
    return f"TRY_CAST(trim({c}, {_WS}) AS DECIMAL(38,18))"


def count(c: str) -> str:
    """SQL for a count: a decimal value truncated toward zero to int, else NULL."""
    return f"TRY_CAST(trunc({dec(c)}) AS INTEGER)"


def add(a: str, b: str) -> str:
    return f"TRY_CAST(trunc({dec(a)} + {dec(b)}) AS INTEGER)"


def sub(a: str, b: str) -> str:
    return f"TRY_CAST(trunc({dec(a)} - {dec(b)}) AS INTEGER)"


def flag(c: str) -> str:
    t = f"lower(trim({c}, {_WS}))"
    return f"CASE WHEN {t} IN ('y', 'yes') THEN true WHEN {t} IN ('n', 'no') THEN false END"


def clean_state(c: str = "state") -> str:
    return f"upper(trim({c}, {_WS}))"


def latest(columns: str) -> str:
    """SQL for the latest submission per hospital and day with typed ``columns``.

    ``columns`` is a select list over ``hospital_reports`` that may use ``day``.
    """
    return f"""(
  SELECT * EXCLUDE (rn) FROM (
    SELECT facility_id, {day()} AS day, submitted_at, report_id, {columns},
      row_number() OVER (PARTITION BY facility_id, {day()}
                         ORDER BY submitted_at DESC, report_id DESC) AS rn
    FROM hospital_reports
  ) WHERE rn = 1 AND day IS NOT NULL
)"""


def latest_in_jurisdictions(columns: str) -> str:
    """Latest submissions whose cleaned state is a jurisdiction code, as ``state``."""
    return f"""(
  SELECT l.* EXCLUDE (raw_state), {clean_state('l.raw_state')} AS state
  FROM {latest('state AS raw_state, ' + columns)} l
  JOIN jurisdictions j ON j.code = {clean_state('l.raw_state')}
)"""
