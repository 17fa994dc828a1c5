"""Shared readers for the queries: raw reports typed to just the columns a query needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.relational import as_date, prune_day_text
from wardstat.operators.submissions import in_jurisdictions, latest_submissions
from wardstat.sources import apply_schema, read_table


def reports(spark: SparkSession, tables_dir: str, columns: list[str],
            lo=None, hi=None) -> DataFrame:
    """Every report row typed to ``columns`` (plus ``state`` and ``date`` if asked).

    ``lo``/``hi`` prune on the raw day text first (see ``prune_day_text``); callers
    still filter the typed day.
    """
    raw = read_table(spark, tables_dir, "hospital_reports")
    if lo is not None or hi is not None:
        raw = prune_day_text(raw, lo, hi)
    return apply_schema(raw, columns)


def latest_reports(spark: SparkSession, tables_dir: str, columns: list[str],
                   jurisdictions: bool = False, extra: list[str] | None = None,
                   lo=None, hi=None) -> DataFrame:
    """The latest submission per hospital and day, typed to ``columns``.

    With ``jurisdictions`` the state is cleaned and rows outside the 56 jurisdictions
    are skipped, after the latest submission is chosen. ``lo``/``hi`` keep report days
    in ``[lo, hi]``; since a day's submissions only compete with each other, the range
    is applied before the deduplication and reaches the scan as a day-text range.
    """
    base = ["facility_id", "date", "submitted_at", "report_id"]
    cols = [c for c in dict.fromkeys(columns) if c not in base]
    if jurisdictions and "state" not in cols:
        cols.append("state")
    raw = read_table(spark, tables_dir, "hospital_reports")
    if lo is not None or hi is not None:
        raw = prune_day_text(raw, lo, hi)
    typed = apply_schema(raw, base + cols)
    if lo is not None:
        typed = typed.where(F.col("date") >= F.lit(as_date(lo)))
    if hi is not None:
        typed = typed.where(F.col("date") <= F.lit(as_date(hi)))
    latest = latest_submissions(typed, cols)
    if jurisdictions:
        latest = in_jurisdictions(latest, read_table(spark, tables_dir, "jurisdictions"),
                                  extra=extra)
    return latest


def count_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per named frame with its row count, as a single lazy job."""
    spark = next(iter(frames.values())).sparkSession
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("answer"), "rows")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "answer string, rows bigint")
