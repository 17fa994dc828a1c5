"""Filters, aggregates, rankings and the top-k semi join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardstat.functions import DAY_FORMAT

# Metrics a dashboard view can rank or chart, by name.
DASHBOARD_METRICS = ("common_beds", "icu_beds", "deaths")


def as_date(value: dt.date | str) -> dt.date:
    """Accepts a date or ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _day_text(value: dt.date) -> str:
    return value.strftime("%Y/%m/%d")


def project(df: DataFrame, *keep: str, **exprs: Column) -> DataFrame:
    """Selects columns by name and adds named expressions, in one projection."""
    return df.select(*keep, *[e.alias(name) for name, e in exprs.items()])


def sort_ascending(df: DataFrame, *cols: str) -> DataFrame:
    """Orders rows by the given columns, ascending, NULLs first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols])


def prune_day_text(raw: DataFrame, lo: dt.date | str | None, hi: dt.date | str | None,
                   column: str = "date") -> DataFrame:
    """Keeps raw rows whose day text can fall in ``[lo, hi]``.

    A report day is only valid when written exactly ``yyyy/MM/dd``, and for such text
    string order is date order. A string range on the raw column therefore keeps every
    valid day in range, while Parquet can skip row groups by their min/max statistics
    (the typed day, a parsed value, cannot be pushed into the scan). A column that holds
    typed days already is filtered as such.
    """
    c = F.col(column)
    bound = _day_text if isinstance(raw.schema[column].dataType, StringType) else F.lit
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= bound(as_date(lo)))
    if hi is not None:
        cond = cond & (c <= bound(as_date(hi)))
    return raw.where(cond)


def filter_dates_closed(df: DataFrame, lo, hi, day: str = "date") -> DataFrame:
    """Keeps ``lo <= day <= hi``."""
    return df.where(F.col(day).between(F.lit(as_date(lo)), F.lit(as_date(hi))))


def filter_dates_open(df: DataFrame, lo, hi, day: str = "date") -> DataFrame:
    """Keeps ``lo < day < hi``; both ends are excluded."""
    return df.where((F.col(day) > F.lit(as_date(lo))) & (F.col(day) < F.lit(as_date(hi))))


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def filter_year(df: DataFrame, year: int, day: str = "date") -> DataFrame:
    """Keeps one calendar year, as a date range so Catalyst can push it down."""
    lo, hi = year_bounds(year)
    return filter_dates_closed(df, lo, hi, day)


def filter_positive(df: DataFrame, col: str) -> DataFrame:
    """Keeps values above zero."""
    return df.where(F.col(col) > 0)


def filter_key(df: DataFrame, key: str, value) -> DataFrame:
    """Keeps rows whose ``key`` equals ``value`` exactly."""
    return df.where(F.col(key) == F.lit(value))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drops a row if any of ``cols`` is NULL."""
    return df.dropna(subset=cols)


def check_metric(metric: str) -> str:
    if metric not in DASHBOARD_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {DASHBOARD_METRICS}")
    return metric


def select_metric(df: DataFrame, metric: str, keep: list[str]) -> DataFrame:
    """Picks one dashboard metric at run time as column ``value``."""
    return df.select(*keep, F.col(check_metric(metric)).alias("value"))


def sum_by(df: DataFrame, keys: list[str], measures: dict[str, str] | list[str]) -> DataFrame:
    """Sums measures per key; NULLs are skipped and an all-NULL group sums to NULL.

    ``measures`` maps output names to input columns, or lists columns summed under
    their own names. Spark aggregates partially before the shuffle, so a hot key costs
    one partial row per task, not one row per input row.
    """
    if not isinstance(measures, dict):
        measures = {m: m for m in measures}
    return df.groupBy(*keys).agg(*[F.sum(src).alias(out) for out, src in measures.items()])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def value_bounds(df: DataFrame, col: str) -> DataFrame:
    """Minimum and maximum of a column, one row."""
    return df.agg(F.min(col).alias("min"), F.max(col).alias("max"))


def ranking_order(measure: str, key: str | list[str]) -> list[Column]:
    """Largest first, NULLs last, ties by ascending key."""
    keys = [key] if isinstance(key, str) else key
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_first(k) for k in keys]


def rank_descending(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Orders by a total, largest first, NULLs last, ties by key."""
    return df.orderBy(*ranking_order(measure, key))


def top_k(df: DataFrame, measure: str, key: str | list[str], k: int) -> DataFrame:
    """The first ``k`` rows of the descending ranking.

    ``orderBy`` next to ``limit`` plans as a distributed top-k: each task keeps its own
    best ``k`` rows and only those reach the final merge.
    """
    if k is None or int(k) <= 0:
        raise ValueError("k must be a positive integer")
    return df.orderBy(*ranking_order(measure, key)).limit(int(k))


def with_position(df: DataFrame, measure: str, key: str | list[str], name: str = "rank") -> DataFrame:
    """Adds the 1-based position in the descending ranking.

    Meant for rankings that are already small (per-state totals, a top-k): the window
    has no partition key and runs in one task.
    """
    w = Window.orderBy(*ranking_order(measure, key))
    return df.withColumn(name, F.row_number().over(w))


def keep_top_keys(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Detail rows of the keys listed in ``top``.

    ``top`` is a top-k result, at most ``k`` rows, so broadcasting it is bounded by
    ``k`` whatever the input size; the detail side is never shuffled.
    """
    return df.join(F.broadcast(top.select(key)), on=key, how="left_semi")


def skip_first(df: DataFrame, order: str, n: int) -> DataFrame:
    """Skips the first ``n`` rows in ascending ``order``."""
    return df.orderBy(order).offset(int(n))


def check_open_range(lo, hi) -> tuple[dt.date, dt.date]:
    lo, hi = as_date(lo), as_date(hi)
    if lo >= hi:
        raise ValueError(f"empty date range: {lo} is not before {hi}")
    return lo, hi


__all__ = [
    "DASHBOARD_METRICS",
    "DAY_FORMAT",
    "as_date",
    "check_metric",
    "check_open_range",
    "distinct_values",
    "drop_incomplete",
    "filter_dates_closed",
    "filter_dates_open",
    "filter_key",
    "filter_positive",
    "filter_year",
    "keep_top_keys",
    "project",
    "prune_day_text",
    "rank_descending",
    "ranking_order",
    "select_metric",
    "skip_first",
    "sort_ascending",
    "sum_by",
    "top_k",
    "value_bounds",
    "with_position",
    "year_bounds",
]
