"""Window operators over daily series.

Inputs hold one row per key and day (aggregate first). A window partitioned by key
then sees one row per calendar day of that key, so its size is bounded by the date
span however large the raw input is; a window without keys sees one national series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _part(keys: list[str] | None):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def moving_average(df: DataFrame, col: str | dict[str, str], n: int = 20,
                   keys: list[str] | None = None, date: str = "date",
                   name: str | None = None) -> DataFrame:
    """Trailing mean over ``n`` rows (not calendar days), dated by the last row.

    ``col`` is one column, or a mapping of output names to columns averaged over the
    same frame in one pass. The first ``n - 1`` rows of each series are dropped; a
    window holding a NULL gives NULL.
    """
    n = int(n)
    cols = col if isinstance(col, dict) else {name or f"{col}_sma": col}
    w = _part(keys).orderBy(date)
    frame = w.rowsBetween(1 - n, 0)
    out = df.withColumn("_pos", F.row_number().over(w))
    for out_name, src in cols.items():
        out = out.withColumn(
            out_name,
            F.when(F.count(src).over(frame) == n, F.sum(src).over(frame) / F.lit(float(n))),
        )
    return out.where(F.col("_pos") >= n).drop("_pos")


def running_total(df: DataFrame, col: str, keys: list[str] | None = None,
                  date: str = "date", name: str | None = None) -> DataFrame:
    """Cumulative sum in date order; NULL while no value is non-NULL."""
    w = _part(keys).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name or f"{col}_cumulative", F.sum(col).over(w))


def with_peak_date(df: DataFrame, col: str, keys: list[str] | None = None,
                   date: str = "date", name: str = "peak_date") -> DataFrame:
    """Adds the earliest date holding the series maximum."""
    p = _part(keys)
    return (
        df.withColumn("_max", F.max(col).over(p))
        .withColumn(name, F.min(F.when(F.col(col) == F.col("_max"), F.col(date))).over(p))
        .drop("_max")
    )


def first_peak(df: DataFrame, col: str, keys: list[str] | None = None,
               date: str = "date") -> DataFrame:
    """One row per key: the maximum and the earliest date holding it.

    An aggregate, not a window: the maximum of ``(value, -day)`` picks the largest
    value and, among ties, the earliest day, with partial aggregation before shuffle.
    """
    keys = keys or []
    best = F.max(F.struct(F.col(col).alias("v"), (-F.unix_date(F.col(date))).alias("d")))
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(*keys)
        .agg(best.alias("_b"))
        .select(*keys, F.date_from_unix_date(-F.col("_b.d")).alias("peak_date"),
                F.col("_b.v").alias("peak_" + col))
    )


def split_at_peak(df: DataFrame, col: str, keys: list[str] | None = None,
                  date: str = "date") -> DataFrame:
    """Growth before the first peak, decline from the peak on.

    ``growth`` holds the value before the peak and ``decline`` on and after it; the
    other side is NULL.
    """
    before = F.col(date) < F.col("peak_date")
    return (
        with_peak_date(df, col, keys, date)
        .withColumn("growth", F.when(before, F.col(col)))
        .withColumn("decline", F.when(~before, F.col(col)))
        .drop("peak_date")
    )


def extreme_points(df: DataFrame, col: str, keys: list[str] | None = None) -> DataFrame:
    """Every row equal to its series maximum (kind ``max``) or minimum (``min``).

    Ties are kept, and a constant series lists each row under both kinds.
    """
    p = _part(keys)
    kinds = F.array(
        F.when(F.col(col) == F.col("_max"), F.lit("max")),
        F.when(F.col(col) == F.col("_min"), F.lit("min")),
    )
    return (
        df.withColumn("_max", F.max(col).over(p))
        .withColumn("_min", F.min(col).over(p))
        .withColumn("kind", F.explode(kinds))
        .where(F.col("kind").isNotNull())
        .drop("_max", "_min")
    )


def above_minimum(df: DataFrame, col: str, keys: list[str] | None = None,
                  name: str | None = None) -> DataFrame:
    """``x - min(x)``; the minimum ignores NULLs."""
    return df.withColumn(name or f"{col}_above_min", F.col(col) - F.min(col).over(_part(keys)))


def mirror(df: DataFrame, col: str, keys: list[str] | None = None,
           name: str | None = None) -> DataFrame:
    """Bitwise complement less the minimum: ``-x - 1 - min(x)``."""
    return df.withColumn(
        name or f"{col}_mirrored", F.bitwise_not(F.col(col)) - F.min(col).over(_part(keys))
    )


def time_bins(df: DataFrame, nbins: int, keys: list[str] | None = None, date: str = "date",
              name: str = "bin_start") -> DataFrame:
    """Adds the start of the fixed-width date bin of each row.

    With ``first`` and ``last`` the series' earliest and latest day, the width is
    ``ceil((last - first + 1) / nbins)`` days and a bin starts at
    ``first + width * floor((day - first) / width)``.
    """
    p = _part(keys)
    first = F.min(date).over(p)
    last = F.max(date).over(p)
    span = F.datediff(last, first) + 1
    width = F.ceil(span / F.lit(int(nbins))).cast("int")
    offset = F.floor(F.datediff(F.col(date), first) / width).cast("int") * width
    return df.withColumn(name, F.date_add(first, offset))


def sum_by_time_bin(df: DataFrame, col: str, nbins: int | None = None, unit: str = "month",
                    keys: list[str] | None = None, date: str = "date") -> DataFrame:
    """Sums ``col`` into date bins, one row per non-empty bin dated by its start.

    With ``nbins`` the bins have a fixed width (see :func:`time_bins`); otherwise they are
    calendar units (``week``, ``month``, ``quarter`` or ``year``).
    """
    keys = keys or []
    if nbins is not None:
        binned = time_bins(df, nbins, keys, date, name="_bin")
    elif unit == "week":
        binned = df.withColumn("_bin", F.date_trunc("week", F.col(date)).cast("date"))
    else:
        binned = df.withColumn("_bin", F.trunc(F.col(date), unit))
    return binned.groupBy(*keys, "_bin").agg(F.sum(col).alias(col)).withColumnRenamed("_bin", date)


def sign_runs(df: DataFrame, col: str, keys: list[str] | None = None,
              date: str = "date") -> DataFrame:
    """Maximal runs of consecutive changes with one sign.

    ``change`` is the value minus the previous row's. One row per run: ``run_start``
    is the date of the row before its first change, ``run_end`` its last row's date,
    ``direction`` growth, decline or flat, and ``changes`` the number of changes.
    """
    keys = keys or []
    w = _part(keys).orderBy(date)
    change = F.col(col) - F.lag(col).over(w)
    direction = (
        F.when(F.col("_chg") > 0, F.lit("growth"))
        .when(F.col("_chg") < 0, F.lit("decline"))
        .when(F.col("_chg") == 0, F.lit("flat"))
    )
    steps = (
        df.withColumn("_prev_date", F.lag(date).over(w))
        .withColumn("_chg", change)
        .where(F.col("_prev_date").isNotNull())
        .withColumn("direction", direction)
    )
    w2 = _part(keys).orderBy(date)
    new_run = F.when(F.lag("direction").over(w2) == F.col("direction"), 0).otherwise(1)
    runs = steps.withColumn("_run", F.sum(new_run).over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(
        F.min("_prev_date").alias("run_start"),
        F.max(date).alias("run_end"),
        F.first("direction").alias("direction"),
        F.count(F.lit(1)).cast("int").alias("changes"),
    ).drop("_run")


def calendar_fill(df: DataFrame, keys: list[str], col: str, date: str = "date") -> DataFrame:
    """One row per key and calendar day from its first to its last day.

    Days missing from ``df`` get a NULL ``col``; ``reported`` tells them apart. The
    calendar is generated per key from its own first and last day, so the output is
    bounded by the keys times the date span.
    """
    span = df.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    days = span.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(date))
    return (
        days.join(df.select(*keys, date, col, F.lit(True).alias("reported")),
                  on=keys + [date], how="left")
        .withColumn("reported", F.coalesce("reported", F.lit(False)))
    )


def calendar_window_mean(df: DataFrame, col: str, days: int, keys: list[str],
                         date: str = "date") -> DataFrame:
    """Mean of non-NULL values on calendar days ``d - days + 1`` to ``d``.

    A range frame over the day number, so missing days simply fall out of the window.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(F.col(date)))
        .rangeBetween(-(int(days) - 1), 0)
    )
    return (
        df.withColumn(f"{col}_{days}d", F.avg(col).over(w))
        .withColumn("days_in_window", F.count(col).over(w).cast("int"))
    )


def levels_between_changes(changes: DataFrame, keys: list[str], at: str, measures: list[str],
                           unit: str = "day", last: Column | None = None) -> DataFrame:
    """Running totals of ``changes``, one row per key and calendar step from its first change on.

    A change adds to the total from its date ``at`` on, so something that holds for a while
    is two rows, one that adds it and one that takes it back, however long it lasts. ``unit``
    is ``day`` or ``month``; a key's last total is repeated until ``last``, or stands once.
    """
    in_order = Window.partitionBy(*keys).orderBy(at)
    summed = changes.groupBy(*keys, at).agg(*[F.sum(m).alias(m) for m in measures])
    following = F.lead(at).over(in_order)
    until = F.date_sub(following, 1) if unit == "day" else F.add_months(following, -1)
    totals = summed.select(*keys, at, F.coalesce(until, F.col(at) if last is None else last).alias("_until"),
                           *[F.sum(m).over(in_order).alias(m) for m in measures])
    steps = F.sequence(at, "_until", F.expr(f"INTERVAL 1 {unit.upper()}"))
    return totals.withColumn(at, F.explode(steps)).drop("_until")


def rank_within(df: DataFrame, col: str, keys: list[str], name: str = "rank") -> Column:
    """1 + the number of rows of the same key with a strictly larger value."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(col))).cast("int").alias(name)
