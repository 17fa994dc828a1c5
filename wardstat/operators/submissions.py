"""Submission-level operators: the latest submission and jurisdiction matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions import clean_state

SUBMISSION_KEY = ["facility_id", "date"]


def latest_submissions(typed: DataFrame, columns: list[str],
                       key: list[str] | None = None) -> DataFrame:
    """The latest submission per hospital and day: greatest ``submitted_at``, then
    greatest ``report_id``; rows without a day are skipped.

    Implemented as one aggregate, the maximum of ``(submitted_at, report_id, ...)``
    per key, so repeated loads and resubmissions collapse map-side before the shuffle
    and no group is ever gathered whole. The key is a hospital *and* a day, so even a
    hospital that sends a third of all rows spreads over as many groups as it has days.
    Returns the key, ``submitted_at``, ``report_id`` and ``columns``.
    """
    key = key or SUBMISSION_KEY
    cols = [c for c in columns if c not in key and c not in ("submitted_at", "report_id")]
    winner = F.max(F.struct("submitted_at", "report_id", *cols)).alias("_w")
    return (
        typed.where(F.col("date").isNotNull())
        .groupBy(*key)
        .agg(winner)
        .select(*key, "_w.*")
    )


def in_jurisdictions(df: DataFrame, jurisdictions: DataFrame, state: str = "state",
                     extra: list[str] | None = None) -> DataFrame:
    """Replaces ``state`` by its trimmed, upper-cased code and keeps known codes only.

    ``extra`` names jurisdiction columns to carry along (such as ``census_region``).
    The jurisdiction list is a fixed table of 56 rows; the join is left to Catalyst,
    which broadcasts it from its measured size.
    """
    extra = extra or []
    codes = jurisdictions.select(F.col("code").alias("_code"), *extra)
    return (
        df.withColumn(state, clean_state(state))
        .join(codes, F.col(state) == F.col("_code"), "inner")
        .drop("_code")
    )
