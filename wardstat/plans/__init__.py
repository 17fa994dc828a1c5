"""Queries: the question reports, dashboard tables, audits, rollups and models.

Each public query takes ``(spark, tables_dir, **parameters)`` and returns a lazy
DataFrame; ``tables_dir`` is the folder holding ``hospital_reports.parquet`` (and
``facilities.parquet`` and ``jurisdictions.parquet`` where needed). Most queries also
have a ``*_SQL`` constant beside them: the same answer written as plain SQL over those
tables, used by the test suite as an independent check.
"""
