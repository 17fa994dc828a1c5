"""Tables loaded once and asked many questions.

``load_tables`` writes a folder like the one it reads, except that its reports are typed, or
typed and reduced to latest submissions. Every query takes such a folder in place of the raw
one; it then reads typed columns instead of parsing report text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardstat.plans import questions
from wardstat.plans.common import reports
from wardstat.plans.rollups import latest_submission_table
from wardstat.sources import TYPED_REPORT_COLUMNS, read_table


@contextmanager
def _compiled_typing(spark: SparkSession) -> Iterator[None]:
    """Keeps the code that Spark generates for typing all columns small enough to be compiled.

    The JVM only interprets methods of more than 8,000 bytes, and Spark's default limit is 65,535.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 8000)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def load_tables(spark: SparkSession, tables_dir: str, loaded_dir: str, latest: bool = False) -> str:
    """Writes the tables of ``tables_dir`` with typed reports to the new folder ``loaded_dir``.

    With ``latest``, only the latest submission per hospital and valid day is loaded. Rows
    are sorted by day inside each file, so that queries over a range skip row groups.
    ``tables_dir`` may be a loaded folder itself, whose report text isn't parsed again.
    """
    typed = latest_submission_table(spark, tables_dir) if latest else reports(spark, tables_dir, TYPED_REPORT_COLUMNS)
    with _compiled_typing(spark):
        typed.sortWithinPartitions("date").write.parquet(f"{loaded_dir}/hospital_reports.parquet")
    for name in ("facilities", "jurisdictions"):
        read_table(spark, tables_dir, name).write.parquet(f"{loaded_dir}/{name}.parquet")
    return loaded_dir


def _as_measures(answer: DataFrame, source: str, question: str) -> DataFrame:
    """One row per row and numeric column of an answer."""
    key = [F.col(name) if name in answer.columns else F.lit(None).cast(kind).alias(name)
           for name, kind in (("state", "string"), ("date", "date"))]
    values = [F.struct(F.lit(f.name).alias("measure"), F.col(f.name).cast("double").alias("value"))
              for f in answer.schema.fields if isinstance(f.dataType, NumericType)]
    return answer.select(F.lit(source).alias("source"), F.lit(question).alias("question"), *key,
                         F.inline(F.array(*values)))


def loaded_table_answers(spark: SparkSession, loaded: dict[str, str]) -> DataFrame:
    """The whole question batch, asked of each loaded folder: one row per answer row and number.

    ``loaded`` maps a name for each folder, returned as ``source``, to its path. Typed counts
    are taken as they are, so two of them are combined after their fractions were cut.
    """
    parts = [_as_measures(answer, source, question)
             for source, folder in loaded.items()
             for question, answer in questions.question_answers(
                 reports(spark, folder, questions.QUESTION_COLUMNS)).items()]
    return reduce(DataFrame.unionAll, parts)
