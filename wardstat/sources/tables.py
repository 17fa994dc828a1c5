"""The report tables and how they are read, typed, exposed and written.

``hospital_reports`` holds one row per received submission of a hospital's daily
report, with every measure as text. ``facilities`` registers hospitals and
``jurisdictions`` lists the 56 reporting jurisdictions. Tables are Parquet files named
``<table>.parquet`` inside one folder; readers take that folder as an argument.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardstat.functions import (
    add_measures,
    is_decimal_text,
    report_day,
    staffing_flag,
    strip_space,
    subtract_measures,
    to_count,
)

# Age groups of the confirmed adult admission columns, in source order.
AGE_GROUPS = ["18_19", "20_29", "30_39", "40_49", "50_59", "60_69", "70_79", "80_plus", "unknown"]

# The two staffing-shortage answers, typed as booleans.
FLAG_COLUMNS = [
    "critical_staffing_shortage_today",
    "critical_staffing_shortage_anticipated_within_week",
]

# Measure columns typed as int counts, in source column order.
COUNT_COLUMNS = [
    "hospital_onset_covid",
    "inpatient_beds",
    "inpatient_beds_used",
    "inpatient_beds_used_covid",
    "previous_day_admission_adult_covid_confirmed",
    "previous_day_admission_adult_covid_suspected",
    "previous_day_admission_pediatric_covid_confirmed",
    "previous_day_admission_pediatric_covid_suspected",
    "staffed_adult_icu_bed_occupancy",
    "staffed_icu_adult_patients_confirmed_and_suspected_covid",
    "staffed_icu_adult_patients_confirmed_covid",
    "staffed_icu_pediatric_patients_confirmed_covid",
    "total_adult_patients_hospitalized_confirmed_covid",
    "total_pediatric_patients_hospitalized_confirmed_covid",
    "total_staffed_adult_icu_beds",
    "total_staffed_pediatric_icu_beds",
    "staffed_pediatric_icu_bed_occupancy",
    "adult_icu_bed_utilization_numerator",
    "adult_icu_bed_utilization_denominator",
    "deaths_covid",
] + [f"previous_day_admission_adult_covid_confirmed_{g}" for g in AGE_GROUPS]

# Every text column that holds a number (the measures): all but state, date, flags, notes.
MEASURE_TEXT_COLUMNS = list(COUNT_COLUMNS)

# The raw feed as received: ids and arrival time typed, everything else text.
RAW_REPORT_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("facility_id", LongType()),
        StructField("state", StringType()),
        StructField("date", StringType()),
        StructField("submitted_at", TimestampNTZType()),
    ]
    + [StructField(c, StringType()) for c in FLAG_COLUMNS + COUNT_COLUMNS]
    + [StructField("notes", StringType())]
)

# Column order of the typed report table.
TYPED_REPORT_COLUMNS = (
    ["report_id", "facility_id", "state", "date", "submitted_at"]
    + FLAG_COLUMNS
    + COUNT_COLUMNS
    + ["notes"]
)


# Measures combined from two text columns before truncation, so "1.6" + "1.6" is 3.
# Each name is what a query calls the result.
DERIVED_MEASURES = {
    # Staffed ICU capacity, pediatric plus adult.
    "icu_capacity": ("add", "total_staffed_pediatric_icu_beds", "total_staffed_adult_icu_beds"),
    # Confirmed COVID ICU patients, pediatric plus adult.
    "icu_confirmed": (
        "add",
        "staffed_icu_pediatric_patients_confirmed_covid",
        "staffed_icu_adult_patients_confirmed_covid",
    ),
    # Dashboard ICU beds: pediatric ICU occupancy plus confirmed adult COVID ICU patients.
    "icu_beds": (
        "add",
        "staffed_pediatric_icu_bed_occupancy",
        "staffed_icu_adult_patients_confirmed_covid",
    ),
    # Free adult ICU beds: utilization denominator minus numerator; may be negative.
    "icu_available": (
        "sub",
        "adult_icu_bed_utilization_denominator",
        "adult_icu_bed_utilization_numerator",
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _typed_expr(name: str, present: dict[str, DataType]):
    if name in DERIVED_MEASURES:
        op, a, b = DERIVED_MEASURES[name]
        if a not in present or b not in present:
            return F.lit(None).cast("int").alias(name)
        if isinstance(present[a], IntegerType) and isinstance(present[b], IntegerType):
            combine = F.try_add if op == "add" else F.try_subtract
            return combine(F.col(a), F.col(b)).alias(name)
        combine = add_measures if op == "add" else subtract_measures
        return combine(a, b).alias(name)
    if name not in present:
        # A measure the file does not carry reads as all NULL.
        if name in FLAG_COLUMNS:
            return F.lit(None).cast("boolean").alias(name)
        if name in COUNT_COLUMNS:
            return F.lit(None).cast("int").alias(name)
        if name == "date":
            return F.lit(None).cast("date").alias(name)
        return F.lit(None).cast(RAW_REPORT_SCHEMA[name].dataType).alias(name)
    c = F.col(name)
    if not isinstance(present[name], StringType) and (name == "date" or name in FLAG_COLUMNS):
        return c.cast("date" if name == "date" else "boolean").alias(name)
    if name == "date":
        return report_day(c).alias(name)
    if name in FLAG_COLUMNS:
        return staffing_flag(c).alias(name)
    if name in COUNT_COLUMNS:
        return c if isinstance(present[name], IntegerType) else to_count(c).alias(name)
    if name in ("report_id", "facility_id"):
        return c.try_cast("bigint").alias(name)
    if name == "submitted_at":
        return c.try_cast("timestamp_ntz").alias(name)
    return c.cast("string").alias(name)


def _declared_expr(field: StructField, present: dict[str, DataType]):
    """Types a further column as ``field`` declares it, with the rules of the known columns."""
    if field.name not in present:
        return F.lit(None).cast(field.dataType).alias(field.name)
    c = F.col(field.name)
    if not isinstance(present[field.name], StringType):
        typed = c.try_cast(field.dataType)
    elif isinstance(field.dataType, IntegerType):
        typed = to_count(c)
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        typed = F.when(is_decimal_text(c), strip_space(c).try_cast(field.dataType))
    elif isinstance(field.dataType, DateType):
        typed = report_day(c)
    elif isinstance(field.dataType, BooleanType):
        typed = staffing_flag(c)
    else:
        typed = c.try_cast(field.dataType)
    return typed.alias(field.name)


def apply_schema(raw: DataFrame, columns: list[str] | None = None, more: StructType | None = None) -> DataFrame:
    """Types raw report text by column name in one projection.

    Days become dates, measures int counts and staffing answers booleans; ids and the
    arrival time are cast; state and notes keep their text. Columns are matched by
    name, extra input columns are ignored and a missing measure column reads as NULL.
    ``columns`` limits the output (and so the scan) to the named typed columns; it may
    also name the combined measures of ``DERIVED_MEASURES``. Days and answers that are
    already typed keep their values.

    ``more`` declares further columns of the feed, which follow in its order: ints are
    counts, doubles and floats ratios, dates days and booleans answers, all read like the
    known ones; any other type is cast. What can't be read is NULL. A name that is
    already in the output is an error.
    """
    present = {field.name: field.dataType for field in raw.schema}
    wanted = TYPED_REPORT_COLUMNS if columns is None else columns
    declared = [] if more is None else more.fields
    names = [*wanted, *(field.name for field in declared)]
    if declared and len(set(names)) < len(names):
        raise ValueError(f"columns declared twice: {sorted({n for n in names if names.count(n) > 1})}")
    return raw.select(*[_typed_expr(c, present) for c in wanted], *[_declared_expr(f, present) for f in declared])


# How report CSV files are read: a header row, quoted values that may span lines, and
# an unquoted empty field as NULL while a quoted empty field is the empty string.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    # A text that no field holds, so that only unquoted empty fields are NULL.
    "nullValue": "\x00",
    "inferSchema": "false",
}


def read_report_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reads report CSV files with a header row; every value stays text.

    Columns are matched by their header names in every file, in any order; a column that a
    file lacks is NULL there. Free-text notes keep their line breaks and white space. File
    names only reach Spark's driver where headers differ.
    """
    first_part = F.col("_metadata.file_block_start") == 0
    lines = spark.read.text(path).where(first_part).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place"))
    headers = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if headers.select("header").distinct().limit(2).count() < 2:
        return reader.csv(path)
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    tables = [reader.csv([unquote(file) for file in group["files"]]) for group in groups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def ingest_report_files(spark: SparkSession, path: str, out_dir: str, view: str = "reports",
                        more: StructType | None = None) -> DataFrame:
    """Reads raw report CSV files, types them and writes the typed report table.

    Every input row becomes one typed row (repeated loads are kept). The written table
    is exposed to SQL as ``view`` unless that name already resolves, and the frame
    returned reads the written files. ``more`` declares further columns, as in
    :func:`apply_schema`.
    """
    run = new_run_id()
    # Rows sorted by day inside each file, so readers filtering on the day can skip
    # row groups by their min/max statistics.
    typed_rows = apply_schema(read_report_csv(spark, path), more=more).sortWithinPartitions("date")
    typed = publish_and_read(typed_rows, out_dir, run)
    sql_view(typed, view)
    return typed


def sql_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes ``df`` to SQL as temp view ``name`` unless that name already resolves.

    An existing table or view of that name is kept, and the relation the name resolves
    to is returned.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.createTempView(name)
    return spark.table(name)


def new_run_id() -> str:
    """A run id that sorts by start time, unique across concurrent runs."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def publish_table(df: DataFrame, table_dir: str, run_id: str) -> str:
    """Appends ``df`` to the table at ``table_dir`` as partition ``run=<run_id>``.

    Publishing never deletes: a later run replaces an earlier one for readers of
    :func:`read_published`, which see only the newest run, while older runs stay on
    storage as history. A run counts once it is recorded as finished, so readers see neither
    half-written runs nor, after an empty run, the rows of the one before.
    """
    df.withColumn("run", F.lit(run_id)).write.mode("append").partitionBy("run").parquet(table_dir)
    finished = df.sparkSession.range(1).select(F.lit(run_id).alias("run"))
    finished.write.mode("append").parquet(_finished_runs(table_dir))
    return table_dir


def _finished_runs(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_runs"


def read_published(spark: SparkSession, table_dir: str, run_id: str | None = None,
                   schema: StructType | None = None) -> DataFrame:
    """Reads one run of a published table: ``run_id``, or the newest run.

    The run filter prunes partitions, so only that run's files are scanned. An empty
    run writes no files; with ``schema`` given, reading it gives an empty frame.
    """
    try:
        table = spark.read.parquet(table_dir)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if run_id is None:
        run_id = spark.read.parquet(_finished_runs(table_dir)).agg(F.max("run")).first()[0]
    return table.where(F.col("run") == F.lit(run_id)).drop("run")


def publish_batch(df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Appends a stream's batch to a published table; :func:`read_batches` counts it once."""
    return publish_table(df, table_dir, f"{int(batch_id):019d}-{uuid.uuid4().hex[:8]}")


def read_batches(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All batches of a published table, each as its first finished run left it.

    A batch that was repeated after a failure has several runs, of which some may be half-written.
    """
    try:
        table = spark.read.parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    runs = spark.read.parquet(_finished_runs(table_dir))
    first = runs.groupBy(F.substring_index("run", "-", 1)).agg(F.min("run").alias("run"))
    return table.join(first.select("run"), "run", "left_semi").select(*schema.names)


def publish_and_read(df: DataFrame, table_dir: str, run_id: str) -> DataFrame:
    """Publishes ``df`` as run ``run_id`` and returns that run read back from storage."""
    publish_table(df, table_dir, run_id)
    return read_published(df.sparkSession, table_dir, run_id, df.schema)


def _checkpoint_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardstat-"))
        base = sc.getCheckpointDir()
    return base[len("file:"):] if base.startswith("file:") else base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materializes ``df`` in the session's checkpoint folder and cuts its lineage.

    Iterative steps (model fitting) then read the stored rows instead of re-running
    the plan that built them, and a lost executor does not force that recomputation.
    """
    _checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def publish_all(frames: dict[str, DataFrame], out_dir: str, run_id: str,
                parallel: int = 4) -> dict[str, DataFrame]:
    """Publishes several tables as one run, ``out_dir/<name>`` each, and reads them back.

    The writes are independent Spark jobs, submitted from a few driver threads so the
    cluster runs them side by side instead of one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, int(parallel))) as pool:
        futures = {name: pool.submit(publish_and_read, df, os.path.join(out_dir, name), run_id)
                   for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's shared checkpoint folder.

    Jobs write answer tables, merge targets and streaming checkpoints here so every
    executor sees them and lineage can be cut by a written table. The folder comes from
    the session's checkpoint directory (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a temporary folder of its own; a cluster session without
    it is an error.
    """
    return os.path.join(_checkpoint_base(spark), "wardstat", f"{name}-{new_run_id()}")
