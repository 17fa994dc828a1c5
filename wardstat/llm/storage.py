"""Where the operators keep intermediate tables, and how they read their input tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bits for each key of a bitmap of keys; one row in so many is taken for a match by mistake.
KEY_BITS = 16


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads ``<tables_dir>/<name>.parquet`` from any file system Spark knows."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` below the checkpoint folder that the cluster shares.

    Only a local session without a checkpoint folder gets a temporary one; a cluster
    session without ``spark.checkpoint.dir`` is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardstat-llm-"))
    return f"{sc.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back, which cuts its lineage.

    Later steps then read the files instead of running the plan again, and a lost
    executor costs only its own unfinished tasks.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be among those of ``keys``, and rows where it surely isn't.

    Two bytes for each key travel to the rows. A join with ``keys`` then shuffles little more
    than the rows that match, which counts where rows carry whole texts.
    """
    keys = stored(keys.select(key).distinct(), "keys")
    place = F.pmod(F.xxhash64(key), F.lit(KEY_BITS * max(keys.count(), 1))) + 1
    bits = stored(keys.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")), "key-bits")
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(byte.bitwiseAND(F.call_function("shiftleft", F.lit(1), (at % 8).cast("int"))) != 0, F.lit(False))
    told = rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(bits, "_bucket", "left")
    return told.where(found).select(rows.columns), told.where(~found).select(rows.columns)
