"""Rows are told apart by whether their key may be among others, without losing any."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardstat.llm.storage import split_by_keys


def test_rows_without_a_matching_key_stay_out_of_the_join(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id") * 7 - 9000).alias("doc_id"), F.lit("text").alias("text"))
    keys = rows.where("doc_id % 50 = 0").select("doc_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("side"))
    maybe, others = split_by_keys(rows, keys, "doc_id")
    assert maybe.columns == others.columns == ["doc_id", "text"]
    assert maybe.union(others).exceptAll(rows).isEmpty() and maybe.count() + others.count() == 20_000
    matching = keys.select("doc_id").distinct()
    assert others.join(matching, "doc_id").isEmpty()
    assert maybe.count() < 0.12 * 20_000


def test_no_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "doc_id long, text string")
    maybe, others = split_by_keys(rows, rows.where("false"), "doc_id")
    assert maybe.isEmpty() and others.count() == 2
    maybe, others = split_by_keys(rows.where("false"), rows, "doc_id")
    assert maybe.isEmpty() and others.isEmpty()
