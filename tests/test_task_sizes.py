"""What one task holds stays bounded while tables grow."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from voltstack.llm import blocks
from voltstack.llm.blocks import word_hashes
from voltstack.operators import energy as E
from voltstack.session import apply_job_conf


def test_a_task_reads_a_bounded_part_of_a_large_table(spark, tmp_path):
    apply_job_conf(spark)
    spark.range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("h")).write.parquet(f"{tmp_path}/t")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the table were large for the cores there are
    try:
        assert spark.read.parquet(f"{tmp_path}/t").rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_generation_by_type_groups_once(spark):
    rows = [("2024-01-01 00:00:00", "Z1", "generation", "B01", 5), ("2024-01-01 00:00:00", "Z1", "generation", "B02", None),
            ("2024-01-01 00:00:00", "Z1", "generation", None, 7), ("2024-01-01 00:00:00", "Z1", "actual_load", None, 9),
            ("2024-01-01 01:00:00", "Z1", "generation", "B02", -3), ("2024-01-01 01:00:00", "Z2", "generation", "B99", 1)]
    current = spark.createDataFrame(rows, "t string, z string, d string, g string, q int").selectExpr(
        "CAST(t AS timestamp_ntz) AS timestamp", "z AS zone_code", "d AS data_type", "g AS generation_type", "CAST(q AS decimal(15,2)) AS quantity")
    wide = E.generation_by_type(E.by_zone_hour(current), ["B01", "B02"])
    got = {(r["timestamp"].hour, r["zone_code"]): (r["B01"], r["B02"]) for r in wide.collect()}
    assert got == {(0, "Z1"): (5, None), (1, "Z1"): (None, -3), (1, "Z2"): (None, None)}
    plan = wide._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Aggregate(") == 2  # partial and final


def test_rows_are_written_by_month_without_sorting_them(spark, tmp_path):
    apply_job_conf(spark)
    spark.sql(f"CREATE TABLE by_month (id bigint, month string) USING parquet PARTITIONED BY (month) LOCATION '{tmp_path}/by_month'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO by_month SELECT id, CAST(id % 3 AS string) FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE by_month")
    assert "WriteFiles" in plan and "Sort" not in plan


def test_words_are_hashed_for_a_bounded_part_of_the_texts_at_once():
    texts = pa.array(["some words " * 10_000] * 12)
    parts = [rows for rows, _, _ in word_hashes(texts)]
    assert [r.start for r in parts] == [0, 4, 8] and parts[-1].stop == 12


def test_hashing_a_block_takes_memory_in_proportion():
    data = np.zeros(blocks.HASHED_BYTES - 1, np.uint8)
    blocks._powers.cache_clear()
    tracemalloc.start()
    try:
        blocks.ByteHashes(data)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 * len(data)
