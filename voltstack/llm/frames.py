"""Rows that can be found again, and frames that outlive the executors that made them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.session import checkpoint_dir


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder, where lost executors take nothing with them."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def short_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """From now on Python tasks receive up to ``rows`` rows at a time, which bounds what they hold beside large tables."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept as a compressed table in the shared checkpoint folder.

    For large steps: the shuffles behind it are removed as soon as it is written,
    and :func:`discard` removes the table when later steps no longer need it.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/step-{uuid.uuid4()}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    kept = spark.read.schema(frame.schema).parquet(path)
    kept._step_path = path
    return kept


def discard(*frames: DataFrame) -> None:
    """Remove the tables of ``frames``, which come from :func:`stored`. Nothing that is still to run may read them."""
    for frame in frames:
        spark = frame.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(frame._step_path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def row_key(id_column: str, text_column: str) -> Column:
    """Bigint that tells rows apart by id and text, as ids may repeat. Equal rows share it."""
    return F.xxhash64(F.col(id_column), F.col(text_column))
