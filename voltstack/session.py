"""Session settings the jobs rely on, and where written tables live."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "voltstack.store.dir"

# Settings every job assumes: UTC wall clock for timestamp arithmetic, ANSI
# semantics, adaptive execution for runtime re-planning of joins and skew.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Staged readings and fact rows take ten to thirty times their stored size in memory. Tasks of
    # this size sort and group them without spilling, however large the tables are.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A task writes its few months side by side, without sorting the rows by month first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # MIN/MAX/COUNT of plain columns answered from Parquet footers.
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(master: str = "local[*]", app_name: str = "voltstack",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    Local sessions use 8 shuffle partitions unless told otherwise; a cluster keeps its own setting.
    """
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    if shuffle_partitions or master.startswith("local["):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without one (tests, a laptop) gets a fresh
    temporary folder; on a cluster the setting must be provided.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="voltstack-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables written from the staging folder ``data_dir``; each staging folder has its own.

    It lies in ``voltstack.store.dir``, where later sessions find it again, else
    in the session's checkpoint folder.
    """
    base = spark.conf.get(STORE_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/store-{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()}"
