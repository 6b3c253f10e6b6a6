"""Written tables: staged series, dimensions, facts, quarantines and reports.

A table is a folder under the store root. Replacing a table writes a new
snapshot folder and then appends one entry naming it to the table's
``_log``; readers take the newest logged snapshot. Nothing is deleted, so a
job that fails mid-write leaves the previous content in place, readers never
see a half-written table, and a job never overwrites a path it is reading.
Append-only tables (incremental targets) add files to one folder instead.
Removing old snapshots is a retention decision left to the operator.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from voltstack.session import store_root


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


class TableStore:
    """Snapshot-replaced and append-only tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> TableStore:
        """The store of the staging folder ``data_dir``, with what earlier jobs wrote for it."""
        return cls(spark, store_root(spark, data_dir))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # --------------------------------------------------------------- replace
    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new content of table ``name`` and return it read back."""
        snapshot = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/snapshot={snapshot}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        entry = self.spark.createDataFrame([(snapshot, target)], "snapshot string, location string")
        entry.coalesce(1).write.mode("append").json(f"{self.path(name)}/_log")
        return self.read(name)

    def replace_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several independent tables, their Spark jobs submitted concurrently."""
        if not tables:
            return {}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            written = pool.map(lambda item: (item[0], self.replace(item[1], item[0])), tables.items())
            return dict(written)

    def current_location(self, name: str) -> str | None:
        try:
            log = self.spark.read.schema("snapshot string, location string").json(f"{self.path(name)}/_log")
        except AnalysisException as exc:
            if _missing(exc):
                return None
            raise
        row = log.agg(F.max(F.struct("snapshot", "location")).alias("m")).first()
        return None if row is None or row["m"] is None else row["m"]["location"]

    def read(self, name: str, schema=None) -> DataFrame | None:
        """Newest snapshot of ``name``; None (or an empty frame of ``schema``) before the first write."""
        location = self.current_location(name)
        if location is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(location)

    # ---------------------------------------------------------------- append
    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Add the rows of ``df`` to append-only table ``name`` (optionally partitioned)."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/rows")

    def read_appended(self, name: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path(name)}/rows")
        except AnalysisException as exc:
            if _missing(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def run_folder(self, name: str) -> str:
        """A fresh folder for one run's file exports (CSV, JSON)."""
        return f"{self.path(name)}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
