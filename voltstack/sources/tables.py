"""Staging scan: read staged tables with declared schemas.

A table that does not exist yet reads as an empty frame of its schema, so a
first run of a job over a partly landed staging area still plans and runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from voltstack.schemas import TABLES

# Name of the column holding a row's position in the landed files: a struct
# of (file path, row index) that orders rows as they were written.
LANDING_ORDER = "landing_order"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               with_landing_order: bool = False) -> DataFrame:
    """Read staged table ``name`` from ``data_dir`` with its declared schema.

    ``with_landing_order`` adds :data:`LANDING_ORDER`, for rules that depend on
    the order rows landed in (a later revision in the file wins).
    """
    schema = TABLES[name]
    try:
        df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        df = spark.createDataFrame([], schema)
        if with_landing_order:
            df = df.withColumn(LANDING_ORDER, F.struct(F.lit("").alias("file"), F.lit(0).cast("long").alias("row")))
        return df
    if with_landing_order:
        df = df.withColumn(LANDING_ORDER, F.struct(F.col("_metadata.file_path").alias("file"),
                                                   F.col("_metadata.row_index").alias("row")))
    return df


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Staged table ``name`` with the columns and types its files have; None if there is none."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return None


class Staging:
    """Lazy access to the staged tables of one data folder.

    ``overrides`` replaces named tables by frames computed in the same run
    (for example series just decoded from landed payloads).
    """

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})

    def table(self, name: str, with_landing_order: bool = False) -> DataFrame:
        if name in self.overrides:
            df = self.overrides[name]
            if with_landing_order and LANDING_ORDER not in df.columns:
                order = F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row"))
                df = df.withColumn(LANDING_ORDER, order)
            return df
        return read_table(self.spark, self.data_dir, name, with_landing_order)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
