"""The warehouse keeps its declared columns whatever the staged files look like."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from voltstack.plans.warehouse_jobs import warehouse_declared_schemas, warehouse_rebuild
from voltstack.schemas import TABLES, WAREHOUSE_TABLES, warehouse_schema
from voltstack.sources.store import TableStore


def test_other_columns_and_types_are_absorbed(spark, sf_small, tmp_path):
    """Quantities arrive as text (one of them made up as no number), a column is missing and one is new."""
    changed = f"{tmp_path}/staged"
    for name in TABLES:
        rows = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        if name == "grid_readings":
            first = rows.filter("data_type = 'forecast' AND quantity IS NOT NULL").orderBy("timestamp", "zone_code").first()
            odd = (F.col("timestamp") == first.timestamp) & (F.col("zone_code") == first.zone_code) & (F.col("data_type") == "forecast")
            rows = rows.withColumn("quantity", F.when(odd, "n/a").otherwise(F.col("quantity").cast("string"))).withColumn("note", F.lit(1)).drop("zone_name")
        rows.write.parquet(f"{changed}/{name}.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    found = warehouse_declared_schemas(spark, changed, store).collect()
    assert {r.table_name for r in found} == set(WAREHOUSE_TABLES) and len(WAREHOUSE_TABLES) == 14
    for name in WAREHOUSE_TABLES:
        assert [(r.column_name, r.data_type) for r in found if r.table_name == name] == [(f.name, f.dataType.simpleString()) for f in warehouse_schema(name)]
    load = {r.column_name: r for r in found if r.table_name == "src_forecast"}
    assert load["quantity"].source_type == "string" and load["quantity"].lost_values >= 1 and load["zone_name"].source_type is None
    assert sum(r.lost_values for r in found if r.column_name != "quantity") == 0
    counts = {r.table_name: r.rows for r in warehouse_rebuild(spark, sf_small, TableStore(spark, str(tmp_path / "usual"))).collect()}
    assert {r.table_name: r.rows for r in found} == counts
