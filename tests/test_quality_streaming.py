"""Quality checks on injected faults, and streaming sinks surviving a restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from voltstack.plans import warehouse_jobs
from voltstack.plans.merge_jobs import first_landed
from voltstack.schemas import GRID_READINGS
from voltstack.sources.store import TableStore
from voltstack.streaming import jobs as SJ


def test_audit_finds_injected_faults_and_repair_clears_them(spark, sf_mid):
    wh = warehouse_jobs.Warehouse(spark, sf_mid)
    fact = wh.fact_rows().limit(50)
    broken = (fact.withColumn("date_id", F.when(F.col("generation_type") == "B01", F.lit(999999))
                              .otherwise(F.col("date_id")))
              .withColumn("temperature_avg", F.lit(Decimal("99.00")).cast("decimal(5,2)")))
    audit = {r.key_name: r.orphan_count for r in warehouse_jobs.orphan_key_audit_of(broken, wh).collect()}
    expected = broken.filter(F.col("generation_type") == "B01").count()
    assert audit["date_id"] >= expected
    repaired = warehouse_jobs.orphan_key_repair_of(broken, wh)
    after = {r.key_name: r.orphan_count for r in warehouse_jobs.orphan_key_audit_of(repaired, wh).collect()}
    zero_keys = {k: repaired.filter(F.col(k) == 0).count() for k in after}
    assert after == zero_keys
    assert repaired.filter(F.col("temperature_avg").isNotNull()).count() == 0


def test_stream_grid_append_restart_neither_loses_nor_repeats(spark, tmp_path):
    t = dt.datetime(2024, 3, 1, 10)
    rows = [(t, Decimal("1"), "Z1", "n", "PL", "actual_load", None, dt.datetime(2024, 3, 2, h)) for h in range(3)]
    rows += [(t, None, "Z2", "n", "PL", "actual_load", None, dt.datetime(2024, 3, 2, 1)),
             (t, Decimal("4"), "Z2", "n", "PL", "actual_load", None, dt.datetime(2024, 3, 2, 1)),
             (t, Decimal("5"), "Z3", "n", "PL", "generation", None, dt.datetime(2024, 3, 2, 2))]
    df = spark.createDataFrame(rows, GRID_READINGS)
    src = str(tmp_path / "src")
    df.filter(F.hour("loaded_at") < 2).write.parquet(f"{src}/a")
    store = TableStore(spark, str(tmp_path / "store"))
    ckpt = str(tmp_path / "ckpt")
    stream = spark.readStream.schema(GRID_READINGS).option("recursiveFileLookup", "true").parquet(src)
    SJ.stream_grid_append(stream, store, ckpt)
    df.filter(F.hour("loaded_at") >= 2).write.parquet(f"{src}/b")
    stream = spark.readStream.schema(GRID_READINGS).option("recursiveFileLookup", "true").parquet(src)
    out = SJ.stream_grid_append(stream, store, ckpt)
    expected = first_landed(df)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    assert out.count() == 3
    # Replaying a batch (a lost checkpoint commit) appends nothing new.
    handler = SJ.grid_append_handler(store, "stream_grid")
    handler(df, 99)
    assert SJ.grid_append_result(store, "stream_grid").count() == 3


def test_fact_plan_has_no_python_and_broadcasts_dimensions(spark, sf_mid):
    plan = warehouse_jobs.Warehouse(spark, sf_mid).fact_rows()._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 7


def test_fact_refresh_replayed_batch_changes_nothing(spark, sf_mid, tmp_path):
    from voltstack.sources.tables import Staging
    grid = Staging(spark, sf_mid).grid_readings
    day = grid.select(F.min(F.to_date("timestamp"))).first()[0]
    batch = grid.filter(F.to_date("timestamp") == F.lit(day))
    wh = warehouse_jobs.Warehouse(spark, sf_mid, date_range=(str(day), str(day)))
    store = TableStore(spark, str(tmp_path / "store"))
    handle = SJ.fact_refresh_handler(store, wh, "readings", "fact")
    handle(batch, 0)
    once = SJ.fact_refresh_result(store, "fact")
    n = once.count()
    handle(batch, 0)
    twice = SJ.fact_refresh_result(store, "fact")
    assert n > 0 and twice.count() == n
    assert once.exceptAll(twice).count() == 0


def test_fact_rows_repeat_for_cities_after_they_are_dealt_out(spark, sf_mid):
    plan = warehouse_jobs.Warehouse(spark, sf_mid).fact_rows(by_month=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate inline") < plan.index("hashpartitioning(date_format(")


def test_null_report_is_kept_for_gate_and_caller(spark, sf_mid, tmp_path):
    report = warehouse_jobs.null_repair(spark, sf_mid, TableStore(spark, str(tmp_path / "store")))
    assert "InMemoryTableScan" in report._jdf.queryExecution().executedPlan().toString()


def test_grid_append_logs_only_rows_landed_earlier(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    handle = SJ.grid_append_handler(store, "grid")
    for i, (landed, quantity) in enumerate([("02", 5), ("03", 6), ("01", 7)]):  # readings made up for the test
        handle(spark.sql(f"""SELECT TIMESTAMP_NTZ'2024-03-01 00:00:00' AS timestamp, 'Z' AS zone_code, 'forecast' AS data_type,
            CAST(NULL AS string) AS generation_type, CAST({quantity} AS decimal(15,2)) AS quantity,
            TIMESTAMP_NTZ'2024-03-{landed} 00:00:00' AS loaded_at"""), i)
    assert sorted(int(r.quantity) for r in store.read_appended("grid", SJ.GRID_LOG_SCHEMA).collect()) == [5, 7]
    assert [int(r.quantity) for r in SJ.grid_append_result(store, "grid").collect()] == [7]


def test_new_readings_are_found_with_one_shuffle(spark):
    readings = spark.range(9).selectExpr("id", "'DE' AS country")
    new = SJ._new_rows(readings.unionByName(readings), readings.filter("id < 4"), ["id"], ["country"])
    assert sorted(r.id for r in new.collect()) == [4, 5, 6, 7, 8]
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate") == 1
