"""What jobs keep between runs: one store for each staging folder, and nothing done twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from voltstack.plans import integration_jobs, merge_jobs
from voltstack.session import store_root
from voltstack.sources.store import TableStore
from voltstack.sources.tables import Staging

GRID = "timestamp timestamp_ntz, zone_code string, data_type string, generation_type string, quantity decimal(15,2), loaded_at timestamp_ntz"


def test_each_staging_folder_has_its_own_lasting_store(spark, tmp_path):
    TableStore.of(spark, str(tmp_path / "one")).replace(spark.range(3), "numbers")
    assert TableStore.of(spark, f"{tmp_path}/one/").read("numbers").count() == 3
    assert TableStore.of(spark, str(tmp_path / "two")).read("numbers") is None
    spark.conf.set("voltstack.store.dir", str(tmp_path / "kept"))
    try:
        assert store_root(spark, "a").startswith(str(tmp_path / "kept"))
    finally:
        spark.conf.unset("voltstack.store.dir")


def test_location_spine_inserts_each_cell_once(spark, sf_small, tmp_path):
    st, store = Staging(spark, sf_small), TableStore(spark, str(tmp_path))
    none = spark.createDataFrame([], "country_code string, location_code string, location_key int, is_total boolean")
    cells = spark.createDataFrame([], "timestamp timestamp_ntz, zone_code string")
    first = integration_jobs.location_spine_integration(st, store, none, cells)
    assert first.count() == st.zone_registry.count() * (30 * 24 + 1) and first.filter("location_key IS NULL").count() == 0
    locations = store.read("dim_location").collect()
    assert integration_jobs.location_spine_integration(st, store, none, cells).count() == 0
    assert sorted(map(tuple, store.read("dim_location").collect())) == sorted(map(tuple, locations))


def test_appended_keys_are_counted(spark, tmp_path):
    at = dt.datetime(2024, 3, 1)

    def rows(*items):
        return spark.createDataFrame([(at, zone, "actual_load", None, Decimal(q), at + dt.timedelta(hours=h)) for zone, q, h in items], GRID)

    store = TableStore(spark, str(tmp_path))
    appended, counts = merge_jobs.append_new_keys(rows(("A", 1, 0)), rows(("A", 5, 1), ("B", 3, 2), ("B", 2, 1), ("C", 7, 1)), store, "grid")
    assert {(r.zone_code, int(r.quantity)) for r in appended.collect()} == {("B", 2), ("C", 7)}
    assert [(r.accepted, r.rejected) for r in counts.collect()] == [(2, 2)]
    assert store.read_appended("grid", GRID).count() == 2
