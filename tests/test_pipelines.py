"""End-to-end jobs: repeated runs change nothing, the nightly run produces every stage."""

from __future__ import annotations

from voltstack.plans import integration_jobs
from voltstack.sources.store import TableStore


def test_incremental_upsert_second_run_changes_nothing(spark, sf_mid, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = {r.step: r.rows for r in integration_jobs.warehouse_incremental_upsert(spark, sf_mid, store).collect()}
    second = {r.step: r.rows for r in integration_jobs.warehouse_incremental_upsert(spark, sf_mid, store).collect()}
    assert first == second
    assert all(v > 0 for v in first.values())


def test_nightly_run_reports_every_stage(spark, sf_small, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    stages = [(r.stage_no, r.stage, r.rows) for r in integration_jobs.nightly_etl_run(spark, sf_small, store).collect()]
    names = [s for _, s, _ in sorted(stages)]
    assert names[:4] == ["staging_grid_series", "staging_weather", "staging_climate", "staging_indicators"]
    assert "fact_energy_weather" in names and "dim_date" in names
    assert dict((s, n) for _, s, n in stages)["fact_energy_weather"] > 0
