"""Energy-weather join and enriched weather against their SQL formulations, on the staged and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import compare
from voltstack.plans import warehouse_jobs


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_energy_weather_join_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    compare(warehouse_jobs.energy_weather_join(spark, d), warehouse_jobs.SQL["energy_weather_join"], d)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_fact_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    compare(warehouse_jobs.Warehouse(spark, d).fact_rows(), warehouse_jobs.SQL["fact_energy_weather"], d, tol=2e-6)


@pytest.mark.parametrize("name", ["dimension_key_lookup", "fact_rule_audit", "orphan_key_audit", "orphan_key_repair"])
def test_fact_jobs_match_sql(spark, sf_mid, name):
    compare(getattr(warehouse_jobs, name)(spark, sf_mid), warehouse_jobs.SQL[name], sf_mid)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", ["asof_year_lookup", "unknown_members"])
def test_lookup_jobs_match_sql(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    compare(getattr(warehouse_jobs, name)(spark, d), warehouse_jobs.SQL[name], d)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_zero_fill_and_merge_match_sql(spark, request, folder):
    from voltstack.plans import merge_jobs
    d = request.getfixturevalue(folder)
    compare(warehouse_jobs.measure_zero_fill_job(spark, d), warehouse_jobs.SQL["measure_zero_fill"], d)
    compare(merge_jobs.scd2_merge(spark, d), merge_jobs.SQL["scd2_merge"], d)
