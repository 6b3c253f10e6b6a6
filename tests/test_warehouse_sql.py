"""Warehouse jobs and label resolution against their SQL formulations; approximate jobs within their bounds."""

from __future__ import annotations

import math

import pytest

from tests.oracle import compare
from voltstack.plans import merge_jobs, warehouse_jobs


# Jobs whose function name differs from the job name.
JOB_FUNCTIONS = {"measure_zero_fill": warehouse_jobs.measure_zero_fill_job}


@pytest.mark.parametrize("name", sorted(warehouse_jobs.SQL))
def test_warehouse_jobs_match_sql(spark, sf_mid, name):
    job = JOB_FUNCTIONS.get(name) or getattr(warehouse_jobs, name)
    compare(job(spark, sf_mid), warehouse_jobs.SQL[name], sf_mid, tol=1e-6)


def test_zone_code_normalize_matches_sql(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        compare(merge_jobs.zone_code_normalize(spark, d), merge_jobs.SQL["zone_code_normalize"], d)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_versioned_dimensions_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    compare(warehouse_jobs.dim_socioeconomic_profile(spark, d), warehouse_jobs.SQL["dim_socioeconomic_profile"], d)
    zones = warehouse_jobs.dim_bidding_zone(spark, d)
    compare(zones.drop("row_hash"), warehouse_jobs.DIM_BIDDING_ZONE_WITHOUT_HASH_SQL, d)
    hashes = zones.select("row_hash").distinct().count()
    tracked = zones.select("bidding_zone_name", "primary_country", "population", "gdp_per_capita",
                           "energy_intensity", "electricity_price_avg").distinct().count()
    assert hashes == tracked
