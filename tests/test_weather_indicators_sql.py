"""Weather and indicator jobs against their SQL formulations, on the staged tables and the odd rows."""

from __future__ import annotations

import pytest

from tests.oracle import compare
from voltstack.plans import indicator_jobs
INDICATORS = sorted(indicator_jobs.SQL)


@pytest.mark.parametrize("name", INDICATORS)
def test_indicator_jobs_match_sql(spark, sf_mid, name):
    compare(getattr(indicator_jobs, name)(spark, sf_mid), indicator_jobs.SQL[name], sf_mid)


@pytest.mark.parametrize("name", ["indicator_pivot", "dataset_coverage", "indicator_scaffold"])
def test_indicator_jobs_on_odd_rows(spark, odd_dir, name):
    compare(getattr(indicator_jobs, name)(spark, odd_dir), indicator_jobs.SQL[name], odd_dir)
