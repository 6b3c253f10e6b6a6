"""Energy operators: oracle comparisons on the staged tables and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from voltstack.operators import energy as E
from voltstack.schemas import GRID_READINGS


T0 = dt.datetime(2024, 3, 1, 10, 0)
L0 = dt.datetime(2024, 3, 2, 0, 0)


def readings(spark, rows):
    full = [(r[0], None if r[1] is None else Decimal(str(r[1])), r[2], "Zone", "PL", r[3], r[4], r[5]) for r in rows]
    return spark.createDataFrame(full, GRID_READINGS)


def test_forecast_only_gives_one_row_with_null_type(spark):
    df = readings(spark, [(T0, 100, "Z1", "forecast", None, L0)])
    out = E.energy_consolidate(E.current_readings(df)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.generation_type is None and r.actual_consumption is None and r.generation_amount is None
    assert r.forecasted_consumption == Decimal("100.00")


def test_load_repeats_on_each_type_and_zero_kept(spark):
    df = readings(spark, [(T0, 500, "Z1", "actual_load", None, L0),
                          (T0, 0, "Z1", "generation", "B16", L0),
                          (T0, 300, "Z1", "generation", "B04", L0),
                          (T0, 50, "Z1", "generation", None, L0)])
    out = {r.generation_type: r for r in E.energy_consolidate(E.current_readings(df)).collect()}
    assert set(out) == {"B16", "B04", None}
    assert all(r.actual_consumption == Decimal("500.00") for r in out.values())
    assert out["B16"].generation_amount == Decimal("0.00")


def test_latest_delivery_wins_and_ties_prefer_larger_quantity(spark):
    later = L0 + dt.timedelta(hours=5)
    df = readings(spark, [(T0, 100, "Z1", "actual_load", None, L0),
                          (T0, 120, "Z1", "actual_load", None, later),
                          (T0, 90, "Z1", "actual_load", None, later),
                          (T0, None, "Z1", "actual_load", None, later),
                          (T0, 120, "Z1", "actual_load", None, later)])
    cur = E.current_readings(df).collect()
    assert len(cur) == 1 and cur[0].quantity == Decimal("120.00")


def test_renewable_share_zero_total_and_pumped_storage(spark):
    df = readings(spark, [(T0, 0, "Z1", "generation", "B16", L0),
                          (T0, 0, "Z1", "generation", "B10", L0),
                          (T0 + dt.timedelta(hours=1), 30, "Z1", "generation", "B16", L0),
                          (T0 + dt.timedelta(hours=1), 70, "Z1", "generation", "B10", L0)])
    out = E.renewable_share(E.energy_consolidate(E.current_readings(df)))
    got = {(r.timestamp.hour, r.generation_type): float(r.renewable_percentage) for r in out.collect()}
    assert got == {(10, "B16"): 0.0, (10, "B10"): 0.0, (11, "B16"): 30.0, (11, "B10"): 0.0}


def test_deviation_needs_positive_actual(spark):
    df = readings(spark, [(T0, 0, "Z1", "actual_load", None, L0), (T0, 10, "Z1", "forecast", None, L0),
                          (T0 + dt.timedelta(hours=1), 200, "Z1", "actual_load", None, L0),
                          (T0 + dt.timedelta(hours=1), 210, "Z1", "forecast", None, L0)])
    got = {r.timestamp.hour: r.consumption_deviation for r in E.forecast_deviation(E.current_readings(df)).collect()}
    assert got == {10: None, 11: Decimal("5.00")}
