"""Series jobs on hand-built rows with known answers, and against their SQL formulations."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from voltstack.plans import report_jobs
from voltstack.schemas import DAY_AHEAD_PRICES, GRID_READINGS, PUBLIC_HOLIDAYS, ZONE_REGISTRY

T0 = dt.datetime(2024, 3, 1)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def stage(spark, folder, readings=(), prices=(), zones=(("Z1", "Europe/Paris"),), holidays=()):
    """Write staged tables: readings are (hour, zone, kind, type, quantity, hour of landing)."""
    grid = [(at(h), None if q is None else Decimal(q), z, z, "FR", kind, t, at(landed)) for h, z, kind, t, q, landed in readings]
    registry = [(z, z, "FR", "France", tz, None, "A", None, None, None, None) for z, tz in zones]
    tables = {"grid_readings": (grid, GRID_READINGS), "zone_registry": (registry, ZONE_REGISTRY), "public_holidays": (list(holidays), PUBLIC_HOLIDAYS),
              "day_ahead_prices": ([(at(h), z, p) for h, z, p in prices], DAY_AHEAD_PRICES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_load_counts_once_at_every_level(spark):
    """Two cities and two generation types repeat the load of 10; the second quarter-hour lacks its load."""
    hour, quarter = at(0), at(0.25)
    fact = [(hour, "Z1", t, city, 10.0, 1, 5, c) for t in ("B01", "B02") for city, c in (("b", 2), ("a", 3))] + [(quarter, "Z1", None, None, 0.0, 1, 5, 0), (at(1), "Z1", None, None, 0.0, 1, 5, 0)]
    units = report_jobs.zone_hour_units(spark.createDataFrame(
        fact, "timestamp timestamp_ntz, zone_code string, generation_type string, subzone_code string, actual_consumption double, date_id int, profile_id int, weather_condition_id int"))
    assert [tuple(r) for r in units.select("load", "weather_condition_id").collect()] == [(10.0, 3)]
    cells = spark.createDataFrame([("P", "Winter", "No", "Rain", 10.0, 1000), ("P", "Winter", "No", "Snow", 20.0, 0), ("P", "Winter", "Yes", "Rain", 30.0, 1000)],
                                  "profile_name string, season string, is_weekend string, condition_type string, load double, population long")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in report_jobs.consumption_by_level(cells).collect()}
    assert len(found) == 8 and found["All", "All", "All", "All"] == (3, 60.0, 20.0)
    assert found["P", "Winter", "No", "All"] == (2, 30.0, 10.0) and found["P", "Winter", "No", "Snow"] == (1, 20.0, None)
