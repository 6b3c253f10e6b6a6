"""Versioned merges, upserts, appends, as-of lookups, bands and key lookups on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from voltstack.operators import lookups as L
from voltstack.plans import merge_jobs
from voltstack.schemas import GRID_READINGS
from voltstack.sources.store import TableStore

STATE_SCHEMA = "business_key string, population double, row_hash string, valid_from date, valid_to date, is_current string"


def d(s):
    return dt.date.fromisoformat(s)


def grid(spark, rows):
    full = [(r[0], None if r[1] is None else Decimal(str(r[1])), r[2], "Z", "PL", r[3], r[4], r[5]) for r in rows]
    return spark.createDataFrame(full, GRID_READINGS)


T = dt.datetime(2024, 3, 1, 10)
L0 = dt.datetime(2024, 3, 2)
L1 = dt.datetime(2024, 3, 3)


def test_generation_upsert_null_safe_and_idempotent(spark):
    state = grid(spark, [(T, 10, "Z1", "generation", None, L0), (T, 20, "Z1", "generation", "B01", L0)])
    batch = grid(spark, [(T, 11, "Z1", "generation", None, L1), (T, 30, "Z1", "generation", "B02", L1)])
    out = {r.generation_type: (float(r.quantity), r.from_batch)
           for r in merge_jobs.generation_upsert(state, batch).collect()}
    assert out == {None: (11.0, True), "B01": (20.0, False), "B02": (30.0, True)}
    applied = merge_jobs.generation_upsert(
        state.unionByName(batch), batch).collect()
    assert sorted((r.generation_type or "", float(r.quantity)) for r in applied) == [("", 11.0), ("B01", 20.0),
                                                                                    ("B02", 30.0)]


def test_append_new_keys_first_row_wins(spark, tmp_path):
    target = merge_jobs.first_landed(grid(spark, [(T, 1, "Z1", "actual_load", None, L0)]))
    source = grid(spark, [(T, 5, "Z1", "actual_load", None, L1),
                          (T, None, "Z2", "actual_load", None, L1), (T, 7, "Z2", "actual_load", None, L1),
                          (T, 3, "Z2", "actual_load", None, L1 + dt.timedelta(hours=1))])
    appended, counts = merge_jobs.append_new_keys(target, source, TableStore(spark, str(tmp_path)), "grid")
    rows = appended.collect()
    assert [(r.zone_code, float(r.quantity)) for r in rows] == [("Z2", 7.0)]
    c = counts.first()
    assert (c.accepted, c.rejected) == (1, 3)


def test_asof_lookup_gaps_null_year_and_lag(spark):
    versions = spark.createDataFrame([("Z1", 2019, 1), ("Z1", 2022, 2), ("Z2", None, 3)],
                                     "code string, year int, vid int")
    facts = spark.createDataFrame([("Z1", 2018), ("Z1", 2019), ("Z1", 2021), ("Z1", 2030), ("Z2", 2010),
                                   ("Z3", 2020)], "zone string, y int")
    out = L.asof_year_lookup(facts, "zone", F.col("y"), versions, "code", "vid")
    got = {(r.zone, r.y): r.vid for r in out.collect()}
    assert got == {("Z1", 2018): 0, ("Z1", 2019): 1, ("Z1", 2021): 1, ("Z1", 2030): 2, ("Z2", 2010): 3,
                   ("Z3", 2020): 0}
    lagged = L.asof_year_lookup(facts, "zone", F.col("y"), versions, "code", "vid", lag_years=1)
    got = {(r.zone, r.y): r.vid for r in lagged.collect()}
    assert got[("Z1", 2019)] == 0 and got[("Z1", 2021)] == 1 and got[("Z1", 2030)] == 2


def test_weather_bands_first_match_and_null_default(spark):
    rows = spark.createDataFrame([(0.0, 10.0, 0.0, 5.0), (0.0, 10.0, 0.0, 5.1), (10.0, 50.0, 1.0, 10.0),
                                  (45.0, 90.0, 50.0, 40.0), (None, 10.0, 0.0, 1.0), (60.0, 10.0, 0.0, 1.0)],
                                 "t double, h double, p double, w double")
    keys = [r.k for r in rows.select(L.weather_band("t", "h", "p", "w").alias("k")).collect()]
    assert keys == [1, 2, 3, 13, 1, 1]


def test_key_lookup_last_duplicate_wins_and_miss_is_zero(spark):
    dim = spark.createDataFrame([("B01", 1), ("B01", 5), ("B02", 2)], "code string, gid int")
    facts = spark.createDataFrame([("B01",), ("B02",), ("B99",), (None,)], "generation_type string")
    out = L.key_lookup(facts, dim, [F.col("generation_type")], ["code"], "gid")
    got = {r.generation_type: r.gid for r in out.collect()}
    assert got == {"B01": 5, "B02": 2, "B99": 0, None: 0}
