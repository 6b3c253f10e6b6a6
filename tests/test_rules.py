"""Threshold rules on their boundaries, and known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from voltstack.functions import weather as W
from voltstack.operators import indicators as I
from voltstack.operators import weather as WX
from voltstack.schemas import INDICATOR_VALUES, WEATHER_HOURLY, ZONE_REGISTRY


def test_weather_condition_boundaries(spark):
    rows = [(5.0, 0.0, 10.0, -1.0), (5.01, 0.0, 10.0, -1.0), (5.01, 0.0, 10.0, None), (0.0, 50.0, 10.0, 1.0),
            (0.0, 50.01, 10.0, 1.0), (0.0, 0.0, 20.0, 1.0), (0.0, 0.0, 50.0, 1.0), (0.0, 0.0, 80.0, 1.0),
            (0.0, 0.0, None, 1.0), (0.0, 0.0, 19.99, 1.0)]
    df = spark.createDataFrame(rows, "p double, w double, c double, t double")
    got = [r.c for r in df.select(W.weather_condition("p", "w", "c", "t").alias("c")).collect()]
    assert got == ["Clear", "Snow", "Rain", "Clear", "Windy", "Partly Cloudy", "Cloudy", "Overcast", "Overcast",
                   "Clear"]


def test_degree_days_known_answers(spark):
    df = spark.createDataFrame([(Decimal("4.70"),), (Decimal("18.00"),), (Decimal("21.25"),), (None,)],
                               "m decimal(5,2)")
    got = [(r.h, r.c) for r in df.select(W.heating_degree_days("m").alias("h"),
                                         W.cooling_degree_days("m").alias("c")).collect()]
    assert got == [(Decimal("13.30"), Decimal("0.00")), (Decimal("0.00"), Decimal("0.00")),
                   (Decimal("0.00"), Decimal("3.25")), (None, None)]


def indicators(spark, rows, at=dt.datetime(2024, 6, 1)):
    return spark.createDataFrame([(d, c, None, p, v, at) for d, c, p, v in rows], INDICATOR_VALUES)


def test_semester_average_known_answer(spark):
    iv = indicators(spark, [("electricity_prices", "PL", "2023-S1", 0.1321), ("electricity_prices", "PL", "2023-S2", 0.1283),
                            ("electricity_prices", "PL", "2023-S2", 0.1283), ("electricity_prices", "DE", "2023-S1", float("nan"))])
    got = {(r.country_code, r.year): r.electricity_price_avg for r in I.semester_average(I.clean_latest(iv)).collect()}
    assert abs(got[("PL", 2023)] - 0.1302) < 1e-9 and got[("DE", 2023)] is None


def test_pivot_score_counts_present_indicators_only(spark):
    rows = [(ds, "PL", "2022", 1.0) for _, ds in I.ANNUAL_INDICATORS if ds not in ("energy_intensity", "household_size")]
    rows += [("electricity_prices", "PL", "2022-S1", 0.2), ("heating_systems", "PL", "2022", 3.0),
             ("household_size", "PL", "2022", float("nan"))]
    wide = I.indicator_pivot(indicators(spark, rows)).collect()
    assert len(wide) == 1 and wide[0].data_quality_score == 9 and wide[0].primary_heating_type == "District Heating"


def test_quality_summary_known_answer(spark):
    scores = [11] * 26 + [10] * 12 + [9] * 2
    wide = spark.createDataFrame([(f"C{i:02d}", 2020 + i % 3, s) for i, s in enumerate(scores)],
                                 "country_code string, year int, data_quality_score int")
    row = I.quality_summary(wide).first()
    assert row.mean_score == 10.6 and row.complete_profiles == 38 and row.profiles == 40


def test_energy_poverty_and_income_boundaries(spark):
    df = spark.createDataFrame([(40000.0, 5.0, None), (40000.01, 4.99, None), (25000.0, 8.0, None),
                                (15000.0, None, None), (None, None, None), (50000.0, 9.0, 12.0)],
                               "gdp_per_capita double, unemployment_rate double, energy_poverty_rate double")
    out = I.energy_poverty_impute(df).withColumn("cls", I.income_profile_class()).collect()
    assert [r.energy_poverty_rate for r in out] == [8.0, 3.0, 15.0, 25.0, None, 12.0]
    assert [r.imputed for r in out] == [True, True, True, True, False, False]
    assert [r.cls for r in out] == ["Middle Income - Low Unemployment", "High Income - Low Unemployment",
                                    "Lower Middle Income", "Lower Middle Income", "Lower Middle Income",
                                    "High Income - Moderate Unemployment"]


def weather_rows(spark, rows):
    full = [(ts, "TS", "Test Zone", sub, "City", None, None if t is None else Decimal(str(t)), None, None, None,
             None, None, None, Decimal("1"), Decimal("1")) for ts, sub, t in rows]
    return spark.createDataFrame(full, WEATHER_HOURLY)


def test_repeated_autumn_hour_first_row_is_summer_time(spark):
    reg = spark.createDataFrame([("Z", "Test Zone", "TS", "Testland", "Europe/Berlin", None, "a", None, None, None,
                                  None)], ZONE_REGISTRY)
    # The local hour 02:00 on 2024-10-27 occurs twice in Europe/Berlin; the rows are made up.
    w = weather_rows(spark, [(dt.datetime(2024, 10, 27, 1), "S1", 5.0), (dt.datetime(2024, 10, 27, 2), "S1", 6.0),
                             (dt.datetime(2024, 10, 27, 2), "S1", 7.0), (dt.datetime(2024, 10, 27, 3), "S1", 8.0)])
    w = w.withColumn("landing_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    out = sorted((r.timestamp_utc, float(r.temperature_avg)) for r in WX.to_utc(w, reg).collect())
    assert out == [(dt.datetime(2024, 10, 26, 23), 5.0), (dt.datetime(2024, 10, 27, 0), 6.0),
                   (dt.datetime(2024, 10, 27, 1), 7.0), (dt.datetime(2024, 10, 27, 2), 8.0)]


def test_daily_range_uses_local_date(spark):
    w = weather_rows(spark, [(dt.datetime(2024, 3, 1, 23), "S1", 5.0), (dt.datetime(2024, 3, 2, 0), "S1", 1.0),
                             (dt.datetime(2024, 3, 2, 1), "S1", None), (dt.datetime(2024, 3, 2, 2), "S1", 3.0)])
    got = {r.timestamp: (r.temperature_min, r.temperature_max) for r in WX.daily_temperature_range(w).collect()}
    assert got[dt.datetime(2024, 3, 1, 23)] == (Decimal("5.00"), Decimal("5.00"))
    assert got[dt.datetime(2024, 3, 2, 1)] == (Decimal("1.00"), Decimal("3.00"))
