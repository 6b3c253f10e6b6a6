"""Declared schemas of the staged input tables.

Every read goes through these schemas, so a table with extra columns still
reads as expected and a missing table reads as an empty frame of the right
shape.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GRID_READINGS = _s(
    ("timestamp", TimestampNTZType()), ("quantity", DecimalType(15, 2)),
    ("zone_code", StringType()), ("zone_name", StringType()), ("country", StringType()),
    ("data_type", StringType()), ("generation_type", StringType()),
    ("loaded_at", TimestampNTZType()),
)

WEATHER_HOURLY = _s(
    ("timestamp", TimestampNTZType()), ("country_code", StringType()), ("zone_name", StringType()),
    ("subzone_code", StringType()), ("subzone_name", StringType()), ("wind_direction", IntegerType()),
    ("temperature_avg", DecimalType(5, 2)), ("humidity", DecimalType(5, 2)),
    ("precipitation", DecimalType(5, 2)), ("wind_speed", DecimalType(5, 2)),
    ("cloud_cover", DecimalType(5, 2)), ("air_pressure", DecimalType(7, 2)),
    ("solar_radiation", DecimalType(7, 2)), ("latitude", DecimalType(10, 6)),
    ("longitude", DecimalType(10, 6)),
)

CLIMATE_DAILY = _s(
    ("date", DateType()), ("country_code", StringType()), ("zone_name", StringType()),
    ("subzone_code", StringType()), ("subzone_name", StringType()),
    ("temperature_max", DecimalType(5, 2)), ("temperature_min", DecimalType(5, 2)),
    ("temperature_mean", DecimalType(5, 2)), ("latitude", DecimalType(10, 6)),
    ("longitude", DecimalType(10, 6)),
)

DAY_AHEAD_PRICES = _s(
    ("timestamp", TimestampNTZType()), ("area_code", StringType()), ("price", DoubleType()),
)

ZONE_REGISTRY = _s(
    ("zone_code", StringType()), ("zone_name", StringType()), ("country", StringType()),
    ("country_name", StringType()), ("timezone", StringType()), ("alias", StringType()),
    ("control_area", StringType()), ("climate_zone", StringType()),
    ("elevation_avg", DecimalType(8, 2)), ("coastal_proximity", StringType()),
    ("urbanization_level", StringType()),
)

LANDED_PAYLOADS = _s(
    ("payload_id", LongType()), ("source", StringType()), ("request_key", StringType()),
    ("priority", IntegerType()), ("payload", StringType()),
)

INDICATOR_VALUES = _s(
    ("dataset_name", StringType()), ("country_code", StringType()), ("country_name", StringType()),
    ("time_period", StringType()), ("value", DoubleType()), ("extracted_at", TimestampNTZType()),
)

PUBLIC_HOLIDAYS = _s(
    ("country_code", StringType()), ("month", IntegerType()), ("day", IntegerType()),
    ("holiday_name", StringType()), ("holiday_type", StringType()),
)

PRODUCTION_TYPES = _s(
    ("psr_code", StringType()), ("generation_type", StringType()),
    ("generation_category", StringType()), ("is_intermittent", StringType()),
    ("fuel_source", StringType()),
)

CONDITION_CODES = _s(
    ("condition_type", StringType()), ("condition_severity", StringType()),
    ("is_extreme_weather", StringType()), ("extreme_weather_type", StringType()),
)

TABLES: dict[str, StructType] = {
    "grid_readings": GRID_READINGS,
    "weather_hourly": WEATHER_HOURLY,
    "climate_daily": CLIMATE_DAILY,
    "day_ahead_prices": DAY_AHEAD_PRICES,
    "zone_registry": ZONE_REGISTRY,
    "landed_payloads": LANDED_PAYLOADS,
    "indicator_values": INDICATOR_VALUES,
    "public_holidays": PUBLIC_HOLIDAYS,
    "production_types": PRODUCTION_TYPES,
    "condition_codes": CONDITION_CODES,
}

# Declared columns of the fourteen warehouse tables: seven dimensions, six copies of sources, the fact.
WAREHOUSE_TABLES: dict[str, str | StructType] = {
    "dim_date": "date_id int, full_date date, day_of_week string, day_of_month int, month int, month_name string, quarter int, "
                "year int, season string, is_weekend string, is_holiday string, holiday_name string, holiday_type string, "
                "is_school_day string",
    "dim_bidding_zone": "bidding_zone_id int, bidding_zone_code string, bidding_zone_name string, primary_country string, "
                        "timezone string, year int, population double, gdp_per_capita double, energy_intensity double, "
                        "electricity_price_avg double, valid_from date, valid_to date, is_current string, business_key string, "
                        "row_hash string",
    "dim_weather_zone": "weather_zone_id int, weather_zone_name string, bidding_zone_code string, climate_zone string, "
                        "elevation_avg decimal(8,2), coastal_proximity string, urbanization_level string",
    "dim_socioeconomic_profile": "profile_id int, country_code string, year int, profile_name string, bidding_zone_code string, "
                                 "avg_income_level decimal(12,2), unemployment_rate decimal(5,2), urbanization_rate decimal(5,2), "
                                 "energy_poverty_rate decimal(5,2), primary_heating_type string, "
                                 "residential_percentage decimal(5,2), commercial_percentage decimal(5,2), "
                                 "industrial_percentage decimal(5,2), population bigint, valid_from date, valid_to date, "
                                 "is_current string",
    "dim_generation_type": "generation_type_id int, entso_code string, generation_category string, generation_type string, "
                           "is_intermittent string, fuel_source string",
    "dim_weather_condition": "weather_condition_id int, condition_type string, condition_severity string, "
                             "is_extreme_weather string, extreme_weather_type string",
    "src_load": GRID_READINGS, "src_forecast": GRID_READINGS, "src_generation": GRID_READINGS,
    "src_weather": WEATHER_HOURLY, "src_climate": CLIMATE_DAILY, "src_indicators": INDICATOR_VALUES,
    "fact_energy_weather": "timestamp timestamp_ntz, zone_code string, generation_type string, subzone_code string, date_id int, "
                           "time_id int, bidding_zone_id int, weather_zone_id int, generation_type_id int, "
                           "weather_condition_id int, profile_id int, actual_consumption decimal(18,2), "
                           "forecasted_consumption decimal(18,2), generation_amount decimal(18,2), "
                           "consumption_deviation decimal(10,2), per_capita_consumption decimal(18,6), "
                           "capacity_factor decimal(5,2), renewable_percentage decimal(5,2), temperature_avg decimal(5,2), "
                           "temperature_min decimal(5,2), temperature_max decimal(5,2), humidity decimal(5,2), "
                           "precipitation decimal(8,2), wind_speed decimal(5,2), wind_direction int, cloud_cover decimal(5,2), "
                           "solar_radiation decimal(8,2), air_pressure decimal(8,2), heating_degree_days decimal(5,2), "
                           "cooling_degree_days decimal(5,2)",
}


def warehouse_schema(name: str) -> StructType:
    """Declared schema of a warehouse table."""
    declared = WAREHOUSE_TABLES[name]
    return StructType.fromDDL(declared) if isinstance(declared, str) else declared
