"""Hourly weather and daily climate preparation.

Weather is staged in each city's local wall-clock time; grid data is in UTC.
Rows are converted to UTC here, using the time zone of the city's bidding
zone, before anything joins them to energy rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltstack.functions import time as T
from voltstack.functions import weather as W
from voltstack.operators.sizing import bounded_broadcast
from voltstack.sources.tables import LANDING_ORDER

WEATHER_COLUMNS = ("timestamp", "country_code", "zone_name", "subzone_code", "subzone_name",
                   "wind_direction", "temperature_avg", "humidity", "precipitation", "wind_speed",
                   "cloud_cover", "air_pressure", "solar_radiation", "latitude", "longitude")


LOCAL_DATE = "_local_date"


def with_local_date(weather: DataFrame) -> DataFrame:
    if LOCAL_DATE in weather.columns:
        return weather
    return weather.withColumn(LOCAL_DATE, F.to_date("timestamp"))


def by_city_day(weather: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add the local date and hash-partition by (subzone_code, local date).

    The repeated-hour ranking, the daily temperature range and the join to
    daily climate are all keyed by a superset of these columns, so they run
    inside this one partitioning without further shuffles.
    """
    w = with_local_date(weather)
    keys = ["subzone_code", LOCAL_DATE]
    return w.repartition(partitions, *keys) if partitions else w.repartition(*keys)


def distinct_by_city_day(weather: DataFrame) -> DataFrame:
    """Exact repeats collapsed, then partitioned by (subzone_code, local date).

    Collapsing first lets partial aggregation merge copies before the shuffle,
    so many copies of one row never meet in one task.
    """
    return by_city_day(collapse_repeats(with_local_date(weather)))


def collapse_repeats(df: DataFrame, columns=WEATHER_COLUMNS) -> DataFrame:
    """Exact repeated rows collapse to one, keeping the first landing position."""
    keys = list(columns) + ([LOCAL_DATE] if LOCAL_DATE in df.columns else [])
    if LANDING_ORDER in df.columns:
        return df.groupBy(*keys).agg(F.min(LANDING_ORDER).alias(LANDING_ORDER))
    return df.select(*keys).distinct()


def zone_timezones(registry: DataFrame) -> DataFrame:
    """(zone_name, timezone) pairs of the registry, a bounded lookup."""
    return bounded_broadcast(registry.groupBy("zone_name").agg(F.min("timezone").alias("timezone")),
                             "zone_registry")


def to_utc(weather: DataFrame, registry: DataFrame, collapsed: bool = False) -> DataFrame:
    """Add ``timezone`` and ``timestamp_utc`` to weather rows.

    The time zone is the one of the registry zone with the row's zone_name;
    unknown zones give NULL. In a repeated local hour the city's first
    distinct reading in landing order is summer time and any other standard
    time; a local time in the skipped spring hour moves forward. The ranking
    windows are keyed by (subzone_code, local date, ...), so on input from
    :func:`by_city_day` they need no shuffle. ``collapsed`` says exact repeats
    were already collapsed, so each row's landing order is its first.
    """
    w = weather if LOCAL_DATE in weather.columns else weather.withColumn(LOCAL_DATE, F.to_date("timestamp"))
    w = w.join(zone_timezones(registry), "zone_name", "left")
    first_utc = T.local_to_utc("timestamp", "timezone")
    repeated = F.coalesce(T.is_repeated_local_hour("timestamp", "timezone"), F.lit(False))
    if LANDING_ORDER in w.columns:
        content = [c for c in weather.columns if c not in (LANDING_ORDER, LOCAL_DATE)]
        first_seen = (F.col(LANDING_ORDER) if collapsed
                      else F.min(LANDING_ORDER).over(Window.partitionBy("subzone_code", LOCAL_DATE, *content)))
        w = w.withColumn("_first_seen", first_seen)
        occurrence = F.dense_rank().over(
            Window.partitionBy("subzone_code", LOCAL_DATE, "timestamp").orderBy("_first_seen"))
        utc = F.when(repeated & (occurrence > 1), first_utc + F.expr("INTERVAL 1 HOUR")).otherwise(first_utc)
        return w.withColumn("timestamp_utc", utc).drop("_first_seen")
    return w.withColumn("timestamp_utc", first_utc)


def one_per_city_hour(weather: DataFrame) -> DataFrame:
    """One row per city and UTC hour: each column's greatest non-NULL value among the city's rows of that hour.

    Rows whose UTC time is unknown are dropped. On input from :func:`by_city_day`
    the rows are where they are needed already.
    """
    keys = ["country_code", "subzone_code", "timestamp_utc"] + ([LOCAL_DATE] if LOCAL_DATE in weather.columns else [])
    rest = [c for c in weather.columns if c not in (*keys, LANDING_ORDER)]
    return weather.filter(F.col("timestamp_utc").isNotNull()).groupBy(*keys).agg(*[F.max(c).alias(c) for c in rest])


def daily_temperature_range(weather: DataFrame, temperature: str = "temperature_avg") -> DataFrame:
    """Add min and max of non-NULL temperatures over the row's city and local date."""
    day = F.col(LOCAL_DATE) if LOCAL_DATE in weather.columns else F.to_date("timestamp")
    w = Window.partitionBy("subzone_code", day)
    return (weather.withColumn("temperature_min", F.min(temperature).over(w))
            .withColumn("temperature_max", F.max(temperature).over(w)))


def weather_defaults(weather: DataFrame) -> DataFrame:
    """Fill what a source lacks: solar proxy, standard pressure, unknown condition, zero direction."""
    return weather.withColumns({
        "solar_radiation": F.coalesce(F.col("solar_radiation"), W.solar_proxy()).cast("decimal(7,2)"),
        "air_pressure": F.coalesce(F.col("air_pressure"), F.lit(W.STANDARD_PRESSURE)).cast("decimal(7,2)"),
        "wind_direction": F.coalesce(F.col("wind_direction"), F.lit(0)).cast("int"),
        "weather_condition": F.lit("Unknown"),
    })


def with_condition(weather: DataFrame) -> DataFrame:
    return weather.withColumn("weather_condition", W.weather_condition())


def climate_by_city_day(climate: DataFrame) -> DataFrame:
    """One climate row per (subzone_code, date): the greatest mean when they differ."""
    return (climate.groupBy("subzone_code", "date")
            .agg(F.max("temperature_mean").alias("temperature_mean"))
            .withColumn("heating_degree_days", W.heating_degree_days())
            .withColumn("cooling_degree_days", W.cooling_degree_days()))


def degree_days(climate: DataFrame) -> DataFrame:
    """Heating and cooling degree days per distinct climate row."""
    return (climate.distinct()
            .select("subzone_code", "date", "temperature_mean",
                    W.heating_degree_days().alias("heating_degree_days"),
                    W.cooling_degree_days().alias("cooling_degree_days")))


def weather_climate_join(weather: DataFrame, climate: DataFrame) -> DataFrame:
    """Add degree days of the city's local date; 0 when no climate row matches.

    A matched day with a NULL mean keeps NULL degree days. The join key is
    (subzone_code, local date), the partitioning of :func:`by_city_day`.
    """
    days = climate_by_city_day(climate).select(
        "subzone_code", F.col("date").alias(LOCAL_DATE), "heating_degree_days", "cooling_degree_days",
        F.lit(True).alias("_matched"))
    had_date = LOCAL_DATE in weather.columns
    w = weather if had_date else weather.withColumn(LOCAL_DATE, F.to_date("timestamp"))
    joined = w.join(days, ["subzone_code", LOCAL_DATE], "left")
    matched = F.col("_matched").isNotNull()
    out = (joined.withColumn("heating_degree_days",
                             F.when(matched, F.col("heating_degree_days")).otherwise(F.lit(0)).cast("decimal(5,2)"))
           .withColumn("cooling_degree_days",
                       F.when(matched, F.col("cooling_degree_days")).otherwise(F.lit(0)).cast("decimal(5,2)"))
           .drop("_matched"))
    return out if had_date else out.drop(LOCAL_DATE)


def weather_enriched_hourly(weather: DataFrame, climate: DataFrame, registry: DataFrame,
                            drop_implausible: bool = True) -> DataFrame:
    """Analysis-ready hourly weather.

    Exact repeats collapse; implausible temperatures become NULL first (when
    ``drop_implausible``); then UTC time, condition, daily range, solar and
    pressure defaults and degree days. One shuffle by (city, local date).
    """
    w = distinct_by_city_day(weather)
    if drop_implausible:
        w = w.withColumn("temperature_avg", W.plausible_temperature())
    w = to_utc(w, registry, collapsed=True)
    w = with_condition(w)
    w = daily_temperature_range(w)
    w = w.withColumns({
        "solar_radiation": F.coalesce(F.col("solar_radiation"), W.solar_proxy()).cast("decimal(7,2)"),
        "air_pressure": F.coalesce(F.col("air_pressure"), F.lit(W.STANDARD_PRESSURE)).cast("decimal(7,2)"),
    })
    return weather_climate_join(w, climate).drop(LOCAL_DATE)
