"""Reports on the warehouse fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.functions.time import hour_of
from voltstack.plans.warehouse_jobs import DIM_DATE_SQL, DIM_SOCIOECONOMIC_PROFILE_SQL, FACT_ENERGY_WEATHER_SQL, Warehouse

UNKNOWN, ALL = "Unknown", "All"
LEVELS = ("profile_name", "season", "is_weekend", "condition_type")


def zone_hour_units(fact: DataFrame) -> DataFrame:
    """The fact, which repeats a load for each city and generation type, as one row per zone and UTC hour with its mean load.

    A load of 0 stands for a missing one; hours without any are left out. The
    weather condition is that of the city with the smallest code.
    """
    city = F.struct("subzone_code", "weather_condition_id")
    readings = fact.groupBy("timestamp", "zone_code").agg(
        F.max("actual_consumption").cast("double").alias("load"), F.min("date_id").alias("date_id"), F.min("profile_id").alias("profile_id"),
        F.min(F.when(F.col("subzone_code").isNotNull(), city)).alias("city"))
    return readings.groupBy("zone_code", hour_of("timestamp").alias("hour")).agg(
        F.avg(F.when(F.col("load") != 0, F.col("load"))).alias("load"), F.min("date_id").alias("date_id"), F.min("profile_id").alias("profile_id"),
        F.min("city")["weather_condition_id"].alias("weather_condition_id")).filter("load IS NOT NULL")


def consumption_by_level(units: DataFrame) -> DataFrame:
    """Consumption per combination of ``LEVELS``, with subtotals over the last one, two and three levels and over all."""
    per_head = F.when(F.col("population") > 0, F.col("load") * 1000 / F.col("population"))
    cells = units.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("hours"), F.sum("load").alias("load"), F.sum(per_head).alias("per_head"), F.count(per_head).alias("heads"))
    sums = cells.rollup(*LEVELS).agg(
        *[F.grouping(level).alias(f"_all_{level}") for level in LEVELS], F.sum("hours").alias("hours"), F.sum("load").alias("consumption_mwh"),
        F.try_divide(F.sum("per_head"), F.sum("heads")).alias("kwh_per_inhabitant"))
    return sums.select(*[F.when(F.col(f"_all_{level}") == 1, ALL).otherwise(F.col(level)).alias(level) for level in LEVELS],
                       "hours", "consumption_mwh", "kwh_per_inhabitant")


def consumption_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy consumed, in total and per inhabitant, by socioeconomic profile, season, weekend and weather, with subtotals."""
    wh = Warehouse(spark, data_dir)
    units = zone_hour_units(wh.fact_rows())
    for dimension, key, columns in ((wh.dim_date(), "date_id", ["season", "is_weekend"]),
                                    (wh.dim_socioeconomic_profile(), "profile_id", ["profile_name", "population"]),
                                    (wh.dim_weather_condition(), "weather_condition_id", ["condition_type"])):
        units = units.join(dimension.select(key, *columns), key, "left")
    return consumption_by_level(units.fillna(UNKNOWN, list(LEVELS)))


# DuckDB formulation, over the staged tables as views.
CONSUMPTION_REPORT_SQL = f"""
WITH f AS ({FACT_ENERGY_WEATHER_SQL}),
loads AS (SELECT zone_code, date_trunc('hour', timestamp) AS hour, avg(a) AS load
          FROM (SELECT DISTINCT zone_code, timestamp, CAST(actual_consumption AS DOUBLE) AS a FROM f WHERE actual_consumption <> 0) GROUP BY 1, 2),
keys AS (SELECT zone_code, date_trunc('hour', timestamp) AS hour, max(date_id) AS date_id, max(profile_id) AS profile_id,
                arg_min(weather_condition_id, subzone_code) FILTER (subzone_code IS NOT NULL) AS cid FROM f GROUP BY 1, 2),
wc AS (SELECT condition_type, row_number() OVER (ORDER BY condition_type) AS cid FROM condition_codes),
u AS (SELECT coalesce(p.profile_name, 'Unknown') AS profile_name, coalesce(d.season, 'Unknown') AS season, coalesce(d.is_weekend, 'Unknown') AS is_weekend,
             coalesce(wc.condition_type, 'Unknown') AS condition_type, load, CASE WHEN p.population > 0 THEN load * 1000 / p.population END AS per_head
      FROM loads JOIN keys USING (zone_code, hour) LEFT JOIN ({DIM_DATE_SQL}) d USING (date_id)
      LEFT JOIN ({DIM_SOCIOECONOMIC_PROFILE_SQL}) p USING (profile_id) LEFT JOIN wc ON wc.cid = keys.cid)
SELECT CASE WHEN grouping(profile_name) = 1 THEN 'All' ELSE profile_name END AS profile_name, CASE WHEN grouping(season) = 1 THEN 'All' ELSE season END AS season,
       CASE WHEN grouping(is_weekend) = 1 THEN 'All' ELSE is_weekend END AS is_weekend,
       CASE WHEN grouping(condition_type) = 1 THEN 'All' ELSE condition_type END AS condition_type,
       count(*) AS hours, sum(load) AS consumption_mwh, avg(per_head) AS kwh_per_inhabitant
FROM u GROUP BY ROLLUP (profile_name, season, is_weekend, condition_type)
"""

SQL = {"consumption_report": CONSUMPTION_REPORT_SQL}
