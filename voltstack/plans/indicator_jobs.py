"""Jobs over the long indicator table: prices, the wide table, imputations and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.functions import weather as W
from voltstack.operators import indicators as I
from voltstack.session import apply_job_conf
from voltstack.sources.store import TableStore
from voltstack.sources.tables import Staging


def _indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return Staging(spark, data_dir).indicator_values


def semester_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly electricity price per country as the mean of its semester prices."""
    return I.semester_average(I.clean_latest(_indicators(spark, data_dir)))


def indicator_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country by every year with eleven indicators and a quality score."""
    return I.indicator_pivot(_indicators(spark, data_dir))


def country_default_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide indicators with country, else global, defaults for missing values."""
    df = I.country_default_impute(I.indicator_pivot(_indicators(spark, data_dir)))
    return df.select("country_code", "year", "poverty_by_degree_of_urbanization", "service_sector_percentage",
                     "industry_sector_percentage", "avg_household_size", "primary_heating_type")


def energy_poverty_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy poverty rate estimated from GDP bands where missing."""
    df = I.energy_poverty_impute(I.indicator_pivot(_indicators(spark, data_dir)))
    return df.select("country_code", "year", "gdp_per_capita", "energy_poverty_rate", "imputed")


def income_profile_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and unemployment profile of every country-year."""
    df = I.indicator_pivot(_indicators(spark, data_dir))
    return df.select("country_code", "year", I.income_profile_class().alias("profile_class"))


def indicator_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset x country x period from 2020, NULL where no value exists."""
    return I.indicator_scaffold(_indicators(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest indicator year with data per country."""
    return I.latest_per_key(I.indicator_pivot(_indicators(spark, data_dir)))


def dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset rows, non-NULL rows, coverage and status, plus a graded total."""
    return I.dataset_coverage(_indicators(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score histogram and totals of the wide indicator table."""
    return I.quality_summary(I.indicator_pivot(_indicators(spark, data_dir)))


def best_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country-year with the highest data quality score."""
    return I.best_profile(I.indicator_pivot(_indicators(spark, data_dir)))


def indicator_wide_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide indicators with all imputations and the profile class."""
    df = I.indicator_wide_imputed(_indicators(spark, data_dir))
    return df.select("country_code", "year", "avg_household_size", "energy_poverty_rate", "primary_heating_type",
                     "profile_class", "data_quality_score")


def validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval of each country's indicator year with data."""
    versions = I.indicator_pivot(_indicators(spark, data_dir)).filter(F.col("data_quality_score") > 0)
    return I.validity_intervals(versions.select("country_code", "year")).select(
        "country_code", "year", "valid_from", "valid_to", "is_current")


def implausible_to_null(spark: SparkSession, data_dir: str, sector_rule: bool = False) -> DataFrame:
    """Implausible weather temperatures and indicator values nulled, both stacked."""
    apply_job_conf(spark)
    st = Staging(spark, data_dir)
    t = F.col("temperature_avg")
    weather = st.weather_hourly.select(
        F.lit("weather").alias("source"), F.col("subzone_code").alias("item"), F.col("timestamp").alias("at"),
        F.lit(None).cast("string").alias("period"), W.plausible_temperature().cast("double").alias("value"),
        (t.isNotNull() & W.plausible_temperature().isNull()).alias("was_nulled"))
    ind = st.indicator_values
    kept = I.implausible_indicator(sector_rule=sector_rule)
    indicators = ind.select(
        F.lit("indicator").alias("source"), F.col("dataset_name").alias("item"),
        F.lit(None).cast("timestamp_ntz").alias("at"), F.col("time_period").alias("period"), kept.alias("value"),
        (I.no_nan("value").isNotNull() & kept.isNull()).alias("was_nulled"))
    return weather.unionByName(indicators)


def csv_json_export(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Export the latest indicators as one CSV folder per dataset and a JSON summary; return the summary."""
    latest = I.latest_extraction(_indicators(spark, data_dir))
    store = store or TableStore.of(spark, data_dir)
    folder = store.run_folder("indicator_export")
    (latest.drop("extracted_at").write.partitionBy("dataset_name").option("header", "true").csv(f"{folder}/csv"))
    summary = latest.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count(I.no_nan("value")).alias("rows_with_value"),
        F.count_distinct("country_code").alias("countries"),
        F.min("time_period").alias("first_period"), F.max("time_period").alias("last_period"))
    summary.coalesce(1).write.json(f"{folder}/summary")
    return spark.read.schema(summary.schema).json(f"{folder}/summary")


# DuckDB formulations of the indicator jobs, over the staged tables as views.
CLEAN_LATEST_SQL = """
SELECT DISTINCT dataset_name, country_code, country_name, time_period,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       TRY_CAST(CASE WHEN regexp_matches(time_period, '\\d{4}-S') THEN regexp_extract(time_period, '(\\d{4})-S', 1)
                     ELSE regexp_extract(time_period, '^(\\d{4})', 1) END AS INTEGER) AS year
FROM (SELECT DISTINCT * FROM indicator_values
      WHERE extracted_at = (SELECT max(extracted_at) FROM indicator_values))
"""

SEMESTER_AVERAGE_SQL = f"""
WITH clean AS ({CLEAN_LATEST_SQL})
SELECT country_code, year, avg(value) AS electricity_price_avg FROM clean
WHERE dataset_name = 'electricity_prices' AND year IS NOT NULL GROUP BY 1, 2
"""

HEATING_CASE_SQL = """
CASE WHEN country_code IN ('PL','CZ','HU','DK','SE','FI','LT','LV','EE') THEN 'District Heating'
     WHEN country_code IN ('FR','BG','GR','PT','MT','CY') THEN 'Electricity'
     ELSE 'Natural Gas' END
"""

INDICATOR_PIVOT_SQL = f"""
WITH clean AS ({CLEAN_LATEST_SQL}),
years AS (SELECT DISTINCT year FROM clean WHERE year IS NOT NULL),
countries AS (SELECT country_code, max(country_name) AS country_name FROM clean GROUP BY 1),
cells AS (
  SELECT country_code, year,
    max(CASE WHEN dataset_name = 'population' THEN value END) AS population,
    max(CASE WHEN dataset_name = 'gdp_per_capita' THEN value END) AS gdp_per_capita,
    max(CASE WHEN dataset_name = 'energy_intensity' THEN value END) AS energy_intensity,
    max(CASE WHEN dataset_name = 'unemployment_rate' THEN value END) AS unemployment_rate,
    max(CASE WHEN dataset_name = 'poverty_by_degree_of_urbanization' THEN value END) AS poverty_by_degree_of_urbanization,
    max(CASE WHEN dataset_name = 'service_sector' THEN value END) AS service_sector_percentage,
    max(CASE WHEN dataset_name = 'industry_sector' THEN value END) AS industry_sector_percentage,
    max(CASE WHEN dataset_name = 'household_size' THEN value END) AS avg_household_size,
    max(CASE WHEN dataset_name = 'energy_poverty' THEN value END) AS energy_poverty_rate
  FROM clean GROUP BY 1, 2),
price AS (SELECT country_code, year, avg(value) AS electricity_price_avg FROM clean
          WHERE dataset_name = 'electricity_prices' GROUP BY 1, 2),
hp AS (SELECT country_code, max(time_period) AS mp FROM clean WHERE dataset_name = 'heating_systems' GROUP BY 1),
heat AS (SELECT c.country_code, {HEATING_CASE_SQL.replace('country_code', 'c.country_code')} AS primary_heating_type
         FROM clean c JOIN hp ON c.country_code = hp.country_code AND c.time_period = hp.mp
         WHERE c.dataset_name = 'heating_systems' GROUP BY c.country_code HAVING bool_or(c.value IS NOT NULL)),
wide AS (
  SELECT k.country_code, CAST(y.year AS INTEGER) AS year, coalesce(k.country_name, k.country_code) AS country_name,
         cells.population, cells.gdp_per_capita, price.electricity_price_avg, cells.energy_intensity,
         cells.unemployment_rate, cells.poverty_by_degree_of_urbanization, cells.service_sector_percentage,
         cells.industry_sector_percentage, cells.avg_household_size, cells.energy_poverty_rate,
         heat.primary_heating_type
  FROM countries k CROSS JOIN years y
  LEFT JOIN cells ON cells.country_code = k.country_code AND cells.year = y.year
  LEFT JOIN price ON price.country_code = k.country_code AND price.year = y.year
  LEFT JOIN heat ON heat.country_code = k.country_code)
SELECT *, CAST((population IS NOT NULL)::INT + (gdp_per_capita IS NOT NULL)::INT
   + (electricity_price_avg IS NOT NULL)::INT + (energy_intensity IS NOT NULL)::INT
   + (unemployment_rate IS NOT NULL)::INT + (poverty_by_degree_of_urbanization IS NOT NULL)::INT
   + (service_sector_percentage IS NOT NULL)::INT + (industry_sector_percentage IS NOT NULL)::INT
   + (avg_household_size IS NOT NULL)::INT + (energy_poverty_rate IS NOT NULL)::INT
   + (primary_heating_type IS NOT NULL)::INT AS INTEGER) AS data_quality_score
FROM wide
"""


def _default_case(column: str, mapping: dict, default) -> str:
    arms = " ".join(f"WHEN country_code = '{k}' THEN {v!r}" for k, v in mapping.items())
    return f"coalesce({column}, CASE {arms} ELSE {default!r} END)"


COUNTRY_DEFAULT_IMPUTE_SQL = f"""
WITH wide AS ({INDICATOR_PIVOT_SQL})
SELECT country_code, year,
  CAST({_default_case('poverty_by_degree_of_urbanization', *I.COUNTRY_DEFAULTS['poverty_by_degree_of_urbanization'])} AS DOUBLE) AS poverty_by_degree_of_urbanization,
  CAST({_default_case('service_sector_percentage', *I.COUNTRY_DEFAULTS['service_sector_percentage'])} AS DOUBLE) AS service_sector_percentage,
  CAST({_default_case('industry_sector_percentage', *I.COUNTRY_DEFAULTS['industry_sector_percentage'])} AS DOUBLE) AS industry_sector_percentage,
  CAST({_default_case('avg_household_size', *I.COUNTRY_DEFAULTS['avg_household_size'])} AS DOUBLE) AS avg_household_size,
  {_default_case('primary_heating_type', *I.HEATING_IMPUTE)} AS primary_heating_type
FROM wide
"""

ENERGY_POVERTY_CASE_SQL = """
CASE WHEN gdp_per_capita IS NULL THEN NULL WHEN gdp_per_capita > 40000 THEN 3.0 WHEN gdp_per_capita > 25000 THEN 8.0
     WHEN gdp_per_capita > 15000 THEN 15.0 ELSE 25.0 END
"""

ENERGY_POVERTY_IMPUTE_SQL = f"""
WITH wide AS ({INDICATOR_PIVOT_SQL})
SELECT country_code, year, gdp_per_capita,
       CAST(coalesce(energy_poverty_rate, {ENERGY_POVERTY_CASE_SQL}) AS DOUBLE) AS energy_poverty_rate,
       (energy_poverty_rate IS NULL AND gdp_per_capita IS NOT NULL) AS imputed
FROM wide
"""

PROFILE_CLASS_CASE_SQL = """
CASE WHEN coalesce(gdp_per_capita, 0) > 40000 AND coalesce(unemployment_rate, 0) < 5 THEN 'High Income - Low Unemployment'
     WHEN coalesce(gdp_per_capita, 0) > 40000 THEN 'High Income - Moderate Unemployment'
     WHEN coalesce(gdp_per_capita, 0) > 25000 AND coalesce(unemployment_rate, 0) < 8 THEN 'Middle Income - Low Unemployment'
     WHEN coalesce(gdp_per_capita, 0) > 25000 THEN 'Middle Income - High Unemployment'
     ELSE 'Lower Middle Income' END
"""

INCOME_PROFILE_CLASS_SQL = f"""
WITH wide AS ({INDICATOR_PIVOT_SQL})
SELECT country_code, year, {PROFILE_CLASS_CASE_SQL} AS profile_class FROM wide
"""

LATEST_PER_KEY_SQL = f"""
WITH wide AS ({INDICATOR_PIVOT_SQL})
SELECT country_code, year, population, gdp_per_capita, energy_intensity, electricity_price_avg FROM wide
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY (data_quality_score > 0) DESC, year DESC) = 1
"""

DATASET_COVERAGE_SQL = """
WITH latest AS (SELECT * FROM indicator_values WHERE extracted_at = (SELECT max(extracted_at) FROM indicator_values)),
per AS (SELECT dataset_name, count(*) AS rows,
               count(CASE WHEN NOT isnan(value) THEN value END) AS non_null_rows FROM latest GROUP BY 1),
st AS (SELECT *, round(non_null_rows * 100.0 / rows, 2) AS coverage_pct FROM per)
SELECT dataset_name, rows, non_null_rows, coverage_pct,
       CASE WHEN rows = 0 THEN 'EMPTY' WHEN coverage_pct >= 50 THEN 'GOOD' WHEN coverage_pct > 0 THEN 'POOR'
            ELSE 'NO_DATA' END AS status FROM st
UNION ALL
SELECT 'TOTAL', sum(rows), sum(non_null_rows), round(sum(non_null_rows) * 100.0 / sum(rows), 2),
       CASE WHEN avg((coverage_pct >= 50)::INT) * 100 >= 80 THEN 'EXCELLENT'
            WHEN avg((coverage_pct >= 50)::INT) * 100 >= 60 THEN 'GOOD'
            WHEN avg((coverage_pct >= 50)::INT) * 100 >= 40 THEN 'FAIR' ELSE 'POOR' END
FROM st
"""

QUALITY_SUMMARY_SQL = f"""
WITH wide AS ({INDICATOR_PIVOT_SQL}),
t AS (SELECT count(*) AS profiles, count(DISTINCT country_code) AS countries, count(DISTINCT year) AS years,
             round(avg(data_quality_score), 1) AS mean_score,
             count(CASE WHEN data_quality_score >= 10 THEN 1 END) AS complete_profiles FROM wide)
SELECT data_quality_score, count(*) AS score_count, any_value(t.profiles) AS profiles,
       any_value(t.countries) AS countries, any_value(t.years) AS years, any_value(t.mean_score) AS mean_score,
       any_value(t.complete_profiles) AS complete_profiles
FROM wide, t GROUP BY data_quality_score
"""

BEST_PROFILE_SQL = f"""
WITH wide AS ({INDICATOR_PIVOT_SQL})
SELECT country_code, year, data_quality_score FROM wide
ORDER BY data_quality_score DESC, country_code ASC, year DESC LIMIT 1
"""

VALIDITY_INTERVALS_SQL = f"""
WITH wide AS ({INDICATOR_PIVOT_SQL}),
v AS (SELECT country_code, year, lead(year) OVER (PARTITION BY country_code ORDER BY year) AS nxt
      FROM wide WHERE data_quality_score > 0)
SELECT country_code, year, make_date(year + 1, 1, 1) AS valid_from,
       CASE WHEN nxt IS NULL THEN DATE '9999-12-31' ELSE make_date(nxt, 12, 31) END AS valid_to,
       CASE WHEN nxt IS NULL THEN 'Yes' ELSE 'No' END AS is_current
FROM v
"""

INDICATOR_SCAFFOLD_SQL = f"""
WITH clean AS ({CLEAN_LATEST_SQL}),
ds AS (SELECT DISTINCT dataset_name FROM indicator_values),
cc AS (SELECT DISTINCT country_code FROM indicator_values),
yy AS (SELECT range AS year FROM range(2020, (SELECT max(TRY_CAST(left(time_period, 4) AS INTEGER)) FROM indicator_values) + 1)),
periods AS (SELECT dataset_name, CAST(year AS VARCHAR) AS time_period FROM ds, yy WHERE dataset_name <> 'electricity_prices'
            UNION ALL
            SELECT dataset_name, CAST(year AS VARCHAR) || s FROM ds, yy, (VALUES ('-S1'), ('-S2')) v(s)
            WHERE dataset_name = 'electricity_prices'),
vals AS (SELECT dataset_name, country_code, time_period, max(value) AS value FROM clean GROUP BY 1, 2, 3)
SELECT p.dataset_name, c.country_code, p.time_period, v.value, (v.dataset_name IS NULL) AS is_scaffold
FROM periods p CROSS JOIN cc c
LEFT JOIN vals v ON v.dataset_name = p.dataset_name AND v.country_code = c.country_code AND v.time_period = p.time_period
"""

CSV_JSON_EXPORT_SQL = """
SELECT dataset_name, count(*) AS rows, count(CASE WHEN NOT isnan(value) THEN value END) AS rows_with_value,
       count(DISTINCT country_code) AS countries, min(time_period) AS first_period, max(time_period) AS last_period
FROM indicator_values WHERE extracted_at = (SELECT max(extracted_at) FROM indicator_values) GROUP BY 1
"""

IMPLAUSIBLE_TO_NULL_SQL = """
SELECT 'weather' AS source, subzone_code AS item, timestamp AS at, CAST(NULL AS VARCHAR) AS period,
       CAST(CASE WHEN temperature_avg BETWEEN -80 AND 80 THEN temperature_avg END AS DOUBLE) AS value,
       (temperature_avg IS NOT NULL AND NOT temperature_avg BETWEEN -80 AND 80) AS was_nulled
FROM weather_hourly
UNION ALL
SELECT 'indicator', dataset_name, CAST(NULL AS TIMESTAMP), time_period,
       CASE WHEN isnan(value) THEN NULL WHEN dataset_name = 'household_size' AND value > 10 THEN NULL ELSE value END,
       coalesce(NOT isnan(value) AND dataset_name = 'household_size' AND value > 10, false)
FROM indicator_values
"""

SQL = {
    "semester_average": SEMESTER_AVERAGE_SQL,
    "indicator_pivot": INDICATOR_PIVOT_SQL,
    "country_default_impute": COUNTRY_DEFAULT_IMPUTE_SQL,
    "energy_poverty_impute": ENERGY_POVERTY_IMPUTE_SQL,
    "income_profile_class": INCOME_PROFILE_CLASS_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "dataset_coverage": DATASET_COVERAGE_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
    "best_profile": BEST_PROFILE_SQL,
    "validity_intervals": VALIDITY_INTERVALS_SQL,
    "indicator_scaffold": INDICATOR_SCAFFOLD_SQL,
    "csv_json_export": CSV_JSON_EXPORT_SQL,
    "implausible_to_null": IMPLAUSIBLE_TO_NULL_SQL,
}
