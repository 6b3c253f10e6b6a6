"""Warehouse dimensions: calendar, time of day, zones, weather zones, profiles and code tables.

Dimensions are small and bounded (days, zones x years, code lists), so they
are the one place a global ordering (``row_number`` over the whole frame) is
used to hand out dense surrogate keys. Facts never get global row numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstack.functions import time as T
from voltstack.operators import indicators as I
from voltstack.operators.sizing import bounded_broadcast

# Countries whose public holidays mark the calendar, in order of precedence.
HOLIDAY_COUNTRIES = ("PL", "DE", "FR")
OPEN_END = "9999-12-31"
UNKNOWN_DATE = "1900-01-01"


def season(month: Column, autumn: str = "Autumn") -> Column:
    return (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer").otherwise(autumn))


def yes_no(cond: Column) -> Column:
    return F.when(cond, "Yes").otherwise("No")


def holiday_by_day(holidays: DataFrame, countries=HOLIDAY_COUNTRIES) -> DataFrame:
    """One holiday per (month, day): first country in precedence order, then the smallest name."""
    rank = None
    for i, code in enumerate(countries):
        rank = F.when(F.col("country_code") == code, i) if rank is None else rank.when(F.col("country_code") == code, i)
    return (holidays.filter(F.col("country_code").isin(*countries))
            .groupBy("month", "day")
            .agg(F.min(F.struct(rank.alias("r"), "holiday_name", "holiday_type")).alias("h"))
            .select("month", "day", F.col("h.holiday_name").alias("holiday_name"),
                    F.col("h.holiday_type").alias("holiday_type")))


def dim_date(spark: SparkSession, start: Column, end: Column, holidays: DataFrame) -> DataFrame:
    """Inclusive calendar from ``start`` to ``end`` (date columns, e.g. scalar subqueries)."""
    days = (spark.range(1).select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("full_date")))
    hol = bounded_broadcast(holiday_by_day(holidays), "public_holidays")
    d = F.col("full_date")
    base = days.select("full_date", F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"))
    joined = base.join(hol, (base.month == hol.month) & (base.day_of_month == hol.day), "left").drop(hol.month)
    weekend = F.dayofweek(d).isin(1, 7)
    holiday = F.col("holiday_name").isNotNull()
    return joined.select(
        (F.datediff(d, start) + 1).cast("int").alias("date_id"), "full_date",
        F.date_format(d, "EEEE").alias("day_of_week"), F.col("day_of_month").cast("int"),
        F.col("month").cast("int"), F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"), F.year(d).cast("int").alias("year"),
        season(F.col("month")).alias("season"), yes_no(weekend).alias("is_weekend"),
        yes_no(holiday).alias("is_holiday"), F.coalesce("holiday_name", F.lit("")).alias("holiday_name"),
        F.coalesce("holiday_type", F.lit("")).alias("holiday_type"),
        yes_no(~weekend & ~holiday).alias("is_school_day"))


def dim_time(spark: SparkSession, step_minutes: int = 60) -> DataFrame:
    """Times of day every ``step_minutes``: period of day and peak flag."""
    slots = spark.range(0, 24 * 60, step_minutes).select(F.col("id").cast("int").alias("m"))
    h = (F.col("m") / 60).cast("int")
    period = (F.when(h.between(6, 11), "Morning").when(h.between(12, 17), "Afternoon")
              .when(h.between(18, 21), "Evening").otherwise("Night"))
    peak = h.between(7, 9) | h.between(17, 20)
    return slots.select((F.col("m") / step_minutes + 1).cast("int").alias("time_id"), h.alias("hour"),
                        (F.col("m") % 60).cast("int").alias("minute"), period.alias("day_period"),
                        yes_no(peak).alias("is_peak_hour"))


def numbered(df: DataFrame, id_col: str, *order: Column | str) -> DataFrame:
    """Dense 1-based keys in ``order``, for short code tables: all rows are ordered in one task."""
    return df.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered_by_code(df: DataFrame, id_col: str, code: str, *then: Column | str) -> DataFrame:
    """Dense 1-based keys by ``code``, then ``then``.

    Rows are ordered within groups of codes that begin alike. Only the sizes of
    the groups are ordered as a whole, to tell where each group's keys start.
    """
    group = F.coalesce(F.left(F.col(code), F.lit(8)), F.lit(""))
    rows = df.withColumn("_group", group)
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")).select("_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(code, *then))
    return rows.join(starts, "_group").withColumn(id_col, (place + F.col("_start")).cast("int")).drop("_group", "_start")


def dim_generation_type(production_types: DataFrame) -> DataFrame:
    """Production code table numbered 1..n by psr_code."""
    return numbered(production_types, "generation_type_id", "psr_code").select(
        "generation_type_id", F.col("psr_code").alias("entso_code"), "generation_category", "generation_type",
        "is_intermittent", "fuel_source")


def dim_weather_condition(conditions: DataFrame) -> DataFrame:
    """Condition code table numbered 1..n by condition_type."""
    return numbered(conditions, "weather_condition_id", "condition_type").select(
        "weather_condition_id", "condition_type", "condition_severity", "is_extreme_weather", "extreme_weather_type")


def canonical_text(*cols: str) -> Column:
    """Text of the values in a fixed order with an explicit NULL marker, for hashing."""
    return F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])


ZONE_TRACKED = ("bidding_zone_name", "primary_country", "population", "gdp_per_capita", "energy_intensity",
                "electricity_price_avg")


def zone_row_hash(df: DataFrame) -> DataFrame:
    """Business key code_year and an MD5 change hash over the tracked zone columns."""
    return (df.withColumn("business_key", F.concat(F.col("bidding_zone_code"), F.lit("_"),
                                                   F.coalesce(F.col("year").cast("string"), F.lit(""))))
            .withColumn("row_hash", F.md5(canonical_text(*ZONE_TRACKED))))


def zone_versions(wide: DataFrame) -> DataFrame:
    """Country version years (score > 0) with their validity intervals and zone measures."""
    versions = wide.filter(F.col("data_quality_score") > 0).select(
        "country_code", "year", "population", "gdp_per_capita", "energy_intensity", "electricity_price_avg")
    return I.validity_intervals(versions)


def dim_bidding_zone(registry: DataFrame, wide: DataFrame) -> DataFrame:
    """Each registry zone by each version year of its country; a zone without versions gets one open row."""
    versions = zone_versions(wide)
    zones = registry.select(F.col("zone_code").alias("bidding_zone_code"), F.col("zone_name").alias("bidding_zone_name"),
                            F.col("country").alias("primary_country"), "timezone")
    joined = zones.join(versions, zones.primary_country == versions.country_code, "left").drop("country_code")
    matched = F.col("valid_from").isNotNull()
    out = joined.select(
        "bidding_zone_code", "bidding_zone_name", "primary_country", "timezone", F.col("year").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
          for c in ("population", "gdp_per_capita", "energy_intensity", "electricity_price_avg")],
        F.when(matched, F.col("valid_from")).otherwise(F.lit("2020-01-01").cast("date")).alias("valid_from"),
        F.when(matched, F.col("valid_to")).otherwise(F.lit(OPEN_END).cast("date")).alias("valid_to"),
        F.when(matched, F.col("is_current")).otherwise(F.lit("Yes")).alias("is_current"))
    out = numbered_by_code(out, "bidding_zone_id", "bidding_zone_code", F.col("year").asc_nulls_first())
    out = zone_row_hash(out)
    return out.select("bidding_zone_id", "bidding_zone_code", "bidding_zone_name", "primary_country", "timezone",
                      "year", "population", "gdp_per_capita", "energy_intensity", "electricity_price_avg",
                      "valid_from", "valid_to", "is_current", "business_key", "row_hash")


def dim_weather_zone(registry: DataFrame) -> DataFrame:
    """One weather zone per bidding zone, linked by zone code; Unknown and 0 defaults."""
    out = numbered_by_code(registry, "weather_zone_id", "zone_code")
    return out.select(
        "weather_zone_id", F.col("zone_name").alias("weather_zone_name"), F.col("zone_code").alias("bidding_zone_code"),
        F.coalesce("climate_zone", F.lit("Unknown")).alias("climate_zone"),
        F.coalesce(F.col("elevation_avg"), F.lit(0)).cast("decimal(8,2)").alias("elevation_avg"),
        F.coalesce("coastal_proximity", F.lit("Unknown")).alias("coastal_proximity"),
        F.coalesce("urbanization_level", F.lit("Unknown")).alias("urbanization_level"))


# Consumption split of every profile, in percent: residential, commercial, industrial.
CONSUMPTION_SPLIT = (30, 25, 45)
PROFILE_MEASURES = ("avg_income_level", "unemployment_rate", "urbanization_rate", "energy_poverty_rate")


def dim_socioeconomic_profile(registry: DataFrame, wide_imputed: DataFrame) -> DataFrame:
    """Versioned country-year profiles for countries with a zone; a Standard open row otherwise."""
    countries = registry.groupBy(F.col("country").alias("country_code")).agg(
        F.min("zone_code").alias("bidding_zone_code"))
    versions = wide_imputed.filter(F.col("data_quality_score") > 0).select(
        "country_code", "year", F.col("gdp_per_capita").alias("avg_income_level"), "unemployment_rate",
        F.col("poverty_by_degree_of_urbanization").alias("urbanization_rate"), "energy_poverty_rate",
        "primary_heating_type", "population", F.col("profile_class").alias("profile_name"))
    versions = I.validity_intervals(versions)
    joined = countries.join(versions, "country_code", "left")
    matched = F.col("valid_from").isNotNull()
    res, com, ind = CONSUMPTION_SPLIT
    out = joined.select(
        "country_code", F.col("year").cast("int"), F.coalesce("profile_name", F.lit("Standard")).alias("profile_name"), "bidding_zone_code",
        F.coalesce(F.round("avg_income_level", 2), F.lit(0)).try_cast("decimal(12,2)").alias("avg_income_level"),
        *[F.coalesce(F.round(c, 2), F.lit(0)).try_cast("decimal(5,2)").alias(c) for c in PROFILE_MEASURES[1:]],
        F.coalesce("primary_heating_type", F.lit("Natural Gas")).alias("primary_heating_type"),
        F.lit(res).cast("decimal(5,2)").alias("residential_percentage"),
        F.lit(com).cast("decimal(5,2)").alias("commercial_percentage"),
        F.lit(ind).cast("decimal(5,2)").alias("industrial_percentage"),
        F.coalesce(F.round("population", 0), F.lit(0)).try_cast("bigint").alias("population"),
        F.when(matched, F.col("valid_from")).otherwise(F.lit("2020-01-01").cast("date")).alias("valid_from"),
        F.when(matched, F.col("valid_to")).otherwise(F.lit(OPEN_END).cast("date")).alias("valid_to"),
        F.when(matched, F.col("is_current")).otherwise(F.lit("Yes")).alias("is_current"))
    out = numbered_by_code(out, "profile_id", "country_code", F.col("year").asc_nulls_first())
    return out.select("profile_id", "country_code", "year", "profile_name", "bidding_zone_code", "avg_income_level",
                      "unemployment_rate", "urbanization_rate", "energy_poverty_rate", "primary_heating_type",
                      "residential_percentage", "commercial_percentage", "industrial_percentage", "population",
                      "valid_from", "valid_to", "is_current")


def unknown_row(df: DataFrame, id_col: str) -> DataFrame:
    """The key-0 member of a dimension: text 'Unknown', flags 'No', numbers 0, dates 1900-01-01."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if f.name == id_col:
            v = F.lit(0)
        elif t == "string":
            v = F.lit("No") if f.name.startswith("is_") else F.lit("Unknown")
        elif t == "date":
            v = F.lit(UNKNOWN_DATE).cast("date")
        elif t.startswith("timestamp"):
            v = F.lit(UNKNOWN_DATE + " 00:00:00").cast(t)
        elif t == "boolean":
            v = F.lit(False)
        else:
            v = F.lit(0)
        cols.append(v.cast(f.dataType).alias(f.name))
    return df.sparkSession.range(1).select(*cols)


def with_unknown_member(df: DataFrame, id_col: str) -> DataFrame:
    """Add the key-0 row unless the dimension already has one; running twice changes nothing."""
    unknown = unknown_row(df, id_col).join(df.select(id_col).filter(F.col(id_col) == 0), id_col, "left_anti")
    return df.unionByName(unknown)


def assign_new_keys(existing: DataFrame, candidates: DataFrame, natural_key: list[str], id_col: str) -> DataFrame:
    """Members of ``candidates`` absent from ``existing``, keyed after the existing maximum.

    New keys are dense, follow the natural-key order and never change an
    existing key.
    """
    start = existing.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    new = candidates.select(*natural_key).distinct().join(existing.select(*natural_key), natural_key, "left_anti")
    return numbered_by_code(new, id_col, *natural_key).withColumn(id_col, (F.col(id_col) + start).cast("int"))


def observed_calendar(timestamps: DataFrame) -> DataFrame:
    """Calendar rows for observed timestamps, with Monday = 0, 'Fall' and hourly periods."""
    t = F.col("timestamp")
    h = F.hour(t)
    period = (F.when(h < 6, "Night").when(h < 12, "Morning").when(h < 18, "Afternoon").otherwise("Evening"))
    return timestamps.select(
        "timestamp", T.date_key(t).alias("date_key"), T.time_key(t).alias("time_key"), h.cast("int").alias("hour"),
        ((F.dayofweek(t) + 5) % 7).cast("int").alias("day_of_week"), F.month(t).cast("int").alias("month"),
        season(F.month(t), "Fall").alias("season"), period.alias("day_period"),
        (h.between(7, 9) | h.between(16, 18)).alias("is_peak"))
