"""Jobs over landed payloads: decoders, fallback, staging loads and their summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstack.functions import time as T
from voltstack.functions import weather as W
from voltstack.session import apply_job_conf
from voltstack.sources import payloads as P
from voltstack.sources.store import TableStore
from voltstack.sources.tables import Staging


def _staging(spark: SparkSession, data_dir: str) -> Staging:
    apply_job_conf(spark)
    return Staging(spark, data_dir)


def landed(st: Staging) -> DataFrame:
    """Landed payloads spread over tasks by payload_id.

    Payload files hold few, large rows, so a scan gives few splits; decoding
    (XML and JSON parsing) dominates the cost, so the rows are spread before
    it runs.
    """
    return P.spread_payloads(st.landed_payloads)


def _parsed_grid(st: Staging) -> DataFrame:
    return P.parse_grid(landed(st))


# ------------------------------------------------------------------ decoders
def grid_xml_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Point of every Period, one hour per position whatever the resolution."""
    return P.grid_xml_points(_parsed_grid(_staging(spark, data_dir)))


def grid_xml_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points stepped by their Period's resolution; the last point for a timestamp wins."""
    df = P.grid_xml_resolution(_parsed_grid(_staging(spark, data_dir)))
    return df.select("payload_id", "zone_code", "generation_type", "timestamp", "resolution_minutes", "quantity")


def grid_xml_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid payloads yielding no points: acknowledgements, documents without series, malformed XML."""
    return P.grid_xml_rejects(_parsed_grid(_staging(spark, data_dir)))


def grid_series_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded points labelled actual load, forecast or generation, with zone name and country."""
    st = _staging(spark, data_dir)
    return P.grid_series_tag(_parsed_grid(st), st.zone_registry)


def weather_hourly_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel hourly arrays zipped into rows, under current or older field names."""
    rows = P.weather_rows(P.parse_weather(landed(_staging(spark, data_dir))))
    return rows.select("payload_id", "idx", "local_time", "temperature", "humidity", "precipitation",
                       "wind_speed", "wind_direction", "cloud_cover", "pressure_msl", "shortwave_radiation")


def climate_daily_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily max, min and mean temperature arrays zipped into city-day rows."""
    rows = P.climate_rows(P.parse_climate(landed(_staging(spark, data_dir))))
    return rows.select("payload_id", "date", "temperature_max", "temperature_min", "temperature_mean")


def jsonstat_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-stat cubes with integer flat keys decoded into (geo, time, value) cells."""
    return P.jsonstat_decode(P.parse_cubes(landed(_staging(spark, data_dir))))


def jsonstat_keyed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-stat cubes with colon-joined keys decoded by category membership."""
    df = P.jsonstat_keyed_decode(P.parse_cubes(landed(_staging(spark, data_dir))))
    return df.select("payload_id", "geo", "time_period", "value")


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request key, the preferred landed payload that actually holds data."""
    return P.source_fallback(P.usable_payloads(landed(_staging(spark, data_dir))))


def payload_decode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: payloads, duplicates, rejected, superseded by a preferred fallback, decoded.

    Duplicates are counted as payloads minus distinct (request_key, payload
    digest) pairs, an aggregate whose partial step merges copies before the
    shuffle, so a large group of identical payloads never meets in one task.
    """
    payloads = landed(_staging(spark, data_dir))
    digest = F.sha2(F.col("payload"), 256)
    totals = payloads.groupBy("source").agg(
        F.count(F.lit(1)).alias("payloads"),
        (F.count(F.lit(1)) - F.count_distinct(F.col("request_key"), digest)).alias("duplicates"))
    parsed = {"grid": P.parse_grid(payloads).persist(), "weather": P.parse_weather(payloads),
              "climate": P.parse_climate(payloads), "statistics": P.parse_cubes(payloads)}
    rejected = (P.grid_xml_rejects(parsed["grid"]).select(F.lit("grid").alias("source"))
                .unionByName(parsed["weather"].filter(F.col("status").isin("ragged", "unparseable"))
                             .select(F.lit("weather").alias("source")))
                .unionByName(parsed["climate"].filter(~F.col("has_daily")).select(F.lit("climate").alias("source")))
                .unionByName(parsed["statistics"].filter(~F.col("has_values"))
                             .select(F.lit("statistics").alias("source")))
                .groupBy("source").agg(F.count(F.lit(1)).alias("rejected")))
    usable = P.usable_payloads(parsed=parsed)
    chosen = P.source_fallback(usable).select("payload_id")
    superseded = (usable.join(chosen, "payload_id", "left_anti")
                  .groupBy("source").agg(F.count(F.lit(1)).alias("superseded")))
    out = totals.join(rejected, "source", "left").join(superseded, "source", "left")
    return out.select("source", "payloads", F.col("duplicates").cast("long").alias("duplicates"),
                      F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
                      F.coalesce("superseded", F.lit(0)).cast("long").alias("superseded"),
                      (F.col("payloads") - F.coalesce("rejected", F.lit(0))).cast("long").alias("decoded"))


# -------------------------------------------------------------- staging loads
def grid_staging(st: Staging) -> tuple[DataFrame, DataFrame]:
    """(staged series rows, quarantined payloads) decoded from landed grid payloads."""
    parsed = _parsed_grid(st)
    return P.grid_staged_rows(parsed, st.zone_registry), P.grid_xml_rejects(parsed)


def grid_staging_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Decode all grid payloads into the staged series table, quarantining rejected payloads.

    Replaces the staged table and the quarantine, writes the rows per data
    type report, and returns the staged rows as written.
    """
    st = _staging(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    parsed = _parsed_grid(st).persist()
    staged = store.replace(P.grid_staged_rows(parsed, st.zone_registry), "staging_grid_series")
    store.replace(P.grid_xml_rejects(parsed), "staging_grid_quarantine")
    parsed.unpersist()
    store.replace(staged.groupBy("data_type").agg(F.count(F.lit(1)).alias("rows")), "staging_grid_report")
    return staged


def _round_5_2(c: str):
    """A value rounded half up to 2 places as decimal(5,2), NULL when it does not fit."""
    return F.round(F.col(c), 2).try_cast("decimal(5,2)")


def subzone_of(request_key) -> "F.Column":
    """The city code: third '/'-separated part of a request key."""
    return F.get(F.split(request_key, "/"), 2)


def weather_staged_rows(parsed: DataFrame) -> DataFrame:
    """Staged city-hour weather from usable weather payloads (see weather_staging_load)."""
    rows = P.weather_rows(parsed)
    sub = subzone_of(F.col("request_key"))
    first_utc = T.local_to_utc(F.col("local_time"), F.col("timezone"))
    occurrence = F.row_number().over(Window.partitionBy("payload_id", "local_time").orderBy("idx"))
    repeated = F.coalesce(T.is_repeated_local_hour(F.col("local_time"), F.col("timezone")), F.lit(False))
    d52 = _round_5_2
    base = rows.select(
        "payload_id", sub.alias("subzone_code"), F.substring(sub, 1, 2).alias("country_code"),
        F.col("local_time").alias("timestamp"),
        F.when(repeated & (occurrence > 1), first_utc + F.expr("INTERVAL 1 HOUR")).otherwise(first_utc)
        .alias("timestamp_utc"),
        d52("temperature").alias("temperature_avg"), d52("humidity").alias("humidity"),
        d52("precipitation").alias("precipitation"), d52("wind_speed").alias("wind_speed"),
        F.col("wind_direction"), d52("cloud_cover").alias("cloud_cover"),
        F.round(F.coalesce(F.col("pressure_msl"), F.lit(W.STANDARD_PRESSURE)), 2).try_cast("decimal(7,2)")
        .alias("air_pressure"),
        F.when(F.col("has_radiation"), F.round("shortwave_radiation", 2))
        .otherwise(F.round(W.solar_proxy(F.round("cloud_cover", 2)), 2)).try_cast("decimal(7,2)")
        .alias("solar_radiation"))
    best = F.max(F.struct("payload_id", *[c for c in base.columns if c not in ("payload_id", "subzone_code",
                                                                                 "timestamp_utc")])).alias("b")
    kept = (base.filter(F.col("timestamp").isNotNull())
            .groupBy("subzone_code", "timestamp_utc").agg(best).select("subzone_code", "timestamp_utc", "b.*"))
    day = Window.partitionBy("subzone_code", F.to_date("timestamp"))
    return kept.select(
        "subzone_code", "timestamp_utc", "timestamp", "country_code", "temperature_avg",
        F.min("temperature_avg").over(day).alias("temperature_min"),
        F.max("temperature_avg").over(day).alias("temperature_max"),
        "humidity", "precipitation", "wind_speed", "wind_direction", "cloud_cover", "air_pressure",
        "solar_radiation", W.weather_condition().alias("weather_condition"), "payload_id")


def weather_staging_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Decode landed hourly weather into staged city-hour rows; quarantine ragged or unparseable payloads.

    Payloads without a time zone are quarantined too, as their hours have no place in UTC.
    """
    st = _staging(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    parsed = P.parse_weather(landed(st))
    unplaced = (F.col("status") == "ok") & (F.trim(F.coalesce("timezone", F.lit(""))) == "")
    parsed = parsed.withColumn("status", F.when(unplaced, "no time zone").otherwise(F.col("status")))
    staged = store.replace(weather_staged_rows(parsed), "staging_weather")
    store.replace(parsed.filter(F.col("status").isin("ragged", "unparseable", "no time zone"))
                  .select("payload_id", "request_key", F.col("status").alias("reason")),
                  "staging_weather_quarantine")
    return staged


def climate_staged_rows(parsed: DataFrame) -> DataFrame:
    usable = parsed.filter("has_daily").select("payload_id", "request_key", F.lit("climate").alias("source"),
                                               "priority")
    chosen = P.source_fallback(usable).select("payload_id")
    rows = P.climate_rows(parsed.join(chosen, "payload_id", "left_semi"))
    sub = subzone_of(F.col("request_key"))
    d52 = _round_5_2
    base = rows.filter(F.col("date").isNotNull()).select(
        "payload_id", sub.alias("subzone_code"), "date", F.substring(sub, 1, 2).alias("country_code"),
        d52("temperature_max").alias("temperature_max"), d52("temperature_min").alias("temperature_min"),
        d52("temperature_mean").alias("temperature_mean"))
    best = F.max(F.struct("payload_id", "country_code", "temperature_max", "temperature_min",
                          "temperature_mean")).alias("b")
    kept = base.groupBy("subzone_code", "date").agg(best).select("subzone_code", "date", "b.*")
    return kept.select("subzone_code", "date", "country_code", "temperature_max", "temperature_min",
                       "temperature_mean", W.heating_degree_days().alias("heating_degree_days"),
                       W.cooling_degree_days().alias("cooling_degree_days"), "payload_id")


def climate_staging_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Decode daily climate into staged city-day rows, falling back when the preferred payload lacks daily data."""
    st = _staging(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    parsed = P.parse_climate(landed(st))
    staged = store.replace(climate_staged_rows(parsed), "staging_climate")
    missing = (parsed.groupBy("request_key").agg(F.max(F.col("has_daily").cast("int")).alias("ok"))
               .filter(F.col("ok") == 0).select("request_key"))
    store.replace(missing, "staging_climate_missing")
    return staged


def statistics_staged_rows(payloads: DataFrame) -> DataFrame:
    cubes = P.parse_cubes(payloads)
    usable = cubes.filter("has_values").select("payload_id", "request_key", F.lit("statistics").alias("source"),
                                               "priority")
    chosen = cubes.join(P.source_fallback(usable).select("payload_id"), "payload_id", "left_semi")
    numeric = P.jsonstat_decode(chosen).select("payload_id", "geo", "time_period", "geo_label", "value")
    keyed = P.jsonstat_keyed_decode(chosen).select(
        "payload_id", "geo", "time_period",
        F.coalesce(F.try_element_at("geo_labels", F.col("geo")), F.col("geo")).alias("geo_label"), "value")
    cells = numeric.unionByName(keyed).filter(F.col("value").isNotNull())
    names = chosen.select("payload_id", F.regexp_extract("request_key", r"^statistics/(.*)$", 1).alias("dataset_name"))
    return (cells.join(names, "payload_id")
            .select("dataset_name", F.col("geo").alias("country_code"), "time_period",
                    F.col("geo_label").alias("country_name"), "value", "payload_id"))


def statistics_staging_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Decode statistics cubes into the long indicator table, with fallback, CSV export and JSON summary."""
    st = _staging(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    payloads = landed(st)
    staged = store.replace(statistics_staged_rows(payloads), "staging_indicators")
    export = store.run_folder("indicator_export")
    staged.drop("payload_id").write.partitionBy("dataset_name").option("header", "true").csv(f"{export}/csv")
    (staged.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("rows"))
     .coalesce(1).write.json(f"{export}/summary"))
    cubes = P.parse_cubes(payloads)
    missing = (cubes.groupBy("request_key").agg(F.max(F.col("has_values").cast("int")).alias("ok"))
               .filter(F.col("ok") == 0)
               .select(F.regexp_extract("request_key", r"^statistics/(.*)$", 1).alias("dataset_name")))
    store.replace(missing, "staging_indicators_missing")
    return staged


# DuckDB formulation of the hourly weather decode, over the landed payloads as a view.
_HOURLY = ("temperature_2m", "relativehumidity_2m", "relative_humidity_2m", "precipitation", "windspeed_10m",
           "wind_speed_10m", "winddirection_10m", "wind_direction_10m", "cloudcover", "cloud_cover", "pressure_msl",
           "shortwave_radiation")
WEATHER_HOURLY_DECODE_SQL = f"""
WITH p AS (SELECT payload_id, CAST(payload AS JSON) AS j FROM landed_payloads
           WHERE source = 'weather' AND json_valid(payload)),
a AS (SELECT payload_id, CAST(j -> '$.hourly.time' AS VARCHAR[]) AS t,
             {", ".join(f"CAST(j -> '$.hourly.{n}' AS DOUBLE[]) AS {n}" for n in _HOURLY)}
      FROM p),
ok AS (SELECT * FROM a WHERE t IS NOT NULL AND len(t) > 0
       AND {" AND ".join(f"({n} IS NULL OR len({n}) = len(t))" for n in _HOURLY)})
SELECT payload_id, CAST(i - 1 AS INTEGER) AS idx,
       try_strptime(t[i], '%Y-%m-%dT%H:%M') AS local_time,
       temperature_2m[i] AS temperature,
       coalesce(relativehumidity_2m, relative_humidity_2m)[i] AS humidity,
       precipitation[i] AS precipitation,
       coalesce(windspeed_10m, wind_speed_10m)[i] AS wind_speed,
       CAST(round(coalesce(winddirection_10m, wind_direction_10m)[i]) AS INTEGER) AS wind_direction,
       coalesce(cloudcover, cloud_cover)[i] AS cloud_cover,
       pressure_msl[i] AS pressure_msl, shortwave_radiation[i] AS shortwave_radiation
FROM ok, range(1, len(t) + 1) AS r(i)
"""

CLIMATE_DAILY_DECODE_SQL = """
WITH p AS (SELECT payload_id, CAST(payload AS JSON) AS j FROM landed_payloads
           WHERE source = 'climate' AND json_valid(payload)),
a AS (SELECT payload_id, CAST(j -> '$.daily.time' AS VARCHAR[]) AS t,
             CAST(j -> '$.daily.temperature_2m_max' AS DOUBLE[]) AS mx,
             CAST(j -> '$.daily.temperature_2m_min' AS DOUBLE[]) AS mn,
             CAST(j -> '$.daily.temperature_2m_mean' AS DOUBLE[]) AS me
      FROM p)
SELECT payload_id, TRY_CAST(t[i] AS DATE) AS date, mx[i] AS temperature_max, mn[i] AS temperature_min,
       me[i] AS temperature_mean
FROM a, range(1, len(t) + 1) AS r(i) WHERE t IS NOT NULL
"""

JSONSTAT_KEYED_DECODE_SQL = """
WITH p AS (SELECT payload_id, CAST(payload AS JSON) AS j FROM landed_payloads
           WHERE source = 'statistics' AND json_valid(payload)),
k AS (SELECT payload_id, j, json_keys(j -> '$.value') AS vk,
             json_keys(j -> '$.dimension.geo.category.index') AS gk,
             json_keys(j -> '$.dimension.time.category.index') AS tk FROM p),
keyed AS (SELECT * FROM k WHERE len(vk) > 0 AND len(list_filter(vk, lambda x: NOT regexp_matches(x, '^[0-9]+$'))) > 0),
cells AS (SELECT payload_id, key, string_split(key, ':') AS parts, gk, tk,
                 TRY_CAST(json_extract(j, '$.value."' || key || '"') AS DOUBLE) AS value
          FROM keyed, unnest(vk) AS u(key)),
dec AS (SELECT payload_id, list_filter(parts, lambda x: coalesce(list_contains(gk, x), false))[1] AS geo,
               list_filter(parts, lambda x: coalesce(list_contains(tk, x), false))[1] AS time_period, value
        FROM cells)
SELECT payload_id, geo, time_period, max(value) AS value FROM dec
WHERE geo IS NOT NULL AND time_period IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3
"""

SQL = {"weather_hourly_decode": WEATHER_HOURLY_DECODE_SQL, "climate_daily_decode": CLIMATE_DAILY_DECODE_SQL,
       "jsonstat_keyed_decode": JSONSTAT_KEYED_DECODE_SQL}
