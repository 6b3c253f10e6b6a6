"""Incremental warehouse integration: observed calendar members, locations, load-weather facts,
the hour-by-zone spine, and the end-to-end nightly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.operators import dimensions as D
from voltstack.operators import energy as E
from voltstack.operators import lookups as L
from voltstack.operators import prices as PR
from voltstack.operators import quality as Q
from voltstack.operators import weather as WX
from voltstack.plans import merge_jobs, payload_jobs, warehouse_jobs
from voltstack.session import apply_job_conf
from voltstack.sources.store import TableStore
from voltstack.sources.tables import Staging


def observed_timestamps(st: Staging) -> DataFrame:
    """Distinct timestamps of grid readings, prices and weather (as stored)."""
    return (st.grid_readings.select("timestamp")
            .union(st.day_ahead_prices.select("timestamp"))
            .union(st.weather_hourly.select("timestamp"))
            .distinct())


def new_timestamps(observed: DataFrame, dimension: DataFrame) -> DataFrame:
    """Observed timestamps the time dimension does not hold yet."""
    return observed.join(dimension.select("timestamp"), "timestamp", "left_anti")


def location_members(weather: DataFrame, registry: DataFrame) -> DataFrame:
    """Natural keys of the location dimension: every city, and one country-total per registry country."""
    cities = weather.select("country_code", F.col("subzone_code").alias("location_code"), F.lit(False).alias("is_total"))
    totals = registry.select(F.col("country").alias("country_code"), F.lit("TOTAL").alias("location_code"),
                             F.lit(True).alias("is_total"))
    return cities.unionByName(totals).distinct()


def insert_missing_locations(existing: DataFrame, members: DataFrame) -> DataFrame:
    """The location dimension after inserting members whose natural key is absent (keys continue)."""
    key = ["country_code", "location_code"]
    new = D.assign_new_keys(existing, members, key, "location_key")
    flags = members.select(*key, "is_total").distinct()
    added = new.join(flags, key, "left")
    return existing.select(*key, "location_key", "is_total").unionByName(
        added.select(*key, "location_key", "is_total"))


def first_city_weather(st: Staging, order_col: str) -> DataFrame:
    """UTC weather of one city per country: the smallest ``order_col``, one row per hour."""
    w = WX.collapse_repeats(st.table("weather_hourly", with_landing_order=True))
    chosen = (w.groupBy("country_code").agg(F.min(F.struct(order_col, "subzone_code")).alias("c"))
              .select("country_code", F.col("c.subzone_code").alias("subzone_code")))
    w = w.join(chosen, ["country_code", "subzone_code"], "left_semi")
    return WX.one_per_city_hour(WX.to_utc(w, st.zone_registry, collapsed=True))


def load_hourly_weather(st: Staging, existing: DataFrame) -> DataFrame:
    """Current actual load of registry zones with the same hour's weather at one city per country.

    ``existing`` holds (timestamp, zone_code) cells already loaded; they are skipped.
    """
    cur = E.current_by_zone_hour(st.grid_readings).filter(F.col("data_type") == "actual_load")
    zones = st.zone_registry.select("zone_code", F.col("country").alias("_country"))
    load = cur.join(zones, "zone_code").select("timestamp", "zone_code", "_country",
                                               F.col("quantity").alias("actual_load"))
    load = load.join(existing.select("timestamp", "zone_code"), ["timestamp", "zone_code"], "left_anti")
    weather = first_city_weather(st, "subzone_name").select(
        F.col("timestamp_utc").alias("_hour"), F.col("country_code").alias("_country"), "subzone_code",
        "temperature_avg", "wind_speed")
    joined = load.withColumn("_hour", F.date_trunc("HOUR", F.col("timestamp")).cast("timestamp_ntz")).join(
        weather, ["_hour", "_country"], "left")
    return joined.select("timestamp", "zone_code", "actual_load", "subzone_code", "temperature_avg", "wind_speed")


def zone_hour_spine(registry: DataFrame, start, end) -> DataFrame:
    """Every UTC hour from ``start`` to ``end`` (inclusive) for every registry zone, generated per zone."""
    hours = F.sequence(F.date_trunc("HOUR", start).cast("timestamp_ntz"), F.date_trunc("HOUR", end).cast("timestamp_ntz"),
                       F.expr("INTERVAL 1 HOUR"))
    return registry.select("zone_code", "zone_name", "country", F.explode(hours).alias("timestamp"))


def time_location_spine(st: Staging, end=None, existing: DataFrame | None = None, days: int = 30) -> DataFrame:
    """Each hour of the window by each zone, with mean load, mean price and the banded weather key.

    The spine is generated with ``explode`` per zone row (no cross join);
    load, price and weather are pre-aggregated per zone-hour before the left joins.
    """
    grid = st.grid_readings
    end = end if end is not None else grid.select(F.max("timestamp")).scalar()
    start = end - F.make_dt_interval(F.lit(days))
    spine = zone_hour_spine(st.zone_registry, start, end)
    hour = F.date_trunc("HOUR", F.col("timestamp")).cast("timestamp_ntz").alias("timestamp")
    cur = E.current_by_zone_hour(grid).filter(F.col("data_type") == "actual_load")
    load = cur.groupBy("zone_code", hour).agg(F.avg(F.col("quantity").cast("double")).alias("load"))
    prices = PR.resolved_prices(st.day_ahead_prices, st.zone_registry)
    price = (prices.filter(F.col("price").isNotNull()).groupBy("zone_code", hour)
             .agg(F.avg("price").alias("price")))
    w = WX.to_utc(WX.collapse_repeats(st.table("weather_hourly", with_landing_order=True)), st.zone_registry,
                  collapsed=True)
    city = (w.groupBy("zone_name").agg(F.min("subzone_code").alias("subzone_code")))
    banded = (w.join(city, ["zone_name", "subzone_code"], "left_semi")
              .groupBy("zone_name", F.col("timestamp_utc").alias("timestamp"))
              .agg(F.min(L.weather_band()).alias("weather_key")))
    out = (spine.join(load, ["zone_code", "timestamp"], "left")
           .join(price, ["zone_code", "timestamp"], "left")
           .join(banded, ["zone_name", "timestamp"], "left"))
    if existing is not None:
        out = out.join(existing.select("timestamp", "zone_code"), ["timestamp", "zone_code"], "left_anti")
    return out.select("timestamp", "zone_code", "load", "price",
                      F.coalesce(F.col("weather_key"), F.lit(L.DEFAULT_BAND)).cast("int").alias("weather_key"))


LOCATION_FACT_SCHEMA = ("timestamp timestamp_ntz, zone_code string, location_key int, load double, price double, "
                        "weather_key int")


def location_spine_integration(st: Staging, store: TableStore, first_locations: DataFrame, loaded: DataFrame) -> DataFrame:
    """Insert missing locations, then the facts of the last 30 days' zone-hours that are not loaded yet; returns those.

    Cells in ``loaded`` (timestamp, zone_code) and in the stored facts are
    skipped, so a second run inserts nothing. ``first_locations`` is the
    dimension to start from when none is stored.
    """
    stored = store.read("dim_location")
    members = location_members(st.weather_hourly, st.zone_registry)
    dim = store.replace(insert_missing_locations(first_locations if stored is None else stored, members), "dim_location")
    facts = store.read_appended("fact_location_hour", LOCATION_FACT_SCHEMA).select("timestamp", "zone_code")
    rows = time_location_spine(st, existing=loaded.select("timestamp", "zone_code").unionByName(facts))
    totals = dim.filter(F.col("is_total")).select(F.col("country_code").alias("country"), "location_key")
    zones = st.zone_registry.select("zone_code", "country")
    inserted = store.replace(rows.join(zones, "zone_code", "left").join(totals, "country", "left").select(
        "timestamp", "zone_code", "location_key", "load", "price", "weather_key"), "fact_location_hour_inserted")
    store.append(inserted, "fact_location_hour")
    return inserted


# --------------------------------------------------------------------- the jobs
CALENDAR_SCHEMA = ("timestamp timestamp_ntz, date_key int, time_key int, hour int, day_of_week int, month int, "
                   "season string, day_period string, is_peak boolean")
LOAD_WEATHER_SCHEMA = ("timestamp timestamp_ntz, zone_code string, actual_load decimal(15,2), subzone_code string, "
                       "temperature_avg decimal(5,2), wind_speed decimal(5,2)")
GENERATION_SCHEMA = ("timestamp timestamp_ntz, zone_code string, generation_type string, quantity decimal(15,2), "
                     "loaded_at timestamp_ntz")


def warehouse_incremental_upsert(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Incremental warehouse path; returns rows touched per step.

    Adds calendar members for newly observed timestamps, upserts current
    generation into the generation facts, re-prices the energy facts, and
    appends load-weather facts for zone-hours not loaded yet. A second run over
    the same staging adds and changes nothing.
    """
    apply_job_conf(spark)
    st = Staging(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    calendar = store.read_appended("dim_observed_calendar", CALENDAR_SCHEMA)
    added_ts = D.observed_calendar(new_timestamps(observed_timestamps(st), calendar))
    store.append(added_ts, "dim_observed_calendar")
    state = store.read("fact_generation", GENERATION_SCHEMA).drop("loaded_at").withColumn(
        "data_type", F.lit("generation")).withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    batch = st.grid_readings
    generation = merge_jobs.generation_upsert(state, batch)
    gen_written = store.replace(generation.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
                                .select("timestamp", "zone_code", "generation_type", "quantity", "loaded_at"),
                                "fact_generation")
    priced = store.replace(merge_jobs.price_upsert(spark, data_dir), "fact_energy_price")
    loaded = store.read_appended("fact_load_weather", LOAD_WEATHER_SCHEMA)
    new_loads = load_hourly_weather(st, loaded)
    store.append(new_loads, "fact_load_weather")
    steps = [("calendar_members_added", store.read_appended("dim_observed_calendar", CALENDAR_SCHEMA)),
             ("generation_facts", gen_written), ("priced_facts", priced),
             ("load_weather_facts", store.read_appended("fact_load_weather", LOAD_WEATHER_SCHEMA))]
    out = None
    for name, df in steps:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("step"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def nightly_etl_run(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every stage in order: payloads to staging, dimensions, the fact, rebuild and NULL repair.

    Staged series are decoded from the landed payloads of ``data_dir``; the
    lookup tables (registry, holidays, codes, indicators) are read from it.
    Returns (stage, rows) per stage.
    """
    apply_job_conf(spark)
    store = store or TableStore.of(spark, data_dir)
    grid = payload_jobs.grid_staging_load(spark, data_dir, store)
    weather = payload_jobs.weather_staging_load(spark, data_dir, store)
    climate = payload_jobs.climate_staging_load(spark, data_dir, store)
    stats = payload_jobs.statistics_staging_load(spark, data_dir, store)
    staged_grid = grid.select("timestamp", "quantity", "zone_code", "zone_name", "country", "data_type",
                              "generation_type", F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    staged_weather = weather
    indicators = stats.select("dataset_name", "country_code", "country_name", "time_period", "value",
                              F.lit("1970-01-01 00:00:00").cast("timestamp_ntz").alias("extracted_at"))
    wh = warehouse_jobs.Warehouse(spark, data_dir, overrides={"grid_readings": staged_grid,
                                                               "climate_daily": climate,
                                                               "indicator_values": indicators},
                                  staged_weather=staged_weather)
    stages = [("staging_grid_series", grid), ("staging_weather", weather), ("staging_climate", climate),
              ("staging_indicators", stats)]
    for name, dim in warehouse_jobs.dimensions_with_unknown(wh).items():
        stages.append((name, store.replace(dim, name)))
    fact = warehouse_jobs.write_fact(store, wh.fact_rows(by_month=True))
    stages.append(("fact_energy_weather", fact))
    repaired = warehouse_jobs.write_fact(store, warehouse_jobs.orphan_key_repair_of(fact, wh),
                                         "fact_energy_weather_repaired")
    stages.append(("fact_energy_weather_repaired", repaired))
    filled = Q.sentinel_fill(repaired)
    if filled.agg(Q.null_cells(filled)).first()[0] == 0:
        stages.append(("fact_energy_weather_not_null",
                       warehouse_jobs.write_fact(store, filled, "fact_energy_weather_not_null")))
    out = None
    for i, (name, df) in enumerate(stages):
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i + 1).alias("stage_no"),
                                                             F.lit(name).alias("stage"), "rows")
        out = one if out is None else out.unionByName(one)
    return out

