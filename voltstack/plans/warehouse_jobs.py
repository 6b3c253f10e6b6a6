"""Warehouse jobs: dimensions, key lookups, the energy-weather fact, rebuild, audits and repair.

The fact plan: current grid readings are shuffled once by (timestamp,
zone_code) and consolidated, shared and compared inside those partitions;
weather is reduced to one list of cities per UTC hour and country and joined on
(timestamp, country); dimension keys come from broadcast lookups of bounded
dimensions, before the rows are repeated for every city.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltstack.functions import weather as W
from voltstack.operators import dimensions as D
from voltstack.operators import energy as E
from voltstack.operators import indicators as I
from voltstack.operators import lookups as L
from voltstack.operators import quality as Q
from voltstack.operators import weather as WX
from voltstack.operators.sizing import with_row_bound
from voltstack.plans.weather_jobs import WEATHER_BY_CITY_HOUR_SQL
from voltstack.schemas import TABLES, warehouse_schema
from voltstack.session import apply_job_conf
from voltstack.sources.store import TableStore
from voltstack.sources.tables import Staging, stored_table

FACT_KEY = ("timestamp", "zone_code", "generation_type", "subzone_code")
FACT_KEYS = ("date_id", "time_id", "bidding_zone_id", "weather_zone_id", "generation_type_id",
             "weather_condition_id", "profile_id")
FACT_MEASURES = (
    ("actual_consumption", "decimal(18,2)"), ("forecasted_consumption", "decimal(18,2)"),
    ("generation_amount", "decimal(18,2)"), ("consumption_deviation", "decimal(10,2)"),
    ("per_capita_consumption", "decimal(18,6)"), ("capacity_factor", "decimal(5,2)"),
    ("renewable_percentage", "decimal(5,2)"), ("temperature_avg", "decimal(5,2)"),
    ("temperature_min", "decimal(5,2)"), ("temperature_max", "decimal(5,2)"), ("humidity", "decimal(5,2)"),
    ("precipitation", "decimal(8,2)"), ("wind_speed", "decimal(5,2)"), ("wind_direction", "int"),
    ("cloud_cover", "decimal(5,2)"), ("solar_radiation", "decimal(8,2)"), ("air_pressure", "decimal(8,2)"),
    ("heating_degree_days", "decimal(5,2)"), ("cooling_degree_days", "decimal(5,2)"),
)
ENERGY_MEASURES = tuple(m for m, _ in FACT_MEASURES[:7])
WEATHER_MEASURES = tuple(m for m, _ in FACT_MEASURES[7:])
ZERO_FILLED = tuple(m for m, _ in FACT_MEASURES if m != "cloud_cover")
FACT_COLUMNS = FACT_KEY + FACT_KEYS + tuple(m for m, _ in FACT_MEASURES)

# Dimension name, its key column.
DIMENSIONS = (
    ("dim_date", "date_id"), ("dim_time", "time_id"), ("dim_bidding_zone", "bidding_zone_id"),
    ("dim_weather_zone", "weather_zone_id"), ("dim_socioeconomic_profile", "profile_id"),
    ("dim_generation_type", "generation_type_id"), ("dim_weather_condition", "weather_condition_id"),
)
# Fact key column -> dimension name.
FACT_KEY_DIMENSION = {
    "date_id": "dim_date", "time_id": "dim_time", "bidding_zone_id": "dim_bidding_zone",
    "weather_zone_id": "dim_weather_zone", "generation_type_id": "dim_generation_type",
    "weather_condition_id": "dim_weather_condition", "profile_id": "dim_socioeconomic_profile",
}


class Warehouse:
    """Lazily built dimensions and fact inputs over one staging folder."""

    def __init__(self, spark: SparkSession, data_dir: str, time_step_minutes: int = 60, lag_years: int = 0,
                 overrides: dict[str, DataFrame] | None = None, staged_weather: DataFrame | None = None,
                 date_range: tuple | None = None):
        apply_job_conf(spark)
        self.spark = spark
        self.st = Staging(spark, data_dir, overrides)
        self.staged_weather = staged_weather
        self.date_range = date_range
        self.time_step_minutes = time_step_minutes
        self.lag_years = lag_years
        self._dims: dict[str, DataFrame] = {}

    # ------------------------------------------------------------ inputs
    @cached_property
    def registry(self) -> DataFrame:
        return self.st.zone_registry

    @cached_property
    def current(self) -> DataFrame:
        return E.current_by_zone_hour(self.st.grid_readings)

    @cached_property
    def wide(self) -> DataFrame:
        """The wide indicator table, kept in memory: countries x years, small."""
        return I.indicator_pivot(self.st.indicator_values).persist()

    @cached_property
    def wide_imputed(self) -> DataFrame:
        return I.impute_wide(self.wide)

    # -------------------------------------------------------- dimensions
    def dim_date(self) -> DataFrame:
        return self.dimension("dim_date")

    def build_dim_date(self) -> DataFrame:
        if self.date_range is not None:
            start, end = (F.lit(d).cast("date") for d in self.date_range)
        else:
            grid = self.st.grid_readings
            start = F.to_date(grid.select(F.min("timestamp")).scalar())
            end = F.to_date(grid.select(F.max("timestamp")).scalar())
        return D.dim_date(self.spark, start, end, self.st.public_holidays)

    def dim_time(self) -> DataFrame:
        return self.dimension("dim_time")

    def build_dim_time(self) -> DataFrame:
        return D.dim_time(self.spark, self.time_step_minutes)

    def dim_bidding_zone(self) -> DataFrame:
        return self.dimension("dim_bidding_zone")

    def build_dim_bidding_zone(self) -> DataFrame:
        return D.dim_bidding_zone(self.registry, self.wide)

    def dim_weather_zone(self) -> DataFrame:
        return self.dimension("dim_weather_zone")

    def build_dim_weather_zone(self) -> DataFrame:
        return D.dim_weather_zone(self.registry)

    def dim_socioeconomic_profile(self) -> DataFrame:
        return self.dimension("dim_socioeconomic_profile")

    def build_dim_socioeconomic_profile(self) -> DataFrame:
        return D.dim_socioeconomic_profile(self.registry, self.wide_imputed)

    def dim_generation_type(self) -> DataFrame:
        return self.dimension("dim_generation_type")

    def build_dim_generation_type(self) -> DataFrame:
        return D.dim_generation_type(self.st.production_types)

    def dim_weather_condition(self) -> DataFrame:
        return self.dimension("dim_weather_condition")

    def build_dim_weather_condition(self) -> DataFrame:
        return D.dim_weather_condition(self.st.condition_codes)

    def build_all_dimensions(self) -> None:
        """Build the seven dimensions, submitting their independent Spark jobs concurrently."""
        pending = [name for name, _ in DIMENSIONS if name not in self._dims]
        _ = self.wide
        with ThreadPoolExecutor(max_workers=len(pending) or 1) as pool:
            built = list(pool.map(lambda n: (n, self._build(n)), pending))
        self._dims.update(dict(built))

    def _build(self, name: str) -> DataFrame:
        dim = getattr(self, "build_" + name)().persist()
        return with_row_bound(dim, dim.count())

    def dimension(self, name: str) -> DataFrame:
        """Dimension ``name``, built once per job and kept in memory (dimensions are small)."""
        if name not in self._dims:
            self._dims[name] = self._build(name)
        return self._dims[name]

    # -------------------------------------------------------- fact steps
    def energy(self, current: DataFrame | None = None) -> DataFrame:
        """Consolidated energy with renewable share and forecast deviation per row."""
        cons = E.renewable_share(E.energy_consolidate(self.current if current is None else current))
        return cons.withColumn("consumption_deviation",
                               E.deviation_expr(F.col("actual_consumption"), F.col("forecasted_consumption")))

    def weather_utc(self, drop_implausible: bool = False) -> DataFrame:
        """Weather per city and UTC hour: condition, daily range, defaults and degree days."""
        if self.staged_weather is not None:
            # Decoded from payloads: already in UTC with condition, range and defaults.
            return WX.weather_climate_join(WX.one_per_city_hour(self.staged_weather), self.st.climate_daily)
        w = WX.distinct_by_city_day(self.st.table("weather_hourly", with_landing_order=True))
        if drop_implausible:
            w = w.withColumn("temperature_avg", W.plausible_temperature())
        w = WX.one_per_city_hour(WX.to_utc(w, self.registry, collapsed=True))
        w = WX.with_condition(w)
        w = WX.daily_temperature_range(w)
        w = w.withColumns({
            "solar_radiation": F.coalesce(F.col("solar_radiation"), W.solar_proxy()).cast("decimal(8,2)"),
            "air_pressure": F.coalesce(F.col("air_pressure"), F.lit(W.STANDARD_PRESSURE)).cast("decimal(8,2)"),
            "wind_direction": F.coalesce(F.col("wind_direction"), F.lit(0)),
        })
        return WX.weather_climate_join(w, self.st.climate_daily).drop(WX.LOCAL_DATE)

    def weather(self) -> DataFrame:
        """The weather columns of the fact per UTC hour, country and city."""
        return self.weather_utc().select(
            F.col("timestamp_utc").alias("timestamp"), F.col("country_code").alias("country"), "subzone_code",
            "weather_condition", "temperature_avg", "temperature_min", "temperature_max", "humidity",
            F.col("precipitation").cast("decimal(8,2)").alias("precipitation"), "wind_speed", "wind_direction",
            "cloud_cover", "solar_radiation", "air_pressure", "heating_degree_days", "cooling_degree_days")

    def energy_weather(self) -> DataFrame:
        """Energy rows left-joined to the same-hour weather of every city of the country."""
        return self.energy().join(self.weather(), ["timestamp", "country"], "left")

    def with_energy_keys(self, rows: DataFrame) -> DataFrame:
        """Add the six dimension keys that an energy row decides (0 on a miss) and the profile population."""
        ts = F.col("timestamp")
        out = L.key_lookup(rows, self.dim_date(), [F.to_date(ts)], ["full_date"], "date_id")
        out = L.key_lookup(out, self.dim_time(), [F.hour(ts), F.minute(ts)], ["hour", "minute"], "time_id")
        out = L.key_lookup(out, self.dim_generation_type(), [F.col("generation_type")], ["entso_code"],
                           "generation_type_id")
        out = L.key_lookup(out, self.dim_weather_zone(), [F.col("zone_code")], ["bidding_zone_code"],
                           "weather_zone_id")
        out = L.asof_year_lookup(out, "zone_code", F.year(ts), self.dim_bidding_zone(), "bidding_zone_code",
                                 "bidding_zone_id", lag_years=self.lag_years, prefer_last=True)
        return L.asof_year_lookup(out, "country", F.year(ts), self.dim_socioeconomic_profile(), "country_code",
                                  "profile_id", carry=("population",), lag_years=self.lag_years, prefer_last=False)

    def cities_by_hour(self) -> DataFrame:
        """Per UTC hour and country, the list ``cities`` of its cities' weather, with condition keys and the fact's types."""
        weather = L.key_lookup(self.weather(), self.dim_weather_condition(), [F.col("weather_condition")], ["condition_type"],
                               "weather_condition_id")
        city = F.struct("subzone_code", "weather_condition_id", *typed_measures(WEATHER_MEASURES))
        return weather.groupBy("timestamp", "country").agg(F.collect_list(city).alias("cities"))

    def fact_rows(self, zero_fill: bool = True, energy: DataFrame | None = None, carry: tuple[str, ...] = (),
                  by_month: bool = False) -> DataFrame:
        """The energy-weather fact: one row per (timestamp, zone_code, generation_type, subzone_code).

        ``energy`` restricts the build to given rows of :meth:`energy` (a refresh of
        some zone-hours), of which the columns ``carry`` are kept; by default all
        staged readings are used. Keys are looked up before an energy row is repeated
        for every city of its country. ``by_month`` also deals the rows out by month
        and zone before that, as :func:`write_fact` stores them.
        """
        self.build_all_dimensions()
        rows = self.with_energy_keys(self.energy() if energy is None else energy)
        pop = F.col("population")
        rows = rows.withColumn(
            "per_capita_consumption",
            F.when((pop > 0) & F.col("actual_consumption").isNotNull(),
                   F.round(F.col("actual_consumption") / pop, 6)).try_cast("decimal(18,6)"))
        rows = rows.withColumn("capacity_factor", F.lit(None).cast("decimal(5,2)"))
        known = [*carry, *(c for c in FACT_KEY + FACT_KEYS if c not in ("subzone_code", "weather_condition_id"))]
        rows = rows.select("country", *known, *typed_measures(ENERGY_MEASURES)).join(self.cities_by_hour(), ["timestamp", "country"], "left")
        if by_month:
            rows = rows.repartition(month_of_reading(), "zone_code")
        rows = rows.select(*known, *ENERGY_MEASURES, F.inline_outer("cities"))
        fact = rows.withColumn("weather_condition_id", F.coalesce("weather_condition_id", F.lit(0))).select(*carry, *FACT_COLUMNS)
        return measure_zero_fill(fact) if zero_fill else fact


def typed_measures(names: tuple[str, ...]) -> list[Column]:
    """The named measures in the fact's types; NULL where the type cannot hold the value."""
    types = dict(FACT_MEASURES)
    return [F.col(m).try_cast(types[m]).alias(m) for m in names]


def measure_zero_fill(fact: DataFrame, columns=ZERO_FILLED) -> DataFrame:
    """NULL measures become 0, except cloud cover."""
    types = dict(FACT_MEASURES)
    return fact.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in columns})


# ---------------------------------------------------------------- jobs: lookups
def energy_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated energy rows with the same-hour weather of each city of the country."""
    df = Warehouse(spark, data_dir).energy_weather()
    return df.select("timestamp", "zone_code", "generation_type", "subzone_code", "actual_consumption",
                     "generation_amount", "temperature_avg", "wind_speed", "cloud_cover")


def measure_zero_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the number of measures, of the 18 that are zero-filled, that are NULL before the fill."""
    rows = Warehouse(spark, data_dir).fact_rows(zero_fill=False)
    missing = F.filter(F.array(*[F.col(c).isNull() for c in ZERO_FILLED]), lambda is_null: is_null)
    return rows.select(*FACT_KEY, F.size(missing).alias("filled_measures"), "cloud_cover")


def dimension_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, time, production type and condition keys of the energy-weather rows; 0 on a miss."""
    wh = Warehouse(spark, data_dir)
    rows = wh.energy_weather()
    ts = F.col("timestamp")
    out = L.key_lookup(rows, wh.dim_date(), [F.to_date(ts)], ["full_date"], "date_id")
    out = L.key_lookup(out, wh.dim_time(), [F.hour(ts), F.minute(ts)], ["hour", "minute"], "time_id")
    out = L.key_lookup(out, wh.dim_generation_type(), [F.col("generation_type")], ["entso_code"], "generation_type_id")
    out = L.key_lookup(out, wh.dim_weather_condition(), [F.col("weather_condition")], ["condition_type"],
                       "weather_condition_id")
    return out.select(*FACT_KEY, "date_id", "time_id", "generation_type_id", "weather_condition_id")


def _zone_hours(wh: Warehouse) -> DataFrame:
    return E.forecast_deviation(wh.current)


def asof_year_lookup(spark: SparkSession, data_dir: str, lag_years: int = 0) -> DataFrame:
    """Per zone-hour, the zone and profile versions of the greatest indicator year not after the reading."""
    wh = Warehouse(spark, data_dir, lag_years=lag_years)
    rows = _zone_hours(wh)
    ts = F.col("timestamp")
    out = L.asof_year_lookup(rows, "zone_code", F.year(ts), wh.dim_bidding_zone(), "bidding_zone_code",
                             "bidding_zone_id", lag_years=lag_years, prefer_last=True)
    out = L.asof_year_lookup(out, "country", F.year(ts), wh.dim_socioeconomic_profile(), "country_code",
                             "profile_id", carry=("population",), lag_years=lag_years, prefer_last=False)
    return out.select("timestamp", "zone_code", "bidding_zone_id", "profile_id", "population")


def weather_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone-hour, the weather zone key of its bidding zone; 0 when missing."""
    wh = Warehouse(spark, data_dir)
    out = L.key_lookup(_zone_hours(wh), wh.dim_weather_zone(), [F.col("zone_code")], ["bidding_zone_code"],
                       "weather_zone_id")
    return out.select("timestamp", "zone_code", "weather_zone_id")


def per_capita_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual load per inhabitant, with the country's population of the latest year not after the reading."""
    wh = Warehouse(spark, data_dir)
    rows = _zone_hours(wh)
    pop = (I.latest_extraction(wh.st.indicator_values)
           .filter((F.col("dataset_name") == "population") & I.no_nan("value").isNotNull())
           .groupBy("country_code", I.period_year().alias("year")).agg(F.max("value").alias("population"))
           .filter(F.col("year").isNotNull())
           .withColumn("_pid", F.lit(1)))
    out = L.asof_year_lookup(rows, "country", F.year(F.col("timestamp")), pop, "country_code", "_pid",
                             carry=("population",))
    p = F.col("population")
    value = F.when((p > 0) & F.col("actual_consumption").isNotNull(),
                   F.round(F.col("actual_consumption").cast("decimal(38,6)") / p.cast("decimal(38,6)"), 6))
    return out.select("timestamp", "zone_code", "population", value.try_cast("decimal(18,6)").alias("per_capita_consumption"))


def code_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current generation readings labelled with category, intermittency and fuel."""
    wh = Warehouse(spark, data_dir)
    gen = wh.current.filter(F.col("data_type") == "generation")
    codes = F.broadcast(wh.st.production_types.select(F.col("psr_code").alias("generation_type"),
                                                      "generation_category", "is_intermittent", "fuel_source"))
    out = gen.join(codes, "generation_type", "left")
    known = F.col("generation_category").isNotNull()
    return out.select("timestamp", "zone_code", "generation_type",
                      F.when(known, F.col("generation_category")).otherwise("Unknown").alias("generation_category"),
                      F.when(known, F.col("is_intermittent")).otherwise("No").alias("is_intermittent"),
                      F.when(known, F.col("fuel_source")).otherwise("Unknown").alias("fuel_source"))


# ------------------------------------------------------------- jobs: dimensions
def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar over the readings' dates with names, seasons, weekends, holidays and school days."""
    return Warehouse(spark, data_dir).dim_date()


def dim_bidding_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned bidding zone dimension with validity, current flag, business key and hash."""
    return Warehouse(spark, data_dir).dim_bidding_zone()


def dim_weather_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather zone per bidding zone with climate, elevation, coast and urbanisation."""
    return Warehouse(spark, data_dir).dim_weather_zone()


def dim_socioeconomic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned country-year socioeconomic profiles for countries with a zone."""
    return Warehouse(spark, data_dir).dim_socioeconomic_profile()


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business key and change hash of each versioned zone row."""
    return Warehouse(spark, data_dir).dim_bidding_zone().select("business_key", "row_hash")


def dimensions_with_unknown(wh: Warehouse) -> dict[str, DataFrame]:
    wh.build_all_dimensions()
    return {name: D.with_unknown_member(wh.dimension(name), key) for name, key in DIMENSIONS}


def unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: rows with key 0 (always one) and total rows after adding the unknown member."""
    wh = Warehouse(spark, data_dir)
    out = None
    for name, key in DIMENSIONS:
        dim = D.with_unknown_member(wh.dimension(name), key)
        one = dim.agg(F.count_if(F.col(key) == 0).alias("unknown_rows"), F.count(F.lit(1)).alias("total_rows"))
        one = one.select(F.lit(name).alias("dimension"), "unknown_rows", "total_rows")
        out = one if out is None else out.unionByName(one)
    return out


def row_counts(tables: list[tuple[str, DataFrame]], name_col: str) -> DataFrame:
    out = None
    for name, df in tables:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(name_col), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def dimension_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write all seven dimensions, each with one unknown member; report rows written per dimension."""
    wh = Warehouse(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    written = store.replace_all(dimensions_with_unknown(wh))
    return row_counts(list(written.items()), "dimension")


# ---------------------------------------------------------------- jobs: the fact
def month_of_reading() -> Column:
    return F.date_format("timestamp", "yyyy-MM")


def write_fact(store: TableStore, fact: DataFrame, name: str = "fact_energy_weather") -> DataFrame:
    """Replace the fact, partitioned by month of the reading; return it read back.

    ``fact`` lies by month already: it was built so, or read from a stored fact.
    """
    return store.replace(fact.withColumn("month", month_of_reading()), name, partition_by=["month"]).drop("month")


def fact_energy_weather(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and write the energy-weather fact with seven keys and nineteen measures."""
    wh = Warehouse(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    return write_fact(store, wh.fact_rows(by_month=True)).select(*FACT_COLUMNS)


def dimension_key_sets(wh: Warehouse) -> dict[str, tuple[DataFrame, str]]:
    """Fact key -> (dimension without unknown member, its key column)."""
    keys = dict(DIMENSIONS)
    return {fk: (wh.dimension(dim), keys[dim]) for fk, dim in FACT_KEY_DIMENSION.items()}


def orphan_key_audit_of(fact: DataFrame, wh: Warehouse) -> DataFrame:
    flagged = Q.key_presence(fact, dimension_key_sets(wh))
    one = flagged.agg(*Q.orphan_counts(flagged, list(FACT_KEY_DIMENSION)))
    return Q.to_rows(one, "key_name", "orphan_count")


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact foreign key, non-NULL values with no dimension row (key 0 counts as orphan)."""
    wh = Warehouse(spark, data_dir)
    return orphan_key_audit_of(wh.fact_rows(), wh)


def fact_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with missing date, time, zone or weather-zone keys and implausible temperatures."""
    fact = Warehouse(spark, data_dir).fact_rows()
    return Q.to_rows(fact.agg(*Q.rule_counts()), "rule_name", "violations")


def orphan_key_repair_of(fact: DataFrame, wh: Warehouse) -> DataFrame:
    flagged = Q.key_presence(fact, dimension_key_sets(wh))
    repaired = flagged.withColumns({
        k: F.when(F.col(k).isNotNull() & F.col(f"_known_{k}"), F.col(k)).otherwise(F.lit(0)).cast("int")
        for k in FACT_KEY_DIMENSION})
    repaired = repaired.withColumns({t: W.plausible_temperature(t, Q.TEMPERATURE_BOUND)
                                     for t in ("temperature_avg", "temperature_min", "temperature_max")})
    return repaired.select(*fact.columns)


def orphan_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact with orphan and missing keys set to the unknown member and implausible temperatures nulled."""
    wh = Warehouse(spark, data_dir)
    out = orphan_key_repair_of(wh.fact_rows(), wh)
    return out.select(*FACT_KEY, *FACT_KEYS, "temperature_avg")


def _audit_row(fact: DataFrame, wh: Warehouse, suffix: str) -> DataFrame:
    flagged = Q.key_presence(fact, dimension_key_sets(wh))
    return flagged.agg(*Q.orphan_counts(flagged, list(FACT_KEY_DIMENSION), "orphan_"), *Q.rule_counts())


def quality_audit_repair(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Audit the fact, repair it (written), and audit again: one row per check with before and after.

    The fact is written once and both audits read written tables, so the
    fact plan runs once and the audits start from a short lineage.
    """
    wh = Warehouse(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    fact = write_fact(store, wh.fact_rows(by_month=True))
    repaired = write_fact(store, orphan_key_repair_of(fact, wh), "fact_energy_weather_repaired")
    before = Q.to_rows(_audit_row(fact, wh, "before"), "check_name", "before")
    after = Q.to_rows(_audit_row(repaired, wh, "after"), "check_name", "after")
    return before.join(after, "check_name").select("check_name", F.col("before").cast("long"),
                                                   F.col("after").cast("long"))


def null_repair(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Profile fact NULLs, fill sentinels, verify none remain; the not-null fact is written only when the gate passes."""
    wh = Warehouse(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    fact = write_fact(store, wh.fact_rows(by_month=True))
    filled = Q.sentinel_fill(fact)
    before = Q.null_profile(fact, "fact").select("column_name", F.col("null_count").alias("nulls_before"))
    after = Q.null_profile(filled, "fact").select("column_name", F.col("null_count").alias("nulls_after"))
    report = before.join(after, "column_name").persist()  # a row per column, read for the gate and returned
    remaining = report.agg(F.sum("nulls_after")).first()[0]
    if remaining == 0:
        write_fact(store, filled, "fact_energy_weather_not_null")
    return report.select("column_name", "nulls_before", "nulls_after", F.lit(remaining == 0).alias("passed"))


# ------------------------------------------------------------------ jobs: rebuild
# Staged table that each source copy is taken from, and the kind of reading it holds.
SOURCE_TABLES = {"src_load": "grid_readings", "src_forecast": "grid_readings", "src_generation": "grid_readings",
                 "src_weather": "weather_hourly", "src_climate": "climate_daily", "src_indicators": "indicator_values"}
SOURCE_KINDS = {"src_load": "actual_load", "src_forecast": "forecast", "src_generation": "generation"}


def source_rows(name: str, staged: DataFrame) -> DataFrame:
    """The rows of a staged table that belong to source copy ``name``."""
    if name in SOURCE_KINDS:
        return staged.filter(F.col("data_type") == SOURCE_KINDS[name])
    return I.latest_extraction(staged) if name == "src_indicators" else staged


def source_copies(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: source_rows(name, wh.st.table(table)) for name, table in SOURCE_TABLES.items()}


def rebuild_tables(wh: Warehouse, store: TableStore) -> dict[str, DataFrame]:
    """Replace all fourteen tables, each in its declared columns and types, and return them as written.

    Dimensions with unknown members go first, the fact last. Tables within each
    group are independent and written concurrently.
    """
    def declared(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {name: Q.conform_columns(frame, warehouse_schema(name)) for name, frame in tables.items()}

    written = store.replace_all(declared(dimensions_with_unknown(wh))) | store.replace_all(declared(source_copies(wh)))
    name = "fact_energy_weather"
    return written | {name: write_fact(store, declared({name: wh.fact_rows(by_month=True)})[name])}


def warehouse_rebuild(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace all fourteen warehouse tables and report the rows of each."""
    tables = rebuild_tables(Warehouse(spark, data_dir), store or TableStore.of(spark, data_dir))
    return row_counts(list(tables.items()), "table_name")


def warehouse_declared_schemas(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the warehouse from staged files whose columns may lack, exceed or be typed otherwise than declared.

    Returns one row per warehouse table and column: its type as written, the rows,
    and for copies of sources the type in the staged file (NULL if it has no such
    column) and how many values there the declared type could not hold.
    """
    apply_job_conf(spark)
    files = {name: stored_table(spark, data_dir, name) or spark.createDataFrame([], schema) for name, schema in TABLES.items()}
    typed = {name: {f.name: f.dataType for f in frame.schema} for name, frame in files.items()}
    other = {name: Q.conform_columns(files[name], schema) for name, schema in TABLES.items()
             if any(typed[name].get(f.name, f.dataType) != f.dataType for f in schema)}
    tables = rebuild_tables(Warehouse(spark, data_dir, overrides=other), store or TableStore.of(spark, data_dir))
    out = None
    for name, frame in tables.items():
        source = SOURCE_TABLES.get(name)
        lost = lost_values(source_rows(name, files[source]), TABLES[source]) if source in other else {}
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.lit(typed[source][f.name].simpleString() if source and f.name in typed[source] else None).cast("string").alias("source_type"),
                                     F.lit(lost.get(f.name, 0)).cast("long").alias("lost_values")) for f in frame.schema])
        one = frame.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows", F.inline(columns))
        out = one if out is None else out.unionByName(one)
    return out.select("table_name", "column_name", "data_type", "source_type", "rows", "lost_values")


def lost_values(rows: DataFrame, schema: T.StructType) -> dict[str, int]:
    """Per column of another type than declared, the values that the declared type cannot hold."""
    other = [f for f in schema if f.name in rows.columns and rows.schema[f.name].dataType != f.dataType]
    counts = [F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias(f.name) for f in other]
    return rows.agg(*counts).first().asDict() if counts else {}


def conform_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated energy rows shaped to the fact's key and measure columns by name."""
    wh = Warehouse(spark, data_dir)
    target = T.StructType([T.StructField(n, T.IntegerType()) for n in ("date_id", "time_id", "bidding_zone_id",
                                                                       "generation_type_id")]
                          + [T.StructField(n, T.DecimalType(18, 2)) for n in ("actual_consumption",
                                                                             "forecasted_consumption",
                                                                             "generation_amount")]
                          + [T.StructField("temperature_avg", T.DecimalType(5, 2))])
    return Q.conform_columns(E.energy_consolidate(wh.current), target)


# DuckDB formulations of warehouse jobs, over the staged tables as views.
DIM_DATE_SQL = """
WITH b AS (SELECT CAST(min(timestamp) AS DATE) AS s, CAST(max(timestamp) AS DATE) AS e FROM grid_readings),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS d, s FROM b),
h AS (SELECT month, day, arg_min(holiday_name, (CASE country_code WHEN 'PL' THEN 0 WHEN 'DE' THEN 1 ELSE 2 END, holiday_name)) AS holiday_name,
             arg_min(holiday_type, (CASE country_code WHEN 'PL' THEN 0 WHEN 'DE' THEN 1 ELSE 2 END, holiday_name)) AS holiday_type
      FROM public_holidays WHERE country_code IN ('PL', 'DE', 'FR') GROUP BY 1, 2)
SELECT CAST(date_diff('day', s, d) + 1 AS INTEGER) AS date_id, d AS full_date, dayname(d) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       CASE WHEN isodow(d) IN (6, 7) THEN 'Yes' ELSE 'No' END AS is_weekend,
       CASE WHEN h.holiday_name IS NOT NULL THEN 'Yes' ELSE 'No' END AS is_holiday,
       coalesce(h.holiday_name, '') AS holiday_name, coalesce(h.holiday_type, '') AS holiday_type,
       CASE WHEN isodow(d) NOT IN (6, 7) AND h.holiday_name IS NULL THEN 'Yes' ELSE 'No' END AS is_school_day
FROM days LEFT JOIN h ON h.month = month(d) AND h.day = day(d)
"""

DIM_WEATHER_ZONE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY zone_code) AS INTEGER) AS weather_zone_id, zone_name AS weather_zone_name,
       zone_code AS bidding_zone_code, coalesce(climate_zone, 'Unknown') AS climate_zone,
       CAST(coalesce(elevation_avg, 0) AS DECIMAL(8,2)) AS elevation_avg,
       coalesce(coastal_proximity, 'Unknown') AS coastal_proximity,
       coalesce(urbanization_level, 'Unknown') AS urbanization_level
FROM zone_registry
"""

CODE_ENRICHMENT_SQL = """
WITH cur AS (SELECT * FROM grid_readings
             QUALIFY row_number() OVER (PARTITION BY timestamp, zone_code, data_type, generation_type
                                        ORDER BY loaded_at DESC, quantity DESC NULLS LAST) = 1)
SELECT c.timestamp, c.zone_code, c.generation_type,
       CASE WHEN p.psr_code IS NULL THEN 'Unknown' ELSE p.generation_category END AS generation_category,
       CASE WHEN p.psr_code IS NULL THEN 'No' ELSE p.is_intermittent END AS is_intermittent,
       CASE WHEN p.psr_code IS NULL THEN 'Unknown' ELSE p.fuel_source END AS fuel_source
FROM cur c LEFT JOIN production_types p ON p.psr_code = c.generation_type
WHERE c.data_type = 'generation'
"""

PER_CAPITA_CONSUMPTION_SQL = """
WITH cur AS (SELECT * FROM grid_readings
             QUALIFY row_number() OVER (PARTITION BY timestamp, zone_code, data_type, generation_type
                                        ORDER BY loaded_at DESC, quantity DESC NULLS LAST) = 1),
load AS (SELECT timestamp, zone_code, max(country) AS country,
                sum(CASE WHEN data_type = 'actual_load' THEN quantity END) AS actual
         FROM cur WHERE data_type IN ('actual_load', 'forecast') GROUP BY 1, 2),
pop AS (SELECT country_code, TRY_CAST(left(time_period, 4) AS INTEGER) AS year, max(value) AS population
        FROM indicator_values
        WHERE extracted_at = (SELECT max(extracted_at) FROM indicator_values)
          AND dataset_name = 'population' AND value IS NOT NULL AND NOT isnan(value)
        GROUP BY 1, 2),
pick AS (SELECT l.timestamp, l.zone_code, l.actual, p.population,
                row_number() OVER (PARTITION BY l.timestamp, l.zone_code ORDER BY p.year DESC) AS rn
         FROM load l LEFT JOIN pop p ON p.country_code = l.country AND p.year <= year(l.timestamp))
SELECT timestamp, zone_code, population,
       CAST(CASE WHEN population > 0 AND actual IS NOT NULL THEN round(actual / population, 6) END
            AS DECIMAL(18,6)) AS per_capita_consumption
FROM pick WHERE rn = 1
"""

WEATHER_ZONE_LOOKUP_SQL = """
WITH cur AS (SELECT * FROM grid_readings
             QUALIFY row_number() OVER (PARTITION BY timestamp, zone_code, data_type, generation_type
                                        ORDER BY loaded_at DESC, quantity DESC NULLS LAST) = 1),
zh AS (SELECT DISTINCT timestamp, zone_code FROM cur WHERE data_type IN ('actual_load', 'forecast')),
wz AS (SELECT zone_code, CAST(row_number() OVER (ORDER BY zone_code) AS INTEGER) AS weather_zone_id FROM zone_registry)
SELECT zh.timestamp, zh.zone_code, coalesce(wz.weather_zone_id, 0) AS weather_zone_id
FROM zh LEFT JOIN wz USING (zone_code)
"""

SQL = {
    "dim_date": DIM_DATE_SQL,
    "dim_weather_zone": DIM_WEATHER_ZONE_SQL,
    "code_enrichment": CODE_ENRICHMENT_SQL,
    "per_capita_consumption": PER_CAPITA_CONSUMPTION_SQL,
    "weather_zone_lookup": WEATHER_ZONE_LOOKUP_SQL,
}

ENERGY_WEATHER_JOIN_SQL = f"""
WITH cur AS (SELECT * FROM grid_readings
             QUALIFY row_number() OVER (PARTITION BY timestamp, zone_code, data_type, generation_type
                                        ORDER BY loaded_at DESC, quantity DESC NULLS LAST) = 1),
keys AS (SELECT timestamp, zone_code, max(country) AS country FROM cur
         WHERE data_type IN ('actual_load', 'forecast', 'generation') GROUP BY 1, 2),
load AS (SELECT timestamp, zone_code,
                CAST(sum(CASE WHEN data_type = 'actual_load' THEN quantity END) AS DECIMAL(18,2)) AS actual_consumption
         FROM cur WHERE data_type IN ('actual_load', 'forecast') GROUP BY 1, 2),
gen AS (SELECT timestamp, zone_code, generation_type, CAST(sum(quantity) AS DECIMAL(18,2)) AS generation_amount
        FROM cur WHERE data_type = 'generation' GROUP BY 1, 2, 3),
cons AS (SELECT k.timestamp, k.country, k.zone_code, g.generation_type, l.actual_consumption, g.generation_amount
         FROM keys k LEFT JOIN load l USING (timestamp, zone_code) LEFT JOIN gen g USING (timestamp, zone_code)),
wu AS ({WEATHER_BY_CITY_HOUR_SQL})
SELECT c.timestamp, c.zone_code, c.generation_type, wu.subzone_code, c.actual_consumption, c.generation_amount,
       wu.temperature_avg, wu.wind_speed, wu.cloud_cover
FROM cons c LEFT JOIN wu ON wu.ts_utc = c.timestamp AND wu.country_code = c.country
"""

SQL["energy_weather_join"] = ENERGY_WEATHER_JOIN_SQL


def _fact_sql(count_missing: bool = False) -> str:
    from voltstack.plans.energy_jobs import ENERGY_CONSOLIDATE_SQL, RENEWABLE_LIST_SQL
    from voltstack.plans.indicator_jobs import INDICATOR_PIVOT_SQL
    from voltstack.plans.weather_jobs import WEATHER_CONDITION_CASE_SQL
    measures = [
        ("actual_consumption", "ew.actual_consumption"), ("forecasted_consumption", "ew.forecasted_consumption"),
        ("generation_amount", "ew.generation_amount"), ("consumption_deviation", "ew.consumption_deviation"),
        ("per_capita_consumption", "CASE WHEN prpick.population > 0 THEN round(ew.actual_consumption / prpick.population, 6) END"),
        ("capacity_factor", "NULL"), ("renewable_percentage", "ew.renewable_percentage"),
        *[(c, f"ew.{c}") for c in ("temperature_avg", "temperature_min", "temperature_max", "humidity", "precipitation", "wind_speed",
                                   "wind_direction", "cloud_cover", "solar_radiation", "air_pressure")],
        ("heating_degree_days", "ew.hdd"), ("cooling_degree_days", "ew.cdd")]
    types = dict(FACT_MEASURES)
    if count_missing:
        columns = " + ".join(f"({e} IS NULL)::INT" for c, e in measures if c != "cloud_cover") + " AS filled_measures, ew.cloud_cover"
    else:
        keys = """coalesce(dd.date_id, 0) AS date_id,
       CAST(CASE WHEN minute(ew.timestamp) = 0 THEN hour(ew.timestamp) + 1 ELSE 0 END AS INTEGER) AS time_id,
       CAST(coalesce(bzpick.bid, 0) AS INTEGER) AS bidding_zone_id, coalesce(wz.wzid, 0) AS weather_zone_id,
       coalesce(gt.gid, 0) AS generation_type_id, coalesce(wc.cid, 0) AS weather_condition_id,
       CAST(coalesce(prpick.pid, 0) AS INTEGER) AS profile_id"""
        columns = ", ".join([keys] + [f"CAST({e if c == 'cloud_cover' else f'coalesce({e}, 0)'} AS {types[c]}) AS {c}" for c, e in measures])
    return f"""
WITH cons AS ({ENERGY_CONSOLIDATE_SQL}),
e AS (SELECT *, sum(generation_amount) OVER (PARTITION BY timestamp, zone_code) AS total FROM cons),
e2 AS (SELECT e.*,
         CAST(CASE WHEN generation_type IN {RENEWABLE_LIST_SQL} AND generation_amount IS NOT NULL AND total > 0
                   THEN round(generation_amount * 100 / total, 2) ELSE 0 END AS DECIMAL(5,2)) AS renewable_percentage,
         CASE WHEN actual_consumption > 0 AND forecasted_consumption IS NOT NULL
              THEN CAST(round((forecasted_consumption - actual_consumption) * 100.0 / actual_consumption, 2)
                        AS DECIMAL(10,2)) END AS consumption_deviation
       FROM e),
w AS ({WEATHER_BY_CITY_HOUR_SQL}),
cl AS (SELECT subzone_code, date, max(temperature_mean) AS m FROM climate_daily GROUP BY 1, 2),
wu AS (SELECT w.ts_utc, w.country_code, w.subzone_code,
              w.temperature_avg, w.humidity, w.precipitation, w.wind_speed,
              coalesce(w.wind_direction, 0) AS wind_direction, w.cloud_cover,
              {WEATHER_CONDITION_CASE_SQL} AS weather_condition,
              min(w.temperature_avg) OVER (PARTITION BY w.subzone_code, CAST(w.timestamp AS DATE)) AS temperature_min,
              max(w.temperature_avg) OVER (PARTITION BY w.subzone_code, CAST(w.timestamp AS DATE)) AS temperature_max,
              coalesce(w.solar_radiation, (100 - w.cloud_cover) / 100 * 1000) AS solar_radiation,
              coalesce(w.air_pressure, 1013.25) AS air_pressure,
              CASE WHEN cl.date IS NULL THEN 0 WHEN cl.m IS NULL THEN NULL ELSE greatest(18 - cl.m, 0) END AS hdd,
              CASE WHEN cl.date IS NULL THEN 0 WHEN cl.m IS NULL THEN NULL ELSE greatest(cl.m - 18, 0) END AS cdd
       FROM w LEFT JOIN cl ON cl.subzone_code = w.subzone_code AND cl.date = CAST(w.timestamp AS DATE)),
ew AS (SELECT e2.*, wu.* EXCLUDE (ts_utc, country_code) FROM e2
       LEFT JOIN wu ON wu.ts_utc = e2.timestamp AND wu.country_code = e2.country),
b AS (SELECT CAST(min(timestamp) AS DATE) AS s, CAST(max(timestamp) AS DATE) AS t FROM grid_readings),
dd AS (SELECT d, CAST(date_diff('day', s, d) + 1 AS INTEGER) AS date_id
       FROM (SELECT CAST(unnest(generate_series(s, t, INTERVAL 1 DAY)) AS DATE) AS d, s FROM b)),
gt AS (SELECT psr_code, CAST(row_number() OVER (ORDER BY psr_code) AS INTEGER) AS gid FROM production_types),
wc AS (SELECT condition_type, CAST(row_number() OVER (ORDER BY condition_type) AS INTEGER) AS cid FROM condition_codes),
wz AS (SELECT zone_code, CAST(row_number() OVER (ORDER BY zone_code) AS INTEGER) AS wzid FROM zone_registry),
wide AS ({INDICATOR_PIVOT_SQL}),
ver AS (SELECT country_code, year, population FROM wide WHERE data_quality_score > 0),
bz AS (SELECT r.zone_code, v.year,
              row_number() OVER (ORDER BY r.zone_code, v.year NULLS FIRST) AS bid
       FROM zone_registry r LEFT JOIN ver v ON v.country_code = r.country),
pr AS (SELECT c.country_code, v.year, CAST(coalesce(round(v.population, 0), 0) AS BIGINT) AS population,
              row_number() OVER (ORDER BY c.country_code, v.year NULLS FIRST) AS pid
       FROM (SELECT DISTINCT country AS country_code FROM zone_registry) c LEFT JOIN ver v USING (country_code)),
fy AS (SELECT DISTINCT zone_code, country, year(timestamp) AS y FROM ew),
bzpick AS (SELECT fy.zone_code, fy.y, arg_max(bz.bid, coalesce(bz.year, -1)) AS bid
           FROM fy JOIN bz ON bz.zone_code = fy.zone_code AND (bz.year <= fy.y OR bz.year IS NULL) GROUP BY 1, 2),
prpick AS (SELECT fy.country, fy.y, arg_max(pr.pid, coalesce(pr.year, -1)) AS pid,
                  arg_max(pr.population, coalesce(pr.year, -1)) AS population
           FROM fy JOIN pr ON pr.country_code = fy.country AND (pr.year <= fy.y OR pr.year IS NULL) GROUP BY 1, 2)
SELECT ew.timestamp, ew.zone_code, ew.generation_type, ew.subzone_code, {columns}
FROM ew
LEFT JOIN dd ON dd.d = CAST(ew.timestamp AS DATE)
LEFT JOIN gt ON gt.psr_code = ew.generation_type
LEFT JOIN wc ON wc.condition_type = ew.weather_condition
LEFT JOIN wz ON wz.zone_code = ew.zone_code
LEFT JOIN bzpick ON bzpick.zone_code = ew.zone_code AND bzpick.y = year(ew.timestamp)
LEFT JOIN prpick ON prpick.country = ew.country AND prpick.y = year(ew.timestamp)
"""


FACT_ENERGY_WEATHER_SQL = _fact_sql()
SQL["fact_energy_weather"] = FACT_ENERGY_WEATHER_SQL


def _dimension_sql() -> tuple[str, str]:
    from voltstack.plans.indicator_jobs import ENERGY_POVERTY_CASE_SQL, INDICATOR_PIVOT_SQL, PROFILE_CLASS_CASE_SQL, _default_case
    pov = _default_case("poverty_by_degree_of_urbanization", *I.COUNTRY_DEFAULTS["poverty_by_degree_of_urbanization"])
    heat = _default_case("primary_heating_type", *I.HEATING_IMPUTE)
    profile = f"""
WITH wide AS ({INDICATOR_PIVOT_SQL}),
imp AS (SELECT country_code, year, data_quality_score, gdp_per_capita, unemployment_rate, population, {PROFILE_CLASS_CASE_SQL} AS profile_class,
               CAST({pov} AS DOUBLE) AS pov, coalesce(energy_poverty_rate, {ENERGY_POVERTY_CASE_SQL}) AS epr,
               {heat} AS heat FROM wide),
ver AS (SELECT *, lead(year) OVER (PARTITION BY country_code ORDER BY year) AS nxt FROM imp
        WHERE data_quality_score > 0),
cz AS (SELECT country AS country_code, min(zone_code) AS bidding_zone_code FROM zone_registry GROUP BY 1),
j AS (SELECT cz.country_code, cz.bidding_zone_code, ver.* EXCLUDE (country_code)
      FROM cz LEFT JOIN ver USING (country_code))
SELECT CAST(row_number() OVER (ORDER BY country_code, year NULLS FIRST) AS INTEGER) AS profile_id, country_code,
       CAST(year AS INTEGER) AS year, CASE WHEN year IS NULL THEN 'Standard' ELSE profile_class END AS profile_name, bidding_zone_code,
       CAST(coalesce(round(gdp_per_capita, 2), 0) AS DECIMAL(12,2)) AS avg_income_level,
       CAST(coalesce(round(unemployment_rate, 2), 0) AS DECIMAL(5,2)) AS unemployment_rate,
       CAST(coalesce(round(pov, 2), 0) AS DECIMAL(5,2)) AS urbanization_rate,
       CAST(coalesce(round(epr, 2), 0) AS DECIMAL(5,2)) AS energy_poverty_rate,
       coalesce(heat, 'Natural Gas') AS primary_heating_type,
       CAST(30 AS DECIMAL(5,2)) AS residential_percentage, CAST(25 AS DECIMAL(5,2)) AS commercial_percentage,
       CAST(45 AS DECIMAL(5,2)) AS industrial_percentage,
       CAST(coalesce(round(population, 0), 0) AS BIGINT) AS population,
       CASE WHEN year IS NULL THEN DATE '2020-01-01' ELSE make_date(year + 1, 1, 1) END AS valid_from,
       CASE WHEN year IS NULL OR nxt IS NULL THEN DATE '9999-12-31' ELSE make_date(nxt, 12, 31) END AS valid_to,
       CASE WHEN year IS NULL OR nxt IS NULL THEN 'Yes' ELSE 'No' END AS is_current
FROM j
"""
    zone = f"""
WITH wide AS ({INDICATOR_PIVOT_SQL}),
ver AS (SELECT *, lead(year) OVER (PARTITION BY country_code ORDER BY year) AS nxt FROM wide
        WHERE data_quality_score > 0),
j AS (SELECT r.zone_code, r.zone_name, r.country, r.timezone, v.* EXCLUDE (country_code, country_name)
      FROM zone_registry r LEFT JOIN ver v ON v.country_code = r.country)
SELECT CAST(row_number() OVER (ORDER BY zone_code, year NULLS FIRST) AS INTEGER) AS bidding_zone_id,
       zone_code AS bidding_zone_code, zone_name AS bidding_zone_name, country AS primary_country, timezone,
       CAST(year AS INTEGER) AS year, coalesce(population, 0) AS population, coalesce(gdp_per_capita, 0) AS gdp_per_capita,
       coalesce(energy_intensity, 0) AS energy_intensity, coalesce(electricity_price_avg, 0) AS electricity_price_avg,
       CASE WHEN year IS NULL THEN DATE '2020-01-01' ELSE make_date(year + 1, 1, 1) END AS valid_from,
       CASE WHEN year IS NULL OR nxt IS NULL THEN DATE '9999-12-31' ELSE make_date(nxt, 12, 31) END AS valid_to,
       CASE WHEN year IS NULL OR nxt IS NULL THEN 'Yes' ELSE 'No' END AS is_current,
       zone_code || '_' || coalesce(CAST(year AS VARCHAR), '') AS business_key
FROM j
"""
    return profile, zone


DIM_SOCIOECONOMIC_PROFILE_SQL, DIM_BIDDING_ZONE_WITHOUT_HASH_SQL = _dimension_sql()
SQL["dim_socioeconomic_profile"] = DIM_SOCIOECONOMIC_PROFILE_SQL

# Jobs over the fact, stated on top of its SQL formulation. Fact keys there are
# either a dimension's key or 0, so a key is an orphan exactly when it is 0.
DIMENSION_KEY_LOOKUP_SQL = f"""
WITH f AS ({FACT_ENERGY_WEATHER_SQL})
SELECT timestamp, zone_code, generation_type, subzone_code, date_id, time_id, generation_type_id,
       weather_condition_id FROM f
"""

FACT_RULE_AUDIT_SQL = f"""
WITH f AS ({FACT_ENERGY_WEATHER_SQL})
SELECT 'missing_date_key' AS rule_name, count(CASE WHEN date_id IS NULL OR date_id = 0 THEN 1 END) AS violations FROM f
UNION ALL SELECT 'missing_time_key', count(CASE WHEN time_id IS NULL OR time_id = 0 THEN 1 END) FROM f
UNION ALL SELECT 'missing_zone_key', count(CASE WHEN bidding_zone_id IS NULL OR bidding_zone_id = 0 THEN 1 END) FROM f
UNION ALL SELECT 'missing_weather_zone_key', count(CASE WHEN weather_zone_id IS NULL OR weather_zone_id = 0 THEN 1 END) FROM f
UNION ALL SELECT 'bad_temperature', count(CASE WHEN temperature_avg < -80 OR temperature_avg > 80 THEN 1 END) FROM f
"""

ORPHAN_KEY_AUDIT_SQL = f"""
WITH f AS ({FACT_ENERGY_WEATHER_SQL})
SELECT 'date_id' AS key_name, count(CASE WHEN date_id = 0 THEN 1 END) AS orphan_count FROM f
UNION ALL SELECT 'time_id', count(CASE WHEN time_id = 0 THEN 1 END) FROM f
UNION ALL SELECT 'bidding_zone_id', count(CASE WHEN bidding_zone_id = 0 THEN 1 END) FROM f
UNION ALL SELECT 'weather_zone_id', count(CASE WHEN weather_zone_id = 0 THEN 1 END) FROM f
UNION ALL SELECT 'generation_type_id', count(CASE WHEN generation_type_id = 0 THEN 1 END) FROM f
UNION ALL SELECT 'weather_condition_id', count(CASE WHEN weather_condition_id = 0 THEN 1 END) FROM f
UNION ALL SELECT 'profile_id', count(CASE WHEN profile_id = 0 THEN 1 END) FROM f
"""

ORPHAN_KEY_REPAIR_SQL = f"""
WITH f AS ({FACT_ENERGY_WEATHER_SQL})
SELECT timestamp, zone_code, generation_type, subzone_code, date_id, time_id, bidding_zone_id, weather_zone_id,
       generation_type_id, weather_condition_id, profile_id,
       CASE WHEN temperature_avg BETWEEN -80 AND 80 THEN temperature_avg END AS temperature_avg
FROM f
"""

SQL.update({
    "dimension_key_lookup": DIMENSION_KEY_LOOKUP_SQL,
    "fact_rule_audit": FACT_RULE_AUDIT_SQL,
    "orphan_key_audit": ORPHAN_KEY_AUDIT_SQL,
    "orphan_key_repair": ORPHAN_KEY_REPAIR_SQL,
})

ASOF_YEAR_LOOKUP_SQL = f"""
WITH cur AS (SELECT * FROM grid_readings
             QUALIFY row_number() OVER (PARTITION BY timestamp, zone_code, data_type, generation_type
                                        ORDER BY loaded_at DESC, quantity DESC NULLS LAST) = 1),
zh AS (SELECT timestamp, zone_code, max(country) AS country FROM cur
       WHERE data_type IN ('actual_load', 'forecast') GROUP BY 1, 2),
bz AS ({DIM_BIDDING_ZONE_WITHOUT_HASH_SQL}),
pr AS ({DIM_SOCIOECONOMIC_PROFILE_SQL}),
b AS (SELECT zh.timestamp, zh.zone_code, arg_max(bz.bidding_zone_id, coalesce(bz.year, -1)) AS bid
      FROM zh JOIN bz ON bz.bidding_zone_code = zh.zone_code AND (bz.year <= year(zh.timestamp) OR bz.year IS NULL)
      GROUP BY 1, 2),
p AS (SELECT zh.timestamp, zh.zone_code, arg_max(pr.profile_id, coalesce(pr.year, -1)) AS pid,
             arg_max(pr.population, coalesce(pr.year, -1)) AS population
      FROM zh JOIN pr ON pr.country_code = zh.country AND (pr.year <= year(zh.timestamp) OR pr.year IS NULL)
      GROUP BY 1, 2)
SELECT zh.timestamp, zh.zone_code, CAST(coalesce(b.bid, 0) AS INTEGER) AS bidding_zone_id,
       CAST(coalesce(p.pid, 0) AS INTEGER) AS profile_id, p.population
FROM zh LEFT JOIN b USING (timestamp, zone_code) LEFT JOIN p USING (timestamp, zone_code)
"""

UNKNOWN_MEMBERS_SQL = f"""
SELECT 'dim_date' AS dimension, CAST(1 AS BIGINT) AS unknown_rows,
       (SELECT count(*) FROM ({DIM_DATE_SQL})) + 1 AS total_rows
UNION ALL SELECT 'dim_time', 1, 25
UNION ALL SELECT 'dim_bidding_zone', 1, (SELECT count(*) FROM ({DIM_BIDDING_ZONE_WITHOUT_HASH_SQL})) + 1
UNION ALL SELECT 'dim_weather_zone', 1, (SELECT count(*) FROM zone_registry) + 1
UNION ALL SELECT 'dim_socioeconomic_profile', 1, (SELECT count(*) FROM ({DIM_SOCIOECONOMIC_PROFILE_SQL})) + 1
UNION ALL SELECT 'dim_generation_type', 1, (SELECT count(*) FROM production_types) + 1
UNION ALL SELECT 'dim_weather_condition', 1, (SELECT count(*) FROM condition_codes) + 1
"""

SQL.update({"asof_year_lookup": ASOF_YEAR_LOOKUP_SQL, "unknown_members": UNKNOWN_MEMBERS_SQL})

MEASURE_ZERO_FILL_SQL = _fact_sql(count_missing=True)
SQL["measure_zero_fill"] = MEASURE_ZERO_FILL_SQL
