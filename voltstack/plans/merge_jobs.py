"""Versioned dimension refresh, upserts and price staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.operators import dimensions as D
from voltstack.operators import energy as E
from voltstack.operators import indicators as I
from voltstack.operators import merge as M
from voltstack.operators import prices as PR
from voltstack.session import apply_job_conf
from voltstack.sources.store import TableStore
from voltstack.sources.tables import Staging

# Tracked columns of the socioeconomic profile versions.
PROFILE_TRACKED = ("bidding_zone_code", "avg_income_level", "unemployment_rate", "urbanization_rate",
                   "energy_poverty_rate", "primary_heating_type", "residential_percentage", "commercial_percentage",
                   "industrial_percentage", "population")


def _staging(spark: SparkSession, data_dir: str) -> Staging:
    apply_job_conf(spark)
    return Staging(spark, data_dir)


def run_date(indicators: DataFrame) -> F.Column:
    """Date of the newest extraction, the effective date of a refresh."""
    return F.to_date(indicators.select(F.max("extracted_at")).scalar())


def zone_dimension_from(indicators: DataFrame, registry: DataFrame, wide: DataFrame | None = None) -> DataFrame:
    return D.dim_bidding_zone(registry, wide if wide is not None else I.indicator_pivot(indicators))


def profile_dimension_from(indicators: DataFrame, registry: DataFrame, wide: DataFrame | None = None) -> DataFrame:
    wide = wide if wide is not None else I.indicator_pivot(indicators)
    dim = D.dim_socioeconomic_profile(registry, I.impute_wide(wide))
    return (dim.withColumn("business_key", F.concat(F.col("country_code"), F.lit("_"),
                                                    F.coalesce(F.col("year").cast("string"), F.lit(""))))
            .withColumn("row_hash", F.md5(D.canonical_text(*PROFILE_TRACKED))))


def zone_merge(st: Staging) -> tuple[DataFrame, DataFrame]:
    """Merge the zone dimension of the newest extraction into the state built from the first one."""
    iv = st.indicator_values
    state = M.initial_versions(zone_dimension_from(I.first_extraction(iv), st.zone_registry))
    staging = zone_dimension_from(iv, st.zone_registry)
    return M.scd2_merge(state, staging, run_date(iv))


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned zone dimension after merging the newest extraction into the first."""
    merged, _ = zone_merge(_staging(spark, data_dir))
    return merged.select("business_key", "valid_from", "valid_to", "is_current", "population", "gdp_per_capita")


def scd2_change_log(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Inserts and updates of one versioned zone merge; the number of each is written beside the log."""
    store = store or TableStore.of(spark, data_dir)
    log = store.replace(zone_merge(_staging(spark, data_dir))[1], "zone_merge_log")
    store.replace(log.groupBy("change_type").agg(F.count(F.lit(1)).alias("changes")), "zone_merge_counts")
    return log


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day-ahead price per UTC hour and zone, aliases resolved to zone codes."""
    st = _staging(spark, data_dir)
    return PR.price_series(st.table("day_ahead_prices", with_landing_order=True), st.zone_registry).select(
        "timestamp", "zone_code", "country", "price")


def zone_code_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price area label mapped to its registry zones and short country code."""
    st = _staging(spark, data_dir)
    return PR.zone_code_normalize(st.day_ahead_prices, st.zone_registry)


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated energy rows with their hour-zone price, plus price-only rows where no fact exists."""
    st = _staging(spark, data_dir)
    facts = E.energy_consolidate(E.current_by_zone_hour(st.grid_readings)).select(
        "timestamp", "zone_code", "generation_type", "actual_consumption", "generation_amount")
    prices = (PR.price_series(st.table("day_ahead_prices", with_landing_order=True), st.zone_registry)
              .filter(F.col("price").isNotNull()).select("timestamp", "zone_code", "price"))
    return M.price_upsert(facts, prices)


def staging_overwrite(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Replace the staged price table with the landed prices, NaN turned into NULL."""
    st = _staging(spark, data_dir)
    store = store or TableStore.of(spark, data_dir)
    p = F.col("price")
    cleaned = st.day_ahead_prices.withColumn("price", F.when(~F.isnan(p), p))
    return store.replace(cleaned, "staging_day_ahead_prices")


GEN_KEY = ["timestamp", "zone_code", "generation_type"]


def current_generation(rows: DataFrame) -> DataFrame:
    """Generation readings reduced to one per key: latest loaded_at, ties to the larger quantity."""
    gen = rows.filter(F.col("data_type") == "generation").select(*GEN_KEY, "quantity", "loaded_at")
    return M.latest_per_key(gen, GEN_KEY, [F.col("loaded_at"), F.col("quantity")])


def generation_upsert(state_rows: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Generation state after applying a batch: batch values replace the state's, per key (NULL-safe type)."""
    state = current_generation(state_rows)
    batch = current_generation(batch_rows)
    return M.upsert(state, batch, GEN_KEY).select(*GEN_KEY, "quantity", "from_batch")


READING_KEY = ["timestamp", "zone_code", "data_type", "generation_type"]


def first_landed(rows: DataFrame) -> DataFrame:
    """One row per reading key: smallest loaded_at, ties to the smaller quantity, NULL quantities last."""
    cols = ["timestamp", "zone_code", "data_type", "generation_type", "quantity", "loaded_at"]
    order = F.struct("loaded_at", F.col("quantity").isNull().alias("no_quantity"), "quantity")
    return (rows.select(*cols).groupBy(*READING_KEY).agg(F.min(order).alias("_r"))
            .select(*READING_KEY, "_r.quantity", "_r.loaded_at"))


COUNTS_SCHEMA = "batch string, accepted long, rejected long"


def append_new_keys(target: DataFrame, source: DataFrame, store: TableStore, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``source`` to append: the first per key among keys absent from ``target``.

    The rows are appended to ``table`` in ``store``, and the numbers of accepted and
    rejected source rows to ``<table>_counts``. Returns both, as written.
    """
    candidates = first_landed(source)
    tk = target.select(*READING_KEY)
    cond = None
    for k in READING_KEY:
        part = candidates[k].eqNullSafe(tk[k])
        cond = part if cond is None else cond & part
    appended = store.replace(candidates.join(tk, cond, "left_anti"), f"{table}_batch")
    store.append(appended, table)
    total = source.select(F.count(F.lit(1))).scalar()
    counts = appended.agg(F.count(F.lit(1)).alias("accepted")).select(
        F.lit(store.current_location(f"{table}_batch")).alias("batch"), "accepted", (total - F.col("accepted")).alias("rejected"))
    store.append(counts, f"{table}_counts")
    return appended, store.read_appended(f"{table}_counts", COUNTS_SCHEMA)


# DuckDB formulations of label resolution, over the staged tables as views.
ZONE_CODE_NORMALIZE_SQL = """
WITH labels AS (SELECT DISTINCT area_code FROM day_ahead_prices),
m AS (SELECT zone_code AS label, zone_code, country, 1 AS strength FROM zone_registry
      UNION ALL SELECT alias, zone_code, country, 2 FROM zone_registry WHERE alias IS NOT NULL
      UNION ALL SELECT country, zone_code, country, 3 FROM zone_registry),
best AS (SELECT * FROM m QUALIFY strength = min(strength) OVER (PARTITION BY label))
SELECT DISTINCT l.area_code, b.zone_code,
       CASE WHEN b.zone_code IS NOT NULL THEN b.country
            WHEN l.area_code LIKE '10Y%' AND substr(l.area_code, 6, 1) = '-'
                 AND regexp_matches(substr(l.area_code, 4, 2), '^[A-Za-z]{2}$') THEN substr(l.area_code, 4, 2)
            ELSE l.area_code END AS short_code
FROM labels l LEFT JOIN best b ON b.label = l.area_code
"""



def _scd2_merge_sql() -> str:
    from voltstack.plans.warehouse_jobs import DIM_BIDDING_ZONE_WITHOUT_HASH_SQL as latest
    first = latest.replace("max(extracted_at)", "min(extracted_at)")
    tracked = ("bidding_zone_name", "primary_country", "population", "gdp_per_capita", "energy_intensity",
               "electricity_price_avg")
    differs = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in tracked)
    return f"""
WITH s AS ({first}), t AS ({latest}),
rd AS (SELECT CAST(max(extracted_at) AS DATE) AS d FROM indicator_values),
j AS (SELECT s.business_key AS sk, t.business_key AS tk, s.population AS sp, s.gdp_per_capita AS sg,
             t.population AS tp, t.gdp_per_capita AS tg, (s.business_key IS NOT NULL AND t.business_key IS NOT NULL
             AND ({differs})) AS changed
      FROM s FULL JOIN t ON s.business_key = t.business_key)
SELECT sk AS business_key, DATE '2020-01-01' AS valid_from,
       CASE WHEN changed THEN rd.d ELSE DATE '9999-12-31' END AS valid_to,
       CASE WHEN changed THEN 'No' ELSE 'Yes' END AS is_current, sp AS population, sg AS gdp_per_capita
FROM j, rd WHERE sk IS NOT NULL
UNION ALL
SELECT tk, rd.d, DATE '9999-12-31', 'Yes', tp, tg FROM j, rd WHERE sk IS NULL OR changed
"""


SCD2_MERGE_SQL = _scd2_merge_sql()

SQL = {"zone_code_normalize": ZONE_CODE_NORMALIZE_SQL, "scd2_merge": SCD2_MERGE_SQL}
