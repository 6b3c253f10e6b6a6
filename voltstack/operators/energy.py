"""Energy series: current readings, stacking, consolidation, shares and deviations.

All operators here are keyed by (timestamp, zone_code) or a finer key, so the
current readings are hash-partitioned on (timestamp, zone_code) once and every
later aggregate and window reuses that partitioning instead of shuffling again.
Zones are few, so the time column is part of the partition key to spread the
work; a zone that holds a third of the rows still splits across hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Production codes counted as renewable in the renewable share: biomass,
# geothermal, hydro run-of-river, hydro reservoir, marine, other renewable,
# solar, wind offshore, wind onshore. Pumped storage (B10) is not among them.
RENEWABLE_CODES = ("B01", "B09", "B11", "B12", "B13", "B15", "B16", "B18", "B19")

LOAD_TYPES = ("actual_load", "forecast")
READING_KEY = ("timestamp", "zone_code", "data_type", "generation_type")
ZONE_HOUR = ("timestamp", "zone_code")


def by_zone_hour(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition readings by (timestamp, zone_code) for the operators below."""
    if partitions:
        return readings.repartition(partitions, *ZONE_HOUR)
    return readings.repartition(*ZONE_HOUR)


def current_by_zone_hour(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Current readings, hash-partitioned by (timestamp, zone_code).

    De-duplication runs first: its partial aggregation collapses copies of a
    reading before any shuffle, so a key repeated many times never lands whole
    in one task. Only the reduced rows are then partitioned for the zone-hour
    operators.
    """
    return by_zone_hour(current_readings(readings), partitions)


def current_readings(readings: DataFrame) -> DataFrame:
    """One row per reading key: the latest delivery.

    Key is (timestamp, zone_code, data_type, generation_type) with NULL type a
    group of its own. The row with the greatest ``loaded_at`` wins; ties go to
    the larger quantity, a NULL quantity losing to any value. Exact repeats
    collapse. A single partial-plus-final aggregate, no sort.
    """
    best = F.max(F.struct("loaded_at", "quantity", "country", "zone_name")).alias("best")
    return (readings.groupBy(*READING_KEY).agg(best)
            .select(*READING_KEY, "best.quantity", "best.country", "best.zone_name", "best.loaded_at"))


def energy_union(readings: DataFrame) -> DataFrame:
    """Stack load, forecast and generation rows into one NULL-padded frame.

    One row per input row with a known data type, repeats kept; the quantity
    goes to the measure column of its kind.
    """
    q = F.col("quantity")
    dt = F.col("data_type")
    return (readings.filter(dt.isin("actual_load", "forecast", "generation"))
            .select("timestamp", "country", "zone_code", "generation_type",
                    F.when(dt == "actual_load", q).alias("actual_consumption"),
                    F.when(dt == "forecast", q).alias("forecasted_consumption"),
                    F.when(dt == "generation", q).alias("generation_amount"),
                    "loaded_at"))


def _dec(c, p: int = 18, s: int = 2):
    return c.cast(f"decimal({p},{s})")


def zone_hour_sums(current: DataFrame) -> DataFrame:
    """Sums per (timestamp, zone_code) and generation type over current readings.

    Returns one row per generation type present (``is_generation`` true), and
    one load row per zone-hour (``is_generation`` false) carrying the actual
    and forecast sums. Sums are NULL when every input is NULL or absent.
    """
    dt = F.col("data_type")
    q = F.col("quantity")
    is_gen = dt == "generation"
    return (current.filter(dt.isin("actual_load", "forecast", "generation"))
            .groupBy("timestamp", "zone_code", is_gen.alias("is_generation"),
                     F.when(is_gen, F.col("generation_type")).alias("generation_type"))
            .agg(F.max("country").alias("country"),
                 _dec(F.sum(F.when(dt == "actual_load", q))).alias("actual_consumption"),
                 _dec(F.sum(F.when(dt == "forecast", q))).alias("forecasted_consumption"),
                 _dec(F.sum(F.when(is_gen, q))).alias("generation_amount")))


def energy_consolidate(current: DataFrame) -> DataFrame:
    """Actual and forecast load per zone-hour, repeated on each generation type's row.

    One row per (timestamp, zone_code, generation_type) present among the
    generation readings (a NULL type is its own row), with that type's summed
    generation; a zone-hour without generation gets one row with NULL type and
    amount. Load is never summed across types.
    """
    sums = zone_hour_sums(current)
    w = Window.partitionBy(*ZONE_HOUR)
    load_row = ~F.col("is_generation")
    spread = sums.select(
        "timestamp", "zone_code", "generation_type", "is_generation", "generation_amount",
        F.max(F.when(load_row, F.col("actual_consumption"))).over(w).alias("actual_consumption"),
        F.max(F.when(load_row, F.col("forecasted_consumption"))).over(w).alias("forecasted_consumption"),
        F.max("country").over(w).alias("country"),
        F.max(F.col("is_generation").cast("int")).over(w).alias("has_generation"))
    return (spread.filter(F.col("is_generation") | (F.col("has_generation") == 0))
            .select("timestamp", "country", "zone_code", "generation_type",
                    "actual_consumption", "forecasted_consumption", "generation_amount"))


def renewable_share(consolidated: DataFrame, renewable_codes=RENEWABLE_CODES) -> DataFrame:
    """Add ``renewable_percentage``: a renewable row's share of its zone-hour generation.

    total = sum of non-NULL amounts over (timestamp, zone_code). The share is
    amount / total x 100, rounded half up to 2 places, for renewable codes with
    a non-NULL amount and a positive total; otherwise 0.
    """
    total = F.sum("generation_amount").over(Window.partitionBy(*ZONE_HOUR))
    amount = F.col("generation_amount")
    share = F.round(amount * 100 / total, 2)
    pct = (F.when(F.col("generation_type").isin(*renewable_codes) & amount.isNotNull() & (total > 0),
                  share).otherwise(F.lit(0)))
    return consolidated.withColumn("renewable_percentage", pct.try_cast("decimal(5,2)"))


def deviation_expr(actual, forecast):
    """(forecast - actual) / actual x 100 rounded half up to 2 places; NULL unless actual > 0."""
    ratio = F.round((forecast - actual) * 100 / actual, 2)
    return F.when(actual.isNotNull() & forecast.isNotNull() & (actual > 0),
                  ratio.try_cast("decimal(10,2)"))


def forecast_deviation(current: DataFrame) -> DataFrame:
    """Per zone-hour with any load or forecast reading: summed actual and forecast and their deviation."""
    load = zone_hour_sums(current).filter(~F.col("is_generation"))
    a, f = F.col("actual_consumption"), F.col("forecasted_consumption")
    return load.select("timestamp", "zone_code", "country", "actual_consumption", "forecasted_consumption",
                       deviation_expr(a, f).alias("consumption_deviation"))


def actual_forecast_align(current: DataFrame) -> DataFrame:
    """Actual and forecast load side by side over the union of their zone-hours.

    Expressed as one aggregate over the current load rows rather than a full
    outer join: both sides share the key and the partitioning, so no second
    shuffle and no join is needed.
    """
    dt = F.col("data_type")
    return (current.filter(dt.isin(*LOAD_TYPES))
            .groupBy(*ZONE_HOUR)
            .agg(F.max(F.when(dt == "actual_load", F.col("quantity"))).alias("actual_load"),
                 F.max(F.when(dt == "forecast", F.col("quantity"))).alias("forecasted_load")))


def generation_by_type(current: DataFrame, codes: list[str]) -> DataFrame:
    """Current generation with one row per zone-hour and one column per production code, NULL where absent.

    A single aggregate by zone-hour. ``pivot`` would first group by zone-hour and
    type, which keeps every reading of a partition in memory once more.
    """
    columns = [F.max(F.when(F.col("generation_type") == code, F.col("quantity"))).alias(code) for code in codes]
    generation = current.filter((F.col("data_type") == "generation") & F.col("generation_type").isNotNull())
    return generation.groupBy(*ZONE_HOUR).agg(*columns)


def generation_unpivot(wide: DataFrame, id_columns=("timestamp", "zone_code"),
                       type_columns: list[str] | None = None) -> DataFrame:
    """Turn one column per production type into (…, production_type, generation) rows, NULLs dropped."""
    if type_columns is None:
        type_columns = [c for c in wide.columns if c not in id_columns]
    long = wide.unpivot(list(id_columns), type_columns, "production_type", "generation")
    return long.filter(F.col("generation").isNotNull())


def filter_scope(readings: DataFrame, countries=("PL", "DE", "FR"),
                 start: str = "2024-03-01 00:00:00", end: str = "2024-03-31 23:59:59") -> DataFrame:
    """Readings of the listed countries within an inclusive time range.

    Both predicates are plain comparisons on stored columns, so they reach the
    Parquet scan as pushed filters and prune row groups.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return readings.filter(F.col("country").isin(*countries) & F.col("timestamp").between(lo, hi))


def zone_hour_profile(current: DataFrame, renewable_codes=RENEWABLE_CODES) -> DataFrame:
    """Per zone-hour with any load or forecast reading: load sums, deviation and renewable share.

    ``renewable_share_pct`` is the sum of the renewable rows' shares (each
    rounded as in :func:`renewable_share`), 0 without generation. Computed from
    one pass of per-type sums: a window for the generation total, then one
    aggregate per zone-hour, all inside the (timestamp, zone_code) partitioning.
    """
    sums = zone_hour_sums(current)
    total = F.sum("generation_amount").over(Window.partitionBy(*ZONE_HOUR))
    amount = F.col("generation_amount")
    share = F.when(F.col("is_generation") & F.col("generation_type").isin(*renewable_codes)
                   & amount.isNotNull() & (total > 0),
                   F.round(amount * 100 / total, 2).try_cast("decimal(5,2)"))
    load_row = ~F.col("is_generation")
    per = (sums.withColumn("_share", share)
           .groupBy(*ZONE_HOUR)
           .agg(F.max("country").alias("country"),
                F.max(load_row.cast("int")).alias("_has_load"),
                F.max(F.when(load_row, F.col("actual_consumption"))).alias("actual_consumption"),
                F.max(F.when(load_row, F.col("forecasted_consumption"))).alias("forecasted_consumption"),
                F.sum("_share").alias("_share_sum")))
    a, f = F.col("actual_consumption"), F.col("forecasted_consumption")
    return (per.filter(F.col("_has_load") == 1)
            .select("timestamp", "zone_code", "country", "actual_consumption", "forecasted_consumption",
                    deviation_expr(a, f).alias("consumption_deviation"),
                    F.round(F.coalesce(F.col("_share_sum"), F.lit(0)), 2).try_cast("decimal(5,2)")
                    .alias("renewable_share_pct")))
