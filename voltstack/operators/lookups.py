"""Key lookups of fact rows against dimensions.

Every lookup is a left equi-join, so the fact keeps its row count. The as-of
lookup (greatest version year not after the fact's year) is turned into an
equi-join by expanding each version into the years it answers for; that
expansion is bounded by versions x years, independent of the fact's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltstack.operators.sizing import bounded_broadcast, row_bound


def year_coverage(versions: DataFrame, key: str, base_year: Column, last_year: Column) -> DataFrame:
    """(key, lookup_year, version columns...): the version answering for each year.

    A version of year Y answers for Y up to the year before the key's next
    version; the newest answers up to ``last_year`` (the newest version year of
    all keys). A version with NULL year counts as valid from the start, here
    ``base_year`` (one before the oldest version year).
    """
    w = Window.partitionBy(key).orderBy(F.col("year").asc_nulls_first(), F.col("_tie"))
    lo = F.coalesce(F.col("year"), base_year)
    nxt = F.lead(F.coalesce(F.col("year"), base_year)).over(w)
    hi = F.coalesce(nxt - 1, F.greatest(last_year, lo))
    spans = versions.withColumn("_lo", lo).withColumn("_hi", hi)
    spans = spans.filter(F.col("_hi") >= F.col("_lo"))
    return spans.select("*", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("lookup_year")).drop("_lo", "_hi")


def asof_year_lookup(facts: DataFrame, fact_key: str, fact_year: Column, versions: DataFrame, version_key: str,
                     id_col: str, carry: tuple[str, ...] = (), lag_years: int = 0,
                     prefer_last: bool = True) -> DataFrame:
    """Add ``id_col`` (and ``carry`` columns) of the version with the greatest year <= fact year - lag.

    A fact with no applicable version gets key 0 and NULL carried columns.
    ``prefer_last`` breaks ties between versions of one year by the larger
    dimension key (else the smaller). The fact year is clamped into the
    versions' year range, so the expansion depends only on the versions.
    """
    tie = F.col(id_col) if prefer_last else -F.col(id_col)
    v = versions.select(F.col(version_key).alias("_vkey"), F.col("year").cast("int").alias("year"), id_col, *carry,
                        tie.alias("_tie"))
    # Year bounds of the (small) version table, read once and used as literals.
    lo, hi, n = v.agg(F.min("year"), F.max("year"), F.count(F.lit(1))).first()
    base_year = F.lit((lo - 1) if lo is not None else 0)
    last_year = F.lit(hi if hi is not None else 0)
    span = (hi - lo + 2) if lo is not None else 1
    cover = year_coverage(v, "_vkey", base_year, last_year)
    cover = (cover.groupBy("_vkey", "lookup_year")
             .agg(F.max(F.struct("year", "_tie", id_col, *carry)).alias("_v"))
             .select("_vkey", "lookup_year", F.col(f"_v.{id_col}").alias(id_col),
                     *[F.col(f"_v.{c}").alias(c) for c in carry]))
    cover = bounded_broadcast(cover, "dimension", known_rows=n * span)
    clamped = F.greatest(F.least(fact_year - lag_years, last_year), base_year)
    joined = facts.withColumn("_fyear", clamped).join(
        cover, (F.col(fact_key) == F.col("_vkey")) & (F.col("_fyear") == F.col("lookup_year")), "left")
    return (joined.withColumn(id_col, F.coalesce(F.col(id_col), F.lit(0)).cast("int"))
            .drop("_vkey", "lookup_year", "_fyear"))


def key_lookup(facts: DataFrame, dim: DataFrame, fact_cols: list[Column], dim_cols: list[str], id_col: str,
               last_wins: bool = True) -> DataFrame:
    """Left equi-join to a dimension by natural key; a miss gives key 0.

    A dimension with duplicate natural keys contributes one key per natural
    key (the last, i.e. largest, when ``last_wins``).
    """
    agg = F.max(id_col) if last_wins else F.min(id_col)
    d = dim.groupBy(*dim_cols).agg(agg.alias(id_col))
    d = bounded_broadcast(d.select(*[F.col(c).alias(f"_d_{c}") for c in dim_cols], id_col), "dimension",
                          known_rows=row_bound(dim))
    cond = None
    for fc, dc in zip(fact_cols, dim_cols):
        part = fc == F.col(f"_d_{dc}")
        cond = part if cond is None else cond & part
    joined = facts.join(d, cond, "left")
    return joined.withColumn(id_col, F.coalesce(F.col(id_col), F.lit(0)).cast("int")).drop(
        *[f"_d_{c}" for c in dim_cols])


# Banded weather categories: key, then inclusive (low, high) ranges of
# temperature, humidity, precipitation and wind speed. The first match wins.
WEATHER_BANDS = (
    (1, (-50, 0), (0, 30), (0, 0.1), (0, 5)),
    (2, (0, 10), (0, 30), (0, 0.1), (5, 15)),
    (3, (0, 10), (30, 70), (0.1, 2), (5, 15)),
    (4, (0, 10), (70, 100), (2, 10), (15, 30)),
    (5, (10, 20), (0, 30), (0, 0.1), (0, 5)),
    (6, (10, 20), (30, 70), (0.1, 2), (5, 15)),
    (7, (10, 20), (70, 100), (2, 10), (15, 30)),
    (8, (20, 30), (0, 30), (0, 0.1), (0, 5)),
    (9, (20, 30), (30, 70), (0.1, 2), (5, 15)),
    (10, (20, 30), (70, 100), (2, 10), (15, 30)),
    (11, (30, 50), (0, 30), (0, 0.1), (0, 5)),
    (12, (30, 50), (30, 70), (0.1, 2), (5, 15)),
    (13, (30, 50), (70, 100), (10, 100), (30, 100)),
)
DEFAULT_BAND = 1


def weather_band(temperature="temperature_avg", humidity="humidity", precipitation="precipitation",
                 wind="wind_speed", bands=WEATHER_BANDS) -> Column:
    """Key of the first band whose inclusive ranges all match; the default band when none does.

    The band list is a fixed literal, so the theta join is a CASE expression
    evaluated in place: no join and no shuffle.
    """
    values = [F.col(c) if isinstance(c, str) else c for c in (temperature, humidity, precipitation, wind)]
    expr = None
    for key, *ranges in bands:
        cond = None
        for v, (lo, hi) in zip(values, ranges):
            part = v.between(F.lit(lo), F.lit(hi))
            cond = part if cond is None else cond & part
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, key) if expr is None else expr.when(cond, key)
    return expr.otherwise(DEFAULT_BAND).cast("int")
