"""Day-ahead prices: area label resolution and one price per zone-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.operators.sizing import bounded_broadcast
from voltstack.sources.tables import LANDING_ORDER


def label_map(registry: DataFrame) -> DataFrame:
    """(label, zone_code, country): a zone code maps to itself; else zones by alias; else zones by country.

    Only the strongest kind of match is kept for each label.
    """
    z = registry.select("zone_code", "alias", "country")
    by_code = z.select(F.col("zone_code").alias("label"), "zone_code", "country", F.lit(1).alias("strength"))
    by_alias = z.filter(F.col("alias").isNotNull()).select(F.col("alias").alias("label"), "zone_code", "country",
                                                           F.lit(2).alias("strength"))
    by_country = z.select(F.col("country").alias("label"), "zone_code", "country", F.lit(3).alias("strength"))
    labels = by_code.unionByName(by_alias).unionByName(by_country)
    best = labels.groupBy("label").agg(F.min("strength").alias("strength"))
    return labels.join(best, ["label", "strength"]).select("label", "zone_code", "country")


def short_code_fallback(label) -> F.Column:
    """Characters 4-5 of a '10Y' label with '-' at position 6 when both are letters, else the label."""
    l = F.col(label) if isinstance(label, str) else label
    cc = F.substring(l, 4, 2)
    return F.when(l.startswith("10Y") & (F.substring(l, 6, 1) == "-") & cc.rlike("^[A-Za-z]{2}$"), cc).otherwise(l)


def zone_code_normalize(labels: DataFrame, registry: DataFrame, label_col: str = "area_code") -> DataFrame:
    """One row per distinct (label, resolved zone); unresolved labels keep a derived short code."""
    m = bounded_broadcast(label_map(registry), "zone_registry")
    distinct = labels.select(F.col(label_col).alias("area_code")).distinct()
    out = distinct.join(m, distinct.area_code == m.label, "left")
    return out.select("area_code", "zone_code",
                      F.when(F.col("zone_code").isNotNull(), F.col("country"))
                      .otherwise(short_code_fallback("area_code")).alias("short_code"))


def resolved_prices(prices: DataFrame, registry: DataFrame) -> DataFrame:
    """Price rows resolved to registry zones (unresolved dropped), NaN as NULL."""
    m = bounded_broadcast(label_map(registry), "zone_registry")
    p = F.col("price")
    return (prices.join(m, prices.area_code == m.label, "inner")
            .withColumn("price", F.when(~F.isnan(p), p))
            .drop("label"))


def price_series(prices: DataFrame, registry: DataFrame) -> DataFrame:
    """One price per (timestamp, zone_code): the non-NULL price placed last in the landed file."""
    r = resolved_prices(prices, registry)
    last = F.max_by(F.col("price"), F.when(F.col("price").isNotNull(), F.col(LANDING_ORDER)))
    return (r.groupBy("timestamp", "zone_code")
            .agg(F.max("country").alias("country"), last.alias("price")))
