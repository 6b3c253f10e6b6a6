"""Country statistics: latest extraction, semester prices, wide pivot, imputations, coverage.

Indicator tables are small (countries x years x datasets), but the code keeps
to distributed primitives: bounded sets such as "all years" travel as scalar
subqueries (evaluated once, inlined as a value) and are exploded per row,
rather than cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Wide column, source dataset_name, for the nine annual indicators.
ANNUAL_INDICATORS = (
    ("population", "population"),
    ("gdp_per_capita", "gdp_per_capita"),
    ("energy_intensity", "energy_intensity"),
    ("unemployment_rate", "unemployment_rate"),
    ("poverty_by_degree_of_urbanization", "poverty_by_degree_of_urbanization"),
    ("service_sector_percentage", "service_sector"),
    ("industry_sector_percentage", "industry_sector"),
    ("avg_household_size", "household_size"),
    ("energy_poverty_rate", "energy_poverty"),
)
PRICE_DATASET = "electricity_prices"
HEATING_DATASET = "heating_systems"

# Default primary heating type by country, used when a country reports heating data.
HEATING_BY_COUNTRY = {
    "District Heating": ("PL", "CZ", "HU", "DK", "SE", "FI", "LT", "LV", "EE"),
    "Electricity": ("FR", "BG", "GR", "PT", "MT", "CY"),
}
DEFAULT_HEATING = "Natural Gas"

# Country defaults for missing wide indicators, then the global default.
COUNTRY_DEFAULTS = {
    "poverty_by_degree_of_urbanization": (
        {"PL": 60, "DE": 77, "FR": 81, "ES": 80, "IT": 70, "CZ": 74, "SK": 54, "HU": 72}, 65),
    "service_sector_percentage": (
        {"PL": 65, "DE": 69, "FR": 79, "ES": 76, "IT": 74, "CZ": 60, "SK": 62, "HU": 65}, 68),
    "industry_sector_percentage": (
        {"PL": 33, "DE": 29, "FR": 19, "ES": 23, "IT": 24, "CZ": 37, "SK": 35, "HU": 31}, 30),
    "avg_household_size": (
        {"PL": 2.6, "DE": 2.0, "FR": 2.2, "ES": 2.5, "IT": 2.3, "CZ": 2.4, "SK": 2.6, "HU": 2.3}, 2.5),
}
# Imputed heating type by country when none was derived.
HEATING_IMPUTE = ({"PL": "District Heating", "CZ": "District Heating", "FR": "Electricity"}, "Natural Gas")

WIDE_COLUMNS = ("population", "gdp_per_capita", "electricity_price_avg", "energy_intensity", "unemployment_rate",
                "poverty_by_degree_of_urbanization", "service_sector_percentage", "industry_sector_percentage",
                "avg_household_size", "energy_poverty_rate")


def no_nan(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def latest_extraction(indicators: DataFrame) -> DataFrame:
    """Rows of the newest extraction run (max extracted_at)."""
    newest = indicators.select(F.max("extracted_at")).scalar()
    return indicators.filter(F.col("extracted_at") == newest)


def first_extraction(indicators: DataFrame) -> DataFrame:
    oldest = indicators.select(F.min("extracted_at")).scalar()
    return indicators.filter(F.col("extracted_at") == oldest)


def period_year(tp="time_period") -> Column:
    """Year of a period: ``YYYY`` or the four digits before ``-S`` of ``YYYY-Sn``."""
    t = F.col(tp) if isinstance(tp, str) else tp
    semester = F.regexp_extract(t, r"(\d{4})-S", 1)
    plain = F.regexp_extract(t, r"^(\d{4})", 1)
    return F.when(semester != "", semester).otherwise(F.when(plain != "", plain)).try_cast("int")


def clean_latest(indicators: DataFrame) -> DataFrame:
    """Latest extraction, exact repeats collapsed, NaN as NULL."""
    return latest_extraction(indicators).distinct().withColumn("value", no_nan("value"))


def semester_average(clean: DataFrame) -> DataFrame:
    """Yearly electricity price per country: mean of non-NULL semester prices."""
    return (clean.filter(F.col("dataset_name") == PRICE_DATASET)
            .groupBy("country_code", period_year().alias("year"))
            .agg(F.avg("value").alias("electricity_price_avg"))
            .filter(F.col("year").isNotNull()))


def heating_type_expr(country="country_code") -> Column:
    c = F.col(country)
    expr = None
    for heating, countries in HEATING_BY_COUNTRY.items():
        expr = F.when(c.isin(*countries), heating) if expr is None else expr.when(c.isin(*countries), heating)
    return expr.otherwise(DEFAULT_HEATING)


def heating_reporting_countries(clean: DataFrame) -> DataFrame:
    """Countries whose newest heating_systems row has a value, with their default heating type."""
    newest = (clean.filter(F.col("dataset_name") == HEATING_DATASET)
              .groupBy("country_code")
              .agg(F.max(F.struct("time_period", F.col("value").isNotNull().alias("has"))).alias("n")))
    return (newest.filter(F.col("n.has"))
            .select("country_code", heating_type_expr().alias("primary_heating_type")))


def indicator_pivot(indicators: DataFrame) -> DataFrame:
    """Every country by every year with the eleven indicators and a quality score."""
    clean = clean_latest(indicators)
    annual = [ds for _, ds in ANNUAL_INDICATORS]
    cells = (clean.filter(F.col("dataset_name").isin(*annual))
             .groupBy("country_code", period_year().alias("year"))
             .pivot("dataset_name", annual).agg(F.max("value")))
    for wide, ds in ANNUAL_INDICATORS:
        if wide != ds:
            cells = cells.withColumnRenamed(ds, wide)
    years = clean.select(F.array_sort(F.collect_set(period_year()))).scalar()
    names = clean.groupBy("country_code").agg(F.max("country_name").alias("country_name"))
    spine = names.select("country_code", "country_name", F.explode(years).alias("year"))
    wide = (spine.join(cells, ["country_code", "year"], "left")
            .join(semester_average(clean), ["country_code", "year"], "left")
            .join(heating_reporting_countries(clean), "country_code", "left"))
    present = [F.col(c).isNotNull().cast("int") for c in WIDE_COLUMNS] + \
              [F.col("primary_heating_type").isNotNull().cast("int")]
    score = present[0]
    for p in present[1:]:
        score = score + p
    return wide.select("country_code", F.col("year").cast("int"),
                       F.coalesce("country_name", "country_code").alias("country_name"),
                       *WIDE_COLUMNS, "primary_heating_type", score.cast("int").alias("data_quality_score"))


def _lookup(country: Column, mapping: dict, default) -> Column:
    expr = None
    for code, value in mapping.items():
        expr = F.when(country == code, F.lit(value)) if expr is None else expr.when(country == code, F.lit(value))
    return expr.otherwise(F.lit(default))


def country_default_impute(wide: DataFrame) -> DataFrame:
    """Missing wide indicators take the country default, else the global one; observed values stay."""
    c = F.col("country_code")
    out = wide
    for column, (mapping, default) in COUNTRY_DEFAULTS.items():
        out = out.withColumn(column, F.coalesce(F.col(column), _lookup(c, mapping, default).cast("double")))
    mapping, default = HEATING_IMPUTE
    return out.withColumn("primary_heating_type", F.coalesce(F.col("primary_heating_type"), _lookup(c, mapping, default)))


def energy_poverty_estimate(gdp="gdp_per_capita") -> Column:
    """Energy poverty rate from GDP per capita bands; NULL without GDP."""
    g = F.col(gdp)
    return (F.when(g.isNull(), F.lit(None).cast("double"))
            .when(g > 40000, F.lit(3.0)).when(g > 25000, F.lit(8.0)).when(g > 15000, F.lit(15.0))
            .otherwise(F.lit(25.0)))


def energy_poverty_impute(wide: DataFrame) -> DataFrame:
    imputed = F.col("energy_poverty_rate").isNull() & F.col("gdp_per_capita").isNotNull()
    return (wide.withColumn("imputed", imputed)
            .withColumn("energy_poverty_rate", F.coalesce(F.col("energy_poverty_rate"), energy_poverty_estimate())))


def income_profile_class(gdp="gdp_per_capita", unemployment="unemployment_rate") -> Column:
    """Income and unemployment profile; NULL inputs count as 0, boundaries fall to the lower class."""
    g = F.coalesce(F.col(gdp), F.lit(0))
    u = F.coalesce(F.col(unemployment), F.lit(0))
    return (F.when((g > 40000) & (u < 5), "High Income - Low Unemployment")
            .when(g > 40000, "High Income - Moderate Unemployment")
            .when((g > 25000) & (u < 8), "Middle Income - Low Unemployment")
            .when(g > 25000, "Middle Income - High Unemployment")
            .otherwise("Lower Middle Income"))


def implausible_indicator(value="value", dataset="dataset_name", sector_rule: bool = False) -> Column:
    """The value, NULL when implausible: household size above 10 (and, opt-in, a sector share above 100)."""
    v = no_nan(value)
    d = F.col(dataset)
    bad = (d == "household_size") & (v > 10)
    if sector_rule:
        bad = bad | (d.isin("service_sector", "industry_sector") & (v > 100))
    return F.when(~F.coalesce(bad, F.lit(False)), v)


def indicator_wide_imputed(indicators: DataFrame) -> DataFrame:
    """Pivot, household size above 10 to NULL, then country defaults, energy poverty and profile class."""
    return impute_wide(indicator_pivot(indicators))


def impute_wide(wide: DataFrame) -> DataFrame:
    """Imputations of :func:`indicator_wide_imputed` applied to an existing wide table."""
    wide = wide.withColumn("avg_household_size",
                           F.when(~(F.col("avg_household_size") > 10), F.col("avg_household_size")))
    wide = energy_poverty_impute(country_default_impute(wide))
    return wide.withColumn("profile_class", income_profile_class())


def indicator_scaffold(indicators: DataFrame, first_year: int = 2020) -> DataFrame:
    """Every dataset x country x period from ``first_year``; NULL and flagged where the latest extraction has no row.

    Datasets, countries and years are those of all extractions.
    """
    clean = clean_latest(indicators)
    countries = indicators.select(F.array_sort(F.collect_set("country_code"))).scalar()
    last_year = indicators.select(F.max(period_year())).scalar()
    years = F.when(last_year >= first_year, F.sequence(F.lit(first_year), last_year)).otherwise(F.array())
    datasets = indicators.select("dataset_name").distinct()
    by_year = (datasets.select("dataset_name", F.explode(countries).alias("country_code"))
               .select("dataset_name", "country_code", F.explode(years).alias("year")))
    y = F.col("year").cast("string")
    periods = F.when(F.col("dataset_name") == PRICE_DATASET,
                     F.array(F.concat(y, F.lit("-S1")), F.concat(y, F.lit("-S2")))).otherwise(F.array(y))
    spine = by_year.select("dataset_name", "country_code", F.explode(periods).alias("time_period"))
    values = (clean.groupBy("dataset_name", "country_code", "time_period")
              .agg(F.max("value").alias("value"), F.lit(False).alias("is_scaffold")))
    return (spine.join(values, ["dataset_name", "country_code", "time_period"], "left")
            .select("dataset_name", "country_code", "time_period", "value",
                    F.coalesce(F.col("is_scaffold"), F.lit(True)).alias("is_scaffold")))


def latest_per_key(wide: DataFrame) -> DataFrame:
    """Per country the newest year with data (score > 0), else its newest year."""
    best = F.max(F.struct((F.col("data_quality_score") > 0).alias("has_data"), "year", "population",
                          "gdp_per_capita", "energy_intensity", "electricity_price_avg")).alias("b")
    return wide.groupBy("country_code").agg(best).select(
        "country_code", "b.year", "b.population", "b.gdp_per_capita", "b.energy_intensity", "b.electricity_price_avg")


def dataset_coverage(indicators: DataFrame) -> DataFrame:
    """Rows, non-NULL rows, coverage and status per dataset, plus a TOTAL row with the overall grade."""
    latest = latest_extraction(indicators)
    per = latest.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(no_nan("value")).alias("non_null_rows"))
    pct = F.round(F.col("non_null_rows") * 100.0 / F.col("rows"), 2)
    status = (F.when(F.col("rows") == 0, "EMPTY").when(pct >= 50, "GOOD").when(pct > 0, "POOR").otherwise("NO_DATA"))
    per = per.select("dataset_name", "rows", "non_null_rows",
                     F.when(F.col("rows") > 0, pct).otherwise(F.lit(0.0)).alias("coverage_pct"), status.alias("status"))
    good_share = F.sum((F.col("status") == "GOOD").cast("long")) * 100.0 / F.count(F.lit(1))
    grade = (F.when(good_share >= 80, "EXCELLENT").when(good_share >= 60, "GOOD").when(good_share >= 40, "FAIR")
             .otherwise("POOR"))
    total = per.agg(F.lit("TOTAL").alias("dataset_name"), F.sum("rows").alias("rows"),
                    F.sum("non_null_rows").alias("non_null_rows"),
                    F.round(F.sum("non_null_rows") * 100.0 / F.sum("rows"), 2).alias("coverage_pct"),
                    grade.alias("status"))
    return per.unionByName(total)


def quality_summary(wide: DataFrame) -> DataFrame:
    """Score histogram with the table's totals repeated on every row."""
    hist = wide.groupBy("data_quality_score").agg(F.count(F.lit(1)).alias("score_count"))
    totals = wide.agg(F.count(F.lit(1)).alias("profiles"), F.count_distinct("country_code").alias("countries"),
                      F.count_distinct("year").alias("years"),
                      F.round(F.avg("data_quality_score"), 1).alias("mean_score"),
                      F.count_if(F.col("data_quality_score") >= 10).alias("complete_profiles"))
    t = totals.select(F.struct(*totals.columns)).scalar()
    return hist.select("data_quality_score", "score_count",
                       *[t.getField(c).alias(c) for c in totals.columns])


def best_profile(wide: DataFrame) -> DataFrame:
    """The country-year with the highest score; ties to the smallest country, then the greatest year."""
    return (wide.orderBy(F.col("data_quality_score").desc(), F.col("country_code").asc(), F.col("year").desc())
            .limit(1).select("country_code", "year", "data_quality_score"))


def validity_intervals(versions: DataFrame, key: str = "country_code") -> DataFrame:
    """Validity of each version year: 1 Jan of year+1 to 31 Dec of the next version's year; last open and current."""
    nxt = F.lead("year").over(Window.partitionBy(key).orderBy("year"))
    return (versions.withColumn("_next", nxt)
            .withColumn("valid_from", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
            .withColumn("valid_to", F.when(F.col("_next").isNull(), F.lit("9999-12-31").cast("date"))
                        .otherwise(F.make_date(F.col("_next"), F.lit(12), F.lit(31))))
            .withColumn("is_current", F.when(F.col("_next").isNull(), "Yes").otherwise("No"))
            .drop("_next"))
