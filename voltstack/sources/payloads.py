"""Decoders of landed API payloads.

Landed payloads are rows ``(payload_id, source, request_key, priority,
payload)``. Each decoder is a narrow transform (``from_xml`` / ``from_json``
with a declared schema, then ``explode``), so decoding runs in parallel over
payloads with no shuffle; only the de-duplication of decoded keys shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType
D = T.DoubleType


def _f(name: str, dtype) -> T.StructField:
    return T.StructField(name, dtype, True)


def spread_payloads(payloads: DataFrame) -> DataFrame:
    """Spread payload rows evenly before parsing them, over as many tasks as the session's settings give their volume."""
    return payloads.repartition("payload_id")


# --------------------------------------------------------------------- grid XML
_POINT = T.StructType([_f("position", S()), _f("quantity", S())])
_PERIOD = T.StructType([
    _f("timeInterval", T.StructType([_f("start", S()), _f("end", S())])),
    _f("resolution", S()),
    _f("Point", T.ArrayType(_POINT)),
])
_SERIES = T.StructType([
    _f("outBiddingZone_Domain.mRID", S()),
    _f("inBiddingZone_Domain.mRID", S()),
    _f("MktPSRType", T.StructType([_f("psrType", S())])),
    _f("Period", T.ArrayType(_PERIOD)),
])
GRID_DOCUMENT = T.StructType([
    _f("type", S()),
    _f("process.processType", S()),
    _f("TimeSeries", T.ArrayType(_SERIES)),
    _f("Reason", T.ArrayType(T.StructType([_f("code", S()), _f("text", S())]))),
    _f("_corrupt_record", S()),
])
_XML_OPTIONS = {"excludeAttribute": "true", "mode": "PERMISSIVE",
                "columnNameOfCorruptRecord": "_corrupt_record"}

# Root element name after an optional XML declaration and comments, without a prefix.
_ROOT_PATTERN = r"^\s*(?:<\?[^>]*\?>\s*)?(?:<!--[\s\S]*?-->\s*)*<(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)"

# Document type and process type pairs of the staged series kinds.
GRID_KINDS = (("A65", "A16", "actual_load"), ("A65", "A01", "forecast"), ("A75", "A16", "generation"))


def _ntz(text: Column, pattern: str, regex: str) -> Column:
    """Parse text as a timestamp without zone when it matches ``regex``, else NULL."""
    return F.when(text.rlike(regex), F.to_timestamp_ntz(text, F.lit(pattern)))


def iso_minute_utc(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mmZ`` (seconds optional) as a UTC timestamp without zone."""
    bare = F.regexp_replace(F.trim(text), "Z$", "")
    return F.coalesce(_ntz(bare, "yyyy-MM-dd'T'HH:mm", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"),
                      _ntz(bare, "yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"))


def resolution_minutes(resolution: Column) -> Column:
    """PTnM: n minutes; PTnH: n hours; anything else 60 minutes."""
    r = F.trim(resolution)
    mins = F.regexp_extract(r, r"^PT(\d+)M$", 1)
    hours = F.regexp_extract(r, r"^PT(\d+)H$", 1)
    return (F.when(mins != "", mins.try_cast("int"))
            .when(hours != "", hours.try_cast("int") * 60)
            .otherwise(F.lit(60)))


def parse_grid(payloads: DataFrame) -> DataFrame:
    """Grid payloads with their root element and parsed document."""
    return (payloads.filter(F.col("source") == "grid")
            .select("payload_id", "request_key", "priority",
                    F.regexp_extract("payload", _ROOT_PATTERN, 1).alias("root"),
                    F.from_xml("payload", GRID_DOCUMENT, _XML_OPTIONS).alias("doc")))


def grid_points(parsed: DataFrame) -> DataFrame:
    """One row per Point with position and quantity in every Period with a start.

    Carries series, period and point ordinals (1-based, document order), the
    Period start and resolution, zone, production type and document kind.
    """
    docs = parsed.filter((F.col("root") == "GL_MarketDocument") & F.col("doc._corrupt_record").isNull())
    series = docs.select("payload_id", F.col("doc.type").alias("doc_type"),
                         F.col("doc.`process.processType`").alias("process_type"),
                         F.posexplode("doc.TimeSeries").alias("s_pos", "s"))
    periods = series.select(
        "payload_id", "doc_type", "process_type", (F.col("s_pos") + 1).alias("series"),
        F.coalesce(F.trim("s.`outBiddingZone_Domain.mRID`"), F.trim("s.`inBiddingZone_Domain.mRID`")).alias("zone_code"),
        F.trim("s.MktPSRType.psrType").alias("generation_type"),
        F.posexplode("s.Period").alias("p_pos", "p"))
    points = periods.select(
        "payload_id", "doc_type", "process_type", "series", (F.col("p_pos") + 1).alias("period"),
        "zone_code", "generation_type",
        iso_minute_utc(F.col("p.timeInterval.start")).alias("period_start"),
        resolution_minutes(F.col("p.resolution")).alias("resolution_minutes"),
        F.posexplode("p.Point").alias("pt_pos", "pt"))
    return (points.select(
        "payload_id", "doc_type", "process_type", "series", "period", (F.col("pt_pos") + 1).alias("point"),
        "zone_code", "generation_type", "period_start", "resolution_minutes",
        F.trim("pt.position").try_cast("int").alias("position"),
        F.trim("pt.quantity").alias("quantity_text"))
        .filter(F.col("period_start").isNotNull() & F.col("position").isNotNull()
                & F.col("quantity_text").isNotNull() & (F.col("quantity_text") != "")))


def grid_kind(doc_type: Column, process_type: Column) -> Column:
    expr = None
    for dt, pt, kind in GRID_KINDS:
        cond = (doc_type == dt) & (process_type == pt)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr


def step_time(start: Column, position: Column, minutes: Column) -> Column:
    return start + F.make_dt_interval(F.lit(0), F.lit(0), (position - 1) * minutes)


def grid_xml_points(parsed: DataFrame) -> DataFrame:
    """Points stepping one hour per position whatever the resolution."""
    pts = grid_points(parsed)
    return pts.select("payload_id", F.col("series").cast("int"), F.col("period").cast("int"), "position",
                      step_time(F.col("period_start"), F.col("position"), F.lit(60)).alias("timestamp"),
                      "zone_code", "generation_type",
                      F.col("quantity_text").try_cast("double").alias("quantity"))


def resolved_points(parsed: DataFrame) -> DataFrame:
    """Points stepped by their Period's resolution, with document kind and document order."""
    pts = grid_points(parsed)
    return pts.select(
        "payload_id", "zone_code", "generation_type", "resolution_minutes", "quantity_text",
        grid_kind(F.col("doc_type"), F.col("process_type")).alias("data_type"),
        step_time(F.col("period_start"), F.col("position"), F.col("resolution_minutes")).alias("timestamp"),
        F.struct("series", "period", "point").alias("doc_order"))


def grid_xml_resolution(parsed: DataFrame) -> DataFrame:
    """One row per (payload_id, zone_code, generation_type, timestamp): the last point in document order."""
    pts = resolved_points(parsed)
    best = F.max(F.struct("doc_order", "resolution_minutes", "quantity_text", "data_type")).alias("b")
    return (pts.groupBy("payload_id", "zone_code", "generation_type", "timestamp").agg(best)
            .select("payload_id", "zone_code", "generation_type", "timestamp",
                    F.col("b.resolution_minutes").cast("int").alias("resolution_minutes"),
                    F.col("b.quantity_text").try_cast("double").alias("quantity"),
                    F.col("b.data_type").alias("data_type")))


def grid_xml_rejects(parsed: DataFrame) -> DataFrame:
    """Grid payloads that are not a GL_MarketDocument with at least one TimeSeries.

    kind: acknowledgement (with reason code and text), malformed (not
    well-formed XML), no_series (well-formed, no TimeSeries).
    """
    corrupt = F.col("doc._corrupt_record").isNotNull() | F.col("doc").isNull() | (F.col("root") == "")
    is_ack = (F.col("root") == "Acknowledgement_MarketDocument") & ~corrupt
    has_series = (F.col("root") == "GL_MarketDocument") & ~corrupt & (F.coalesce(F.size("doc.TimeSeries"), F.lit(0)) > 0)
    reason = F.col("doc.Reason")[0]
    return (parsed.filter(~has_series)
            .select("payload_id", "request_key",
                    F.when(corrupt, "malformed").when(is_ack, "acknowledgement").otherwise("no_series").alias("kind"),
                    F.when(is_ack, F.trim(reason["code"])).alias("reason_code"),
                    F.when(is_ack, F.trim(reason["text"])).alias("reason_text")))


def grid_series_tag(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolution-stepped points labelled with data type, zone name and country."""
    pts = grid_xml_resolution(parsed)
    zones = registry.select("zone_code", "zone_name", "country")
    return (pts.join(zones, "zone_code", "left")
            .select("payload_id", "zone_code", "generation_type", "timestamp", "data_type",
                    "zone_name", "country", "quantity"))


def grid_staged_rows(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """Staged series rows decoded from grid payloads.

    One row per (timestamp, zone_code, data_type, generation_type) of a known
    kind: the greatest payload_id wins, then the later point in that payload.
    The quantity text is rounded half up to 2 places.
    """
    pts = resolved_points(parsed).filter(F.col("data_type").isNotNull())
    best = F.max(F.struct("payload_id", "doc_order", "quantity_text")).alias("b")
    rows = (pts.groupBy("timestamp", "zone_code", "data_type", "generation_type").agg(best)
            .select("timestamp", "zone_code", "data_type", "generation_type",
                    F.col("b.quantity_text").try_cast("decimal(15,2)").alias("quantity"),
                    F.col("b.payload_id").alias("payload_id")))
    zones = registry.select("zone_code", "zone_name", "country")
    return (rows.join(zones, "zone_code", "left")
            .select("timestamp", "zone_code", "data_type", "generation_type", "quantity",
                    "zone_name", "country", "payload_id"))


def grid_has_data(parsed: DataFrame) -> Column:
    """True for a well-formed GL_MarketDocument with at least one Point carrying a quantity.

    Nested ``exists`` over the parsed document: no explode and no shuffle.
    """
    def has_qty(pt):
        return F.coalesce(F.trim(pt["quantity"]) != "", F.lit(False))

    has_point = F.exists(F.col("doc.TimeSeries"),
                         lambda ts: F.exists(ts["Period"], lambda p: F.exists(p["Point"], has_qty)))
    ok = (F.col("root") == "GL_MarketDocument") & F.col("doc._corrupt_record").isNull()
    return F.coalesce(ok & has_point, F.lit(False))


# ------------------------------------------------------------------ weather JSON
_HOURLY_FIELDS = ("time", "temperature_2m", "relativehumidity_2m", "relative_humidity_2m", "precipitation",
                  "windspeed_10m", "wind_speed_10m", "winddirection_10m", "wind_direction_10m",
                  "cloudcover", "cloud_cover", "pressure_msl", "shortwave_radiation")
WEATHER_DOCUMENT = T.StructType([
    _f("latitude", D()), _f("longitude", D()), _f("timezone", S()),
    _f("hourly", T.StructType([_f(n, T.ArrayType(S() if n == "time" else D())) for n in _HOURLY_FIELDS])),
    _f("_corrupt_record", S()),
])
# Output column and the payload arrays that feed it, current name first.
WEATHER_VARIABLES = (
    ("temperature", ("temperature_2m",)),
    ("humidity", ("relativehumidity_2m", "relative_humidity_2m")),
    ("precipitation", ("precipitation",)),
    ("wind_speed", ("windspeed_10m", "wind_speed_10m")),
    ("wind_direction", ("winddirection_10m", "wind_direction_10m")),
    ("cloud_cover", ("cloudcover", "cloud_cover")),
    ("pressure_msl", ("pressure_msl",)),
    ("shortwave_radiation", ("shortwave_radiation",)),
)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def local_minute(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` (seconds optional) as a local timestamp without zone."""
    t = F.trim(text)
    return F.coalesce(_ntz(t, "yyyy-MM-dd'T'HH:mm", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"),
                      _ntz(t, "yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"))


def parse_weather(payloads: DataFrame) -> DataFrame:
    """Weather payloads with parsed document, variable arrays and a usability verdict.

    ``status`` is ok, ragged (an array's length differs from time's),
    unparseable, or empty (no hourly time values).
    """
    docs = (payloads.filter(F.col("source") == "weather")
            .select("payload_id", "request_key", "priority",
                    F.from_json("payload", WEATHER_DOCUMENT, _JSON_OPTIONS).alias("doc")))
    cols = {out: F.coalesce(*[F.col(f"doc.hourly.{n}") for n in names]) for out, names in WEATHER_VARIABLES}
    n_time = F.size(F.col("doc.hourly.time"))
    ragged = F.lit(False)
    for name in _HOURLY_FIELDS[1:]:
        arr = F.col(f"doc.hourly.{name}")
        ragged = ragged | F.coalesce(F.size(arr) != n_time, F.lit(False))
    unreadable = (F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull()
                  | F.col("doc.hourly.time").isNull())
    status = (F.when(unreadable, "unparseable")
              .when(ragged, "ragged")
              .when(n_time == 0, "empty")
              .otherwise("ok"))
    return docs.select("payload_id", "request_key", "priority", F.col("doc.timezone").alias("timezone"),
                       F.col("doc.hourly.time").alias("time"), *[c.alias(k) for k, c in cols.items()],
                       status.alias("status"),
                       F.col("doc.hourly.shortwave_radiation").isNotNull().alias("has_radiation"))


def weather_rows(parsed: DataFrame) -> DataFrame:
    """One row per (payload_id, idx) of usable weather payloads."""
    ok = parsed.filter(F.col("status") == "ok")
    ex = ok.select("*", F.posexplode("time").alias("idx", "time_text"))
    vals = {k: F.get(F.col(k), F.col("idx")) for k, _ in WEATHER_VARIABLES}
    vals["wind_direction"] = F.round(vals["wind_direction"]).try_cast("int")
    return ex.select("payload_id", "request_key", "timezone", "has_radiation", F.col("idx").cast("int"),
                     local_minute(F.col("time_text")).alias("local_time"),
                     *[c.alias(k) for k, c in vals.items()])


# ------------------------------------------------------------------ climate JSON
CLIMATE_DOCUMENT = T.StructType([
    _f("latitude", D()), _f("longitude", D()), _f("timezone", S()), _f("_corrupt_record", S()),
    _f("daily", T.StructType([_f("time", T.ArrayType(S())), _f("temperature_2m_max", T.ArrayType(D())),
                              _f("temperature_2m_min", T.ArrayType(D())),
                              _f("temperature_2m_mean", T.ArrayType(D()))])),
])


def parse_climate(payloads: DataFrame) -> DataFrame:
    docs = (payloads.filter(F.col("source") == "climate")
            .select("payload_id", "request_key", "priority",
                    F.from_json("payload", CLIMATE_DOCUMENT, _JSON_OPTIONS).alias("doc")))
    has_daily = F.coalesce(F.size("doc.daily.time") > 0, F.lit(False))
    return docs.select("payload_id", "request_key", "priority", F.col("doc.daily").alias("daily"),
                       has_daily.alias("has_daily"))


def climate_rows(parsed: DataFrame) -> DataFrame:
    """One row per (payload_id, date) of every climate payload with daily data."""
    ex = parsed.filter(F.col("daily").isNotNull()).select(
        "payload_id", "request_key", "daily", F.posexplode("daily.time").alias("idx", "day"))
    return ex.select("payload_id", "request_key",
                     F.when(F.trim("day").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(F.trim("day"))).alias("date"),
                     F.get("daily.temperature_2m_max", F.col("idx")).alias("temperature_max"),
                     F.get("daily.temperature_2m_min", F.col("idx")).alias("temperature_min"),
                     F.get("daily.temperature_2m_mean", F.col("idx")).alias("temperature_mean"))


# ---------------------------------------------------------------- JSON-stat cubes
_CATEGORY = T.StructType([_f("category", T.StructType([
    _f("index", T.MapType(S(), T.IntegerType())), _f("label", T.MapType(S(), S()))]))])
CUBE_DOCUMENT = T.StructType([
    _f("value", T.MapType(S(), D())), _f("status", T.MapType(S(), S())),
    _f("id", T.ArrayType(S())), _f("size", T.ArrayType(T.IntegerType())),
    _f("dimension", T.MapType(S(), _CATEGORY)),
])


def parse_cubes(payloads: DataFrame) -> DataFrame:
    """Statistics payloads with their cube and key style.

    ``numeric_keys`` is true when every value key is an integer; a cube with
    no values is neither usable nor numeric.
    """
    docs = (payloads.filter(F.col("source") == "statistics")
            .select("payload_id", "request_key", "priority",
                    F.from_json("payload", CUBE_DOCUMENT, {"mode": "PERMISSIVE"}).alias("cube")))
    keys = F.map_keys("cube.value")
    n_values = F.coalesce(F.size("cube.value"), F.lit(0))
    numeric = F.forall(keys, lambda k: k.rlike(r"^\d+$"))
    return docs.select("payload_id", "request_key", "priority", "cube",
                       (n_values > 0).alias("has_values"),
                       ((n_values > 0) & numeric).alias("numeric_keys"))


def _position_to_code(index_map: Column) -> Column:
    """Invert a category index (code -> position) into position -> code."""
    return F.map_from_entries(F.transform(F.map_entries(index_map),
                                          lambda e: F.struct(e["value"].alias("k"), e["key"].alias("v"))))


def jsonstat_decode(cubes: DataFrame, geo: str = "geo", time: str = "time") -> DataFrame:
    """Decode cubes with integer flat keys into (geo, time_period, value) cells.

    A flat key maps to one category per dimension in ``id`` order, row-major
    with the last dimension fastest, using ``size`` and the category index
    positions. Keys beyond the cube are dropped; only cells where every other
    dimension is at its first category are kept.
    """
    c = cubes.filter(F.col("numeric_keys"))
    n_dims = F.size("cube.id")
    strides = F.transform(F.sequence(F.lit(1), n_dims),
                          lambda i: F.aggregate(F.slice("cube.size", i + 1, n_dims), F.lit(1).cast("long"),
                                                lambda acc, x: acc * x))
    total = F.aggregate("cube.size", F.lit(1).cast("long"), lambda acc, x: acc * x)
    geo_pos = F.array_position("cube.id", geo)
    time_pos = F.array_position("cube.id", time)
    prepared = c.select(
        "payload_id", "cube", strides.alias("strides"), total.alias("total"),
        geo_pos.alias("geo_pos"), time_pos.alias("time_pos"),
        _position_to_code(F.col("cube.dimension")[geo]["category"]["index"]).alias("geo_codes"),
        _position_to_code(F.col("cube.dimension")[time]["category"]["index"]).alias("time_codes"),
        F.col("cube.dimension")[geo]["category"]["label"].alias("geo_labels"))
    cells = prepared.select("*", F.explode("cube.value").alias("flat_key", "value"))
    k = F.col("flat_key").try_cast("long")
    coords = F.transform(F.sequence(F.lit(1), F.size("strides")),
                         lambda i: F.pmod(F.floor(k / F.get("strides", i - 1)),
                                          F.get("cube.size", i - 1)).cast("int"))
    with_coords = cells.select("payload_id", "geo_pos", "time_pos", "geo_codes", "time_codes", "geo_labels",
                               "value", F.col("cube.status").alias("status_map"), "flat_key",
                               (k < F.col("total")).alias("in_range"), coords.alias("coords"))
    others_first = F.forall(F.sequence(F.lit(1), F.size("coords")),
                            lambda i: (i == F.col("geo_pos")) | (i == F.col("time_pos"))
                            | (F.get("coords", i - 1) == 0))
    geo_code = F.element_at("geo_codes", F.get("coords", F.col("geo_pos") - 1))
    time_code = F.element_at("time_codes", F.get("coords", F.col("time_pos") - 1))
    return (with_coords.filter(F.col("in_range") & (F.col("geo_pos") > 0) & (F.col("time_pos") > 0) & others_first)
            .select("payload_id", geo_code.alias("geo"), time_code.alias("time_period"),
                    F.coalesce(F.try_element_at("geo_labels", geo_code), geo_code).alias("geo_label"),
                    "value", F.try_element_at("status_map", F.col("flat_key")).alias("status"))
            .filter(F.col("geo").isNotNull() & F.col("time_period").isNotNull()))


def jsonstat_keyed_decode(cubes: DataFrame, geo: str = "geo", time: str = "time") -> DataFrame:
    """Decode cubes whose value keys are colon-joined category codes.

    geo and time are the key parts that are categories of those dimensions;
    keys lacking either and NULL values are dropped; a repeated cell keeps the
    larger value.
    """
    c = cubes.filter(F.col("has_values") & ~F.col("numeric_keys"))
    geo_index = F.col("cube.dimension")[geo]["category"]["index"]
    time_index = F.col("cube.dimension")[time]["category"]["index"]
    cells = c.select("payload_id", geo_index.alias("gi"), time_index.alias("ti"),
                     F.col("cube.dimension")[geo]["category"]["label"].alias("geo_labels"),
                     F.explode("cube.value").alias("key", "value"))
    parts = F.split("key", ":")
    geo_code = F.get(F.filter(parts, lambda p: F.coalesce(F.map_contains_key("gi", p), F.lit(False))), 0)
    time_code = F.get(F.filter(parts, lambda p: F.coalesce(F.map_contains_key("ti", p), F.lit(False))), 0)
    decoded = cells.select("payload_id", geo_code.alias("geo"), time_code.alias("time_period"), "value", "geo_labels")
    return (decoded.filter(F.col("geo").isNotNull() & F.col("time_period").isNotNull() & F.col("value").isNotNull())
            .groupBy("payload_id", "geo", "time_period")
            .agg(F.max("value").alias("value"), F.first("geo_labels").alias("geo_labels")))


# --------------------------------------------------------------------- fallback
def usable_payloads(payloads: DataFrame | None = None, parsed: dict[str, DataFrame] | None = None) -> DataFrame:
    """(payload_id, request_key, source, priority) of payloads that hold data.

    grid: at least one Point with a quantity; weather: non-empty hourly time;
    climate: non-empty daily time; statistics: at least one value. Pass
    ``parsed`` (frames of parse_grid, parse_weather, parse_climate,
    parse_cubes keyed by source) to reuse documents already parsed.
    """
    parsed = parsed or {"grid": parse_grid(payloads), "weather": parse_weather(payloads),
                        "climate": parse_climate(payloads), "statistics": parse_cubes(payloads)}
    cols = ["payload_id", "request_key", "priority"]
    grid_ok = parsed["grid"].filter(grid_has_data(parsed["grid"])).select(*cols, F.lit("grid").alias("source"))
    weather_ok = parsed["weather"].filter(F.coalesce(F.size("time") > 0, F.lit(False))).select(
        *cols, F.lit("weather").alias("source"))
    climate_ok = parsed["climate"].filter("has_daily").select(*cols, F.lit("climate").alias("source"))
    stats_ok = parsed["statistics"].filter("has_values").select(*cols, F.lit("statistics").alias("source"))
    return grid_ok.unionByName(weather_ok).unionByName(climate_ok).unionByName(stats_ok)


def source_fallback(usable: DataFrame) -> DataFrame:
    """Per request_key the usable payload of lowest priority, ties to the smallest payload_id."""
    best = F.min(F.struct("priority", "payload_id", "source")).alias("b")
    return (usable.groupBy("request_key").agg(best)
            .select("request_key", F.col("b.source").alias("source"), F.col("b.payload_id").alias("payload_id"),
                    F.col("b.priority").alias("priority")))
