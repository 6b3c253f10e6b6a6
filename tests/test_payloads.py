"""Payload decoders on hand-built documents.

All payloads below are made up for the tests: zone codes, values and
reason texts are invented and only mimic the shape of landed responses.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from voltstack.schemas import LANDED_PAYLOADS, ZONE_REGISTRY
from voltstack.sources import payloads as P


def grid_doc(doc_type, process, series, ns=True):
    head = '<GL_MarketDocument xmlns="urn:test:grid:1">' if ns else "<GL_MarketDocument>"
    return (f'<?xml version="1.0" encoding="UTF-8"?>\n{head}<type>{doc_type}</type>'
            f"<process.processType>{process}</process.processType>{series}</GL_MarketDocument>")


def series(zone, periods, psr=None, side="outBiddingZone_Domain.mRID"):
    psr_xml = f"<MktPSRType><psrType>{psr}</psrType></MktPSRType>" if psr else ""
    return f'<TimeSeries><{side} codingScheme="A01">{zone}</{side}>{psr_xml}{periods}</TimeSeries>'


def period(start, resolution, points):
    pts = "".join(f"<Point><position>{p}</position>" + (f"<quantity>{q}</quantity>" if q is not None else "")
                  + "</Point>" for p, q in points)
    start_xml = f"<timeInterval><start>{start}</start><end>x</end></timeInterval>" if start else ""
    return f"<Period>{start_xml}<resolution>{resolution}</resolution>{pts}</Period>"


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_PAYLOADS)


def registry(spark):
    return spark.createDataFrame([("10YTEST-ZONE---A", "Test Zone", "TS", "Testland", "Europe/Berlin", None,
                                   "area", None, None, None, None)], ZONE_REGISTRY)


def grid_payloads(spark):
    load = grid_doc("A65", "A16", series("10YTEST-ZONE---A", period("2024-03-01T00:00Z", "PT60M",
                                                                   [(1, "100.125"), (2, None), (3, "300")])))
    quarter = grid_doc("A65", "A16", series("10YTEST-ZONE---A",
                                            period("2024-03-01T00:00Z", "PT15M", [(1, "1"), (2, "2")])
                                            + period(None, "PT15M", [(1, "9")])
                                            + period("2024-03-01T01:00Z", "PT1H", [(1, "5")])), ns=False)
    gen = grid_doc("A75", "A16", series("10YTEST-ZONE---A", period("2024-03-01T00:00Z", "PT60M", [(1, "7")]),
                                        psr="B16", side="inBiddingZone_Domain.mRID"))
    ack = ('<?xml version="1.0"?><Acknowledgement_MarketDocument xmlns="urn:test:ack"><Reason><code>999</code>'
           "<text> nothing found </text></Reason></Acknowledgement_MarketDocument>")
    broken = load[: len(load) // 2]
    empty = grid_doc("A65", "A16", "")
    rows = [(1, "grid", "k/load", 1, load), (2, "grid", "k/quarter", 1, quarter), (3, "grid", "k/gen", 1, gen),
            (4, "grid", "k/ack", 1, ack), (5, "grid", "k/broken", 1, broken), (6, "grid", "k/empty", 1, empty)]
    return landed(spark, rows)


def test_fixed_step_points_skip_incomplete(spark):
    pts = P.grid_xml_points(P.parse_grid(grid_payloads(spark))).collect()
    by_payload = {}
    for r in pts:
        by_payload.setdefault(r.payload_id, []).append(r)
    assert sorted((r.position, r.quantity) for r in by_payload[1]) == [(1, 100.125), (3, 300.0)]
    quarter = sorted((r.period, r.timestamp) for r in by_payload[2])
    assert quarter == [(1, dt.datetime(2024, 3, 1, 0)), (1, dt.datetime(2024, 3, 1, 1)),
                       (3, dt.datetime(2024, 3, 1, 1))]
    gen = by_payload[3][0]
    assert gen.zone_code == "10YTEST-ZONE---A" and gen.generation_type == "B16"


def test_resolution_steps_and_last_point_wins(spark):
    pts = P.grid_xml_resolution(P.parse_grid(grid_payloads(spark))).filter("payload_id = 2").collect()
    got = sorted((r.timestamp, r.resolution_minutes, r.quantity) for r in pts)
    assert got == [(dt.datetime(2024, 3, 1, 0, 0), 15, 1.0), (dt.datetime(2024, 3, 1, 0, 15), 15, 2.0),
                   (dt.datetime(2024, 3, 1, 1, 0), 60, 5.0)]


def test_rejects_are_classified(spark):
    rej = {r.payload_id: r for r in P.grid_xml_rejects(P.parse_grid(grid_payloads(spark))).collect()}
    assert set(rej) == {4, 5, 6}
    assert rej[4].kind == "acknowledgement" and rej[4].reason_code == "999" and rej[4].reason_text == "nothing found"
    assert rej[5].kind == "malformed" and rej[5].reason_code is None
    assert rej[6].kind == "no_series"


def test_staged_rows_round_half_up_and_greatest_payload_wins(spark):
    base = grid_payloads(spark)
    again = grid_doc("A65", "A16", series("10YTEST-ZONE---A", period("2024-03-01T00:00Z", "PT60M", [(1, "111")])))
    rows = base.unionByName(landed(spark, [(9, "grid", "k/load", 1, again)]))
    staged = P.grid_staged_rows(P.parse_grid(rows), registry(spark)).collect()
    at0 = [r for r in staged if r.timestamp == dt.datetime(2024, 3, 1, 0) and r.data_type == "actual_load"]
    assert len(at0) == 1 and at0[0].quantity == Decimal("111.00") and at0[0].payload_id == 9
    gen = [r for r in staged if r.data_type == "generation"]
    assert gen[0].country == "TS" and gen[0].generation_type == "B16"
    alone = P.grid_staged_rows(P.parse_grid(base.filter("payload_id = 1")), registry(spark)).collect()
    first = [r for r in alone if r.timestamp == dt.datetime(2024, 3, 1, 0) and r.data_type == "actual_load"]
    assert first[0].quantity == Decimal("100.13")


def test_weather_arrays_zip_under_both_names_and_ragged_is_rejected(spark):
    current = {"timezone": "Europe/Berlin", "hourly": {
        "time": ["2024-03-01T00:00", "2024-03-01T01:00"], "temperature_2m": [1.5, None],
        "relativehumidity_2m": [80, 81], "precipitation": [0, 0.2], "windspeed_10m": [10, 11],
        "winddirection_10m": [90, 180], "cloudcover": [10, 20], "pressure_msl": [1000, 1001]}}
    older = {"timezone": "Europe/Berlin", "hourly": {
        "time": ["2024-03-01T00:00"], "temperature_2m": [2.0], "relative_humidity_2m": [70],
        "precipitation": [0], "wind_speed_10m": [5], "wind_direction_10m": [45], "cloud_cover": [30],
        "shortwave_radiation": [120.0]}}
    ragged = {"hourly": {"time": ["2024-03-01T00:00", "2024-03-01T01:00"], "temperature_2m": [1.0]}}
    rows = landed(spark, [(1, "weather", "weather/hourly/TS_000_001/x", 1, json.dumps(current)),
                          (2, "weather", "weather/hourly/TS_000_002/x", 1, json.dumps(older)),
                          (3, "weather", "weather/hourly/TS_000_003/x", 1, json.dumps(ragged)),
                          (4, "weather", "weather/hourly/TS_000_004/x", 1, "{not json")])
    parsed = P.parse_weather(rows)
    status = {r.payload_id: r.status for r in parsed.collect()}
    assert status == {1: "ok", 2: "ok", 3: "ragged", 4: "unparseable"}
    out = {(r.payload_id, r.idx): r for r in P.weather_rows(parsed).collect()}
    assert set(out) == {(1, 0), (1, 1), (2, 0)}
    assert out[(1, 1)].temperature is None and out[(1, 0)].humidity == 80
    assert out[(2, 0)].humidity == 70 and out[(2, 0)].wind_direction == 45 and out[(2, 0)].shortwave_radiation == 120


def cube(values, sizes=(1, 3, 2), ids=("unit", "geo", "time"), labels=True):
    dims = {
        "unit": {"category": {"index": {f"U{i}": i for i in range(sizes[0])}}},
        "geo": {"category": {"index": {"AA": 0, "BB": 1, "CC": 2},
                             **({"label": {"AA": "Aland", "BB": "Beeland"}} if labels else {})}},
        "time": {"category": {"index": {"2020": 0, "2021": 1}}},
    }
    return json.dumps({"value": values, "status": {"0": "p"}, "id": list(ids), "size": list(sizes), "dimension": dims})


def test_jsonstat_flat_keys_use_index_positions_and_first_slice(spark):
    # unit has 2 categories: keys 0..5 are unit U0, 6..11 unit U1; 12 is out of range.
    values = {"0": 1.0, "1": 2.0, "3": 4.0, "5": 6.0, "6": 99.0, "12": 7.0}
    rows = landed(spark, [(1, "statistics", "statistics/x", 1, cube(values, sizes=(2, 3, 2)))])
    out = {(r.geo, r.time_period): r for r in P.jsonstat_decode(P.parse_cubes(rows)).collect()}
    assert set(out) == {("AA", "2020"), ("AA", "2021"), ("BB", "2021"), ("CC", "2021")}
    assert out[("BB", "2021")].value == 4.0 and out[("BB", "2021")].geo_label == "Beeland"
    assert out[("CC", "2021")].geo_label == "CC"
    assert out[("AA", "2020")].status == "p" and out[("AA", "2021")].status is None


def test_jsonstat_keyed_decode_by_membership(spark):
    values = {"U0:AA:2020": 1.0, "U0:BB:2021": 2.0, "U0:ZZ:2021": 3.0, "U0:AA:2020 ": 5.0, "U0:CC:2020": None}
    rows = landed(spark, [(1, "statistics", "statistics/y", 1, cube(values))])
    out = {(r.geo, r.time_period): r.value for r in P.jsonstat_keyed_decode(P.parse_cubes(rows)).collect()}
    assert out == {("AA", "2020"): 1.0, ("BB", "2021"): 2.0}


def test_fallback_takes_lowest_priority_with_data(spark):
    with_daily = json.dumps({"daily": {"time": ["2024-03-01"], "temperature_2m_max": [5.0],
                                       "temperature_2m_min": [1.0], "temperature_2m_mean": [3.0]}})
    rows = landed(spark, [(10, "climate", "c/1", 1, json.dumps({"latitude": 1.0})),
                          (11, "climate", "c/1", 2, with_daily), (12, "climate", "c/1", 2, with_daily),
                          (13, "climate", "c/2", 1, json.dumps({"latitude": 1.0}))])
    chosen = {r.request_key: r.payload_id for r in P.source_fallback(P.usable_payloads(rows)).collect()}
    assert chosen == {"c/1": 11}


def test_weather_without_time_zone_is_quarantined(spark, tmp_path):
    from voltstack.plans import payload_jobs
    from voltstack.sources.store import TableStore

    def hours(**more):
        return json.dumps({"hourly": {"time": ["2024-03-01T00:00", "2024-03-01T01:00"], "temperature_2m": [4.0, 6.0]}, **more})

    landed(spark, [(1, "weather", "weather/2024/ES_A", 1, hours(timezone="Europe/Madrid")),
                   (2, "weather", "weather/2024/ES_B", 1, hours()), (3, "weather", "weather/2024/ES_C", 1, hours(timezone=" ")),
                   (4, "weather", "weather/2024/ES_D", 1, "{")]).write.parquet(f"{tmp_path}/landed_payloads.parquet")
    store = TableStore.of(spark, str(tmp_path))
    staged = payload_jobs.weather_staging_load(spark, str(tmp_path), store).collect()
    assert sorted((r.subzone_code, r.timestamp_utc.hour, r.temperature_max) for r in staged) == [("ES_A", 0, 6), ("ES_A", 23, 6)]
    reasons = {r.payload_id: r.reason for r in store.read("staging_weather_quarantine").collect()}
    assert reasons == {2: "no time zone", 3: "no time zone", 4: "unparseable"}


def test_weather_decode_matches_sql(spark, sf_mid, odd_dir):
    from tests.oracle import compare
    from voltstack.plans import payload_jobs
    for d in (sf_mid, odd_dir):
        compare(payload_jobs.weather_hourly_decode(spark, d), payload_jobs.SQL["weather_hourly_decode"], d, tol=1e-9)


def test_climate_decode_matches_sql(spark, sf_mid, odd_dir):
    from tests.oracle import compare
    from voltstack.plans import payload_jobs
    for d in (sf_mid, odd_dir):
        compare(payload_jobs.climate_daily_decode(spark, d), payload_jobs.SQL["climate_daily_decode"], d, tol=1e-9)


def test_keyed_cube_decode_matches_sql(spark, sf_mid, odd_dir):
    from tests.oracle import compare
    from voltstack.plans import payload_jobs
    for d in (sf_mid, odd_dir):
        compare(payload_jobs.jsonstat_keyed_decode(spark, d), payload_jobs.SQL["jsonstat_keyed_decode"], d, tol=1e-9)
