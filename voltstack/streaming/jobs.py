"""Streaming grid append, payload decode and fact refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstack.operators import energy as E
from voltstack.plans.merge_jobs import READING_KEY, first_landed
from voltstack.sources import payloads as P
from voltstack.sources.store import TableStore

GRID_LOG_SCHEMA = ("timestamp timestamp_ntz, zone_code string, data_type string, generation_type string, "
                   "quantity decimal(15,2), loaded_at timestamp_ntz")


def _new_rows(batch: DataFrame, log: DataFrame, identity: list[str], rest: list[str]) -> DataFrame:
    """One row of ``batch`` per ``identity`` that ``log`` lacks, with the greatest ``rest``; NULLs are equal.

    Both are grouped together, so each is shuffled once.
    """
    both = (batch.select(*identity, F.struct(*rest).alias("_rest"), F.lit(False).alias("_logged"))
            .unionByName(log.select(*identity, F.lit(True).alias("_logged")), allowMissingColumns=True))
    found = both.groupBy(*identity).agg(F.max("_rest").alias("_rest"), F.max("_logged").alias("_logged"))
    return found.filter(~F.col("_logged")).select(*identity, "_rest.*")


def run_stream(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True):
    """Run ``handler(batch, batch_id)`` over ``stream`` with a checkpoint; returns the query."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# ---------------------------------------------------------------- grid append
def grid_append_handler(store: TableStore, table: str):
    """Per micro-batch: append the first landed row of each key whose logged rows, if any, landed later."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log = store.read_appended(table, GRID_LOG_SCHEMA)
        landed = F.struct("loaded_at", F.col("quantity").isNull().alias("no_quantity"), "quantity")
        both = (batch.select(*READING_KEY, landed.alias("new"))
                .unionByName(log.select(*READING_KEY, landed.alias("old")), allowMissingColumns=True))
        first = both.groupBy(*READING_KEY).agg(F.min("new").alias("new"), F.min("old").alias("old"))
        better = F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") < F.col("old")))
        store.append(first.filter(better).select(*READING_KEY, "new.quantity", "new.loaded_at"), table)
    return handle


def grid_append_result(store: TableStore, table: str) -> DataFrame:
    """The deduplicated target: per key the first landed row (smallest loaded_at, then quantity, NULL last)."""
    return first_landed(store.read_appended(table, GRID_LOG_SCHEMA))


def stream_grid_append(stream: DataFrame, store: TableStore, checkpoint: str, table: str = "stream_grid") -> DataFrame:
    """Consume a stream of staged grid rows into the deduplicated target; return the target."""
    q = run_stream(stream, grid_append_handler(store, table), checkpoint)
    q.awaitTermination()
    return grid_append_result(store, table)


# -------------------------------------------------------------- payload decode
DECODED_SCHEMA = ("timestamp timestamp_ntz, zone_code string, data_type string, generation_type string, "
                  "quantity_text string, payload_id long, doc_order struct<series:int,period:int,point:int>")


def payload_decode_handler(store: TableStore, table: str):
    """Per micro-batch: decode grid payloads not decoded before; log points, rejects and decoded ids.

    The skip check reads only the small log of decoded payload ids. A crash
    between the appends can leave repeated point rows, which the result's
    per-key reduction absorbs.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        done = store.read_appended(f"{table}_payloads", "payload_id long")
        fresh = batch.join(done, "payload_id", "left_anti")
        parsed = P.parse_grid(P.spread_payloads(fresh)).persist()
        pts = (P.resolved_points(parsed).filter(F.col("data_type").isNotNull())
               .select("timestamp", "zone_code", "data_type", "generation_type", "quantity_text", "payload_id",
                       "doc_order"))
        store.append(pts, table)
        store.append(P.grid_xml_rejects(parsed), f"{table}_quarantine")
        store.append(parsed.select("payload_id"), f"{table}_payloads")
        parsed.unpersist()
    return handle


def payload_decode_result(store: TableStore, table: str, registry: DataFrame) -> DataFrame:
    """Staged rows from the decoded log: per key the greatest payload_id, then the later point."""
    log = store.read_appended(table, DECODED_SCHEMA)
    best = F.max(F.struct("payload_id", "doc_order", "quantity_text")).alias("b")
    rows = (log.groupBy("timestamp", "zone_code", "data_type", "generation_type").agg(best)
            .select("timestamp", "zone_code", "data_type", "generation_type",
                    F.col("b.quantity_text").try_cast("decimal(15,2)").alias("quantity"),
                    F.col("b.payload_id").alias("payload_id")))
    zones = registry.select("zone_code", "zone_name", "country")
    return rows.join(zones, "zone_code", "left").select(
        "timestamp", "zone_code", "data_type", "generation_type", "quantity", "zone_name", "country", "payload_id")


def stream_payload_decode(stream: DataFrame, registry: DataFrame, store: TableStore, checkpoint: str,
                          table: str = "stream_grid_decoded") -> DataFrame:
    """Decode a stream of landed grid payloads; returns the staged rows (quarantine kept beside them)."""
    q = run_stream(stream.filter(F.col("source") == "grid"), payload_decode_handler(store, table), checkpoint)
    q.awaitTermination()
    return payload_decode_result(store, table, registry)


# ---------------------------------------------------------------- fact refresh
FACT_REFRESH_COLUMNS = ("timestamp", "zone_code", "generation_type", "subzone_code", "actual_consumption",
                        "generation_amount", "consumption_deviation", "renewable_percentage")


READINGS_LOG_SCHEMA = ("timestamp timestamp_ntz, quantity decimal(15,2), zone_code string, zone_name string, "
                       "country string, data_type string, generation_type string, loaded_at timestamp_ntz, "
                       "batch_id long, reading_day date")


def fact_refresh_handler(store: TableStore, warehouse, readings_table: str, fact_table: str):
    """Per micro-batch: log the readings, rebuild the fact rows of the zone-hours they touch.

    The readings log is partitioned by reading day, and joining the days that a
    batch touches lets dynamic partition pruning read only those, not the whole
    log. The join with the touched zone-hours leaves the readings where the fact
    needs them, so they are not shuffled again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        log = store.read_appended(readings_table, READINGS_LOG_SCHEMA)
        fresh = _new_rows(batch, log, READING_KEY + ["loaded_at", "quantity"], ["country", "zone_name"])
        store.append(fresh.withColumn("batch_id", F.lit(batch_id)).withColumn("reading_day", F.to_date("timestamp")),
                     readings_table, partition_by=["reading_day"])
        log = store.read_appended(readings_table, READINGS_LOG_SCHEMA)
        touched = (log.filter(F.col("batch_id") == batch_id)
                   .select("reading_day", "timestamp", "zone_code").distinct())
        days = F.broadcast(touched.select("reading_day").distinct())
        affected = (log.join(days, "reading_day", "left_semi").join(touched, list(E.ZONE_HOUR), "left_semi")
                    .drop("batch_id", "reading_day"))
        logged = store.read_appended(fact_table, FACT_LOG_SCHEMA).filter(F.col("batch_id") == batch_id)
        if logged.limit(1).count() > 0:
            return  # this batch's refresh was logged before a restart
        fact = warehouse.fact_rows(energy=warehouse.energy(E.current_readings(affected))).select(*FACT_REFRESH_COLUMNS)
        store.append(fact.withColumn("batch_id", F.lit(batch_id)), fact_table, partition_by=["batch_id"])
    return handle


FACT_LOG_SCHEMA = ("timestamp timestamp_ntz, zone_code string, generation_type string, subzone_code string, "
                   "actual_consumption decimal(18,2), generation_amount decimal(18,2), "
                   "consumption_deviation decimal(10,2), renewable_percentage decimal(5,2), batch_id long")


def fact_refresh_result(store: TableStore, fact_table: str) -> DataFrame:
    """Current fact: for each zone-hour, the rows of the newest refresh that rebuilt it."""
    log = store.read_appended(fact_table, FACT_LOG_SCHEMA)
    newest = log.groupBy("timestamp", "zone_code").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["timestamp", "zone_code", "batch_id"], "left_semi").select(*FACT_REFRESH_COLUMNS)


def stream_fact_refresh(stream: DataFrame, warehouse, store: TableStore, checkpoint: str,
                        table: str = "stream_fact") -> DataFrame:
    """Keep the energy-weather fact current from a stream of grid readings; returns the fact."""
    q = run_stream(stream, fact_refresh_handler(store, warehouse, f"{table}_readings", table), checkpoint)
    q.awaitTermination()
    return fact_refresh_result(store, table)

