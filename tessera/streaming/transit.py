"""Streaming jobs over the vehicle change feed.

Both jobs run micro-batches through ``foreachBatch`` with a checkpoint, so a
stopped query resumes where it left off.  Every write a batch makes is either
an idempotent keyed merge or an overwrite of that batch's own partition, so a
batch replayed after a failure leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.upsert import merge_latest, table_exists, touched_partitions
from tessera.plans import transit
from tessera.schemas import BUS_COLUMNS
from tessera.session import with_dynamic_overwrite

RECORDS_PER_RANGE = 1_000_000


def with_record_range(rows: DataFrame) -> DataFrame:
    """Add ``record_range``, by which the record tables are partitioned.  Record
    ids grow with time, so a batch touches the newest range and the few that its
    updates fall into, however long the stored history is."""
    return rows.withColumn("record_range",
                           F.floor(F.col("record_id") / F.lit(RECORDS_PER_RANGE)))


def _count_rejects(parsed: DataFrame, batch_id: int, path: str) -> None:
    counts = (transit.quarantine_parsed(parsed, ["msg_offset"]).groupBy("reason").count()
              .withColumn("batch_id", F.lit(batch_id)))
    with with_dynamic_overwrite(parsed.sparkSession):
        counts.write.mode("overwrite").partitionBy("batch_id").parquet(path)


def position_upsert_batch(table_path: str, rejects_path: str):
    """Batch function: merge the batch's after-images into the route-partitioned
    latest-state table (newest event time wins) and count the rejects."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # each message is parsed once; the after-images and the rejects both
        # come from the persisted parse
        parsed = transit.parse_envelopes(batch).persist()
        rows = transit.upsert_rows(transit.unwrap_parsed(parsed)).select(
            "msg_offset", *BUS_COLUMNS)
        merge_latest(spark, rows, table_path, transit.VEHICLE_KEY, transit.NEWEST_EVENT,
                     ["routeId"])
        _count_rejects(parsed, batch_id, rejects_path)
        parsed.unpersist()
    return run


def start_position_upsert(feed: DataFrame, table_path: str, rejects_path: str,
                          checkpoint: str, query_name: str = "bus_position_upsert",
                          available_now: bool = False,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start the change-feed upsert.  ``available_now`` processes what is there
    and stops; otherwise it runs on ``processing_time`` (default: as fast as
    batches complete)."""
    writer = (feed.writeStream.queryName(query_name)
              .foreachBatch(position_upsert_batch(table_path, rejects_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def record_state_batch(records_path: str, rejects_path: str):
    """Batch function: keep each record_id's after-image from its last message
    (greatest offset) in a table partitioned by ranges of record_id."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = transit.parse_envelopes(batch).persist()
        rows = with_record_range(transit.records_latest_by_arrival(transit.unwrap_parsed(parsed)))
        merge_latest(spark, rows, records_path, ["record_range", "record_id"], ["msg_offset"],
                     ["record_range"])
        _count_rejects(parsed, batch_id, rejects_path)
        parsed.unpersist()
    return run


def start_route_speed(feed: DataFrame, records_path: str, rejects_path: str,
                      checkpoint: str, query_name: str = "bus_route_speed",
                      available_now: bool = False) -> StreamingQuery:
    """Start the record-state stream behind the route speed windows."""
    writer = (feed.writeStream.queryName(query_name)
              .foreachBatch(record_state_batch(records_path, rejects_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


HISTORY_COLUMNS = ["msg_offset", "op", "record_id", "id", "routeId", "event_time", "lat",
                   "lon", "kph"]


def vehicle_history_batch(table_path: str):
    """Batch function: append each new reported state once.

    Within the batch, byte-identical values collapse to their smallest offset
    (a partial aggregation on the exact text).  Equal values hold the same record,
    so values already stored are found by their SHA-256 in the record ranges the
    batch touches, and a replayed batch or message appends nothing.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = (batch.where(F.col("value").isNotNull())
                  .groupBy("value").agg(F.min("msg_offset").alias("msg_offset"))
                  .withColumn("value_key", F.sha2(F.col("value"), 256)))
        rows = with_record_range(transit.unwrap_parsed(transit.parse_envelopes(firsts), ["value_key"]))
        rows = rows.select(*HISTORY_COLUMNS, "value_key", "record_range").persist()
        new = rows
        if table_exists(spark, table_path):
            stored = spark.read.schema("value_key string, record_range long").parquet(table_path)
            seen = touched_partitions(stored, rows, ["record_range"])
            new = rows.join(seen.select("value_key"), "value_key", "left_anti")
        new.write.mode("append").partitionBy("record_range").parquet(table_path)
        rows.unpersist()
    return run


def start_vehicle_history(feed: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Append every reported vehicle state once to a history table; replays
    (byte-identical values) add nothing, whichever batch they arrive in."""
    writer = (feed.writeStream.queryName("bus_vehicle_history")
              .foreachBatch(vehicle_history_batch(table_path))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_vehicle_history(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*HISTORY_COLUMNS)


def route_speed_windows(spark: SparkSession, records_path: str,
                        window_millis: int = 600_000) -> DataFrame:
    """Ten-minute windows per route over the current record state.  Windows
    are derived from the state rather than kept as running totals, so a late
    or updated report moves between windows and nothing is dropped for
    lateness."""
    return transit.window_counts(spark.read.parquet(records_path), window_millis)
