"""Relay and document-store streams.

The relay publishes the data of accepted events, in ``seq`` order, until a
set number has been published, then stops.  Every batch writes only its own
``batch_id`` partitions, and the number already published is counted from
earlier batches only, so a replayed batch republishes exactly what it did
the first time.  Published messages go to a topic sink: Kafka when its
options are given, otherwise a Parquet folder with the same ``key`` and
``value`` columns that a file stream can read back.

The document store appends each accepted event to a Parquet table through the
file sink, whose commit log makes the append exactly-once across restarts.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.upsert import table_exists
from tessera.plans import relay
from tessera.session import new_work_dir, ship_package, with_dynamic_overwrite
from tessera.sources.streams import table_stream, topic_stream


def _published_before(spark: SparkSession, log_path: str, batch_id: int) -> int:
    if not table_exists(spark, log_path):
        return 0
    return spark.read.parquet(log_path).where(F.col("batch_id") < batch_id).count()


def publish(messages: DataFrame, topic_path: str | None,
            kafka_options: dict[str, str] | None) -> None:
    """Write unkeyed UTF-8 messages to Kafka or to a Parquet topic folder."""
    out = messages.select(F.lit(None).cast("string").alias("key"),
                          F.col("data").alias("value"), "batch_id")
    if kafka_options:
        out.drop("batch_id").selectExpr("CAST(key AS BINARY) AS key",
                                        "CAST(value AS BINARY) AS value") \
            .write.format("kafka").options(**kafka_options).save()
    else:
        with with_dynamic_overwrite(messages.sparkSession):
            out.write.mode("overwrite").partitionBy("batch_id").parquet(topic_path)


class RelayState:
    """Shared between the batch function and the caller: set once the limit
    of published events is reached."""

    def __init__(self):
        self.done = threading.Event()


def relay_batch(log_path: str, rejects_path: str, limit: int, state: RelayState,
                topic_path: str | None = None, kafka_options: dict[str, str] | None = None):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        judged = relay.with_acceptance(batch).persist()
        already = _published_before(spark, log_path, batch_id)
        remaining = limit - already
        reached = remaining <= 0
        if remaining > 0:
            chosen = (relay.accepted(judged).orderBy("seq").limit(remaining)
                      .withColumn("batch_id", F.lit(batch_id)))
            with with_dynamic_overwrite(spark):
                chosen.write.mode("overwrite").partitionBy("batch_id").parquet(log_path)
            mine = spark.read.parquet(log_path).where(F.col("batch_id") == batch_id)
            publish(mine, topic_path, kafka_options)
            reached = already + mine.count() >= limit
        counts = relay.count_rejected(judged).withColumn("batch_id", F.lit(batch_id))
        with with_dynamic_overwrite(spark):
            counts.write.mode("overwrite").partitionBy("batch_id").parquet(rejects_path)
        judged.unpersist()
        if reached:
            # only after every write of the batch, so stopping cuts nothing
            state.done.set()
    return run


def run_relay(events: DataFrame, log_path: str, rejects_path: str, checkpoint: str,
              limit: int = 100, topic_path: str | None = None,
              kafka_options: dict[str, str] | None = None, available_now: bool = False,
              poll_seconds: float = 1.0) -> StreamingQuery:
    """Run the relay until ``limit`` events are published (or, with
    ``available_now``, until the input present at start is consumed)."""
    state = RelayState()
    writer = (events.writeStream.queryName("event_relay")
              .foreachBatch(relay_batch(log_path, rejects_path, limit, state,
                                        topic_path, kafka_options))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    while query.isActive and not state.done.is_set():
        query.awaitTermination(poll_seconds)
    if query.isActive:
        query.stop()
    failure = query.exception()
    if failure is not None and not state.done.is_set():
        raise failure
    return query


def start_document_store(events: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Append every accepted event as a document (seq, doc_id, user, doc)."""
    writer = (relay.documents(events).writeStream.queryName("event_documents")
              .format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_publisher(events: DataFrame, topic_path: str | None, checkpoint: str,
                    kafka_options: dict[str, str] | None = None,
                    available_now: bool = False) -> StreamingQuery:
    """Publish every accepted event to a topic, one unkeyed message each."""
    def run(batch: DataFrame, batch_id: int) -> None:
        publish(relay.valid_events(batch).withColumn("batch_id", F.lit(batch_id)),
                topic_path, kafka_options)

    writer = events.writeStream.queryName("event_publisher").foreachBatch(run).option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_topic_documents(messages: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Append every message of a topic as a document (doc, doc_id, user)."""
    ship_package(messages.sparkSession)
    docs = messages.withColumn("info", relay.json_document_info("value")).select(
        F.col("value").alias("doc"), "info.doc_id", "info.user")
    writer = (docs.writeStream.queryName("topic_documents").format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --- queries over a tables folder -------------------------------------------

def relay_stream_report(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Relay the ``relay_events`` table as a stream; returns what was published."""
    work = new_work_dir(spark, "relay")
    run_relay(table_stream(spark, root, "relay_events"), f"{work}/published",
              f"{work}/rejects", f"{work}/checkpoint", limit, topic_path=f"{work}/topic",
              available_now=True)
    if not table_exists(spark, f"{work}/published"):
        return spark.createDataFrame([], "seq bigint, data string")
    return spark.read.parquet(f"{work}/published").select("seq", "data")


def document_store_report(spark: SparkSession, root: str) -> DataFrame:
    """Store every accepted ``relay_events`` row as a document; returns the table."""
    work = new_work_dir(spark, "documents")
    start_document_store(table_stream(spark, root, "relay_events"), f"{work}/table",
                         f"{work}/checkpoint", available_now=True).awaitTermination()
    return spark.read.parquet(f"{work}/table")


def topic_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish ``relay_events`` to a topic, then read the topic from its earliest
    message into a document table; returns the table."""
    work = new_work_dir(spark, "topic")
    start_publisher(table_stream(spark, root, "relay_events"), f"{work}/topic",
                    f"{work}/publisher", available_now=True).awaitTermination()
    messages = topic_stream(spark, "events", folder=f"{work}/topic")
    start_topic_documents(messages, f"{work}/documents", f"{work}/consumer",
                          available_now=True).awaitTermination()
    return spark.read.schema("doc string, doc_id long, user string").parquet(f"{work}/documents")
