"""Reports that are kept while relay events arrive: editing sessions of users, and the
most edited pages.

Each batch writes only the partitions of its own ``batch_id`` and reads only those of
the batch before, so a batch that is run again after a failure writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.upsert import table_exists
from tessera.plans import relay
from tessera.session import new_work_dir, ship_package, with_dynamic_overwrite
from tessera.sources.streams import table_stream

SESSIONS = "user string, session_start timestamp, session_end timestamp, events long"
GAP_MINUTES = 30

TRACKED = 10_000  # titles that a summary tracks; its counts are off by 0.03 % of all events at most
REPORTED = 0.002  # share of all events from which on a title is reported
SUMMARY = "summary struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>, events long"


def merge_sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES, within: str | None = None) -> DataFrame:
    """Join the parts of sessions with less than ``gap_minutes`` between them, per user
    (and, first, per unit of time ``within``)."""
    by = ["user", *([F.date_trunc(within, "session_start")] if within else [])]
    order = Window.partitionBy(*by).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - F.unix_micros(reached)
    begins = (pause.isNull() | (pause >= gap_minutes * 60_000_000)).cast("long")
    numbered = parts.withColumn("begins", begins).withColumn("session", F.sum("begins").over(order.rowsBetween(
        Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events")).select("user", "session_start", "session_end", "events")


def event_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of accepted events.  Those of an hour are joined first, so a busy user's
    events are spread over the hours."""
    named = relay.with_acceptance(events).where(F.col("is_message") & F.col("info.valid") & F.col("info.user").isNotNull())
    parts = named.groupBy("info.user", F.col("recv_ts").alias("session_start")).agg(F.count(F.lit(1)).alias("events"))
    parts = parts.withColumn("session_end", F.col("session_start"))
    return merge_sessions(merge_sessions(parts, gap_minutes, within="hour"), gap_minutes)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    columns = f"{schema}, batch_id long"
    return spark.read.schema(columns).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], columns)


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    with with_dynamic_overwrite(rows.sparkSession):
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .partitionBy("batch_id", *partitions).parquet(path))


def start_sessions(events: DataFrame, path: str, checkpoint: str, gap_minutes: int = GAP_MINUTES,
                   available_now: bool = False) -> StreamingQuery:
    """Keep the sessions of a stream of relay events below ``path``.

    A batch only deals with sessions that are open.  Those that it closes, because
    events ``gap_minutes`` after their end have arrived, are its rows with ``closed``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        stored = read_batches(batch.sparkSession, path, f"{SESSIONS}, closed boolean")
        still_open = stored.where((F.col("batch_id") == batch_id - 1) & ~F.col("closed")).drop("batch_id", "closed")
        sessions = merge_sessions(event_sessions(batch, gap_minutes).unionByName(still_open), gap_minutes).persist()
        latest = sessions.agg(F.max(F.unix_micros("session_end"))).first()[0]
        closed = F.unix_micros("session_end") + gap_minutes * 60_000_000 <= F.lit(latest)
        write_batch(sessions.withColumn("closed", closed), path, batch_id, "closed")
        sessions.unpersist()

    writer = events.writeStream.queryName("user_sessions").foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def all_sessions(spark: SparkSession, path: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Every session so far, open ones included.  Events that came after their session
    was closed are joined to it here."""
    stored = read_batches(spark, path, f"{SESSIONS}, closed boolean")
    last = stored.agg(F.max("batch_id")).first()[0]
    rows = stored.where(F.col("closed") | (F.col("batch_id") == F.lit(last)))
    return merge_sessions(rows.drop("batch_id", "closed"), gap_minutes)


def start_page_summary(events: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep a summary of page titles below ``path``, whose size doesn't grow with the
    number of titles."""
    def run(batch: DataFrame, batch_id: int) -> None:
        ship_package(batch.sparkSession)
        accepted = relay.valid_events(batch).select(relay.json_title("data").alias("title")).dropna()
        new = accepted.agg(F.expr(f"approx_top_k_accumulate(title, {TRACKED})").alias("summary"), F.count("title").alias("events"))
        before = read_batches(batch.sparkSession, path, SUMMARY).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        # two rows in one task: combining fails in a task without any
        both = before.unionByName(new).coalesce(1).agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"),
                                           F.sum("events").alias("events"))
        write_batch(both, path, batch_id)

    writer = events.writeStream.queryName("page_summary").foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def top_pages(spark: SparkSession, path: str) -> DataFrame:
    """Titles with about 0.2 % of all events or more, and how many they have."""
    stored = read_batches(spark, path, SUMMARY)
    last = stored.agg(F.max("batch_id")).first()[0]
    titles = stored.where(F.col("batch_id") == F.lit(last)).select(
        "events", F.explode(F.expr(f"approx_top_k_estimate(summary, {int(2 / REPORTED)})")).alias("page"))
    return titles.where(F.col("page.count") >= REPORTED * F.col("events")).select(
        F.col("page.item").alias("title"), F.col("page.count").alias("events_approx"))


# --- queries over a tables folder ---------------------------------------------

def user_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of the ``relay_events`` table, read as a stream."""
    work = new_work_dir(spark, "sessions")
    start_sessions(table_stream(spark, root, "relay_events"), f"{work}/sessions", f"{work}/checkpoint",
                   available_now=True).awaitTermination()
    return all_sessions(spark, f"{work}/sessions")


def top_pages_report(spark: SparkSession, root: str) -> DataFrame:
    """The most edited pages of the ``relay_events`` table, read as a stream."""
    work = new_work_dir(spark, "pages")
    start_page_summary(table_stream(spark, root, "relay_events"), f"{work}/summary", f"{work}/checkpoint",
                       available_now=True).awaitTermination()
    return top_pages(spark, f"{work}/summary")
