"""Streams over landed objects: snapshot readiness as files land, and
thumbnails of arriving images.

Both keep their state in Parquet tables of which a micro-batch replaces only
the partitions it concerns, so a replayed batch changes nothing, and both
remember each object by path, so a path that arrives again is handled once.

Readiness signals are derived, not emitted as side effects: each file entry
remembers the batch that first brought it, and a (root, run_date) became
ready in the batch that brought the last of its five files.  A replayed
batch therefore reproduces exactly the same signals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.upsert import merge_latest, table_exists, touched_partitions
from tessera.plans import images, landing
from tessera.session import new_work_dir, with_dynamic_overwrite
from tessera.sources.streams import table_stream

SNAPSHOT = ["root", "run_date"]
DATE = ["run_date"]  # partitions: one per date, however many roots there are


def _first_arrival(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("long")) \
        .withColumn("_arrival", -F.col("batch_id"))


def readiness_batch(entries_path: str, readiness_path: str,
                    on_ready: Callable[[DataFrame, int], None] | None = None):
    """Batch function of the readiness stream.  It keeps the required files
    present per root and date, and reads and replaces only the dates for which
    the batch brought files.  ``on_ready`` (optional) is called with the
    (root, run_date) rows that became ready in this batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        entries = _first_arrival(landing.snapshot_entries(batch), batch_id)
        if entries.isEmpty():
            return
        merge_latest(spark, entries, entries_path, [*SNAPSHOT, "path"], ["_arrival"], DATE)
        stored = spark.read.schema(entries.schema).parquet(entries_path)
        mine = touched_partitions(stored, entries, DATE)
        required = F.col("name").isin(*landing.REQUIRED_FILES) & F.col("nonempty")
        since = (mine.where(required).groupBy(*SNAPSHOT, "name").agg(F.min("batch_id").alias("since"))
                 .groupBy(*SNAPSHOT).agg(F.max("since").alias("since")))
        complete = F.size("present") == len(landing.REQUIRED_FILES)
        dates = (landing.presence(mine).join(since, SNAPSHOT, "left")
                 .select(*SNAPSHOT, "present", F.when(complete, F.col("since")).alias("ready_batch")))
        with with_dynamic_overwrite(spark):
            dates.hint("rebalance", *DATE).write.mode("overwrite").partitionBy(*DATE) \
                .parquet(readiness_path)
        if on_ready is not None:
            stored_dates = _stored_dates(spark, readiness_path)
            on_ready(touched_partitions(stored_dates, entries, DATE)
                     .where(F.col("ready_batch") == batch_id).select(*SNAPSHOT), batch_id)
    return run


def _stored_dates(spark: SparkSession, readiness_path: str) -> DataFrame:
    return spark.read.schema("root string, run_date string, present array<string>, "
                             "ready_batch long").parquet(readiness_path)


def stored_readiness(spark: SparkSession, readiness_path: str) -> DataFrame:
    """Readiness of every day of each root, days without any file included."""
    return landing.readiness(_stored_dates(spark, readiness_path))


def start_readiness(listing: DataFrame, entries_path: str, readiness_path: str,
                    checkpoint: str, available_now: bool = False,
                    on_ready: Callable[[DataFrame, int], None] | None = None
                    ) -> StreamingQuery:
    writer = (listing.writeStream.queryName("snapshot_readiness")
              .foreachBatch(readiness_batch(entries_path, readiness_path, on_ready))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ready_signals(spark: SparkSession, readiness_path: str) -> DataFrame:
    """(root, run_date, batch) for each snapshot, in the batch it became ready."""
    return _stored_dates(spark, readiness_path).where("ready_batch IS NOT NULL").select(
        *SNAPSHOT, F.col("ready_batch").alias("batch_id"))


def thumbnail_batch(attempts_path: str, target_root: str | None = None):
    """Batch function: thumbnails of the paths that no earlier batch held, in the
    batch's own partition and, as files, below ``target_root``.  Earlier thumbnails are neither read nor rewritten;
    only their paths are compared."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.where(F.col("path").endswith(".bmp")).select("path", "content") \
            .dropDuplicates(["path"])
        if table_exists(spark, attempts_path):
            seen = spark.read.schema("path string, batch_id long").parquet(attempts_path)
            arrived = arrived.join(seen.where(F.col("batch_id") != batch_id), "path", "left_anti")
        made = images.thumbnails(arrived, target_root=target_root).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        if not made.isEmpty():
            with with_dynamic_overwrite(spark):
                made.write.mode("overwrite").partitionBy("batch_id").parquet(attempts_path)
        made.unpersist()
    return run


def start_thumbnails(landed: DataFrame, attempts_path: str, checkpoint: str,
                     available_now: bool = False, target_root: str | None = None) -> StreamingQuery:
    writer = (landed.writeStream.queryName("image_thumbnails")
              .foreachBatch(thumbnail_batch(attempts_path, target_root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored_thumbnails(spark: SparkSession, attempts_path: str) -> DataFrame:
    """Decoded thumbnails of all batches."""
    return spark.read.parquet(attempts_path).where("decoded").select(
        "path", "width", "height", "channels", "data")


def undecodable_count(spark: SparkSession, attempts_path: str) -> DataFrame:
    return spark.read.parquet(attempts_path).agg(
        F.count_if(~F.col("decoded")).alias("undecodable"))


# --- queries over a tables folder -------------------------------------------

def readiness_stream_report(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "readiness")
    listing = table_stream(spark, root, "landed_files").select("path", "modificationTime",
                                                               "length")
    start_readiness(listing, f"{work}/entries", f"{work}/readiness", f"{work}/checkpoint",
                    available_now=True).awaitTermination()
    if not table_exists(spark, f"{work}/readiness"):
        return spark.createDataFrame([], "root string, run_date string, ready boolean, "
                                         "missing array<string>")
    return stored_readiness(spark, f"{work}/readiness")


def thumbnail_stream_report(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "thumbnail-stream")
    start_thumbnails(table_stream(spark, root, "landed_files"), f"{work}/attempts",
                     f"{work}/checkpoint", available_now=True,
                     target_root=f"{work}/objects").awaitTermination()
    if not table_exists(spark, f"{work}/attempts"):
        return spark.createDataFrame([], "path string, width int, height int, channels int, "
                                         "data binary")
    return stored_thumbnails(spark, f"{work}/attempts")
