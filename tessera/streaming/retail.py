"""Keeping the weekly fact current while sales lines and stock snapshots
arrive as streams.

Both streams are unioned into one query (one writer for the fact table).
Each micro-batch:

1. stores its raw rows in a line store and a stock store, partitioned by the
   Monday of the row's week and by batch id, replacing that batch's earlier
   copy — a replayed batch is stored once, and repeated input rows (which do
   count) are kept;
2. recomputes the weekly fact for every week the batch touched from all
   stored rows of those weeks (the scans are pruned to those partitions);
3. replaces those week partitions of the fact table.

Reads of the stores are pruned to the touched weeks' partitions.

No row is dropped for arriving late: a line dated a year back simply
touches, and rewrites, that year-old week.  ISO weeks start on Monday, so the
store partitions line up with the calendar's weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera import schemas
from tessera.operators.upsert import table_exists, touched_partitions
from tessera.plans import retail
from tessera.plans.retail_jobs import read_weekly_fact
from tessera.session import new_work_dir, with_dynamic_overwrite
from tessera.sources.streams import table_stream

WEEK_START = "week_start"
SALES_COLUMNS = [f.name for f in schemas.SALES.fields]
STOCK_COLUMNS = [f.name for f in schemas.INVENTORY.fields]


def tagged_union(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """One stream of both inputs, each row tagged with its source and the
    Monday of its week (null for rows without a date)."""
    s = sales.select(F.lit("sales").alias("source"),
                     F.date_trunc("week", "trans_dt").cast("date").alias(WEEK_START),
                     *SALES_COLUMNS)
    i = stock.select(F.lit("stock").alias("source"),
                     F.date_trunc("week", "cal_dt").cast("date").alias(WEEK_START),
                     *[F.col(c).alias(f"stock_{c}") for c in STOCK_COLUMNS])
    return s.unionByName(i, allowMissingColumns=True)


def _store(df: DataFrame, path: str, batch_id: int) -> None:
    with with_dynamic_overwrite(df.sparkSession):
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", WEEK_START)
         .write.mode("overwrite")
         .partitionBy(WEEK_START, "batch_id").parquet(path))


def weekly_fact_batch(lines_path: str, stock_path: str, fact_path: str, calendar: DataFrame):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        sales = batch.where("source = 'sales'").select(WEEK_START, *SALES_COLUMNS)
        stock = batch.where("source = 'stock'").select(
            WEEK_START, *[F.col(f"stock_{c}").alias(c) for c in STOCK_COLUMNS])
        _store(sales, lines_path, batch_id)
        _store(stock, stock_path, batch_id)
        weeks = batch.where(F.col(WEEK_START).isNotNull()).select(WEEK_START).distinct()
        weeks = weeks.persist()
        if weeks.isEmpty():
            weeks.unpersist()
            batch.unpersist()
            return

        def stored(path: str, columns: list[str], schema) -> DataFrame:
            if not table_exists(spark, path):
                return spark.createDataFrame([], schema)
            rows = spark.read.parquet(path)
            return touched_partitions(rows, weeks, [WEEK_START]).select(*columns)

        lines = stored(lines_path, SALES_COLUMNS, schemas.SALES)
        snaps = stored(stock_path, STOCK_COLUMNS, schemas.INVENTORY)
        fact = retail.weekly_fact_from_inputs(lines, snaps, calendar)
        with with_dynamic_overwrite(spark):
            fact.hint("rebalance", "yr_num", "wk_num").write.mode("overwrite") \
                .partitionBy("yr_num", "wk_num").parquet(fact_path)
        weeks.unpersist()
        batch.unpersist()
    return run


def start_weekly_fact_stream(sales: DataFrame, stock: DataFrame, calendar: DataFrame,
                             work: str, available_now: bool = False) -> StreamingQuery:
    """Start the stream; its state lives below ``work`` (lines, stock, fact,
    checkpoint)."""
    writer = (tagged_union(sales, stock).writeStream.queryName("retail_weekly_fact")
              .foreachBatch(weekly_fact_batch(f"{work}/lines", f"{work}/stock",
                                              f"{work}/fact", calendar))
              .option("checkpointLocation", f"{work}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def weekly_fact_stream_report(spark: SparkSession, root: str) -> DataFrame:
    from tessera.sources.tables import read_table

    work = new_work_dir(spark, "retail-stream")
    start_weekly_fact_stream(table_stream(spark, root, "retail_txn"),
                             table_stream(spark, root, "retail_stock"),
                             read_table(spark, root, "retail_calendar"), work,
                             available_now=True).awaitTermination()
    return read_weekly_fact(spark, f"{work}/fact")
