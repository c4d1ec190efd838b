"""Retail batch jobs that read and write files: the dated snapshot export,
the bulk load of staged CSV files into catalog tables, the nightly weekly
fact job, and the merge of late sales lines into a stored weekly fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera import schemas
from tessera.operators.upsert import partition_filter, table_exists, touched_partitions
from tessera.plans import retail
from tessera.session import with_dynamic_overwrite
from tessera.sinks.catalog import ensure_database, register_table
from tessera.sinks.files import EXACT_CSV, write_csv_folder, write_single_csv

EXPORT_NAMES = ["calendar", "inventory", "product", "sales", "store"]
SOURCE_TABLES = {"sales": "retail_txn", "inventory": "retail_stock",
                 "calendar": "retail_calendar", "store": "retail_store",
                 "product": "retail_product"}
CSV_READ = {"header": "true", "escape": '"', "quote": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "mode": "FAILFAST"}


# --- snapshot export ---------------------------------------------------------

def snapshot_export(spark: SparkSession, inputs: dict[str, DataFrame], as_of: dt.date | str,
                    root: str, single_file: bool = True) -> DataFrame:
    """Unload the five retail inputs to ``<root>/<as_of>/<name>.csv`` (headed,
    uncompressed, declared column order, replacing an earlier export of the
    date).  Facts keep rows dated on or before ``as_of``; dimensions go whole.
    Row counts are observed during the write itself, not by a second pass.
    Returns one row per table with the data rows written."""
    day = str(as_of)
    sales, stock = retail.as_of_inputs(inputs["sales"], inputs["inventory"], day)
    tables = {"sales": sales, "inventory": stock, "calendar": inputs["calendar"],
              "store": inputs["store"], "product": inputs["product"]}
    counts = []
    for name in EXPORT_NAMES:
        df = tables[name].select(*[f.name for f in schemas.RETAIL_INPUTS[name].fields])
        obs = Observation(f"export_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        path = f"{root}/{day}/{name}.csv"
        if single_file:
            write_single_csv(observed, path)
        else:
            write_csv_folder(observed, path)
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table string, rows bigint")


# --- bulk load of staged CSV files -------------------------------------------

def typed_csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed CSV read with a declared schema.  The header must name the
    declared columns in order (``enforceSchema`` off), so a file with swapped
    columns is rejected instead of silently misread.  Only text can hold line
    breaks, so a file without text columns is split among several tasks."""
    has_text = any(isinstance(f.dataType, StringType) for f in schema)
    return (spark.read.schema(schema).options(**CSV_READ).option("multiLine", has_text)
            .option("enforceSchema", "false").csv(path))


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def bulk_load(spark: SparkSession, staged: dict[str, str], database: str,
              location_root: str | None = None) -> DataFrame:
    """Create the database if absent, drop and recreate each table with its
    declared types, and load every data row of its staged CSV (header
    skipped).  Returns the rows each table holds after the load."""
    ensure_database(spark, database)
    counts = []
    for name, path in staged.items():
        schema = schemas.RETAIL_INPUTS[name]
        table = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        location = f" LOCATION '{location_root}/{name}'" if location_root else ""
        spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet{location}")
        typed_csv_scan(spark, path, schema).write.insertInto(f"{database}.{name}")
        spark.catalog.refreshTable(f"{database}.{name}")
        counts.append((name, spark.table(f"{database}.{name}").count()))
    return spark.createDataFrame(counts, "table string, rows bigint")


# --- nightly weekly fact job -------------------------------------------------

class SchemaMismatch(ValueError):
    """An input's columns differ in name, order or type from its declared schema."""


def check_inputs(inputs: dict[str, DataFrame]) -> None:
    """Reject any input whose column names, order or types differ from the
    declared schema, before anything is written."""
    for name, schema in schemas.RETAIL_INPUTS.items():
        got = [(f.name, f.dataType) for f in inputs[name].schema.fields]
        want = [(f.name, f.dataType) for f in schema.fields]
        if got != want:
            raise SchemaMismatch(f"input {name}: columns {got} differ from {want}")


def weekly_fact_job(spark: SparkSession, inputs: dict[str, DataFrame], run_date: str,
                    root: str, database: str = "retail_mart") -> DataFrame:
    """Validate the five inputs, build the weekly fact, write it as Parquet to
    ``<root>/<run_date>/fact`` and the calendar, store and product dimensions
    as headed CSV folders beside it (each replacing an earlier run of the
    date), register all four in the catalog and return the fact as written."""
    check_inputs(inputs)
    base = f"{root}/{run_date}"
    fact = retail.weekly_fact_from_inputs(inputs["sales"], inputs["inventory"],
                                          inputs["calendar"])
    # written in key order: each file covers one key range, which keeps the
    # Parquet min/max statistics useful for readers filtering on week or store
    retail.sort_by_keys(fact, retail.WEEK_KEYS).write.mode("overwrite").parquet(f"{base}/fact")
    for name in ("calendar", "store", "product"):
        write_csv_folder(inputs[name], f"{base}/{name}_dim")
    register_table(spark, f"{database}.weekly_fact", f"{base}/fact")
    for name in ("calendar", "store", "product"):
        register_table(spark, f"{database}.{name}_dim", f"{base}/{name}_dim", fmt="csv",
                       options={**EXACT_CSV, "multiLine": "true", "inferSchema": "false"})
    return spark.read.parquet(f"{base}/fact")


# --- merging late sales lines into a stored weekly fact ----------------------

WEEK = ["yr_num", "wk_num"]


def week_keys(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """(yr_num, wk_num, store_key, prod_key) touched by sales lines."""
    cal = calendar.select(F.col("cal_dt").alias("trans_dt"), *WEEK)
    return lines.join(cal, "trans_dt", "inner").select(*WEEK, "store_key", "prod_key") \
        .distinct()


def _null_safe_semi(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        term = df[c].eqNullSafe(keys[c])
        cond = term if cond is None else cond & term
    return df.join(keys, cond, "left_semi")


def weekly_rows_of_keys(lines: DataFrame, stock: DataFrame, calendar: DataFrame,
                        keys: DataFrame) -> DataFrame:
    """The weekly fact of ``keys`` only.  They are picked from the weekly rows:
    lines and snapshots are many more, and would be shuffled once more for it.
    Spark itself moves the pick before the weekly sums where the keys are few
    enough to broadcast."""
    return _null_safe_semi(retail.weekly_fact_from_inputs(lines, stock, calendar), keys,
                           retail.WEEK_KEYS)


def store_lines(lines: DataFrame, batch_id: str, lines_path: str) -> None:
    """Keep a batch of sales lines in the line store, partitioned by the
    Monday of each line's week and by batch id; storing the same batch again
    replaces its earlier copy."""
    with with_dynamic_overwrite(lines.sparkSession):
        (lines.withColumn("week_start", F.date_trunc("week", "trans_dt").cast("date"))
         .withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "week_start")
         .write.mode("overwrite")
         .partitionBy("week_start", "batch_id").parquet(lines_path))


def stored_lines(spark: SparkSession, lines_path: str, weeks: DataFrame | None = None
                 ) -> DataFrame:
    """Lines of the line store, only those of ``weeks`` (week_start dates)
    when given; the semi-join prunes the store to those week partitions."""
    rows = spark.read.parquet(lines_path)
    if weeks is not None:
        rows = touched_partitions(rows, weeks, ["week_start"])
    return rows.select(*[f.name for f in schemas.SALES.fields])


def merge_late_lines(spark: SparkSession, batch: DataFrame, batch_id: str, lines_path: str,
                     fact_path: str, stock: DataFrame, calendar: DataFrame) -> None:
    """Bring the stored weekly fact (partitioned by yr_num, wk_num) up to date
    with a batch of sales lines.

    The batch is first stored in the line store under its own ``batch_id``
    partitions, replacing any earlier copy, so applying a batch twice counts
    it once.  The touched weeks are computed from their stored lines (only those
    week partitions are read) and snapshots, and each (week, store, product) the
    batch touches takes its new row; other rows of these weeks are kept as they
    were, and untouched weeks are not rewritten.
    """
    store_lines(batch, batch_id, lines_path)
    if not table_exists(spark, fact_path):
        all_lines = stored_lines(spark, lines_path)
        # no stored fact yet: build it whole from the line store and snapshots
        fresh = retail.weekly_fact_from_inputs(all_lines, stock, calendar)
        with with_dynamic_overwrite(spark):
            fresh.select(*retail.WEEKLY_COLUMNS).hint("rebalance", *WEEK) \
                .write.mode("overwrite").partitionBy(*WEEK).parquet(fact_path)
        return
    keys = week_keys(batch, calendar).persist()
    weeks = batch.select(F.date_trunc("week", "trans_dt").cast("date").alias("week_start")) \
        .where(F.col("week_start").isNotNull()).distinct()
    lines_of_weeks = stored_lines(spark, lines_path, weeks)
    # the dates of the touched weeks reach the stock scan as a pushed filter
    days = calendar.select("cal_dt", *WEEK).join(keys.select(*WEEK).distinct(), WEEK, "left_semi")
    stock_of_weeks = stock.where(partition_filter(days, ["cal_dt"]))
    fresh = weekly_rows_of_keys(lines_of_weeks, stock_of_weeks, calendar, keys)
    stored = spark.read.schema(schemas.WEEKLY_FACT).parquet(fact_path)
    kept = touched_partitions(stored, days, WEEK)
    kept = kept.join(keys, [kept[c].eqNullSafe(keys[c]) for c in retail.WEEK_KEYS], "left_anti")
    merged = kept.unionByName(fresh)
    with with_dynamic_overwrite(spark):
        merged.select(*retail.WEEKLY_COLUMNS).hint("rebalance", *WEEK).write \
            .mode("overwrite").partitionBy(*WEEK).parquet(fact_path)
    keys.unpersist()


def read_weekly_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.schema(schemas.WEEKLY_FACT).parquet(fact_path).select(
        *retail.WEEKLY_COLUMNS)


# --- queries over a tables folder -------------------------------------------

AS_OF = "2023-06-30"
RUN_DATE = "2024-01-02"


def read_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five retail inputs under the names the jobs use."""
    from tessera.sources.tables import read_table
    return {name: read_table(spark, root, table) for name, table in SOURCE_TABLES.items()}


def snapshot_export_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    from tessera.session import new_work_dir
    return snapshot_export(spark, read_inputs(spark, root), as_of,
                           new_work_dir(spark, "retail-export"))


def weekly_fact_job_report(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    from tessera.session import new_work_dir
    return weekly_fact_job(spark, read_inputs(spark, root), run_date,
                           new_work_dir(spark, "retail-mart"))


SNAPSHOT_EXPORT_SQL = f"""
SELECT 'calendar' AS "table", count(*)::BIGINT AS rows FROM retail_calendar
UNION ALL SELECT 'inventory', count(*) FROM retail_stock WHERE cal_dt <= DATE '{AS_OF}'
UNION ALL SELECT 'product', count(*) FROM retail_product
UNION ALL SELECT 'sales', count(*) FROM retail_txn WHERE trans_dt <= DATE '{AS_OF}'
UNION ALL SELECT 'store', count(*) FROM retail_store"""

BULK_LOAD_SQL = """
SELECT 'calendar' AS "table", count(*)::BIGINT AS rows FROM retail_calendar
UNION ALL SELECT 'inventory', count(*) FROM retail_stock
UNION ALL SELECT 'product', count(*) FROM retail_product
UNION ALL SELECT 'sales', count(*) FROM retail_txn
UNION ALL SELECT 'store', count(*) FROM retail_store"""
