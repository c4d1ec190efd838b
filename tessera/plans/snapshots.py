"""The nightly retail job on landed files, and what changed from night to night.

Every night each landing root receives five CSV files with the whole history up
to that date, as rows of path, length and content.  A run, one root and date,
is processed when all five are there with the declared headers.  Its files are
parsed once into a staged table of text records, from which the typed tables of
all runs are read; runs never mix.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

from tessera.plans import landing, retail
from tessera.schemas import PRODUCT, RETAIL_INPUTS
from tessera.session import new_work_dir, ship_package, with_single_row_batches
from tessera.sinks.files import write_csv_folder
from tessera.sources.tables import read_table

RUN = ["root", "run_date"]
BLOCK_RECORDS = 20_000  # records of a file handed to Spark at once
RUNS_AT_ONCE = 8  # runs published side by side
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)
    for frame in frames:
        for file in frame.itertuples(index=False):
            text = io.TextIOWrapper(io.BytesIO(file.content), "utf-8-sig", "replace", newline="")
            numbered = enumerate(fields for fields in csv.reader(text) if fields)
            while block := list(islice(numbered, BLOCK_RECORDS)):
                lines, fields = zip(*block)
                yield pd.DataFrame({"root": file.root, "run_date": file.run_date,
                                    "line": lines, "fields": fields, "name": file.name})


def csv_records(landed: DataFrame) -> DataFrame:
    """``(root, run_date, line, fields, name)``: the records of each run's
    required files, the header as line 0.  Of several files of one name that
    with the greatest path counts; empty files and blank lines don't."""
    ship_package(landed.sparkSession)
    counted = (landing.snapshot_entries(landed)
               .where(F.col("nonempty") & F.col("name").isin(*landing.REQUIRED_FILES))
               .groupBy(*RUN, "name").agg(F.max("path").alias("path")))
    files = counted.join(landed.select("path", "content"), "path").drop("path")
    return files.mapInPandas(_records, "root string, run_date string, line long, "
                                       "fields array<string>, name string")


def run_states(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Every run with its ``missing`` files, those with ``wrong_headers``, and
    whether it is ``processed``."""
    declared = [F.when(F.col("name") == f"{name}.csv", F.array(*map(F.lit, schema.names)))
                for name, schema in RETAIL_INPUTS.items()]
    good = (records.where((F.col("line") == 0) & (F.col("fields") == F.coalesce(*declared)))
            .groupBy(*RUN).agg(F.collect_set("name").alias("good")))
    required = F.array(*map(F.lit, landing.REQUIRED_FILES))
    none = F.array().cast("array<string>")
    return (landing.presence(landing.snapshot_entries(landed)).join(good, RUN, "left")
            .select(*RUN, F.array_except(required, "present").alias("missing"),
                    F.array_sort(F.array_except("present", F.coalesce("good", none)))
                    .alias("wrong_headers"))
            .withColumn("processed", (F.size("missing") == 0) & (F.size("wrong_headers") == 0)))


def typed(text: Column, data_type: DataType) -> Column:
    """A CSV field as ``data_type``; null when empty or not of that type."""
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    if isinstance(data_type, DateType):
        return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return text.try_cast(data_type)


class Snapshots:
    """The runs found in a listing of landed files, staged below ``work``."""

    def __init__(self, landed: DataFrame, work: str):
        self.spark = landed.sparkSession
        with with_single_row_batches(self.spark):
            csv_records(landed).write.partitionBy("name", *RUN).parquet(f"{work}/records")
        self.records = self.spark.read.schema(
            "root string, run_date string, line long, fields array<string>, name string"
        ).parquet(f"{work}/records")
        run_states(landed, self.records).write.parquet(f"{work}/runs")
        self.states = self.spark.read.parquet(f"{work}/runs")
        self.processed = self.states.where("processed").select(*RUN)

    def table(self, name: str) -> DataFrame:
        """One of the five tables of all processed runs, with root and run_date."""
        rows = self.records.where((F.col("name") == f"{name}.csv") & (F.col("line") > 0))
        fields = [typed(F.get("fields", F.lit(i)), f.dataType).alias(f.name)
                  for i, f in enumerate(RETAIL_INPUTS[name])]
        return rows.join(self.processed, RUN, "left_semi").select(*RUN, *fields)

    def weekly_facts(self) -> DataFrame:
        return retail.weekly_fact_from_inputs(self.table("sales"), self.table("inventory"),
                                              self.table("calendar"), by=RUN)

    def ordered_runs(self) -> DataFrame:
        """Processed runs numbered per root, with the dates of their neighbours."""
        order = Window.partitionBy("root").orderBy("run_date")
        return self.processed.select(
            *RUN, F.row_number().over(order).alias("run_no"),
            F.lag("run_date").over(order).alias("previous_run_date"),
            F.lead("run_date").over(order).alias("next_run_date"))


def publish_run(snapshots: Snapshots, facts: DataFrame, root: str, run_date: str,
                target: str) -> None:
    """Write one run's weekly fact as Parquet and its calendar, store and product
    dimensions as headed CSV below ``<target>/output/<run_date>``, replacing
    earlier output of the run.  ``target`` is usually the landing root itself."""
    mine = (F.col("root") == root) & (F.col("run_date") == run_date)
    folder = f"{target}/output/{run_date}"
    facts.where(mine).drop(*RUN).write.mode("overwrite").parquet(f"{folder}/fact")
    for name in ("calendar", "store", "product"):
        write_csv_folder(snapshots.table(name).where(mine).drop(*RUN), f"{folder}/{name}_dim")


def product_history(snapshots: Snapshots) -> DataFrame:
    """Versions of each product: successive runs in which it is present and
    unchanged, from the first one to the run after the last one (null: still
    valid).  A later run adds or closes versions and leaves the others as they are."""
    products = snapshots.table("product").where("prod_key IS NOT NULL")
    values = F.struct(*[c for c in PRODUCT.names])
    order = Window.partitionBy("root", "prod_key").orderBy("run_no")
    same = (F.col("run_no") == F.lag("run_no").over(order) + 1) & values.eqNullSafe(
        F.lag(values).over(order))
    changes = (products.join(snapshots.ordered_runs(), RUN)
               .withColumn("changed", (~F.coalesce(same, F.lit(False))).cast("int"))
               .withColumn("version", F.sum("changed").over(order)))
    return (changes.groupBy("root", "prod_key", "version")
            .agg(F.min("run_date").alias("valid_from"),
                 F.max_by("next_run_date", "run_no").alias("valid_to"),
                 F.min_by(values, "run_no").alias("product"))
            .select("root", "prod_key", "valid_from", "valid_to",
                    *[f"product.{c}" for c in PRODUCT.names if c != "prod_key"]))


def restated_weeks(snapshots: Snapshots, facts: DataFrame) -> DataFrame:
    """Store and product weeks whose sales differ from the root's previous run,
    although all dates of the week lay before that run.  A side without the row
    has null amounts."""
    runs = snapshots.ordered_runs().select(*RUN, "previous_run_date", "next_run_date")
    amounts = {"qty": "wk_sales_qty", "amt": "wk_sales_amt"}
    dated = facts.select(*RUN, *retail.WEEK_KEYS, *amounts.values()).join(runs, RUN)
    # each fact row serves as the new side of its own run and as the old side of the next
    newer = dated.select("*", F.lit(True).alias("new"))
    older = dated.withColumns({"previous_run_date": F.col("run_date"), "run_date": F.col("next_run_date"),
                               "new": F.lit(False)})
    sides = {f"{side}_sales_{short}": F.max(F.when(F.col("new") == (side == "new"), F.col(column)))
             for short, column in amounts.items() for side in ("old", "new")}
    keys = [*RUN, *retail.WEEK_KEYS, "previous_run_date"]
    both = (newer.unionByName(older).dropna(subset=["run_date", "previous_run_date"])
            .groupBy(*keys).agg(*[value.alias(name) for name, value in sides.items()]))
    closed = (snapshots.table("calendar").groupBy(*RUN, "yr_num", "wk_num")
              .agg(F.max("cal_dt").alias("last_day")))
    differs = ~(F.col("old_sales_qty").eqNullSafe(F.col("new_sales_qty"))
                & F.col("old_sales_amt").eqNullSafe(F.col("new_sales_amt")))
    return (both.where(differs).join(closed, [*RUN, "yr_num", "wk_num"])
            .where(F.col("last_day") < F.to_date("previous_run_date")).select(*keys, *sides))


# --- queries over a tables folder -------------------------------------------

def _staged(spark: SparkSession, root: str) -> tuple[Snapshots, DataFrame, str]:
    """The landed runs and their weekly facts, written once, each run by itself."""
    work = new_work_dir(spark, "landed-snapshots")
    snapshots = Snapshots(read_table(spark, root, "landed_snapshots"), work)
    path = f"{work}/facts"
    facts = snapshots.weekly_facts()
    facts.hint("rebalance", *RUN).write.partitionBy(*RUN).parquet(path)
    return snapshots, spark.read.schema(facts.schema).parquet(path).select(facts.columns), work


def landed_weekly_fact_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish every processed run and return the weekly facts of all of them."""
    snapshots, facts, work = _staged(spark, root)

    def publish(run: Row) -> None:
        bucket = run.root.split("://")[-1]
        publish_run(snapshots, facts, run.root, run.run_date, f"{work}/published/{bucket}")

    # a run's writes are small jobs, so several runs go to the cluster at a time
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        list(pool.map(publish, snapshots.processed.collect()))
    return facts


def product_history_report(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "product-history")
    snapshots = Snapshots(read_table(spark, root, "landed_snapshots"), work)
    product_history(snapshots).write.parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def restated_weeks_report(spark: SparkSession, root: str) -> DataFrame:
    snapshots, facts, _ = _staged(spark, root)
    return restated_weeks(snapshots, facts)
