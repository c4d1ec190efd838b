import csv
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, canon_rows
from tessera import schemas
from tessera.plans import retail, retail_jobs
from tessera.plans import retail_queries as rq
from tessera.sinks.files import copy_file, write_single_csv
from tessera.sources.streams import folder_stream
from tessera.streaming import retail as retail_stream


def test_snapshot_export_counts_and_files(spark, small, scratch):
    inputs = retail_jobs.read_inputs(spark, small)
    for _ in range(2):  # the second run replaces the first
        counts = retail_jobs.snapshot_export(spark, inputs, "2023-06-30", scratch)
    assert_same_rows(counts, retail_jobs.SNAPSHOT_EXPORT_SQL, small)
    rows = {r.table: r.rows for r in counts.collect()}
    assert {f for f in os.listdir(f"{scratch}/2023-06-30") if f[0] != "."} == {
        f"{name}.csv" for name in retail_jobs.EXPORT_NAMES}
    for name in retail_jobs.EXPORT_NAMES:
        with open(f"{scratch}/2023-06-30/{name}.csv", newline="", encoding="utf-8") as fh:
            lines = list(csv.reader(fh))
        assert lines[0] == [f.name for f in schemas.RETAIL_INPUTS[name].fields]
        assert len(lines) - 1 == rows[name]


def test_bulk_load_round_trip(spark, odd, scratch):
    inputs = retail_jobs.read_inputs(spark, odd)
    staged = {}
    for name, df in inputs.items():
        staged[name] = f"{scratch}/stage/{name}.csv"
        write_single_csv(df, staged[name])
    counts = retail_jobs.bulk_load(spark, staged, "load_check", f"{scratch}/tables")
    assert_same_rows(counts, retail_jobs.BULK_LOAD_SQL, odd)
    for name, df in inputs.items():
        loaded = spark.table(f"load_check.{name}")
        assert canon_rows(loaded.collect()) == canon_rows(df.collect()), name


def test_swapped_header_is_rejected(spark, scratch):
    path = f"{scratch}/store.csv"
    os.makedirs(path)
    header = [f.name for f in schemas.STORE.fields]
    header[10], header[11] = header[11], header[10]
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write(",".join(header) + "\n" + ",".join(["1"] + [""] * 20) + "\n")
    with pytest.raises(Exception):
        retail_jobs.typed_csv_scan(spark, path, schemas.STORE).collect()


def test_weekly_job_writes_catalogues_and_reruns(spark, small, scratch):
    inputs = retail_jobs.read_inputs(spark, small)
    first = retail_jobs.weekly_fact_job(spark, inputs, "2024-01-02", scratch, "mart_check")
    assert_same_rows(first, rq.WEEKLY_FACT_SQL, small)
    rows = canon_rows(first.collect())
    again = retail_jobs.weekly_fact_job(spark, inputs, "2024-01-02", scratch, "mart_check")
    assert canon_rows(again.collect()) == rows
    assert canon_rows(spark.table("mart_check.weekly_fact").collect()) == rows
    store_dim = spark.table("mart_check.store_dim")
    assert store_dim.count() == inputs["store"].count()
    assert {r.city for r in store_dim.collect()} == {r.city for r in inputs["store"].collect()}


def test_weekly_job_rejects_a_changed_schema(spark, small, scratch):
    inputs = retail_jobs.read_inputs(spark, small)
    inputs["sales"] = inputs["sales"].withColumn("store_key", F.col("store_key").cast("int"))
    with pytest.raises(retail_jobs.SchemaMismatch):
        retail_jobs.weekly_fact_job(spark, inputs, "2024-01-02", scratch)
    assert not os.path.exists(f"{scratch}/2024-01-02")


def test_merge_late_lines_is_idempotent(spark, small, scratch):
    inputs = retail_jobs.read_inputs(spark, small)
    txn, stock, cal = inputs["sales"], inputs["inventory"], inputs["calendar"]
    lines, fact = f"{scratch}/lines", f"{scratch}/fact"
    first = txn.where(F.col("trans_id") % 3 != 0)
    late = txn.where(F.col("trans_id") % 3 == 0)
    retail_jobs.merge_late_lines(spark, first, "b1", lines, fact, stock, cal)
    for _ in range(2):
        retail_jobs.merge_late_lines(spark, late, "b2", lines, fact, stock, cal)
        assert_same_rows(retail_jobs.read_weekly_fact(spark, fact), rq.WEEKLY_FACT_SQL, small)


def test_merge_keeps_untouched_rows_of_touched_weeks(spark, small, scratch):
    inputs = retail_jobs.read_inputs(spark, small)
    txn, stock, cal = inputs["sales"], inputs["inventory"], inputs["calendar"]
    lines, fact = f"{scratch}/lines", f"{scratch}/fact"
    late = txn.where("trans_id % 5 = 0 AND store_key % 2 = 0 OR store_key IS NULL")
    first = txn.exceptAll(late)
    retail_jobs.merge_late_lines(spark, first, "b1", lines, fact, stock, cal)
    before = retail_jobs.read_weekly_fact(spark, fact).collect()
    # snapshots corrected since then reach only the rows that late lines touch
    corrected = stock.withColumn("inventory_on_hand_qty",
                                 (F.col("inventory_on_hand_qty") + 1).cast("decimal(38,2)"))
    retail_jobs.merge_late_lines(spark, late, "b2", lines, fact, corrected, cal)
    touched = {tuple(r) for r in retail_jobs.week_keys(late, cal).collect()}
    whole = retail.weekly_fact_from_inputs(txn, corrected, cal).collect()
    want = [r for r in before if tuple(r[:4]) not in touched] \
        + [r for r in whole if tuple(r[:4]) in touched]
    assert touched and len(want) > len(touched)
    assert canon_rows(retail_jobs.read_weekly_fact(spark, fact).collect()) == canon_rows(want)


def test_merge_picks_touched_keys_once(spark, small):
    inputs = retail_jobs.read_inputs(spark, small)
    txn, stock, cal = inputs["sales"], inputs["inventory"], inputs["calendar"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = retail_jobs.weekly_rows_of_keys(txn, stock, cal, retail_jobs.week_keys(txn, cal))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("LeftSemi") == 1


def test_weekly_stream_restart_with_late_rows(spark, small, scratch):
    inputs = retail_jobs.read_inputs(spark, small)
    txn, stock, cal = inputs["sales"], inputs["inventory"], inputs["calendar"]
    # Arrival order: newest dates first, so every later batch carries late rows.
    for name, df, col in (("txn", txn, "trans_dt"), ("stock", stock, "cal_dt")):
        bucket = F.coalesce(F.year(col), F.lit(0)) % 3
        for b in range(3):
            df.where(bucket == 2 - b).coalesce(1).write.parquet(f"{scratch}/stage_{name}/b={b}")
    for name in ("txn", "stock"):
        os.makedirs(f"{scratch}/{name}")
        os.rename(f"{scratch}/stage_{name}/b=0", f"{scratch}/{name}/b=0")

    def run():
        retail_stream.start_weekly_fact_stream(
            folder_stream(spark, f"{scratch}/txn", txn.schema, 1),
            folder_stream(spark, f"{scratch}/stock", stock.schema, 1),
            cal, f"{scratch}/work", available_now=True).awaitTermination()

    run()
    for b in (1, 2):
        for name in ("txn", "stock"):
            os.rename(f"{scratch}/stage_{name}/b={b}", f"{scratch}/{name}/b={b}")
    run()  # resumes from the checkpoint with the new files only
    fact = retail_jobs.read_weekly_fact(spark, f"{scratch}/work/fact")
    assert_same_rows(fact, rq.WEEKLY_FACT_SQL, small)
    before = canon_rows(fact.collect())
    # replaying batch 1 (same id, same rows) leaves the same fact
    replay = retail_stream.tagged_union(spark.read.parquet(f"{scratch}/txn/b=1"),
                                        spark.read.parquet(f"{scratch}/stock/b=1"))
    retail_stream.weekly_fact_batch(f"{scratch}/work/lines", f"{scratch}/work/stock",
                                    f"{scratch}/work/fact", cal)(replay, 1)
    assert canon_rows(retail_jobs.read_weekly_fact(spark, f"{scratch}/work/fact").collect()) \
        == before


def test_single_csv_is_written_by_several_tasks(spark, scratch):
    path = f"{scratch}/numbers.csv"
    with open(f"{scratch}/old", "w") as fh:
        fh.write("old\n1\n")
    copy_file(spark, f"{scratch}/old", path)  # has a checksum file beside it
    os.rename(f"{scratch}/old", f"{scratch}/.old")
    for rows in (10, 4000):  # the second file replaces the first
        df = spark.range(0, rows, 1, 7).select(
            "id", F.when(F.col("id") % 3 > 0, F.concat(F.lit('a "b",\n'), "id")).alias("some, text"))
        stages = spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(f"csv-{rows}", "one file")
        write_single_csv(df, path)
        jobs = [stages.getJobInfo(j) for j in stages.getJobIdsForGroup(f"csv-{rows}")]
        assert max(stages.getStageInfo(s).numTasks for j in jobs for s in j.stageIds) >= 7
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    with open(path, newline="", encoding="utf-8") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["id", "some, text"]
    assert lines[1:] == [[str(i), f'a "b",\n{i}' if i % 3 else ""] for i in range(4000)]
    assert spark.read.options(**retail_jobs.CSV_READ, multiLine=True).csv(path).count() == 4000
    assert [f for f in os.listdir(scratch) if f[0] != "."] == ["numbers.csv"]
