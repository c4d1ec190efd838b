"""Landed snapshots against Python and SQL over the same files, run by run."""

import csv
import io
import tracemalloc

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from helpers import canon

from tessera.plans import snapshots
from tessera.schemas import RETAIL_INPUTS

TABLES = {"sales": "retail_txn", "inventory": "retail_stock", "calendar": "retail_calendar",
          "product": "retail_product", "store": "retail_store"}


def in_duckdb(files):
    con = duckdb.connect()
    for name, rows in files.items():
        schema = RETAIL_INPUTS[name]
        text = pd.DataFrame([(r + [""] * len(schema))[:len(schema)] for r in rows], columns=schema.names, dtype=str)
        con.register("text", text)
        typed = ", ".join(f"TRY_CAST(nullif({f.name}, '') AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
        con.execute(f"CREATE TABLE {TABLES[name]} AS SELECT {typed} FROM text")
    return con


def test_fields_and_runs_that_do_not_fit(spark, scratch):
    # made up for the test: one complete run with odd fields, one with a swapped header
    bodies = {n: ",".join(s.names) + "\n" for n, s in RETAIL_INPUTS.items()}
    good = bodies | {"product": bodies["product"] + '7," a ""b""\nc ",x,,,,,,,,\n8,cut'}
    bad = bodies | {"store": "store_num,store_key\n"}
    rows = [(f"s3a://drop/input/{day}/{name}.csv", len(body), body.encode())
            for day, files in (("2024-01-01", good), ("2024-01-02", bad)) for name, body in files.items()]
    rows.append(("s3a://drop/input/2024-01-03/sales.csv", 0, b""))
    landed = spark.createDataFrame(rows, "path string, length long, content binary")
    found = snapshots.Snapshots(landed, f"{scratch}/work")
    states = {r.run_date: (len(r.missing), r.wrong_headers, r.processed) for r in found.states.collect()}
    assert states == {"2024-01-01": (0, [], True), "2024-01-02": (0, ["store.csv"], False),
                      "2024-01-03": (5, [], False)}
    products = found.table("product").orderBy("prod_key").collect()
    assert [(r.prod_key, r.prod_name, canon(r.vol)) for r in products] == [(7, ' a "b"\nc ', None), (8, "cut", None)]
    assert found.weekly_facts().count() == 0


def test_a_run_is_published_from_its_own_files(spark, medium):
    staged, facts, _ = snapshots._staged(spark, medium)
    run = staged.processed.orderBy("run_date", "root").first()
    mine = f"root = '{run.root}' AND run_date = '{run.run_date}'"
    for table in (facts, staged.records):
        read = table.where(mine).select("*", F.input_file_name().alias("file")).select("file").distinct().collect()
        assert read and all(f"run_date={run.run_date}/" in r.file for r in read)
        assert "PartitionFilters: [isnotnull(root" in table.where(mine)._jdf.queryExecution().executedPlan().toString()


def landed_run(spark, lines):
    """One complete run whose sales file has that many records."""
    body = {name: ",".join(schema.names) + "\n" for name, schema in RETAIL_INPUTS.items()}
    body["sales"] += "1\n" * lines
    rows = [(f"s3a://drop/input/2024-03-01/{name}.csv", len(text.encode()), bytearray(text.encode()))
            for name, text in body.items()]
    return spark.createDataFrame(rows, "path string, length long, content binary").withColumn(
        "modificationTime", F.timestamp_seconds(F.lit(0))).coalesce(1)


def test_files_reach_python_one_at_a_time(spark, scratch, monkeypatch):
    read = snapshots._records

    def checked(frames):
        def single():
            for frame in frames:
                assert len(frame) == 1
                yield frame
        return read(single())

    monkeypatch.setattr(snapshots, "_records", checked)
    found = snapshots.Snapshots(landed_run(spark, 3), f"{scratch}/work")
    assert found.records.count() == 5 + 3 and found.processed.count() == 1


def test_a_file_is_not_copied_while_it_is_read():
    body = b"a,b\n" + b"1,2\n" * 2_000_000
    frame = pd.DataFrame({"root": "r", "run_date": "d", "name": "n", "content": [body]})
    tracemalloc.start()
    next(snapshots._records(iter([frame])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * len(body)
