"""Property checks with generated inputs (few examples each: every example
runs Spark jobs)."""

import datetime as dt
import uuid
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tessera import schemas
from tessera.plans import retail

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

reports = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4), st.one_of(
    st.none(), st.integers(0, 50))), min_size=1, max_size=40)


amounts = st.lists(st.tuples(st.integers(0, 20), st.integers(1, 3), st.integers(1, 2),
                             st.integers(-500, 5000)), min_size=1, max_size=30)


@SETTINGS
@given(lines=amounts)
def test_weekly_totals_equal_calendar_sales(spark, lines):
    start = dt.date(2021, 1, 4)
    cal_rows = []
    for i in range(14):
        d = start + dt.timedelta(days=i)
        iso = d.isocalendar()
        cal_rows.append((d, "R", d.weekday(), "d", iso[0], iso[1], 0, 0, 0, 0, 0))
    cal = spark.createDataFrame(cal_rows, schemas.CALENDAR)

    def cents(v):
        return Decimal(v).scaleb(-2)

    txn = spark.createDataFrame(
        [(i, p, s, start + dt.timedelta(days=day), 1, cents(a), cents(a), cents(a), cents(0),
          cents(a), cents(0), None) for i, (day, s, p, a) in enumerate(lines)], schemas.SALES)
    stock = spark.createDataFrame([], schemas.INVENTORY)
    fact = retail.weekly_fact_from_inputs(txn, stock, cal)
    in_calendar = sum(a for day, _, _, a in lines if day < 14)
    total = fact.agg(F.sum("wk_sales_amt")).first()[0] or Decimal(0)
    assert total == cents(in_calendar)


@SETTINGS
@given(parts=st.lists(st.lists(st.integers(0, 9), max_size=8), min_size=1, max_size=4))
def test_union_by_name_keeps_every_row(spark, scratch, parts):
    import os

    from tessera.sources.csv_files import csv_folder_scan
    folder = f"{scratch}/{uuid.uuid4().hex}"
    os.makedirs(folder)
    for i, values in enumerate(parts):
        cols = ["a", "b"] if i % 2 == 0 else ["b", "a"]
        with open(f"{folder}/f{i}.csv", "w") as fh:
            fh.write(",".join(cols) + "\n" + "".join(f"{v},{v + 1}\n" for v in values))
    got = csv_folder_scan(spark, folder).select("a", "b").collect()
    assert len(got) == sum(len(p) for p in parts)
