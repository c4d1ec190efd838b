"""Retail analyses against SQL, and basket rules by counting every set."""

from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest
from helpers import assert_same_rows

from tessera.plans import retail_analysis as analysis


@pytest.mark.parametrize("report, sql", [
    (analysis.last_stock_report, analysis.LAST_STOCK_SQL),
    (analysis.reorder_plan_report, analysis.REORDER_PLAN_SQL),
    (analysis.promotion_stockouts_report, analysis.PROMOTION_STOCKOUTS_SQL),
    (analysis.sales_subtotals_report, analysis.SALES_SUBTOTALS_SQL),
])
def test_equals_sql(spark, medium, odd, report, sql):
    for tables in (medium, odd):
        assert assert_same_rows(report(spark, tables), sql, tables) > 0


def test_subtotals_do_not_copy_transactions(spark, medium):
    plan = analysis.sales_subtotals_report(spark, medium)._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand" in line]
    assert copied and not any("trans_id" in line for line in copied)


def test_a_new_plan_replaces_that_of_the_same_day(spark, scratch):
    for day, qty in (("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-01", 3)):
        analysis.publish_plan(spark.createDataFrame([(qty,)], "order_qty int"), scratch, day)
    got = spark.read.parquet(scratch).orderBy("as_of").collect()
    assert [(str(r.as_of), r.order_qty) for r in got] == [("2024-01-01", 3), ("2024-01-02", 2)]


def test_basket_rules_of_every_frequent_set(spark, medium):
    txn = pd.read_parquet(f"{medium}/retail_txn.parquet").dropna(subset=["trans_id", "prod_key", "sales_qty"])
    baskets = txn[txn.sales_qty > 0].groupby("trans_id").prod_key.apply(lambda p: sorted(set(p.astype(int)))).tolist()
    held = defaultdict(int)
    for items in baskets:
        for size in range(1, len(items) + 1):
            for chosen in combinations(items, size):
                held[chosen] += 1
    frequent = {s: n for s, n in held.items() if n * 2000 >= len(baskets)}
    want = {}
    for items, n in frequent.items():
        for c in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != c)
            want[rest, c] = (n, n / held[rest], n / held[rest] * len(baskets) / held[c,])
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in analysis.basket_rules_report(spark, medium).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
