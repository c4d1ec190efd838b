import json
import os
import uuid
from decimal import Decimal

import pytest

from helpers import assert_same_rows
from tessera.plans import customers as c
from tessera.sinks.http import post_json_batches

CASES = [
    (c.customer_sales_report, c.CUSTOMER_SALES_SQL),
    (c.top_customers_report, c.TOP_CUSTOMERS_SQL),
    (c.customer_sales_rank_report, c.CUSTOMER_SALES_RANK_SQL),
    (c.customer_lookup_report, c.CUSTOMER_LOOKUP_SQL),
    (c.unknown_customers_report, c.UNKNOWN_CUSTOMERS_SQL),
    (c.id_file_read_report, c.ID_FILE_READ_SQL),
    (c.id_file_report, c.ID_FILE_SQL),
    (c.top_customer_payload_report, c.TOP_CUSTOMER_PAYLOAD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


ORDER_SCHEMA = "orderID long, customerID long, sales decimal(38,2), orderDate date"


def orders(spark, rows):
    return spark.createDataFrame([(i, cust, Decimal(s) if s is not None else None, None)
                                  for i, (cust, s) in enumerate(rows)], ORDER_SCHEMA)


def test_ties_at_rank_ten_go_to_smaller_ids(spark):
    rows = [(cid, "5.00") for cid in range(20, 8, -1)] + [(None, "99.00"), (30, None)]
    top = c.top_customers(orders(spark, rows)).collect()
    assert [r.customerID for r in top] == list(range(9, 19))
    assert [r.rank for r in top] == list(range(1, 11))


def test_fewer_customers_and_empty_lookup(spark):
    top = c.top_customers(orders(spark, [(1, "3.00"), (2, "-1.00"), (1, "2.00")])).collect()
    assert [(r.customerID, r.sum_sales) for r in top] == [(1, Decimal("5.00")), (2, Decimal("-1.00"))]
    names = spark.createDataFrame([(1, " Ann "), (3, "")], "customerID long, CustomerName string")
    found = c.customer_lookup(names, c.top_customers(orders(spark, [(1, "3.00")]))).collect()
    assert [(r.customerID, r.CustomerName) for r in found] == [(1, " Ann ")]
    empty = c.top_customers(orders(spark, [(None, "1.00")]))
    assert c.customer_lookup(names, empty).count() == 0
    assert c.id_document(empty).first().json == '{"customerID":{}}'


def test_rank_shares_ties(spark):
    rows = [(1, "5.00"), (2, "5.00"), (3, "4.00"), (4, "7.00")]
    ranks = {r.customerID: r.sales_rank for r in c.customer_sales_rank(orders(spark, rows)).collect()}
    assert ranks == {4: 1, 1: 2, 2: 2, 3: 4}


def test_id_document_round_trip(spark, scratch):
    top = c.top_customers(orders(spark, [(i, f"{i}.00") for i in range(1, 15)]))
    c.write_id_document(top, f"{scratch}/ids")
    text = spark.read.text(f"{scratch}/ids").first().value
    assert json.loads(text) == {"customerID": {str(k): 14 - k for k in range(10)}}
    back = {r.position: r.customerID for r in c.read_id_document(spark, f"{scratch}/ids").collect()}
    assert back == {k: 14 - k for k in range(10)}


def test_batches_are_bounded_and_complete(spark, scratch):
    records = spark.range(0, 250).selectExpr("id", "concat('n', id) AS name").repartition(3)
    out = post_json_batches(records, f"file://{scratch}/endpoint", batch_size=40).collect()
    assert all(r.rows <= 40 and r.status == 200 for r in out)
    assert sum(r.rows for r in out) == 250
    posted = []
    for name in os.listdir(f"{scratch}/endpoint"):
        with open(f"{scratch}/endpoint/{name}") as fh:
            posted.extend(json.load(fh))
    assert sorted(p["id"] for p in posted) == list(range(250))
