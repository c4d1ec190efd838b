"""Promotion, waste and basket reports against SQL; relay reports by brute force."""

import json
from collections import Counter

import pandas as pd
import pytest
from helpers import assert_same_rows

from tessera.plans import relay, retail_queries
from tessera.streaming import relay as relay_streams


@pytest.mark.parametrize("report, sql", [
    (retail_queries.promotion_lift_report, retail_queries.PROMOTION_LIFT_SQL),
    (retail_queries.waste_report, retail_queries.WASTE_SQL),
    (retail_queries.basket_pairs_report, retail_queries.BASKET_PAIRS_SQL),
])
def test_equals_sql(spark, medium, odd, report, sql):
    for tables in (medium, odd):
        assert assert_same_rows(report(spark, tables), sql, tables) > 0


def accepted(tables):
    table = pd.read_parquet(f"{tables}/relay_events.parquet")
    for event, data, at in zip(table.event, table.data, table.recv_ts):
        try:
            if event == "message":
                yield data, json.loads(data), at
        except (TypeError, ValueError):
            pass


def test_user_activity(spark, medium):
    want = Counter()
    for _, value, at in accepted(medium):
        if isinstance(value, dict) and isinstance(value.get("user"), str):
            space = value.get("namespace")
            want[value["user"], space if type(space) is int else None, at.floor("h").strftime("%Y%m%d%H")] += 1
    got = relay.user_activity_report(spark, medium).selectExpr("user", "namespace", "date_format(hour_start, 'yyyyMMddHH') h", "events")
    assert {(r[0], r[1], r.h): r.events for r in got.collect()} == want


def test_a_topic_read_from_the_start_gives_every_accepted_event(spark, medium):
    got = relay_streams.topic_documents_report(spark, medium).collect()
    assert Counter(r.doc for r in got) == Counter(data for data, _, _ in accepted(medium))
