"""Unusual but valid input must neither fail, change nor disappear."""

import datetime as dt
import json
from decimal import Decimal

from tessera import schemas
from tessera.plans import climate, postings, relay, retail, transit, transit_queries

FEED = "msg_offset long, value string"


def test_large_amounts_keep_their_value(spark):
    amount = Decimal("123456789012345678901234567.89")
    line = (1, 7, 5, dt.date(2024, 1, 1), 0, amount, amount, amount, Decimal(0), amount, amount, amount)
    txn = spark.createDataFrame([line, line], schemas.SALES)
    assert str(retail.daily_sales(txn).first().sales_amt) == "246913578024691357802469135.78"


def test_columns_with_leading_underscore_are_combined(spark, scratch):
    for name, text in (("a.csv", "_x,b.c\n1,2\n"), ("b.csv", "b.c,_file\n3,4\n")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    got = climate.combine_csv_folder(spark, scratch, f"{scratch}/out").orderBy("row_index")
    assert got.columns == ["row_index", "_x", "b.c", "_file"]
    assert [tuple(r) for r in got.collect()] == [(0, "1", "2", None), (1, None, "3", "4")]


def test_long_numbers_deep_nesting_and_large_ids_are_accepted(spark):
    data = ["1" * 5000, "[" * 20_000 + "]" * 20_000, '{"id": 9007199254740993}', '{"a": 1}', "[" * 20_000]
    events = spark.createDataFrame([(i, "message", d) for i, d in enumerate(data)],
                                   "seq long, event string, data string").coalesce(1)
    got = {r.seq: r.doc_id for r in relay.documents(events).collect()}
    assert got == {0: None, 1: None, 2: 9007199254740993, 3: None}


def test_each_change_message_is_used_or_rejected_once(spark):
    def envelope(op="c", **after):
        return json.dumps({"payload": {"after": after or None, "op": op}})
    values = [envelope(record_id=1, directionId="7"), envelope(record_id=2, directionId=7), envelope(record_id=3) + " x",
              envelope(record_id=4).replace("4", '4, "lat": "NaN"'), "[1]", '"x"', "null", envelope("d"),
              envelope("d", record_id=5), None, '{"a":1}] x [', "", '{"payload": {"after": 3}}', "{'a': 1}"]
    feed = spark.createDataFrame(list(enumerate(values)), FEED)
    used = {r.msg_offset: r for r in transit.cdc_unwrap(feed).collect()}
    rejected = {r.msg_offset: r.reason for r in transit.feed_rejects(feed).collect()}
    assert [used[k].directionId for k in (0, 1)] == ["7", None] and used[3].lat is None
    assert sorted(used) == [0, 1, 3, 8]
    assert rejected == {2: "unparseable", 4: "no_after", 5: "no_after", 6: "no_after", 7: "delete", 9: "tombstone",
                        10: "unparseable", 11: "unparseable", 12: "no_after", 13: "unparseable"}


def test_schema_of_a_sample_with_line_breaks(spark, scratch):
    value = json.dumps({"payload": {"op": "c", "after": {"kph": 3}}}, indent=2)
    spark.createDataFrame([(1, value)], FEED).write.parquet(f"{scratch}/bus_change_feed.parquet")
    got = {tuple(r) for r in transit_queries.feed_schema_infer_report(spark, scratch).collect()}
    assert got == {("payload.op", "string"), ("payload.after.kph", "bigint")}


def test_one_odd_result_costs_no_other_posting(spark):
    bodies = ['{"results": [{"id": 1, "name": "a"}, 5, null, {"id": 2, "name": "b"}]}', '{"results": []} junk', '{"results": 3}']
    pages = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), 200, b) for i, b in enumerate(bodies)],
                                  "page_no long, fetched_at timestamp, http_status int, body string")
    assert [r.job for r in postings.flatten_postings(pages).orderBy("position").collect()] == ["a", None, None, "b"]
    assert {r.page_no: r.reason for r in postings.fetch_errors(pages).collect()} == {1: "bad_json", 2: "no_results"}


def test_forecast_starts_after_the_calendar(spark):
    # the calendar starts on a Wednesday; product 2 stopped selling after the first week
    days = [dt.date(2024, 1, 3) + dt.timedelta(n) for n in range(26)]
    calendar = spark.createDataFrame([(d, *d.isocalendar()[:2]) for d in days], "cal_dt date, yr_num int, wk_num int")
    fact = spark.createDataFrame([(2024, w, 1, 1, Decimal(10 * w), Decimal(1)) for w in (1, 2, 3, 4)] + [(2024, 1, 1, 2, Decimal(8), Decimal(1))],
                                 "yr_num int, wk_num int, store_key long, prod_key long, wk_sales_qty decimal(38,2), wk_sales_amt decimal(38,2)")
    got = {(r.prod_key, r.weeks_ahead): r for r in retail.demand_forecast(fact, calendar).collect()}
    assert {r.week_start for r in got.values()} == {dt.date(2024, 1, 29) + dt.timedelta(7 * n) for n in range(4)}
    assert round(got[1, 1].forecast_qty, 6) == 50 and got[2, 1].forecast_qty == 0 and got[2, 1].history_weeks == 4
    second = retail.week_over_week(fact, calendar).where("wk_num = 2").first()
    assert second.prev_wk_sales_qty == 18


# Values beyond the usual limits of JSON parsers: a long number, a long string, deep nesting.
LIMITS = ["1" * 1500, '"' + "x" * 21_000_000 + '"', "[" * 1500 + "]" * 1500]


def test_json_beyond_parser_limits_is_read(spark):
    feed = spark.createDataFrame([(i, '{"payload": {"op": "c", "after": {"id": 7, "more": %s}}}' % v)
                                  for i, v in enumerate(LIMITS)], FEED)
    assert [r.id for r in transit.cdc_unwrap(feed).collect()] == [7, 7, 7]
    assert transit.feed_rejects(feed).collect() == []
    pages = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), 200, '{"results": [{"name": "a", "more": %s}, {"name": "b"}]}' % v)
                                   for i, v in enumerate(LIMITS)],
                                  "page_no long, fetched_at timestamp, http_status int, body string")
    assert sorted((r.page_no, r.position, r.job) for r in postings.flatten_postings(pages).collect()) == [
        (i, k, job) for i in range(3) for k, job in enumerate("ab")]
    assert postings.fetch_errors(pages).collect() == []
