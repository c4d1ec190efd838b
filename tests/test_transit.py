import json
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, canon_rows
from tessera.operators.components import connected_components
from tessera.plans import transit
from tessera.plans import transit_queries as tq
from tessera.schemas import BUS_COLUMNS
from tessera.sources.streams import folder_stream
from tessera.streaming import transit as transit_stream

CASES = [
    (tq.cdc_unwrap_report, tq.CDC_UNWRAP_SQL),
    (tq.feed_rejects_report, tq.FEED_REJECTS_SQL),
    (tq.latest_per_key_report, tq.LATEST_PER_KEY_SQL),
    (tq.latest_by_arrival_report, tq.LATEST_BY_ARRIVAL_SQL),
    (tq.route_changes_report, tq.ROUTE_CHANGES_SQL),
    (tq.vehicle_history_report, tq.VEHICLE_HISTORY_SQL),
    (tq.position_upsert_stream_report, tq.LATEST_PER_KEY_SQL),
    (tq.current_positions_report, tq.CURRENT_POSITIONS_SQL),
    (tq.route_speed_windows_report, tq.ROUTE_SPEED_WINDOWS_SQL),
    (tq.report_gaps_report, tq.REPORT_GAPS_SQL),
    (tq.convoy_groups_report, tq.CONVOY_GROUPS_SQL),
]


@pytest.mark.parametrize("query,sql", [(tq.route_headways_report, tq.ROUTE_HEADWAYS_SQL),
                                       (tq.vehicle_trips_report, tq.VEHICLE_TRIPS_SQL)])
def test_headways_and_trips(spark, medium, odd, query, sql):
    for tables in (medium, odd):
        assert assert_same_rows(query(spark, tables), sql, tables, digits=6) > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def envelope(op, after, before=None):
    return json.dumps({"schema": {"type": "struct"},
                       "payload": {"before": before, "after": after, "source": {"db": "t"},
                                   "op": op, "ts_ms": 1, "transaction": None}})


def report(record_id, vid, route, event_time, kph=10, leader=None, **extra):
    row = {"record_id": record_id, "id": vid, "routeId": route, "directionId": "d",
           "predictable": 1, "secsSinceReport": 3, "kph": kph, "heading": 90, "lat": 1.5,
           "lon": -2.5, "leadingVehicleId": leader, "event_time": event_time}
    row.update(extra)
    return row


def feed(spark, values):
    rows = [(i, 0, None, json.dumps({"record_id": i}), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_ts timestamp, "
                                       "msg_key string, value string")


ODD_VALUES = [
    envelope("c", report(1, 7, 3, 1000)),
    None,                                                   # tombstone
    '{"schema":{},"payload":{"after":{"record_id":2',       # truncated (made up)
    envelope("d", None, before=report(1, 7, 3, 1000)),      # delete
    envelope("u", 5),                                       # after is not an object
    envelope("c", report(3, 7, 3, 1000, kph="fast")),       # a field of the wrong type
    envelope("c", {"Record_id": 4, "id": 8, "routeId": 3}),  # field names are case-sensitive
]


def test_unwrap_and_rejects_on_odd_messages(spark):
    f = feed(spark, ODD_VALUES)
    rows = {r.msg_offset: r for r in transit.cdc_unwrap(f).collect()}
    assert sorted(rows) == [0, 5, 6]
    assert rows[5].kph is None and rows[5].record_id == 3
    assert rows[6].record_id is None and rows[6].id == 8
    rejects = {r.msg_offset: r.reason for r in transit.feed_rejects(f).collect()}
    assert rejects == {1: "tombstone", 2: "unparseable", 3: "delete", 4: "no_after"}


def test_latest_tie_breaks(spark):
    values = [
        envelope("c", report(1, 7, 3, 1000)),
        envelope("c", report(2, 7, 3, 2000)),
        envelope("c", report(3, 7, 3, 2000)),        # same time, greater record wins
        envelope("u", report(1, 7, 3, None)),        # null time loses
        envelope("c", report(4, 7, 3, 500)),         # late, older: never replaces
        envelope("c", report(5, 7, 4, 10)),          # route change: a row per route
        envelope("c", report(3, 7, 3, 2000, kph=99)),  # replay of record 3, later offset
    ]
    f = transit.cdc_unwrap(feed(spark, values))
    newest = {(r.routeId, r.id): r for r in transit.latest_positions(f).collect()}
    assert newest[(3, 7)].record_id == 3 and newest[(3, 7)].kph == 99
    assert newest[(4, 7)].record_id == 5
    arrival = {(r.routeId, r.id): r for r in transit.latest_positions(f, "arrival").collect()}
    assert arrival[(3, 7)].kph == 99 and arrival[(4, 7)].record_id == 5
    assert transit.latest_positions(f, "arrival").count() == 2


def _write_batches(spark, folder, values, sizes):
    f = feed(spark, values)
    start = 0
    for i, size in enumerate(sizes):
        part = f.where((F.col("msg_offset") >= start) & (F.col("msg_offset") < start + size))
        part.coalesce(1).write.parquet(f"{folder}/batch={i:03d}")
        start += size


def test_upsert_stream_restart_and_replay(spark, scratch):
    values = [envelope("c", report(i, i % 3, i % 2, (i * 7919) % 1000)) for i in range(60)]
    values += [None, "{broken"]
    src = f"{scratch}/src"
    _write_batches(spark, f"{scratch}/staging", values, [20, 20, 22])
    schema = feed(spark, values).schema
    table, rejects, ck = f"{scratch}/table", f"{scratch}/rejects", f"{scratch}/ck"
    os.makedirs(src)
    # first run sees two of the three files; the restart picks up the third
    for i in range(2):
        os.rename(f"{scratch}/staging/batch={i:03d}", f"{src}/batch={i:03d}")
    q = transit_stream.start_position_upsert(folder_stream(spark, src, schema, 1), table,
                                             rejects, ck, available_now=True)
    q.awaitTermination()
    os.rename(f"{scratch}/staging/batch=002", f"{src}/batch=002")
    q = transit_stream.start_position_upsert(folder_stream(spark, src, schema, 1), table,
                                             rejects, ck, available_now=True)
    q.awaitTermination()
    got = spark.read.parquet(table).select(*BUS_COLUMNS)
    want = transit.latest_positions(transit.cdc_unwrap(feed(spark, values)))
    assert canon_rows(got.collect()) == canon_rows(want.collect())
    # replaying a batch changes nothing
    batch = spark.read.parquet(f"{src}/batch=001")
    transit_stream.position_upsert_batch(table, rejects)(batch, 1)
    again = spark.read.parquet(table).select(*BUS_COLUMNS)
    assert canon_rows(again.collect()) == canon_rows(want.collect())
    counted = spark.read.parquet(rejects).agg(F.sum("count")).first()[0]
    assert counted == 2


def _components_by_hand(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_connected_components_match_union_find(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 50), (50, 75), (200, 201), (7, 7),
                                                   (300, 301), (301, 302), (302, 300)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(spark, df).collect()}
    assert got == _components_by_hand(edges)


def test_convoy_groups_match_union_find(spark, medium):
    latest = tq.latest_per_key_report(spark, medium).collect()
    edges = [(r.id, r.leadingVehicleId) for r in latest
             if r.leadingVehicleId is not None and r.leadingVehicleId != r.id]
    want = _components_by_hand(edges)
    sizes = {}
    for v, c in want.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.id: (r.group_id, r.group_size) for r in tq.convoy_groups_report(spark, medium).collect()}
    assert got == {v: (c, sizes[c]) for v, c in want.items()}


def test_active_vehicles_within_five_percent(spark, medium):
    got = tq.active_vehicles_approx_report(spark, medium)
    rows = transit.cdc_unwrap(spark.read.parquet(f"{medium}/bus_change_feed.parquet"))
    exact = (rows.where("routeId IS NOT NULL AND id IS NOT NULL AND event_time IS NOT NULL")
             .groupBy("routeId", (F.col("event_time") - F.pmod("event_time", F.lit(3600000)))
                      .alias("h")).agg(F.countDistinct("id").alias("n")))
    joined = got.join(exact, (got.routeId == exact.routeId)
                      & (F.unix_millis(got.hour_start) == exact.h)).collect()
    assert len(joined) == got.count() == exact.count()
    assert all(abs(r.vehicles_approx - r.n) <= 0.05 * r.n for r in joined)


def test_schema_inference_lists_leaves(spark, small):
    fields = dict((r.field, r.data_type) for r in tq.feed_schema_infer_report(spark, small).collect())
    assert fields["payload.after.kph"] == "bigint"
    assert fields["payload.after.lat"] == "double"
    assert fields["payload.op"] == "string"
    assert "payload.after" not in fields


def test_history_stream_keeps_first_copy_across_batches(spark, scratch):
    values = [envelope("c", report(i, i % 4, 1, 1000 + i)) for i in range(30)]
    values += values[5:15]              # replays arriving in a later batch
    values += [envelope("u", report(3, 3, 1, 5000)), None]
    values += [envelope("c", report(99, 1, 1, 7000))] * 2  # a copy inside the same batch
    _write_batches(spark, f"{scratch}/src", values[:30], [30])
    later = feed(spark, values).where("msg_offset >= 30").repartition(3)
    later.write.parquet(f"{scratch}/src/batch=001")
    schema = feed(spark, values).schema
    for _ in range(2):                  # a restart adds nothing
        transit_stream.start_vehicle_history(
            folder_stream(spark, f"{scratch}/src", schema, 1), f"{scratch}/history",
            f"{scratch}/ck", available_now=True).awaitTermination()
    got = transit_stream.read_vehicle_history(spark, f"{scratch}/history")
    want = transit.vehicle_history(feed(spark, values))
    assert canon_rows(got.collect()) == canon_rows(want.collect())
    assert got.count() == 32
    # replaying a batch appends nothing
    transit_stream.vehicle_history_batch(f"{scratch}/history")(later, 1)
    assert transit_stream.read_vehicle_history(spark, f"{scratch}/history").count() == 32


def test_a_batch_leaves_other_record_ranges_alone(spark, scratch):
    size = transit_stream.RECORDS_PER_RANGE
    old = feed(spark, [envelope("c", report(i, 1, 1, 1000)) for i in (1, size + 1)])
    new = feed(spark, [envelope("u", report(size + 1, 1, 1, 2000))]).withColumn("msg_offset", F.lit(9).cast("long"))
    history = transit_stream.vehicle_history_batch(f"{scratch}/history")
    records = transit_stream.record_state_batch(f"{scratch}/records", f"{scratch}/rejects")
    for run in (history, records):
        run(old, 0)
    files = {p: p.stat().st_mtime_ns for p in pathlib.Path(scratch).rglob("record_range=0/*.parquet")}
    for run in (history, records):
        run(new, 1)
    assert len(files) == 2 and all(p.stat().st_mtime_ns == t for p, t in files.items())
    assert spark.read.parquet(f"{scratch}/records").where("event_time = 2000").count() == 1
    assert transit_stream.read_vehicle_history(spark, f"{scratch}/history").count() == 3


def test_report_gaps_cross_day_and_quiet_days(spark):
    day = 86_400_000
    values = [envelope("c", report(1, 7, 3, 5 * day + 100)),
              envelope("c", report(2, 8, 3, 5 * day + 400)),
              envelope("c", report(3, 7, 3, 8 * day + 50)),   # two quiet days before
              envelope("c", report(4, 9, 4, 8 * day + 60)),   # another route
              envelope("u", report(2, 8, 3, 5 * day + 300))]  # record 2 moved earlier
    got = {r.record_id: r.gap_ms for r in
           transit.report_gaps(transit.cdc_unwrap(feed(spark, values))).collect()}
    assert got == {1: None, 2: 200, 3: 3 * day + 50 - 300, 4: None}


def test_unwrap_plan_prunes_and_stays_in_jvm(spark, small):
    df = tq.latest_per_key_report(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    scan = [line for line in plan.splitlines() if "bus_change_feed" in line][0]
    assert "ReadSchema: struct<msg_offset:bigint,value:string>" in scan
    assert "partial_max_by" in plan  # reduced per key before the shuffle


def test_empty_batch_changes_nothing(spark, scratch):
    values = [envelope("c", report(i, i % 3, 1, 100 + i)) for i in range(9)]
    table, rejects = f"{scratch}/table", f"{scratch}/rejects"
    run = transit_stream.position_upsert_batch(table, rejects)
    run(feed(spark, values), 0)
    before = canon_rows(spark.read.parquet(table).collect())
    run(feed(spark, values).limit(0), 1)
    assert canon_rows(spark.read.parquet(table).collect()) == before
