"""Reports on customers, climate, vehicles, job titles and page edits, against SQL or
by brute force."""

import hashlib
import json
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from helpers import assert_same_rows

from tessera.operators import edit_distance
from tessera.operators.edit_distance import similar_texts
from tessera.plans import climate, customers, postings, transit, transit_queries
from tessera.sources.streams import folder_stream
from tessera.streaming import relay_reports


@pytest.mark.parametrize("report, sql", [
    (customers.cohort_retention_report, customers.COHORT_RETENTION_SQL),
    (climate.monthly_anomalies_report, climate.MONTHLY_ANOMALIES_SQL),
    (transit_queries.close_vehicles_report, transit_queries.CLOSE_VEHICLES_SQL),
])
def test_equals_sql(spark, medium, odd, report, sql):
    for tables in (medium, odd):
        assert assert_same_rows(report(spark, tables), sql, tables, 5) > 0


def test_vehicles_are_close_across_the_date_line_and_the_pole(spark):
    # made-up reports: (id, lat, lon), all in one minute
    places = [(1, 0.0, 179.999), (2, 0.0, -179.999), (3, 89.999, 0.0), (4, 89.999, 180.0), (5, 0.02, 179.999), (6, 0.0, 180.5)]
    rows = [(i, "c", i, i, 0, lat, lon) for i, lat, lon in places]
    feed = spark.createDataFrame(rows, "msg_offset long, op string, record_id long, id int, event_time long, lat double, lon double")
    for column in set(transit.BUS_COLUMNS) - set(feed.columns):
        feed = feed.selectExpr("*", f"NULL AS {column}")
    got = {(r.id_a, r.id_b): r.distance_m for r in transit.close_vehicles(feed).collect()}
    assert got == {(1, 2): pytest.approx(222.39, abs=0.01), (3, 4): pytest.approx(222.39, abs=0.01)}


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def similar_pairs(texts, most):
    texts = sorted(texts)
    return {(a, b, d) for i, a in enumerate(texts) for b in texts[i + 1:]
            if abs(len(a) - len(b)) <= most and (d := plain_distance(a, b)) <= most}


@pytest.mark.parametrize("most", [1, 2, 3])
def test_similar_texts_miss_no_pair(spark, most):
    # made-up texts of a few letters, so that many are close
    texts = {"", "a", "😀é", "é😀", " clerk", "clerk", "Clerk", "lcerk"}
    texts |= {"".join("abé"[(n * k) // 7 % 3] for k in range(n % 9)) for n in range(150)}
    rows = spark.createDataFrame([(t,) for t in [*texts, None, "clerk"]], "text string")
    assert {tuple(r) for r in similar_texts(rows, "text", most).collect()} == similar_pairs(texts, most)


def test_similar_texts_of_any_length(spark):
    # made-up texts around the length from which segments are compared
    whole = "".join(chr(97 + n * n % 23) for n in range(edit_distance.LONG + 5))
    texts = {whole[:n] for n in range(edit_distance.LONG - 5, len(whole) + 1)}
    texts |= {t[:i] + "_" + t[i + 1:] for t in texts for i in (0, 20, len(t) - 1)}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in similar_texts(rows, "text").collect()} == similar_pairs(texts, 2)


def test_texts_with_a_common_beginning_are_not_all_compared(spark):
    # made-up titles: each ends in eight letters of its own
    texts = [f"Data Engineer ({hashlib.md5(str(n).encode()).hexdigest()[:8]})" for n in range(300)]
    rows = spark.createDataFrame([(t, len(t)) for t in texts], "text string, length int")
    assert edit_distance.same_remainder(rows, 2).count() < 300


def test_title_variants(spark, medium):
    titles = Counter(r.job for r in postings.dedup_report(spark, medium).collect() if r.job is not None)
    got = {tuple(r) for r in postings.title_variants_report(spark, medium).collect()}
    assert got == {(a, b, d, titles[a], titles[b]) for a, b, d in similar_pairs(titles, 2)}


def accepted(rows):
    for event, data, at in zip(rows.event, rows.data, rows.recv_ts):
        try:
            value = json.loads(data) if event == "message" else None
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value, at


def plain_sessions(rows):
    times = defaultdict(list)
    for value, at in accepted(rows):
        if isinstance(value.get("user"), str):
            times[value["user"]].append(at)
    sessions = Counter()
    for user, found in times.items():
        found.sort()
        start, last, n = found[0], found[0], 0
        for at in found:
            if at - last >= timedelta(minutes=30):
                sessions[user, start.isoformat(), last.isoformat(), n] += 1
                start, n = at, 0
            last, n = at, n + 1
        sessions[user, start.isoformat(), last.isoformat(), n] += 1
    return sessions


def found_sessions(df):
    rows = df.selectExpr("user", "CAST(unix_micros(session_start) AS long) a", "CAST(unix_micros(session_end) AS long) b", "events").collect()
    return Counter((r.user, *(pd.Timestamp(t, unit="us", tz="UTC").isoformat() for t in (r.a, r.b)), r.events) for r in rows)


def utc(rows):
    at = pd.to_datetime(rows.recv_ts)
    return rows.assign(recv_ts=at.dt.tz_localize("UTC") if at.dt.tz is None else at.dt.tz_convert("UTC"))


def test_sessions(spark, medium):
    rows = utc(pd.read_parquet(f"{medium}/relay_events.parquet"))
    assert found_sessions(relay_reports.user_sessions_report(spark, medium)) == plain_sessions(rows)


def test_late_events_join_sessions_after_a_restart(spark, scratch):
    # made-up events of two users; the last file holds a late one that joins two sessions
    minutes = [[("a", 0), ("b", 5), ("a", 29)], [("a", 80), ("b", 35), ("b", 300)], [("a", 55), ("b", 301)]]
    rows, events = [], None
    for k, part in enumerate(minutes):
        data = [(k * 10 + j, "message", json.dumps({"user": user}), pd.Timestamp("2024-01-01", tz="UTC") + timedelta(minutes=m))
                for j, (user, m) in enumerate(part)]
        rows += data
        table = spark.createDataFrame([(*r[:3], r[3].isoformat()) for r in data], "seq long, event string, data string, at string")
        table = table.selectExpr("seq", "event", "data", "CAST(at AS timestamp) AS recv_ts").coalesce(1)
        table.write.mode("append").parquet(f"{scratch}/events")
        events = folder_stream(spark, f"{scratch}/events", table.schema, 1)
        relay_reports.start_sessions(events, f"{scratch}/sessions", f"{scratch}/checkpoint", available_now=True).awaitTermination()
        got = found_sessions(relay_reports.all_sessions(spark, f"{scratch}/sessions"))
        assert got == plain_sessions(pd.DataFrame(rows, columns=["seq", "event", "data", "recv_ts"]))
    closed = spark.read.parquet(f"{scratch}/sessions").where("closed AND batch_id = 1")
    assert {(r.user, r.events) for r in closed.collect()} == {("a", 2), ("a", 1), ("b", 1)}


def test_top_pages_lie_within_their_bounds(spark, medium):
    titles = Counter(value["title"] for value, _ in accepted(pd.read_parquet(f"{medium}/relay_events.parquet"))
                     if isinstance(value.get("title"), str))
    total = sum(titles.values())
    got = {r.title: r.events_approx for r in relay_reports.top_pages_report(spark, medium).collect()}
    assert all(abs(n - titles[t]) <= 0.001 * total and titles[t] >= 0.001 * total for t, n in got.items())
    assert {t for t, n in titles.items() if n > 0.003 * total} <= set(got)
