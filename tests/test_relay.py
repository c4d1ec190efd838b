import json
import os

from pyspark.sql import functions as F

from tessera.plans import relay
from tessera.sources.streams import folder_stream
from tessera.streaming import relay as relay_stream

SCHEMA = "seq long, recv_ts timestamp, event string, data string"


def _accepts(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def events(spark, rows):
    return spark.createDataFrame([(i, None, e, d) for i, (e, d) in enumerate(rows)], SCHEMA)


# Made-up relay events, including broken and borderline JSON.
ODD = [
    ("message", '{"id": 1, "user": "a"}'),
    ("message", ' {"id": 2, "user": "b"} '),
    ("message", '{"id": 3, "user": "x", "user": "y"}'),
    ("message", '{"id": NaN}'),
    ("message", "-Infinity"),
    ("message", '{"id": 4} trailing'),
    ("message", ""),
    ("message", '{"id": 5'),
    ("message", '"just text"'),
    ("message", "[1, 2]"),
    ("message", '{"id": 6.0, "user": 7}'),
    ("Message", '{"id": 8}'),
    ("heartbeat", "{}"),
    ("message", '{"id": 1, "user": "a"}'),
]


def test_acceptance_matches_the_json_grammar(spark):
    got = [r.seq for r in relay.valid_events(events(spark, ODD)).orderBy("seq").collect()]
    want = [i for i, (e, d) in enumerate(ODD) if e == "message" and _accepts(d)]
    assert got == want == [0, 1, 2, 3, 4, 8, 9, 10, 13]
    counts = {r.reason: r.events for r in relay.reject_counts(events(spark, ODD)).collect()}
    assert counts == {"not_message": 2, "invalid_data": 3}
    docs = {r.seq: (r.doc_id, r.user) for r in relay.documents(events(spark, ODD)).collect()}
    assert docs[2] == (3, "y") and docs[10] == (None, None) and docs[8] == (None, None)


def test_matches_python_reading_of_the_table(spark, medium):
    import pandas as pd
    table = pd.read_parquet(f"{medium}/relay_events.parquet")
    want = sorted(int(s) for s, e, d in zip(table.seq, table.event, table.data)
                  if e == "message" and _accepts(d))
    got = sorted(r.seq for r in relay.valid_events_report(spark, medium).collect())
    assert got == want


def _stage(spark, folder, rows, sizes):
    df = events(spark, rows)
    start = 0
    for i, n in enumerate(sizes):
        df.where((F.col("seq") >= start) & (F.col("seq") < start + n)).coalesce(1) \
            .write.parquet(f"{folder}/b={i:03d}")
        start += n


def test_relay_limit_holds_across_batches(spark, scratch):
    rows = [("message", json.dumps({"id": i})) if i % 4 else ("error", "{}") for i in range(40)]
    _stage(spark, f"{scratch}/src", rows, [10, 10, 10, 10])
    stream = folder_stream(spark, f"{scratch}/src", events(spark, rows).schema, 1)
    relay_stream.run_relay(stream, f"{scratch}/log", f"{scratch}/rej", f"{scratch}/ck", limit=12,
                           topic_path=f"{scratch}/topic", available_now=True)
    published = [r.seq for r in spark.read.parquet(f"{scratch}/log").orderBy("seq").collect()]
    accepted = [i for i in range(40) if i % 4]
    assert published == accepted[:12]
    topic = spark.read.parquet(f"{scratch}/topic")
    assert topic.where("key IS NOT NULL").count() == 0 and topic.count() == 12


def test_document_store_restart_keeps_each_document_once(spark, scratch):
    rows = [("message", json.dumps({"id": i, "user": f"u{i % 3}"})) for i in range(30)]
    _stage(spark, f"{scratch}/all", rows, [10, 10, 10])
    os.makedirs(f"{scratch}/src")
    schema = events(spark, rows).schema
    for name in ("b=000", "b=001"):
        os.rename(f"{scratch}/all/{name}", f"{scratch}/src/{name}")
    for _ in range(2):
        relay_stream.start_document_store(folder_stream(spark, f"{scratch}/src", schema, 1),
                                          f"{scratch}/docs", f"{scratch}/ck",
                                          available_now=True).awaitTermination()
        if os.path.exists(f"{scratch}/all/b=002"):
            os.rename(f"{scratch}/all/b=002", f"{scratch}/src/b=002")
    docs = spark.read.parquet(f"{scratch}/docs")
    assert sorted(r.seq for r in docs.collect()) == list(range(30))
