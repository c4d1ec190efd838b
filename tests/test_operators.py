import os
from collections import Counter

from pyspark.sql import functions as F

from tessera.functions import url_decode_plus
from tessera.operators.joins import full_outer_join_unique
from tessera.operators.ordinal import with_competition_rank, with_row_ordinal
from tessera.operators.upsert import merge_latest


def test_row_ordinal_is_gap_free_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    got = sorted((r.row_index, r.k) for r in with_row_ordinal(df, ["k"]).collect())
    assert got == [(i, i) for i in range(5000)]


def test_competition_rank_by_hand(spark):
    values = [5, 3, 5, 9, 1, 3, 3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.rank for r in with_competition_rank(df, "v").collect()}
    want = {i: 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}
    assert got == want


def test_merge_is_idempotent_and_keeps_untouched_partitions(spark, scratch):
    path = f"{scratch}/t"
    base = spark.createDataFrame([(1, 1, 10), (1, 2, 10), (2, 1, 10)], "p int, k int, t int")
    merge_latest(spark, base, path, ["p", "k"], ["t"], ["p"])
    untouched = sorted(os.listdir(f"{scratch}/t/p=2"))
    batch = spark.createDataFrame([(1, 1, 20), (1, 2, 5), (1, 3, 1)], "p int, k int, t int")
    for _ in range(2):
        merge_latest(spark, batch, path, ["p", "k"], ["t"], ["p"])
        got = sorted(tuple(r) for r in spark.read.schema(base.schema).parquet(path)
                     .select("p", "k", "t").collect())
        assert got == [(1, 1, 20), (1, 2, 10), (1, 3, 1), (2, 1, 10)]
    assert sorted(os.listdir(f"{scratch}/t/p=2")) == untouched


def test_url_decoding_keeps_literal_percent(spark):
    df = spark.createDataFrame([("a+b%2Bc%252F+50%",), ("%E2%82%AC",)], "k string")
    got = [r.d for r in df.select(url_decode_plus("k").alias("d")).collect()]
    assert got == ["a b+c%2F 50%", "€"]


def test_full_join_with_unique_side_matches_plain_full_join(spark):
    from helpers import canon_rows
    # one key repeated many times on the repeating side, plus null keys
    many = spark.createDataFrame(
        [(1, "x", i) for i in range(300)] + [(2, "y", 1), (None, "z", 2), (5, None, 3)],
        "k int, j string, v int")
    unique = spark.createDataFrame([(1, "x", 10.0), (3, "q", 30.0), (None, "z", 40.0)],
                                   "k int, j string, w double")
    got = full_outer_join_unique(many, unique, ["k", "j"])
    want = many.join(unique, ["k", "j"], "full").select(*got.columns)
    assert canon_rows(got.collect()) == canon_rows(want.collect())
    assert got.count() == 305


def test_merge_reads_only_touched_partitions(spark, scratch):
    from tessera.operators.upsert import touched_partitions
    base = spark.range(0, 200).select((F.col("id") % 20).cast("int").alias("p"),
                                      F.col("id").alias("k"))
    base.write.partitionBy("p").parquet(f"{scratch}/t")
    incoming = spark.createDataFrame([(3, 1), (7, 2), (None, 3)], "p int, k long")
    stored = spark.read.schema(incoming.schema).parquet(f"{scratch}/t")
    current = touched_partitions(stored, incoming, ["p"])
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(p#" in plan and "IN (3,7)" in plan
    assert current.count() == 20


def test_full_join_shuffles_the_unique_side_once(spark, scratch):
    spark.range(50).selectExpr("id % 7 AS k", "id AS a").write.parquet(f"{scratch}/many")
    spark.range(90).selectExpr("nullif(id % 9, 8) AS k", "id AS b").write.parquet(f"{scratch}/lines")
    many = spark.read.parquet(f"{scratch}/many")
    unique = spark.read.parquet(f"{scratch}/lines").groupBy("k").agg(F.sum("b").alias("b"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = full_outer_join_unique(many, unique, ["k"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "FullOuter" not in plan and "ReusedExchange" in plan
    assert Counter(joined.collect()) == Counter(many.join(unique, ["k"], "full").collect())
