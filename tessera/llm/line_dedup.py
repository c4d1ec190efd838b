"""Removal of lines that an earlier document already holds.

The history of seen lines is a set of sorted runs of line hashes.  A batch of
documents looks its lines up by merge anti-joins with the runs, which leaves the
lines seen for the first time, and adds those as a new run.  When a level has
``fanout`` runs they are merged into one run of the next level, so a long
history stays in a few runs and a hash is rewritten once per level only.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir, shared_dir
from tessera.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_KEY_CHARS = 10
ROWS_PER_BUCKET = 2_000_000  # line hashes in one file of a run
MAX_BUCKETS = 4_096
LINE_BYTES = 100  # assumed length of a line when the number of buckets is set
KEY = ["h1", "h2"]


class LineHistory:
    """Levelled sorted runs of 128-bit line hashes below one folder.

    A run is bucketed by hash with one sorted file per bucket, so a look-up reads
    it without moving or sorting it again.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 2, buckets: int = 1):
        self.spark, self.folder, self.fanout, self.buckets = spark, folder, fanout, buckets
        self.levels: list[list[str]] = []

    def runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose hash is in no run."""
        return reduce(lambda left, run: left.join(self.spark.table(run).hint("merge"), KEY,
                                                  "left_anti"), self.runs(), keys)

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Store the hashes of ``keys`` as a run and merge the level if it is full."""
        run = f"line_run_{uuid.uuid4().hex}"
        (keys.select(*KEY).repartition(self.buckets, *KEY).write.format("parquet").bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{run}").saveAsTable(run))
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self.add(reduce(DataFrame.unionByName, map(self.spark.table, full)), level + 1)
            self.forget(full)

    def forget(self, runs: list[str]) -> None:
        """Take runs out of the catalog."""
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")


def line_key(line: Column) -> Column:
    """A line without outer white space, A-Z in lower case."""
    stripped = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(stripped) == F.length(stripped), F.lower(stripped)).otherwise(
        F.translate(stripped, UPPER, LOWER))


def keyed_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, content, at, h1, h2)`` for every line whose key is long enough."""
    return (docs.where("doc_id IS NOT NULL")
            .select(F.col("doc_id").cast("long"), "content", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .select("doc_id", "content", "at", line_key(F.col("line")).alias("key"))
            .where(F.length("key") >= MIN_KEY_CHARS)
            .select("doc_id", "content", "at", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit(1), "key").alias("h2")))


def repeated_lines(batch: DataFrame, history: LineHistory) -> DataFrame:
    """``(doc_id, content, dropped)``: the positions of a batch's lines that an earlier
    batch or a smaller doc_id of this one holds.  Adds the batch to ``history``."""
    lines = keyed_lines(batch).checkpoint()
    first = history.unseen(lines.groupBy(*KEY).agg(F.min("doc_id").alias("doc_id"))).checkpoint()
    dropped = (lines.join(first, [*KEY, "doc_id"], "left_anti")
               .groupBy("doc_id", "content").agg(F.collect_set("at").alias("dropped")).checkpoint())
    history.add(first)
    return dropped


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the positions ``dropped``."""
    def keep(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return F.when(dropped.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), keep)[0])


def dedup_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """``(doc, kept_text, n_lines, n_dropped)`` per row: ``doc`` is the input row.

    A line goes when its key has at least 10 characters and also occurs in a
    document with a smaller doc_id.  The table is worked off in batches of
    ascending doc_id.  A null or empty text is one empty line.  Rows with a null
    doc_id keep all lines and take none from others.  Rows with one doc_id are parts
    of one document, whatever their texts, and take no lines from each other.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ids, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = F.xxhash64(text).alias("content")  # tells apart texts with one doc_id
    source = docs.select(ids.alias("doc_id"), text.alias("text"), content)
    expected = source.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(MAX_BUCKETS, expected // (LINE_BYTES * ROWS_PER_BUCKET) + 1)
    history = LineHistory(spark, new_work_dir(spark, "line-runs"), buckets=buckets)
    cuts = [k / batches for k in range(1, batches)]
    bounds = source.approxQuantile("doc_id", cuts, 0.01) if cuts else []
    edges = [None, *sorted({int(b) for b in bounds}), None]
    dropped = []
    for low, high in zip(edges, edges[1:]):
        batch = source if low is None else source.where(F.col("doc_id") > low)
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        dropped.append(repeated_lines(batch, history))
    history.forget(history.runs())
    rows = docs.select(F.struct("*").alias("doc"), ids.alias("doc_id"), text.alias("text"), content)
    return (rows.join(reduce(DataFrame.unionByName, dropped), ["doc_id", "content"], "left")
            .select("doc", without_lines(F.col("text"), F.col("dropped")).alias("kept_text"),
                    F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                    F.greatest(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped per document, with a digest of the remaining text."""
    done = dedup_lines(read_table(spark, tables_dir, "documents"))
    return done.select("doc.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
