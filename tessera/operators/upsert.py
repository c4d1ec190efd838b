"""Keyed merges into partitioned Parquet tables.

Plain Parquet has no MERGE, so a merge rewrites only the partitions the
incoming rows touch: it reads the stored rows of those partitions (the scan
is pruned to them by their listed partition values), combines them with the
incoming rows, and writes the result with dynamic partition overwrite.  Untouched
partitions keep their files.

Limits: the table needs a single writer at a time, and a reader may see a
partition being replaced during the commit.  Merges are idempotent (the
combine step is deterministic), so a crashed merge is repaired by running it
again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.latest import latest_per_key
from tessera.session import with_dynamic_overwrite


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def partition_filter(touched: DataFrame, columns: Sequence[str]) -> Column:
    """A predicate that holds for the partition values in ``touched`` (null
    included), column by column, for static pruning of a stored table.  Only the
    distinct values of each partition column reach the driver, which are no more
    than the folders that a listing of the table returns."""
    found = touched.agg(*[F.collect_set(c).alias(c) for c in columns],
                        *[F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in columns]).first()
    return reduce(Column.__and__, [
        F.col(c).isin(found[c]) | (F.lit(found[f"null {c}"] > 0) & F.col(c).isNull())
        for c in columns])


def touched_partitions(stored: DataFrame, touched: DataFrame,
                       columns: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` in the partitions named by ``touched``: a scan pruned by
    each column's values, and where several columns name a partition an exact
    semi-join on top."""
    pruned = stored.where(partition_filter(touched, columns))
    if len(columns) == 1:
        return pruned
    names = touched.select(*columns).distinct()
    same = reduce(Column.__and__, [F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in columns])
    return pruned.alias("s").join(names.alias("t"), same, "left_semi")


def replace_partitions(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    partition_by: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    sort_within: Sequence[str] = (),
) -> None:
    """Write ``combine(stored rows of touched partitions ∪ incoming)`` over
    exactly the touched partitions of the table at ``path``.

    ``combine`` must return rows whose partition values come from its input
    and must be idempotent, e.g. newest row per key.  ``sort_within`` sorts
    each written file, which keeps Parquet min/max statistics tight for
    range filters on those columns.
    """
    parts = list(partition_by)
    if table_exists(spark, path):
        # The incoming schema is the table's: partition values are read with
        # their declared types instead of guessed from folder names.
        stored = spark.read.schema(incoming.schema).parquet(path)
        current = touched_partitions(stored, incoming, parts)
        merged = combine(current.unionByName(incoming))
    else:
        merged = combine(incoming)
    # rebalance: adaptive execution groups rows by partition value into tasks
    # of a target size (splitting hot values), so each table partition gets
    # a few well-sized files instead of one file per task
    merged = merged.hint("rebalance", *parts)
    if sort_within:
        merged = merged.sortWithinPartitions(*parts, *sort_within)
    with with_dynamic_overwrite(spark):
        merged.write.mode("overwrite").partitionBy(*parts).parquet(path)


def merge_latest(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str],
    sort_within: Sequence[str] = (),
) -> None:
    """Upsert: for each key the row with the greatest ``order_by`` tuple wins,
    whether it is stored or incoming.  Keys must include the partition columns,
    so that a key never spans two partitions."""
    columns = incoming.columns

    def newest(df: DataFrame) -> DataFrame:
        return latest_per_key(df, keys, order_by, columns)

    replace_partitions(spark, incoming, path, partition_by, newest, sort_within)
