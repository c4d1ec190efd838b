"""Gap-free numbering and running totals in a global order, without pulling
all rows into one partition.

The rows are range-sorted and checkpointed, so each partition holds one
contiguous slice of the order.  Per-partition totals (one row per partition,
a size bounded by the partition count) give each slice its starting offset.
Inside a slice a row's position is known from its increasing id; only weighted
totals need a window, over that partition alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def with_prefix_total(df: DataFrame, order_by: Sequence[Column | str],
                      weight: Column | None = None, name: str = "prefix") -> DataFrame:
    """Add ``name``: the total ``weight`` (default 1 per row) of all rows that
    come strictly before the row in ``order_by`` order.  With weight 1 this is
    the row's 0-based position.  ``order_by`` must order rows totally for the
    result to be deterministic."""
    shared_dir(df.sparkSession)  # reliable checkpoint folder
    w = weight if weight is not None else F.lit(1)
    staged = (df.withColumn("_w", w.cast("long"))
              .orderBy(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint())
    totals = staged.groupBy("_pid").agg(F.sum("_w").alias("_part_total"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_part_total").over(before),
                                               F.lit(0)).alias("_offset"))
    if weight is None:
        # the lower 33 bits of an increasing id count the rows of its partition
        inside = F.col("_seq").bitwiseAND((1 << 33) - 1)
    else:
        local = Window.partitionBy("_pid").orderBy("_seq").rowsBetween(
            Window.unboundedPreceding, -1)
        inside = F.coalesce(F.sum("_w").over(local), F.lit(0))
    out = staged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + inside)
    return out.drop("_w", "_pid", "_seq", "_offset")


def with_row_ordinal(df: DataFrame, order_by: Sequence[Column | str],
                     name: str = "row_index") -> DataFrame:
    """Number rows 0..n-1 in ``order_by`` order."""
    return with_prefix_total(df, order_by, None, name)


def with_competition_rank(df: DataFrame, value: str, descending: bool = True,
                          name: str = "rank") -> DataFrame:
    """Rank = 1 + number of rows with a strictly better ``value`` (ties share a
    rank).  Only distinct values are sorted, weighted by their counts."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranked = with_prefix_total(counts, [order], F.col("_n"), "_before")
    return df.join(ranked.select(value, (F.col("_before") + 1).alias(name)), value)
