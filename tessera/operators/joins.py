"""Full outer joins whose tasks need little memory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_outer_join_unique(many: DataFrame, unique: DataFrame,
                           keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join on ``keys`` (keys merged) where ``unique`` has at
    most one row per key and ``many`` may repeat a key any number of times.

    The join is built from
    - ``many`` left-joined to ``unique``: every row of ``many``, matched or
      not; and
    - the rows of ``unique`` whose key ``many`` lacks, found by an anti-join with
      the distinct keys of ``many``.
    Both parts read the rows of ``unique`` with all keys set in the same way, so
    that one shuffle of them serves both.  Rows with a null key match nothing, as
    in SQL, and are added as they are.

    The rows of ``many`` are dealt to as many tasks as ``spark.sql.shuffle.partitions``
    says.  Left to adaptive execution, tasks are merged by their compressed size, which
    for rows of many decimals is a small part of the memory that they take.
    """
    keys = list(keys)
    tasks = int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mcols = [c for c in many.columns if c not in keys]
    ucols = [c for c in unique.columns if c not in keys]
    columns = [*keys, *mcols, *ucols]
    has_keys = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    keyed = unique.where(has_keys)
    present = many.select(*keys).repartition(tasks, *keys).distinct().hint("merge")
    alone = (keyed.join(present, keys, "left_anti")
             .unionByName(unique.where(~has_keys)))
    return many.repartition(tasks, *keys).join(keyed, keys, "left").select(*columns).unionByName(
        alone.select(*keys, *[F.lit(None).cast(many.schema[c].dataType).alias(c) for c in mcols],
                     *ucols))
