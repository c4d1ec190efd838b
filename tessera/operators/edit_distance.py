"""Pairs of texts that differ by a few characters, without comparing all pairs.

Texts of usual length are joined on what is left of them without some characters: two
texts that differ by so many edits are equal once each has lost as many characters.
Texts that only share a common beginning or ending never meet this way.

As the number of such remainders grows with the square of the length, long texts are
cut into one more segment than there may be edits instead.  Edits can't touch all
segments, so one of them is found unchanged in any similar text, at most as many
places away as there may be edits.  Either way, the edit distance of the pairs is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG = 50


def similar_texts(texts: DataFrame, column: str, max_edits: int = 2) -> DataFrame:
    """``(a, b, distance)`` for the distinct texts of ``column`` with an edit distance
    from 1 to ``max_edits``; ``a`` comes first in code point order."""
    own = texts.select(F.col(column).alias("text")).dropna().distinct().withColumn("length", F.length("text"))
    # every text becomes many rows below, which Spark's own count of tasks doesn't foresee
    own = own.repartition(4 * texts.sparkSession.sparkContext.defaultParallelism)
    # a text of up to LONG characters is similar to slightly longer ones at most
    near = same_remainder(own.where(F.col("length") <= LONG + max_edits), max_edits)
    near = near.unionByName(same_segment(own.where(F.col("length") > LONG), max_edits))
    distance = F.levenshtein("text", "other", max_edits)
    return (near.where(distance > 0)
            .select(F.least("text", "other").alias("a"), F.greatest("text", "other").alias("b"), distance.alias("distance"))
            .distinct())


def same_remainder(own: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``(text, other)`` that are equal after losing up to ``max_edits`` characters each."""
    left = own.select("text", F.col("text").alias("rest"), (F.col("length") + 1).alias("at"))
    for _ in range(max_edits):  # from right to left; place 0 keeps the text
        left = left.select("text", "rest", F.explode(F.sequence(F.lit(0), F.greatest(F.col("at") - 1, F.lit(0)))).alias("at"))
        shorter = F.overlay("rest", F.lit(""), F.col("at"), F.lit(1))
        left = left.withColumn("rest", F.when(F.col("at") > 0, shorter).otherwise(F.col("rest")))
    left = left.select("text", F.xxhash64("rest").alias("rest"))
    return left.join(left.withColumnRenamed("text", "other").hint("merge"), "rest").where("text < other").select("text", "other")


def same_segment(own: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``(text, other)`` of which one has a segment of the other in about its place."""
    parts = max_edits + 1

    def segment(of: str) -> tuple:
        """Start and size of segment ``part`` of a text of length ``of``."""
        start = F.floor(F.col("part") * F.col(of) / parts)
        return start, F.floor((F.col("part") + 1) * F.col(of) / parts) - start

    split = own.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
    start, size = segment("length")
    cut = split.select(F.col("text").alias("other"), "length", "part", F.substring("text", start + 1, size).alias("piece"))
    # the longer text of a pair looks for segments of the shorter one
    start, size = segment("shorter")
    looked = (split.withColumn("shorter", F.explode(F.sequence(F.greatest(F.col("length") - max_edits, F.lit(0)), "length")))
              .withColumn("at", F.explode(F.sequence(start - max_edits, start + max_edits)))
              .where((F.col("at") >= 0) & (F.col("at") + size <= F.col("length")))
              .select("text", F.col("shorter").alias("length"), "part", F.length("text").alias("longer"),
                      F.substring("text", F.col("at") + 1, size).alias("piece")).distinct())
    once = (F.col("longer") > F.col("length")) | (F.col("text") > F.col("other"))
    return looked.join(cut, ["length", "part", "piece"]).where(once).select("text", "other")
