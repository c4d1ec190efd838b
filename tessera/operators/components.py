"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every vertex starts with the
smallest id among itself and its neighbours as label; each round a vertex takes
the smallest label among its neighbours, then jumps to the label of its label.
Rounds are joins and grouped minimums (partially aggregated, so a hub vertex
with many edges is reduced map-side), and each round's labels are checkpointed
to the shared checkpoint folder so lineage stays short and a lost executor
costs at most one round.  Labels only ever shrink, so the loop ends: it stops
when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir


def connected_components(spark: SparkSession, edges: DataFrame, src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """Return ``(vertex, component)`` where component is the smallest vertex
    id of the vertex's component; every vertex at either end of an edge
    appears once."""
    shared_dir(spark)  # make sure a reliable checkpoint folder is set
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    both = (pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        .select("e.*").distinct().checkpoint())
    labels = both.groupBy(F.col("a").alias("vertex")).agg(
        F.least(F.min("b"), F.min("a")).alias("label")).checkpoint()
    while True:
        # smallest label among the neighbours
        spread = (both.join(labels.withColumnRenamed("vertex", "b"), "b")
                  .groupBy(F.col("a").alias("vertex")).agg(F.min("label").alias("nlabel")))
        # pointer jumping: the label of the label, as of the round before
        jumps = labels.toDF("label", "jump")
        step = (labels.join(spread, "vertex").join(jumps, "label")
                .select("vertex", F.least("label", "nlabel", "jump").alias("label"),
                        F.col("label").alias("old"))).checkpoint()
        labels = step.select("vertex", "label")
        if step.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
