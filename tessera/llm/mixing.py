"""Mixing sources to target weights under a token budget.

The budget flows down a tree of domains, languages and sources.  At each node it
is shared among the children by weight; what a child can't use goes to its
siblings, and only what the whole branch can't use goes to the branches beside
it.  Each leaf then takes documents in whole epochs and a prefix of a last one,
each epoch in an order of its own drawn from the seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.token_counts import token_length
from tessera.llm.vocabulary import default_tokenizer
from tessera.session import new_work_dir, ship_package
from tessera.sources.tables import read_table, stored

SLICE_BITS = 12  # an epoch's order is summed up in 4,096 slices before one is sorted
LONG_FORM_CHARS = 8_000
LEVELS = ("domain", "lang", "source")
# Shares of a general-purpose training mix; a value that isn't listed weighs 1.
WEIGHTS = {
    "domain": {"long_form": 2.0, "short_form": 3.0},
    "lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}


def same(left: str, right: str, columns: Sequence[str]) -> Column:
    """Null-safe equality of two aliased tables on ``columns``."""
    return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
                                   for c in columns], F.lit(True))


def weight_of(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    known = weights.get(level, {})
    return F.coalesce(*[F.when(F.col(level) == v, F.lit(float(w))) for v, w in known.items()],
                      F.lit(1.0))


def share_budget(children: DataFrame, parent: Sequence[str], level: str,
                 weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Split each parent's ``budget`` among its children: ``weight * rate``, but
    no more than the child's ``room``, with the rate at which the budget is used
    up.  Sorted by room per weight, the children before the first that isn't
    filled fix that rate; it is the greatest of the rates seen on the way."""
    weighted = children.withColumn("weight", weight_of(level, weights)).where("weight > 0")
    siblings = Window.partitionBy(*parent)
    before = (siblings.orderBy(F.col("room") / F.col("weight"), level)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = {c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("room", "weight")}
    rate = (F.col("budget") - earlier["room"]) / (F.sum("weight").over(siblings) - earlier["weight"])
    return (weighted.withColumn("rate", rate)
            .withColumn("rate", F.max("rate").over(siblings))
            .withColumn("budget", F.least(F.col("room").cast("double"), F.col("weight") * F.col("rate")))
            .drop("weight", "rate"))


def leaf_budgets(supply: DataFrame, levels: Sequence[str],
                 weights: Mapping[str, Mapping[str, float]], budget: Column,
                 max_epochs: int) -> DataFrame:
    """``(*levels, supply, budget)`` from ``(*levels, supply)``, in tokens."""
    leaves = supply.withColumn("room", F.col("supply") * max_epochs)
    shares = leaves.agg(F.sum("room").alias("all"), F.sum("supply").alias("supply")).select(
        F.least(F.col("all").cast("double"), budget.cast("double")).alias("budget"))
    for depth, level in enumerate(levels):
        upper, own = levels[:depth], levels[:depth + 1]
        nodes = leaves.groupBy(*own).agg(F.sum("room").alias("room")).alias("n")
        joined = nodes.join(shares.alias("p"), same("n", "p", upper)).select("n.*", "p.budget")
        shares = share_budget(joined, upper, level, weights).select(*own, "budget")
    return (leaves.alias("l").join(shares.alias("b"), same("l", "b", levels))
            .select(*[f"l.{c}" for c in levels], "l.supply", "b.budget"))


def mix_sources(docs: DataFrame, levels: Mapping[str, Column],
                weights: Mapping[str, Mapping[str, float]], tokens: Column,
                budget_share: float = 0.8, max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """``(doc, epoch, tokens)``: the chosen rows of ``docs``, once per epoch.

    ``levels`` names the tree's levels from the top and how to read them off a
    row.  The budget is ``budget_share`` of the tokens of ``docs``; ``tokens``
    counts a row's, and an empty document costs one.  A leaf takes documents until
    its budget is reached, so it is overrun by less than one document, and a
    document at most ``max_epochs`` times.  Nulls are values like others.  Repeated
    rows of a document are taken together.  An empty table gives no rows.

    Tokens are counted once, unless the result's ``tokens`` are used as well.
    """
    folder = new_work_dir(docs.sparkSession, "mixing")
    names = list(levels)
    tokens = F.greatest(tokens, F.lit(1))
    keys = [e.cast("string").alias(n) for n, e in levels.items()]
    doc_id = F.col("doc_id").cast("long")
    light = stored(docs.select(doc_id.alias("doc_id"), *keys, tokens.cast("long").alias("tokens")),
                   f"{folder}/documents")
    supply = light.groupBy(*names).agg(F.sum("tokens").alias("supply"))
    total = light.agg(F.sum("tokens")).first()[0] or 0
    plan = (leaf_budgets(supply, names, weights, F.lit(budget_share * total), max_epochs)
            .withColumn("whole", F.floor(F.col("budget") / F.col("supply")).cast("int"))
            .withColumn("rest", F.col("budget") - F.col("whole") * F.col("supply")))
    # stored, so that Spark sees how small the plan is and needn't move documents to it
    plan = stored(plan, f"{folder}/budgets")

    def place(whole: Column, document: Column) -> Column:
        """Where a document stands in its leaf's last, partial epoch."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), whole, document), 1)

    ordered = (light.alias("d").join(plan.alias("p"), same("d", "p", names))
               .select("d.*", "p.rest", place(F.col("whole"), F.col("doc_id")).alias("place"))
               .withColumn("slice", F.shiftright("place", 63 - SLICE_BITS)))
    slices = ordered.groupBy(*names, "slice").agg(F.sum("tokens").alias("held"))
    running = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("held").over(running), F.lit(0)))
    # the slice in which the prefix ends is sorted; its last document taken marks the end
    last = (ordered.alias("o").join(slices.alias("s"), same("o", "s", [*names, "slice"]))
            .where("s.before < o.rest AND s.before + s.held >= o.rest")
            .select("o.*", "s.before"))
    inside = Window.partitionBy(*names).orderBy("place", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    ends = (last.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .where("before < rest").groupBy(*names).agg(F.max("place").alias("end")))
    plan = (plan.alias("p").join(ends.alias("e"), same("p", "e", names), "left")
            .select("p.*", F.coalesce("e.end", F.lit(-1)).alias("end")))
    plan = stored(plan, f"{folder}/plan")
    rows = docs.select(F.struct("*").alias("doc"), doc_id.alias("doc_id"), *keys,
                       tokens.cast("long").alias("tokens"))
    epochs = F.col("whole") + (place(F.col("whole"), F.col("doc_id")) <= F.col("end")).cast("int")
    return (rows.alias("d").join(plan.alias("p"), same("d", "p", names))
            .select("doc", epochs.alias("epochs"), "tokens").where("epochs > 0")
            .select("doc", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"), "tokens"))


def corpus_levels() -> dict[str, Column]:
    """The tree of a document table: length class, language, source."""
    domain = F.when(F.length("text") >= LONG_FORM_CHARS, "long_form").otherwise("short_form")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mix_corpus(docs: DataFrame) -> DataFrame:
    """``docs`` mixed for general-purpose training, by exact token counts; a document
    drawn for two epochs is there twice."""
    ship_package(docs.sparkSession)
    tokens = token_length(F.col("text"), default_tokenizer())
    return mix_sources(docs, corpus_levels(), WEIGHTS, tokens).select("doc.*")


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the general-purpose mix and the epochs they appear in."""
    ship_package(spark)
    levels = corpus_levels()
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id", *[e.alias(n) for n, e in levels.items()],
        token_length(F.col("text"), default_tokenizer()).alias("tokens"))
    counted = stored(counted, f"{new_work_dir(spark, 'mixing')}/counted")
    mixed = mix_sources(counted, {n: F.col(n) for n in levels}, WEIGHTS, F.col("tokens"))
    return mixed.select("doc.doc_id", "epoch", "doc.lang", "doc.source", "tokens")
