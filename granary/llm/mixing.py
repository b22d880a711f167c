"""Mixtures of sources by target weights on a tree, such as domain, language and source.

Every node hands its tokens down to its children by weight. A child that
cannot use its part, even when its documents are repeated, leaves the rest to
its siblings; only what all siblings together cannot use goes back up. Each
leaf then takes documents in a seeded random order, anew in every epoch, until
its tokens are used up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.common import stash

# Leading bits of the random order by which running sums are first taken per slice, then inside one slice only.
SLICE_BITS = 12


def _order(seed: int, epoch: Column, doc_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("int"), doc_id)


def _slice(order: Column) -> Column:
    return F.shiftright(order, 64 - SLICE_BITS)


def allot(leaves: DataFrame, levels: list[str], total: float, weights: DataFrame | None = None) -> DataFrame:
    """Add ``target``, the tokens each leaf gets, to ``leaves`` (the level columns and ``room``).

    ``weights`` has one or more leading level columns and ``weight``: the
    weight of a node among its siblings, 1 where no row names it. ``room`` is
    the most a leaf can use.
    """
    plan = leaves.withColumn("target", F.lit(float(total)))
    for depth in range(1, len(levels) + 1):
        node = levels[:depth]
        nodes = plan.groupBy(*node).agg(F.sum("room").cast("double").alias("node_room"), F.first("target").alias("given"))
        if weights is not None and depth == len([c for c in weights.columns if c != "weight"]):
            nodes = nodes.join(F.broadcast(weights), node, "left")
        else:
            nodes = nodes.withColumn("weight", F.lit(1.0))
        nodes = nodes.withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(1.0)))
        # Children in the order in which a rising level of tokens per weight fills them.
        full = F.when(F.col("weight") > 0, F.col("node_room") / F.col("weight")).otherwise(F.lit(float("inf")))
        siblings = Window.partitionBy(*node[:-1]) if depth > 1 else Window.partitionBy(F.lit(0))
        filling = siblings.orderBy("full", node[-1])
        before = F.coalesce(F.sum("node_room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        ahead = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        nodes = (nodes.withColumn("full", full)
                 .withColumn("level", F.when(ahead > 0, (F.col("given") - before) / ahead))
                 .withColumn("level", F.min(F.when(F.col("full") >= F.col("level"), F.struct("full", "level")))
                             .over(siblings)["level"])
                 .select(*node, F.least("node_room", F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight"))
                         .alias("part")))
        # One row per node of the tree.
        plan = _join(plan.drop("target"), nodes, node).withColumnRenamed("part", "target")
    return plan


def _join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join with a small table, in which NULL equals NULL."""
    right = right.select(*(F.col(c).alias(f"_{c}") for c in on), *(c for c in right.columns if c not in on))
    same = reduce(Column.__and__, (left[c].eqNullSafe(right[f"_{c}"]) for c in on))
    return left.join(F.broadcast(right), same).drop(*(f"_{c}" for c in on))


def mix(docs: DataFrame, tree: dict[str, Column], share: float = 1.0, epochs: int = 1, weights: DataFrame | None = None,
        seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Choose documents so that the tokens of the tree's nodes follow their weights.

    ``tree`` names the levels from the root down, each with its expression on
    ``docs``; ``share`` of all tokens is handed out, and no document is used
    more than ``epochs`` times. Returns, once per use, ``row`` (the whole row of
    ``docs``), ``tokens`` (its words between white space) and ``epoch`` (0 for
    the first). A leaf never gets more than its target, and misses it by less
    than one document. NULL in a level column is a node of its own; documents
    without words cost nothing and are used in every epoch that their leaf
    finishes or begins with them.
    """
    levels = list(tree)
    tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")).cast("long").alias("tokens")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), tokens,
                       *(place.alias(level) for level, place in tree.items()))
    # The decisions need only the narrow columns; the plan has one row per leaf.
    sizes = stash(rows.drop("row"), "document-sizes")
    leaves = sizes.groupBy(*levels).agg(F.sum("tokens").alias("size"))
    leaves = leaves.withColumn("room", F.col("size") * epochs)
    total = (sizes.agg(F.sum("tokens")).first()[0] or 0) * share
    plan = allot(leaves, levels, total, weights)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size") + 1e-9)).otherwise(F.lit(epochs))
    plan = stash(plan.withColumn("whole", whole.cast("int"))
                 .withColumn("rest", F.col("target") - F.col("whole") * F.col("size")), "mixture")

    # The last epoch of a leaf ends at a place in its order: first the slice, then the row within that slice.
    order = _order(seed, F.col("whole"), F.col("id"))
    last = _join(sizes, plan.where(F.col("whole") < epochs).select(*levels, "whole", "rest"), levels).withColumn("order", order)
    slices = last.groupBy(*levels, _slice(F.col("order")).alias("slice")).agg(
        F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    upto = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("slice"))
    cut = (slices.withColumn("upto", upto).where(F.col("upto") > F.col("rest"))
           .groupBy(*levels).agg(F.min_by(F.struct("slice", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left")),
                                          "slice").alias("cut")))
    inside = _join(last, cut, levels).where(_slice(F.col("order")) == F.col("cut.slice"))
    run = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("order"))
    ends = (inside.withColumn("run", run).groupBy(*levels).agg(
        F.max(F.when(F.col("run") <= F.col("cut.left"), F.col("order"))).alias("last"), F.first("cut.slice").alias("slice")))
    key = reduce(Column.__and__, (plan[c].eqNullSafe(ends[c]) for c in levels))
    plan = plan.join(F.broadcast(ends), key, "left").select(*(plan[c] for c in levels), "whole", "last", "slice")

    # Without a fitting row in its slice, the epoch ends with the slice before, if there is one.
    order = _order(seed, F.col("whole"), F.col("id"))
    begun = F.coalesce(order <= F.col("last"), _slice(order) < F.col("slice"))
    uses = F.col("whole") + F.when(begun, 1).otherwise(0)
    epoch = F.explode(F.when(uses > 0, F.sequence(F.lit(0), uses - 1)).otherwise(F.array().cast("array<int>")))
    return _join(rows, plan, levels).select("row", "tokens", epoch.alias("epoch"))
