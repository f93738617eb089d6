"""Mixing sources to target weights along a tree of domain, language and source.

The token budget starts at the root and is split among children by weight.
A child that cannot supply its share (its tokens times the allowed number of
epochs) gives what is missing back to its siblings, again by weight. Only
when all of them are exhausted does the shortage reach the next level up:
a parent's own supply is the sum of its children's, so it never takes a
budget that its subtree cannot fill.

A leaf's budget buys whole seeded epochs of its documents, then the longest
prefix of one more epoch whose tokens fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm.tables import fraction, saved
from retailcast.operators.joins import join_small

#: Largest table of leaves that is broadcast to the documents; beyond it the join shuffles.
BROADCAST_LEAVES = 100_000
#: Mean number of documents in one range of an epoch's order.
RANGE_ROWS = 5_000


def _node(value: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _weight(level: Column, weights: Mapping[str, float]) -> Column:
    """The weight given for a node's name, 1 where none is given."""
    out = F.lit(1.0)
    for name, weight in weights.items():
        out = F.when(level == f"={name}", F.lit(float(weight))).otherwise(out)
    return out


def _share(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Splits each parent's ``budget`` among its children by ``weight``, none
    above its ``supply``; adds ``got``.

    In order of supply per weight, a child is exhausted if the budget left by
    those before it, split by weight among the rest, still exceeds its supply.
    The others divide what the exhausted ones leave.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), *[c for c in nodes.columns if c.startswith("_level")])
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*parent)
    spent, passed = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("supply", "weight"))
    left = F.sum("weight").over(whole) - passed
    marked = nodes.withColumn("_full", F.col("supply") * left <= F.col("weight") * (F.col("budget") - spent))
    taken = {c: F.sum(F.when(F.col("_full"), F.col(c)).otherwise(0.0)).over(whole) for c in ("supply", "weight")}
    level = (F.col("budget") - taken["supply"]) / (F.sum("weight").over(whole) - taken["weight"])
    got = F.when(F.col("_full"), F.col("supply")).otherwise(F.greatest(F.lit(0.0), F.least(F.col("supply"), F.col("weight") * level)))
    return marked.withColumn("got", got).drop("_full")


def budgets(leaves: DataFrame, levels: int, weights: Sequence[Mapping[str, float]], total: float) -> DataFrame:
    """Adds the token budget ``got`` to leaves given by ``_level0`` .. and ``supply``.

    Weights are positive. The sum of all budgets is ``total``, or all supply if that is less.
    """
    above: DataFrame | None = None
    for depth in range(levels):
        path, parent = [f"_level{i}" for i in range(depth + 1)], [f"_level{i}" for i in range(depth)]
        nodes = leaves.groupBy(*path).agg(F.sum("supply").cast("double").alias("supply"))
        nodes = nodes.withColumn("weight", _weight(F.col(path[-1]), weights[depth]))
        nodes = nodes.withColumn("budget", F.lit(float(total))) if above is None else nodes.join(above, parent)
        above = _share(nodes, parent or [F.lit(0)]).select(*path, F.col("got").alias("budget"))
    return above.withColumnRenamed("budget", "got")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    tokens: Column,
    share: float = 1.0,
    max_epochs: int = 4,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Documents drawn to the target weights, with ``epoch`` (from 0) added or replaced.

    ``levels`` maps each level of the tree, from the root down, to its column;
    ``weights`` gives node weights per level (1 where absent); ``tokens`` is a
    document's positive token count. The budget is ``share`` times the tokens of
    all documents; no document comes more than ``max_epochs`` times. Nulls in a
    level are a node of their own. Rows that repeat in all of ``key`` are drawn
    together. An empty table gives an empty result.
    """
    names, n = [c for c in docs.columns if c != "epoch"], len(levels)
    path = [f"_level{i}" for i in range(n)]
    places = {p: _node(c) for p, c in zip(path, levels.values())}
    identity = F.xxhash64(*[F.col(f"`{k}`") for k in key])
    narrow = saved(docs.select(*[c.alias(p) for p, c in places.items()], identity.alias("_id"), tokens.cast("long").alias("_tokens")), "mixing")

    supplies = narrow.groupBy(*path).agg(F.sum("_tokens").alias("_supply"), F.count(F.lit(1)).alias("_docs"))
    supplies = saved(supplies, "mixing-leaves")
    corpus, count = supplies.agg(F.coalesce(F.sum("_supply"), F.lit(0)), F.coalesce(F.sum("_docs"), F.lit(0))).first()
    leaves = supplies.withColumn("supply", F.col("_supply") * F.lit(float(max_epochs)))
    given = budgets(leaves, n, [weights.get(level, {}) for level in levels], share * corpus)
    # a hair of slack, so that rounding doesn't turn a full epoch into all but its last document
    slack = F.lit(1e-6)
    plan = supplies.join(given, path).withColumn("_whole", F.floor(F.col("got") / F.col("_supply") + slack))
    plan = saved(
        plan.select(*path, F.col("_whole"), F.greatest(F.lit(0.0), F.col("got") - F.col("_whole") * F.col("_supply") + slack).alias("_rest")),
        "mixing-plan",
    )

    # where the last epoch of each leaf stops: find the range of the order that holds the end, then the end in it
    ranges = max(1, -(-count // RANGE_ROWS))
    order = fraction(F.lit(seed), F.col("_whole"), F.col("_id"))
    last = join_small(narrow, plan, path, "inner", BROADCAST_LEAVES).withColumn("_at", order)
    last = last.withColumn("_range", F.floor(F.col("_at") * ranges))
    sums = last.groupBy(*path, "_range", "_rest").agg(F.sum("_tokens").alias("_sum"))
    earlier = Window.partitionBy(*path).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    ends = sums.where((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_sum") > F.col("_rest")))
    inside = last.join(ends.select(*path, "_range", "_before"), [*path, "_range"])
    running = F.sum("_tokens").over(Window.partitionBy(*path).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0))
    refused = inside.withColumn("_through", F.col("_before") + running).where(F.col("_through") > F.col("_rest"))
    cuts = refused.groupBy(*path).agg(F.min("_at").alias("_stop"))
    plan = saved(plan.join(cuts, path, "left"), "mixing-cuts")

    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), *[c.alias(p) for p, c in places.items()], identity.alias("_id"))
    drawn = join_small(placed, plan, path, "inner", BROADCAST_LEAVES)
    epochs = F.col("_whole") + F.when(F.col("_stop").isNull(), F.col("_rest") >= 1).otherwise(order < F.col("_stop")).cast("int")
    return (
        drawn.withColumn("_epochs", epochs.cast("int"))
        .where("_epochs > 0")
        .select(*[F.col(f"_row.`{c}`") for c in names], F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)).alias("epoch"))
    )
