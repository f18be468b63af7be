"""Mixing sources to target weights by budgets that flow down a tree of sources.

The tree has a level per given column, such as domain, language and source. A token budget enters at
the root. At every node it is split among the children by weight. A child that cannot use its share,
because its documents run out even when repeated for all epochs allowed, leaves the rest to its
siblings first; only what a whole family cannot use reaches the siblings of its parent.

Each leaf then takes whole epochs of its documents and, in an order drawn from the seed, as many more
as fit its budget. A document longer than what is left is passed over, and the order goes on behind
it. Tokens that no document of the leaf fits go to its siblings, then up the tree, family by family.
Every step takes a prefix of the order. Its end is found from sums per range of the order, so no leaf
is ever sorted or summed in one task, however large. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchmart.llm.tables import checkpointed

RANGE_BITS = 12         # the order of a leaf's documents is summed in 4096 ranges
PLACE_BITS = 52         # of a place in the order of one epoch; the epoch stands above them
BROADCAST_LEAVES = 100_000
END = 2 ** 63 - 1       # behind all places
UNSPENT = 0.001         # share of the budget that is not worth another step


def estimated_tokens(text: str = "text") -> Column:
    """Tokens of a text by the rule of thumb of four UTF-8 bytes each; null counts as empty."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str | None, float]], budget_share: float,
        tokens: Column | None = None, id_col: str = "doc_id", max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """The chosen rows of ``docs`` with the added column ``epoch`` (from 0), one row per repetition.

    ``levels`` names the tree's levels from the top, each with the text expression that places a row;
    ``weights`` has the weights of their values; each value that is not listed, null included, has the
    weight under the key None, or else 1. The budget is ``budget_share`` of all tokens of ``docs``; at most a thousandth of it is left
    where a document would still fit. Rows equal in id, tokens and leaf are taken or left together. Leaves without any token are kept once, as they cost nothing. A column named
    ``epoch`` is replaced. An empty table gives an empty result.
    """
    tokens = estimated_tokens() if tokens is None else tokens
    leaf = F.struct(*[place.cast("string").alias(f"l{i}") for i, place in enumerate(levels.values())])
    counted = checkpointed(docs.select(leaf.alias("leaf"), F.col(id_col).alias("id"), tokens.alias("tokens")))
    leaves = counted.groupBy("leaf").agg(F.sum("tokens").alias("size"))
    total = leaves.agg(F.sum("size")).first()[0] or 0
    budgets = leaf_budgets(leaves, [weights.get(name, {}) for name in levels], total * budget_share, max_epochs)
    epochs = F.when(F.col("size") == 0, 1).otherwise(F.coalesce(F.floor(F.try_divide("budget", "size")), F.lit(0))).cast("int")
    plan = checkpointed(budgets.withColumn("epochs", epochs))
    small = F.broadcast if plan.count() <= BROADCAST_LEAVES else lambda df: df
    steps = fill(counted, plan, len(levels), total * budget_share * UNSPENT, max_epochs, seed, small)

    kept = docs.drop("epoch")
    whole = F.struct(*[F.col(c) for c in kept.columns]).alias("row")
    placed = kept.select(whole, leaf.alias("leaf"), F.col(id_col).alias("id"), tokens.alias("tokens")).join(small(steps), "leaf")
    copies = F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda e: F.struct(e.alias("epoch"), draw(e, seed).alias("place")))
    chosen = F.filter(copies, lambda c: (c["epoch"] < F.col("epochs")) | taken(c["place"]))
    return placed.select("row", F.explode(chosen["epoch"]).alias("epoch")).select("row.*", "epoch")


def leaf_budgets(leaves: DataFrame, weights: list[dict[str | None, float]], budget: float, max_epochs: int) -> DataFrame:
    """(leaf, size, budget): shares flow down level by level, shortages sideways.

    Take a node's children in order of capacity by weight. Up to some child all use their whole
    capacity; from there on all share what is left by weight. That is the first child whose share, if
    all from it on shared what is left before it, stays below its capacity.
    """
    out = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, table in enumerate(weights):
        path = [F.col(f"leaf.l{i}") for i in range(depth + 1)]
        known = [x for value, weight in table.items() if value is not None for x in (F.lit(value), F.lit(float(weight)))]
        other = F.lit(float(table.get(None, 1.0)))
        weight = F.coalesce(F.element_at(F.create_map(*known), path[-1]), other) if known else other
        nodes = out.groupBy(F.struct(F.lit(0).alias("root"), *path[:-1]).alias("family"), F.struct(*path).alias("node")).agg(
            F.sum("size").alias("size"), F.first("budget").alias("above"), F.first(weight).alias("weight"))
        nodes = nodes.withColumn("capacity", F.when(F.col("weight") > 0, F.col("size") * float(max_epochs)).otherwise(0.0))
        order = Window.partitionBy("family").orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), "node")
        before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        level = F.try_divide(F.col("above") - before, F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        nodes = nodes.withColumn("level", F.when(level * F.col("weight") < F.col("capacity"), level))
        # The first such child has the highest level of all such children.
        shared = F.max("level").over(Window.partitionBy("family")) * F.col("weight")
        shares = nodes.select("node", F.least("capacity", F.coalesce(shared, "capacity")).alias("share"))
        out = out.withColumn("node", F.struct(*path)).join(shares, "node").select("leaf", "size", F.col("share").alias("budget"))
    return out


def draw(epoch: Column, seed: int) -> Column:
    """The place of a document's copy in the order of all epochs."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("id"), F.col("tokens")), 64 - PLACE_BITS)
    return F.shiftleft(epoch.cast("long"), PLACE_BITS) + place


def taken(place: Column) -> Column:
    """Whether one of the row's ``steps`` took the copy at a place."""
    return F.exists("steps", lambda s: (F.col("tokens") <= s["rest"]) & (place > s["start"]) & (place < s["stop"]))


def fill(counted: DataFrame, plan: DataFrame, depth: int, enough: float, max_epochs: int, seed: int, small) -> DataFrame:
    """(leaf, epochs, steps): whole epochs that a leaf takes, and the steps that take further copies.

    A node's unspent tokens are offered to all copies below it that are not taken yet, first at the
    leaves, then at each family up to the root.
    """
    node = lambda level: F.struct(F.lit(0).alias("root"), *[F.col(f"leaf.l{i}") for i in range(level)]).alias("node")
    # Leaves without weight have no budget, and get nothing of the others' either.
    weighted = plan.where("budget > 0").withColumn("rest", F.round(F.col("budget") - F.col("epochs") * F.col("size"), 3))
    further = F.explode(F.expr(f"IF(epochs < {max_epochs}, sequence(epochs, {max_epochs - 1}), array())")).alias("epoch")
    copies = counted.join(small(weighted.select("leaf", "epochs")), "leaf").select("leaf", "id", "tokens", further).select(
        "leaf", "tokens", draw(F.col("epoch"), seed).alias("place"))
    leaves, found = weighted.select("leaf", "rest"), []
    for level in range(depth, -1, -1):
        copies = checkpointed(copies)
        # What a node has left is noted at one of its leaves.
        pots = leaves.groupBy(node(level)).agg(F.sum("rest").alias("rest"), F.min("leaf").alias("leaf")).withColumn("start", F.lit(-1).cast("long"))
        below, here = copies.withColumn("node", node(level)), []
        while True:
            step = checkpointed(next_step(below, pots, small))
            here.append(step.select("node", F.struct("rest", "start", "stop").alias("step")))
            pots = step.select("node", "leaf", (F.col("rest") - F.col("spent")).alias("rest"), F.col("stop").alias("start"))
            left, open_left = pots.agg(F.sum("rest"), F.sum(F.when(F.col("start") < END, F.col("rest")))).first()
            if (open_left or 0) <= enough:
                break
        steps = here[0]
        for more in here[1:]:
            steps = steps.unionByName(more)
        steps = steps.groupBy("node").agg(F.collect_list("step").alias("steps"))
        found.append(plan.where("budget > 0").select("leaf", node(level)).join(steps, "node").select("leaf", "steps"))
        if (left or 0) <= enough:
            break
        copies = below.join(small(steps), "node").where(~taken(F.col("place"))).select("leaf", "tokens", "place")
        leaves = pots.select("leaf", "rest")
    steps = found[0]
    for more in found[1:]:
        steps = steps.unionByName(more)
    steps = steps.groupBy("leaf").agg(F.flatten(F.collect_list("steps")).alias("steps"))
    none = F.array().cast("array<struct<rest:double,start:bigint,stop:bigint>>")
    return checkpointed(plan.select("leaf", "epochs").join(steps, "leaf", "left").withColumn("steps", F.coalesce("steps", none)))


def next_step(copies: DataFrame, pots: DataFrame, small) -> DataFrame:
    """``pots`` with stop, the place of the first copy that no longer fits, and spent, the tokens before it.

    Copies longer than the whole rest are passed over. Token sums per range of the order find the
    range in which the rest runs out; only that range's copies are then summed one by one.
    """
    fitting = copies.select("node", "tokens", "place", F.shiftright("place", PLACE_BITS - RANGE_BITS).alias("range")).join(
        small(pots.select("node", "rest", "start")), "node").where("tokens <= rest AND place > start")
    sums = fitting.groupBy("node", "range").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    upto = sums.withColumn("upto", F.sum("sum").over(Window.partitionBy("node").orderBy("range")))
    ranges = checkpointed(upto.groupBy("node").agg(F.max("upto").alias("all"), F.min(
        F.when(F.col("upto") > F.col("rest"), F.struct("range", (F.col("upto") - F.col("sum")).alias("before")))).alias("cut")))
    last = fitting.join(small(ranges.where("cut IS NOT NULL")), "node").where("range = cut.range").withColumn(
        "within", F.col("cut.before") + F.sum("tokens").over(Window.partitionBy("node").orderBy("place")))
    fits = F.col("within") <= F.col("rest")
    ends = last.groupBy("node").agg(F.min(F.when(~fits, F.col("place"))).alias("stop"), F.coalesce(
        F.max(F.when(fits, F.col("within"))), F.first("cut.before")).alias("before"))
    return pots.join(ranges, "node", "left").join(ends, "node", "left").select(
        "node", "leaf", "rest", "start", F.coalesce("stop", F.lit(END)).alias("stop"), F.coalesce("before", "all", F.lit(0)).alias("spent"))
