"""Mixing of document sources to target weights.

A token budget runs down a tree of sources, for instance domain, language,
source.  Siblings share their parent's budget by weight.  A node that has less
text than its share gets all it can use, and what is left goes to its siblings
first; only what a whole branch can't use reaches other branches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.storage import materialize, written

#: Hash ranges in which a leaf's tokens are summed to find where its prefix ends.
_RANGES = 1 << 16


def count_tokens(text: Column) -> Column:
    """About how many tokens a text has: one for every four bytes, with or without spaces; null has none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def share_budget(nodes: DataFrame, budget: Column, parent: Sequence[str]) -> DataFrame:
    """Add ``share``: each node's part of its parent's ``budget``.

    ``nodes`` has ``weight`` (above zero) and ``capacity``.  A share is
    ``min(capacity, level * weight)``, with one level for all siblings that uses the budget
    up; that level is the greatest of those found when the first 0, 1, 2, ...
    siblings, in the order in which they fill up, are taken as full.
    """
    siblings = Window.partitionBy(*(parent or [F.lit(0)]))
    ties = [c for c in nodes.columns if c not in {*parent, "weight", "capacity"}]
    fill = siblings.orderBy(F.col("capacity") / F.col("weight"), *ties)
    full_before = F.coalesce(F.sum("capacity").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(siblings)
    return (nodes.withColumn("level", (budget - full_before) / weight_left)
            .withColumn("share", F.greatest(F.lit(0.0), F.least("capacity", level * F.col("weight"))))
            .drop("level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float,
                 max_epochs: int) -> DataFrame:
    """Give each leaf its token budget: ``levels..., tokens, share``.

    ``leaves`` has one row per path of ``levels`` with its ``tokens``.  ``weights`` maps
    paths such as ``"web/en"`` to weights; other nodes weigh 1, also beside siblings with
    small weights, and a node of weight 0 gets nothing.
    """
    table = F.create_map(*[F.lit(x) for path, w in weights.items() for x in (path, float(w))]) if weights else None
    tree = leaves.withColumn("given", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path = F.concat_ws("/", *levels[:depth])
        weight = F.coalesce(F.try_element_at(table, path), F.lit(1.0)) if weights else F.lit(1.0)
        tree = tree.withColumn(f"weight_{depth}", weight).where(F.col(f"weight_{depth}") > 0)
    for depth in range(1, len(levels) + 1):
        node = list(levels[:depth])
        nodes = tree.groupBy(*node).agg(
            F.first(f"weight_{depth}").alias("weight"), F.first("given").alias("given"),
            (F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"))
        shares = share_budget(nodes, F.col("given"), node[:-1]).select(*node, F.col("share").alias("given"))
        tree = tree.drop("given").join(shares, node)
    return tree.select(*levels, "tokens", F.col("given").alias("share"))


def mix_sources(docs: DataFrame, levels: Sequence[Column], weights: Mapping[str, float], id_col: str = "doc_id",
                text_col: str = "text", budget: float | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Repeat or cut each source so that the mixture meets its target weights.

    ``levels`` are the columns that hold the tree's levels, from the top.  A leaf is
    read in epochs, each of them all its documents, at most ``max_epochs`` times.  Its
    budget ends within an epoch; from that one it takes the documents that come first
    in a seeded order, the last of them whole.  Without a ``budget``, the mixture gets as many
    tokens as ``docs`` has.

    Returns all columns of ``docs`` and ``mix_epoch`` (from 0), one row for each time a
    document is used.  A null in a level is the same as an empty text.  Rows
    that share an id are taken together.  A leaf without tokens gets no budget and
    is left out; an empty table gives an empty result.  An input column named
    ``mix_epoch`` is replaced.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)
    in_range = F.shiftright("order", 47).cast("int")
    leaf = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels)]
    placed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *leaf, order.alias("order"))
    marked = materialize(docs.select(*leaf, order.alias("order"), count_tokens(F.col(text_col)).alias("tokens")))

    ranges = marked.groupBy(*names, in_range.alias("range")).agg(F.sum("tokens").alias("tokens"))
    leaves = materialize(ranges.groupBy(*names).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = materialize(
        leaf_budgets(leaves, names, weights, budget, max_epochs)
        .withColumn("epochs", F.floor(F.col("share") / F.col("tokens") + 1e-9).cast("int"))
        .select(*names, "epochs", (F.col("share") - F.col("epochs") * F.col("tokens")).alias("rest")))

    # Where the last epoch ends: first the hash range, then the document in it.
    earlier = Window.partitionBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda key: F.coalesce(F.sum("tokens").over(earlier.orderBy(key)), F.lit(0))
    ends = (ranges.withColumn("start", before("range")).join(budgets, names)
            .where("rest > 0.5 and start < rest and start + tokens >= rest - 0.5")
            .select(*names, "range", "start", "rest"))
    cuts = (marked.withColumn("range", in_range).join(ends, [*names, "range"])
            .groupBy(*names, "order", "start", "rest").agg(F.sum("tokens").alias("tokens"))
            .withColumn("start", F.col("start") + before("order")).where("start < rest")
            .groupBy(*names).agg(F.max("order").alias("cut")))
    plan = written(budgets.join(cuts, names, "left").select(*names, "epochs", "cut"), "mixture_plan")

    times = F.col("epochs") + F.when(F.col("order") <= F.col("cut"), 1).otherwise(0)
    return (placed.join(plan, names).withColumn("times", times).where("times > 0")
            .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix_epoch"], "mix_epoch"))
