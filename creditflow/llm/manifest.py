"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of one hash tree for each group, whose roots are the leaves of a tree above.  A
proof lists the siblings on a leaf's way to the root.  These lists come from pointer jumping: each
node first knows the step to its parent; then it joins the node that its steps lead to and appends that one's
steps, which doubles their number.  After a few joins every leaf has reached the root, however many rows
there are.  Only the nodes that a later join needs are kept, so each join works on a fraction of the nodes before.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import materialize, written
from creditflow.operators.running import running_sum_before

#: Levels of a tree that one task builds at once, from at most 2 ** LEVELS nodes.
LEVELS = 12
_NODE = "tree long, level int, place long, digest string, sibling string, left boolean, root boolean"
_STEPS = "array<struct<sibling: string, left: boolean>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, ``:`` and text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _grow(levels: int):
    def grow(block: pa.Table) -> pa.Table:
        """The levels above some neighbouring nodes; each node learns its sibling, the topmost ones are passed on."""
        block = block.sort_by("place")
        tree, level, here, nodes = (block.column(c)[0].as_py() for c in ("tree", "level", "place", "nodes"))
        digests, rows = block.column("digest").to_pylist(), []
        whole = nodes <= 1 << levels
        for _ in range(levels):
            if whole and len(digests) == 1:
                break
            for i, digest in enumerate(digests):
                sibling = digests[i ^ 1] if i ^ 1 < len(digests) else None
                rows.append((tree, level, here + i, digest, sibling, i % 2 == 1, False))
            digests = [sha256("".join(digests[i: i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
            level, here = level + 1, here // 2
        rows.append((tree, level, here, digests[0], None, None, whole))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.bool_()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        ["tree", "level", "place", "digest", "sibling", "left", "root"])

    return grow


def build_trees(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes of the trees over ``tree, place, nodes, digest``, with their siblings.

    ``place`` counts a tree's leaves from 0 and ``nodes`` is their number.  Two neighbouring nodes become the digest of both; a last
    one without a neighbour is hashed alone.  A tree ends in the node marked as ``root``.
    """
    base, now, built = 0, leaves.withColumn("level", F.lit(0)), None
    while True:
        grown = materialize(now.groupBy("tree", F.shiftright("place", levels).alias("block")).applyInArrow(_grow(levels), _NODE))
        base += levels
        top = (F.col("level") == base) & ~F.col("root")
        built = grown.where(~top) if built is None else built.unionByName(grown.where(~top))
        above = grown.where(top)
        if above.isEmpty():
            return built
        now = above.join(written(above.groupBy("tree").agg(F.count("*").alias("nodes")), "tree_sizes"), "tree").select(
            "tree", "level", "place", "nodes", "digest")


def paths(nodes: DataFrame) -> DataFrame:
    """``tree, place, digest, steps`` of every leaf: the siblings on its way to the root of its tree."""
    height = nodes.agg(F.max("level")).first()[0] or 0
    step = F.when(~F.col("root"), F.array(F.struct("sibling", "left"))).otherwise(F.array().cast(_STEPS)).alias("steps")
    leaves = nodes.where("level = 0").select("tree", "place", "digest", step)
    inner, distance = nodes.where("level > 0").select("tree", "level", "place", step), 1
    while distance < height:
        # ``inner`` has the nodes of every level that ``distance`` divides, each with that many steps.
        inner = written(inner, "merkle_steps")
        ahead = inner.select("tree", "level", F.col("place").alias("goal"), F.col("steps").alias("more"))
        reached = F.shiftright("place", distance).alias("goal")
        steps = F.concat("steps", F.coalesce("more", F.array().cast(_STEPS))).alias("steps")
        leaves = (leaves.withColumn("goal", reached).join(ahead.where(F.col("level") == distance), ["tree", "goal"], "left")
                  .select("tree", "place", "digest", steps))
        even = F.col("level") % (2 * distance) == 0
        inner = (inner.where(even).withColumn("goal", reached)
                 .join(ahead.where(~even).withColumn("level", F.col("level") - distance), ["tree", "level", "goal"], "left")
                 .select("tree", "level", "place", steps))
        distance *= 2
    return leaves


def prove_rows(rows: DataFrame, group_col: str, id_col: str, digest_col: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps``, the proof of each row.

    Within a group, the leaves ascend by id, then digest; groups ascend, null first.  Repeated rows are leaves of their
    own.  An empty table gives an empty result.  Other columns stay as long as their names differ from those added.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    keyed = materialize(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), kept, F.lit(1).alias("one")))
    # Places are written down, so that equal rows keep theirs however often the table is read.
    placed = materialize(running_sum_before(keyed, ["group", "id", "digest"], "one", "at", parts))
    groups = written(placed.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("nodes")), "merkle_groups")
    leaves = (placed.join(groups, placed.group.eqNullSafe(groups.group))
              .select("tree", (F.col("at") - F.col("tree")).alias("place"), "nodes", "digest", "row"))
    nodes = build_trees(leaves.drop("row"))

    subroots = nodes.where("root").select("tree", "digest", F.lit(1).alias("one"))
    above = materialize(running_sum_before(subroots, "tree", "one", "place", parts))
    count = above.count()
    top = build_trees(above.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(count).cast("long").alias("nodes"), "digest"))
    root = top.where("root").first()
    ends = paths(top).select("place", F.col("steps").alias("last_steps")).join(above, "place").select(
        "tree", F.col("digest").alias("subroot"), F.lit(root and root.digest).cast("string").alias("root"), "last_steps")
    ends = written(ends, "merkle_ends")
    return (leaves.select("tree", "place", "row").join(paths(nodes), ["tree", "place"]).join(ends, "tree")
            .select("row.*", "subroot", "root", F.concat("steps", "last_steps").alias("steps")))


def proof_digest(steps: Column) -> Column:
    """Digest of a proof's siblings in their order."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: step["sibling"]), ""), 256)


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings of a proof lead to; it differs from the true one if the row was changed."""
    def up(digest: Column, step: Column) -> Column:
        sibling = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(steps, leaf, up)
