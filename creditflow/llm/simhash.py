"""SimHash near-duplicates: a self-join of the fingerprints through a binary trie.

The sorted fingerprints are the leaves of a binary trie, one bit a level.  The
join walks down pairs of its nodes, adds up the bits in which their prefixes
differ, and leaves a pair as soon as that exceeds the error budget.  Of ``d``
differing bits at most ``d // 2`` lie in the first or in the second half of the
fingerprint; so two walks, one with the halves swapped, find every pair while
they allow only ``d // 2`` errors in the first half.  That keeps the number of
node pairs small at any depth.

The upper levels of the walk are a Spark shuffle: each fingerprint goes to its
own node at the chosen depth, and as a guest to the nodes within the budget.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.components import connected_components
from creditflow.llm.storage import materialize, with_row_key

BITS, HALF = 64, 32
SEED = 42
_SPACES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: the bits that over half of its word shingles' hashes have."""
    words = [w for w in text.translate(_SPACES).split(b" ") if w]
    if not words:
        return 0
    size = min(shingle, len(words))
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], np.uint64)
    # Count each bit over blocks of shingles, so that a very long text needs little memory.
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at: at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(t.as_py() or b"", shingle) for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                  ["doc_id", "print"])

    return run


def _budget(level: int, distance: int) -> int:
    return distance // 2 if level < HALF else distance


def close_pairs(left: np.ndarray, right: np.ndarray | None, distance: int,
                block: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in two ascending uint64 arrays that the trie walk finds, in blocks.

    ``right=None`` joins ``left`` with itself, each pair once.  Finds the pairs
    within ``distance`` bits that differ in at most ``distance // 2`` bits of
    their first half.
    """
    same = right is None
    right = left if same else right
    if not len(left) or not len(right):
        return
    # A frontier of node pairs: their ranges, differing bits and level. Deepest first keeps it short.
    stack = [(np.array([[0, len(left), 0, len(right), 0]], np.int64), 0)]
    while stack:
        nodes, level = stack.pop()
        if len(nodes) > block // 16:
            half = len(nodes) // 2
            stack += [(nodes[:half], level), (nodes[half:], level)]
            continue
        pairs = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])
        done = (pairs <= 64) | (level == BITS)
        yield from _compare(left, right, nodes[done], pairs[done], same, distance, block)
        nodes = nodes[~done]
        if not len(nodes):
            continue
        mid_a = _split(left, nodes[:, 0], nodes[:, 1], level)
        mid_b = _split(right, nodes[:, 2], nodes[:, 3], level)
        lo_a, hi_a, lo_b, hi_b, errors = nodes.T
        children = np.concatenate([
            np.stack([lo_a, mid_a, lo_b, mid_b, errors], 1),
            np.stack([mid_a, hi_a, mid_b, hi_b, errors], 1),
            np.stack([lo_a, mid_a, mid_b, hi_b, errors + 1], 1),
            np.stack([mid_a, hi_a, lo_b, mid_b, errors + 1], 1)[~(same & (lo_a == lo_b))]])
        keep = ((children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])
                & (children[:, 4] <= _budget(level, distance)))
        stack.append((children[keep], level + 1))


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, level: int) -> np.ndarray:
    """Where the bit of this level turns to one in each node's range."""
    shift = np.uint64(BITS - 1 - level)
    first_one = ((values[lo] >> shift) | np.uint64(1)) << shift
    return np.clip(np.searchsorted(values, first_one), lo, hi)


def _compare(left, right, nodes, pairs, same, distance, block):
    ends = np.cumsum(pairs)
    at = 0
    while at < len(nodes):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + block)))
        part, count = nodes[at:stop], pairs[at:stop]
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        width = np.repeat(part[:, 3] - part[:, 2], count)
        a, b = np.repeat(part[:, 0], count) + step // width, np.repeat(part[:, 2], count) + step % width
        near = np.bitwise_count(left[a] ^ right[b]) <= distance
        if same:
            near &= a < b
        yield a[near], b[near]
        at = stop


def _spanning_links(prints: np.ndarray, a: np.ndarray, b: np.ndarray, roots: np.ndarray) -> None:
    """Merge the groups of linked positions; ``roots`` ends with each group's smallest position."""
    while len(a):
        low = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, roots[a], low)
        np.minimum.at(roots, roots[b], low)
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = up
        left = roots[a] != roots[b]
        a, b = a[left], b[left]


def _matcher(distance: int):
    def match(rows: pa.Table) -> pa.Table:
        """At a trie node: link its own fingerprints with each other and with its guests."""
        values = rows.column("key").to_numpy().view(np.uint64)
        guest = rows.column("guest").to_numpy(zero_copy_only=False)
        home, guests = np.sort(values[~guest]), np.sort(values[guest])
        prints = np.concatenate([home, guests])
        roots = np.arange(len(prints))
        for a, b in close_pairs(home, None, distance):
            _spanning_links(prints, a, b, roots)
        for a, b in close_pairs(home, guests, distance):
            _spanning_links(prints, a, b + len(home), roots)
        linked = np.flatnonzero(roots != np.arange(len(prints)))
        return pa.table({"swapped": pa.array([rows.column("swapped")[0].as_py()] * len(linked), pa.bool_()),
                         "a": prints[linked].view(np.int64), "b": prints[roots[linked]].view(np.int64)})

    return match


def _swap(key):
    return F.shiftleft(key, HALF).bitwiseOR(F.shiftrightunsigned(key, HALF))


def near_links(prints: DataFrame, distance: int, node_size: int = 4096) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one bigint column ``print`` without repeats.  Fingerprints that
    are within the distance end up connected, if need be over others; a group
    of many close fingerprints gives a tree of links, not all its pairs.
    ``node_size`` is the mean number of fingerprints in a trie node of the shuffle.
    """
    depth = min(HALF, max(1, math.ceil(math.log2(max(2, prints.count()) / node_size))))
    flips = [sum(1 << bit for bit in bits) for errors in range(distance // 2 + 1)
             for bits in combinations(range(depth), errors)]
    both = prints.select(F.explode(F.array(
        F.struct(F.lit(False).alias("swapped"), F.col("print").alias("key")),
        F.struct(F.lit(True).alias("swapped"), _swap(F.col("print")).alias("key")))).alias("p")).select("p.*")
    own = F.shiftrightunsigned("key", BITS - depth)
    visits = (both.withColumn("own", own)
              .withColumn("flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])))
              .withColumn("node", F.col("own").bitwiseXOR(F.col("flip")))
              .where("node >= own")  # a pair of nodes meets once, at the larger one
              .select("swapped", "node", "key", (F.col("flip") != 0).alias("guest")))
    links = visits.groupBy("swapped", "node").applyInArrow(_matcher(distance), "swapped boolean, a long, b long")
    back = lambda c: F.when(F.col("swapped"), _swap(F.col(c))).otherwise(F.col(c)).alias(c)
    return links.select(back("a"), back("b"))


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document with its SimHash and its group: ``doc_id, fingerprint, component_id``.

    Texts are lower-cased in A-Z and cut into words at ASCII white space; a
    fingerprint covers all shingles of ``shingle`` words.  Documents whose
    fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id that a document reaches over links.

    A text without words, null included, has fingerprint zero and is linked
    like any other.  Null ids never name a group unless it has no other ids.
    Repeated rows come back as often as they came; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = materialize(texts.mapInArrow(_fingerprints(shingle), f"doc_id {kind}, print long"))
    distinct = materialize(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_links(distinct.select("print"), distance))
    grouped = (distinct.join(components, distinct["print"] == components.node, "left")
               .select("print", "first_id", F.coalesce("component", "print").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(smallest, "component").select("print", "component_id")
    return rows.join(names, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows are told apart even if they share an id or have none.
    """
    rows, key = with_row_key(docs, id_col, text_col)
    groups = find_near_duplicates(rows, key, text_col, shingle, distance)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return rows.join(dropped, key, "left_anti").select(docs.columns)
