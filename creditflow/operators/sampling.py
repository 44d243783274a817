"""Seeded, exact stratified train/test splits and cross-validation folds.

Order inside a class is the MD5 of ``'{seed}:{id}'`` then the id, so the
split does not depend on row order or partitioning and is the same in any
engine.  A window partitioned by a 0/1 label would put each class in one
task; instead rows are bucketed by a hash prefix, numbered inside
(label, bucket), and shifted by per-bucket offsets computed from a small
(label, bucket) count table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX_DIGITS = 3  # 4096 buckets per class


def test_seats(class_counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Test seats per class: ceil(f * n) in total, largest remainder, lower label on ties."""
    n = sum(class_counts.values())
    total = int(math.ceil(round(test_fraction * n, 9)))
    exact = {c: total * k / n for c, k in class_counts.items()}
    seats = {c: int(math.floor(v)) for c, v in exact.items()}
    left = total - sum(seats.values())
    for c in sorted(class_counts, key=lambda c: (-(exact[c] - seats[c]), c))[:left]:
        seats[c] += 1
    return seats


def class_positions(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Add ``_pos``: 0-based position of each row inside its class in the seeded order."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    keyed = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, BUCKET_HEX_DIGITS))
    sizes = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    # The count table has at most (classes x 4096) rows, so its running offsets are cheap.
    offsets = sizes.withColumn(
        "_off",
        F.sum("_bn").over(Window.partitionBy(label).orderBy("_b")
                          .rowsBetween(Window.unboundedPreceding, -1)),
    ).select(label, "_b", F.coalesce("_off", F.lit(0)).alias("_off"))
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (keyed.join(F.broadcast(offsets), [label, "_b"])
            .withColumn("_pos", F.col("_off") + F.row_number().over(w) - 1)
            .drop("_h", "_b", "_off"))


def stratified_split(df: DataFrame, key: str = "CustomerId", label: str = "is_high_risk",
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``_pos``; the first seats of each class are test."""
    counts = {int(r[label]): int(r["n"]) for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    seats = test_seats(counts, test_fraction) if counts else {}
    seat_col = F.lit(0)
    for c, s in seats.items():
        seat_col = F.when(F.col(label) == c, F.lit(s)).otherwise(seat_col)
    return (class_positions(df, key, label, seed)
            .withColumn("_seats", seat_col)
            .withColumn("split", F.when(F.col("_pos") < F.col("_seats"), "test").otherwise("train")))


def stratified_folds(split: DataFrame, n_folds: int = 3) -> DataFrame:
    """Fold of each training row: its position among training rows of its class, mod k."""
    return (split.where(F.col("split") == "train")
            .withColumn("fold", ((F.col("_pos") - F.col("_seats")) % n_folds).cast("int")))
