"""Monotone bins of numeric features, with weights of evidence for an interpretable scorecard.

Spark cuts each feature into at most twenty fine bins of about equal size.  Their counts, a few hundred
rows however many customers there are, are then merged so that risk only rises or only falls.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.running import running_sum_before

FINE_BINS = 20
BIN_SCHEMA = "feature string, bin int, upper double, n_good bigint, n_bad bigint, woe double, iv_part double"


def fine_bins(values: DataFrame, rows: int) -> DataFrame:
    """(feature, fine, upper, n_good, n_bad) from rows of (feature, value, label), with ``rows`` values for each feature.

    A bin ends at the smallest value that at least j twentieths of the rows don't exceed, for j from 1 to 19; equal ends count once.
    """
    counts = values.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("n_good"), F.count_if(F.col("label") == 1).alias("n_bad"))
    placed = running_sum_before(counts, ["feature", "value"], "n", "before")
    # Every feature has as many rows, so the remainder is the number of rows below the value in its own feature.
    fine = F.expr(f"(before % {rows}) * {FINE_BINS} div {rows}")
    return placed.groupBy("feature", fine.alias("fine")).agg(
        F.max("value").alias("upper"), F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))


def evidence(n_good: int, n_bad: int, goods: int, bads: int, min_samples: int = 5) -> tuple[float, float]:
    """Weight of evidence of a bin and its part of the information value; small counts are floored."""
    if not goods or not bads:
        return 0.0, 0.0
    good, bad = max(n_good, min_samples) / goods, max(n_bad, min_samples) / bads
    woe = math.log(good / bad)
    return woe, (good - bad) * woe


def merge_bins(counts: list[tuple[int, int]]) -> list[int]:
    """Last fine bin of each merged bin, for (n_good, n_bad) of the fine bins in order.

    The weights strictly rise, or strictly fall, and the information value is the highest possible; on a tie the first end that differs is the lower one.
    """
    n = len(counts)
    goods, bads = (sum(c[k] for c in counts) for k in (0, 1))
    spans = {(i, j): evidence(sum(c[0] for c in counts[i:j + 1]), sum(c[1] for c in counts[i:j + 1]), goods, bads)
             for i in range(n) for j in range(i, n)}
    found = []
    for sign in (1, -1):
        best = {}  # best way to bin the rows from fine bin i on, if the first bin ends at j
        for i in reversed(range(n)):
            for j in range(i, n):
                woe, part = spans[i, j]
                rest = [best[j + 1, k] for k in range(j + 1, n)
                        if (j + 1, k) in best and sign * (spans[j + 1, k][0] - woe) > 0] if j + 1 < n else [((), ())]
                if rest:
                    parts, ends = min(rest, key=_rank)
                    best[i, j] = ((part, *parts), (j, *ends))
        found += [best[0, j] for j in range(n) if (0, j) in best]
    return list(min(found, key=_rank)[1]) if found else []


def _rank(way: tuple[tuple[float, ...], tuple[int, ...]]) -> tuple:
    # Rounded, so that noise from adding the parts decides no tie.
    return -round(math.fsum(way[0]), 12), way[1]


def monotone_bins(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """The bins of each feature: feature, bin (from 1 by value), upper (NULL for the last), n_good, n_bad, woe, iv_part.

    The features are complete and finite, the label is 0 or 1.  A bin includes its upper end.  With a single class all weights are 0, and each feature has one bin.
    No rows give no bins.
    """
    spark = df.sparkSession
    rows = df.count()
    if not rows:
        return spark.createDataFrame([], BIN_SCHEMA)
    values = df.select(F.col(label).alias("label"), *[F.col(c).cast("double").alias(c) for c in features]).unpivot("label", features, "feature", "value")
    by_feature = {}
    for r in fine_bins(values, rows).orderBy("feature", "fine").collect():
        by_feature.setdefault(r["feature"], []).append(r)
    out = []
    for feature in features:
        fine = by_feature[feature]
        goods, bads = sum(r["n_good"] for r in fine), sum(r["n_bad"] for r in fine)
        start = 0
        for number, end in enumerate(merge_bins([(r["n_good"], r["n_bad"]) for r in fine]), 1):
            part = fine[start:end + 1]
            n_good, n_bad = sum(r["n_good"] for r in part), sum(r["n_bad"] for r in part)
            upper = None if end == len(fine) - 1 else fine[end]["upper"]
            out.append((feature, number, upper, n_good, n_bad, *evidence(n_good, n_bad, goods, bads)))
            start = end + 1
    return spark.createDataFrame(out, BIN_SCHEMA)


def encode_bins(df: DataFrame, bins: DataFrame, suffix: str = "_woe") -> DataFrame:
    """Add each binned feature's weight of evidence; a missing value weighs 0.  ``bins`` has a few rows for each feature."""
    weights = {}
    for r in bins.orderBy("feature", "bin").collect():
        weights.setdefault(r["feature"], []).append((r["upper"], r["woe"]))
    columns = {}
    for feature, steps in weights.items():
        value = F.col(feature).cast("double")
        weight = F.when(value.isNull() | F.isnan(value), F.lit(0.0))
        for upper, woe in steps[:-1]:
            weight = weight.when(value <= upper, F.lit(woe))
        columns[feature + suffix] = weight.otherwise(F.lit(steps[-1][1]))
    return df.withColumns(columns)
