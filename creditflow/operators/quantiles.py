"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a global exact median over billions of rows would land
in a single task.  ``exact_quantiles`` takes two passes instead: a sketch gives a
narrow interval around each wanted rank, then the rows outside the intervals are only
counted, and the few distinct values inside them are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_INF = float("inf")


def _long_values(df: DataFrame, columns: list[str], keep_infinite: bool) -> DataFrame:
    """(k, v): one row per non-missing value; k is the column name."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    long = cast.unpivot([], columns, "k", "v")
    ok = F.col("v").isNotNull() & ~F.isnan("v")
    if not keep_infinite:
        ok = ok & (F.abs("v") != F.lit(_INF))
    return long.where(ok)


def _interpolate(lo: float, hi: float, frac: float) -> float:
    """Linear interpolation that keeps -inf/+inf meaningful (the mean of -inf and x is -inf)."""
    if frac == 0.0 or lo == hi:
        return lo
    if frac == 0.5:
        return (lo + hi) / 2.0
    if math.isinf(lo) or math.isinf(hi):
        return lo * (1.0 - frac) + hi * frac
    return lo + frac * (hi - lo)


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    *,
    keep_infinite: bool = False,
    accuracy: int = 10_000,
) -> dict[str, list[float | None]]:
    """Exact percentiles by linear interpolation at position p * (n - 1).

    Missing values (NULL, NaN) are skipped; infinities too unless
    ``keep_infinite``.  Returns, per column, one value per probability, or
    None where the column has no value.  About one in ``accuracy`` of a column's rows is ranked
    for each probability, and a value that occurs often counts as one row.
    """
    values = _long_values(df, columns, keep_infinite)
    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns}
    margin = 2.0 / accuracy
    while True:
        ends = [min(1.0, max(0.0, q)) for p in probs for q in (p - margin, p + margin)]
        sketch = {r["k"]: r for r in values.groupBy("k").agg(
            F.percentile_approx("v", ends, accuracy).alias("ends"), F.count(F.lit(1)).alias("n")).collect()}
        if not sketch:
            return result
        ranks = {k: [[f(p * (r["n"] - 1)) for f in (math.floor, math.ceil)] for p in probs] for k, r in sketch.items()}
        found = _values_at(values, {k: list(zip(r["ends"][::2], r["ends"][1::2])) for k, r in sketch.items()}, ranks)
        if found is not None:
            break
        margin *= 10  # an interval missed its rank, as a sketch of merged parts may
    for k, r in sketch.items():
        for j, (low, high) in enumerate(ranks[k]):
            result[k][j] = _interpolate(found[k, low], found[k, high], probs[j] * (r["n"] - 1) - low)
    return result


def _values_at(values: DataFrame, intervals: dict[str, list[tuple[float, float]]],
               ranks: dict[str, list[list[int]]]) -> dict[tuple[str, int], float] | None:
    """The value at each column's ranks, if all of them lie in the column's intervals."""
    literal = lambda table, item: F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.array(*map(item, v)))])[F.col("k")]
    bounds = literal(intervals, lambda i: F.struct(F.lit(i[0]).alias("a"), F.lit(i[1]).alias("b")))
    inside = F.exists(bounds, lambda i: (i["a"] <= F.col("v")) & (F.col("v") <= i["b"]))
    # Rows outside only matter as numbers; they are counted by how many intervals begin above them.
    above = F.size(F.filter(bounds, lambda i: F.col("v") < i["a"]))
    counted = values.groupBy("k", above.alias("above"), F.when(inside, F.col("v")).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    end = F.sum("n").over(Window.partitionBy("k").orderBy(F.desc("above"), F.asc_nulls_last("v")))
    wanted = literal({k: sorted({r for pair in pairs for r in pair}) for k, pairs in ranks.items()}, lambda r: F.lit(r).cast("long"))
    hits = F.filter(wanted, lambda r: (F.col("end") - F.col("n") <= r) & (r < F.col("end")))
    rows = counted.withColumn("end", end).select("k", "v", F.explode(hits).alias("rank")).collect()
    found = {(row["k"], row["rank"]): row["v"] for row in rows}
    return None if any(v is None for v in found.values()) else found


def exact_median(df: DataFrame, columns: list[str], *, keep_infinite: bool = False) -> dict[str, float | None]:
    """Exact interpolated median per column (mean of the two middle values for even n)."""
    q = exact_quantiles(df, columns, [0.5], keep_infinite=keep_infinite)
    return {c: v[0] for c, v in q.items()}


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], *,
                     rank_error: float = 0.001) -> dict[str, list[float | None]]:
    """Approximate percentiles with rank error below ``rank_error * n``, in one pass.

    The values returned are actual input values.  The sketch accuracy is set
    ten times finer than the requested rank error.
    """
    accuracy = int(math.ceil(10.0 / rank_error))
    long = _long_values(df, columns, keep_infinite=False)
    rows = long.groupBy("k").agg(F.percentile_approx("v", probs, accuracy).alias("a")).collect()
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in columns}
    for r in rows:
        out[r["k"]] = [float(x) for x in r["a"]]
    return out
