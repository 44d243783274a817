"""Monotone bins against a search through all ways to merge; values are made up for the tests."""

import itertools
import math
import random

import pytest

from creditflow.operators.binning import encode_bins, evidence, merge_bins, monotone_bins


def _all_ways(counts):
    """The best ends by trying every way to merge."""
    n, goods, bads = len(counts), sum(c[0] for c in counts), sum(c[1] for c in counts)
    found = []
    for size in range(n):
        for inner in itertools.combinations(range(n - 1), size):
            ends = (*inner, n - 1)
            starts = (0, *[e + 1 for e in inner])
            parts = [evidence(sum(c[0] for c in counts[a:b + 1]), sum(c[1] for c in counts[a:b + 1]), goods, bads)
                     for a, b in zip(starts, ends)]
            steps = [b[0] - a[0] for a, b in zip(parts, parts[1:])]
            if all(s > 0 for s in steps) or all(s < 0 for s in steps):
                found.append((-round(math.fsum(p[1] for p in parts), 12), ends))
    return list(min(found)[1])


def test_merged_bins_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(150):
        top = rng.choice([3, 12, 60])
        counts = [(rng.randint(0, top), rng.randint(0, top)) for _ in range(rng.randint(1, 9))]
        assert merge_bins(counts) == _all_ways(counts), counts


def test_fine_bins_end_at_twentieths(spark):
    # 100 rows: half of them 0, the others 1 to 50; high values are bad.
    rows = [(float(max(0, i - 49)), 1.0, int(i >= 75)) for i in range(100)]
    df = spark.createDataFrame(rows, "x double, same double, bad int")
    bins = monotone_bins(df, ["x", "same"], "bad").collect()
    x = [r for r in bins if r.feature == "x"]
    ends = {0.0} | {5.0 * k for k in range(1, 10)}
    assert [r.bin for r in x] == list(range(1, len(x) + 1)) and x[-1].upper is None
    assert all(r.upper in ends for r in x[:-1]) and 25.0 in {r.upper for r in x}
    assert (sum(r.n_good for r in x), sum(r.n_bad for r in x)) == (75, 25)
    assert [(r.upper, r.n_good, r.n_bad, r.woe) for r in bins if r.feature == "same"] == [(None, 75, 25, 0.0)]
    encoded = encode_bins(df.selectExpr("x", "same").union(spark.sql("select double(null), double('nan')")), spark.createDataFrame(bins)).collect()
    assert encoded[0].x_woe == x[0].woe and encoded[99].x_woe == x[-1].woe and encoded[100].x_woe == encoded[100].same_woe == 0


@pytest.mark.parametrize("label", [0, 1])
def test_one_class_and_no_rows(spark, label):
    df = spark.createDataFrame([(float(i), label) for i in range(30)], "x double, bad int")
    assert [tuple(r) for r in monotone_bins(df, ["x"], "bad").collect()] == [("x", 1, None, 30 * (1 - label), 30 * label, 0.0, 0.0)]
    assert monotone_bins(df.where("x < 0"), ["x"], "bad").count() == 0
