"""Exact quantiles, metrics, WoE, segment ranking and stratified splits."""

import math
import random

import numpy as np
import pytest

from creditflow.operators import profiling, sampling, woe
from creditflow.operators.quantiles import exact_quantiles
from creditflow.operators.segments import cluster_risk_rank, riskiest_segment


def test_small_statistics(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "Amount double")
    q = exact_quantiles(df, ["Amount"], [0.5, 0.95])["Amount"]
    assert q == [2.5, pytest.approx(8.95)]
    s = profiling.amount_stats(df).collect()[0]
    assert s["median"] == 2.5 and s["skewness"] == pytest.approx(1.763633, abs=1e-6)


def test_exact_quantiles_match_numpy_through_brackets(spark):
    rnd = random.Random(7)
    vals = [float(rnd.randint(-500, 5000)) for _ in range(20000)] + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(7)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    # A coarse sketch and a small bracket limit force the bracket passes; the default ranks the column whole.
    got = exact_quantiles(df, ["x"], probs, accuracy=40)["x"]
    assert exact_quantiles(df, ["x"], probs)["x"] == pytest.approx(got)
    clean = np.array([v for v in vals if v is not None and not math.isnan(v)])
    want = np.quantile(clean, probs, method="linear")
    assert got == pytest.approx(list(want))


def test_median_keeps_infinities(spark):
    df = spark.createDataFrame([(5.99,), (3.93,), (None,), (float("-inf"),)], "x double")
    assert exact_quantiles(df, ["x"], [0.5], keep_infinite=True)["x"][0] == 3.93
    df2 = spark.createDataFrame([(1.0,), (float("-inf"),)], "x double")
    assert exact_quantiles(df2, ["x"], [0.5], keep_infinite=True)["x"][0] == float("-inf")


def test_woe_hand_case(spark):
    # Made-up categories: a 30/10, b 10/8, c 2/0, missing 8/2 (good/bad).
    rows = ([("a", 0)] * 30 + [("a", 1)] * 10 + [("b", 0)] * 10 + [("b", 1)] * 8 + [("c", 0)] * 2
            + [(None, 0)] * 8 + [(None, 1)] * 2)
    df = spark.createDataFrame(rows, "cat string, target int")
    mapping = woe.woe_fit(df, ["cat"], "target")
    got = {r["category"]: (r["woe"], r["iv_part"]) for r in mapping.collect()}
    assert got["a"] == pytest.approx((0.182322, 0.018232), abs=1e-6)
    assert got["b"] == pytest.approx((-0.693147, 0.138629), abs=1e-6)
    assert got["c"] == pytest.approx((-0.916291, 0.137444), abs=1e-6)
    assert got[None] == pytest.approx((-0.916291, 0.137444), abs=1e-6)
    s = woe.iv_summary(woe.information_value(mapping)).collect()[0]
    assert s["IV"] == pytest.approx(0.431749, abs=1e-6) and s["Predictive_Power"] == "Strong"
    new = spark.createDataFrame([("a",), ("zzz",), (None,)], "cat string")
    enc = [r["cat_woe"] for r in woe.woe_transform(new, mapping, ["cat"]).orderBy("cat_woe").collect()]
    assert sorted(enc) == pytest.approx(sorted([0.182322, 0.0, -0.916291]), abs=1e-6)


def test_risk_rank_ties(spark):
    prof = spark.createDataFrame([(0, 10.0, 20.0, 1000.0), (1, 200.0, 2.0, 50.0), (2, 200.0, 5.0, 20.0)],
                                 "cluster_id int, Recency double, Frequency double, Monetary double")
    ranked = cluster_risk_rank(prof)
    got = {r["cluster_id"]: r["RiskScore"] for r in ranked.collect()}
    assert got == {0: 9.0, 1: 4.5, 2: 4.5}
    assert riskiest_segment(ranked) == 1


def test_seats_and_split(spark):
    assert sampling.test_seats({0: 7, 1: 3}) == {0: 1, 1: 1}
    assert sampling.test_seats({0: 70, 1: 30}) == {0: 14, 1: 6}
    rows = [(f"c{i:04d}", 1 if i % 3 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "CustomerId string, is_high_risk int")
    a = {r["CustomerId"]: r["split"] for r in sampling.stratified_split(df).collect()}
    b = {r["CustomerId"]: r["split"] for r in sampling.stratified_split(df.repartition(9)).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == 200
    folds = sampling.stratified_folds(sampling.stratified_split(df)).groupBy("is_high_risk", "fold").count().collect()
    sizes = {}
    for r in folds:
        sizes.setdefault(r["is_high_risk"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in sizes.values())
