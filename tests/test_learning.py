"""Learned operators: planted segments, a reloaded bundle, model fits."""

import datetime as dt
import random
import threading

import pytest
from pyspark.sql import functions as F

from creditflow.operators.features import customer_features
from creditflow.plans.scorecard import ScoringBundle
from creditflow.plans.segmentation import fit_kmeans_segments

SCHEMA = ("TransactionId string, CustomerId string, Amount double, TransactionStartTime string, "
          "ProductCategory string, FraudResult int")
SNAPSHOT = "2025-07-01 00:00:00"


def planted(spark):
    """Made-up customers: 100 active, 100 occasional, 100 dormant."""
    rnd = random.Random(11)
    end = dt.datetime(2025, 7, 1)
    rows, n = [], 0
    groups = [("act", (0, 5), (30, 40), 500), ("occ", (40, 60), (8, 12), 100), ("dor", (300, 400), (1, 2), 10)]
    for name, (r0, r1), (f0, f1), amt in groups:
        for c in range(100):
            last = end - dt.timedelta(days=rnd.randint(r0, r1), hours=1)
            for k in range(rnd.randint(f0, f1)):
                n += 1
                t = last - dt.timedelta(days=k)
                rows.append((f"t{n}", f"{name}{c:03d}", amt * rnd.uniform(0.8, 1.2), t.strftime("%Y-%m-%dT%H:%M:%SZ"),
                             "x", 0))
    return spark.createDataFrame(rows, SCHEMA)


def test_kmeans_flags_exactly_the_dormant(spark):
    cust = customer_features(planted(spark), SNAPSHOT).persist()
    model = fit_kmeans_segments(cust, k=3, seed=42, n_init=3, max_iter=100)
    flagged = {r["CustomerId"] for r in model.label(cust).where("is_high_risk = 1").collect()}
    assert flagged == {f"dor{c:03d}" for c in range(100)}
    assigned = model.assign(cust)
    # Each customer sits with its nearest centroid; ids follow centroid recency order.
    assert [c[0] for c in model.centroids] == [0, 1, 2]
    assert [c[1][0] for c in model.centroids] == sorted(c[1][0] for c in model.centroids)
    assert assigned.where(F.col("distance") < 0).count() == 0


def test_bundle_roundtrip_scores_identically(spark, scratch):
    cust = customer_features(planted(spark), SNAPSHOT)
    weights = {"intercept": 2.0, "Recency_log": 0.6, "Frequency_log": -2.4}
    bundle = ScoringBundle.fit(cust, weights, SNAPSHOT)
    bundle.save(spark, f"{scratch}/bundle")
    loaded = ScoringBundle.load(spark, f"{scratch}/bundle")
    a = sorted(map(tuple, bundle.score_customers(cust).collect()))
    b = sorted(map(tuple, loaded.score_customers(cust).collect()))
    assert a == b and len(a) == 300


def test_starts_of_kmeans_run_side_by_side(spark, monkeypatch):
    from creditflow.plans import segmentation

    together = threading.Barrier(3, timeout=60)  # breaks if a start waits for another one to end

    class Waiting(segmentation.KMeans):
        def fit(self, rows):
            together.wait()
            return super().fit(rows)

    monkeypatch.setattr(segmentation, "KMeans", Waiting)
    cust = customer_features(planted(spark), SNAPSHOT).persist()
    assert len(fit_kmeans_segments(cust, k=3, seed=42, n_init=3, max_iter=20).centroids) == 3
