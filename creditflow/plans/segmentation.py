"""Proxy high-risk label: segment customers on log-RFM, flag the worst segment.

There is no default label in transaction data, so customers are grouped on
standardised log recency, frequency and monetary value; the segment that is
longest idle, least active and lowest spending is flagged high risk.  The
segments come either from fixed centroids or from k-means (best of several
starts).  Only k centroids and k profile rows ever reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators.cleaning import clean_cluster_inputs, fit_cluster_input_medians, fit_standard_scaler
from creditflow.operators.segments import (
    LOG_COLUMNS, Z_COLUMNS, assign_segments, cluster_profile, cluster_risk_rank, flag_segment,
    riskiest_segment,
)
from creditflow.plans.kmeans import KMeans, settle_together


@dataclass
class SegmentScaling:
    """Learned cleaning and scaling of the three log features."""

    medians: dict[str, float]
    stats: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, customers: DataFrame) -> "SegmentScaling":
        medians = fit_cluster_input_medians(customers, LOG_COLUMNS)
        cleaned = clean_cluster_inputs(customers, medians)
        return cls(medians, fit_standard_scaler(cleaned, LOG_COLUMNS))

    def transform(self, customers: DataFrame) -> DataFrame:
        """Adds recency_log_z, frequency_log_z, monetary_log_z; log columns are cleaned."""
        out = clean_cluster_inputs(customers, self.medians)
        for src, dst in zip(LOG_COLUMNS, Z_COLUMNS):
            mean, std = self.stats[src]
            out = out.withColumn(dst, F.lit(0.0) if std == 0.0 else (F.col(src) - F.lit(mean)) / F.lit(std))
        return out


@dataclass
class SegmentModel:
    """Scaling, centroids and the risky segment: everything needed to label new customers."""

    scaling: SegmentScaling
    centroids: list[tuple[int, list[float]]]
    risky: int | None = None
    cost: float | None = None
    profile: list[dict] = field(default_factory=list)

    def assign(self, customers: DataFrame) -> DataFrame:
        return assign_segments(self.scaling.transform(customers), self.centroids)

    def label(self, customers: DataFrame) -> DataFrame:
        return flag_segment(self.assign(customers), self.risky)

    def to_row(self) -> dict:
        return {
            "medians": {k: float(v) for k, v in self.scaling.medians.items()},
            "means": {k: float(v[0]) for k, v in self.scaling.stats.items()},
            "stds": {k: float(v[1]) for k, v in self.scaling.stats.items()},
            "centroid_ids": [c for c, _ in self.centroids],
            "centroids": [list(map(float, v)) for _, v in self.centroids],
            "risky": self.risky,
        }

    @classmethod
    def from_row(cls, r) -> "SegmentModel":
        stats = {k: (r["means"][k], r["stds"][k]) for k in LOG_COLUMNS}
        return cls(SegmentScaling(dict(r["medians"]), stats),
                   list(zip(list(r["centroid_ids"]), [list(v) for v in r["centroids"]])), r["risky"])


def rank_segments(assigned: DataFrame) -> tuple[DataFrame, DataFrame, int | None]:
    """Profile and rank the segments of assigned customers; return the risky id."""
    profile = cluster_profile(assigned)
    ranked = cluster_risk_rank(profile)
    return profile, ranked, riskiest_segment(ranked)


def fixed_segment_model(customers: DataFrame, centroids: list[tuple[int, list[float]]]) -> SegmentModel:
    """Segments from given centroids; the risky one is found from the customers' profile."""
    scaling = SegmentScaling.fit(customers)
    model = SegmentModel(scaling, centroids)
    _, _, model.risky = rank_segments(model.assign(customers))
    return model


def fit_kmeans_segments(customers: DataFrame, k: int = 3, seed: int = 42, n_init: int = 10,
                        max_iter: int = 300, tol: float = 0.0) -> SegmentModel:
    """k-means on the scaled log-RFM: ``n_init`` seeded starts, the lowest cost kept.

    Each start iterates until the centroids stop moving (or ``max_iter``).
    Segments are renumbered by ascending centroid recency_log_z, then
    frequency_log_z, so ids do not depend on the start that won.
    """
    scaling = SegmentScaling.fit(customers)
    points = scaling.transform(customers).select(F.array(*Z_COLUMNS).alias("x")).persist()
    try:
        with ThreadPoolExecutor(max_workers=n_init) as pool:
            starts = list(pool.map(lambda start: KMeans(k, seed + start, max_iter).fit(points), range(n_init)))
        cost, centers = settle_together(points, starts, max_iter, tol)
    finally:
        points.unpersist()
    model = SegmentModel(scaling, list(enumerate(sorted(centers.tolist()))), cost=cost)
    _, _, model.risky = rank_segments(model.assign(customers))
    return model
