"""Customer segments on standardised log-RFM and the proxy high-risk label.

Segmenting needs only k centroids and k profile rows on the driver; the
customer rows stay distributed, and each customer's segment is a projection
(nearest centroid), so labelling adds no shuffle of the customer table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_COLUMNS = ["Recency_log", "Frequency_log", "Monetary_log"]
Z_COLUMNS = ["recency_log_z", "frequency_log_z", "monetary_log_z"]
RAW_COLUMNS = ["Recency", "Frequency", "Monetary"]


def read_centroids(centroids: DataFrame) -> list[tuple[int, list[float]]]:
    """(cluster_id, [recency_z, frequency_z, monetary_z]) per centroid, by id."""
    rows = centroids.select("cluster_id", *Z_COLUMNS).orderBy("cluster_id").collect()
    return [(int(r["cluster_id"]), [float(r[c]) for c in Z_COLUMNS]) for r in rows]


def nearest_centroid(centroids: list[tuple[int, list[float]]], z_cols: list[str] = Z_COLUMNS) -> Column:
    """Struct(d2, cluster_id) of the nearest centroid by squared distance; ties to the lower id."""
    candidates = []
    for cid, center in centroids:
        d2 = None
        for c, m in zip(z_cols, center):
            term = (F.col(c) - F.lit(m)) * (F.col(c) - F.lit(m))
            d2 = term if d2 is None else d2 + term
        candidates.append(F.struct(d2.alias("d2"), F.lit(cid).alias("cluster_id")))
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def assign_segments(df: DataFrame, centroids: list[tuple[int, list[float]]]) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` (Euclidean) to the nearest centroid."""
    near = nearest_centroid(centroids)
    return (df.withColumn("_near", near)
            .withColumn("cluster_id", F.col("_near.cluster_id").cast("int"))
            .withColumn("distance", F.sqrt(F.col("_near.d2")))
            .drop("_near"))


def cluster_profile(df: DataFrame, cluster_col: str = "cluster_id") -> DataFrame:
    """Per segment: customers and the mean raw Recency, Frequency and Monetary."""
    return df.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in RAW_COLUMNS],
    )


def _average_rank(c: str, descending: bool) -> Column:
    order = F.col(c).desc() if descending else F.col(c).asc()
    # rank() is the lowest rank of a tie group; adding (group size - 1) / 2 gives the average rank.
    return (F.rank().over(Window.orderBy(order)).cast("double")
            + (F.count(F.lit(1)).over(Window.partitionBy(c)) - 1) / 2.0)


def cluster_risk_rank(profile: DataFrame) -> DataFrame:
    """RiskScore = avg-rank(Recency desc) + avg-rank(Frequency asc) + avg-rank(Monetary asc).

    The profile has one row per segment (k rows), so the unpartitioned
    ranking windows run over k rows only.
    """
    return profile.select(
        "cluster_id", *RAW_COLUMNS,
        (_average_rank("Recency", True) + _average_rank("Frequency", False)
         + _average_rank("Monetary", False)).alias("RiskScore"),
    )


def riskiest_segment(ranked: DataFrame) -> int | None:
    """The segment with the lowest RiskScore, the lower id on a tie."""
    row = ranked.where(F.col("RiskScore").isNotNull()).orderBy("RiskScore", "cluster_id").limit(1).collect()
    return int(row[0]["cluster_id"]) if row else None


def flag_segment(df: DataFrame, risky: int | None, cluster_col: str = "cluster_id") -> DataFrame:
    """is_high_risk = 1 for members of the risky segment, else 0."""
    flag = F.lit(0) if risky is None else (F.col(cluster_col) == F.lit(risky)).cast("int")
    return df.withColumn("is_high_risk", flag)
