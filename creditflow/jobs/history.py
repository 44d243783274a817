"""Customers as they were known at earlier dates: score history, segment changes and a label backtest.

What was known at a date is what had landed by then, in the version that was current then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.functions.numeric import is_finite, sigmoid
from creditflow.functions.timestamps import parse_timestamp
from creditflow.jobs.common import centroids, current_transactions, materialize, weights
from creditflow.operators.dedup import latest_transactions
from creditflow.operators.features import customer_aggregates, rfm_features, rfm_from_aggregates, snapshot_literal
from creditflow.plans.scorecard import INTERCEPT, decision_columns, scorecard_margin
from creditflow.plans.segmentation import fixed_segment_model
from creditflow.sources.tables import read_transactions

BEFORE, AFTER = "2025-01-01 00:00:00", "2025-07-01 00:00:00"
MONTHS = [f"{2024 + m // 12}-{m % 12 + 1:02d}-01 00:00:00" for m in range(7, 20)]


def _landed_by(snapshot: str):
    """The snapshot as a point in time; landing times are instants, and snapshots are UTC."""
    return F.lit(f"{snapshot}+00:00").cast("timestamp")


def _segments_at(spark: SparkSession, data_dir: str, snapshot: str) -> DataFrame:
    """Fixed segment and label of each customer known at the snapshot."""
    landed = read_transactions(spark, data_dir).where(F.col("received_at") < _landed_by(snapshot))
    customers = materialize(rfm_features(latest_transactions(landed), snapshot))
    model = fixed_segment_model(customers, centroids(spark, data_dir))
    return model.label(customers).select("CustomerId", "cluster_id", "is_high_risk")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose fixed segment differs between two snapshots, to watch drift in the proxy label."""
    sides = [_segments_at(spark, data_dir, snapshot).select(
        "CustomerId", F.col("cluster_id").alias(f"segment_{side}"), F.col("is_high_risk").alias(f"high_risk_{side}"))
        for side, snapshot in (("before", BEFORE), ("after", AFTER))]
    return sides[0].join(sides[1], "CustomerId").where("segment_before <> segment_after").select(
        "CustomerId", "segment_before", "segment_after", "high_risk_before", "high_risk_after")


def proxy_label_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each segment's customers with a transaction after the snapshot: do flagged ones stay away?"""
    later = current_transactions(spark, data_dir).where(
        parse_timestamp(F.col("TransactionStartTime")) >= snapshot_literal(BEFORE))
    returned = later.select("CustomerId").distinct().withColumn("_back", F.lit(1))
    counts = _segments_at(spark, data_dir, BEFORE).join(returned, "CustomerId", "left").groupBy("cluster_id").agg(
        F.max("is_high_risk").alias("is_high_risk"), F.count(F.lit(1)).alias("customers"), F.count("_back").alias("returned"))
    return counts.withColumn("return_rate", F.col("returned") / F.col("customers"))


def versions_at(tx: DataFrame, snapshots: list[str]) -> DataFrame:
    """The log once for each snapshot (column ``snapshot``), with the versions that were current then.

    A version is current from its landing until the next one's, so one ordering of each
    transaction's versions serves all snapshots.
    """
    following = F.lead("received_at").over(Window.partitionBy("TransactionId").orderBy("received_at"))
    dates = F.array(*[F.struct(_landed_by(s).alias("instant"), snapshot_literal(s).alias("snapshot")) for s in snapshots])
    current = F.filter(dates, lambda s: (F.col("received_at") < s["instant"])
                       & (F.col("_next").isNull() | (F.col("_next") >= s["instant"])))
    return (tx.withColumn("_next", following).withColumn("_date", F.explode(current))
            .withColumn("snapshot", F.col("_date.snapshot")).drop("_next", "_date"))


def medians_by_snapshot(customers: DataFrame, columns: list[str]) -> DataFrame:
    """(snapshot, medians): exact medians of the finite values, as a map from column to value.

    Values are counted before they are ranked.  Meant for columns with few
    distinct values, such as logs of days and of transaction counts.
    """
    values = customers.unpivot("snapshot", columns, "term", "value").where(is_finite(F.col("value")))
    counts = values.groupBy("snapshot", "term", "value").agg(F.count(F.lit(1)).alias("n"))
    column = Window.partitionBy("snapshot", "term")
    ranked = counts.withColumn("total", F.sum("n").over(column)).withColumn("upto", F.sum("n").over(column.orderBy("value")))
    lower, upper = (F.min(F.when(F.col("upto") > F.floor(middle), F.col("value")))
                    for middle in ((F.col("total") - 1) / 2, F.col("total") / 2))
    medians = ranked.groupBy("snapshot", "term").agg(((lower + upper) / 2).alias("median"))
    return medians.groupBy("snapshot").agg(F.map_from_entries(F.collect_list(F.struct("term", "median"))).alias("medians"))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard results of every customer at each month's start, with the change since the month before."""
    card = weights(spark, data_dir)
    terms = [t for t in card if t != INTERCEPT]
    versions = versions_at(read_transactions(spark, data_dir), MONTHS)
    features = rfm_from_aggregates(customer_aggregates(versions, also_by=["snapshot"]), F.col("snapshot"))
    customers = materialize(features.select("snapshot", "CustomerId", *[F.col(t).cast("double").alias(t) for t in terms]))
    # One row for each month.
    known = customers.join(F.broadcast(medians_by_snapshot(customers, terms)), "snapshot", "left")
    cleaned = known.select("snapshot", "CustomerId", *[
        F.when(is_finite(F.col(t)), F.col(t)).otherwise(F.coalesce(F.col("medians")[t], F.lit(0.0))).alias(t) for t in terms])
    scores = cleaned.select(F.to_date("snapshot").alias("snapshot"), F.col("CustomerId").alias("customer_id"),
                            sigmoid(scorecard_margin(card)).alias("risk_probability"))
    scores = scores.select("*", *decision_columns(F.col("risk_probability")))
    previous = F.lag(F.struct("snapshot", "credit_score")).over(Window.partitionBy("customer_id").orderBy("snapshot"))
    return scores.withColumn("_last", previous).withColumn("score_change", F.when(
        F.col("_last.snapshot") == F.add_months("snapshot", -1), F.col("credit_score") - F.col("_last.credit_score"))).drop("_last")
