"""Per-customer recency, frequency and monetary features.

All per-customer statistics come out of ONE ``groupBy().agg()`` so a
feature table costs one shuffle; Spark's partial aggregation combines rows
map-side, so a customer holding a large share of all transactions is reduced
in every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.numeric import cents, log1p_keep, round2_half_even
from creditflow.functions.timestamps import parse_timestamp

DEFAULT_SNAPSHOT = "2024-01-01 00:00:00"

RFM_COLUMNS = [
    "Recency", "Frequency", "Monetary", "AvgAmount", "StdAmount",
    "Monetary_log", "Frequency_log", "Recency_log", "AvgTransactionValue",
]
SUMMARY_COLUMNS = ["TransactionCount", "TotalAmount", "AvgAmountRounded", "StdAmountRounded", "FraudRate"]
# Feature order of the customer table, and of model input vectors.
FEATURE_COLUMNS = SUMMARY_COLUMNS + RFM_COLUMNS


def snapshot_literal(snapshot: str | _dt.datetime | Column) -> Column:
    """A ``timestamp_ntz`` literal for the snapshot date; a column of dates stays as it is."""
    if isinstance(snapshot, Column):
        return snapshot
    if isinstance(snapshot, _dt.datetime):
        snapshot = snapshot.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(snapshot).cast("timestamp_ntz")


def customer_aggregates(tx: DataFrame, customer_col: str = "CustomerId", also_by: Sequence[str] = ()) -> DataFrame:
    """The raw aggregates every feature is derived from, per customer (and per value of ``also_by``).

    Rows with a NULL customer form no group; ids compare exactly.  NaN amounts
    and those of 1e16 or more count as missing; amounts are summed as exact cents.
    """
    amount = cents(F.col("Amount").cast("double"))
    return (
        tx.where(F.col(customer_col).isNotNull())
        .select(
            *also_by,
            F.col(customer_col).alias("CustomerId"),
            amount.alias("_amt"),
            F.col("FraudResult").cast("int").alias("_fraud"),
            parse_timestamp(F.col("TransactionStartTime").cast("string")).alias("_t"),
        )
        .groupBy(*also_by, "CustomerId")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("_amt").alias("_amt_sum"),
            F.count("_amt").alias("_amt_n"),
            F.stddev_samp(F.col("_amt").cast("double")).alias("_amt_std"),
            F.sum("_fraud").alias("_fraud_sum"),
            F.count("_fraud").alias("_fraud_n"),
            F.max("_t").alias("_last_t"),
        )
    )


def _mean(total: Column, count: Column) -> Column:
    # The sum is a whole number, so a double division gives the double nearest the true mean.
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def _mean_amount(total: Column, count: Column) -> Column:
    # Whole cents are exact in a double, so the one division gives the double nearest the true mean.
    return F.when(count > 0, (total * 100).cast("bigint").cast("double") / (count * 100).cast("double"))


def rfm_from_aggregates(agg: DataFrame, snapshot: str | _dt.datetime | Column = DEFAULT_SNAPSHOT) -> DataFrame:
    """Project the aggregates to the nine RFM features (keeps the raw aggregates)."""
    recency = F.greatest(F.lit(0).cast("long"), F.timestamp_diff("DAY", F.col("_last_t"), snapshot_literal(snapshot)))
    monetary = F.coalesce(F.col("_amt_sum").cast("double"), F.lit(0.0))
    return (
        agg.withColumn("Recency", F.when(F.col("_last_t").isNotNull(), recency).cast("long"))
        .withColumn("Frequency", F.col("_n").cast("long"))
        .withColumn("Monetary", monetary)
        .withColumn("AvgAmount", _mean_amount(F.col("_amt_sum"), F.col("_amt_n")))
        .withColumn("StdAmount", F.coalesce(F.col("_amt_std"), F.lit(0.0)))
        .withColumn("Monetary_log", log1p_keep("Monetary"))
        .withColumn("Frequency_log", log1p_keep(F.col("Frequency").cast("double")))
        .withColumn("Recency_log", log1p_keep(F.col("Recency").cast("double")))
        .withColumn("AvgTransactionValue", F.try_divide(F.col("Monetary"), F.col("Frequency").cast("double")))
    )


def rfm_features(tx: DataFrame, snapshot: str | _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Recency, frequency and monetary features with logs, one row per customer."""
    return rfm_from_aggregates(customer_aggregates(tx), snapshot).select("CustomerId", *RFM_COLUMNS)


def summary_columns() -> list[Column]:
    """The five summary features, from the aggregates of a customer."""
    return [
        F.col("_n").cast("long").alias("TransactionCount"),
        round2_half_even(F.coalesce(F.col("_amt_sum").cast("double"), F.lit(0.0))).alias("TotalAmount"),
        round2_half_even(_mean_amount(F.col("_amt_sum"), F.col("_amt_n"))).alias("AvgAmountRounded"),
        round2_half_even(F.coalesce(F.col("_amt_std"), F.lit(0.0))).alias("StdAmountRounded"),
        round2_half_even(_mean(F.col("_fraud_sum"), F.col("_fraud_n"))).alias("FraudRate"),
    ]


def customer_summary(tx: DataFrame) -> DataFrame:
    """Count, total, mean and deviation of amount and fraud rate, rounded to 2 places."""
    cols = summary_columns()
    names = ["TransactionCount", "TotalAmount", "AvgAmount", "StdAmount", "FraudRate"]
    return customer_aggregates(tx).select(
        "CustomerId", *[c.alias(n) for c, n in zip(cols, names)]
    )


def customer_features(tx: DataFrame, snapshot: str | _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """The customer feature table: summary plus RFM, from one aggregate.

    Joining the summary to the RFM table on the customer would plan two
    aggregates and two shuffles of the transactions; both come from the same
    rows and key, so one aggregate serves both.
    """
    rfm = rfm_from_aggregates(customer_aggregates(tx), snapshot)
    return rfm.select("CustomerId", *summary_columns(), *RFM_COLUMNS)


def attach_label(features: DataFrame, labels: DataFrame, key: str = "CustomerId",
                 label_col: str = "is_high_risk") -> DataFrame:
    """Left-join a label table onto a feature table; unlabelled rows get NULL."""
    return features.join(labels.select(key, F.col(label_col).cast("int").alias(label_col)), key, "left")


def drop_unlabeled(df: DataFrame, label_col: str = "is_high_risk") -> DataFrame:
    """Keep labelled rows only, with the label as an integer."""
    return df.where(F.col(label_col).isNotNull()).withColumn(label_col, F.col(label_col).cast("int"))
