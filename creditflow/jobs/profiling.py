"""Exploratory profile of the transaction log, every row as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import profiling as P
from creditflow.operators.daily_profile import daily_summaries, profile_periods, summarize_days
from creditflow.session import new_table_dir
from creditflow.sources.tables import read_transactions

NUMERIC = ["Amount", "Value", "PricingStrategy", "FraudResult"]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_overview(read_transactions(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_values(read_transactions(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(read_transactions(spark, data_dir), NUMERIC)


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.amount_stats(read_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.amount_quantiles_approx(read_transactions(spark, data_dir))


def clipped_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.clipped_histogram(read_transactions(spark, data_dir))


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.log_histogram(read_transactions(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_distribution(read_transactions(spark, data_dir)).select(
        F.col("FraudResult").cast("int"), "n", "pct")


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.activity_histogram(read_transactions(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.hourly_counts(read_transactions(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(read_transactions(spark, data_dir), ["Amount", "FraudResult"])


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_categories(read_transactions(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.preview(read_transactions(spark, data_dir), ["received_at", "TransactionId"])


def monthly_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's amounts, then profile the months from the stored summaries alone."""
    table = daily_summaries(spark, new_table_dir(spark, "daily_amounts"))
    table.merge(summarize_days(read_transactions(spark, data_dir)))
    return profile_periods(table.read(), F.trunc("day", "month"), "month")


def eda_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile as one long table: (section, item, metric, value).

    Sections: overview, missing, describe, amount, clipped_histogram,
    log_histogram, fraud_classes, top_categories, activity, hourly and
    correlation; every value is given as text so the sections share a schema.
    """
    # Each profile reads only its own columns; caching whole rows would cost far more memory than that saves.
    tx = read_transactions(spark, data_dir)
    parts = []

    def add(section, df, item_col, metrics):
        for m in metrics:
            parts.append(df.select(F.lit(section).alias("section"), F.col(item_col).cast("string").alias("item"),
                                   F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")))

    add("overview", P.table_overview(tx), "column_name", ["position", "data_type", "row_count", "column_count"])
    add("missing", P.missing_values(tx), "column_name", ["missing"])
    add("describe", P.describe_numeric(tx, NUMERIC), "column_name",
        ["count", "mean", "std", "min", "p25", "p50", "p75", "max"])
    add("amount", P.amount_stats(tx).withColumn("item", F.lit("Amount")), "item", ["mean", "median", "skewness"])
    add("clipped_histogram", P.clipped_histogram(tx), "bin", ["lower", "upper", "n"])
    add("log_histogram", P.log_histogram(tx), "bin", ["lower", "upper", "n"])
    add("fraud_classes", P.class_distribution(tx), "FraudResult", ["n", "pct"])
    add("top_categories", P.top_categories(tx), "rank", ["ProductCategory", "n"])
    add("activity", P.activity_histogram(tx), "bin", ["lower", "upper", "customers"])
    add("hourly", P.hourly_counts(tx), "hour", ["n"])
    corr = P.correlation_matrix(tx, ["Amount", "FraudResult"]).withColumn(
        "item", F.concat_ws(":", "row_var", "col_var"))
    add("correlation", corr, "item", ["corr"])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.collect()
    return spark.createDataFrame(rows, "section string, item string, metric string, value string")
