"""Jobs over current transactions and the per-customer feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.timestamps import is_weekend as weekend_flag
from creditflow.functions.timestamps import parse_timestamp as parse_ts
from creditflow.functions.timestamps import transaction_hour as hour_of
from creditflow.jobs import SNAPSHOT
from creditflow.jobs.common import current_transactions, customer_table, materialize, rfm_table, whole_current_transactions, write_table
from creditflow.operators import cleaning, encoding, features
from creditflow.operators.segments import LOG_COLUMNS, Z_COLUMNS
from creditflow.operators.validation import validate_transactions as validate_rows
from creditflow.sources.tables import read_transactions

CATEGORICAL = ["ProductCategory", "ProviderId", "ChannelId", "ProductId"]


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated transaction table and return it."""
    return write_table(whole_current_transactions(spark, data_dir), "latest_transactions")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_transactions(spark, data_dir)
    return tx.select("TransactionId", "received_at", "TransactionStartTime",
                     parse_ts(F.col("TransactionStartTime")).alias("event_time"))


def transaction_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = current_transactions(spark, data_dir)
    return tx.select("TransactionId", hour_of(parse_ts(F.col("TransactionStartTime"))).alias("TransactionHour"))


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = current_transactions(spark, data_dir)
    return tx.select("TransactionId", weekend_flag(parse_ts(F.col("TransactionStartTime"))).alias("IsWeekend"))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_rows(read_transactions(spark, data_dir))


def rfm_features(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT) -> DataFrame:
    return features.rfm_features(current_transactions(spark, data_dir), snapshot)


def recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_features(spark, data_dir).select("CustomerId", "Recency")


def frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_features(spark, data_dir).select("CustomerId", "Frequency")


def monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_features(spark, data_dir).select("CustomerId", "Monetary")


def amount_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_features(spark, data_dir).select("CustomerId", "AvgAmount", "StdAmount")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_features(spark, data_dir).select("CustomerId", "Monetary_log", "Frequency_log", "Recency_log")


def avg_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_features(spark, data_dir).select("CustomerId", "AvgTransactionValue")


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_summary(current_transactions(spark, data_dir))


def build_customer_features(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Write the customer feature table that training and scoring read."""
    return write_table(features.customer_features(current_transactions(spark, data_dir), snapshot),
                       "customer_features")


def _as_doubles(df: DataFrame) -> DataFrame:
    return df.select("CustomerId", *[F.col(c).cast("double").alias(c) for c in features.FEATURE_COLUMNS])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = customer_table(spark, data_dir)
    medians = cleaning.fit_medians(cust, features.FEATURE_COLUMNS)
    return _as_doubles(cleaning.impute_median(cust, medians))


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = customer_table(spark, data_dir)
    medians = cleaning.fit_medians(cust, features.FEATURE_COLUMNS)
    return _as_doubles(cleaning.clean_features(cust, medians))


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """clean_features with sketch medians: one pass, bounded memory, for huge customer tables."""
    cust = customer_table(spark, data_dir)
    medians = cleaning.fit_medians(cust, features.FEATURE_COLUMNS, approximate=True)
    return _as_doubles(cleaning.clean_features(cust, medians))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_features(spark, data_dir)
    return encoding.assemble_features(cleaned, features.FEATURE_COLUMNS).select("CustomerId", "features")


def clean_cluster_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = rfm_table(spark, data_dir)
    medians = cleaning.fit_cluster_input_medians(rfm, LOG_COLUMNS)
    return cleaning.clean_cluster_inputs(rfm, medians).select("CustomerId", *LOG_COLUMNS)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = materialize(clean_cluster_inputs(spark, data_dir))
    stats = cleaning.fit_standard_scaler(cleaned, LOG_COLUMNS)
    out = cleaned
    for src, dst in zip(LOG_COLUMNS, Z_COLUMNS):
        mean, std = stats[src]
        out = out.withColumn(dst, F.lit(0.0) if std == 0.0 else (F.col(src) - F.lit(mean)) / F.lit(std))
    return out.select("CustomerId", *Z_COLUMNS)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = current_transactions(spark, data_dir)
    return cleaning.impute_constant(tx.select("TransactionId", *CATEGORICAL), CATEGORICAL)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = materialize(cleaning.impute_constant(
        current_transactions(spark, data_dir).select("TransactionId", "ProductCategory"), ["ProductCategory"]))
    model = encoding.fit_one_hot(tx, ["ProductCategory"])
    return encoding.one_hot(tx, model, ["ProductCategory"]).select("TransactionId", "ProductCategory_vec")


NUMERIC = ["Amount", "Value"]
PREPROCESSED_TEXT = ["ProductCategory", "ProviderId", "ChannelId"]


def preprocessing_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current transactions with the columns that the preprocessing reads."""
    return materialize(current_transactions(spark, data_dir).select("TransactionId", *NUMERIC, *PREPROCESSED_TEXT))


def preprocess_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = preprocessing_input(spark, data_dir)
    return encoding.encode_transactions(encoding.fit_preprocessing(tx, NUMERIC, PREPROCESSED_TEXT), tx)
