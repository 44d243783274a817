"""Jobs over landed CSV export files."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.timestamps import parse_timestamp
from creditflow.jobs.common import whole_current_transactions, write_table
from creditflow.jobs.customers import NUMERIC, PREPROCESSED_TEXT as CATEGORICAL, preprocessing_input
from creditflow.operators import encoding
from creditflow.plans.ingest import LineLedger
from creditflow.session import new_table_dir
from creditflow.sources.csv_drops import read_transactions_csv as parse_files
from creditflow.sources.csv_types import infer_types, read_with_types
from creditflow.sources.tables import read_table
from creditflow.sources.upsert_table import UpsertTable

MERGED_SCHEMA = ("TransactionId string, AccountId string, CustomerId string, ProviderId string, ProductId string, ProductCategory string, "
                 "ChannelId string, Amount double, Value bigint, event_time timestamp_ntz, PricingStrategy int, FraudResult int, "
                 "origin string, version_at timestamp")


def read_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_files(read_table(spark, data_dir, "csv_drops"))


def ingest_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every file through a fresh ledger; bad lines go to its quarantine."""
    ledger = LineLedger(spark, new_table_dir(spark, "csv_ledger"))
    ledger.ingest(read_table(spark, data_dir, "csv_drops"))
    return ledger.table()


def merge_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed CSV transactions into the table of current transactions, in place."""
    target = whole_current_transactions(spark, data_dir).select(
        "TransactionId", "AccountId", "CustomerId", "ProviderId", "ProductId", "ProductCategory", "ChannelId",
        "Amount", "Value", parse_timestamp(F.col("TransactionStartTime")).alias("event_time"),
        "PricingStrategy", "FraudResult", F.lit("log").alias("origin"), F.col("received_at").alias("version_at"))
    ledger = LineLedger(spark, new_table_dir(spark, "csv_ledger"))
    ledger.ingest(read_table(spark, data_dir, "csv_drops"))
    source = ledger.table().select(
        "TransactionId", "AccountId", "CustomerId", "ProviderId", F.lit(None).cast("string").alias("ProductId"),
        "ProductCategory", "ChannelId", "Amount", "Value", "event_time", "PricingStrategy", "FraudResult",
        F.lit("drop").alias("origin"), F.col("landed_at").alias("version_at"))
    table = UpsertTable(spark, new_table_dir(spark, "transactions"), MERGED_SCHEMA, "TransactionId", ["version_at"])
    table.merge(target)
    table.merge(source)
    return table.read()


def encode_landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessing on the transaction log, save it, and encode the landed transactions with what is loaded again."""
    path = new_table_dir(spark, "preprocessing")
    encoding.fit_preprocessing(preprocessing_input(spark, data_dir), NUMERIC, CATEGORICAL).save(path)
    return encoding.encode_transactions(PipelineModel.load(path), ingest_csv_drops(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a type for each column of the landed files, then write all their lines as one table with these types."""
    files = read_table(spark, data_dir, "csv_drops")
    types = write_table(infer_types(files), "csv_types")
    write_table(read_with_types(files, {r["column_name"]: r["data_type"] for r in types.collect()}), "typed_csv_lines")
    return types
