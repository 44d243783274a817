"""Streaming jobs run to completion over the current input (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.jobs import SNAPSHOT
from creditflow.jobs.common import weights
from creditflow.jobs.segments import score_customers
from creditflow.session import new_table_dir
from creditflow.streaming.drops_stream import ledger_table, start_drop_ingest
from creditflow.streaming.requests_stream import latest_scores_table, start_latest_scores, start_request_scoring


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every request through the scorer and return the written results.

    The path is a pattern because a stream reads a single file only through one; it fits a folder too.
    """
    root = new_table_dir(spark, "request_scores")
    q = start_request_scoring(spark, f"{data_dir}/score_requests.parquet*", weights(spark, data_dir), SNAPSHOT,
                              f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_ingest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every landed file into a ledger and return the resulting transaction table."""
    root = new_table_dir(spark, "csv_stream")
    q = start_drop_ingest(spark, f"{data_dir}/csv_drops.parquet*", f"{root}/ledger", f"{root}/checkpoint")
    q.awaitTermination()
    return ledger_table(spark, f"{root}/ledger")


def scored_requests_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest accepted score from the request stream, next to the score from all their transactions."""
    root = new_table_dir(spark, "latest_scores")
    start_latest_scores(spark, f"{data_dir}/score_requests.parquet*", weights(spark, data_dir), SNAPSHOT,
                        f"{root}/table", f"{root}/checkpoint").awaitTermination()
    batch = score_customers(spark, data_dir).select(
        "customer_id", F.col("risk_probability").alias("batch_probability"), F.col("credit_score").alias("batch_credit_score"))
    return latest_scores_table(spark, f"{root}/table").read().join(batch, "customer_id", "left")
