"""Shared inputs of the jobs: current transactions and the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.jobs import SNAPSHOT
from creditflow.operators.dedup import deal_by_id, latest_transactions
from creditflow.operators.features import customer_features, rfm_features
from creditflow.session import new_table_dir, workspace_dir
from creditflow.sources.tables import read_table, read_transactions


def current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing log reduced to the current version of each transaction (lazy)."""
    return latest_transactions(read_transactions(spark, data_dir))


def whole_current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows, for jobs that need all columns and so have much to sort."""
    return latest_transactions(deal_by_id(read_transactions(spark, data_dir)))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint into the shared workspace: cuts lineage, survives lost executors."""
    workspace_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def customer_table(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """The per-customer feature table, materialized for the several passes that follow."""
    return materialize(customer_features(current_transactions(spark, data_dir), snapshot))


def rfm_table(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT) -> DataFrame:
    return materialize(rfm_features(current_transactions(spark, data_dir), snapshot))


def write_table(df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
    """Write to a fresh folder under the workspace and return the table read back."""
    path = new_table_dir(df.sparkSession, name)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def centroids(spark: SparkSession, data_dir: str):
    from creditflow.operators.segments import read_centroids

    return read_centroids(read_table(spark, data_dir, "risk_centroids"))


def weights(spark: SparkSession, data_dir: str) -> dict[str, float]:
    from creditflow.plans.scorecard import read_weights

    return read_weights(read_table(spark, data_dir, "score_weights"))
