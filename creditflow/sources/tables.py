"""Load the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; the Parquet footer carries the schema."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction landing log, one row per delivery."""
    return read_table(spark, data_dir, "transactions")
