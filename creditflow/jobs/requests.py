"""Jobs over raw scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.jobs import SNAPSHOT
from creditflow.jobs.common import weights
from creditflow.plans.requests import score_requests
from creditflow.sources.requests import dedup_requests, flatten_requests as flatten
from creditflow.sources.tables import read_table


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(dedup_requests(read_table(spark, data_dir, "score_requests")))


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, flatten and score each request on its own transactions."""
    reqs = dedup_requests(read_table(spark, data_dir, "score_requests"))
    return score_requests(reqs, weights(spark, data_dir), SNAPSHOT)
