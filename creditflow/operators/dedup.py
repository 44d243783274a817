"""Reduce a landing log to the current version of each record."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Whole transactions that one task sorts: some 300 MB.
ROWS_PER_TASK = 1_000_000


def latest_versions(df: DataFrame, key: str | list[str], version_cols: list) -> DataFrame:
    """Keep, per key, the row that sorts first on ``version_cols`` (Columns, usually desc).

    ``row_number() = 1`` over the key lets Spark insert a partial per-key
    top-1 before the shuffle (window group limit), so re-deliveries collapse
    map-side and only one row per key and task crosses the network.  The key
    is a record id, so no single key is large.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*version_cols)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_transactions(tx: DataFrame) -> DataFrame:
    """One row per TransactionId, exactly as stored: the one received last.

    Exact re-deliveries share ``received_at`` and are identical, so the pick is
    well defined; nothing is trimmed, parsed or filled.
    """
    return latest_versions(tx, "TransactionId", [F.col("received_at").desc()])


def deal_by_id(tx: DataFrame) -> DataFrame:
    """Deal whole transactions by id over more tasks the more rows there are.

    Picking the latest versions then sorts a bounded number of rows in each task.
    """
    tasks = max(tx.sparkSession.sparkContext.defaultParallelism, math.ceil(tx.count() / ROWS_PER_TASK))
    return tx.repartition(tasks, "TransactionId")
