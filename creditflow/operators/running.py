"""Distributed running sums over a global order.

An unpartitioned window moves every row into one task.  Instead the rows
are range-partitioned on the order column, summed inside each partition,
and shifted by the totals of all earlier partitions; that offset table has
one row per partition, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.session import workspace_dir


def running_sum_before(df: DataFrame, order_col: str | list[str], value_col: str, out_col: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col``, one column or several, must be unique per row (aggregate ties first).
    """
    order = [order_col] if isinstance(order_col, str) else order_col
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Range bounds are sampled anew in every execution, so the ranges are written down once for both uses.
    workspace_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(F.sum(value_col).alias("_ptotal"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_ptotal").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_poff"),
    )
    return (ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(local), F.lit(0)))
            .join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.col("_poff") + F.col("_local"))
            .drop("_part", "_local", "_poff"))
