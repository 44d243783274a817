"""Input and intermediate tables of the text operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.session import new_table_dir, workspace_dir
from creditflow.sources import tables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for operators that run Python on the executors.

    Their workers import this library from the folder it runs from, unless it is installed.
    """
    root, environment = str(Path(__file__).parents[2]), spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])
    return tables.read_table(spark, data_dir, name)


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later passes then see the same rows in the same partitions even when
    executors are lost and their tasks run again.
    """
    workspace_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that Spark knows its size when it plans a join."""
    path = new_table_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_row_key(df: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    """Add a column that tells all rows apart and sorts them like their ids, null ids last; also return its name.

    It is the id itself where ids are unique and not null.  Otherwise the rows are numbered and
    written out, so that each keeps its number however often the table is read.
    """
    key = "key" + "_" * max(map(len, df.columns))  # longer than every other name
    repeated = df.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("rows")).where("id is null or rows > 1")
    if repeated.isEmpty():
        return df.withColumn(key, F.col(id_col)), key
    # Sorting by text as well spreads rows that share an id over the tasks.
    ordered = df.orderBy(F.col(id_col).asc_nulls_last(), F.xxhash64(text_col))
    return written(ordered.withColumn(key, F.monotonically_increasing_id()), "keyed_rows"), key
