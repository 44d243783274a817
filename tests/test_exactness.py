"""Exact results at sizes and in cases where a shortcut would show."""

import random

from pyspark.sql import functions as F

from creditflow.functions.timestamps import parse_timestamp
from creditflow.operators.features import customer_summary
from creditflow.operators.quantiles import exact_quantiles
from creditflow.sources.csv_drops import split_fields


def test_quantiles_with_one_common_value(spark):
    values = [5.0] * 990 + [float(i) for i in range(10)]
    random.Random(1).shuffle(values)
    found = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), ["x"], [0.0, 0.003, 0.5, 1.0], accuracy=20)["x"]
    ordered = sorted(values)
    assert found[0] == 0.0 and found[2] == 5.0 and found[3] == 9.0
    assert abs(found[1] - (ordered[2] + 0.997 * (ordered[3] - ordered[2]))) < 1e-9


def test_mean_is_rounded_from_whole_cents(spark):
    amounts = [("C1", "0.01"), ("C1", "0.02"), ("C2", "1.00"), ("C2", "1.01")]
    tx = spark.createDataFrame(amounts, "CustomerId string, a string").select(
        "CustomerId", F.col("a").cast("double").alias("Amount"), F.lit(0).alias("FraudResult"),
        F.lit("2025-01-01T00:00:00Z").alias("TransactionStartTime"))
    means = {r.CustomerId: r.AvgAmount for r in customer_summary(tx).collect()}
    assert means == {"C1": round(0.015 * 100) / 100, "C2": 1.0}


def test_long_and_empty_quoted_fields(spark):
    line = spark.createDataFrame([('a,"' + 'x""' * 300_000 + '","",,b',)], "line string")
    fields = line.select(split_fields(F.col("line"))).first()[0]
    assert fields[0] == "a" and len(fields[1]) == 600_000 and fields[2:] == [None, None, "b"]
