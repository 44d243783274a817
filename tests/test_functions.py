"""Timestamp parsing and score banding."""

import datetime as dt

from pyspark.sql import functions as F

from creditflow.functions.scoring import approval_recommendation, credit_score, risk_grade
from creditflow.functions.timestamps import is_weekend, parse_timestamp


def test_parse_timestamp_layouts(spark):
    cases = {
        "2024-11-03T14:05:09Z": dt.datetime(2024, 11, 3, 14, 5, 9),
        "2024-11-03 14:05:09": dt.datetime(2024, 11, 3, 14, 5, 9),
        "2024-11-03T14:05:09+03:00": dt.datetime(2024, 11, 3, 14, 5, 9),
        "2024-11-03T14:05:09.785Z": dt.datetime(2024, 11, 3, 14, 5, 9, 785000),
        "2024-11-03T14:05:09-05:00": dt.datetime(2024, 11, 3, 14, 5, 9),
        "": None, "  ": None, "N/A": None, "31/12/2024 10:00": None, "2024-13-01T00:00:00Z": None,
        "2024-02-30T10:00:00Z": None, "0000-01-01T00:00:00Z": None, " 2024-11-03T14:05:09Z": None,
        "2024-11-03T24:00:00Z": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_timestamp("s").alias("t")).collect()}
    assert got == cases
    assert df.select(parse_timestamp("s").alias("t")).schema["t"].dataType.typeName() == "timestamp_ntz"


def test_weekend(spark):
    df = spark.createDataFrame([("2023-12-30T23:00:00Z",), ("2024-01-01T00:00:00Z",), ("2023-12-31T00:00:00Z",)],
                               "s string")
    assert [r[0] for r in df.select(is_weekend(parse_timestamp("s"))).collect()] == [1, 0, 1]


def test_score_bands(spark):
    ps = [0.0, 0.002, 0.2, 0.4, 0.6, 0.8, 1.0, None]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    g = risk_grade("p")
    rows = df.select(credit_score("p").alias("s"), g.alias("g"), approval_recommendation(g).alias("d")).collect()
    assert [r["s"] for r in rows] == [850, 848, 740, 630, 520, 410, 300, None]
    assert [r["g"] for r in rows] == ["A", "A", "B", "C", "D", "E", "E", None]
    assert [r["d"] for r in rows] == ["Approve", "Approve", "Approve", "Review", "Review", "Decline", "Decline",
                                      None]


def test_no_python_evaluation_in_band_plan(spark):
    df = spark.range(5).select((F.col("id") / 5.0).alias("p")).select(credit_score("p"), risk_grade("p"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
