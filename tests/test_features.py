"""RFM features, rounding and cleaning on a small hand-derived table."""

import math

import pytest
from pyspark.sql import functions as F

from creditflow.functions.numeric import round2_half_even
from creditflow.operators import cleaning, features
from creditflow.operators.dedup import latest_transactions
from creditflow.operators.segments import LOG_COLUMNS

SCHEMA = ("TransactionId string, CustomerId string, Amount double, TransactionStartTime string, "
          "ProductCategory string, FraudResult int")
# Made-up transactions for the test.
ROWS = [
    ("t1", "A", 100.0, "2023-12-01T10:00:00Z", "phone", 0),
    ("t2", "A", 300.0, "2023-12-30T23:00:00Z", "tv", 1),
    ("t3", "B", 50.0, "2024-01-05T08:00:00Z", "phone", 0),
    ("t4", "C", -20.0, "2023-11-01T00:00:00Z", None, 0),
    ("t5", "C", 5.0, "2023-11-02T12:00:00Z", "tv", 0),
    ("t6", "D", -1.0, "2023-12-31T00:00:00Z", "phone", 0),
    ("t7", None, 7.0, "2023-12-31T00:00:00Z", "phone", 0),
]


@pytest.fixture()
def tx(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_rfm_hand_case(tx):
    got = {r["CustomerId"]: r for r in features.rfm_features(tx, "2024-01-01 00:00:00").collect()}
    assert set(got) == {"A", "B", "C", "D"}
    assert [got[c]["Recency"] for c in "ABCD"] == [1, 0, 59, 1]
    assert [got[c]["Frequency"] for c in "ABCD"] == [2, 1, 2, 1]
    assert [got[c]["Monetary"] for c in "ABCD"] == [400.0, 50.0, -15.0, -1.0]
    assert got["A"]["StdAmount"] == pytest.approx(141.421356, abs=1e-6)
    assert got["B"]["StdAmount"] == 0.0
    assert got["C"]["StdAmount"] == pytest.approx(17.677670, abs=1e-6)
    assert got["A"]["Monetary_log"] == pytest.approx(5.993961, abs=1e-6)
    assert got["C"]["Monetary_log"] is None
    assert got["D"]["Monetary_log"] == float("-inf")


def test_cluster_and_feature_cleaning(tx):
    rfm = features.rfm_features(tx, "2024-01-01 00:00:00")
    med = cleaning.fit_cluster_input_medians(rfm, LOG_COLUMNS)
    c3 = {r["CustomerId"]: r["Monetary_log"] for r in cleaning.clean_cluster_inputs(rfm, med).collect()}
    assert c3["C"] == pytest.approx(3.931826, abs=1e-6) and c3["D"] == 0.0
    med2 = cleaning.fit_medians(rfm, ["Monetary_log"])
    c2 = {r["CustomerId"]: r["Monetary_log"] for r in cleaning.clean_features(rfm, med2).collect()}
    assert c2["C"] == pytest.approx(4.962894, abs=1e-6) and c2["D"] == pytest.approx(4.962894, abs=1e-6)


def test_customer_features_one_shuffle(tx):
    plan = features.customer_features(tx, "2024-01-01 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rounding_half_even_on_scaled_doubles(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    assert [r[0] for r in df.select(round2_half_even("x")).collect()] == [0.12, 1.01, 0.55]


def test_latest_keeps_newest_version(spark):
    # Made-up landing log: a re-delivery and a corrected version of t1.
    rows = [("t1", 1.0, "2024-01-01 00:00:00"), ("t1", 1.0, "2024-01-01 00:00:00"),
            ("t1", 2.0, "2024-01-03 00:00:00"), ("t2", 5.0, "2024-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "TransactionId string, Amount double, received_at string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    got = {r["TransactionId"]: r["Amount"] for r in latest_transactions(df).collect()}
    assert got == {"t1": 2.0, "t2": 5.0}


def test_nan_amount_is_missing(spark):
    rows = [("t1", "A", float("nan"), "2023-12-01T10:00:00Z", None, None),
            ("t2", "A", 10.0, "2023-12-01T10:00:00Z", None, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    r = features.customer_features(df, "2024-01-01 00:00:00").collect()[0]
    assert r["Monetary"] == 10.0 and r["AvgAmount"] == 10.0 and r["Frequency"] == 2
    assert r["AvgTransactionValue"] == 5.0 and r["FraudRate"] == 1.0
    assert not math.isnan(r["StdAmount"])
