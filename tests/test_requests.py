"""Scoring requests: flattening, rejection reasons and per-request scores."""

import json

import pytest

from creditflow.operators.features import rfm_features
from creditflow.plans.requests import request_features, score_requests

WEIGHTS = {"intercept": 2.0, "Recency_log": 0.6, "Frequency_log": -2.4}
SNAPSHOT = "2025-07-01 00:00:00"


def tx(i, **kw):
    base = {"TransactionId": f"T{i}", "CustomerId": "C1", "Amount": 100, "TransactionStartTime": "2025-06-29T10:00:00Z"}
    base.update(kw)
    return base


# Made-up request bodies for the test, one per case.
BODIES = {
    "valid": json.dumps({"customer_id": "C1", "transactions": [tx(1), tx(2, FraudResult=1)]}),
    "other_inner_id": json.dumps({"customer_id": "C2", "transactions": [tx(3, CustomerId="ZZ")]}),
    "no_fraud": json.dumps({"customer_id": "C3", "transactions": [tx(4, FraudResult=None)]}),
    "negative": json.dumps({"customer_id": "C4", "transactions": [tx(5, Amount=-3.5)]}),
    "bad_time": json.dumps({"customer_id": "C5", "transactions": [tx(6, TransactionStartTime="31/12/2024 10:00")]}),
    "text_amount": json.dumps({"customer_id": "C5", "transactions": [tx(7, Amount="12")]}),
    "empty": json.dumps({"customer_id": "C6", "transactions": []}),
    "broken": '{"customer_id": "C7", "transactions": [',
    "numeric_id": json.dumps({"customer_id": 7, "transactions": [tx(8)]}),
    "other_shape": json.dumps({"customer": "C8", "items": [tx(9)]}),
    "null_body": None,
    "same_customer": json.dumps({"customer_id": "C1", "transactions": [tx(10, TransactionStartTime="2025-01-01 00:00:00")]}),
}


@pytest.fixture()
def requests(spark):
    rows = [(k, None, v) for k, v in BODIES.items()] + [("valid", None, BODIES["valid"])]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, body string")


def test_request_plan_has_no_shuffle_or_python(requests):
    plan = score_requests(requests, WEIGHTS, SNAPSHOT)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_one_absurd_amount_stops_nothing(spark):
    # Made-up requests and transactions; no payment is as large as 1e17 or 1e300.
    bodies = {"good": [tx(1), tx(2, Amount=50)], "huge": [tx(3, Amount=1e300), tx(4, Amount=50)], "two": "{}, {}"}
    rows = [(k, v if isinstance(v, str) else json.dumps({"customer_id": k, "transactions": v})) for k, v in bodies.items()]
    requests = spark.createDataFrame(rows, "request_id string, body string")
    found = {r["request_id"]: r for r in request_features(requests, SNAPSHOT).collect()}
    assert found["good"]["Monetary"] == 150.0 and found["two"]["error"] == "bad_request"
    assert (found["huge"]["Monetary"], found["huge"]["Frequency"], found["huge"]["AvgAmount"]) == (50.0, 2, 50.0)
    log = spark.createDataFrame([("a", 1.5, 0, "2025-01-01 00:00:00"), ("a", 1e17, 0, "2025-01-01 00:00:00"), ("b", 2.0, 0, None)],
                                "CustomerId string, Amount double, FraudResult int, TransactionStartTime string")
    assert {r["CustomerId"]: (r["Monetary"], r["Frequency"]) for r in rfm_features(log).collect()} == {"a": (1.5, 2), "b": (2.0, 1)}
