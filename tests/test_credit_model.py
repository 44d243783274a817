"""Scoring with a saved model; customers and requests are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from creditflow.operators.cleaning import clean_features, fit_medians
from creditflow.operators.encoding import assemble_features
from creditflow.operators.features import FEATURE_COLUMNS, customer_features
from creditflow.plans.requests import request_features

SNAPSHOT = "2024-06-01 00:00:00"


def _items(customer: int) -> list[dict]:
    return [{"TransactionId": f"t{customer}-{i}", "Amount": 10.25 * customer - 30 * i, "FraudResult": i % 2,
             "TransactionStartTime": f"2024-0{1 + customer % 5}-1{i % 10}T08:00:00Z"} for i in range(1 + customer % 4)]


@pytest.fixture(scope="module")
def customers(spark):
    rows = [(f"c{c}", t["TransactionId"], t["Amount"], t["FraudResult"], t["TransactionStartTime"]) for c in range(40) for t in _items(c)]
    tx = spark.createDataFrame(rows, "CustomerId string, TransactionId string, Amount double, FraudResult int, TransactionStartTime string")
    return customer_features(tx, SNAPSHOT).cache()


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(f"r{c}", json.dumps({"customer_id": f"c{c}", "transactions": _items(c)})) for c in range(40)]
    rows += [("bad", "{"), ("empty", '{"customer_id": "c1", "transactions": []}'), ("null", None), rows[0]]
    return spark.createDataFrame(rows, "request_id string, body string").select("request_id", F.lit("2024-06-01").cast("timestamp").alias("received_at"), "body")


def test_request_features_equal_customer_features(customers, requests):
    found = {r.customer_id: r for r in request_features(requests, SNAPSHOT).where("error is null").collect()}
    for row in customers.collect():
        for name in FEATURE_COLUMNS:
            value, expected = found[row.CustomerId][name], row[name]
            assert value == expected or value == pytest.approx(expected, rel=1e-9, abs=1e-9), (row.CustomerId, name)
