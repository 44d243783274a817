"""Preprocessing that is fitted once, saved, and applied to other rows."""

import pytest
from pyspark.ml import PipelineModel

from creditflow.operators.encoding import encode_transactions, fit_preprocessing

SCHEMA = "TransactionId string, Amount double, Value long, Channel string"


def test_saved_preprocessing_learns_nothing_from_new_rows(spark, scratch):
    history = spark.createDataFrame([("1", 1.0, 7, "b"), ("2", 3.0, 7, "a"), ("3", None, 7, "b"), ("4", 8.0, 7, "b"),
                                     ("5", float("nan"), None, "a")], SCHEMA)
    fit_preprocessing(history, ["Amount", "Value"], ["Channel"]).save(f"{scratch}/model")
    model = PipelineModel.load(f"{scratch}/model")
    encoded = {r["TransactionId"]: r["features"] for r in encode_transactions(model, history).collect()}
    # Amounts with their median 3 filled in: 1, 3, 3, 8, 3, of mean 3.6 and deviation sqrt(5.44).
    z = lambda x: (x - 3.6) / 5.44 ** 0.5
    assert encoded == {k: pytest.approx(v) for k, v in {
        "1": [z(1), 0, 0, 1], "2": [z(3), 0, 1, 0], "3": [z(3), 0, 0, 1], "4": [z(8), 0, 0, 1], "5": [z(3), 0, 1, 0]}.items()}
    landed = spark.createDataFrame([("6", 100.0, 1, "new"), ("7", None, None, None), ("8", 8.0, 7, "b")], SCHEMA)
    encoded = {r["TransactionId"]: r["features"] for r in encode_transactions(model, landed).collect()}
    assert encoded == {k: pytest.approx(v) for k, v in {"6": [z(100), 0, 0, 0], "7": [z(3), 0, 0, 0], "8": [z(8), 0, 0, 1]}.items()}
