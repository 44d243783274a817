"""Training runs with fewer or further features, on one small grid point a family; the requests are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from creditflow.jobs import training
from creditflow.operators.features import FEATURE_COLUMNS
from creditflow.plans.requests import most_frequent

SMALL = {"LogisticRegression": {"C": 1, "penalty": "l2"},
         "RandomForest": {"n_estimators": 5, "max_depth": 3, "min_samples_split": 2},
         "GradientBoosting": {"n_estimators": 2, "learning_rate": 0.1, "max_depth": 2}}


@pytest.fixture()
def small_grids(monkeypatch):
    monkeypatch.setattr(training.T, "draw_points", lambda family, n, seed: [SMALL[family]])


def test_most_frequent_text(spark):
    cases = [(["b", "a", "b", "a", None], "a"), (["b", "b", "a"], "b"), ([None, None], None), ([], None), (None, None), (["é", "z"], "z")]
    rows = spark.createDataFrame(cases, "v array<string>, expected string").select(most_frequent(F.col("v")), "expected").collect()
    assert all(found == expected for found, expected in rows)
