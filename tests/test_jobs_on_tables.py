"""Jobs over the sample tables in TEST_DATA_DIR/sf0.001: shapes and laws."""

import os

import pytest
from pyspark.sql import functions as F

from creditflow.jobs import customers, profiling, segments, woe


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_latest_has_one_row_per_id(spark, sf):
    df = customers.latest_transactions(spark, sf)
    raw = spark.read.parquet(f"{sf}/transactions.parquet")
    assert df.count() == raw.select("TransactionId").distinct().count()


def test_customer_table_laws(spark, sf):
    df = customers.build_customer_features(spark, sf)
    assert df.where(F.col("TransactionCount") != F.col("Frequency")).count() == 0
    assert df.where(F.col("Frequency_log") <= 0).count() == 0
    assert df.select("CustomerId").distinct().count() == df.count()


def test_clean_features_are_finite(spark, sf):
    df = customers.feature_matrix(spark, sf)
    bad = df.where(F.exists("features", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    assert bad.count() == 0


def test_scores_and_segments(spark, sf):
    scores = segments.validate_scores(spark, sf)
    assert scores.where(~F.col("valid")).count() == 0
    flags = segments.high_risk_flag(spark, sf)
    assert flags.where("is_high_risk = 1").select("cluster_id").distinct().count() == 1
    bal = {r["split"]: r for r in segments.split_balance(spark, sf).collect()}
    assert set(bal) == {"train", "test"}


def test_profile_laws(spark, sf):
    pct = profiling.class_distribution(spark, sf).agg(F.sum("pct")).collect()[0][0]
    assert pct == pytest.approx(100.0)
    corr = {(r["row_var"], r["col_var"]): r["corr"] for r in profiling.correlation_matrix(spark, sf).collect()}
    assert corr[("Amount", "FraudResult")] == corr[("FraudResult", "Amount")]
    assert profiling.clipped_histogram(spark, sf).count() == 50


def test_woe_encode_equal_values_equal_weights(spark, sf):
    enc = woe.woe_encode(spark, sf)
    raw = customers.impute_constant(spark, sf)
    joined = enc.join(raw, "TransactionId")
    assert joined.groupBy("ProductCategory").agg(F.countDistinct("ProductCategory_woe").alias("k")).where(
        "k > 1").count() == 0
