"""Weight-of-evidence jobs on the text features of current transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.jobs.common import current_transactions, materialize
from creditflow.operators import woe as W
from creditflow.session import new_table_dir
from creditflow.sources.requests import dedup_requests, flatten_requests as flatten
from creditflow.sources.tables import read_table

WOE_FEATURES = ["ProductCategory", "ProviderId", "ChannelId", "ProductId"]
TARGET = "FraudResult"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_transactions(spark, data_dir).where(F.col(TARGET).isNotNull())


def _fitted(spark: SparkSession, data_dir: str) -> W.WoeModel:
    """Fit the mapping and keep it as a table in the workspace for later encoding."""
    model = W.WoeModel.fit(_labelled(spark, data_dir), WOE_FEATURES, TARGET)
    path = new_table_dir(spark, "woe_model")
    model.save(path)
    return W.WoeModel(spark.read.parquet(f"{path}/mapping"), WOE_FEATURES)


def woe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted(spark, data_dir).mapping


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.information_value(_fitted(spark, data_dir).mapping)


def iv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.iv_summary(W.information_value(_fitted(spark, data_dir).mapping))


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the labelled rows, save the mapping, and encode the same rows; encoded columns last."""
    model = _fitted(spark, data_dir)
    rows = _labelled(spark, data_dir).select("TransactionId", F.col(TARGET).cast("int").alias(TARGET), *WOE_FEATURES)
    return model.transform(rows).select("TransactionId", TARGET, *[f"{c}_woe" for c in WOE_FEATURES])


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ProductCategory of request transactions with the mapping fitted on history."""
    model = _fitted(spark, data_dir)
    mapping = model.mapping.where(F.col("feature") == "ProductCategory")
    items = flatten(dedup_requests(read_table(spark, data_dir, "score_requests")))
    items = materialize(items.select("request_id", "position", "ProductCategory"))
    enc = W.woe_transform(items, mapping, ["ProductCategory"], drop_original=False)
    return enc.select("request_id", "position", "ProductCategory", "ProductCategory_woe")
