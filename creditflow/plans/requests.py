"""Score raw scoring requests, each on its own transaction list.

A request carries the customer's whole history, so its features come from
array functions over the parsed list: validation, frequency, latest time
and the scorecard are one projection per request row, with no shuffle and
no state.  That is what lets the same code run in batch and in a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.numeric import cents, log1p_keep, sigmoid
from creditflow.functions.timestamps import parse_timestamp
from creditflow.operators.features import RFM_COLUMNS, rfm_from_aggregates, snapshot_literal, summary_columns
from creditflow.plans.scorecard import decision_columns, scorecard_margin
from creditflow.sources.requests import item_fields, parse_body, request_customer, request_items

RESULT_COLUMNS = ["request_id", "customer_id", "risk_probability", "credit_score", "risk_grade",
                  "approval_recommendation", "error"]

_SUM = "decimal(28,2)"


def checked_requests(requests: DataFrame, strict: bool = False, kept: Sequence[str] = ()) -> DataFrame:
    """(request_id, columns kept, customer_id, _items, error): the parsed requests, each with its first error or NULL."""
    v = F.col("_v")
    parsed = requests.select("request_id", *kept, parse_body("body").alias("_v")).select(
        "request_id", *kept, request_customer(v).alias("customer_id"), request_items(v).alias("_items"))

    def bad_item(e):
        f = item_fields(e)
        bad = (f["TransactionId"].isNull() | f["Amount"].isNull()
               | parse_timestamp(f["TransactionStartTime"]).isNull())
        if strict:
            bad = bad | (f["Amount"] <= 0)
        return bad

    items = F.col("_items")
    error = (F.when(F.col("customer_id").isNull() | items.isNull(), "bad_request")
             .when(F.size(items) == 0, "empty")
             .when(F.exists(items, bad_item), "bad_transaction"))
    return parsed.withColumn("error", error)


def request_features(requests: DataFrame, snapshot: str) -> DataFrame:
    """All customer features of each request's own list, with request_id, customer_id, error and the usual ProductCategory.

    The aggregates of a customer table come from array functions here, so that a stream
    needs no grouping.
    """
    checked = checked_requests(requests).withColumn("_rows", F.transform("_items", lambda e: F.struct(
        cents(item_fields(e)["Amount"]).alias("amount"), item_fields(e)["FraudResult"].alias("fraud"),
        parse_timestamp(item_fields(e)["TransactionStartTime"]).alias("time"))))
    amounts = F.filter(F.col("_rows.amount"), lambda a: a.isNotNull())
    total = F.aggregate(amounts, F.lit(0).cast(_SUM), lambda s, a: (s + a).cast(_SUM))
    aggregates = checked.select(
        "request_id", "customer_id", "error", F.size("_rows").alias("_n"), total.alias("_amt_sum"),
        F.size(amounts).alias("_amt_n"), _sample_deviation(amounts).alias("_amt_std"),
        F.aggregate("_rows.fraud", F.lit(0).cast("long"), lambda s, f: s + f).alias("_fraud_sum"),
        F.size("_rows").alias("_fraud_n"), F.array_max("_rows.time").alias("_last_t"),
        most_frequent(F.transform("_items", lambda e: item_fields(e)["ProductCategory"])).alias("ProductCategory"))
    return rfm_from_aggregates(aggregates, snapshot).select(
        "request_id", "customer_id", "error", *summary_columns(), *RFM_COLUMNS, "ProductCategory")


def most_frequent(values: Column) -> Column:
    """The most frequent text of an array, the first in code-point order on a tie; NULL if it has none."""
    text = F.lit(None).cast("string")
    zero = F.struct(text.alias("value"), F.lit(0).alias("run"), text.alias("best"), F.lit(0).alias("most"))

    def add(s: Column, value: Column) -> Column:
        run = F.when(value == s["value"], s["run"] + 1).otherwise(1)
        return F.struct(value.alias("value"), run.alias("run"), F.when(run > s["most"], value).otherwise(s["best"]).alias("best"),
                        F.greatest(run, s["most"]).alias("most"))

    return F.aggregate(F.array_sort(F.filter(values, lambda v: v.isNotNull())), zero, add, lambda s: s["best"])


def _sample_deviation(values: Column) -> Column:
    """Sample standard deviation of an array in one pass, from a running mean and squared distance; NULL below 2 values."""
    zero = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))

    def add(s: Column, value: Column) -> Column:
        x, n = value.cast("double"), s["n"] + 1.0
        mean = s["mean"] + (x - s["mean"]) / n
        return F.struct(n.alias("n"), mean.alias("mean"), (s["squares"] + (x - s["mean"]) * (x - mean)).alias("squares"))

    return F.aggregate(values, zero, add, lambda s: F.when(s["n"] > 1, F.sqrt(s["squares"] / (s["n"] - 1.0))))


def score_requests(requests: DataFrame, weights: dict[str, float], snapshot: str,
                   recency_median: float = 0.0, strict: bool = False, kept: Sequence[str] = ()) -> DataFrame:
    """One result row per request row: the score, or the first error.

    Errors: 'bad_request' (NULL or invalid body, no string customer_id or no
    list), 'empty' (empty list), 'bad_transaction' (an element without a
    TransactionId or a numeric Amount, or with an invalid time; in strict
    mode also a non-positive amount).  Features: Frequency = elements,
    Recency = whole days from the latest time to the snapshot, floored at 0.
    ``kept`` names columns of the request that the result keeps.
    """
    checked = checked_requests(requests, strict, kept)
    items = F.col("_items")
    last_t = F.array_max(F.transform(items, lambda e: parse_timestamp(item_fields(e)["TransactionStartTime"])))
    recency = F.greatest(F.lit(0).cast("long"), F.timestamp_diff("DAY", last_t, snapshot_literal(snapshot)))
    feats = checked.withColumn(
        "Frequency_log", log1p_keep(F.size(items).cast("double"))).withColumn(
        "Recency_log", log1p_keep(recency.cast("double")))
    rec = F.col("Recency_log")
    feats = feats.withColumn("Recency_log", F.when(rec.isNull() | F.isnan(rec) | (F.abs(rec) == float("inf")),
                                                   F.lit(recency_median)).otherwise(rec))
    ok = F.col("error").isNull()
    p = F.when(ok, sigmoid(scorecard_margin(weights)))
    return feats.select("request_id", "customer_id", *kept, p.alias("risk_probability"), "error").select(
        "request_id", "customer_id", *kept, "risk_probability", *decision_columns(F.col("risk_probability")), "error")
