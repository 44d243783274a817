"""Row checks that list every violation instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.timestamps import parse_timestamp


def _errors(checks: list[tuple[Column, str]]) -> Column:
    """array of the codes whose check is true, in order; empty when none."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))


def validate_transactions(df: DataFrame, strict: bool = False) -> DataFrame:
    """Check transaction rows against the schema; apply defaults; list violations.

    Codes, in order: missing_transaction_id, missing_customer_id,
    missing_amount (NULL or NaN), bad_time (not a valid wall-clock time) and,
    in strict mode, non_positive_amount.  A NULL FraudResult defaults to 0.
    """
    amount = F.col("Amount").cast("double")
    event_time = parse_timestamp(F.col("TransactionStartTime"))
    checks = [
        (F.col("TransactionId").isNull(), "missing_transaction_id"),
        (F.col("CustomerId").isNull(), "missing_customer_id"),
        (amount.isNull() | F.isnan(amount), "missing_amount"),
        (event_time.isNull(), "bad_time"),
    ]
    if strict:
        checks.append((amount <= 0, "non_positive_amount"))
    return df.select(
        "TransactionId", "CustomerId", amount.alias("Amount"), event_time.alias("event_time"),
        "ProductCategory", F.coalesce(F.col("FraudResult").cast("int"), F.lit(0)).alias("FraudResult"),
        "received_at", _errors(checks).alias("errors"),
    ).withColumn("valid", F.size("errors") == 0)


def validate_scores(df: DataFrame, prob_col: str = "risk_probability", score_col: str = "credit_score") -> DataFrame:
    """Probability in [0, 1] and score in [300, 850]; codes listed per row."""
    p, s = F.col(prob_col), F.col(score_col)
    checks = [
        (p.isNull() | F.isnan(p) | (p < 0) | (p > 1), "probability_out_of_range"),
        (s.isNull() | (s < 300) | (s > 850), "score_out_of_range"),
    ]
    return df.withColumn("errors", _errors(checks)).withColumn("valid", F.size("errors") == 0)
