"""The scorecard: features -> high-risk probability -> score, grade and decision.

A ``ScoringBundle`` holds what a separate scoring job needs: the snapshot
date, the learned cleaning medians, the ordered feature names and the
scorecard weights.  It is written as a one-row Parquet table, so any job on
the cluster can load it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.numeric import sigmoid
from creditflow.functions.scoring import approval_recommendation, credit_score, risk_grade
from creditflow.operators.cleaning import clean_features, fit_medians
from creditflow.operators.features import FEATURE_COLUMNS, customer_features

INTERCEPT = "intercept"


def read_weights(weights: DataFrame) -> dict[str, float]:
    """term -> weight of the fixed scorecard table (a few rows)."""
    return {r["term"]: float(r["weight"]) for r in weights.select("term", "weight").collect()}


def scorecard_margin(weights: dict[str, float]) -> Column:
    """intercept + sum(weight * column named by the term), terms in name order.

    A fixed order keeps the floating-point sum identical however the weights
    were stored and reloaded.
    """
    m = F.lit(weights.get(INTERCEPT, 0.0))
    for term in sorted(weights):
        if term != INTERCEPT:
            m = m + F.lit(weights[term]) * F.col(term)
    return m


def decision_columns(p: Column) -> list[Column]:
    """credit_score, risk_grade, approval_recommendation of a probability."""
    grade = risk_grade(p)
    return [credit_score(p).alias("credit_score"), grade.alias("risk_grade"),
            approval_recommendation(grade).alias("approval_recommendation")]


def score_features(cleaned: DataFrame, weights: dict[str, float], id_col: str = "CustomerId") -> DataFrame:
    """Score rows whose scorecard inputs are already finite."""
    p = sigmoid(scorecard_margin(weights))
    return cleaned.select(F.col(id_col).alias("customer_id"), p.alias("risk_probability")).select(
        "customer_id", "risk_probability", *decision_columns(F.col("risk_probability")))


@dataclass
class ScoringBundle:
    snapshot: str
    medians: dict[str, float]
    feature_names: list[str]
    weights: dict[str, float]

    @classmethod
    def fit(cls, customers: DataFrame, weights: dict[str, float], snapshot: str) -> "ScoringBundle":
        return cls(snapshot, fit_medians(customers, FEATURE_COLUMNS), list(FEATURE_COLUMNS), weights)

    def score_customers(self, customers: DataFrame) -> DataFrame:
        terms = [t for t in self.weights if t != INTERCEPT]
        cleaned = clean_features(customers.select("CustomerId", *terms), {t: self.medians[t] for t in terms})
        return score_features(cleaned, self.weights)

    def score_transactions(self, tx: DataFrame) -> DataFrame:
        return self.score_customers(customer_features(tx, self.snapshot))

    def save(self, spark: SparkSession, path: str) -> None:
        row = [(self.snapshot, self.medians, self.feature_names, self.weights)]
        schema = ("snapshot string, medians map<string,double>, feature_names array<string>, "
                  "weights map<string,double>")
        spark.createDataFrame(row, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoringBundle":
        r = spark.read.parquet(path).collect()[0]
        return cls(r["snapshot"], dict(r["medians"]), list(r["feature_names"]), dict(r["weights"]))
