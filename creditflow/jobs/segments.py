"""Segment, label, split and score customers with the fixed centroids and scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.jobs import SNAPSHOT
from creditflow.jobs.common import centroids, customer_table, materialize, weights, write_table
from creditflow.operators import cleaning, encoding, features, metrics, sampling
from creditflow.operators.binning import monotone_bins
from creditflow.operators.segments import RAW_COLUMNS, cluster_profile as profile_of
from creditflow.operators.segments import cluster_risk_rank as rank_of
from creditflow.operators.validation import validate_scores as validate_score_rows
from creditflow.plans.scorecard import ScoringBundle, score_features
from creditflow.plans.segmentation import fixed_segment_model
from creditflow.session import new_table_dir
from creditflow.sources.tables import read_transactions


def _segmented(spark: SparkSession, data_dir: str):
    """Customer table, fixed-centroid segment model and the per-customer segment and label.

    Everything below derives from one materialized customer table, so the
    transactions are deduplicated and aggregated once per job.
    """
    cust = customer_table(spark, data_dir)
    model = fixed_segment_model(cust, centroids(spark, data_dir))
    flags = materialize(model.label(cust).select("CustomerId", *RAW_COLUMNS, "cluster_id", "is_high_risk"))
    return cust, model, flags


def assign_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, flags = _segmented(spark, data_dir)
    return flags.select("CustomerId", "cluster_id")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, flags = _segmented(spark, data_dir)
    return profile_of(flags).select("cluster_id", "customers", *RAW_COLUMNS)


def cluster_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, flags = _segmented(spark, data_dir)
    return rank_of(profile_of(flags))


def high_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, flags = _segmented(spark, data_dir)
    return flags.select("CustomerId", "cluster_id", "is_high_risk")


def _labelled_customers(spark: SparkSession, data_dir: str, segmented=None) -> DataFrame:
    """Customer features left-joined with the proxy label of the fixed segments."""
    cust, _, flags = segmented or _segmented(spark, data_dir)
    return features.attach_label(cust, flags.select("CustomerId", "is_high_risk"))


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled_customers(spark, data_dir)


def drop_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.drop_unlabeled(_labelled_customers(spark, data_dir))


def _prepared(spark: SparkSession, data_dir: str, segmented=None) -> DataFrame:
    labelled = materialize(features.drop_unlabeled(_labelled_customers(spark, data_dir, segmented)))
    medians = cleaning.fit_medians(labelled, features.FEATURE_COLUMNS)
    cleaned = cleaning.clean_features(labelled, medians)
    return encoding.assemble_features(cleaned, features.FEATURE_COLUMNS)


def prepare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir).select("CustomerId", "features", "is_high_risk")


def feature_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone tells high-risk customers apart: 0.5 means not at all, 1 that it gives the label away.

    Values are rounded first, so that noise from computing them decides no pair.
    """
    rows = _prepared(spark, data_dir)
    values = rows.select("is_high_risk", F.posexplode("features").alias("place", "value"))
    names = F.array(*[F.lit(c) for c in features.FEATURE_COLUMNS])
    aucs = metrics.roc_auc_by(values.withColumn("value", F.round("value", 6)), "place", score="value")
    return aucs.select(names[F.col("place")].alias("feature"), F.col("roc_auc").alias("auc"),
                       F.greatest("roc_auc", 1 - F.col("roc_auc")).alias("separation"))


def bin_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of each feature along which risk only rises or only falls, kept as a table for later encoding.

    Values are rounded first, so that noise from computing them moves no customer to another bin.
    """
    rows = _prepared(spark, data_dir).select(
        "is_high_risk", *[F.round(F.col("features")[i], 6).alias(c) for i, c in enumerate(features.FEATURE_COLUMNS)])
    return write_table(monotone_bins(materialize(rows), features.FEATURE_COLUMNS, "is_high_risk"), "feature_bins")


def _split(spark: SparkSession, data_dir: str, segmented=None) -> DataFrame:
    _, _, flags = segmented or _segmented(spark, data_dir)
    return sampling.stratified_split(flags.select("CustomerId", "is_high_risk"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("CustomerId", "is_high_risk", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_folds(_split(spark, data_dir)).select("CustomerId", "is_high_risk", "fold")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("is_high_risk").cast("double")).alias("positive_rate"))


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows with their split; the split and the features share one segmentation."""
    seg = _segmented(spark, data_dir)
    split = materialize(_split(spark, data_dir, seg).select("CustomerId", "split", "_pos", "_seats"))
    return _prepared(spark, data_dir, seg).join(split, "CustomerId")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard probability and class of each test customer (from its cleaned features)."""
    w = weights(spark, data_dir)
    rows = _test_rows(spark, data_dir).where(F.col("split") == "test")
    pos = {c: i for i, c in enumerate(features.FEATURE_COLUMNS)}
    cols = rows.select("CustomerId", "is_high_risk",
                       *[F.col("features")[pos[t]].alias(t) for t in w if t != "intercept"])
    scored = score_features(cols, w).select(F.col("customer_id").alias("CustomerId"), "risk_probability")
    return (cols.select("CustomerId", "is_high_risk").join(scored, "CustomerId")
            .select("CustomerId", "is_high_risk", F.col("risk_probability").alias("probability"),
                    (F.col("risk_probability") > 0.5).cast("int").alias("prediction")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(predict(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(predict(spark, data_dir))


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the fixed scorecard and write the score table."""
    cust = customer_table(spark, data_dir)
    bundle = ScoringBundle.fit(cust, weights(spark, data_dir), SNAPSHOT)
    return write_table(bundle.score_customers(cust), "customer_scores")


def validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_score_rows(score_customers(spark, data_dir)).select(
        "customer_id", "risk_probability", "credit_score", "errors", "valid")


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = score_customers(spark, data_dir)
    total = scores.count()
    return scores.groupBy("risk_grade", "approval_recommendation").agg(
        F.count(F.lit(1)).alias("customers")).withColumn("share", F.col("customers") / F.lit(float(total)))


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, flags = _segmented(spark, data_dir)
    scores = score_customers(spark, data_dir)
    joined = flags.join(scores.withColumnRenamed("customer_id", "CustomerId"), "CustomerId")
    return joined.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.max("is_high_risk").alias("is_high_risk"),
        F.avg("risk_probability").alias("mean_probability"),
        F.count_if(F.col("approval_recommendation") == "Approve").alias("approve"),
        F.count_if(F.col("approval_recommendation") == "Review").alias("review"),
        F.count_if(F.col("approval_recommendation") == "Decline").alias("decline"),
    )


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scoring bundle, write it, load it back as a separate job would, and score."""
    cust = customer_table(spark, data_dir)
    path = new_table_dir(spark, "scoring_bundle")
    ScoringBundle.fit(cust, weights(spark, data_dir), SNAPSHOT).save(spark, path)
    loaded = ScoringBundle.load(spark, path)
    return loaded.score_transactions(read_transactions_current(spark, data_dir))


def read_transactions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    from creditflow.operators.dedup import latest_transactions

    return latest_transactions(read_transactions(spark, data_dir))
