"""Learned jobs: k-means segments, the proxy label, model fits, search and training."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.jobs import SNAPSHOT
from creditflow.jobs.common import current_transactions, customer_table, materialize, rfm_table, write_table
from creditflow.jobs.segments import _test_rows
from creditflow.jobs.text_features import usual_values
from creditflow.operators import cleaning, encoding, features, sampling
from creditflow.operators.features import customer_features
from creditflow.operators.woe import WoeModel, woe_fit
from creditflow.plans import training as T
from creditflow.plans.credit_model import CreditModel, feature_importance
from creditflow.plans.segmentation import fit_kmeans_segments
from creditflow.session import new_table_dir, workspace_dir
from creditflow.sources.tables import read_table
from creditflow.streaming.requests_stream import start_scoring

SEED = 42

# Model settings of the single-family jobs: one fixed, sensible point per family.
FIXED_POINTS = {
    "LogisticRegression": {"C": 1, "penalty": "l2"},
    "RandomForest": {"n_estimators": 100, "max_depth": 10, "min_samples_split": 5},
    "GradientBoosting": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3},
}


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 3 segments on standardised log-RFM, best of ten seeded starts."""
    rfm = rfm_table(spark, data_dir)
    model = fit_kmeans_segments(rfm, k=3, seed=SEED, n_init=10, max_iter=300)
    return model.assign(rfm).select("CustomerId", "cluster_id", "distance")


def _save_segment_model(spark: SparkSession, model, path: str) -> None:
    row = model.to_row()
    schema = ("medians map<string,double>, means map<string,double>, stds map<string,double>, "
              "centroid_ids array<int>, centroids array<array<double>>, risky int")
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)


def high_risk_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned segments -> profile -> rank -> flag; the fitted segment model is saved."""
    rfm = rfm_table(spark, data_dir)
    model = fit_kmeans_segments(rfm, k=3, seed=SEED, n_init=10, max_iter=300)
    _save_segment_model(spark, model, new_table_dir(spark, "segment_model"))
    return model.label(rfm).select("CustomerId", "is_high_risk")


def _train_test(spark: SparkSession, data_dir: str):
    rows = materialize(T.with_vector(_test_rows(spark, data_dir)))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"), rows


def _single_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    train, test, _ = _train_test(spark, data_dir)
    _, pred = T.fit_predict(family, FIXED_POINTS[family], T.fitting_frame(train), test, SEED)
    return pred.select("CustomerId", "probability")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_family(spark, data_dir, "LogisticRegression")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_family(spark, data_dir, "RandomForest")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_family(spark, data_dir, "GradientBoosting")


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five drawn points per family with their mean CV AUC; the chosen one is refitted."""
    _, _, rows = _train_test(spark, data_dir)
    folds = T.fitting_frame(materialize(sampling.stratified_folds(rows)))
    out = []
    found = T.search_families(folds, seed=SEED)
    folds.unpersist()
    for family, (points, scores, best, _model) in found.items():
        for i, (p, s) in enumerate(zip(points, scores)):
            out.append((family, T.params_text(p), float(s), i == best))
    return spark.createDataFrame(out, "model_type string, params map<string,string>, mean_cv_auc double, "
                                      "chosen boolean")


RUN_LOG_SCHEMA = ("run_id string, logged_at timestamp, run_name string, params map<string,string>, "
                  "metrics map<string,double>, tags map<string,string>")


# Features that restate the recency, frequency and spend from which the proxy label is made.
LEAKING_FEATURES = ["TransactionCount", "TotalAmount", "Recency", "Frequency", "Monetary", "Monetary_log", "Frequency_log", "Recency_log"]


def run_training(spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT, seed: int = SEED,
                 excluded: Sequence[str] = (), text_features: Sequence[str] = ()):
    """The end-to-end training run.  Returns (results DataFrame, run id, model folder).

    No model uses the features ``excluded``; the labels still come from them.  Each of ``text_features``, columns of the transactions, is
    a further feature: the weight of evidence of the customer's most frequent value, fitted on the training customers.
    """
    cust = customer_table(spark, data_dir, snapshot)
    segments = fit_kmeans_segments(cust, k=3, seed=seed, n_init=10, max_iter=300)
    labels = segments.label(cust).select("CustomerId", "is_high_risk")
    labelled = features.drop_unlabeled(features.attach_label(cust, labels))
    if text_features:
        labelled = labelled.join(usual_values(current_transactions(spark, data_dir), list(text_features)), "CustomerId", "left")
    labelled = materialize(labelled)
    split = materialize(sampling.stratified_split(labelled, seed=seed))
    train_raw = split.where(F.col("split") == "train")
    names = [c for c in features.FEATURE_COLUMNS if c not in excluded]
    medians = cleaning.fit_medians(train_raw, names)
    text_weights = None
    if text_features:
        mapping = materialize(woe_fit(train_raw, list(text_features), "is_high_risk"))
        text_weights = WoeModel(mapping, list(text_features))
        medians |= {f"{c}_woe": 0.0 for c in text_features}
        names += [f"{c}_woe" for c in text_features]

    def prep(df):
        encoded = text_weights.transform(df) if text_weights else df
        return T.with_vector(encoding.assemble_features(cleaning.clean_features(encoded, medians), names))

    folds = T.fitting_frame(materialize(prep(sampling.stratified_folds(split))))
    test = T.fitting_frame(materialize(prep(split.where(F.col("split") == "test"))))

    results, models = [], []
    for family, (points, scores, best, model) in T.search_families(folds, seed=seed).items():
        m = T.evaluate(model, test)
        results.append({"model_type": family, "params": T.params_text(points[best]), **m})
        models.append(model)
    folds.unpersist()
    winner = T.pick_best(results)
    for i, r in enumerate(results):
        r["is_best"] = i == winner

    run_id = uuid.uuid4().hex
    model_dir = new_table_dir(spark, "credit_model")
    CreditModel(models[winner], results[winner]["model_type"], snapshot, medians, names, text_weights).save(spark, model_dir)
    _save_segment_model(spark, segments, f"{model_dir}/segments")
    test.select("CustomerId", "features", "is_high_risk").write.parquet(f"{model_dir}/test_rows")
    test.unpersist()
    if names == features.FEATURE_COLUMNS:  # models with other features are loaded by their folder
        saved = [(data_dir, model_dir)]
        (spark.createDataFrame(saved, "data_dir string, model_dir string").withColumn("saved_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(saved_models_path(spark)))

    log_rows = [(run_id, None, r["model_type"], {"model_type": r["model_type"], **r["params"]},
                 {k: float(r[k] or 0.0) for k in ("accuracy", "precision", "recall", "f1", "roc_auc")}, {})
                for r in results]
    log_rows.append((run_id, None, "Best_Model_Registration", {"best_model_name": results[winner]["model_type"]},
                     {"best_roc_auc": float(results[winner]["roc_auc"] or 0.0)},
                     {"model_type": "credit_scoring", "version": "1.0.0"}))
    log = spark.createDataFrame(log_rows, RUN_LOG_SCHEMA).withColumn("logged_at", F.current_timestamp())
    log.write.mode("append").parquet(run_log_path(spark))

    frame = spark.createDataFrame(
        [(r["model_type"], r["params"], r["accuracy"], r["precision"], r["recall"], r["f1"], r["roc_auc"],
          r["is_best"]) for r in results],
        "model_type string, params map<string,string>, accuracy double, precision double, recall double, "
        "f1 double, roc_auc double, is_best boolean")
    return frame, run_id, model_dir


def run_log_path(spark: SparkSession) -> str:
    """The shared, append-only run-log table."""
    return f"{workspace_dir(spark)}/creditflow/run_log"


def saved_models_path(spark: SparkSession) -> str:
    """The shared, append-only list of saved models."""
    return f"{workspace_dir(spark)}/creditflow/saved_models"


def load_best_model(spark: SparkSession, data_dir: str) -> tuple[CreditModel, str]:
    """The newest model saved by a training run on these tables, and its folder; trains only if there is none."""
    try:
        saved = spark.read.parquet(saved_models_path(spark)).where(F.col("data_dir") == data_dir)
        newest = saved.orderBy(F.desc("saved_at")).limit(1).collect()
    except AnalysisException:  # no run has saved a model yet
        newest = []
    path = newest[0]["model_dir"] if newest else run_training(spark, data_dir)[2]
    return CreditModel.load(spark, path), path


def score_customers_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the saved best model."""
    model, _ = load_best_model(spark, data_dir)
    return model.score_customers(customer_features(current_transactions(spark, data_dir), model.snapshot))


def score_requests_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every request through the saved best model and return the written results."""
    return _score_request_stream(spark, data_dir, load_best_model(spark, data_dir)[0])


def _score_request_stream(spark: SparkSession, data_dir: str, model: CreditModel) -> DataFrame:
    root = new_table_dir(spark, "model_request_scores")
    start_scoring(spark, f"{data_dir}/score_requests.parquet*", model.score_requests,
                  f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/out")


def score_requests_with_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the product category as a feature, then load the saved model and score all requests with it.

    The stored requests are scored as a batch, into a table of their own, and as a stream, whose results are returned; both are alike.
    """
    model = CreditModel.load(spark, run_training(spark, data_dir, text_features=["ProductCategory"])[2])
    write_table(model.score_requests(read_table(spark, data_dir, "score_requests")), "model_request_scores_batch")
    return _score_request_stream(spark, data_dir, model)


def explain_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the saved best model relies on each feature, on the test customers of its run."""
    model, path = load_best_model(spark, data_dir)
    return feature_importance(model, spark.read.parquet(f"{path}/test_rows"))


def train_credit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, _, _ = run_training(spark, data_dir)
    return frame


def train_without_leaking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the features that give the proxy label away, so that the test metrics mean something."""
    return run_training(spark, data_dir, excluded=LEAKING_FEATURES)[0]


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, _, _ = run_training(spark, data_dir)
    return frame.where(F.col("is_best")).select("model_type", "roc_auc")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four run-log rows appended by one training run."""
    _, run_id, _ = run_training(spark, data_dir)
    log = spark.read.parquet(run_log_path(spark))
    return log.where(F.col("run_id") == run_id).select("run_name", "params", "metrics", "tags")
