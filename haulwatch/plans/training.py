"""Plans for feature engineering, training from scratch, and experiments on the transfer log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.jobs import training as jobs
from haulwatch.operators import experiments, features, training
from haulwatch.operators.validation import (
    FEATURE_COLUMNS,
    filter_outbound,
    filter_scorable,
    filter_scorable_with_timestamp,
)
from haulwatch.session import run_in_parallel, new_scratch_path
from haulwatch.sources.tables import DataFolder

_VERDICT = ("cluster_id", "distance", "threshold", "status")


def protocol_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each protocol in the training data with its feature vector index."""
    return features.vocabulary(_load_training_rows(spark, data_dir))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaler statistics: each feature's mean and population standard deviation."""
    return features.compute_feature_moments(_load_training_rows(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row with its standardised feature vector."""
    training_df = _load_training_rows(spark, data_dir)
    return features.with_features(training_df, features.fit_scaler(training_df))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign outbound transfers to a reproducible random 70/30 train/test split."""
    outbound_df = filter_outbound(DataFolder(spark, data_dir).log())
    return training.with_train_test_split(outbound_df.select("transfer_id"))


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the anomaly detection model, then reload it and summarise its clusters."""
    model = jobs.train_and_save(
        DataFolder(spark, data_dir).log(), new_scratch_path(spark, "model")
    )
    return training.describe_clusters(spark, model)


def sampled_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as in ``train_model_job``, but fit the centroids on a 10% sample."""
    log_df = DataFolder(spark, data_dir).log()
    model_dir = new_scratch_path(spark, "model")
    model = jobs.train_and_save(log_df, model_dir, sampling=training.Sampling())
    return training.describe_clusters(spark, model)


def per_protocol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a three-cluster model per protocol, then reload and summarise the clusters."""
    log_df = DataFolder(spark, data_dir).log()
    models_dir = new_scratch_path(spark, "models")
    models = jobs.train_per_protocol(log_df, models_dir)
    clusters_df = training.describe_all_clusters(spark, models, "protocol string")
    # The protocol feature is constant within each model, so keep only the size and time dimensions.
    return clusters_df.withColumn("center", F.slice("center", -2, 2))


def train_then_detect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on rows before the cursor, run detection on the rest, and return scores for both phases."""
    data = DataFolder(spark, data_dir)
    scored_df = jobs.train_then_detect(
        data.log(), data.cursor(), new_scratch_path(spark, "detector")
    )
    return scored_df.select("transfer_id", "phase", *_VERDICT)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training and holdout sets to estimate the alert rate."""
    scored_df = jobs.evaluate_on_holdout(DataFolder(spark, data_dir).log())
    return scored_df.select("transfer_id", "subset", *_VERDICT)


def deterministic_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters deterministically so that the result is reproducible."""
    return experiments.fit_deterministic(_load_training_rows(spark, data_dir))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost and mean distance for k = 5, 9, 13 and 17."""
    return experiments.sweep_k(_load_training_rows(spark, data_dir))


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost and alert count for each of ten random restarts."""
    return experiments.evaluate_restarts(_load_training_rows(spark, data_dir))


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each week's alerts using a model trained on the previous week."""
    return experiments.run_weekly_backtest(
        filter_scorable_with_timestamp(DataFolder(spark, data_dir).log())
    )


def retrained_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model, match its clusters to the saved model's, and report anomaly status changes."""
    training_df = _load_training_rows(spark, data_dir)
    load_saved_model = DataFolder(spark, data_dir).model
    saved_model, retrained_model = run_in_parallel(
        spark, load_saved_model, lambda: training.train_model(training_df)
    )
    return experiments.find_status_changes(training_df, saved_model, retrained_model)


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_scorable(DataFolder(spark, data_dir).log()).select(
        "transfer_id", *FEATURE_COLUMNS
    )
