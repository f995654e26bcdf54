"""Plans that inspect the saved model, evaluate it on current traffic, and update it."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.jobs.training import recalibrate
from haulwatch.operators import model_health, refitting, thresholds
from haulwatch.operators.features import compute_feature_moments, merge_moments
from haulwatch.operators.training import describe_in_raw_units
from haulwatch.operators.validation import (
    filter_scorable,
    filter_scorable_with_timestamp,
)
from haulwatch.session import run_in_parallel, create_local_frame, new_scratch_path
from haulwatch.sources.model_store import ModelStore
from haulwatch.sources.tables import DataFolder


def model_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four model tables, save them in compact form, and summarise the stored clusters."""
    store = ModelStore(spark, new_scratch_path(spark, "model"))
    store.save(DataFolder(spark, data_dir).model())
    return describe_in_raw_units(spark, store.load())


def cluster_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven exact percentiles of each cluster's training distances as candidate thresholds."""
    data = DataFolder(spark, data_dir)
    clusters_df = data.table("model_centroids").select("cluster_id")
    percentiles_df = thresholds.distance_percentiles(data.table("model_distances"))
    return (
        clusters_df.join(percentiles_df, "cluster_id", "left")
        .fillna(0, ["row_count"])
        .withColumnRenamed("row_count", "training_rows")
    )


def cluster_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest and ten smallest training distances for each cluster."""
    return thresholds.distance_extremes(
        DataFolder(spark, data_dir).table("model_distances")
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies in the log per cluster at each candidate threshold."""
    data = DataFolder(spark, data_dir)
    return thresholds.compute_threshold_sensitivity(
        filter_scorable(data.log()), data.model()
    )


def trailing_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily anomaly counts using thresholds from the preceding seven days."""
    data = DataFolder(spark, data_dir)
    return thresholds.run_trailing_backtest(
        filter_scorable_with_timestamp(data.log()), data.centers()
    )


def recalibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model version recalibrated on the current log and return the old and new thresholds."""
    data = DataFolder(spark, data_dir)
    model_dir = new_scratch_path(spark, "model")
    saved_model = data.model()
    ModelStore(spark, model_dir).save(saved_model)
    recalibrated_model = recalibrate(data.log(), model_dir)
    cluster_pairs = zip(saved_model.clusters, recalibrated_model.clusters, strict=True)
    return create_local_frame(
        spark,
        [
            (new.cluster_id, new.training_rows, old.threshold, new.threshold)
            for old, new in cluster_pairs
        ],
        "cluster_id bigint, row_count bigint, old_threshold double, new_threshold double",
    )


def clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log's total k-means cost and mean distance to the saved centroids."""
    data = DataFolder(spark, data_dir)
    return model_health.cost(filter_scorable(data.log()), data.centers())


def slowdown_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved model's detection rate on normal transfers slowed by 2x, 5x, 10x and 100x."""
    data = DataFolder(spark, data_dir)
    return model_health.simulate_slowdowns(filter_scorable(data.log()), data.model())


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's separation on the current log and its most common second-nearest cluster."""
    data = DataFolder(spark, data_dir)
    return model_health.compute_cluster_separation(
        filter_scorable(data.log()), data.centers()
    )


def cluster_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift from the training cluster distribution, which indicates when to retrain."""
    data = DataFolder(spark, data_dir)
    return model_health.compute_cluster_share_drift(
        filter_scorable_with_timestamp(data.log()), data.model()
    )


def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature's daily mean from its training mean."""
    data = DataFolder(spark, data_dir)
    return model_health.compute_feature_drift(
        filter_scorable_with_timestamp(data.log()), data.scaler()
    )


def unseen_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged protocols missing from the model vocabulary and suggest matches for misspellings."""
    data = DataFolder(spark, data_dir)
    return model_health.find_unseen_protocols(data.log(), data.table("model_protocols"))


def scaler_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log's feature moments into the scaler without needing the original training rows."""
    data = DataFolder(spark, data_dir)
    training_row_count, current_moments = run_in_parallel(
        spark,
        data.table("model_distances").count,
        lambda: compute_feature_moments(filter_scorable(data.log())),
    )
    return merge_moments(
        data.table("model_scaler"), training_row_count, current_moments
    )


def refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means on the current log, warm-starting from the saved centroids."""
    data = DataFolder(spark, data_dir)
    return refitting.refit_with_warm_start(filter_scorable(data.log()), data.centers())


def trimmed_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved centroids with five iterations of trimmed k-means, which excludes outliers."""
    data = DataFolder(spark, data_dir)
    return refitting.refit_trimmed(filter_scorable(data.log()), data.centers())


def daily_centroid_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the saved centroids with each day's transfers and return their history."""
    data = DataFolder(spark, data_dir)
    return refitting.update_centers_daily(
        filter_scorable_with_timestamp(data.log()), data.model()
    )
