"""Jobs that train, recalibrate and evaluate models."""

from collections.abc import Hashable
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from haulwatch.errors import SetupError
from haulwatch.functions.times import timestamp_literal
from haulwatch.jobs.detection import detect_anomalies
from haulwatch.jobs.reporting import publish, report
from haulwatch.model import Model
from haulwatch.operators.kmeans import KMeansSettings
from haulwatch.operators.scoring import score
from haulwatch.operators.thresholds import calibrate
from haulwatch.operators.training import (
    Sampling,
    train_model,
    train_models,
    with_train_test_split,
)
from haulwatch.operators.validation import (
    FEATURE_COLUMNS,
    get_rejected_rows,
    filter_scorable,
    filter_scorable_with_timestamp,
)
from haulwatch.schemas import conform_to_schema
from haulwatch.session import run_in_parallel
from haulwatch.sources.model_store import ModelStore
from haulwatch.sources.versions import VersionedFolder


def train_and_save(
    log_df: DataFrame,
    model_path: str,
    settings: KMeansSettings = KMeansSettings(),
    sampling: Sampling | None = None,
) -> Model:
    """Train on the outbound transfers, save a new model version, and return the reloaded model.

    Rejected outbound rows are written to ``quarantine`` under ``model_path``.
    """
    log_df, spark = conform_to_schema(log_df), log_df.sparkSession
    quarantine_version = VersionedFolder(spark, f"{model_path}/quarantine").begin()
    model, quarantined_count = run_in_parallel(
        spark,
        lambda: train_model(filter_scorable(log_df), settings, sampling),
        lambda: quarantine_version.write(
            "quarantine", get_rejected_rows(log_df, FEATURE_COLUMNS)
        ),
    )
    publish(quarantine_version, "train", quarantined=quarantined_count)
    return _save_model(
        ModelStore(spark, model_path), model, "train", settings=asdict(settings)
    )


def train_per_protocol(
    log_df: DataFrame, model_path: str, settings: KMeansSettings = KMeansSettings(k=3)
) -> dict[Hashable, Model]:
    """Train and save one model per protocol, so that each protocol is scored on its own scale."""
    store = ModelStore(log_df.sparkSession, model_path)
    models = train_models(
        filter_scorable(conform_to_schema(log_df)), "protocol", settings
    )
    version = store.save_all(models, settings=asdict(settings))
    row_count = sum(model.training_rows for model in models.values())
    report("train", version=version, models=len(models), training_rows=row_count)
    return store.load_all(version)


def recalibrate(log_df: DataFrame, model_path: str) -> Model:
    """Recalibrate the current model's thresholds on ``log_df`` and save it as a new version."""
    store = ModelStore(log_df.sparkSession, model_path)
    calibrated_model = calibrate(
        filter_scorable(conform_to_schema(log_df)), store.load()
    )
    return _save_model(store, calibrated_model, "recalibrate")


def train_then_detect(
    log_df: DataFrame,
    cursor: datetime | None,
    output_path: str,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Train on the transfers before ``cursor`` and publish the anomalies detected in the rest.

    Writes the model to ``output_path/model`` and the documents to ``output_path/detected``. Returns all
    scored transfers with a ``phase`` column set to 'train' or 'detect'.
    """
    if cursor is None:
        raise SetupError(
            "there is no cursor to tell the history from the new transfers"
        )
    log_df = conform_to_schema(log_df)
    is_history = col("inserted_time") < timestamp_literal(cursor)
    model = train_and_save(log_df.filter(is_history), f"{output_path}/model", settings)
    is_new = ~is_history | isnull("inserted_time")
    detect_anomalies(log_df.filter(is_new), model, f"{output_path}/detected")
    phase = when(is_history, "train").otherwise("detect")
    return score(filter_scorable_with_timestamp(log_df), model).withColumn(
        "phase", phase
    )


def evaluate_on_holdout(
    log_df: DataFrame,
    train_fraction: float = 0.7,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Train on a random split, score all rows, and log metrics for the training and holdout sets."""
    split_df = with_train_test_split(
        filter_scorable(conform_to_schema(log_df)), train_fraction, settings.seed
    )
    scored_df = score(
        split_df, train_model(split_df.filter("subset = 'train'"), settings)
    )
    metrics_df = scored_df.groupBy("subset").agg(
        expr("count(*) AS checked_count"),
        expr("avg(distance) AS mean_distance"),
        expr("avg(int(is_flagged)) AS alarm_rate"),
    )
    for row in metrics_df.collect():
        report("holdout", **row.asDict())
    return scored_df


def _save_model(store: ModelStore, model: Model, job: str, **metadata: object) -> Model:
    row_count = model.training_rows
    metrics = {
        "training_rows": row_count,
        "total_cost": sum(cluster.cost for cluster in model.clusters),
        "mean_distance": sum(cluster.total_distance for cluster in model.clusters)
        / max(row_count, 1),
    }
    version = store.save(model, **metrics, **metadata)
    report(job, version=version, **metrics)
    return store.load(version)
