"""Train anomaly detection models on scorable transfers."""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from haulwatch.errors import NoTrainingRowsError
from haulwatch.functions.numbers import deterministic_uniform
from haulwatch.model import Model, Scaler
from haulwatch.operators.features import fit_scalers
from haulwatch.operators.kmeans import (
    KMeansSettings,
    select_best_fit,
    fit_from_random_starts,
)
from haulwatch.operators.slots import Slots
from haulwatch.operators.thresholds import calibrate_all, calibrate_located
from haulwatch.operators.tiles import Tiles
from haulwatch.session import create_local_frame

_CLUSTER_FIELDS = (
    "cluster_id bigint, center array<double>, row_count bigint, cluster_cost double, "
    "threshold double"
)


@dataclass(frozen=True)
class Sampling:
    """Sampling for fitting centers: a ``fraction`` of rows, with a floor of about ``min_rows`` per protocol."""

    fraction: float = 0.1
    min_rows: int = 100


def train_model(
    df: DataFrame,
    settings: KMeansSettings = KMeansSettings(),
    sampling: Sampling | None = None,
) -> Model:
    """Fit the scaler, centers and thresholds. ``sampling`` applies only to fitting the centers."""
    models = train_models(df, None, settings, sampling)
    if not models:
        raise NoTrainingRowsError(
            "no outbound transfer has a protocol, a file size and a finite transfer time"
        )
    return models[None]


def train_models(
    df: DataFrame,
    by: str | None,
    settings: KMeansSettings = KMeansSettings(),
    sampling: Sampling | None = None,
) -> dict[Hashable, Model]:
    """Train a model for each value of ``by``.

    Large groups are distributed across all tasks and share the same passes; small groups are fitted
    in parallel. ``df`` is scanned twice, or three times with ``sampling``.
    """
    scalers = fit_scalers(df, by)
    if not scalers:
        return {}
    training_df = (
        sample_rows(df, scalers, by, sampling, settings.seed) if sampling else df
    )
    with Tiles(training_df, scalers, by) as tiles:
        models = {
            key: Model.of_centers(scalers[key], select_best_fit(fits).centers)
            for (key, _), fits in fit_from_random_starts(tiles, settings).items()
        }
        return (
            calibrate_all(df, models, by)
            if sampling
            else calibrate_located(tiles.located(), models)
        )


def sample_rows(
    df: DataFrame,
    scalers: Mapping[Hashable, Scaler],
    by: str | None,
    sampling: Sampling,
    seed: int,
) -> DataFrame:
    """Take a deterministic sample, stratified by group and protocol, by hashing transfer ids."""
    slots = Slots(scalers, by)
    row_counts = (
        scalers[key].means[position] * scalers[key].row_count
        for key, position in slots.pairs
    )
    fraction_expr = slots.constant(
        max(sampling.fraction, sampling.min_rows / count) for count in row_counts
    )
    is_sampled = deterministic_uniform("transfer_id", "sampling", seed) < expr(
        fraction_expr
    )
    return slots.locate(df).filter(is_sampled).select(df.columns)


def with_train_test_split(
    df: DataFrame, train_fraction: float = 0.7, seed: int = 0
) -> DataFrame:
    """Add a ``subset`` column ('train' or 'test'), derived from the transfer id for a stable split."""
    is_training = deterministic_uniform("transfer_id", "split", seed) < train_fraction
    return df.withColumn("subset", when(is_training, "train").otherwise("test"))


def describe_clusters(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per cluster with its center, training row count, cost and alert threshold."""
    return create_local_frame(spark, _cluster_rows(model), _CLUSTER_FIELDS)


def describe_all_clusters(
    spark: SparkSession, models: Mapping[Hashable, Model], key_field: str
) -> DataFrame:
    """Like ``describe_clusters`` for several models, with a leading key field such as 'protocol string'."""
    rows = [
        (key, *row) for key, model in models.items() for row in _cluster_rows(model)
    ]
    return create_local_frame(spark, rows, f"{key_field}, {_CLUSTER_FIELDS}")


def describe_in_raw_units(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per cluster, with its center unscaled to a protocol, bytes and seconds."""
    rows = []
    for cluster, raw_center in zip(model.clusters, model.scaler.unscale(model.centers)):
        protocol = (
            model.scaler.protocols[raw_center[:-2].argmax()]
            if model.scaler.protocols
            else None
        )
        typical_values = (protocol, *raw_center[-2:].tolist())
        rows.append(
            (
                cluster.cluster_id,
                cluster.center,
                *typical_values,
                cluster.training_rows,
                cluster.threshold,
            )
        )
    return create_local_frame(
        spark,
        rows,
        "cluster_id bigint, center array<double>, main_protocol string, typical_size double, "
        "typical_time double, training_rows bigint, threshold double",
    )


def _cluster_rows(model: Model) -> list[tuple]:
    return [
        (
            cluster.cluster_id,
            cluster.center,
            cluster.training_rows,
            cluster.cost,
            cluster.threshold,
        )
        for cluster in model.clusters
    ]
