"""Strategies for refitting a saved model's centers to new traffic while preserving cluster ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from haulwatch.functions.times import utc_date
from haulwatch.model import ALERT_PERCENT, Model
from haulwatch.operators.kmeans import (
    KMeansSettings,
    cluster_sizes,
    update_centers,
    run_lloyd_iterations,
)
from haulwatch.operators.percentiles import group_limit_for_size
from haulwatch.operators.scoring import ClusterSpace
from haulwatch.operators.slots import LOCATED_COLUMNS, Slots
from haulwatch.operators.thresholds import distance_percentiles
from haulwatch.operators.tiles import PartitionedTiles, Tiles
from haulwatch.operators.validation import FEATURE_COLUMNS, collect_distinct_dates
from haulwatch.session import cached, create_local_frame


def refit_with_warm_start(
    df: DataFrame, model: Model, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Run k-means from the model's centers and return each cluster's final center and size."""
    with Tiles(df, {None: model.scaler}) as tiles:
        (fit,) = run_lloyd_iterations(tiles, [(None, model.centers)], settings)
    clusters = zip(model.cluster_ids, fit.centers.tolist(), fit.row_counts)
    return create_local_frame(
        df.sparkSession,
        [(*cluster, fit.cost) for cluster in clusters],
        "cluster_id bigint, center array<double>, row_count bigint, total_cost double",
    )


def refit_trimmed(df: DataFrame, model: Model, iterations: int = 5) -> DataFrame:
    """Refit the centers, excluding rows above their cluster's alert percentile in each iteration."""
    if iterations < 1:
        raise ValueError("a refit needs at least one iteration")
    scaler, centers = model.scaler, model.centers
    with cached(Slots({None: scaler}).locate(df).select(*LOCATED_COLUMNS)) as points:
        group_limit = group_limit_for_size(points.count())
        for _ in range(iterations):
            inlier_sums, outlier_sums = _trimmed_sums(
                points, Model.of_centers(scaler, centers), group_limit
            )
            centers = update_centers(scaler, centers, inlier_sums)
    counts = (cluster_sizes(sums).tolist() for sums in (inlier_sums, outlier_sums))
    return create_local_frame(
        df.sparkSession,
        zip(model.cluster_ids, centers.tolist(), *counts),
        "cluster_id bigint, center array<double>, kept_count bigint, trimmed_count bigint",
    )


def update_centers_daily(df: DataFrame, model: Model) -> DataFrame:
    """Update the centers one date at a time, weighting each center by its cumulative row count.

    Each date depends on the previous one and needs its own pass, which reads only that date's tiles.
    """
    dated = df.filter(col("protocol").isin(list(model.scaler.protocols))).select(
        "transfer_id", *FEATURE_COLUMNS, utc_date("inserted_time").alias("log_date")
    )
    dates = collect_distinct_dates(dated, "log_date")
    centers = model.centers
    weights = np.array([cluster.training_rows for cluster in model.clusters])
    history = []
    with PartitionedTiles(
        dated, dict.fromkeys(dates, model.scaler), "log_date"
    ) as tiles:
        for date in dates:
            (sums,) = tiles.cluster_sums([(date, centers)])
            daily_counts = cluster_sizes(sums)
            weights = weights + daily_counts
            learning_rate = daily_counts / np.maximum(weights, 1)
            centers = centers + learning_rate[:, None] * (
                update_centers(model.scaler, centers, sums) - centers
            )
            state = zip(
                model.cluster_ids,
                daily_counts.tolist(),
                weights.tolist(),
                centers.tolist(),
            )
            history += [(date, *cluster) for cluster in state]
    return create_local_frame(
        df.sparkSession,
        history,
        "log_date date, cluster_id bigint, row_count bigint, weight bigint, center array<double>",
    )


def _trimmed_sums(
    points: DataFrame, model: Model, group_limit: int | None
) -> np.ndarray:
    """Return separate cluster sums for inliers (within their cluster's threshold) and outliers."""
    assigned = (
        ClusterSpace(model)
        .place(points)
        .select("nearest", "distance", "position", "scaled_size", "scaled_time")
    )
    with cached(assigned) as distances:
        thresholds = [0.0] * len(model.clusters)
        percentiles = distance_percentiles(
            distances, ["nearest"], [ALERT_PERCENT], group_limit=group_limit
        )
        for nearest, _, threshold in percentiles.collect():
            thresholds[nearest] = threshold
        exceeds_threshold = col("distance") > lit(thresholds)[col("nearest")]
        totals = distances.groupBy(exceeds_threshold, "nearest", "position").agg(
            count("*"), F.sum("scaled_size"), F.sum("scaled_time")
        )
        sums = np.zeros((2, 3, len(model.clusters), len(model.scaler.protocols)))
        for is_outlier, nearest, position, *aggregates in totals.collect():
            sums[int(is_outlier), :, nearest, position] = aggregates
    return sums
