"""Experiments for choosing k, checking fit stability and deciding when to retrain."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    when,
)

from haulwatch.functions.times import week_start
from haulwatch.model import ALERT_PERCENT, Model
from haulwatch.operators.features import fit_scaler
from haulwatch.operators.kmeans import (
    KMeansSettings,
    select_best_fit,
    select_farthest_first,
    fit_from_random_starts,
    run_lloyd_iterations,
)
from haulwatch.operators.percentiles import group_limit_for_replication
from haulwatch.operators.scoring import IS_ANOMALY, ClusterSpace, assign, score
from haulwatch.operators.thresholds import distance_percentiles
from haulwatch.operators.tiles import Tiles
from haulwatch.operators.training import describe_all_clusters, train_models
from haulwatch.operators.validation import collect_distinct_dates
from haulwatch.session import create_local_frame


def sweep_k(
    df: DataFrame,
    ks: Sequence[int] = (5, 9, 13, 17),
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Return the cost, mean distance and centers of the best fit for each k. Choosing k is left to the caller."""
    scaler = fit_scaler(df)
    with Tiles(df, {None: scaler}) as tiles:
        fits = fit_from_random_starts(tiles, settings, ks)
    best_centers = {
        k: select_best_fit(k_fits).centers for (_, k), k_fits in fits.items()
    }
    models = {
        k: Model.of_centers(scaler, centers) for k, centers in best_centers.items()
    }
    metrics_df = (
        assign(_replicate_per_value(df, "k", ks), models, "k")
        .groupBy("k")
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(distance * distance) AS total_cost"),
            expr("avg(distance) AS mean_distance"),
        )
    )
    center_rows = [(k, centers.tolist()) for k, centers in best_centers.items()]
    schema = "k int, centers array<array<double>>"
    return metrics_df.join(
        broadcast(create_local_frame(df.sparkSession, center_rows, schema)), "k"
    )


def evaluate_restarts(
    df: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Return the cost, centers and training-set anomaly count for each random start."""
    scaler = fit_scaler(df)
    with Tiles(df, {None: scaler}) as tiles:
        fits = fit_from_random_starts(tiles, settings).get((None, settings.k), [])
        models = [Model.of_centers(scaler, fit.centers) for fit in fits]
        alert_counts = _count_training_alerts(tiles.located(), models) if fits else {}
    best_fit = min(fits, key=lambda fit: fit.cost, default=None)
    result_rows = [
        (i + 1, fit.cost, alert_counts[i], fit is best_fit, fit.centers.tolist())
        for i, fit in enumerate(fits)
    ]
    schema = "start_no int, total_cost double, anomaly_count bigint, is_best boolean, centers array<array<double>>"
    return create_local_frame(df.sparkSession, result_rows, schema)


def fit_deterministic(
    df: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Fit k-means with farthest-first initialisation and report the transfer that seeded each cluster."""
    scaler = fit_scaler(df)
    with Tiles(df, {None: scaler}) as tiles:
        seed_rows = select_farthest_first(tiles, None, settings.k)
        centers = scaler.vectors(
            (row.position, row.size, row.time) for row in seed_rows
        )
        fits = run_lloyd_iterations(
            tiles, [(None, centers)] if seed_rows else [], settings
        )
    seed_transfer_ids = [row.transfer_id for row in seed_rows]
    clusters = [
        (cluster_id, *cluster)
        for fit in fits
        for cluster_id, cluster in enumerate(
            zip(seed_transfer_ids, fit.centers.tolist(), fit.row_counts)
        )
    ]
    return create_local_frame(
        df.sparkSession,
        clusters,
        "cluster_id bigint, start_transfer_id bigint, center array<double>, row_count bigint",
    )


def run_weekly_backtest(
    df: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Score each week with a model trained on the previous week, returning one row per week and cluster."""
    weekly_df = df.withColumn("week_start", week_start("inserted_time"))
    weeks = collect_distinct_dates(weekly_df, "week_start")
    test_weeks = [
        week
        for prev_week, week in pairwise(weeks)
        if week - prev_week == timedelta(weeks=1)
    ]

    # Shift the training data forward one week so each model is keyed by the week it scores.
    training_df = weekly_df.withColumn("week_start", date_add("week_start", 7))
    models = train_models(
        training_df.filter(col("week_start").isin(test_weeks)), "week_start", settings
    )

    keys = ["week_start", "cluster_id"]
    counts_df = (
        score(
            weekly_df.filter(col("week_start").isin(test_weeks)), models, "week_start"
        )
        .groupBy(keys)
        .agg(
            expr("count(*) AS checked"),
            expr("count_if(status = 'anomaly') AS anomalies"),
        )
    )
    return (
        describe_all_clusters(df.sparkSession, models, "week_start date")
        .join(counts_df, keys, "left")
        .selectExpr(
            *keys,
            "center",
            "row_count AS training_rows",
            "threshold",
            "coalesce(checked, 0) AS checked_count",
            "coalesce(anomalies, 0) AS anomaly_count",
        )
    )


def find_status_changes(
    df: DataFrame, saved_model: Model, fresh_model: Model
) -> DataFrame:
    """Return the transfers whose status would change if ``fresh_model`` replaced ``saved_model``.

    The models use different scalers, so their centers are not comparable. Instead, each fresh cluster is
    matched to the saved cluster it shares the most rows with (``matched_cluster_id``), and ``match_share``
    is the fraction of its rows they share. The id is null if most have a protocol unknown to ``saved_model``.
    """
    score_cols = ("cluster_id", "distance", "threshold", "status", "is_flagged")
    scored_df = df.select("transfer_id", "protocol", "file_size", "transfer_time")
    for prefix, model in (("saved", saved_model), ("fresh", fresh_model)):
        scored_df = score(scored_df, model).withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in score_cols}
        )

    # One row per fresh cluster, so it is small enough to broadcast.
    matches_df = (
        scored_df.groupBy("fresh_cluster_id", "saved_cluster_id")
        .agg(count("*").alias("shared"))
        .groupBy("fresh_cluster_id")
        .agg(
            expr(
                "min(struct(-shared, saved_cluster_id)).saved_cluster_id AS matched_cluster_id"
            ),
            expr("max(shared) / sum(shared) AS match_share"),
        )
    )
    change_type = (
        when(~col("saved_is_flagged"), "newly_flagged")
        .when(~col("fresh_is_flagged"), "no_longer_flagged")
        .otherwise("other_reason")
    )
    changed_df = scored_df.filter("saved_status != fresh_status").withColumn(
        "change", change_type
    )
    return (
        changed_df.join(broadcast(matches_df), "fresh_cluster_id", "left")
        .select(*changed_df.columns, "matched_cluster_id", "match_share")
        .drop("saved_is_flagged", "fresh_is_flagged")
    )


def _replicate_per_value(
    df: DataFrame, col_name: str, values: Sequence[int]
) -> DataFrame:
    return df.withColumn(col_name, explode(lit(list(values))))


def _count_training_alerts(
    located_df: DataFrame, models: Sequence[Model]
) -> dict[int, int]:
    """Count anomalies per model, using thresholds computed from the same rows. The models must share a scaler."""
    replicated_df = _replicate_per_value(
        located_df.drop("scope"), "scope", range(len(models))
    ).withColumn(
        "slot", col("scope") * len(models[0].scaler.protocols) + col("position")
    )
    distances_df = ClusterSpace(dict(enumerate(models))).place(replicated_df)
    keys = ["scope", "nearest"]
    thresholds_df = distance_percentiles(
        distances_df,
        keys,
        [ALERT_PERCENT],
        group_limit=group_limit_for_replication(len(models)),
    )
    # The thresholds have one row per model and cluster, so they are small enough to broadcast.
    joined_df = distances_df.join(
        broadcast(thresholds_df.toDF(*keys, "n", "threshold")), keys
    )
    return dict(
        joined_df.groupBy("scope").agg(expr(f"count_if({IS_ANOMALY})")).collect()
    )
