"""Alert thresholds: percentiles of the distances within each cluster."""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from haulwatch.functions.times import utc_date
from haulwatch.model import ALERT_PERCENT, THRESHOLD_PERCENTS, Cluster, Model
from haulwatch.operators.joins import GROUP_LIMIT, join_group_values
from haulwatch.operators.percentiles import (
    interpolated_percentiles,
    group_limit_for_size,
    group_limit_for_replication,
)
from haulwatch.operators.scoring import IS_ANOMALY, ClusterSpace, assign
from haulwatch.operators.slots import Slots
from haulwatch.session import cached, checkpoint, create_local_frame


def distance_percentiles(
    distances: DataFrame,
    keys: Sequence[str] = ("cluster_id",),
    percents: Sequence[int] = THRESHOLD_PERCENTS,
    weight_col: str | None = None,
    group_limit: int | None = GROUP_LIMIT,
    total_rows: int = 0,
) -> DataFrame:
    """Compute ``row_count`` and exact ``distance`` percentiles per group, in columns such as ``p99``."""
    quantiles = {f"p{percent}": percent / 100 for percent in percents}
    return interpolated_percentiles(
        distances, keys, "distance", quantiles, weight_col, group_limit, total_rows
    )


def with_thresholds(cluster: Cluster, percentiles: Row | Mapping | None) -> Cluster:
    """Return a copy of ``cluster`` updated from its ``distance_percentiles`` row, or marked empty if None."""
    if percentiles is None:
        return replace(cluster, training_rows=0, thresholds={})
    thresholds = {percent: percentiles[f"p{percent}"] for percent in THRESHOLD_PERCENTS}
    return replace(
        cluster, training_rows=percentiles["row_count"], thresholds=thresholds
    )


def calibrate(df: DataFrame, model: Model) -> Model:
    """Return ``model`` with the same scaler and centers, but thresholds and costs recomputed from ``df``."""
    return calibrate_all(df, {None: model})[None]


def calibrate_all(
    df: DataFrame, models: Mapping[Hashable, Model], by: str | None = None
) -> dict[Hashable, Model]:
    """Calibrate several models in one scan of ``df``."""
    slots = Slots({key: model.scaler for key, model in models.items()}, by)
    return calibrate_located(slots.locate(df), models)


def calibrate_located(
    features: DataFrame, models: Mapping[Hashable, Model]
) -> dict[Hashable, Model]:
    """Calibrate from rows with the ``LOCATED_COLUMNS``. Collects one row per cluster to the driver."""
    space = ClusterSpace(models)
    keys = ["scope", "cluster_id"]
    model_keys = list(models)
    assigned = space.place(features).selectExpr(
        "scope", f"{space.cluster_id()} AS cluster_id", "distance"
    )
    with cached(assigned) as distances:
        totals = distances.groupBy(keys).agg(
            count("*"), expr("sum(distance * distance)"), F.sum("distance")
        )
        cluster_stats = {
            (model_keys[row.scope], row.cluster_id): row[2:] for row in totals.collect()
        }
        sizes = [row_count for row_count, *_ in cluster_stats.values()]
        group_limit = group_limit_for_size(max(sizes, default=0))
        rows = distance_percentiles(
            distances, keys, group_limit=group_limit, total_rows=sum(sizes)
        ).collect()
    percentiles = {(model_keys[row.scope], row.cluster_id): row for row in rows}

    def calibrate_cluster(key: Hashable, cluster: Cluster) -> Cluster:
        *_, cost, total_distance = cluster_stats.get(
            (key, cluster.cluster_id), (0.0, 0.0)
        )
        cluster = with_thresholds(cluster, percentiles.get((key, cluster.cluster_id)))
        return replace(cluster, cost=cost, total_distance=total_distance)

    return {
        key: Model(
            model.scaler,
            tuple(calibrate_cluster(key, cluster) for cluster in model.clusters),
        )
        for key, model in models.items()
    }


def distance_extremes(distances: DataFrame, places: int = 10) -> DataFrame:
    """Return each cluster's size with its ``places`` largest and smallest distances.

    Spark limits each partition to its top-ranked rows before the shuffle, so a large cluster is
    never gathered in one task.
    """

    def rank_distances(side: str, order: Column) -> DataFrame:
        rank = (
            row_number()
            .over(Window.partitionBy("cluster_id").orderBy(order))
            .alias("place")
        )
        ranked = distances.select(
            "cluster_id", lit(side).alias("side"), rank, "distance"
        )
        return ranked.filter(col("place") <= places)

    sizes = distances.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    extremes = rank_distances("largest", desc("distance")).union(
        rank_distances("smallest", asc("distance"))
    )
    return extremes.join(sizes, "cluster_id")


def build_threshold_table(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row for each threshold stored in the model."""
    rows = [
        (cluster.cluster_id, percent, threshold)
        for cluster in model.clusters
        for percent, threshold in cluster.thresholds.items()
    ]
    return create_local_frame(
        spark, rows, "cluster_id bigint, pct int, threshold double"
    )


def compute_threshold_sensitivity(df: DataFrame, model: Model) -> DataFrame:
    """Count the alerts that each cluster would raise at each threshold stored in the model."""
    thresholds = build_threshold_table(df.sparkSession, model)
    counts = (
        assign(df, model)
        .join(broadcast(thresholds), "cluster_id")
        .groupBy("cluster_id", "pct")
        .agg(
            expr("count(*) AS checked_count"),
            expr(f"count_if({IS_ANOMALY}) AS anomaly_count"),
        )
    )
    return thresholds.join(counts, ["cluster_id", "pct"], "left").fillna(
        0, ["checked_count", "anomaly_count"]
    )


def run_trailing_backtest(df: DataFrame, model: Model, days: int = 7) -> DataFrame:
    """Count anomalies per date and cluster, using thresholds from its distances over the preceding ``days``."""
    keys = ["log_date", "cluster_id"]
    # Pre-aggregate equal distances into one weighted row before replicating them into each trailing window.
    distances = checkpoint(
        assign(df, model)
        .groupBy(utc_date("inserted_time").alias("log_date"), "cluster_id", "distance")
        .agg(count("*").alias("copies"))
    )
    history = distances.withColumn(
        "age", explode(lit(list(range(1, days + 1))))
    ).withColumn("log_date", date_add("log_date", "age"))
    thresholds = distance_percentiles(
        history, keys, [ALERT_PERCENT], "copies", group_limit_for_replication(days)
    )
    groups = (
        distances.groupBy(keys)
        .agg(count("*").alias("row_count"))
        .join(thresholds.toDF(*keys, "history_count", "threshold"), keys, "left")
    )
    return (
        join_group_values(distances, groups, keys, spread_by="distance")
        .groupBy(keys)
        .agg(
            expr("sum(copies) AS checked_count"),
            expr("coalesce(max(history_count), 0) AS history_count"),
            expr("max(threshold) AS threshold"),
            expr(
                f"if(count(threshold) > 0, sum(if({IS_ANOMALY}, copies, 0)), NULL) AS anomaly_count"
            ),
        )
    )
