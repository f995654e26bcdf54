"""Quality and drift metrics for monitoring a saved model against current traffic."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    min_by,
    struct,
    translate,
    trim,
)

from haulwatch.functions.times import utc_date
from haulwatch.model import Model, Scaler
from haulwatch.operators.features import moment_aggregates
from haulwatch.operators.scoring import ClusterSpace, assign, score
from haulwatch.operators.slots import Slots
from haulwatch.operators.validation import FEATURE_COLUMNS, filter_outbound
from haulwatch.session import create_local_frame


def cost(df: DataFrame, model: Model) -> DataFrame:
    """Return one row with the sum of squared distances and the mean distance to the assigned centers."""
    return score(df, model).selectExpr(
        "count(distance) AS row_count",
        "count_if(distance IS NULL) AS unknown_count",
        "coalesce(sum(distance * distance), 0) AS total_cost",
        "avg(distance) AS mean_distance",
    )


def simulate_slowdowns(
    df: DataFrame, model: Model, factors: Sequence[int] = (2, 5, 10, 100)
) -> DataFrame:
    """Slow normal transfers down by each factor and return the detection rate per protocol and factor.

    Each slowed transfer is flagged (caught), normal in another cluster (absorbed), or still normal in its own.
    """
    normal_df = score(df.filter("transfer_time > 0"), model).filter("NOT is_flagged")
    slowed_df = normal_df.select(
        *FEATURE_COLUMNS,
        col("cluster_id").alias("own_cluster_id"),
        explode(lit(list(factors))).alias("factor"),
    ).withColumn("transfer_time", col("transfer_time") * col("factor"))
    return (
        score(slowed_df, model)
        .groupBy("protocol", "factor")
        .agg(
            expr("count(*) AS tested_count"),
            expr("count_if(is_flagged) AS caught_count"),
            expr(
                "count_if(NOT is_flagged AND cluster_id != own_cluster_id) AS absorbed_count"
            ),
        )
        .selectExpr("*", "caught_count / tested_count AS caught_rate")
    )


def compute_cluster_separation(df: DataFrame, model: Model) -> DataFrame:
    """Return each cluster's separation score and its rows' most frequent second-nearest cluster (``main_rival``).

    ``separation`` is the simplified silhouette score: 1 for an isolated cluster, 0 for one that overlaps another.
    """
    space = ClusterSpace(model)
    cluster_pairs_df = (
        space.with_rival(df)
        .selectExpr(
            f"{space.cluster_id()} AS cluster_id",
            f"if(rival IS NULL, NULL, {space.cluster_id('rival')}) AS rival",
            "distance AS own",
            "rival_distance AS next",
        )
        .groupBy("cluster_id", "rival")
        .agg(
            expr("count(*) AS shared"),
            expr("sum(if(next = 0, 0, (next - own) / next)) AS lead_sum"),
            expr("sum(own) AS own_sum"),
            expr("sum(next) AS next_sum"),
        )
    )
    return cluster_pairs_df.groupBy("cluster_id").agg(
        expr("sum(shared) AS row_count"),
        expr("sum(own_sum) / sum(shared) AS mean_distance"),
        expr("sum(next_sum) / sum(shared) AS mean_rival_distance"),
        expr("sum(lead_sum) / sum(shared) AS separation"),
        expr("min(struct(-shared, rival)).rival AS main_rival"),
    )


def compute_cluster_share_drift(df: DataFrame, model: Model) -> DataFrame:
    """Compare each date's cluster distribution with the training distribution.

    ``day_drift`` is their total variation distance: the fraction of the date's rows that would have
    to change cluster for the distributions to match.
    """
    total_training_rows = max(model.training_rows, 1)
    training_shares_sql = ", ".join(
        f"({cluster.cluster_id}L, {cluster.training_rows / total_training_rows}d)"
        for cluster in model.clusters
    )
    share_diff = F.abs(col("day_share") - col("training_share"))
    return (
        assign(df, model)
        .groupBy(utc_date("inserted_time").alias("log_date"), "cluster_id")
        .agg(count("*").alias("found"))
        .groupBy("log_date")
        .agg(
            expr("map_from_entries(collect_list(struct(cluster_id, found))) AS counts"),
            expr("sum(found) AS day_rows"),
        )
        .selectExpr(
            "*", f"inline(array({training_shares_sql})) AS (cluster_id, training_share)"
        )
        .selectExpr("*", "coalesce(counts[cluster_id], 0) AS row_count")
        .selectExpr(
            "log_date",
            "cluster_id",
            "row_count",
            "row_count / day_rows AS day_share",
            "training_share",
        )
        .withColumn(
            "day_drift", F.sum(share_diff).over(Window.partitionBy("log_date")) / 2
        )
    )


def compute_feature_drift(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return the unscaled moments and the mean shift (in training standard deviations) per date and feature."""
    spark = df.sparkSession
    baseline_df = create_local_frame(
        spark,
        zip(
            range(scaler.width), scaler.features, scaler.means, scaler.divisors.tolist()
        ),
        "position int, feature string, saved_mean double, divisor double",
    )
    # Unknown protocols get position -1, which matches no feature; null is reserved for each date's totals row.
    indexed_df = (
        Slots({None: scaler})
        .locate(df, keep_unknown=True)
        .withColumns(
            {
                "log_date": utc_date("inserted_time"),
                "position": expr("if(is_known, position, -1)"),
            }
        )
    )
    size_position = len(scaler.protocols)
    share_sql = "coalesce(counts[position], 0) / total.row_count"
    return (
        indexed_df.groupingSets(
            [["log_date", "position"], ["log_date"]], "log_date", "position"
        )
        .agg(struct(*moment_aggregates()).alias("moments"))
        .groupBy("log_date")
        .agg(
            expr("first(moments) FILTER (WHERE position IS NULL) AS total"),
            expr("""map_from_entries(collect_list(struct(position, moments.row_count))
                                    FILTER (WHERE position IS NOT NULL)) AS counts"""),
        )
        .selectExpr("*", f"explode(sequence(0, {scaler.width - 1})) AS position")
        .selectExpr(
            "*",
            f"""CASE position WHEN {size_position} THEN array(total.size_mean, total.size_stdev)
                              WHEN {size_position + 1} THEN array(total.time_mean, total.time_stdev)
                              ELSE array({share_sql}, sqrt({share_sql} * (1 - {share_sql}))) END AS day""",
        )
        .join(broadcast(baseline_df), "position")
        .selectExpr(
            "log_date",
            "feature",
            "total.row_count",
            "day[0] AS day_mean",
            "day[1] AS day_stdev",
            "(day[0] - saved_mean) / divisor AS mean_shift",
        )
    )


def find_unseen_protocols(log_df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return usage statistics for outbound protocols missing from ``vocabulary_df`` (protocol, idx).

    ``looks_like`` is the known protocol that differs only in case or surrounding spaces, if there is one.
    """
    normalized_name = _normalize_name("protocol").alias("spelling")
    known_names_df = vocabulary_df.groupBy(normalized_name).agg(
        min_by("protocol", "idx").alias("looks_like")
    )
    return (
        filter_outbound(log_df, "protocol")
        .groupBy("protocol")
        .agg(
            count("*").alias("row_count"),
            F.min("inserted_time").alias("first_seen"),
            F.max("inserted_time").alias("last_seen"),
            count_distinct("api").alias("api_count"),
        )
        .join(vocabulary_df, "protocol", "anti")
        .select("*", normalized_name)
        .join(known_names_df, "spelling", "left")
        .drop("spelling")
    )


def _normalize_name(col_name: str) -> Column:
    return translate(trim(col_name), ascii_uppercase, ascii_lowercase)
