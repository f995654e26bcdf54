"""Alert analysis: counts, causes, peer comparisons and sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    when,
)

from haulwatch.functions.numbers import power_of_two_floor
from haulwatch.functions.times import EPOCH, POLL_SECONDS, floor_time, utc_date
from haulwatch.model import Model
from haulwatch.operators.joins import Lookup, join_group_values
from haulwatch.operators.rollups import bucket, time_percentiles
from haulwatch.operators.scoring import IS_ANOMALY, ClusterSpace, assign, score
from haulwatch.operators.validation import (
    DETECTION_COLUMNS,
    FEATURE_COLUMNS,
    collect_distinct_dates,
    is_usable,
    filter_dates,
    get_time_bounds,
)
from haulwatch.session import checkpoint

FLAGGED_RATE = "flagged_count / checked_count AS flagged_rate"


def alert_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the checked and flagged counts of scored rows."""
    return [
        count("*").alias("checked_count"),
        count_if("is_flagged").alias("flagged_count"),
    ]


def farthest(df: DataFrame, model: Model, places: int = 100) -> DataFrame:
    """Return the top ``places`` transfers by distance to their nearest center, ignoring thresholds."""
    sort_order = [desc("distance"), asc("transfer_id")]
    columns = ["transfer_id", "cluster_id", "distance", *FEATURE_COLUMNS]
    top_df = assign(df, model).select(columns).orderBy(sort_order).limit(places)
    return top_df.select(
        row_number().over(Window.orderBy(sort_order)).alias("place"), *columns
    )


def explain_anomalies(df: DataFrame, model: Model) -> DataFrame:
    """Return each anomaly's top contributing feature and its share of the squared distance."""
    space = ClusterSpace(model)
    return (
        space.with_nearest(df)
        .selectExpr(
            "transfer_id",
            "distance",
            f"{space.cluster_id()} AS cluster_id",
            f"{space.threshold()} AS threshold",
            f"{space.protocol_term()} AS protocol_term",
            f"scaled_size - {space.of_cluster(lambda cluster: cluster.center[-2])} AS size_gap",
            f"scaled_time - {space.of_cluster(lambda cluster: cluster.center[-1])} AS time_gap",
        )
        .filter(IS_ANOMALY)
        .selectExpr(
            "*", "time_gap * time_gap AS time_term", "size_gap * size_gap AS size_term"
        )
        .selectExpr("*", "greatest(time_term, size_term, protocol_term) AS main_term")
        .selectExpr(
            "transfer_id",
            "cluster_id",
            "distance",
            """CASE main_term WHEN time_term THEN if(time_gap > 0, 'slow', 'fast')
                              WHEN size_term THEN if(size_gap > 0, 'large', 'small')
                              ELSE 'protocol' END AS cause""",
            "main_term / (protocol_term + size_term + time_term) AS cause_share",
        )
    )


def compare_anomalies_to_peers(df: DataFrame, model: Model) -> DataFrame:
    """Compare each anomaly to the transfers with the same second, protocol and file size.

    Few anomalous peers indicate an isolated outlier, while many indicate a general slowdown.
    """
    keys = ["second_start", "protocol", "file_size"]
    columns = ["transfer_id", bucket(), *FEATURE_COLUMNS]
    anomalies = checkpoint(
        score(df, model).filter("status = 'anomaly'").select(columns)
    )
    anomaly_counts = Lookup(
        anomalies.groupBy(keys).agg(count("*").alias("peer_anomalies")), keys
    )
    candidates = filter_dates(
        df, collect_distinct_dates(anomaly_counts.table, utc_date("second_start"))
    ).select(columns)
    peers = checkpoint(anomaly_counts.join(candidates, "transfer_id", "semi"))
    peer_stats = time_percentiles(peers, keys).join(anomaly_counts.table, keys)
    return join_group_values(anomalies, peer_stats, keys).selectExpr(
        "transfer_id",
        "second_start",
        "transfer_time",
        "row_count AS peer_count",
        "peer_anomalies",
        "percentile50",
        "percentile99",
    )


def find_slow_transfers(df: DataFrame) -> DataFrame:
    """Return transfers slower than the p90 for their protocol and file size. No model is needed."""
    keys = ["protocol", "file_size"]
    transfers = df.select("transfer_id", *FEATURE_COLUMNS)
    # With ten rows or fewer the p90 equals the maximum, so no row can exceed it.
    peer_stats = time_percentiles(transfers, keys).filter("row_count > 10")
    return (
        join_group_values(transfers, peer_stats, keys)
        .filter("transfer_time > percentile90")
        .selectExpr(
            *transfers.columns,
            "row_count AS peer_count",
            "percentile90",
            "percentile99",
            "transfer_time > percentile99 AS beyond_p99",
        )
    )


def compute_alert_rate_by_load(df: DataFrame, model: Model) -> DataFrame:
    """Compute alert rate and mean transfer time by power-of-two bucket of transfers per second."""
    per_second = (
        score(df, model)
        .groupBy(bucket())
        .agg(*alert_count_aggregates(), F.sum("transfer_time").alias("total_time"))
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("checked_count", "flagged_count", "total_time")
    ]
    return (
        per_second.groupBy(power_of_two_floor(col("checked_count")).alias("load_band"))
        .agg(count("*").alias("second_count"), *totals)
        .selectExpr("*", FLAGGED_RATE, "total_time / checked_count AS mean_time")
        .drop("total_time")
    )


def find_hotspots(df: DataFrame, model: Model) -> DataFrame:
    """Return alert statistics for each ``api`` and ``remote_host`` pair with flagged transfers."""
    return (
        score(df, model)
        .groupBy("api", "remote_host")
        .agg(
            *alert_count_aggregates(),
            expr("max(if(is_flagged, inserted_time, NULL)) AS last_flagged"),
        )
        .filter("flagged_count > 0")
        .selectExpr("* EXCEPT (last_flagged)", FLAGGED_RATE, "last_flagged")
    )


def count_per_poll(
    log: DataFrame, model: Model, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Count logged, checked and flagged rows per poll for an initial run from the earliest log row."""
    min_time, _ = get_time_bounds(log)
    bucketed = log.filter("inserted_time IS NOT NULL").select(
        floor_time("inserted_time", poll_seconds, origin=min_time or EPOCH).alias(
            "slice_start"
        ),
        is_usable(*FEATURE_COLUMNS).alias("is_checked"),
        *FEATURE_COLUMNS,
    )
    return (
        score(bucketed, model)
        .groupBy("slice_start")
        .agg(
            expr("count(*) AS logged_count"),
            expr("count_if(is_checked) AS checked_count"),
            expr("count_if(is_checked AND is_flagged) AS flagged_count"),
        )
    )


def count_outcomes_by_date(log: DataFrame, model: Model) -> DataFrame:
    """Count all log rows by date and detection outcome."""
    outcome = (
        when(is_usable(*DETECTION_COLUMNS), col("status"))
        .when(is_usable(), "quarantined")
        .otherwise("not_outbound")
    )
    return (
        score(log.select("direction", *DETECTION_COLUMNS), model)
        .groupBy(utc_date("inserted_time").alias("log_date"), outcome.alias("outcome"))
        .agg(count("*").alias("row_count"))
    )
