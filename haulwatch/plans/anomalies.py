"""Queries that detect and explain anomalies using the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from haulwatch.functions.times import (
    DAY,
    EPOCH,
    POLL_SECONDS,
    from_micros,
    timestamp_literal,
    add_seconds_clamped,
    to_micros,
)
from haulwatch.jobs import delivery
from haulwatch.jobs.detection import detect_anomalies
from haulwatch.jobs.polling import LogPoller, LookbackPoller
from haulwatch.operators import alerts, changes
from haulwatch.operators.documents import ANOMALIES
from haulwatch.operators.scoring import score
from haulwatch.operators.validation import (
    filter_scorable,
    filter_scorable_with_timestamp,
    get_time_bounds,
)
from haulwatch.session import run_in_parallel, new_scratch_path
from haulwatch.sources.search_index import BulkFiles
from haulwatch.sources.tables import DataFolder

_CATCH_UP_POLLS = 3


def score_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster, distance, threshold and status of every scorable transfer."""
    data = DataFolder(spark, data_dir)
    scored_df = score(filter_scorable(data.log()), data.model())
    return scored_df.select(
        "transfer_id", "cluster_id", "distance", "threshold", "status", "is_flagged"
    )


def detect_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flagged transfers from the full log and read the documents back."""
    data = DataFolder(spark, data_dir)
    published = detect_anomalies(
        data.log(), data.model(), new_scratch_path(spark, "anomalies")
    )
    return published.read(ANOMALIES.name)


def poll_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll from the saved cursor past the end of the log and return the published anomalies.

    The backlog is processed in equal time windows, each by a new poller, to simulate a scheduled job.
    """
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "polls")
    log_df = data.log()
    model, cursor, (min_time, max_time) = run_in_parallel(
        spark, data.model, data.cursor, lambda: get_time_bounds(log_df)
    )
    start = cursor or min_time or EPOCH
    backlog = add_seconds_clamped(max(start, max_time or start), POLL_SECONDS) - start
    for poll_number in range(1, _CATCH_UP_POLLS + 1):
        LogPoller(spark, model, output_dir, cursor).poll(
            log_df, start + backlog * poll_number / _CATCH_UP_POLLS
        )
    return LogPoller(spark, model, output_dir).anomalies().drop("status")


def poll_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the change feed at each midnight with a one-day lookback until nothing is left to score."""
    data = DataFolder(spark, data_dir)
    feed_df = data.feed()
    ready_times_df = feed_df.select(
        greatest("visible_time", "inserted_time").alias("ready_time")
    )
    model, (_, max_ready_time) = run_in_parallel(
        spark, data.model, lambda: get_time_bounds(ready_times_df, "ready_time")
    )
    poller = LookbackPoller(spark, model, new_scratch_path(spark, "lookback"))
    poller.catch_up(feed_df, add_seconds_clamped(max_ready_time or EPOCH, DAY))
    return poller.scored()


def poll_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows logged, checked and flagged per five-second window from the start of the log."""
    data = DataFolder(spark, data_dir)
    return alerts.count_per_poll(data.log(), data.model())


def daily_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by date and outcome: inbound, unscorable, normal, or the reason they were flagged."""
    data = DataFolder(spark, data_dir)
    return alerts.count_outcomes_by_date(data.log(), data.model())


def anomaly_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts to raise, retract or keep after applying change feed corrections."""
    data = DataFolder(spark, data_dir)
    return changes.compute_alert_corrections(data.log(), data.feed(), data.model())


def search_index_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all four views in two overlapping runs and summarize the bulk request files per index.

    The first run covers the first two thirds of the log's time range; the second covers the last two.
    """
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "delivery")
    log_df = data.log()
    sink = BulkFiles(f"{output_dir}/requests", compression="gzip")
    model, time_bounds = run_in_parallel(
        spark, data.model, lambda: get_time_bounds(log_df)
    )
    min_micros, max_micros = (to_micros(bound or EPOCH) for bound in time_bounds)
    since, until = (
        from_micros(min_micros + (max_micros - min_micros) // 3 * thirds).replace(
            microsecond=0
        )
        for thirds in (1, 2)
    )
    for batch_df, start in (
        (log_df.filter(col("inserted_time") < timestamp_literal(until)), None),
        (log_df, since),
    ):
        delivery.deliver(
            delivery.build_index_documents(batch_df, model, since=start),
            sink,
            f"{output_dir}/state",
            since=start,
        )
    return delivery.summarize_requests(sink.read(spark))


def farthest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 transfers farthest from their nearest cluster center."""
    data = DataFolder(spark, data_dir)
    return alerts.farthest(filter_scorable(data.log()), data.centers())


def anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each anomaly's cause: slow, fast, large, small, or a protocol atypical of its cluster."""
    data = DataFolder(spark, data_dir)
    return alerts.explain_anomalies(filter_scorable(data.log()), data.model())


def anomalies_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each anomaly with the transfer time percentiles of similar transfers in the same second."""
    data = DataFolder(spark, data_dir)
    return alerts.compare_anomalies_to_peers(
        filter_scorable_with_timestamp(data.log()), data.model()
    )


def anomaly_rate_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert rate and mean transfer time by load (transfers per second)."""
    data = DataFolder(spark, data_dir)
    return alerts.compute_alert_rate_by_load(
        filter_scorable_with_timestamp(data.log()), data.model()
    )


def anomaly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged transfers by API and remote host."""
    data = DataFolder(spark, data_dir)
    return alerts.find_hotspots(
        filter_scorable(data.log(), "remote_host"), data.model()
    )


def slow_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers slower than the p90 for their protocol and file size. No model is required."""
    return alerts.find_slow_transfers(
        filter_scorable(DataFolder(spark, data_dir).log())
    )
