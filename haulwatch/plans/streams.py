"""Plans that run each streaming job over the currently available data and then stop."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.session import new_scratch_path
from haulwatch.sources.tables import DataFolder
from haulwatch.streaming.detection import Anomalies, AnomalyEpisodes, AnomalyRate
from haulwatch.streaming.exports import ExportIngest
from haulwatch.streaming.feed import CurrentVerdicts, FeedLateness, UnfinishedTransfers
from haulwatch.streaming.views import FeatureMoments, TransferStats, VolumeViews


def stream_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming anomaly detector and return the published documents."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "anomaly-stream")
    return Anomalies(spark, output_dir, data.model()).catch_up(data.log_stream())


def stream_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flagged rate per protocol over five-minute windows that slide every minute."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "rate-stream")
    return AnomalyRate(spark, output_dir, data.model()).catch_up(data.log_stream())


def stream_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged transfers into session windows per protocol, returning one row per episode."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "episode-stream")
    return AnomalyEpisodes(spark, output_dir, data.model()).catch_up(data.log_stream())


def stream_volume_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-second volume views written by the streaming job."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "volume-stream")
    return VolumeViews(spark, output_dir).catch_up(data.log_stream())


def stream_transfer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-second percentile view written by the streaming job."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "percentile-stream")
    return TransferStats(spark, output_dir).catch_up(data.log_stream())


def stream_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean and standard deviation of file size and transfer time per protocol."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "moment-stream")
    return FeatureMoments(spark, output_dir).catch_up(data.log_stream())


def stream_feed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest version of each transfer in the change feed."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "verdict-stream")
    return CurrentVerdicts(spark, output_dir, data.model()).catch_up(data.feed_stream())


def stream_unfinished_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outbound transfers whose transfer time never arrived or took over ten minutes to arrive."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "unfinished-stream")
    return UnfinishedTransfers(spark, output_dir).catch_up(data.feed_stream())


def stream_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly change feed lag and duplicate deliveries to help choose a lookback window."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "lateness-stream")
    return FeedLateness(spark, output_dir).catch_up(data.feed_stream())


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid and invalid lines to separate tables and return their counts per export file."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "export-stream")
    return ExportIngest(spark, output_dir).catch_up(data.export_stream())
