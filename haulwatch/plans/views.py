"""Views of outbound traffic: transfer-time percentiles and volumes over time."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.jobs.refresh import PERCENTILE_VIEW, VOLUME_VIEWS, MaterializedView
from haulwatch.jobs.rollups import publish_daily_report, publish_views, read_views
from haulwatch.operators import rollups
from haulwatch.operators.documents import (
    API_VIEW,
    PROTOCOL_VIEW,
    TRANSFER_STATS,
    build_rollup_documents,
)
from haulwatch.session import new_scratch_path
from haulwatch.sources.tables import DataFolder
from haulwatch.sources.versions import VersionedFolder

SITE_ZONE = "Australia/Adelaide"


def transfer_stats_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 transfer times per second, protocol and file size."""
    return build_rollup_documents(DataFolder(spark, data_dir).log(), TRANSFER_STATS)


def protocol_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total bytes sent and min/max file size per second and protocol."""
    return build_rollup_documents(DataFolder(spark, data_dir).log(), PROTOCOL_VIEW)


def api_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total bytes sent and min/max file size per second and API."""
    return build_rollup_documents(DataFolder(spark, data_dir).log(), API_VIEW)


def rollup_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three per-second views as JSON, and read the documents back."""
    log_df = DataFolder(spark, data_dir).log()
    return read_views(publish_views(log_df, new_scratch_path(spark, "views")))


def local_daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily per-protocol report in the site's time zone and read back the published version."""
    output_dir = new_scratch_path(spark, "daily-report")
    publish_daily_report(DataFolder(spark, data_dir).log(), output_dir, SITE_ZONE)
    return VersionedFolder(spark, output_dir).pointed_to().read("report")


def transfer_stats_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile view at minute, hour and day grain for charting longer time ranges."""
    return rollups.transfer_stats_by_grain(DataFolder(spark, data_dir).log())


def volume_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both volume views at minute, hour and day grain for charting longer time ranges."""
    return rollups.volume_by_grain(DataFolder(spark, data_dir).log())


def size_band_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles, bucketing by file size so that groups have meaningful sample sizes."""
    return rollups.size_band_percentiles(DataFolder(spark, data_dir).log())


def top_protocols_and_apis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten protocols and APIs per hour by bytes sent."""
    return rollups.rank_top_senders(DataFolder(spark, data_dir).log())


def view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two volume views, attributing mismatches to null protocol or API values."""
    return rollups.reconcile_volume_views(DataFolder(spark, data_dir).log())


def repeated_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate transfers, which inflate the volume views."""
    return rollups.find_duplicate_transfers(DataFolder(spark, data_dir).log())


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect seconds whose transfer rate exceeds five times the preceding minute's average."""
    return rollups.detect_traffic_spikes(DataFolder(spark, data_dir).log())


def volume_views_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the volume views, refresh them incrementally from the change feed, and return the changes."""
    return _store_and_refresh(VOLUME_VIEWS, DataFolder(spark, data_dir))


def transfer_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the percentile view, refresh it incrementally from the change feed, and return the changes."""
    return _store_and_refresh(PERCENTILE_VIEW, DataFolder(spark, data_dir))


def _store_and_refresh(view: MaterializedView, data: DataFolder) -> DataFrame:
    log_df = data.log()
    view_dir = new_scratch_path(data.spark, "stored-view")
    view.store(log_df, view_dir)
    return view.refresh(log_df, data.feed(), view_dir)
