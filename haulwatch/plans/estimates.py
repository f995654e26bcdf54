"""Low-cost approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.jobs.rollups import publish_daily_summaries
from haulwatch.operators import sketches
from haulwatch.session import new_scratch_path
from haulwatch.sources.tables import DataFolder


def approx_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p90 and p99 transfer times per API, with at most 0.2% rank error."""
    return sketches.daily_time_percentiles(DataFolder(spark, data_dir).log())


def approx_cluster_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's thresholds in one pass, with at most 0.1% rank error."""
    return sketches.cluster_thresholds(
        DataFolder(spark, data_dir).table("model_distances")
    )


def merged_weekly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and protocol, and merge the sketches into seven-day percentiles."""
    log_df = DataFolder(spark, data_dir).log()
    published = publish_daily_summaries(log_df, new_scratch_path(spark, "summaries"))
    return sketches.trailing_percentiles(published.read("summaries"))


def approx_view_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each view's daily document count, for sizing a search index."""
    return sketches.estimate_daily_view_sizes(DataFolder(spark, data_dir).log())


def frequent_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact file sizes that account for at least 1% of a protocol's transfers."""
    return sketches.find_frequent_sizes(DataFolder(spark, data_dir).log())
