"""Log maintenance queries: validation, text export ingestion, archiving and change feed processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, unix_millis

from haulwatch.functions.times import DAY, EPOCH, add_seconds_clamped
from haulwatch.jobs.ingest import archive_log, ingest_export, read_archive
from haulwatch.jobs.refresh import LogReplica
from haulwatch.operators import changes, exports
from haulwatch.operators.validation import (
    filter_outbound,
    get_rejected_rows,
    get_time_bounds,
)
from haulwatch.session import new_scratch_path
from haulwatch.sources.tables import DataFolder


def rejected_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reason an outbound transfer is excluded from a view or from detection."""
    rejected_df = get_rejected_rows(DataFolder(spark, data_dir).log())
    return rejected_df.select(
        "transfer_id", explode("reasons").alias("reason"), "inserted_time"
    )


def export_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text export into a typed table with one row per transfer, and read it back."""
    lines_df = DataFolder(spark, data_dir).export_lines()
    return ingest_export(lines_df, new_scratch_path(spark, "export")).read("transfers")


def lenient_export_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sizes and times from the export's outbound lines, defaulting unparseable values to 0."""
    return exports.parse_measures_leniently(DataFolder(spark, data_dir).export_lines())


def archive_time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log by date, then read outbound transfers with finite times for 24 hours from the cursor."""
    data = DataFolder(spark, data_dir)
    log_df = data.log()
    archive = archive_log(log_df, new_scratch_path(spark, "archive"))
    start = data.cursor() or get_time_bounds(log_df)[0] or EPOCH
    day_df = read_archive(archive, start, add_seconds_clamped(start, DAY))
    return filter_outbound(day_df, "transfer_time").select(
        "transfer_id",
        "inserted_time",
        unix_millis("inserted_time").alias("inserted_ms"),
        "protocol",
        "file_size",
        "transfer_time",
        "api",
    )


def log_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a replica of the log, upsert the change feed into it, and read it back."""
    data = DataFolder(spark, data_dir)
    replica = LogReplica(spark, new_scratch_path(spark, "log-copy"))
    replica.store(data.log())
    replica.merge(data.feed())
    return replica.table.read()


def missed_by_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers that five-second polling would miss, and how many polls late each is."""
    data = DataFolder(spark, data_dir)
    return changes.find_missed_by_cursor(data.log(), data.feed())


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of missed transfers recovered by lookbacks from five seconds to a week."""
    data = DataFolder(spark, data_dir)
    return changes.compute_lookback_coverage(data.log(), data.feed())
