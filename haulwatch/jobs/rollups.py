"""Jobs that publish the three rollup views of outbound traffic, daily reports and daily summaries."""

from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from haulwatch.functions.times import to_local_time
from haulwatch.jobs.reporting import publish
from haulwatch.operators import rollups, sketches
from haulwatch.operators.documents import (
    API_VIEW,
    PROTOCOL_VIEW,
    ROLLUP_VIEWS,
    TRANSFER_STATS,
    View,
    to_documents,
)
from haulwatch.operators.percentiles import group_limit_for_size
from haulwatch.operators.rollups import TIME_PERCENTILES, VOLUME_MEASURES
from haulwatch.operators.validation import get_rejected_rows
from haulwatch.schemas import conform_to_schema
from haulwatch.session import cached, run_in_parallel
from haulwatch.sources.versions import Version, VersionedFolder


def publish_views(
    log_df: DataFrame, output_path: str, grain: str = "second", timezone: str = "UTC"
) -> Version:
    """Write each view to its own folder of JSON documents, replacing the output of any earlier run.

    Buckets and labels use local time in ``timezone``. Outbound rows rejected by any view are written to
    ``quarantine`` with their rejection reasons. The log is scanned three times: for the volumes (whose
    counts also detect skewed groups that need splitting), for the percentiles, and for the quarantine.
    """
    log_df, spark = conform_to_schema(log_df), log_df.sparkSession
    local_time_df = log_df.withColumn(
        "inserted_time", to_local_time("inserted_time", timezone)
    )
    version = VersionedFolder(spark, output_path).begin()

    def write_percentiles() -> int:
        times_df = rollups.select_transfer_times(local_time_df, grain)
        keys = [f"{grain}_start", "protocol", "filesize"]
        with cached(times_df) if group_limit else nullcontext():
            stats_df = rollups.time_percentiles(
                times_df, keys, group_limit=group_limit, total_rows=total_rows or 0
            )
            return version.write(
                TRANSFER_STATS.name,
                to_documents(stats_df, TRANSFER_STATS, grain),
                format="json",
            )

    def write_volumes(view: View) -> int:
        view_df = volumes_df.filter(col("view_name") == view.name)
        renamed_df = view_df.withColumnRenamed(
            "group_value", rollups.VOLUME_VIEWS[view.name]
        )
        return version.write(
            view.name, to_documents(renamed_df, view, grain), format="json"
        )

    with cached(rollups.volume_views(local_time_df, grain)) as volumes_df:
        protocol_row_count = when(
            col("view_name") == PROTOCOL_VIEW.name, col("row_count")
        )
        max_group_size, total_rows = volumes_df.agg(
            F.max("row_count"), F.sum(protocol_row_count)
        ).first()
        group_limit = group_limit_for_size(max_group_size or 0)
        *written_counts, quarantined_count = run_in_parallel(
            spark,
            write_percentiles,
            partial(write_volumes, PROTOCOL_VIEW),
            partial(write_volumes, API_VIEW),
            partial(version.write, "quarantine", get_rejected_rows(log_df)),
        )
    document_counts = {
        view.name: count for view, count in zip(ROLLUP_VIEWS, written_counts)
    }
    return publish(
        version, "rollups", documents=document_counts, quarantined=quarantined_count
    )


def publish_daily_report(
    log_df: DataFrame, output_path: str, timezone: str = "UTC"
) -> Version:
    """Write ``report``, one JSON document per protocol and date in ``timezone``, replacing any earlier report."""
    daily_df = rollups.daily_report(conform_to_schema(log_df), timezone)
    version = VersionedFolder(log_df.sparkSession, output_path).begin()
    return publish(
        version,
        "daily-report",
        zone=timezone,
        documents=version.write("report", daily_df, format="json"),
    )


def read_views(version: Version) -> DataFrame:
    """Read and union the published documents of all three views, filling missing columns with nulls."""
    view_dfs = [
        version.read(v.name).withColumn("view_name", lit(v.name)) for v in ROLLUP_VIEWS
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), view_dfs
    ).select(
        "view_name",
        "insertedat",
        "protocol",
        "api",
        "filesize",
        *TIME_PERCENTILES,
        *VOLUME_MEASURES,
    )


def publish_daily_summaries(log_df: DataFrame, output_path: str) -> Version:
    """Write ``summaries``, one compact sketch of the transfer times per date and protocol."""
    summaries_df = sketches.build_daily_sketches(conform_to_schema(log_df))
    version = VersionedFolder(log_df.sparkSession, output_path).begin()
    return publish(
        version, "summaries", summaries=version.write("summaries", summaries_df)
    )
