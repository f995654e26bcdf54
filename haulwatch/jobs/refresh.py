"""Incrementally refresh the transfer log replica and materialized views from the change feed."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from haulwatch.errors import NothingPublishedError
from haulwatch.functions.times import utc_date
from haulwatch.jobs.reporting import report
from haulwatch.operators import changes, rollups
from haulwatch.operators.joins import Lookup
from haulwatch.operators.validation import (
    collect_distinct_dates,
    filter_dates,
    filter_outbound,
)
from haulwatch.schemas import FEED_COLUMNS, TRANSFER_COLUMNS, conform_to_schema
from haulwatch.session import checkpoint
from haulwatch.sources.keyed_table import KeyedTable
from haulwatch.sources.tables import log_copy_table


class LogReplica:
    """A replica of the transfer log that upserts completed, corrected, late-arriving and new transfers.

    Each row tracks its ``last_change_id``, so an older version never overwrites a newer one. Merges
    are therefore idempotent and independent of how the change feed is batched or ordered.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = log_copy_table(spark, path)

    def store(self, log_df: DataFrame) -> None:
        """Overwrite the replica with a snapshot of the log."""
        initial_metadata = {
            "last_change_id": lit(None).cast("bigint"),
            "origin": lit("log"),
        }
        self.table.replace(conform_to_schema(log_df).withColumns(initial_metadata))

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert the latest version of each transfer in ``feed_df`` if it is newer than the stored one."""
        latest_df = checkpoint(
            changes.get_latest_versions(conform_to_schema(feed_df, FEED_COLUMNS))
        )
        stored_df = self.table.matching(latest_df).select(
            "transfer_id", "last_change_id", "origin"
        )
        newer_df = latest_df.join(stored_df, "transfer_id", "left").filter(
            "(change_id <= last_change_id) IS NOT TRUE"
        )
        origin = expr("if(origin IN ('log', 'updated'), 'updated', 'inserted')")
        upserts_df = newer_df.withColumns(
            {"last_change_id": col("change_id"), "origin": origin}
        )
        report("merge", merged=self.table.upsert(upserts_df))


@dataclass(frozen=True)
class MaterializedView:
    """A per-second view that is stored as a table and refreshed incrementally as transfers change."""

    compute: Callable[[DataFrame], DataFrame]
    keys: Mapping[str, str]
    values: Mapping[str, str]

    def table(self, spark: SparkSession, path: str) -> KeyedTable:
        """Return the view's backing table at ``path``."""
        return KeyedTable(
            spark, path, {**self.keys, **self.values}, [*self.keys], "second_start"
        )

    def store(self, log_df: DataFrame, path: str) -> None:
        """Compute the view from ``log_df`` and overwrite the table."""
        self.table(log_df.sparkSession, path).replace(
            self.compute(conform_to_schema(log_df))
        )

    def refresh(self, log_df: DataFrame, feed_df: DataFrame, path: str) -> DataFrame:
        """Update the table to reflect ``log_df`` with ``feed_df`` applied, and return the diff.

        ``feed_df`` must contain all changes since the ``log_df`` snapshot. Minima and percentiles do not
        support retraction, so the affected seconds are recomputed and diffed against the stored rows.
        Reapplying the same feed is therefore a no-op.
        """
        log_df = conform_to_schema(log_df)
        feed_df = conform_to_schema(feed_df, FEED_COLUMNS)
        table = self.table(log_df.sparkSession, path)
        if not table.exists():
            raise NothingPublishedError(f"{path} holds no view to refresh")
        seconds = Lookup(_get_affected_seconds(log_df, feed_df), ["second_start"])
        pruned_df = filter_outbound(
            filter_dates(
                log_df, collect_distinct_dates(seconds.table, utc_date("second_start"))
            )
        )
        affected_df = seconds.join(
            pruned_df.select(*TRANSFER_COLUMNS, rollups.bucket()), "transfer_id", "semi"
        )
        recomputed_df = self.compute(
            checkpoint(changes.apply_change_feed(affected_df, feed_df))
        )
        stored_df = table.matching(seconds.table, on=seconds.keys)
        diff_df = checkpoint(
            changes.diff_snapshots(
                stored_df, recomputed_df, [*self.keys], [*self.values]
            )
        )
        if change_count := diff_df.count():
            table.upsert(diff_df, is_deleted=col("change_kind") == "delete")
        report("refresh", output=path, patched=change_count)
        return diff_df


VOLUME_VIEWS = MaterializedView(
    rollups.volume_views,
    keys={"view_name": "string", "second_start": "timestamp", "group_value": "string"},
    values=dict.fromkeys(rollups.VOLUME_MEASURES, "bigint"),
)
PERCENTILE_VIEW = MaterializedView(
    rollups.transfer_stats,
    keys={"second_start": "timestamp", "protocol": "string", "filesize": "bigint"},
    values=dict.fromkeys(rollups.TIME_PERCENTILES, "double"),
)


def _get_affected_seconds(log_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the distinct one-second buckets that contain any outbound version of a changed transfer."""
    replaced_df = log_df.join(
        feed_df.select("transfer_id").distinct(), "transfer_id", "semi"
    )
    old_df, new_df = (
        filter_outbound(df, "inserted_time").select(rollups.bucket())
        for df in (replaced_df, feed_df)
    )
    return old_df.union(new_df).distinct()
