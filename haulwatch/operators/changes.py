"""Change feed processing for late, out-of-order and duplicate transfer versions.

Every step reduces the feed per transfer with an aggregate rather than a window, so a transfer with
many versions is partially aggregated on the map side instead of skewing a single task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from haulwatch.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    POLL_SECONDS,
    add_seconds,
    timestamp_literal,
    micros_between,
    period_end,
)
from haulwatch.model import Model
from haulwatch.operators.joins import Lookup
from haulwatch.operators.scoring import score
from haulwatch.operators.validation import (
    DETECTION_COLUMNS,
    FEATURE_COLUMNS,
    is_usable,
    filter_outbound,
    filter_scorable_with_timestamp,
)
from haulwatch.schemas import TRANSFER_COLUMNS
from haulwatch.session import checkpoint

_LOOKBACKS = (POLL_SECONDS, MINUTE, 10 * MINUTE, HOUR, DAY, 7 * DAY)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Return the row with the highest ``order_column`` value for each key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_columns), order_column).alias("_newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_newest.*")


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the version with the highest ``change_id`` for each transfer."""
    return get_latest_per_key(
        feed.select(*TRANSFER_COLUMNS, "change_id"), ["transfer_id"], "change_id"
    )


def apply_change_feed(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the log with the latest version of each transfer upserted."""
    latest = get_latest_versions(feed)
    unchanged = log.select(*TRANSFER_COLUMNS).join(latest, "transfer_id", "anti")
    return unchanged.unionByName(latest.select(*TRANSFER_COLUMNS))


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the inserts, updates and deletes from ``old_df`` to ``new_df``, with the new values."""
    before, after = (
        snapshot.select(*keys, struct(*value_columns).alias(name))
        for name, snapshot in (("before", old_df), ("after", new_df))
    )
    change_kind = "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
    return (
        before.join(after, list(keys), "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(*keys, f"{change_kind} AS change_kind", "after.*")
    )


def compute_alert_corrections(
    log: DataFrame, feed: DataFrame, model: Model
) -> DataFrame:
    """Return a 'raise', 'retract' or 'keep' correction per changed transfer that is or was flagged."""
    prior_alerts = score(filter_scorable_with_timestamp(log), model).filter(
        "is_flagged"
    )
    rescored = score(get_latest_versions(feed), model).withColumn(
        "now", (is_usable(*DETECTION_COLUMNS) & col("is_flagged")).eqNullSafe(True)
    )
    correction = (
        "CASE WHEN now AND before THEN 'keep' WHEN now THEN 'raise' ELSE 'retract' END"
    )
    return (
        rescored.join(
            prior_alerts.selectExpr("transfer_id", "true AS before"),
            "transfer_id",
            "left",
        )
        .filter("now OR before")
        .selectExpr("transfer_id", "change_id", f"{correction} AS correction")
    )


def find_missed_by_cursor(
    log: DataFrame, feed: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Find new outbound transfers that were not yet scorable when the cursor passed their timestamp."""
    has_transfer_time = isnotnull("transfer_time")
    scorable_timestamp = when(is_usable() & has_transfer_time, col("inserted_time"))
    transfers = feed.groupBy("transfer_id").agg(
        period_end(max_by(scorable_timestamp, "change_id"), poll_seconds).alias(
            "slice_end"
        ),
        F.min(when(has_transfer_time, col("visible_time"))).alias("ready_time"),
        F.min("visible_time").alias("first_visible"),
    )
    late_df = checkpoint(transfers.filter("ready_time >= slice_end"))
    # Semi-join the log against the small set of late ids to avoid shuffling every id in the log.
    logged_ids = Lookup(late_df.select("transfer_id"), ["transfer_id"]).join(
        log.select("transfer_id"), None, "semi"
    )
    return (
        late_df.join(logged_ids, "transfer_id", "anti")
        .withColumn("delay", micros_between("slice_end", "ready_time"))
        .selectExpr(
            "transfer_id",
            "slice_end",
            "ready_time",
            "if(first_visible < slice_end, 'late_time', 'late_row') AS reason",
            f"1 + delay DIV {poll_seconds * MICROS_PER_SECOND} AS polls_behind",
        )
    )


def compute_lookback_coverage(
    log: DataFrame,
    feed: DataFrame,
    lookbacks: Sequence[int] = _LOOKBACKS,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Count how many transfers missed by the cursor each lookback (in seconds) would recover."""
    recovered_count = (
        f"sum(if(polls_behind * {poll_seconds} <= lookback_seconds, transfers, 0))"
    )
    return (
        find_missed_by_cursor(log, feed, poll_seconds)
        .groupBy("polls_behind")
        .agg(count("*").alias("transfers"))
        .withColumn("lookback_seconds", explode(lit(list(lookbacks))))
        .groupBy("lookback_seconds")
        .agg(
            expr("sum(transfers) AS missed_count"),
            expr(f"{recovered_count} AS reached_count"),
        )
        .selectExpr("*", "reached_count / missed_count AS reached_share")
    )


def get_first_scorable_versions(
    feed: DataFrame,
    start_time: datetime | None,
    end_time: datetime,
    poll_seconds: int,
    lookback: int,
) -> DataFrame:
    """Simulate a series of polls in one batch, returning each transfer's first scored version and poll.

    Polls end at multiples of ``poll_seconds`` in ``(start_time, end_time]``. Each poll reads the latest
    version visible before its end, and scores it if it is scorable and its timestamp falls within
    the poll interval or the preceding ``lookback`` seconds.
    """
    visible = feed.filter(col("visible_time") < timestamp_literal(end_time))
    first_seen = period_end("visible_time", poll_seconds)
    if start_time is not None:
        first_poll_end = period_end(timestamp_literal(start_time), poll_seconds)
        in_range = visible.filter(
            col("inserted_time")
            >= add_seconds(first_poll_end, -poll_seconds - lookback)
        )
        candidates = Lookup(
            in_range.groupBy("transfer_id").agg(F.min("change_id").alias("oldest")),
            ["transfer_id"],
        )
        # Only a newer change can supersede an in-range version, so older feed files are skipped.
        (min_change_id,) = candidates.table.agg(F.min("oldest")).first()
        visible = candidates.join(
            visible.filter(col("change_id") >= lit(min_change_id)), "change_id", "semi"
        )
        first_seen = greatest(first_seen, first_poll_end)

    versions = visible.select(
        "transfer_id",
        first_seen.alias("first_seen"),
        "change_id",
        "direction",
        *DETECTION_COLUMNS,
    )
    # Deduplicate to one version per transfer and poll, which bounds the window partition size below.
    latest_per_poll = get_latest_per_key(
        versions, ["transfer_id", "first_seen"], "change_id"
    )
    newer_versions_window = (
        Window.partitionBy("transfer_id")
        .orderBy(desc("change_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_poll_times = latest_per_poll.withColumns(
        {
            "replaced_at": F.min("first_seen").over(newer_versions_window),
            "poll_end": greatest(
                "first_seen", period_end("inserted_time", poll_seconds)
            ),
        }
    )
    eligible = (
        filter_outbound(with_poll_times, *DETECTION_COLUMNS)
        .filter("replaced_at IS NULL OR poll_end < replaced_at")
        .filter(col("poll_end") <= timestamp_literal(end_time))
        .filter(
            col("inserted_time") >= add_seconds("poll_end", -poll_seconds - lookback)
        )
    )
    earliest = min_by(struct("poll_end", "change_id", *FEATURE_COLUMNS), "poll_end")
    return (
        eligible.groupBy("transfer_id")
        .agg(earliest.alias("v"))
        .select("transfer_id", "v.*")
    )
