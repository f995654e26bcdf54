"""Incremental detection for sources that cannot be streamed, such as a database table.

A poll writes its output first, then commits its cursor in the manifest that makes the output visible.
A poll interrupted in between therefore publishes nothing, and the next poll reprocesses its time range.
Errors are never caught here: they end the run and leave the cursor unchanged.
"""

import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulwatch.functions.times import DAY, EPOCH, POLL_SECONDS, as_utc, to_micros
from haulwatch.jobs.detection import (
    Alerting,
    read_anomalies,
    append_anomalies,
    filter_new_transfers,
)
from haulwatch.jobs.reporting import publish
from haulwatch.operators.alerts import alert_count_aggregates
from haulwatch.operators.changes import get_first_scorable_versions
from haulwatch.operators.documents import ANOMALIES
from haulwatch.operators.scoring import Models, score
from haulwatch.operators.validation import (
    DETECTION_COLUMNS,
    is_usable,
    filter_time_range,
    get_time_bounds,
)
from haulwatch.schemas import FEED_COLUMNS, conform_to_schema
from haulwatch.session import cached
from haulwatch.sources.database import DatabaseLog
from haulwatch.sources.versions import Version, VersionedFolder


class LogPoller:
    """Scores a log incrementally in consecutive half-open ranges of ``inserted_time``.

    ``start`` is the initial cursor, used if ``output`` has no saved cursor. Without either, the first
    poll starts at the log's earliest row.

    A row that arrives or gets its timestamp behind the cursor is missed, unless that timestamp is within
    the ``lookback`` seconds that every poll rescans. Rescanned rows are not published twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: Models,
        output: str,
        start: datetime | None = None,
        lookback: int = 0,
        alerting: Alerting = Alerting(),
    ) -> None:
        self._model = model
        self._start = start
        self._lookback = timedelta(seconds=lookback)
        self._output = VersionedFolder(spark, output)
        self._alerting = alerting

    @property
    def cursor(self) -> datetime | None:
        """The exclusive upper bound of the time range polled so far."""
        return _load_cursor(self._output) or self._start

    def poll(self, log: DataFrame | DatabaseLog, end: datetime) -> Version | None:
        """Publish and send the anomalies from the cursor up to ``end``, then advance the cursor to ``end``.

        An empty range saves only the cursor. This is a no-op if ``end`` is not after the cursor, or
        if there is neither a cursor nor a row to start from.
        """
        spark = self._output.spark
        is_database = isinstance(log, DatabaseLog)
        start = self.cursor or (
            log.earliest_time(spark)
            if is_database
            else get_time_bounds(conform_to_schema(log))[0]
        )
        if start is None or as_utc(end) <= as_utc(start):
            return None
        lookback_start = as_utc(start) - self._lookback
        df = (
            log.read_outbound(spark, (lookback_start, end))
            if is_database
            else filter_time_range(conform_to_schema(log), lookback_start, end)
        )
        version = self._output.begin()
        watermark = lit(to_micros(end) - 1)
        counts = append_anomalies(
            version,
            self._unpublished(df, lookback_start),
            self._model,
            self._alerting,
            watermark,
        )
        return publish(
            version,
            "poll",
            start=_format_utc_timestamp(start),
            cursor=_format_utc_timestamp(end),
            **counts
        )

    def follow(
        self,
        read_log: Callable[[], DataFrame | DatabaseLog],
        every_seconds: float = POLL_SECONDS,
    ) -> None:
        """Poll up to the current time repeatedly until interrupted."""
        while True:
            started_at = time.monotonic()
            end = datetime.now(UTC)
            self.poll(read_log(), end)
            time.sleep(max(0.0, started_at + every_seconds - time.monotonic()))

    def anomalies(self) -> DataFrame:
        """Return the anomaly documents from all polls so far."""
        return read_anomalies(self._output)

    def _unpublished(self, df: DataFrame, lookback_start: datetime) -> DataFrame:
        """Drop rows already published by polls that ended after ``lookback_start``."""
        latest = self._output.latest()
        if latest is None or not self._lookback:
            return df
        flagged = latest.read(ANOMALIES.name, marked_from=to_micros(lookback_start))
        quarantined = latest.read(
            "quarantine", marked_from=to_micros(lookback_start)
        ).withColumn("_is_sound", lit(False))
        return (
            df.withColumn("_is_sound", is_usable(*DETECTION_COLUMNS))
            .join(flagged, "transfer_id", "anti")
            .join(quarantined, ["transfer_id", "_is_sound"], "anti")
        )


class LookbackPoller:
    """Scores a change feed, using a lookback window to capture late-arriving rows and timestamps.

    Polls end at every multiple of ``period`` seconds. Each also covers the ``lookback`` seconds
    before its own period, but no transfer is scored twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: Models,
        output: str,
        period: int = DAY,
        lookback: int = DAY,
    ) -> None:
        self._model = model
        self._period = period
        self._lookback = lookback
        self._output = VersionedFolder(spark, output)

    @property
    def cursor(self) -> datetime | None:
        """The end time of the last poll."""
        return _load_cursor(self._output)

    def catch_up(self, feed: DataFrame, now: datetime) -> Version | None:
        """Run all polls due by ``now`` in a single Spark job."""
        cursor = self.cursor
        period = timedelta(seconds=self._period)
        until = EPOCH + (as_utc(now) - EPOCH) // period * period
        if cursor is not None and until <= cursor:
            return None
        feed = conform_to_schema(feed, FEED_COLUMNS)
        pending = get_first_scorable_versions(
            feed, cursor, until, self._period, self._lookback
        )
        pending = filter_new_transfers(self._output, "scored", pending)
        scored = score(pending, self._model).select(
            "transfer_id", "poll_end", "change_id", "is_flagged"
        )
        version = self._output.begin()
        with cached(scored):
            counts = scored.agg(*alert_count_aggregates()).first()
            version.append(
                "scored",
                scored,
                mark=col("transfer_id"),
                is_empty=not counts.checked_count,
            )
        return publish(
            version, "lookback", cursor=_format_utc_timestamp(until), **counts.asDict()
        )

    def scored(self) -> DataFrame:
        """Return each transfer scored so far, with its poll end time, change id and anomaly flag."""
        return self._output.current().read("scored")


def _load_cursor(output: VersionedFolder) -> datetime | None:
    latest = output.latest()
    return datetime.fromisoformat(latest.details["cursor"]) if latest else None


def _format_utc_timestamp(dt: datetime) -> str:
    return as_utc(dt).isoformat()
