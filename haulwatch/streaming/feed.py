"""Streaming jobs over the change feed, whose row versions can be out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from haulwatch.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
)
from haulwatch.jobs.detection import Alerting, filter_new_transfers
from haulwatch.jobs.reporting import publish
from haulwatch.operators.changes import get_latest_versions, get_latest_per_key
from haulwatch.operators.documents import ANOMALIES, build_anomaly_documents
from haulwatch.operators.scoring import Models, score
from haulwatch.operators.validation import (
    DETECTION_COLUMNS,
    FEATURE_COLUMNS,
    is_usable,
    filter_outbound,
)
from haulwatch.schemas import FEED_COLUMNS
from haulwatch.session import cached
from haulwatch.sources.keyed_table import KeyedTable
from haulwatch.sources.versions import Version, VersionedFolder
from haulwatch.streaming.job import StreamJob


class LiveAlerts(StreamJob):
    """Sends one alert per transfer, for its first flagged version.

    Later versions and duplicates never resend, update or retract the alert. A batch is committed only after
    the index has accepted all its alerts, so none are lost if the stream stops or the index rejects a write.
    """

    input_columns = FEED_COLUMNS
    fields = {**ANOMALIES.fields, "change_id": "bigint"}

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: Models,
        alerting: Alerting = Alerting(),
    ) -> None:
        super().__init__(spark, output)
        self._model, self._alerting = model, alerting
        self._sent = VersionedFolder(spark, f"{output}/alerts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scored_df = score(
            filter_outbound(stream_df, *DETECTION_COLUMNS).select(*FEED_COLUMNS),
            self._model,
        )
        return build_anomaly_documents(
            scored_df, self._alerting.zone, "change_id", "visible_time"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._sent.begin_batch(batch_id)
        if version is None:
            return
        first_flagged = min_by(
            struct(*self.fields), struct("visible_time", "change_id")
        ).alias("first")
        alerts_df = batch_df.groupBy("transfer_id").agg(first_flagged).select("first.*")
        with cached(filter_new_transfers(self._sent, "alerts", alerts_df)) as new_df:
            alert_count = version.append(
                "alerts", new_df, "json", col("transfer_id"), is_empty=new_df.isEmpty()
            )
            if alert_count and self._alerting.sink:
                self._alerting.sink.send(new_df)
        publish(version, "stream", batch_id=batch_id, sent=alert_count)

    def result(self) -> DataFrame:
        return self._sent.current().read("alerts")


class CurrentVerdicts(StreamJob):
    """Maintains the scoring result for each transfer's latest version.

    The table keeps the row with the highest ``change_id``, so a batch does not need to read stored
    rows. An unscorable version is stored with a null result. This acts as a tombstone: it invalidates
    the earlier result and prevents a late-arriving older version from restoring it.
    """

    input_columns = FEED_COLUMNS
    _VERDICT = {"cluster_id": "bigint", "distance": "double", "status": "string"}

    def __init__(self, spark: SparkSession, output: str, model: Models) -> None:
        super().__init__(spark, output)
        self._model = model
        self._verdicts = KeyedTable(
            spark,
            f"{output}/verdicts",
            {"transfer_id": "bigint", "change_id": "bigint", **self._VERDICT},
            ["transfer_id"],
            merge=lambda rows: get_latest_per_key(rows, ["transfer_id"], "change_id"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_scorable = is_usable(*FEATURE_COLUMNS)
        scored_df = score(get_latest_versions(batch_df), self._model).withColumns(
            {name: when(is_scorable, col(name)) for name in self._VERDICT}
        )
        self._verdicts.upsert(scored_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self._verdicts.read().filter("status IS NOT NULL")


class UnfinishedTransfers(StreamJob):
    """Tracks outbound transfers that have no transfer time yet, or received it after the timeout.

    The detector misses these transfers because it cannot score them without a transfer time. Each batch appends
    a JSON document to ``alerts`` for every transfer that is newly overdue as of the feed's latest ``visible_time``.
    The result also includes transfers that are open but not yet overdue.
    """

    input_columns = FEED_COLUMNS

    def __init__(
        self, spark: SparkSession, output: str, timeout_seconds: int = 600
    ) -> None:
        super().__init__(spark, output)
        self._patience = timeout_seconds * MICROS_PER_SECOND
        self._progress = KeyedTable(
            spark,
            f"{output}/progress",
            {
                "transfer_id": "bigint",
                "opened_time": "timestamp",
                "finished_time": "timestamp",
            },
            ["transfer_id"],
            merge=_aggregate_earliest_times,
        )
        self._alerts = VersionedFolder(spark, f"{output}/alerts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_outbound(stream_df).selectExpr(
            "transfer_id",
            "if(transfer_time IS NULL, visible_time, NULL) AS opened_time",
            "if(transfer_time IS NULL, NULL, visible_time) AS finished_time",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_earliest_times(batch_df)) as updates_df:
            self._progress.upsert(updates_df, batch_id=batch_id)
            if version := self._alerts.begin_batch(batch_id):
                publish(
                    version,
                    "stream",
                    batch_id=batch_id,
                    **self._raise_alerts(version, updates_df),
                )

    def result(self) -> DataFrame:
        return self._suspects(self._progress.read())

    def _raise_alerts(self, version: Version, updates_df: DataFrame) -> dict:
        """Append alerts for newly overdue transfers in ``updates_df`` or left ``waiting`` by earlier batches."""
        previous = self._alerts.latest()
        candidates_df = self._suspects(updates_df)
        (stream_time_micros,) = updates_df.agg(
            unix_micros(F.max(greatest("opened_time", "finished_time")))
        ).first()
        stream_time_micros = max(
            stream_time_micros or 0, previous.details["clock"] if previous else 0
        )
        if previous:
            unchanged_df = previous.read("waiting").join(
                updates_df, "transfer_id", "anti"
            )
            candidates_df = self._suspects(self._progress.matching(updates_df)).union(
                unchanged_df
            )

        end_time = coalesce("finished_time", timestamp_micros(lit(stream_time_micros)))
        is_overdue = micros_between("opened_time", end_time) > self._patience
        with cached(candidates_df), cached(
            filter_new_transfers(
                self._alerts, "alerts", candidates_df.filter(is_overdue)
            )
        ) as new_df:
            alert_count = version.append(
                "alerts", new_df, "json", col("transfer_id"), is_empty=new_df.isEmpty()
            )
            return {
                "clock": stream_time_micros,
                "raised": alert_count,
                "waiting": version.write("waiting", candidates_df.filter(~is_overdue)),
            }

    def _suspects(self, progress_df: DataFrame) -> DataFrame:
        alert_kind = when(isnull("finished_time"), "never_finished").when(
            micros_between("opened_time", "finished_time") > self._patience,
            "finished_late",
        )
        return progress_df.withColumn("alert_kind", alert_kind).filter(
            "alert_kind IS NOT NULL"
        )


class FeedLateness(StreamJob):
    """Tracks change feed lag and duplicate deliveries per hour of ``visible_time``.

    A duplicate is an exact copy of its change, so deduplication only checks changes from the same date.
    """

    input_columns = FEED_COLUMNS
    _LAG_LIMITS = {"over_5s": 5, "over_1h": HOUR, "over_1d": DAY}
    _COUNTS = ("delivered_count", "change_count", *_LAG_LIMITS)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        hour_key = {"hour_start": "timestamp"}
        hourly_columns = hour_key | dict.fromkeys(
            (*self._COUNTS, "max_lag_ms"), "bigint"
        )
        seen_columns = hour_key | {"change_id": "bigint"}
        self._hours = KeyedTable(spark, f"{output}/hours", hourly_columns, [*hour_key])
        self._seen = KeyedTable(
            spark, f"{output}/seen", seen_columns, [*seen_columns], "hour_start"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start = floor_time("visible_time", HOUR).alias("hour_start")
        lag = micros_between("inserted_time", "visible_time").alias("lag")
        return stream_df.select(hour_start, "change_id", lag)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.groupBy(batch_df.columns).agg(count("*").alias("deliveries"))
        ) as changes_df:
            seen_df = self._seen.matching(changes_df).withColumn("is_known", lit(True))
            joined_df = changes_df.join(seen_df, self._seen.keys, "left")
            late_count_exprs = [
                expr(
                    f"count_if(is_known IS NULL AND lag > {limit * MICROS_PER_SECOND}) AS {name}"
                )
                for name, limit in self._LAG_LIMITS.items()
            ]
            hourly_df = joined_df.groupBy("hour_start").agg(
                expr("sum(deliveries) AS delivered_count"),
                expr("count_if(is_known IS NULL) AS change_count"),
                *late_count_exprs,
                expr("max((lag - pmod(lag, 1000)) DIV 1000) AS max_lag_ms"),
            )
            sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
            # Write the IDs last so that a batch retried before then still treats the same changes as new.
            self._hours.accumulate(
                hourly_df,
                [*sum_exprs, F.max("max_lag_ms").alias("max_lag_ms")],
                batch_id,
            )
            self._seen.upsert(changes_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


def _aggregate_earliest_times(rows: DataFrame) -> DataFrame:
    min_exprs = [F.min(name).alias(name) for name in ("opened_time", "finished_time")]
    return rows.groupBy("transfer_id").agg(*min_exprs)
