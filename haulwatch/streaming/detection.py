"""Anomaly detection on a stream of log rows, with a model that is loaded once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from haulwatch.functions.times import MINUTE, add_seconds, floor_time, timestamp_literal
from haulwatch.jobs.detection import Alerting, read_anomalies, append_anomalies
from haulwatch.jobs.reporting import publish
from haulwatch.operators import episodes
from haulwatch.operators.alerts import FLAGGED_RATE, alert_count_aggregates
from haulwatch.operators.changes import diff_snapshots
from haulwatch.operators.scoring import Models, score
from haulwatch.operators.validation import (
    filter_scorable_with_timestamp,
    get_time_bounds,
)
from haulwatch.session import cached
from haulwatch.sources.keyed_table import KeyedTable
from haulwatch.sources.versions import VersionedFolder
from haulwatch.streaming.job import StreamJob


class Anomalies(StreamJob):
    """Appends and sends a document for each flagged transfer, and reports per-batch counts."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: Models,
        alerting: Alerting = Alerting(),
    ) -> None:
        super().__init__(spark, output)
        self._model, self._alerting = model, alerting
        self._batches = VersionedFolder(spark, f"{output}/batches")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if version := self._batches.begin_batch(batch_id):
            counts = append_anomalies(version, batch_df, self._model, self._alerting)
            publish(version, "stream", batch_id=batch_id, **counts)

    def result(self) -> DataFrame:
        return read_anomalies(self._batches)


class AnomalyRate(StreamJob):
    """Computes the rate of flagged transfers per protocol over sliding windows with a one-minute slide."""

    def __init__(
        self, spark: SparkSession, output: str, model: Models, window_minutes: int = 5
    ) -> None:
        super().__init__(spark, output)
        self._model, self._minutes = model, window_minutes
        keys = {"period_start": "timestamp", "protocol": "string"}
        columns = {**keys, "checked_count": "bigint", "flagged_count": "bigint"}
        self._periods = KeyedTable(
            spark, f"{output}/periods", columns, [*keys], "period_start"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        minute = floor_time("inserted_time", MINUTE).alias("minute")
        return score(filter_scorable_with_timestamp(stream_df), self._model).select(
            minute, "protocol", "is_flagged"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by minute so that counts, rather than raw rows, are exploded across windows.
        window_starts = array(
            *(
                add_seconds("minute", -offset * MINUTE)
                for offset in range(self._minutes)
            )
        )
        counts_df = batch_df.groupBy("minute", "protocol").agg(
            *alert_count_aggregates()
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("checked_count", "flagged_count")
        ]
        self._periods.accumulate(
            counts_df.withColumn("period_start", explode(window_starts)),
            sum_exprs,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._periods.read().selectExpr("*", FLAGGED_RATE)


class AnomalyEpisodes(StreamJob):
    """Sessionizes each protocol's flagged transfers into episodes, so that a burst produces one alert.

    A late row can extend an episode or merge two. Each batch is therefore merged with nearby stored
    episodes, and any that are changed or merged into another are replaced.
    """

    _KEYS = {"protocol": "string", "first_time": "timestamp"}
    _VALUES = {
        "last_time": "timestamp",
        "flagged_count": "bigint",
        "max_distance": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: Models,
        gap_seconds: int = episodes.EPISODE_GAP_SECONDS,
    ) -> None:
        super().__init__(spark, output)
        self._model, self._gap = model, gap_seconds
        columns = self._KEYS | self._VALUES
        self._episodes = KeyedTable(spark, f"{output}/episodes", columns, [*self._KEYS])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scored_df = score(filter_scorable_with_timestamp(stream_df), self._model)
        return scored_df.filter("is_flagged").select(
            "protocol", "inserted_time", "distance"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            episodes.build_episode_fragments(batch_df, self._gap)
        ) as fragments_df:
            earliest, latest = get_time_bounds(fragments_df, "first_time")
            if earliest is None:
                return
            # A fragment is shorter than the gap, so it cannot merge with an episode two gaps after its start.
            nearby_df = self._episodes.read().filter(
                (
                    col("last_time")
                    >= add_seconds(timestamp_literal(earliest), -self._gap)
                )
                & (
                    col("first_time")
                    <= add_seconds(timestamp_literal(latest), 2 * self._gap)
                )
            )
            merged_df = episodes.merge_episodes(
                nearby_df.unionByName(fragments_df), self._gap
            )
            changes_df = diff_snapshots(
                nearby_df, merged_df, [*self._KEYS], [*self._VALUES]
            )
            self._episodes.upsert(changes_df, col("change_kind") == "delete", batch_id)

    def result(self) -> DataFrame:
        return self._episodes.read()
