"""Traffic views and feature moments, updated incrementally from a stream of log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from haulwatch.jobs.refresh import PERCENTILE_VIEW, VOLUME_VIEWS
from haulwatch.operators import rollups
from haulwatch.operators.features import moment_aggregates
from haulwatch.operators.validation import filter_scorable
from haulwatch.session import cached
from haulwatch.sources.keyed_table import KeyedTable
from haulwatch.streaming.job import StreamJob


class VolumeViews(StreamJob):
    """Maintains per-second volumes by protocol and by API. Late rows update the stored documents."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._views = VOLUME_VIEWS.table(spark, f"{output}/views")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._views.accumulate(
            rollups.volume_views(batch_df), rollups.volume_merge_aggregates(), batch_id
        )

    def result(self) -> DataFrame:
        return self._views.read()


class TransferStats(StreamJob):
    """Maintains the exact per-second percentile view. Late rows update the stored documents.

    Percentiles are not mergeable, so each group's transfer times are kept in a second table. Groups
    affected by a batch are recomputed from their stored and new transfer times.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        group_keys = PERCENTILE_VIEW.keys
        view_columns = {**group_keys, "row_count": "bigint", **PERCENTILE_VIEW.values}
        transfer_time_keys = {**group_keys, "transfer_time": "double"}
        self._view = KeyedTable(
            spark, f"{output}/view", view_columns, [*group_keys], "second_start"
        )
        self._times = KeyedTable(
            spark,
            f"{output}/times",
            {**transfer_time_keys, "copies": "bigint"},
            [*transfer_time_keys],
            "second_start",
            merge=_sum_transfer_time_counts,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return rollups.select_transfer_times(stream_df).withColumn("copies", lit(1))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_sum_transfer_time_counts(batch_df)) as new_times_df:
            combined_df = self._times.matching(
                new_times_df, on=rollups.STATS_KEYS
            ).unionByName(new_times_df)
            # Write the transfer times last so that a batch retried before then reads the same stored values.
            self._view.upsert(
                rollups.time_percentiles(combined_df, rollups.STATS_KEYS, "copies"),
                batch_id=batch_id,
            )
            self._times.upsert(new_times_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self._view.read()


class FeatureMoments(StreamJob):
    """Maintains the running count, mean and standard deviation of size and time per protocol, for a new scaler.

    The state is only a few values per protocol, so it stays in Spark's state store.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        moment_columns = dict.fromkeys(
            ("size_mean", "size_stdev", "time_mean", "time_stdev"), "double"
        )
        columns = {"protocol": "string", "row_count": "bigint", **moment_columns}
        self._moments = KeyedTable(spark, f"{output}/moments", columns, ["protocol"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_scorable(stream_df).groupBy("protocol").agg(*moment_aggregates())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            # Spark saves state only when the batch is computed, so force evaluation even if the table already has it.
            updates_df.count()
            self._moments.upsert(updates_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self._moments.read()


def _sum_transfer_time_counts(times: DataFrame) -> DataFrame:
    return times.groupBy(*rollups.STATS_KEYS, "transfer_time").agg(
        F.sum("copies").alias("copies")
    )
