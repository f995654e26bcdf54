"""Base class for the streaming jobs.

Jobs must handle arbitrarily late data, which rules out watermarks. To avoid unbounded state on the
executors, each job persists its state in its own tables.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulwatch.functions.times import POLL_SECONDS
from haulwatch.schemas import TRANSFER_COLUMNS, conform_to_schema


class StreamJob(ABC):
    """A streaming job whose tables and checkpoint share one output folder.

    On restart, Spark replays the interrupted batch. Every table commits a batch's rows together with
    its batch ID and skips batches it has already committed, so each row takes effect exactly once.
    """

    input_columns = TRANSFER_COLUMNS
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, str(output)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, stream_df: DataFrame, follow: bool = True) -> StreamingQuery:
        """Start the query. With ``follow`` it polls for new rows; otherwise it stops after the available data."""
        trigger = (
            {"processingTime": f"{POLL_SECONDS} seconds"}
            if follow
            else {"availableNow": True}
        )
        return (
            self.prepare(conform_to_schema(stream_df, self.input_columns))
            .writeStream.foreachBatch(self.store)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df, follow=False).awaitTermination()
        return self.result()
