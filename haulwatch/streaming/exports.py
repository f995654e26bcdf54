"""Streaming ingestion of exported log lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.jobs.reporting import publish
from haulwatch.operators import exports
from haulwatch.schemas import EXPORT_COLUMNS
from haulwatch.session import cached, run_in_parallel
from haulwatch.sources.keyed_table import KeyedTable
from haulwatch.sources.versions import VersionedFolder
from haulwatch.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Appends valid lines to a typed table, quarantines invalid lines, and maintains per-file counts.

    A batch's valid and invalid lines are committed atomically, so each line is in exactly one dataset.
    """

    input_columns = EXPORT_COLUMNS
    _COUNTS = ("good_count", "bad_count", "outbound_count")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        columns = {"export_file": "string", **dict.fromkeys(self._COUNTS, "bigint")}
        self._batches = VersionedFolder(spark, f"{output}/batches")
        self._tally = KeyedTable(spark, f"{output}/tally", columns, ["export_file"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return exports.parse_lines(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            if version := self._batches.begin_batch(batch_id):
                valid_count, invalid_count = run_in_parallel(
                    self.spark,
                    partial(
                        version.append,
                        "transfers",
                        exports.select_valid_lines(parsed_df),
                    ),
                    partial(
                        version.append,
                        "quarantine",
                        exports.select_invalid_lines(parsed_df),
                    ),
                )
                publish(
                    version,
                    "stream",
                    batch_id=batch_id,
                    kept=valid_count,
                    quarantined=invalid_count,
                )
            sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
            self._tally.accumulate(
                exports.count_lines_per_file(parsed_df), sum_exprs, batch_id
            )

    def result(self) -> DataFrame:
        return self._tally.read()

    def transfers(self) -> DataFrame:
        """Return the typed rows of all valid lines ingested so far."""
        return self._batches.current().read("transfers")

    def quarantine(self) -> DataFrame:
        """Return all lines quarantined so far, with their file, text and rejection reason."""
        return self._batches.current().read("quarantine")
