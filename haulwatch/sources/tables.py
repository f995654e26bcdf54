"""Batch and streaming readers for the Parquet input tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulwatch.model import Model, Scaler
from haulwatch.operators.validation import mark_date_partitioned, get_time_bounds
from haulwatch.schemas import (
    EXPORT_COLUMNS,
    FEED_COLUMNS,
    TRANSFER_COLUMNS,
    conform_to_schema,
    to_ddl,
)
from haulwatch.sources.keyed_table import KeyedTable
from haulwatch.sources.model_store import import_model, import_scaler
from haulwatch.sources.versions import VersionedFolder

DECLARED_SCHEMAS = {
    "scan_cursor": "insertedtime timestamp",
    "model_protocols": "protocol string, idx bigint",
    "model_scaler": "idx bigint, feature string, mean double, stdev double",
    "model_centroids": "cluster_id bigint, center array<double>",
    "model_distances": "cluster_id bigint, distance double",
}
_SMALL_MODEL_TABLES = ("model_protocols", "model_scaler", "model_centroids")


def read_table(
    spark: SparkSession, path: str, columns: Mapping[str, str] = TRANSFER_COLUMNS
) -> DataFrame:
    """Read a Parquet file or folder and validate its schema against ``columns``."""
    return conform_to_schema(spark.read.parquet(path), columns)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log from plain Parquet, a stored copy, or the output of an extract, ingest or archive job."""
    latest_version = VersionedFolder(spark, path).latest()
    if latest_version is None:
        return read_table(spark, path)
    if "parts" in latest_version.details:
        return log_copy_table(spark, path).read()
    transfers = latest_version.read("transfers")
    return (
        mark_date_partitioned(transfers)
        if "log_date" in transfers.columns
        else transfers
    )


def latest_cursor(df: DataFrame) -> datetime | None:
    """Return a detector's polling cursor: the latest timestamp in the first column, or None if ``df`` is empty."""
    return get_time_bounds(
        conform_to_schema(df.select(df[0].alias("cursor")), {"cursor": "timestamp"}),
        "cursor",
    )[1]


def log_copy_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table for a copy of the log, which tracks each row's last change ID and origin."""
    columns = {**TRANSFER_COLUMNS, "last_change_id": "bigint", "origin": "string"}
    return KeyedTable(spark, folder, columns, ["transfer_id"])


def read_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] = TRANSFER_COLUMNS,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving Parquet files in a folder.

    Each micro-batch reads at most ``files_per_batch`` files, so a large backlog is split across batches.
    """
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class DataFolder:
    """A folder containing the hub's tables, each a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def log(self) -> DataFrame:
        """Read ``transfer_log``, which has one row per transfer."""
        return read_table(self.spark, self._locate("transfer_log"))

    def feed(self) -> DataFrame:
        """Read ``transfer_feed``, the change feed of transfer versions that reached the log later."""
        return read_table(self.spark, self._locate("transfer_feed"), FEED_COLUMNS)

    def export_lines(self) -> DataFrame:
        """Read ``export_lines``, another server's log exported as comma-separated text."""
        return read_table(self.spark, self._locate("export_lines"), EXPORT_COLUMNS)

    def log_stream(self) -> DataFrame:
        """Read the log as a stream."""
        return read_stream(self.spark, self._locate("transfer_log"))

    def feed_stream(self) -> DataFrame:
        """Read the change feed as a stream."""
        return read_stream(self.spark, self._locate("transfer_feed"), FEED_COLUMNS)

    def export_stream(self) -> DataFrame:
        """Read the exported lines as a stream."""
        return read_stream(self.spark, self._locate("export_lines"), EXPORT_COLUMNS)

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from ``DECLARED_SCHEMAS``."""
        return self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
            self._locate(name)
        )

    def cursor(self) -> datetime | None:
        """Return the detector's polling cursor, or None before its first run."""
        return latest_cursor(self.table("scan_cursor"))

    def scaler(self) -> Scaler:
        """Load the saved vocabulary and scaler."""
        return import_scaler(self.table("model_protocols"), self.table("model_scaler"))

    def centers(self) -> Model:
        """Load the saved model without thresholds, which avoids reading its training distances."""
        return import_model(*map(self.table, _SMALL_MODEL_TABLES))

    def model(self) -> Model:
        """Load the full saved model, including thresholds."""
        return import_model(
            *map(self.table, _SMALL_MODEL_TABLES), self.table("model_distances")
        )

    def _locate(self, table: str) -> str:
        return f"{str(self.path).rstrip('/')}/{table}.parquet"
