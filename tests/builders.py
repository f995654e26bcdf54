"""Builders for test rows, DataFrames and models. All timestamps are UTC."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from haulwatch.model import THRESHOLD_PERCENTS, Cluster, Model, Scaler
from haulwatch.schemas import (
    EXPORT_COLUMNS,
    FEED_COLUMNS,
    LOG_POSITIONS,
    LOG_FIELD_COUNT,
    TRANSFER_COLUMNS,
    to_ddl,
)
from haulwatch.session import create_local_frame

START = datetime(2016, 1, 7, 9, 5)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def transfer(seconds: float | None = 0, **overrides: object) -> dict:
    """Build a default outbound transfer record with ``overrides`` applied."""
    timestamp = None if seconds is None else at(seconds)
    defaults = {
        "direction": "send",
        "protocol": "FTP",
        "file_size": 0,
        "transfer_time": 0.0,
        "api": "a",
    }
    return {"inserted_time": timestamp, **defaults, **overrides}


def make_log_df(spark: SparkSession, *transfers: dict) -> DataFrame:
    """Build a transfer log DataFrame. ``transfer_id`` defaults to the 1-based row number."""
    rows = (
        {"transfer_id": transfer_id, **row}
        for transfer_id, row in zip(count(1), transfers)
    )
    return make_df(spark, rows, TRANSFER_COLUMNS)


def make_feed_df(spark: SparkSession, *changes: dict) -> DataFrame:
    """Build a change feed. By default, ``change_id`` counts from 1 and ``visible_time`` is ``inserted_time``."""
    rows = (
        {"change_id": change_id, "visible_time": row["inserted_time"], **row}
        for change_id, row in zip(count(1), changes)
    )
    return make_df(spark, rows, FEED_COLUMNS)


def make_export_line(filler: str = "", **fields: str) -> str:
    """Build an export line from valid defaults, overridden by the raw strings in ``fields``."""
    defaults = {
        "transfer_id": "1",
        "direction": "send",
        "protocol": "FTP",
        "file_size": "100",
        "transfer_time": "0.5",
        "api": "a",
        "inserted_time": "2016-01-07 09:05:00",
    }
    values = [filler] * LOG_FIELD_COUNT
    for name, value in (defaults | fields).items():
        values[LOG_POSITIONS[name]] = value
    return ",".join(values)


def make_export_df(spark: SparkSession, *lines: str) -> DataFrame:
    rows = [
        (line_number, "log.csv", line)
        for line_number, line in enumerate(lines, start=1)
    ]
    return create_local_frame(spark, rows, to_ddl(EXPORT_COLUMNS))


def make_df(
    spark: SparkSession, rows: Iterable[dict], columns: Mapping[str, str]
) -> DataFrame:
    return create_local_frame(
        spark, ([row[name] for name in columns] for row in rows), to_ddl(columns)
    )


def cluster(
    cluster_id: int, size: float, time: float, threshold: float | None
) -> Cluster:
    if threshold is None:
        return Cluster(cluster_id, (0.0, size, time))
    return Cluster(
        cluster_id, (0.0, size, time), 10, dict.fromkeys(THRESHOLD_PERCENTS, threshold)
    )


def make_unscaled_model(*clusters: Cluster) -> Model:
    """Build an FTP-only model that leaves sizes and times unscaled, so distances are easy to check by hand."""
    return Model(
        Scaler(("FTP",), means=(1.0, 0.0, 0.0), stdevs=(0.0, 1.0, 1.0)), clusters
    )


# Flags a zero-byte FTP transfer that takes more than five seconds.
FIVE_SECOND_MODEL = make_unscaled_model(cluster(0, 0.0, 0.0, 5.0))
