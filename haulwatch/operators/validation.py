"""Row validation, filters and rejection reasons for the transfer log.

Each job specifies its required columns. A row with a null in one is excluded from that job only, so
an in-progress transfer counts towards volumes even though it has no transfer time yet.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    isnull,
    unix_micros,
    when,
)

from haulwatch.functions.numbers import is_finite
from haulwatch.functions.times import as_utc, from_micros, timestamp_literal, utc_date
from haulwatch.schemas import TRANSFER_COLUMNS

OUTBOUND = "send"

FEATURE_COLUMNS = ("protocol", "file_size", "transfer_time")
DETECTION_COLUMNS = ("inserted_time", *FEATURE_COLUMNS)
CHECKED_COLUMNS = (*DETECTION_COLUMNS, "api")

_DATE_PARTITION_METADATA = {"utc_date_of": "inserted_time"}


def is_usable(*required_columns: str) -> Column:
    """Match outbound rows with non-null required columns and, if required, a finite ``transfer_time``."""
    conditions = [
        col("direction") == OUTBOUND,
        *(isnotnull(name) for name in required_columns),
    ]
    if "transfer_time" in required_columns:
        conditions.append(is_finite("transfer_time"))
    return reduce(and_, conditions)


def filter_outbound(log_df: DataFrame, *required_columns: str) -> DataFrame:
    """Return outbound rows with a valid value in every required column."""
    return log_df.filter(is_usable(*required_columns))


def filter_scorable(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return outbound rows that have all the features needed for training and scoring.

    Only ``TRANSFER_COLUMNS`` and ``extra_columns`` are selected, to avoid collisions with scoring columns.
    """
    return filter_outbound(log_df, *FEATURE_COLUMNS).select(
        *TRANSFER_COLUMNS, *extra_columns
    )


def filter_scorable_with_timestamp(log_df: DataFrame) -> DataFrame:
    """Return scorable rows with a non-null ``inserted_time``."""
    return filter_outbound(log_df, *DETECTION_COLUMNS).select(*TRANSFER_COLUMNS)


def get_rejected_rows(
    log_df: DataFrame, required_columns: Sequence[str] = CHECKED_COLUMNS
) -> DataFrame:
    """Return the outbound rows that ``filter_outbound`` rejects, with an array of reasons."""
    reasons = [when(isnull(name), f"no_{name}") for name in required_columns]
    if "transfer_time" in required_columns:
        reasons.append(when(~is_finite("transfer_time"), "non_finite_time"))
    return (
        filter_outbound(log_df)
        .filter(coalesce(*reasons).isNotNull())
        .select(*TRANSFER_COLUMNS, array_compact(array(*reasons)).alias("reasons"))
    )


def mark_date_partitioned(log_df: DataFrame) -> DataFrame:
    """Mark ``log_date`` as the UTC date of ``inserted_time`` (unchecked) to enable partition pruning."""
    return log_df.withMetadata("log_date", _DATE_PARTITION_METADATA)


def log_date_column(log_df: DataFrame) -> Column:
    """Return the UTC date of ``inserted_time``, using ``log_date`` if ``mark_date_partitioned`` was applied."""
    is_partitioned = (
        "log_date" in log_df.columns
        and log_df.schema["log_date"].metadata == _DATE_PARTITION_METADATA
    )
    return col("log_date") if is_partitioned else utc_date("inserted_time")


def filter_time_range(log_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return rows with ``start <= inserted_time < end``, so adjacent ranges never overlap."""
    timestamp = col("inserted_time")
    inclusive_end = as_utc(end) - timedelta(microseconds=1)
    in_date_range = log_date_column(log_df).between(
        utc_date(timestamp_literal(start)), utc_date(timestamp_literal(inclusive_end))
    )
    return log_df.filter(
        (timestamp >= timestamp_literal(start))
        & (timestamp < timestamp_literal(end))
        & in_date_range
    )


def filter_dates(log_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter to the UTC ``dates``, which must be ascending. Supports partition and row group pruning."""
    if not dates:
        return log_df.limit(0)
    start = datetime.combine(dates[0], time.min)
    end = datetime.combine(dates[-1], time.max)
    return log_df.filter(
        col("inserted_time").between(timestamp_literal(start), timestamp_literal(end))
        & log_date_column(log_df).isin(dates)
    )


def collect_distinct_dates(df: DataFrame, date_column: Column | str) -> list[date]:
    """Collect the distinct non-null dates, ascending. Result size is bounded by days, not row count."""
    return sorted(
        day for (day,) in df.select(date_column).dropna().distinct().collect()
    )


def get_time_bounds(
    df: DataFrame, column: str = "inserted_time"
) -> tuple[datetime | None, datetime | None]:
    """Return the min and max of a timestamp column, or (None, None) if it has no non-null values."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(column)), unix_micros(F.max(column))
    ).first()
    return from_micros(min_micros), from_micros(max_micros)
