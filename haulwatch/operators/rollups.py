"""Time-based rollups of outbound traffic: transfer-time percentiles and byte volumes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from haulwatch.functions.numbers import is_finite, power_of_two_floor
from haulwatch.functions.times import (
    GRAINS,
    HOUR,
    SECOND,
    floor_time,
    to_local_time,
    time_label,
    utc_date,
)
from haulwatch.operators.joins import GROUP_LIMIT
from haulwatch.operators.percentiles import ranked_percentiles
from haulwatch.operators.validation import (
    FEATURE_COLUMNS,
    filter_outbound,
    filter_scorable_with_timestamp,
)
from haulwatch.schemas import TRANSFER_COLUMNS

TIME_PERCENTILES = {"percentile50": 0.5, "percentile90": 0.9, "percentile99": 0.99}
VOLUME_MEASURES = ("totaltransfer", "mintransfer", "maxtransfer")
# The two volume views and the log column that each groups by.
VOLUME_VIEWS = {"protocolview": "protocol", "apiview": "api"}

STATS_KEYS = ("second_start", "protocol", "filesize")
COARSE_GRAINS = ("minute", "hour", "day")


def bucket(grain: str = "second") -> Column:
    """Truncate ``inserted_time`` to the UTC second, minute, hour or day, aliased as ``<grain>_start``."""
    return floor_time("inserted_time", GRAINS[grain]).alias(f"{grain}_start")


def select_transfer_times(log: DataFrame, grain: str = "second") -> DataFrame:
    """Select each transfer's grouping keys and transfer time as input to the percentile view."""
    filesize = col("file_size").alias("filesize")
    return filter_scorable_with_timestamp(log).select(
        bucket(grain), "protocol", filesize, "transfer_time"
    )


def time_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    weight_col: str | None = None,
    group_limit: int | None = GROUP_LIMIT,
    total_rows: int = 0,
) -> DataFrame:
    """Compute ``row_count`` and the exact p50, p90 and p99 of ``transfer_time`` per group."""
    return ranked_percentiles(
        df, keys, "transfer_time", TIME_PERCENTILES, weight_col, group_limit, total_rows
    )


def transfer_stats(log: DataFrame, grain: str = "second") -> DataFrame:
    """Compute transfer-time percentiles per time bucket, protocol and exact file size."""
    return time_percentiles(
        select_transfer_times(log, grain), [f"{grain}_start", "protocol", "filesize"]
    )


def transfer_stats_by_grain(
    log: DataFrame, grains: Sequence[str] = COARSE_GRAINS
) -> DataFrame:
    """Compute the percentile view at several grains, each directly from the raw transfers."""
    transfers = select_transfer_times(log).select(
        "*", _explode_grains("second_start", grains)
    )
    return time_percentiles(
        transfers, ["grain", "bucket_start", "protocol", "filesize"]
    )


def size_band_percentiles(log: DataFrame) -> DataFrame:
    """Compute hourly percentiles per protocol and power-of-two size band."""
    transfers = select_transfer_times(log, "hour").withColumn(
        "size_band", power_of_two_floor(col("filesize"))
    )
    return time_percentiles(transfers, ["hour_start", "protocol", "size_band"])


def aggregate_volume(log: DataFrame, by: str, grain: str = "second") -> DataFrame:
    """Compute the total, minimum and maximum file size per time bucket and value of the ``by`` column."""
    transfers = filter_outbound(log, "inserted_time", "file_size", by)
    return transfers.groupBy(bucket(grain), by).agg(*_volume_aggregates())


def volume_views(log: DataFrame, grain: str = "second") -> DataFrame:
    """Compute both volume views and their ``row_count`` in one scan, labeled by ``view_name``."""
    return (
        _explode_volume_views(log, grain)
        .groupBy("view_name", f"{grain}_start", "group_value")
        .agg(count("*").alias("row_count"), *_volume_aggregates())
    )


def volume_merge_aggregates() -> list[Column]:
    """Return the expressions that merge a group's partial volume aggregates."""
    total_col, min_col, max_col = VOLUME_MEASURES
    return [
        F.sum(total_col).alias(total_col),
        F.min(min_col).alias(min_col),
        F.max(max_col).alias(max_col),
    ]


def volume_by_grain(log: DataFrame, grains: Sequence[str] = COARSE_GRAINS) -> DataFrame:
    """Compute both volume views at several grains. The log is aggregated once, at the finest grain."""
    finest_grain = min(grains, key=GRAINS.__getitem__)
    return (
        volume_views(log, finest_grain)
        .select("*", _explode_grains(f"{finest_grain}_start", grains))
        .groupBy("view_name", "grain", "bucket_start", "group_value")
        .agg(F.sum("row_count").alias("row_count"), *volume_merge_aggregates())
    )


def daily_report(log: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Report the volume, transfer-time percentiles and peak second per local date and protocol.

    When clocks go back, seconds with the same local time are merged. Ties for the peak go to the earliest.
    """
    keys = ["local_date", "protocol"]
    local_time = to_local_time("inserted_time", time_zone)
    transfers = filter_outbound(log, "inserted_time", "protocol", "file_size").select(
        utc_date(local_time).alias("local_date"),
        floor_time(local_time, SECOND).alias("second"),
        *FEATURE_COLUMNS,
    )
    daily_totals = (
        transfers.groupBy(*keys, "second")
        .agg(count("*").alias("row_count"), F.sum("file_size").alias("bytes"))
        .groupBy(keys)
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(bytes) AS totaltransfer"),
            time_label(expr("min_by(second, struct(~bytes, second))")).alias(
                "peak_insertedat"
            ),
            expr("max(bytes) AS peak_transfer"),
        )
    )
    percentiles = time_percentiles(
        transfers.filter(is_finite("transfer_time")), keys
    ).drop("row_count")
    return daily_totals.join(percentiles, keys, "left").select(
        *keys,
        "row_count",
        "totaltransfer",
        *TIME_PERCENTILES,
        "peak_insertedat",
        "peak_transfer",
    )


def rank_top_senders(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's top protocols and APIs by bytes sent, with their share of the volume."""
    partition_keys = ["hour_start", "ranked_by"]
    ranked_by = when(col("view_name") == "apiview", "api").otherwise("protocol")
    totals = volume_views(log, "hour").select(
        "hour_start", ranked_by.alias("ranked_by"), "group_value", "totaltransfer"
    )
    # A window sum would need all of an hour's groups in one task. Computed separately, the sum is
    # pre-aggregated and the ranking shuffles only the top N rows of each partition.
    hourly_totals = totals.groupBy(partition_keys).agg(
        F.sum("totaltransfer").alias("overall")
    )
    rank_window = Window.partitionBy(partition_keys).orderBy(
        desc("totaltransfer"), "group_value"
    )
    share = try_divide("totaltransfer", "overall").alias("volume_share")
    return (
        totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(hourly_totals, partition_keys)
        .select(*partition_keys, "place", "group_value", "totaltransfer", share)
    )


def reconcile_volume_views(log: DataFrame) -> DataFrame:
    """Return the seconds whose volume differs between the two views, with the bytes missing from each."""
    conditions = {
        "protocol_total": "protocol IS NOT NULL",
        "api_total": "api IS NOT NULL",
        "size_without_api": "protocol IS NOT NULL AND api IS NULL",
        "size_without_protocol": "api IS NOT NULL AND protocol IS NULL",
    }
    sums = [
        expr(f"sum(if({condition}, file_size, 0)) AS {name}")
        for name, condition in conditions.items()
    ]
    per_second = (
        filter_outbound(log, "inserted_time", "file_size").groupBy(bucket()).agg(*sums)
    )
    return per_second.filter("protocol_total != api_total")


def find_duplicate_transfers(log: DataFrame) -> DataFrame:
    """Find groups of outbound rows that differ only by id, with the extra bytes the duplicates add."""
    dedup_keys = [
        name for name in TRANSFER_COLUMNS if name not in ("transfer_id", "direction")
    ]
    return (
        filter_outbound(log, "inserted_time", "file_size")
        .groupBy(dedup_keys)
        .agg(
            F.min("transfer_id").alias("first_transfer_id"),
            count("*").alias("row_count"),
        )
        .filter("row_count > 1")
        .selectExpr(
            "first_transfer_id",
            *dedup_keys,
            "row_count",
            "(row_count - 1) * file_size AS extra_bytes",
        )
    )


def detect_traffic_spikes(
    log: DataFrame, lookback_seconds: int = 60, factor: int = 5, min_rows: int = 10
) -> DataFrame:
    """Return the seconds with at least ``min_rows`` transfers and over ``factor`` times the trailing rate.

    The data is partitioned into time blocks that are evaluated in parallel. The last seconds of each
    block are replicated into the next, where they only fill the lookback window.
    """
    block_seconds = max(HOUR, lookback_seconds)
    per_second = (
        filter_outbound(log, "inserted_time")
        .groupBy(unix_seconds("inserted_time").alias("second"))
        .agg(
            count("*").alias("row_count"),
            expr("coalesce(sum(file_size), 0) AS totaltransfer"),
        )
    )
    source_block = floor(col("second") / block_seconds)
    last_block = floor((col("second") + lookback_seconds) / block_seconds)
    lookback_window = (
        Window.partitionBy("block")
        .orderBy("second")
        .rangeBetween(-lookback_seconds, -1)
    )
    row_count = col("row_count")
    return (
        per_second.withColumn("block", explode(sequence(source_block, last_block)))
        .withColumn(
            "previous_count", coalesce(F.sum(row_count).over(lookback_window), lit(0))
        )
        .filter((col("block") == source_block) & (row_count >= min_rows))
        .filter(row_count * lookback_seconds > col("previous_count") * factor)
        .selectExpr(
            "timestamp_seconds(second) AS second_start",
            "row_count",
            "previous_count",
            "totaltransfer",
        )
    )


def _volume_aggregates() -> list[Column]:
    agg_funcs = (F.sum, F.min, F.max)
    return [
        func("file_size").alias(name) for func, name in zip(agg_funcs, VOLUME_MEASURES)
    ]


def _explode_volume_views(log: DataFrame, grain: str) -> DataFrame:
    """Explode each transfer into one row per volume view, dropping null grouping keys."""
    stack_args = ", ".join(
        f"'{view}', {column}" for view, column in VOLUME_VIEWS.items()
    )
    stack_expr = expr(
        f"stack({len(VOLUME_VIEWS)}, {stack_args}) AS (view_name, group_value)"
    )
    exploded = filter_outbound(log, "inserted_time", "file_size").select(
        bucket(grain), "file_size", stack_expr
    )
    return exploded.filter("group_value IS NOT NULL")


def _explode_grains(time_col: str, grains: Sequence[str]) -> Column:
    """Return a generator column that emits one (grain, bucket_start) row per grain."""
    buckets = [
        struct(
            lit(grain).alias("grain"),
            floor_time(time_col, GRAINS[grain]).alias("bucket_start"),
        )
        for grain in grains
    ]
    return inline(array(*buckets))
