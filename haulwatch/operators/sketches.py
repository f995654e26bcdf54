"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

Each partition reduces its rows to a sketch of bounded size, and only sketches are shuffled, so the
size of a group does not matter.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    unix_seconds,
    when,
    xxhash64,
)

from haulwatch.functions.numbers import is_finite
from haulwatch.functions.times import utc_date
from haulwatch.operators.rollups import TIME_PERCENTILES
from haulwatch.operators.validation import filter_outbound

# A percentile's rank error is at most about the group size divided by this value.
_RANK_ACCURACY = 4_000
# Size of a KLL sketch: about 50 kB, with a rank error near 0.15%.
_QUANTILE_SKETCH_K = 2_048
# Log2 of the HyperLogLog bucket count, giving a standard error near 0.6%.
_DISTINCT_BUCKET_BITS = 15
# Number of counters in a frequent-items sketch; counts are overestimated by at most 0.1% of the rows.
_MAX_TRACKED_ITEMS = 3_000


def daily_time_percentiles(log: DataFrame, by: str = "api") -> DataFrame:
    """Estimate the p50, p90 and p99 of transfer time per date and value of ``by``."""
    transfers = _dated(filter_outbound(log, "inserted_time", "transfer_time", by))
    return _approximate_percentiles(
        transfers, ["log_date", by], "transfer_time", TIME_PERCENTILES
    )


def cluster_thresholds(distances: DataFrame) -> DataFrame:
    """Estimate thresholds per cluster. The sketch retains its minimum and maximum, so ``p100`` is exact."""
    quantiles = {f"p{percent}": percent / 100 for percent in (75, 90, 95, 99, 100)}
    estimates = _approximate_percentiles(
        distances, ["cluster_id"], "distance", quantiles
    )
    return estimates.withColumnRenamed("row_count", "training_rows")


def build_daily_sketches(log: DataFrame) -> DataFrame:
    """Compute the row count and a KLL sketch of transfer times per date and protocol."""
    return (
        _dated(filter_outbound(log, "inserted_time", "protocol", "transfer_time"))
        .groupBy("log_date", "protocol")
        .agg(
            count("*").alias("row_count"),
            kll_sketch_agg_double("transfer_time", _QUANTILE_SKETCH_K).alias("sketch"),
        )
    )


def trailing_percentiles(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Merge ``build_daily_sketches`` output to estimate percentiles over the ``days`` ending on each date."""
    merged = (
        daily_sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy(date_add("log_date", "age").alias("log_date"), "protocol")
        .agg(
            F.min("age").alias("youngest"),
            F.sum("row_count").alias("row_count"),
            kll_merge_agg_double("sketch").alias("sketch"),
        )
        .filter("youngest = 0")
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in TIME_PERCENTILES.items()
    ]
    return merged.select("log_date", "protocol", "row_count", *estimates)


def estimate_daily_view_sizes(log: DataFrame) -> DataFrame:
    """Estimate the number of documents per date in each of the three rollup views."""
    second = unix_seconds("inserted_time")

    def estimate_doc_count(condition: Column, *keys: str) -> Column:
        key_hash = when(condition, xxhash64(second, *keys))
        return hll_sketch_estimate(hll_sketch_agg(key_hash, _DISTINCT_BUCKET_BITS))

    has_protocol = isnotnull("protocol")
    is_scorable = has_protocol & is_finite("transfer_time")
    return (
        _dated(filter_outbound(log, "inserted_time", "file_size"))
        .groupBy("log_date")
        .agg(
            count("*").alias("row_count"),
            estimate_doc_count(is_scorable, "protocol", "file_size").alias(
                "transferstats_docs"
            ),
            estimate_doc_count(has_protocol, "protocol").alias("protocolview_docs"),
            estimate_doc_count(isnotnull("api"), "api").alias("apiview_docs"),
        )
    )


def find_frequent_sizes(log: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the file sizes that account for at least ``min_percent`` of a protocol's rows.

    The sketch never undercounts, so there are no false negatives.
    """
    num_candidates = 2 * 100 // min_percent
    return (
        filter_outbound(log, "protocol", "file_size")
        .groupBy("protocol")
        .agg(
            count("*").alias("protocol_rows"),
            expr(
                f"approx_top_k(file_size, {num_candidates}, {_MAX_TRACKED_ITEMS}) AS sizes"
            ),
        )
        .selectExpr(
            "protocol", "inline(sizes) AS (file_size, estimated_count)", "protocol_rows"
        )
        .filter(f"100 * estimated_count >= {min_percent} * protocol_rows")
    )


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("log_date", utc_date("inserted_time"))


def _approximate_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    estimates = percentile_approx(value_col, list(quantiles.values()), _RANK_ACCURACY)
    percentile_cols = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return df.groupBy(*keys).agg(count("*").alias("row_count"), *percentile_cols)
