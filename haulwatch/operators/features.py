"""Convert transfers to standardised feature vectors.

Spark ML's encoder and scaler would produce different distances: OneHotEncoder drops a category, and
StandardScaler divides by the sample standard deviation and zeroes out constant features.

Several functions here and in scoring and training handle multiple models at once. They take a
mapping and ``by``, the column that holds each row's key into it. A single model uses the key None.
"""

from collections import defaultdict
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from haulwatch.functions.numbers import stable_mean, stable_stdev
from haulwatch.model import MAX_PROTOCOLS, PROTOCOL_FEATURE_PREFIX, Scaler
from haulwatch.operators.skew import with_running_sum
from haulwatch.operators.slots import Slots, constant_array
from haulwatch.session import checkpoint, collect_at_most

EMPTY_SCALER = Scaler(protocols=(), means=(0.0, 0.0), stdevs=(0.0, 0.0))


def vocabulary(df: DataFrame) -> DataFrame:
    """Return each protocol with its row count and vector index, assigned in code point order."""
    counts_df = df.groupBy("protocol").agg(F.count("*").alias("row_count"))
    ranked_df = with_running_sum(
        counts_df, "place", lit(1), keys=[], order="protocol", block=F.ascii("protocol")
    )
    return ranked_df.selectExpr("protocol", "place - 1 AS idx", "row_count")


def moment_aggregates() -> list[Column]:
    """Return aggregates for the row count and the mean and population standard deviation of size and time."""
    return [
        F.count("*").alias("row_count"),
        stable_mean("file_size").alias("size_mean"),
        stable_stdev("file_size").alias("size_stdev"),
        stable_mean("transfer_time").alias("time_mean"),
        stable_stdev("transfer_time").alias("time_stdev"),
    ]


def fit_scaler(df: DataFrame) -> Scaler:
    """Fit a scaler (vocabulary and moments) on scorable rows, or return ``EMPTY_SCALER`` if there are none."""
    return fit_scalers(df).get(None, EMPTY_SCALER)


def fit_scalers(df: DataFrame, by: str | None = None) -> dict[Hashable, Scaler]:
    """Fit a scaler for each value of ``by`` in a single pre-aggregated scan.

    One-hot columns are never built: their mean and standard deviation follow from each protocol's frequency.
    """
    moments_df = _moments_by_protocol(df, col(by) if by else lit(None).cast("int"))
    totals, protocol_counts = {}, defaultdict(dict)
    # Each scaler has one totals row and at least one protocol row, hence twice the protocol limit.
    for row in collect_at_most(moments_df, 2 * MAX_PROTOCOLS, "protocols and totals"):
        if row.protocol is None:
            totals[row.scope] = row
        else:
            protocol_counts[row.scope][row.protocol] = row.row_count

    scalers = {}
    for scope, total in sorted(totals.items()):
        protocols, counts = zip(*sorted(protocol_counts[scope].items()))
        n = total.row_count
        means = [count / n for count in counts]
        stdevs = [(count * (n - count)) ** 0.5 / n for count in counts]
        scalers[scope] = Scaler(
            protocols,
            (*means, total.size_mean, total.time_mean),
            (*stdevs, total.size_stdev, total.time_stdev),
            n,
        )
    return scalers


def compute_feature_moments(df: DataFrame) -> DataFrame:
    """Return the scaler's ``row_count``, ``mean`` and ``stdev`` per ``feature``, for any number of protocols."""
    moments_df = checkpoint(_moments_by_protocol(df, lit(0)))
    totals_df = moments_df.filter("protocol IS NULL")
    total_rows = sum(row.row_count for row in totals_df.collect())
    unpivot_sql = "stack(2, 'file_size', size_mean, size_stdev, 'transfer_time', time_mean, time_stdev)"
    protocols_df = moments_df.filter("protocol IS NOT NULL").selectExpr(
        f"concat('{PROTOCOL_FEATURE_PREFIX}', protocol) AS feature",
        f"row_count / {total_rows or 1} AS mean",
        f"sqrt(double(row_count) * ({total_rows}L - row_count)) / {total_rows or 1} AS stdev",
    )
    return protocols_df.union(totals_df.selectExpr(unpivot_sql)).selectExpr(
        "feature", f"{total_rows}L AS row_count", "mean", "stdev"
    )


def merge_moments(
    old_df: DataFrame, old_row_count: int, new_df: DataFrame
) -> DataFrame:
    """Merge two ``compute_feature_moments`` results, marking features found only in ``new_df`` as ``is_new``.

    A protocol missing from one side is treated as 0 in all of that side's rows.
    """
    total_rows = old_row_count + sum(row.row_count for row in new_df.take(1))
    new_weight = f"{(total_rows - old_row_count) / total_rows if total_rows else 0.0}d"
    within_variance = (
        f"(1 - {new_weight}) * pow(old_stdev, 2) + {new_weight} * pow(stdev, 2)"
    )
    return (
        old_df.selectExpr(
            "feature", "false AS is_new", "mean AS old_mean", "stdev AS old_stdev"
        )
        .join(new_df, "feature", "full")
        .fillna({"is_new": True, "old_mean": 0, "old_stdev": 0, "mean": 0, "stdev": 0})
        .selectExpr(
            "feature",
            "is_new",
            f"{total_rows}L AS row_count",
            f"old_mean + {new_weight} * (mean - old_mean) AS mean",
            f"sqrt({within_variance} + {new_weight} * (1 - {new_weight}) * pow(mean - old_mean, 2)) AS stdev",
        )
    )


def with_features(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add the standardised ``features`` vector, dropping rows whose protocol is unknown to the scaler."""
    slots = Slots({None: scaler})
    scaled_zeros = constant_array(scaler.indicator(0.0).tolist())
    vector_sql = f"""concat(slice({scaled_zeros}, 1, position),
                        array({slots.constant(scaler.indicator(1.0))}),
                        slice({scaled_zeros}, position + 2, {len(scaler.protocols)}),
                        array(scaled_size, scaled_time))"""
    return slots.locate(df).select(*df.columns, expr(vector_sql).alias("features"))


def _moments_by_protocol(df: DataFrame, scope: Column) -> DataFrame:
    """Compute ``moment_aggregates`` per scope and protocol, plus a totals row (null protocol) per scope."""
    grouped = df.withColumn("scope", scope).groupingSets(
        [["scope", "protocol"], ["scope"]], "scope", "protocol"
    )
    return grouped.agg(*moment_aggregates())
