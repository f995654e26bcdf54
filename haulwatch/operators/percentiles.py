"""Exact percentiles per group, for groups of any size.

Two definitions are supported, and neither matches a Spark built-in. For the values 1 to 10:

* ``ranked_percentiles`` takes the value at 0-based index ``floor(n * p)``, so p50 is 6.
* ``interpolated_percentiles`` interpolates at 1-based rank ``p * (n + 1)``, so p90 is 9.9. This
  is type 6 in Hyndman and Fan, "Sample quantiles in statistical packages" (1996).

Small groups are sorted by a window in one shuffle. A group too large for one task is compacted
first: its value range is split into buckets, the rows in each are counted, and buckets far from every
target rank are collapsed into single weighted rows. Ranks are preserved, so the result is exact.
A sample of all rows determines which groups to compact and their split points, which affects only
performance. Split points are joined to the rows as a regular table, so any number of groups can be compacted.
The sample also sets the partition count for the sort, so partition size does not grow with the input.
Pass ``group_limit=None`` to skip sampling when the groups have been counted and none is large.
``total_rows`` should then give the approximate row count across all groups.

The input may be read several times and must be deterministic. Keys and values must not be
null. With a ``weight`` column, each row counts as that many identical rows.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from haulwatch.operators.joins import GROUP_LIMIT, Lookup, join_group_values
from haulwatch.session import checkpoint, observe_metrics, get_shuffle_partitions

# Both definitions use only values within this many ranks of p * n.
_RANK_MARGIN = 2
_MAX_SPLIT_POINTS = 1_023
# Expected number of rows sampled from a group whose size equals the group limit.
_SAMPLE_SIZE_AT_LIMIT = 256
_ROWS_PER_TASK = 500_000


def group_limit_for_size(max_group_size: int) -> int | None:
    """Return the ``group_limit`` for groups known to have at most ``max_group_size`` rows."""
    return GROUP_LIMIT if max_group_size > GROUP_LIMIT else None


def group_limit_for_replication(times: int) -> int:
    """Return the ``group_limit`` for rows replicated into ``times`` groups, where compaction beats shuffling sooner."""
    return max(GROUP_LIMIT // times, 4 * _MAX_SPLIT_POINTS)


def ranked_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    weight: str | None = None,
    group_limit: int | None = GROUP_LIMIT,
    total_rows: int = 0,
) -> DataFrame:
    """Return each group's ``row_count`` and, for each named fraction, the value at index ``floor(n * p)``."""
    if not all(0 <= fraction < 1 for fraction in fractions.values()):
        raise ValueError(
            "a ranked percentile needs a fraction of at least 0 and below 1"
        )
    candidates_df = _rank_near_percentiles(
        rows, list(keys), value, fractions.values(), weight, group_limit, total_rows
    )
    percentile_cols = [
        expr(f"{_value_at_rank(f'floor(row_count * {fraction}d) + 1')} AS {name}")
        for name, fraction in fractions.items()
    ]
    return candidates_df.groupBy(*keys, "row_count").agg(*percentile_cols)


def interpolated_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    weight: str | None = None,
    group_limit: int | None = GROUP_LIMIT,
    total_rows: int = 0,
) -> DataFrame:
    """Return each group's ``row_count`` and, for each named fraction, the value at rank ``p * (n + 1)``."""
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("an interpolated percentile needs a fraction from 0 to 1")
    candidates_df = _rank_near_percentiles(
        rows, list(keys), value, fractions.values(), weight, group_limit, total_rows
    )
    percentile_cols = []
    for name, fraction in fractions.items():
        rank = f"least({fraction}d * (row_count + 1d), row_count)"
        lower = _value_at_rank(f"floor({rank})")
        upper = _value_at_rank(rank)
        interpolated = f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})"
        percentile_cols.append(
            expr(f"if({lower} = {upper}, {lower}, {interpolated}) AS {name}")
        )
    return candidates_df.groupBy(*keys, "row_count").agg(*percentile_cols)


def _value_at_rank(rank: str) -> str:
    """Build a SQL aggregate that returns the first value whose 1-based rank is at least ``rank``."""
    return f"min(if(_through >= {rank}, _value, NULL))"


def _rank_near_percentiles(
    rows: DataFrame,
    keys: list[str],
    value: str,
    fractions: Collection[float],
    weight: str | None,
    group_limit: int | None,
    total_rows: int,
) -> DataFrame:
    """Rank each group's rows and keep only those near the requested percentiles."""
    if group_limit is not None and group_limit < _MAX_SPLIT_POINTS:
        raise ValueError(
            f"thinning cannot bring a group below {_MAX_SPLIT_POINTS} rows"
        )
    weighted = rows.selectExpr(
        *keys, f"{value} AS _value", f"bigint({weight or 1}) AS _weight"
    )
    if group_limit is not None:
        size_observation = Observation()
        weighted = _compact_large_groups(
            weighted, keys, fractions, group_limit, size_observation
        )
        total_rows = size_observation.get["rows"] or 0
    is_near_percentile = " OR ".join(
        f"{_has_reached(p)} AND NOT {_has_passed(p)}" for p in fractions
    )
    return _with_ranks(
        _repartition_by_row_count(weighted, keys, total_rows), keys
    ).filter(is_near_percentile)


def _repartition_by_row_count(
    rows: DataFrame, keys: list[str], total_rows: int
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``total_rows``, unless the default shuffle suffices.

    Spark sizes partitions by compressed bytes, and these narrow rows take many times that space when sorted.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(total_rows / _ROWS_PER_TASK)
    if num_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows
    return rows.repartition(num_partitions, *keys)


def _has_reached(fraction: float) -> str:
    return f"(_through + {_RANK_MARGIN}d >= row_count * {fraction}d)"


def _has_passed(fraction: float) -> str:
    return f"(_through - {_RANK_MARGIN}d - _weight >= row_count * {fraction}d)"


def _with_ranks(weighted: DataFrame, keys: list[str]) -> DataFrame:
    """Add the group's total weight as ``row_count`` and the cumulative weight as ``_through``."""
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY _value ROWS BETWEEN UNBOUNDED PRECEDING"
    return weighted.selectExpr(
        "*",
        f"sum(_weight) OVER ({window_sql} AND CURRENT ROW) AS _through",
        f"sum(_weight) OVER ({window_sql} AND UNBOUNDED FOLLOWING) AS row_count",
    )


def _compact_large_groups(
    weighted: DataFrame,
    keys: list[str],
    fractions: Collection[float],
    group_limit: int,
    size_observation: Observation | None = None,
) -> DataFrame:
    """Recursively compact groups larger than ``group_limit``, preserving the values around ``fractions``."""
    large_groups = Lookup(
        _sample_split_points(weighted, keys, group_limit, size_observation), keys
    )
    if large_groups.is_empty:
        return weighted

    # Shuffle joins are salted by value, so duplicate values must be aggregated into one row first.
    get_distinct = cache(partial(_sum_weights_by_value, weighted, keys))
    joined_df = join_group_values(
        weighted if large_groups.is_small else get_distinct(),
        large_groups,
        keys,
        "_value",
        group_limit,
    )
    ranges, open_rows_observation = observe_metrics(
        _stretches(joined_df, keys, fractions), F.max("_open_rows").alias("rows")
    )
    ranges = Lookup(ranges.withColumnRenamed("_weight", "_total"), keys)

    rows = weighted if large_groups.is_small and ranges.is_small else get_distinct()
    in_collapsed_range = expr("NOT _is_open AND _value BETWEEN _bottom AND _top")
    collapsed_df = ranges.table.filter("NOT _is_open").select(
        *keys, "_bottom", "_total"
    )
    compacted_df = ranges.join(rows, "_value", "anti", in_collapsed_range).union(
        collapsed_df
    )
    if open_rows_observation.get["rows"] <= group_limit:
        return compacted_df
    large_groups_df = checkpoint(large_groups.join(compacted_df, "_value", "semi"))
    small_groups_df = large_groups.join(rows, "_value", "anti")
    return small_groups_df.unionByName(
        _compact_large_groups(large_groups_df, keys, fractions, group_limit)
    )


def _sum_weights_by_value(weighted: DataFrame, keys: list[str]) -> DataFrame:
    return checkpoint(
        weighted.groupBy(*keys, "_value").agg(F.sum("_weight").alias("_weight"))
    )


def _sample_split_points(
    weighted: DataFrame,
    keys: list[str],
    group_limit: int,
    size_observation: Observation | None = None,
) -> DataFrame:
    """Return the groups estimated to exceed the limit, with an approximate ``row_count`` and split points (``_cuts``).

    Sampled rows are randomly assigned to a fixed number of slots per group and one is kept per slot, so
    even the largest group's sample is reduced in parallel to a short array. ``size_observation`` records
    the approximate total number of ``rows`` with every group capped at the limit.
    """
    groups_df = (
        weighted.sample(_SAMPLE_SIZE_AT_LIMIT / group_limit, seed=1)
        .selectExpr(
            "*", f"int(rand(2) * {_MAX_SPLIT_POINTS}) AS _place", "rand(3) AS _ticket"
        )
        .groupBy(*keys, "_place")
        .agg(expr("min_by(_value, _ticket) AS _cut"), expr("count(*) AS _sampled"))
        .groupBy(keys)
        .agg(
            expr("sort_array(collect_set(_cut)) AS _cuts"),
            expr("sum(_sampled) AS _sampled"),
        )
        .selectExpr(
            *keys,
            "_cuts",
            f"_sampled * {group_limit} DIV {_SAMPLE_SIZE_AT_LIMIT} AS row_count",
        )
    )
    if size_observation is not None:
        groups_df = groups_df.observe(
            size_observation, expr(f"sum(least(row_count, {group_limit})) AS rows")
        )
    return groups_df.filter(f"row_count > {group_limit}")


def _stretches(
    rows: DataFrame, keys: list[str], fractions: Collection[float]
) -> DataFrame:
    """Split each group's values into ranges, each with bounds ``_bottom`` and ``_top`` and a total ``_weight``.

    A bucket near a requested percentile forms its own range, marked ``_is_open`` (not collapsible)
    unless its values are all equal. Consecutive buckets in between are merged.
    """
    buckets_df = (
        _with_slice_index(rows)
        .groupBy(*keys, "_slice", "_is_cut")
        .agg(
            expr("min(_value) AS _value"),
            expr("max(_value) AS _top"),
            expr("sum(_weight) AS _weight"),
            expr("count(*) AS _rows"),
        )
    )
    num_reached, num_passed = (
        " + ".join(f"int({predicate(p)})" for p in fractions)
        for predicate in (_has_reached, _has_passed)
    )
    open_rows_sql = f"sum(if(_is_open, _rows, 0)) OVER (PARTITION BY {', '.join(keys)})"
    return (
        _with_ranks(buckets_df, keys)
        .selectExpr(
            "*",
            f"{num_passed} AS _passed",
            f"if({num_reached} > {num_passed}, _through, 0) AS _near",
        )
        .groupBy(*keys, "_passed", "_near")
        .agg(
            expr("min(_value) AS _bottom"),
            expr("max(_top) AS _top"),
            expr("sum(_weight) AS _weight"),
            expr("sum(_rows) AS _rows"),
            expr("_near > 0 AND min(_value) < max(_top) AS _is_open"),
        )
        .selectExpr("*", f"{open_rows_sql} AS _open_rows")
    )


def _with_slice_index(rows: DataFrame) -> DataFrame:
    """Add the bucket index ``_slice``, the number of ``_cuts`` below the value, using an unrolled binary search.

    ``_is_cut`` flags values that equal a split point. A very frequent value is almost certain to be
    sampled as a split point, so it collapses into a single row.
    """
    offset, step_exprs = "0", []
    for power in reversed(range(_MAX_SPLIT_POINTS.bit_length())):
        step = 1 << power
        name = f"_step{power}" if power else "_slice"
        step_exprs.append(
            f"{offset} + if(get(_cuts, {offset} + {step - 1}) < _value, {step}, 0) AS {name}"
        )
        offset = name
    return rows.selectExpr("*", *step_exprs, "get(_cuts, _slice) <=> _value AS _is_cut")
