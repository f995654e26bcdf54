"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows.

A table is broadcast only if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``.
Larger tables use a salted join, which gives the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from haulwatch.session import (
    get_broadcast_threshold,
    checkpoint,
    observe_metrics,
    get_shuffle_partitions,
)

# Groups with more rows than this are split across multiple tasks.
GROUP_LIMIT = 100_000


class Lookup:
    """A lookup table that is checkpointed and measured once, then reused in joins with skewed keys.

    Its columns must be atomic types or numeric arrays, and it should have few rows per key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        df, observation = observe_metrics(
            df, count("*").alias("rows"), F.sum(_estimate_row_bytes(df)).alias("bytes")
        )
        self.table = checkpoint(df)
        metrics = observation.get
        self.is_empty = not metrics["rows"]
        self.is_small = self.is_empty or metrics["bytes"] <= get_broadcast_threshold(
            df.sparkSession
        )

    def join(
        self,
        df: DataFrame,
        spread_by: Column | str | None,
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to the table: inner, left, semi or anti. Semi and anti joins accept an extra ``condition``.

        If the table is not broadcast, ``df`` is salted by a hash of ``spread_by``, which should vary within
        a key. Lookup rows are replicated only for the salts that occur, which costs an extra pass over the keys.
        Pass ``spread_by=None`` to skip salting when no key can be skewed.
        """
        keys, lookup_df = self.keys, (
            broadcast(self.table) if self.is_small else self.table
        )
        is_salted = not self.is_small and spread_by is not None
        if is_salted:
            df = df.withColumn(
                "_salt",
                pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession))),
            )
            lookup_df, keys = checkpoint(
                df.select(*keys, "_salt").distinct().join(lookup_df, keys)
            ), [*keys, "_salt"]
        if condition is not None:
            lookup_df = lookup_df.withColumnsRenamed(
                {key: f"_same_{key}" for key in keys}
            )
            keys = [*(col(key) == col(f"_same_{key}") for key in keys), condition]
        joined_df = df.join(lookup_df, keys, how)
        return joined_df.drop("_salt") if is_salted else joined_df


def join_group_values(
    df: DataFrame,
    groups: DataFrame | Lookup,
    keys: Sequence[str],
    spread_by: Column | str = "transfer_id",
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Inner-join ``df`` to ``groups``, which has one row per key and a ``row_count`` column.

    If ``groups`` is small, it is broadcast. Otherwise a shuffle join is used: each large group is salted by
    ``spread_by`` into enough buckets to stay under ``group_limit``, and its row is replicated per bucket.
    """
    lookup = groups if isinstance(groups, Lookup) else Lookup(groups, keys)
    if lookup.is_small:
        return lookup.join(df, spread_by)

    groups_df = lookup.table.withColumn("_copies", ceil(col("row_count") / group_limit))
    large_groups = Lookup(
        groups_df.filter("_copies > 1").select(*keys, "_copies"), keys
    )
    salted_df = large_groups.join(df, spread_by, "left").withColumn(
        "_copy", pmod(xxhash64(spread_by), coalesce("_copies", lit(1)))
    )
    replicated_df = groups_df.withColumn(
        "_copy", expr("explode(sequence(0L, _copies - 1))")
    )
    return (
        salted_df.drop("_copies")
        .join(replicated_df, [*keys, "_copy"])
        .drop("_copy", "_copies")
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 8 * coalesce(array_size(field.name) + 2, lit(0))
    return row_bytes
