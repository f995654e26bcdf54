"""Running sums that stay parallel when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Add the running sum of ``value`` per key, ordered by ``order`` and including the current row.

    ``block`` must split the ordering into contiguous ranges, such as the date of a timestamp. Blocks
    are summed in parallel, and each is then offset by the total of the preceding blocks.
    """
    df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(block_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *block_keys,
            coalesce(F.sum("_total").over(offset_window), lit(0)).alias("_offset")
        )
    )
    return (
        df.withColumn(
            output_col, F.sum(value).over(Window.partitionBy(block_keys).orderBy(order))
        )
        .join(offsets, block_keys)
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_block", "_offset")
    )
