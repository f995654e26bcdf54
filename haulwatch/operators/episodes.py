"""Gap-based sessionisation of flagged transfers into per-protocol episodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from haulwatch.functions.times import MICROS_PER_SECOND, floor_time, micros_between

EPISODE_GAP_SECONDS = 60


def build_episode_fragments(
    flagged: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate flagged rows into one episode fragment per protocol and ``gap_seconds`` bucket.

    Rows in the same bucket are always less than the gap apart. The number of rows to sort
    downstream is therefore bounded by the duration of a burst, regardless of its size.
    """
    fragments = flagged.selectExpr(
        "protocol",
        "inserted_time AS first_time",
        "inserted_time AS last_time",
        "1L AS flagged_count",
        "distance AS max_distance",
    )
    return _aggregate_episodes(fragments, floor_time("first_time", gap_seconds))


def merge_episodes(
    fragments: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Merge fragments or complete episodes that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy("protocol").orderBy("first_time", "last_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = (
        micros_between(prev_max_end, "first_time") > gap_seconds * MICROS_PER_SECOND
    )
    with_boundaries = fragments.withColumn("follows_gap", is_new_episode)
    return _aggregate_episodes(with_boundaries, count_if("follows_gap").over(window))


def _aggregate_episodes(fragments: DataFrame, episode_key: Column) -> DataFrame:
    return (
        fragments.withColumn("episode", episode_key)
        .groupBy("protocol", "episode")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("flagged_count").alias("flagged_count"),
            F.max("max_distance").alias("max_distance"),
        )
        .drop("episode")
    )
