from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from haulwatch.operators.joins import Lookup, join_group_values
from haulwatch.operators.skew import with_running_sum
from tests.comparison import assert_same_rows
from tests.plans import get_query_plan, without_settings

ROWS = 30_000


@pytest.fixture
def transfers(spark):
    """Return skewed transfers where half of the rows share one join key."""
    key_expr = f"if(id < {ROWS // 2}, 0, id DIV 10) AS key"
    return spark.range(ROWS).selectExpr("id AS transfer_id", key_expr)


def test_long_strings_and_arrays_count_towards_broadcast_threshold(spark):
    payloads = ("'x'", "repeat('x', 2000000)", "array_repeat(id, 200000)")
    assert [
        Lookup(spark.range(10).selectExpr("id", f"{payload} AS value"), ["id"]).is_small
        for payload in payloads
    ] == [True, False, False]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_non_broadcast_lookup_spreads_hot_key_across_partitions(spark, transfers, how):
    lookup_df = spark.range(int(how == "anti"), ROWS, 2).selectExpr(
        "id AS key", "-id AS value"
    )
    expected = transfers.join(lookup_df, "key", how).collect()
    with without_settings(
        spark, "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"
    ):
        joined_df = Lookup(lookup_df, ["key"]).join(transfers, "transfer_id", how)
        assert_same_rows(joined_df, expected)
        assert (
            joined_df.select("key", spark_partition_id())
            .distinct()
            .filter("key = 0")
            .count()
            > 1
        )


def test_non_broadcast_group_join_balances_partitions_and_keeps_all_rows(
    spark, transfers
):
    groups_df = transfers.groupBy("key").agg(count("*").alias("row_count"))
    expected = transfers.join(groups_df, "key").collect()
    with without_settings(
        spark, "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"
    ):
        joined_df = join_group_values(transfers, groups_df, ["key"], group_limit=200)
        assert_same_rows(joined_df, expected)
        max_partition_rows = (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        assert "SortMergeJoin" in get_query_plan(joined_df)
    assert max_partition_rows < 0.4 * ROWS


def test_group_join_avoids_shuffle_for_few_groups(transfers):
    groups_df = transfers.groupBy("key").agg(count("*").alias("row_count"))
    assert "Exchange hashpartitioning" not in get_query_plan(
        join_group_values(transfers, groups_df, ["key"])
    )


def test_running_sum_accumulates_across_blocks(spark):
    df = spark.range(100).selectExpr("id", "id < 35 AS key", "id - 40 AS value")
    result_df = with_running_sum(
        df, "total", col("value"), ["key"], "id", expr("id DIV 10")
    )
    expected_totals = [*accumulate(range(-40, -5)), *accumulate(range(-5, 60))]
    assert_same_rows(result_df.select("id", "total"), enumerate(expected_totals))
