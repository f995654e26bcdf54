from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from haulwatch.operators import percentiles
from haulwatch.operators.joins import Lookup
from haulwatch.operators.percentiles import interpolated_percentiles, ranked_percentiles
from haulwatch.session import create_local_frame
from tests.comparison import assert_same_rows

DISCRETE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
INTERPOLATED_PERCENTILES = {
    "p0": 0.0,
    "p75": 0.75,
    "p90": 0.9,
    "p99": 0.99,
    "p100": 1.0,
}
LIMIT = 1_500


def reference_discrete_percentiles(key, values):
    sorted_values = sorted(map(float, values))
    return (
        key,
        len(sorted_values),
        *(
            sorted_values[len(sorted_values) * percent // 100]
            for percent in (50, 90, 99)
        ),
    )


def reference_interpolated_percentiles(key, values):
    return (
        key,
        len(values),
        *np.quantile(
            values, list(INTERPOLATED_PERCENTILES.values()), method="weibull"
        ).tolist(),
    )


@pytest.fixture(scope="module")
def counting_up(spark):
    """Return a DataFrame with the values 1 to n for several group sizes n."""
    rows = [
        (n, float(value)) for n in (1, 10, 99, 100, 200) for value in range(n, 0, -1)
    ]
    return create_local_frame(spark, rows, "n int, value double")


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Return skewed data: small groups plus large ones with dispersed, tied or tightly clustered values."""
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.lognormal(0, 3, 600_000) * rng.choice([-1, 1], 600_000),
        "constant": np.full(30_000, 0.25),
        "tied": rng.integers(0, 4, 30_000).astype(float),
        "bunched": np.append(1 + rng.random(30_000) * 1e-12, [-1e300, 1e300]),
        "borderline": rng.random(LIMIT),
        **{f"small {size}": rng.random(size) for size in (1, 2, 11, 100)},
    }
    path = str(tmp_path_factory.mktemp("lopsided") / "rows.parquet")
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    )
    pdf.sample(frac=1, random_state=1).to_parquet(path, index=False)
    return spark.read.parquet(path), groups


def test_ranked_percentiles_use_floored_index(counting_up):
    assert_same_rows(
        ranked_percentiles(counting_up, ["n"], "value", DISCRETE_PERCENTILES).drop(
            "row_count"
        ),
        [
            (1, 1.0, 1.0, 1.0),
            (10, 6.0, 10.0, 10.0),
            (99, 50.0, 90.0, 99.0),
            (100, 51.0, 91.0, 100.0),
            (200, 101.0, 181.0, 199.0),
        ],
    )


def test_interpolated_percentiles_use_n_plus_one_and_are_clamped(counting_up):
    assert_same_rows(
        interpolated_percentiles(
            counting_up, ["n"], "value", INTERPOLATED_PERCENTILES
        ).drop("row_count"),
        [
            (1, 1.0, 1.0, 1.0, 1.0, 1.0),
            (10, 1.0, 8.25, 9.9, 10.0, 10.0),
            (99, 1.0, 75.0, 90.0, 99.0, 99.0),
            (100, 1.0, 75.75, 90.9, 99.99, 100.0),
            (200, 1.0, 150.75, 180.9, 198.99, 200.0),
        ],
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.floats(-1e6, 1e6), st.integers(1, 150)),
        max_size=40,
    )
)
def test_weights_are_equivalent_to_repeated_rows(spark, rows):
    df = create_local_frame(spark, rows, "key int, value double, copies bigint")
    groups = {}
    for key, value, weight in rows:
        groups.setdefault(key, []).extend([value] * weight)
    assert_same_rows(
        ranked_percentiles(df, ["key"], "value", DISCRETE_PERCENTILES, "copies"),
        [reference_discrete_percentiles(*group) for group in groups.items()],
    )


def test_compacting_large_groups_preserves_ranked_percentiles(lopsided):
    df, groups = lopsided
    assert_same_rows(
        ranked_percentiles(
            df, ["key"], "value", DISCRETE_PERCENTILES, group_limit=LIMIT
        ),
        [reference_discrete_percentiles(*group) for group in groups.items()],
    )


def test_compacting_weighted_groups_preserves_interpolated_percentiles(lopsided):
    df, groups = lopsided
    weighted_df = df.withColumn("copies", expr("if(value > 0.5, 3, 1)"))
    expanded = {
        key: np.repeat(values, np.where(values > 0.5, 3, 1))
        for key, values in groups.items()
    }
    assert_same_rows(
        interpolated_percentiles(
            weighted_df, ["key"], "value", INTERPOLATED_PERCENTILES, "copies", LIMIT
        ),
        [reference_interpolated_percentiles(*group) for group in expanded.items()],
    )


def test_compaction_bounds_group_size_and_preserves_total_weight(lopsided):
    df, groups = lopsided
    weighted_df = df.selectExpr("key", "value AS _value", "1L AS _weight")
    compacted_df = percentiles._compact_large_groups(
        weighted_df, ["key"], DISCRETE_PERCENTILES.values(), LIMIT
    )
    sizes = compacted_df.groupBy("key").agg(count("*"), F.sum("_weight")).collect()
    assert max(row_count for _, row_count, _ in sizes) <= 1.5 * LIMIT
    assert {key: weight for key, _, weight in sizes} == {
        key: len(values) for key, values in groups.items()
    }


@pytest.fixture
def largest_sort(monkeypatch):
    """Return a function that reports the row count of the largest group in the most recent sort."""
    spy = Mock(wraps=percentiles._with_ranks)
    monkeypatch.setattr(percentiles, "_with_ranks", spy)
    return (
        lambda: spy.call_args.args[0]
        .groupBy("key")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_large_group_in_small_file_is_compacted(spark, folder, largest_sort):
    spark.range(2_000_000).selectExpr(
        "0 AS key", "double(id DIV 200000) AS value"
    ).write.parquet(folder)
    assert sum(file.stat().st_size for file in Path(folder).iterdir()) < 50_000
    assert_same_rows(
        ranked_percentiles(
            spark.read.parquet(folder), ["key"], "value", DISCRETE_PERCENTILES
        ),
        [(0, 2_000_000, 5.0, 9.0, 9.0)],
    )
    assert largest_sort() < 20


def test_large_groups_are_compacted_when_split_points_exceed_broadcast_limit(
    spark, largest_sort
):
    df = spark.range(4_200 * 2_000).selectExpr(
        "id DIV 2000 AS key", "double(id % 2000) AS value"
    )
    assert not Lookup(
        percentiles._sample_split_points(df.toDF("key", "_value"), ["key"], 1_100),
        ["key"],
    ).is_small
    result_df = ranked_percentiles(
        df, ["key"], "value", DISCRETE_PERCENTILES, group_limit=1_100
    )
    assert_same_rows(
        result_df, [(key, 2_000, 1_000.0, 1_800.0, 1_980.0) for key in range(4_200)]
    )
    assert largest_sort() < 200


def test_tied_and_large_groups_are_compacted_without_broadcasts(
    lopsided, largest_sort, without_broadcasts
):
    df, groups = lopsided
    result_df = ranked_percentiles(
        df, ["key"], "value", DISCRETE_PERCENTILES, group_limit=LIMIT
    )
    assert_same_rows(
        result_df, [reference_discrete_percentiles(*group) for group in groups.items()]
    )
    assert largest_sort() <= 1.5 * LIMIT


@pytest.mark.parametrize(
    "known",
    [{}, {"group_limit": None, "total_rows": 3_000_000}],
    ids=["sampled", "counted"],
)
def test_sorting_many_small_groups_uses_more_partitions_than_session_default(
    spark, known
):
    df = spark.range(3_000_000).selectExpr(
        "id DIV 10 AS key", "double(id % 10 + 1) AS value"
    )
    result_df = ranked_percentiles(
        df, ["key"], "value", DISCRETE_PERCENTILES, **known
    ).withColumn("task", spark_partition_id())
    partition_stats = (
        result_df.groupBy("task", *DISCRETE_PERCENTILES)
        .agg(F.sum("row_count").alias("rows"))
        .collect()
    )
    assert {(stats.p50, stats.p90, stats.p99) for stats in partition_stats} == {
        (6.0, 10.0, 10.0)
    }
    assert sum(stats.rows for stats in partition_stats) == 3_000_000
    assert max(stats.rows for stats in partition_stats) < 550_000


def test_out_of_range_fractions_are_rejected(counting_up):
    with pytest.raises(ValueError):
        ranked_percentiles(counting_up, ["n"], "value", {"all": 1.0})
    with pytest.raises(ValueError):
        interpolated_percentiles(counting_up, ["n"], "value", {"percent": 99})
