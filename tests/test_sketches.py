"""Test that estimates stay within their error bounds on a log large enough to trigger sketch compression."""

import math
import os
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from haulwatch.plans import estimates


@pytest.fixture(scope="module", params=["large", "awkward"])
def data_dir(request, awkward):
    return (
        awkward.path
        if request.param == "awkward"
        else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )


@pytest.fixture(scope="module")
def outbound(data_dir):
    columns = [
        "direction",
        "inserted_time",
        "protocol",
        "file_size",
        "transfer_time",
        "api",
    ]
    log = pd.read_parquet(f"{data_dir}/transfer_log.parquet", columns=columns).query(
        "direction == 'send'"
    )
    return log.assign(
        log_date=log.inserted_time.dt.date,
        second=log.inserted_time.dt.floor("s"),
        transfer_time=log.transfer_time.where(np.isfinite(log.transfer_time)),
    )


def assert_within_rank_error(values, count, percentiles, fractions, relative_error):
    sorted_values = np.sort(values)
    rank_tolerance = math.ceil(relative_error * len(values) + 1)
    assert count == len(sorted_values) and list(percentiles) == sorted(percentiles)
    for estimate, fraction in zip(percentiles, fractions, strict=True):
        index = int(count * fraction)
        assert (
            sorted_values[max(index - rank_tolerance, 0)]
            <= estimate
            <= sorted_values[min(index + rank_tolerance, count - 1)]
        )


def test_daily_percentiles(spark, data_dir, outbound):
    actual = {
        tuple(row[:2]): row[2:]
        for row in estimates.approx_time_percentiles(spark, data_dir).collect()
    }
    for key, times in (
        outbound.dropna(subset="transfer_time")
        .groupby(["log_date", "api"])
        .transfer_time
    ):
        count, *percentiles = actual.pop(key)
        assert_within_rank_error(times, count, percentiles, (0.5, 0.9, 0.99), 0.002)
    assert not actual


def test_cluster_thresholds(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in estimates.approx_cluster_thresholds(spark, data_dir).collect()
    }
    distances_pdf = pd.read_parquet(f"{data_dir}/model_distances.parquet")
    for key, distances in distances_pdf.groupby("cluster_id").distance:
        count, *percentiles, max_distance = actual.pop(key)
        assert_within_rank_error(
            distances, count, percentiles, (0.75, 0.9, 0.95, 0.99), 0.001
        )
        assert max_distance == distances.max()
    assert not actual


def test_weekly_percentiles_from_daily_summaries(spark, data_dir, outbound):
    valid_pdf = outbound.dropna(subset=["transfer_time", "inserted_time", "protocol"])
    daily_times = {
        key: times.to_numpy()
        for key, times in valid_pdf.groupby(["log_date", "protocol"]).transfer_time
    }
    actual = estimates.merged_weekly_percentiles(spark, data_dir).collect()
    assert sorted(tuple(row[:2]) for row in actual) == sorted(daily_times)
    for date, protocol, count, *percentiles in actual:
        weekly_times = np.concatenate(
            [
                daily_times.get((date - timedelta(days=offset), protocol), [])
                for offset in range(7)
            ]
        )
        assert_within_rank_error(
            weekly_times, count, percentiles, (0.5, 0.9, 0.99), 0.005
        )


def test_view_sizes(spark, data_dir, outbound):
    actual = {
        row[0]: row[1:]
        for row in estimates.approx_view_sizes(spark, data_dir).collect()
    }
    for date, daily_pdf in outbound.dropna(subset="file_size").groupby("log_date"):
        view_keys = (
            daily_pdf.dropna(subset="transfer_time")[
                ["second", "protocol", "file_size"]
            ],
            daily_pdf[["second", "protocol"]],
            daily_pdf[["second", "api"]],
        )
        count, *document_counts = actual.pop(date)
        assert count == len(daily_pdf)
        assert document_counts == pytest.approx(
            [len(keys.dropna().drop_duplicates()) for keys in view_keys], rel=0.03
        )
    assert not actual


def test_frequent_sizes(spark, data_dir, outbound):
    actual = {
        tuple(row[:2]): row[2:]
        for row in estimates.frequent_file_sizes(spark, data_dir).collect()
    }
    for protocol, sizes in (
        outbound.dropna(subset="file_size").groupby("protocol").file_size
    ):
        for size, count in sizes.value_counts().items():
            if (protocol, size) in actual:
                estimate, protocol_rows = actual.pop((protocol, size))
                assert protocol_rows == len(sizes) and count >= 0.005 * len(sizes)
                assert 0 <= estimate - count <= 0.002 * len(sizes)
            else:
                assert count < 0.01 * len(sizes)
    assert not actual
