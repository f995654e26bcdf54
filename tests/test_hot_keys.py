"""Test that results stay exact when a hot key's group is large enough to be split."""

from unittest.mock import Mock

import pytest

from haulwatch.jobs.rollups import publish_views
from haulwatch.jobs.training import train_and_save
from haulwatch.operators import percentiles, refitting
from haulwatch.operators.joins import GROUP_LIMIT
from haulwatch.operators.kmeans import KMeansSettings
from haulwatch.operators.validation import filter_scorable
from haulwatch.plans import anomalies, saved_model, streams, views
from haulwatch.sources.tables import DECLARED_SCHEMAS, DataFolder
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.test_queries_against_sql import SQL_BY_QUERY

_BURST_SQL = f"""
SELECT -1 - range AS transfer_id, 'send' AS direction, 'SFTP' AS protocol, 2048 AS file_size,
       TIMESTAMPTZ '2024-10-08 12:00:00+00' + to_microseconds(range) AS inserted_time,
       -ln((hash(range) % 10000000 + 1) / 1e7) AS transfer_time
FROM range({4 * GROUP_LIMIT})
"""
_CORRECTION_SQL = f"""
SELECT * REPLACE (99.0::DOUBLE AS transfer_time), transfer_id AS change_id, inserted_time AS visible_time
FROM ({_BURST_SQL}) WHERE transfer_time < 0.001
"""


@pytest.fixture(scope="module")
def bursting(sample, tmp_path_factory):
    """Write the sample tables plus a hot key: a one-second burst of same-size outbound transfers."""
    folder = tmp_path_factory.mktemp("bursting")
    columns = "transfer_id, inserted_time, direction, protocol, file_size, transfer_time, api, remote_host"
    sql_by_table = {name: f"FROM {name}" for name in DECLARED_SCHEMAS} | {
        "transfer_log": f"SELECT {columns} FROM transfer_log UNION ALL BY NAME {_BURST_SQL}",
        "transfer_feed": f"FROM transfer_feed UNION ALL BY NAME {_CORRECTION_SQL}",
    }
    with connect_duckdb(sample.path) as connection:
        for name, sql in sql_by_table.items():
            connection.sql(sql).write_parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        views.transfer_stats_by_grain,
        views.transfer_stats_refresh,
        anomalies.slow_transfers,
        anomalies.anomalies_in_context,
        saved_model.trailing_thresholds,
        saved_model.recalibrate_thresholds,
        streams.stream_transfer_stats,
    ],
)
def test_query_compacts_hot_key_and_matches_reference_sql(
    spark, bursting, monkeypatch, query
):
    compaction_spy = Mock(wraps=percentiles._stretches)
    monkeypatch.setattr(percentiles, "_stretches", compaction_spy)
    assert_matches_sql(query(spark, bursting), SQL_BY_QUERY[query], bursting)
    assert compaction_spy.called


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        pytest.param(
            lambda log, data, folder: publish_views(log, folder), 3, id="rollups"
        ),
        pytest.param(
            lambda log, data, folder: train_and_save(
                log, folder, KMeansSettings(2, 2, 2)
            ),
            3,
            id="training",
        ),
        pytest.param(
            lambda log, data, folder: refitting.refit_trimmed(
                filter_scorable(log), data.centers(), 2
            ),
            1,
            id="trimming",
        ),
    ],
)
def test_job_compacts_hot_key_without_extra_log_scans(
    spark, bursting, folder, monkeypatch, job, scans
):
    data = DataFolder(spark, bursting)
    rows_read = spark.sparkContext.accumulator(0)
    compaction_spy = Mock(wraps=percentiles._stretches)
    monkeypatch.setattr(percentiles, "_stretches", compaction_spy)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(data.log().mapInArrow(count_rows, data.log().schema), data, folder)
    assert compaction_spy.called and rows_read.value == scans * data.log().count()
