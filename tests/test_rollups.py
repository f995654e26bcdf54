import json
import math
from pathlib import Path

import pytest

from haulwatch.errors import SchemaError
from haulwatch.jobs.rollups import publish_views, read_views
from haulwatch.operators import rollups
from haulwatch.operators.documents import (
    API_VIEW,
    PROTOCOL_VIEW,
    ROLLUP_VIEWS,
    TRANSFER_STATS,
    build_rollup_documents,
    build_volume_series,
)
from haulwatch.sources.document_files import read_documents
from haulwatch.sources.versions import VersionedFolder
from tests.builders import at, make_log_df, transfer
from tests.comparison import assert_same_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def log(spark):
    return make_log_df(
        spark,
        transfer(3.1, file_size=100, transfer_time=0.1),
        transfer(3.4, file_size=100, transfer_time=0.4),
        transfer(3.5, file_size=100, transfer_time=0.2, api="b"),
        transfer(3.999, file_size=100, transfer_time=0.3, api="b"),
        transfer(3, file_size=500, transfer_time=1.0),
        transfer(4, protocol="HTTP", file_size=200, transfer_time=0.5),
        transfer(4.25, protocol="HTTP", file_size=300, transfer_time=None, api="b"),
        transfer(3.2, direction="receive", file_size=100, transfer_time=9.0),
        transfer(None, transfer_time=math.nan),
    )


def test_percentiles_exclude_in_progress_transfers(log):
    assert_same_rows(
        build_rollup_documents(log, TRANSFER_STATS),
        [
            ("2016-1-7 9:5:3", "FTP", 100, 0.3, 0.4, 0.4),
            ("2016-1-7 9:5:3", "FTP", 500, 1.0, 1.0, 1.0),
            ("2016-1-7 9:5:4", "HTTP", 200, 0.5, 0.5, 0.5),
        ],
    )


def test_volumes_include_in_progress_transfers(log):
    assert_same_rows(
        build_rollup_documents(log, PROTOCOL_VIEW),
        [
            ("2016-1-7 9:5:3", "FTP", 900, 100, 500),
            ("2016-1-7 9:5:4", "HTTP", 500, 200, 300),
        ],
    )
    assert_same_rows(
        build_rollup_documents(log, API_VIEW, "minute"),
        [
            ("2016-1-7 9:5:0", "a", 900, 100, 500),
            ("2016-1-7 9:5:0", "b", 500, 100, 300),
        ],
    )


def test_spike_detection_uses_history_across_hour_boundary(spark):
    hour_boundary = 55 * 60
    counts = {hour_boundary - 60: 120, hour_boundary: 10, hour_boundary + 1: 10}
    log = make_log_df(
        spark,
        *(transfer(second) for second, count in counts.items() for _ in range(count)),
    )
    assert_same_rows(
        rollups.detect_traffic_spikes(log),
        [(at(hour_boundary - 60), 120, 0, 0), (at(hour_boundary + 1), 10, 10, 0)],
    )


def test_each_view_is_published_with_only_its_own_fields(log, folder):
    version = publish_views(log, folder)
    for view in ROLLUP_VIEWS:
        files = Path(version.path, view.name).glob("*.json")
        documents = [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]
        assert len(documents) == version.details["documents"][view.name] > 0
        assert all(list(document) == list(view.fields) for document in documents)


def test_excluded_rows_are_quarantined_with_reasons(log, folder):
    quarantine_df = (
        publish_views(log, folder).read("quarantine").select("transfer_id", "reasons")
    )
    assert_same_rows(
        quarantine_df,
        [(7, ["no_transfer_time"]), (9, ["no_inserted_time", "non_finite_time"])],
    )


def test_rerun_overwrites_documents(spark, log, folder):
    first_run_rows = read_views(publish_views(log, folder)).collect()
    publish_views(log, folder)
    assert_same_rows(
        read_views(VersionedFolder(spark, folder).current()), first_run_rows
    )
    publish_views(make_log_df(spark), folder)
    assert read_views(VersionedFolder(spark, folder).current()).isEmpty()


def test_invalid_schema_is_rejected_before_any_write(log, folder):
    with pytest.raises(SchemaError):
        publish_views(log.drop("protocol"), folder)
    assert not Path(folder).exists()


def test_volume_series_deduplicates_documents_and_orders_chronologically(spark, folder):
    # The label for January 10 sorts lexicographically before the one for January 9.
    sizes = {
        0: 1,
        2 * SECONDS_PER_DAY + 9: 10,
        2 * SECONDS_PER_DAY + 10: 100,
        3 * SECONDS_PER_DAY: 1_000,
    }
    log = make_log_df(
        spark, *(transfer(second, file_size=size) for second, size in sizes.items())
    )
    for _ in range(2):
        build_rollup_documents(log, PROTOCOL_VIEW).write.json(folder, mode="append")
    series_df = build_volume_series(read_documents(spark, folder, PROTOCOL_VIEW))
    assert_same_rows(
        series_df.select("second_start", "running_total"),
        zip(map(at, sizes), [1, 11, 111, 1_111]),
    )
