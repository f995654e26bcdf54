from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from haulwatch.functions.times import as_utc
from haulwatch.jobs.polling import LogPoller, LookbackPoller
from haulwatch.plans.anomalies_sql import SCORED_WITH_LOOKBACK
from haulwatch.sources import versions
from haulwatch.sources.files import Folder
from haulwatch.sources.versions import VersionedFolder
from tests.builders import FIVE_SECOND_MODEL, at, make_feed_df, make_log_df, transfer
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def restarted(spark, folder):
    """Return a factory for new pollers that restore their state only from the output folder."""
    return lambda start=None: LogPoller(spark, FIVE_SECOND_MODEL, folder, start)


@pytest.fixture
def log(spark):
    slow_transfers = [
        transfer(second, transfer_time=9.0) for second in (3, 3.999999, 4)
    ]
    return make_log_df(
        spark, *slow_transfers, transfer(4.5), transfer(2, direction="receive")
    )


def collect_flagged_ids(poller):
    return sorted(row.transfer_id for row in poller.anomalies().collect())


def test_poll_windows_are_half_open_and_start_at_earliest_row_of_any_direction(
    restarted, log
):
    first_version = restarted().poll(log, at(4))
    assert datetime.fromisoformat(first_version.details["start"]) == as_utc(at(2))
    assert collect_flagged_ids(restarted()) == [1, 2]
    assert restarted().poll(log, at(5)).details["checked_count"] == 2
    assert collect_flagged_ids(restarted()) == [1, 2, 3]


def test_saved_cursor_overrides_start_and_never_rewinds(restarted, log):
    restarted(at(4)).poll(log, at(5))
    assert restarted(at(0)).poll(log, at(4.5)) is None
    assert collect_flagged_ids(restarted()) == [3] and restarted().cursor == as_utc(
        at(5)
    )


def test_empty_window_advances_cursor_but_empty_log_does_not_initialise_it(
    spark, restarted
):
    restarted().poll(make_log_df(spark), at(5))
    assert restarted().cursor is None and collect_flagged_ids(restarted()) == []
    restarted(at(0)).poll(make_log_df(spark), at(5))
    assert restarted().cursor == as_utc(at(5))


def test_empty_window_writes_no_data_files(restarted, log, folder):
    restarted().poll(log, at(5))
    empty_version = restarted().poll(log, at(10))
    assert sorted(file.name for file in Path(empty_version.path).rglob("[!.]*")) == [
        "_manifest.json",
        "_started",
    ]
    assert collect_flagged_ids(restarted()) == [1, 2, 3]


def test_file_accesses_per_poll_do_not_grow_with_history(spark, folder, monkeypatch):
    monkeypatch.setattr(versions, "_MAX_OPEN_PARTS", 3)
    log = make_log_df(
        spark, *(transfer(second, transfer_time=9.0) for second in range(10))
    )
    calls = []
    calls_per_poll = []
    for name in ("exists", "glob", "read_text"):
        monkeypatch.setattr(
            Folder,
            name,
            lambda self, path, original=getattr(Folder, name): calls.append(path)
            or original(self, path),
        )
    for end in range(1, 11):
        calls.clear()
        version = LogPoller(spark, FIVE_SECOND_MODEL, folder, lookback=86_400).poll(
            log, at(end)
        )
        calls_per_poll.append(len(calls))
        assert len(
            version.read("anomalies").inputFiles()
        ) <= 3 * 2 and "*" not in "".join(calls)
    assert max(calls_per_poll[2:]) == calls_per_poll[2]
    assert collect_flagged_ids(LogPoller(spark, FIVE_SECOND_MODEL, folder)) == list(
        range(1, 11)
    )


def test_crash_between_document_write_and_cursor_commit_leaves_no_duplicates(
    restarted, log, stopping_at_commit
):
    with stopping_at_commit():
        restarted().poll(log, at(4))
    assert restarted().cursor is None
    restarted().poll(log, at(5))
    assert collect_flagged_ids(restarted()) == [1, 2, 3]


def test_follow_polls_up_to_current_time_until_error(restarted, log):
    started_at = datetime.now(UTC)
    with pytest.raises(ConnectionError):
        restarted().follow(
            Mock(side_effect=[log, log, ConnectionError]), every_seconds=0
        )
    assert (
        collect_flagged_ids(restarted()) == [1, 2, 3]
        and restarted().cursor > started_at
    )


def test_log_lookback_publishes_late_rows_without_duplicates(spark, folder):
    slow = transfer(1, transfer_time=9.0)
    running = transfer(2, transfer_time=None)
    finished = transfer(2, transfer_time=9.0)
    late = transfer(3, transfer_time=9.0)
    log_snapshots = {
        5: [slow, running],
        6: [slow, running, late],
        7: [slow, finished, late],
        14: [slow, finished, late],
        15: [slow, finished, late, late],
    }
    for end, rows in log_snapshots.items():
        poller = LogPoller(spark, FIVE_SECOND_MODEL, folder, lookback=10)
        poller.poll(make_log_df(spark, *rows), at(end))
    assert collect_flagged_ids(poller) == [1, 2, 3]
    assert VersionedFolder(spark, folder).current().read("quarantine").count() == 1


def test_lookback_scores_late_rows_and_late_transfer_times_once(spark, folder):
    feed = make_feed_df(
        spark,
        transfer(1, transfer_id=1),
        transfer(1, transfer_id=1, visible_time=at(6), transfer_time=9.0),
        transfer(2, transfer_id=2, transfer_time=None),
        transfer(2, transfer_id=2, visible_time=at(5), transfer_time=9.0),
        transfer(0, transfer_id=3, visible_time=at(9)),
        transfer(4, transfer_id=4, visible_time=at(10)),
    )
    poller = LookbackPoller(spark, FIVE_SECOND_MODEL, folder, period=5, lookback=5)
    for now in (7, 9, 16):
        poller.catch_up(feed, at(now))
    assert poller.cursor == as_utc(at(15))
    assert_same_rows(
        poller.scored(),
        [(1, at(5), 1, False), (2, at(10), 4, True), (3, at(10), 5, False)],
    )


def test_daily_incremental_polling_matches_full_backfill(
    spark, folder, awkward, awkward_model, stopping_at_commit
):
    def poll(day):
        poller = LookbackPoller(spark, awkward_model, folder)
        poller.catch_up(awkward.feed(), datetime(2024, 10, 1) + timedelta(days=day))
        return poller

    for day in (4, 5, 6):
        poll(day)
    with stopping_at_commit():
        poll(7)
    poll(8)
    assert_matches_sql(poll(30).scored(), SCORED_WITH_LOOKBACK, awkward.path)
