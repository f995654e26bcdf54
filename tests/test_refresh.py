from pathlib import Path

import pytest

from haulwatch.errors import NothingPublishedError
from haulwatch.jobs.refresh import PERCENTILE_VIEW, VOLUME_VIEWS, LogReplica
from haulwatch.operators.changes import apply_change_feed
from haulwatch.plans.logs import log_upsert_job
from haulwatch.plans.logs_sql import MERGED_LOG
from haulwatch.plans.views_sql import VOLUME_VIEW_CHANGES
from tests.builders import at, make_feed_df, make_log_df, transfer
from tests.comparison import assert_matches_sql, assert_same_rows


def test_merge_handles_out_of_order_interrupted_and_replayed_batches(
    spark, folder, awkward, stopping_at_commit
):
    feed = awkward.feed()
    replica = LogReplica(spark, folder)
    replica.store(awkward.log())
    replica.merge(feed.filter("change_id BETWEEN 500 AND 999"))
    with stopping_at_commit():
        replica.merge(feed.filter("change_id >= 1000"))
    for batch_filter in ("change_id >= 1000", "change_id < 500", "change_id < 700"):
        LogReplica(spark, folder).merge(feed.filter(batch_filter))
    assert_matches_sql(replica.table.read(), MERGED_LOG, awkward.path)


@pytest.mark.parametrize(
    "view", [VOLUME_VIEWS, PERCENTILE_VIEW], ids=["volumes", "percentiles"]
)
def test_incremental_refresh_matches_full_recompute(spark, folder, awkward, view):
    log, feed = awkward.log(), awkward.feed()
    view.store(log, folder)
    view.refresh(log, feed.filter("change_id < 700"), folder)
    view.refresh(log, feed, folder)
    assert view.refresh(log, feed, folder).isEmpty()
    stored_df = view.table(spark, folder).read()
    assert_same_rows(
        stored_df, view.compute(apply_change_feed(log, feed)).select(stored_df.columns)
    )


def test_repeated_timestamp_updates_leave_no_stale_documents(spark, folder):
    log = make_log_df(spark, transfer(0), transfer(9))
    updates = [transfer(second, transfer_id=1) for second in (1, 2)]
    PERCENTILE_VIEW.store(log, folder)
    PERCENTILE_VIEW.refresh(log, make_feed_df(spark, updates[0]), folder)
    changes_df = PERCENTILE_VIEW.refresh(log, make_feed_df(spark, *updates), folder)
    assert_same_rows(
        changes_df.select("second_start", "change_kind"),
        [(at(1), "delete"), (at(2), "insert")],
    )


def test_refresh_matches_reference_sql_when_affected_seconds_exceed_broadcast_limit(
    folder, awkward, without_broadcasts
):
    VOLUME_VIEWS.store(awkward.log(), folder)
    changes_df = VOLUME_VIEWS.refresh(awkward.log(), awkward.feed(), folder)
    assert_matches_sql(changes_df, VOLUME_VIEW_CHANGES, awkward.path)


def test_merge_matches_reference_sql_when_changes_exceed_broadcast_limit(
    spark, awkward, without_broadcasts
):
    assert_matches_sql(log_upsert_job(spark, awkward.path), MERGED_LOG, awkward.path)


def test_refresh_prunes_unaffected_date_partitions_without_broadcasts(
    spark, folder, without_broadcasts
):
    log = make_log_df(spark, transfer(0), transfer(86_400))
    PERCENTILE_VIEW.store(log, folder)
    (unaffected_file,) = Path(folder).glob("*/rows/log_date=2016-01-08/*.parquet")
    unaffected_file.write_text("made-up damage that would fail any read of this file")
    changes_df = PERCENTILE_VIEW.refresh(
        log, make_feed_df(spark, transfer(0, transfer_id=1, transfer_time=3.0)), folder
    )
    assert_same_rows(
        changes_df.select("second_start", "change_kind"), [(at(0), "update")]
    )


def test_refresh_raises_if_view_was_never_stored(folder, awkward):
    with pytest.raises(NothingPublishedError):
        VOLUME_VIEWS.refresh(awkward.log(), awkward.feed(), folder)
