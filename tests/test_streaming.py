"""However rows arrive and wherever a stream is cut off, its result is that of the whole table."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulwatch.jobs.delivery import AlertSink
from haulwatch.jobs.detection import Alerting
from haulwatch.operators.kmeans import KMeansSettings
from haulwatch.plans import anomalies_sql, streams_sql
from haulwatch.sources.model_store import ModelStore
from haulwatch.sources.search_index import BulkFiles
from haulwatch.sources.tables import read_stream
from haulwatch.sources.versions import VersionedFolder
from haulwatch.streaming.detection import Anomalies, AnomalyEpisodes, AnomalyRate
from haulwatch.streaming.exports import ExportIngest
from haulwatch.streaming.feed import (
    CurrentVerdicts,
    FeedLateness,
    LiveAlerts,
    UnfinishedTransfers,
)
from haulwatch.streaming.retraining import RetrainingPolicy, HotSwapDetector
from haulwatch.streaming.views import FeatureMoments, TransferStats, VolumeViews
from tests.builders import (
    FIVE_SECOND_MODEL,
    at,
    cluster,
    make_export_line,
    make_feed_df,
    make_export_df,
    make_log_df,
    make_unscaled_model,
    transfer,
)
from tests.comparison import assert_matches_sql, assert_same_rows

SCORING_JOBS = (Anomalies, AnomalyRate, AnomalyEpisodes, CurrentVerdicts)


@pytest.fixture
def inbox(tmp_path):
    path = tmp_path / "inbox"
    path.mkdir()
    return str(path)


@pytest.fixture
def run(spark, inbox):
    """Lets rows arrive, if any are given, and has a job work off the inbox."""

    def catch_up(job, arrival=None):
        if arrival is not None:
            arrival.write.parquet(inbox, mode="append")
        return job.catch_up(read_stream(spark, inbox, job.input_columns))

    return catch_up


@pytest.mark.parametrize(
    ("job", "table", "commits_per_batch", "statement"),
    [
        pytest.param(job, *rest, id=job.__name__)
        for job, *rest in [
            (Anomalies, "transfer_log", 1, anomalies_sql.ANOMALY_DOCUMENTS),
            (AnomalyRate, "transfer_log", 1, streams_sql.SLIDING_ANOMALY_RATE),
            (AnomalyEpisodes, "transfer_log", 1, streams_sql.ANOMALY_EPISODES),
            (VolumeViews, "transfer_log", 1, streams_sql.VOLUME_VIEWS),
            (TransferStats, "transfer_log", 2, streams_sql.COUNTED_TRANSFER_STATS),
            (FeatureMoments, "transfer_log", 1, streams_sql.MOMENTS_PER_PROTOCOL),
            (CurrentVerdicts, "transfer_feed", 1, streams_sql.CURRENT_VERDICTS),
            (UnfinishedTransfers, "transfer_feed", 2, streams_sql.UNFINISHED_TRANSFERS),
            (FeedLateness, "transfer_feed", 2, streams_sql.FEED_LATENESS),
            (ExportIngest, "export_lines", 2, streams_sql.EXPORT_TALLY),
        ]
    ],
)
def test_shuffled_arrivals_a_crash_and_a_replay_change_nothing(
    request,
    spark,
    folder,
    inbox,
    run,
    awkward,
    stopping_at_commit,
    job,
    table,
    commits_per_batch,
    statement,
):
    model = [request.getfixturevalue("awkward_model")] if job in SCORING_JOBS else []
    rows = pq.read_table(f"{awkward.path}/{table}.parquet")
    third = len(rows) // 3 + 1

    def restart_after_arrival(number):
        pq.write_table(rows.slice(number * third, third), f"{inbox}/{number}.parquet")
        return run(job(spark, folder, *model))

    restart_after_arrival(0)
    # Without its entry in the commit log, Spark repeats a batch that the tables already have.
    for entry in Path(folder, "checkpoint", "commits").iterdir():
        entry.unlink()
    with stopping_at_commit(commits_per_batch):
        restart_after_arrival(1)
    assert_matches_sql(restart_after_arrival(2), statement, awkward.path)


def test_a_late_row_unites_two_episodes(spark, folder, run):
    def arrive(*seconds):
        slow = make_log_df(
            spark, *(transfer(second, transfer_time=9.0) for second in seconds)
        )
        return run(AnomalyEpisodes(spark, folder, FIVE_SECOND_MODEL), slow).drop(
            "protocol", "max_distance"
        )

    assert arrive(0, 120, 180.000001).count() == 3
    assert_same_rows(
        arrive(60), [(at(0), at(120), 3), (at(180.000001), at(180.000001), 1)]
    )


def test_after_a_crash_every_line_is_in_exactly_one_table(
    spark, folder, run, stopping_at_commit
):
    job = ExportIngest(spark, folder)
    with stopping_at_commit():
        run(job, make_export_df(spark, make_export_line(), "", make_export_line()))
    run(job)
    assert_same_rows(job.transfers().select("line_id"), [(1,), (3,)])
    assert_same_rows(job.quarantine(), [(2, "log.csv", "", "empty_line")])


def test_a_following_stream_picks_up_new_files_and_reports_each_batch(
    spark, folder, inbox
):
    job = Anomalies(spark, folder, FIVE_SECOND_MODEL)
    query = job.start(read_stream(spark, inbox))
    try:
        make_log_df(spark, transfer(), transfer(transfer_time=9.0)).coalesce(
            1
        ).write.parquet(inbox, "append")
        query.processAllAvailable()
    finally:
        query.stop()
    counts = VersionedFolder(spark, f"{folder}/batches").current().details
    assert counts == {
        "batch_id": 0,
        "checked_count": 2,
        "flagged_count": 1,
        "quarantined": 0,
    }


def test_a_transfer_alerts_once_for_its_first_flagged_version(
    spark, folder, run, stopping_at_commit
):
    requests = BulkFiles(f"{folder}/sent")

    def arrive(*versions):
        feed = make_feed_df(
            spark,
            *(
                transfer(second, change_id=change, transfer_id=key, transfer_time=time)
                for second, change, key, time in versions
            ),
        )
        return run(
            LiveAlerts(spark, folder, FIVE_SECOND_MODEL, Alerting(AlertSink(requests))),
            feed,
        )

    arrive((2, 1, 1, 8.0), (1, 2, 1, 9.0), (1, 3, 2, 1.0))
    with stopping_at_commit():
        arrive((3, 4, 1, 1.0), (3, 5, 2, 7.0), (3, 5, 2, 7.0))
    stored = arrive((4, 6, 1, 6.0), (4, 7, 2, 6.0))
    for alerts in (stored, requests.created_documents(spark, LiveAlerts.fields)):
        assert_same_rows(
            alerts.select("transfer_id", "change_id", "timetotransfer"),
            [(1, 2, 9.0), (2, 5, 7.0)],
        )
    assert_same_rows(requests.read(spark).groupBy("verb").count(), [("create", 3)])


def test_a_running_stream_raises_each_overdue_transfer_once(
    spark, folder, run, stopping_at_commit
):
    def arrive(*versions):
        feed = make_feed_df(
            spark,
            *(
                transfer(second, transfer_id=key, transfer_time=time)
                for second, key, time in versions
            ),
        )
        run(UnfinishedTransfers(spark, folder), feed)
        return (
            VersionedFolder(spark, f"{folder}/alerts")
            .current()
            .read("alerts")
            .select("transfer_id", "alert_kind")
        )

    assert arrive((0, 1, None), (0, 2, None), (0, 3, None), (600, 4, None)).isEmpty()
    with stopping_at_commit(2):
        arrive((600, 2, 1.0), (601, 3, 1.0))
    assert_same_rows(
        arrive((700, 1, 1.0)), [(1, "never_finished"), (3, "finished_late")]
    )


@pytest.mark.parametrize(("history", "trained_on"), [(None, 3), (timedelta(days=7), 2)])
def test_retraining_uses_all_rows_unless_it_is_given_a_window(
    spark, folder, run, history, trained_on
):
    store = ModelStore(spark, f"{folder}/models")
    store.save(FIVE_SECOND_MODEL)
    detector = HotSwapDetector(
        spark,
        folder,
        f"{folder}/models",
        RetrainingPolicy(3, history, KMeansSettings(k=1, starts=1)),
    )
    run(detector, make_log_df(spark, transfer(-30 * 86_400), transfer(), transfer()))
    run(detector, make_log_df(spark, transfer(transfer_id=4)))
    assert store.load().training_rows == trained_on


def test_a_model_saved_by_another_job_judges_only_later_rows(spark, folder, run):
    store = ModelStore(spark, f"{folder}/models")
    detector = HotSwapDetector(spark, folder, f"{folder}/models")
    for number, threshold in ((1, 5.0), (2, 50.0)):
        store.save(make_unscaled_model(cluster(0, 0.0, 0.0, threshold)))
        verdicts = run(
            detector,
            make_log_df(spark, transfer(transfer_id=number, transfer_time=9.0)),
        )
    assert_same_rows(
        verdicts.select("transfer_id", "model_version", "status"),
        [(1, 1, "anomaly"), (2, 2, "normal")],
    )


def test_the_detector_retrains_once_when_due_even_across_a_crash(
    spark, folder, run, stopping_at_commit
):
    ModelStore(spark, f"{folder}/models").save(FIVE_SECOND_MODEL)
    policy = RetrainingPolicy(after_rows=2, settings=KMeansSettings(k=1, starts=1))

    def restart(*ids):
        arrival = make_log_df(
            spark, *(transfer(transfer_id=each, protocol="new") for each in ids)
        )
        return run(HotSwapDetector(spark, folder, f"{folder}/models", policy), arrival)

    restart(1)
    restart(2)
    with stopping_at_commit(2):
        restart(3)
    assert_same_rows(
        restart().select("transfer_id", "model_version", "status"),
        [(1, 1, "unknown_protocol"), (2, 1, "unknown_protocol"), (3, 2, "normal")],
    )
