import json
from pathlib import Path

import pytest

from haulwatch import cli
from haulwatch.operators.documents import ANOMALIES
from haulwatch.plans import anomalies_sql, logs_sql, streams_sql, views_sql
from haulwatch.sources.model_store import ModelStore
from haulwatch.sources.search_index import BulkFiles
from haulwatch.sources.tables import read_log
from haulwatch.sources.versions import VersionedFolder
from tests.comparison import assert_matches_sql, connect_duckdb


def read_published_dataset(folder, name):
    """Read a published dataset through its manifest, as a dashboard would."""
    parts = json.loads(Path(folder, "_current.json").read_text())["datasets"][name][
        "parts"
    ]
    files = [
        file for part in parts for file in Path(folder, part["path"]).glob("*.json")
    ]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.fixture
def haulwatch(spark, sample, folder, monkeypatch):
    """Return a CLI runner that expands DATA, LOG, FEED and OUT to the test's paths and checks the exit status."""
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    paths = {
        "LOG": f"{sample.path}/transfer_log.parquet",
        "FEED": f"{sample.path}/transfer_feed.parquet",
        "DATA": sample.path,
        "OUT": folder,
    }

    def run(command, status=0):
        args = (arg.partition("/") for arg in command.split())
        assert (
            cli.main(
                [paths.get(head, head) + slash + rest for head, slash, rest in args]
            )
            == status
        )

    return run


def test_batch_polling_and_streaming_publish_same_anomalies(
    spark, sample, folder, haulwatch
):
    haulwatch("import-model --data DATA --model OUT/model")
    haulwatch("detect --log LOG --model OUT/model --output OUT/batch")
    haulwatch(
        "poll --log LOG --model OUT/model --output OUT/polls --until 2024-10-01T12:00"
    )
    haulwatch("poll --log LOG --model OUT/model --output OUT/polls --until 2025-01-01")
    haulwatch(
        "stream anomalies --input LOG --model OUT/model --output OUT/stream --once --index OUT/sent"
    )
    sent = BulkFiles(f"{folder}/sent").created_documents(spark, ANOMALIES.fields)
    assert_matches_sql(sent, anomalies_sql.ANOMALY_DOCUMENTS, sample.path)
    for output in ("batch", "polls", "stream/batches"):
        documents = (
            VersionedFolder(spark, f"{folder}/{output}").current().read("anomalies")
        )
        assert_matches_sql(documents, anomalies_sql.ANOMALY_DOCUMENTS, sample.path)


def test_first_poll_resumes_from_cursor_table_and_sends_alerts(
    spark, sample, folder, haulwatch
):
    haulwatch("import-model --data DATA --model OUT/model")
    options = (
        "--cursor-table DATA/scan_cursor.parquet --index OUT/sent --until 2025-01-01"
    )
    haulwatch(f"poll --log LOG --model OUT/model --output OUT/polls {options}")
    sent = BulkFiles(f"{folder}/sent").created_documents(spark, ANOMALIES.fields)
    assert_matches_sql(
        sent.drop("status"), anomalies_sql.ANOMALIES_SINCE_CURSOR, sample.path
    )


@pytest.mark.parametrize(
    ("command", "dataset", "statement"),
    [
        ("rollups", "protocolview", views_sql.PROTOCOL_VIEW),
        ("daily-report", "report", views_sql.LOCAL_DAILY_REPORT),
    ],
    ids=["rollups", "daily-report"],
)
def test_external_reader_sees_no_duplicates_after_rerun(
    sample, folder, haulwatch, capsys, command, dataset, statement
):
    totals = []
    for zone in ("UTC", "Australia/Adelaide"):
        haulwatch(f"{command} --log LOG --output OUT --zone {zone}")
        totals.append(
            {
                json.dumps(record): record["totaltransfer"]
                for record in read_published_dataset(folder, dataset)
            }
        )
    assert len(read_published_dataset(folder, dataset)) == len(
        connect_duckdb(sample.path).sql(statement)
    )
    assert totals[0] != totals[1] and sum(totals[0].values()) == sum(totals[1].values())
    haulwatch("superseded --output OUT")
    assert capsys.readouterr().out.split() == [f"file:{folder}/v00000001"]


def test_stream_alerts_and_result_are_readable(spark, sample, folder, haulwatch):
    haulwatch("stream unfinished --input FEED --output OUT --once")
    haulwatch("stream-result unfinished --output OUT --into OUT/result")
    expected = {
        row[0]
        for row in connect_duckdb(sample.path)
        .sql(streams_sql.UNFINISHED_TRANSFERS)
        .fetchall()
    }
    assert {
        row.transfer_id for row in spark.read.json(f"{folder}/result").collect()
    } == expected
    alerted_ids = [
        alert["transfer_id"]
        for alert in read_published_dataset(f"{folder}/alerts", "alerts")
    ]
    assert (
        0.9 * len(expected)
        <= len(alerted_ids)
        == len(expected.intersection(alerted_ids))
    )


def test_job_output_can_be_used_as_downstream_input(spark, folder, haulwatch):
    haulwatch("ingest --lines DATA/export_lines.parquet --output OUT/typed")
    haulwatch("archive --log OUT/typed --output OUT/archive")
    haulwatch("rollups --log OUT/archive --output OUT/views --grain minute")
    haulwatch("train --log OUT/archive --model OUT/model --k 2 --starts 1 --sample 0.5")
    haulwatch("recalibrate --log LOG --model OUT/model")
    haulwatch(
        "deliver --log OUT/typed --model OUT/model --output OUT/state --index OUT/requests"
    )
    assert len(ModelStore(spark, f"{folder}/model").load(2).clusters) == 2
    assert list(Path(folder, "requests").rglob("part-*"))


def test_detection_supports_per_protocol_models(spark, folder, haulwatch):
    haulwatch("train-per-protocol --log LOG --model OUT/model")
    haulwatch("detect --log LOG --model OUT/model --output OUT --strict")
    counts = VersionedFolder(spark, folder).current().details
    assert 0 < counts["flagged_count"] <= 0.01 * counts["checked_count"]


def test_feed_commands_match_reference_sql(spark, sample, folder, haulwatch):
    haulwatch("copy-log --log LOG --output OUT/copy")
    haulwatch("merge-feed --feed FEED --output OUT/copy")
    haulwatch("store-view --view volumes --log LOG --output OUT/view")
    haulwatch("refresh-view --view volumes --log LOG --feed FEED --output OUT/view")
    haulwatch("import-model --data DATA --model OUT/model")
    haulwatch(
        "poll-feed --feed FEED --model OUT/model --output OUT/polls --lookback 86400"
    )
    assert_matches_sql(
        read_log(spark, f"{folder}/copy"), logs_sql.MERGED_LOG, sample.path
    )
    scored = VersionedFolder(spark, f"{folder}/polls").current().read("scored")
    assert_matches_sql(scored, anomalies_sql.SCORED_WITH_LOOKBACK, sample.path)


def test_queries_are_listed_and_run_by_name(spark, sample, folder, haulwatch, capsys):
    haulwatch("queries")
    assert "api_view" in capsys.readouterr().out
    haulwatch("query api_view --data DATA --output OUT")
    assert_matches_sql(spark.read.parquet(folder), views_sql.API_VIEW, sample.path)


def test_failure_prints_one_error_line_and_exits_nonzero(haulwatch, capsys):
    haulwatch("detect --log LOG --model OUT/missing --output OUT", status=1)
    haulwatch("train-then-detect --log LOG --output OUT", status=1)
    haulwatch("extract --log LOG --output OUT", status=1)
    haulwatch("train --log LOG --model OUT --k 0", status=1)
    haulwatch("rollups --log OUT/missing --output OUT", status=1)
    assert len(capsys.readouterr().err.splitlines()) == 5
