"""Test delivery against fake transports, without opening network connections."""

import gzip
import io
import json
import urllib.error
import urllib.request
from pathlib import Path
from unittest.mock import Mock

import pytest

from haulwatch.errors import DeliveryError
from haulwatch.jobs.delivery import (
    AlertSink,
    build_index_documents,
    deliver,
    summarize_deliveries,
    summarize_requests,
)
from haulwatch.jobs.detection import Alerting
from haulwatch.jobs.polling import LogPoller
from haulwatch.session import create_local_frame
from haulwatch.sources.search_index import (
    BulkFiles,
    BulkSettings,
    HttpBulkTransport,
    send,
)
from tests.builders import FIVE_SECOND_MODEL, at, make_log_df, transfer
from tests.comparison import assert_same_rows

FAST_RETRY_SETTINGS = BulkSettings(max_actions=3, attempts=3, first_wait_seconds=0)


@pytest.fixture
def documents_of(spark):
    return lambda *transfers: build_index_documents(
        make_log_df(spark, *transfers), FIVE_SECOND_MODEL
    )


def to_index_dict(documents) -> dict:
    return {(row.index_name, row.document_id): row.body for row in documents.collect()}


def apply_requests(index: dict, folder: str) -> dict:
    """Replay the bulk request files against a dict that simulates a search index."""
    for file in sorted(Path(folder).glob("*/part-*")):
        lines = iter(file.read_text().splitlines())
        for line in lines:
            ((op_type, metadata),) = json.loads(line).items()
            if op_type == "delete":
                del index[metadata["_index"], metadata["_id"]]
            elif op_type == "create":
                index.setdefault((metadata["_index"], metadata["_id"]), next(lines))
            else:
                index[metadata["_index"], metadata["_id"]] = next(lines)
    return index


def test_reruns_send_only_changes_and_keep_index_in_sync(folder, documents_of):
    before = documents_of(transfer(0), transfer(1, transfer_time=9.0))
    after = documents_of(transfer(0), transfer(1, transfer_time=2.0))
    index, sent_counts = {}, []
    for run_number, documents in enumerate([before, before, after]):
        run = deliver(
            documents, BulkFiles(f"{folder}/{run_number}"), folder, FAST_RETRY_SETTINGS
        )
        sent_counts.append(run.details["sent"])
        assert apply_requests(index, f"{folder}/{run_number}") == to_index_dict(
            documents
        )
    assert sent_counts == [7, 0, 2]
    summary = summarize_deliveries(run.read("receipts"))
    assert_same_rows(
        summary, [("transferstats", 1, 0, 0, 0), ("anomalies", 0, 1, 0, 0)]
    )


def test_delivery_with_since_leaves_earlier_documents_unchanged(
    spark, folder, documents_of
):
    sink = BulkFiles(f"{folder}/sent")
    slow_transfer = transfer(0, transfer_time=9.0)
    deliver(documents_of(slow_transfer, transfer(1, transfer_time=9.0)), sink, folder)
    deliver(documents_of(transfer(0), transfer(1)), sink, folder, since=at(1.5))
    assert apply_requests({}, sink.folder) == to_index_dict(
        documents_of(slow_transfer, transfer(1))
    )
    assert_same_rows(
        summarize_requests(sink.read(spark)).select(
            "index_name", "action_count", "document_count"
        ),
        [
            ("transferstats", 3, 2),
            ("protocolview", 2, 2),
            ("apiview", 2, 2),
            ("anomalies", 3, 1),
        ],
    )


def test_polls_send_new_alerts_at_least_once_despite_rejection_or_crash(
    spark, folder, stopping_at_commit
):
    log = make_log_df(
        spark, *(transfer(second, transfer_time=9.0) for second in range(3))
    )
    sink = BulkFiles(f"{folder}/sent")

    def poll(destination, end):
        alerting = Alerting(AlertSink(destination, settings=FAST_RETRY_SETTINGS))
        LogPoller(spark, FIVE_SECOND_MODEL, folder, alerting=alerting).poll(
            log, at(end)
        )

    poll(sink, 1)
    with pytest.raises(DeliveryError, match="refused 1 "):
        poll(lambda actions: [429] * len(actions), 2)
    with stopping_at_commit():
        poll(sink, 2)
    poll(sink, 3)
    poll(sink, 4)
    assert [
        row["count"]
        for row in sink.read(spark)
        .groupBy("delivery")
        .count()
        .orderBy("delivery")
        .collect()
    ] == [1, 1, 2]
    assert sorted(
        json.loads(body)["transfer_id"]
        for body in apply_requests({}, sink.folder).values()
    ) == [1, 2, 3]


def test_next_run_reconciles_index_after_crash(
    folder, documents_of, stopping_at_commit
):
    sink = BulkFiles(f"{folder}/sent")
    expected = documents_of(transfer(0))
    deliver(expected, sink, folder)
    with stopping_at_commit(2):
        deliver(documents_of(transfer(0, transfer_time=9.0), transfer(1)), sink, folder)
    assert len(apply_requests({}, sink.folder)) == 7
    deliver(expected, sink, folder)
    assert apply_requests({}, sink.folder) == to_index_dict(expected)


def test_recovery_from_consecutive_crashes_leaves_no_stale_documents(
    folder, documents_of, stopping_at_commit
):
    sink = BulkFiles(f"{folder}/sent")
    expected = documents_of(transfer(0))
    for second in (1, 2):
        with stopping_at_commit(3):
            deliver(documents_of(transfer(1), transfer(second)), sink, folder)
    assert len(apply_requests({}, sink.folder)) == 6
    assert [deliver(expected, sink, folder).details["sent"] for _ in range(2)] == [9, 0]
    assert apply_requests({}, sink.folder) == to_index_dict(expected)


def test_delivery_state_size_per_document_is_bounded(spark, folder):
    sizes = spark.range(20_000).toDF("file_size")
    log = (
        make_log_df(spark, transfer()).drop("transfer_id", "file_size").crossJoin(sizes)
    )
    documents = build_index_documents(
        log.withColumn("transfer_id", log.file_size), FIVE_SECOND_MODEL
    )
    sent_count = deliver(
        documents, lambda actions: [200] * len(actions), folder
    ).details["sent"]
    assert sent_count > 20_000
    assert (
        sum(file.stat().st_size for file in Path(folder).rglob("part-*"))
        < 140 * sent_count
    )


def test_compressed_requests_match_uncompressed(spark, folder, documents_of):
    plain_sink = BulkFiles(f"{folder}/plain")
    gzip_sink = BulkFiles(f"{folder}/packed", compression="gzip")
    for sink in (plain_sink, gzip_sink):
        send(documents_of(transfer()).coalesce(1), sink)
    (plain_file,), (gzip_file,) = (
        Path(sink.folder).glob("*/part-*") for sink in (plain_sink, gzip_sink)
    )
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()
    assert (
        gzip_sink.read(spark).drop("delivery").collect()
        == plain_sink.read(spark).drop("delivery").collect()
    )


def test_arbitrary_document_ids_round_trip_without_collisions(spark, folder):
    ids = ["6162", "ab", "AB", "0abc", "abc", "", "\x01", "é/1"]
    sink = BulkFiles(f"{folder}/sent")
    schema = (
        "index_name string, document_id string, body string, second_start timestamp"
    )
    for expected_ids in (ids, ids[::2]):
        documents = create_local_frame(
            spark, [("any", doc_id, "{}", at(0)) for doc_id in expected_ids], schema
        )
        deliver(documents, sink, folder)
        assert apply_requests({}, sink.folder) == to_index_dict(documents)
    assert_same_rows(
        summarize_requests(sink.read(spark)).select("action_count", "document_count"),
        [(12, 4)],
    )


def test_retries_only_throttled_actions(documents_of):
    seen = set()

    def throttle_once(actions):
        statuses = [
            429 if b"apiview" in action and action not in seen else 201
            for action in actions
        ]
        seen.update(actions)
        return statuses

    receipts = send(
        documents_of(transfer()).coalesce(1), throttle_once, FAST_RETRY_SETTINGS
    )
    assert_same_rows(
        receipts.select("index_name", "http_status", "attempts"),
        [("transferstats", 201, 1), ("protocolview", 201, 1), ("apiview", 201, 2)],
    )


def test_rejected_documents_fail_delivery_and_are_resent_next_run(folder, documents_of):
    def reject_api_view(actions):
        return [400 if b"apiview" in action else 200 for action in actions]

    with pytest.raises(DeliveryError, match="refused 1 "):
        deliver(documents_of(transfer()), reject_api_view, folder, FAST_RETRY_SETTINGS)
    assert (
        deliver(documents_of(transfer()), BulkFiles(f"{folder}/sent"), folder).details[
            "sent"
        ]
        == 1
    )


def test_persistent_connection_error_fails_delivery(folder, documents_of):
    def refuse_connection(actions):
        raise ConnectionRefusedError("made-up outage")

    with pytest.raises(Exception, match="made-up outage"):
        deliver(
            documents_of(transfer()), refuse_connection, folder, FAST_RETRY_SETTINGS
        )


def test_http_transport_returns_status_per_action(monkeypatch):
    items = [
        {"index": {"status": 429}},
        {"delete": {"status": 404, "result": "not_found"}},
    ]
    items += [{"create": {"status": 409}}, {"index": {"status": 409}}]
    unavailable_error = urllib.error.HTTPError("", 503, "", {}, None)
    urlopen = Mock(
        side_effect=[io.StringIO(json.dumps({"items": items})), unavailable_error]
    )
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    transport = HttpBulkTransport("https://search.example/")
    assert transport([b"a\n", b"b\n"] * 2) == [429, 200, 200, 409]
    assert transport([b"a\n", b"b\n"]) == [503, 503]
    (request,) = urlopen.call_args.args
    assert (request.full_url, request.data) == (
        "https://search.example/_bulk",
        b"a\nb\n",
    )
