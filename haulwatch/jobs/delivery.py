"""Sync the four views to a search index, and send it alerts as they are raised."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, sha1, struct, to_json

from haulwatch.errors import DeliveryError
from haulwatch.functions.times import timestamp_literal, parse_label
from haulwatch.jobs.reporting import publish
from haulwatch.operators.documents import (
    ANOMALIES,
    ROLLUP_VIEWS,
    View,
    build_anomaly_documents,
    build_rollup_documents,
)
from haulwatch.operators.scoring import Models, score
from haulwatch.operators.validation import filter_scorable_with_timestamp
from haulwatch.schemas import conform_to_schema
from haulwatch.session import observe_metrics
from haulwatch.sources.keyed_table import KeyedTable
from haulwatch.sources.search_index import BulkSettings, Destination, send
from haulwatch.sources.versions import Version, VersionedFolder

_DOCUMENT_KEY_COLUMNS = ["index_name", "document_id"]
_LEDGER_COLUMNS = {
    "index_name": "string",
    "document_id": "string",
    "second_start": "timestamp",
    "fingerprint": "bigint",
}
_IS_ACCEPTED = "http_status BETWEEN 200 AND 299"
_FINGERPRINT = "if(body IS NULL, NULL, xxhash64(body))"
# Hex ids dominate storage and shuffle size, and Spark's default codecs cannot compress them. State therefore
# uses zstd, and ids are shuffled as bytes, with a prefix byte that distinguishes hex ids from other ids.
_STATE_CODEC = "zstd"
_PACKED_ID = "if(lower(hex(unhex(document_id))) = document_id, x'01' || unhex(document_id), x'00' || binary(document_id))"
_UNPACKED_ID = "if(substr(document_id, 1, 1) = x'01', lower(hex(substr(document_id, 2))), string(substr(document_id, 2)))"


@dataclass(frozen=True)
class AlertSink:
    """Insert-only alert sink for the anomalies index. Existing documents are never updated or deleted.

    An alert's id is derived from its transfer, so resending after an interruption creates no duplicates.
    """

    destination: Destination
    index_prefix: str = ""
    settings: BulkSettings = BulkSettings()

    def send(self, alerts: DataFrame) -> None:
        """Send cached or stored documents. Raises DeliveryError if the index rejects any."""
        documents = alerts.select(_build_document_columns(ANOMALIES, self.index_prefix))
        if (
            refused_count := send(documents, self.destination, self.settings, "create")
            .filter(f"NOT {_IS_ACCEPTED}")
            .count()
        ):
            raise DeliveryError(
                f"the index refused {refused_count:,} alerts, which the next run sends again"
            )


def build_index_documents(
    log: DataFrame, model: Models, index_prefix: str = "", since: datetime | None = None
) -> DataFrame:
    """Build documents for all four views as (``index_name``, ``document_id``, JSON ``body``, ``second_start``).

    Each view has its own index, and a document's id is a hash of its key. If ``since`` is set, only log
    rows from that second onward are read.
    """
    log = conform_to_schema(log).filter(_is_since("inserted_time", since))
    views = [(view, build_rollup_documents(log, view)) for view in ROLLUP_VIEWS]
    views.append(
        (
            ANOMALIES,
            build_anomaly_documents(score(filter_scorable_with_timestamp(log), model)),
        )
    )
    second_start = parse_label(col("insertedat")).alias("second_start")
    return reduce(
        DataFrame.union,
        (
            df.select(*_build_document_columns(view, index_prefix), second_start)
            for view, df in views
        ),
    )


def deliver(
    documents: DataFrame,
    destination: Destination,
    state_dir: str,
    settings: BulkSettings = BulkSettings(),
    since: datetime | None = None,
) -> Version:
    """Sync the index to match ``documents`` exactly, and publish the delivery ``receipts``.

    A ledger under ``state_dir`` tracks the documents the index has accepted. A rerun sends only new,
    changed or previously rejected documents, and deletes those that no longer exist. If ``since`` is set,
    the sync is limited to documents from that second onward, so its cost scales with the new data.
    Raises DeliveryError, after recording the results, if the index rejected any documents.
    """
    spark = documents.sparkSession
    in_range = _is_since("second_start", since)
    ledger = KeyedTable(
        spark,
        f"{state_dir}/ledger",
        _LEDGER_COLUMNS,
        _DOCUMENT_KEY_COLUMNS,
        compression=_STATE_CODEC,
    )
    outboxes = VersionedFolder(spark, f"{state_dir}/outbox", _STATE_CODEC)
    # A document's state in the index is unknown until its receipt arrives. The outbox is therefore committed
    # before sending, and if that batch never reached the ledger, its documents are marked as unknown here.
    if previous_outbox := outboxes.latest():
        unacknowledged = previous_outbox.read("documents").withColumn(
            "fingerprint", lit(None).cast("bigint")
        )
        ledger.upsert(unacknowledged, batch_id=previous_outbox.number)
    outbox = outboxes.begin()
    outbox.write(
        "documents",
        _get_changed_documents(
            documents.filter(in_range), ledger.read().filter(in_range)
        ),
    )
    outbox.commit()

    pending = outbox.read("documents").withColumn("fingerprint", expr(_FINGERPRINT))
    run = VersionedFolder(spark, f"{state_dir}/runs", _STATE_CODEC).begin()
    receipts, metrics = observe_metrics(
        send(pending, destination, settings),
        expr("count(*) AS sent"),
        expr("count_if(attempts > 1) AS retried"),
        expr(f"count_if(NOT {_IS_ACCEPTED}) AS refused"),
    )
    run.write("receipts", receipts)
    publish(run, "deliver", **metrics.get)
    ledger_updates = run.read("receipts").withColumn(
        "fingerprint", expr(f"if({_IS_ACCEPTED}, fingerprint, NULL)")
    )
    ledger.upsert(
        ledger_updates,
        is_deleted=expr(f"{_IS_ACCEPTED} AND fingerprint IS NULL"),
        batch_id=outbox.number,
    )
    if refused_count := run.details["refused"]:
        raise DeliveryError(
            f"the index refused {refused_count:,} documents; see {run.path}/receipts"
        )
    return run


def summarize_deliveries(receipts: DataFrame) -> DataFrame:
    """Count a run's indexed, deleted, retried and rejected documents per index."""
    conditions = {
        "indexed_count": f"{_IS_ACCEPTED} AND fingerprint IS NOT NULL",
        "deleted_count": f"{_IS_ACCEPTED} AND fingerprint IS NULL",
        "retried_count": "attempts > 1",
        "refused_count": f"NOT {_IS_ACCEPTED}",
    }
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return receipts.groupBy("index_name").agg(*counts)


def summarize_requests(actions: DataFrame) -> DataFrame:
    """Count deliveries, actions and remaining documents per index from the output of ``BulkFiles.read``."""
    documents = (
        _with_packed_ids(actions)
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(
            expr("count(*) AS actions"),
            expr("max(delivery) AS delivery"),
            expr("max_by(verb, delivery) AS verb"),
        )
    )
    deliveries = documents.groupBy("index_name", "delivery").agg(
        expr("sum(actions) AS actions"), expr("count_if(verb != 'delete') AS documents")
    )
    return deliveries.groupBy("index_name").agg(
        expr("count(*) AS delivery_count"),
        expr("sum(actions) AS action_count"),
        expr("sum(documents) AS document_count"),
        expr("max_by(documents, delivery) AS newest_delivery_count"),
    )


def _get_changed_documents(documents: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return new, changed and unacknowledged documents, plus null-body tombstones for those to delete."""
    return (
        _with_packed_ids(documents)
        .join(
            _with_packed_ids(delivered).toDF(
                *_DOCUMENT_KEY_COLUMNS, "delivered_second", "delivered"
            ),
            _DOCUMENT_KEY_COLUMNS,
            "full",
        )
        .filter(f"({_FINGERPRINT} = delivered) IS NOT TRUE")
        .withColumn("document_id", expr(_UNPACKED_ID))
        .withColumn("second_start", coalesce("second_start", "delivered_second"))
        .drop("delivered_second", "delivered")
    )


def _with_packed_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("document_id", expr(_PACKED_ID))


def _build_document_columns(view: View, index_prefix: str) -> list[Column]:
    return [
        lit(index_prefix + view.name).alias("index_name"),
        sha1(to_json(struct(*view.key))).alias("document_id"),
        to_json(struct("*")).alias("body"),
    ]


def _is_since(time_col: str, since: datetime | None) -> Column:
    return (
        lit(True)
        if since is None
        else col(time_col) >= timestamp_literal(since.replace(microsecond=0))
    )
