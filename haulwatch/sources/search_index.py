"""Sending documents to a search index using the Elasticsearch/OpenSearch bulk format.

Every action specifies its document ID, so writes are idempotent: a retried request or task
leaves the index in the same state as a single attempt.
"""

import json
import random
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    explode,
    expr,
    from_json,
    lit,
    min_by,
    regexp_extract_all,
)

from haulwatch.schemas import to_ddl
from haulwatch.session import create_local_frame
from haulwatch.sources.files import Folder

# Sends one bulk request and returns an HTTP status per action. An OSError is treated as retryable.
Transport = Callable[[Sequence[bytes]], Sequence[int]]

_OK = 200
_UNAVAILABLE = 503
_RETRYABLE_STATUSES = {408, 429, 500, 502, _UNAVAILABLE, 504}
# Deleting a missing document or creating an existing one counts as success.
_ALREADY_APPLIED_RESULTS = {("delete", 404, "not_found"), ("create", 409, None)}
# A delete action is one line; all other actions are two.
_BULK_ACTION_PATTERN = r'\{"delete":[^\n]*|[^\n]+\n[^\n]+'


@dataclass(frozen=True)
class BulkSettings:
    """Size limits and retry policy for bulk requests."""

    max_actions: int = 5_000
    max_bytes: int = 5 << 20
    attempts: int = 6
    first_wait_seconds: float = 0.5


@dataclass(frozen=True)
class HttpBulkTransport:
    """Posts to the ``_bulk`` endpoint under ``url``. Pass credentials in ``headers``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, actions: Sequence[bytes]) -> list[int]:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/_bulk", b"".join(actions), headers
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                items = json.load(response)["items"]
        except urllib.error.HTTPError as error:
            return [error.code] * len(actions)
        results = [
            (op_type, info["status"], info.get("result"))
            for item in items
            for op_type, info in item.items()
        ]
        return [
            _OK if result in _ALREADY_APPLIED_RESULTS else result[1]
            for result in results
        ]


@dataclass(frozen=True)
class BulkFiles:
    """Writes bulk requests to text files, for an index that Spark cannot reach.

    Spark writes each delivery to a new subfolder, with one request per file. Consumers should post
    the subfolders in name order, which is chronological. When ``compression`` is "gzip", post each
    file as is, with the header ``Content-Encoding: gzip``.
    """

    folder: str
    compression: str = "none"

    def write(self, actions: DataFrame, settings: BulkSettings) -> None:
        """Write a single-column DataFrame of bulk actions to a new delivery subfolder."""
        writer = actions.write.options(
            maxRecordsPerFile=settings.max_actions, compression=self.compression
        )
        writer.text(f"{self.folder}/{time.time_ns()}-{uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all written actions as (``delivery``, ``verb``, ``index_name``, ``document_id``, ``body``) rows."""
        if not Folder(spark, self.folder).exists(""):
            return create_local_frame(
                spark,
                [],
                "delivery string, verb string, index_name string, document_id string, body string",
            )
        requests = spark.read.text(
            self.folder, wholetext=True, recursiveFileLookup=True
        )
        action = explode(regexp_extract_all("value", lit(_BULK_ACTION_PATTERN), 0))
        metadata = "from_json(split_part(action, '\\n', 1), 'map<string, struct<_index: string, _id: string>>')"
        return (
            requests.select(
                expr("split_part(_metadata.file_path, '/', -2) AS delivery"),
                action.alias("action"),
            )
            .selectExpr(
                "delivery",
                f"explode({metadata}) AS (verb, target)",
                "nullif(split_part(action, '\\n', 2), '') AS body",
            )
            .selectExpr(
                "delivery",
                "verb",
                "target._index AS index_name",
                "target._id AS document_id",
                "body",
            )
        )

    def created_documents(
        self, spark: SparkSession, fields: Mapping[str, str]
    ) -> DataFrame:
        """Return the documents from "create" actions, keeping the first per index and ID as an index would."""
        grouped = (
            self.read(spark)
            .filter("verb = 'create'")
            .groupBy("index_name", "document_id")
        )
        return grouped.agg(
            from_json(min_by("body", "delivery"), to_ddl(fields)).alias("first")
        ).select("first.*")


Destination = Transport | BulkFiles


def send(
    documents: DataFrame,
    destination: Destination,
    settings: BulkSettings = BulkSettings(),
    op_type: str = "index",
) -> DataFrame:
    """Send (``index_name``, ``document_id``, ``body``) rows as bulk actions; a null body is a delete.

    When ``op_type`` is "create", existing documents are left unchanged. A transport is called lazily,
    by all tasks concurrently, when the result is evaluated. A file sink is written eagerly, and
    evaluating the result reads ``documents`` again. Returns one row per document, with the input
    columns except ``body``, the final ``http_status``, and the number of ``attempts``.
    """
    target = "named_struct('_index', index_name, '_id', document_id)"
    metadata = f"to_json(map(if(body IS NULL, 'delete', '{op_type}'), {target}))"
    action = expr(f"concat_ws('\\n', {metadata}, body)")
    results = documents.drop("body")
    if isinstance(destination, BulkFiles):
        destination.write(documents.select(action), settings)
        return results.selectExpr("*", f"{_OK}L AS http_status", "1L AS attempts")
    schema = f"{results.schema.toDDL()}, http_status bigint, attempts bigint"
    actions = documents.withColumn(
        "action", concat(action, lit("\n")).cast("binary")
    ).drop("body")
    return actions.mapInArrow(partial(_send_batches, destination, settings), schema)


def _send_batches(
    transport: Transport, settings: BulkSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for actions in _chunk_actions(batch["action"].to_pylist(), settings):
            statuses, attempts = _send_with_retries(actions, transport, settings)
            results = batch.drop_columns("action").slice(offset, len(actions))
            yield results.append_column("http_status", statuses).append_column(
                "attempts", attempts
            )
            offset += len(actions)


def _chunk_actions(
    actions: list[bytes], settings: BulkSettings
) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for action in actions:
        is_full = (
            len(chunk) == settings.max_actions
            or chunk_bytes + len(action) > settings.max_bytes
        )
        if chunk and is_full:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(action)
        chunk_bytes += len(action)
    if chunk:
        yield chunk


def _send_with_retries(
    actions: list[bytes], transport: Transport, settings: BulkSettings
) -> tuple[list[int], list[int]]:
    """Send ``actions``, retrying only those with a retryable status, using exponential backoff with jitter.

    If the index stays unreachable, fail the task instead of letting every request exhaust its retries.
    """
    statuses = [_UNAVAILABLE] * len(actions)
    attempts = [0] * len(actions)
    pending = range(len(actions))
    for attempt in range(1, settings.attempts + 1):
        try:
            response_statuses = transport([actions[index] for index in pending])
        except OSError:
            if attempt == settings.attempts:
                raise
            response_statuses = [_UNAVAILABLE] * len(pending)
        for index, status in zip(pending, response_statuses, strict=True):
            statuses[index], attempts[index] = status, attempt
        pending = [index for index in pending if statuses[index] in _RETRYABLE_STATUSES]
        if not pending or attempt == settings.attempts:
            break
        time.sleep(
            settings.first_wait_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
        )
    return statuses, attempts
