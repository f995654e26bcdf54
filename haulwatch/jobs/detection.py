"""Score transfers with a frozen model and publish the flagged ones."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from haulwatch.errors import ModelError
from haulwatch.jobs.delivery import AlertSink
from haulwatch.jobs.reporting import publish
from haulwatch.model import ALERT_PERCENT
from haulwatch.operators.documents import ANOMALIES, build_anomaly_documents
from haulwatch.operators.joins import Lookup
from haulwatch.operators.scoring import Models, score
from haulwatch.operators.validation import (
    DETECTION_COLUMNS,
    is_usable,
    filter_outbound,
    get_rejected_rows,
)
from haulwatch.schemas import TRANSFER_COLUMNS, conform_to_schema, to_ddl
from haulwatch.session import (
    cached,
    run_in_parallel,
    create_local_frame,
    observe_metrics,
)
from haulwatch.sources.versions import Version, VersionedFolder


@dataclass(frozen=True)
class Alerting:
    """Alert settings for a poller or stream: an optional sink besides the output folder, and the label time zone."""

    sink: AlertSink | None = None
    zone: str = "UTC"


def detect_anomalies(
    log: DataFrame,
    model: Models,
    output_dir: str,
    percent: int = ALERT_PERCENT,
    strict: bool = False,
    zone: str = "UTC",
) -> Version:
    """Score the full log and publish its anomalies, replacing those of any earlier run.

    Unscorable rows are written to ``quarantine``. If ``strict`` is set, a protocol unknown to the model
    fails the run instead of being flagged.
    """
    with _get_flagged_or_unchecked_rows(conform_to_schema(log), model, percent) as (
        flagged_or_invalid,
        metrics,
    ):
        flagged = flagged_or_invalid.filter("is_checked")
        if strict and (unknown_row := flagged.filter("cluster_id IS NULL").first()):
            raise ModelError(
                f"the model does not know the protocol {unknown_row.protocol!r}"
            )
        version = VersionedFolder(log.sparkSession, output_dir).begin()
        flagged_count = version.write(
            ANOMALIES.name, build_anomaly_documents(flagged, zone), format="json"
        )
        quarantined_count = version.write(
            "quarantine", get_rejected_rows(flagged_or_invalid, DETECTION_COLUMNS)
        )
    return publish(
        version,
        "detect",
        **metrics.get,
        flagged_count=flagged_count,
        quarantined=quarantined_count,
    )


def append_anomalies(
    version: Version,
    log: DataFrame,
    model: Models,
    alerting: Alerting,
    watermark: Column | None = None,
) -> dict[str, int]:
    """Append a batch's anomalies and quarantined rows, send the alerts, and return the counts.

    Shared by polling and streaming. No files are written for empty outputs.
    """
    with _get_flagged_or_unchecked_rows(log, model, ALERT_PERCENT) as (
        flagged_or_invalid,
        metrics,
    ):
        flagged_count, quarantined_count = flagged_or_invalid.selectExpr(
            "count_if(is_checked)", "count_if(NOT is_checked)"
        ).first()
        documents = build_anomaly_documents(
            flagged_or_invalid.filter("is_checked"), alerting.zone
        )
        run_in_parallel(
            log.sparkSession,
            lambda: version.append(
                ANOMALIES.name, documents, "json", watermark, is_empty=not flagged_count
            ),
            lambda: version.append(
                "quarantine",
                get_rejected_rows(flagged_or_invalid, DETECTION_COLUMNS),
                mark=watermark,
                is_empty=not quarantined_count,
            ),
        )
        if flagged_count and alerting.sink:
            alerting.sink.send(documents)
    return {
        **metrics.get,
        "flagged_count": flagged_count,
        "quarantined": quarantined_count,
    }


def filter_new_transfers(
    folder: VersionedFolder, dataset_name: str, transfers: DataFrame
) -> DataFrame:
    """Return the ``transfers`` not yet in a dataset that uses the transfer id as its high-water mark.

    Only the incoming ids are looked up, and parts whose high-water mark is below the lowest id are skipped.
    """
    latest = folder.latest()
    if latest is None:
        return transfers
    incoming = Lookup(transfers, ["transfer_id"])
    if incoming.is_empty:
        return incoming.table
    (min_id,) = incoming.table.agg(F.min("transfer_id")).first()
    existing_ids = (
        latest.read(dataset_name, marked_from=min_id)
        .select("transfer_id")
        .filter(col("transfer_id") >= min_id)
    )
    return incoming.table.join(
        incoming.join(existing_ids, None, "semi"), "transfer_id", "anti"
    )


def read_anomalies(folder: VersionedFolder) -> DataFrame:
    """Read all anomaly documents that a poller or stream has appended to ``folder``."""
    latest = folder.latest()
    return (
        latest.read(ANOMALIES.name)
        if latest
        else create_local_frame(folder.spark, [], to_ddl(ANOMALIES.fields))
    )


@contextmanager
def _get_flagged_or_unchecked_rows(
    log: DataFrame, model: Models, percent: int
) -> Iterator[tuple[DataFrame, Observation]]:
    """Yield the outbound rows that are flagged or not ``is_checked``, with the overall ``checked_count`` metric.

    The log is read once, so all outputs are consistent even under concurrent writes to the source table.
    """
    outbound = filter_outbound(log).select(
        *TRANSFER_COLUMNS, is_usable(*DETECTION_COLUMNS).alias("is_checked")
    )
    scored, metrics = observe_metrics(
        score(outbound, model, percent=percent),
        count_if("is_checked").alias("checked_count"),
    )
    with cached(scored.filter("is_flagged OR NOT is_checked")) as flagged_or_invalid:
        yield flagged_or_invalid, metrics
