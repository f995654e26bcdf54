"""Schemas and builders for the flat documents of the four published views.

Dashboards depend on these field names and on the unpadded ``insertedat`` label. The label does
not sort chronologically, so all other code uses timestamps and the label is formatted only here.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulwatch.functions.evaluation import evaluate_once
from haulwatch.functions.times import to_local_time, parse_label, time_label, utc_date
from haulwatch.operators import rollups
from haulwatch.operators.skew import with_running_sum


@dataclass(frozen=True)
class View:
    """A published view's name, schema and unique key fields."""

    name: str
    fields: Mapping[str, str]
    key: tuple[str, ...]


_PERCENTILE_FIELDS = dict.fromkeys(rollups.TIME_PERCENTILES, "double")
_VOLUME_FIELDS = dict.fromkeys(rollups.VOLUME_MEASURES, "bigint")

TRANSFER_STATS = View(
    "transferstats",
    {
        "insertedat": "string",
        "protocol": "string",
        "filesize": "bigint",
        **_PERCENTILE_FIELDS,
    },
    key=("insertedat", "protocol", "filesize"),
)
PROTOCOL_VIEW = View(
    "protocolview",
    {"insertedat": "string", "protocol": "string", **_VOLUME_FIELDS},
    key=("insertedat", "protocol"),
)
API_VIEW = View(
    "apiview",
    {"insertedat": "string", "api": "string", **_VOLUME_FIELDS},
    key=("insertedat", "api"),
)
ANOMALIES = View(
    "anomalies",
    {
        "transfer_id": "bigint",
        "transportprotocol": "string",
        "sizeoffile": "bigint",
        "timetotransfer": "double",
        "insertedat": "string",
        "status": "string",
    },
    key=("transfer_id",),
)
ROLLUP_VIEWS = (TRANSFER_STATS, PROTOCOL_VIEW, API_VIEW)


def build_rollup_documents(
    log: DataFrame, view: View, grain: str = "second"
) -> DataFrame:
    """Build the documents for one of the three rollup views."""
    if view is TRANSFER_STATS:
        rollup_df = rollups.transfer_stats(log, grain)
    else:
        rollup_df = rollups.aggregate_volume(
            log, rollups.VOLUME_VIEWS[view.name], grain
        )
    return to_documents(rollup_df, view, grain)


def to_documents(rollup_df: DataFrame, view: View, grain: str = "second") -> DataFrame:
    """Add the ``insertedat`` label to a rollup and select the view's fields."""
    return rollup_df.withColumn("insertedat", time_label(f"{grain}_start")).select(
        *view.fields
    )


def build_anomaly_documents(
    scored: DataFrame, time_zone: str = "UTC", *extra_columns: str
) -> DataFrame:
    """Build a document for each flagged transfer, with its raw values and why it was flagged."""
    return scored.filter("is_flagged").select(
        "transfer_id",
        col("protocol").alias("transportprotocol"),
        col("file_size").alias("sizeoffile"),
        col("transfer_time").alias("timetotransfer"),
        time_label(to_local_time("inserted_time", time_zone)).alias("insertedat"),
        "status",
        *extra_columns,
    )


def build_volume_series(
    documents: DataFrame, group_column: str = "protocol"
) -> DataFrame:
    """Convert volume documents to a time series with a ``running_total`` of bytes per group.

    Documents that were published more than once are deduplicated.
    """
    second_start = evaluate_once(parse_label(col("insertedat"))).alias("second_start")
    series = documents.distinct().select(
        second_start, group_column, *rollups.VOLUME_MEASURES
    )
    totals = with_running_sum(
        series,
        "running_total",
        col("totaltransfer"),
        keys=[group_column],
        order="second_start",
        block=utc_date("second_start"),
    )
    return totals.select(*series.columns, "running_total")
