"""Traffic views and anomaly detection for file-transfer logs."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from haulwatch.errors import HaulwatchError, SetupError
from haulwatch.functions.times import DAY, GRAINS
from haulwatch.jobs import (
    delivery,
    detection,
    ingest,
    polling,
    refresh,
    rollups,
    training,
)
from haulwatch.model import ALERT_PERCENT, THRESHOLD_PERCENTS
from haulwatch.operators.kmeans import KMeansSettings
from haulwatch.operators.scoring import Models
from haulwatch.operators.training import Sampling
from haulwatch.plans.catalog import QUERIES
from haulwatch.session import checkpoint, create_session
from haulwatch.sources.database import DatabaseLog
from haulwatch.sources.model_store import ModelStore
from haulwatch.sources.search_index import BulkFiles, Destination, HttpBulkTransport
from haulwatch.sources.tables import DataFolder, latest_cursor, read_log, read_stream
from haulwatch.sources.versions import VersionedFolder
from haulwatch.streaming.detection import Anomalies, AnomalyEpisodes, AnomalyRate
from haulwatch.streaming.exports import ExportIngest
from haulwatch.streaming.feed import (
    CurrentVerdicts,
    FeedLateness,
    LiveAlerts,
    UnfinishedTransfers,
)
from haulwatch.streaming.job import StreamJob
from haulwatch.streaming.retraining import RetrainingPolicy, HotSwapDetector
from haulwatch.streaming.views import FeatureMoments, TransferStats, VolumeViews

Command = Callable[[SparkSession, Namespace], None]

_ALERTING_STREAMS = {"anomalies": Anomalies, "alerts": LiveAlerts}
_SCORING_STREAMS = {
    **_ALERTING_STREAMS,
    "anomaly-rate": AnomalyRate,
    "episodes": AnomalyEpisodes,
    "verdicts": CurrentVerdicts,
}
_OTHER_STREAMS = {
    "volumes": VolumeViews,
    "percentiles": TransferStats,
    "moments": FeatureMoments,
    "unfinished": UnfinishedTransfers,
    "lateness": FeedLateness,
    "exports": ExportIngest,
}
_MATERIALIZED_VIEWS = {
    "volumes": refresh.VOLUME_VIEWS,
    "percentiles": refresh.PERCENTILE_VIEW,
}


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


_OPTIONS = {
    "--log": dict(
        required=True,
        help="Parquet, the output of extract, ingest, archive or copy-log, or a jdbc: URL",
    ),
    "--database": dict(
        type=_json_file,
        metavar="FILE",
        help="for a jdbc: URL, JSON with table and optionally options, positions and partitions",
    ),
    "--feed": dict(required=True, help="the change feed as Parquet"),
    "--lines": dict(required=True, help="exported lines as Parquet"),
    "--input": dict(required=True, help="the folder that Parquet files arrive in"),
    "--data": dict(
        required=True, help="a folder with a <table>.parquet for each table"
    ),
    "--model": dict(required=True, help="the model folder"),
    "--output": dict(required=True, help="the folder to write to"),
    "--grain": dict(choices=GRAINS, default="second"),
    "--zone": dict(
        default="UTC", help="the time zone of dates and labels, such as Europe/Paris"
    ),
    "--into": dict(metavar="FOLDER", help="a new folder for the result"),
    "--view": dict(choices=_MATERIALIZED_VIEWS, required=True),
    "--k": dict(type=int, default=KMeansSettings.k, help="number of clusters"),
    "--starts": dict(
        type=int, default=KMeansSettings.starts, help="number of random starts"
    ),
    "--seed": dict(type=int, default=KMeansSettings.seed),
    "--sample": dict(
        type=float, metavar="FRACTION", help="fit the centers on this share of rows"
    ),
    "--percent": dict(type=int, choices=THRESHOLD_PERCENTS, default=ALERT_PERCENT),
    "--strict": dict(
        action="store_true", help="fail on a protocol that the model does not know"
    ),
    "--cursor": dict(
        type=datetime.fromisoformat, help="where detection begins; UTC by default"
    ),
    "--cursor-table": dict(
        help="a table in the log's database, or else Parquet, that holds the cursor"
    ),
    "--since": dict(
        type=datetime.fromisoformat,
        help="leave earlier documents alone; UTC by default",
    ),
    "--until": dict(
        type=datetime.fromisoformat, help="where the poll ends; UTC by default"
    ),
    "--period": dict(type=int, default=DAY, help="seconds between polls"),
    "--lookback": dict(
        type=int, default=0, help="seconds that each poll looks back for late rows"
    ),
    "--once": dict(action="store_true", help="work off what is there and stop"),
    "--retrain-after": dict(
        type=int, metavar="ROWS", help="retrain after judging this many rows"
    ),
    "--retrain-days": dict(
        type=float, metavar="DAYS", help="retrain on only so many days, not on all rows"
    ),
    "--index": dict(
        required=True, help="a search index's URL, or a folder for request files"
    ),
    "--index-prefix": dict(
        default="", help="goes before each view's name in its index's name"
    ),
    "--headers": dict(
        type=_json_file, default={}, metavar="FILE", help="JSON of HTTP headers"
    ),
    "job": dict(choices=[*_SCORING_STREAMS, *_OTHER_STREAMS]),
    "name": dict(
        choices=QUERIES, metavar="NAME", help="one of those that 'queries' lists"
    ),
}
_LOG_OPTIONS = ("--log", "--database")
_INDEX_OPTIONS = ("--index-prefix", "--headers")
_ALERT_OPTIONS = ("--index?", *_INDEX_OPTIONS, "--zone")
_FIT_OPTIONS = ("--k", "--starts", "--seed")


def _rollups(spark: SparkSession, args: Namespace) -> None:
    """Publish the percentile view and the two volume views."""
    rollups.publish_views(_read_log(spark, args), args.output, args.grain, args.zone)


def _daily_report(spark: SparkSession, args: Namespace) -> None:
    """Publish each protocol's volume, transfer times and busiest second per local date."""
    rollups.publish_daily_report(_read_log(spark, args), args.output, args.zone)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it as a new version."""
    sampling = Sampling(args.sample) if args.sample else None
    training.train_and_save(
        _read_log(spark, args), args.model, _build_kmeans_settings(args), sampling
    )


def _train_per_protocol(spark: SparkSession, args: Namespace) -> None:
    """Train a small model per protocol, for detection to use instead of a global model."""
    training.train_per_protocol(_read_log(spark, args), args.model)


def _import_model(spark: SparkSession, args: Namespace) -> None:
    """Validate a model stored as four tables and save it to a model folder."""
    ModelStore(spark, args.model).save(DataFolder(spark, args.data).model())


def _recalibrate(spark: SparkSession, args: Namespace) -> None:
    """Save a new model version with thresholds recomputed from the current log."""
    training.recalibrate(_read_log(spark, args), args.model)


def _detect(spark: SparkSession, args: Namespace) -> None:
    """Score the full log and publish the flagged transfers."""
    model = _model(spark, args)
    detection.detect_anomalies(
        _read_log(spark, args), model, args.output, args.percent, args.strict, args.zone
    )


def _train_then_detect(spark: SparkSession, args: Namespace) -> None:
    """Train on the transfers before a cursor and detect anomalies from the cursor onward."""
    training.train_then_detect(
        _read_log(spark, args), args.cursor, args.output, _build_kmeans_settings(args)
    )


def _poll(spark: SparkSession, args: Namespace) -> None:
    """Detect anomalies since the last poll: once up to --until, or otherwise every five seconds."""
    start = args.cursor or (
        latest_cursor(_read_cursor_table(spark, args)) if args.cursor_table else None
    )
    poller = polling.LogPoller(
        spark, _model(spark, args), args.output, start, args.lookback, _alerting(args)
    )

    def get_source() -> DataFrame | DatabaseLog:
        return (
            _create_database_log(args)
            if _is_database(args)
            else read_log(spark, args.log)
        )

    if args.until:
        poller.poll(get_source(), args.until)
    else:
        poller.follow(get_source)


def _poll_feed(spark: SparkSession, args: Namespace) -> None:
    """Score the change feed with a lookback window, running all polls that are due."""
    model = _model(spark, args)
    poller = polling.LookbackPoller(
        spark, model, args.output, args.period, args.lookback
    )
    poller.catch_up(spark.read.parquet(args.feed), args.until or datetime.now(UTC))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job."""
    _run_stream(_create_stream_job(spark, args), args)


def _stream_result(spark: SparkSession, args: Namespace) -> None:
    """Show a streaming job's current result, or write it to --into as JSON."""
    model_args = [None] if args.job in _SCORING_STREAMS else []
    result = (_SCORING_STREAMS | _OTHER_STREAMS)[args.job](
        spark, args.output, *model_args
    ).result()
    if args.into:
        result.write.json(args.into)
    else:
        result.show(truncate=False)


def _stream_with_newest_model(spark: SparkSession, args: Namespace) -> None:
    """Score a stream with the latest model, with optional periodic retraining."""
    training_window = (
        None if args.retrain_days is None else timedelta(days=args.retrain_days)
    )
    policy = args.retrain_after and RetrainingPolicy(
        args.retrain_after, training_window, _build_kmeans_settings(args)
    )
    _run_stream(HotSwapDetector(spark, args.output, args.model, policy or None), args)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Copy outbound transfers from a database table to Parquet."""
    ingest.extract_outbound(spark, _create_database_log(args), args.output)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load a text export into a typed table."""
    ingest.ingest_export(spark.read.parquet(args.lines), args.output)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the log, partitioned by date."""
    ingest.archive_log(_read_log(spark, args, whole=True), args.output)


def _copy_log(spark: SparkSession, args: Namespace) -> None:
    """Create a replica of the log for merge-feed to update."""
    refresh.LogReplica(spark, args.output).store(_read_log(spark, args, whole=True))


def _merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge the change feed into a replica of the log."""
    refresh.LogReplica(spark, args.output).merge(spark.read.parquet(args.feed))


def _store_view(spark: SparkSession, args: Namespace) -> None:
    """Materialize a view as a table for refresh-view to update."""
    _MATERIALIZED_VIEWS[args.view].store(_read_log(spark, args), args.output)


def _refresh_view(spark: SparkSession, args: Namespace) -> None:
    """Refresh a materialized view with late and corrected transfers."""
    _MATERIALIZED_VIEWS[args.view].refresh(
        _read_log(spark, args), spark.read.parquet(args.feed), args.output
    )


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Send the documents of all four views to a search index."""
    documents = delivery.build_index_documents(
        _read_log(spark, args), _model(spark, args), args.index_prefix, args.since
    )
    delivery.deliver(
        documents, _create_destination(args), args.output, since=args.since
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the output subfolders that the current version no longer references."""
    for path in VersionedFolder(spark, args.output).superseded():
        print(path)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and write its result as Parquet or show the first rows."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


# Maps each command to its options. A trailing question mark makes a required option optional.
_COMMANDS: dict[Command, Sequence[str]] = {
    _rollups: (*_LOG_OPTIONS, "--output", "--grain", "--zone"),
    _daily_report: (*_LOG_OPTIONS, "--output", "--zone"),
    _train: (*_LOG_OPTIONS, "--model", *_FIT_OPTIONS, "--sample"),
    _train_per_protocol: (*_LOG_OPTIONS, "--model"),
    _import_model: ("--data", "--model"),
    _recalibrate: (*_LOG_OPTIONS, "--model"),
    _detect: (*_LOG_OPTIONS, "--model", "--output", "--percent", "--strict", "--zone"),
    _train_then_detect: (*_LOG_OPTIONS, "--cursor", "--output", *_FIT_OPTIONS),
    _poll: (
        *_LOG_OPTIONS,
        "--model",
        "--output",
        "--cursor",
        "--cursor-table",
        "--until",
        "--lookback",
        *_ALERT_OPTIONS,
    ),
    _poll_feed: ("--feed", "--model", "--output", "--until", "--period", "--lookback"),
    _stream: ("job", "--input", "--output", "--model?", "--once", *_ALERT_OPTIONS),
    _stream_result: ("job", "--output", "--into"),
    _stream_with_newest_model: (
        "--input",
        "--output",
        "--model",
        "--once",
        "--retrain-after",
        "--retrain-days",
        *_FIT_OPTIONS,
    ),
    _extract: (*_LOG_OPTIONS, "--output"),
    _ingest: ("--lines", "--output"),
    _archive: (*_LOG_OPTIONS, "--output"),
    _copy_log: (*_LOG_OPTIONS, "--output"),
    _merge_feed: ("--feed", "--output"),
    _store_view: ("--view", *_LOG_OPTIONS, "--output"),
    _refresh_view: ("--view", *_LOG_OPTIONS, "--feed", "--output"),
    _deliver: (
        *_LOG_OPTIONS,
        "--model",
        "--output",
        "--index",
        *_INDEX_OPTIONS,
        "--since",
    ),
    _superseded: ("--output",),
    _query: ("name", "--data", "--output?"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("haulwatch").setLevel(logging.INFO)
    try:
        args.run(create_session(), args)
    except (HaulwatchError, AnalysisException) as error:
        print(f"haulwatch: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="haulwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, options in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for option in options:
            flag = option.removesuffix("?")
            overrides = {"required": False} if flag != option else {}
            subparser.add_argument(flag, **_OPTIONS[flag] | overrides)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _read_log(spark: SparkSession, args: Namespace, whole: bool = False) -> DataFrame:
    """Read a consistent snapshot of the log, for jobs that scan it more than once.

    Database reads fetch only outbound rows unless ``whole`` is set.
    """
    if not _is_database(args):
        return read_log(spark, args.log)
    return checkpoint(
        _create_database_log(args).read(spark)
        if whole
        else _create_database_log(args).read_outbound(spark)
    )


def _is_database(args: Namespace) -> bool:
    return args.log.startswith("jdbc:")


def _create_database_log(args: Namespace) -> DatabaseLog:
    if not _is_database(args) or not args.database:
        raise SetupError(
            "reading a database takes a jdbc: URL as --log, and --database"
        )
    return DatabaseLog(args.log, **args.database)


def _read_cursor_table(spark: SparkSession, args: Namespace) -> DataFrame:
    if _is_database(args):
        return _create_database_log(args).read_other(spark, args.cursor_table)
    return spark.read.parquet(args.cursor_table)


def _create_destination(args: Namespace) -> Destination:
    is_url = args.index.startswith(("http://", "https://"))
    return (
        HttpBulkTransport(args.index, args.headers) if is_url else BulkFiles(args.index)
    )


def _alerting(args: Namespace) -> detection.Alerting:
    sink = (
        delivery.AlertSink(_create_destination(args), args.index_prefix)
        if args.index
        else None
    )
    return detection.Alerting(sink, args.zone)


def _create_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job in _ALERTING_STREAMS:
        return _ALERTING_STREAMS[args.job](
            spark, args.output, _model(spark, args), _alerting(args)
        )
    if _alerting(args) != detection.Alerting():
        raise SetupError(
            f"only {' and '.join(_ALERTING_STREAMS)} take --index and --zone"
        )
    if args.job in _SCORING_STREAMS:
        return _SCORING_STREAMS[args.job](spark, args.output, _model(spark, args))
    return _OTHER_STREAMS[args.job](spark, args.output)


def _model(spark: SparkSession, args: Namespace) -> Models:
    if not args.model:
        raise SetupError("this job needs --model")
    return ModelStore(spark, args.model).load_all()


def _build_kmeans_settings(args: Namespace) -> KMeansSettings:
    return KMeansSettings(k=args.k, starts=args.starts, seed=args.seed)


def _run_stream(job: StreamJob, args: Namespace) -> None:
    stream = read_stream(job.spark, args.input, job.input_columns)
    job.start(stream, follow=not args.once).awaitTermination()
