"""Saving and loading models.

A model folder holds numbered versions. Each has four small JSON Lines tables (vocabulary, scaler,
centers and thresholds) and a manifest that is written last, so an interrupted save is never loaded.
"""

import json
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from haulwatch.errors import ModelError
from haulwatch.model import (
    MAX_CLUSTERS,
    MAX_PROTOCOLS,
    MEASURES,
    THRESHOLD_PERCENTS,
    Cluster,
    Model,
    Scaler,
)
from haulwatch.operators.thresholds import distance_percentiles, with_thresholds
from haulwatch.session import collect_at_most, run_in_parallel
from haulwatch.sources.versions import VersionedFolder

Records = Sequence[Mapping]

_FORMAT = "haulwatch-model-1"
_MAX_FEATURES = MAX_PROTOCOLS + len(MEASURES)
_MODEL_TABLES = ("vocabulary", "scaler", "centers", "thresholds")


class ModelStore:
    """Versioned storage for a single model, or a set of named models, in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.versions = VersionedFolder(spark, folder)

    def save(self, model: Model, **details: object) -> int:
        """Save ``model`` as a new version and return the version number. Earlier versions are unchanged."""
        return self.save_all({None: model}, **details)

    def save_all(self, models: Mapping[str | None, Model], **details: object) -> int:
        """Save several named models as one new version and return the version number."""
        tables = {table: [] for table in _MODEL_TABLES}
        for name, model in models.items():
            for table, records in zip(_MODEL_TABLES, _to_records(model)):
                tables[table] += [
                    json.dumps({"model": name, **record}) for record in records
                ]
        version = self.versions.begin()
        files = version.files
        for table, lines in tables.items():
            files.write_text(f"{table}.json", "".join(f"{line}\n" for line in lines))
        line_counts = {table: len(lines) for table, lines in tables.items()}
        version.commit(format=_FORMAT, lines=line_counts, **details)
        return version.number

    def load(self, version_number: int | None = None) -> Model:
        """Load the model from the given version, defaulting to the latest committed one."""
        models = self.load_all(version_number)
        if list(models) != [None]:
            raise ModelError("this folder holds named models; use load_all")
        return models[None]

    def load_all(self, version_number: int | None = None) -> dict[Hashable, Model]:
        """Load all models in a version, keyed by name."""
        version = (
            self.versions.current()
            if version_number is None
            else self.versions.version(version_number)
        )
        if version.details.get("format") != _FORMAT:
            raise ModelError(f"{version.path} is not a saved model")
        files, tables_by_model = version.files, {}
        for index, table in enumerate(_MODEL_TABLES):
            name = f"{table}.json"
            lines = files.read_text(name).splitlines() if files.exists(name) else []
            if len(lines) != version.details["lines"][table]:
                raise ModelError(f"{version.path}/{name} does not match the manifest")
            for record in map(json.loads, lines):
                tables_by_model.setdefault(
                    record["model"], [[] for _ in _MODEL_TABLES]
                )[index].append(record)
        return {
            name: _from_records(*tables) for name, tables in tables_by_model.items()
        }


def import_scaler(protocols: DataFrame, scaler: DataFrame) -> Scaler:
    """Validate and build a Scaler from a vocabulary (protocol, idx) and moments (idx, feature, mean, stdev)."""
    readers = [
        partial(_collect_records, table, _MAX_FEATURES, "features")
        for table in (protocols, scaler)
    ]
    return _scaler_from_records(*run_in_parallel(protocols.sparkSession, *readers))


def import_model(
    protocols: DataFrame,
    scaler: DataFrame,
    centroids: DataFrame,
    distances: DataFrame | None = None,
) -> Model:
    """Validate a model stored as separate tables and convert it to a compact Model.

    ``distances`` has one row per training transfer, which Spark aggregates into a few thresholds per
    cluster. Without it, the model can assign transfers to clusters but cannot flag anomalies.
    """

    def collect_thresholds() -> Records:
        if distances is None:
            return []
        # NaN sorts last, so an invalid distance becomes the maximum and fails cluster validation.
        with_nans = distances.withColumn(
            "distance", expr("if(distance >= 0, distance, double('NaN'))")
        )
        return _collect_records(
            distance_percentiles(with_nans), MAX_CLUSTERS, "clusters"
        )

    return _from_records(
        *run_in_parallel(
            protocols.sparkSession,
            partial(_collect_records, protocols, MAX_PROTOCOLS, "protocols"),
            partial(_collect_records, scaler, _MAX_FEATURES, "features"),
            partial(_collect_records, centroids, MAX_CLUSTERS, "centers"),
            collect_thresholds,
        )
    )


def _collect_records(table: DataFrame, limit: int, what: str) -> Records:
    return [row.asDict() for row in collect_at_most(table, limit, what)]


def _to_records(model: Model) -> tuple[Records, ...]:
    scaler = model.scaler
    moments = zip(scaler.features, scaler.means, scaler.stdevs)
    return (
        [
            {"protocol": protocol, "idx": idx}
            for idx, protocol in enumerate(scaler.protocols)
        ],
        [
            {
                "idx": idx,
                "feature": name,
                "mean": mean,
                "stdev": stdev,
                "row_count": scaler.row_count,
            }
            for idx, (name, mean, stdev) in enumerate(moments)
        ],
        [
            {"cluster_id": cluster.cluster_id, "center": cluster.center}
            for cluster in model.clusters
        ],
        [
            {
                "cluster_id": cluster.cluster_id,
                "row_count": cluster.training_rows,
                "cost": cluster.cost,
                "total_distance": cluster.total_distance,
                **{
                    f"p{percent}": cluster.thresholds.get(percent)
                    for percent in THRESHOLD_PERCENTS
                },
            }
            for cluster in model.clusters
        ],
    )


def _from_records(
    vocabulary: Records, moments: Records, centers: Records, thresholds: Records
) -> Model:
    stats_by_cluster = {record["cluster_id"]: record for record in thresholds}
    if unmatched_ids := stats_by_cluster.keys() - {
        record["cluster_id"] for record in centers
    }:
        raise ModelError(
            f"there are training distances but no center for clusters {unmatched_ids}"
        )
    clusters = []
    for record in centers:
        stats = stats_by_cluster.get(record["cluster_id"], {})
        cluster = Cluster(record["cluster_id"], tuple(record["center"] or ()))
        cluster = with_thresholds(cluster, stats if stats.get("row_count") else None)
        clusters.append(
            replace(
                cluster,
                cost=stats.get("cost"),
                total_distance=stats.get("total_distance"),
            )
        )
    return Model(_scaler_from_records(vocabulary, moments), tuple(clusters))


def _scaler_from_records(vocabulary: Records, moments: Records) -> Scaler:
    vocabulary, moments = _sort_by_idx(vocabulary, "vocabulary"), _sort_by_idx(
        moments, "scaler"
    )
    scaler = Scaler(
        tuple(record["protocol"] for record in vocabulary),
        tuple(record["mean"] for record in moments),
        tuple(record["stdev"] for record in moments),
        max((record.get("row_count", 0) for record in moments), default=0),
    )
    if tuple(record["feature"] for record in moments) != scaler.features:
        raise ModelError("the scaler's features do not follow the vocabulary")
    return scaler


def _sort_by_idx(records: Records, table: str) -> Records:
    if {record["idx"] for record in records} != set(range(len(records))):
        raise ModelError(f"the {table} does not use each position from 0 exactly once")
    return sorted(records, key=lambda record: record["idx"])
