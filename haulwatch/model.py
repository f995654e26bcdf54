"""The anomaly detection model: a feature scaler and clusters with distance thresholds.

A transfer's feature vector is its one-hot encoded protocol, followed by file size and transfer
time. All features are standardised, including the one-hot values. Models are validated on
construction, so any instance is safe to score with.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from haulwatch.errors import ModelError

MEASURES = ("file_size", "transfer_time")
PROTOCOL_FEATURE_PREFIX = "protocol="

# Training distance percentiles stored for each cluster, and the one used as the alert threshold.
THRESHOLD_PERCENTS = (75, 80, 85, 90, 95, 99, 100)
ALERT_PERCENT = 99

# These limits keep models safe to collect and broadcast at any data size. When several models are
# used at once, the limits apply to their combined protocol count.
MAX_PROTOCOLS = 100_000
MAX_CLUSTERS = 1_000
MAX_PROTOCOL_CLUSTER_PAIRS = 2_000_000


@dataclass(frozen=True)
class Scaler:
    """The protocol vocabulary, and each feature's mean and population standard deviation."""

    protocols: tuple[str, ...]
    means: tuple[float, ...]
    stdevs: tuple[float, ...]
    row_count: int = 0

    def __post_init__(self) -> None:
        if None in self.protocols or len(set(self.protocols)) != len(self.protocols):
            raise ModelError("the vocabulary has a missing or repeated protocol")
        if not len(self.means) == len(self.stdevs) == self.width:
            raise ModelError(f"the scaler needs {self.width} means and deviations")
        if not _all_finite(self.means + self.stdevs):
            raise ModelError("the scaler holds a missing or non-finite number")

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(self.protocols) + len(MEASURES)

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names in vector order."""
        return (
            *(PROTOCOL_FEATURE_PREFIX + protocol for protocol in self.protocols),
            *MEASURES,
        )

    @cached_property
    def divisors(self) -> np.ndarray:
        """The standard deviations, with 1 for constant features so changes are still detected."""
        return np.where(np.array(self.stdevs) > 0, self.stdevs, 1.0)

    def scale(self, raw: np.ndarray) -> np.ndarray:
        """Standardise raw feature vectors."""
        return (raw - np.array(self.means)) / self.divisors

    def unscale(self, scaled: np.ndarray) -> np.ndarray:
        """Convert standardised vectors back to protocol proportions, bytes and seconds."""
        return scaled * self.divisors + np.array(self.means)

    def indicator(self, value: float) -> np.ndarray:
        """Return the standardised value of a one-hot 0 or 1 for each protocol."""
        return self.scale(np.full(self.width, value))[: len(self.protocols)]

    def vectors(self, points: Iterable[tuple[int, float, float]]) -> np.ndarray:
        """Expand (protocol index, scaled size, scaled time) points to standardised vectors."""
        points = np.array(list(points), float).reshape(-1, 3)
        one_hot = np.zeros((len(points), self.width))
        one_hot[np.arange(len(points)), points[:, 0].astype(np.intp)] = 1
        vectors = self.scale(one_hot)
        vectors[:, -2:] = points[:, 1:]
        return vectors

    def protocol_terms(self, centers: np.ndarray) -> np.ndarray:
        """Return the one-hot features' contribution to squared distance, per protocol and center.

        The term is the same for all transfers of a protocol. Precomputing it leaves only two
        dimensions to evaluate per row and center, regardless of vocabulary size.
        """
        protocol_coords = centers[:, : len(self.protocols)]
        inactive_terms = np.zeros((len(centers), self.width))
        inactive_terms[:, 1:-1] = (self.indicator(0.0) - protocol_coords) ** 2
        prefix_sums = inactive_terms.cumsum(axis=1)[:, :-2]
        suffix_sums = inactive_terms[:, ::-1].cumsum(axis=1)[:, ::-1][:, 2:]
        return (
            prefix_sums + (self.indicator(1.0) - protocol_coords) ** 2 + suffix_sums
        ).T


@dataclass(frozen=True)
class Cluster:
    """A standardised cluster center and statistics of the training rows assigned to it.

    ``thresholds`` maps a percent to that percentile of the training distances, and is empty for
    a cluster without training rows. ``cost`` is the sum of squared distances and
    ``total_distance`` is the sum of distances; both are None if they were not computed.
    """

    cluster_id: int
    center: tuple[float, ...]
    training_rows: int = 0
    thresholds: Mapping[int, float] = field(default_factory=dict)
    cost: float | None = None
    total_distance: float | None = None

    def __post_init__(self) -> None:
        if self.cluster_id is None or not _all_finite(self.center):
            raise ModelError(
                f"center {self.cluster_id} holds a missing or non-finite number"
            )
        if set(self.thresholds) != set(
            THRESHOLD_PERCENTS if self.training_rows else ()
        ):
            raise ModelError(
                f"the thresholds of cluster {self.cluster_id} do not match its rows"
            )
        if not _all_finite(tuple(self.thresholds.values())):
            raise ModelError(
                f"cluster {self.cluster_id} has a missing or non-finite distance"
            )

    @property
    def threshold(self) -> float | None:
        """The default distance threshold above which a transfer is an anomaly."""
        return self.thresholds.get(ALERT_PERCENT)


@dataclass(frozen=True)
class Model:
    """A scaler and its clusters, sorted by id so that ties resolve to the lowest id."""

    scaler: Scaler
    clusters: tuple[Cluster, ...]

    def __post_init__(self) -> None:
        sorted_clusters = tuple(
            sorted(self.clusters, key=lambda cluster: cluster.cluster_id)
        )
        object.__setattr__(self, "clusters", sorted_clusters)
        if not sorted_clusters or len(set(self.cluster_ids)) != len(sorted_clusters):
            raise ModelError("a model needs at least one center, and each id only once")
        for cluster in sorted_clusters:
            if len(cluster.center) != self.scaler.width:
                raise ModelError(
                    f"center {cluster.cluster_id} has {len(cluster.center)} values, "
                    f"but the scaler has {self.scaler.width}"
                )

    @classmethod
    def of_centers(
        cls, scaler: Scaler, centers: np.ndarray, cluster_ids: list[int] | None = None
    ) -> "Model":
        """Build a model without thresholds, numbering clusters from 0 unless ids are given."""
        pairs = zip(cluster_ids or range(len(centers)), centers.tolist(), strict=True)
        return cls(
            scaler,
            tuple(Cluster(cluster_id, tuple(center)) for cluster_id, center in pairs),
        )

    @property
    def cluster_ids(self) -> list[int]:
        """The cluster ids in ascending order."""
        return [cluster.cluster_id for cluster in self.clusters]

    @property
    def centers(self) -> np.ndarray:
        """The centers as a matrix with one row per cluster."""
        return np.array([cluster.center for cluster in self.clusters], dtype=float)

    @property
    def training_rows(self) -> int:
        """The number of transfers used to compute the thresholds."""
        return sum(cluster.training_rows for cluster in self.clusters)


def _all_finite(values: tuple) -> bool:
    return bool(np.isfinite(np.array(values, dtype=float)).all())
