"""In-memory NumPy reference implementations of the model's computations, using dense vectors."""

import numpy as np
import pandas as pd

from haulwatch.model import Model
from haulwatch.schemas import TRANSFER_COLUMNS
from haulwatch.sources.tables import DataFolder


def load_training_rows(data: DataFolder) -> pd.DataFrame:
    log = pd.read_parquet(
        f"{data.path}/transfer_log.parquet", columns=list(TRANSFER_COLUMNS)
    )
    is_complete = (
        log.protocol.notna() & log.file_size.notna() & np.isfinite(log.transfer_time)
    )
    return log[(log.direction == "send") & is_complete].sort_values("transfer_id")


def build_feature_vectors(rows: pd.DataFrame, protocols: list[str]) -> np.ndarray:
    columns = [
        *(rows.protocol == protocol for protocol in protocols),
        rows.file_size,
        rows.transfer_time,
    ]
    return np.column_stack(columns).astype(float)


def standardise_features(
    rows: pd.DataFrame, training_rows: pd.DataFrame | None = None
) -> np.ndarray:
    training_rows = rows if training_rows is None else training_rows
    protocols = sorted(set(training_rows.protocol))
    training_vectors = build_feature_vectors(training_rows, protocols)
    scale = np.where(
        np.ptp(training_vectors, axis=0) > 0, training_vectors.std(axis=0), 1
    )
    return (
        build_feature_vectors(rows, protocols) - training_vectors.mean(axis=0)
    ) / scale


def vectorise_known_protocols(
    model: Model, rows: pd.DataFrame
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the rows whose protocol is known to the model, along with their scaled feature vectors."""
    scaler = model.scaler
    rows = rows[rows.protocol.isin(scaler.protocols)]
    scale = [stdev if stdev > 0 else 1 for stdev in scaler.stdevs]
    return (
        rows,
        (build_feature_vectors(rows, list(scaler.protocols)) - scaler.means) / scale,
    )


def nearest(vectors: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.linalg.norm(vectors[:, None] - np.asarray(centers)[None], axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def cost(vectors: np.ndarray, centers: np.ndarray) -> float:
    return float((nearest(vectors, centers)[1] ** 2).sum())


def threshold(distances: np.ndarray, percent: float = 99) -> float | None:
    return (
        float(np.percentile(distances, percent, method="weibull"))
        if len(distances)
        else None
    )


def means(vectors: np.ndarray, labels: np.ndarray, centers: np.ndarray) -> np.ndarray:
    clusters = (vectors[labels == index] for index in range(len(centers)))
    return np.array(
        [
            points.mean(axis=0) if len(points) else center
            for points, center in zip(clusters, centers)
        ]
    )


def run_lloyd(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    for _ in range(20):
        previous_centers = centers
        centers = means(vectors, nearest(vectors, centers)[0], centers)
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= 1e-6:
            break
    return centers


def best_kmeans_cost(vectors: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten runs of standard k-means++."""
    costs, rng = [], np.random.default_rng(7)
    for _ in range(10):
        centers = [rng.choice(vectors)]
        while len(centers) < k and (weights := nearest(vectors, centers)[1] ** 2).any():
            centers.append(rng.choice(vectors, p=weights / weights.sum()))
        costs.append(cost(vectors, run_lloyd(vectors, np.array(centers))))
    return min(costs)


def compute_cluster_stats(vectors: np.ndarray, centers: np.ndarray) -> list[tuple]:
    """Return (index, row count, cost, threshold) for each cluster."""
    labels, distances = nearest(vectors, centers)
    groups = (distances[labels == index] for index in range(len(centers)))
    return [
        (index, len(group), float((group**2).sum()), threshold(group))
        for index, group in enumerate(groups)
    ]
