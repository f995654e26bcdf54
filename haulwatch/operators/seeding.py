"""Numerical routines that tasks run to initialize k-means (see ``kmeans``).

Rows are sampled in proportion to their squared distance using weighted reservoir sampling. Each row's
sampling key is an exponential variate derived from a hash of its transfer id, divided by that distance,
and the smallest keys are selected. Partial samples can be merged by key, so the result is deterministic
regardless of partitioning or recomputation.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from haulwatch.operators.tile_math import (
    Centers,
    Points,
    split_by_scope,
    snap_to_cell_centers,
    unpack_tiles,
    nearest_centers,
    squared_distances,
)

SAMPLED_CANDIDATES_SCHEMA = (
    "run long, finish double, position long, size double, time double"
)
WEIGHTS_SCHEMA = "run long, candidate long, weight double"

# The first sampling pass evaluates this many rows per requested candidate.
_SHORTLIST_FACTOR = 8


class CandidateDraw(NamedTuple):
    """A request to sample ``count`` rows by squared distance from ``candidates``, or uniformly if empty."""

    candidates: Centers
    count: int
    stream: int


def sample_candidates(
    points: Points,
    ids: np.ndarray,
    draw: CandidateDraw,
    upper_bounds: np.ndarray | None = None,
) -> np.ndarray:
    """Return the sampled points as rows of (sampling key, position, size, time), smallest key first.

    Given ``upper_bounds`` on the squared distances, points that cannot be selected are pruned.
    """
    variates = _exponential_variates(ids, draw.stream)

    def sample_from(indices: np.ndarray) -> np.ndarray:
        subset = points.take(indices)
        weights = (
            nearest_centers(subset, draw.candidates)[1]
            if len(draw.candidates.sizes)
            else np.ones(len(indices))
        )
        results = np.column_stack([variates[indices], *subset[:3]])[weights > 0]
        results[:, 0] /= weights[weights > 0]
        return results[results[:, 0].argsort()[: draw.count]]

    shortlist_size = _SHORTLIST_FACTOR * draw.count
    if upper_bounds is None or len(ids) <= shortlist_size:
        return sample_from(np.arange(len(ids)))
    key_lower_bounds = variates / np.maximum(upper_bounds * (1 + 1e-9), 1e-300)
    sample = sample_from(key_lower_bounds.argpartition(shortlist_size)[:shortlist_size])
    return sample_from(
        np.flatnonzero(
            key_lower_bounds <= (sample[-1, 0] if len(sample) == draw.count else np.inf)
        )
    )


def race_in_tiles(
    races: Mapping[int, Sequence[tuple[int, CandidateDraw]]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sampled candidates. ``races`` maps each scope to its (run, draw) pairs."""
    for scope, tiles in split_by_scope(batches):
        means = Points(*(tiles[name].to_numpy() for name in Points._fields))
        points = unpack_tiles(tiles)
        ids = tiles["transfer_ids"].flatten().to_numpy()
        radii = tiles["reach"].to_numpy()
        for run, draw in races[scope]:
            upper_bounds = np.ones(len(tiles))
            if len(draw.candidates.sizes):
                upper_bounds = (
                    np.sqrt(nearest_centers(means, draw.candidates)[1]) + radii
                ) ** 2
            keys, position, size, time = sample_candidates(
                points, ids, draw, upper_bounds.repeat(means.weight)
            ).T.copy()
            columns = [
                np.full(len(keys), run),
                keys,
                position.astype(np.int64),
                size,
                time,
            ]
            yield pa.record_batch(
                columns, names=["run", "finish", "position", "size", "time"]
            )


def candidate_weights(points: Points, candidates: Centers) -> np.ndarray:
    """Count the rows whose grid cell is nearest to each candidate."""
    return np.bincount(
        nearest_centers(snap_to_cell_centers(points), candidates)[0],
        points.weight,
        len(candidates.sizes),
    )


def weigh_in_tiles(
    runs: Mapping[int, Sequence[tuple[int, Centers]]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's ``candidate_weights``. ``runs`` maps each scope to its (run, candidates) pairs."""
    for scope, tiles in split_by_scope(batches):
        weight = tiles["weight"].to_numpy()
        representatives = (
            unpack_tiles(tiles).take(weight.cumsum() - weight)._replace(weight=weight)
        )
        for run, candidates in runs[scope]:
            weights = candidate_weights(representatives, candidates)
            yield pa.record_batch(
                {
                    "run": np.full(len(weights), run),
                    "candidate": np.arange(len(weights)),
                    "weight": weights,
                }
            )


def choose(
    candidates: Points, candidate_centers: Centers, k: int, seed: int
) -> list[int]:
    """Select up to ``k`` of the distinct, weighted ``candidates`` with k-means++ and return their indices.

    See Arthur and Vassilvitskii, "k-means++: the advantages of careful seeding" (2007). About half of all
    initializations use greedy k-means++, taking the best of several trials for each center. Greedy runs are
    better on average but less diverse, which matters because only the best run is kept.
    """
    rng = np.random.default_rng(seed)
    pairwise_squared = squared_distances(candidates, candidate_centers)
    # Each candidate is itself a row, so its weight is at least 1 even if no grid cell is nearest to it.
    weight = np.maximum(candidates.weight, 1)
    selected = [rng.choice(len(weight), p=weight / weight.sum())]
    min_squared = pairwise_squared[selected[0]]
    num_trials = rng.choice([1, 2 + int(math.log(k))])
    while len(selected) < k and (costs := weight * min_squared).any():
        trial_indices = rng.choice(len(costs), num_trials, p=costs / costs.sum())
        trial_squared = np.minimum(min_squared, pairwise_squared[trial_indices])
        best_trial = (trial_squared @ weight).argmin()
        selected.append(trial_indices[best_trial])
        min_squared = trial_squared[best_trial]
    return list(map(int, selected))


def _exponential_variates(ids: np.ndarray, seed: int) -> np.ndarray:
    # The multipliers and shifts come from SplitMix64.
    state = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return -np.log1p((state >> np.uint64(11)) * -(2.0**-53))
