"""k-means over tiles, with restarts, warm starts and one fit per group.

Spark ML's KMeans supports none of these, so every start of every group would need a separate fit with
its own passes over the data. Here all runs are batched into one pass per iteration. Initial centers are
sampled from all rows with k-means|| (Bahmani et al., "Scalable k-means++", 2012), and those passes are
shared across runs too. Only the centers and a few candidates per center are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Collection, Hashable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

from haulwatch.errors import SetupError
from haulwatch.model import MAX_CLUSTERS, Scaler
from haulwatch.operators.tiles import HeldSet, Tiles

# k-means|| parameters: candidates sampled per center in each pass, and passes after the first point is drawn.
_OVERSAMPLING = 2
_SAMPLING_PASSES = 3
# When there are multiple training sets, those with at most this many rows are each fitted in a single task.
_HELD_ROWS = 4_096
# Relative or absolute cost differences within this tolerance are treated as floating-point rounding error.
_COST_TOLERANCE = 1e-9
_FIT_SCHEMA = "k long, start long, centers array<array<double>>, row_counts array<long>, cost double"


@dataclass(frozen=True)
class KMeansSettings:
    """k-means hyperparameters. A run converges once no center moves more than ``tolerance``."""

    k: int = 13
    starts: int = 10
    max_iterations: int = 20
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.k <= MAX_CLUSTERS or self.starts < 1:
            raise SetupError(
                f"k must be from 1 to {MAX_CLUSTERS}, with at least one start"
            )


@dataclass(frozen=True, eq=False)
class FitResult:
    """The result of one run. Row counts and cost are computed against the final centers."""

    centers: np.ndarray
    row_counts: list[int]
    cost: float


def fit_from_random_starts(
    tiles: Tiles, settings: KMeansSettings, ks: Sequence[int] | None = None
) -> dict[tuple[Hashable, int], list[FitResult]]:
    """Return one fit per random start for each training set and each k (by default ``settings.k``)."""
    ks, scalers = ks or [settings.k], tiles.scalers
    small_keys = {
        key
        for key, scaler in scalers.items()
        if len(scalers) > 1 and 0 < scaler.row_count <= _HELD_ROWS
    }
    fits = defaultdict(
        list,
        _fit_distributed(
            tiles, [key for key in scalers if key not in small_keys], settings, ks
        ),
    )
    if small_keys:
        task_results = tiles.each_in_a_task(
            small_keys, partial(_fit_in_memory, settings, ks), _FIT_SCHEMA
        )
        for key, row in sorted(task_results, key=lambda result: result[1]["start"]):
            fits[key, row["k"]].append(
                FitResult(np.array(row["centers"]), row["row_counts"], row["cost"])
            )
    return {(key, k): fits[key, k] for key in scalers for k in ks if (key, k) in fits}


def sample_initial_centers(
    tiles: "Tiles | HeldSet", runs: Sequence[tuple[Hashable, int, int]], seed: int
) -> dict[tuple[Hashable, int, int], np.ndarray]:
    """Sample k distinct rows (or all, if fewer) as initial centers for each non-empty (training set, k, start)."""
    candidates, active_runs = dict.fromkeys(runs, np.empty((0, 3))), list(runs)

    def build_request(
        run: tuple[Hashable, int, int], sample_size: int, step: int
    ) -> tuple:
        step_seed = np.random.SeedSequence([seed, *run[1:], step]).generate_state(
            1, np.uint64
        )[0]
        return run[0], candidates[run], sample_size, int(step_seed)

    for step in count(1):
        if not active_runs:
            break
        samples = tiles.draw(
            [
                build_request(run, _OVERSAMPLING * run[1] if step > 1 else 1, step)
                for run in active_runs
            ]
        )
        updated_candidates = {
            run: np.unique(np.vstack([candidates[run], new]), axis=0)
            for run, new in zip(active_runs, samples)
            if len(new)
        }
        candidates |= updated_candidates
        active_runs = [
            run
            for run, points in updated_candidates.items()
            if step <= _SAMPLING_PASSES or len(points) < run[1]
        ]

    seeded_runs = [run for run in runs if len(candidates[run])]
    selected_points = (
        tiles.choose([build_request(run, run[1], 0) for run in seeded_runs])
        if seeded_runs
        else []
    )
    return {
        run: tiles.scalers[run[0]].vectors(points)
        for run, points in zip(seeded_runs, selected_points)
    }


def select_best_fit(fits: Sequence[FitResult]) -> FitResult:
    """Return the first fit with the lowest cost, within floating-point tolerance.

    Different starts often converge to the same centers in a different order. If rounding error broke
    the tie, cluster ids would depend on how the rows are partitioned.
    """
    min_cost = min(fit.cost for fit in fits)
    tie_threshold = min_cost + _COST_TOLERANCE * max(min_cost, 1)
    return min(fits, key=lambda fit: max(fit.cost, tie_threshold))


def run_lloyd_iterations(
    tiles: "Tiles | HeldSet",
    starts: Sequence[tuple[Hashable, np.ndarray]],
    settings: KMeansSettings,
) -> list[FitResult]:
    """Run Lloyd's algorithm over all rows for each (training set, initial centers) pair."""
    runs = list(starts)
    unconverged = list(range(len(runs)))
    for _ in range(settings.max_iterations):
        if not unconverged:
            break
        batch, unconverged = unconverged, []
        for index, sums in zip(
            batch, tiles.cluster_sums([runs[index] for index in batch])
        ):
            key, centers = runs[index]
            runs[index] = key, update_centers(tiles.scalers[key], centers, sums)
            if _max_center_shift(centers, runs[index][1]) > settings.tolerance:
                unconverged.append(index)
    final_sums = tiles.cluster_sums(runs) if runs else []
    return [
        FitResult(centers, cluster_sizes(sums).tolist(), float(sums[-1].sum()))
        for (_, centers), sums in zip(runs, final_sums)
    ]


def select_farthest_first(
    tiles: Tiles, key: Hashable, k: int, existing_points: Sequence[tuple] = ()
) -> list[Row]:
    """Select rows by farthest-first traversal until there are ``k`` points, counting ``existing_points``.

    Selection is deterministic: ties, including the first choice, go to the lowest transfer id. Stops
    early once every row coincides with a selected point.
    """
    points, selected_rows = list(existing_points), []
    while len(points) < k:
        row = tiles.farthest(key, tiles.scalers[key].vectors(points))
        if row is None or row.squared == 0:
            break
        points.append((row.position, row.size, row.time))
        selected_rows.append(row)
    return selected_rows


def cluster_sizes(sums: np.ndarray) -> np.ndarray:
    """Return the number of rows in each cluster."""
    return sums[0].sum(axis=1).astype(np.int64)


def update_centers(scaler: Scaler, centers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Move each center to the mean of its rows. Centers of empty clusters are unchanged."""
    weights = sums[0].sum(axis=1, keepdims=True)
    divisor = np.where(weights > 0, weights, 1)
    means = scaler.scale(np.hstack([sums[0] / divisor, centers[:, -2:]]))
    means[:, -2:] = sums[1:3].sum(axis=2).T / divisor
    return np.where(weights > 0, means, centers)


def _fit_distributed(
    tiles: "Tiles | HeldSet",
    keys: Collection[Hashable],
    settings: KMeansSettings,
    ks: Sequence[int],
) -> dict[tuple[Hashable, int], list[FitResult]]:
    runs = [
        (key, k, start) for key in keys for k in ks for start in range(settings.starts)
    ]
    starts = sample_initial_centers(tiles, runs, settings.seed)
    fits = defaultdict(list)
    for run, fit in zip(
        starts,
        run_lloyd_iterations(
            tiles, [(run[0], centers) for run, centers in starts.items()], settings
        ),
    ):
        fits[run[:2]].append(fit)
    return fits


def _fit_in_memory(
    settings: KMeansSettings, ks: Sequence[int], held: HeldSet
) -> pa.Table:
    rows = [
        {"k": k, "start": start} | asdict(fit) | {"centers": fit.centers.tolist()}
        for (_, k), fits in _fit_distributed(held, held.scalers, settings, ks).items()
        for start, fit in enumerate(fits)
    ]
    return pa.Table.from_pylist(rows)


def _max_center_shift(old_centers: np.ndarray, new_centers: np.ndarray) -> float:
    return float(np.linalg.norm(new_centers - old_centers, axis=1).max())
