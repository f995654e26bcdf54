"""NumPy kernels that executors run on Arrow batches of tiles (see ``tiles``)."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TILE_SCHEMA = """
    slot int, scope int, position int,
    weight long, size double, time double, variance double, reach double,
    transfer_ids array<long>, sizes array<double>, times array<double>
"""
SUMS = ("row_count", "size_sum", "time_sum", "cost")
SUMS_SCHEMA = "run long, nearest long, position long, " + ", ".join(
    f"{s} double" for s in SUMS
)
FARTHEST_SCHEMA = (
    "squared double, transfer_id long, position long, size double, time double"
)

# Grid cells per standard deviation near the mean; the grid is log-scaled in the tails.
_CELLS_PER_DEVIATION = 8
_CELLS_PER_AXIS = 1_024
# Rows buffered before packing. Bounds the tile size regardless of cell density.
_PACKED_ROWS = 1 << 19
# Points processed per block, so that the distance matrix fits in the CPU cache.
_BLOCK = 4_096
# Prevents floating-point error from assigning a tile on a cluster boundary to a single cluster.
_SAFETY_MARGIN = 1e-9


class Centers(NamedTuple):
    """Cluster centers in compact form: ``protocol_terms[cluster, position]``, sizes and times."""

    protocol_terms: np.ndarray
    sizes: np.ndarray
    times: np.ndarray


class Points(NamedTuple):
    """Weighted feature vectors in compact form, stored as parallel arrays."""

    position: np.ndarray
    size: np.ndarray
    time: np.ndarray
    weight: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Points":
        """Return the points selected by an index array, boolean mask or slice."""
        return Points(*(values[selection] for values in self))


def squared_distances(points: Points, centers: Centers) -> np.ndarray:
    """Compute the squared distance from every center (rows) to every point (columns)."""
    sq_distances = centers.protocol_terms.take(points.position, axis=1)
    sq_distances += (points.size - centers.sizes[:, None]) ** 2
    sq_distances += (points.time - centers.times[:, None]) ** 2
    return sq_distances


def nearest_centers(points: Points, centers: Centers) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index (lowest on ties) and squared distance to it."""
    count = len(points.size)
    nearest = np.empty(count, dtype=np.intp)
    min_sq_distances = np.empty(count)
    for start in range(0, count, _BLOCK):
        block = slice(start, start + _BLOCK)
        sq_distances = squared_distances(points.take(block), centers)
        nearest[block], min_sq_distances[block] = sq_distances.argmin(
            axis=0
        ), sq_distances.min(axis=0)
    return nearest, min_sq_distances


def cluster_sums(
    points: Points, centers: Centers, variance: np.ndarray | float = 0
) -> np.ndarray:
    """Aggregate points by nearest center into ``SUMS``, indexed as ``[sum, cluster, position]``.

    When a point is the mean of a group, the group's ``variance`` is added to each member's cost.
    """
    nearest, sq_distances = nearest_centers(points, centers)
    shape = centers.protocol_terms.shape
    bin_indices = nearest * shape[1] + points.position
    measures = (1.0, points.size, points.time, sq_distances + variance)
    sums = [
        np.bincount(bin_indices, points.weight * measure, shape[0] * shape[1])
        for measure in measures
    ]
    return np.reshape(sums, (len(SUMS), *shape)).astype(float)


def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's points in chunks, producing one tile per slot and non-empty grid cell."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _PACKED_ROWS:
            yield _build_tiles(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _build_tiles(pa.Table.from_batches(buffer))


def sum_tiles(
    runs: Mapping[int, Sequence[tuple[int, Centers]]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's cluster sums. ``runs`` maps each scope to (run id, centers) pairs."""
    totals = defaultdict(float)
    for scope, tiles in split_by_scope(batches):
        means = Points(*(tiles[name].to_numpy() for name in Points._fields))
        points = unpack_tiles(tiles)
        radius = tiles["reach"].to_numpy()
        variance = tiles["variance"].to_numpy()
        for run_id, centers in runs[scope]:
            is_interior = (
                _nearest_center_margin(means, centers) > 2 * radius + _SAFETY_MARGIN
            )
            boundary_indices = np.flatnonzero(np.repeat(~is_interior, means.weight))
            totals[run_id] += cluster_sums(
                means.take(is_interior), centers, variance[is_interior]
            )
            totals[run_id] += cluster_sums(points.take(boundary_indices), centers)

    results = []
    for run_id, sums in totals.items():
        nearest, position = np.nonzero(sums[0])
        results.append(
            (
                np.full(len(nearest), run_id),
                nearest,
                position,
                *sums[:, nearest, position],
            )
        )
    if results:
        columns = [np.concatenate(parts) for parts in zip(*results)]
        yield pa.record_batch(columns, names=["run", "nearest", "position", *SUMS])


def farthest_in_tiles(
    centers: Centers, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the point farthest from its nearest center per batch; ties go to the lowest transfer id."""
    for _, tiles in split_by_scope(batches):
        points = unpack_tiles(tiles)
        ids = tiles["transfer_ids"].flatten().to_numpy()
        if len(centers.sizes):
            sq_distances = nearest_centers(points, centers)[1]
        else:
            sq_distances = np.full(len(ids), np.inf)
        tied_indices = np.flatnonzero(sq_distances == sq_distances.max())
        farthest_index = tied_indices[ids[tied_indices].argmin(keepdims=True)]
        columns = (
            sq_distances,
            ids,
            points.position.astype(np.int64),
            points.size,
            points.time,
        )
        names = ["squared", "transfer_id", "position", "size", "time"]
        yield pa.record_batch(
            [values[farthest_index] for values in columns], names=names
        )


def split_by_scope(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches into contiguous slices of a single scope, yielding (scope, slice) pairs."""
    for batch in batches:
        scopes = batch["scope"].to_numpy()
        starts = np.flatnonzero(np.diff(scopes, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(scopes)]):
            yield int(scopes[start]), batch.slice(start, end - start)


def unpack_tiles(tiles: pa.RecordBatch) -> Points:
    """Flatten tiles into their individual points, preserving tile order."""
    sizes, times = (tiles[name].flatten().to_numpy() for name in ("sizes", "times"))
    position = np.repeat(tiles["position"].to_numpy(), tiles["weight"].to_numpy())
    return Points(position, sizes, times, np.broadcast_to(1.0, sizes.shape))


def snap_to_cell_centers(points: Points) -> Points:
    """Snap each point to the center of its grid cell."""
    size, time = (
        np.sinh(
            (_cell_indices(values) + 0.5 - _CELLS_PER_AXIS // 2) / _CELLS_PER_DEVIATION
        )
        for values in (points.size, points.time)
    )
    return points._replace(size=size, time=time)


def _cell_indices(values: np.ndarray) -> np.ndarray:
    grid_coords = np.arcsinh(values) * _CELLS_PER_DEVIATION + _CELLS_PER_AXIS // 2
    return grid_coords.clip(0, _CELLS_PER_AXIS - 1).astype(np.int64)


def _build_tiles(points: pa.Table) -> pa.RecordBatch:
    cell_keys = points["slot"].to_numpy().astype(np.int64)
    for axis in ("size", "time"):
        cell_keys = cell_keys * _CELLS_PER_AXIS + _cell_indices(points[axis].to_numpy())
    order = cell_keys.argsort()
    starts = np.flatnonzero(np.diff(cell_keys[order], prepend=-1))
    offsets = np.append(starts, len(order)).astype(np.int32)
    weight = np.diff(offsets).astype(np.int64)

    ids, sizes, times = (
        points[name].to_numpy()[order] for name in ("transfer_id", "size", "time")
    )
    mean_size, mean_time = (
        np.add.reduceat(values, starts) / weight for values in (sizes, times)
    )
    sq_deviations = (sizes - mean_size.repeat(weight)) ** 2 + (
        times - mean_time.repeat(weight)
    ) ** 2
    key_columns = ("slot", "scope", "position")
    list_columns = {"transfer_ids": ids, "sizes": sizes, "times": times}
    return pa.record_batch(
        {
            **{name: points[name].to_numpy()[order[starts]] for name in key_columns},
            "weight": weight,
            "size": mean_size,
            "time": mean_time,
            "variance": np.add.reduceat(sq_deviations, starts) / weight,
            "reach": np.sqrt(np.maximum.reduceat(sq_deviations, starts)),
            **{
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in list_columns.items()
            },
        }
    )


def _nearest_center_margin(points: Points, centers: Centers) -> np.ndarray:
    """Return each point's distance to its second-nearest center minus that to its nearest."""
    sq_distances = squared_distances(points, centers)
    min_sq_distances = sq_distances.min(axis=0)
    sq_distances[sq_distances.argmin(axis=0), np.arange(len(min_sq_distances))] = np.inf
    return np.sqrt(sq_distances.min(axis=0)) - np.sqrt(min_sq_distances)
