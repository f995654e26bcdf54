"""Batched construction and search of a single shard's HNSW graph (see ``hnsw``).

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs" (2018). Nodes are numbered from the highest level down, so
each layer contains a prefix of the nodes and node 0 is the entry point. A layer is a matrix with one row
of neighbours per node, padded with ``NO_NODE``.
"""

import numpy as np

NO_NODE = -1

# Points inserted in the same batch cannot link to each other, so batches are kept small relative to the graph.
_BATCH_GROWTH_DIVISOR = 8
_BATCH_SIZE = 256


def layer_sizes(n_nodes: int, degree: int, rng: np.random.Generator) -> list[int]:
    """Sample a level for each node and return the node count per layer, bottom layer first."""
    levels = rng.geometric(1 - 1 / degree, n_nodes) - 1
    return np.bincount(levels)[::-1].cumsum()[::-1].tolist()


def layer_views(
    neighbours: np.ndarray, sizes: list[int], degree: int
) -> list[np.ndarray]:
    """Split the flat neighbour array into per-layer views. The bottom layer has twice the ``degree``."""
    parts = np.split(neighbours, (np.cumsum(sizes)[:-1] + sizes[0]) * degree)
    return [part.reshape(size, -1) for part, size in zip(parts, sizes)]


def build(vectors: np.ndarray, sizes: list[int], degree: int, beam: int) -> np.ndarray:
    """Insert the vectors in order, and return the flat array of all layers' neighbours."""
    neighbours = np.full((sum(sizes) + sizes[0]) * degree, NO_NODE, np.int32)
    layers = layer_views(neighbours, sizes, degree)
    n_inserted = 1
    while n_inserted < len(vectors):
        level = sum(size > n_inserted for size in sizes) - 1
        end = min(
            n_inserted + min(max(n_inserted // _BATCH_GROWTH_DIVISOR, 1), _BATCH_SIZE),
            sizes[level],
        )
        nodes = np.arange(n_inserted, end)
        points = vectors[n_inserted:end]
        candidates = _descend(vectors, layers[level + 1 :], points)
        for layer in layers[level::-1]:
            candidates, sq_dists = _beam_search(
                vectors, layer, points, candidates, beam
            )
            layer[nodes, :degree] = _select_diverse_neighbours(
                vectors, candidates, sq_dists, degree
            )
            _add_reverse_links(vectors, layer, nodes)
        n_inserted = end
    return neighbours


def search(
    vectors: np.ndarray, layers: list[np.ndarray], points: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam`` nearest nodes found for each point and their squared distances, unsorted."""
    batches = np.split(points, range(_BATCH_SIZE, len(points), _BATCH_SIZE))
    results = [
        _beam_search(
            vectors, layers[0], batch, _descend(vectors, layers[1:], batch), beam
        )
        for batch in batches
    ]
    return tuple(map(np.concatenate, zip(*results)))


def _descend(
    vectors: np.ndarray, layers: list[np.ndarray], points: np.ndarray
) -> np.ndarray:
    """Search greedily from the entry point down through ``layers``."""
    nearest = np.zeros((len(points), 1), np.int32)
    for layer in reversed(layers):
        nearest, _ = _beam_search(vectors, layer, points, nearest, 1)
    return nearest


def _squared_distances(
    vectors: np.ndarray, points: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute squared distances from each point to its row of ``nodes``. Only ``NO_NODE`` yields infinity."""
    sq_dists = np.full(nodes.shape, np.inf)
    rows, columns = np.nonzero(nodes != NO_NODE)
    diffs = vectors.take(nodes[rows, columns], axis=0)
    diffs -= points.take(rows, axis=0)
    sq_dists[rows, columns] = np.minimum(
        np.einsum("ij,ij->i", diffs, diffs), np.finfo(diffs.dtype).max
    )
    return sq_dists


def _beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    points: np.ndarray,
    entry_nodes: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a best-first search. Each step expands the nearest unexpanded node in each point's beam."""
    candidates = np.pad(
        entry_nodes, ((0, 0), (0, beam - entry_nodes.shape[1])), constant_values=NO_NODE
    )
    sq_dists = _squared_distances(vectors, points, candidates)
    frontier_dists = sq_dists.copy()
    # NO_NODE (-1) indexes the extra column.
    visited = np.zeros((len(points), len(layer) + 1), bool)
    np.put_along_axis(visited, candidates, True, axis=1)
    while len(active := np.flatnonzero(frontier_dists.min(axis=1) < np.inf)):
        nearest = frontier_dists.argmin(axis=1)[active]
        frontier_dists[active, nearest] = np.inf
        neighbours = layer[candidates[active, nearest]]
        neighbours[visited[active[:, None], neighbours]] = NO_NODE
        visited[active[:, None], neighbours] = True
        neighbour_dists = _squared_distances(vectors, points[active], neighbours)

        merged = np.hstack([sq_dists[active], neighbour_dists])
        top_idx = (
            merged.argpartition(beam - 1, axis=1)[:, :beam]
            + np.arange(len(active))[:, None] * merged.shape[1]
        )
        sq_dists[active] = merged.take(top_idx)
        candidates[active] = np.hstack([candidates[active], neighbours]).take(top_idx)
        frontier_dists[active] = np.hstack(
            [frontier_dists[active], neighbour_dists]
        ).take(top_idx)
    return candidates, sq_dists


def _select_diverse_neighbours(
    vectors: np.ndarray, candidates: np.ndarray, sq_dists: np.ndarray, degree: int
) -> np.ndarray:
    """Select neighbours nearest first, pruning candidates closer to a selected neighbour than to the base point."""
    candidate_vectors = vectors[candidates]
    dot_products = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    sq_norms = np.einsum("ijj->ij", dot_products)
    selected = np.full((len(candidates), degree), NO_NODE, np.int32)
    rows = np.arange(len(candidates))
    remaining = sq_dists.copy()
    for slot in range(degree):
        nearest = remaining.argmin(axis=1)
        selected[:, slot] = np.where(
            remaining[rows, nearest] < np.inf, candidates[rows, nearest], NO_NODE
        )
        sq_dists_to_selected = (
            sq_norms + sq_norms[rows, nearest, None] - 2 * dot_products[rows, nearest]
        )
        remaining[sq_dists_to_selected < sq_dists] = np.inf
        remaining[rows, nearest] = np.inf
    return selected


def _add_reverse_links(
    vectors: np.ndarray, layer: np.ndarray, nodes: np.ndarray
) -> None:
    """Add links back to the new ``nodes`` from their neighbours, pruning lists that exceed the maximum degree."""
    rows, columns = np.nonzero(layer[nodes] != NO_NODE)
    targets = layer[nodes[rows], columns]
    order = targets.argsort(kind="stable")
    neighbours, group_starts, counts = np.unique(
        targets[order], return_index=True, return_counts=True
    )
    group_idx = np.repeat(np.arange(len(neighbours)), counts)

    max_degree = layer.shape[1]
    degrees = (layer[neighbours] != NO_NODE).sum(axis=1)
    links = np.pad(
        layer[neighbours], ((0, 0), (0, counts.max())), constant_values=NO_NODE
    )
    links[
        group_idx, degrees[group_idx] + np.arange(len(order)) - group_starts[group_idx]
    ] = nodes[rows[order]]
    layer[neighbours] = links[:, :max_degree]

    overflow_idx = np.flatnonzero(degrees + counts > max_degree)
    for start in range(0, len(overflow_idx), _BATCH_SIZE):
        batch = overflow_idx[start : start + _BATCH_SIZE]
        sq_dists = _squared_distances(vectors, vectors[neighbours[batch]], links[batch])
        layer[neighbours[batch]] = _select_diverse_neighbours(
            vectors, links[batch], sq_dists, max_degree
        )
