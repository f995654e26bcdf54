"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

The index is a regular DataFrame that can be written and read back: one row per shard, with its vectors
and all layers' neighbours as flat arrays. Every query searches every shard and the hits are merged.

Rows with a null id are dropped, as are vectors that are null, zero, empty or contain non-finite values.
Rows are deduplicated by id, keeping the minimum vector. Only vectors of the same dimension are compared.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from haulwatch.llm import hnsw_graph
from haulwatch.llm.vectors import (
    select_top_k_hits,
    select_finite_vectors,
    build_vector_blocks,
    search_shards,
    vector_type,
)

# Duplicate vectors share a node. Node i maps to ids[id_offsets[i]:id_offsets[i + 1]], sorted ascending.
_SHARD_SCHEMA = """
    ids array<long>, id_offsets array<int>, vectors {vector_type},
    degree int, layer_sizes array<int>, neighbours array<int>
"""


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 8_192,
    degree: int = 16,
    beam: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Build an HNSW index over all valid rows, in shards of about ``shard_rows`` rows.

    ``degree`` and ``beam`` are the HNSW parameters M and efConstruction. Larger shards make searches cheaper,
    but a task uses about 30 bytes per vector component in its shard. The index is deterministic for the same rows.
    """
    if degree < 2 or beam < 1:
        raise ValueError(
            "a graph needs a degree of at least 2 and a beam of at least 1"
        )
    valid_df = _filter_valid_vectors(df, id_column, vector_column)
    build_fn = partial(_build_shard, degree, beam, seed)
    return build_vector_blocks(
        valid_df,
        shard_rows,
        build_fn,
        _SHARD_SCHEMA.format(vector_type=vector_type(valid_df)),
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int = 128,
    block_rows: int = 4_096,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per query, excluding the row with the query's own id.

    Returns ``query_id``, a one-based ``rank``, the neighbour's id, and the exact distance as ``score``.
    Ties go to the smaller id. A larger ``beam`` (the HNSW parameter ef) improves recall.
    """
    search_fn = partial(_search_shard, k, max(beam, k + 1))
    hits_df = search_shards(
        index,
        _filter_valid_vectors(queries, id_column, vector_column),
        block_rows,
        search_fn,
        "double",
    )
    return select_top_k_hits(hits_df, k, asc("score"), id_column)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return select_finite_vectors(df, id_column, vector_column).filter(
        "exists(vector, x -> x != 0)"
    )


def _build_shard(
    degree: int, beam: int, seed: int, ids: np.ndarray, matrix: np.ndarray
) -> dict:
    rng = np.random.default_rng(seed)
    unique_vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
    order = rng.permutation(len(unique_vectors))
    vectors = unique_vectors[order]
    row_to_node = order.argsort()[inverse.ravel()]
    sizes = hnsw_graph.layer_sizes(len(vectors), degree, rng)
    return {
        "ids": ids[row_to_node.argsort(kind="stable")],
        "id_offsets": np.append(0, np.bincount(row_to_node).cumsum()).astype(np.int32),
        "vectors": vectors.ravel(),
        "degree": degree,
        "layer_sizes": sizes,
        "neighbours": hnsw_graph.build(vectors, sizes, degree, beam),
    }


def _search_shard(
    k: int, beam: int, shard: dict, query_ids: np.ndarray, points: np.ndarray
) -> tuple:
    vectors = shard["vectors"].reshape(-1, shard["dimensions"]).astype(float)
    points = points.astype(float)
    layers = hnsw_graph.layer_views(
        shard["neighbours"], shard["layer_sizes"].tolist(), shard["degree"]
    )
    candidates, sq_dists = hnsw_graph.search(vectors, layers, points, beam)

    # Keep k + 1 candidates, since one of them may be the query's own row.
    cutoff = np.partition(sq_dists, k, axis=1)[:, k, None]
    query_idx, candidate_idx = np.nonzero(
        (sq_dists <= cutoff) & (candidates != hnsw_graph.NO_NODE)
    )
    nodes = candidates[query_idx, candidate_idx]
    id_counts = np.minimum(np.diff(shard["id_offsets"])[nodes], k + 1)
    hit_idx, dup_idx = np.nonzero(np.arange(k + 1) < id_counts[:, None])
    hit_query_ids = query_ids[query_idx[hit_idx]]
    hit_ids = shard["ids"][shard["id_offsets"][nodes[hit_idx]] + dup_idx]
    not_self = hit_query_ids != hit_ids
    return (
        hit_query_ids[not_self],
        hit_ids[not_self],
        np.sqrt(sq_dists[query_idx, candidate_idx][hit_idx[not_self]]),
    )
