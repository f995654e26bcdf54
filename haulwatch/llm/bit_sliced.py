"""Exact top-k search by integer inner product, using a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic" (2001). Components are quantised to
``floor(scale * x)``. Each shard stores one row bitmap per component and bit position. A query's
weighted sum is computed by shifting and adding those slices, 64 rows per machine word. The top rows
are then selected by scanning the sum from its most significant slice, breaking ties at the cutoff by
smallest id. The index is a regular table with one row per shard, and hits are merged across shards.

Rows with a null id, a null vector or a non-finite component are excluded. So are vectors with a
quantised L2 norm of 3 billion or more, as their scores could overflow 64 bits. Rows are deduplicated by
id, keeping the vector that sorts first. Only vectors of the same dimension are compared.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from haulwatch.llm.vectors import (
    select_top_k_hits,
    select_finite_vectors,
    build_vector_blocks,
    search_shards,
)

# ``slices`` has layout [bit, component, word] and stores each value minus its component's entry in ``minimums``.
_SHARD_SCHEMA = "ids array<long>, minimums array<long>, digits int, slices array<long>"
_MAX_LENGTH = 3e9


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: float = 256,
    shard_rows: int = 32_768,
) -> DataFrame:
    """Build a bit-sliced index of all valid rows, in shards of about ``shard_rows`` rows."""
    return build_vector_blocks(
        _quantise_vectors(df, id_column, vector_column, scale),
        shard_rows,
        _build_shard,
        _SHARD_SCHEMA,
    )


def top_inner_products(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: float = 256,
    block_rows: int = 1_024,
) -> DataFrame:
    """Find up to ``k`` highest-scoring rows per query, excluding the row with the query's own id.

    Returns ``query_id``, a 1-based ``rank``, the row's id and ``score``. Ties are broken by smallest id.
    """
    weights_df = _quantise_vectors(queries, id_column, vector_column, scale)
    hits_df = search_shards(
        index, weights_df, block_rows, partial(_search_shard, k), "long"
    )
    return select_top_k_hits(hits_df, k, desc("score"), id_column)


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the bit slices of the weighted sum of attributes, least significant first.

    ``slices`` has shape [bit, attribute, word], and ``weights`` must be non-negative. Each set bit of a
    weight adds its attribute's slices, shifted left by that bit's position.
    """
    attrs_by_bit = [
        np.flatnonzero(weights >> bit & 1)
        for bit in range(int(weights.max(initial=0)).bit_length())
    ]
    sum_slices, carries = [], []
    while carries or len(sum_slices) < len(slices) + len(attrs_by_bit) - 1:
        slice_indices = (
            (len(sum_slices) - bit, attrs) for bit, attrs in enumerate(attrs_by_bit)
        )
        shifted = [
            slices[position, attrs]
            for position, attrs in slice_indices
            if 0 <= position < len(slices)
        ]
        zero_bitmap = np.zeros((1, slices.shape[2]), np.uint64)
        sum_slice, carries = _add_bitmaps(
            np.concatenate([zero_bitmap, *shifted, *carries])
        )
        sum_slices.append(sum_slice)
    return sum_slices


def top_rows(sum_slices: list[np.ndarray], eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the positions of the ``k`` eligible rows with the largest sums, breaking ties by lowest position."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in reversed(sum_slices):
        candidates = selected | (tied & bit_slice)
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = candidates, tied & ~bit_slice
    selected_positions = _get_set_bit_positions(selected)
    return np.append(
        selected_positions, _get_set_bit_positions(tied)[: k - len(selected_positions)]
    )


def _add_bitmaps(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position with a full-adder tree, returning the sum and the carry-outs.

    The first bitmap must be all zeros. It serves as the third input when only two addends remain.
    """
    carries = []
    while len(addends) > 2:
        adder_count = max((len(addends) - 1) // 3, 1)
        first, second, third = addends[-3 * adder_count :].reshape(3, adder_count, -1)
        partial_sum = first ^ second
        carries.append((first & second) | (partial_sum & third))
        np.bitwise_xor(partial_sum, third, out=first)
        addends = addends[: -2 * adder_count]
    return addends[-1], carries


def _quantise_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    norm_filter = f"sqrt(aggregate(vector, 0d, (total, x) -> total + x * x)) * {abs(scale)}d < {_MAX_LENGTH}d"
    quantise_expr = f"transform(vector, x -> floor(x * {scale}d)) AS vector"
    return (
        select_finite_vectors(df, id_column, vector_column)
        .filter(norm_filter)
        .selectExpr("id", quantise_expr)
    )


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _get_set_bit_positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _build_shard(ids: np.ndarray, matrix: np.ndarray) -> dict:
    minimums = matrix.min(axis=0)
    values = np.ascontiguousarray((matrix - minimums).T)
    bit_width = max(int(values.max(initial=0)).bit_length(), 1)
    slices = np.stack([_pack_bitmaps(values >> bit & 1) for bit in range(bit_width)])
    return {
        "ids": ids,
        "minimums": minimums,
        "digits": bit_width,
        "slices": slices.ravel().view(np.int64),
    }


def _search_shard(
    k: int, shard: dict, query_ids: np.ndarray, queries: np.ndarray
) -> tuple:
    ids = shard["ids"]
    all_rows_mask = _pack_bitmaps(np.ones(len(shard["ids"]), bool))
    slices = (
        shard["slices"]
        .view(np.uint64)
        .reshape(shard["digits"], shard["dimensions"], len(all_rows_mask))
    )
    # Apply a negative weight as a positive weight on the complement, which encodes the distance from the maximum.
    slices_with_complements = np.concatenate([slices, ~slices], axis=1)
    offsets = np.append(
        shard["minimums"], -(shard["minimums"] + (1 << shard["digits"]) - 1)
    )

    hits = []
    for query_id, weights in zip(query_ids, np.hstack([queries, -queries]).clip(min=0)):
        sum_slices = weighted_sum(slices_with_complements, weights)
        rows = top_rows(sum_slices, _pack_bitmaps(ids != query_id), k)
        # Intermediate sums may wrap at 64 bits, but the result is exact because the final score fits in int64.
        bits = (
            np.reshape(sum_slices, (-1, len(all_rows_mask))).view(np.int64)[
                :, rows >> 6
            ]
            >> (rows & 63)
            & 1
        )
        scores = (bits << np.arange(len(bits))[:, None]).sum(axis=0) + weights @ offsets
        hits.append((np.full(len(rows), query_id), ids[rows], scores))
    return tuple(map(np.concatenate, zip(*hits)))
