"""Word n-gram sets, MinHash LSH band hashes and exact intersection sizes.

See Broder, "On the resemblance and containment of documents" (1997), and chapter 3 of Leskovec,
Rajaraman and Ullman, "Mining of massive datasets".
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulwatch.errors import SetupError
from haulwatch.llm.words import hash_sequences, split_words, hash_strings

# Number of incidence matrix columns to multiply at a time.
_PRODUCT_COLUMNS = 2_048
# Up to this many candidate pairs per set, pairwise intersection is faster than a matrix product.
_SPARSE_PAIRS = 8


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs exactly at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise SetupError(
                "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise SetupError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def hash_ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct lowercased word ``n``-grams.

    A text shorter than ``n`` words produces a single n-gram. A text without words produces none.
    """
    words = split_words(texts)
    # Pad each text with n - 1 zeros so that no n-gram crosses a text boundary.
    padded = np.zeros(len(words.index) + (len(texts) + 1) * (n - 1), np.uint64)
    positions = np.arange(len(words.index)) + words.owners * (n - 1)
    padded[positions] = hash_strings(pc.utf8_lower(words.distinct))[words.index]
    count = len(padded) - (n - 1)
    hashes = hash_sequences(
        (padded[shift : shift + count] for shift in range(n)), count
    )

    starts = words.offsets[:-1] + np.arange(len(texts)) * (n - 1)
    ends = starts + np.maximum(words.lengths - (n - 1), words.lengths > 0)
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def band_hashes(sets: Sequence[np.ndarray], banding: Banding, seed: int) -> np.ndarray:
    """Return one row of band hashes per set. Each hash includes the band index to keep bands distinct."""
    sizes = np.array(list(map(len, sets)))
    elements = (np.concatenate(sets) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    permuted = np.empty_like(elements)

    num_hashes = banding.rows * banding.bands
    keys = hash_sequences(
        [
            np.full(num_hashes, seed).astype(np.uint64),
            np.arange(num_hashes, dtype=np.uint64),
        ],
        num_hashes,
    )
    minhashes = np.zeros((num_hashes, len(sets)), np.uint64)
    for minhash_row, (multiplier, offset) in zip(
        minhashes, keys.view(np.uint32).reshape(num_hashes, 2)
    ):
        np.multiply(elements, multiplier | np.uint32(1), out=permuted)
        permuted += offset
        minhash_row[sizes > 0] = np.minimum.reduceat(permuted, starts)

    band_indices = np.repeat(np.arange(banding.bands, dtype=np.uint64), len(sets))
    hashes = hash_sequences(
        [band_indices, *minhashes.reshape(banding.rows, -1)], len(band_indices)
    )
    return hashes.view(np.int64).reshape(banding.bands, len(sets)).T.copy()


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], pair_mask: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair selected by ``pair_mask``, in row-major order."""
    if pair_mask.sum() <= _SPARSE_PAIRS * (len(left) + len(right)):
        pairs = zip(*np.nonzero(pair_mask))
        return np.array(
            [
                len(np.intersect1d(left[i], right[j], assume_unique=True))
                for i, j in pairs
            ],
            np.int64,
        )

    # Only elements that occur in at least two sets can be in an intersection.
    elements = np.sort(np.concatenate(left if left is right else [*left, *right]))
    shared = _sorted_unique(elements[1:][elements[1:] == elements[:-1]])
    overlaps = np.zeros(pair_mask.shape, np.int32)
    for left_block, right_block in zip(
        _iter_incidence_blocks(left, shared), _iter_incidence_blocks(right, shared)
    ):
        overlaps += (left_block @ right_block.T).astype(np.int32)
    return overlaps[pair_mask]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _iter_incidence_blocks(sets: Sequence[np.ndarray], columns: np.ndarray):
    """Yield column blocks of the incidence matrix of ``sets`` over the sorted elements in ``columns``."""
    elements = np.concatenate(sets)
    order = elements.argsort()
    elements = elements[order]
    row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    col_indices = columns.searchsorted(elements)
    is_column = columns.searchsorted(elements, side="right") > col_indices
    col_indices = col_indices[is_column]
    row_indices = row_indices[is_column]
    for start, end in pairwise(
        [*range(0, len(columns), _PRODUCT_COLUMNS), len(columns)]
    ):
        matrix = np.zeros((len(sets), end - start), np.float32)
        span = slice(*col_indices.searchsorted([start, end]))
        matrix[row_indices[span], col_indices[span] - start] = 1
        yield matrix
