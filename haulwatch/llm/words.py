"""Tokenisation of Arrow text arrays, and hashing of words and n-grams."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts. Text ``i`` starts at ``offsets[i]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)


def split_words(texts: pa.Array) -> Words:
    """Split texts on runs of ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    offsets = np.append(0, np.cumsum(non_empty))[token_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_sequences(columns: Iterable[np.ndarray], count: int) -> np.ndarray:
    """Return a 64-bit hash for each of ``count`` sequences, given one array of hashes per position."""
    state = np.zeros(count, np.uint64)
    for column in columns:
        # Apply the SplitMix64 increment and finaliser.
        state += column + np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(30)
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> np.uint64(27)
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()
