"""Record types and helpers for training and scoring with the n-gram language model (see ``katz``).

Texts are ASCII-lowercased and tokenized into words, followed by one end token. End tokens also pad the
context at the start of a text. Words are encoded as 63-bit hashes, except frequent words, which are
encoded by rank. This makes their records smaller without affecting results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulwatch.llm.frames import slices
from haulwatch.llm.words import (
    lookup_indices,
    hash_sequences,
    split_words,
    hash_strings,
)

# Flag bit set on every hash to distinguish it from a rank.
HASHED = np.uint64(1 << 63)
# The end token uses the hash of the empty string, since words are never empty.
END = hash_strings(pa.array([""])) | HASHED

SUMS_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("n_tokens", "i8"),
        ("n_unknown", "i8"),
        ("base_score", "f8"),
        ("score", "f8"),
    ]
)


def occurrence_dtype(order: int) -> np.dtype:
    """Return the dtype for an n-gram and its ``count``. ``gram`` holds the word, then its context, nearest first.

    Model table lookups populate ``word_count`` (the training count, for infrequent words only) and,
    from order 2 onward, the running ``probability``.
    """
    return np.dtype(
        [
            ("gram", "u8", (order,)),
            ("count", "i8"),
            ("doc", "i8"),
            ("word_count", "i8"),
            ("probability", "f8"),
        ]
    )


def entry_dtype(order: int) -> np.dtype:
    """Return the dtype for a model n-gram with its discounted probability and its context's backoff weight."""
    return np.dtype(
        [
            ("gram", "u8", (order,)),
            ("count", "i8"),
            ("probability", "f8"),
            ("backoff", "f8"),
        ]
    )


def encode_words(hashes: np.ndarray, frequent_hashes: np.ndarray) -> np.ndarray:
    """Encode each word as its rank in ``frequent_hashes``, falling back to its hash."""
    ranks = lookup_indices(hashes, frequent_hashes)
    return np.where(ranks >= 0, ranks.astype(np.uint64), hashes)


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield token counts, keyed by hash, for each slice of each batch's ``text`` column."""
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in slices(batch["text"])
    ):
        words = split_words(pc.ascii_lower(texts))
        records = np.zeros(len(words.distinct) + 1, occurrence_dtype(1))
        records["gram"][:, 0] = np.append(hash_strings(words.distinct) | HASHED, END)
        records["count"] = np.append(np.bincount(words.index), len(texts))
        yield records


def iter_occurrences(
    order: int, frequent_hashes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield arrays with one n-gram record per token, from batches with ``doc`` and ``text`` columns."""
    for docs in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
    ):
        words = split_words(pc.ascii_lower(docs["text"]))
        codes = encode_words(
            np.append(hash_strings(words.distinct) | HASHED, END), frequent_hashes
        )
        tokens = np.insert(codes[words.index], words.offsets[1:], codes[-1])
        lengths = words.lengths + 1
        positions = np.arange(len(tokens)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )

        records = np.zeros(len(tokens), occurrence_dtype(order))
        for lag in range(order):
            records["gram"][:, lag] = np.where(
                positions >= lag, np.roll(tokens, lag), codes[-1]
            )
        records["count"], records["doc"] = 1, np.repeat(docs["doc"].to_numpy(), lengths)
        yield records


def gram_hashes(records: np.ndarray, order: int) -> np.ndarray:
    """Hash the last ``order`` words of each record."""
    return hash_sequences(records["gram"].T[:order], len(records))


def context_hashes(records: np.ndarray, order: int) -> np.ndarray:
    """Hash the ``order - 1`` context words preceding each record's word."""
    return hash_sequences(records["gram"].T[1:order], len(records))


def run_starts(keys: Sequence[np.ndarray], num_records: int) -> np.ndarray:
    """Return the start index of each run of equal values across the sorted ``keys``."""
    is_run_start = np.arange(num_records) == 0
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def sum_by_gram(records: np.ndarray) -> np.ndarray:
    """Sum counts by n-gram, returning one record per n-gram, sorted by context."""
    sort_indices = np.lexsort(np.ascontiguousarray(records["gram"].T))
    starts = run_starts(
        [column[sort_indices] for column in records["gram"].T], len(records)
    )
    aggregated = records.take(sort_indices[starts])
    aggregated["count"] = np.add.reduceat(records["count"][sort_indices], starts)
    return aggregated


def sum_by_doc(sums: np.ndarray) -> np.ndarray:
    """Aggregate partial sums into one ``SUMS_DTYPE`` record per document."""
    sums = sums.take(sums["doc"].argsort(kind="stable"))
    starts = run_starts([sums["doc"]], len(sums))
    aggregated = sums.take(starts)
    for name in SUMS_DTYPE.names[1:]:
        aggregated[name] = np.add.reduceat(sums[name], starts)
    return aggregated
