"""Features that measure how closely a text resembles natural prose, for any whitespace-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulwatch.llm.words import split_words

# ASCII character classes, each measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
_SHORT_WORD_LENGTH = 3

FEATURES = (
    *_CHARACTER_CLASSES,
    "byte_entropy",
    "repeated_lines",
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "stuttered_words",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. All features are 0 for an empty text."""
    encoded = texts.cast(pa.binary()).to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(data, np.uint8), minlength=256) for data in encoded]
    )
    byte_fractions = byte_counts / byte_counts.sum(axis=1, keepdims=True).clip(min=1)

    words = split_words(texts)
    text_indices = words.owners
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.index]
    text_word_keys = text_indices << 32 | words.index

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / words.lengths.clip(min=1)

    return np.column_stack(
        [
            *(
                byte_fractions[:, list(chars)].sum(axis=1)
                for chars in _CHARACTER_CLASSES.values()
            ),
            -(
                byte_fractions
                * np.log2(np.where(byte_fractions > 0, byte_fractions, 1))
            ).sum(axis=1),
            list(map(_repeated_line_fraction, encoded)),
            np.log1p(words.lengths),
            mean_over_words(word_lengths),
            mean_over_words(word_lengths <= _SHORT_WORD_LENGTH),
            mean_over_words(np.diff(np.sort(text_word_keys), prepend=-1) != 0),
            mean_over_words(np.diff(text_word_keys, prepend=-1) == 0),
        ]
    )


def _repeated_line_fraction(data: bytes) -> float:
    """Return the fraction of bytes in lines that duplicate an earlier line."""
    lines = data.split(b"\n")
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(data), 1)
