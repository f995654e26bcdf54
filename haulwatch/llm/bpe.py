"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

A word's symbols form a doubly linked list. A priority queue orders mergeable adjacent pairs by rank
and position, and entries invalidated by an earlier merge are skipped when popped. Encoding a word
of n bytes therefore takes O(n log n). Decoding concatenates vocabulary strings. Neither step shuffles.

Pre-tokenization can depend on the Unicode version. Text containing characters added or recategorised
since Unicode 3.2 is therefore pre-tokenized by the ``tokenizers`` library, using its own Unicode tables.
"""

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from haulwatch.errors import SetupError
from haulwatch.llm.frames import to_valid_text, add_computed_columns

# Default byte-level pre-tokenization pattern, used when the tokenizer file does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest are numbered from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Limits on entry count and word length for each task's token id cache.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_MERGED_SENTINEL = -1

Merges = dict[tuple[int, int], tuple[int, int]]


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. Its size depends only on the tokenizer file, and every task gets a copy."""

    normalizers: tuple[Callable[[str], str], ...]
    word_pattern: str
    library_steps: tuple
    special_ids: dict[str, int]
    inner_byte_ids: list[int]
    final_byte_ids: list[int]
    merges: Merges
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings.

        Raises ``SetupError`` for unsupported steps or options that would give different ids than the library.
        """
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)):
            raise SetupError(f"{path} is not a plain BPE model")
        if any(
            token.get(option)
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        ):
            raise SetupError(f"{path} has added tokens that are not matched literally")

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        return cls(
            tuple(
                map(_build_normalizer, _get_steps(spec["normalizer"], "normalizers"))
            ),
            _get_pretokenizer_pattern(
                _get_steps(spec["pre_tokenizer"], "pretokenizers")
            ),
            (hf_tokenizer.normalizer, hf_tokenizer.pre_tokenizer),
            special_ids,
            [vocab[char] for char in alphabet],
            [
                vocab[char + (model.get("end_of_word_suffix") or "")]
                for char in alphabet
            ],
            {
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            },
            *_spellings(spec["decoder"], vocab | special_ids),
        )

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids of ``word``, which must not be empty."""
        data = word.encode()
        symbols = list(map(self.inner_byte_ids.__getitem__, data))
        symbols[-1] = self.final_byte_ids[data[-1]]
        return merge_symbols(symbols, self.merges)

    def decode_all(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, skipping null and out-of-vocabulary ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self.spellings))
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets = np.append(
            0, ends - np.searchsorted(np.flatnonzero(~in_vocab), ends)
        ).astype(np.int32)
        token_bytes = pa.ListArray.from_arrays(
            offsets, self.spellings.take(ids[in_vocab])
        )
        joined = pc.binary_join(token_bytes, pa.scalar(self.separator))
        return [data.decode(errors="replace") for data in joined.to_pylist()]


def encode(df: DataFrame, tokenizer: Tokenizer, text_column: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, replacing any existing columns with those names.

    Special tokens in the text map to their ids, but none are inserted. Null or empty text produces no
    tokens, and long text is not truncated. Merges of equal rank are applied left to right.
    """
    encoder = _Encoder(tokenizer)

    def encode_batch(texts: pa.Array) -> tuple:
        ids = encoder.encode_all(texts)
        return ids, ids.value_lengths()

    return add_computed_columns(
        df,
        to_valid_text(text_column),
        encode_batch,
        "token_ids array<int>, n_tokens long",
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column, keeping special tokens. A null list decodes to an empty string.

    If the tokenizer file specifies no decoder, the raw vocabulary strings are joined with spaces.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield pa.array(tokenizer.decode_all(id_lists), pa.string())

    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(ids_column))


def encode_and_decode(
    df: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python worker pass, to expose lossy tokenization."""
    encoder = _Encoder(tokenizer)

    def round_trip_batch(texts: pa.Array) -> tuple:
        ids = encoder.encode_all(texts)
        return ids, ids.value_lengths(), tokenizer.decode_all(ids)

    return add_computed_columns(
        df,
        to_valid_text(text_column),
        round_trip_batch,
        "token_ids array<int>, n_tokens long, decoded string",
    )


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges, lowest rank first. ``merges`` maps each id pair to its rank and merged id."""
    get_merge = merges.get
    queue = [
        (*merge, left)
        for left, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(queue)
    # One trailing sentinel terminates both ends of the linked list, since index -1 also refers to it.
    symbols = [*symbols, _MERGED_SENTINEL]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    while queue:
        rank, merged_id, left = heappop(queue)
        right = next_index[left]
        if get_merge((symbols[left], symbols[right])) != (rank, merged_id):
            continue
        before = prev_index[left]
        after = next_index[right]
        symbols[left], symbols[right] = merged_id, _MERGED_SENTINEL
        next_index[left], prev_index[after] = after, left
        if merge := get_merge((symbols[before], merged_id)):
            heappush(queue, (*merge, before))
        if merge := get_merge((merged_id, symbols[after])):
            heappush(queue, (*merge, left))
    return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]


class _Encoder(dict):
    """Encodes text, caching each word's token ids as packed 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._word = regex.compile(tokenizer.word_pattern)
        self._unsettled = _build_unstable_char_pattern()
        self._to_bytes = {
            ord(char): byte for byte, char in enumerate(_build_byte_alphabet())
        }
        special_tokens = sorted(tokenizer.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self._tokenizer.encode_word(word)).tobytes()
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        packed = [b"".join(self._pieces(text)) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
        )

    def _pieces(self, text: str) -> Iterator[bytes]:
        for position, segment in enumerate(self._specials.split(text)):
            if position % 2:
                yield array("i", [self._tokenizer.special_ids[segment]]).tobytes()
            else:
                yield b"".join(map(self.__getitem__, self._words(segment)))

    def _words(self, text: str) -> list[str]:
        if text.isascii() or not self._unsettled.search(text):
            for normalize in self._tokenizer.normalizers:
                text = normalize(text)
            return self._word.findall(text, concurrent=False)
        normalizer, pre_tokenizer = self._tokenizer.library_steps
        words = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer is not None else text
        )
        return [
            word.translate(self._to_bytes).encode("latin-1").decode()
            for word, _ in words
        ]


def _build_unstable_char_pattern() -> re.Pattern:
    def is_stable(char: str) -> bool:
        return (
            unicodedata.ucd_3_2_0.category(char) == unicodedata.category(char) != "Cn"
        )

    runs = (
        list(run)
        for stable, run in groupby(map(chr, range(0x10000)), is_stable)
        if stable
    )
    return re.compile(
        "[^"
        + "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
        + "]"
    )


def _build_byte_alphabet() -> list[str]:
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(substitutes))
        for byte in range(0x100)
    ]


def _get_steps(spec: dict | None, steps_key: str) -> list[dict]:
    if spec is None:
        return []
    return spec[steps_key] if spec["type"] == "Sequence" else [spec]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Match the library's per-character lowercasing, which never maps capital sigma to final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(
                regex.sub, pattern, content.replace("\\", r"\\"), concurrent=False
            )
    raise SetupError(f"the normalizer {step} is not supported")


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise SetupError(f"the pre-tokenizer {steps} is not supported")


def _spellings(decoder: dict | None, vocab: dict[str, int]) -> tuple[pa.Array, bytes]:
    """Return the decoded bytes for each token id and the separator used to join tokens."""
    tokens = sorted(vocab, key=vocab.get)
    if [vocab[token] for token in tokens] != list(range(len(tokens))):
        raise SetupError("the vocabulary's ids have gaps or repeats")
    if decoder is None:
        return pa.array([token.encode() for token in tokens]), b" "
    if decoder["type"] != "ByteLevel":
        raise SetupError(f"the decoder {decoder} is not supported")
    byte_map = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
    decoded = [
        (
            bytes(map(byte_map.get, token))
            if byte_map.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
    return pa.array(decoded), b""
