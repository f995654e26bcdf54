"""Detect and redact credentials in text, including inside nested encodings.

The scan is a breadth-first search from the original text. Each layer is scanned, and any layers that
``decoding`` extracts from it are queued, until the worklist is empty. A layer with the same bytes and
source span as an earlier one indicates a cycle or a duplicate path and is skipped. Spans are mapped back
through all layers to code point offsets in the text. Rows are independent, so no shuffle is needed.
"""

import hashlib
import re
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulwatch.llm.decoding import ANY_ENCODING, SpanMapper, decode_one_layer
from haulwatch.llm.frames import to_valid_text, add_computed_columns

# Secret kind -> (regex whose only capture group is the secret, minimum secret length).
DETECTORS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Kind reported for a span that exceeds the decoded size limit and so cannot be verified as clean.
OPAQUE = "opaque"
KINDS = (*DETECTORS, OPAQUE)
SECRETS_TYPE = "array<struct<kind: string, start: long, end: long, encodings: array<string>, match_start: long>>"

_PATTERNS = [
    (kind, re.compile(pattern.encode()), min_length)
    for kind, (pattern, min_length) in DETECTORS.items()
]
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in DETECTORS.values()), ANY_ENCODING]
)
_MIN_MATCH_LENGTH = len("token=123456")
# Total decoded size across all layers is capped at ``max_inflated_bytes`` plus this multiple of the text size.
_MAX_EXPANSION_FACTOR = 64


class Secret(NamedTuple):
    """A detected secret: its code point span (end exclusive) and its encodings, outermost first.

    ``match_start`` is the start of the detector's full match, which for an assignment is the key name.
    """

    kind: str
    start: int
    end: int
    encodings: list[str]
    match_start: int


class _Layer(NamedTuple):
    """A decoded layer's encoding and span mapping to its ``parent``. ``None`` represents the original text."""

    encoding: str
    locate: SpanMapper
    parent: "_Layer | None"


def scan_secrets(
    docs: DataFrame, text: str = "text", max_inflated_bytes: int = 32 << 20
) -> DataFrame:
    """Add or replace ``secrets``: each text's ``Secret`` spans, sorted by start, kind and end.

    Plaintext secrets have no encodings. Spans of different kinds or layers may overlap. Null or empty
    texts yield no spans, long texts are scanned in full, and duplicate rows each get their own result.

    Nesting depth is unlimited. To guard against decompression bombs, an entire encoded span is reported
    as ``opaque`` once the total decoded size would exceed ``max_inflated_bytes`` plus 64 times the text size.
    """

    def scan_batch(texts: pa.Array) -> tuple:
        return (_find_secrets_batch(texts, max_inflated_bytes),)

    return add_computed_columns(
        docs, to_valid_text(text), scan_batch, f"secrets {SECRETS_TYPE}"
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    placeholder: str = "[SECRET]",
    max_inflated_bytes: int = 32 << 20,
) -> DataFrame:
    """Scan like ``scan_secrets`` and add ``redacted``, the text with each merged span replaced by ``placeholder``.

    ``redacted`` is null when there is nothing to replace, to avoid copying clean texts.
    """

    def redact_batch(texts: pa.Array) -> tuple:
        secrets_by_row = _find_secrets_batch(texts, max_inflated_bytes)
        redacted = [
            _redact_text(texts[row].as_py(), secrets, placeholder) if secrets else None
            for row, secrets in enumerate(secrets_by_row)
        ]
        return secrets_by_row, redacted

    return add_computed_columns(
        docs,
        to_valid_text(text),
        redact_batch,
        f"secrets {SECRETS_TYPE}, redacted string",
    )


def find_secrets(text: str, max_inflated_bytes: int = 32 << 20) -> list[Secret]:
    """Find the secrets in a single text, reporting each with its shortest encoding chain."""
    source = text.encode()
    remaining_bytes = max_inflated_bytes + _MAX_EXPANSION_FACTOR * len(source)
    worklist = deque([(source, None, (0, len(source)))])
    seen = {(_digest(source), 0, len(source))}
    findings = {}
    while worklist:
        data, layer, layer_source_span = worklist.popleft()
        for kind, match in _iter_matches(data):
            match_start, _ = _map_to_source_span(layer, *match.span())
            findings.setdefault(
                (kind, *_map_to_source_span(layer, *match.span(1))),
                (layer, match_start),
            )
        for decoded in decode_one_layer(data, max_inflated_bytes + len(data) + 1):
            if len(decoded.data) < _MIN_MATCH_LENGTH:
                continue
            child_layer = _Layer(decoded.encoding, decoded.locate, layer)
            span = decoded.locate(0, len(decoded.data))
            source_span = (
                layer_source_span
                if span == (0, len(data))
                else _map_to_source_span(layer, *span)
            )
            if (dedup_key := (_digest(decoded.data), *source_span)) in seen:
                continue
            seen.add(dedup_key)
            if len(decoded.data) > min(remaining_bytes, max_inflated_bytes + len(data)):
                findings.setdefault(
                    (OPAQUE, *source_span), (child_layer, source_span[0])
                )
            else:
                remaining_bytes -= len(decoded.data)
                worklist.append((decoded.data, child_layer, source_span))
    return _to_code_point_spans(source, findings)


def _find_secrets_batch(texts: pa.Array, max_inflated_bytes: int) -> list[list[Secret]]:
    """Find each text's secrets, using a single-pass regex prefilter to skip texts no detector or decoder can match."""
    secrets_by_row = [[]] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        secrets_by_row[row] = find_secrets(texts[row].as_py(), max_inflated_bytes)
    return secrets_by_row


def _iter_matches(data: bytes) -> Iterator[tuple[str, re.Match]]:
    for kind, pattern, min_length in _PATTERNS:
        yield from (
            (kind, match)
            for match in pattern.finditer(data)
            if len(match[1]) >= min_length
        )


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _iter_layers_to_root(layer: _Layer | None) -> Iterator[_Layer]:
    while layer:
        yield layer
        layer = layer.parent


def _map_to_source_span(layer: _Layer | None, start: int, end: int) -> tuple[int, int]:
    for step in _iter_layers_to_root(layer):
        start, end = step.locate(start, end)
    return start, end


def _to_code_point_spans(
    source: bytes, findings: dict[tuple[str, int, int], tuple[_Layer | None, int]]
) -> list[Secret]:
    if not findings:
        return []
    lead_byte_offsets = np.flatnonzero(np.frombuffer(source, np.uint8) & 0xC0 != 0x80)
    secrets = []
    for (kind, *span), (layer, match_byte) in findings.items():
        start, end, match_start = lead_byte_offsets.searchsorted(
            [*span, match_byte]
        ).tolist()
        secrets.append(
            Secret(
                kind,
                start,
                end,
                [step.encoding for step in _iter_layers_to_root(layer)][::-1],
                match_start,
            )
        )
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _redact_text(text: str, secrets: Sequence[Secret], placeholder: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start > cursor or not parts:
            parts += [text[cursor : secret.start], placeholder]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
