"""Decoders for encodings that can obfuscate secrets. Each decoder removes one layer of encoding.

A decoder yields the payloads it finds in the input, each with a function that maps a span of the
decoded bytes back to the corresponding span of the input.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

SpanMapper = Callable[[int, int], tuple[int, int]]

# The shortest secret is 12 bytes, or 16 characters in base64.
_BASE64_RUN = r"[A-Za-z0-9+/_-]{16,}"
_PERCENT_ESCAPE = r"%[0-9A-Fa-f]{2}"
_UNICODE_ESCAPE = (
    r"[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|\\[\\\"'/nrt]"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,10});"
)
# ASCII lookalikes and invisible characters, as inclusive code point ranges: the no-break space,
# the soft hyphen, typographic and zero-width spaces, the word joiner, the ideographic space, the byte
# order mark, full-width forms, and mathematical letters and digits.
_LOOKALIKES = (
    (0xA0, 0xA0),
    (0xAD, 0xAD),
    (0x2000, 0x200F),
    (0x2060, 0x2060),
    (0x3000, 0x3000),
    (0xFEFF, 0xFEFF),
    (0xFF01, 0xFF5E),
    (0x1D400, 0x1D7FF),
)
_LOOKALIKE = (
    "[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in _LOOKALIKES) + "]"
)

# Text that does not match this pattern has nothing to decode.
ANY_ENCODING = "|".join([_BASE64_RUN, _PERCENT_ESCAPE, _UNICODE_ESCAPE, _LOOKALIKE])

_PERCENT = re.compile(_PERCENT_ESCAPE.encode())
_PERCENT_OR_PLUS = re.compile(_PERCENT_ESCAPE.encode() + rb"|\+")
_UNICODE = re.compile(_UNICODE_ESCAPE.encode())
_IS_LOOKALIKE = re.compile(_LOOKALIKE)
_MULTIBYTE = re.compile(
    rb"\xc2[\x80-\xbf]|[\xe2\xe3\xef][\x80-\xbf]{2}|\xf0[\x80-\xbf]{3}"
)
# A base64 sequence, optionally line-wrapped as in email and key files.
_BASE64 = re.compile(
    rb"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]+={0,2}|%s={0,2}"
    % _BASE64_RUN.encode()
)
_LINE_BREAK = re.compile(rb"\r?\n")
_FROM_URL_SAFE = bytes.maketrans(b"-_", b"+/")
_UTF16_RUN = re.compile(rb"(?:[\t\n\r -~]\x00){11,}[\t\n\r -~]?")
# The magic bytes of each compression format.
_COMPRESSED = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)|(?P<xz>\xfd7zXZ\x00)"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=128 << 20),
}


class Decoded(NamedTuple):
    """The result of decoding one layer, with a mapping back to input offsets."""

    encoding: str
    data: bytes
    locate: SpanMapper


def decode_one_layer(data: bytes, max_bytes: int) -> Iterator[Decoded]:
    """Yield every single-layer decoding of ``data``. Each decompressed stream is capped at ``max_bytes``."""
    if _PERCENT.search(data):
        yield _replace_with_offsets("url", data, _PERCENT, _decode_percent_escape)
        yield _replace_with_offsets(
            "url", data, _PERCENT_OR_PLUS, _decode_percent_escape
        )
    if _UNICODE.search(data):
        yield _replace_with_offsets("unicode", data, _UNICODE, _decode_unicode_escape)
    if not data.isascii() and _IS_LOOKALIKE.search(data.decode(errors="replace")):
        yield _replace_with_offsets("unicode", data, _MULTIBYTE, _folded)
    if b"\x00" in data:
        for match in _UTF16_RUN.finditer(data):
            yield Decoded(
                "utf16", match[0][::2], partial(_map_utf16_span, match.start())
            )
    for match in _BASE64.finditer(data):
        yield from _decode_base64(match)
    for header in _COMPRESSED.finditer(data):
        yield from _decompress_stream(header, max_bytes)


def _decode_percent_escape(escape: bytes) -> bytes:
    return b" " if escape == b"+" else binascii.a2b_hex(escape[1:])


def _decode_unicode_escape(escape: bytes) -> bytes:
    if escape.startswith(b"&"):
        return html.unescape(escape.decode()).encode()
    if len(escape) == 2:
        return escape[1:].translate(bytes.maketrans(b"nrt", b"\n\r\t"))
    if escape.startswith(rb"\x"):
        return binascii.a2b_hex(escape[2:])
    code_point = int(escape[2:].strip(b"{}"), 16)
    return (
        chr(code_point).encode(errors="replace") if code_point <= 0x10FFFF else escape
    )


def _folded(character: bytes) -> bytes:
    decoded = character.decode(errors="replace")
    if not _IS_LOOKALIKE.fullmatch(decoded):
        return character
    return (
        b""
        if unicodedata.category(decoded) == "Cf"
        else unicodedata.normalize("NFKC", decoded).encode()
    )


def _replace_with_offsets(
    encoding: str, data: bytes, pattern: re.Pattern, replace: Callable[[bytes], bytes]
) -> Decoded:
    """Replace each match in ``data``, tracking offsets. Every replacement byte maps back to the whole match."""
    output, last_end = bytearray(), 0
    new_starts, new_ends, old_starts, old_ends = (array("q", [0]) for _ in range(4))
    for match in pattern.finditer(data):
        output += data[last_end : match.start()]
        new_starts.append(len(output))
        output += replace(match[0])
        new_ends.append(len(output))
        old_starts.append(match.start())
        old_ends.append(last_end := match.end())

    def get_source_span(position: int) -> tuple[int, int]:
        edit_idx = bisect_right(new_starts, position) - 1
        if position < new_ends[edit_idx]:
            return old_starts[edit_idx], old_ends[edit_idx]
        source_position = old_ends[edit_idx] + position - new_ends[edit_idx]
        return source_position, source_position + 1

    def locate(start: int, end: int) -> tuple[int, int]:
        return get_source_span(start)[0], get_source_span(end - 1)[1]

    return Decoded(encoding, bytes(output + data[last_end:]), locate)


def _map_utf16_span(offset: int, start: int, end: int) -> tuple[int, int]:
    return offset + 2 * start, offset + 2 * end - 1


def _decode_base64(match: re.Match) -> Iterator[Decoded]:
    """Decode the match at all four alignments, since its leading characters may not be part of the payload."""
    unwrapped = _replace_with_offsets("base64", match[0], _LINE_BREAK, lambda _: b"")
    encoded = unwrapped.data.rstrip(b"=").translate(_FROM_URL_SAFE)

    def locate(offset: int, start: int, end: int) -> tuple[int, int]:
        span_end = min(offset + (end + 2) // 3 * 4, len(unwrapped.data))
        span_start, span_end = unwrapped.locate(offset + start // 3 * 4, span_end)
        return match.start() + span_start, match.start() + span_end

    for offset in range(4):
        aligned = encoded[offset:]
        decodable = aligned[:-1] if len(aligned) % 4 == 1 else aligned
        yield Decoded(
            "base64", binascii.a2b_base64(decodable + b"=="), partial(locate, offset)
        )


def _decompress_stream(header: re.Match, max_bytes: int) -> Iterator[Decoded]:
    """Decompress the stream at ``header``, if valid. Every decoded span maps back to the whole stream."""
    decompressor = _DECOMPRESSORS[header.lastgroup]()
    start = header.start()
    try:
        data = decompressor.decompress(memoryview(header.string)[start:], max_bytes)
    except (zlib.error, lzma.LZMAError, OSError):
        return
    end = len(header.string) - len(decompressor.unused_data)
    yield Decoded(header.lastgroup, data, lambda *_: (start, end))
