"""Decode text one encoding layer at a time, tracking each character's source offsets."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace

import numpy as np
import zstandard

Span = tuple[int, int]

# Form encoding writes a space as "+". Decode it only next to an escaped colon or equals sign,
# since elsewhere it may be a base64 digit.
_PERCENT_ESCAPE = re.compile(
    r"%([0-9A-Fa-f]{2})|\+(?<=%3[ADad]\+)\+*|\+(?<!\+\+)\+*(?=%3[ADad])"
)
_UNICODE_ESCAPE = re.compile(
    r"\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,5})\}|\\U(000[0-9A-Fa-f]{5})|\\x([0-9A-Fa-f]{2})"
    r"|&#[Xx]([0-9A-Fa-f]{1,5});|&#(?P<decimal>[0-9]{1,6});|\\(?P<itself>[\\/\"'])"
    r"|&(?P<name>amp|apos|colon|equals|lowbar|percnt|plus|quot|sol);"
)
# Non-breaking and ideographic spaces; full-width ASCII forms (except Chinese punctuation, which
# does not appear in secrets); and invisible characters.
_HOMOGLYPH = re.compile(
    r"[\xa0\u3000"
    r"\uff02-\uff07\uff0b\uff0d-\uff1a\uff1d\uff21-\uff5a"
    r"\xad\u200b-\u200d\u2060\ufeff]"
)
# Twelve or more ASCII characters in UTF-16, in either byte order.
_UTF_16 = re.compile(r"[\t\n\r -~](?:\x00[\t\n\r -~]){11,}")
# The shortest secret encodes to 16 characters. Wrapped lines, as in MIME and PEM, form one match.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
# Lines of any width and indentation may also be a single value. Since they could be separate
# values too, they are decoded both joined and as matched by _BASE64.
_LINE_BREAK = r"[ \t]*\r?\n[ \t]*"
_BASE64_LINES = re.compile(
    rf"(?<![\w+/-])[\w+/-]+(?:{_LINE_BREAK}[\w+/-]+)+(?:(?:{_LINE_BREAK})?=){{0,2}}",
    re.ASCII,
)
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/", " \t\r\n=")
_PRINTABLE_RUN = re.compile(rb"[\t\n\r -~](?:\x00?[\t\n\r -~]){11}")

# Magic bytes for gzip, zlib (four compression levels), bzip2, xz and Zstandard.
_GZIP_OR_ZLIB_MAGIC = (
    b"\x1f\x8b\x08",
    b"\x78\x01",
    b"\x78\x5e",
    b"\x78\x9c",
    b"\x78\xda",
)
_BZIP2 = b"BZh"
_XZ = b"\xfd7zXZ"
_ZSTANDARD = b"\x28\xb5\x2f\xfd"
_COMPRESSION_MAGIC = (*_GZIP_OR_ZLIB_MAGIC, _BZIP2, _XZ, _ZSTANDARD)
_COMPRESSION_HEADER = re.compile(b"|".join(map(re.escape, _COMPRESSION_MAGIC)))
# One zlib header is "x^" in ASCII. In plain text, treat it as a formula rather than a header.
_ZLIB_FALSE_POSITIVE = re.compile(rb"x\^(?:[\t\n\r -~]{32}|[\t\n\r -~]*\Z)")
_CHECKSUM_BYTES = 4


@dataclass(frozen=True)
class Layer:
    """Decoded text, the ``encodings`` it was decoded from, and a span map to the source document.

    Decoded bytes are stored losslessly as code points 0 to 255 (Latin-1). An ``opaque`` layer is
    a span left undecoded because the limit was reached.
    """

    text: str
    encodings: tuple[str, ...] = ()
    locate: Callable[[int, int], Span] = lambda start, end: (start, end)
    opaque: bool = False

    def inside(
        self, text: str, encoding: str, span_map: Callable[[int, int], Span]
    ) -> "Layer":
        """Create a child layer whose spans map to this layer's through ``span_map``."""
        return Layer(
            text, (*self.encodings, encoding), _SpanMapChain(span_map, self.locate)
        )

    def unwrap(self, max_bytes: int) -> Iterator["Layer"]:
        """Yield all layers from one decoding step. Decompression stops just past ``max_bytes``."""
        text = self.text
        if "%" in text:
            yield from self._unescaped("url", _PERCENT_ESCAPE, _decode_percent_escape)
        if "\\" in text or "&" in text:
            yield from self._unescaped(
                "unicode", _UNICODE_ESCAPE, _decode_unicode_escape
            )
        if not text.isascii():
            yield from self._unescaped("lookalike", _HOMOGLYPH, _normalize_homoglyph)
        if "\0" in text:
            yield from map(self._from_utf_16, _UTF_16.finditer(text))
        matches = {
            match.span(): match
            for pattern in (_BASE64, _BASE64_LINES)
            for match in pattern.finditer(text)
        }
        for match in matches.values():
            yield from self._from_base64(match)
        yield from self._decompressed(max_bytes)

    def _unescaped(
        self, encoding: str, escape: re.Pattern, decode: Callable[[re.Match], str]
    ) -> Iterator["Layer"]:
        """Decode each line that contains escapes. Each escape decodes to at most one character."""
        text, line_end = self.text, 0
        while first_match := escape.search(text, line_end):
            line_start = text.rfind("\n", 0, first_match.start()) + 1
            line_end = text.find("\n", first_match.end()) % (len(text) + 1)
            keep_mask = np.ones(line_end + 1 - line_start, bool)
            parts = []
            cursor = line_start
            for match in escape.finditer(text, first_match.start(), line_end):
                parts += text[cursor : match.start()], decode(match)
                cursor = match.end()
                keep_mask[
                    match.start() + len(parts[-1]) - line_start : cursor - line_start
                ] = False
            source_offsets = line_start + np.flatnonzero(keep_mask)
            decoded = "".join([*parts, text[cursor:line_end]])
            yield self.inside(
                decoded,
                encoding,
                lambda a, b, offsets=source_offsets: (int(offsets[a]), int(offsets[b])),
            )

    def _from_utf_16(self, match: re.Match) -> "Layer":
        offset = match.start()
        return self.inside(
            match[0][::2], "utf-16", lambda a, b: (offset + 2 * a, offset + 2 * b - 1)
        )

    def _from_base64(self, match: re.Match) -> Iterator["Layer"]:
        """Decode a match at all four alignments, since it may be prefixed with unrelated text."""
        digits = match[0].translate(_URL_SAFE_TO_STANDARD)
        for offset in range(min(4, len(digits) - 15)):
            payload = digits[offset : len(digits) - ((len(digits) - offset) % 4 == 1)]
            data = binascii.a2b_base64(payload + "==")
            if _COMPRESSION_HEADER.search(data) or _PRINTABLE_RUN.search(data):
                yield self.inside(
                    data.decode("latin-1"),
                    "base64",
                    _make_base64_span_map(match, offset),
                )

    def _decompressed(self, max_bytes: int) -> Iterator["Layer"]:
        """Decompress streams at any offset. Input left after the ``max_bytes`` budget is opaque.

        Magic bytes can occur by chance, so the search continues inside corrupt or truncated streams.
        """
        data = self.text.encode("latin-1", "replace")
        search_pos = 0
        budget = max_bytes
        while header := _COMPRESSION_HEADER.search(data, search_pos):
            start, search_pos = header.start(), header.start() + 1
            if start and _ZLIB_FALSE_POSITIVE.match(data, start):
                continue
            if budget < 0:
                remainder = self.inside(
                    self.text[start:], "compressed", lambda *_: (start, len(data))
                )
                yield replace(remainder, opaque=True)
                return
            output, valid_end, read_end = _decompress(data, start, max_bytes + 1)
            text = output.decode("latin-1")
            if len(output) > max_bytes:
                yield self.inside(text, "compressed", lambda *_: (start, len(data)))
                return
            is_weak_match = 0 < start == valid_end and len(header[0]) == 2
            if not (is_weak_match and _is_noise(output)):
                yield self.inside(
                    text, "compressed", lambda *_, span=(start, read_end): span
                )
            budget -= len(output) + read_end - valid_end
            search_pos = max(search_pos, valid_end)


@dataclass(frozen=True)
class _SpanMapChain:
    """A composition of two span maps, evaluated iteratively so that long chains do not recurse."""

    first: Callable[[int, int], Span]
    then: Callable[[int, int], Span]

    def __call__(self, start: int, end: int) -> Span:
        span_map = self
        while isinstance(span_map, _SpanMapChain):
            (start, end), span_map = span_map.first(start, end), span_map.then
        return span_map(start, end)


def _decode_percent_escape(escape: re.Match) -> str:
    return chr(int(escape[1], 16)) if escape[1] else " "


def _decode_unicode_escape(escape: re.Match) -> str:
    value = escape[escape.lastindex]
    if escape.lastgroup == "itself":
        return value
    if escape.lastgroup == "name":
        return html.unescape(escape[0])
    return chr(int(value, 10 if escape.lastgroup == "decimal" else 16))


def _normalize_homoglyph(character: re.Match) -> str:
    is_visible = unicodedata.category(character[0]) != "Cf"
    return unicodedata.normalize("NFKC", character[0]) if is_visible else ""


def _make_base64_span_map(match: re.Match, offset: int) -> Callable[[int, int], Span]:
    """Map decoded byte spans to the base64 digits encoding any of their bits, plus final padding."""
    char_codes = np.frombuffer(match[0].encode(), np.uint8)
    positions = (
        match.start()
        + np.flatnonzero((char_codes > ord(" ")) & (char_codes != ord("=")))[offset:]
    )

    def map_span(start: int, end: int) -> Span:
        last_digit = -(-4 * end // 3) - 1
        source_end = (
            int(positions[last_digit]) + 1
            if last_digit + 1 < len(positions)
            else match.end()
        )
        return int(positions[4 * start // 3]), source_end

    return map_span


def _is_noise(output: bytes) -> bool:
    """Detect decompressed random bytes: no nested header and at most repetitive printable text."""
    has_varied_text = any(len(set(run)) > 4 for run in _PRINTABLE_RUN.findall(output))
    return not has_varied_text and not _COMPRESSION_HEADER.search(output)


def _decompress(data: bytes, start: int, max_bytes: int) -> tuple[bytes, int, int]:
    """Decompress concatenated streams until they end, fail or produce ``max_bytes`` of output.

    Input is fed in checksum-sized chunks, so a bad checksum does not discard earlier output.
    Returns the output, the end offset of the valid streams, and the offset where reading stopped.
    """
    output = bytearray()
    valid_end = start
    cursor = start
    with suppress(zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
        while data.startswith(_COMPRESSION_MAGIC, cursor) and len(output) < max_bytes:
            # Zstandard does not accept an output limit, but a chunk completes at most two blocks.
            stream, is_zstd = _make_decompressor(data, cursor), data.startswith(
                _ZSTANDARD, cursor
            )
            while cursor < len(data) and len(output) < max_bytes and not stream.eof:
                chunk, budget = data[
                    cursor : cursor + _CHECKSUM_BYTES
                ], max_bytes - len(output)
                cursor += len(chunk)
                output += (
                    stream.decompress(chunk)
                    if is_zstd
                    else stream.decompress(chunk, budget)
                )
            if stream.eof:
                valid_end = cursor = cursor - len(stream.unused_data)
    return bytes(output[:max_bytes]), valid_end, cursor


def _make_decompressor(data: bytes, start: int):
    if data.startswith(_ZSTANDARD, start):
        return zstandard.ZstdDecompressor().decompressobj()
    if data.startswith(_BZIP2, start):
        return bz2.BZ2Decompressor()
    if data.startswith(_XZ, start):
        return lzma.LZMADecompressor(memlimit=2**27)
    return zlib.decompressobj(zlib.MAX_WBITS + 32)
