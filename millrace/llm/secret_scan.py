"""Detect credentials in text, including under nested URL, Unicode, base64 and compressed encodings.

A worklist is seeded with the raw text. Each layer is scanned and passed to every decoder, and the decoded layers are
queued until no new ones appear. Each layer maps its byte offsets back to its parent, so findings are reported at
their offsets in the original text. A vectorized prefilter, run once per batch, lets most texts skip the worklist.
"""

from __future__ import annotations

import base64
import bisect
import bz2
import contextlib
import html
import lzma
import re
import unicodedata
import zlib
from collections import Counter, deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.functions.arrow import to_numpy
from millrace.llm.corpus import replace_text, select_texts

# Maps each secret kind to its pattern and the minimum length of the pattern's last capture group.
SECRET_RULES = {
    "assign": (
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 16),
    "hex": (rb"([0-9a-f]{32,})", 32),
}

# Percent escapes; backslash escapes; HTML entities; UTF-8 full-width and zero-width characters, NBSP and soft hyphen.
_ESCAPES = (
    rb"%[0-9A-Fa-f]{2}",
    rb"[%\\]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|\\[\\/\"'nrt]",
    rb"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon|percnt|plus|sol);",
    rb"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2[\xa0\xad]",
)
# The shortest secret is 14 bytes, which encode to 19 base64 characters.
_BASE64 = rb"[A-Za-z0-9+/_-]{19,}"
# At least 14 ASCII characters encoded as UTF-16 in either byte order, as written by Windows tools.
_UTF16 = rb"(?:[\x09-\x0d\x20-\x7e]\x00){13,}[\x09-\x0d\x20-\x7e]?"
# Maps each compression format to its magic bytes and decompressor factory.
_COMPRESSION_FORMATS = {
    "gzip": (rb"\x1f\x8b\x08", lambda: zlib.decompressobj(zlib.MAX_WBITS | 16)),
    "zlib": (rb"\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": (rb"BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": (rb"\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=128 * 1024 * 1024)),
}

_SECRET_PATTERNS = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in SECRET_RULES.items()
}
_ESCAPE_PATTERN = re.compile(b"|".join(_ESCAPES))
_WRAPPED_BASE64 = re.compile(
    _BASE64 + rb"(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]+)*"
)
# A form-encoded assignment, where a plus sign encodes a space next to the colon or equals sign.
_FORM_PATTERN = re.compile(
    rb"""(?i)(?:passw(?:or)?d|secret|token|key)(?:["']|%2[27])?(?:\+|(?:[:=]|%3[ad])\+)"""
)
_UTF16_PATTERN = re.compile(_UTF16)
_MAGIC_PATTERN = re.compile(
    b"|".join(
        b"(?P<%s>%s)" % (name.encode(), _COMPRESSION_FORMATS[name][0])
        for name in _COMPRESSION_FORMATS
    )
)
_PREFILTER_REGEX = b"|".join(
    [
        _BASE64,
        _UTF16,
        *_ESCAPES,
        *(pattern for pattern, _ in (SECRET_RULES | _COMPRESSION_FORMATS).values()),
    ]
)
_INFLATE_STEP = 4096
_CHUNK_OVERLAP = 1024 * 1024

_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)

Span = tuple[int, int]


@dataclass(frozen=True)
class _Layer:
    """One layer of decoded ``data``. ``in_parent`` maps a span of it to the encoded byte span in the parent."""

    data: bytes
    parent: _Layer | None = None
    encoding: str = ""
    in_parent: Callable[[int, int], Span] | None = None

    @property
    def is_inflated(self) -> bool:
        """Whether this layer or any ancestor was produced by decompression."""
        layer = self
        while layer and layer.encoding not in _COMPRESSION_FORMATS:
            layer = layer.parent
        return layer is not None

    def trace(
        self, start: int, end: int, ancestor: _Layer | None = None
    ) -> tuple[Span, list[str]]:
        """Map a span back to ``ancestor`` or the original bytes, and return it with its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent and layer is not ancestor:
            start, end = layer.in_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return (start, end), encodings[::-1]


def find_secrets(
    docs: DataFrame, spare_bytes: int = 32 * 1024 * 1024, expansion: int = 16
) -> DataFrame:
    """Scan documents for secrets and return ``doc_id``, ``secrets`` and ``exhausted``.

    Returns one row per input row, including duplicates and rows with a null id. Each secret has a ``kind`` (see
    ``SECRET_RULES``), the ``start`` and exclusive ``end`` of the full match as code point offsets, and its encoding
    ``layers`` (empty for plaintext). Secrets are ordered by start and kind. Null text yields no secrets, and texts
    are scanned in full regardless of length. All other columns are ignored, and empty input returns no rows.

    Each encoded span has its own budget of ``spare_bytes`` plus ``expansion`` times the text size, so one span cannot
    starve another. A top-level compressed stream is read to the end in overlapping chunks of that size, and the layers
    nested in a chunk get the same budget again. Texts that may not have been fully scanned are flagged as
    ``exhausted`` so they can be quarantined: a nested decompression bomb stops at the budget, and a long nested stream
    may be truncated at a chunk boundary. A stream that is merely large is read in full and not flagged.
    """

    def scan_batch(texts: pa.Array) -> dict:
        raw = texts.cast(pa.large_binary())
        results = [([], False)] * len(texts)
        for row in np.flatnonzero(
            to_numpy(pc.match_substring_regex(raw, _PREFILTER_REGEX))
        ):
            text = raw[row].as_py()
            results[row] = _scan_text(text, spare_bytes + expansion * len(text))
        secrets, exhausted = zip(*results)
        return {
            "secrets": pa.array(secrets, pa.list_(_SECRET_TYPE)),
            "exhausted": exhausted,
        }

    schema = "secrets array<struct<kind: string, start: long, end: long, layers: array<string>>>, exhausted boolean"
    return replace_text(select_texts(docs), scan_batch, schema)


def _scan_text(text: bytes, budget: int) -> tuple[list[dict], bool]:
    """Return the secrets in one text and whether the scan may be incomplete."""
    findings = {}
    exhausted = _scan_layers(_Layer(text), budget, findings)
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    secrets = []
    for (start, _, end, kind), encodings in sorted(findings.items()):
        start, end = [start, end] - np.searchsorted(continuation_offsets, [start, end])
        secrets.append({"kind": kind, "start": start, "end": end, "layers": encodings})
    return secrets, exhausted


def _scan_layers(root: _Layer, budget: int, findings: dict) -> bool:
    """Scan all layers of a text or decompressed chunk and add their secrets to ``findings``.

    Returns whether the scan may be incomplete. Layers are deduplicated by content and source span.
    """
    bytes_used = Counter()
    seen = set()
    worklist = deque([root])
    in_stream = root.is_inflated
    exhausted = False
    is_truncated = False
    while worklist:
        layer = worklist.popleft()
        for rank, (kind, (pattern, min_length)) in enumerate(_SECRET_PATTERNS.items()):
            for match in pattern.finditer(layer.data):
                if len(match[match.lastindex]) >= min_length:
                    (start, end), encodings = layer.trace(*match.span())
                    findings.setdefault((start, rank, end, kind), encodings)
        decoders = (
            _decode_form,
            _unescape_layer,
            _decode_utf16,
            _decode_base64,
            _decompress_streams,
        )
        children = (child for decode in decoders for child in decode(layer, budget))
        # All layers inside a stream map to that stream's span, so they share one budget.
        while not (in_stream and exhausted) and (child := next(children, None)):
            is_stream = child.encoding in _COMPRESSION_FORMATS
            is_truncated |= (
                is_stream and in_stream and _is_truncated_by_chunk(child, root, budget)
            )
            if not child.data:
                continue
            if is_stream and not in_stream:
                if pc.match_substring_regex(
                    pa.scalar(child.data, pa.large_binary()), _PREFILTER_REGEX
                ).as_py():
                    exhausted |= _scan_layers(child, budget, findings)
                continue
            span = child.trace(0, len(child.data))[0]
            needs_scan = (child.data, span) not in seen and re.search(
                _PREFILTER_REGEX, child.data
            )
            if needs_scan and bytes_used[span] <= budget:
                seen.add((child.data, span))
                worklist.append(child)
            # Skipped layers use no budget unless decompressed; otherwise a bomb of identical streams would never stop.
            if needs_scan or is_stream:
                bytes_used[span] += len(child.data)
                exhausted |= bytes_used[span] > budget
    return exhausted or is_truncated


def _is_truncated_by_chunk(stream: _Layer, chunk: _Layer, size: int) -> bool:
    """Return whether a nested stream ends near the end of a full chunk and starts before the next chunk does."""
    (start, end), _ = stream.trace(0, len(stream.data), chunk)
    return (
        len(chunk.data) > size
        and start <= size - _overlap_size(size)
        and end > size - _overlap_size(size) // 2
    )


def _overlap_size(size: int) -> int:
    return min(size // 2, _CHUNK_OVERLAP)


def _decode_form(layer: _Layer, budget: int) -> Iterator[_Layer]:
    """Decode plus signs as spaces if the layer contains percent escapes and a form-encoded assignment."""
    if (
        b"+" in layer.data
        and re.search(_ESCAPES[0], layer.data)
        and _FORM_PATTERN.search(layer.data)
    ):
        yield _Layer(
            layer.data.replace(b"+", b" "),
            layer,
            "form",
            lambda start, end: (start, end),
        )


def _unescape_layer(layer: _Layer, budget: int) -> Iterator[_Layer]:
    """Decode one level of escapes across the whole layer, so that partially escaped secrets stay contiguous."""
    parts, dst_offsets, src_offsets, url_flags = [], [0], [0], set()
    for match in _ESCAPE_PATTERN.finditer(layer.data):
        literal = layer.data[src_offsets[-1] : match.start()]
        decoded = _decode_escape(match[0])
        parts += [literal, decoded]
        dst_offsets += [
            dst_offsets[-1] + len(literal),
            dst_offsets[-1] + len(literal) + len(decoded),
        ]
        src_offsets += match.span()
        url_flags.add(match[0].startswith(b"%"))

    def to_source_span(position: int) -> Span:
        part = bisect.bisect_right(dst_offsets, position) - 1
        start = src_offsets[part] + position - dst_offsets[part]
        return (
            (src_offsets[part], src_offsets[part + 1])
            if part % 2
            else (start, start + 1)
        )

    if parts:
        data = b"".join(parts) + layer.data[src_offsets[-1] :]
        encoding = "+".join(
            "url" if is_url else "unicode" for is_url in sorted(url_flags)
        )
        yield _Layer(
            data,
            layer,
            encoding,
            lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
        )


def _decode_escape(escape: bytes) -> bytes:
    text = escape.decode()
    if text[0] == "&":
        return html.unescape(text).encode()
    if not text.isascii():
        return unicodedata.normalize("NFKC", text).encode("ascii", "ignore")
    if len(text) == 2:
        return {"n": b"\n", "r": b"\r", "t": b"\t"}.get(text[1], escape[1:])
    if text[1] in "uU":
        return chr(min(int(text[2:].strip("{}"), 16), 0x10FFFF)).encode(
            errors="replace"
        )
    return bytes.fromhex(text[-2:])


def _decode_utf16(layer: _Layer, budget: int) -> Iterator[_Layer]:
    """Decode each run of UTF-16-encoded ASCII characters by dropping its null bytes."""
    for match in _UTF16_PATTERN.finditer(layer.data):

        def to_parent_span(
            start: int, end: int, base_offset: int = match.start()
        ) -> Span:
            return base_offset + 2 * start, base_offset + 2 * end - 1

        yield _Layer(match[0][::2], layer, "utf-16", to_parent_span)


def _decode_base64(layer: _Layer, budget: int) -> Iterator[_Layer]:
    """Decode each standard or URL-safe base64 run at all four alignments, since it may include a path prefix."""
    for match in _WRAPPED_BASE64.finditer(layer.data):
        positions = match.start() + np.flatnonzero(
            np.frombuffer(match[0], np.uint8) > ord(" ")
        )
        encoded = match[0].translate(None, b"\r\n")
        for shift in range(4):
            payload = encoded[shift : len(encoded) - ((len(encoded) - shift) % 4 == 1)]

            def to_parent_span(
                start: int, end: int, positions: np.ndarray = positions[shift:]
            ) -> Span:
                return (
                    int(positions[4 * start // 3]),
                    int(positions[(4 * end - 1) // 3]) + 1,
                )

            yield _Layer(
                base64.urlsafe_b64decode(payload + b"=="),
                layer,
                "base64",
                to_parent_span,
            )


def _decompress_streams(layer: _Layer, budget: int) -> Iterator[_Layer]:
    """Decompress each stream in chunks (only the first if nested). Every offset maps to the whole stream's span."""
    for header in _MAGIC_PATTERN.finditer(layer.data):
        data, end = next(_iter_decompressed_chunks(header, budget))
        chunks = [(data, end)]
        if len(data) > budget and not layer.is_inflated:
            end, chunks = max(
                end for _, end in _iter_decompressed_chunks(header, budget)
            ), _iter_decompressed_chunks(header, budget)
        for data, _ in chunks:
            yield _Layer(
                data,
                layer,
                header.lastgroup,
                lambda *_, span=(header.start(), end): span,
            )


def _iter_decompressed_chunks(
    header: re.Match, size: int
) -> Iterator[tuple[bytes, int]]:
    """Yield overlapping chunks of up to ``size + 1`` bytes with the input offset reached, stopping at corrupt data."""
    decompressor = _COMPRESSION_FORMATS[header.lastgroup][1]()
    data = bytearray()
    end = header.start()
    is_full = False
    with contextlib.suppress(zlib.error, lzma.LZMAError, OSError):
        while not decompressor.eof and (is_full or end < len(header.string)):
            block = b"" if is_full else header.string[end : end + _INFLATE_STEP]
            # Only zlib returns the input left unconsumed when the output limit is reached.
            data += decompressor.decompress(
                getattr(decompressor, "unconsumed_tail", b"") + block,
                size + 1 - len(data),
            )
            end += len(block) - len(decompressor.unused_data)
            if is_full := len(data) > size:
                yield bytes(data), end
                del data[: len(data) - _overlap_size(size)]
    yield bytes(data), end
