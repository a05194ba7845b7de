"""Task-local image utilities: PNG decoding to grayscale, and resizing.

Spark's image data source only reads files and cannot keep large decoded images local to the task that
uses them, so images stored in binary columns are decoded here instead.
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_LUMA_WEIGHTS = (0.299, 0.587, 0.114)
_PALETTE_COLOR_TYPE = 3
# Channel weights for grayscale conversion, by PNG colour type: gray, RGB, palette, gray with alpha, RGBA.
_GRAYSCALE_WEIGHTS = {
    0: (1.0,),
    2: _LUMA_WEIGHTS,
    _PALETTE_COLOR_TYPE: (1.0,),
    4: (1.0, 0.0),
    6: (*_LUMA_WEIGHTS, 0.0),
}
# (start row, start column, row step, column step) for each pass, by interlace method: none or Adam7.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}
# Sized so that a band of rows fits in the CPU cache.
_PIXELS_PER_BAND = 32_768


def decode_gray(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to grayscale values in [0, 1]. Return None if the content is corrupt or not a PNG."""
    if not content or not content.startswith(_PNG_SIGNATURE):
        return None
    try:
        chunks = _parse_chunks(content)
        width, height, bit_depth, color_type, _, _, interlace = struct.unpack(
            ">IIBBBBB", chunks[b"IHDR"]
        )
        if not width or not height or bit_depth not in (1, 2, 4, 8, 16):
            return None
        weights = np.array(_GRAYSCALE_WEIGHTS[color_type])
        samples = _merge_passes(
            zlib.decompress(chunks[b"IDAT"]),
            interlace,
            (height, width, len(weights)),
            bit_depth,
        )
        if color_type == _PALETTE_COLOR_TYPE:
            return (
                np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
                @ _LUMA_WEIGHTS
                / 255
            )[samples[..., 0]]
        return samples @ weights / (2**bit_depth - 1)
    except (LookupError, ValueError, struct.error, zlib.error):
        return None


def _merge_passes(
    data: bytes, interlace: int, shape: tuple[int, int, int], bit_depth: int
) -> np.ndarray:
    """Assemble the full image from its interlace passes, stored in ``data`` as consecutive sub-images."""
    if math.prod(shape) * bit_depth > 8 * len(data):
        raise ValueError("too little data")
    samples = np.empty(shape, np.uint16)
    for row, column, row_step, column_step in _INTERLACE_PASSES[interlace]:
        subimage = samples[row::row_step, column::column_step]
        if subimage.size:
            n_bytes = len(subimage) * (1 + (subimage[0].size * bit_depth + 7) // 8)
            subimage[:], data = (
                _decode_scanlines(data[:n_bytes], *subimage.shape, bit_depth),
                data[n_bytes:],
            )
    return samples


def _decode_scanlines(
    data: bytes, height: int, width: int, channels: int, bit_depth: int
) -> np.ndarray:
    """Decode decompressed scanlines, each prefixed with its filter type, into a (row, column, channel) array."""
    scanline_bits = width * channels * bit_depth
    scanlines = np.frombuffer(data, np.uint8).reshape(
        height, 1 + (scanline_bits + 7) // 8
    )
    packed = _unfilter(
        scanlines[:, 0],
        scanlines[:, 1:].reshape(height, -1, max(channels * bit_depth // 8, 1)),
    )
    if bit_depth == 8:
        return packed
    bits = np.unpackbits(
        packed.astype(np.uint8).reshape(height, -1), axis=1, count=scanline_bits
    )
    return (
        bits.reshape(height, width, channels, bit_depth)
        @ 2 ** np.arange(bit_depth)[::-1]
    )


def _parse_chunks(content: bytes) -> dict[bytes, bytearray]:
    """Return the concatenated data for each chunk type. Raise on truncation or a CRC mismatch up to IEND."""
    chunks, offset = {}, len(_PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        data = content[offset + 8 : offset + 8 + length]
        if struct.unpack_from(">I", content, offset + 8 + length) != (
            zlib.crc32(chunk_type + data),
        ):
            raise ValueError("damaged chunk")
        chunks.setdefault(chunk_type, bytearray()).extend(data)
        offset += length + 12
    return chunks


def _unfilter(filter_types: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters, vectorizing by diagonal since pixels depend on their left and upper neighbours."""
    if not filter_types.any():
        return residuals
    height, width, channels = residuals.shape
    pixels = np.zeros((height + 1, width + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, upper_left = neighbors = np.stack(
            [pixels[y + 1, x], pixels[y, x + 1], pixels[y, x]]
        )
        paeth = np.choose(
            np.abs(left + up - upper_left - neighbors).argmin(axis=0), neighbors
        )
        predicted = np.choose(
            filter_types[y, None], [0, left, up, (left + up) // 2, paeth]
        )
        pixels[y + 1, x + 1] = (residuals[y, x] + predicted) % 256
    return pixels[1:, 1:]


def resize(
    image: np.ndarray, shape: int | tuple[int, int], rows: slice = slice(None)
) -> np.ndarray:
    """Resize to a shape or square size by bilinear interpolation, with half-pixel centres and clamped edges.

    Returns a new array containing only the requested ``rows`` of the resized image. No antialiasing is applied.
    """
    height, width = np.broadcast_to(shape, 2)
    if image.shape == (height, width):
        return image[rows].copy()
    width_resized = _interpolate_rows(
        image.T, _compute_sample_positions(image.shape[1], width)
    ).T
    return _interpolate_rows(
        np.ascontiguousarray(width_resized),
        _compute_sample_positions(len(image), height)[rows],
    )


def nonzero_rows(image: np.ndarray, height: int) -> slice:
    """Return the slice of rows that may contain nonzero pixels after resizing to ``height``."""
    indices = np.flatnonzero(image.any(axis=1))
    if not len(indices):
        return slice(0, 0)
    return slice(
        *np.searchsorted(
            _compute_sample_positions(len(image), height),
            [indices[0] - 1, indices[-1] + 1],
        )
    )


def _compute_sample_positions(input_size: int, output_size: int) -> np.ndarray:
    """Map output pixel centres to input coordinates along one axis."""
    return np.clip(
        (np.arange(output_size) + 0.5) * input_size / output_size - 0.5,
        0,
        input_size - 1,
    )


def _interpolate_rows(image: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Linearly interpolate rows at fractional ``positions``, in bands to avoid an output-sized temporary array."""
    lower_indices = positions.astype(np.intp)
    slopes = np.diff(image, axis=0, append=image[-1:])
    fractions = positions - lower_indices
    rows = image[lower_indices]
    band_height = max(_PIXELS_PER_BAND // image.shape[1], 1)
    for band in (
        slice(start, start + band_height) for start in range(0, len(rows), band_height)
    ):
        rows[band] += np.einsum(
            "ij,i->ij", slopes[lower_indices[band]], fractions[band]
        )
    return rows
