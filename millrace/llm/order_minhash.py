"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) and exact edit distance checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import (
    counts_to_offsets,
    ngram_hashes,
    mix64,
    ragged_indices,
    run_offsets,
)

_CELLS_PER_BATCH = 1 << 20
_COLUMNS_PER_BATCH = 4096
_BITS_PER_WORD = 4


@dataclass(frozen=True)
class OrderMinHash:
    """Order-sensitive MinHash over k-mers of ``k`` words.

    A sketch holds the ``sampled`` smallest k-mers under one hash function, in text order. Two sketches match if the
    texts share these k-mers in the same order. An LSH band combines ``sketches_per_band`` sketches. With the defaults,
    a copy matches in at least one of the ``bands`` with probability 99.9% when 10% of its words are changed at random,
    96% when 15% are changed, and 79% when 20% are changed.
    """

    k: int = 5
    sampled: int = 2
    sketches_per_band: int = 1
    bands: int = 40

    def kmers(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the k-mer hashes and per-text offsets for texts with ``counts`` words each.

        Each k-mer is labelled with its occurrence number, which makes it unique within its text. A text shorter than
        ``k`` words yields a single k-mer.
        """
        text_idx, positions = ragged_indices(counts)
        padded = np.zeros(len(hashes) + self.k * len(counts), np.uint64)
        padded_offsets = counts_to_offsets(counts + self.k)
        padded[padded_offsets[text_idx] + positions] = hashes
        n_kmers = np.maximum(counts - self.k + 1, 1)
        text_idx, positions = ragged_indices(n_kmers)
        kmers = ngram_hashes(padded, self.k)[padded_offsets[text_idx] + positions]
        offsets = counts_to_offsets(n_kmers)
        for text_kmers in np.split(kmers, offsets[1:-1]):
            if len(runs := run_offsets(np.sort(text_kmers))) <= len(text_kmers):
                text_kmers[np.argsort(text_kmers, kind="stable")] += mix64(
                    ragged_indices(np.diff(runs))[1]
                )
        return mix64(kmers), offsets

    def band_keys(self, kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the LSH band keys as a matrix indexed by ``[text, band]``."""
        n_sketches = self.bands * self.sketches_per_band
        keys = np.tile(mix64(np.arange(1, n_sketches + 1)), (len(offsets) - 1, 1))
        multipliers = keys[0].astype(np.uint32) | 1
        values = kmers.astype(np.uint32)
        samples = [
            start + self._least(values[start:end], multipliers)
            for start, end in zip(offsets, offsets[1:])
        ]
        for positions in np.moveaxis(np.sort(samples), -1, 0):
            keys = mix64(keys + kmers[positions])
        return keys.reshape(len(keys), self.bands, -1).sum(axis=2).view(np.int64)

    def _least(self, values: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the positions of the ``sampled`` smallest values under each multiplicative hash."""
        positions = np.empty((len(multipliers), self.sampled), np.int64)
        batch_size = max(_CELLS_PER_BATCH // len(values), 1)
        for start in range(0, len(multipliers), batch_size):
            hashed = multipliers[start : start + batch_size, None] * values
            for rank in range(self.sampled):
                min_idx = positions[start : start + batch_size, rank] = hashed.argmin(
                    axis=1
                )
                hashed[np.arange(len(hashed)), min_idx] = 0xFFFFFFFF
        return positions


def edit_distance_lower_bounds(
    labelled_words: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return pairwise lower bounds on edit distance for a small batch of texts.

    Each occurrence-labelled word flips one bit of its text's bitmap. A substitution flips at most two bits and an
    insertion or deletion flips one. A length difference of n requires at least n insertions or deletions
    (based on Sandes et al., 2020).
    """
    lengths = np.diff(offsets)
    width = _BITS_PER_WORD * len(labelled_words) // len(lengths) + 64
    bit_idx = np.repeat(np.arange(len(lengths)) * width, lengths) + (
        labelled_words % np.uint64(width)
    ).astype(np.int64)
    bitmaps = (
        (np.bincount(bit_idx, minlength=len(lengths) * width) & 1)
        .astype(np.float32)
        .reshape(-1, width)
    )
    shared_bits = bitmaps @ bitmaps.T
    hamming = shared_bits.diagonal()[:, None] + shared_bits.diagonal() - 2 * shared_bits
    length_diff = np.abs(lengths[:, None] - lengths)
    return np.maximum((hamming + length_diff) / 2, length_diff)


def build_word_bitmaps(labelled_words: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Build bitmaps as in :func:`edit_distance_lower_bounds`, packed into bytes for storage.

    Each bitmap's width is a power of two chosen from the length of its text.
    """
    lengths = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(_BITS_PER_WORD * lengths, 64))).astype(
        np.int64
    )
    starts = counts_to_offsets(widths)
    bit_idx = np.repeat(starts[:-1], lengths) + (
        labelled_words.view(np.int64) & np.repeat(widths - 1, lengths)
    )
    packed = np.packbits(np.bincount(bit_idx, minlength=starts[-1]) & 1)
    return [bitmap.tobytes() for bitmap in np.split(packed, starts[1:-1] // 8)]


def fold_bitmaps(bitmaps: Sequence[bytes], n_bytes: int) -> np.ndarray:
    """XOR-fold bitmaps from :func:`build_word_bitmaps` down to ``n_bytes`` and unpack each into a row of bits."""
    blocks = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(-1, n_bytes)
    starts = counts_to_offsets(
        np.array([len(bitmap) // n_bytes for bitmap in bitmaps])
    )[:-1]
    return np.unpackbits(np.bitwise_xor.reduceat(blocks, starts), axis=1).astype(
        np.float32
    )


def is_within_edit_distance(
    a: Sequence, b: Sequence, max_edits: int, batch_size: int = _COLUMNS_PER_BATCH
) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    Such an alignment stays in a band of ``max_edits`` diagonals (Ukkonen, 1985). Two bit vectors encode the band's
    positive and negative vertical deltas, and a few bitwise operations advance them by a whole column (Myers, 1999).
    The vectors shift down along the band after every ``batch_size`` columns.
    """
    b, a = sorted((a, b), key=len)
    length_diff = len(a) - len(b)
    if length_diff > max_edits:
        return False
    margin = (max_edits - length_diff) // 2
    top = bottom = top_distance = v_pos = v_neg = 0
    for start in range(0, len(b), batch_size):
        columns = b[start : start + batch_size]
        shift = max(start - margin, 0) - top
        new_bottom = min(start + len(columns) + length_diff + margin, len(a))
        v_pos |= (1 << new_bottom - top) - (1 << bottom - top)
        top_distance += (
            (v_pos % (1 << shift)).bit_count()
            - (v_neg % (1 << shift)).bit_count()
            + len(columns)
        )
        v_pos = v_pos >> shift
        v_neg = v_neg >> shift
        top = top + shift
        bottom = new_bottom
        match_masks = dict.fromkeys(columns, 0)
        band_mask = (1 << bottom - top) - 1
        for row, element in enumerate(a[top:bottom]):
            if element in match_masks:
                match_masks[element] |= 1 << row
        for matches in map(match_masks.get, columns):
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
            h_pos = (v_neg | (band_mask ^ (diag_zero | v_pos))) << 1 | 1
            h_neg = (diag_zero & v_pos) << 1
            v_pos = (h_neg | (band_mask ^ (diag_zero | h_pos))) & band_mask
            v_neg = diag_zero & h_pos & band_mask
    return (
        top_distance + v_pos.bit_count() - v_neg.bit_count() + len(a) - bottom
        <= max_edits
    )
