"""Vectorized word tokenization and hashing, operating directly on the UTF-8 buffer of an Arrow array."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from millrace.functions.arrow import ArrowColumn
from millrace.llm.arrays import GOLDEN_RATIO, from_binary_array, mix64, ragged_indices

WHITESPACE = " \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with each word stored as a byte range of ``data``.

    Text ``i`` starts at byte ``offsets[i]`` and contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_whitespace(cls, texts: ArrowColumn) -> Words:
        """Split texts on ASCII whitespace, without normalization."""
        return cls._runs(texts, lambda data: ~is_whitespace(data))

    @classmethod
    def between(cls, texts: ArrowColumn, separators: str) -> Words:
        """Split texts on any of the ASCII ``separators``, without normalization."""
        return cls._runs(texts, lambda data: ~is_any_of(data, separators))

    @classmethod
    def normalized(cls, texts: ArrowColumn) -> Words:
        """Lowercase texts and split them into alphanumeric tokens."""
        return cls._runs(pc.utf8_lower(texts), is_wordlike)

    @classmethod
    def listed(cls, words: ArrowColumn) -> Words:
        """Treat each value as a single word."""
        data, offsets = from_binary_array(words)
        return cls(data, offsets, offsets[:-1], offsets[1:], np.arange(len(offsets)))

    @classmethod
    def _runs(
        cls, texts: ArrowColumn, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ) -> Words:
        data, offsets = from_binary_array(texts)
        in_word = np.concatenate([[False], is_word_byte(data), [False]])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[offsets] = True
        starts = np.flatnonzero(next_in_word & is_boundary)
        return cls(
            data,
            offsets,
            starts,
            np.flatnonzero(prev_in_word & is_boundary),
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(
            windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths.astype(np.uint64) * GOLDEN_RATIO
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = windows[self.starts[word_idx] + byte_offsets] & _LOW_BYTE_MASKS.take(
            lengths[word_idx] - byte_offsets, mode="clip"
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(chunks) + byte_offsets.astype(np.uint64))
        )
        return hashes


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of ASCII ``characters``."""
    return np.logical_or.reduce([data == ord(character) for character in characters])


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def is_wordlike(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to alphanumeric characters.

    Non-ASCII characters count as alphanumeric unless they are in the Latin-1, general or CJK punctuation blocks.
    """
    mask = (
        is_between(data | 0x20, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    )
    latin1_punct = np.flatnonzero(data == 0xC2)
    three_byte_punct = np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [
                latin1_punct,
                latin1_punct + 1,
                three_byte_punct,
                three_byte_punct + 1,
                three_byte_punct + 2,
            ]
        )
    ] = False
    return mask
