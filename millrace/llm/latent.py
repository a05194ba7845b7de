"""Latent semantic analysis via distributed randomized SVD of TF-IDF passages (Halko, Martinsson and Tropp, 2011).

A passage is a few consecutive words, encoded as a row of hashed terms. The passage matrix stays on the executors:
each task multiplies its rows by a thin broadcast matrix, and only the sum of these products is collected.

Plain LSA nearly ignores rare words, although they are the most discriminative. Term vectors are therefore scaled to their
IDF (Husbands, Simon and Ding, 2005), and the space is whitened so that no direction, such as a language, dominates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.functions.arrow import release_unused_memory, to_numpy
from millrace.llm.arrays import counts_to_offsets, ragged_indices
from millrace.llm.corpus import rebatch_by_bytes
from millrace.llm.words import Words
from millrace.runtime import core_count, materialize, release, sum_over_tasks

PASSAGE_WORDS = 12
N_HASHED_TERMS = 1 << 15

_OVERSAMPLING = 8
_POWER_ITERATIONS = 1
_WHITENING_PRIOR = 10.0
_ROWS_PER_BATCH = 512
_QR_BLOCKS = 16
_PASSAGE_BYTES = 2 * PASSAGE_WORDS

# Adds the product of a batch of passages and a matrix to a running total, in place.
ProductAccumulator = Callable[[np.ndarray, np.ndarray, np.ndarray], None]


def split_passages(
    hashes: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts of ``word_counts`` words into rows of terms, and return the rows and each text's row offsets.

    Terms are deduplicated within a passage, with ``N_HASHED_TERMS`` as padding. Every text gets at least two rows.
    """
    offsets = counts_to_offsets(np.maximum(-(-word_counts // PASSAGE_WORDS), 2))
    terms = np.full((offsets[-1], PASSAGE_WORDS), N_HASHED_TERMS, np.int32)
    text_indices, positions = ragged_indices(word_counts)
    terms.ravel()[offsets.take(text_indices) * PASSAGE_WORDS + positions] = hashes & (
        N_HASHED_TERMS - 1
    )
    terms = np.ascontiguousarray(terms.T)
    for column in range(1, PASSAGE_WORDS):
        terms[column, (terms[:column] == terms[column]).any(axis=0)] = N_HASHED_TERMS
    return terms.T, offsets


def embed(terms: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Return the sum of each row's term vectors."""
    total = term_vectors.take(terms[:, 0], axis=0)
    for column in terms.T[1:]:
        total += term_vectors.take(column, axis=0)
    return total


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    return (
        matrix
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", matrix, matrix), 1e-20))[:, None]
    )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. ``term_vectors`` has one row per hashed term, plus a zero row for padding.

    ``term_bits`` is each term's self-information: the term occurs about once in ``2**term_bits`` words.
    """

    term_vectors: np.ndarray
    singular_values: np.ndarray
    term_bits: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, queries: DataFrame, rank: int = 96) -> LatentSpace:
        """Count term frequencies over all ``texts`` and ``queries``, and factorize all of their passages.

        Both inputs need a non-null ``text`` column, and are read once. Duplicate texts count toward the frequencies,
        but are deduplicated for the factorization so that they cannot dominate the space.
        """
        packed = (
            texts.select("text")
            .union(queries.select("text"))
            .mapInArrow(_pack_passages, "terms binary")
        )
        deduplicated = materialize(packed.groupBy("terms").count())
        # Every task returns a full matrix, so run only one task per core.
        corpus = deduplicated.coalesce(core_count(deduplicated.sparkSession))
        frequencies = sum_over_tasks(corpus, _count_terms, N_HASHED_TERMS + 1)
        passage_freqs = frequencies[:-1]
        n_passages = frequencies[-1]
        idf = np.append(np.log((n_passages + 1) / (passage_freqs + 1)) + 1, 0).astype(
            np.float32
        )[:, None]
        term_vectors, singular_values = _randomized_svd(corpus, idf, rank)
        np.multiply(idf, normalize_rows(term_vectors), out=term_vectors)
        scatter = _sum_of_products(
            corpus, _accumulate_scatter_matrix, term_vectors, (rank, rank)
        )
        release(deduplicated)
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        whitening = eigenvectors * np.sqrt(
            _WHITENING_PRIOR / (eigenvalues + _WHITENING_PRIOR)
        )
        term_bits = np.log2(PASSAGE_WORDS * (n_passages + 1) / (passage_freqs + 1))
        return cls(term_vectors @ whitening, singular_values, term_bits)


def _randomized_svd(
    corpus: DataFrame, idf: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading right singular vectors and values of the matrix of L2-normalized TF-IDF passages."""

    def accumulate_gram_product(
        terms: np.ndarray, weighted_basis: np.ndarray, total: np.ndarray
    ) -> None:
        projected = np.concatenate(
            [embed(batch, weighted_basis) for batch in _slice_passages(terms)]
        )
        projected /= np.maximum(embed(terms, idf**2), 1)
        postings = np.argsort(terms, axis=None, kind="stable") // PASSAGE_WORDS
        counts = np.bincount(terms.ravel(), minlength=N_HASHED_TERMS + 1)[:-1]
        offsets = counts_to_offsets(counts)
        for count in np.unique(counts[counts > 0]):
            term_ids = np.flatnonzero(counts == count)
            total[term_ids] += projected.take(
                postings[offsets[term_ids] + np.arange(count)[:, None]], axis=0
            ).sum(axis=0)

    sketch = np.random.default_rng(0).standard_normal(
        (N_HASHED_TERMS + 1, rank + _OVERSAMPLING), np.float32
    )
    for iteration in range(_POWER_ITERATIONS + 1):
        basis = _orthonormalize(sketch) if iteration else sketch
        sketch = _sum_of_products(
            corpus, accumulate_gram_product, idf * basis, basis.shape
        )
        sketch *= idf
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    eigenvalues = eigenvalues[::-1][:rank]
    eigenvectors = eigenvectors[:, ::-1][:, :rank]
    above_tolerance = eigenvalues > 1e-5 * max(eigenvalues[0], 1)
    basis *= sketch.any(axis=1, keepdims=True)
    return basis @ (eigenvectors * above_tolerance), np.sqrt(
        eigenvalues * above_tolerance
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Overwrite a tall matrix with the Q of its QR factorization, block by block (Demmel et al., 2012).

    Factorizing the whole matrix at once would allocate several double-precision copies of it.
    """
    blocks = np.array_split(matrix, min(_QR_BLOCKS, len(matrix) // matrix.shape[1]))
    r_factors = []
    for block in blocks:
        block[:], r_factor = np.linalg.qr(block)
        r_factors.append(r_factor)
    for block, q_block in zip(
        blocks, np.split(np.linalg.qr(np.vstack(r_factors))[0], len(blocks))
    ):
        block[:] = block @ q_block
    return matrix


def _accumulate_scatter_matrix(
    terms: np.ndarray, term_vectors: np.ndarray, total: np.ndarray
) -> None:
    unit_vectors = np.concatenate(
        [normalize_rows(embed(batch, term_vectors)) for batch in _slice_passages(terms)]
    )
    total += unit_vectors.T @ unit_vectors


def _slice_passages(terms: np.ndarray) -> list[np.ndarray]:
    """Split passages into batches small enough for their embeddings to fit in the CPU cache."""
    return np.split(terms, range(_ROWS_PER_BATCH, len(terms), _ROWS_PER_BATCH))


def _sum_of_products(
    corpus: DataFrame,
    accumulate: ProductAccumulator,
    matrix: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    broadcast_matrix = corpus.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(matrix)
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape, np.float32)
        for terms, _ in _unpack_passages(batches):
            accumulate(terms, broadcast_matrix.value, total)
        return total

    release_unused_memory()
    result = sum_over_tasks(
        corpus, sum_partition, math.prod(shape), np.float32, total_dtype=np.float32
    )
    broadcast_matrix.destroy()
    release_unused_memory()
    return result.reshape(shape)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return the number of passages containing each term, followed by the total number of non-empty passages."""
    counts = np.zeros(N_HASHED_TERMS + 1)
    for terms, n_copies in _unpack_passages(batches):
        counts[:-1] += np.bincount(
            terms.ravel(), np.repeat(n_copies, PASSAGE_WORDS), N_HASHED_TERMS + 1
        )[:-1]
        counts[-1] += n_copies[terms[:, 0] < N_HASHED_TERMS].sum()
    return counts


def _pack_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each text's passages using two bytes per term."""
    for batch in rebatch_by_bytes(batches):
        words = Words.normalized(batch["text"])
        terms, offsets = split_passages(words.hashes(), words.counts)
        passages_by_text = np.split(
            np.ascontiguousarray(terms, np.uint16), offsets[1:-1]
        )
        yield pa.record_batch(
            {"terms": [passages.tobytes() for passages in passages_by_text]}
        )


def _unpack_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield deserialized passages in batches of bounded size, with the occurrence count of each passage's text."""
    for batch in rebatch_by_bytes(
        batch.rename_columns({"terms": "text"}) for batch in batches
    ):
        terms = np.frombuffer(b"".join(batch["text"].to_pylist()), np.uint16).reshape(
            -1, PASSAGE_WORDS
        )
        yield terms, np.repeat(
            to_numpy(batch["count"]),
            to_numpy(pc.binary_length(batch["text"])) // _PASSAGE_BYTES,
        )
