"""Latent semantic analysis of overlapping passages, using a distributed randomised singular value decomposition."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tasks import tally
from forecourt.llm.words import ALPHANUMERIC_TABLE, TokenizedBatch, enumerate_runs

# Texts are split into blocks of this many words. A passage is two consecutive blocks, so passages overlap by half.
BLOCK_WORDS = 8
PASSAGE_WORDS = 2 * BLOCK_WORDS
_OVERSAMPLING = 8
# Eigenvalues below this fraction of the largest are lost in the rounding error of single-precision sums.
_NEGLIGIBLE_THRESHOLD = 1e-6
_PASSAGES_PER_CHUNK = 256


class LatentSpace(NamedTuple):
    """A fitted LSA model. Each row of ``term_vectors`` is a term's unit latent vector scaled by its passage-level IDF."""

    term_vectors: np.ndarray
    singular_values: np.ndarray


def tokenize_for_search(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts into lowercase runs of letters and digits."""
    return TokenizedBatch(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "),
        ALPHANUMERIC_TABLE,
    )


def hashes_to_term_ids(hashes: np.ndarray, term_count: int) -> np.ndarray:
    """Map word hashes to term ids. Id 0 is reserved for padding."""
    return ((hashes >> 32) * np.uint64(term_count - 1) >> 32).view(np.int64) + 1


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in place. All-zero rows are unchanged."""
    vectors *= (
        1 / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]
    )
    return vectors


class Passages:
    """All passages of a batch of texts. A text that does not fill its last passage is padded.

    Attributes:
        terms: the term ids of each block.
        blocks: the index of each passage's first block.
        rows, starts: each passage's row index, and its word offset in that row's text.
    """

    def __init__(self, texts: pa.Array, term_count: int):
        self.words = tokenize_for_search(texts)
        self.hashes = self.words.hashes()
        block_counts = np.where(
            self.words.counts > 0,
            np.maximum(-(-self.words.counts // BLOCK_WORDS), 2),
            0,
        )
        padded = self.words.padded(
            hashes_to_term_ids(self.hashes, term_count), block_counts * BLOCK_WORDS
        )
        self.terms = padded.reshape(-1, BLOCK_WORDS)
        self.rows, offsets = enumerate_runs(np.maximum(block_counts - 1, 0))
        self.blocks = (np.cumsum(block_counts) - block_counts)[self.rows] + offsets
        self.starts = offsets * BLOCK_WORDS

    def terms_in(self, passages: np.ndarray | slice) -> np.ndarray:
        """Return the term ids of the selected passages, one row per passage."""
        blocks = self.blocks[passages]
        return (
            self.terms.astype(np.int32)
            .take(blocks[:, None] + [0, 1], axis=0)
            .reshape(-1, PASSAGE_WORDS)
        )

    def add_frequencies(self, counts: np.ndarray) -> None:
        """Add the number of passages containing each term to ``counts``. Index 0 holds the total passage count."""
        terms = np.sort(self.terms_in(slice(None)))
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        counts[1:] += np.bincount(terms.ravel(), minlength=len(counts))[1:]
        counts[0] += len(terms)

    def sum_terms(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the passage-by-term count matrix by ``vectors``."""
        sums = np.empty((len(self.blocks), vectors.shape[1]), vectors.dtype)
        for start in range(0, len(sums), _PASSAGES_PER_CHUNK):
            blocks = self.blocks[start : start + _PASSAGES_PER_CHUNK]
            block_sums = vectors.take(
                self.terms[blocks[0] : blocks[-1] + 2].T, axis=0
            ).sum(axis=0)
            sums[start : start + _PASSAGES_PER_CHUNK] = (
                block_sums[:-1] + block_sums[1:]
            ).take(blocks - blocks[0], axis=0)
        return sums

    def add_to_terms(self, vectors: np.ndarray, sums: np.ndarray) -> None:
        """Scatter-add each passage's vector into ``sums`` (dimensions by terms), once per word in the passage."""
        # add.at is many times slower unless both arrays share the same dtype object, which unpickled arrays do not.
        block_sums = np.zeros((len(self.terms), vectors.shape[1]), sums.dtype)
        block_sums[self.blocks] = vectors
        block_sums[self.blocks + 1] += vectors
        terms = self.terms.T.ravel()
        for row, values in zip(sums, np.ascontiguousarray(block_sums.T)):
            np.add.at(row, terms, np.tile(values, BLOCK_WORDS))


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    dimensions: int = 64,
    term_count: int = 1 << 15,
    fit_passages: int | None = None,
    seed: int = 0,
) -> LatentSpace:
    """Compute a truncated SVD of the TF-IDF matrix ``A`` of the passages of ``corpus (text)`` and ``queries (text)``.

    Words are hashed into terms. The first pass counts the passages containing each term. The second computes ``A'A``
    times a random matrix, which yields the leading singular vectors (the Nystroem method; Halko, Martinsson and Tropp,
    2011). The driver collects one row per term, regardless of corpus size. A low-rank or empty corpus gives fewer
    dimensions.

    Args:
        fit_passages: by default both passes scan the whole corpus. For a quick trial, set this to limit the second
            pass to all queries plus a hash-based sample of texts with about this many passages.
    """

    def count_frequencies(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        Passages(batch["text"], term_count).add_frequencies(counts)

    corpus = corpus.select("text")
    queries = queries.select("text")
    counts = tally(corpus.union(queries), count_frequencies, (term_count,), np.int64)
    if fit_passages is not None:
        corpus = corpus.filter(
            F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(int(counts[0]) + 1))
            <= fit_passages
        )
    idf = (np.log((1 + counts[0]) / (1 + counts)) + 1).astype(np.float32)[:, None]
    idf[0] = 0
    projection = np.random.default_rng(seed).standard_normal(
        (term_count, dimensions + _OVERSAMPLING), np.float32
    )
    weighted_projection = corpus.sparkSession.sparkContext.broadcast(idf * projection)

    def update_sketch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = Passages(batch["text"], term_count)
        passages.add_to_terms(passages.sum_terms(weighted_projection.value), sums)

    # Single-precision sums accumulate rounding error, which would make the result depend on partition sizes.
    sketch = (
        idf
        * tally(
            corpus.union(queries), update_sketch, projection.shape[::-1], np.float64
        ).T
    )
    weighted_projection.destroy()
    eigenvalues, eigenvectors = _leading_eigenvectors(
        projection.T @ sketch, sketch.shape[1]
    )
    factor = sketch @ (eigenvectors / np.sqrt(eigenvalues))
    eigenvalues, eigenvectors = _leading_eigenvectors(factor.T @ factor, dimensions)
    singular_vectors = (factor @ (eigenvectors / np.sqrt(eigenvalues))).astype(
        np.float32
    )
    # Normalize because rare words have small loadings on the leading components, yet best distinguish passages.
    return LatentSpace(idf * normalize_rows(singular_vectors), np.sqrt(eigenvalues))


def _leading_eigenvectors(
    symmetric_matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    top_indices = np.flatnonzero(
        eigenvalues > _NEGLIGIBLE_THRESHOLD * eigenvalues.max(initial=0)
    )[::-1][:count]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]
