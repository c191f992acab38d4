"""Word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard similarity.

A signature has one integer per LSH band. The low bytes hold that band's MinHash values, one byte
each (b-bit MinHash; Li and König, 2010). The high byte holds the band index, so the integer
also serves as the band's bucket key.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderlake.llm.batches import split_words
from orderlake.llm.ragged import RaggedArray

BAND_SHIFT = 56

_MIXER = np.uint64(0x9E3779B97F4A7C15)
_CHANCE_OF_EQUAL_BYTES = 1 / 256
_BANDS_PER_LOOK = 8
_CELLS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability ``(1 - threshold ** band_size) **
    bands``, five in a million by default; more similar pairs are missed far less often. A candidate
    is pruned once its posterior probability of reaching the threshold is below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 6
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (1 <= self.bands <= 63 and 1 <= self.band_size <= 7):
            raise ValueError("a signature has 1 to 63 bands of 1 to 7 values")
        if (1 - self.threshold**self.band_size) ** self.bands > 0.01:
            raise ValueError(
                "these bands would miss pairs at the threshold; use smaller ones"
            )


def hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return a 64-bit hash of every shingle of ``shingle_words`` lowercased words.

    A text with fewer words is a single shingle, and a text with no words has none.
    """
    words, vocabulary = split_words(texts)
    lowercase_vocab = (
        pc.utf8_lower(vocabulary).view(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercase_vocab), np.uint64, len(lowercase_vocab)
    )
    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    padded = np.insert(
        word_hashes[words.values], np.repeat(words.offsets[1:], shingle_words), 0
    )
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for position in range(shingle_words):
        hashes = (
            (hashes ^ hashes >> 32) + padded[position : position + len(hashes)]
        ) * _MIXER
    shingle_counts = np.maximum(
        words.lengths - shingle_words + 1, np.minimum(words.lengths, 1)
    )
    shingle_starts = RaggedArray.ranges(
        words.offsets[:-1] + shingle_words * np.arange(len(words)), shingle_counts
    )
    return shingle_starts.holding(hashes[shingle_starts.values])


def compute_signatures(shingles: RaggedArray, config: SimilarityConfig) -> np.ndarray:
    """Compute one banded MinHash signature per shingle set. Every set must be non-empty."""
    bands, band_size = config.bands, config.band_size
    # Multiplying by an odd number permutes the odd 32-bit integers.
    multipliers = np.random.PCG64(0).random_raw(bands * band_size).astype(np.uint32) | 1
    keys = (shingles.values >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(keys)
    min_hashes = np.empty((len(multipliers), len(shingles)), np.uint32)
    for row, multiplier in zip(min_hashes, multipliers):
        np.minimum.reduceat(
            np.multiply(keys, multiplier, out=permuted), shingles.offsets[:-1], out=row
        )

    packed = np.zeros((len(shingles), bands, 8), np.uint8)
    packed[:, :, :band_size] = (min_hashes.T * _MIXER >> 56).reshape(
        len(shingles), bands, band_size
    )
    packed[:, :, 7] = np.arange(bands)
    return packed.view("<i8")[:, :, 0]


class BayesianPruner:
    """Prunes candidate pairs using as few MinHash comparisons as needed.

    Based on BayesLSH (Satuluri and Parthasarathy, 2012). Under a uniform prior on the similarity,
    the posterior depends only on how many values were compared and how many matched, so the minimum
    match count for each comparison round is precomputed.
    """

    def __init__(self, config: SimilarityConfig):
        self._band_size = config.band_size
        self._looks = []
        for start in range(0, config.bands, _BANDS_PER_LOOK):
            end = min(start + _BANDS_PER_LOOK, config.bands)
            tail_probabilities = posterior_tail_probability(
                config.threshold, end * config.band_size
            )
            min_matches = np.count_nonzero(tail_probabilities[:-1] < config.tolerance)
            self._looks.append((slice(start, end), min_matches))

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` of indices into ``signatures`` that may still reach the threshold."""
        hash_bytes = signatures.view(np.uint8).reshape(*signatures.shape, 8)[
            :, :, : self._band_size
        ]
        n_matches = np.zeros(len(pairs), np.int64)
        for band_slice, min_matches in self._looks:
            round_hashes = hash_bytes[:, band_slice].reshape(len(signatures), -1)
            n_matches += (round_hashes[pairs[:, 0]] == round_hashes[pairs[:, 1]]).sum(
                axis=1
            )
            pairs = pairs[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return pairs


def posterior_tail_probability(threshold: float, n_compared: int) -> np.ndarray:
    """Return the posterior P(similarity >= ``threshold``) for 0 to ``n_compared`` matches."""
    grid = (np.arange(2000) + 0.5) / 2000
    match_prob = grid + (1 - grid) * _CHANCE_OF_EQUAL_BYTES
    n_matches = np.arange(n_compared + 1)[:, None]
    likelihood = np.exp(
        n_matches * np.log(match_prob)
        + (n_compared - n_matches) * np.log1p(-match_prob)
    )
    return likelihood[:, grid >= threshold].sum(axis=1) / likelihood.sum(axis=1)


def exact_jaccard(shingles: RaggedArray, pairs: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of rows, ignoring duplicate shingles in a row.

    Intersection sizes come from multiplying the incidence matrix of rows and shared shingles by its
    transpose, so the cost is nearly independent of the number of pairs requested.
    """
    _, columns = np.unique(shingles.values, return_inverse=True)
    flat_indices = np.sort(columns * len(shingles) + shingles.owners)
    columns, rows = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) != 0], len(shingles)
    )
    set_sizes = np.bincount(rows, minlength=len(shingles))

    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (is_shared.cumsum() - 1)[columns[is_shared[columns]]]
    intersection_sizes = np.zeros(len(pairs), np.int64)
    chunk_width = max(_CELLS_AT_ONCE // len(shingles), 1)
    for start in range(0, is_shared.sum(), chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(shingles), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[
            pairs[:, 0], pairs[:, 1]
        ].astype(np.int64)
    return intersection_sizes / (set_sizes[pairs].sum(axis=1) - intersection_sizes)
