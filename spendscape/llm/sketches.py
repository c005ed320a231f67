"""Shingle sets and fast similarity sketches for a block of texts.

Implements the sketch of Dahlgaard, Knudsen and Thorup (2017). Two sketches match at a coordinate
with probability equal to the sets' Jaccard similarity, and the number of matches satisfies
Chernoff bounds. Sketching n shingles into t coordinates takes O(n + t log t) steps, compared with
n * t for classic MinHash.
"""

import numpy as np
import pyarrow as pa

from spendscape.llm.arrays import (
    LOWERCASE_WHITESPACE_TO_SPACE,
    lengths_to_bounds,
    expand_ranges,
    hash_windows,
    mix64,
    row_sums,
    split_words,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word shingles, and the row bounds."""
    words = split_words(texts, LOWERCASE_WHITESPACE_TO_SPACE)
    window_hashes, is_valid = hash_windows(words.hashes(), words.bounds, shingle_words)
    is_valid[_first_values(words.bounds)] = True
    shingles = window_hashes[is_valid]
    bounds = lengths_to_bounds(row_sums(is_valid, words.bounds))
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[_first_values(bounds)] = True
    return shingles[is_first_occurrence], lengths_to_bounds(
        row_sums(is_first_occurrence, bounds)
    )


def compute_set_digests(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a 128-bit digest for each shingle set. Equal sets have equal digests."""
    hash_pairs = np.stack(
        [row_sums(shingles, bounds), row_sums(mix64(shingles), bounds)], axis=1
    )
    return pa.array([digest.tobytes() for digest in hash_pairs], pa.binary())


def compute_similarity_sketches(
    shingles: np.ndarray, bounds: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a sketch matrix with one row of ``n_bins`` coordinates per shingle set.

    In each of the first ``n_bins`` rounds, every shingle is hashed to a bin and a value. In round
    ``n_bins + j``, all shingles go to bin j, so that no bin stays empty. Each bin keeps its minimum
    value. The round number occupies the high bits of the value, so a sketch is final once all its
    bins are filled. Rounds run in batches of increasing size, since extra rounds have no effect.
    """
    lengths = np.diff(bounds)
    sketches = np.full((len(lengths), n_bins), _EMPTY_BIN)
    pending_rows = np.flatnonzero(lengths)
    n_rounds = 0
    while len(pending_rows):
        rounds = np.arange(
            n_rounds, min(n_rounds + n_rounds // 2 + 1, 2 * n_bins), dtype=np.uint64
        )[:, None]
        positions, range_indices = expand_ranges(
            bounds[pending_rows], lengths[pending_rows]
        )
        hashes = mix64(shingles[positions] ^ mix64(rounds))
        bins = np.where(
            rounds < n_bins, (hashes & 0xFFFF) * n_bins >> 16, rounds - n_bins
        )
        flat_indices = bins.view(np.int64) + pending_rows[range_indices] * n_bins
        np.minimum.at(
            sketches.ravel(),
            flat_indices.ravel(),
            (rounds << 48 | hashes >> 16).ravel(),
        )
        pending_rows = pending_rows[sketches[pending_rows].max(axis=1) == _EMPTY_BIN]
        n_rounds += len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key per sketch and band, salted to avoid collisions across bands."""
    salted_hashes = mix64(sketches ^ mix64(np.arange(sketches.shape[1])))
    return salted_hashes.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)


def _first_values(bounds: np.ndarray) -> np.ndarray:
    return bounds[:-1][np.diff(bounds) > 0]
