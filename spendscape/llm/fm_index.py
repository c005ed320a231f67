"""An FM-index over the word ids of a single shard (Ferragina and Manzini, 2000).

All operations are vectorized so that phrases can be searched in a single batch.
"""

import numpy as np

from spendscape.llm.arrays import lengths_to_bounds


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._lanes = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_bounds(np.bitwise_count(self._lanes))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return self._lanes[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lane_indices = positions >> 6
        masks = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before[lane_indices] + np.bitwise_count(
            self._lanes[lane_indices] & masks
        )


class WaveletTree:
    """A wavelet tree stored level by level, as in Claude, Navarro and Ordonez (2015).

    Levels partition by the least significant bit first, so symbols are sorted after the last level.
    A traversal therefore ends at the symbol's rank plus the number of smaller symbols, which is the
    last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << bit != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def last_to_first(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to ``rows`` using ``symbols``, or the stored symbols if omitted."""
        for bit, level in enumerate(self._levels):
            is_set = level.at(rows) if symbols is None else symbols & 1 << bit != 0
            ranks = level.rank(rows)
            rows = np.where(is_set, level.zeros + ranks, rows - ranks)
        return rows


class FMIndex:
    """Counts and locates phrases in a sequence of positive integers without storing it."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array range matching each phrase, using backward search.

        A phrase is ``symbols[start:start + length]``, with -1 for symbols not in the text.
        """
        ranges = np.repeat([[0], [self._size]], len(starts), axis=1)
        active = np.arange(len(starts))
        remaining = lengths.copy()
        while len(active):
            remaining[active] -= 1
            current_symbols = symbols[starts[active] + remaining[active]]
            new_ranges = self._transform.last_to_first(
                ranges[:, active], current_symbols
            ) * (current_symbols > 0)
            ranges[:, active] = new_ranges
            active = active[(new_ranges[0] < new_ranges[1]) & (remaining[active] > 0)]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by stepping back to the nearest sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            found = self._is_sampled.at(rows)
            positions[pending[found]] = (
                self._samples[self._is_sampled.rank(rows[found])] + steps
            )
            rows = self._transform.last_to_first(rows[~found])
            pending = pending[~found]
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    The first sort compares as many symbols as fit in 63 bits. Later passes only re-sort ties.
    """
    size = len(text)
    bit_width = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: size - offset] |= text[offset:]
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
