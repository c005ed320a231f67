"""Vectorized word splitting, hashing and Arrow conversion for a batch of texts within a task.

A batch's variable-length values are stored in one flat array. *Bounds* are the offsets where each
row's values start and end, and *row indices* map each value to its row.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Byte translation tables for ``split_words``. Any byte mapped to a space is a word delimiter.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_WHITESPACE_TO_SPACE = WHITESPACE_TO_SPACE.lower()
LOWERCASE_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


class Words(NamedTuple):
    """Words in a batch. Word ``i`` is ``data[starts[i]:ends[i]]``; texts start at ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def dictionary(self) -> pa.DictionaryArray:
        """Dictionary-encode the words using a vocabulary local to this batch."""
        word_bytes = self.data.compress(self.data != SPACE)
        return to_binary_array(
            lengths_to_bounds(self.ends - self.starts), word_bytes
        ).dictionary_encode()


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Apply a byte translation table to ``texts`` and split on spaces."""
    joined, offsets = join_bytes(texts, b" ")
    data = np.frombuffer(joined.translate(translation_table), np.uint8)
    word_boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def join_bytes(texts: pa.Array, padding: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, each followed by ``padding``. Return the bytes and bounds."""
    joined = pc.binary_join(
        to_list_array([0, len(texts)], texts.cast(pa.binary())), padding
    )[0].as_py()
    return joined + padding, lengths_to_bounds(
        pc.binary_length(texts).to_numpy() + len(padding)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the flat code points and bounds."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_bounds([len(text) for text in padded])


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over the characters, calling it once per distinct code point."""
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct[-1] + 1, dtype)
    lookup[distinct] = [func(chr(code_point)) for code_point in distinct.tolist()]
    return lookup.take(code_points)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def count_code_points(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the code points in each byte range of UTF-8 ``data``."""
    continuations = np.flatnonzero(is_continuation(data))
    return (
        ends
        - starts
        - (
            np.searchsorted(continuations, ends)
            - np.searchsorted(continuations, starts)
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    lanes = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    bounds = lengths_to_bounds((lengths + 7) >> 3)
    range_indices = bounds_to_row_indices(bounds)
    byte_offsets = (np.arange(len(range_indices)) - bounds[range_indices]) << 3
    excess_bytes = np.maximum(byte_offsets + 8 - lengths[range_indices], 0)
    values = lanes[starts[range_indices] + byte_offsets] << (excess_bytes << 3).view(
        np.uint64
    )
    values += byte_offsets.view(np.uint64) * GOLDEN_GAMMA
    return mix64(row_sums(mix64(values), bounds) + lengths.astype(np.uint64))


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each value, and a mask of complete n-grams.

    N-grams are truncated at the end of their row.
    """
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    windows = hashes.astype(np.uint64)
    for step in range(1, n):
        windows *= GOLDEN_GAMMA
        windows[:-step] += hashes[step:] * (remaining[:-step] > step)
    return mix64(windows), remaining >= n


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to bounds (cumulative offsets starting at 0)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in the given ranges, along with the index of its range."""
    bounds = lengths_to_bounds(lengths)
    range_indices = bounds_to_row_indices(bounds)
    return (
        np.arange(len(range_indices)) + (starts - bounds[:-1])[range_indices],
        range_indices,
    )


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[bounds]
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from bounds and flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bounds and a flat byte buffer."""
    buffers = [None, pa.array(bounds, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
