"""Byte-level BPE implemented as a tree reduction over a monoid of encodings.

A token sequence is the BPE encoding of its bytes if and only if each adjacent token pair is the
encoding of that pair's bytes (Berglund and van der Merwe, 2023). Two encodings can therefore be
joined by re-encoding a window around their boundary. The window doubles until its outermost tokens
are unchanged. At that point, every adjacent pair in the result also occurs in one of three valid
encodings (left, window or right), so the result is valid too. This join is associative with the
empty sequence as its identity, so a piece is encoded by recursively splitting it in half and
joining the encoded halves.

Each task processes all trees in a block level by level, deduplicating identical nodes.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size

from spendscape.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    expand_ranges,
    join_bytes,
    to_list_array,
    row_sums,
)
from spendscape.llm.frames import block_udf, quoted_col, sanitize_text
from spendscape.llm.vocabulary import split_pieces

# Sentinels outside the token id range: the rank of an unmergeable pair, the end-of-window
# marker, and the placeholder for a token that was merged into its left neighbour.
_NO_MERGE = 2**31 - 1
_END = 2**31 - 2
_ABSORBED = -1

_DECODE_FAN_IN = 32


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Tokenize ``docs``, adding or overwriting the ``token_ids`` and ``n_tokens`` columns.

    Each match of ``SPLIT_PATTERN`` is encoded separately, without special tokens. Null or empty
    text produces no tokens. Rows are encoded independently and without truncation, regardless of
    duplicates or other columns. Empty input returns an empty DataFrame.

    If ``verify`` is set, tasks decode the ids and fail if they do not round-trip to the input text.
    """
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        (tokens_by_id(ranks), build_merge_table(ranks))
    )
    encode_udf = block_udf(
        TreeEncoder.encode_verified if verify else TreeEncoder.encode_block,
        "array<int>",
        setup=lambda: TreeEncoder(*tables_bc.value),
    )
    encoded_df = docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


def decode_tokens(
    encoded_df: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or overwriting the ``decoded`` column.

    A null or empty list decodes to empty bytes. A null or unknown id decodes to U+FFFD.
    """
    decoded_col = decode_token_ids(encoded_df.sparkSession, ranks, quoted_col(ids_col))
    return encoded_df.withColumn("decoded", decoded_col)


def decode_token_ids(
    spark: SparkSession, ranks: dict[bytes, int], ids: Column
) -> Column:
    """Column version of ``decode_tokens``. UDFs in the same ``select`` share one Python worker."""
    tokens_bc = spark.sparkContext.broadcast(tokens_by_id(ranks))
    return block_udf(
        _decode_block, "binary", lambda: tokens_bc.value, block_size=1 << 16
    )(ids)


def pack_token_ids(ids: Column) -> Column:
    """Pack token ids as little-endian uint32, the layout that training jobs memory-map."""

    def pack_block(rows: pa.ListArray) -> pa.Array:
        values, bounds = _flatten_lists(rows)
        return to_binary_array(4 * bounds, values.astype("<u4"))

    return block_udf(pack_block, "binary")(ids)


def tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Return token bytes indexed by id, with null for unused ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def build_merge_table(ranks: dict[bytes, int]) -> pd.Series:
    """Map each mergeable pair of token ids, packed into a 64-bit key, to the merged token id."""
    merges = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return pd.Series(merges, dtype=np.int64)


class TreeEncoder:
    """Encodes string arrays using the tables from ``tokens_by_id`` and ``build_merge_table``."""

    def __init__(self, tokens: pa.Array, merges: pd.Series) -> None:
        self._tokens = tokens
        self._pairs = merges.index
        self._merged = np.append(merges.to_numpy(), _NO_MERGE)
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_ids = pc.index_in(single_bytes, tokens).to_numpy().astype(np.int64)

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        pieces, piece_bounds = split_pieces(texts)
        ids, bounds = _flatten_lists(_map_distinct(self._encode_pieces, pieces))
        return to_list_array(bounds[piece_bounds], ids)

    def encode_verified(self, texts: pa.Array) -> pa.ListArray:
        """Run ``encode_block`` and verify that the ids decode back to the input."""
        ids = self.encode_block(texts)
        if not _decode_block(self._tokens, ids).equals(texts.cast(pa.binary())):
            raise RuntimeError("the token ids do not decode to their text")
        return ids

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Encode each byte string by recursively encoding its halves and joining the results."""
        data, bounds = _flatten_strings(strings)
        if np.diff(bounds).max(initial=0) <= 1:
            return to_list_array(bounds, self._byte_ids[data].astype(np.int32))
        midpoints = (bounds[:-1] + bounds[1:]) // 2
        halves = to_binary_array(
            np.insert(bounds, np.arange(1, len(bounds)), midpoints), data
        )
        return self.join(_map_distinct(self.encode, halves))

    def join(self, encodings: pa.ListArray) -> pa.ListArray:
        """Return the encoding of the concatenated bytes of each pair: (0, 1), (2, 3), etc."""
        ids, bounds = _flatten_lists(encodings)
        starts = bounds[:-1:2]
        splits = bounds[1::2]
        ends = bounds[2::2]
        both_nonempty = (starts < splits) & (splits < ends)
        lows = splits - both_nonempty
        highs = splits + both_nonempty
        id_buffer = ids
        window_starts = np.zeros_like(splits)
        window_sizes = np.zeros_like(splits)
        rows = np.flatnonzero(both_nonempty)
        while len(rows):
            low = lows[rows]
            split = splits[rows]
            high = highs[rows]
            window_tokens = self._tokens.take(ids[expand_ranges(low, high - low)[0]])
            windows = pc.binary_join(
                to_list_array(lengths_to_bounds(high - low), window_tokens), b""
            )
            new_ids, new_bounds = _flatten_lists(_map_distinct(self._merge, windows))
            window_starts[rows], window_sizes[rows] = len(id_buffer) + new_bounds[
                :-1
            ], np.diff(new_bounds)
            id_buffer = np.append(id_buffer, new_ids)

            left_changed = (low > starts[rows]) & (new_ids[new_bounds[:-1]] != ids[low])
            right_changed = (high < ends[rows]) & (
                new_ids[new_bounds[1:] - 1] != ids[high - 1]
            )
            lows[rows] = np.maximum(low - (split - low) * left_changed, starts[rows])
            highs[rows] = np.minimum(high + (high - split) * right_changed, ends[rows])
            rows = rows[left_changed | right_changed]

        segment_starts = np.stack([starts, window_starts, highs], axis=1)
        segment_sizes = np.stack([lows - starts, window_sizes, ends - highs], axis=1)
        indices, _ = expand_ranges(segment_starts.ravel(), segment_sizes.ravel())
        return to_list_array(
            lengths_to_bounds(segment_sizes.sum(axis=1)), id_buffer[indices]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. An in-vocabulary piece is a single token, even if no merge produces it."""
        vocab_ids = pc.index_in(pieces, self._tokens)
        return pc.if_else(
            vocab_ids.is_valid(),
            to_list_array(np.arange(len(pieces) + 1), vocab_ids),
            self.encode(pieces),
        )

    def _merge(self, windows: pa.Array) -> pa.ListArray:
        """Encode each window from its bytes by repeatedly merging the lowest-rank pairs."""
        data, bounds = _flatten_strings(windows)
        result = np.insert(self._byte_ids[data], bounds[1:], _END)
        active = np.arange(len(result))
        while len(active):
            ids = result[active]
            ranks = self._rank(ids, np.roll(ids, -1))
            ends = np.flatnonzero(ids == _END) + 1
            sizes = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - sizes), sizes)
            is_active = min_ranks != _NO_MERGE
            to_merge = self._in_turn(
                np.flatnonzero(is_active & (ranks == min_ranks)), ids, ranks, ends
            )
            result[active[to_merge]], result[active[to_merge + 1]] = (
                ranks[to_merge],
                _ABSORBED,
            )
            is_active[to_merge + 1] = False
            active = active[is_active]
        is_token = (result != _ABSORBED) & (result != _END)
        counts = row_sums(is_token, bounds + np.arange(len(bounds)))
        return to_list_array(
            lengths_to_bounds(counts), result[is_token].astype(np.int32)
        )

    def _in_turn(
        self,
        candidates: np.ndarray,
        ids: np.ndarray,
        ranks: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Select the equal-rank ``candidates`` that sequential left-to-right BPE would merge.

        Take every other pair in an overlapping run, and stop after any merge that creates a pair
        with an even lower rank in the same window.
        """
        run_starts = np.maximum.accumulate(
            candidates * (np.diff(candidates, prepend=-2) > 1)
        )
        candidates = candidates[(candidates - run_starts) % 2 == 0]
        merged_ids = ranks[candidates]
        left_ids = np.where(
            np.diff(candidates, prepend=-3) == 2, merged_ids, ids[candidates - 1]
        )
        new_ranks = np.minimum(
            self._rank(left_ids, merged_ids),
            self._rank(merged_ids, ids[candidates + 2]),
        )
        skip_until = ends[np.searchsorted(ends, candidates, "right")] * (
            new_ranks < merged_ids
        )
        return candidates[
            candidates >= np.maximum.accumulate(np.append(0, skip_until))[:-1]
        ]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]


def _decode_block(tokens: pa.Array, rows: pa.ListArray) -> pa.Array:
    """Decode each row by concatenating its token bytes in a tree reduction."""
    ids, bounds = _flatten_lists(rows)
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
    nodes = tokens.take(masked_ids).fill_null("\N{REPLACEMENT CHARACTER}".encode())
    while (node_counts := np.diff(bounds)).max() > 1:
        parent_counts = -(-node_counts // _DECODE_FAN_IN)
        parent_indices, row_indices = expand_ranges(
            np.zeros_like(parent_counts), parent_counts
        )
        child_bounds = np.append(
            bounds[row_indices] + _DECODE_FAN_IN * parent_indices, len(nodes)
        )
        nodes = pc.binary_join(to_list_array(child_bounds, nodes), b"")
        bounds = lengths_to_bounds(parent_counts)
    return pc.binary_join(to_list_array(bounds, nodes), b"")


def _map_distinct(func: Callable[[pa.Array], pa.Array], strings: pa.Array) -> pa.Array:
    dict_encoded = strings.dictionary_encode()
    return func(dict_encoded.dictionary).take(dict_encoded.indices)


def _flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined, bounds = join_bytes(strings, b"")
    return np.frombuffer(joined, np.uint8), bounds


def _flatten_lists(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
    return rows.flatten().fill_null(-1).to_numpy(), lengths_to_bounds(lengths)
