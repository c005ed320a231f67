"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash (Xia et al., 2014) is computed over each text, and chunk boundaries are placed
at its local minima. Boundaries therefore depend only on nearby bytes: a passage is chunked the same
way at any offset, and an insertion affects only neighbouring chunks.

Chunks serve only as seeds for matching. A shared passage is the union of its *windows*, the
shortest substrings that meet the length threshold. Each window's seed depends only on its own
bytes, and overlapping windows with the same seed form a *candidate region*. Seeds are matched by
digest in a single aggregation, regardless of how many documents share them. If the region around a
seed is identical in all of those documents, the whole region is a match. Otherwise, its windows are
matched individually to find the exact match boundaries against every other document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    inline_outer,
    sort_array,
    struct,
    when,
    zip_with,
)

from spendscape.errors import InputError
from spendscape.llm.arrays import (
    SPACE,
    expand_ranges,
    hash_ranges,
    is_continuation,
    join_bytes,
    to_list_array,
    mix64,
    to_struct_array,
)
from spendscape.llm.frames import (
    block_udf,
    quoted_col,
    materialize_result,
    sanitize_text,
    unique_column_name,
)
from spendscape.llm.spans import replace_spans
from spendscape.session import default_options
from spendscape.sources.scratch import materialize

# A byte no longer affects a 16-bit gear hash after 16 shifts.
_GEAR_WINDOW_BYTES = 16
_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)

_BLOCK_SIZE = 1 << 18
_RANGES_PER_STEP = 1 << 12

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_Ranges = tuple[np.ndarray, np.ndarray]


class ChunkingConfig(NamedTuple):
    """Chunk size and minimum duplicate length. Shorter matches are ignored as common phrases.

    Attributes:
        reach: Radius in bytes within which a boundary must have the lowest hash. The average chunk
            is twice this size.
        min_chars: Character count at which a passage qualifies, regardless of word count.
        min_words: Word count at which a passage qualifies, regardless of character count.
    """

    reach: int = 18
    min_chars: int = 120
    min_words: int = 30


def chunk_texts(text_col: str = "text", reach: int = ChunkingConfig().reach) -> Column:
    """Split text into contiguous ``(digest, start, end)`` chunks, with offsets in code points."""
    chunk_udf = block_udf(
        lambda texts: _chunk_block(_TextBlock(texts, ChunkingConfig(reach))),
        "array<struct<digest: bigint, start: int, end: int>>",
        block_size=_BLOCK_SIZE,
    )
    return chunk_udf(sanitize_text(text_col))


def remove_repeated_passages(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate shared passages, keeping each only in the document with the smallest id.

    Adds or overwrites two arrays of ``(start, end)`` code point offsets into the original text:
    ``shared_spans`` for passages that also occur in another document, and ``removed_spans`` for
    those removed from this one. A passage extends from its first shared word to its last. Within a
    word longer than an average chunk (e.g. text without spaces), it may start or end at any
    character.

    Duplicates within a document are kept, and rows with the same id count as one document. Rows
    with a null id or null or empty text are unchanged and have no spans. Text is never truncated,
    other columns are preserved, and empty input returns an empty DataFrame.
    """
    if min(config) < 1:
        raise InputError(f"a value is out of range in {config}")
    key_col, version_col, spans_col = (
        unique_column_name(docs, stem) for stem in ("key", "version", "spans")
    )
    texts = docs.filter(quoted_col(id_col).isNotNull()).select(
        quoted_col(id_col).alias("id"),
        _text_fingerprint(text_col).alias("version"),
        quoted_col(text_col).alias("text"),
    )
    with default_options(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicates = materialize_result(lambda: _find_duplicate_spans(texts, config))
    join_condition = (quoted_col(id_col) == col(key_col)) & (
        _text_fingerprint(text_col) == col(version_col)
    )
    joined_df = docs.join(
        duplicates.toDF(key_col, version_col, spans_col), join_condition, "left"
    )
    annotated_df = joined_df.withColumns(
        {
            "shared_spans": coalesce(col(spans_col)["shared"], array()),
            "removed_spans": coalesce(col(spans_col)["removed"], array()),
        }
    )
    deduped_text = replace_spans(text_col, col("removed_spans"), "")
    return annotated_df.withColumn(text_col, deduped_text).drop(
        key_col, version_col, spans_col
    )


def _text_fingerprint(text_col: str) -> Column:
    """Hash the text to distinguish different texts with the same id."""
    return F.hash(quoted_col(text_col))


def _find_duplicate_spans(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the id, version and spans of each text that contains a shared passage."""
    regions = materialize_result(lambda: _match_seeds(texts, config))
    windows = _match_windows(texts, regions.filter("NOT is_whole"), config)
    matches = regions.filter("is_whole").drop("is_whole").unionByName(windows)
    span = struct("start", "end")
    is_duplicate = col("id") != col("first")
    spans_df = matches.groupBy("id", "version").agg(
        _merge_spans(collect_set(span)).alias("shared"),
        _merge_spans(collect_set(when(is_duplicate, span))).alias("removed"),
    )
    return spans_df.select("id", "version", struct("shared", "removed"))


def _match_seeds(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Find candidate regions whose seed occurs in multiple documents.

    ``first`` is the smallest document id with that seed, and ``is_whole`` is true if all of the
    seed's regions are identical.
    """
    regions_udf = block_udf(
        lambda block: _extract_candidate_regions(_TextBlock(block, config)),
        "array<struct<seed: bigint, digest: bigint, start: int, end: int>>",
        block_size=_BLOCK_SIZE,
    )
    regions = _materialize_ranges(texts, regions_udf(sanitize_text("text")))
    seed_stats = regions.groupBy("seed").agg(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        (F.min("digest") == F.max("digest")).alias("is_whole"),
    )
    shared_seeds = materialize(seed_stats.filter("first < last").drop("last"))
    return regions.join(shared_seeds, "seed").drop("seed", "digest")


def _match_windows(
    texts: DataFrame, regions: DataFrame, config: ChunkingConfig
) -> DataFrame:
    """Find windows in ``regions`` shared across documents, with the smallest id as ``first``."""
    windows_udf = block_udf(
        lambda block, spans: _extract_windows(_TextBlock(block, config), spans),
        "array<struct<digest: bigint, start: int, end: int>>",
        block_size=_BLOCK_SIZE,
    )
    spans = _merge_spans(collect_set(struct("start", "end"))).alias("spans")
    annotated_df = texts.join(
        regions.groupBy("id", "version").agg(spans), ["id", "version"]
    )
    windows = _materialize_ranges(
        annotated_df, windows_udf(sanitize_text("text"), col("spans"))
    )
    digest_stats = windows.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared_digests = materialize(digest_stats.filter("first < last").drop("last"))
    return windows.join(shared_digests, "digest").drop("digest")


def _materialize_ranges(texts: DataFrame, ranges: Column) -> DataFrame:
    """Explode ``ranges`` into one row per range and materialize the result."""
    ranges_df = texts.select("id", "version", ranges.alias("ranges"))
    exploded_df = materialize(ranges_df.select("id", "version", inline_outer("ranges")))
    return exploded_df.filter("digest IS NOT NULL")


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans.

    With starts and ends sorted separately, a gap occurs where the n-th end precedes the next start.
    """
    starts = sort_array(spans["start"])
    ends = array_prepend(sort_array(spans["end"]), -1)

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    gaps = F.filter(
        zip_with(ends, starts, make_span),
        lambda gap: gap["end"].isNull() | (gap["start"] < gap["end"]),
    )
    return zip_with(
        array_compact(gaps["end"]), array_remove(gaps["start"], -1), make_span
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the window each step."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < _GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


class _TextBlock:
    """A batch of texts in one byte array. Ranges are ``(starts, ends)`` arrays in text order."""

    def __init__(self, texts: pa.Array, config: ChunkingConfig) -> None:
        # Padding keeps each text's chunk boundaries independent of adjacent texts in the block.
        padding = b"\x80" * (_GEAR_WINDOW_BYTES + config.reach)
        joined, offsets = join_bytes(texts, padding)
        self.chunking = config
        self.data = np.frombuffer(padding + joined, np.uint8)
        self._begins = offsets[:-1] + len(padding)
        self._stops = offsets[1:]
        self._padding = offsets[:, None] + np.arange(len(padding))
        self._begins_char = ~is_continuation(self.data)
        self._chars_before = (
            np.cumsum(self._begins_char, dtype=np.int32) - self._begins_char
        )

    def chunks(self, costs: np.ndarray) -> _Ranges:
        """Return the byte ranges between chunk boundaries."""
        is_boundary = np.append(False, _local_minima(costs, self.chunking.reach))
        is_boundary[self._begins] = True
        starts = np.flatnonzero(is_boundary & self._begins_char)
        ends = np.append(starts, len(self.data))[1:]
        return starts, np.minimum(ends, self._stops[self._rows(starts)])

    def windows(self) -> _Ranges:
        """Return the shortest qualifying passage for each possible start and each possible end."""
        reach, min_chars, min_words = self.chunking
        in_word = self.data > SPACE
        in_word[self._padding] = False
        word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        word_starts = word_bounds[0::2]
        word_ends = word_bounds[1::2]
        lengths = word_ends - word_starts
        is_long = lengths > 2 * reach
        inner_offsets, _ = expand_ranges(word_starts[is_long] + 1, lengths[is_long] - 1)
        inner_offsets = inner_offsets[self._begins_char[inner_offsets]]
        starts = _sorted_unique(word_starts, inner_offsets, self._begins)
        ends = _sorted_unique(word_ends, inner_offsets, self._stops)

        start_chars = self._chars_before[starts]
        end_chars = self._chars_before[ends]
        start_words = np.searchsorted(word_ends, starts, "right")
        end_words = np.searchsorted(word_starts, ends)
        first_end = np.minimum(
            np.searchsorted(end_chars, start_chars + min_chars),
            np.searchsorted(end_words, start_words + min_words),
        )
        last_start = np.maximum(
            np.searchsorted(start_chars, end_chars - min_chars, "right") - 1,
            np.searchsorted(start_words, end_words - min_words, "right") - 1,
        )
        has_end = first_end < len(ends)
        has_start = last_start >= 0
        packed_ranges = _sorted_unique(
            starts[has_end] << 32 | ends[first_end[has_end]],
            starts[last_start[has_start]] << 32 | ends[has_start],
        )
        starts = packed_ranges >> 32
        ends = packed_ranges & 0xFFFFFFFF
        in_one_text = ends <= self._stops[self._rows(starts)]
        return starts[in_one_text], ends[in_one_text]

    def lie_within(
        self, starts: np.ndarray, ends: np.ndarray, spans: pa.ListArray
    ) -> np.ndarray:
        """Return a mask of ranges contained in one of their text's sorted, disjoint ``spans``."""
        text_offsets = np.repeat(
            self._chars_before[self._begins], spans.value_lengths().to_numpy()
        )
        span_starts, span_ends = (
            text_offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        n_started = np.searchsorted(span_starts, self._chars_before[starts], "right")
        return self._chars_before[ends] <= np.append(0, span_ends)[n_started]

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each range. Ranges overlap heavily, so they are processed in small batches."""
        digests = np.empty(len(starts), np.uint64)
        for offset in range(0, len(starts), _RANGES_PER_STEP):
            batch = slice(offset, offset + _RANGES_PER_STEP)
            low, high = starts[batch].min(), ends[batch].max()
            digests[batch] = hash_ranges(
                self.data[low:high], starts[batch] - low, ends[batch] - low
            )
        return digests.view(np.int64)

    def listed(
        self, starts: np.ndarray, ends: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        """Group ranges by text as structs of ``fields`` plus code point ``start`` and ``end``."""
        rows = self._rows(starts)
        text_offsets = self._chars_before[self._begins[rows]]
        start_chars = self._chars_before[starts] - text_offsets
        end_chars = self._chars_before[ends] - text_offsets
        bounds = np.searchsorted(rows, np.arange(len(self._begins) + 1))
        return to_list_array(
            bounds, to_struct_array(**fields, start=start_chars, end=end_chars)
        )

    def _rows(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._begins, starts, "right") - 1


def _chunk_block(block: _TextBlock) -> pa.ListArray:
    chunks = block.chunks(_cut_costs(block.data))
    return block.listed(*chunks, digest=block.digests(*chunks))


def _extract_candidate_regions(block: _TextBlock) -> pa.ListArray:
    windows = block.windows()
    seeds, regions = _merge_ranges_by_key(
        _compute_seed_digests(block, *windows), *windows
    )
    return block.listed(*regions, seed=seeds, digest=block.digests(*regions))


def _extract_windows(block: _TextBlock, spans: pa.ListArray) -> pa.ListArray:
    starts, ends = block.windows()
    in_spans = block.lie_within(starts, ends, spans)
    windows = starts[in_spans], ends[in_spans]
    digests, merged_ranges = _merge_ranges_by_key(block.digests(*windows), *windows)
    return block.listed(*merged_ranges, digest=digests)


def _compute_seed_digests(
    block: _TextBlock, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each window's first chunk whose boundaries depend only on bytes inside the window.

    If there is no such chunk, fall back to an average-sized chunk ending at the lowest-cost cut
    point, or to the whole window if it is no longer than that. This gives every window a seed that
    is independent of its position.
    """
    reach = block.chunking.reach
    costs = _cut_costs(block.data)
    chunk_starts, chunk_ends = block.chunks(costs)
    chunk_indices = np.searchsorted(chunk_starts, starts + _GEAR_WINDOW_BYTES + reach)
    needs_fallback = (
        np.append(chunk_ends, len(block.data))[chunk_indices] + reach >= ends
    )
    seeds = np.append(block.digests(chunk_starts, chunk_ends), 0)[chunk_indices]

    seed_size = max(2 * reach, _GEAR_WINDOW_BYTES)
    starts = starts[needs_fallback]
    ends = ends[needs_fallback]
    is_long = ends - starts > seed_size
    ranked_cuts = costs.astype(np.int64) << 32 | np.arange(1, len(block.data))
    search_bounds = (
        np.column_stack([starts[is_long] + seed_size, ends[is_long]]).ravel() - 1
    )
    cut_points = np.minimum.reduceat(ranked_cuts, search_bounds)[::2] & 0xFFFFFFFF
    starts[is_long], ends[is_long] = cut_points - seed_size, cut_points
    seeds[needs_fallback] = block.digests(starts, ends)
    return seeds


def _merge_ranges_by_key(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, _Ranges]:
    """Merge overlapping ranges with the same key to limit the row count for repetitive text."""
    key_order = np.argsort(keys, kind="stable")
    keys = keys[key_order]
    starts = starts[key_order]
    ends = ends[key_order]
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = (keys[1:] != keys[:-1]) | (starts[1:] > ends[:-1])
    run_starts = np.flatnonzero(is_run_start)
    order = np.argsort(starts[run_starts])
    return keys[run_starts[order]], (
        starts[run_starts[order]],
        np.maximum.reduceat(ends, run_starts)[order],
    )


def _sorted_unique(*sorted_arrays: np.ndarray) -> np.ndarray:
    """Merge sorted arrays of non-negative integers into one sorted, deduplicated array."""
    merged = np.sort(np.concatenate(sorted_arrays), kind="stable")
    return merged[np.diff(merged, prepend=-1) > 0]


def _cut_costs(data: np.ndarray) -> np.ndarray:
    """Return the cost of a cut after each byte: lowest between words, highest mid-character."""
    inside_word = (data[:-1] > SPACE).view(np.uint8)
    penalty = inside_word | is_continuation(data[1:]).view(np.uint8) * 2
    return penalty.astype(np.uint32) << _GEAR_WINDOW_BYTES | gear_hashes(data[:-1])


def _local_minima(costs: np.ndarray, reach: int) -> np.ndarray:
    """Flag local minima within ``reach``. Ties are included so repetitive text is still split."""
    rolling_min = np.pad(costs, reach, constant_values=np.iinfo(costs.dtype).max)
    window_size = 1
    while window_size < reach:
        step = min(window_size, reach - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size += step
    return (costs <= rolling_min[: len(costs)]) & (costs <= rolling_min[reach + 1 :])
