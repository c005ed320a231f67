"""Detect and remove benchmark contamination in training text using one FM-index per shard.

Each task indexes a few megabytes of documents at a time, runs a backward search for all benchmark
phrases, locates the matches and merges them into spans. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from spendscape.errors import InputError
from spendscape.llm.arrays import (
    LOWERCASE_PUNCTUATION_TO_SPACE,
    Words,
    count_code_points,
    expand_ranges,
    to_list_array,
    bounds_to_row_indices,
    row_sums,
    split_words,
    to_struct_array,
)
from spendscape.llm.fm_index import FMIndex
from spendscape.llm.frames import (
    block_udf,
    sanitize_text,
    unique_column_name,
    expand_struct,
)
from spendscape.llm.spans import replace_spans
from spendscape.sources.scratch import materialize

_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)

# Index symbols: 0 terminates the shard, 1 terminates each document, and word ids start at 2.
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2


class SearchConfig(NamedTuple):
    """Match length and per-task size limits for the contamination search.

    Attributes:
        window_words: Consecutive words per phrase (the n-gram size). A shorter benchmark item is
            treated as a single phrase.
        shard_bytes: Bytes of training text per index. A larger document gets its own shard.
        benchmark_bytes: Bytes of benchmark text per broadcast. A larger benchmark is split into
            partitions of roughly this size, each requiring a pass over the corpus.
    """

    window_words: int = 10
    shard_bytes: int = 2 << 20
    benchmark_bytes: int = 16 << 20


class _Phrases(NamedTuple):
    """Benchmark phrases. Each is ``words[start:start + length]``, from item ``item_ids[owner]``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    item_ids: list[str]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Annotate ``docs`` with benchmark matches.

    Adds or overwrites the ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` columns.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and any non-ASCII characters, with A-Z lowercased. A word is a hit if it is part of a
    phrase match. ``spans`` holds the runs of hits as end-exclusive code point and word offsets.
    ``item_ids`` lists the matched items as sorted strings.

    Null or empty text in either input has no words. Items with the same id count as one item, and
    a null id is treated as the empty string. Documents are searched independently and without
    truncation, regardless of duplicates or other columns. An empty benchmark produces no matches,
    and empty ``docs`` returns an empty DataFrame.
    """
    overlap_col = unique_column_name(docs, "overlap")
    annotated_df = _search_benchmark(docs, benchmark, config, text_col, overlap_col)
    return expand_struct(annotated_df, col(overlap_col)).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    overlap_col = unique_column_name(docs, "overlap")
    annotated_df = _search_benchmark(docs, benchmark, config, text_col, overlap_col)
    return annotated_df.filter(col(overlap_col)["n_hit"] == 0).drop(overlap_col)


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from the text, keeping all rows."""
    overlap_col = unique_column_name(docs, "overlap")
    annotated_df = _search_benchmark(docs, benchmark, config, text_col, overlap_col)
    cleaned_text = replace_spans(text_col, col(overlap_col)["spans"], "")
    return annotated_df.withColumn(text_col, cleaned_text).drop(overlap_col)


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig,
    text_col: str,
    overlap_col: str,
) -> DataFrame:
    """Add the struct column ``overlap_col``, accumulating matches across benchmark partitions."""
    if min(config) < 1:
        raise InputError(f"a value is out of range in {config}")
    prev_matches = array().cast(_SPANS_TYPE), array().cast("array<string>")
    for partition_id, items in enumerate(
        _partition_benchmark(benchmark, config.benchmark_bytes)
    ):
        if partition_id:
            docs = materialize(docs)
            prev_matches = col(overlap_col)["spans"], col(overlap_col)["item_ids"]
        docs = docs.withColumn(
            overlap_col,
            _build_overlap_column(
                docs, items, config, sanitize_text(text_col), *prev_matches
            ),
        )
    return docs


def _partition_benchmark(
    benchmark: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        sanitize_text("item_id").alias("id"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    total_bytes = (
        items.selectExpr("sum(octet_length(id) + octet_length(text) + 8)").first()[0]
        or 0
    )
    n_partitions = max(1, math.ceil(total_bytes / partition_bytes))
    for partition_id in range(n_partitions):
        yield items.filter(
            pmod(xxhash64("id", "text"), lit(n_partitions)) == partition_id
        ).toArrow()


def _build_overlap_column(
    docs: DataFrame, items: pa.Table, config: SearchConfig, *udf_args: Column
) -> Column:
    phrases = _extract_phrases(items, config.window_words)
    phrases_bc = docs.sparkSession.sparkContext.broadcast(tuple(phrases))
    search_udf = block_udf(
        _search_shard,
        _RESULT_SCHEMA,
        lambda: _Phrases(*phrases_bc.value),
        block_size=config.shard_bytes,
    )
    return search_udf(*udf_args)


def _extract_phrases(items: pa.Table, window_words: int) -> _Phrases:
    words = split_words(items["text"].combine_chunks(), LOWERCASE_PUNCTUATION_TO_SPACE)
    dict_encoded = words.dictionary()
    word_counts = np.diff(words.bounds)
    lengths = np.minimum(word_counts, window_words)
    starts, item_indices = expand_ranges(
        words.bounds[:-1], (word_counts - lengths + 1) * (word_counts > 0)
    )
    int32_arrays = (
        values.astype(np.int32)
        for values in (starts, lengths[item_indices], item_indices)
    )
    item_ids = items["id"].to_pylist()
    return _Phrases(
        dict_encoded.dictionary,
        dict_encoded.indices.to_numpy(),
        *int32_arrays,
        item_ids,
    )


def _search_shard(
    phrases: _Phrases,
    texts: pa.Array,
    prev_spans: pa.ListArray,
    prev_item_ids: pa.ListArray,
) -> pa.StructArray:
    words = split_words(texts, LOWERCASE_PUNCTUATION_TO_SPACE)
    starts, ends, doc_item_pairs = _find_occurrences(phrases, words)

    item_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
    for doc_idx, item_idx in doc_item_pairs:
        item_ids[doc_idx].add(phrases.item_ids[item_idx])
    flat_spans = prev_spans.flatten()
    doc_offsets = np.repeat(words.bounds[:-1], pc.list_value_length(prev_spans))
    starts = np.append(starts, flat_spans.field("first_word").to_numpy() + doc_offsets)
    ends = np.append(ends, flat_spans.field("end_word").to_numpy() + doc_offsets)

    size = len(words.starts) + 1
    is_hit = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_hit=row_sums(is_hit, words.bounds),
        item_ids=pa.array([sorted(ids) for ids in item_ids], pa.list_(pa.string())),
        spans=_runs(is_hit, words),
    )


def _find_occurrences(
    phrases: _Phrases, words: Words
) -> tuple[np.ndarray, np.ndarray, Iterator]:
    """Return each match's start and end word offsets, and the matching (document, item) pairs."""
    dict_encoded = words.dictionary()
    symbols = dict_encoded.indices.to_numpy() + _FIRST_WORD
    index = FMIndex(np.insert(symbols, words.bounds[1:], _END_OF_DOCUMENT))
    vocab_to_symbol = pc.add(
        pc.index_in(phrases.vocabulary, dict_encoded.dictionary), _FIRST_WORD
    )
    query_symbols = vocab_to_symbol.fill_null(-1).to_numpy()[phrases.words]
    low, high = index.search(query_symbols, phrases.starts, phrases.lengths)

    # Identical phrases have the same suffix array range, so deduplicate before locating.
    matched_phrases = np.flatnonzero(low < high)
    ranges = np.stack([low, high, phrases.lengths])[:, matched_phrases]
    (low, high, lengths), phrase_to_range = np.unique(
        ranges, axis=1, return_inverse=True
    )
    rows, range_indices = expand_ranges(low, high - low)
    positions = index.locate(rows)
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
    starts = positions - doc_indices

    items_by_range: list[set[int]] = [set() for _ in low]
    for range_idx, item_idx in zip(
        phrase_to_range.ravel().tolist(), phrases.owners[matched_phrases].tolist()
    ):
        items_by_range[range_idx].add(item_idx)
    doc_range_pairs = set(zip(doc_indices.tolist(), range_indices.tolist()))
    doc_item_pairs = (
        (doc_idx, item_idx)
        for doc_idx, range_idx in doc_range_pairs
        for item_idx in items_by_range[range_idx]
    )
    return starts, starts + lengths[range_indices], doc_item_pairs


def _runs(is_hit: np.ndarray, words: Words) -> pa.ListArray:
    """Merge consecutive matched words into spans for each document."""
    hits = np.flatnonzero(is_hit)
    doc_indices = bounds_to_row_indices(words.bounds)[hits]
    is_run_start = np.diff(hits + doc_indices, prepend=-2) > 1
    first_words = hits[is_run_start]
    last_words = hits[np.roll(is_run_start, -1)]
    doc_indices = doc_indices[is_run_start]
    byte_offsets = np.stack([words.starts[first_words], words.ends[last_words]])
    starts, ends = count_code_points(
        words.data, words.offsets[doc_indices], byte_offsets
    )
    doc_offsets = words.bounds[doc_indices]
    spans = to_struct_array(
        start=starts,
        end=ends,
        first_word=first_words - doc_offsets,
        end_word=last_words + 1 - doc_offsets,
    )
    return to_list_array(np.searchsorted(first_words, words.bounds), spans)
