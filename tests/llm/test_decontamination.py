"""Tests for the FM-index and benchmark overlap detection against a brute-force scan."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendscape.functions.frames import create_local_df
from spendscape.llm import queries
from spendscape.llm.decontamination import (
    SearchConfig,
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from spendscape.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check_passthrough,
    lower_ascii,
    make_text,
    sha256,
    make_texts_df,
    with_passthrough_columns,
)
from tests.support import physical_plan, collect_sorted_rows

sequences = st.lists(st.integers(1, 3) | st.just(70_000), max_size=150)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def make_reference_scanner(items, ngram_size=10):
    """Build a function that returns a text's word count, matched word positions and item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(
            max(len(item_words) - ngram_size, 0) + 1 if item_words else 0
        ):
            ngram_index[tuple(item_words[start : start + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = {len(ngram) for ngram in ngram_index}

    def scan(text):
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(
                    tuple(doc_words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return len(doc_words), sorted(hit_positions), sorted(matched_ids)

    return scan


def assert_matches_reference_scan(rows, scan):
    for row in rows:
        word_ranges = [
            range(span["first_word"], span["end_word"]) for span in row["spans"]
        ]
        hit_positions = [pos for word_range in word_ranges for pos in word_range]
        assert (row["n_words"], hit_positions, row["item_ids"]) == scan(row["text"])
        assert row["n_hit"] == len(hit_positions)
        assert all(
            prev.stop < curr.start for prev, curr in zip(word_ranges, word_ranges[1:])
        )
        doc_words = words(row["text"])
        for span, word_range in zip(row["spans"], word_ranges):
            assert (
                words(row["text"][span["start"] : span["end"]])
                == doc_words[word_range.start : word_range.stop]
            )


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string").coalesce(1)


@settings(deadline=None)
@given(sequences)
def test_suffix_array_matches_naive_sort(symbols):
    text = [*symbols, 0]
    assert list(build_suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(sequences, st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(text, pattern):
    index = FMIndex(np.array(text, int), sample_every=5)
    symbols = np.array([symbol if symbol in text else -1 for symbol in pattern])
    (low,), (high,) = index.search(symbols, np.array([0]), np.array([len(pattern)]))
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "search", [SearchConfig(4), SearchConfig(4, 300, 200)], ids=["whole", "in parts"]
)
def test_dense_overlaps_match_reference_regardless_of_sharding(spark, search):
    rng = random.Random(5)

    def make_random_text(num_words):
        sampled_words = rng.choices(["a", "A", "b", "é", "É"], k=num_words)
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n"]) for word in sampled_words
        )

    items = [(n % 11, make_random_text(rng.randint(3, 9))) for n in range(14)]
    docs = make_texts_df(
        spark, [make_random_text(rng.randint(0, 30)) for _ in range(120)]
    )
    rows = collect_by_id(
        find_contamination(docs, make_benchmark_df(spark, items), search)
    ).values()
    assert len(rows) == 120 and sum(len(row["spans"]) > 1 for row in rows) > 10
    assert_matches_reference_scan(rows, make_reference_scanner(items, 4))


def test_cuts_and_drops_contamination_without_matching_across_documents(spark):
    texts = ["Ça va: What is TWO, plus two? Four.", "what is two", "plus two", None]
    docs = make_texts_df(spark, texts, 1)
    benchmark = make_benchmark_df(spark, [(1, "what is two plus two")])
    clean_rows = list(enumerate(texts))[1:]
    assert collect_sorted_rows(cut_contamination(docs, benchmark)) == [
        (0, "Ça va: ? Four."),
        *clean_rows,
    ]
    decontaminated_df = drop_contaminated(docs, benchmark)
    plan = physical_plan(decontaminated_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert collect_sorted_rows(decontaminated_df) == clean_rows


def test_handles_edge_case_rows_and_benchmark_items(spark, odd_docs, no_docs):
    doc_suffix = " ".join(make_text(2, 40_000, "south").split()[-12:])
    items = [
        (10, doc_suffix),
        (9, "GO on"),
        (9, "GO on"),
        (None, "x"),
        (3, None),
        (4, "?!"),
    ]
    docs = with_passthrough_columns(odd_docs, "spans", "N_Hit")
    for benchmark_items in (items, []):
        rows = collect_and_check_passthrough(
            find_contamination(docs, make_benchmark_df(spark, benchmark_items))
        )
        assert_matches_reference_scan(rows, make_reference_scanner(benchmark_items))
    assert find_contamination(no_docs, make_benchmark_df(spark, items)).collect() == []


def test_benchmark_overlap_query_matches_reference_scan(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    scan = make_reference_scanner([(item["item_id"], item["text"]) for item in items])
    result = collect_by_id(queries.benchmark_overlap(spark, corpus_dir))
    assert result.keys() == corpus.keys() and any(
        row["contaminated"] for row in result.values()
    )
    for doc_id, row in result.items():
        num_words, hits, item_ids = scan(corpus[doc_id]["text"])
        expected = (
            doc_id,
            num_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hits),
        )
        assert tuple(row.values()) == expected
