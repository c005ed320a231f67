"""Tests for sketches, connected components and near-duplicate detection against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from spendscape.errors import InputError
from spendscape.functions.frames import create_local_df
from spendscape.llm import frames, near_duplicates, queries
from spendscape.llm.arrays import lengths_to_bounds, mix64
from spendscape.llm.components import connected_components
from spendscape.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from spendscape.llm.sketches import (
    compute_band_keys,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from tests.llm.corpus import (
    collect_by_id,
    lower_ascii,
    edge_case_rows,
    make_text,
    make_texts_df,
    with_passthrough_columns,
    make_words,
)
from tests.support import collect_sorted_rows


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1) if words}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force(texts, n, percent):
    """Compute ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` by comparing all pairs."""
    sets = {doc_id: set(map(hash, shingles(text, n))) for doc_id, text in texts.items()}

    def is_similar(a, b):
        close_in_size = 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) > 0
        return close_in_size and 100 * len(a & b) >= percent * (
            len(a) + len(b) - len(a & b)
        )

    edges = [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    roots = reference_connected_components(sets, edges)
    return {i: (i, len(sets[i]), roots[i], i == roots[i]) for i in sets}


def overlapping_pairs(n_pairs, n_shared, n_unique):
    """Return hashes and bounds for pairs of overlapping sets.

    Each set has ``n_shared`` members in common with its pair and ``n_unique`` other members.
    """
    members = mix64(np.arange(n_pairs * (n_shared + 2 * n_unique))).reshape(n_pairs, -1)
    sets = np.hstack([members[:, : n_shared + n_unique], members[:, n_unique:]])
    return sets.ravel(), lengths_to_bounds([n_shared + n_unique] * 2 * n_pairs)


def test_shingle_set_sizes_match_reference():
    texts = [row[1] or "" for row in edge_case_rows()] + [
        "a b",
        "A  b\tc a b c",
        "é É é É é",
    ]
    _, bounds = compute_shingle_sets(pa.array(texts), 3)
    assert list(np.diff(bounds)) == [len(shingles(text, 3)) for text in texts]


@pytest.mark.parametrize("shared, own", [(1, 1), (8, 1), (100, 50), (1_600, 200)])
def test_sketches_are_fully_populated_and_estimate_jaccard_similarity(shared, own):
    sketches = compute_similarity_sketches(*overlapping_pairs(300, shared, own), 128)
    assert (sketches >> 48 < 2 * 128).all()
    agreement = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    jaccard = shared / (shared + 2 * own)
    assert agreement.mean() == approx(jaccard, abs=0.01)
    assert agreement.std() <= 1.15 * np.sqrt(jaccard * (1 - jaccard) / 128)


def test_sketch_is_independent_of_other_sets_in_batch():
    hashes = mix64(np.arange(501))
    batch_sketches = compute_similarity_sketches(
        hashes, lengths_to_bounds([500, 0, 1]), 64
    )
    assert (
        batch_sketches[0]
        == compute_similarity_sketches(hashes[:500], lengths_to_bounds([500]), 64)
    ).all()


def test_pairs_at_threshold_share_an_lsh_band():
    bands = SimilarityConfig().bands
    rows = SimilarityConfig().band_rows
    keys = compute_band_keys(
        compute_similarity_sketches(*overlapping_pairs(1_000, 80, 10), bands * rows),
        bands,
    )
    assert (keys[0::2] == keys[1::2]).any(axis=1).all()


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (7, 7),
        (-1, 500),
    ]
    rng.shuffle(edges)
    edges_df = create_local_df(spark, edges + edges[:5], "a bigint, b bigint").coalesce(
        3
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        sorted(collect_sorted_rows(connected_components(edges_df, links_per_task=30)))
        == expected
    )


def test_large_buckets_match_brute_force_with_few_verified_pairs(spark, monkeypatch):
    rng = random.Random(4)
    base_words = make_words(10, 120)
    passage = make_text(11, 60)
    texts = [f"{passage} {make_text(100 + n, rng.randint(1, 40))}" for n in range(150)]
    for n in range(450):
        words = list(base_words)
        for position in rng.sample(range(120), rng.randint(1, 6)):
            words[position] = rng.choice(["one", "two", f"own{n}"])
        texts.append(" ".join(words))
    texts += [texts[200].upper()] * 200
    rng.shuffle(texts)

    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    result = find_near_duplicates(make_texts_df(spark, texts), SimilarityConfig(3, 85))
    assert sorted(collect_sorted_rows(result)) == sorted(
        brute_force(dict(enumerate(texts)), 3, 85).values()
    )
    assert len(pair_counts) > 1 and sum(pair_counts) < 600 * 599 / 2 / 8


def test_handles_edge_case_rows_and_similarity_at_threshold(spark, odd_docs):
    words = [f"w{n}" for n in range(14)]
    extra_texts = {
        60: " ".join(words),
        61: " ".join(words[:12]),
        62: " ".join(words[3:]),
    }
    extra_df = create_local_df(spark, extra_texts.items(), "doc_id bigint, text string")
    docs = with_passthrough_columns(
        odd_docs.unionByName(extra_df, allowMissingColumns=True), "kept"
    )
    expected = brute_force(
        {**{r[0]: r[1] for r in edge_case_rows() if r[0] is not None}, **extra_texts},
        5,
        80,
    )
    assert [expected[doc_id][2] for doc_id in (1, 7, 61, 62)] == [1, 6, 60, 62]
    rows = [
        *expected.values(),
        expected[50],
        (None, 56, None, True),
        (None, 0, None, True),
    ]
    assert collect_sorted_rows(find_near_duplicates(docs)) == sorted(rows, key=repr)


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [
        (1, "a b"),
        (3, "a b"),
        (3, "c d"),
        (2, "c d"),
        (4, "x"),
        (4, "y"),
        (None, "x"),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(1)
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (1, "a b"),
        (4, "y"),
        (None, "x"),
    ]


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize(
    "wrong", [{"percent": 100}, {"percent": 20}, {"shingle_words": 0}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(InputError):
        SimilarityConfig(**wrong)


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    result = collect_by_id(queries.near_duplicate_groups(spark, corpus_dir))
    expected = brute_force(
        {doc_id: row["text"] for doc_id, row in corpus.items()}, 3, 85
    )
    assert {doc_id: tuple(row.values()) for doc_id, row in result.items()} == expected
