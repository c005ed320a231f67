"""Tests for silhouette scores, k selection, and cluster agreement metrics."""

import time
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col
from pytest import approx

from spendscape.functions.frames import create_local_df
from spendscape.functions.scores import to_binary_class, binary_scores, confusion_counts
from spendscape.models import Centers
from spendscape.operators import agreement, selection
from spendscape.operators.passes import make_uncached_points
from tests.support import collect_sorted_rows, make_points_df

TWO_PAIRS = [(0, 0), (0, 2), (10, 0), (10, 2)]
CENTERS = Centers(np.array([[0.0, 1.0], [10.0, 1.0], [100.0, 100.0]]))

overlap_matrices = st.integers(1, 5).flatmap(
    lambda k: arrays(np.int64, (k, k), elements=st.integers(0, 3))
)


@pytest.mark.parametrize(
    "points, expected",
    [(TWO_PAIRS, 1 - 4 / 102), (TWO_PAIRS + [(100, 100)], 0.8 * (1 - 4 / 102))],
    ids=["an empty segment is ignored", "a single member scores zero"],
)
def test_silhouette_matches_known_values(spark, points, expected):
    uncached_points = make_uncached_points(make_points_df(spark, points), ["x", "y"])
    assert selection.compute_silhouettes(uncached_points, [CENTERS])[0].mean == approx(
        expected
    )


def test_silhouette_is_null_with_one_non_empty_segment(spark):
    uncached_points = make_uncached_points(
        make_points_df(spark, TWO_PAIRS[:2]), ["x", "y"]
    )
    result = selection.silhouette_table(uncached_points, {"kmeans": CENTERS})
    assert collect_sorted_rows(result) == [("kmeans", 0, 2, None, None, None)]


def test_k_selection_breaks_ties_by_smallest_k():
    assert selection.elbow_k({2: 100, 3: 40, 4: 30, 5: 24, 6: 20}) == 3
    assert selection.elbow_k({2: 0.3, 3: 0.29, 4: 0.1}) == 2
    assert selection.elbow_k({5: 1.0}) == 5
    assert selection.best_silhouette_k({4: 0.5, 2: None, 3: 0.5}) == 3
    assert selection.best_silhouette_k({2: None}) is None


def test_binary_scores_from_rows(spark):
    pairs = [
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 0),
        (2, 0),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, None),
    ]
    df = create_local_df(spark, pairs, "label int, prediction int")
    counts = df.agg(
        *confusion_counts(*(to_binary_class(col(name)) for name in df.columns))
    )
    assert collect_sorted_rows(counts.withColumns(binary_scores())) == [
        (5, 2, 1, 2, 0.7, 0.833, 0.714, 0.769)
    ]


def test_binary_scores_from_overlap_matrices(spark):
    swapped = np.array([[0, 1, 0], [6, 0, 0], [0, 0, 3]])
    cases = {
        ("half up",): (np.array([[0, 15], [399, 1]]), 0),
        ("matched",): (
            agreement.align_overlaps(swapped, agreement.find_best_matching(swapped)),
            0,
        ),
        ("no hits",): (np.array([[0, 1], [1, 0]]), 0),
        ("no positives",): (np.array([[0, 0], [0, 2]]), 1),
        ("swapped",): (swapped, 0),
    }
    assert collect_sorted_rows(
        agreement.binary_scores_table(spark, cases, "name string")
    ) == [
        ("half up", 1, 0, 15, 399, 0.002, 0.063, 0.003, 0.005),
        ("matched", 9, 1, 0, 0, 1.0, 1.0, 1.0, 1.0),
        ("no hits", 0, 0, 1, 1, 0.0, 0.0, 0.0, None),
        ("no positives", 0, 2, 0, 0, 1.0, None, None, None),
        ("swapped", 3, 0, 1, 6, 0.3, 0.75, 0.333, 0.462),
    ]


@given(overlap_matrices)
def test_matching_returns_first_optimal_permutation(overlaps):
    segments = range(len(overlaps))
    best = max(permutations(segments), key=lambda perm: overlaps[perm, segments].sum())
    assert agreement.find_best_matching(overlaps) == best
    assert (
        agreement.align_overlaps(overlaps, best).trace()
        == overlaps[best, segments].sum()
    )


def test_matches_thirty_segments_within_one_second():
    rng = np.random.default_rng(1)
    expected = rng.permutation(30)
    overlaps = rng.integers(0, 10**9, (30, 30))
    overlaps[expected, range(30)] += 10**9
    start_time = time.process_time()
    assert agreement.find_best_matching(overlaps) == tuple(expected)
    assert agreement.find_best_matching(np.ones((30, 30), int)) == tuple(range(30))
    assert time.process_time() - start_time < 1


@given(overlap_matrices)
def test_adjusted_rand_index_matches_pair_counting(overlaps):
    rows = [cell for cell, count in np.ndenumerate(overlaps) for _ in range(count)]
    same_segment = [(p[0] == q[0], p[1] == q[1]) for p, q in combinations(rows, 2)]
    a, b, c, d = map(
        same_segment.count, [(True, True), (True, False), (False, True), (False, False)]
    )
    denominator = (a + b) * (b + d) + (a + c) * (c + d)
    expected = approx(2 * (a * d - b * c) / denominator) if denominator else None
    assert agreement.adjusted_rand(overlaps) == expected


def test_similarity_score_edge_cases():
    renumbered = np.array([[0, 4], [9, 0]]) * 10**12
    single_segment = np.array([[7, 0], [0, 0]])
    metrics = (
        agreement.adjusted_rand,
        agreement.normalized_information,
        agreement.purity,
    )
    assert [metric(renumbered) for metric in metrics] == approx([1, 1, 1])
    assert [metric(single_segment) for metric in metrics] == [None, None, 1]
    assert [metric(single_segment * 0) for metric in metrics] == [None, None, None]
