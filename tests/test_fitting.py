"""Tests for k-means and Gaussian mixture fitting on synthetic data with known results."""

import numpy as np
import pytest
from pytest import approx

from spendscape.errors import NotConvergedError, NotEnoughDataError
from spendscape.functions.frames import create_local_df
from spendscape.models import Centers, Mixture
from spendscape.operators import gaussians, grouped_kmeans, kmeans
from spendscape.operators.gaussians import fit_mixtures, evaluate_mixtures
from spendscape.operators.kmeans import fit_kmeans, refit_centers
from spendscape.operators.passes import Points, cached_points
from spendscape.operators.seeding import build_histogram
from spendscape.operators.shared_passes import fit_subsets
from tests import brute_force as brute
from tests.support import make_points_df

XY = ["x", "y"]
BLOB_CENTERS = [(0, 0), (0, 100), (100, 0)]
BLOBS = [
    (x + i, y + j) for x, y in BLOB_CENTERS for i in (-1, 0, 1) for j in (-1, 0, 1)
]
LOGNORMAL_POINTS = np.random.default_rng(5).lognormal(size=(900, 2))


def fit_points(spark, fit_fn, points, k_values=(3,), partitions=3):
    with cached_points(make_points_df(spark, points, partitions), XY) as cached:
        return fit_fn(cached, k_values)


def test_kmeans_finds_three_blobs(spark):
    (fit,) = fit_points(spark, fit_kmeans, BLOBS)
    assert sorted(map(tuple, fit.model.coordinates.round(9))) == BLOB_CENTERS
    assert (list(fit.sizes), fit.cost) == ([9, 9, 9], approx(36))


def test_mixture_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    correlated_cov = [[2.0, 1.2], [1.2, 1.0]]
    diagonal_cov = [[0.3, 0.0], [0.0, 3.0]]
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], correlated_cov, 14_000),
            rng.multivariate_normal([3, -1], diagonal_cov, 6_000),
        ]
    )
    (fit,) = fit_points(spark, fit_mixtures, points, [2])
    model = fit.model.renumbered(fit.model.means[:, 0].argsort())
    assert model.weights == approx([0.7, 0.3], abs=0.02)
    assert model.means == approx(np.array([[0, 0], [3, -1]]), abs=0.1)
    assert model.covariances == approx(
        np.array([correlated_cov, diagonal_cov]), abs=0.15
    )


@pytest.mark.parametrize("fit", [fit_kmeans, fit_mixtures])
def test_fit_is_independent_of_partitioning_row_order_and_other_k_values(spark, fit):
    (single_fit,) = fit_points(spark, fit, LOGNORMAL_POINTS, [4], partitions=1)
    _, sweep_fit = fit_points(spark, fit, LOGNORMAL_POINTS[::-1], [2, 4], partitions=7)
    assert list(single_fit.sizes) == list(sweep_fit.sizes)
    for name, values in single_fit.model.to_dict().items():
        assert np.array(sweep_fit.model.to_dict()[name]) == approx(np.array(values))


@pytest.mark.parametrize("fit", [fit_kmeans, fit_mixtures])
def test_fit_recovers_segments_despite_outliers(spark, fit):
    (result,) = fit_points(spark, fit, BLOBS + [(1e9, 1e9), (1e9, -1e9)], [5])
    assert sorted(result.sizes) == [1, 1, 9, 9, 9]


def test_histogram_preserves_resolution_and_totals_with_outliers(spark):
    with cached_points(
        make_points_df(spark, [*LOGNORMAL_POINTS, (1e6, 1e6), (1e6, -1e6)]), XY
    ) as points:
        histogram = build_histogram(points)
    assert (
        histogram.counts.sum() == len(LOGNORMAL_POINTS) + 2
        and histogram.counts.max() < 20
    )
    assert histogram.means @ histogram.counts == approx(
        LOGNORMAL_POINTS.sum(axis=0) + [2e6, 0]
    )


def test_outliers_in_same_histogram_bin_keep_their_component(spark):
    (fit,) = fit_points(
        spark,
        fit_mixtures,
        [*LOGNORMAL_POINTS, (1e6, 0), (1.2e6, 0)] + [(1, 1)] * 3000,
        [2],
    )
    assert sorted(fit.sizes) == [2, len(LOGNORMAL_POINTS) + 3000]


@pytest.mark.parametrize("seed", range(4))
def test_mixture_fits_widely_separated_point_masses(spark, seed):
    centers = np.random.default_rng(seed).normal(size=(3, 2)) * 1e9
    (fit,) = fit_points(spark, fit_mixtures, np.repeat(centers, [7, 11, 13], axis=0))
    assert sorted(fit.sizes) == [7, 11, 13]


@pytest.mark.parametrize("fit", [fit_kmeans, fit_mixtures])
def test_fit_handles_collinear_points(spark, fit):
    (result,) = fit_points(
        spark, fit, [(x + i, 2 * (x + i)) for x in (0, 50, 90) for i in range(4)]
    )
    assert list(result.sizes) == [4, 4, 4]


@pytest.mark.parametrize("fit", [fit_kmeans, fit_mixtures])
@pytest.mark.parametrize("points", [[], [(0, 0)] * 9, [(0.1, 0.7), (0.3, 0.2)] * 33])
def test_fit_raises_on_too_few_distinct_points(spark, fit, points):
    with pytest.raises(NotEnoughDataError):
        fit_points(spark, fit, points)


@pytest.mark.parametrize("iterations", [0, 1, 4])
def test_refit_matches_lloyd_and_keeps_empty_cluster_center(spark, iterations):
    initial_centers = np.array([[0.0, 0.0], [1.0, 1.0], [-50.0, -50.0]])
    with cached_points(make_points_df(spark, LOGNORMAL_POINTS), XY) as points:
        fit = refit_centers(points, Centers(initial_centers), iterations)
    expected = brute.lloyd(LOGNORMAL_POINTS, initial_centers, iterations)
    assert fit.model.coordinates == approx(expected)
    assert (fit.sizes[2], fit.cost) == (
        0,
        approx(brute.cost(LOGNORMAL_POINTS, expected)),
    )


def test_empty_component_keeps_mean_and_covariance(spark):
    means = np.array([[1.0, 1.0], [1e4, 1e4]])
    covariances = np.array([np.eye(2)] * 2)
    with cached_points(make_points_df(spark, LOGNORMAL_POINTS), XY) as points:
        (first_step,) = evaluate_mixtures(
            points, [Mixture(np.array([0.5, 0.5]), means, covariances)]
        )
        (second_step,) = evaluate_mixtures(points, [first_step.improved])
    assert list(second_step.improved.weights) == [1, 0]
    assert second_step.improved.means == approx(
        np.array([LOGNORMAL_POINTS.mean(axis=0), means[1]])
    )
    assert (second_step.improved.covariances[1] == np.eye(2)).all()
    assert second_step.log_likelihood > first_step.log_likelihood


@pytest.mark.parametrize("per_cohort", [100, 1])
def test_groups_are_fitted_independently_regardless_of_cohort_size(
    spark, monkeypatch, per_cohort
):
    monkeypatch.setattr(grouped_kmeans, "GROUPS_PER_COHORT", per_cohort)
    groups = np.array(["large"] * 800 + ["small"] * 90 + ["single"] + [None] * 9)
    df = create_local_df(
        spark, zip(groups, *LOGNORMAL_POINTS.T), "shop string, x double, y double"
    )
    initial_centers = np.array([[0.0, 0.0], [3.0, 1.0], [1.0, 3.0]])

    result = grouped_kmeans.refit_per_group(
        df, XY, "shop", Centers(initial_centers), iterations=3
    )

    assert result.columns == [
        "shop",
        "segment",
        "center_1",
        "center_2",
        "members",
        "cost",
    ]
    rows = result.toArrow().to_pandas().sort_values("segment")
    assert len(rows) == 9
    for shop, fit in rows.groupby("shop"):
        points = LOGNORMAL_POINTS[groups == shop]
        centers = brute.lloyd(points, initial_centers, 3)
        assert fit[["center_1", "center_2"]].to_numpy() == approx(centers)
        assert list(fit.members) == list(
            np.bincount(brute.nearest_center(points, centers), minlength=3)
        )
        assert fit.cost.sum() == approx(brute.cost(points, centers))


@pytest.mark.parametrize(
    "module, fit", [(kmeans, fit_kmeans), (gaussians, fit_mixtures)]
)
def test_fit_raises_when_not_converged(spark, monkeypatch, module, fit):
    monkeypatch.setattr(module, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(module, "TOLERANCE", -1)
    with cached_points(
        make_points_df(spark, LOGNORMAL_POINTS), XY
    ) as points, pytest.raises(NotConvergedError):
        fit(points, [3])


def test_subset_fits_share_passes_and_propagate_errors(spark, monkeypatch):
    original_summarise, passes = Points.summarise, []
    monkeypatch.setattr(
        Points, "summarise", lambda *args: passes.append(1) or original_summarise(*args)
    )
    df = make_points_df(spark, LOGNORMAL_POINTS)
    low_subset = (df, lambda b: b[:, b[0] < 1])
    high_subset = (df, lambda b: b[:, b[0] >= 1])

    def fit_and_count_passes(*subsets):
        passes.clear()
        with cached_points(df, XY) as points:
            fits = fit_subsets(
                points, subsets, lambda subset: fit_kmeans(subset, [3])[0]
            )
        return [fit.cost for fit in fits], len(passes)

    (low_costs, low_passes), (high_costs, high_passes) = fit_and_count_passes(
        low_subset
    ), fit_and_count_passes(high_subset)
    assert fit_and_count_passes(low_subset, high_subset) == (
        low_costs + high_costs,
        max(low_passes, high_passes),
    )
    with pytest.raises(NotEnoughDataError):
        fit_and_count_passes(low_subset, (df, lambda b: b[:, :0]))
