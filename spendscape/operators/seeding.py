"""Initialisation of k-means and Gaussian mixtures from a bounded histogram of the points.

With random initialisation, either model needs tens to hundreds of passes over the table. Starting
from the best fit to a fine-grained histogram cuts that to a few. Unlike a sample, the histogram
counts every point, so it captures both rare outliers and heavily duplicated rows, and it does not
depend on how the table is partitioned.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from spendscape.errors import NotEnoughDataError
from spendscape.functions import kernels
from spendscape.models import Centers, Mixture
from spendscape.models.moments import principal_axes
from spendscape.operators.passes import Points

# Bins are narrowest near the mean and widen towards the tails. The outermost are open-ended, so
# a grid never has more than 193 x 193 cells; typically a few thousand are non-empty.
_BINS_PER_STDDEV = 24
_BINS_PER_SIDE = 96
_BINNED_DIRECTIONS = 2
# Points within about four standard deviations of the mean are rebinned if their own standard
# deviation spans too few bins.
_CENTRAL_BINS_PER_SIDE = 50
_ZOOM_THRESHOLD_BINS_PER_STDDEV = 10
_MAX_ZOOMS = 2

_MAX_ITERATIONS = 300
_MIXTURE_TOLERANCE = 2e-5
_MIXTURE_ATTEMPTS = 8


@dataclass(frozen=True, eq=False)
class Histogram:
    """The non-empty cells of a grid over the points.

    Attributes:
        counts: The number of points in each cell.
        means: The mean point of each cell, one column per cell.
        blur: The pooled within-cell covariance.
    """

    counts: np.ndarray
    means: np.ndarray
    blur: np.ndarray


def build_histogram(points: Points) -> Histogram:
    """Bin the points along their leading principal axes, in two passes.

    Outliers can stretch the grid until all other points fall into a few cells. In that case, the
    central points are rebinned on a finer grid.
    """
    return _bin_points(points, lambda block: block, _MAX_ZOOMS)


def init_centers(
    histogram: Histogram, k: int, rng: np.random.Generator, tries: int
) -> Centers:
    """Run k-means on the histogram ``tries`` times and return the lowest-cost centres.

    With fewer than ``k`` non-empty cells, some centres coincide.
    """
    fits = [
        _run_weighted_kmeans(histogram, _kmeans_plus_plus(histogram, k, rng))
        for _ in range(tries)
    ]
    return Centers(min(fits, key=lambda fit: fit[1])[0])


def init_mixture(histogram: Histogram, k: int, rng: np.random.Generator) -> Mixture:
    """Fit an initial Gaussian mixture to a histogram with at least ``k`` cells.

    A component that collapses onto a few outliers has a high likelihood but is degenerate, so
    such a fit is retried with a new initialisation.
    """
    min_component_size = 2 * (len(histogram.means) + 1)
    candidates = []
    for _ in range(_MIXTURE_ATTEMPTS):
        candidates.append(
            _run_weighted_em(histogram, init_centers(histogram, k, rng, tries=2))
        )
        if candidates[-1].weights.min() * histogram.counts.sum() >= min_component_size:
            break
    return max(candidates, key=lambda mixture: mixture.weights.min())


def _bin_points(
    points: Points, select: Callable[[np.ndarray], np.ndarray], max_zooms: int
) -> Histogram:
    """Build a histogram of the points that ``select`` returns from each block."""
    count, mean, scatter = points.summarise(
        lambda block: kernels.moments(select(block)), kernels.pool_moments
    )
    if count == 0:
        raise NotEnoughDataError("there are no usable rows to fit a model to")
    assign_bins = _make_binner(mean, scatter / count)

    def is_central(block: np.ndarray) -> np.ndarray:
        return (np.abs(assign_bins(block)) <= _CENTRAL_BINS_PER_SIDE).all(axis=0)

    def select_central(block: np.ndarray) -> np.ndarray:
        selected = select(block)
        return selected[:, is_central(selected)]

    def aggregate_cells(block: np.ndarray) -> tuple:
        selected = select(block)
        bins = assign_bins(selected) + _BINS_PER_SIDE
        cell_ids = np.ravel_multi_index(
            bins, [2 * _BINS_PER_SIDE + 1] * len(bins), mode="clip"
        )
        return kernels.cell_sums(
            cell_ids, np.vstack([np.ones(len(cell_ids)), selected])
        )

    _, sums = points.summarise(aggregate_cells, kernels.pool_cells)
    counts, means = sums[0], sums[1:] / sums[0]
    central_mask = is_central(means)
    bins_per_stddev = np.sqrt(
        np.diag(_scatter_matrix(assign_bins(means), counts * central_mask)) / count
    )
    if (
        max_zooms
        and not central_mask.all()
        and bins_per_stddev.min() < _ZOOM_THRESHOLD_BINS_PER_STDDEV
    ):
        refined = _bin_points(points, select_central, max_zooms - 1)
        counts = np.hstack([refined.counts, counts[~central_mask]])
        return Histogram(
            counts, np.hstack([refined.means, means[:, ~central_mask]]), refined.blur
        )
    # With an extreme outlier this difference is mostly rounding error, so clip variances at zero.
    variances, axes = principal_axes((scatter - _scatter_matrix(means, counts)) / count)
    return Histogram(counts, means, (axes.T * np.maximum(variances, 0)) @ axes)


def _make_binner(
    mean: np.ndarray, covariance: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps points to a bin index per axis, with bin 0 at the mean."""
    variances, axes = principal_axes(covariance)
    # An axis whose variance is numerically negligible relative to the first gets a single bin.
    variances = np.where(variances > 1e-14 * variances[0], variances, 0.0)
    stddevs = np.sqrt(variances[:_BINNED_DIRECTIONS, None])
    whitener = kernels.safe_divide(axes[:_BINNED_DIRECTIONS], stddevs)

    def assign_bins(block: np.ndarray) -> np.ndarray:
        z_scores = whitener @ (block - mean[:, None])
        return np.rint(_BINS_PER_STDDEV * np.arcsinh(z_scores)).astype(int)

    return assign_bins


def _scatter_matrix(means: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return kernels.weighted_moments(means, counts[None])[2][0]


def _kmeans_plus_plus(
    histogram: Histogram, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centres from the cells with k-means++ (Arthur and Vassilvitskii, 2007)."""
    cell_means = histogram.means.T
    indices, weights = [], histogram.counts
    for _ in range(k):
        indices.append(
            rng.choice(len(weights), p=weights / weights.sum())
            if weights.any()
            else indices[0]
        )
        distances = kernels.squared_distances(histogram.means, cell_means[indices])
        weights = histogram.counts * distances.min(axis=0)
    return cell_means[indices]


def _run_weighted_kmeans(
    histogram: Histogram, centers: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm on the count-weighted cells and return the centres and their cost."""
    cell_totals = [histogram.counts, *(histogram.counts * histogram.means)]
    for _ in range(_MAX_ITERATIONS):
        labels, distances = kernels.lowest(
            kernels.squared_distances(histogram.means, centers)
        )
        sums = kernels.label_sums(cell_totals, labels, len(centers))
        new_centers = np.where(
            sums[:, 1:2] > 0, kernels.safe_divide(sums[:, 2:], sums[:, 1:2]), centers
        )
        if np.array_equal(new_centers, centers):
            break
        centers = new_centers
    return centers, float(histogram.counts @ distances)


def _run_weighted_em(histogram: Histogram, centers: Centers) -> Mixture:
    """Run expectation-maximisation on the cells, starting from their assignment to ``centers``."""
    responsibilities = np.eye(centers.k)[:, centers.labeller(histogram.means)]
    prev_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        mass, mean, scatter = kernels.weighted_moments(
            histogram.means, responsibilities * histogram.counts
        )
        mixture = Mixture.from_moments(
            mass, mean, scatter + mass[:, None, None] * histogram.blur
        )
        log_scales, means, whiteners = mixture.density_terms
        # Correct for within-cell variance, which lowers the likelihood of narrow components most.
        penalty = 0.5 * np.einsum("kij,jl,kil->k", whiteners, histogram.blur, whiteners)
        log_joints = kernels.log_joint_densities(
            histogram.means, log_scales - penalty, means, whiteners
        )
        responsibilities, log_density = kernels.posteriors(log_joints)
        log_likelihood = histogram.counts @ log_density / mass.sum()
        if log_likelihood - prev_log_likelihood < _MIXTURE_TOLERANCE:
            break
        prev_log_likelihood = log_likelihood
    return mixture
