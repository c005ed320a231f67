"""K-means (Lloyd, 1982) that fits multiple models in shared passes over the points."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from spendscape.errors import NotConvergedError, NotEnoughDataError
from spendscape.functions import kernels
from spendscape.models import Centers
from spendscape.operators.passes import Points
from spendscape.operators.seeding import build_histogram, init_centers

# A new fit converges once updating the centres would reduce the cost by less than this fraction.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1_000
STARTS_PER_FIT = 8
# A refit from stored centres runs this many iterations, or stops at an exact fixed point.
REFIT_ITERATIONS = 20


@dataclass(frozen=True, eq=False)
class KMeansFit:
    """Cluster centres and their statistics from one pass over all points.

    Attributes:
        model: The centres that were evaluated.
        sizes: Number of points assigned to each centre.
        costs: Sum of squared distances from each centre to its assigned points.
        improved: Each centre updated to its cluster's mean, or unchanged if the cluster is empty.
    """

    model: Centers
    sizes: np.ndarray
    costs: np.ndarray
    improved: Centers

    @classmethod
    def from_sums(cls, model: Centers, sums: np.ndarray) -> "KMeansFit":
        """Build a fit from the output of ``kernels.kmeans_sums``."""
        updated_centers = Centers(compute_centroids(model.coordinates, sums))
        return cls(model, sums[:, 0].astype(np.int64), sums[:, 1], updated_centers)

    @property
    def cost(self) -> float:
        """The total within-cluster sum of squares, independent of segment order."""
        return math.fsum(self.costs)

    @property
    def gain(self) -> float:
        """The cost reduction from updating to ``improved``, before any point is reassigned."""
        shifts = self.improved.coordinates - self.model.coordinates
        return float(self.sizes @ (shifts**2).sum(axis=1))

    def renumbered(self, order: np.ndarray) -> "KMeansFit":
        """Return a copy of the fit in which segment ``i`` is the former segment ``order[i]``."""
        model = self.model.renumbered(order)
        updated_centers = self.improved.renumbered(order)
        return KMeansFit(model, self.sizes[order], self.costs[order], updated_centers)


def compute_centroids(centers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Compute cluster means from ``kernels.kmeans_sums``. Empty clusters keep their centre."""
    sizes = sums[..., :1]
    return np.where(sizes > 0, kernels.safe_divide(sums[..., 2:], sizes), centers)


def evaluate_centers(points: Points, models: Sequence[Centers]) -> list[KMeansFit]:
    """Evaluate all models in one pass, assigning each point to its nearest centre."""
    coordinates = [model.coordinates for model in models]
    sums = points.summarise(
        lambda block: np.concatenate(
            [kernels.kmeans_sums(block, c) for c in coordinates]
        )
    )
    sums_by_model = np.split(sums, np.cumsum([model.k for model in models])[:-1])
    return [
        KMeansFit.from_sums(model, part) for model, part in zip(models, sums_by_model)
    ]


def run_lloyd_iteration(points: Points, fits: Sequence[KMeansFit]) -> list[KMeansFit]:
    """Run one Lloyd iteration for each fit, skipping those already at a fixed point."""
    updates = {i: fit.improved for i, fit in enumerate(fits) if fit.gain > 0}
    return _reevaluate_fits(points, fits, updates)


def refit_centers(
    points: Points, start: Centers, iterations: int = REFIT_ITERATIONS
) -> KMeansFit:
    """Warm-start k-means from ``start``, preserving the segment IDs."""
    fits = evaluate_centers(points, [start])
    for _ in range(iterations):
        fits = run_lloyd_iteration(points, fits)
    return fits[0]


def fit_kmeans(
    points: Points, k_values: Iterable[int], seed: int = 0
) -> list[KMeansFit]:
    """Fit k-means to convergence for each ``k``, with no empty segments.

    A fit depends only on the points, ``k`` and ``seed``: not on row order, partitioning or the
    other values of ``k``.
    """
    histogram = build_histogram(points)
    initial_centers = [
        init_centers(histogram, k, np.random.default_rng(seed), STARTS_PER_FIT)
        for k in k_values
    ]
    return _iterate_until_converged(points, initial_centers)


def fit_from_seeds(points: Points, k: int, seeds: Iterable[int]) -> list[KMeansFit]:
    """Fit to convergence from one random start per seed, to show sensitivity to initialisation."""
    histogram = build_histogram(points)
    centers = [
        init_centers(histogram, k, np.random.default_rng(seed), tries=1)
        for seed in seeds
    ]
    return _iterate_until_converged(points, centers)


def _iterate_until_converged(
    points: Points, initial_centers: Sequence[Centers]
) -> list[KMeansFit]:
    fits = evaluate_centers(points, initial_centers)
    for _ in range(MAX_ITERATIONS):
        updates = {
            i: fit.improved if fit.sizes.all() else _reseed_empty_segment(points, fit)
            for i, fit in enumerate(fits)
            if not fit.sizes.all() or fit.gain > TOLERANCE * fit.cost
        }
        if not updates:
            return fits
        fits = _reevaluate_fits(points, fits, updates)
    raise NotConvergedError(f"k-means did not settle in {MAX_ITERATIONS} iterations")


def _reevaluate_fits(
    points: Points, fits: Sequence[KMeansFit], updates: dict[int, Centers]
) -> list[KMeansFit]:
    if not updates:
        return list(fits)
    updated_fits = dict(zip(updates, evaluate_centers(points, list(updates.values()))))
    return [updated_fits.get(i, fit) for i, fit in enumerate(fits)]


def _reseed_empty_segment(points: Points, fit: KMeansFit) -> Centers:
    """Reseed the first empty segment at the point furthest from its nearest centre."""
    centers = fit.model.coordinates.copy()

    def find_furthest_point(block: np.ndarray) -> tuple:
        if not block.size:
            return (0.0,)
        distances = kernels.squared_distances(block, centers).min(axis=0)
        return distances.max(), *max(map(tuple, block.T[distances == distances.max()]))

    squared_distance, *point = points.summarise(find_furthest_point, max)
    # Floating-point error can leave the mean of identical points slightly different from them.
    if np.sqrt(squared_distance) <= 1e-12 * np.linalg.norm(point):
        raise NotEnoughDataError(
            f"cannot fit {fit.model.k} segments: the {fit.sizes.sum()} usable rows hold only "
            f"{np.count_nonzero(fit.sizes)} different points"
        )
    centers[fit.sizes.argmin()] = point
    return Centers(centers)
