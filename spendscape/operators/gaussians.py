"""Gaussian mixture fitting by expectation-maximisation (Dempster, Laird and Rubin, 1977).

Any number of mixtures can be updated in a single pass over the points.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from spendscape.errors import NotConvergedError, NotEnoughDataError
from spendscape.functions import kernels
from spendscape.models import Mixture
from spendscape.operators.kmeans import fit_kmeans
from spendscape.operators.passes import Points
from spendscape.operators.seeding import build_histogram, init_mixture

# A fit has converged once an iteration improves the mean log-likelihood by less than this. Using
# the mean rather than the total keeps the iteration count from growing with the dataset size.
TOLERANCE = 5e-5
MAX_ITERATIONS = 2_000
# Reinitialize if an EM step on the full data cuts the minimum weight below this fraction of its value.
_MIN_WEIGHT_KEPT = 0.25


@dataclass(frozen=True, eq=False)
class MixtureFit:
    """A mixture and its evaluation results from one pass over all points.

    Attributes:
        model: The mixture that was evaluated.
        sizes: The number of points for which each component is the most likely.
        log_likelihood: The mean natural log of the mixture's density over the points.
        improved: The mixture after one more EM iteration.
    """

    model: Mixture
    sizes: np.ndarray
    log_likelihood: float
    improved: Mixture

    @property
    def bic(self) -> float:
        """The Bayesian information criterion (Schwarz, 1978); lower is better."""
        num_rows = self.sizes.sum()
        num_params = self.model.components.size - 1
        return float(num_params * np.log(num_rows) - 2 * num_rows * self.log_likelihood)

    def renumbered(self, order: np.ndarray) -> "MixtureFit":
        """Return a copy in which segment ``i`` is the original segment ``order[i]``."""
        model = self.model.renumbered(order)
        improved = self.improved.renumbered(order)
        return MixtureFit(model, self.sizes[order], self.log_likelihood, improved)


def evaluate_mixtures(points: Points, models: Sequence[Mixture]) -> list[MixtureFit]:
    """Score all points under every mixture and re-estimate each mixture in one pass."""
    density_terms = [model.density_terms for model in models]
    totals = points.summarise(
        lambda block: kernels.concatenate_summaries(
            [kernels.mixture_moments(block, t) for t in density_terms]
        ),
        kernels.pool_moments,
    )
    fits = []
    for model, model_stats in zip(
        models, kernels.split(totals, [model.k for model in models])
    ):
        mass, mean, scatter, log_densities, sizes = model_stats
        if not sizes.any():
            raise NotEnoughDataError("there are no usable rows to fit a mixture to")
        log_likelihood = float(log_densities.sum() / sizes.sum())
        fits.append(
            MixtureFit(
                model, sizes, log_likelihood, model.reestimated(mass, mean, scatter)
            )
        )
    return fits


def fit_mixtures(
    points: Points, k_values: Iterable[int], seed: int = 0
) -> list[MixtureFit]:
    """Fit a full-covariance mixture to convergence for each ``k``, independent of data layout."""
    histogram = build_histogram(points)
    initial_models = [
        (
            init_mixture(histogram, k, np.random.default_rng(seed))
            if len(histogram.counts) >= k
            else _start_from_kmeans(points, k, seed)
        )
        for k in k_values
    ]
    fits = evaluate_mixtures(points, initial_models)
    for i, fit in enumerate(fits):
        if fit.improved.weights.min() < _MIN_WEIGHT_KEPT * fit.model.weights.min():
            (fits[i],) = evaluate_mixtures(
                points, [_start_from_kmeans(points, fit.model.k, seed)]
            )
    unconverged = list(range(len(fits)))
    for _ in range(MAX_ITERATIONS):
        prev_log_likelihoods = [fit.log_likelihood for fit in fits]
        for i, fit in zip(
            unconverged,
            evaluate_mixtures(points, [fits[i].improved for i in unconverged]),
        ):
            fits[i] = fit
        unconverged = [
            i
            for i in unconverged
            if fits[i].log_likelihood - prev_log_likelihoods[i] >= TOLERANCE
        ]
        if not unconverged:
            return fits
    raise NotConvergedError(
        f"the mixture did not settle in {MAX_ITERATIONS} iterations"
    )


def _start_from_kmeans(points: Points, k: int, seed: int) -> Mixture:
    """Initialize a mixture from k-means, a slower fallback for when the histogram is too coarse."""
    labeller = fit_kmeans(points, [k], seed)[0].model.labeller
    segment_moments = points.summarise(
        lambda block: kernels.label_moments(block, labeller(block), k),
        kernels.pool_moments,
    )
    return Mixture.from_moments(*segment_moments)
