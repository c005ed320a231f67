"""Dispatch to the clustering solver configured in the job settings."""

from collections.abc import Collection, Iterable

from spendscape.models import Clustering
from spendscape.operators import gaussians, kmeans, mllib
from spendscape.operators.gaussians import MixtureFit
from spendscape.operators.kmeans import KMeansFit
from spendscape.operators.passes import Points
from spendscape.operators.shared_passes import map_with_shared_passes
from spendscape.settings import Settings

METHODS = ("kmeans", "gmm")

Fit = KMeansFit | MixtureFit

_FIT_FUNCTIONS = {
    ("kmeans", "native"): kmeans.fit_kmeans,
    ("kmeans", "mllib"): mllib.fit_kmeans,
    ("gmm", "native"): gaussians.fit_mixtures,
    ("gmm", "mllib"): mllib.fit_mixtures,
}


def fit_each_k(
    points: Points, method: str, k_values: Iterable[int], settings: Settings
) -> list:
    """Fit ``method`` (one of ``METHODS``) once for each value in ``k_values``."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, got {method!r}")
    return _FIT_FUNCTIONS[method, settings.solver](points, k_values, settings.seed)


def fit_clustering(points: Points, method: str, settings: Settings) -> Fit:
    """Fit ``method`` with ``settings.k`` segments."""
    return fit_each_k(points, method, [settings.k], settings)[0]


def fit_side_by_side(
    points: Points, methods: Collection[str], settings: Settings
) -> dict[str, Clustering]:
    """Fit all ``methods`` using shared passes and return the models keyed by method."""
    return map_with_shared_passes(
        points, lambda p, m: fit_clustering(p, m, settings).model, methods
    )
