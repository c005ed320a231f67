"""Cluster separation metrics and criteria for selecting the number of segments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from spendscape.functions import kernels
from spendscape.functions.frames import create_local_df
from spendscape.models import Clustering
from spendscape.operators.gaussians import MixtureFit
from spendscape.operators.kmeans import KMeansFit
from spendscape.operators.passes import Points


@dataclass(frozen=True, eq=False)
class Silhouette:
    """Per-segment silhouette statistics.

    Attributes:
        sizes: The number of points in each segment.
        scores: The sum of the silhouette scores in each segment.
        misfits: The number of points with a negative score in each segment.
    """

    sizes: np.ndarray
    scores: np.ndarray
    misfits: np.ndarray

    @property
    def mean(self) -> float | None:
        """The mean score over all points, or ``None`` if fewer than two segments are non-empty."""
        is_defined = np.count_nonzero(self.sizes) > 1
        return float(self.scores.sum() / self.sizes.sum()) if is_defined else None


def compute_silhouettes(
    points: Points, models: Sequence[Clustering]
) -> list[Silhouette]:
    """Compute exact silhouette scores (Rousseeuw, 1987) using squared Euclidean distance.

    Avoids pairwise distances: one pass computes each segment's mean and variance, and a second
    scores the points against them. A point in a singleton segment scores 0.
    """
    k_values = [model.k for model in models]
    labellers = [model.labeller for model in models]

    def compute_moments(block: np.ndarray) -> tuple:
        return kernels.concatenate_summaries(
            [
                kernels.label_moments(block, label(block), k)
                for label, k in zip(labellers, k_values)
            ]
        )

    moments = kernels.split(
        points.summarise(compute_moments, kernels.pool_moments), k_values
    )

    def score_block(block: np.ndarray) -> np.ndarray:
        pairs = zip(labellers, moments)
        return np.concatenate(
            [kernels.silhouette_sums(block, label(block), m) for label, m in pairs]
        )

    return [
        Silhouette(*stats)
        for stats in kernels.split(tuple(points.summarise(score_block).T), k_values)
    ]


def silhouette_table(points: Points, models: Mapping[str, Clustering]) -> DataFrame:
    """Return silhouette metrics per model and non-empty segment, with the model's overall mean."""
    rows = []
    for name, result in zip(models, compute_silhouettes(points, list(models.values()))):
        for segment in np.flatnonzero(result.sizes):
            size = int(result.sizes[segment])
            metrics = (
                result.scores[segment] / size,
                int(result.misfits[segment]),
                result.mean,
            )
            rows.append(
                (name, segment, size, *([None] * 3 if result.mean is None else metrics))
            )
    schema = (
        "model string, segment int, holders bigint, "
        "mean_silhouette double, misfits bigint, model_silhouette double"
    )
    return create_local_df(points.rows.sparkSession, rows, schema)


def elbow_k(costs: Mapping[int, float]) -> int:
    """Return the ``k`` whose cost is furthest below the line joining the curve's endpoints.

    Ties go to the smallest ``k``.
    """
    k_values = sorted(costs)
    endpoints = k_values[0], k_values[-1]
    return max(
        k_values,
        key=lambda k: np.interp(k, endpoints, [costs[end] for end in endpoints])
        - costs[k],
    )


def best_silhouette_k(silhouettes: Mapping[int, float | None]) -> int | None:
    """Return the ``k`` with the highest silhouette score. Ties go to the smallest ``k``."""
    candidates = sorted(k for k, score in silhouettes.items() if score is not None)
    return max(candidates, key=silhouettes.get, default=None)


def kmeans_curves(points: Points, fits: Sequence[KMeansFit]) -> DataFrame:
    """Return the cost and silhouette per ``k``, flagging the ``k`` each criterion selects."""
    results = compute_silhouettes(points, [fit.model for fit in fits])
    silhouettes = {fit.model.k: result.mean for fit, result in zip(fits, results)}
    k_by_silhouette = best_silhouette_k(silhouettes)
    k_by_elbow = elbow_k({fit.model.k: fit.cost for fit in fits})
    rows = []
    for fit in fits:
        k = fit.model.k
        centers = fit.model.coordinates.tolist()
        n_nonempty = np.count_nonzero(fit.sizes)
        rows.append(
            (
                k,
                centers,
                n_nonempty,
                fit.cost,
                silhouettes[k],
                k == k_by_silhouette,
                k == k_by_elbow,
            )
        )
    schema = (
        "k int, centers array<array<double>>, segments_used int, cost double, silhouette double, "
        "by_silhouette boolean, by_elbow boolean"
    )
    return create_local_df(points.rows.sparkSession, rows, schema)


def mixture_curves(spark: SparkSession, fits: Sequence[MixtureFit]) -> DataFrame:
    """Return the log-likelihood and BIC per ``k``; ``chosen`` flags the lowest BIC."""
    best_fit = min(fits, key=lambda fit: (fit.bic, fit.model.k))
    rows = [
        (
            fit.model.k,
            int(fit.sizes.sum()),
            fit.model.components.tolist(),
            fit.log_likelihood,
            fit.bic,
            fit is best_fit,
        )
        for fit in fits
    ]
    schema = (
        "k int, rows_used bigint, components array<array<double>>, "
        "log_likelihood double, bic double, chosen boolean"
    )
    return create_local_df(spark, rows, schema)
