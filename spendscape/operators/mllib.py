"""Fit models with Spark MLlib's built-in estimators, for comparison with MLlib-based results.

The estimators use their default initialisation, iteration limits and tolerances. Their results
depend on how the rows are partitioned, and each ``k`` needs separate passes over the data.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from spendscape.errors import NotEnoughDataError
from spendscape.models import Centers, Mixture
from spendscape.operators.gaussians import MixtureFit, evaluate_mixtures
from spendscape.operators.kmeans import KMeansFit, evaluate_centers
from spendscape.operators.passes import Points
from spendscape.session import cached


def fit_kmeans(
    points: Points, k_values: Iterable[int], seed: int = 0
) -> list[KMeansFit]:
    """Fit ``pyspark.ml.clustering.KMeans`` for each ``k``."""
    k_values = list(k_values)
    with _cached_vectors(points, max(k_values)) as vectors_df:
        mllib_models = [KMeans(k=k, seed=seed).fit(vectors_df) for k in k_values]
    models = [Centers(np.array(model.clusterCenters())) for model in mllib_models]
    if [model.k for model in models] != k_values:
        raise NotEnoughDataError(
            f"too few different points for {max(k_values)} segments"
        )
    return evaluate_centers(points, models)


def fit_mixtures(
    points: Points, k_values: Iterable[int], seed: int = 0
) -> list[MixtureFit]:
    """Fit ``pyspark.ml.clustering.GaussianMixture`` for each ``k``."""
    k_values = list(k_values)
    with _cached_vectors(points, max(k_values)) as vectors_df:
        mllib_models = [
            GaussianMixture(k=k, seed=seed).fit(vectors_df) for k in k_values
        ]
    models = [
        Mixture(
            np.array(model.weights),
            np.array([gaussian.mean.toArray() for gaussian in model.gaussians]),
            np.array([gaussian.cov.toArray() for gaussian in model.gaussians]),
        ).floored()
        for model in mllib_models
    ]
    return evaluate_mixtures(points, models)


@contextmanager
def _cached_vectors(points: Points, min_rows: int) -> Iterator[DataFrame]:
    assembler = VectorAssembler(inputCols=points.rows.columns, outputCol="features")
    with cached(assembler.transform(points.rows).select("features")) as vectors_df:
        row_count = vectors_df.count()
        if row_count < min_rows:
            raise NotEnoughDataError(
                f"cannot fit {min_rows} segments to {row_count} usable rows"
            )
        yield vectors_df
