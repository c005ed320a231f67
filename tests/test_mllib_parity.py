"""Parity tests against Spark MLlib for scaling, PCA, scoring and silhouettes."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pytest import approx

from spendscape.errors import NotEnoughDataError
from spendscape.operators import gaussians, kmeans, mllib
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.features import fit_projection
from spendscape.operators.passes import make_uncached_points
from spendscape.operators.selection import compute_silhouettes
from spendscape.schema import FEATURES
from tests.support import make_points_df

POINT = ["pc1", "pc2"]


@pytest.fixture(scope="module")
def vectors(spark, sample_root):
    holders = filter_usable_rows(
        spark.read.parquet(str(sample_root / "sf0.001" / "card_holders.parquet"))
    )
    projected_df = fit_projection(holders, FEATURES).vectorize(holders)
    return VectorAssembler(inputCols=POINT, outputCol="features").transform(
        projected_df
    )


def column_to_numpy(rows, column):
    return np.array([list(row[column]) for row in rows])


def test_scaling_and_pca_match_mllib(vectors):
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="scaled"),
        PCA(k=2, inputCol="scaled", outputCol="reduced"),
    ]
    rows = Pipeline(stages=stages).fit(vectors).transform(vectors).collect()
    assert column_to_numpy(rows, "raw_vector") == approx(
        column_to_numpy(rows, "assembled")
    )
    assert column_to_numpy(rows, "scaled_vector") == approx(
        column_to_numpy(rows, "scaled")
    )
    actual = column_to_numpy(rows, "point")
    expected = column_to_numpy(rows, "reduced")
    assert actual == approx(expected * np.sign(actual[0] * expected[0]))


def test_kmeans_labels_cost_and_silhouette_match_mllib(vectors):
    points = make_uncached_points(vectors, POINT)
    mllib_model = KMeans(k=3, seed=0).fit(vectors)
    (fit,) = mllib.fit_kmeans(points, [3])
    labelled_df = fit.model.assign(mllib_model.transform(vectors), POINT)
    assert all(row.segment == row.prediction for row in labelled_df.collect())
    assert fit.cost == approx(mllib_model.summary.trainingCost)
    (silhouette,) = compute_silhouettes(points, [fit.model])
    assert silhouette.mean == approx(ClusteringEvaluator().evaluate(labelled_df))
    assert kmeans.fit_kmeans(points, [3])[0].cost <= 1.001 * fit.cost


def test_mixture_posteriors_and_likelihood_match_mllib(vectors):
    points = make_uncached_points(vectors, POINT)
    mllib_model = GaussianMixture(k=3, seed=0).fit(vectors)
    (fit,) = mllib.fit_mixtures(points, [3])
    # MLlib adds a small epsilon to each density, which distorts the posteriors of outliers.
    rows = (
        fit.model.assign(mllib_model.transform(vectors), POINT)
        .filter("log_density > -20")
        .collect()
    )
    assert column_to_numpy(rows, "probabilities") == approx(
        column_to_numpy(rows, "probability"), abs=1e-4
    )
    assert (
        gaussians.fit_mixtures(points, [3])[0].log_likelihood
        >= fit.log_likelihood - 1e-3
    )


@pytest.mark.parametrize("points", [[(0, 0)], [(0, 0), (1, 1)] * 5])
def test_mllib_solver_raises_not_enough_data_error(spark, points):
    with pytest.raises(NotEnoughDataError):
        mllib.fit_kmeans(
            make_uncached_points(make_points_df(spark, points), ["x", "y"]), [3]
        )
