"""Queries that evaluate segmentation quality, stability and agreement between models."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from spendscape.operators import agreement, selection
from spendscape.operators.kmeans import evaluate_centers
from spendscape.operators.passes import cached_points, make_uncached_points
from spendscape.plans import validation
from spendscape.plans.cross_validation import cross_validate
from spendscape.queries.inputs import usable_holders
from spendscape.schema import KEY
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace


def kmeans_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's k-means segment from a full fit and a refit on a 70% training split."""
    holders = Catalog(spark, data_dir).table("card_holders")
    return validation.run_holdout(
        holders, "kmeans", Workspace.fresh(spark, "kmeans-holdout")
    )


def gmm_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's GMM probabilities from a full fit and a refit on 70% of the rows."""
    holders = Catalog(spark, data_dir).table("card_holders")
    predictions = validation.run_holdout(
        holders, "gmm", Workspace.fresh(spark, "gmm-holdout")
    )
    return predictions.select(
        *(KEY, "pc1", "pc2", "side"),
        *("label_probs", "prediction_probs"),
        *("label", "prediction", "label_class", "predicted_class"),
    )


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' holdout confusion counts and metrics before and after label matching."""
    holders = Catalog(spark, data_dir).table("card_holders")
    return validation.score_with_and_without_matching(holders)


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank k-means against the GMM on each holdout metric."""
    holders = Catalog(spark, data_dir).table("card_holders")
    return validation.compare_models(holders, Workspace.fresh(spark, "comparison"))


def cross_validated_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's out-of-fold segment from five-fold cross-validation."""
    holders = Catalog(spark, data_dir).table("card_holders")
    return cross_validate(holders, Workspace.fresh(spark, "cross-validation"))


def silhouette_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score per segment for both stored models."""
    catalog = Catalog(spark, data_dir)
    models = catalog.both_models()
    projected = models.projection.project(usable_holders(catalog))
    with cached_points(projected, models.projection.columns) as points:
        return selection.silhouette_table(
            points, {"kmeans": models.centers, "gmm": models.mixture}
        )


def stored_model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost and silhouette of the stored centres for every k, and the best k by each."""
    catalog = Catalog(spark, data_dir)
    projection = catalog.projection()
    with cached_points(
        projection.project(usable_holders(catalog)), projection.columns
    ) as points:
        fits = evaluate_centers(points, list(catalog.centers_by_k().values()))
        return selection.kmeans_curves(points, fits).drop("centers")


def segment_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the stored models' segments and find the best label matching."""
    contingency = _stored_contingency_matrix(Catalog(spark, data_dir))
    return agreement.alignment_table(
        spark, contingency, "kmeans_segment", "gmm_segment"
    )


def binary_agreement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored GMM against the stored k-means model, before and after label matching."""
    contingency = _stored_contingency_matrix(Catalog(spark, data_dir))
    aligned = agreement.align_overlaps(
        contingency, agreement.find_best_matching(contingency)
    )
    cases = {(False,): (contingency, 0), (True,): (aligned, 0)}
    return agreement.binary_scores_table(spark, cases, "aligned boolean")


def partition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation-invariant agreement between each stored k-means model and the GMM."""
    catalog = Catalog(spark, data_dir)
    projection = catalog.projection()
    centers = list(catalog.centers_by_k().values())
    points = make_uncached_points(
        projection.project(usable_holders(catalog)), projection.columns
    )
    matrices = agreement.count_overlaps(points, catalog.mixture(), centers)
    return agreement.similarity_table(
        spark, [contingency.T for contingency in matrices]
    )


def _stored_contingency_matrix(catalog: Catalog) -> np.ndarray:
    models = catalog.both_models()
    projected = models.projection.project(usable_holders(catalog))
    points = make_uncached_points(projected, models.projection.columns)
    return agreement.count_overlaps(points, models.centers, [models.mixture])[0]
