"""Jobs that scale, project and cluster a customer table.

Each job takes a raw DataFrame and uses only rows with a non-null key and all features finite.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from spendscape.errors import NotEnoughDataError
from spendscape.models import Centers, ModelPair, Projection, Segmenter
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.features import feature_moments, fit_projection
from spendscape.operators.passes import Points, cached_points
from spendscape.operators.selection import kmeans_curves, mixture_curves
from spendscape.operators.solvers import (
    METHODS,
    fit_clustering,
    fit_each_k,
    fit_side_by_side,
)
from spendscape.settings import DEFAULTS, Settings
from spendscape.sources.workspace import Workspace


def training_rows(df: DataFrame, settings: Settings) -> tuple[DataFrame, Projection]:
    """Return the usable rows of ``df`` and the projection fitted to them.

    Raises ``NotEnoughDataError`` if there are fewer rows than segments.
    """
    usable_df = filter_usable_rows(df, settings.key, settings.features)
    moments = feature_moments(usable_df, settings.features)
    if moments.count < settings.k:
        raise NotEnoughDataError(
            f"only {moments.count} usable rows remain, too few to fit {settings.k} segments"
        )
    return usable_df, Projection.from_moments(moments, settings.axes)


@contextmanager
def projected_points(
    df: DataFrame, settings: Settings
) -> Iterator[tuple[Projection, Points]]:
    """Fit the projection and cache the points, so any number of fits needs only two input scans."""
    usable_df, projection = training_rows(df, settings)
    with cached_points(projection.project(usable_df), projection.columns) as points:
        yield projection, points


def fit_segmenter(
    df: DataFrame, method: str, settings: Settings = DEFAULTS
) -> Segmenter:
    """Fit the scaler, the projection and the clustering ``method`` (``kmeans`` or ``gmm``)."""
    with projected_points(df, settings) as (projection, points):
        return Segmenter(projection, fit_clustering(points, method, settings).model)


def fit_model_pair(df: DataFrame, settings: Settings = DEFAULTS) -> ModelPair:
    """Fit k-means and a Gaussian mixture to the same projected points."""
    with projected_points(df, settings) as (projection, points):
        models = fit_side_by_side(points, METHODS, settings)
    return ModelPair(projection, models["kmeans"], models["gmm"])


def label_rows(df: DataFrame, model: Segmenter, key: str = DEFAULTS.key) -> DataFrame:
    """Score the usable rows and, for k-means, add the centre of each row's segment."""
    result = model.score(filter_usable_rows(df, key, model.projection.features))
    return (
        model.clustering.attach(result)
        if isinstance(model.clustering, Centers)
        else result
    )


def publish_segments(
    df: DataFrame,
    model: Segmenter,
    name: str,
    workspace: Workspace,
    key: str = DEFAULTS.key,
) -> DataFrame:
    """Save the model as ``name``, report its parameters and write the table ``<name>_segments``."""
    workspace.models(name).append(model.to_dict())
    workspace.report(f"{name}_parameters", model.clustering.to_dict())
    return workspace.publish(f"{name}_segments", label_rows(df, model, key))


def segment_table(
    df: DataFrame, method: str, workspace: Workspace, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit ``method`` to ``df`` and save the model and labelled rows under the method name."""
    model = fit_segmenter(df, method, settings)
    return publish_segments(df, model, method, workspace, settings.key)


def prepare_features(
    df: DataFrame, workspace: Workspace, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each row's raw, scaled and projected vectors to ``features`` for later fits."""
    usable_df = filter_usable_rows(df, settings.key, settings.features)
    projection = fit_projection(usable_df, settings.features, settings.axes)
    workspace.models("projection").append(projection.to_dict())
    columns = settings.key, "raw_vector", "scaled_vector", "point"
    return workspace.publish(
        "features", projection.vectorize(usable_df).select(*columns)
    )


def choose_k(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit k-means for each of ``settings.k_values``; flag the best by silhouette and by elbow."""
    with projected_points(df, settings) as (_, points):
        return kmeans_curves(
            points, fit_each_k(points, "kmeans", settings.k_values, settings)
        )


def choose_mixture_k(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit a mixture for each of ``settings.k_values`` and flag the best by penalised likelihood."""
    with projected_points(df, settings) as (_, points):
        fits = fit_each_k(points, "gmm", settings.k_values, settings)
    return mixture_curves(df.sparkSession, fits)
