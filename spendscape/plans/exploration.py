"""Exploratory fits that return model parameters as DataFrames for inspection and comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendscape.functions.frames import create_local_df
from spendscape.models import Projection
from spendscape.operators.agreement import count_overlaps, agreement_rate
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.features import feature_moments
from spendscape.operators.kmeans import fit_from_seeds, evaluate_centers
from spendscape.operators.model_tables import centers_table, components_table
from spendscape.operators.passes import cached_points, make_uncached_points
from spendscape.operators.solvers import fit_clustering
from spendscape.plans.segmentation import projected_points, training_rows
from spendscape.session import cached
from spendscape.settings import DEFAULTS, Settings


def describe_centers(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit k-means and return each segment's centre in the projected space, size and cost."""
    with projected_points(df, settings) as (_, points):
        fit = fit_clustering(points, "kmeans", settings)
    return centers_table(df.sparkSession, [fit]).drop("k")


def describe_mixture(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit a Gaussian mixture and return each segment's parameters and size.

    Segments are numbered by ascending mean on the first axis.
    """
    with projected_points(df, settings) as (_, points):
        fit = fit_clustering(points, "gmm", settings)
    return components_table(
        df.sparkSession, fit.renumbered(fit.model.means[:, 0].argsort())
    )


def compare_seeds(
    df: DataFrame, settings: Settings = DEFAULTS, seeds: Sequence[int] = range(10)
) -> DataFrame:
    """Fit k-means with one random initialisation per seed and flag the lowest-cost fit.

    ``agreement`` is the fraction of rows assigned to the same segment as in the best fit, after
    aligning the segment IDs of the two fits.
    """
    with projected_points(df, settings) as (_, points):
        fits = fit_from_seeds(points, settings.k, seeds)
        best_fit = min(fits, key=lambda fit: fit.cost)
        overlaps = count_overlaps(points, best_fit.model, [fit.model for fit in fits])
    rows = [
        (
            seed,
            fit.model.coordinates.tolist(),
            fit.cost,
            fit is best_fit,
            agreement_rate(overlap),
        )
        for seed, fit, overlap in zip(seeds, fits, overlaps)
    ]
    schema = "seed int, centers array<array<double>>, cost double, is_best boolean, agreement double"
    return create_local_df(df.sparkSession, rows, schema)


def fit_without_pca(
    df: DataFrame, settings: Settings = DEFAULTS, spend_col: str = "purchases"
) -> DataFrame:
    """Fit k-means to all scaled features, without the PCA projection.

    Returns one row per segment and feature, with the centre in both scaled and original units.
    Segments are numbered in ascending order of their centre's ``spend_col`` value.
    """
    usable_df, projection = training_rows(df, settings)
    with cached_points(projection.scale(usable_df), settings.features) as points:
        fit = fit_clustering(points, "kmeans", settings)
    fit = fit.renumbered(
        fit.model.coordinates[:, settings.features.index(spend_col)].argsort()
    )
    rows = [
        (segment, feature, stddev, scaled, scaled * stddev, size)
        for segment, (center, size) in enumerate(zip(fit.model.coordinates, fit.sizes))
        for feature, stddev, scaled in zip(
            settings.features, projection.deviations, center
        )
    ]
    schema = (
        "segment int, feature string, std_dev double, "
        "scaled_center double, center_value double, holders bigint"
    )
    return create_local_df(df.sparkSession, rows, schema)


def fit_on_sample(
    df: DataFrame,
    settings: Settings = DEFAULTS,
    sample_fraction: float = 0.1,
    min_rows: int = 2_000,
) -> DataFrame:
    """Fit k-means to a random sample of the rows, then evaluate the centres on all rows.

    The rows are projected once, and only the sample is iterated over. For a small table,
    ``sample_fraction`` is raised to yield about ``min_rows`` rows. Segments are numbered in
    ascending order of their centre's first coordinate.
    """
    usable_df = filter_usable_rows(df, settings.key, settings.features)
    moments = feature_moments(usable_df, settings.features)
    projection = Projection.from_moments(moments, settings.axes)
    columns = projection.columns
    fraction = min(1.0, max(sample_fraction, min_rows / max(moments.count, 1)))
    with cached(projection.project(usable_df).select(*columns)) as projected_df:
        with cached_points(
            projected_df.sample(fraction, settings.seed), columns
        ) as sample:
            fit = fit_clustering(sample, "kmeans", settings)
        model = fit.model.renumbered(fit.model.coordinates[:, 0].argsort())
        evaluated_fits = evaluate_centers(
            make_uncached_points(projected_df, columns), [model]
        )
    return (
        centers_table(df.sparkSession, evaluated_fits)
        .drop("k")
        .selectExpr(
            "*", f"{fit.sizes.sum()}L AS sample_rows", f"{moments.count}L AS rows_used"
        )
    )
