"""Feature scaling and PCA, derived from means and covariances computed in a single scan."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscape.errors import InputError
from spendscape.functions import kernels, sql
from spendscape.functions.frames import (
    double_fields_ddl,
    create_local_df,
    require_columns,
)
from spendscape.models import Moments, Projection
from spendscape.models.moments import principal_axes
from spendscape.operators.passes import make_uncached_points

# Eigenvalues below this are floating-point noise.
_NEGLIGIBLE_VARIANCE = 1e-9


def feature_moments(df: DataFrame, features: Sequence[str]) -> Moments:
    """Compute the count, means and covariances of ``features``; all values must be finite."""
    require_columns(df, features)
    totals = make_uncached_points(df, features).summarise(
        kernels.moments, kernels.pool_moments
    )
    return _validate_moments(features, *totals)


def moments_by_label(
    df: DataFrame, features: Sequence[str], label_col: str, num_labels: int
) -> list[Moments]:
    """Compute ``feature_moments`` for each label from 0 to ``num_labels - 1`` in one scan."""
    totals = make_uncached_points(df, [*features, label_col]).summarise(
        lambda block: kernels.label_moments(block[:-1], block[-1], num_labels),
        kernels.pool_moments,
    )
    return [_validate_moments(features, *label_stats) for label_stats in zip(*totals)]


def fit_projection(df: DataFrame, features: Sequence[str], axes: int = 2) -> Projection:
    """Fit the scaler and the leading principal axes together."""
    return Projection.from_moments(feature_moments(df, features), axes)


def loadings_table(spark: SparkSession, moments: Moments, axes: int = 2) -> DataFrame:
    """Return ``row_count``, ``mean``, ``std_dev`` and PCA loadings (``load_<n>``) per feature."""
    projection = Projection.from_moments(moments, axes)
    count = moments.count
    rows = [
        (
            name,
            count,
            mean if count else None,
            std_dev if count > 1 else None,
            *loadings,
        )
        for name, mean, std_dev, loadings in zip(
            moments.features, moments.mean, projection.deviations, projection.axes.T
        )
    ]
    loadings_ddl = double_fields_ddl(f"load_{axis + 1}" for axis in range(axes))
    return create_local_df(
        spark,
        rows,
        f"feature string, row_count bigint, mean double, std_dev double, {loadings_ddl}",
    )


def explained_variance(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return each principal component's eigenvalue and individual and cumulative variance share."""
    eigenvalues, _ = principal_axes(moments.correlation)
    eigenvalues = np.where(eigenvalues < _NEGLIGIBLE_VARIANCE, 0.0, eigenvalues)
    cumulative_variances = eigenvalues.cumsum()
    total = cumulative_variances[-1]
    rows = [
        (
            i + 1,
            eigenvalue,
            *((eigenvalue / total, cumulative / total) if total else (None, None)),
        )
        for i, (eigenvalue, cumulative) in enumerate(
            zip(eigenvalues, cumulative_variances)
        )
    ]
    schema = "component int, eigenvalue double, variance_share double, cumulative_share double"
    return create_local_df(spark, rows, schema)


def expand_array_column(
    df: DataFrame, column: str, size: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Expand an array column into ``size`` feature columns; return the DataFrame and their names.

    Rows whose array has a different length are dropped.
    """
    names = tuple(f"{column}_{i}" for i in range(size))
    other_cols = [sql.quote(name) for name in df.columns if name != column]
    item_exprs = [
        f"get({sql.quote(column)}, {i}) AS {sql.quote(name)}"
        for i, name in enumerate(names)
    ]
    return df.filter(F.size(column) == size).selectExpr(*other_cols, *item_exprs), names


def _validate_moments(
    features: Sequence[str], count: float, mean: np.ndarray, scatter: np.ndarray
) -> Moments:
    non_finite = [
        name
        for name, sum_sq in zip(features, np.diag(scatter))
        if not np.isfinite(sum_sq)
    ]
    if non_finite:
        raise InputError(
            f"missing, infinite or overflowing values in: {', '.join(non_finite)}"
        )
    return Moments(tuple(features), int(count), mean, scatter)
