"""Detect rows that a model fits poorly, so their segment assignments can be reviewed."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc,
    col,
    desc,
    expr,
    row_number,
)

from spendscape.functions import sql
from spendscape.functions.frames import with_expensive_sql_columns
from spendscape.models import Moments, Projection
from spendscape.operators.quantiles import order_statistics
from spendscape.sources.scratch import materialize


def find_largest_residuals(
    df: DataFrame, key_col: str, moments: Moments, axes: int = 2, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` rows with the largest PCA reconstruction error.

    Errors are in standardised units. ``worst_feature`` is the feature with the largest absolute
    residual.
    """
    projection = Projection.from_moments(moments, axes)
    feature_stats = zip(moments.features, moments.mean, moments.deviations)
    z_scores = {
        f"_z{i}": (
            f"({sql.quote(name)} - {sql.number(mean)}) / {sql.number(std)}"
            if std
            else "0D"
        )
        for i, (name, mean, std) in enumerate(feature_stats)
    }
    pca_scores = {
        f"_t{a}": _dot(list(z_scores), axis) for a, axis in enumerate(projection.axes)
    }
    residuals = {
        f"_r{i}": f"abs({z_score} - ({_dot(list(pca_scores), loadings)}))"
        for i, (z_score, loadings) in enumerate(zip(z_scores, projection.axes.T))
    }
    squared_error = {
        "squared_error": sql.total(f"{name} * {name}" for name in residuals)
    }
    for column_exprs in (z_scores, pca_scores, residuals, squared_error):
        df = with_expensive_sql_columns(df, column_exprs)
    max_index = "int(array_position(residuals, array_max(residuals))) - 1"
    sort_order = desc("squared_error"), asc(key_col)
    return (
        df.select(key_col, "squared_error", array(*residuals).alias("residuals"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            key_col,
            "squared_error",
            expr(sql.item_at(max_index, map(sql.text, moments.features))).alias(
                "worst_feature"
            ),
        )
    )


def find_low_density_rows(scored_df: DataFrame, percent: int = 1) -> DataFrame:
    """Return the bottom ``percent`` of rows by ``log_density``, rounding up and including ties."""
    scored_df = materialize(scored_df)
    cutoff = order_statistics(
        scored_df, ["log_density"], [f"(n * {percent} + 99) div 100"]
    ).first()
    return (
        scored_df.filter(col("log_density") <= cutoff["values"][0])
        if cutoff
        else scored_df
    )


def find_low_confidence_rows(scored_df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the rows whose ``probabilities`` are all below ``threshold``.

    The array is replaced by the ``probability`` of the row's ``segment``, the ``runner_up`` and
    the ``runner_up_probability``.
    """
    other_probs = expr("transform(probabilities, (p, i) -> if(i = segment, -1D, p))")
    return (
        scored_df.filter(array_max("probabilities") < threshold)
        .withColumns(
            {
                "probability": array_max("probabilities"),
                "runner_up": (
                    array_position(other_probs, array_max(other_probs)) - 1
                ).cast("int"),
                "runner_up_probability": array_max(other_probs),
            }
        )
        .drop("probabilities")
    )


def _dot(columns: list[str], weights: np.ndarray) -> str:
    return sql.total(
        f"{name} * {sql.number(weight)}" for name, weight in zip(columns, weights)
    )
