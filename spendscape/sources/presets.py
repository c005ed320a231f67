"""Load models from manually maintained settings tables.

These tables have one row per feature or segment. They are collected to the driver with a row limit.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Row

from spendscape.errors import InputError
from spendscape.models import Centers, Mixture, Projection

MAX_SETTINGS_ROWS = 10_000


def feature_ranges(specs_df: DataFrame) -> dict[str, tuple[float, float | None]]:
    """Map each ``feature`` to its inclusive ``(min_value, max_value)`` bounds."""
    return {
        row.feature: (row.min_value, row.max_value)
        for row in _collect_settings_rows(specs_df, "slot")
    }


def load_projection(specs_df: DataFrame) -> Projection:
    """Build a projection from ``feature``, ``slot``, ``divisor``, ``load_1`` and ``load_2``."""
    rows = _collect_settings_rows(specs_df, "slot")
    return Projection(
        tuple(row.feature for row in rows),
        np.array([row.divisor for row in rows]),
        np.array([(row.load_1, row.load_2) for row in rows]).T,
    )


def load_centers(centers: DataFrame) -> dict[int, Centers]:
    """Build one k-means model per ``k`` from ``segment``, ``center_1`` and ``center_2``."""
    rows_by_k = defaultdict(list)
    for row in _collect_settings_rows(centers, "k", "segment"):
        rows_by_k[row.k].append(row)
    for k, rows in rows_by_k.items():
        _validate_segment_ids(rows, k)
    return {
        k: Centers(np.array([(row.center_1, row.center_2) for row in rows]))
        for k, rows in rows_by_k.items()
    }


def load_mixture(components_df: DataFrame) -> Mixture:
    """Build a Gaussian mixture from one row of weight, mean and covariance per ``segment``."""
    rows = _collect_settings_rows(components_df, "segment")
    _validate_segment_ids(rows, len(rows))
    return Mixture(
        np.array([row.weight for row in rows]),
        np.array([(row.mean_1, row.mean_2) for row in rows]),
        np.array([((row.var_1, row.cov_12), (row.cov_12, row.var_2)) for row in rows]),
    )


def _collect_settings_rows(df: DataFrame, *order_cols: str) -> list[Row]:
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if not 0 < len(rows) <= MAX_SETTINGS_ROWS:
        raise InputError(
            f"a settings table must have between 1 and {MAX_SETTINGS_ROWS} rows"
        )
    return sorted(rows, key=lambda row: [row[name] for name in order_cols])


def _validate_segment_ids(rows: list[Row], k: int) -> None:
    segment_ids = [row.segment for row in rows]
    if segment_ids != list(range(k)):
        raise InputError(
            f"a model with {k} segments must number them 0 to {k - 1}: {segment_ids}"
        )
