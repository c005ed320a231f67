"""Feature scaling and linear dimensionality reduction."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from spendscape.functions import sql
from spendscape.functions.frames import (
    require_columns,
    with_expensive_sql_columns,
    with_sql_columns,
)
from spendscape.models.moments import Moments, principal_axes


@dataclass(frozen=True, eq=False)
class Projection:
    """Scales features by their standard deviations, without centring, and projects them onto axes.

    Attributes:
        features: Input columns, in vector order.
        deviations: One divisor per feature. A feature whose divisor is 0 is scaled to 0.
        axes: One row of loadings per output coordinate.
    """

    features: tuple[str, ...]
    deviations: np.ndarray
    axes: np.ndarray

    @classmethod
    def from_moments(cls, moments: Moments, axes: int = 2) -> "Projection":
        """Build a projection onto the leading principal axes of the scaled features."""
        _, eigenvectors = principal_axes(moments.correlation)
        return cls(moments.features, moments.deviations, eigenvectors[:axes])

    @property
    def columns(self) -> list[str]:
        """Names of the output coordinates: ``pc1``, ``pc2`` and so on."""
        return [f"pc{axis + 1}" for axis in range(len(self.axes))]

    def scale(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value."""
        return with_sql_columns(df, dict(zip(self.features, self._scaled(df))))

    def project(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Append the projected coordinates, prepending ``prefix`` to each name in ``columns``."""
        scaled_exprs = self._scaled(df)
        coordinate_exprs = {
            prefix
            + name: sql.total(
                f"{x} * {sql.number(loading)}" for x, loading in zip(scaled_exprs, axis)
            )
            for name, axis in zip(self.columns, self.axes)
        }
        return with_expensive_sql_columns(df, coordinate_exprs)

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Append the coordinates and the arrays ``raw_vector``, ``scaled_vector`` and ``point``."""
        vector_exprs = {
            "raw_vector": sql.array(
                f"double({sql.quote(name)})" for name in self.features
            ),
            "scaled_vector": sql.array(self._scaled(df)),
            "point": sql.array(self.columns),
        }
        return with_sql_columns(self.project(df), vector_exprs)

    def _scaled(self, df: DataFrame) -> list[str]:
        require_columns(df, self.features)
        return [
            f"double({sql.quote(name)}) / {sql.number(std_dev)}" if std_dev else "0D"
            for name, std_dev in zip(self.features, self.deviations)
        ]

    def to_dict(self) -> dict:
        """Return the parameters as a JSON-serializable dict."""
        return {
            "features": list(self.features),
            "deviations": self.deviations.tolist(),
            "axes": self.axes.tolist(),
        }

    @classmethod
    def from_dict(cls, data: dict) -> "Projection":
        """Deserialize a projection from the output of ``to_dict``."""
        return cls(
            tuple(data["features"]),
            np.array(data["deviations"]),
            np.array(data["axes"]),
        )
