"""A k-means model that assigns each point to its nearest cluster center."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from spendscape.functions import kernels, sql
from spendscape.functions.frames import with_sql_columns


def assign_nearest(
    df: DataFrame,
    feature_cols: Sequence[str],
    centers: Sequence[Sequence[str]],
    prefix: str = "",
) -> DataFrame:
    """Add ``segment`` and ``squared_distance`` for the nearest center.

    The coordinates in ``centers`` are SQL expression strings.
    """
    distances = {}
    for segment, center in enumerate(centers):
        diffs = [
            f"({sql.quote(name)} - {value})"
            for name, value in zip(feature_cols, center)
        ]
        distances[f"_distance_{segment}"] = sql.total(
            f"{diff} * {diff}" for diff in diffs
        )
    min_distance = sql.least_or_greatest("least", list(distances))
    output_exprs = {
        f"{prefix}segment": sql.position_of(min_distance, list(distances)),
        f"{prefix}squared_distance": min_distance,
    }
    return with_sql_columns(with_sql_columns(df, distances), output_exprs).drop(
        *distances
    )


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster centers, with one row of ``coordinates`` per segment ID."""

    coordinates: np.ndarray

    @property
    def k(self) -> int:
        """The number of segments."""
        return len(self.coordinates)

    @property
    def columns(self) -> list[str]:
        """Column names for the center coordinates: ``center_1``, ``center_2`` and so on."""
        return [f"center_{axis + 1}" for axis in range(self.coordinates.shape[1])]

    @property
    def labeller(self) -> kernels.Labeller:
        """A function that assigns each point in a block to its nearest center."""
        return partial(kernels.nearest, centers=self.coordinates)

    def assign(
        self, df: DataFrame, feature_cols: Sequence[str], prefix: str = ""
    ) -> DataFrame:
        """Add each point's nearest ``segment`` (lowest ID on ties) and its ``squared_distance``."""
        literals = [
            [sql.number(value) for value in center] for center in self.coordinates
        ]
        return assign_nearest(df, feature_cols, literals, prefix)

    def attach(self, df: DataFrame, segment_col: str = "segment") -> DataFrame:
        """Add the center coordinates for the segment ID in ``segment_col``."""
        lookup_exprs = {
            name: sql.item_at(sql.quote(segment_col), map(sql.number, values))
            for name, values in zip(self.columns, self.coordinates.T)
        }
        return with_sql_columns(df, lookup_exprs)

    def renumbered(self, order: Sequence[int]) -> "Centers":
        """Return a copy of the model in which segment ``i`` is the former segment ``order[i]``."""
        return Centers(self.coordinates[list(order)])

    def to_dict(self) -> dict:
        """Return the model parameters as a JSON-serializable dict."""
        return {"centers": self.coordinates.tolist()}

    @classmethod
    def from_dict(cls, params: dict) -> "Centers":
        """Create a model from the output of ``to_dict``."""
        return cls(np.array(params["centers"], dtype=float))
