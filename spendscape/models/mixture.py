"""Full-covariance Gaussian mixture model that gives each point a probability per segment."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from spendscape.functions import kernels, sql
from spendscape.functions.frames import with_expensive_sql_columns, with_sql_columns

# Added to every variance so the covariance stays invertible when a component's points are identical.
VARIANCE_FLOOR = 1e-6
# A component with less posterior mass than this keeps its mean and covariance.
MIN_MASS = 1e-9


@dataclass(frozen=True, eq=False)
class Mixture:
    """Gaussian mixture weights, means and covariance matrices, indexed by segment number."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(
        cls, mass: np.ndarray, mean: np.ndarray, scatter: np.ndarray
    ) -> "Mixture":
        """Build the maximum-likelihood mixture from each component's weighted moments."""
        return cls(
            mass / mass.sum(), mean, kernels.safe_divide(scatter, mass[:, None, None])
        ).floored()

    def floored(self) -> "Mixture":
        """Return a copy with ``VARIANCE_FLOOR`` added to every variance."""
        floor = VARIANCE_FLOOR * np.eye(self.means.shape[1])
        return Mixture(self.weights, self.means, self.covariances + floor)

    def reestimated(
        self, mass: np.ndarray, mean: np.ndarray, scatter: np.ndarray
    ) -> "Mixture":
        """Re-estimate the mixture; components below ``MIN_MASS`` keep their mean and covariance."""
        updated = Mixture.from_moments(mass, mean, scatter)
        has_mass = mass >= MIN_MASS
        return Mixture(
            updated.weights,
            np.where(has_mass[:, None], updated.means, self.means),
            np.where(has_mass[:, None, None], updated.covariances, self.covariances),
        )

    @property
    def k(self) -> int:
        """The number of segments."""
        return len(self.weights)

    @property
    def components(self) -> np.ndarray:
        """One row per segment: weight, mean and the covariance's upper triangle (row-major)."""
        row_indices, col_indices = np.triu_indices(self.means.shape[1])
        return np.column_stack(
            [self.weights, self.means, self.covariances[:, row_indices, col_indices]]
        )

    @property
    def columns(self) -> list[str]:
        """Column names for ``components``, such as ``mean_1``, ``var_1`` and ``cov_12``."""
        axes = range(1, self.means.shape[1] + 1)
        covariance_cols = [
            f"var_{i}" if i == j else f"cov_{i}{j}"
            for i in axes
            for j in axes
            if i <= j
        ]
        return ["weight", *(f"mean_{i}" for i in axes), *covariance_cols]

    @property
    def density_terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each component's log peak weighted density, mean and whitening matrix."""
        factors = np.array([_cholesky(covariance) for covariance in self.covariances])
        log_normalizers = np.log(
            np.sqrt(2 * np.pi) * factors.diagonal(axis1=1, axis2=2)
        ).sum(axis=1)
        with np.errstate(divide="ignore"):
            return (
                np.log(self.weights) - log_normalizers,
                self.means,
                np.tril(np.linalg.inv(factors)),
            )

    @property
    def labeller(self) -> kernels.Labeller:
        """A function that assigns each point in a block to its most likely segment."""
        return partial(kernels.likeliest, terms=self.density_terms)

    def assign(
        self, df: DataFrame, columns: Sequence[str], prefix: str = ""
    ) -> DataFrame:
        """Append each point's most likely ``segment``, its ``probabilities`` and ``log_density``.

        Ties go to the lowest segment number. Densities are compared in log space, so a point far
        from every mean is still assigned to its most likely component. ``log_density`` is negative
        infinity only when its true value is outside the range of a double.
        """
        log_scales, means, whiteners = self.density_terms
        magnitude_ratios = [
            f"abs({sql.quote(name)}) / {sql.number(kernels.MAX_MAGNITUDE)}"
            for name in columns
        ]
        rescale_exprs = {
            "_excess": sql.least_or_greatest("greatest", [*magnitude_ratios, "1D"])
        }
        # A component's log density is its peak value minus _drop_<segment> * _excess^2.
        distance_exprs = {
            f"_drop_{segment}": (
                _half_squared_mahalanobis_sql(
                    columns, means[segment], whiteners[segment]
                )
                if weight
                else sql.number(np.inf)
            )
            for segment, weight in enumerate(self.weights)
        }
        min_distance = sql.least_or_greatest("least", list(distance_exprs))
        log_joint_exprs = {
            f"_joint_{segment}": f"{sql.number(log_scale)} - ({distance_col} - {min_distance}) * _excess * _excess"
            for segment, (log_scale, distance_col) in enumerate(
                zip(log_scales, distance_exprs)
            )
        }
        max_log_joint = sql.least_or_greatest("greatest", list(log_joint_exprs))
        odds_exprs = {
            f"_odds_{i}": f"exp({name} - {max_log_joint})"
            for i, name in enumerate(log_joint_exprs)
        }
        odds_sum = f"({sql.total(odds_exprs)})"
        output_exprs = {
            f"{prefix}segment": sql.position_of(max_log_joint, list(log_joint_exprs)),
            f"{prefix}probabilities": sql.array(
                f"{name} / {odds_sum}" for name in odds_exprs
            ),
            f"{prefix}log_density": f"{max_log_joint} + ln{odds_sum} - {min_distance} * _excess * _excess",
        }
        scored_df = with_sql_columns(
            with_expensive_sql_columns(
                with_sql_columns(df, rescale_exprs), distance_exprs
            ),
            log_joint_exprs,
        )
        return with_sql_columns(
            with_sql_columns(scored_df, odds_exprs), output_exprs
        ).drop(*rescale_exprs, *distance_exprs, *log_joint_exprs, *odds_exprs)

    def renumbered(self, order: Sequence[int]) -> "Mixture":
        """Return a copy in which segment ``i`` is the original segment ``order[i]``."""
        order = list(order)
        return Mixture(self.weights[order], self.means[order], self.covariances[order])

    def to_dict(self) -> dict:
        """Return the parameters as a JSON-serializable dict."""
        return {
            "weights": self.weights.tolist(),
            "means": self.means.tolist(),
            "covariances": self.covariances.tolist(),
        }

    @classmethod
    def from_dict(cls, data: dict) -> "Mixture":
        """Deserialize a mixture from the output of ``to_dict``."""
        names = "weights", "means", "covariances"
        return cls(*(np.array(data[name], dtype=float) for name in names))


def _cholesky(covariance: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.cholesky(covariance)
    except np.linalg.LinAlgError:
        # An extreme outlier can make the covariance numerically singular, so add diagonal jitter.
        return np.linalg.cholesky(covariance + 1e-12 * np.diag(covariance.diagonal()))


def _half_squared_mahalanobis_sql(
    columns: Sequence[str], mean: np.ndarray, whitener: np.ndarray
) -> str:
    """Build SQL for half the squared Mahalanobis distance, with offsets divided by ``_excess``."""
    offsets = [
        f"(({sql.quote(name)} - {sql.number(value)}) / _excess)"
        for name, value in zip(columns, mean)
    ]
    whitened = [
        sql.total(
            f"{sql.number(factor)} * {x}" for factor, x in zip(row, offsets) if factor
        )
        for row in whitener
    ]
    return f"0.5D * ({sql.total(f'({w}) * ({w})' for w in whitened)})"
