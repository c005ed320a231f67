"""Feature means and covariances, the sufficient statistics for scaling and PCA."""

from dataclasses import dataclass

import numpy as np

from spendscape.functions import kernels

# Loadings this close in magnitude are treated as tied when choosing an axis's sign.
_SIGN_TIE_TOLERANCE = 1e-12


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of ``covariance``, largest first, and their unit eigenvectors as rows.

    Each axis is oriented so that its entry of largest magnitude (the first on a tie) is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1]
    magnitudes = np.abs(axes)
    max_indices = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) - _SIGN_TIE_TOLERANCE
    ).argmax(axis=1)
    signs = np.sign(axes[np.arange(len(axes)), max_indices])
    return eigenvalues[::-1], axes * signs[:, None]


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, mean and scatter matrix of ``features``. Use ``+`` to merge disjoint row sets."""

    features: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, features: tuple[str, ...]) -> "Moments":
        """Return the moments of an empty dataset."""
        num_features = len(features)
        return cls(
            features, 0, np.zeros(num_features), np.zeros((num_features, num_features))
        )

    def __add__(self, other: "Moments") -> "Moments":
        _, mean, scatter = kernels.pool_moments(
            (self.count, self.mean, self.scatter),
            (other.count, other.mean, other.scatter),
        )
        return Moments(self.features, self.count + other.count, mean, scatter)

    @property
    def deviations(self) -> np.ndarray:
        """Sample standard deviations; 0 for a constant feature or fewer than two rows."""
        return np.sqrt(np.diag(self.scatter) / max(self.count - 1, 1))

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix; entries for constant features are 0."""
        norms = np.sqrt(np.diag(self.scatter))
        return np.clip(
            kernels.safe_divide(self.scatter, np.outer(norms, norms)), -1.0, 1.0
        )

    def to_dict(self) -> dict:
        """Return the moments as a JSON-serializable dict."""
        return {
            "features": list(self.features),
            "count": self.count,
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }

    @classmethod
    def from_dict(cls, data: dict) -> "Moments":
        """Deserialize moments from the output of ``to_dict``."""
        mean = np.array(data["mean"])
        scatter = np.array(data["scatter"])
        return cls(tuple(data["features"]), data["count"], mean, scatter)
