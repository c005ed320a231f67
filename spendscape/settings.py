"""Configuration for segmentation jobs."""

from dataclasses import dataclass

from spendscape.errors import InputError
from spendscape.schema import FEATURES, KEY

SOLVERS = ("native", "mllib")


@dataclass(frozen=True)
class Settings:
    """Model fitting parameters, with defaults for the card holder table.

    Attributes:
        key: Column that identifies a customer.
        features: Numeric columns to segment on, in vector order.
        axes: Number of principal components to keep.
        k: Number of segments.
        k_values: Candidate segment counts to evaluate when selecting ``k``.
        seed: Random seed for model initialisation.
        train_share: Probability that a row is assigned to the training set in a holdout split.
        split_seed: Random seed for holdout splits and cross-validation folds.
        solver: ``"native"`` fits all models of a sweep in a few shared passes. ``"mllib"`` runs
            Spark's built-in estimators with their defaults, one model at a time.
    """

    key: str = KEY
    features: tuple[str, ...] = FEATURES
    axes: int = 2
    k: int = 3
    k_values: tuple[int, ...] = tuple(range(2, 10))
    seed: int = 0
    train_share: float = 0.7
    split_seed: int = 6118
    solver: str = "native"

    def __post_init__(self) -> None:
        if not 1 <= self.axes <= len(self.features):
            raise InputError(
                f"axes must be between 1 and {len(self.features)}, got {self.axes}"
            )
        if not self.k_values or min(self.k, *self.k_values) < 2:
            raise InputError("k and all k_values must be at least 2")
        if not 0 < self.train_share < 1:
            raise InputError(
                f"train_share must lie between 0 and 1, got {self.train_share}"
            )
        if self.solver not in SOLVERS:
            raise InputError(f"solver must be one of {SOLVERS}, got {self.solver!r}")


DEFAULTS = Settings()
