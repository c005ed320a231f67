"""Brute-force reference implementations on in-memory NumPy arrays, one row per point."""

import csv
import re
from itertools import permutations

import numpy as np
import pandas as pd

from spendscape.schema import COUNT_FEATURES, FEATURES, HOLDER_COLUMNS


def filter_usable(df: pd.DataFrame) -> pd.DataFrame:
    is_finite = np.isfinite(df[list(FEATURES)].astype(float)).all(axis=1)
    return df[is_finite & df.cust_id.notna()].reset_index(drop=True)


def read_usable(data_dir: str, table_name: str = "card_holders") -> pd.DataFrame:
    return filter_usable(pd.read_parquet(f"{data_dir}/{table_name}.parquet"))


def feature_matrix(df: pd.DataFrame) -> np.ndarray:
    return df[list(FEATURES)].to_numpy(float)


def parse_line(line: str) -> tuple:
    """Parse a CSV data line into values in ``HOLDER_COLUMNS`` order."""
    fields = (next(csv.reader([line])) + [""] * len(HOLDER_COLUMNS))[
        : len(HOLDER_COLUMNS)
    ]
    values = [fields[0] or None]
    for name, text in zip(FEATURES, fields[1:]):
        if name in COUNT_FEATURES:
            is_valid = (
                re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            )
            values.append(int(text) if is_valid else None)
        else:
            decimal_match = re.fullmatch(
                r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
            )
            is_valid = text == "NaN" or decimal_match and np.isfinite(float(text))
            values.append(float(text) if is_valid else None)
    return tuple(values)


def scale(values: np.ndarray, fitted_on: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(fitted_on, axis=0) > 0
    return values / np.where(has_variance, fitted_on.std(axis=0, ddof=1), np.inf)


def project(values: np.ndarray, fitted_on: np.ndarray | None = None) -> np.ndarray:
    fitted_on = values if fitted_on is None else fitted_on
    scaled = scale(fitted_on, fitted_on)
    axes = np.linalg.svd(scaled - scaled.mean(axis=0), full_matrices=False)[2][:2]
    oriented_axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    )
    return scale(values, fitted_on) @ oriented_axes.T


def assert_same_points(actual: np.ndarray, expected: np.ndarray) -> None:
    sorted_points = [
        points[np.lexsort(points.round(7).T)] for points in (actual, expected)
    ]
    np.testing.assert_allclose(*sorted_points, rtol=1e-8, atol=1e-8)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - np.asarray(centers)[None]) ** 2).sum(axis=2)


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return squared_distances(points, centers).argmin(axis=1)


def cost(points: np.ndarray, centers: np.ndarray) -> float:
    return squared_distances(points, centers).min(axis=1).sum()


def lloyd(points: np.ndarray, centers: np.ndarray, iterations: int) -> np.ndarray:
    for _ in range(iterations):
        labels = nearest_center(points, centers)
        members = [points[labels == j] for j in range(len(centers))]
        centers = np.array(
            [m.mean(axis=0) if len(m) else c for m, c in zip(members, centers)]
        )
    return centers


def lowest_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest k-means cost across restarts, half seeded with the farthest outlier."""
    rng = np.random.default_rng(1)
    unique_points = np.unique(points, axis=0)
    initial_centers = np.array(
        [rng.choice(unique_points, k, replace=False) for _ in range(16)]
    )
    initial_centers[::2, 0] = points[
        squared_distances(points, [points.mean(axis=0)]).argmax()
    ]
    return min(cost(points, lloyd(points, centers, 30)) for centers in initial_centers)


def assert_kmeans_converged(points: np.ndarray, centers: np.ndarray) -> None:
    """Assert that no cluster is empty and another iteration lowers the cost by less than 0.1%."""
    assert len(set(nearest_center(points, centers))) == len(centers)
    assert cost(points, lloyd(points, centers, 1)) > 0.999 * cost(points, centers)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from pairwise squared Euclidean distances."""
    sizes, scores = np.bincount(labels), []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(labels, ((points - point) ** 2).sum(axis=1))
        a = distance_sums[label] / max(sizes[label] - 1, 1)
        b = min(
            distance_sums[j] / sizes[j] for j in np.flatnonzero(sizes) if j != label
        )
        scores.append((b - a) / max(a, b) if sizes[label] > 1 else 0.0)
    return np.array(scores)


def score_mixture(points: np.ndarray, components: list) -> tuple[np.ndarray, float]:
    """Return posteriors and mean log-likelihood given (weight, mean, covariance) components."""
    log_joints = np.array(
        [
            np.log(weight)
            - 0.5 * np.linalg.slogdet(2 * np.pi * covariance)[1]
            - 0.5
            * ((points - mean) @ np.linalg.inv(covariance) * (points - mean)).sum(
                axis=1
            )
            for weight, mean, covariance in components
        ]
    )
    log_density = np.logaddexp.reduce(log_joints)
    return np.exp(log_joints - log_density).T, log_density.mean()


def estimate_mixture(points: np.ndarray, posteriors: np.ndarray) -> list:
    reg_covar = 1e-6 * np.eye(points.shape[1])
    return [
        (
            p.mean(),
            np.average(points, 0, p),
            np.cov(points.T, aweights=p, ddof=0) + reg_covar,
        )
        for p in posteriors.T
    ]


def unpack_components(rows) -> list:
    return [
        (w, np.array([x, y]), np.array([[a, b], [b, c]])) for w, x, y, a, b, c in rows
    ]


def assert_mixture_converged(points: np.ndarray, posteriors: np.ndarray) -> float:
    """Assert that EM has converged and beats a single Gaussian; return the mean log-likelihood."""
    np.testing.assert_allclose(posteriors.sum(axis=1), 1)
    updated_posteriors, log_likelihood = score_mixture(
        points, estimate_mixture(points, posteriors)
    )
    _, baseline = score_mixture(
        points, estimate_mixture(points, np.ones((len(points), 1)))
    )
    assert log_likelihood > baseline
    assert np.abs(updated_posteriors - posteriors).sum(axis=1).mean() < 0.01
    return log_likelihood


def best_agreement(labels_a: np.ndarray, labels_b: np.ndarray, k: int) -> float:
    return max(
        (labels_a == np.array(perm)[labels_b]).mean() for perm in permutations(range(k))
    )


def assert_plausible_count(count: int, trials: int, probability: float) -> None:
    stddev = np.sqrt(trials * probability * (1 - probability))
    assert abs(count - trials * probability) <= 5 * stddev
