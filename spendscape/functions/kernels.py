"""Dense numerical kernels for model fitting, run by Spark tasks on one block of points at a time.

``points`` always has shape ``(n_dims, n_points)``. Each summary has a bounded size and can be
merged across blocks, either by addition or with a ``pool_`` function. The module depends only on
NumPy and is serialized with the tasks that use it.
"""

from collections.abc import Callable, Sequence

import numpy as np

Labeller = Callable[[np.ndarray], np.ndarray]

# Larger points are scaled down to this magnitude when comparing Gaussian components, so that
# squared distances do not overflow. This preserves the ranking of the components.
MAX_MAGNITUDE = 1e100


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is 0."""
    return np.where(denominator != 0, numerator, 0.0) / np.where(
        denominator != 0, denominator, 1.0
    )


def lowest(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the argmin and minimum of each column. Ties go to the first row.

    On short, wide matrices this is several times faster than ``argmin``, which scans by column.
    """
    minimum = values.min(axis=0)
    reverse_index = np.arange(len(values), dtype=np.int32)[::-1, None]
    return len(values) - 1 - ((values == minimum) * reverse_index).max(axis=0), minimum


def concatenate_summaries(summaries: Sequence[tuple]) -> tuple:
    """Concatenate the per-segment summaries of several models, field by field."""
    return tuple(np.concatenate(field) for field in zip(*summaries))


def split(summary: tuple, sizes: Sequence[int]) -> list[tuple]:
    """Split the output of ``concatenate_summaries``, given each model's number of segments."""
    ends = np.cumsum(sizes)[:-1]
    return list(zip(*(np.split(field, ends) for field in summary)))


def outside_fold(block: np.ndarray, fold: int, axes: int) -> np.ndarray:
    """Return the training points for ``fold``.

    ``block`` has ``axes`` coordinate rows per fold, followed by a row of fold assignments.
    """
    return block[fold * axes : (fold + 1) * axes].compress(block[-1] != fold, axis=1)


def moments(points: np.ndarray) -> tuple:
    """Compute the count, mean and scatter matrix (summed outer products about the mean)."""
    n_dims, n_points = points.shape
    if n_points == 0:
        return np.float64(0), np.zeros(n_dims), np.zeros((n_dims, n_dims))
    # Shift by the first point so that a constant coordinate has a scatter of exactly 0.
    deviations = points - points[:, :1]
    shift = deviations.mean(axis=1)
    deviations -= shift[:, None]
    return np.float64(n_points), points[:, 0] + shift, deviations @ deviations.T


def label_moments(points: np.ndarray, labels: np.ndarray, size: int) -> tuple:
    """Compute and stack the ``moments`` for each label from 0 to ``size`` - 1."""
    per_label = [
        moments(points.compress(labels == label, axis=1)) for label in range(size)
    ]
    return tuple(np.stack(field) for field in zip(*per_label))


def weighted_moments(points: np.ndarray, weights: np.ndarray) -> tuple:
    """Compute and stack the weighted ``moments`` of all points for each row of ``weights``."""
    weight_sums = weights.sum(axis=1)
    mean = safe_divide(weights @ points.T, weight_sums[:, None])
    deviations = (points - center[:, None] for center in mean)
    return (
        weight_sums,
        mean,
        np.stack([(diff * w) @ diff.T for diff, w in zip(deviations, weights)]),
    )


def pool_moments(left: tuple, right: tuple) -> tuple:
    """Merge the moments of two sets of points (Chan, Golub and LeVeque, 1979).

    Fields after the first three are plain totals and are added.
    """
    total_weight = left[0] + right[0]
    right_frac = safe_divide(right[0], total_weight)
    delta = right[1] - left[1]
    correction = (
        (left[0] * right_frac)[..., None, None]
        * delta[..., :, None]
        * delta[..., None, :]
    )
    totals = map(np.add, left[3:], right[3:])
    return (
        total_weight,
        left[1] + right_frac[..., None] * delta,
        left[2] + right[2] + correction,
        *totals,
    )


def label_sums(rows: Sequence[np.ndarray], labels: np.ndarray, size: int) -> np.ndarray:
    """Return the point count followed by the sum of each of ``rows``, grouped by label."""
    return np.column_stack(
        [np.bincount(labels, row, size) for row in (None, *rows)]
    ).astype(float)


def cell_sums(cells: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cell ids and the sum of each of ``rows``, grouped by cell."""
    unique_cells, labels = np.unique(cells, return_inverse=True)
    return unique_cells, np.stack([np.bincount(labels, row) for row in rows])


def pool_cells(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ``cell_sums`` of two sets of points."""
    return cell_sums(*map(np.hstack, zip(left, right)))


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances, with one row per center."""
    return sum(
        (points[axis] - centers[:, axis, None]) ** 2 for axis in range(len(points))
    )


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center. Ties go to the lowest index."""
    return lowest(squared_distances(points, centers))[0]


def kmeans_sums(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each cluster's point count, sum of squared distances and coordinate sums."""
    labels, distances = lowest(squared_distances(points, centers))
    return label_sums([distances, *points], labels, len(centers))


def grouped_kmeans_sums(
    points: np.ndarray, groups: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Compute ``kmeans_sums`` per group, using ``centers[g]`` for the points in group ``g``."""
    n_groups, k, n_dims = centers.shape
    labels, distances = lowest(
        sum((points[i] - centers[groups, :, i].T) ** 2 for i in range(n_dims))
    )
    sums = label_sums([distances, *points], groups * k + labels, n_groups * k)
    return sums.reshape(n_groups, k, n_dims + 2)


def log_joint_densities(
    points: np.ndarray, log_scales: np.ndarray, means: np.ndarray, whiteners: np.ndarray
) -> np.ndarray:
    """Compute log(weight * Gaussian density), with one row per component."""
    whitened = (
        matrix @ (points - mean[:, None]) for mean, matrix in zip(means, whiteners)
    )
    return np.stack(
        [
            log_scale - 0.5 * (w * w).sum(axis=0)
            for log_scale, w in zip(log_scales, whitened)
        ]
    )


def likeliest(points: np.ndarray, terms: tuple) -> np.ndarray:
    """Return the index of each point's most likely component.

    ``terms`` holds the remaining arguments to ``log_joint_densities``.
    """
    scale = np.maximum(np.abs(points).max(axis=0) / MAX_MAGNITUDE, 1.0)
    return lowest(-log_joint_densities(points / scale, *terms))[0]


def posteriors(log_joints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each point's posteriors and log density, using log-sum-exp to avoid underflow."""
    log_max = log_joints.max(axis=0)
    unnormalized = np.exp(log_joints - log_max)
    normalizer = unnormalized.sum(axis=0)
    return unnormalized / normalizer, log_max + np.log(normalizer)


def mixture_moments(points: np.ndarray, terms: tuple) -> tuple:
    """Return each component's posterior-weighted moments and log density, and its point count."""
    log_joints = log_joint_densities(points, *terms)
    responsibilities, log_density = posteriors(log_joints)
    counts = np.bincount(lowest(-log_joints)[0], minlength=len(log_joints))
    return (
        *weighted_moments(points, responsibilities),
        responsibilities @ log_density,
        counts,
    )


def silhouette_sums(
    points: np.ndarray, labels: np.ndarray, segment_moments: tuple
) -> np.ndarray:
    """Return each segment's point count, sum of silhouette scores and count of negative scores.

    ``segment_moments`` holds the ``label_moments`` of the full dataset. A point's mean squared
    distance to a segment's members is its squared distance to their mean plus their variance.
    """
    sizes, means, scatter = segment_moments
    variances = safe_divide(np.trace(scatter, axis1=1, axis2=2), sizes)
    distances = squared_distances(points, means) + variances[:, None]
    assigned_index = labels, np.arange(len(labels))
    intra = distances[assigned_index] * safe_divide(sizes, sizes - 1)[labels]
    distances[assigned_index] = distances[sizes == 0] = np.inf
    inter = distances.min(axis=0)
    is_defined = (sizes[labels] > 1) & np.isfinite(inter)
    scores = safe_divide(
        inter - intra, np.where(is_defined, np.maximum(intra, inter), 0.0)
    )
    return label_sums([scores, scores < 0], labels, len(sizes))
