"""Agreement metrics for two labellings of the same rows.

Segment numbers are arbitrary, so two fits that find the same clusters can disagree on every label.
All metrics use the overlap (contingency) matrix: entry ``[i, j]`` counts the rows assigned to
segment ``i`` by the first labelling and to segment ``j`` by the second.
"""

from collections.abc import Mapping, Sequence
from math import comb, inf

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscape.functions.frames import create_local_df
from spendscape.functions.scores import to_binary_class, binary_scores, confusion_counts
from spendscape.models import Clustering
from spendscape.operators.passes import Points


def count_overlaps(
    points: Points, reference: Clustering, others: Sequence[Clustering]
) -> list[np.ndarray]:
    """Compute the overlap matrix of ``reference`` with each of ``others`` in one pass."""
    labeller, k = reference.labeller, reference.k
    other_labellers = [(other.labeller, other.k) for other in others]

    def count_block_overlaps(block: np.ndarray) -> np.ndarray:
        labels = labeller(block)
        counts = [
            np.bincount(predict(block) * k + labels, minlength=n * k)
            for predict, n in other_labellers
        ]
        return np.concatenate(counts).reshape(-1, k)

    return np.hsplit(
        points.summarise(count_block_overlaps).T,
        np.cumsum([other.k for other in others])[:-1],
    )


def find_best_matching(overlaps: np.ndarray) -> tuple[int, ...]:
    """Map each segment of the second labelling to its matching segment in the first.

    The matching is one-to-one and maximizes the number of agreeing rows; ties go to the
    lexicographically first matching. Segments of the second labelling are added one at a time
    along the shortest augmenting path, as in the Hungarian method (Kuhn, 1955).
    """
    k = len(overlaps)
    # The low-order digits of the total cost encode the matching in base k, which breaks ties.
    costs = [
        [i * k ** (k - 1 - j) - int(overlaps[i, j]) * k**k for i in range(k)]
        for j in range(k)
    ]
    potentials, row_by_col = [0] * k, {}
    for new_row in range(k):
        distances = dict.fromkeys(range(k), inf)
        predecessors = {}
        visited = {}
        row, col, base_distance = new_row, None, 0
        while True:
            for i in distances:
                if (
                    distance := base_distance + costs[row][i] + potentials[i]
                ) < distances[i]:
                    distances[i], predecessors[i] = distance, col
            col = min(distances, key=distances.get)
            visited[col] = distances.pop(col)
            if col not in row_by_col:
                break
            row = row_by_col[col]
            base_distance = visited[col] - costs[row][col] - potentials[col]
        for i, distance in visited.items():
            potentials[i] += visited[col] - distance
        while col is not None:
            row_by_col[col] = row_by_col.get(predecessors[col], new_row)
            col = predecessors[col]
    return tuple(sorted(row_by_col, key=row_by_col.get))


def align_overlaps(overlaps: np.ndarray, matching: Sequence[int]) -> np.ndarray:
    """Reorder columns so that the second labelling's segment ``j`` becomes ``matching[j]``."""
    return overlaps[:, np.argsort(matching)]


def agreement_rate(overlaps: np.ndarray) -> float:
    """Return the fraction of rows on which the labellings agree under their best matching."""
    return float(
        align_overlaps(overlaps, find_best_matching(overlaps)).trace() / overlaps.sum()
    )


def adjusted_rand(overlaps: np.ndarray) -> float | None:
    """Return the adjusted Rand index (Hubert and Arabie, 1985), or None if it is undefined."""
    shared_pairs, first_pairs, second_pairs, total_pairs = (
        sum(comb(int(count), 2) for count in np.ravel(counts))
        for counts in (
            overlaps,
            overlaps.sum(axis=1),
            overlaps.sum(axis=0),
            overlaps.sum(),
        )
    )
    denominator = (
        first_pairs + second_pairs
    ) * total_pairs - 2 * first_pairs * second_pairs
    return (
        2 * (shared_pairs * total_pairs - first_pairs * second_pairs) / denominator
        if denominator
        else None
    )


def normalized_information(overlaps: np.ndarray) -> float | None:
    """Return mutual information normalized by the arithmetic mean of the labellings' entropies."""
    entropy_sum = _entropy(overlaps.sum(axis=1)) + _entropy(overlaps.sum(axis=0))
    return (
        2 * max(entropy_sum - _entropy(overlaps), 0.0) / entropy_sum
        if entropy_sum
        else None
    )


def purity(overlaps: np.ndarray) -> float | None:
    """Return the fraction of rows in the largest overlap of their first-labelling segment."""
    return (
        float(overlaps.max(axis=1).sum() / overlaps.sum()) if overlaps.any() else None
    )


def similarity_table(spark: SparkSession, overlaps: Sequence[np.ndarray]) -> DataFrame:
    """Return ARI, NMI and purity for each overlap matrix, with the first labelling's ``k``."""
    rows = [
        (len(o), adjusted_rand(o), normalized_information(o), purity(o))
        for o in overlaps
    ]
    schema = "k int, adjusted_rand double, normalized_information double, purity double"
    return create_local_df(spark, rows, schema)


def alignment_table(
    spark: SparkSession, overlaps: np.ndarray, first_col: str, second_col: str
) -> DataFrame:
    """Return the shared ``holders``, ``jaccard`` index and ``matched`` flag per segment pair."""
    matching = find_best_matching(overlaps)
    rows = []
    for (i, j), intersection in np.ndenumerate(overlaps):
        union = overlaps[i].sum() + overlaps[:, j].sum() - intersection
        rows.append(
            (
                i,
                j,
                intersection,
                intersection / union if union else None,
                matching[j] == i,
            )
        )
    schema = f"{first_col} int, {second_col} int, holders bigint, jaccard double, matched boolean"
    return create_local_df(spark, rows, schema)


def binary_scores_table(
    spark: SparkSession, cases: Mapping[tuple, tuple[np.ndarray, int]], key_schema: str
) -> DataFrame:
    """Compute confusion counts and metrics after collapsing segments into two classes.

    Args:
        spark: The Spark session.
        cases: Maps each output row's key to the overlap matrix of true and predicted labels and
            the segment treated as the negative class.
        key_schema: DDL schema of the key columns.
    """
    cells_df = create_local_df(
        spark,
        [
            (*key, negative_segment, truth, prediction, count)
            for key, (overlaps, negative_segment) in cases.items()
            for (truth, prediction), count in np.ndenumerate(overlaps)
        ],
        f"{key_schema}, negative int, truth int, prediction int, rows bigint",
    )
    class_cols = [
        to_binary_class(F.col(name), F.col("negative"))
        for name in ("truth", "prediction")
    ]
    count_aggs = confusion_counts(*class_cols, weight=F.col("rows"))
    return (
        cells_df.coalesce(1)
        .groupBy(cells_df.columns[:-4])
        .agg(*count_aggs)
        .withColumns(binary_scores())
    )


def _entropy(counts: np.ndarray) -> float:
    probabilities = counts[counts > 0] / counts.sum()
    return float(-(probabilities @ np.log(probabilities)))
