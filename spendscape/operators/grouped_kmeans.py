"""Per-group k-means, updating thousands of models in each pass over the data.

Rows are never gathered by group, which avoids data skew: a group holding a third of the table is
spread over as many tasks as any other third.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from spendscape.functions import kernels
from spendscape.functions.frames import double_fields_ddl, create_local_df
from spendscape.models import Centers
from spendscape.operators.kmeans import REFIT_ITERATIONS, compute_centroids
from spendscape.operators.passes import cached_points
from spendscape.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_lookup,
)

# Groups are hashed into cohorts of about this size; each task holds all of its cohort's centres.
GROUPS_PER_COHORT = 20_000


def refit_per_group(
    df: DataFrame,
    columns: Sequence[str],
    group_col: str,
    start: Centers,
    iterations: int = REFIT_ITERATIONS,
) -> DataFrame:
    """Run k-means from ``start`` for each non-null group, stopping early on convergence.

    Returns one row per group and segment: the final centre, its ``members`` and their ``cost``.
    The points are partitioned by cohort, so each cohort's passes read only its own partition.
    """
    points_df = materialize(
        df.filter(col(group_col).isNotNull()).select(group_col, *columns)
    )
    num_cohorts = max(
        1, math.ceil(points_df.select(group_col).distinct().count() / GROUPS_PER_COHORT)
    )
    cohort_id = pmod(xxhash64(group_col), lit(num_cohorts))
    partitioned_df = materialize(
        points_df.withColumn("_cohort", cohort_id), partition_by=["_cohort"]
    )
    cohort_dfs = (
        partitioned_df.filter(col("_cohort") == n).drop("_cohort")
        for n in range(num_cohorts)
    )
    result_dfs = [
        materialize(_refit_cohort(cohort_df, start, iterations))
        for cohort_df in cohort_dfs
    ]
    return reduce(DataFrame.unionByName, result_dfs)


def _refit_cohort(points_df: DataFrame, start: Centers, iterations: int) -> DataFrame:
    group_col, *columns = points_df.columns
    group_index = row_number().over(Window.orderBy(group_col)) - 1
    group_index_df = materialize_lookup(
        points_df.select(group_col).distinct().withColumn("slot", group_index)
    )
    centers = np.tile(start.coordinates, (group_index_df.count(), 1, 1))
    indexed_df = points_df.join(broadcast_if_small(group_index_df), group_col)
    with cached_points(indexed_df, [*columns, "slot"]) as points:

        def compute_cluster_sums(current_centers: np.ndarray) -> np.ndarray:
            return points.summarise(
                lambda block: kernels.grouped_kmeans_sums(
                    block[:-1], block[-1].astype(int), current_centers
                )
            )

        sums = compute_cluster_sums(centers)
        for _ in range(iterations):
            new_centers = compute_centroids(centers, sums)
            if np.array_equal(new_centers, centers):
                break
            centers, sums = new_centers, compute_cluster_sums(new_centers)

    rows = [
        (*idx, *centers[idx], int(sums[idx][0]), sums[idx][1])
        for idx in np.ndindex(sums.shape[:2])
    ]
    schema = f"slot int, segment int, {double_fields_ddl(start.columns)}, members bigint, cost double"
    return group_index_df.join(
        create_local_df(points_df.sparkSession, rows, schema), "slot"
    ).drop("slot")
