"""Exact column-wide ranks without an unpartitioned window.

Values from a bounded sample serve as *boundaries* that split each column into buckets: one per
boundary value and one per gap between boundaries. Bucket counts are enough to rank every value
equal to a boundary, which covers all frequent values. Only values in gaps are shuffled and sorted.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    rand,
    rank,
)

from spendscape.functions import sql
from spendscape.operators.passes import make_uncached_points
from spendscape.sources.scratch import materialize

LANDMARK_ROWS = 8_192


def average_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the 1-based ranks of ``columns``, averaging ties. All values must be finite."""
    bucketed_df = materialize(
        _place(df, columns).withColumn("row", monotonically_increasing_id())
    )
    unranked_df = bucketed_df.selectExpr(
        "row", "known", "posexplode(unranked) AS (slot, value)"
    )
    unranked_df = unranked_df.filter("value IS NOT NULL").withColumn(
        "known", expr("known[slot]")
    )
    gap_window = Window.partitionBy("slot", "known").orderBy("value")
    rank_in_gap = (rank().over(gap_window) + count("*").over(gap_window)) / 2
    indexed_columns = list(enumerate(map(sql.quote, columns)))
    partial_ranks_df = bucketed_df.selectExpr(
        "row", *(f"known[{i}] AS r{i}" for i, _ in indexed_columns)
    ).union(
        unranked_df.withColumn("rank", rank_in_gap).selectExpr(
            "row", *(f"if(slot = {i}, rank, 0)" for i, _ in indexed_columns)
        )
    )
    rank_sums = [expr(f"sum(r{i}) AS {name}") for i, name in indexed_columns]
    return (
        partial_ranks_df.groupBy(col("row").alias("_row")).agg(*rank_sums).drop("_row")
    )


def _place(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bucket the values and return per-row arrays of ``known`` ranks and ``unranked`` values.

    For a boundary value, ``known`` is the final rank. For a value in a gap, it is an offset: the
    number of values below that gap.
    """
    points = make_uncached_points(df, columns)
    sample = points.rows.orderBy(rand(0)).limit(LANDMARK_ROWS).toArrow()
    boundaries = df.sparkSession.sparkContext.broadcast(
        [np.unique(c) for c in sample.columns]
    )
    n_buckets = 2 * sample.num_rows + 1

    def bucketize(block: np.ndarray) -> np.ndarray:
        pairs = zip(boundaries.value, block)
        return np.stack(
            [b.searchsorted(x, "left") + b.searchsorted(x, "right") for b, x in pairs]
        )

    counts = points.summarise(
        lambda block: np.stack(
            [np.bincount(ids, minlength=n_buckets) for ids in bucketize(block)]
        )
    )
    base_ranks = (
        counts.cumsum(axis=1) - counts + np.arange(n_buckets) % 2 * (counts + 1) / 2
    )

    def assign_base_ranks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.stack(batch.columns)
            buckets = bucketize(block)
            arrays = {
                "known": np.take_along_axis(base_ranks, buckets, axis=1).ravel("F"),
                "unranked": pa.array(
                    block.ravel("F"), mask=buckets.ravel("F") % 2 == 1
                ),
            }
            offsets = np.arange(0, block.size + 1, len(block), dtype=np.int32)
            yield pa.record_batch(
                {n: pa.ListArray.from_arrays(offsets, v) for n, v in arrays.items()}
            )

    return points.rows.mapInArrow(
        assign_base_ranks, "known array<double>, unranked array<double>"
    )
