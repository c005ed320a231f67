"""Single-pass aggregation of numeric data: tasks summarise blocks, and Spark merges the results.

Fitting uses dense matrix operations that grow with the number of features, segments and models.
In SQL they would be recompiled on every iteration and soon exceed the JVM's method size limit, so
tasks run them in NumPy on Arrow batches. Tasks output only small summaries.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendscape.functions import kernels
from spendscape.functions.sql import quote
from spendscape.session import WIDE_ROW_OPTIONS, cached, default_options

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kernels)

Summary = TypeVar("Summary")
Summarise = Callable[[np.ndarray], Summary]
Merge = Callable[[Summary, Summary], Summary]

# Maximum summaries collected to the driver per pass; above this, executors merge them first.
MAX_COLLECTED_SUMMARIES = 64

_SUMMARY_SCHEMA = "task int, summary binary"


@dataclass(frozen=True, eq=False)
class Points:
    """Input points for model fitting, created by ``make_uncached_points`` or ``cached_points``.

    Attributes:
        rows: The points as an uncached DataFrame of doubles.
        blocks: If cached, one serialised matrix per Arrow batch of ``rows``.
        few_tasks: Whether a pass is known to yield few enough summaries to collect them directly.
    """

    rows: DataFrame
    blocks: DataFrame | None = None
    few_tasks: bool = False

    def summarise(self, summarise_fn: Summarise, merge_fn: Merge = np.add) -> Summary:
        """Apply ``summarise_fn`` to every block of points and return the merged result."""
        num_cols = len(self.rows.columns)
        is_cached = self.blocks is not None

        def summarise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
            for batch in batches:
                if is_cached:
                    for block in batch["block"]:
                        yield summarise_fn(
                            np.frombuffer(block.as_buffer()).reshape(num_cols, -1)
                        )
                else:
                    yield summarise_fn(np.stack(batch.columns))

        zero_value = summarise_fn(np.empty((num_cols, 0)))
        source_df = self.blocks if is_cached else self.rows
        return _merge_summaries(
            source_df, summarise_batches, merge_fn, zero_value, self.few_tasks
        )


def make_uncached_points(df: DataFrame, columns: Sequence[str]) -> Points:
    """Return ``columns`` of ``df`` as points for single-pass use. Each pass rescans ``df``."""
    cast_exprs = [f"double({quote(name)}) AS x{i}" for i, name in enumerate(columns)]
    return Points(df.selectExpr(*cast_exprs))


@contextmanager
def cached_points(df: DataFrame, columns: Sequence[str]) -> Iterator[Points]:
    """Yield ``columns`` of ``df`` as points that stay cached until the ``with`` block exits."""

    def serialise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [np.stack(batch.columns).tobytes()]})

    rows_df = make_uncached_points(df, columns).rows
    with cached(rows_df.mapInArrow(serialise_batches, "block binary")) as blocks_df:
        yield Points(
            rows_df,
            blocks_df,
            blocks_df.rdd.getNumPartitions() <= MAX_COLLECTED_SUMMARIES,
        )


def _merge_summaries(
    df: DataFrame,
    summaries: Callable[[Iterable[pa.RecordBatch]], Iterator[Summary]],
    merge_fn: Merge,
    zero_value: Summary,
    collect_directly: bool,
) -> Summary:
    """Merge all batch summaries in partition order, so results are bitwise reproducible."""

    def merge_partition(partials: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(partials, None)
        if first is not None:
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            summary = pickle.dumps(reduce(merge_fn, partials, first))
            yield pa.record_batch({"task": partition_id, "summary": [summary]})

    def deserialise(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
        for batch in batches:
            yield from (
                pickle.loads(summary.as_buffer()) for summary in batch["summary"]
            )

    partials_df = df.mapInArrow(
        lambda batches: merge_partition(summaries(batches)), _SUMMARY_SCHEMA
    )
    if not collect_directly:
        partials_df = (
            partials_df.repartition(col("task") % MAX_COLLECTED_SUMMARIES)
            .sortWithinPartitions("task")
            .mapInArrow(
                lambda batches: merge_partition(deserialise(batches)), _SUMMARY_SCHEMA
            )
        )
    with default_options(df.sparkSession, WIDE_ROW_OPTIONS):
        summary_rows = partials_df.collect()
    return reduce(
        merge_fn, (pickle.loads(row.summary) for row in summary_rows), zero_value
    )
