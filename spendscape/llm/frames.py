"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextvars import copy_context
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.types import DataType

from spendscape.functions.sql import quote
from spendscape.sources.scratch import discarding_intermediates, materialize

# Row limit for broadcasting a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 200_000

BLOCK_SIZE, BLOCK_ROWS = 1 << 20, 10_000


def quoted_col(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains a dot."""
    return col(quote(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with "" and invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column with the same name.

    The struct is exploded from a single-element array. Otherwise, a downstream filter on one
    field would make Spark evaluate an expensive expression twice.
    """
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, explode(array(struct)))
    field_names = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {name: col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def block_udf(
    func: Callable[..., pa.Array],
    return_type: str | DataType,
    setup: Callable[[], Any] | None = None,
    block_size: int = BLOCK_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on size-limited blocks of rows.

    A block contains at most ``block_size`` bytes or elements of the first argument, or a single
    oversized row. This bounds per-task memory use and improves CPU cache locality. If provided,
    ``setup`` runs once per task, and its result is passed to ``func`` before the other arguments.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        process_block = partial(func, setup()) if setup else func
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_row_blocks(columns[0], block_size, block_rows):
                yield process_block(*(column[row_slice] for column in columns))
            # Workers are reused and would otherwise retain the peak memory of earlier stages.
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)


def iter_row_blocks(
    values: pa.Array, size: int = BLOCK_SIZE, rows: int = BLOCK_ROWS
) -> Iterator[slice]:
    """Yield slices of at most ``rows`` strings or lists with a total length of at most ``size``.

    A value longer than ``size`` gets its own slice.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = np.concatenate(
        [[0], np.cumsum(length_func(values).fill_null(0), dtype=np.int64)]
    )
    start = 0
    while start < len(values):
        stop_by_size = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(max(stop_by_size, start + 1), start + rows)
        yield slice(start, stop)
        start = stop


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table of fixed-width rows, adding a broadcast hint if it is small.

    Larger tables use a shuffle join. Because they are read from files rather than from an
    aggregation, adaptive query execution can split skewed partitions on the other side of the join.
    """
    return broadcast_if_small(materialize(df))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if its row count is small."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def materialize_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and clean up the intermediate tables it created."""
    outer_context = copy_context()
    with discarding_intermediates():
        return outer_context.run(materialize, build())
