"""Helpers for building inputs, interrupting jobs and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendscape.functions.frames import create_local_df
from spendscape.sources.documents import DocumentLog


class Stopped(Exception):
    """Raised to simulate an unexpected job failure."""


@contextmanager
def stopping_before_save(commit_number: int) -> Iterator[None]:
    """Fail a job just before it commits its ``commit_number``-th model or table version."""
    original_append = DocumentLog.append
    commit_counter = count(1)

    def append_or_fail(log: DocumentLog, document) -> None:
        if next(commit_counter) == commit_number:
            raise Stopped
        original_append(log, document)

    with patch.object(DocumentLog, "append", append_or_fail):
        yield


def make_points_df(spark: SparkSession, points, partitions: int = 3) -> DataFrame:
    """Create a DataFrame of points with columns ``x`` and ``y``."""
    rows = [(float(x), float(y)) for x, y in points]
    return create_local_df(spark, rows, "x double, y double").repartition(partitions)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a tolerance of 1e-9.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-wise Python UDFs."""
    plan = physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def _column_types(table: pa.Table) -> list:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list:
    return sorted((list(row.values()) for row in table.to_pylist()), key=_sort_key)


def _sort_key(row: list) -> tuple:
    """Order by exact values, then rounded doubles, so floating-point noise only breaks ties."""
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    doubles = [
        value for value in values if isinstance(value, float) and math.isfinite(value)
    ]
    exact = [
        "" if isinstance(v, float) and math.isfinite(v) else repr(v) for v in values
    ]
    return exact, [round(value, 5) for value in doubles], doubles


def _is_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
