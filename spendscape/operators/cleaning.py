"""Row filtering and missing-value imputation for model input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.types import NumericType

from spendscape.errors import InputError
from spendscape.functions import sql
from spendscape.functions.frames import require_columns, with_sql_columns
from spendscape.functions.validity import is_finite, is_missing
from spendscape.schema import FEATURES, KEY


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true where none of ``columns`` (default: all) is null or NaN."""
    fields = [df.schema[name] for name in columns or df.columns]
    return expr(f"NOT ({' OR '.join(map(is_missing, fields))})")


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN. Infinite and out-of-range values are kept."""
    return df.filter(is_complete(df, columns))


def is_usable(
    df: DataFrame, key: str = KEY, features: Sequence[str] = FEATURES
) -> Column:
    """Return a predicate: true for a non-null key and all-finite features, else false or null."""
    require_columns(df, [key, *features])
    fields = [df.schema[name] for name in features]
    non_numeric = [
        field.name for field in fields if not isinstance(field.dataType, NumericType)
    ]
    if non_numeric:
        raise InputError(f"these features are not numeric: {', '.join(non_numeric)}")
    return expr(" AND ".join([f"isnotnull({sql.quote(key)})", *map(is_finite, fields)]))


def filter_usable_rows(
    df: DataFrame, key: str = KEY, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows usable for fitting and scoring. Duplicate rows and keys are kept."""
    return df.filter(is_usable(df, key, features))


def row_count_aggregates(condition: Column) -> list[Column]:
    """Build the ``rows_read`` and ``rows_kept`` aggregates for a filter condition."""
    return [count("*").alias("rows_read"), count_if(condition).alias("rows_kept")]


def row_counts(df: DataFrame) -> DataFrame:
    """Count rows before (``rows_read``) and after (``rows_kept``) ``drop_incomplete``."""
    return df.agg(*row_count_aggregates(is_complete(df)))


def impute_missing(df: DataFrame, fill_values: dict[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinite values with their column's fill value.

    Imputed columns are cast to double, and ``filled_count`` counts the values replaced per row.
    """
    finite_checks = {name: is_finite(df.schema[name]) for name in fill_values}
    imputed_exprs = {
        name: f"if({finite_checks[name]}, double({sql.quote(name)}), {sql.number(fill_value)})"
        for name, fill_value in fill_values.items()
    }
    count_expr = " + ".join(f"if({check}, 0, 1)" for check in finite_checks.values())
    return with_sql_columns(df, {**imputed_exprs, "filled_count": count_expr})
