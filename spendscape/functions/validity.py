"""Type-aware SQL predicates for detecting missing and non-finite values."""

from pyspark.sql.types import DoubleType, FloatType, StructField

from spendscape.functions.sql import quote


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_nan(field: StructField) -> str:
    """Check for floating-point NaN. The string "NaN" does not match."""
    return f"isnan({quote(field.name)})" if _is_floating(field) else "false"


def is_infinite(field: StructField) -> str:
    """Check for positive or negative infinity."""
    return (
        f"abs({quote(field.name)}) = double('inf')" if _is_floating(field) else "false"
    )


def is_missing(field: StructField) -> str:
    """Check for null or NaN. Infinity and empty strings do not count as missing."""
    is_null = f"isnull({quote(field.name)})"
    return f"({is_null} OR {is_nan(field)})" if _is_floating(field) else is_null


def is_finite(field: StructField) -> str:
    """Check for a finite number. Evaluates to false or null for null, NaN and infinity."""
    name = quote(field.name)
    # Spark orders NaN above infinity, so one comparison rules out both.
    return (
        f"abs({name}) < double('inf')" if _is_floating(field) else f"isnotnull({name})"
    )
