"""SQL string builders for arithmetic that repeats per feature or per segment.

Scoring a row takes a few hundred operators. With ``Column`` objects, each one is a JVM round
trip; as a SQL string, the whole expression takes a single call.
"""

import math
from collections.abc import Iterable, Sequence


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Format ``value`` as an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """Format ``value`` as a double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def total(terms: Iterable[str]) -> str:
    """Build the sum of ``terms``, or 0 if there are none."""
    return " + ".join(terms) or "0D"


def array(items: Iterable[str]) -> str:
    """Build an array expression from ``items``."""
    return f"array({', '.join(items)})"


def item_at(index: str, items: Iterable[str]) -> str:
    """Build an expression that selects the item at the zero-based ``index``."""
    return f"{array(items)}[{index}]"


def least_or_greatest(function_name: str, terms: Sequence[str]) -> str:
    """Build a ``least`` or ``greatest`` call. Return a single term as is, since Spark needs two."""
    return terms[0] if len(terms) == 1 else f"{function_name}({', '.join(terms)})"


def position_of(value: str, candidates: Sequence[str]) -> str:
    """Find the zero-based index of the first candidate equal to ``value``. A match must exist."""
    branches = " ".join(
        f"WHEN {item} = {value} THEN {i}" for i, item in enumerate(candidates)
    )
    return f"CASE {branches} END"
