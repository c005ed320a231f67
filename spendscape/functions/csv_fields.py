"""SQL expressions for splitting CSV lines and strictly parsing their fields.

Spark's built-in casts also accept values such as ``Infinity``, ``1d``, ``0x1p3`` or padded numbers.
In an export these are malformed, so each field must match a pattern before it is cast.
"""

from spendscape.functions import sql

_INTEGER_PATTERN = sql.text(r"^[+-]?[0-9]++\z")
_DECIMAL_OR_NAN_PATTERN = sql.text(
    r"^(?:[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"
)
# A field and its trailing comma. Quoted fields end at the next quote, others at the next comma.
_FIELD_PATTERN = sql.text(r'"?((?<=")[^"]*+|[^,]*+)"?,')


def split_fields(line: str) -> str:
    """Split a line into an array of fields, keeping quoted commas and removing enclosing quotes."""
    quoted_split = f"regexp_extract_all({line} || ',', {_FIELD_PATTERN}, 1)"
    return f"""if(contains({line}, '"'), {quoted_split}, split({line}, ','))"""


def is_plain_numeric(text: str) -> str:
    """Check that ``text`` has only digits, periods and commas, which all casts parse strictly.

    Nearly all lines pass, so this fast path replaces a regex match per field with one per line.
    """
    return f"{text} NOT RLIKE '[^0-9.,]'"


def read_whole(field: str, plain: str, data_type: str = "int") -> str:
    """Parse an optionally signed integer as ``data_type``. Invalid text or overflow yields null.

    ``plain`` is a predicate that must imply ``is_plain_numeric`` for the field.
    """
    return _cast_if_matching(field, plain, _INTEGER_PATTERN, data_type)


def read_double(field: str, plain: str) -> str:
    """Parse a decimal or ``NaN`` as a double. Invalid text yields null and overflow infinity."""
    return _cast_if_matching(field, plain, _DECIMAL_OR_NAN_PATTERN, "double")


def is_in_range(value: str) -> str:
    """Check that a result of ``read_whole`` or ``read_double`` is finite or NaN."""
    return f"abs(double({value})) != double('inf')"


def _cast_if_matching(field: str, plain: str, pattern: str, data_type: str) -> str:
    """Cast a plain or matching field. Skip empty fields to avoid the cost of an exception each."""
    is_parsable = f"{plain} AND {field} != '' OR {field} RLIKE {pattern}"
    return f"try_cast(if({is_parsable}, {field}, NULL) AS {data_type})"
