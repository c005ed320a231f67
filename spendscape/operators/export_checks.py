"""Line-level validation and type inference for CSV exports.

The input has one row per line: ``file_name``, ``line_no`` (the header is 1) and ``line_text``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendscape.functions import sql
from spendscape.functions.csv_fields import (
    is_in_range,
    is_plain_numeric,
    read_double,
    read_whole,
    split_fields,
)
from spendscape.functions.frames import slot_to_column_name, with_sql_columns
from spendscape.functions.validity import is_missing
from spendscape.schema import FEATURES, HOLDER_COLUMNS, HOLDER_SCHEMA
from spendscape.sources.exports import (
    FIELD_EXPRS,
    align_fields_by_header,
    with_holder_columns,
)

_IS_DATA_LINE = "line_no > 1 AND trim(line_text) != ''"
# Ordered from narrowest to widest: each type can hold all values of those before it.
_WIDENING_TYPES = ("int", "bigint", "double", "string")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that holds all ``value_count`` values, per file and column.

    ``blocks_fit`` flags a feature inferred as a string, which a single invalid value can cause.
    """
    num_columns = len(HOLDER_COLUMNS)
    # Pad the fields so every column appears in the result, even for a header-only file.
    fields_expr = f"if({_IS_DATA_LINE}, {split_fields('line_text')}, array())"
    padded_expr = f"slice(concat({fields_expr}, array_repeat('', {num_columns})), 1, {num_columns})"
    # Index into _WIDENING_TYPES. Checking for a decimal point avoids two casts for most doubles.
    type_rank = f"""CASE WHEN field = '' THEN NULL
                         WHEN ({is_in_range(read_double("field", "plain"))}) IS NOT TRUE THEN 3
                         WHEN contains(field, '.') THEN 2
                         WHEN isnotnull({read_whole("field", "plain")}) THEN 0
                         WHEN isnotnull({read_whole("field", "plain", "bigint")}) THEN 1
                         ELSE 2 END"""
    inferred_type = sql.item_at("nvl(widest, 3)", map(sql.text, _WIDENING_TYPES))
    return (
        with_sql_columns(
            lines_df,
            {"plain": is_plain_numeric("substr(line_text, instr(line_text, ','))")},
        )
        .selectExpr("file_name", "plain", f"posexplode({padded_expr}) AS (slot, field)")
        .withColumn("plain", expr("plain AND slot > 0"))
        .groupBy("file_name", "slot")
        .agg(
            expr("count_if(field != '') AS value_count"),
            expr(f"max({type_rank}) AS widest"),
        )
        .select(
            "file_name",
            slot_to_column_name(HOLDER_COLUMNS).alias("column_name"),
            "value_count",
            expr(inferred_type).alias("inferred_type"),
            expr("slot > 0 AND widest <=> 3").alias("blocks_fit"),
        )
    )


def validate_lines(lines_df: DataFrame, by_name: bool = False) -> DataFrame:
    """Validate data lines, adding the typed holder columns, ``reason`` and ``column_name``.

    ``reason`` is null for a valid line, otherwise the first of ``field_count``, ``bad_number`` and
    ``missing_value`` that applies. ``column_name`` is the leftmost column with that error.
    With ``by_name``, each file's header determines the column positions and expected field count.
    """
    data_df = lines_df.filter(_IS_DATA_LINE)
    if by_name:
        fields_df = align_fields_by_header(
            data_df, lines_df.filter("line_no = 1"), "file_name"
        )
    else:
        fields_df = with_sql_columns(data_df, {"fields": split_fields("line_text")})
        fields_df = with_sql_columns(
            fields_df, {"misshapen": f"size(fields) != {len(HOLDER_COLUMNS)}"}
        )
    parse_error_checks = {
        name: f"isnull({name}) AND {FIELD_EXPRS[name]} != ''" for name in FEATURES
    }
    error_exprs = {
        "unreadable": _first_match_name_sql(parse_error_checks),
        "missing": _first_match_name_sql(
            {field.name: is_missing(field) for field in HOLDER_SCHEMA}
        ),
    }
    return with_sql_columns(with_holder_columns(fields_df), error_exprs).selectExpr(
        "file_name",
        "line_no",
        "line_text",
        """CASE WHEN misshapen THEN 'field_count'
                WHEN unreadable IS NOT NULL THEN 'bad_number'
                WHEN missing IS NOT NULL THEN 'missing_value' END AS reason""",
        "if(misshapen, NULL, coalesce(unreadable, missing)) AS column_name",
        *HOLDER_COLUMNS,
    )


def _first_match_name_sql(conditions: dict[str, str]) -> str:
    """Build SQL that returns the name of the first true condition, or null if none is true."""
    branches = [
        f"WHEN {condition} THEN {sql.text(name)}"
        for name, condition in conditions.items()
    ]
    return f"CASE {' '.join(branches)} END"
