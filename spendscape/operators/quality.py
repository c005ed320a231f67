"""Data quality checks for a customer table: missing values, duplicate keys and range violations."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from spendscape.functions import sql
from spendscape.functions.frames import unpivot_columns, slot_to_column_name
from spendscape.functions.validity import is_finite, is_infinite, is_missing, is_nan
from spendscape.operators.cleaning import is_complete
from spendscape.sources.scratch import broadcast_if_small, materialize_lookup

_NULL, _NAN, _INFINITE = range(3)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and null, NaN and infinite counts, using a single scan.

    ``sole_gap_count`` counts the rows that cleaning drops because only this column is missing.
    ``total_rows`` and ``complete_rows`` describe the whole table.
    """
    fields = df.schema.fields
    missing_count = " + ".join(f"int({is_missing(field)})" for field in fields)
    states = sql.array(f"""CASE WHEN isnull({sql.quote(field.name)}) THEN {_NULL}
                 WHEN {is_nan(field)} THEN {_NAN}
                 WHEN {is_infinite(field)} THEN {_INFINITE} END""" for field in fields)
    # Nearly all rows share a missing-value pattern, so aggregate by pattern before unpivoting.
    # A zero-count placeholder keeps every column in the result when the input is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"array_repeat(int(NULL), {len(fields)}) AS states", "0 AS gaps", "0L AS rows"
    )
    conditions = {
        "null_count": f"state = {_NULL}",
        "nan_count": f"state = {_NAN}",
        "infinite_count": f"state = {_INFINITE}",
        "sole_gap_count": f"state IN ({_NULL}, {_NAN}) AND gaps = 1",
        "total_rows": "true",
        "complete_rows": "gaps = 0",
    }
    return (
        df.groupBy(expr(f"{states} AS states"), expr(f"{missing_count} AS gaps"))
        .agg(count("*").alias("rows"))
        .unionByName(placeholder_df)
        .selectExpr("*", "posexplode(states) AS (slot, state)")
        .groupBy("slot")
        .agg(
            *(
                expr(f"sum(if({cond}, rows, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
        .select(
            slot_to_column_name(df.columns).alias("column_name"),
            (col("slot") + 1).alias("column_no"),
            slot_to_column_name([data_type for _, data_type in df.dtypes]).alias(
                "data_type"
            ),
            *conditions,
        )
    )


def profile_missing_patterns(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per missing-value pattern, with the mean of each measure's finite values.

    ``gaps`` lists the missing columns in schema order, or is ``none``. Comparing the means shows
    whether dropping incomplete rows would bias the result.
    """
    name_exprs = [
        f"if({is_missing(field)}, {sql.text(field.name)}, NULL)" for field in df.schema
    ]
    means = [
        avg(when(expr(is_finite(df.schema[name])), col(name))).alias(f"avg_{name}")
        for name in measures
    ]
    patterns_df = df.groupBy(
        expr(f"concat_ws(',', {', '.join(name_exprs)})").alias("gaps")
    ).agg(count("*").alias("row_count"), *means)
    return patterns_df.select(
        expr("if(gaps = '', 'none', gaps) AS gaps"),
        "row_count",
        (col("row_count") / df.agg(count("*")).scalar()).alias("row_share"),
        *(f"avg_{name}" for name in measures),
    )


def find_duplicate_keys(
    df: DataFrame, key_col: str, features: Sequence[str]
) -> DataFrame:
    """Find duplicate keys, ignoring surrounding spaces and ASCII case.

    For each ``id_key``, returns ``row_count``, the number of distinct ``spellings`` and feature
    ``versions``, and ``complete_rows``. Only key hashes are counted over the whole table; features
    are shuffled just for hashes that repeat. Identical rows are aggregated first, which spreads a
    skewed key over many tasks.
    """
    id_key = translate(trim(key_col), ascii_lowercase, ascii_uppercase).alias("id_key")
    keyed_df = df.filter(col(key_col).isNotNull()).select(id_key, key_col, *features)
    keyed_df = keyed_df.withColumn("_hash", xxhash64("id_key"))
    duplicate_hashes_df = materialize_lookup(
        keyed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    complete_row_count = when(is_complete(df, features), col("copies")).otherwise(0)
    return (
        keyed_df.join(broadcast_if_small(duplicate_hashes_df), "_hash", "left_semi")
        .groupBy("id_key", key_col, *features)
        .agg(count("*").alias("copies"))
        .groupBy("id_key")
        .agg(
            F.sum("copies").alias("row_count"),
            count_distinct(key_col).alias("spellings"),
            count_distinct(struct(*features)).alias("versions"),
            F.sum(complete_row_count).alias("complete_rows"),
        )
        .filter("row_count > 1")
    )


def find_range_violations(
    df: DataFrame, key_col: str, ranges: Mapping[str, tuple[float | None, float | None]]
) -> DataFrame:
    """Return one row per value that is ``infinite``, or ``below`` or ``above`` its bounds.

    Bounds are inclusive, and ``None`` means unbounded. Null and NaN count as missing values rather
    than violations. ``bad_value`` is null for an infinite value.
    """
    lower, upper = (
        sql.item_at("slot", map(sql.number, bounds)) for bounds in zip(*ranges.values())
    )
    violation_expr = f"""CASE WHEN isnan(value) THEN NULL
                     WHEN abs(value) = double('inf') THEN 'infinite'
                     WHEN value < {lower} THEN 'below'
                     WHEN value > {upper} THEN 'above' END"""
    return (
        unpivot_columns(df, list(ranges), [key_col])
        .withColumn("fault", expr(violation_expr))
        .filter("fault IS NOT NULL")
        .select(
            key_col,
            slot_to_column_name(list(ranges)).alias("feature"),
            expr("if(fault = 'infinite', NULL, value) AS bad_value"),
            "fault",
        )
    )
