"""Compute exact quantiles without sorting a group or collecting its values in one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here the first
pass builds a histogram with logarithmic buckets to locate the bucket containing each target
rank. Later passes split only those buckets, until each holds a single distinct value. Only
bucket counts are shuffled, so frequent ties and skewed groups add no cost. Amounts in cents
usually take two passes, and no column of doubles takes more than five.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spendscape.functions import sql
from spendscape.functions.frames import unpivot_columns, slot_to_column_name
from spendscape.sources.scratch import broadcast_if_small, materialize_lookup

# Monotonic in the value, because the logarithm of any positive double is greater than -746.
_INITIAL_BUCKET_EXPR = (
    "if(value = 0, 0, floor(signum(value) * (ln(abs(value)) + 746) * 64))"
)
_REFINED_BUCKET_EXPR = "floor((value - low) / (high - low) * 65536)"

# Group-level statistics derived from the first pass's buckets.
_SUMMARY_AGGREGATES = {
    "n": "sum(rows)",
    "total": "sum(sum)",
    "min_value": "min(low)",
    "max_value": "max(high)",
}


class GroupingSets(NamedTuple):
    """Multiple groupings of the same rows.

    Attributes:
        labels: The columns that hold a row's group under each grouping.
        stack: Unpivots a DataFrame with ``labels`` into one row per grouping, with the grouping
            columns and the given pass-through columns.
    """

    labels: Sequence[str]
    stack: Callable[[DataFrame, Sequence[str]], DataFrame]


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the values at the given ascending ranks for each column and group.

    Args:
        df: The input rows. Null, NaN and infinite values are excluded from their column's ranking.
        columns: The numeric columns to rank.
        ranks: SQL expressions for 1-based ranks, in terms of the value count ``n``.
        group_cols: Grouping columns.

    Returns:
        ``group_cols``, the column name as ``measure``, ``n`` and ``values``, an array in the same
        order as ``ranks``. The result is already materialised.
    """
    return materialize_lookup(
        _compute_order_statistics(df, columns, ranks, group_cols).select(
            *group_cols, "measure", "n", "values"
        )
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles by linear interpolation at index ``p * (n - 1)`` of the sorted values.

    Returns ``group_cols``, the column name as ``measure`` and one column per named probability.
    """
    return describe_columns(df, columns, probabilities, group_cols).drop(
        *_SUMMARY_AGGREGATES
    )


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
    grouping_sets: GroupingSets | None = None,
) -> DataFrame:
    """Compute ``exact_quantiles`` plus ``n``, ``total``, ``min_value`` and ``max_value``.

    The additional statistics need no extra pass. With ``grouping_sets``, the first pass counts
    each value once for all of its groups.
    """
    ranks, quantile_exprs = [], []
    for i, (name, probability) in enumerate(probabilities.items()):
        if not 0 <= probability <= 1:
            raise ValueError(f"{name} is not a probability: {probability}")
        # Use integer arithmetic so that, for example, p = 1/3 and n - 1 = 3 give exactly index 1.
        numer, denom = (
            Fraction(probability).limit_denominator(100_000).as_integer_ratio()
        )
        scaled_index = f"({numer} * (n - 1))"
        ranks += [
            f"{scaled_index} div {denom} + 1",
            f"({scaled_index} + {denom - 1}) div {denom} + 1",
        ]
        lower = f"values[{2 * i}]"
        upper = f"values[{2 * i + 1}]"
        weight = f"({scaled_index} % {denom} / {denom})"
        quantile_exprs.append(
            f"{lower} + {weight} * ({upper} - {lower}) AS {sql.quote(name)}"
        )
    stats_df = _compute_order_statistics(df, columns, ranks, group_cols, grouping_sets)
    return materialize_lookup(
        stats_df.selectExpr(
            *map(sql.quote, group_cols),
            "measure",
            *quantile_exprs,
            *_SUMMARY_AGGREGATES,
        )
    )


def column_quantiles(df: DataFrame, probabilities: Mapping[str, float]) -> dict:
    """Return one exact quantile per named column over all rows, or ``None`` if it has no values."""
    aliases = {p: f"q{i}" for i, p in enumerate(dict.fromkeys(probabilities.values()))}
    quantiles_df = exact_quantiles(
        df, list(probabilities), {name: p for p, name in aliases.items()}
    )
    rows_by_column = {row.measure: row for row in quantiles_df.collect()}
    return {
        column: rows_by_column[column][aliases[p]] if column in rows_by_column else None
        for column, p in probabilities.items()
    }


def _compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[str],
    group_cols: Sequence[str],
    grouping_sets: GroupingSets | None = None,
) -> DataFrame:
    keys = [*group_cols, "slot"]
    label_cols = grouping_sets.labels if grouping_sets else group_cols
    values_df = unpivot_columns(df, columns, label_cols).filter(
        "abs(value) < double('inf')"
    )
    buckets_df = _aggregate_buckets(
        values_df, [*label_cols, "slot"], _INITIAL_BUCKET_EXPR
    )
    if grouping_sets:
        values_df = grouping_sets.stack(values_df, ["slot", "value"])
        merge_fns = {"rows": F.sum, "sum": F.sum, "low": F.min, "high": F.max}
        grouped = grouping_sets.stack(
            buckets_df, ["slot", "bucket", *merge_fns]
        ).groupBy(*keys, "bucket")
        buckets_df = grouped.agg(
            *(merge(name).alias(name) for name, merge in merge_fns.items())
        )
    window = Window.partitionBy(*keys)
    target_ranks = sql.array(f"bigint({rank})" for rank in ranks)
    buckets_df = buckets_df.withColumns(
        {name: expr(e).over(window) for name, e in _SUMMARY_AGGREGATES.items()}
    )
    buckets_df = buckets_df.selectExpr(
        "*", f"posexplode({target_ranks}) AS (target, position)"
    )
    brackets_df = materialize_lookup(_find_target_buckets(buckets_df, keys))
    is_local = brackets_df.isLocal()
    resolved_df = brackets_df.filter("low = high")
    while not brackets_df.filter("low < high").isEmpty():
        brackets_df = materialize_lookup(_refine_brackets(values_df, brackets_df, keys))
        resolved_df = resolved_df.unionByName(brackets_df.filter("low = high"))
    values_expr = sql.array(
        f"max(if(target = {i}, low, NULL))" for i in range(len(ranks))
    )
    return (
        (resolved_df.coalesce(1) if is_local else resolved_df)
        .groupBy(*keys, *_SUMMARY_AGGREGATES)
        .agg(expr(values_expr).alias("values"))
        .select(
            *group_cols,
            slot_to_column_name(columns).alias("measure"),
            *_SUMMARY_AGGREGATES,
            "values",
        )
    )


def _aggregate_buckets(
    values_df: DataFrame, keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Compute the row count, sum, minimum and maximum of each bucket."""
    agg_exprs = (
        "count(*) AS rows",
        "sum(value) AS sum",
        "min(value) AS low",
        "max(value) AS high",
    )
    return values_df.groupBy(*keys, expr(bucket_expr).alias("bucket")).agg(
        *map(expr, agg_exprs)
    )


def _find_target_buckets(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the bucket containing each target rank and the target's position within it."""
    running_count = F.sum("rows").over(
        Window.partitionBy(*keys, "target").orderBy("bucket")
    )
    ranked_df = buckets_df.withColumn(
        "position", col("position") - running_count + col("rows")
    )
    return ranked_df.filter("position BETWEEN 1 AND rows").select(
        *keys, *_SUMMARY_AGGREGATES, "target", "position", "low", "high"
    )


def _refine_brackets(
    values_df: DataFrame, brackets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each bracket that spans multiple values to the sub-bucket containing its target."""
    unresolved_df = broadcast_if_small(brackets_df).filter("low < high")
    key_conditions: list[Column] = [
        values_df[key].eqNullSafe(unresolved_df[key]) for key in keys
    ]
    matched_df = values_df.join(
        unresolved_df, [*key_conditions, expr("value >= low AND value <= high")]
    )
    matched_df = matched_df.select(unresolved_df["*"], "value")
    buckets_df = _aggregate_buckets(
        matched_df,
        [*keys, *_SUMMARY_AGGREGATES, "target", "position"],
        _REFINED_BUCKET_EXPR,
    )
    return _find_target_buckets(buckets_df, keys)
