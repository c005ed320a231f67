"""Feature drift metrics relative to a model's training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    lit,
    ln,
    try_divide,
    zip_with,
)

from spendscape.functions import sql
from spendscape.functions.frames import unpivot_columns, slot_to_column_name
from spendscape.operators.quantiles import order_statistics

# Lower bound on a bin's share, which keeps the stability index finite for empty bins.
MIN_BIN_SHARE = 1e-6


def measure_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    by: str,
    num_bins: int = 10,
) -> DataFrame:
    """Compute per-feature drift for each ``by`` group of ``current_df`` against ``baseline_df``.

    ``stability_index`` is the population stability index (PSI) over the baseline's exact quantile
    bins; by convention, 0.1 warrants investigation and 0.25 calls for a refit. ``mean_shift`` is
    the change in the mean, measured in baseline standard deviations.
    """
    rank_exprs = [
        f"(n * {j} + {num_bins - 1}) div {num_bins}" for j in range(1, num_bins)
    ]
    quantile_rows = order_statistics(baseline_df, features, rank_exprs).collect()
    bin_edges = {
        **dict.fromkeys(features, ()),
        **{row.measure: row["values"] for row in quantile_rows},
    }
    baseline_stats_df = _compute_distributions(
        baseline_df, bin_edges, num_bins
    ).selectExpr(
        "slot",
        "shares AS base_shares",
        "mean AS base_mean",
        "deviation AS base_deviation",
    )
    psi_terms = zip_with("shares", "base_shares", lambda q, p: (q - p) * ln(q / p))
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    mean_shift = try_divide(col("mean") - col("base_mean"), "base_deviation")
    return (
        _compute_distributions(current_df, bin_edges, num_bins, by)
        .join(baseline_stats_df, "slot", "left")
        .withColumn("feature", slot_to_column_name(features))
        .select(
            by,
            "feature",
            "holders",
            psi.alias("stability_index"),
            mean_shift.alias("mean_shift"),
        )
    )


def _compute_distributions(
    df: DataFrame, bin_edges: Mapping[str, Sequence[float]], num_bins: int, *by: str
) -> DataFrame:
    """Compute ``holders``, bin ``shares``, ``mean`` and ``deviation`` per group and feature slot.

    Values are centred on the feature's middle bin edge. This keeps the sum of squares numerically
    stable, and the offset cancels out of any difference of means.
    """
    edges_expr = sql.item_at(
        "slot", (sql.array(map(sql.number, edges)) for edges in bin_edges.values())
    )
    # Bins between duplicate edges are empty in every dataset and do not contribute to the PSI.
    bin_expr = " + ".join(f"int(get(cuts, {j}) < value)" for j in range(num_bins - 1))
    centered_value = col("value") - get("cuts", (num_bins - 1) // 2)
    shares_expr = sql.array(
        f"greatest(sum(if(bin = {j}, rows, 0)) / sum(rows), {sql.number(MIN_BIN_SHARE)})"
        for j in range(num_bins)
    )
    scatter_expr = "sum(squares) - sum(total) * sum(total) / sum(rows)"
    return (
        unpivot_columns(df, list(bin_edges), by)
        .withColumn("cuts", expr(edges_expr))
        .groupBy(*by, "slot", expr(f"{bin_expr} AS bin"))
        .agg(
            count("*").alias("rows"),
            F.sum(centered_value).alias("total"),
            F.sum(centered_value * centered_value).alias("squares"),
        )
        .groupBy(*by, "slot")
        .agg(
            F.sum("rows").alias("holders"),
            expr(f"{shares_expr} AS shares"),
            expr("sum(total) / sum(rows) AS mean"),
            expr(f"sqrt(try_divide({scatter_expr}, sum(rows) - 1)) AS deviation"),
        )
    )
