"""Spending analysis: segment rankings, top spenders and underspenders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, desc, lit, rank, sqrt, try_divide

from spendscape.functions.frames import top_n_per_group
from spendscape.operators.quantiles import column_quantiles
from spendscape.schema import KEY
from spendscape.session import cached

# "Low" is at or below the first of these quantiles and "high" at or above the second.
LOW_QUANTILE = 0.25
HIGH_QUANTILE = 0.75

# Maps each underspender category to the column that measures its spending capacity.
CAPACITY_MEASURES = {
    "high_limit_low_spend": "credit_limit",
    "high_balance_low_spend": "balance",
}


def rank_segments(labelled_df: DataFrame) -> DataFrame:
    """Return purchases, purchase share and rank by mean purchases per ``model`` and ``segment``."""
    model_window = Window.partitionBy("model")
    return (
        labelled_df.groupBy("model", "segment")
        .agg(
            F.count("*").alias("holders"),
            avg("purchases").alias("avg_purchases"),
            F.sum("purchases").alias("total_purchases"),
        )
        .withColumns(
            {
                "purchase_share": try_divide(
                    "total_purchases", F.sum("total_purchases").over(model_window)
                ),
                "spend_rank": rank().over(model_window.orderBy(desc("avg_purchases"))),
            }
        )
    )


def segments_by_mean(labelled_df: DataFrame, measure: str) -> list[int]:
    """Return one model's non-empty segment IDs, sorted by ascending mean of ``measure``."""
    means = labelled_df.groupBy("segment").agg(avg(measure).alias("mean")).collect()
    return [
        row.segment for row in sorted(means, key=lambda row: (row.mean, row.segment))
    ]


def underspending_conditions(
    holders_df: DataFrame,
    capacity_cols: Sequence[str],
    low_quantile: float = LOW_QUANTILE,
    high_quantile: float = HIGH_QUANTILE,
) -> dict[str, Column]:
    """Build a predicate per capacity column that matches high capacity and low purchases.

    The exact quantiles of ``holders_df`` are inlined as literals to allow predicate pushdown.
    """
    with cached(holders_df.select("purchases", *capacity_cols)) as measures_df:
        thresholds = column_quantiles(
            measures_df,
            {"purchases": low_quantile, **dict.fromkeys(capacity_cols, high_quantile)},
        )
    is_low_spend = col("purchases") <= lit(thresholds["purchases"])
    return {
        name: is_low_spend & (col(name) >= lit(thresholds[name]))
        for name in capacity_cols
    }


def top_spenders(labelled_df: DataFrame, count: int = 100) -> DataFrame:
    """Return each segment's top spenders with their cumulative share of its purchases."""
    purchases_df = labelled_df.select("segment", KEY, "purchases")
    totals_df = purchases_df.groupBy("segment").agg(F.sum("purchases").alias("total"))
    running_total = F.sum("purchases").over(
        Window.partitionBy("segment").orderBy("place")
    )
    return (
        top_n_per_group(purchases_df, ["segment"], [desc("purchases"), asc(KEY)], count)
        .withColumn("running", running_total)
        .join(totals_df, "segment")
        .selectExpr(
            "segment",
            "place",
            KEY,
            "purchases",
            "try_divide(running, total) AS cumulative_share",
        )
    )


def find_representative_holders(
    labelled_df: DataFrame, measures: Sequence[str], count: int = 10
) -> DataFrame:
    """Return the rows nearest to each k-means centre, with their ``distance`` and ``measures``."""
    output_cols = ["distance", KEY, *measures]
    distances_df = labelled_df.withColumn("distance", sqrt("squared_distance")).select(
        "segment", *output_cols
    )
    nearest_df = top_n_per_group(
        distances_df, ["segment"], [asc(name) for name in output_cols], count
    )
    return nearest_df.select("segment", "place", *output_cols)
