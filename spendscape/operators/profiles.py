"""Descriptive statistics for each segment, in the features' original units.

Unless noted, the input contains each valid row once per ``model``, with that model's ``segment``.
Rows are aggregated map-side; only per-segment totals are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    lit,
    row_number,
    try_divide,
    var_pop,
    when,
)

from spendscape.functions import sql
from spendscape.functions.frames import (
    partition_salt,
    unpivot_columns,
    slot_to_column_name,
)
from spendscape.functions.scores import zero_if_negligible
from spendscape.models import ModelPair
from spendscape.operators.quantiles import (
    GroupingSets,
    describe_columns,
    exact_quantiles,
)
from spendscape.schema import NO_SEGMENT
from spendscape.session import cached

_SEGMENT_KEYS = ("model", "segment")


def profile_segments(scored_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean, range, exact median and ``lift`` per model, segment and feature.

    ``lift`` is the segment mean divided by the overall mean. ``scored_df`` contains each row once,
    as returned by ``ModelPair.score``.
    """
    grouping_sets = GroupingSets(["kmeans_segment", "gmm_segment"], ModelPair.by_model)
    stats_df = describe_columns(
        scored_df, features, {"median": 0.5}, _SEGMENT_KEYS, grouping_sets
    )
    window = Window.partitionBy("model", "measure")
    mean = col("total") / col("n")
    return stats_df.select(
        *_SEGMENT_KEYS,
        col("measure").alias("feature"),
        col("n").alias("holders"),
        mean.alias("mean"),
        "min_value",
        "max_value",
        "median",
        try_divide(mean, F.sum("total").over(window) / F.sum("n").over(window)).alias(
            "lift"
        ),
    )


def rank_features(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank the features for each model by the fraction of variance explained by its segments."""
    ss_between = F.sum(col("holders") * (col("mean") - col("overall_mean")) ** 2)
    ss_within = F.sum(col("holders") * col("variance"))
    eta_squared = zero_if_negligible(
        try_divide(ss_between, ss_between + ss_within), 1e-12
    )
    rank_window = Window.partitionBy("model").orderBy(
        desc_nulls_last("explained_share"), "slot"
    )
    return (
        _segment_statistics(labelled_df, features)
        .groupBy("model", "slot", "feature")
        .agg(
            when(F.min("min_value") < F.max("max_value"), eta_squared).alias(
                "explained_share"
            )
        )
        .withColumn("place", row_number().over(rank_window))
        .drop("slot")
    )


def assign_segment_bands(
    labelled_df: DataFrame,
    measures: Sequence[str],
    cutoffs: tuple[float, float] = (1 / 3, 2 / 3),
) -> DataFrame:
    """Assign a band to the 5th and 95th percentiles of each segment and measure.

    The bands ``low``, ``medium`` and ``high`` are split at the ``cutoffs`` quantiles of all rows.
    """
    probabilities = {
        "low_cut": cutoffs[0],
        "high_cut": cutoffs[1],
        "p05": 0.05,
        "p95": 0.95,
    }
    with cached(labelled_df.select(*_SEGMENT_KEYS, *measures)) as measures_df:
        quantiles_df = exact_quantiles(
            _with_overall_segment(measures_df), measures, probabilities, _SEGMENT_KEYS
        )
    is_overall = col("segment") == NO_SEGMENT
    thresholds_df = quantiles_df.filter(is_overall).select(
        "model", "measure", "low_cut", "high_cut"
    )
    percentiles_df = quantiles_df.filter(~is_overall).select(
        *_SEGMENT_KEYS, "measure", "p05", "p95"
    )

    def assign_band(value: Column) -> Column:
        within_low = value <= col("low_cut")
        within_medium = value <= col("high_cut")
        return when(within_low, "low").when(within_medium, "medium").otherwise("high")

    return percentiles_df.join(thresholds_df, ["model", "measure"]).select(
        *_SEGMENT_KEYS,
        "measure",
        *probabilities,
        assign_band(col("p05")).alias("band_from"),
        assign_band(col("p95")).alias("band_to"),
    )


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return each column's minimum and maximum."""
    return (
        df.agg(*(array(F.min(c), F.max(c)).alias(c) for c in columns)).first().asDict()
    )


def bin_scatter(
    labelled_df: DataFrame,
    ranges: Mapping[str, Sequence],
    y_measure: str,
    bins: int = 20,
) -> DataFrame:
    """Count rows per segment and 2D bin, keeping scatter plot data small for any input size.

    ``y_measure`` is plotted against every other measure in ``ranges``, using equal-width bins.
    """
    x_measures = [name for name in ranges if name != y_measure]

    def build_bin_expr(name: str) -> str:
        low, high = ranges[name]
        if low == high:
            return "0"
        position = f"{bins} * ({sql.quote(name)} - {sql.number(low)}) / {sql.number(high - low)}"
        return f"int(least(floor({position}), {bins - 1}))"

    x_bins = (
        f"posexplode({sql.array(map(build_bin_expr, x_measures))}) AS (slot, x_bin)"
    )
    return (
        labelled_df.selectExpr(
            *_SEGMENT_KEYS, x_bins, f"{build_bin_expr(y_measure)} AS y_bin"
        )
        .groupBy(*_SEGMENT_KEYS, "slot", "x_bin", "y_bin")
        .agg(count("*").alias("holders"))
        .withColumn("x_measure", slot_to_column_name(x_measures))
        .select("model", "x_measure", "segment", "x_bin", "y_bin", "holders")
    )


def approx_percentiles(
    labelled_df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    sketch_size: int = 8_192,
) -> DataFrame:
    """Estimate percentiles for one model's segments and overall (``NO_SEGMENT``) in one scan.

    Each ``estimate`` is a value of the feature from a KLL sketch (Karnin, Lang and Liberty, 2016).
    It is exact for up to ``sketch_size`` rows. Beyond that it has a random rank error, which is
    below ``3 / sketch_size`` of the segment's row count with 99% confidence.
    """
    ranks = sql.array(sql.number(percentile / 100) for percentile in percentiles)
    sketches_df = (
        unpivot_columns(
            labelled_df.withColumn("slice", partition_salt()),
            features,
            ["segment", "slice"],
        )
        .groupBy("segment", "slot", "slice")
        .agg(kll_sketch_agg_double("value", sketch_size).alias("sketch"))
    )
    return (
        _with_overall_segment(sketches_df)
        .groupBy("segment", "slot")
        .agg(kll_merge_agg_double("sketch").alias("sketch"))
        .withColumn("holders", kll_sketch_get_n_double("sketch"))
        .selectExpr(
            "*",
            f"posexplode(kll_sketch_get_quantile_double(sketch, {ranks})) AS (i, at)",
        )
        .select(
            "segment",
            slot_to_column_name(features).alias("feature"),
            expr(sql.item_at("i", map(str, percentiles))).alias("pct"),
            "holders",
            col("at").alias("estimate"),
        )
    )


def _with_overall_segment(labelled_df: DataFrame) -> DataFrame:
    """Emit each row twice: under its own segment and under ``NO_SEGMENT``."""
    return labelled_df.withColumn("segment", explode(array("segment", lit(NO_SEGMENT))))


def _segment_statistics(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    window = Window.partitionBy("model", "slot")
    return (
        unpivot_columns(labelled_df, features, _SEGMENT_KEYS)
        .groupBy(*_SEGMENT_KEYS, "slot")
        .agg(
            count("*").alias("holders"),
            F.sum("value").alias("total"),
            var_pop("value").alias("variance"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumns(
            {
                "feature": slot_to_column_name(features),
                "mean": col("total") / col("holders"),
                "overall_mean": F.sum("total").over(window)
                / F.sum("holders").over(window),
            }
        )
    )
