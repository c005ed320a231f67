"""Segment history derived from the monthly snapshot feed.

The feed contains duplicates and corrections. ``get_latest_versions`` deduplicates it by holder and
period, so a window partitioned by holder has at most one row per period, even after redeliveries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    max_by,
    when,
    xxhash64,
)

from spendscape.functions.frames import get_latest_rows
from spendscape.operators.quantiles import exact_quantiles
from spendscape.operators.spending import HIGH_QUANTILE, LOW_QUANTILE
from spendscape.schema import KEY, NO_SEGMENT, VERSION_ORDER
from spendscape.sources.scratch import broadcast_if_small, materialize

# The period comes first so that storing rows in key order enables data skipping by period.
PERIOD_KEY = ("period_end", KEY)

# HyperLogLog sketches with 2 ** 14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def get_latest_versions(snapshots_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the key and ``columns`` of the latest snapshot version for each holder and period.

    Score the snapshots first: only the selected columns go through the shuffle.
    """
    selected_df = snapshots_df.select(*PERIOD_KEY, *VERSION_ORDER, *columns)
    return get_latest_rows(selected_df, PERIOD_KEY, VERSION_ORDER).drop(*VERSION_ORDER)


def count_segment_transitions(periods_df: DataFrame) -> DataFrame:
    """Count holders per period and segment transition, including self-transitions.

    ``from_segment`` is the segment in the holder's previous recorded period, or ``NO_SEGMENT``.
    """
    source_window = Window.partitionBy("period_end", "from_segment")
    return (
        periods_df.withColumn(
            "from_segment", lag("segment", 1, NO_SEGMENT).over(_holder_period_window())
        )
        .groupBy("period_end", "from_segment", col("segment").alias("to_segment"))
        .agg(count("*").alias("holders"))
        .withColumn("from_share", col("holders") / F.sum("holders").over(source_window))
    )


def build_segment_intervals(periods_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per holder and run of periods in the same segment.

    Missing months do not end an interval. Each interval is valid from its first period until the
    next interval starts, and the last one is current.
    """
    valid_to = lead("valid_from").over(Window.partitionBy(KEY).orderBy("valid_from"))
    return (
        _runs(periods_df, "segment")
        .withColumn("valid_to", valid_to)
        .selectExpr(
            KEY,
            "valid_from",
            "valid_to",
            "segment",
            "periods",
            "isnull(valid_to) AS is_current",
        )
    )


def segment_mix(periods_df: DataFrame, programs_df: DataFrame) -> DataFrame:
    """Roll up holders and purchases per period and segment by program, by tier and overall."""
    program_totals_df = periods_df.groupBy("period_end", "program_id", "segment").agg(
        count("*").alias("holders"), F.sum("purchases").alias("purchases")
    )
    unit_by_grain = create_map(
        *(lit("program"), _label_or_unknown("program_id")),
        *(lit("tier"), _label_or_unknown("tier")),
        *(lit("book"), lit("all")),
    )
    group_cols = ["period_end", "grain", "unit"]
    share = col("holders") / F.sum("holders").over(Window.partitionBy(*group_cols))
    return (
        program_totals_df.join(
            programs_df.select("program_id", "tier"), "program_id", "left"
        )
        .select("*", explode(unit_by_grain).alias("grain", "unit"))
        .groupBy(*group_cols, "segment")
        .agg(
            F.sum("holders").alias("holders"),
            F.sum("purchases").alias("total_purchases"),
        )
        .select(
            *group_cols,
            "segment",
            "holders",
            share.alias("holder_share"),
            "total_purchases",
        )
    )


def estimate_distinct_holders(scored_df: DataFrame) -> DataFrame:
    """Estimate each segment's all-time distinct holders, per program and overall (``all``).

    Builds one HyperLogLog sketch per program and segment, then merges them for the overall counts.
    """
    # Hash the key because sketches ignore empty strings.
    sketches_df = scored_df.groupBy("program_id", "segment").agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(KEY), _SKETCH_BITS).alias("sketch"),
    )
    return (
        sketches_df.withColumn(
            "unit", explode(array(_label_or_unknown("program_id"), lit("all")))
        )
        .groupBy("unit", "segment")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("holders_estimate"),
        )
    )


def find_persistent_underspenders(periods_df: DataFrame, min_run: int = 3) -> DataFrame:
    """Find holders with a high limit and low purchases in at least ``min_run`` consecutive periods.

    The high and low thresholds are exact quantiles computed within each period.
    """
    periods_df = materialize(
        periods_df.select(*PERIOD_KEY, "credit_limit", "purchases")
    )
    quantiles_df = exact_quantiles(
        periods_df,
        ["credit_limit", "purchases"],
        {"low": LOW_QUANTILE, "high": HIGH_QUANTILE},
        ["period_end"],
    )
    thresholds_df = (
        broadcast_if_small(quantiles_df)
        .groupBy("period_end")
        .agg(
            expr("max(if(measure = 'credit_limit', high, NULL)) AS high_limit"),
            expr("max(if(measure = 'purchases', low, NULL)) AS low_spend"),
        )
    )
    flags_df = periods_df.join(thresholds_df, "period_end").selectExpr(
        *PERIOD_KEY, "credit_limit >= high_limit AND purchases <= low_spend AS flagged"
    )
    flagged_periods = when(col("flagged"), col("periods"))
    return (
        _runs(flags_df, "flagged")
        .groupBy(KEY)
        .agg(
            F.sum("periods").cast("int").alias("periods"),
            F.sum(flagged_periods).cast("int").alias("flagged_periods"),
            F.max(flagged_periods).alias("longest_run"),
            max_by("flagged", "valid_from").alias("still_flagged"),
        )
        .filter(col("longest_run") >= min_run)
    )


def _holder_period_window() -> WindowSpec:
    return Window.partitionBy(KEY).orderBy("period_end")


def _label_or_unknown(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit("unknown"))


def _runs(periods_df: DataFrame, state_col: str) -> DataFrame:
    """Collapse a holder's consecutive periods with the same ``state_col`` value into one row."""
    has_changed = ~col(state_col).eqNullSafe(
        lag(state_col).over(_holder_period_window())
    )
    run_start = F.max("changed_on").over(_holder_period_window())
    return (
        periods_df.withColumn("changed_on", when(has_changed, col("period_end")))
        .withColumn("valid_from", run_start)
        .groupBy(KEY, "valid_from", state_col)
        .agg(count("*").cast("int").alias("periods"))
    )
