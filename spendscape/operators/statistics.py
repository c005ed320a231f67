"""Descriptive statistics of the features of usable rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, skewness, stddev_samp, when

from spendscape.functions import sql
from spendscape.functions.frames import (
    create_local_df,
    unpivot_columns,
    slot_to_column_name,
)
from spendscape.operators.features import feature_moments
from spendscape.operators.ranks import average_ranks
from spendscape.sources.scratch import discarding_intermediates


def describe_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's count, mean, sample stddev, min, max, share of zeros and skewness."""
    # Aggregates ignore nulls, so one null per feature preserves its row when the input is empty.
    placeholders_df = df.sparkSession.range(len(features), numPartitions=1).selectExpr(
        "int(id) AS slot", f"{sql.number(None)} AS value"
    )
    has_variance = F.min("value") < F.max("value")
    stddev = when(has_variance, stddev_samp("value")).when(count("value") > 1, 0.0)
    stats_df = (
        unpivot_columns(df, features)
        .unionByName(placeholders_df)
        .groupBy("slot")
        .agg(
            count("value").alias("row_count"),
            avg("value").alias("mean"),
            stddev.alias("std_dev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg((col("value") == 0).cast("int")).alias("zero_share"),
            when(has_variance, skewness("value")).alias("skewness"),
        )
    )
    return stats_df.select(slot_to_column_name(features).alias("feature"), "*").drop(
        "slot"
    )


@discarding_intermediates()
def correlate_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return Pearson and Spearman correlations per feature pair; null if either is constant."""
    moments = feature_moments(df, features)
    pearson = moments.correlation
    has_variance = moments.deviations > 0
    spearman = feature_moments(average_ranks(df, features), features).correlation
    rows = [
        (
            a,
            b,
            *(
                (pearson[i, j], spearman[i, j])
                if has_variance[i] and has_variance[j]
                else (None, None)
            ),
        )
        for (i, a), (j, b) in combinations(enumerate(features), 2)
    ]
    schema = "feature_a string, feature_b string, pearson double, spearman double"
    return create_local_df(df.sparkSession, rows, schema)
