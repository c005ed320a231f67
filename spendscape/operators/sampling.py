"""Random splits, folds and samples that are reproducible across task retries and job reruns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    ln,
    rand,
    sequence,
    struct,
    when,
)

from spendscape.functions.frames import top_n_per_group
from spendscape.functions.hashing import hash_uniform

TRAIN, TEST = "train", "test"


def assign_split_by_key(key: str, train_fraction: float, seed: int) -> Column:
    """Assign each key to ``train`` or ``test``, regardless of row order or partitioning."""
    return _split_label(hash_uniform(seed, key), train_fraction)


def assign_split_by_row(train_fraction: float, seed: int) -> Column:
    """Assign each row to ``train`` or ``test``, so a frequent key cannot skew the split.

    The result depends on a row's position in its partition. Write the rows out before reusing it.
    """
    return _split_label(rand(seed), train_fraction)


def assign_fold_by_key(key: str, n_folds: int, seed: int) -> Column:
    """Assign each key to a fold from 0 to ``n_folds`` - 1."""
    return floor(hash_uniform(seed, key) * n_folds).cast("int")


def sample_per_group(
    df: DataFrame, by: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group (all rows of a smaller group) uniformly without replacement.

    Each row gets an exponentially distributed sort key from a hash of its values, and the smallest
    keys are selected, so the sample depends only on the rows and ``seed``. Duplicate rows must not
    share a key: among c copies, the i-th key exceeds the previous one by an exponential spacing
    with rate c - i + 1 (Renyi, 1953). At most ``size`` copies of a row can be selected.

    ``sample_weight`` is the number of rows in the group that each sampled row represents.
    """
    columns = df.columns

    def draw_spacing(copy_number: Column) -> Column:
        uniform = hash_uniform(seed, *columns, copy_number.cast("bigint"))
        return -ln(uniform) / (col("_copies") - copy_number + 1)

    distinct_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    # A row can be sampled only if its first copy ranks in the top ``size`` among first copies.
    candidates_df = top_n_per_group(distinct_df, by, [draw_spacing(lit(1))], size)
    copy_numbers = explode(sequence(lit(1), least("_copies", lit(size))))
    sort_key = F.sum(draw_spacing(col("_copy"))).over(
        Window.partitionBy(*by, "place").orderBy("_copy")
    )
    keyed_df = candidates_df.withColumn("_copy", copy_numbers).select(
        *columns, sort_key.alias("_arrival")
    )
    group_size = F.sum("_copies")
    weights_df = distinct_df.groupBy(struct(*by).alias("_group")).agg(
        (group_size / least(group_size, lit(size))).alias("sample_weight")
    )
    sampled_df = top_n_per_group(keyed_df, by, [asc("_arrival")], size).withColumn(
        "_group", struct(*by)
    )
    return sampled_df.join(weights_df, "_group").select(*columns, "sample_weight")


def _split_label(uniform: Column, train_fraction: float) -> Column:
    return when(uniform < train_fraction, TRAIN).otherwise(TEST)
