"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair is hashed to a score, and the key is assigned to the highest-scoring shard.
A score does not depend on the other shards, so adding, removing or reweighting a shard moves
records only into or out of that shard, and only as many as its new share requires.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    ln,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from spendscape.errors import InputError
from spendscape.llm.frames import quoted_col, materialize_lookup, unique_column_name


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard ID for ``key``. Shard i receives keys in proportion to ``weights[i]``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    widening their type does not change the assignment. Null is treated as a regular key. Ties go
    to the higher shard ID.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise InputError("shard weights must be finite, not negative and not all zero")
    active_shards = lit([shard for shard, weight in enumerate(weights) if weight])
    active_weights = lit([float(weight) for weight in weights if weight])

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return struct((ln(uniform) / weight).alias("bid"), shard.alias("shard"))

        return array_max(zip_with(active_shards, active_weights, score_shard))["shard"]

    # Mapping over a one-element array hashes the key once rather than once per shard.
    return transform(array(xxhash64(key.cast("string"))), select_shard)[0]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key_col: str = "doc_id",
    tiebreaker_cols: Sequence[str] = (),
    cells_per_shard: int = 1024,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row index within the shard.

    Slot order is based on a hash of the key and ``tiebreaker_cols``, so it is pseudorandom but
    deterministic. The hash splits each shard into ``cells_per_shard`` buckets, which are counted
    and then numbered independently so that no task sorts a whole shard. Set ``tiebreaker_cols``
    when many rows share a key.

    Rows that are equal on all of these columns, including nulls, get adjacent slots in arbitrary
    order. Existing ``shard`` and ``slot`` columns are overwritten and other columns are preserved.
    Empty input produces empty output.
    """
    sort_cols = [quoted_col(name) for name in (key_col, *tiebreaker_cols)]
    bucket_col = unique_column_name(df, "cell")
    offset_col = unique_column_name(df, "offset")
    bucketed_df = df.withColumns(
        {
            "shard": shard_for_key(quoted_col(key_col), weights),
            bucket_col: pmod(xxhash64(*sort_cols), lit(cells_per_shard)),
        }
    )
    counts_df = bucketed_df.groupBy("shard", bucket_col).count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - col("count")
    offsets_df = counts_df.select(
        struct("shard", bucket_col, bucket_offset.alias("earlier")).alias(offset_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(*sort_cols)
    )
    join_condition = [
        col(name) == col(offset_col)[name] for name in ("shard", bucket_col)
    ]
    joined_df = bucketed_df.withColumn("slot", row_number - 1).join(
        materialize_lookup(offsets_df), join_condition, "left"
    )
    return joined_df.withColumn("slot", col(offset_col)["earlier"] + col("slot")).drop(
        bucket_col, offset_col
    )


def write_shards(
    df: DataFrame, output_dir: str, weights: Sequence[float], key_col: str = "doc_id"
) -> None:
    """Write ``df`` as Parquet under ``output_dir/shard=<n>``. ``output_dir`` must not exist yet.

    Large shards are split across tasks and files.
    """
    sharded_df = df.withColumn("shard", shard_for_key(quoted_col(key_col), weights))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
