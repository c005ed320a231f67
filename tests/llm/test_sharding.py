"""Tests for rendezvous hash sharding: distribution, rebalancing and slot assignment."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from spendscape.errors import InputError
from spendscape.llm import queries
from spendscape.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check_passthrough,
    with_passthrough_columns,
)
from tests.support import collect_sorted_rows


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_distribution_matches_weights_and_rebalancing_is_minimal(spark):
    weight_configs = [[1, 2, 5], [1, 2, 5, 2], [1, 0, 5], [1, 4, 5]]
    keys_df = spark.range(40_000, numPartitions=2)
    shards = keys_df.select(
        *(shard_for_key(col("id"), w).alias(str(w)) for w in weight_configs)
    ).toArrow()
    baseline, after_add, after_remove, after_reweight = (
        shard.to_numpy() for shard in shards.columns
    )
    for assignments, weights in zip(
        (baseline, after_add, after_remove, after_reweight), weight_configs
    ):
        assert np.bincount(assignments) / 40_000 == approx(
            np.divide(weights, sum(weights)), abs=0.01
        )
    assert set(after_add[after_add != baseline]) == {3}
    assert (
        set(baseline[after_remove != baseline])
        == set(after_reweight[after_reweight != baseline])
        == {1}
    )


def test_assignment_is_independent_of_partitioning_and_key_type(spark):
    df = spark.range(500, numPartitions=1)
    sharded_df = assign_shards(df, [1] * 3, "id", cells_per_shard=8)
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(df.repartition(5), [1] * 3, "id", (), 8)
    )
    assert sharded_df.filter(
        col("shard") != shard_for_key(col("id").cast("int"), [1] * 3)
    ).isEmpty()


def test_hot_key_rows_share_one_shard_and_span_multiple_cells(spark):
    df = spark.range(900, numPartitions=2).selectExpr(
        "greatest(id, 600) AS source", "id"
    )
    assignments = assign_shards(df, [1] * 4, "source", ["id"]).collect()
    assert_contiguous_slots(assignments)
    hot_key_rows = [row for row in assignments if row.source == 600]
    assert len({row.shard for row in hot_key_rows}) == 1
    assert max(row.slot for row in hot_key_rows) - min(
        row.slot for row in hot_key_rows
    ) > len(hot_key_rows)


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, tmp_path):
    docs = with_passthrough_columns(odd_docs, "Shard", "slot")
    rows = collect_and_check_passthrough(assign_shards(docs, [1, 1, 1]))
    assert_contiguous_slots(rows)
    assignments = {(row["doc_id"], row["shard"]) for row in rows}
    assert len(assignments) == len(dict(assignments))
    write_shards(docs, str(tmp_path / "shards"), [1, 1, 1])
    written = collect_and_check_passthrough(
        spark.read.parquet(str(tmp_path / "shards"))
    )
    assert {(row["doc_id"], row["shard"]) for row in written} == assignments
    assert assign_shards(no_docs, [1]).collect() == []


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(InputError):
        shard_for_key(col("id"), weights)


def test_query_returns_valid_shard_layout(spark, corpus_dir, corpus):
    result = collect_by_id(queries.shard_layout(spark, corpus_dir))
    assert result.keys() == corpus.keys()
    assert_contiguous_slots(result.values())
    assert {row["shard"] for row in result.values()} == set(range(40))
    assert (
        0 < sum(row["grown_shard"] == 40 for row in result.values()) < len(result) / 20
    )
    for doc_id, row in result.items():
        text_bytes = corpus[doc_id]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert row["law"] == "key" and row["grown_shard"] in (row["shard"], 40)
