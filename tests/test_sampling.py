"""Test that splits and samples are unbiased and independent of partitioning and row order."""

from pyspark.sql.functions import desc

from spendscape.operators.sampling import (
    sample_per_group,
    assign_fold_by_key,
    assign_split_by_key,
)
from tests.brute_force import assert_plausible_count
from tests.support import physical_plan, collect_sorted_rows


def test_splits_and_folds_depend_only_on_key(spark):
    df = spark.range(6_000).selectExpr("concat('H', id) AS key", "id % 3 AS kind")
    split_cols = {
        "side": assign_split_by_key("key", 0.7, seed=1),
        "fold": assign_fold_by_key("key", 5, seed=2),
    }
    split_df = df.withColumns(split_cols)
    assert collect_sorted_rows(split_df) == collect_sorted_rows(
        df.orderBy(desc("key")).repartition(5).withColumns(split_cols)
    )
    group_counts = (
        split_df.filter("side = 'train'").groupBy("kind", "fold").count().collect()
    )
    assert len(group_counts) == 15
    for row in group_counts:
        assert_plausible_count(row["count"], 2_000, 0.7 / 5)


def test_duplicate_rows_are_sampled_proportionally(spark):
    df = spark.range(9_003).selectExpr(
        "if(id < 9000, 'large', NULL) AS segment",
        "CASE WHEN id < 3000 THEN -1 WHEN id < 6000 THEN id div 3 ELSE least(id, 9000) END AS x",
    )
    sample = collect_sorted_rows(sample_per_group(df, ["segment"], 600))
    repartitioned_df = df.orderBy(desc("x")).repartition(3)
    assert sample == collect_sorted_rows(
        sample_per_group(repartitioned_df, ["segment"], 600)
    )
    assert sample[600:] == [(None, 9000, 1.0)] * 3
    assert {(segment, weight) for segment, _, weight in sample[:600]} == {
        ("large", 15.0)
    }
    assert_plausible_count(sum(x == -1 for _, x, _ in sample), 600, 1 / 3)
    assert_plausible_count(sum(0 < x < 2000 for _, x, _ in sample), 600, 1 / 3)


def test_sample_and_weights_use_single_scan(awkward):
    sample_df = sample_per_group(
        awkward.table("card_holders").select("tenure", "balance"), ["tenure"], 2
    )
    sample_df.collect()
    assert physical_plan(sample_df).split("Initial Plan")[0].count("FileScan") == 1
