"""Test quantiles, ranks and top-N rows against sort-based reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc
from pytest import approx

from spendscape.functions.frames import (
    get_latest_rows,
    create_local_df,
    top_n_per_group,
)
from spendscape.operators import ranks
from spendscape.operators.profiles import approx_percentiles
from spendscape.operators.quantiles import (
    column_quantiles,
    exact_quantiles,
    order_statistics,
)
from spendscape.sources import scratch
from tests.support import physical_plan, collect_sorted_rows

RANDOM = np.random.default_rng(2)
EDGE_CASE_GROUPS = {
    "one value": [4.2],
    "mostly zeros": [0.0] * 300 + [-0.0] * 50 + list(RANDOM.lognormal(5, 2, 200)),
    "both signs": list(RANDOM.normal(size=301)),
    "neighbouring doubles": [1 + i * 2.0**-52 for i in range(100)] + [1 + 1e-8, 1.001],
    "all magnitudes": [
        sign * 10.0**power for sign in (1, -1) for power in range(-320, 308, 7)
    ],
    None: [1.0, 2.0, 3.0, 4.0],
}


@pytest.fixture
def hard_values(spark):
    rows = [
        (name, value) for name, values in EDGE_CASE_GROUPS.items() for value in values
    ]
    invalid_rows = [
        ("both signs", value) for value in (None, float("nan"), float("inf"))
    ]
    return create_local_df(spark, rows + invalid_rows, "name string, x double")


@pytest.mark.parametrize(
    "local_rows", [scratch.MAX_LOCAL_ROWS, 2], ids=["broadcast", "shuffled"]
)
def test_quantiles_are_exact(hard_values, monkeypatch, local_rows):
    monkeypatch.setattr(scratch, "MAX_LOCAL_ROWS", local_rows)
    probabilities = {"least": 0, "third": 1 / 3, "median": 0.5, "p95": 0.95, "most": 1}
    result = exact_quantiles(hard_values, ["x"], probabilities, ["name"]).collect()
    assert len(result) == len(EDGE_CASE_GROUPS)
    for name, _, *quantiles in result:
        expected = np.quantile(EDGE_CASE_GROUPS[name], list(probabilities.values()))
        assert quantiles == approx(expected, rel=1e-12, abs=0)


def test_order_statistics_distinguish_adjacent_doubles(hard_values):
    for row in order_statistics(
        hard_values, ["x"], ["(n + 1) div 2", "n"], ["name"]
    ).collect():
        values = sorted(EDGE_CASE_GROUPS[row.name])
        assert (row.n, row["values"]) == (
            len(values),
            [values[(row.n - 1) // 2], values[-1]],
        )


def test_quantile_of_all_null_column_is_none(hard_values):
    assert column_quantiles(hard_values.where("x IS NULL"), {"x": 0.5}) == {"x": None}


def test_approx_percentiles_stay_within_tolerance_after_sketch_compaction(spark):
    df = spark.range(400_000, numPartitions=5).selectExpr(
        "int(id >= 300000) AS segment", "id"
    )
    id_ranges = {0: (0, 300_000), 1: (300_000, 100_000), -1: (0, 400_000)}
    estimates = approx_percentiles(df, ["id"]).collect()
    assert len(estimates) == 3 * 6
    for row in estimates:
        start, size = id_ranges[row.segment]
        assert row.holders == size
        assert row.estimate == approx(start + size * row.pct / 100, abs=0.001 * size)


@pytest.mark.parametrize(
    "landmarks", [5_000, 20, 1], ids=["all frequent", "mixed", "all rare"]
)
def test_tied_values_get_average_rank(spark, monkeypatch, landmarks):
    monkeypatch.setattr(ranks, "LANDMARK_ROWS", landmarks)
    pdf = pd.DataFrame(
        {"a": RANDOM.normal(size=600).round(1).clip(0), "b": RANDOM.random(600)}
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = collect_sorted_rows(
            ranks.average_ranks(spark.createDataFrame(pdf), ["a", "b"])
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(ranked) == sorted(pdf.rank().itertuples(index=False, name=None))


def test_top_n_per_group_handles_skewed_groups(spark):
    df = spark.range(5_000, numPartitions=6).selectExpr("id < 2 AS small", "id")
    top_df = top_n_per_group(df, ["small"], [desc("id")], 3)
    assert collect_sorted_rows(top_df) == [
        *[(False, 4997, 3), (False, 4998, 2), (False, 4999, 1)],
        *[(True, 0, 2), (True, 1, 1)],
    ]


def test_hot_keys_are_reduced_before_shuffle(spark):
    df = spark.range(100, numPartitions=2).selectExpr("id % 2 AS key", "id")
    plan = physical_plan(get_latest_rows(df, ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan.split("Exchange")[-1]
