"""Check physical plans for the optimizations needed to scale to large inputs."""

import re

import pytest

from spendscape.queries.listing import all_queries
from spendscape.sources.exports import read_export
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, awkward_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    yield lambda name: physical_plan(all_queries()[name](spark, awkward_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name",
    ["gmm_assign", "gmm_borderline_holders", "range_validation", "train_test_split"],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


def test_csv_parsing_codegen_stays_within_jit_method_size_limit(
    spark, export_dir, capsys
):
    read_export(spark, export_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) <= 8_000


def test_quantile_filters_are_pushed_down(plan_of):
    (filters,) = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of("high_limit_low_spend")
    )
    assert (
        "LessThanOrEqual(purchases" in filters
        and "GreaterThanOrEqual(credit_limit" in filters
    )


def test_ledger_scan_prunes_unused_columns(plan_of):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of("ledger_rolling_activity"))
    assert schemas and not any(
        "memo" in schema or "booked_at" in schema for schema in schemas
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_segment_quantiles",
        "approx_segment_reach",
        "duplicate_key_audit",
        "ledger_rolling_activity",
        "scatter_sample",
        "segment_exemplars",
        "segment_migration",
        "top_spending_segment",
    ],
)
def test_rows_are_reduced_before_first_shuffle(plan_of, name):
    scan_stages = [
        stage for stage in plan_of(name).split("Exchange") if "FileScan" in stage
    ]
    assert scan_stages
    assert all(re.search("Aggregate|WindowGroupLimit", stage) for stage in scan_stages)
