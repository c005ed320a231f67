"""Tests for row filtering and data quality checks on edge case inputs."""

import pytest

from spendscape.errors import InputError, MissingColumnsError
from spendscape.functions.frames import create_local_df
from spendscape.operators import cleaning, quality, statistics
from tests.support import collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def gappy(spark):
    rows = [
        ("a", 1.0),
        ("b", NAN),
        ("c", None),
        ("d", INFINITY),
        (None, 2.0),
        ("NaN", 3.0),
    ]
    return create_local_df(spark, rows, "id string, x double")


def test_drop_incomplete_keeps_infinity_and_nan_strings(gappy):
    complete_df = cleaning.drop_incomplete(gappy)
    assert (
        collect_sorted_rows(complete_df)
        == [("NaN", 3.0), ("a", 1.0), ("d", INFINITY)]
        == collect_sorted_rows(gappy.na.drop())
    )
    assert collect_sorted_rows(
        cleaning.drop_incomplete(complete_df)
    ) == collect_sorted_rows(complete_df)
    assert collect_sorted_rows(cleaning.row_counts(gappy)) == [(6, 3)]


def test_only_finite_rows_are_usable(gappy):
    assert collect_sorted_rows(cleaning.filter_usable_rows(gappy, "id", ["x"])) == [
        ("NaN", 3.0),
        ("a", 1.0),
    ]


def test_error_lists_missing_columns(gappy):
    with pytest.raises(MissingColumnsError, match="y, z"):
        cleaning.filter_usable_rows(gappy, "id", ["x", "y", "z"])


def test_rejects_non_numeric_features(gappy):
    with pytest.raises(InputError, match="not numeric: id"):
        cleaning.filter_usable_rows(gappy, "id", ["x", "id"])


def test_imputation_replaces_null_and_non_finite_values(gappy):
    imputed_df = cleaning.impute_missing(
        gappy.filter("id BETWEEN 'a' AND 'd'"), {"x": 0.5}
    )
    assert collect_sorted_rows(imputed_df) == [
        ("a", 1.0, 0),
        ("b", 0.5, 1),
        ("c", 0.5, 1),
        ("d", 0.5, 1),
    ]


def test_profile_counts_null_nan_and_infinite_values(gappy):
    assert collect_sorted_rows(quality.profile_columns(gappy)) == [
        ("id", 1, "string", 1, 0, 0, 1, 6, 3),
        ("x", 2, "double", 1, 1, 1, 2, 6, 3),
    ]


def test_profile_and_summary_list_columns_for_empty_input(gappy):
    empty_df = gappy.filter("id = 'nobody'")
    assert collect_sorted_rows(quality.profile_columns(empty_df))[1] == (
        "x",
        2,
        "double",
        0,
        0,
        0,
        0,
        0,
        0,
    )
    assert collect_sorted_rows(statistics.describe_features(empty_df, ["x"])) == [
        ("x", 0, *[None] * 6)
    ]


def test_duplicate_key_audit_distinguishes_null_from_nan(spark):
    rows = [("k", None), ("k", None), (" K", NAN), ("K ", NAN), ("K", 1.0), ("Ｋ", 1.0)]
    audit_df = quality.find_duplicate_keys(
        create_local_df(spark, rows, "id string, x double"), "id", ["x"]
    )
    assert collect_sorted_rows(audit_df) == [("K", 5, 4, 3, 1)]


def test_constant_feature_has_zero_stddev_and_null_skewness_and_correlation(spark):
    ids_df = spark.range(1000, numPartitions=7)
    df = ids_df.selectExpr("0.1D AS flat", "id AS x", "-id * id AS y")
    summary = statistics.describe_features(df, ["flat"]).first()
    assert (summary.std_dev, summary.skewness) == (0.0, None)
    correlations = collect_sorted_rows(statistics.correlate_features(df, df.columns))
    assert correlations[:2] == [("flat", "x", None, None), ("flat", "y", None, None)]
    assert correlations[2][2] > -0.99 and correlations[2][3] == pytest.approx(-1)
