"""Tests for feature moments, scaling and PCA projection."""

import numpy as np
import pytest
from pytest import approx

from spendscape.functions.frames import create_local_df
from spendscape.operators import passes
from spendscape.operators.features import (
    explained_variance,
    feature_moments,
    fit_projection,
    loadings_table,
    moments_by_label,
)
from tests.support import collect_sorted_rows, make_points_df

XY = ["x", "y"]


def test_scaling_skips_centering_and_zeroes_constant_features(spark):
    df = make_points_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)])
    assert collect_sorted_rows(fit_projection(df, XY).scale(df)) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def test_single_row_scales_to_zero(spark):
    df = make_points_df(spark, [(4, 5)])
    moments = feature_moments(df, XY)
    assert collect_sorted_rows(fit_projection(df, XY).scale(df)) == [(0, 0)]
    assert collect_sorted_rows(explained_variance(spark, moments)) == [
        (1, 0, None, None),
        (2, 0, None, None),
    ]
    assert loadings_table(spark, moments).first()[:4] == ("x", 1, 4.0, None)


def test_projection_is_uncentered_and_largest_loading_is_positive(spark):
    df = make_points_df(spark, [(1, -1), (2, -2), (3, -3)])
    projection = fit_projection(df, XY, axes=1)
    assert projection.axes == approx(np.array([[1, -1]]) / np.sqrt(2))
    coordinates = [row[2] for row in collect_sorted_rows(projection.project(df))]
    assert coordinates == approx(np.sqrt(2) * np.array([1, 2, 3]))


def test_stddev_is_numerically_stable_with_large_offset(spark):
    points = np.random.default_rng(0).integers(0, 100, (500, 2))
    moments = feature_moments(make_points_df(spark, points + 1e12, partitions=5), XY)
    assert moments.deviations == approx(points.std(axis=0, ddof=1), rel=1e-6)


def test_merged_group_moments_equal_overall_moments(spark):
    ids = spark.range(100, numPartitions=3)
    df = ids.selectExpr("id AS x", "id * id AS y", "id % 2 AS part")
    even, odd, empty = moments_by_label(df, XY, "part", 3)
    overall = feature_moments(df, XY)
    merged = empty + even + odd
    assert (empty.count, merged.count) == (0, 100)
    assert merged.mean == approx(overall.mean) and merged.scatter == approx(
        overall.scatter
    )


@pytest.mark.filterwarnings("ignore:invalid value")
def test_infinite_value_error_includes_feature_name(spark):
    with pytest.raises(ValueError, match="values in: y"):
        feature_moments(
            make_points_df(spark, [(1, 1), (2, float("inf"))], partitions=1), XY
        )


def test_supports_special_characters_in_column_names(spark):
    df = create_local_df(spark, [(1.0, 5), (3.0, 9), (5.0, 1)], "a double, b int").toDF(
        "a.b c", "`"
    )
    projection = fit_projection(df, df.columns)
    assert collect_sorted_rows(projection.vectorize(df).select("scaled_vector"))[0] == (
        [0.5, 1.25],
    )


def test_merges_task_summaries_before_collect_when_over_limit(spark, monkeypatch):
    monkeypatch.setattr(passes, "MAX_COLLECTED_SUMMARIES", 3)
    with passes.cached_points(spark.range(50_000, numPartitions=11), ["id"]) as points:
        assert not points.few_tasks
        assert points.summarise(np.sum) == sum(range(50_000))


def test_cached_points_recomputes_after_eviction_and_unpersists_on_exit(spark):
    with passes.cached_points(spark.range(50_000, numPartitions=2), ["id"]) as points:
        expected = points.summarise(np.sum)
        points.blocks.unpersist(blocking=True)
        assert points.summarise(np.sum) == expected
    assert not spark.sparkContext._jsc.getPersistentRDDs()
