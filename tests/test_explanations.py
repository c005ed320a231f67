"""Tests for newly fitted segment summaries and segment rules against brute-force references."""

import numpy as np
import pandas as pd
from pytest import approx

from spendscape.functions.frames import create_local_df
from spendscape.plans.questions import fit_and_summarize_segments
from spendscape.plans.rules import explain_segments
from spendscape.queries.inputs import kmeans_holders
from spendscape.sources.catalog import Catalog
from tests import brute_force as brute
from tests.test_fitted_queries import stored_labels


def greedy_tree_correct_count(values, labels, depth):
    """Count the rows correctly classified by a greedy decision tree with exhaustive split search."""
    best_split, one_hot = (-1, None), np.eye(3)[labels]
    for column in values.T if depth and len(set(labels)) > 1 else ():
        order = column.argsort()
        left_counts = one_hot[order].cumsum(axis=0)[:-1]
        purity = sum(
            (n**2).sum(axis=1) / n.sum(axis=1)
            for n in (left_counts, one_hot.sum(0) - left_counts)
        )
        purity[np.diff(column[order]) == 0] = -1
        if purity.max() > best_split[0]:
            best_split = purity.max(), column <= column[order][purity.argmax()]
    if best_split[1] is None:
        return np.bincount(labels).max()
    return sum(
        greedy_tree_correct_count(values[mask], labels[mask], depth - 1)
        for mask in (best_split[1], ~best_split[1])
    )


def test_all_outputs_use_same_kmeans_and_gmm_fits(spark, data_dir, workspace):
    df = Catalog(spark, data_dir).table("card_holders")
    result = (
        fit_and_summarize_segments(df, workspace)
        .toArrow()
        .to_pandas()
        .sort_values("segment")
    )
    holders = brute.read_usable(data_dir)
    points = brute.project(brute.feature_matrix(holders))
    fits = result.query("measure == 'balance'")
    centers = fits.query("model == 'kmeans'")[["center_1", "center_2"]].to_numpy()
    components = [
        (
            c.weight,
            np.array([c.center_1, c.center_2]),
            [[c.var_1, c.cov_12], [c.cov_12, c.var_2]],
        )
        for c in fits.query("model == 'gmm'").itertuples()
    ]
    posteriors, _ = brute.score_mixture(
        points, [(w, m, np.array(c)) for w, m, c in components]
    )
    brute.assert_kmeans_converged(points, centers)
    brute.assert_mixture_converged(points, posteriors)
    labels = {
        "kmeans": brute.nearest_center(points, centers),
        "gmm": posteriors.argmax(axis=1),
    }

    is_low_spender = holders.purchases <= holders.purchases.quantile(0.25)
    in_top_quartile = {
        m: holders[m] >= holders[m].quantile(0.75) for m in ("credit_limit", "balance")
    }
    assert len(result) == 18 and result.query("model == 'kmeans'").weight.isna().all()
    for row in result.itertuples():
        in_segment = labels[row.model] == row.segment
        values = holders[row.measure]
        means = holders.purchases.groupby(labels[row.model]).mean()
        bounds = values[in_segment].quantile([0.05, 0.95])
        bands = np.searchsorted(values.quantile([1 / 3, 2 / 3]), bounds)
        assert (row.holders, row.mean) == (
            in_segment.sum(),
            approx(values[in_segment].mean()),
        )
        assert row.spend_rank == means.rank(method="min", ascending=False)[row.segment]
        assert [row.band_from, row.band_to] == [
            ("low", "medium", "high")[b] for b in bands
        ]
        if row.measure == "purchases":
            assert pd.isna(row.underspenders)
        else:
            assert (
                row.underspenders
                == (in_segment & is_low_spender & in_top_quartile[row.measure]).sum()
            )

    def read_table(name):
        return workspace.table(name).read().toArrow().to_pandas()

    def get_sorted_assignments(rows):
        return sorted(zip(rows.cust_id, rows.kmeans_segment, rows.gmm_segment))

    labelled = holders.assign(
        kmeans_segment=labels["kmeans"], gmm_segment=labels["gmm"]
    )
    underspenders = labelled[
        is_low_spender & (in_top_quartile["credit_limit"] | in_top_quartile["balance"])
    ]
    assert get_sorted_assignments(
        read_table("holder_segments")
    ) == get_sorted_assignments(labelled)
    assert get_sorted_assignments(
        read_table("underspenders")
    ) == get_sorted_assignments(underspenders)
    grid_totals = (
        read_table("scatter_grid")
        .groupby(["model", "segment", "x_measure"])
        .holders.sum()
    )
    assert len(grid_totals) == 12
    assert all(
        n == (labels[model] == j).sum() for (model, j, _), n in grid_totals.items()
    )


def test_rules_partition_holders_with_accuracy_close_to_greedy_tree(
    spark, data_dir, workspace
):
    rules = explain_segments(
        kmeans_holders(Catalog(spark, data_dir)), workspace
    ).collect()
    holders = stored_labels(data_dir, "holder")
    match_counts = np.zeros(len(holders), int)
    for rule in rules:
        conditions = zip(rule.tested_features, rule.thresholds, rule.path, strict=True)
        matches_rule = np.all(
            [(holders[f] > t) == (branch == "H") for f, t, branch in conditions], axis=0
        )
        assert (matches_rule == holders.eval(rule.rule.replace("AND", "and"))).all()
        counts = np.bincount(holders.segment[matches_rule])
        assert rule[3:7] == (
            counts.argmax(),
            matches_rule.sum(),
            counts.max(),
            len(holders),
        )
        match_counts += matches_rule
    assert (match_counts == 1).all() and max(len(rule.path) for rule in rules) <= 4
    baseline_correct = greedy_tree_correct_count(
        brute.feature_matrix(holders), holders.segment.to_numpy(), 4
    )
    assert sum(rule.agreeing for rule in rules) >= baseline_correct - 0.01 * len(
        holders
    )


def test_rules_handle_identical_features_and_empty_input(spark, workspace):
    tied_df = create_local_df(spark, [(1.0, 2), (1.0, 1)], "x double, segment int")
    assert explain_segments(tied_df, workspace, ["x"]).collect() == [
        ("", [], [], 1, 2, 1, 2, "true")
    ]
    assert explain_segments(tied_df.limit(0), workspace, ["x"]).collect() == []
