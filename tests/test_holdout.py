"""Tests for holdout scores against reference counts, using overlapping, renumbered segments."""

from itertools import permutations

import numpy as np
import pytest

from spendscape import Settings
from spendscape.functions.frames import create_local_df
from spendscape.models import Centers
from spendscape.plans import validation
from tests import brute_force as brute

SETTINGS = Settings(features=("purchases", "balance"))


def predict_labels(model, points):
    if isinstance(model, Centers):
        return brute.nearest_center(points, model.coordinates)
    posteriors, _ = brute.score_mixture(
        points, zip(model.weights, model.means, model.covariances)
    )
    return posteriors.argmax(axis=1)


def confusion_counts(y_true, y_pred, negative_label):
    """Return (tp, tn, fp, fn), treating every label except `negative_label` as positive."""
    actual_positive = y_true != negative_label
    predicted_positive = y_pred != negative_label
    cells = [(True, True), (False, False), (False, True), (True, False)]
    return tuple(
        int(((actual_positive == a) & (predicted_positive == b)).sum())
        for a, b in cells
    )


@pytest.fixture(scope="module")
def holders(spark):
    rng = np.random.default_rng(11)
    blobs = [((0, 0), 700), ((3, 3), 450), ((6, 0), 250)]
    values = np.vstack([rng.normal(center, 1.4, (size, 2)) for center, size in blobs])
    rows = [(f"C{n}", *row) for n, row in enumerate(values.tolist())]
    return create_local_df(
        spark, rows, "cust_id string, purchases double, balance double"
    ).coalesce(2)


@pytest.fixture
def by_hand(monkeypatch):
    """Permute each refit's segment IDs so that all of them change, and compute reference labels.

    Returns a function that takes a clustering method and returns the test rows' labels, raw
    predictions and aligned predictions, plus the segment with the lowest mean purchases.
    """
    original_fit_side_by_side = validation.fit_side_by_side
    original_fit_clustering = validation.fit_clustering
    original_fit_twice = validation._fit_twice
    full_models, refits, splits = {}, {}, []

    def get_centers(model):
        return model.coordinates if isinstance(model, Centers) else model.means

    def fit_and_record_models(*args):
        full_models.update(original_fit_side_by_side(*args))
        return full_models

    def fit_and_permute_labels(points, method, settings):
        fit = original_fit_clustering(points, method, settings)
        matching = brute.nearest_center(
            get_centers(full_models[method]), get_centers(fit.model)
        )
        refits[method] = fit.renumbered(np.roll(matching, 1))
        return refits[method]

    def fit_and_record_split(df, methods, _, settings):
        split, holdouts = original_fit_twice(df, methods, ["purchases"], settings)
        splits.append(split.rows.toArrow().to_pandas())
        return split, holdouts

    def compute_reference_labels(method):
        (rows,) = splits
        points = rows[["pc1", "pc2"]].to_numpy()
        is_train = (rows.side == "train").to_numpy()
        y_true = predict_labels(full_models[method], points)
        y_pred = predict_labels(refits[method].model, points)
        candidates = (np.array(perm)[y_pred] for perm in permutations(range(3)))
        y_aligned = max(
            candidates, key=lambda candidate: (candidate == y_true)[is_train].sum()
        )
        lowest_spend_segment = rows.purchases.groupby(y_true).mean().idxmin()
        return (
            y_true[~is_train],
            y_pred[~is_train],
            y_aligned[~is_train],
            lowest_spend_segment,
        )

    monkeypatch.setattr(validation, "fit_side_by_side", fit_and_record_models)
    monkeypatch.setattr(validation, "fit_clustering", fit_and_permute_labels)
    monkeypatch.setattr(validation, "_fit_twice", fit_and_record_split)
    return compute_reference_labels


def test_comparison_aligns_labels_and_uses_lowest_spend_segment_as_negative(
    holders, workspace, by_hand
):
    rows = validation.compare_models(holders, workspace, SETTINGS).collect()
    assert len(rows) == 8 and any(row.fp + row.fn for row in rows)
    for row in rows:
        y_true, y_pred, y_aligned, negative_label = by_hand(row.model)
        counts = row.tp, row.tn, row.fp, row.fn
        assert (
            counts
            == confusion_counts(y_true, y_aligned, negative_label)
            != confusion_counts(y_true, y_pred, negative_label)
        )
        assert all(
            counts != confusion_counts(y_true, y_aligned, j)
            for j in range(3)
            if j != negative_label
        )


def test_scores_before_and_after_label_alignment(holders, by_hand):
    rows = validation.score_with_and_without_matching(holders, SETTINGS).collect()
    assert len(rows) == 4
    for row in rows:
        y_true, y_pred, y_aligned, _ = by_hand(row.model)
        expected = confusion_counts(y_true, y_aligned if row.aligned else y_pred, 0)
        assert (row.tp, row.tn, row.fp, row.fn) == expected
        assert (row.accuracy > 0.8) == row.aligned
