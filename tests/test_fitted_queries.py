"""Check invariants of queries with no single exact result against brute-force references."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from spendscape.queries.definitions import load_query_sql, with_shared_ctes
from spendscape.queries.segments import scatter_sample
from spendscape.schema import FEATURES
from tests import brute_force as brute
from tests.support import assert_same_rows, run_sql

POINT = ["pc1", "pc2"]
CENTER = ["center_1", "center_2"]


@pytest.fixture(scope="module")
def holders(data_dir):
    return brute.read_usable(data_dir)


@pytest.fixture(scope="module")
def points(holders):
    return brute.project(brute.feature_matrix(holders))


@pytest.fixture
def run(query_result):
    def run_query(name, sort_cols=()):
        return query_result(name).to_pandas().sort_values(list(sort_cols))

    return run_query


def stored_labels(data_dir, kind):
    """Return usable holders or snapshots with PCA coordinates and segments from the stored model."""
    statement = f"""-- uses: {kind}_values kmeans_labels
        SELECT * FROM usable_{kind}s JOIN kmeans_labels USING (row_id)"""
    return run_sql(data_dir, with_shared_ctes(statement)).to_pandas(
        integer_object_nulls=True
    )


def extract_verified_centers(rows, segment_col="segment"):
    """Assert that each row is assigned to its nearest center and return the distinct centers."""
    centers = rows[[segment_col, *CENTER]].drop_duplicates().sort_values(segment_col)
    assert centers[segment_col].is_unique
    nearest = brute.nearest_center(rows[POINT].to_numpy(), centers[CENTER].to_numpy())
    assert (centers[segment_col].to_numpy()[nearest] == rows[segment_col]).all()
    return centers[CENTER].to_numpy()


def assert_scores_match_counts(row, scores):
    precision = row.tp / (row.tp + row.fp)
    recall = row.tp / (row.tp + row.fn)
    accuracy = (row.tp + row.tn) / (row.tp + row.tn + row.fp + row.fn)
    expected = [
        accuracy,
        precision,
        recall,
        2 / (1 / precision + 1 / recall) if row.tp else np.nan,
    ]
    assert list(scores) == approx(expected, abs=5.001e-4, nan_ok=True)


def test_explained_variance(run, holders):
    result = run("pca_explained_variance", ["component"])
    eigenvalues = np.linalg.eigvalsh(np.corrcoef(brute.feature_matrix(holders).T))[::-1]
    assert list(result.eigenvalue) == approx(eigenvalues)
    assert list(result.variance_share) == approx(eigenvalues / 17)
    assert list(result.cumulative_share) == approx(eigenvalues.cumsum() / 17)


def test_train_test_split_assigns_each_holder_to_one_split(run, holders):
    result = run("train_test_split")
    assert sorted(zip(result.cust_id, result.purchases)) == sorted(
        zip(holders.cust_id, holders.purchases)
    )
    assignments = result[["cust_id", "side"]].drop_duplicates()
    assert assignments.cust_id.is_unique
    brute.assert_plausible_count(
        (assignments.side == "train").sum(), len(assignments), 0.7
    )


def test_kmeans_labels_and_centers_come_from_same_fit(run, points):
    labelled = run("kmeans_assign")
    centroids = run("kmeans_centroids", ["segment"])
    centers = extract_verified_centers(labelled)
    brute.assert_same_points(labelled[POINT].to_numpy(), points)
    brute.assert_kmeans_converged(points, centers)
    assert centroids[CENTER].to_numpy() == approx(centers)
    assert list(centroids.holders) == list(np.bincount(labelled.segment))
    assert centroids.cost.sum() == approx(brute.cost(points, centers))
    assert centroids.cost.sum() <= 1.001 * brute.lowest_cost(points, 3)


def test_select_k(run, points):
    result = run("select_k", ["k"])
    assert list(result.k) == list(result.centers.map(len)) == list(range(2, 10))
    for row in result.itertuples():
        centers = np.stack(row.centers)
        brute.assert_kmeans_converged(points, centers)
        assert row.cost == approx(brute.cost(points, centers))
    max_k_silhouettes = brute.silhouettes(points, brute.nearest_center(points, centers))
    assert result.silhouette.iloc[-1] == approx(max_k_silhouettes.mean())
    elbow_distances = (
        np.linspace(result.cost.iloc[0], result.cost.iloc[-1], 8) - result.cost
    )
    assert list(result.index[result.by_elbow]) == [elbow_distances.idxmax()]
    assert list(result.index[result.by_silhouette]) == [result.silhouette.idxmax()]


def test_best_of_seeds(run, points):
    result = run("kmeans_best_of_seeds", ["seed"])
    assert list(result.index[result.is_best]) == [result.cost.idxmin()]
    assert result.cost.min() <= 1.001 * brute.lowest_cost(points, 3)
    best_labels = brute.nearest_center(
        points, np.stack(result.centers[result.cost.idxmin()])
    )
    for row in result.itertuples():
        centers = np.stack(row.centers)
        brute.assert_kmeans_converged(points, centers)
        assert row.cost == approx(brute.cost(points, centers))
        labels = brute.nearest_center(points, centers)
        assert row.agreement == approx(brute.best_agreement(best_labels, labels, 3))


def test_unreduced_kmeans(run, holders):
    result = run("kmeans_unreduced")
    values = brute.feature_matrix(holders)
    scaled = brute.scale(values, values)
    pivoted = result.pivot(index="segment", columns="feature")
    centers = pivoted.scaled_center[list(FEATURES)].to_numpy()
    brute.assert_kmeans_converged(scaled, centers)
    assert list(pivoted.holders.balance) == list(
        np.bincount(brute.nearest_center(scaled, centers))
    )
    assert pivoted.center_value.purchases.is_monotonic_increasing
    assert pivoted.center_value[list(FEATURES)].to_numpy() == approx(
        centers * values.std(0, ddof=1)
    )


def test_sampled_fit(run, points):
    result = run("sampled_kmeans_fit", ["segment"])
    centers = result[CENTER].to_numpy()
    row_count = len(points)
    assert result.center_1.is_monotonic_increasing and set(result.rows_used) == {
        row_count
    }
    assert list(result.holders) == list(
        np.bincount(brute.nearest_center(points, centers))
    )
    assert result.cost.sum() == approx(brute.cost(points, centers))
    assert result.cost.sum() <= 1.1 * brute.lowest_cost(points, 3)
    brute.assert_plausible_count(
        result.sample_rows[0], row_count, min(1, max(0.1, 2000 / row_count))
    )


def test_mixture_components(run, points):
    result = run("gmm_components", ["segment"])
    components = brute.unpack_components(result.loc[:, "weight":"var_2"].to_numpy())
    posteriors, log_likelihood = brute.score_mixture(points, components)
    assert result.mean_1.is_monotonic_increasing and result.weight.sum() == approx(1)
    assert list(result.holders) == list(np.bincount(posteriors.argmax(axis=1)))
    assert list(result.log_likelihood) == approx([log_likelihood] * 3)
    assert brute.assert_mixture_converged(points, posteriors) - log_likelihood < 1e-3


def test_mixture_sweep(run, points):
    result = run("gmm_k_sweep", ["k"])
    assert list(result.k) == list(result.components.map(len)) == list(range(2, 10))
    assert list(result.index[result.chosen]) == [result.bic.idxmin()]
    for row in result.itertuples():
        components = brute.unpack_components(row.components)
        posteriors, log_likelihood = brute.score_mixture(points, components)
        row_count = len(points)
        assert (row.rows_used, row.log_likelihood) == (
            row_count,
            approx(log_likelihood),
        )
        assert row.bic == approx(
            (6 * row.k - 1) * np.log(row_count) - 2 * row_count * log_likelihood
        )
        assert (
            brute.assert_mixture_converged(points, posteriors) - log_likelihood < 1e-3
        )


def test_embeddings_are_segmented_like_holders(run, data_dir):
    result = run("embedding_segmentation", ["vec_id"])
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet").dropna(
        subset="embedding"
    )
    embeddings = embeddings[
        embeddings.embedding.map(lambda v: len(v) == 64 and np.isfinite(v).all())
    ]
    embeddings = embeddings.sort_values("vec_id")
    expected = brute.project(np.stack(embeddings.embedding).astype(float))
    assert list(result.vec_id) == list(embeddings.vec_id)
    assert result[POINT].to_numpy() == approx(expected)
    brute.assert_kmeans_converged(expected, extract_verified_centers(result))


def test_snapshots_are_scored_with_model_trained_on_holders(run, data_dir, holders):
    result = run("train_save_score_job", ["snapshot_id"])
    snapshots = brute.read_usable(data_dir, "card_snapshots").drop_duplicates(
        "snapshot_id"
    )
    snapshots = snapshots.sort_values("snapshot_id")
    expected = brute.project(
        brute.feature_matrix(snapshots), fitted_on=brute.feature_matrix(holders)
    )
    centers = run("kmeans_centroids", ["segment"])[CENTER].to_numpy()
    assert list(result.snapshot_id) == list(snapshots.snapshot_id)
    assert list(result.cust_id) == list(snapshots.cust_id)
    assert result[POINT].to_numpy() == approx(expected)
    assert list(result.segment) == list(brute.nearest_center(expected, centers))
    assert result[CENTER].to_numpy() == approx(centers[result.segment])


def test_kmeans_holdout(run, points):
    result = run("kmeans_holdout_job")
    train_rows = result[result.side == "train"]
    brute.assert_same_points(result[POINT].to_numpy(), points)
    brute.assert_plausible_count(len(train_rows), len(result), 0.7)
    brute.assert_kmeans_converged(
        train_rows[POINT].to_numpy(), extract_verified_centers(result, "prediction")
    )
    brute.assert_kmeans_converged(
        points, result.groupby("label")[POINT].mean().to_numpy()
    )
    assert (result.label_class == (result.label > 0)).all()
    assert (result.predicted_class == (result.prediction > 0)).all()


def test_mixture_holdout(run, points):
    result = run("gmm_holdout_job")
    train_rows = result[result.side == "train"]
    brute.assert_same_points(result[POINT].to_numpy(), points)
    brute.assert_plausible_count(len(train_rows), len(result), 0.7)
    brute.assert_mixture_converged(
        result[POINT].to_numpy(), np.stack(result.label_probs)
    )
    brute.assert_mixture_converged(
        train_rows[POINT].to_numpy(), np.stack(train_rows.prediction_probs)
    )
    assert (result.label == result.label_probs.map(np.argmax)).all()
    assert (result.prediction == result.prediction_probs.map(np.argmax)).all()


def test_holdout_scores_match_holdout_job_test_rows(run):
    result = run("holdout_scores").set_index(["model", "aligned"])
    test_rows = run("kmeans_holdout_job").query("side == 'test'")
    cells = [(1, 1), (0, 0), (0, 1), (1, 0)]
    counts = [
        ((test_rows.label_class == a) & (test_rows.predicted_class == b)).sum()
        for a, b in cells
    ]
    assert list(result.loc["kmeans", False]["tp":"fn"]) == counts
    assert list(result.loc[:, "tp":"fn"].sum(axis=1)) == [len(test_rows)] * 4
    for _, row in result.iterrows():
        assert_scores_match_counts(row, row["accuracy":"f1_score"])


def test_model_comparison(run, points):
    result = run("model_comparison_job")
    (test_count,) = set(result.tp + result.tn + result.fp + result.fn)
    brute.assert_plausible_count(test_count, len(points), 0.3)
    assert len(result) == 8 and set(result.rows_used) == {len(points)}
    for _, rows in result.groupby("model"):
        scores = rows.set_index("metric").score[
            ["accuracy", "precision", "recall", "f1"]
        ]
        assert_scores_match_counts(rows.iloc[0], scores)
    ranks = result.groupby("metric").score.rank(
        "min", ascending=False, na_option="bottom"
    )
    assert (result.score_rank == ranks).all()


def test_cross_validation_excludes_test_fold_from_training(run, holders):
    result = run("cross_validated_segments")
    folds = result[["cust_id", "fold"]].drop_duplicates().set_index("cust_id").fold
    assert folds.index.is_unique and len(result) == len(holders)
    for fold in range(5):
        brute.assert_plausible_count((folds == fold).sum(), len(folds), 0.2)
        in_fold = holders.cust_id.map(folds) == fold
        x_test = brute.feature_matrix(holders[in_fold])
        x_train = brute.feature_matrix(holders[~in_fold])
        rows = result[result.fold == fold]
        brute.assert_same_points(
            rows[POINT].to_numpy(), brute.project(x_test, fitted_on=x_train)
        )
        centers = extract_verified_centers(rows)
        # A small fold may not have rows for all three centers.
        if len(centers) == 3:
            brute.assert_kmeans_converged(brute.project(x_train), centers)
            train_labels = brute.nearest_center(brute.project(x_train), centers)
            assert (
                holders[~in_fold]
                .purchases.groupby(train_labels)
                .mean()
                .is_monotonic_increasing
            )


def test_spending_questions(run, holders, points):
    result = run("spending_questions_job", ["segment"])
    centers = result[CENTER].to_numpy()
    brute.assert_kmeans_converged(points, centers)
    labels = brute.nearest_center(points, centers)
    assert (
        list(result.segment) == [0, 1, 2]
        and result.avg_purchases.is_monotonic_increasing
    )
    assert list(result.holders) == list(np.bincount(labels))
    for name in ("purchases", "credit_limit", "balance"):
        assert list(result[f"avg_{name}"]) == approx(
            list(holders[name].groupby(labels).mean())
        )
    is_low_spender = holders.purchases <= holders.purchases.quantile(0.25)
    for column, measure in (
        ("limit", holders.credit_limit),
        ("balance", holders.balance),
    ):
        is_underspender = is_low_spender & (measure >= measure.quantile(0.75))
        assert list(result[f"high_{column}_low_spend"]) == list(
            is_underspender.groupby(labels).sum()
        )


def test_scatter_grid_of_fitted_models(run, holders, points):
    result = run("fitted_segment_grid").set_index(["segment", "x_bin", "y_bin"])
    bins = {
        name: np.minimum(
            (20 * (values - values.min()) / np.ptp(values)).astype(int), 19
        )
        for name, values in holders[["credit_limit", "balance", "purchases"]].items()
    }
    labels = brute.nearest_center(
        points, run("kmeans_centroids", ["segment"])[CENTER].to_numpy()
    )
    for measure, cells in result.groupby("x_measure"):
        expected = Counter(zip(labels, bins[measure], bins["purchases"]))
        assert cells[cells.model == "kmeans"].holders.to_dict() == expected
        sizes = cells[cells.model == "gmm"].groupby("segment").holders.sum()
        assert sorted(sizes) == sorted(run("gmm_components").holders)


def test_approx_quantiles_are_within_rank_tolerance(run, data_dir):
    result = run("approx_segment_quantiles")
    labelled = stored_labels(data_dir, "holder")
    assert len(result) == (labelled.segment.nunique() + 1) * 17 * 6
    for (segment, feature), rows in result.sort_values("pct").groupby(
        ["segment", "feature"]
    ):
        values = np.sort(
            labelled[feature][(labelled.segment == segment) | (segment == -1)]
        )
        assert rows.estimate.is_monotonic_increasing and set(rows.holders) == {
            len(values)
        }
        for row in rows.itertuples():
            ranks = np.flatnonzero(values == row.estimate) + 1
            assert (
                np.abs(ranks - len(values) * row.pct / 100).min()
                <= 0.001 * len(values) + 1
            )


def test_approx_distinct_holder_counts_are_within_tolerance(run, data_dir):
    result = run("approx_segment_reach").set_index(["unit", "segment"]).sort_index()
    snapshot_ids = pd.read_parquet(
        f"{data_dir}/card_snapshots.parquet", columns=["snapshot_id"]
    )
    rows = snapshot_ids.merge(stored_labels(data_dir, "snapshot"))
    units = [
        "unknown" if program is None else str(program) for program in rows.program_id
    ]
    rollup_rows = pd.concat([rows.assign(unit=units), rows.assign(unit="all")])
    exact = rollup_rows.groupby(["unit", "segment"]).cust_id.agg(["size", "nunique"])
    assert result.row_count.to_dict() == exact["size"].to_dict()
    error = (result.holders_estimate - exact["nunique"]).abs()
    assert (error <= np.maximum(0.05 * exact["nunique"], 2)).all()


def test_scatter_sample_is_deterministic(spark, query_result, data_dir):
    assert_same_rows(scatter_sample(spark, data_dir), query_result("scatter_sample"))


def test_scatter_sample_is_representative(run, data_dir):
    columns = ["segment", "cust_id", "credit_limit", "balance", "purchases"]
    result = run("scatter_sample", columns)
    labelled = stored_labels(data_dir, "holder")
    sample_counts = result.value_counts(columns)
    assert (
        sample_counts <= labelled.value_counts(columns).reindex(sample_counts.index)
    ).all()
    for segment, rows in labelled.groupby("segment"):
        sample = result[result.segment == segment]
        assert len(sample) == min(len(rows), 1000)
        assert set(sample.sample_weight) == {len(rows) / len(sample)}
        for measure in columns[2:]:
            sample_cdf = np.searchsorted(
                np.sort(sample[measure]), rows[measure], "right"
            ) / len(sample)
            assert (
                np.abs(sample_cdf - rows[measure].rank(method="max", pct=True)).max()
                <= 0.09
            )


def test_streaming_kmeans_processes_each_point_exactly_once(run, data_dir):
    result = run("stream_kmeans_update", ["segment"])
    stream_points = stored_labels(data_dir, "snapshot")[POINT].to_numpy()
    presets = pd.read_parquet(f"{data_dir}/preset_centers.parquet").query("k == 3")
    batch_centers = brute.lloyd(stream_points, presets[CENTER].to_numpy(), 20)
    assert set(result.rows_used) == {result.absorbed.sum()} == {len(stream_points)}
    assert np.average(result[CENTER], 0, result.absorbed) == approx(
        stream_points.mean(axis=0)
    )
    assert brute.cost(stream_points, result[CENTER].to_numpy()) <= 1.1 * brute.cost(
        stream_points, batch_centers
    )


def test_ledger_segmentation_fits_all_usable_summaries_and_flags_pooled_accounts(
    run, data_dir
):
    result = run("ledger_segmentation_job", ["cust_id", "period_end"])
    summaries = brute.filter_usable(
        run_sql(data_dir, load_query_sql("ledger_summaries")).to_pandas()
    )
    values = brute.feature_matrix(summaries.sort_values(["cust_id", "period_end"]))
    transactions = result.purchases_trx + result.cash_advance_trx
    is_personal = (
        transactions <= 25 * transactions[transactions > 0].median()
    ).to_numpy()
    assert list(result.is_pooled) == list(~is_personal)
    assert brute.feature_matrix(result) == approx(values)
    assert result[POINT].to_numpy() == approx(brute.project(values))
    brute.assert_kmeans_converged(
        result[POINT].to_numpy(), extract_verified_centers(result)
    )
