"""End-to-end tests for batch job outputs, reports and input validation."""

from pathlib import Path
from random import Random

import numpy as np
import pytest

from spendscape import MissingColumnsError, NotEnoughDataError, run_segmentation
from spendscape.plans import scoring, validation
from spendscape.plans.cross_validation import cross_validate
from spendscape.schema import HOLDER_COLUMNS
from tests import brute_force as brute
from tests.awkward_tables import HEADER, to_csv_line, make_holder
from tests.support import assert_same_rows, collect_sorted_rows


def test_full_run_stores_and_reports_every_stage(workspace, export_dir):
    scores = (
        run_segmentation(export_dir, workspace).toArrow().to_pandas().set_index("model")
    )

    complete_pdf = workspace.table("complete_holders").read().toArrow().to_pandas()
    points = brute.project(brute.feature_matrix(complete_pdf))
    for method in ("kmeans", "gmm"):
        assert scores.rows_read[method] > scores.rows_kept[method] == len(complete_pdf)
        brute.assert_plausible_count(
            scores.loc[method, "tp":"fn"].sum(), len(complete_pdf), 0.3
        )
        labelled_pdf = (
            workspace.table(f"{method}_segments").read().toArrow().to_pandas()
        )
        assert {*HOLDER_COLUMNS, "segment"} <= set(labelled_pdf)
        brute.assert_same_points(labelled_pdf[["pc1", "pc2"]].to_numpy(), points)

    brute.assert_kmeans_converged(
        points, workspace.reported("kmeans_parameters")["centers"]
    )
    gmm_params = workspace.reported("gmm_parameters")
    components = zip(
        *(np.array(gmm_params[name]) for name in ("weights", "means", "covariances"))
    )
    brute.assert_mixture_converged(points, brute.score_mixture(points, components)[0])
    assert [row["k"] for row in workspace.reported("kmeans_curves")] == list(
        range(2, 10)
    )
    for stage in ("loaded", "cleaned", "vectorized", "kmeans_labelled", "gmm_tested"):
        report = workspace.reported(f"stage_{stage}")
        assert (
            report["schema"]["cust_id"] == "string" and len(report["first_rows"]) == 3
        )


@pytest.mark.parametrize("rows", [0, 2, 5])
def test_full_run_raises_on_too_few_rows(workspace, tmp_path, rows):
    lines = [to_csv_line(make_holder(Random(i), f"H{i}")) for i in range(rows)]
    (tmp_path / "few.csv").write_text("\n".join([HEADER, *lines]))
    with pytest.raises(NotEnoughDataError, match=f"{rows} usable rows"):
        run_segmentation(str(tmp_path / "few.csv"), workspace)


@pytest.mark.parametrize("method", ["kmeans", "gmm"])
def test_saved_model_resolves_columns_by_name_and_rejects_missing_inputs(
    workspace, awkward, method
):
    holders = awkward.table("card_holders")
    model_dir = scoring.train_and_save(holders, method, workspace)
    scored_df = scoring.score_from_saved(holders, model_dir, workspace)
    reordered_df = scoring.score_from_saved(
        holders.select(holders.columns[::-1]), model_dir, workspace
    )
    assert_same_rows(reordered_df.select(scored_df.columns), scored_df)
    with pytest.raises(MissingColumnsError, match="tenure"):
        scoring.score_from_saved(holders.drop("tenure"), model_dir, workspace)
    with pytest.raises(FileNotFoundError):
        scoring.score_from_saved(holders, f"{model_dir}-elsewhere", workspace)


def test_export_is_partitioned_by_segment_and_overwritten_on_rerun(workspace, awkward):
    holders = awkward.table("card_holders")
    model = awkward.kmeans_model()
    table = workspace.table("assignments")

    def list_partitions():
        return sorted(
            path.name for path in Path(*table.data_folders()).glob("segment=*")
        )

    scoring.export_by_segment(holders, model, workspace)
    assert list_partitions() == ["segment=0", "segment=1", "segment=2"]
    scoring.export_by_segment(holders.where("cust_id = 'DISTANT'"), model, workspace)
    assert list_partitions() == ["segment=2"]
    assert collect_sorted_rows(table.read().select("cust_id", "segment")) == [
        ("DISTANT", 2)
    ]


def test_nothing_is_imputed_without_a_complete_row(awkward):
    incomplete_df = (
        awkward.table("card_holders").where("cust_id = 'DISTANT'").replace(4e6, None)
    )
    scored_df = scoring.impute_and_score(incomplete_df, awkward.kmeans_model())
    result_df = scored_df.select("filled_count", "pc1", "pc2", "segment")
    assert collect_sorted_rows(result_df) == [(1, None, None, None)]


def test_well_separated_segments_generalize_to_held_out_rows(
    spark, workspace, sample_root
):
    holders = spark.read.parquet(str(sample_root / "sf0.01" / "card_holders.parquet"))

    rankings = validation.compare_models(holders, workspace).collect()
    assert min(row.score for row in rankings) > 0.95
    matchings = workspace.reported("segment_matching")
    assert sorted(matchings["kmeans"]) == sorted(matchings["gmm"]) == [0, 1, 2]

    cross_validate(holders, workspace)
    distances = workspace.reported("fold_distances")
    assert [row["fold"] for row in distances] == list(range(5))
    assert all(0.7 < row["held_out"] / row["training"] < 1.4 for row in distances)


def test_holdout_confusion_matrix_matches_returned_rows(workspace, awkward):
    labelled_df = validation.run_holdout(
        awkward.table("card_holders"), "kmeans", workspace
    )
    test_rows = collect_sorted_rows(
        labelled_df.where("side = 'test'").select("label_class", "predicted_class")
    )
    report = workspace.reported("kmeans_holdout_scores")
    cells = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}
    assert {name: report[name] for name in cells} == {
        n: test_rows.count(c) for n, c in cells.items()
    }
