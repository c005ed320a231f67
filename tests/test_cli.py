"""End-to-end tests for each CLI command, from argument parsing to persisted output."""

import logging
from random import Random

import pytest

from spendscape.cli import main
from tests.awkward_tables import HEADER
from tests.support import assert_same_rows


@pytest.fixture
def command(workspace):
    def run(name, *inputs, options=""):
        return main([name, *map(str, inputs), workspace.folder, *options.split()])

    yield run
    logging.getLogger("spendscape").setLevel(logging.NOTSET)


def test_full_run_with_custom_schema(command, workspace, tmp_path, capsys):
    rng = Random(0)
    shops_path = tmp_path / "shops.csv"
    lines = [
        f"{rng.gauss(10 * is_busy, 1)},S{i},{rng.randrange(5) + 50 * is_busy},{rng.random()}"
        for i, is_busy in enumerate([0, 1] * 100)
    ]
    shops_path.write_text("\n".join(["Basket Size,SHOP,Visits,Noise", *lines]))
    features = ["--features", "basket size", "visits", "noise"]
    options = "--infer-schema --key shop --axes 1 --k 2 --k-values 2 3 4 --solver mllib"

    assert (
        main(["run", str(shops_path), workspace.folder, *features, *options.split()])
        == 0
    )

    assert "f1_score" in capsys.readouterr().out
    assert [
        row["k"] for row in workspace.reported("kmeans_curves") if row["by_silhouette"]
    ] == [2]
    sizes = (
        workspace.table("kmeans_segments").read().groupBy("segment").count().collect()
    )
    assert [row["count"] for row in sizes] == [100, 100]


def test_describe_summarizes_segments_from_previous_run(command, workspace, export_dir):
    assert (
        command("run", export_dir, options="--k-values 3") == command("describe") == 0
    )
    labelled, spend, grid, underspenders = (
        workspace.table(name).read().toArrow().to_pandas()
        for name in ("gmm_segments", "segment_spend", "scatter_grid", "underspenders")
    )
    sizes = labelled.groupby("segment").size().to_dict()
    assert spend.query("model == 'gmm'").set_index("segment").holders.to_dict() == sizes
    balance_grid = grid.query("model == 'gmm' and x_measure == 'balance'")
    assert balance_grid.groupby("segment").holders.sum().to_dict() == sizes
    is_low_spend = labelled.purchases <= labelled.purchases.quantile(0.25)
    expected = labelled[
        is_low_spend & (labelled.balance >= labelled.balance.quantile(0.75))
    ]
    assert (
        sorted(underspenders.cust_id[underspenders.high_balance_low_spend])
        == sorted(expected.cust_id)
        != []
    )

    assert (
        command(
            "rules", export_dir, workspace.models("gmm").folder, options="--by-name"
        )
        == 0
    )
    rules = workspace.table("segment_rules").read().collect()
    assert sum(rule.holders for rule in rules) == len(labelled)

    assert command("segment", export_dir, options="--axes 1") == 0
    assert command("describe") == 1


def test_score_watch_and_merge_reuse_saved_model(
    command, workspace, export_dir, awkward
):
    model_path = workspace.path("models", "gmm")
    assert command("segment", export_dir, options="--method gmm --axes 3") == 0
    labelled_df = workspace.table("gmm_segments").read()

    assert command("score", export_dir, model_path) == 0
    assert_same_rows(workspace.table("scored").read(), labelled_df)

    assert command("watch", export_dir, model_path) == 0
    ingested_df = workspace.spark.read.parquet(
        workspace.path("appended", "ingested_holders")
    )
    assert ingested_df.where("segment >= 0").count() == labelled_df.count()

    assert command("watch", export_dir, model_path, options="--by-name") == 0
    assert_same_rows(
        workspace.table("ingested_by_name").read().select(ingested_df.columns),
        ingested_df,
    )

    assert command("merge", export_dir, awkward.path("card_snapshots"), model_path) == 0
    assert workspace.table("segment_history").exists()
    assert workspace.table("current_holders").exists()


@pytest.mark.parametrize(
    "name, options, table, rows",
    [
        ("choose-k", "--k-values 2 5", "kmeans_curves", 2),
        ("compare", "", "model_comparison", 8),
        ("questions", "--k 4", "spending_answers", 4),
    ],
)
def test_commands_accept_parquet_input(
    command, workspace, awkward, name, options, table, rows
):
    assert (
        command(
            name, awkward.path("card_holders"), options=f"--format parquet {options}"
        )
        == 0
    )
    assert workspace.table(table).read().count() == rows


def test_validate_matches_csv_quarantine_query(command, workspace, export_dir, awkward):
    assert command("validate", export_dir) == 0
    assert command("query", awkward.folder, options="--name csv_quarantine") == 0
    assert_same_rows(
        workspace.table("quarantine").read(), workspace.table("csv_quarantine").read()
    )


def test_load_and_prepare_report_row_counts(command, workspace, export_dir):
    assert command("load", export_dir) == command("prepare", export_dir) == 0
    loaded_count, prepared_count = (
        workspace.table(name).read().count() for name in ("holders", "features")
    )
    assert workspace.reported("row_counts") == {
        "rows_read": loaded_count,
        "rows_kept": prepared_count,
    }


def test_segment_ledger_labels_all_valid_rows(command, workspace, awkward):
    ledger_path = awkward.path("card_ledger")
    accounts_path = awkward.path("card_accounts")
    assert command("segment-ledger", ledger_path, accounts_path) == 0
    labelled_df = workspace.table("kmeans_segments").read()
    assert labelled_df.count() == workspace.reported("row_counts")["rows_kept"]


def test_empty_export_prints_error_and_exits_nonzero(command, tmp_path, capsys):
    (tmp_path / "empty.csv").write_text(HEADER)
    assert command("segment", tmp_path / "empty.csv") == 1
    assert "only 0 usable rows remain" in capsys.readouterr().err
