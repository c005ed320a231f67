"""Test that resumed, repeated and incremental runs match a single full run."""

import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from spendscape.plans import refresh, upkeep
from spendscape.queries.definitions import load_query_sql
from spendscape.sources.catalog import Catalog
from tests.support import Stopped, assert_same_rows, run_sql, stopping_before_save


def refresh_centers(catalog, workspace):
    initial_centers = list(catalog.centers_by_k().values())
    holders = catalog.table("card_holders")
    return refresh.refresh_stored_centers(
        holders, catalog.projection(), initial_centers, workspace
    )


def refresh_mixture(catalog, workspace):
    holders = catalog.table("card_holders")
    iterations_df = refresh.refresh_stored_mixture(
        holders, catalog.gmm_model(), workspace
    )
    return iterations_df.withColumnRenamed("iteration", "round_no")


def refit_months(catalog, workspace):
    feed = catalog.table("card_snapshots")
    return refresh.refit_month_by_month(feed, catalog.kmeans_model(), workspace)


@pytest.mark.parametrize(
    "job, model, query",
    [
        (refresh_centers, "kmeans_refresh", "kmeans_warm_start"),
        (refresh_mixture, "gmm_refresh", "gmm_warm_start"),
        (refit_months, "monthly_centers", "kmeans_monthly_refit"),
    ],
)
def test_refresh_resumes_from_last_checkpoint(awkward, workspace, job, model, query):
    with stopping_before_save(4), pytest.raises(Stopped):
        job(awkward, workspace)
    initial_checkpoints = workspace.models(model).read_all()
    assert len(initial_checkpoints) == 3

    expected = run_sql(awkward.folder, load_query_sql(query))
    assert_same_rows(job(awkward, workspace), expected)
    checkpoints = workspace.models(model).read_all()
    assert (
        checkpoints[:3] == initial_checkpoints
        and initial_checkpoints[1] not in checkpoints[3:]
    )

    assert_same_rows(job(awkward, workspace), expected)
    assert workspace.models(model).read_all() == checkpoints


def test_refresh_rejects_checkpoint_from_different_model(awkward, workspace):
    holders = awkward.table("card_holders")
    projection = awkward.projection()
    centers = awkward.centers_by_k()
    refresh.refresh_stored_centers(
        holders, projection, [centers[2]], workspace, iterations=1
    )
    with pytest.raises(ValueError, match="another model"):
        refresh.refresh_stored_centers(holders, projection, [centers[3]], workspace)


def test_refresh_rejects_checkpoint_from_different_input(awkward, workspace):
    holders = awkward.table("card_holders")
    model = awkward.gmm_model()
    refresh.refresh_stored_mixture(holders, model, workspace, iterations=1)
    refresh.refresh_stored_mixture(
        holders.repartition(2), model, workspace, iterations=1
    )
    modified_df = holders.withColumn("purchases", col("purchases") * 50)
    with pytest.raises(ValueError, match="other rows"):
        refresh.refresh_stored_mixture(modified_df, model, workspace, iterations=1)


def test_late_rows_trigger_refit_from_affected_month_onward(awkward, workspace):
    feed = awkward.table("card_snapshots")
    model_log = workspace.models("monthly_centers")
    expected = run_sql(awkward.folder, load_query_sql("kmeans_monthly_refit"))
    periods = sorted({str(period) for period in expected["period_end"]})
    is_late = (col("period_end") == periods[-2]) & (col("snapshot_id") % 2 == 0)
    refresh.refit_month_by_month(
        feed.filter(~is_late), awkward.kmeans_model(), workspace
    )
    last_version = model_log.newest_version()
    assert_same_rows(refit_months(awkward, workspace), expected)
    assert [
        version["period_end"] for version in model_log.read_all()[last_version:]
    ] == periods[-2:]


def split_into_batches(feed):
    """Split the feed into three batches that mix periods and corrections, then repeat the first."""
    return [feed.filter(pmod("snapshot_id", 3) == bucket) for bucket in (2, 0, 1, 2)]


def test_holder_upsert_handles_out_of_order_batches_and_restarts(awkward, workspace):
    initial_df = upkeep.init_current_holders(awkward.table("card_holders"), workspace)
    batches = split_into_batches(awkward.table("card_snapshots"))
    with stopping_before_save(1), pytest.raises(Stopped):
        upkeep.upsert_current_holders(batches[0], workspace)
    assert_same_rows(workspace.table(upkeep.CURRENT_HOLDERS).read(), initial_df)

    for batch_df in batches:
        upkeep.init_current_holders(awkward.table("card_holders"), workspace)
        merged_df = upkeep.upsert_current_holders(batch_df, workspace)
    assert_same_rows(
        merged_df.drop("issued_at"),
        run_sql(awkward.folder, load_query_sql("holder_upsert")),
    )


def test_history_merge_handles_out_of_order_batches_and_restarts(awkward, workspace):
    model = awkward.kmeans_model()
    batches = split_into_batches(awkward.table("card_snapshots"))
    upkeep.merge_history(batches[0], model, workspace)
    with stopping_before_save(2), pytest.raises(Stopped):
        upkeep.merge_history(batches[1], model, workspace)
    for batch_df in batches[1:]:
        history = upkeep.merge_history(batch_df, model, workspace)
    assert_same_rows(
        history, run_sql(awkward.folder, load_query_sql("segment_history"))
    )


def test_small_batch_writes_only_affected_holders(spark, sample_root, workspace):
    catalog = Catalog(spark, str(sample_root / "sf0.01"))
    feed = catalog.table("card_snapshots")
    is_late = xxhash64("cust_id") % 100 == 0
    table_names = upkeep.CURRENT_HOLDERS, "segment_periods", "segment_history"
    upkeep.init_current_holders(catalog.table("card_holders"), workspace)
    dirs_by_batch = []
    for batch_df in (feed.filter(~is_late), feed.filter(is_late)):
        upkeep.upsert_current_holders(batch_df, workspace)
        upkeep.merge_history(batch_df, catalog.kmeans_model(), workspace)
        dirs_by_batch.append(
            [workspace.table(name).data_folders() for name in table_names]
        )
    for old_dirs, (*retained_dirs, new_dir) in zip(*dirs_by_batch):
        assert retained_dirs == old_dirs
        assert (
            0
            < spark.read.parquet(new_dir).count()
            < 0.03 * spark.read.parquet(*old_dirs).count()
        )
