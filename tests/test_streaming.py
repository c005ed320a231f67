"""Test that streaming matches batch results across micro-batch boundaries, restarts and replays."""

import os
import shutil
import time
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from spendscape.functions.frames import create_local_df
from spendscape.models import Centers, Projection, Segmenter
from spendscape.queries.definitions import load_query_sql, with_shared_ctes
from spendscape.schema import FEATURES, HOLDER_COLUMNS, LEDGER_SCHEMA, SNAPSHOT_SCHEMA
from spendscape.session import default_options, run_concurrently
from spendscape.sources.exports import read_export
from spendscape.streaming import learning, live_tables, scoring
from spendscape.streaming.runtime import (
    watch_export_lines,
    watch_exports,
    read_parquet_stream,
)
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    stopping_before_save,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def feed(spark, landing):
    return read_parquet_stream(spark, str(landing), SNAPSHOT_SCHEMA, max_batch_bytes=1)


@pytest.fixture
def deliver(landing, workspace):
    """Run a job over a directory, one file per micro-batch, restarting after the first two.

    This simulates a crash after the job writes the second batch's output but before Spark
    commits it, so the batch is replayed. The remaining files are backdated by 60 days.
    """

    def run(source_dir, start_job):
        files = sorted(Path(source_dir).iterdir())
        for file in files[:2]:
            shutil.copy(file, landing)
        start_job().result()
        for commit in Path(workspace.path("checkpoints")).glob("*/commits/*1*"):
            commit.unlink()
        assert files[2:]
        for file in files[2:]:
            os.utime(shutil.copy(file, landing), (time.time() - 60 * 86_400,) * 2)
        return start_job().result()

    return run


def run_reference_query(catalog, query_name):
    return run_sql(catalog.folder, load_query_sql(query_name))


def test_snapshots_are_scored_or_quarantined_exactly_once(
    awkward, workspace, feed, deliver
):
    models = awkward.both_models()
    result_df = deliver(
        awkward.path("card_snapshots"),
        lambda: scoring.score_snapshots(feed, models, workspace),
    )
    scored_df = result_df.where("status = 'scored'").drop("features", "status")
    assert_same_rows(scored_df, run_reference_query(awkward, "stream_score_snapshots"))
    input_ids = awkward.table("card_snapshots").select("snapshot_id").distinct()
    assert collect_sorted_rows(result_df.select("snapshot_id")) == collect_sorted_rows(
        input_ids
    )
    assert Path(workspace.path("appended", "scored_feed", "status=set_aside")).is_dir()


def test_exports_are_ingested_exactly_once(
    spark, awkward, export_dir, workspace, landing, deliver
):
    exports = watch_exports(spark, str(landing), max_batch_bytes=1)
    model = awkward.kmeans_model()
    result_df = deliver(
        export_dir, lambda: scoring.ingest_exports(exports, model, workspace)
    )
    batch_df = read_export(spark, export_dir)
    assert_same_rows(result_df.drop("segment", "status"), batch_df)
    scored_df = result_df.where("status = 'scored'").drop("status")
    assert_same_rows(
        scored_df, model.score(batch_df.na.drop()).select(scored_df.columns)
    )
    quarantine_totals = (
        scoring.totals_by_export(result_df).where("segment = -1").collect()
    )
    assert (
        sum(row.row_count for row in quarantine_totals)
        == batch_df.count() - scored_df.count()
    )
    assert {row.total_purchases for row in quarantine_totals} == {None}


def test_exports_with_any_column_order_are_ingested_exactly_once(
    spark, awkward, tmp_path, workspace, landing, deliver
):
    (tmp_path / "exports").mkdir()
    expected = []
    for shift in range(4):
        holders = [(f"H{shift}-{n}", *range(n, n + len(FEATURES))) for n in range(200)]
        lines = [
            (*row[shift:], *row[:shift], "extra") for row in [HOLDER_COLUMNS, *holders]
        ]
        text = "\n".join(",".join(map(str, line)) for line in lines)
        (tmp_path / "exports" / f"{shift}.csv").write_text(f"{text}\nn/a\n")
        expected += [(f"{shift}.csv", *holder) for holder in holders]

    def start_job():
        lines = watch_export_lines(spark, str(landing), max_batch_bytes=1)
        return scoring.ingest_exports_by_name(lines, awkward.kmeans_model(), workspace)

    assert start_job().result().isEmpty()
    # Each file is read in several splits, of which only the first has the header.
    with default_options(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        result_df = deliver(tmp_path / "exports", start_job)
    scored_df = result_df.where("status = 'scored' AND segment >= 0")
    assert sorted(
        collect_sorted_rows(scored_df.select("file_name", *HOLDER_COLUMNS))
    ) == sorted(expected)
    assert result_df.where("status = 'set_aside' AND segment = -1").count() == 4


def test_current_segments_match_batch_result(awkward, workspace, feed, deliver):
    model = awkward.kmeans_model()
    result_df = deliver(
        awkward.path("card_snapshots"),
        lambda: live_tables.track_current_segments(feed, model, workspace),
    )
    expected = run_reference_query(awkward, "stream_current_segments")
    assert_same_rows(result_df.select(expected.column_names), expected)


def test_totals_retract_rows_superseded_by_corrections(
    awkward, workspace, feed, deliver
):
    model = awkward.kmeans_model()
    result_df = deliver(
        awkward.path("card_snapshots"),
        lambda: live_tables.track_segment_totals(feed, model, workspace),
    )
    assert_same_rows(result_df, run_reference_query(awkward, "stream_segment_totals"))


@pytest.mark.parametrize("save", [8, 9], ids=["after the sums", "after the summaries"])
def test_totals_recover_from_failure_between_table_writes(
    awkward, workspace, landing, feed, save
):
    shutil.copytree(awkward.path("card_snapshots"), landing, dirs_exist_ok=True)
    model = awkward.kmeans_model()
    with stopping_before_save(save), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        live_tables.track_segment_totals(feed, model, workspace).result()
    result_df = live_tables.track_segment_totals(feed, model, workspace).result()
    assert_same_rows(result_df, run_reference_query(awkward, "stream_segment_totals"))


def test_large_amount_is_retracted_without_precision_loss(
    spark, awkward, workspace, landing, feed
):
    def make_snapshot(snapshot_id, cust_id, purchases):
        features = [purchases if f == "purchases" else 1 for f in FEATURES]
        return (
            snapshot_id,
            1,
            date(2024, 1, 31),
            datetime(2024, 2, snapshot_id),
            cust_id,
            *features,
        )

    model = Segmenter(awkward.projection(), Centers(np.zeros((1, 2))))
    for rows in (
        [make_snapshot(1, "A", 0.1), make_snapshot(2, "B", 1e300)],
        [make_snapshot(3, "B", 5e-324)],
    ):
        batch_df = create_local_df(spark, rows, SNAPSHOT_SCHEMA.toDDL())
        batch_df.coalesce(1).write.mode("append").parquet(str(landing))
        totals = live_tables.track_segment_totals(feed, model, workspace).result()
    assert collect_sorted_rows(totals) == [(date(2024, 1, 31), 0, 2, 0.1, 1, 1)]


def test_concurrently_started_streams_all_use_rocksdb_state_store(
    spark, awkward, workspace, landing, feed
):
    shutil.copy(min(Path(awkward.path("card_snapshots")).iterdir()), landing)
    model = awkward.kmeans_model()
    start_fns = [
        lambda: learning.refresh_projection(feed, workspace),
        lambda: learning.update_centers(feed, model, workspace),
    ]
    for job in run_concurrently(spark, lambda start_fn: start_fn(), start_fns).values():
        job.result()
        assert (
            "rocksdbPutCount" in job.query.lastProgress.stateOperators[0].customMetrics
        )


def test_monthly_activity_matches_batch_result(
    spark, awkward, workspace, landing, deliver
):
    entries = read_parquet_stream(spark, str(landing), LEDGER_SCHEMA, max_batch_bytes=1)
    result_df = deliver(
        awkward.path("card_ledger"),
        lambda: live_tables.track_monthly_activity(entries, workspace),
    )
    assert_same_rows(result_df, run_reference_query(awkward, "stream_ledger_activity"))


def test_projection_is_published_once_per_batch(awkward, workspace, feed, deliver):
    source_dir = awkward.path("card_snapshots")
    result_df = deliver(
        source_dir, lambda: learning.refresh_projection(feed, workspace)
    )
    assert_same_rows(
        result_df, run_reference_query(awkward, "stream_projection_refresh")
    )
    versions = workspace.models("live_projection").read_all()
    assert [version["batch"] for version in versions] == [0, 1, 2]
    published = Projection.from_dict(versions[-1])
    assert list(published.axes[0]) == [row.load_1 for row in result_df.collect()]


def test_centers_are_updated_once_per_batch(awkward, workspace, feed, deliver):
    model = awkward.kmeans_model()
    source_dir = awkward.path("card_snapshots")
    result_df = deliver(
        source_dir, lambda: learning.update_centers(feed, model, workspace)
    )
    result_pdf = result_df.toArrow().to_pandas()
    centers = result_pdf[["center_1", "center_2"]].to_numpy()
    sql = "-- uses: snapshot_values preset_points\nSELECT pc1, pc2 FROM preset_points"
    points = run_sql(awkward.folder, with_shared_ctes(sql)).to_pandas().to_numpy()
    assert result_pdf.absorbed.sum() == len(points)
    assert np.average(centers, 0, result_pdf.absorbed) == approx(points.mean(axis=0))
    reference_centers = brute.lloyd(points, model.clustering.coordinates, 20)
    assert brute.cost(points, centers) <= 1.1 * brute.cost(points, reference_centers)
    saved_model = Segmenter.from_dict(workspace.models("live_centers").latest())
    assert (saved_model.clustering.coordinates == centers).all()


def test_duplicates_within_partition_are_dropped_before_shuffle(
    awkward, workspace, landing, feed
):
    shutil.copytree(awkward.path("card_snapshots"), landing, dirs_exist_ok=True)
    job = learning.refresh_projection(feed.where("cust_id = 'LONE'"), workspace)
    assert job.result().first().row_count == 1
    # Each of the three files contains about 100 duplicates, of which only one is shuffled.
    states = [progress.stateOperators[0] for progress in job.query.recentProgress]
    assert [state.customMetrics["numDroppedDuplicateRows"] for state in states] == [
        0,
        1,
        1,
    ]


def test_running_job_is_readable_before_and_after_data_arrives(
    awkward, workspace, landing, feed
):
    job = live_tables.track_current_segments(
        feed, awkward.kmeans_model(), workspace, "1 second"
    )
    try:
        assert job.read().count() == 0
        staged_file = shutil.copy(
            min(Path(awkward.path("card_snapshots")).iterdir()), landing / ".new"
        )
        Path(staged_file).rename(landing / "delivery.parquet")
        job.query.processAllAvailable()
        assert job.query.isActive and job.read().count() > 0
    finally:
        job.query.stop()
