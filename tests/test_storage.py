"""Tests for table storage, document logs and the shared scratch directory."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from spendscape.functions.frames import create_local_df
from spendscape.session import cached, default_options
from spendscape.sources.scratch import (
    discarding_intermediates,
    materialize,
    get_scratch_root,
)
from tests.support import Stopped, collect_sorted_rows


def test_documents_are_read_in_append_order(workspace):
    log = workspace.models("anything")
    assert log.latest() is None
    for i in range(11):
        log.append({"third": i / 3, "day": date(2024, 2, 29)})
    assert log.read_all() == [{"third": i / 3, "day": "2024-02-29"} for i in range(11)]
    assert workspace.models("anything").latest()["third"] == 10 / 3


def test_reader_sees_newly_appended_documents(workspace):
    reader = workspace.models("shared")
    writer = workspace.models("shared")
    for latest in (1, 3):
        writer.append(latest - 1)
        writer.append(latest)
        assert reader.latest() == latest


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, workspace):
    table = workspace.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    snapshot_df = table.read()

    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(99).selectExpr("if(id < 98, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]

    table.replace(table.read().filter("id > 1"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(*table.data_folders()))
        == [(2,)]
    )
    assert snapshot_df.count() == 3


def test_empty_partitioned_table_preserves_schema(spark, workspace):
    empty_df = spark.range(0).selectExpr("1 AS segment", "id")
    stored_df = workspace.publish("nothing", empty_df, partition_by=["segment"])
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)


def test_upsert_keeps_latest_row_per_key_and_compacts_layers(spark, workspace):
    table, expected = workspace.table("keyed"), {}
    schema = "key string, version int"
    table.create(create_local_df(spark, [], schema).schema)
    assert collect_sorted_rows(table.read()) == []
    for write_count, version in enumerate([3, 1, 4, 4, 9, 2, 6], start=1):
        rows = [("every time", version), (f"only {write_count}", 0), ("every time", 0)]
        table.upsert(create_local_df(spark, rows, schema), ["key"], ["version"])
        for key, value in rows:
            expected[key] = max(value, expected.get(key, 0))
        assert dict(
            collect_sorted_rows(table.read())
        ) == expected and table.read().count() == len(expected)
        assert len(table.data_folders()) <= write_count.bit_length()


def test_replace_keys_overwrites_all_rows_for_matching_keys(spark, workspace):
    table = workspace.table("groups")
    for rows in (
        [("a", 1), ("a", 2), ("b", 1)],
        [("b", 3), ("b", 3)],
        [("a", 0)],
        [("c", 5)],
    ):
        table.replace_keys(
            create_local_df(spark, rows, "key string, value int"), ["key"]
        )
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 3), ("b", 3), ("c", 5)]
    assert collect_sorted_rows(
        table.read(create_local_df(spark, [("a",)], "key string"))
    ) == [("a", 0)]


def test_discard_superseded_only_deletes_folders_from_current_run(spark, workspace):
    workspace.table("numbers").replace(spark.range(1))
    table = workspace.table("numbers")
    previous_run_dirs = table.data_folders()
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    assert len(table.superseded_folders()) == 3
    table.discard_superseded(keep_versions=2)
    assert len(table.superseded_folders()) == 2
    table.discard_superseded()
    assert table.superseded_folders() == previous_run_dirs and table.read().count() == 4


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_job_cleans_up_only_its_own_intermediates(spark):
    def list_scratch_dirs():
        return set(Path(get_scratch_root(spark)).iterdir())

    existing_df = materialize(spark.range(3))
    dirs_before = list_scratch_dirs()
    with pytest.raises(Stopped), discarding_intermediates():
        materialize(existing_df)
        assert len(list_scratch_dirs() - dirs_before) == 1
        raise Stopped
    assert list_scratch_dirs() == dirs_before
    assert materialize(existing_df).count() == 3


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_scratch_root(session)
        == get_scratch_root(session)
        == str(*tmp_path.iterdir())
    )


def test_nested_cached_context_does_not_unpersist_outer_cache(spark):
    with cached(spark.range(5)) as outer_df:
        with cached(spark.range(5)):
            pass
        assert outer_df.storageLevel.useDisk
    assert not outer_df.storageLevel.useDisk


def test_default_options_preserve_explicit_config_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_options(spark, {explicit_key: "3", unset_key: "5"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "0")


def test_default_option_stays_set_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_context:
        first_context.enter_context(default_options(spark, {conf_key: "5"}))
        with default_options(spark, {conf_key: "5"}):
            first_context.close()
            assert spark.conf.get(conf_key) == "5"
    assert spark.conf.get(conf_key) == "0"
