"""Tests for the versioned table store and the session's scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from gurney.session import (
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from gurney.sources import files
from gurney.sources.store import Store
from gurney.sources.tables import create_working_copy
from tests.building import write_tables
from tests.comparing import rows_of


def test_changes_are_invisible_until_published_atomically(spark, store):
    store.replace("a", spark.range(1))
    store.publish()
    store.replace("a", spark.range(2))
    store.replace("b", spark.range(3))
    reader = Store(spark, store.folder)
    store.publish()

    assert reader.read("a").count() == 1 and not reader.has("b")
    reader.reload()
    assert (reader.read("a").count(), reader.read("b").count()) == (2, 3)


def test_stale_writer_cannot_publish(spark, store):
    stale_writer = Store(spark, store.folder)
    store.mark(winner="faster")
    store.publish()
    stale_writer.mark(winner="slower")
    with pytest.raises(FileExistsError):
        stale_writer.publish()
    assert Store(spark, store.folder).marks == {"winner": "faster"}


def test_partitions_are_replaced_and_read_independently(spark, store):
    partition_expr = floor(col("id") / 10)
    assert sorted(store.replace_parts("t", spark.range(9, 21), partition_expr)) == [
        "0",
        "1",
        "2",
    ]
    store.replace_parts("t", spark.range(15, 16), partition_expr, replaced=["2"])
    assert rows_of(store.read("t")) == [(9,), (15,)]
    assert rows_of(store.read("t", ["1", "2"])) == [(15,)]
    assert store.read("t", ["2"]).columns == ["id"]


def test_working_copy_does_not_modify_source(spark, tmp_path):
    folder = write_tables(tmp_path / "é 100%", dim_region=[("01", "Rive-Est")])
    working_copy = create_working_copy(spark, folder, "dim_region")
    working_copy.append("dim_region", working_copy.read("dim_region"))
    working_copy.publish()
    assert Store(spark, working_copy.folder).read("dim_region").count() == 2
    assert [path.name for path in tmp_path.rglob("*.*")] == ["dim_region.parquet"]


def test_superseded_folders_exclude_current_and_pending_versions(spark, store):
    store.replace("t", spark.range(1))
    store.publish()
    first_version_locations = store.locations("t")
    store.replace("t", spark.range(2))
    store.publish()
    Store(spark, store.folder).replace("t", spark.range(3))
    assert store.superseded_folders() == first_version_locations


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert scoped_df.count() == 3
    assert not any(files.exists(spark, file) for file in scoped_df.inputFiles())
    assert outer_df.count() == 3


def test_append_rejects_mismatched_file_format(spark, store):
    store.replace("t", spark.range(1), "csv")
    with pytest.raises(ValueError, match="cannot take parquet"):
        store.append("t", spark.range(1))


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="dim_region"):
        store.read("dim_region")


def test_materialize_writes_to_shared_folder(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in written_files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
