"""Tests for scratch tables, idempotent appends and snapshot tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from residua import cli, scratch
from residua.sources.tables import Retention, SnapshotTable, append_new
from tests.support import create_arrow_table, add_stream_file, collect_sorted_rows


def test_scratch_tables_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(2))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        assert scratch.materialize(spark.range(3)).count() == 3
        scratch.ScratchTable(spark.range(4)).remove()
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths and outer_df.count() == 2


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_append_new_inserts_only_missing_rows(spark, tmp_path):
    for row_count in (3, 5, 5):
        append_new(spark.range(row_count), str(tmp_path / "table"), ["id"])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [
        (row_id,) for row_id in range(5)
    ]


def test_append_new_does_not_commit_files_from_interrupted_write(spark, tmp_path):
    add_stream_file(
        tmp_path / "_temporary/0/task_0001_m_000000",
        create_arrow_table([(0,), (1,)], "id bigint"),
    )
    assert collect_sorted_rows(append_new(spark.range(3), str(tmp_path), ["id"])) == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.read("id bigint").isEmpty()
    table.publish_with_load(spark.range(1), "2020-01-01")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.publish_with_load(
            spark.range(0, 9, 1, 3).filter(assert_true(col("id") < 8).isNull()),
            "broken",
        )
    assert collect_sorted_rows(table.read("id bigint")) == [(0,)]
    table.publish_with_load(spark.range(5, 6), "-4")
    assert collect_sorted_rows(table.read("id bigint")) == [(5,)] and table.loads() == [
        "-4",
        "2020-01-01",
    ]


def test_retire_own_versions_only_removes_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).publish(spark.range(1), "earlier")
    table = SnapshotTable(spark, str(tmp_path))
    for label in "abc":
        table.publish_with_load(spark.range(1), label)
    table.retire_own_versions(keep=1)
    assert [version.label for version in table.versions()] == ["earlier", "c"]
    assert table.loads() == ["a", "b", "c"]


def test_superseded_and_unpublished_versions_from_previous_runs_are_reported_but_not_deleted(
    spark, tmp_path, capsys
):
    version_names = [f"v{number:08d}-full-{number:032x}" for number in range(1, 7)]
    for name in [*version_names, "v2-notes"]:
        (tmp_path / name).mkdir()
    for name in (*version_names[:3], version_names[4]):
        (tmp_path / name / "_PUBLISHED").touch()
    reported_paths = []
    SnapshotTable(spark, str(tmp_path)).retire(
        Retention(2, on_superseded=reported_paths.append)
    )
    assert [Path(path).name for path in reported_paths] == [
        version_names[0],
        version_names[1],
        version_names[3],
    ]
    cli.main(f"superseded --table-path {tmp_path} --keep-versions 2".split())
    assert (
        capsys.readouterr().out.split() == reported_paths
        and len(list(tmp_path.iterdir())) == 7
    )


def test_retention_must_keep_current_version():
    with pytest.raises(ValueError, match="present version"):
        Retention(keep_versions=0)
