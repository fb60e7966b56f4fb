from types import SimpleNamespace

import pytest

from quaybook.sources.tables import read_delimited
from quaybook.storage.files import Location
from quaybook.storage.releases import get_latest_release, publish, write_tables
from quaybook.storage.scratch import (
    Workspace,
    checkpoint,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)
from tests.support.build import make_df
from tests.support.compare import assert_same_rows, values


def test_rerun_replaces_output_unless_interrupted(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, tmp_path)
    with publish(spark, tmp_path) as out:
        out.save("numbers", spark.range(2))
    with pytest.raises(InterruptedError), publish(spark, tmp_path) as out:
        out.save("numbers", spark.range(9))
        raise InterruptedError
    assert get_latest_release(spark, tmp_path)["numbers"].count() == 2

    with publish(spark, tmp_path) as out:
        out.save("numbers", spark.range(3))
    assert get_latest_release(spark, tmp_path)["numbers"].count() == 3


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with publish(spark, tmp_path) as out:
        out.save_settings("parameters", {"port": "Sète"})

    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert get_latest_release(spark, tmp_path).settings("parameters") == {
        "port": "Sète"
    }


def test_tables_round_trip_through_csv(spark, tmp_path):
    text_df = make_df(
        spark,
        "name string, note string",
        [(" padded ", 'two\nlines, "quoted"'), ("é", None)],
    )
    nested_df = spark.range(1).selectExpr("array('a', 'b') AS items", "'x' AS kind")
    out = write_tables(
        {"texts": text_df, "nested": nested_df}, tmp_path, "csv", partition_by=("kind",)
    )

    assert_same_rows(
        read_delimited(spark, out.path_of("texts")).drop("row_id"), text_df
    )
    assert values(read_delimited(spark, out.path_of("nested/kind=x")), "items") == [
        ('["a","b"]',)
    ]


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_workspace_release_removes_only_its_own_folders(spark):
    outer = Workspace()
    inner = Workspace()
    folders = [create_scratch_folder(spark)]
    with outer.in_use():
        with inner.in_use():
            folders.append(create_scratch_folder(spark))
        folders.append(create_scratch_folder(spark))
        folders[-1].save("numbers", spark.range(3))
    folders.append(create_scratch_folder(spark))
    outer.release()
    assert [Location(spark, folder.path).exists() for folder in folders] == [
        True,
        True,
        False,
        True,
    ]
