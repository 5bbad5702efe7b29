"""Tests for session setup, scratch folders, file storage and the CLI."""

import os
import time
import zipfile
from types import SimpleNamespace

import pytest

from boxframe import cli, paths, prepare, session, storage
from boxframe.sources.schemas import SCHEMAS
from boxframe.sources.tables import table_path
from tests.odd_rows import make_patch_image
from tests.support import read_folder_contents, read_json_lines, write_folder

LOADER = "boxframe.models.colour_patches:load_colour_patch_detector"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (session.scratch_folder(spark, "job") for _ in range(2))
    assert first != second and not paths.exists(spark, first)
    assert first.startswith(
        paths.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_folder(cluster_session, "job")


def test_prepare_preserves_existing_session_config(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    assert (
        prepare(new_session).conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )
    assert new_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


def test_write_bytes_preserves_path_and_content_verbatim(tmp_path):
    uri = f"file:{tmp_path}/new folder/100%25 #1?.gz"
    storage.write_bytes(uri, b"first")
    storage.write_bytes(uri, b"second")
    assert read_folder_contents(tmp_path) == {"new folder/100%25 #1?.gz": b"second"}
    assert storage.read_bytes(uri, 3) == b"sec"


def test_remote_file_system_listing_includes_sizes():
    # Use Arrow's in-memory file system to mock a remote one.
    for name in ("a.txt", "deep/b.txt"):
        storage.write_bytes(f"mock:///store/{name}", name.encode())
    storage.copy("mock:///store/deep/b.txt", "mock:///store/c.txt")
    sizes_by_name = {
        entry.name: entry.size for entry in storage.list_children("mock:///store")
    }
    assert sizes_by_name == {"a.txt": 5, "deep": None, "c.txt": 10}
    assert storage.stat_file("mock:///store/a.txt").size == 5
    assert storage.stat_file("mock:///store/deep") is None


def test_cli_loads_model_by_import_path(spark, tmp_path):
    inbox = write_folder(
        tmp_path / "inbox", {"frames/a.png": make_patch_image((50, 255, 0))}
    )
    assert cli.main(["detect", LOADER, inbox, str(tmp_path / "out")]) == 0
    assert (
        read_json_lines(tmp_path / "out/detections")[0]["detections"][0]["class_name"]
        == "Pedestrian"
    )


@pytest.mark.parametrize(
    "command",
    [
        "catalog {label_files} {output} --table by_command",
        "score {loader} {image_files} {output}",
        "answer {loader} {api_requests} {inbox_images} {output} --allowed-buckets frames-raw --default-threshold 0.5",
        "format {candidate_boxes} {output}",
        "publish {run_events} {training_runs} {run_archives} {output}",
        "deploy {run_events} {training_runs} {run_archives} {output}",
        "rollup {metric_points} {output}",
        "alarm {metric_points} {output} --threshold 2",
    ],
    ids=lambda command: command.split()[0],
)
def test_cli_writes_output_for_table_inputs(spark, odd_dir, tmp_path, command):
    inputs = {name: table_path(odd_dir, name) for name in SCHEMAS}
    assert (
        cli.main(
            command.format(loader=LOADER, output=tmp_path / "output", **inputs).split()
        )
        == 0
    )
    assert read_folder_contents(tmp_path / "output")


def test_cli_reports_missing_input_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        cli.main(["export", str(tmp_path / "absent"), str(tmp_path), str(tmp_path)])
        == 1
    )
    assert "There is no Parquet file" in capsys.readouterr().err
