"""Tests for listing folders and syncing image/label file pairs."""

import os

import pytest

from boxframe.jobs import sync
from boxframe.sources import files
from boxframe.scale.volume import FILES_PER_TASK_SETTING
from boxframe.sources import files
from boxframe.sources.tables import table_path
from tests.support import (
    read_folder_contents,
    settings,
    sql_rows,
    read_table_rows,
    values,
    write_folder,
)

SOURCE_FILES = {
    "town/image_2/000001.png": b"image one",
    "town/label_2/000001.txt": "señal",
    "town/image_2/_odd name%20.png": b"",
    "town/label_2/_odd name%20.txt": "",
    "town/image_2/night/000002.png": b"nested",
    "town/label_2/night/000002.txt": "nested label",
    "town/image_2/000003.png": b"no label",
    "port/label_2/000003.txt": "no image",
}
STORED_FILES = {
    "town/images/000001.png": b"image one",
    "town/labels/000001.txt": "señal".encode(),
    "town/images/_odd name%20.png": b"",
    "town/labels/_odd name%20.txt": b"",
    "town/images/night/000002.png": b"nested",
    "town/labels/night/000002.txt": b"nested label",
}


@pytest.fixture
def source(tmp_path):
    return write_folder(tmp_path / "source", SOURCE_FILES)


@pytest.fixture
def run_sync(spark, source, tmp_path):
    source_paths = [
        f"{source}/{{dataset}}/{folder}" for folder in ("image_2", "label_2")
    ]
    return lambda **options: sync.sync_raw_files(
        spark, *source_paths, str(tmp_path / "raw"), **options
    )


def get_copied_keys(result):
    return [
        key for (key,) in values(result.files.filter("action = 'copied'"), "object_key")
    ]


def test_listing_includes_nested_empty_and_hidden_files(spark, source):
    expected = sorted(
        (path, len(content))
        for path, content in SOURCE_FILES.items()
        if "image_2" in path
    )
    for path in (f"{source}/{{dataset}}/image_2", f"file://{source}/town/image_2/"):
        assert values(files.image_files(spark, path), "file_path", "size") == expected


@pytest.mark.parametrize(
    "path",
    [
        "{dataset}/pictures",
        "port/image_2",
        "absent/{dataset}/image_2",
        "image_files.parquet",
    ],
)
def test_missing_input_path_raises_file_not_found(spark, source, path):
    with pytest.raises(FileNotFoundError, match="There is no"):
        files.image_files(spark, f"{source}/{path}")


def test_sync_copies_only_paired_files_and_writes_report(spark, run_sync, tmp_path):
    run_sync(report=str(tmp_path / "report"))
    assert read_folder_contents(tmp_path / "raw") == STORED_FILES
    (report_dir,) = (tmp_path / "report").iterdir()
    totals, unlabeled = (
        spark.read.parquet(str(report_dir / name)) for name in ("totals", "unlabeled")
    )
    assert values(totals, *totals.columns) == [
        ("town", 3, 0, 3, 0, 0, sum(map(len, STORED_FILES.values())) / 2**20)
    ]
    assert values(unlabeled, "dataset", "file_name") == [("town", "000003.png")]


def test_rerun_copies_only_missing_or_size_mismatched_files(run_sync, tmp_path):
    existing_files = {
        **STORED_FILES,
        "town/images/000001.png": b"same size",
        "town/labels/000001.txt": b"cut",
    }
    del existing_files["town/labels/night/000002.txt"]
    write_folder(tmp_path / "raw", existing_files)
    assert get_copied_keys(run_sync()) == [
        "labels/000001.txt",
        "labels/night/000002.txt",
    ]
    assert get_copied_keys(run_sync()) == []
    assert len(get_copied_keys(run_sync(force=True))) == 6
    assert read_folder_contents(tmp_path / "raw") == STORED_FILES


def test_sample_selects_first_pairs_by_name(run_sync):
    assert get_copied_keys(run_sync(sample_size=0)) == []
    assert get_copied_keys(run_sync(sample_size=1)) == [
        "images/000001.png",
        "labels/000001.txt",
    ]


def test_sync_from_tables_copies_content_byte_for_byte(spark, data_dir, tmp_path):
    images, labels, inventory = (
        table_path(data_dir, name)
        for name in ("image_files", "label_files", "store_objects")
    )
    sync.sync_raw_files(spark, images, labels, str(tmp_path), inventory=inventory)
    contents = {
        f"{row['dataset']}/images/{row['file_name']}": row["content"]
        for row in read_table_rows(data_dir, "image_files")
    }
    contents |= {
        f"{row['dataset']}/labels/{row['file_name']}": row["content"].encode()
        for row in read_table_rows(data_dir, "label_files")
    }
    expected_paths = [
        f"{row['dataset']}/{row['object_key']}"
        for row in sql_rows(data_dir, "sync_raw_files")
        if row["action"] == "copied"
    ]
    assert read_folder_contents(tmp_path) == {
        path: contents[path] for path in expected_paths
    }
    assert (
        get_copied_keys(
            sync.sync_raw_files(
                spark, images, labels, str(tmp_path), inventory=inventory
            )
        )
        == []
    )


def test_sync_against_merged_listing_copies_nothing(spark, odd_dir, tmp_path):
    images, labels, inventory = (
        table_path(odd_dir, name)
        for name in ("image_files", "label_files", "store_objects")
    )
    merged_path = str(tmp_path / "merged")
    sync.merge_raw_listing(spark, images, labels, inventory, merged_path)
    assert (
        get_copied_keys(
            sync.sync_raw_files(
                spark, images, labels, str(tmp_path / "raw"), inventory=merged_path
            )
        )
        == []
    )
    remerged_df = sync.merge_raw_listing(
        spark, images, labels, merged_path, str(tmp_path / "again")
    )
    assert set(values(remerged_df, "change")) == {("kept",)}


def test_large_dataset_is_split_across_tasks_and_rerun_reuses_listing(
    spark, tmp_path, monkeypatch
):
    num_pairs = 2 * spark.sparkContext.defaultParallelism + 6
    names = [
        name
        for n in range(num_pairs)
        for name in (f"town/image_2/{n}.png", f"town/label_2/{n}.txt")
    ]
    source = write_folder(tmp_path / "large", dict.fromkeys(names, b"x"))
    with settings(spark, {FILES_PER_TASK_SETTING: "2"}):
        images, labels = (
            files.list_folders(spark, f"{source}/town/{folder}")
            for folder in ("image_2", "label_2")
        )
        assert images.rdd.getNumPartitions() >= num_pairs / 2
        monkeypatch.setattr(files, "list_folders", None)
        first_run, rerun = (
            sync.sync_raw_files(spark, images, labels, str(tmp_path / "raw"))
            for _ in range(2)
        )
    assert (
        len(get_copied_keys(first_run)),
        get_copied_keys(rerun),
        rerun.file_tasks,
    ) == (2 * num_pairs, [], num_pairs)
