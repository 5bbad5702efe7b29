"""Collections of image and label files, stored in folders or packed into a Parquet table.

A collection is identified by one of three path formats:

* `root/{dataset}/image_2`: that subfolder of every dataset folder under `root`;
* `root/streets/image_2`: a single folder, with the dataset name taken from its parent;
* `image_files.parquet`: a table with one row per file. Prefer this for large numbers of small files.

All three provide `dataset`, `file_name`, `file_path`, `size` and `modified_at`. Packed tables include `content`.
Folder listings include `location` instead, so they can be filtered and joined before any file is opened. Any job
that takes a `Collection` accepts such a DataFrame in place of the path, so several jobs can share one listing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, timestamp_micros, when

from boxframe import paths, storage
from boxframe.scale.tasks import Batches, repartition_evenly, map_files
from boxframe.scale.volume import checkpoint_and_measure
from boxframe.session import checkpoint, prepare
from boxframe.sinks.tables import append_new
from boxframe.sources.packed import (
    ADDRESS_COLUMNS,
    fetch_content,
    is_packed,
    read_packed,
)

Collection = str | DataFrame

DATASET_PLACEHOLDER = "{dataset}"

_LISTING_SCHEMA = "dataset string, file_name string, is_folder boolean, size bigint, modified_micros bigint"
_LISTING_BATCH_ROWS = 10_000
_NOTICE_SCHEMA = "bucket string, object_key string, location string"


def image_files(
    spark: SparkSession, images: Collection, every_core: bool = False
) -> DataFrame:
    """Load a collection's image files. `every_core` repartitions a small table across all cores, e.g. for copying."""
    return _open_collection(spark, images, "image_files", every_core)


def label_files(
    spark: SparkSession, labels: Collection, every_core: bool = False
) -> DataFrame:
    """Load a collection's label files. `every_core` repartitions a small table across all cores, e.g. for copying."""
    return _open_collection(spark, labels, "label_files", every_core)


def read_label_texts(spark: SparkSession, labels: Collection) -> DataFrame:
    """Load label files with their full `content` as text. Files in folders are read once, eagerly."""
    files = label_files(spark, labels)
    if "content" in files.columns:
        return files
    # Fail on an unreadable label file, so that it isn't mistaken for an image with no objects.
    text_expr = "coalesce(make_valid_utf8(string(content)), raise_error('Cannot read ' || file_name || ' of ' || dataset))"
    return checkpoint(with_content(files).withColumn("content", expr(text_expr)))


def read_stored_objects(
    spark: SparkSession, path: str, kind: str = "inbox_images"
) -> DataFrame:
    """Read objects with `uri`, `bucket`, `object_key` and `size` from a table of that `kind` or a folder of buckets."""
    if is_packed(path):
        return read_packed(spark, path, kind, every_core=True)
    return list_folders(spark, paths.join(path, DATASET_PLACEHOLDER)).selectExpr(
        "location AS uri",
        "dataset AS bucket",
        "file_name AS object_key",
        "string(NULL) AS content_type",
        "size",
        "location",
    )


def append_file_notices(spark: SparkSession, folder: str, notices: str) -> None:
    """List a bucket's folder and append a notification for each file not already in the `notices` table."""
    prefix = paths.qualify_path(spark, folder)
    parent, _, bucket = prefix.rpartition("/")
    listing_df = _list_files_recursive(spark, f"{parent}/", bucket, "", missing_ok=True)
    append_new(
        listing_df.selectExpr(
            "dataset AS bucket", "file_name AS object_key", "location"
        ),
        notices,
        ["location"],
    )


def stream_bucket(spark: SparkSession, folder: str, notices: str) -> DataFrame:
    """Stream the files in a bucket's folder as rows of `bucket`, `object_key` and `location`.

    Spark's file source skips empty files and names that start with '_' or '.', so this streams the `notices` table
    instead. Existing files are added to it immediately. Later files are added by each call to `append_file_notices`,
    or by any other writer that appends to the table, such as the object store's event notifications.
    """
    append_file_notices(spark, folder, notices)
    return spark.readStream.schema(_NOTICE_SCHEMA).parquet(notices)


def list_folders(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """List a collection's folders breadth-first on the executors, including nested and empty files.

    Each folder is listed by one task, and file sizes are then fetched with parallelism scaled to the file count.
    The listing is checkpointed eagerly, so it doesn't change if a job later writes to the same folders.
    """
    return _list_files_recursive(
        spark, *_split_collection_path(paths.qualify_path(spark, path)), missing_ok
    )


def filter_existing_files(paths_df: DataFrame, root: str) -> DataFrame:
    """Eagerly stat each `file_path` under `root` and keep the rows whose files exist.

    Adds `size`, `modified_at` and `location`. Rows that already have `size` and `modified_micros` skip the lookup.
    """
    root = paths.qualify_path(paths_df.sparkSession, root)

    def get_file_metadata(
        uri: str, size: int | None = None, modified_micros: int | None = None
    ) -> dict:
        entry = (
            storage.stat_file(uri)
            if size is None
            else storage.Entry(uri, False, size, modified_micros)
        )
        return entry._asdict() if entry else {}

    location_col = location(root, col("file_path"))
    input_cols = [
        "location",
        *(name for name in ("size", "modified_micros") if name in paths_df.columns),
    ]
    result_ddl = "size bigint, modified_micros bigint"
    num_threads = storage.get_io_thread_count(root)
    existing_df = map_files(
        paths_df.select("*", location_col),
        input_cols,
        result_ddl,
        get_file_metadata,
        num_threads,
    ).filter("size IS NOT NULL")
    modified_at = timestamp_micros("modified_micros").alias("modified_at")
    return (
        checkpoint(existing_df)
        .select("*", modified_at, location_col)
        .drop("modified_micros")
    )


def location(root: str, relative_path: Column) -> Column:
    """Build the `location` column for files under the URI `root`, with the I/O thread count in its metadata."""
    uri = concat(lit(paths.join(root, "")), relative_path)
    return uri.alias(
        "location", metadata={"threads": storage.get_io_thread_count(root)}
    )


def join_requested_files(
    files: DataFrame, requests_df: DataFrame, keys: Sequence[str], most: bool = False
) -> DataFrame:
    """Join files with a narrow DataFrame of requests, without shuffling the content of a large collection.

    The join moves only file locations or packed table addresses. Only row groups with a requested file are then read.
    That saves nothing when most files are requested, so set `most` to try a broadcast join against the scan first.
    """
    measured = checkpoint_and_measure(requests_df)
    if ADDRESS_COLUMNS.keys() <= set(files.columns) and not (
        most and measured.fits_broadcast
    ):
        return fetch_content(
            files.drop("content", "size").join(measured.join_side, list(keys)),
            measured.file_tasks,
        )
    joined_df = files.join(measured.join_side, list(keys))
    was_shuffled = "location" in files.columns and not measured.fits_broadcast
    return (
        repartition_evenly(joined_df, "location", tasks=measured.file_tasks)
        if was_shuffled
        else joined_df
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a subset of a listing based on its file count and size, rounding up to a multiple of the cores."""
    measured = checkpoint_and_measure(files)
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return repartition_evenly(
        measured.rows,
        "location",
        tasks=num_cores * math.ceil(measured.file_tasks / num_cores),
    )


def with_content(
    files: DataFrame, length: int | None = None, only_if: Column | None = None
) -> DataFrame:
    """Add each file's `content`, reading it on the executors unless the column is already present.

    Set `length` if only that many leading bytes are needed, e.g. for an image header. Content is null where
    `only_if` is not true, and for missing or permission-denied files; other errors are left to Spark's task retries.
    """
    source_field = files.schema["content" if "content" in files.columns else "location"]
    if only_if is not None:
        files = files.withColumn(
            source_field.name, when(only_if, col(source_field.name))
        )
    if source_field.name == "content":
        return files

    def read_content(uri: str | None) -> dict:
        try:
            return {"content": storage.read_bytes(uri, length)} if uri else {}
        except (FileNotFoundError, PermissionError):
            return {}

    return map_files(
        files,
        ["location"],
        "content binary",
        read_content,
        source_field.metadata.get("threads", 1),
    )


def union_collections(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two collections on their common columns. If only one has `content`, it is loaded for the other too."""
    if ("content" in first.columns) != ("content" in second.columns):
        first, second = with_content(first), with_content(second)
    common_cols = [name for name in first.columns if name in second.columns]
    return first.select(*common_cols).union(second.select(*common_cols))


def bytes_column(files: DataFrame) -> Column:
    """Return the column used to access a file's bytes: binary `content` if present, otherwise `location`."""
    return (
        col("content").cast("binary") if "content" in files.columns else col("location")
    )


def _open_collection(
    spark: SparkSession, collection: Collection, kind: str, every_core: bool
) -> DataFrame:
    if isinstance(collection, DataFrame):
        return collection
    if is_packed(collection):
        return read_packed(spark, collection, kind, every_core)
    return list_folders(spark, collection)


def _split_collection_path(path: str) -> tuple[str, str | None, str]:
    """Split a path into its root (with trailing slash), dataset name (None for the placeholder) and subfolder."""
    root, placeholder, subfolder = path.partition(DATASET_PLACEHOLDER)
    if placeholder:
        return root, None, subfolder
    parent, _, folder = root.rpartition("/")
    dataset = parent.rpartition("/")[2]
    if not dataset:
        raise ValueError(
            f"{path} must lie in a folder that names its dataset, or hold {DATASET_PLACEHOLDER}"
        )
    return parent.removesuffix(dataset), dataset, f"/{folder}"


def _list_files_recursive(
    spark: SparkSession,
    root: str,
    dataset: str | None,
    subfolder: str,
    missing_ok: bool,
) -> DataFrame:
    """Recursively list the files under `subfolder` for one dataset, or for all in `root` if `dataset` is None."""
    seed_query = "SELECT string(:dataset) AS dataset, string(NULL) AS file_name"
    folders = prepare(spark).sql(seed_query, {"dataset": dataset})
    levels = []
    list_level = partial(_list_children, root, subfolder)
    if dataset is None:
        datasets = checkpoint_and_measure(
            folders.mapInArrow(list_level, _LISTING_SCHEMA)
        )
        folders = repartition_evenly(
            datasets.rows, "dataset", tasks=datasets.file_tasks
        )
    while True:
        levels.append(
            checkpoint_and_measure(folders.mapInArrow(list_level, _LISTING_SCHEMA))
        )
        subfolders_df = levels[-1].rows.filter("is_folder")
        if subfolders_df.isEmpty():
            break
        folders = repartition_evenly(
            subfolders_df, "dataset", "file_name", tasks=levels[-1].file_tasks
        )
    if not missing_ok and not levels[0].count:
        raise FileNotFoundError(
            f"There is no folder {root}{dataset or DATASET_PLACEHOLDER}{subfolder}"
        )

    listing_df = (
        reduce(DataFrame.union, (level.rows for level in levels))
        .filter("NOT is_folder")
        .drop("is_folder")
    )
    listing_df = repartition_evenly(
        listing_df,
        "dataset",
        "file_name",
        tasks=sum(level.file_tasks for level in levels),
    )
    return filter_existing_files(
        listing_df.withColumn(
            "file_path", concat("dataset", lit(f"{subfolder}/"), "file_name")
        ),
        root,
    )


def _list_children(root: str, subfolder: str, folders: Batches) -> Batches:
    """List each folder's direct children, after an all-null row marking that it exists. A null dataset lists `root`."""
    schema = pa.schema(
        {
            "dataset": "string",
            "file_name": "string",
            "is_folder": "bool",
            "size": "int64",
            "modified_micros": "int64",
        }
    )

    def iter_entries(dataset: str | None, name: str | None) -> Iterator[dict]:
        prefix = f"{name}/" if name else ""
        folder = root if dataset is None else f"{root}{dataset}{subfolder}/{prefix}"
        if not storage.is_folder(folder):
            return
        if dataset is None:
            yield from (
                {"dataset": entry.name}
                for entry in storage.list_children(folder)
                if entry.is_folder
            )
            return
        yield {}
        for entry in storage.list_children(folder):
            yield {
                **entry._asdict(),
                "dataset": dataset,
                "file_name": prefix + entry.name,
            }

    folder_rows = (folder for batch in folders for folder in batch.to_pylist())
    rows = (
        row
        for folder in folder_rows
        for row in iter_entries(folder["dataset"], folder["file_name"])
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, _LISTING_BATCH_ROWS)
    )
