"""Copy paired source files into the raw store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from boxframe import paths
from boxframe.jobs.errors import raise_if_any
from boxframe.operators import ingest
from boxframe.operators.ingest import OBJECT_KEY
from boxframe.scale.tasks import repartition_evenly
from boxframe.scale.volume import MeasuredFrame, checkpoint_and_measure
from boxframe.session import checkpoint
from boxframe.sinks.files import write_files
from boxframe.sinks.tables import write_table
from boxframe.sources import files
from boxframe.sources.files import Collection
from boxframe.sources.tables import empty_table, read_table


@dataclass(frozen=True)
class SyncResult:
    """Result of syncing `sources`: each paired file with its `action`, plus the unlabeled images."""

    destination: str
    sources: DataFrame
    files: DataFrame
    unlabeled: DataFrame
    file_tasks: int

    @property
    def totals(self) -> DataFrame:
        """Counts and sizes in megabytes of copied, skipped and failed files, per dataset."""
        return ingest.sync_totals(self.files)

    def stored(self, kind: str) -> DataFrame:
        """Return the destination's paired "image" or "label" files as a collection, avoiding a directory listing."""
        paired_df = self.files.filter(col("kind") == kind)
        listing_df = paired_df.select(
            "dataset",
            "file_name",
            "size",
            files.location(self.destination, _object_path()),
        )
        return repartition_evenly(listing_df, "location", tasks=self.file_tasks)


def sync_raw_files(
    spark: SparkSession,
    images: Collection,
    labels: Collection,
    destination: str,
    *,
    inventory: str | None = None,
    report: str | None = None,
    force: bool = False,
    sample_size: int | None = None,
) -> SyncResult:
    """Copy each image and label pair to `{destination}/{dataset}/images/` and `labels/`.

    Files that already exist with the same size are skipped, so rerunning an interrupted sync copies only what
    is missing. Every copy is attempted; if any fails, `PartialFailure` is raised at the end.

    Args:
        images: The source image collection; see `boxframe.sources.files` for supported path types.
        labels: The source label collection.
        destination: The root of the raw store.
        inventory: A `store_objects` table of additional raw objects to treat as stored, such as archived files.
        report: A directory where each run writes its `totals`, `unlabeled` and `failures` tables.
        force: Copy every file, even if it is already stored.
        sample_size: Copy only the first N pairs by file name, for a trial run.
    """
    images_df = files.image_files(spark, images, every_core=True)
    labels_df = files.label_files(spark, labels, every_core=True)
    image_sizes_df, label_sizes_df = (
        df.select("dataset", "file_name", "size", lit(kind).alias("kind"))
        for kind, df in (("image", images_df), ("label", labels_df))
    )
    sources_df = checkpoint(image_sizes_df.union(label_sizes_df))
    image_sizes_df = sources_df.filter("kind = 'image'")
    label_sizes_df = sources_df.filter("kind = 'label'")
    pairs_df = ingest.pair_images_labels(image_sizes_df, label_sizes_df)
    if sample_size is not None:
        pairs_df = ingest.first_n_pairs(pairs_df, sample_size)
    paired = checkpoint_and_measure(ingest.paired_files(pairs_df))
    copy_all = force or (inventory is None and not paths.exists(spark, destination))
    plan_df = paired.rows.withColumn("action", lit("copied"))
    if not copy_all:
        plan_df = checkpoint(
            ingest.with_action(
                paired.rows,
                _lookup_stored_objects(spark, paired, destination, inventory),
            )
        )

    new_images_df = _select_pending_files(images_df, plan_df, "image", copy_all)
    new_labels_df = _select_pending_files(labels_df, plan_df, "label", copy_all)
    written_df = write_files(
        new_images_df.unionByName(new_labels_df, allowMissingColumns=True),
        destination,
        digest=False,
    )
    failures_df = written_df.filter("write_error IS NOT NULL").select(
        *OBJECT_KEY, "write_error"
    )

    all_copied = failures_df.isEmpty()
    if not all_copied:
        action = expr("if(write_error IS NULL, action, 'failed')")
        plan_df = (
            plan_df.join(failures_df, OBJECT_KEY, "left")
            .withColumn("action", action)
            .drop("write_error")
        )
    unlabeled_df = ingest.unlabeled_images(image_sizes_df, label_sizes_df)
    result = SyncResult(
        paths.qualify_path(spark, destination),
        sources_df,
        plan_df,
        unlabeled_df,
        paired.file_tasks,
    )
    if report:
        run_dir = paths.new_run_folder(report)
        for name, report_df in (
            ("totals", result.totals),
            ("unlabeled", result.unlabeled),
            ("failures", failures_df),
        ):
            write_table(report_df, paths.join(run_dir, name))
    if not all_copied:
        raise_if_any(failures_df, "files could not be copied; run again to retry them")
    return result


def merge_raw_listing(
    spark: SparkSession,
    images: Collection,
    labels: Collection,
    inventory: str,
    output: str,
) -> DataFrame:
    """Write the post-sync listing of the raw zone. The table can be used as the next sync's `inventory`."""
    pairs_df = ingest.pair_images_labels(
        files.image_files(spark, images), files.label_files(spark, labels)
    )
    merged_df = ingest.merge_raw_listing(pairs_df, read_raw_inventory(spark, inventory))
    return write_table(merged_df.withColumn("zone", lit("raw")), output).drop("zone")


def read_raw_inventory(spark: SparkSession, inventory: str) -> DataFrame:
    """Read the raw-zone objects from a `store_objects` table."""
    return read_table(spark, inventory, "store_objects").filter("zone = 'raw'")


def _lookup_stored_objects(
    spark: SparkSession, paired: MeasuredFrame, destination: str, inventory: str | None
) -> DataFrame:
    """Look up which paired files already exist in the raw store.

    Lookups by name distribute evenly across tasks, unlike a directory listing. Files found in storage take
    precedence over the inventory, which may be stale.
    """
    existing_df = empty_table(spark, "dataset string, object_key string, size bigint")
    if paths.exists(spark, destination):
        paths_df = paired.rows.select(*OBJECT_KEY, _object_path().alias("file_path"))
        found_df = files.filter_existing_files(
            repartition_evenly(paths_df, "file_path", tasks=paired.file_tasks),
            destination,
        )
        existing_df = found_df.select(*existing_df.columns)
    if inventory is None:
        return existing_df
    inventory_df = read_raw_inventory(spark, inventory).select(*existing_df.columns)
    return inventory_df.join(existing_df, OBJECT_KEY, "left_anti").unionByName(
        existing_df
    )


def _select_pending_files(
    source_df: DataFrame, plan_df: DataFrame, kind: str, copy_all: bool
) -> DataFrame:
    pending_df = plan_df.filter(
        (col("action") == "copied") & (col("kind") == kind)
    ).select(*OBJECT_KEY, "file_name")
    matched_df = files.join_requested_files(
        source_df, pending_df, ["dataset", "file_name"], most=copy_all
    )
    return matched_df.select(
        *OBJECT_KEY, _object_path().alias("path"), files.bytes_column(source_df)
    )


def _object_path() -> Column:
    return concat_ws("/", *OBJECT_KEY)
