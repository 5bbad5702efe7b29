"""Match source images to their labels and plan an incremental sync to the raw store.

`images` and `labels` are file listings with `dataset`, `file_name` and `size`. `raw_listing` lists the raw store
with `dataset`, `object_key` and `size`. These functions use metadata only and never read file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit

from boxframe.functions.text import stem
from boxframe.scale.ordering import top_n_rows

PAIR_KEY = ["dataset", "stem"]
OBJECT_KEY = ["dataset", "object_key"]
MEBIBYTE = 1024 * 1024


def list_source_files(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Union the image and label listings, tagging each file with its `kind`."""
    columns = ["dataset", "file_name", "file_path", "size", "modified_at"]
    return images.selectExpr("'image' AS kind", *columns).unionByName(
        labels.selectExpr("'label' AS kind", *columns)
    )


def pair_images_labels(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Join `{stem}.png` to `{stem}.txt` within each dataset. Stems must match exactly; empty files are included."""
    image_sizes = _with_stem(images, ".png").selectExpr(*PAIR_KEY, "size AS image_size")
    label_sizes = _with_stem(labels, ".txt").selectExpr(*PAIR_KEY, "size AS label_size")
    return image_sizes.join(label_sizes, PAIR_KEY)


def unlabeled_images(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the images excluded from a sync because they have no label file."""
    unmatched = _with_stem(images, ".png").join(
        _with_stem(labels, ".txt"), PAIR_KEY, "left_anti"
    )
    return unmatched.select("dataset", "file_name", "size")


def first_n_pairs(pairs: DataFrame, n: int = 100) -> DataFrame:
    """Return the first `n` pairs for a trial upload, ranked in `place` by image file name, then dataset."""
    return top_n_rows(pairs, [concat("stem", lit(".png")), "dataset"], n)


def build_sync_plan(
    pairs: DataFrame, raw_listing: DataFrame, force: bool = False
) -> DataFrame:
    """Return one row per paired file with its `action`: "skipped" if stored with the same size, else "copied".

    Only sizes are compared, so planning doesn't read stored objects. `force` marks every file as "copied".
    """
    files = paired_files(pairs)
    return (
        files.withColumn("action", lit("copied"))
        if force
        else with_action(files, raw_listing)
    )


def paired_files(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into an image row and a label row, with `kind` and the raw store `object_key`."""
    return pairs.selectExpr(
        "dataset",
        """stack(2,
            'images/' || stem || '.png', 'image', stem || '.png', image_size,
            'labels/' || stem || '.txt', 'label', stem || '.txt', label_size
        ) AS (object_key, kind, file_name, size)""",
    )


def with_action(files: DataFrame, raw_listing: DataFrame) -> DataFrame:
    """Add `action` to the output of `paired_files`: "skipped" if stored with the same size, else "copied"."""
    joined = files.join(
        raw_listing.selectExpr(*OBJECT_KEY, "size AS stored_size"), OBJECT_KEY, "left"
    )
    return joined.selectExpr(
        *files.columns, "if(size = stored_size, 'skipped', 'copied') AS action"
    )


def sync_totals(plan: DataFrame, *group_columns: str) -> DataFrame:
    """Count a plan's files by action and kind. `total_mb` covers all files, including skipped and failed ones."""
    counts = [
        expr(f"count_if(action = '{action}' AND kind = '{kind}') AS {action}_{kind}s")
        for kind in ("image", "label")
        for action in ("copied", "skipped")
    ]
    failed_count = expr("count_if(action = 'failed') AS failed_files")
    return plan.groupBy("dataset", *group_columns).agg(
        *counts, failed_count, (F.sum("size") / MEBIBYTE).alias("total_mb")
    )


def sync_report(plan: DataFrame) -> DataFrame:
    """Report copied and skipped totals per dataset, with and without `force`. Expects a plan built without `force`."""
    scenarios = plan.withColumn("force", explode(lit([False, True])))
    return sync_totals(
        scenarios.withColumn("action", expr("if(force, 'copied', action)")), "force"
    ).drop("failed_files")


def merge_raw_listing(pairs: DataFrame, raw_listing: DataFrame) -> DataFrame:
    """Upsert the files in `pairs` into the raw store listing and record each object's `change`. Nothing is deleted."""
    updates = build_sync_plan(pairs, raw_listing, force=True).selectExpr(
        *OBJECT_KEY, "size AS new_size"
    )
    return updates.join(
        raw_listing.selectExpr(*OBJECT_KEY, "size AS old_size"), OBJECT_KEY, "full"
    ).selectExpr(
        *OBJECT_KEY,
        "coalesce(new_size, old_size) AS size",
        "old_size",
        "CASE WHEN old_size IS NULL THEN 'inserted' WHEN new_size != old_size THEN 'updated' ELSE 'kept' END AS change",
    )


def _with_stem(files: DataFrame, suffix: str) -> DataFrame:
    name = col("file_name")
    return files.filter(name.endswith(suffix)).select(
        "dataset", "file_name", "size", stem(name, suffix).alias("stem")
    )
