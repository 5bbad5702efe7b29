"""Batch table writers that add no duplicates when a job is rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxframe import paths
from boxframe.scale.joins import null_safe_anti_join
from boxframe.session import checkpoint

_TABLE_FILES = ("part-", "_SUCCESS", "_temporary")


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` to a new or empty folder and return the written table. Existing data is never overwritten."""
    spark = df.sparkSession
    if paths.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty; choose a new folder")
    df.write.mode("append").format(file_format).save(path)
    return spark.read.schema(df.schema).format(file_format).load(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return the written table.

    Fails if the folder has unrelated files or a table with different columns, so a mistyped path can't cause data loss.
    """
    if _contains_unrelated_data(df, path):
        raise FileExistsError(
            f"{path} holds something other than this table; choose another path"
        )
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new(
    df: DataFrame, path: str, keys: Sequence[str], partition_col: str | None = None
) -> None:
    """Append rows whose keys are not already in the Parquet table at `path`."""
    if paths.exists(df.sparkSession, path):
        df = null_safe_anti_join(
            df, df.sparkSession.read.schema(df.schema).parquet(path), keys
        )
    df.write.parquet(path, mode="append", partitionBy=partition_col)


def merge_partitions(
    df: DataFrame, path: str, keys: Sequence[str], partition_col: str
) -> None:
    """Upsert rows by key into a partitioned Parquet table, rewriting only the affected partitions."""
    if paths.exists(df.sparkSession, path):
        existing_df = df.sparkSession.read.schema(df.schema).parquet(path)
        affected_df = existing_df.join(
            df.select(partition_col).distinct(), partition_col, "left_semi"
        )
        df = checkpoint(df.unionByName(null_safe_anti_join(affected_df, df, keys)))
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").partitionBy(partition_col).parquet(path)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Register `path` as the external table `name`, replacing an existing catalog entry without deleting its data."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is a managed table or a view; choose another name"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
    return spark.catalog.createTable(
        name, paths.qualify_path(spark, path), file_format, schema, **options
    )


def _contains_unrelated_data(df: DataFrame, path: str) -> bool:
    spark = df.sparkSession
    names = paths.list_names(spark, path)
    if paths.is_file(spark, path) or not all(
        name.lstrip(".").startswith(_TABLE_FILES) for name in names
    ):
        return True
    return (
        any(name.startswith("part-") for name in names)
        and spark.read.parquet(path).columns != df.columns
    )
