"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from boxframe import paths
from boxframe.session import prepare
from boxframe.sources.schemas import SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return paths.join(data_dir, f"{table_name}.parquet")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` as a stream."""
    return stream_table(spark, table_path(data_dir, table_name), table_name)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at `path` using the schema of the input table `table_name`."""
    return _read_parquet(prepare(spark).read.schema(SCHEMAS[table_name]), path)


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first. By default, each micro-batch reads all available files."""
    reader = prepare(spark).readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if paths.is_file(spark, path):
        # The file stream source only accepts directories and globs, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_curated(spark: SparkSession, curated: str | DataFrame) -> DataFrame:
    """Read curated annotations from a directory. A DataFrame, such as a streaming job's output, is returned as is."""
    return curated if isinstance(curated, DataFrame) else read_fragments(spark, curated)


def read_fragments(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read all .parquet files under a directory into one DataFrame, ignoring other files.

    Schemas are merged by column name, and missing columns are filled with nulls. Rows are not deduplicated.
    """
    reader = prepare(spark).read.options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True, mergeSchema=True
    )
    return _read_parquet(reader, directory)


def _read_parquet(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(
                f"There is no Parquet file at or under {path}"
            ) from error
        raise
