"""Hadoop FileSystem helpers that let jobs resolve and inspect paths the same way as Spark's readers and writers."""

from __future__ import annotations

from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path components to a folder path."""
    return "/".join([folder.rstrip("/"), *names])


def new_run_folder(folder: str) -> str:
    """Return a timestamped subfolder path for a run's output, so that runs sort chronologically."""
    return join(folder, f"run-{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that every task resolves it to the same location."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
