"""Spark session setup, required configuration, and scratch space shared by all executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Mapping
from importlib import resources
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

from boxframe import paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Applied by `prepare` unless the session already sets a value.
RUNTIME_DEFAULTS = {
    # If a JSON object has duplicate keys, keep the last value instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These only take effect when a session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_prepare_lock = threading.Lock()
_prepared_sessions: WeakSet[SparkSession] = WeakSet()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the library. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("boxframe").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration to a session and ship the package to the executors."""
    with _prepare_lock:
        if spark not in _prepared_sessions:
            for name, value in RUNTIME_DEFAULTS.items():
                if spark.conf.get(name, None) is None:
                    spark.conf.set(name, value)
            _prepared_sessions.add(spark)
        if spark.sparkContext not in _contexts_with_package:
            spark.sparkContext.addPyFile(_zip_package())
            _contexts_with_package.add(spark.sparkContext)
    return spark


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it survives executor loss."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the URI of a new scratch folder that every executor can read and write."""
    return paths.join(_checkpoint_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def _checkpoint_folder(spark: SparkSession) -> str:
    """Set up and return this application's folder under the checkpoint root. The setting is optional in local mode."""
    context = spark.sparkContext
    checkpoint_root = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir() or ""
    if checkpoint_root and not current_dir.startswith(
        paths.join(paths.qualify_path(spark, checkpoint_root), "")
    ):
        context.setCheckpointDir(checkpoint_root)
    elif not current_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="boxframe-"))
    return context.getCheckpointDir()


def _zip_package() -> str:
    """Zip the package source into the application's SparkFiles root, from which Spark serves it to the executors."""
    path = Path(SparkFiles.getRootDirectory(), uuid.uuid4().hex, "boxframe-code.zip")
    path.parent.mkdir()
    pending = [(__package__, resources.files(__package__))]
    with zipfile.ZipFile(path, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(zipfile.ZipInfo(name), entry.read_bytes())
    return str(path)
