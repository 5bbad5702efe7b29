"""Shared test fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from boxframe import build_session
from boxframe.scale.volume import BROADCAST_SETTING
from boxframe.streaming.tables import AppendTable
from tests.odd_rows import edge_case_rows
from tests.support import FileStreamFeed, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        # Use all cores and retry a failed task once.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results are defined in UTC. A half-hour offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_rows(), parts=5)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample tables, then on the handwritten edge cases with large-table query plans."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that builds a data directory from lists of rows. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans on small inputs by disabling partition coalescing and size-based broadcasts."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        BROADCAST_SETTING: "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Stream tables in three micro-batches, restarting after each. The second fails once between write and commit."""
    original_append = AppendTable.append

    def append_then_crash(table, df, batch_id):
        original_append(table, df, batch_id)
        raise OSError("lost before the batch was committed")

    def run(start_query, **rows_by_table):
        feeds = [
            FileStreamFeed(spark, tmp_path, table_name) for table_name in rows_by_table
        ]
        for batch in range(3):
            for feed, rows in zip(feeds, rows_by_table.values()):
                feed.deliver(
                    rows[len(rows) * batch // 3 : len(rows) * (batch + 1) // 3]
                )
            if batch == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="lost before"
                ):
                    patch.setattr(AppendTable, "append", append_then_crash)
                    start_query(*[feed.stream for feed in feeds]).awaitTermination()
            start_query(*[feed.stream for feed in feeds]).awaitTermination()

    return run
