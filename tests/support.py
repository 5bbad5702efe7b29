"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import json
import math
import struct
import tarfile
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.plans import sql
from boxframe.sources.schemas import SCHEMAS
from boxframe.sources.tables import stream_table

START = datetime(2025, 3, 1, tzinfo=UTC)


def timestamp_at(seconds: float = 0, **offsets: float) -> datetime:
    return START + timedelta(seconds=seconds, **offsets)


def to_arrow(kind: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[kind]))
    )


def write_tables(
    folder: Path, rows_by_table: Mapping[str, list[dict]], parts: int = 1
) -> str:
    assert set(rows_by_table) <= set(SCHEMAS)
    for kind in SCHEMAS:
        table_dir = folder / f"{kind}.parquet"
        table_dir.mkdir()
        for part in range(parts):
            pq.write_table(
                to_arrow(kind, rows_by_table.get(kind, [])[part::parts]),
                table_dir / f"{part}.parquet",
            )
    return str(folder)


class FileStreamFeed:
    """A streaming file source that receives test rows one Parquet file at a time."""

    def __init__(self, spark, folder, kind, files_per_batch=None):
        self.folder, self.kind = folder / kind, kind
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), kind, files_per_batch)

    def deliver(self, rows):
        # Write to a hidden file and rename atomically so a running stream never reads a partial file.
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(to_arrow(self.kind, rows), self.folder / f".{file_name}")
        (self.folder / f".{file_name}").rename(self.folder / file_name)


def read_table_rows(data_dir: str, kind: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{kind}.parquet").to_pylist()


def sql_table(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for kind in SCHEMAS:
            table_path = Path(data_dir, f"{kind}.parquet")
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(kind)
        return pa.table(connection.sql(sql.build_statement(query_name)))


def sql_rows(data_dir: str, query_name: str) -> list[dict]:
    return sql_table(data_dir, query_name).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that columns and rows match in any order, tolerating floating-point error from summation order."""
    actual, expected = (
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    ), list(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    columns = list(expected[0])
    assert sorted(actual[0]) == sorted(columns)
    sorted_rows = (
        sorted((tuple(row[name] for name in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n   got {actual_row}\nwanted {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    actual = df.toArrow()
    expected = sql_table(data_dir, query_name)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_near_quantile(
    estimate: float, sorted_values: list[float], quantile: float, rank_error: float
) -> None:
    min_rank = math.floor((quantile - rank_error) * len(sorted_values))
    max_rank = math.ceil((quantile + rank_error) * len(sorted_values))
    assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def read_folder_contents(folder: Path | str) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def read_text_lines(table_dir: Path) -> list[str]:
    return [
        line
        for part_file in sorted(table_dir.rglob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def read_json_lines(table_dir: Path) -> list[dict]:
    return [json.loads(line) for line in read_text_lines(table_dir)]


def write_folder(folder: Path, contents: Mapping[str, bytes | str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_label_line(
    class_name: str = "Car", box: Iterable = (10, 10, 30, 20), occluded: object = 0
) -> str:
    return f"{class_name} 0.00 {occluded} -1.50 {' '.join(map(str, box))} 1.50 1.60 3.90 1.00 1.70 20.00 -1.55"


def make_label_file(name: str, content: str, dataset: str = "town") -> dict:
    return _make_file_row(f"{dataset}/label_2/{name}", dataset, name, content)


def make_image_file(name: str, content: bytes, dataset: str = "town") -> dict:
    return _make_file_row(f"{dataset}/image_2/{name}", dataset, name, content)


def make_stored_object(
    key: str, zone: str = "raw", dataset: str = "town", **fields: object
) -> dict:
    return {
        "dataset": dataset,
        "zone": zone,
        "object_key": key,
        "size": 1,
        "modified_at": timestamp_at(days=-1),
        **fields,
    }


def make_blank_png(width: int = 64, height: int = 32) -> bytes:
    return make_png(np.full((height, width, 1), 128, np.uint8), colour_type=0)


def make_png(
    samples: np.ndarray,
    colour_type: int = 2,
    filters: Iterable[int] = (0,),
    palette: bytes = b"",
) -> bytes:
    """Encode a PNG, cycling through `filters` per scanline and splitting the pixel data across two IDAT chunks."""
    height, width, _ = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth = np.choose(
        abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    predictors = [0 * left, left, up, (left + up) // 2, paeth]
    filter_types = np.resize(list(filters), height)
    scanlines = (
        bytes([filter_type])
        + (samples[y] - predictors[filter_type][y]).astype(np.uint8).tobytes()
        for y, filter_type in enumerate(filter_types)
    )
    data = zlib.compress(b"".join(scanlines))
    chunks = [b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)]
    chunks += [b"PLTE" + palette] * bool(palette) + [
        b"IDAT" + data[:7],
        b"IDAT" + data[7:],
        b"IEND",
    ]
    encoded_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


def make_tar_gz(members: Iterable[tuple[str, bytes | None]]) -> bytes:
    """Build a gzipped tar archive. Members whose content is None become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.type, entry.size = (
                (tarfile.DIRTYPE, 0)
                if content is None
                else (tarfile.REGTYPE, len(content))
            )
            archive.addfile(entry, io.BytesIO(content or b""))
    return buffer.getvalue()


def _make_file_row(path: str, dataset: str, name: str, content: bytes | str) -> dict:
    return {
        "file_path": path,
        "dataset": dataset,
        "file_name": name,
        "content": content,
        "modified_at": START,
    }


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so rounding differences don't affect row order."""
    exact_keys = [
        (
            (0, 0)
            if value is None or isinstance(value, float)
            else (1, _normalize_value(value))
        )
        for value in row
    ]
    return *exact_keys, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return repr(value) if isinstance(value, list | dict) else value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-13) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return _normalize_value(got) == _normalize_value(wanted)
