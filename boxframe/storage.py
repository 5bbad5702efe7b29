"""Read, write and list individual files from within Spark tasks.

Spark's writers can't control file names and its readers skip empty files, so jobs that handle individual images and
labels use Arrow filesystems instead: local, HDFS, S3 and GCS. Pass URIs returned by `boxframe.paths.qualify_path`.
"""

from __future__ import annotations

import contextlib
import functools
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyarrow import NativeFile, fs

# Suffix for temporary files that are still being written. These are excluded from listings.
PARTIAL_SUFFIX = ".boxframe-partial"

_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = {"s3", "gcs", "abfs"}
_LOCAL_FS = fs.LocalFileSystem()


class Entry(NamedTuple):
    """A file or directory entry. Size and modification time are None if the listing doesn't provide them."""

    name: str
    is_folder: bool = False
    size: int | None = None
    modified_micros: int | None = None


def is_folder(uri: str) -> bool:
    """Return whether `uri` is a directory."""
    filesystem, path = _resolve(uri)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def get_io_thread_count(uri: str) -> int:
    """Return the number of I/O threads per task for `uri`. Remote stores use more threads to offset their latency."""
    return 1 if _URI_PATTERN.fullmatch(uri)["scheme"] in (None, "file") else 16


def stat_file(uri: str) -> Entry | None:
    """Return a file's size and modification time, or None if there is no file at `uri`."""
    filesystem, path = _resolve(uri)
    info = filesystem.get_file_info(path)
    return _to_entry(info) if info.is_file else None


def list_children(directory: str) -> Iterator[Entry]:
    """List the entries of a directory, non-recursively."""
    filesystem, path = _resolve(directory)
    if isinstance(filesystem, fs.LocalFileSystem):
        # Arrow would stat every file and hold the full listing in memory, whereas os.scandir yields names lazily.
        entries = (Entry(entry.name, entry.is_dir()) for entry in os.scandir(path))
    else:
        entries = map(_to_entry, filesystem.get_file_info(fs.FileSelector(path)))
    return (entry for entry in entries if not entry.name.endswith(PARTIAL_SUFFIX))


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def read_bytes(uri: str, length: int | None = None) -> bytes:
    """Read an entire file, or only its first `length` bytes."""
    filesystem, path = _resolve(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read(length)


def write_bytes(uri: str, content: bytes) -> None:
    """Write a file atomically so that task retries are safe."""
    write_all({uri: content})


def write_all(contents: Mapping[str, bytes]) -> None:
    """Write a group of related files to one filesystem. No file becomes visible until all have been written."""
    _write_and_commit(
        {
            uri: functools.partial(_write_file, content=content)
            for uri, content in contents.items()
        }
    )


def copy(source_uri: str, uri: str) -> None:
    """Copy a file to `uri`, using a server-side copy when both locations are in the same store."""
    filesystem, path = _resolve(source_uri)
    if filesystem.equals(_resolve(uri)[0]):
        _write_and_commit({uri: lambda _, target: filesystem.copy_file(path, target)})
    else:
        write_bytes(uri, read_bytes(source_uri))


def _write_and_commit(
    writers: Mapping[str, Callable[[fs.FileSystem, str], None]],
) -> None:
    """Write each file to a temporary path, then commit by moving all of them to their target paths."""
    filesystems, targets = zip(*map(_resolve, writers))
    filesystem = filesystems[0]
    is_hierarchical = filesystems[0].type_name not in _OBJECT_STORES
    temp_paths = []
    if len(writers) == 1 and not is_hierarchical:
        next(iter(writers.values()))(filesystem, targets[0])
        return
    try:
        for target, write in zip(targets, writers.values()):
            if (
                is_hierarchical
                and temp_paths
                and filesystem.get_file_info(target).type == fs.FileType.Directory
            ):
                raise IsADirectoryError(f"{target} is a folder")
            parent_dir = posixpath.dirname(target)
            temp_paths.append(f"{parent_dir}/.{uuid.uuid4().hex}{PARTIAL_SUFFIX}")
            try:
                write(filesystem, temp_paths[-1])
            except OSError:
                if not is_hierarchical:
                    raise
                # Create the directory lazily, since it can only be missing on the first write to it.
                filesystem.create_dir(parent_dir)
                write(filesystem, temp_paths[-1])
        for temp_path, target in zip(temp_paths, targets):
            filesystem.move(temp_path, target)
    except OSError:
        for temp_path in temp_paths:
            with contextlib.suppress(OSError):
                filesystem.delete_file(temp_path)
        raise


def _to_entry(info: fs.FileInfo) -> Entry:
    return Entry(
        info.base_name,
        not info.is_file,
        info.size,
        info.mtime_ns and info.mtime_ns // 1000,
    )


def _write_file(system: fs.FileSystem, path: str, content: bytes) -> None:
    with system.open_output_stream(path, compression=None) as stream:
        stream.write(content)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path. As in Hadoop, the path is not percent-decoded."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return _LOCAL_FS, os.path.abspath(path)
    filesystem, root = _get_filesystem(_ARROW_SCHEMES.get(scheme, scheme), host or "")
    return filesystem, root.rstrip("/") + path


@functools.cache
def _get_filesystem(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{host}/")
