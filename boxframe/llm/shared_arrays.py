"""Large model arrays, stored as files shared by all tasks on a machine. A broadcast would give each its own copy."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow import fs

Arrays = Mapping[str, np.ndarray]


class SharedArrays:
    """Named, file-backed arrays. Only each file's URI and dtype are pickled."""

    def __init__(self, files: Mapping[str, tuple[str, np.dtype]]) -> None:
        self.files, self._opened = files, {}

    @classmethod
    def write(cls, prefix: str, chunks: Iterable[Arrays]) -> SharedArrays:
        """Append each chunk to the arrays it names. Every call writes new files, so task retries are safe."""
        prefix = f"{prefix}-{uuid.uuid4().hex}"
        files = {}
        sinks = {}
        with ExitStack() as stack:
            for chunk in chunks:
                for name, values in chunk.items():
                    if name not in files:
                        files[name] = f"{prefix}.{name}", values.dtype
                        filesystem, path = fs.FileSystem.from_uri(files[name][0])
                        sinks[name] = stack.enter_context(
                            filesystem.open_output_stream(path)
                        )
                    sinks[name].write(np.ascontiguousarray(values, files[name][1]))
        return cls(files)

    def __getitem__(self, name: str) -> np.ndarray:
        """Load and cache an array. Local files are memory-mapped; remote files are read into memory."""
        if name not in self._opened:
            uri, dtype = self.files[name]
            filesystem, path = fs.FileSystem.from_uri(uri)
            opener = (
                pa.memory_map
                if isinstance(filesystem, fs.LocalFileSystem)
                else filesystem.open_input_file
            )
            with opener(path) as source:
                self._opened[name] = np.frombuffer(source.read_buffer(), dtype)
        return self._opened[name]

    def __or__(self, other: SharedArrays) -> SharedArrays:
        return SharedArrays({**self.files, **other.files})

    def __reduce__(self) -> tuple:
        return SharedArrays, (self.files,)
