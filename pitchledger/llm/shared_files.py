"""PyArrow helpers for writing files to shared storage from tasks and memory-mapping them on executors."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles


@contextmanager
def write_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, then move it to ``uri`` on success. A task retry rewrites the same file."""
    file_system, path = _resolve(uri)
    file_system.create_dir(os.path.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink:
        yield sink
    file_system.move(temp_path, path)


def memory_map_file(uri: str) -> pa.Buffer:
    """Memory-map a file so that workers on the same host share one copy in memory.

    Remote files are first downloaded to the executor's local Spark files directory.
    """
    file_system, path = _resolve(uri)
    if not isinstance(file_system, fs.LocalFileSystem):
        local_path = os.path.join(
            SparkFiles.getRootDirectory(), xxhash.xxh3_128_hexdigest(path.encode())
        )
        if not os.path.exists(local_path):
            temp_path = os.path.abspath(f"{local_path}.{uuid.uuid4().hex}")
            fs.copy_files(path, temp_path, source_filesystem=file_system)
            os.rename(temp_path, local_path)
        path = local_path
    with pa.memory_map(path) as mapped_file:
        return mapped_file.read_buffer()


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
