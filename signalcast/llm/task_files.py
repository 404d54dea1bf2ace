"""Binary file I/O from within Spark tasks, on any filesystem that all executors can access through Arrow."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from signalcast.storage import files


def create_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI. Raise if it is not empty; existing files are never deleted."""
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty; choose a new output folder")
    files.make_folder(spark, path)
    return files.to_uri(spark, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a filesystem and path. Arrow requires ASCII URIs and ``s3`` instead of Hadoop's ``s3a``/``s3n``."""
    escaped = re.sub(r"[^\x00-\x7f]+", lambda match: quote(match[0]), uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", escaped))


def partition_file_name(suffix: str) -> str:
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def publishing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. Task retries are idempotent, as they overwrite it with the same rows."""
    filesystem, output_dir = _resolve_filesystem(folder_uri)
    temp_path = f"{output_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{output_dir}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
