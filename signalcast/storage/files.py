"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

CONCURRENT_RENAMES = 32


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without a scheme or host."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().getPath()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, percent-encoded URI that resolves the same way on every machine."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def list_names(
    spark: SparkSession, folder: str, skip_empty_files: bool = False
) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    entries = filesystem.listStatus(hadoop_path)
    return sorted(
        entry.getPath().getName()
        for entry in entries
        if not skip_empty_files or entry.getLen()
    )


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of an arbitrary file at or under ``path`` that Spark would read, or ``None`` if there is none."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        raise FileNotFoundError(f"no such input: {path}")
    file_iterator = filesystem.listFiles(hadoop_path, True)
    root = absolute_path(spark, path)
    while file_iterator.hasNext():
        file_path = file_iterator.next().getPath().toUri().getPath()
        if not re.search("/[_.]", file_path.removeprefix(root)):
            return file_path.rpartition("/")[2]
    return None


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising if the target already exists."""
    filesystem, source = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, new_path)
    if filesystem.exists(target):
        raise FileExistsError(
            f"{new_path} already exists; is another run writing there?"
        )
    if not filesystem.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def rename_all(spark: SparkSession, new_paths: Mapping[str, str]) -> None:
    """Rename files concurrently, since renames on remote storage are I/O-bound."""
    with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
        list(pool.map(partial(rename, spark), new_paths, new_paths.values()))


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, indent=1, default=str).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
