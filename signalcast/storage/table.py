"""A Parquet table with atomic, partition-level updates.

Spark cannot overwrite files it is reading, and its overwrite is not atomic. Each update therefore writes the
changed partitions to a new folder, then publishes a small commit file listing every partition's current
folders. A run that fails before committing leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalcast.functions.times import format_week_start
from signalcast.operators.rows import collect_bounded
from signalcast.session import use_utc
from signalcast.storage import files, sinks
from signalcast.storage.workspace import materialize, new_temp_path

MAX_PARTITIONS = 100_000
MAX_FOLDERS_PER_PARTITION = 32

# On-disk partition size that a single task can safely sort. Partitions may exceed it, as the table layout is fixed.
MAX_GATHERED_BYTES = 8 * 2**20


def _get_scan_bytes(df: DataFrame) -> int:
    """Return the input size in bytes of a plain file scan, which Spark derives from the file listing."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


class StoredTable:
    """A versioned table at ``path``. For writes, ``partition`` must map each row to a non-empty partition name.

    Updates affecting more than ``max_partitions`` are rejected, because partition names are collected to the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        max_partitions: int = MAX_PARTITIONS,
    ) -> None:
        use_utc(spark)
        self.spark = spark
        self.path = path
        self._max_partitions = max_partitions
        self._partition = (
            (F.lit("all") if partition is None else partition)
            .cast("string")
            .alias("part")
        )
        self._version = 0
        self._commit: dict[str, Any] = {"partitions": {}, "notes": {}}

    @classmethod
    def by_week(
        cls, spark: SparkSession, path: str, time_column: str = "hour_ts"
    ) -> StoredTable:
        """Return a table partitioned by calendar week, so that recent input leaves older weeks untouched."""
        return cls(spark, path, format_week_start(F.col(time_column)))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _current(self) -> dict[str, Any]:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing them all."""
        version, step = self._version, 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._version:
            self._version, self._commit = version, files.read_json(
                self.spark, self._commit_path(version)
            )
        return self._commit

    def exists(self) -> bool:
        return "schema" in self._current()

    def notes(self) -> Mapping[str, Any]:
        """Return the metadata committed with the data, such as which input has been applied."""
        return self._current()["notes"]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct table partition names for the rows in ``df``."""
        names = df.select(self._partition).distinct()
        return [
            row.part
            for row in collect_bounded(
                names, self._max_partitions, f"partitions in {self.path}"
            )
        ]

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the partition column ``part``."""
        return df.select("*", self._partition)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later updates do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        manifest = self._commit["partitions"]
        schema = StructType.fromJson(self._commit["schema"])
        selected_partitions = manifest if partitions is None else partitions
        folders = [
            f"{self.path}/data/{folder}"
            for name in selected_partitions
            for folder in manifest.get(name, [])
        ]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else self._no_rows(schema)
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )

    def write(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
        gathered: bool = False,
    ) -> None:
        """Drop the partitions in ``replacing``, append ``df`` and record ``notes`` in a single commit.

        Set ``gathered`` to skip the rebalance when ``df`` already has the ``part`` column and is clustered by it.
        """
        # Optimistic concurrency: df is based on the last commit read, so publishing fails if a newer one exists.
        base_commit = self._commit if self._version else self._current()
        folder = uuid.uuid4().hex
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        clustered_df = df if gathered else self.with_part(df).hint("rebalance", "part")
        clustered_df.write.partitionBy("part").parquet(f"{self.path}/data/{folder}")

        replaced = set(replacing)
        partitions = {
            name: folders
            for name, folders in base_commit["partitions"].items()
            if name not in replaced
        }
        for entry in files.list_names(self.spark, f"{self.path}/data/{folder}"):
            if entry.startswith("part="):
                name = unquote(entry.removeprefix("part="))
                partitions[name] = [*partitions.get(name, []), f"{folder}/{entry}"]
        commit = {
            "schema": df.drop("part").schema.jsonValue(),
            "partitions": partitions,
            "notes": {**base_commit["notes"], **(notes or {})},
        }
        files.publish_json(self.spark, self._commit_path(self._version + 1), commit)
        self._version, self._commit = self._version + 1, commit

    def overwrite(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        self.write(df, self._current()["partitions"], notes)

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Merge ``updates`` into the table, reading and rewriting only the affected partitions.

        ``combine`` receives the union of those partitions and the updates, and reduces it to one row per key.
        """
        if not self._current()["partitions"]:
            self.write(combine(updates), notes=notes)
            return
        updates = materialize(updates)
        partitions = self.partitions_of(updates)
        self.write(
            combine(self.read(partitions).unionByName(updates)), partitions, notes
        )

    def merge_keys(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
        combine_by_part: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Like ``merge``, but for small updates to large partitions: rows with unmatched ``keys`` are copied as is.

        If the affected partitions are small on average, ``combine_by_part`` is used to avoid the key joins. It must
        act like ``combine`` on rows with a ``part`` column, at most two per key, and return them clustered by ``part``.
        """
        if not self._current()["partitions"]:
            self.write(combine(updates), notes=notes)
            return
        # Save the updates so that Spark has size statistics and can broadcast their keys if small enough.
        updates = sinks.save(
            combine(updates), new_temp_path(self.spark, "merge"), "updates"
        )
        partitions = self.partitions_of(updates)
        keys_df = updates.select(*keys)
        if combine_by_part:
            union_df = self.read(partitions).unionByName(updates)
            if _get_scan_bytes(union_df) <= len(partitions) * MAX_GATHERED_BYTES:
                self.write(
                    combine_by_part(self.with_part(union_df)),
                    partitions,
                    notes,
                    gathered=True,
                )
                return
        matched_df, unmatched_df = (
            self.read(partitions).join(keys_df, list(keys), how)
            for how in ("left_semi", "left_anti")
        )
        self.write(
            combine(matched_df.unionByName(updates)).unionByName(unmatched_df),
            partitions,
            notes,
        )

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Idempotently insert or replace rows by ``keys``. ``updates`` must have one row per key."""
        unmatched_df = self._no_rows(updates.schema)
        partitions = []
        if self._current()["partitions"]:
            updates = materialize(updates)
            partitions = self.partitions_of(updates)
            unmatched_df = (
                self.read(partitions)
                .join(updates, list(keys), "left_anti")
                .select(*updates.columns)
            )
        self.write(unmatched_df.union(updates), partitions, notes)

    def compact(self, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Rewrite partitions that appends have fragmented across more than ``max_folders`` folders."""
        fragmented = [
            name
            for name, folders in self._current()["partitions"].items()
            if len(folders) > max_folders
        ]
        if fragmented:
            self.write(self.read(fragmented), fragmented)

    def attach(self, df: DataFrame) -> str:
        """Write a sidecar dataset too large for ``notes``. It takes effect once a commit records the returned name."""
        name = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/attached/{name}")
        return name

    def attached(self, note_key: str) -> DataFrame:
        """Read the sidecar dataset referenced by ``note_key`` in the current commit's notes."""
        return self.spark.read.parquet(f"{self.path}/attached/{self.notes()[note_key]}")

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current commit. Delete them only while no job is using the table."""
        used = {
            folder.partition("/")[0]
            for folders in self._current()["partitions"].values()
            for folder in folders
        }
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in files.list_names(self.spark, data_dir)
            if name not in used
        ]
