"""Shared storage for checkpoints and intermediate results that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Without it, a local session gets one until Python exits."""
    context = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if not folder:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            folder = tempfile.mkdtemp(prefix="signalcast-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, preserving partitioning and truncating lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_free(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up shuffle files immediately instead of waiting for garbage collection."""
    checkpointed_df = materialize(rows)
    rows.rdd.cleanShuffleDependencies()
    return checkpointed_df


def collect_and_free(rows: DataFrame) -> list[Row]:
    """Collect a small result and clean up its upstream shuffle files."""
    rdd = rows.rdd
    collected = rdd.collect()
    rdd.cleanShuffleDependencies()
    return collected


class LoopCheckpoint:
    """Context manager that checkpoints loop state, keeping only the latest checkpoint and deleting it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._written = spark, None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove_written()

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and delete the previous checkpoint, whose DataFrame can no longer be read."""
        checkpointed_df = materialize_and_free(rows)
        self._remove_written()
        self._written = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed_df

    def _remove_written(self) -> None:
        if self._written:
            folder, self._written = (
                self._spark._jvm.org.apache.hadoop.fs.Path(self._written),
                None,
            )
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                folder, True
            )
