"""Writers for job results. Each replaces a named result in the job's output folder and archives the previous one."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.text import csv_cell
from signalcast.storage import files

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
HOUR_HEADER = "hour"

# These options make the CSV writer emit preformatted lines unchanged.
RAW_LINE_OPTIONS = {
    "sep": "\x1f",
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def prepare_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return ``<output_dir>/<name>`` after archiving any previous result under ``<output_dir>/_replaced``."""
    path = f"{output_dir}/{name}"
    for entry in files.list_names(spark, path):
        if not (entry.startswith(("part-", "_", ".")) or "=" in entry):
            raise FileExistsError(
                f"{path} holds {entry}, which no job wrote; choose another output folder"
            )
    if files.exists(spark, path):
        archive_path = (
            f"{output_dir}/_replaced/{datetime.now(UTC):%Y-%m-%d_%H_%M_%S_%f}/{name}"
        )
        files.make_folder(spark, archive_path.rpartition("/")[0])
        files.rename(spark, path, archive_path)
    return path


def save(
    df: DataFrame, output_dir: str, name: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to ``<output_dir>/<name>`` and read it back, truncating the lineage."""
    path = prepare_output_path(df.sparkSession, output_dir, name)
    df.write.parquet(path, partitionBy=list(partition_cols) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def range_partition(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys``, using the source partition ID as a tiebreaker to split skewed keys.

    Spark evaluates ``df`` an extra time to sample the range boundaries, so apply expensive transformations afterwards.
    """
    tagged_df = df.withColumn("source_partition", F.spark_partition_id())
    return tagged_df.repartitionByRange(*keys, "source_partition").drop(
        "source_partition"
    )


def build_sorted_writer(
    df: DataFrame, partition_col: str, *sort_cols: str
) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_col`` for the output of ``range_partition``.

    Within each partition folder, reading the files in name order yields rows sorted by ``sort_cols``.
    """
    return df.sortWithinPartitions(partition_col, *sort_cols).write.partitionBy(
        partition_col
    )


def _repartition_by_folder(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition so that each partition folder is written by one task as a single file.

    Spark optimizes away a repartition if an upstream join is planned to shuffle on the same columns. It may then
    switch to a broadcast join, leaving the rows unclustered. Repartitioning by the columns' hash forces the shuffle.
    """
    return df.repartition(F.xxhash64(*partition_cols))


def write_hourly_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    keys: Sequence[str],
    gathered: bool = False,
) -> None:
    """Write one CSV file per key, with a header and the hour column first. One row per hour bounds the file size.

    Set ``gathered`` to skip the shuffle when each key's rows are already in a single Spark partition.
    """
    value_cols = [column for column in df.columns if column not in (*keys, "hour_ts")]
    output_df = df.select(*keys, F.col("hour_ts").alias(HOUR_HEADER), *value_cols)
    partitioned_df = output_df if gathered else _repartition_by_folder(output_df, keys)
    writer = partitioned_df.sortWithinPartitions(*keys, HOUR_HEADER).write.partitionBy(
        *keys
    )
    path = prepare_output_path(df.sparkSession, output_dir, name)
    writer.csv(path, header=True, timestampFormat=CSV_TIME_FORMAT)


def write_wide_csv(
    df: DataFrame,
    headers: DataFrame,
    output_dir: str,
    name: str,
    keys: Sequence[str],
    monthly: bool = True,
) -> None:
    """Write one CSV file per key (and month, by default) with a key-specific header. Nulls become empty cells.

    ``df`` contains ``keys``, ``hour_ts`` and ``values``; ``headers`` contains the first key column and
    ``names``. A single job writes all keys without collecting keys or column names to the driver.
    """
    month = F.date_format("hour_ts", "yyyy-MM").alias("month")
    cells = F.array_prepend(
        F.col("values").cast("array<string>"), F.date_format("hour_ts", CSV_TIME_FORMAT)
    )
    data_df = df.select(
        *keys, month, "hour_ts", F.array_join(cells, ",", "").alias("line")
    )

    header_line = F.array_join(
        F.array_prepend(F.transform("names", csv_cell), HOUR_HEADER), ","
    )
    partition_cols = [*keys, "month"] if monthly else list(keys)
    header_lines = (
        data_df.select(*partition_cols)
        .distinct()
        .join(headers, keys[0])
        .select(*partition_cols, header_line.alias("line"))
    )
    lines = data_df.unionByName(header_lines, allowMissingColumns=True)

    sorted_lines = _repartition_by_folder(lines, partition_cols).sortWithinPartitions(
        *partition_cols, "hour_ts"
    )
    writer = sorted_lines.select(*partition_cols, "line").write.partitionBy(
        *partition_cols
    )
    writer.options(**RAW_LINE_OPTIONS).csv(
        prepare_output_path(df.sparkSession, output_dir, name)
    )


def rename_owner_files(
    spark: SparkSession, path: str, make_name: Callable[[str], str]
) -> None:
    """Rename the single part file in each ``<column>=<value>`` folder of a new result to ``make_name(value)``."""
    new_paths = {}
    for folder in (entry for entry in files.list_names(spark, path) if "=" in entry):
        # Percent-encode a leading underscore or dot, since Spark treats such files as hidden.
        new_name = re.sub(
            "^[_.]",
            lambda match: f"%{ord(match[0]):X}",
            make_name(folder.partition("=")[2]),
        )
        (part_file,) = (
            entry
            for entry in files.list_names(spark, f"{path}/{folder}")
            if entry.startswith("part-")
        )
        new_paths[f"{path}/{folder}/{part_file}"] = f"{path}/{folder}/{new_name}"
    files.rename_all(spark, new_paths)
