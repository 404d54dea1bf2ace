"""Read landed text files from a table or a directory, as whole files or as numbered lines.

Spark's CSV source applies one header to all files and does not expose line numbers. Columns vary between
landed files, and later lines override earlier ones, so the files are split into lines here instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from signalcast.functions.text import path_part, percent_decode
from signalcast.session import use_utc
from signalcast.sources.tables import UNLIMITED_FILE_AGE, BYTES_PER_BATCH
from signalcast.storage import files, sinks
from signalcast.storage.workspace import materialize, new_temp_path

FILE_COLUMNS = ["file_id", "file_path", "landed_at"]
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Files above this size are read in blocks by multiple tasks rather than whole by a single task.
WHOLE_FILE_BYTES = 16 * 2**20

HeaderReader = Callable[[Column], Column]


@dataclass(frozen=True)
class FileFilter:
    """Criteria for selecting a reader's input files.

    ``name_pattern`` supports the wildcards ``*`` and ``?``. In a landing zone, files must also be under ``feed``
    and have ``path_depth`` path segments, if set. ``name_check`` is an additional predicate on the file name.
    """

    feed: str
    name_pattern: str = "*"
    path_depth: int | None = None
    name_check: Callable[[Column], Column] | None = None

    def name_matches(self) -> Column:
        file_name = path_part(F.col("file_path"))
        pattern = re.escape(self.name_pattern).replace(r"\*", ".*").replace(r"\?", ".")
        matches = (
            F.lit(True)
            if self.name_pattern == "*"
            else file_name.rlike(rf"(?s)^{pattern}\z")
        )
        return matches & self.name_check(file_name) if self.name_check else matches

    def landed_here(self) -> Column:
        matches = (F.col("feed") == self.feed) & self.name_matches()
        return (
            matches & (F.size(F.split("file_path", "/")) == self.path_depth)
            if self.path_depth
            else matches
        )


def _strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\uFEFF", "")


def _split_lines(
    file_texts: DataFrame, heading_lines: int, read_header: HeaderReader
) -> DataFrame:
    """Split file contents into numbered lines. The header is parsed once per file, before the explode."""
    header_text = F.regexp_extract(
        "file_text", rf"\A(?:(?:\r?\n)*+[^\n]++\n?){{0,{heading_lines}}}", 0
    )
    header_rows = F.split(F.regexp_replace(header_text, r"\r?\n\z", ""), r"\r?\n")
    with_header = file_texts.withColumn("head", header_rows).withColumns(
        {
            "header": read_header(F.element_at("head", -1)),
            "header_no": F.size("head") if heading_lines else F.lit(0),
        }
    )
    lines = with_header.select(
        "*", F.posexplode(F.split("file_text", r"\r?\n")).alias("index", "line")
    )
    line_no = F.col("index") + 1
    return lines.select(
        *FILE_COLUMNS, line_no.alias("line_no"), "line", "header", "header_no"
    )


class LandedFiles:
    """File source backed by a ``landed_files`` table with one row per file."""

    def __init__(self, table: DataFrame) -> None:
        self._table = table

    def listing(self) -> DataFrame:
        """Return one row of metadata per file, across all feeds."""
        return self._table.select(*FILE_COLUMNS, "feed")

    def texts(self, file_filter: FileFilter) -> DataFrame:
        """Return one row per matching file, with its full contents in ``file_text``."""
        return self._table.where(file_filter.landed_here()).select(
            *FILE_COLUMNS, "file_text"
        )

    def lines(
        self,
        file_filter: FileFilter,
        heading_lines: int = 1,
        read_header: HeaderReader = F.lit,
    ) -> DataFrame:
        """Return one row per ``line``, including empty lines, with a 1-based ``line_no``.

        The header is the last of the first ``heading_lines`` non-empty lines. Every row includes the header's
        line number as ``header_no`` and the result of applying ``read_header`` to its text as ``header``.
        """
        return _split_lines(self.texts(file_filter), heading_lines, read_header)


class Folder:
    """File source for a single file or a recursively scanned directory, with the ``LandedFiles`` interface.

    The files belong to one feed, unless the directory is a ``landing_zone`` with paths ``<feed>/<delivery>/...``.
    Spark skips empty files and files whose names start with an underscore or a dot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        landing_zone: bool = False,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> None:
        use_utc(spark)
        self._spark, self._path = spark, path
        self._landing_zone = landing_zone
        self._whole_file_bytes = whole_file_bytes

    def _described(self, scan: DataFrame) -> DataFrame:
        path = F.regexp_replace(
            percent_decode(F.col("_metadata.file_path")), r"^[^/]*:(//[^/]*)?", ""
        )
        if self._landing_zone:
            path = F.substr(
                path,
                F.lit(
                    len(files.absolute_path(self._spark, self._path).rstrip("/")) + 2
                ),
            )
        return scan.select(
            "*",
            F.xxhash64("_metadata.file_path").alias("file_id"),
            path.alias("file_path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.substring_index(path, "/", 1).alias("feed"),
            (F.col("_metadata.file_size") > self._whole_file_bytes).alias("is_large"),
            F.col("_metadata.file_block_start").alias("block"),
        )

    def _reader(self) -> DataFrameReader | DataStreamReader:
        return self._spark.read

    def _scan(self, file_filter: FileFilter, **options: str | bool) -> DataFrame:
        scan = self._described(
            self._reader().text(self._path, recursiveFileLookup=True, **options)
        )
        return scan.where(
            file_filter.landed_here()
            if self._landing_zone
            else file_filter.name_matches()
        )

    def _whole(self, file_filter: FileFilter) -> DataFrame:
        return self._scan(file_filter, wholetext=True).withColumn(
            "file_text", _strip_bom(F.col("value"))
        )

    def listing(self) -> DataFrame:
        scan = self._spark.read.load(
            self._path, format="binaryFile", recursiveFileLookup=True
        )
        return self._described(scan).select(*FILE_COLUMNS, "feed")

    def texts(self, file_filter: FileFilter) -> DataFrame:
        return self._whole(file_filter).select(*FILE_COLUMNS, "file_text")

    def lines(
        self,
        file_filter: FileFilter,
        heading_lines: int = 1,
        read_header: HeaderReader = F.lit,
    ) -> DataFrame:
        small_file_lines = _split_lines(
            self._whole(file_filter).where(~F.col("is_large")),
            heading_lines,
            read_header,
        )
        large_file_lines = self._scan(file_filter, lineSep="\n").where("is_large")
        if large_file_lines.isEmpty():
            return small_file_lines
        return small_file_lines.unionByName(
            _number_block_lines(
                large_file_lines, self.listing(), heading_lines, read_header
            )
        )


class StreamingFolder(Folder):
    """Streaming directory source. Each file is read once, in full, so it must be complete when it appears."""

    def _reader(self) -> DataStreamReader:
        return self._spark.readStream.option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        ).option("maxFileAge", UNLIMITED_FILE_AGE)

    def lines(
        self,
        file_filter: FileFilter,
        heading_lines: int = 1,
        read_header: HeaderReader = F.lit,
    ) -> DataFrame:
        return _split_lines(self.texts(file_filter), heading_lines, read_header)

    def as_table(self) -> DataFrame:
        """Stream all files as ``landed_files`` rows, reading them as binary so bad content cannot fail the read."""
        scan = self._reader().load(
            self._path, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        text = _strip_bom(F.make_valid_utf8(F.col("content").cast("string")))
        return self._described(scan).select(
            *FILE_COLUMNS, "feed", text.alias("file_text")
        )


def _number_block_lines(
    blocks: DataFrame, listing: DataFrame, heading_lines: int, read_header: HeaderReader
) -> DataFrame:
    """Number the lines of files that were read in blocks. Only a summary of each block is shuffled."""
    raw_line = F.col("value")
    block_keys = ["file_id", "block"]
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    # IDs are consecutive within a block. Materialize them so that all downstream steps see the same values.
    lines = materialize(
        blocks.select(
            *block_keys, line.alias("line"), F.monotonically_increasing_id().alias("id")
        )
    )

    preceding_blocks = (
        Window.partitionBy("file_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_line_count = F.coalesce(F.sum("n").over(preceding_blocks), F.lit(0))
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("n"), F.min("id").alias("first_id"))
        .select(
            *block_keys, (preceding_line_count + 1 - F.col("first_id")).alias("shift")
        )
    )
    line_no = (F.col("id") + F.col("shift")).cast("int")

    row_no = F.row_number().over(Window.partitionBy("file_id").orderBy("block", "id"))
    header_rows = (
        lines.where(F.col("line") != "")
        .withColumn("place", row_no)
        .where(F.col("place") <= heading_lines)
    )
    headers = (
        header_rows.join(offsets, block_keys)
        .groupBy("file_id")
        .agg(
            F.max_by("line", "place").alias("header"), F.max(line_no).alias("header_no")
        )
    )
    summaries = (
        offsets.join(listing, "file_id")
        .join(headers, "file_id", "left")
        .fillna({"header": "", "header_no": 0})
    )
    # Writing the summaries gives Spark size statistics, so it can broadcast them and avoid shuffling the lines.
    saved_summaries = sinks.save(
        summaries.withColumn("header", read_header(F.col("header"))),
        new_temp_path(blocks.sparkSession, "lines"),
        "blocks",
    )
    return lines.join(saved_summaries, block_keys).select(
        *FILE_COLUMNS, line_no.alias("line_no"), "line", "header", "header_no"
    )


Delivery = LandedFiles | Folder
