"""Sort-based exact deduplication that compares full texts instead of relying on hash equality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalcast.llm.frames import (
    apply_dedup_flags,
    join_lookup,
    materialize,
    unique_column_name,
)
from signalcast.llm.ranges import Ranges
from signalcast.llm.text import collapse_whitespace

SPLITTER_BYTES = 32
RUN_KEYS = ["range", "run_id", "text_sha256"]


def _partition_by_range(docs: DataFrame) -> DataFrame:
    """Range-partition the normalized text bytes. ``at_edge`` flags texts whose duplicates may span ranges.

    Range boundaries store only a text prefix, which bounds the sample size. To avoid skew, texts with a common
    prefix are split by content hash, and large duplicate groups are split by id.
    """
    normalized = docs.select(
        "doc_id", collapse_whitespace("text").cast("binary").alias("content")
    )
    keyed = normalized.withColumns(
        {
            "head": F.substring("content", 1, SPLITTER_BYTES),
            "rest": F.xxhash64("content"),
        }
    )
    partitioner = Ranges.sample(keyed, ["head", "rest", "doc_id"])
    lower_hash, upper_hash = (
        F.get(partitioner.splitters, F.col("range") + offset)["rest"]
        for offset in (-1, 0)
    )
    partitioned = partitioner.deal(keyed, "range")
    return partitioned.select(
        "range",
        "content",
        "doc_id",
        F.col("rest").isin(lower_hash, upper_hash).alias("at_edge"),
    )


def _assign_run_ids(partitioned: DataFrame) -> DataFrame:
    """Sort each range, spilling as needed, and start a new run wherever the text differs from the previous row."""
    window = Window.partitionBy("range").orderBy("content", F.asc_nulls_last("doc_id"))
    flagged = partitioned.withColumn(
        "starts", ~F.col("content").eqNullSafe(F.lag("content").over(window))
    )
    run_start = F.when(
        F.col("starts"),
        F.struct(F.col("doc_id"), F.sha2("content", 256).alias("digest")),
    )
    filled = flagged.select(
        "range",
        "doc_id",
        F.last(run_start, ignorenulls=True)
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("start"),
        F.when(F.col("starts") & F.col("at_edge"), F.col("content")).alias(
            "edge_content"
        ),
    )
    runs = filled.withColumns(
        {"run_id": F.col("start.doc_id"), "text_sha256": F.col("start.digest")}
    ).drop("start")
    return runs.withColumn("run_size", F.count("*").over(Window.partitionBy(*RUN_KEYS)))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are compared in full after collapsing each run of whitespace to one space. The smallest id in each group
    is kept. Null and empty texts form one group. Repeated rows each count toward ``group_size`` and get the same
    ``kept`` flag. Null ids sort last, so ``keep_id`` is null only if every id in the group is null. Other columns
    are ignored, and empty input produces empty output.
    """
    runs = materialize(_assign_run_ids(_partition_by_range(docs)), "sorted-runs")
    # A text has at most one run per range, which bounds the size of each window partition.
    window = Window.partitionBy("edge_content")
    boundary_runs = runs.filter(F.col("edge_content").isNotNull()).select(
        *RUN_KEYS,
        F.min("run_id").over(window).alias("first_id"),
        F.sum("run_size").over(window).alias("total"),
    )
    merged_runs = join_lookup(
        runs,
        materialize(boundary_runs, "edge-runs"),
        RUN_KEYS,
        spread_by="doc_id",
        how="left",
    )
    keep_id = F.coalesce("first_id", "run_id")
    return merged_runs.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("total", "run_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _select_retained_rows(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row for each (id, text) pair flagged as ``kept``."""
    hash_col = unique_column_name(rows, "digest")
    retained = (
        verdicts.filter("kept")
        .select("doc_id", F.col("text_sha256").alias(hash_col))
        .distinct()
    )
    deduped = rows.withColumn(
        hash_col, F.sha2(collapse_whitespace("text"), 256)
    ).dropDuplicates(["doc_id", hash_col])
    return join_lookup(
        deduped,
        materialize(retained, "kept-contents"),
        ["doc_id", hash_col],
        spread_by=hash_col,
    ).drop(hash_col)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, with all columns, even with duplicate or null ids."""
    return apply_dedup_flags(docs, find_exact_duplicates(docs), _select_retained_rows)
