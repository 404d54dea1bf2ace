"""Jobs that load, compact and validate delivered files. Corrupt files and malformed lines never fail a job."""

from __future__ import annotations

import math
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.operators import quality
from signalcast.session import run_concurrently
from signalcast.sources import feeds
from signalcast.sources.deliveries import Folder
from signalcast.sources.inputs import (
    InputConfig,
    find_article_store,
    read_delivery,
    require_readable,
)
from signalcast.sources.tables import read_table
from signalcast.storage import files, sinks
from signalcast.storage.workspace import materialize

MERGED_FOLDER = "merged"

# Target size of a merged file. Kept small because a JSON array is not splittable and is read by a single task.
MERGED_FILE_BYTES = 16 * 2**20


def load_feed(
    spark: SparkSession,
    delivered: str,
    feed: str,
    output: str,
    name_pattern: str | None = None,
) -> DataFrame:
    """Parse a feed's files once and return the valid rows.

    ``feed`` is a key of ``feeds.READERS``. Records are written with their source paths to ``<output>/loaded_<feed>``,
    partitioned into ``status=good``, ``status=rejected`` (invalid lines) and ``status=broken`` (unreadable files).
    ``name_pattern`` filters by file name and is only supported for the ``articles`` feed.
    """
    if feed not in feeds.READERS or (name_pattern and feed != "articles"):
        raise ValueError(
            f"the feeds are {', '.join(feeds.READERS)}, and only articles takes a name pattern"
        )
    delivery = read_delivery(spark, delivered)
    records = (
        feeds.article_records(delivery, name_pattern)
        if name_pattern
        else feeds.READERS[feed].parse(delivery)
    )
    stored = sinks.save(
        records.where(F.col("status") != feeds.SKIPPED),
        output,
        f"loaded_{feed}",
        ["status"],
    )
    return feeds.filter_valid_rows(stored)


def _write_json_arrays(records: DataFrame, folder: str, file_bytes: int) -> None:
    """Write the ``json`` column as ``merged_<n>.json`` arrays, distributing rows evenly regardless of source batch."""
    spark = records.sparkSession
    total_bytes = records.agg(F.sum(F.octet_length("json"))).first()[0] or 0
    n_files = max(1, math.ceil(total_bytes / file_bytes))
    bucketed = records.select(
        F.pmod(F.xxhash64("file_id", "line_no"), F.lit(n_files)).alias("file_no"),
        "json",
    )
    json_array = F.concat(
        F.lit("["), F.array_join(F.collect_list("json"), ",\n"), F.lit("]")
    ).alias("text")
    file_contents = (
        bucketed.repartition(n_files, "file_no")
        .groupBy("file_no")
        .agg(json_array)
        .select("text")
    )
    file_contents.write.option("maxRecordsPerFile", 1).text(folder)
    part_files = [
        name
        for name in files.list_names(spark, folder, skip_empty_files=True)
        if name.startswith("part-")
    ]
    files.rename_all(
        spark,
        {
            f"{folder}/{name}": f"{folder}/merged_{n}.json"
            for n, name in enumerate(part_files)
        },
    )


def _read_collected_articles(
    spark: SparkSession, delivered: str, fractional_seconds: bool
) -> DataFrame:
    """Read collected articles and add a stable ``batch_id``, so later runs can skip batches already merged.

    Batch files use their file ID. Collection output uses a hash of category and batch start, because reruns write
    new file names. The streaming store has no batches but holds each article once, so it uses a per-article hash.
    """
    if store := find_article_store(spark, delivered):
        batch_id = F.xxhash64("category", "article_id", "crawled_at")
        missing = {
            "line_no": "int",
            "faulty_text": "string",
            "batch_start": "timestamp",
        }
        metadata = {
            "batch_id": batch_id,
            "file_id": batch_id,
            "file_path": F.lit(delivered),
            "status": F.lit(feeds.GOOD),
        }
        return store.read().withColumns(
            metadata
            | {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
        )
    delivery = read_delivery(spark, delivered)
    batch_records = feeds.batch_records(delivery, fractional_seconds).withColumn(
        "batch_id", F.col("file_id")
    )
    if not isinstance(delivery, Folder):
        return batch_records
    collected = feeds.collected_records(delivery).withColumn(
        "batch_id", F.xxhash64("category", "batch_start")
    )
    return require_readable(batch_records.unionByName(collected), delivered)


def merge_batches(
    spark: SparkSession,
    delivered: str,
    output: str,
    file_bytes: int = MERGED_FILE_BYTES,
    fractional_seconds: bool = False,
) -> DataFrame:
    """Append collected articles to ``<output>/merged`` and return all articles merged so far.

    ``delivered`` points to batch files, the output of a collection job, or the streaming article store. Set
    ``fractional_seconds`` to allow fractional seconds in batch file names. Previously merged batches are skipped, and
    unreadable ones are listed in ``<output>/unreadable_batches``. Each run commits atomically by renaming its hidden
    staging directory.
    """
    merged_dir = f"{output}/{MERGED_FOLDER}"
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    fields = feeds.COLLECTED_FIELDS
    records = _read_collected_articles(spark, delivered, fractional_seconds)
    if ledgers := [
        f"{output}/ledger/{name}"
        for name in files.list_names(spark, merged_dir)
        if name.startswith("run-")
    ]:
        records = records.join(spark.read.parquet(*ledgers), "batch_id", "left_anti")

    json_column = F.to_json(
        F.struct(*fields), {"timestampFormat": sinks.JSON_TIME_FORMAT}
    ).alias("json")
    metadata_columns = [
        "batch_id",
        "file_id",
        "file_path",
        "line_no",
        "status",
        "faulty_text",
    ]
    records = materialize(records.select(*metadata_columns, json_column))
    valid_records = feeds.filter_valid_rows(records)
    run_concurrently(
        spark,
        [
            lambda: _write_json_arrays(
                valid_records, f"{merged_dir}/_{run_id}", file_bytes
            ),
            lambda: sinks.save(
                valid_records.select("batch_id").distinct(), output, f"ledger/{run_id}"
            ),
            lambda: sinks.save(feeds.faults(records), output, "unreadable_batches"),
        ],
    )
    files.rename(spark, f"{merged_dir}/_{run_id}", f"{merged_dir}/{run_id}")
    return feeds.filter_valid_rows(
        feeds.article_records(Folder(spark, merged_dir), fields=fields)
    ).select(*fields)


def audit(spark: SparkSession, landing_zone: str, output: str) -> DataFrame:
    """Report each landed file's validation status, and copy corrupt files and rejected lines to ``<output>/quarantine``.

    Each reader runs a separate scan for its feed, so a large ``landed_files`` table should be partitioned by feed.
    """
    delivery = read_delivery(spark, landing_zone, landing_zone=True)
    error_line_no = F.when(F.col("faulty_text").isNotNull(), F.col("line_no")).alias(
        "line_no"
    )
    audit_columns = ["file_id", "file_path", "status", error_line_no, "faulty_text"]
    per_reader = [
        parse(delivery).select(*audit_columns, F.lit(rule.feed).alias("feed"))
        for rule, parse in feeds.READERS.values()
    ]
    # Map-side aggregation reduces each file's valid lines to one count; only errors remain as individual rows.
    status_counts = materialize(
        reduce(DataFrame.unionByName, per_reader)
        .groupBy(*per_reader[0].columns)
        .count()
    )
    sinks.save(feeds.faults(status_counts), output, "quarantine")

    def count_lines(status: str):
        return F.sum(F.when(F.col("status") == status, F.col("count")).otherwise(0))

    report = status_counts.groupBy("file_id", "feed").agg(
        F.when(count_lines(feeds.BROKEN) > 0, "broken")
        .otherwise("ok")
        .alias("verdict"),
        count_lines(feeds.GOOD).alias("n_rows"),
        count_lines(feeds.REJECTED).alias("n_rejected"),
    )
    has_reader = reduce(or_, (rule.landed_here() for rule, _ in feeds.READERS.values()))
    zero = F.lit(0).cast("bigint")
    return report.union(
        delivery.listing()
        .where(~has_reader)
        .select("file_id", "feed", F.lit("ignored"), zero, zero)
    )


def check_inputs(spark: SparkSession, inputs: InputConfig) -> DataFrame:
    """Count invalid and duplicate rows in all raw tables. A missing column raises an error naming the table."""
    reports = [
        quality.check_bars(read_table(spark, inputs.required("bars"), "price_bars")),
        quality.check_orders(
            read_table(spark, inputs.required("orders"), "trade_orders")
        ),
        quality.check_articles(
            read_table(spark, inputs.required("articles"), "news_articles")
        ),
    ]
    for name, time_column in (
        ("interest_hourly", "hour_ts"),
        ("interest_daily", "day_date"),
    ):
        reports.append(
            quality.check_interest(
                read_table(spark, inputs.required(name), name), name, time_column
            )
        )
    return reduce(DataFrame.unionByName, reports)
