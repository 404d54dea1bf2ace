"""Queries that load and validate landed feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.times import parse_iso_timestamp
from signalcast.plans import loading
from signalcast.sources.inputs import InputConfig
from signalcast.sources.tables import table_path
from signalcast.storage.workspace import new_temp_path


def _load_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return loading.load_feed(
        spark,
        table_path(data_dir, "landed_files"),
        feed,
        new_temp_path(spark, "loaded"),
    )


def scan_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read minute bars from the landed price files."""
    return _load_feed(spark, data_dir, "prices").select(
        "file_id", "line_no", "ticker", "bar_ts", "close_price"
    )


def scan_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order rows, including open orders, from the landed exports."""
    return _load_feed(spark, data_dir, "orders").select(
        "file_id", "pair", "order_id", "side", "lots", "open_time", "close_time"
    )


def scan_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read articles from the landed merged JSON arrays, converting their timestamps to UTC."""
    timestamp_cols = [
        parse_iso_timestamp(F.col(name)).alias(f"{name}_at")
        for name in ("crawled", "published")
    ]
    return _load_feed(spark, data_dir, "articles").select(
        "file_id", "article_id", "title", *timestamp_cols
    )


def scan_keyword_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct keywords of each landed keyword list, with the line number of their first occurrence."""
    return _load_feed(spark, data_dir, "keywords").select(
        "file_id", "keyword", "line_no"
    )


def scan_hourly_interest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the landed hourly interest files, with their line numbers."""
    return _load_feed(spark, data_dir, "hourly").select(
        "file_id", "line_no", "geo", "keyword", "hour_ts", "interest"
    )


def scan_daily_interest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the landed daily interest files."""
    return _load_feed(spark, data_dir, "daily").select(
        "file_id", "geo", "keyword", "day_date", "interest"
    )


def merge_article_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the collector's small batch files into merged files and read the result back."""
    merged = loading.merge_batches(
        spark,
        table_path(data_dir, "landed_files"),
        new_temp_path(spark, "merged-articles"),
    )
    article_cols = [
        "article_id",
        "site",
        "title",
        "lang",
        "site_type",
        "locations",
        "published",
        "crawled",
    ]
    return merged.select("category", "batch_start", *article_cols)


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file can be loaded and how many of its lines would be rejected."""
    return loading.audit(
        spark, table_path(data_dir, "landed_files"), new_temp_path(spark, "audit")
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of each raw table the jobs drop, replace or count more than once."""
    return loading.check_inputs(spark, InputConfig.under(data_dir))
