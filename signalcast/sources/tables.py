"""Schemas and batch and streaming readers for the raw Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from signalcast.session import use_utc
from signalcast.storage import files

SCHEMAS = {
    "price_bars": {
        "line_id": "bigint",
        "ticker": "string",
        "bar_date": "int",
        "bar_time": "int",
        "close_price": "double",
    },
    "trade_orders": {
        "order_id": "bigint",
        "pair": "string",
        "side": "string",
        "lots": "decimal(18,5)",
        "open_time": "string",
        "close_time": "string",
        "open_price": "double",
        "exported_at": "timestamp",
    },
    "news_articles": {
        "article_id": "bigint",
        "site": "string",
        "page_url": "string",
        "title": "string",
        "body_text": "string",
        "lang": "string",
        "site_type": "string",
        "locations": "array<string>",
        "published": "string",
        "crawled": "string",
        "fetched_at": "timestamp",
    },
    "keyword_terms": {"term_id": "bigint", "category": "string", "term": "string"},
    "interest_hourly": {
        "line_id": "bigint",
        "geo": "string",
        "keyword": "string",
        "hour_ts": "timestamp",
        "interest": "string",
        "is_partial": "boolean",
    },
    "interest_daily": {
        "line_id": "bigint",
        "geo": "string",
        "keyword": "string",
        "day_date": "date",
        "interest": "string",
    },
    "forecast_log": {
        "entry_id": "bigint",
        "model_name": "string",
        "ticker": "string",
        "hour_ts": "timestamp",
        "split_name": "string",
        "event_prob": "double",
        "class_probs": "array<double>",
    },
    "landed_files": {
        "file_id": "bigint",
        "feed": "string",
        "file_path": "string",
        "landed_at": "timestamp",
        "file_text": "string",
    },
}

# Approximate input bytes per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 2**30

# The default maxFileAge would skip files more than a week older than the newest file the stream has seen.
UNLIMITED_FILE_AGE = "36500d"


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"{source_name} lacks the required column(s) {', '.join(missing_cols)}"
        )


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at ``path`` and cast it to the schema of table ``name``. Raise on missing columns."""
    use_utc(spark)
    df = spark.read.parquet(path)
    require_columns(df, SCHEMAS[name], f"{name} at {path}")
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in SCHEMAS[name].items()
        )
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or a folder of incoming Parquet files using the schema of table ``name``."""
    use_utc(spark)
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[name]))
        .options(maxFileAge=UNLIMITED_FILE_AGE, **rate_limit)
        .parquet(path)
    )
