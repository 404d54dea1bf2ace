"""Queries that write a table and then update it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalcast.plans import updates
from signalcast.sources.inputs import InputConfig
from signalcast.sources.tables import table_path
from signalcast.storage.workspace import new_temp_path

# Exports up to this cutoff form the initial load; later ones are applied as incremental updates.
LAST_STORED_EXPORT = "2019-03-01 00:00"


def upsert_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new minute bars and corrected closes from the landed price files and return the updated table."""
    landed_path = table_path(data_dir, "landed_files")
    history_path = table_path(data_dir, "price_bars")
    return updates.upsert_bars(
        spark, landed_path, new_temp_path(spark, "bars"), history_path
    )


def upsert_hourly_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest hourly interest downloads, replacing revised hours, and return the updated table."""
    landed_path = table_path(data_dir, "landed_files")
    history_path = table_path(data_dir, "interest_hourly")
    return updates.upsert_interest(
        spark, landed_path, new_temp_path(spark, "hourly-interest"), history_path
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports after the cutoff and return each order's current state."""
    exports_path = table_path(data_dir, "trade_orders")
    target_path = new_temp_path(spark, "order-states")
    updates.upsert_order_states(
        spark, exports_path, target_path, through=LAST_STORED_EXPORT
    )
    return updates.upsert_order_states(
        spark, exports_path, target_path, after=LAST_STORED_EXPORT
    )


def refresh_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored hourly volume with exports after the cutoff, whose orders may have opened much earlier."""
    exports_path = table_path(data_dir, "trade_orders")
    target_path = new_temp_path(spark, "volume")
    updates.refresh_volume(spark, exports_path, target_path, through=LAST_STORED_EXPORT)
    return updates.refresh_volume(
        spark, exports_path, target_path, after=LAST_STORED_EXPORT
    )


def refresh_price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored labels for late-arriving and corrected bars, returning both new and previous labels."""
    landed_path = table_path(data_dir, "landed_files")
    history_path = table_path(data_dir, "price_bars")
    return updates.refresh_labels(
        spark, landed_path, new_temp_path(spark, "labels"), history_path
    )


def refresh_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored headline counts after the keyword list has been revised."""
    inputs = InputConfig.under(data_dir)
    landed_path = table_path(data_dir, "landed_files")
    return updates.refresh_counts(
        spark,
        inputs.articles,
        inputs.keywords,
        landed_path,
        new_temp_path(spark, "keyword-counts"),
    )
