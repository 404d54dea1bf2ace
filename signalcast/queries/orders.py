"""Queries over order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalcast.defaults import PERIOD
from signalcast.operators.orders import compute_open_positions, get_latest_order_states
from signalcast.plans import orders
from signalcast.sources.tables import load_table, table_path
from signalcast.storage.workspace import new_temp_path


def closed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed orders with UTC timestamps, units and side flags."""
    return orders.save_closed_orders(
        spark,
        table_path(data_dir, "trade_orders"),
        new_temp_path(spark, "closed-orders"),
    )


def trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and bought by pair and opening hour."""
    return orders.save_volume(
        spark, table_path(data_dir, "trade_orders"), new_temp_path(spark, "volume")
    )


def hourly_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open long and short positions, in units, per pair and hour."""
    return compute_open_positions(
        get_latest_order_states(load_table(spark, data_dir, "trade_orders")), PERIOD
    )
