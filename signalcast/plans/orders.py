"""Jobs over order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.operators.orders import (
    STANDARD_FORMAT,
    OrderFormat,
    closed_orders,
    hourly_volume,
)
from signalcast.sources import inputs
from signalcast.storage import sinks
from signalcast.storage.workspace import materialize

VOLUME = "volume"


def save_volume(
    spark: SparkSession, orders: str, output: str, layout: OrderFormat = STANDARD_FORMAT
) -> DataFrame:
    """Aggregate closed orders to hourly volume and write ``<output>/volume``, one headed CSV per pair."""
    volume = materialize(hourly_volume(inputs.read_orders(spark, orders), layout))
    sinks.write_hourly_csv(volume, output, VOLUME, ["pair"])
    return volume


def save_closed_orders(
    spark: SparkSession, orders: str, output: str, layout: OrderFormat = STANDARD_FORMAT
) -> DataFrame:
    """Write the typed closed orders to ``<output>/closed_orders``, each pair's sorted by order id."""
    candidates = inputs.read_orders(spark, orders).where(layout.may_be_closed())
    closed = closed_orders(
        sinks.range_partition(candidates, "pair", "order_id"), layout
    )
    path = sinks.prepare_output_path(spark, output, "closed_orders")
    sinks.build_sorted_writer(closed, "pair", "order_id").parquet(path)
    stored = spark.read.schema(closed.schema).parquet(path)
    # Spark reads an empty folder name back as null.
    return stored.withColumn("pair", F.coalesce("pair", F.lit(""))).select(
        *closed.columns
    )
