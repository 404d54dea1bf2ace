"""Queries over minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.defaults import PERIOD
from signalcast.functions.classes import class_index, event_label
from signalcast.operators import prices, timeseries
from signalcast.plans.prices import label_prices
from signalcast.sources.inputs import read_bars
from signalcast.sources.tables import table_path

SWEPT_THRESHOLDS = (0.0025, 0.005, 0.01, 0.02, 0.04)
STEADY_SHARES = (0.1, 0.25, 0.33, 0.5, 0.75, 0.9)


def hourly_price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's hourly close and return, labelled up, down or steady by the next hour's price move."""
    return label_prices(spark, table_path(data_dir, "price_bars"))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, such as weekends and outages, where hourly prices are imputed rather than observed."""
    return prices.find_gaps(
        prices.compute_hourly_closes(
            read_bars(spark, table_path(data_dir, "price_bars")), PERIOD
        )
    )


def point_in_time_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time hourly prices and scaled returns without look-ahead bias."""
    return prices.point_in_time_returns(
        read_bars(spark, table_path(data_dir, "price_bars")), PERIOD
    )


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's class distribution (up, steady, down) at several movement thresholds."""
    return prices.sweep_thresholds(
        hourly_price_labels(spark, data_dir), SWEPT_THRESHOLDS
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the movement thresholds that would label given fractions of all hours as steady."""
    return prices.estimate_steady_thresholds(
        hourly_price_labels(spark, data_dir), STEADY_SHARES
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pair's hourly rows chronologically into train and test sets, with targets for both models."""
    return timeseries.chronological_split(
        hourly_price_labels(spark, data_dir), ["ticker"]
    ).select(
        "ticker",
        "hour_ts",
        "row_no",
        "split_name",
        event_label(F.col("label")).alias("event_label"),
        class_index(F.col("label")).alias("class_index"),
    )
