"""Queries over search interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalcast.plans import interest
from signalcast.sources.inputs import InputConfig
from signalcast.storage.workspace import new_temp_path

EXPORT_START = "2018-10-01 00:00"
EXPORT_END = "2019-04-08 23:00"


def normalize_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a normalized score per region, keyword and hour by multiplying hourly and daily interest."""
    inputs = InputConfig.under(data_dir)
    return interest.save_scores(
        spark,
        inputs.interest_hourly,
        inputs.interest_daily,
        new_temp_path(spark, "interest"),
    )


def export_category_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly interest of each category's terms in wide format, per region."""
    inputs = InputConfig.under(data_dir)
    output_path = new_temp_path(spark, "interest-export")
    return interest.export_categories(
        spark,
        inputs.interest_hourly,
        inputs.keywords,
        output_path,
        EXPORT_START,
        EXPORT_END,
    )


def rescale_interest_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each hourly interest download, originally relative to its own peak, to match the daily series."""
    inputs = InputConfig.under(data_dir)
    return interest.rescale_downloads(
        spark, inputs.interest_hourly, inputs.interest_daily
    )
