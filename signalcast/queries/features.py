"""Queries that join the sources to build model features and screen signals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.defaults import PERIOD, TEST_FRACTION
from signalcast.operators import dictionary, interest, screening, signals
from signalcast.plans.file_chain import features_from_files
from signalcast.plans.interest import INTEREST_SCORES, save_scores
from signalcast.plans.orders import VOLUME, save_volume
from signalcast.session import run_concurrently
from signalcast.sources.inputs import (
    InputConfig,
    read_daily_interest,
    read_hourly_interest,
)
from signalcast.sources.saved import read_wide_csv
from signalcast.sources.tables import table_path
from signalcast.storage.workspace import new_temp_path


def hourly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all sources to each labelled hour, producing the base table for lag features."""
    inputs = InputConfig.under(data_dir)
    labels = inputs.labels(spark, PERIOD)
    news = inputs.news_signals(spark, PERIOD)
    return signals.join_hourly_sources(
        labels, news, inputs.movement_sources(spark), PERIOD
    )


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build event model features: 24 hourly lags of every keyword count for each labelled hour."""
    inputs = InputConfig.under(data_dir)
    return signals.event_features(
        inputs.labels(spark, PERIOD), inputs.news_signals(spark, PERIOD)
    )


def movement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build movement model features: 24 lags of return, search interest, logged event probability and volume."""
    return (
        InputConfig.under(data_dir)
        .movement_signals(spark, PERIOD)
        .lag_features()
        .drop(signals.RETURN_SIGNAL)
    )


def price_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build movement model features from prices and orders only."""
    inputs = InputConfig.under(data_dir)
    price_volume_inputs = InputConfig(bars=inputs.bars, orders=inputs.orders)
    return (
        price_volume_inputs.movement_signals(spark, PERIOD)
        .lag_features()
        .drop(signals.RETURN_SIGNAL)
    )


def reload_saved_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save volume and interest scores as wide CSV tables, and read them back as one long-format table."""
    inputs = InputConfig.under(data_dir)
    output = new_temp_path(spark, "saved-signals")
    save_jobs = [
        partial(save_volume, spark, inputs.orders, output),
        partial(
            save_scores, spark, inputs.interest_hourly, inputs.interest_daily, output
        ),
    ]
    run_concurrently(spark, save_jobs)

    def read_source(source_name: str, table: str, partition_column: str) -> DataFrame:
        return read_wide_csv(spark, f"{output}/{table}", partition_column).select(
            F.lit(source_name).alias("source_name"), "*"
        )

    return read_source("volume", VOLUME, "pair").unionByName(
        read_source("interest", INTEREST_SCORES, "geo")
    )


def delivered_files_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build movement model features from delivered files only, via intermediate volume and score files."""
    return features_from_files(
        spark, new_temp_path(spark, "file-chain"), table_path(data_dir, "landed_files")
    )


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours each source covers per pair and month, before gaps are zero-filled."""
    inputs = InputConfig.under(data_dir)
    labels = inputs.labels(spark, PERIOD)
    counts = inputs.keyword_counts(spark, PERIOD)
    return signals.compute_monthly_coverage(
        labels, counts, inputs.movement_sources(spark)
    )


def keyword_event_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword lift per pair: how often a keyword precedes large moves relative to chance."""
    inputs = InputConfig.under(data_dir)
    counts = inputs.keyword_counts(spark, PERIOD)
    keywords = dictionary.keywords(inputs.terms(spark))
    return screening.compute_keyword_lift(
        inputs.labels(spark, PERIOD), counts, keywords, PERIOD
    )


def signal_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lagged signal's correlation with the next hour's return, per pair."""
    return screening.compute_lag_correlations(
        InputConfig.under(data_dir).movement_signals(spark, PERIOD)
    )


def signal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pair's signal drift between the train and test periods, to indicate when to retrain."""
    return screening.compute_drift(
        InputConfig.under(data_dir).movement_signals(spark, PERIOD),
        PERIOD.tail_start(TEST_FRACTION),
    )


def news_interest_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each keyword's headline counts with subsequent search interest at hourly lags."""
    inputs = InputConfig.under(data_dir)
    hourly = read_hourly_interest(spark, inputs.interest_hourly)
    daily = read_daily_interest(spark, inputs.interest_daily)
    return screening.correlate_interest_with_news(
        interest.normalize(hourly, daily), inputs.keyword_counts(spark)
    )
