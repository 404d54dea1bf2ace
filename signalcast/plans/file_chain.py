"""Build movement model features from raw feed files, via intermediate signal files that other tools can read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.operators import interest, orders, prices, signals
from signalcast.period import Period
from signalcast.plans.interest import INTEREST_SCORES, write_scores
from signalcast.plans.orders import VOLUME
from signalcast.session import run_concurrently
from signalcast.sources import feeds, saved
from signalcast.sources.inputs import InputConfig, read_delivery, read_orders
from signalcast.storage import sinks


@dataclass(frozen=True)
class FileNames:
    """Output file names. These can be arbitrary because the parent directory identifies the pair or region."""

    volume_suffix: str = "_aggregated_orders.csv"
    scores: str = "scores.csv"


def _read_raw_feeds(
    spark: SparkSession, delivered: str | None, inputs: InputConfig
) -> tuple[DataFrame, ...]:
    """Read price bars, orders, hourly interest and daily interest, in that order."""
    if delivered is None:
        return (
            inputs.price_bars(spark),
            read_orders(spark, inputs.required("orders")),
            *inputs.interest_readings(spark),
        )
    delivery = read_delivery(spark, delivered, landing_zone=True)
    return (
        feeds.select_with_load_order(
            feeds.price_records(delivery), "ticker", "bar_ts", "close_price"
        ),
        feeds.filter_valid_rows(feeds.order_records(delivery)),
        feeds.select_with_load_order(
            feeds.hourly_interest_records(delivery),
            *interest.SERIES_HOUR_KEYS,
            "interest",
        ),
        feeds.select_with_load_order(
            feeds.daily_interest_records(delivery),
            *interest.SERIES_DAY_KEYS,
            "interest",
        ),
    )


def features_from_files(
    spark: SparkSession,
    output: str,
    delivered: str | None = None,
    inputs: InputConfig = InputConfig(),
    names: FileNames = FileNames(),
    period: Period = defaults.PERIOD,
    threshold: float = defaults.MOVE_THRESHOLD,
) -> DataFrame:
    """Write volume and interest scores to CSV, then build movement features from those files and the prices.

    Raw files are read from ``delivered`` (a table or landing zone) if set, otherwise from the four directories in
    ``inputs``. Writes one file per pair to ``<output>/volume`` and one per region to ``<output>/interest_scores``.
    Features are saved to ``<output>/features``, with the feature names under ``names`` in the column metadata.
    """
    bars, trades, hourly, daily = _read_raw_feeds(spark, delivered, inputs)

    def save_volume() -> None:
        sinks.write_hourly_csv(orders.hourly_volume(trades), output, VOLUME, ["pair"])
        sinks.rename_owner_files(
            spark, f"{output}/{VOLUME}", lambda pair: pair + names.volume_suffix
        )

    run_concurrently(
        spark, [save_volume, lambda: write_scores(hourly, daily, output, names.scores)]
    )
    scores = saved.read_scores_csv(spark, f"{output}/{INTEREST_SCORES}").where(
        F.col("geo") == inputs.geo
    )
    volume = saved.read_volume_csv(spark, f"{output}/{VOLUME}")
    sources = signals.MovementSources(scores, None, volume, inputs.max_signals)
    movement = signals.movement_signals(
        prices.label_hours(bars, period, threshold), sources, period
    )
    # A few bars expand into many wide rows, so partitioning by input size would give too little parallelism.
    segments = movement.segments(spark.sparkContext.defaultParallelism)
    features = movement.lag_features(segments).drop(signals.RETURN_SIGNAL)
    return sinks.save(
        features.withMetadata("features", {"names": movement.feature_names}),
        output,
        "features",
    )
