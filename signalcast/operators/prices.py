"""Resample minute bars to hourly closes and label price movements.

Bars have the schema ``(ticker, bar_ts, close_price, load_order)``. Duplicates for a ticker and timestamp resolve
to the highest ``load_order``. Every operator aggregates bars to hourly granularity before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.functions.classes import movement_label
from signalcast.functions.numbers import is_finite
from signalcast.functions.times import bar_timestamp, hour_ceiling, is_on_the_hour
from signalcast.operators import timeseries
from signalcast.operators.rows import with_computed
from signalcast.period import Period

# The quantile sketch's rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def with_bar_time(price_bars: DataFrame) -> DataFrame:
    """Add ``bar_ts`` to raw rows; it is null unless the row has a ticker, a finite close and a valid timestamp."""
    is_complete = F.col("ticker").isNotNull() & is_finite(F.col("close_price"))
    return with_computed(
        price_bars,
        bar_ts=F.when(is_complete, bar_timestamp(F.col("bar_date"), F.col("bar_time"))),
    )


def parse_valid_bars(price_bars: DataFrame) -> DataFrame:
    """Parse raw rows into bars, dropping invalid rows."""
    valid_bars = with_bar_time(price_bars).where(F.col("bar_ts").isNotNull())
    return valid_bars.select(
        "ticker", "bar_ts", "close_price", F.col("line_id").alias("load_order")
    )


def filter_hourly_bars(bars: DataFrame) -> DataFrame:
    """Keep bars exactly on the hour, regardless of date, and rename ``bar_ts`` to ``hour_ts``."""
    return bars.where(is_on_the_hour(F.col("bar_ts"))).withColumnRenamed(
        "bar_ts", "hour_ts"
    )


def sample_hours(bars: DataFrame, period: Period) -> DataFrame:
    """Return the deduplicated on-the-hour bars within the period. This operation is idempotent.

    This is a point sample: a 09:59 bar does not replace a missing 10:00 bar. Unsampled bars collapse into one
    null placeholder per ticker, which retains tickers with no sampled bars without a second scan.
    """
    is_sampled = is_on_the_hour(F.col("bar_ts")) & period.contains(F.col("bar_ts"))
    load_order = F.when(is_sampled, F.col("load_order"))
    hour = F.when(is_sampled, F.col("bar_ts")).otherwise(F.lit(period.start))
    return bars.groupBy("ticker", hour.alias("bar_ts")).agg(
        F.max_by("close_price", load_order).alias("close_price"),
        F.max(load_order).alias("load_order"),
    )


def compute_hourly_closes(bars: DataFrame, period: Period) -> DataFrame:
    """Sample each ticker's close at every hour of the period, interpolating missing values."""
    points = sample_hours(bars, period).withColumnRenamed("bar_ts", "hour_ts")
    point_spans = timeseries.build_spans(
        points, ["ticker"], "close_price", period.start, period.end
    )
    return timeseries.interpolate(point_spans, ["ticker"], "close_price")


def with_forward_returns(closes: DataFrame) -> DataFrame:
    """Add the next-hour price ``move``, also as a percentage of the next close and scaled by the range of moves.

    The range spans the whole series, so ``return_scaled`` has look-ahead bias;
    ``point_in_time_returns`` does not.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("hour_ts")
    unbounded_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_close = F.lead("close_price").over(ticker_window)
    move = next_close - F.col("close_price")
    moves = closes.withColumns(
        {"move": move, "return_pct": F.try_divide(100 * move, next_close)}
    )
    move_range = F.max("move").over(unbounded_window) - F.min("move").over(
        unbounded_window
    )
    return moves.withColumn("return_scaled", F.try_divide("move", move_range))


def label_hours(
    bars: DataFrame, period: Period, threshold: float = defaults.MOVE_THRESHOLD
) -> DataFrame:
    """Label each ticker and hour of the period by its next-hour movement: 1 (up), -1 (down) or 0 (steady)."""
    if threshold < 0:
        raise ValueError(f"the movement threshold cannot be negative, got {threshold}")
    returns = with_forward_returns(compute_hourly_closes(bars, period)).drop("move")
    return returns.withColumn(
        "label", movement_label(F.col("return_scaled"), threshold)
    )


def find_gaps(closes: DataFrame) -> DataFrame:
    """Find runs of unobserved hours in ``compute_hourly_closes`` output, with the closes before and after each."""
    ticker_window = Window.partitionBy("ticker").orderBy("hour_ts")
    with_gap_ids = closes.withColumns(
        {
            "gap_no": F.count_if("observed").over(ticker_window),
            "before": F.lag("close_price").over(ticker_window),
            "after": F.lead("close_price").over(ticker_window),
        }
    )
    gaps = (
        with_gap_ids.where(~F.col("observed"))
        .groupBy("ticker", "gap_no")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            F.count("*").cast("int").alias("n_hours"),
            F.min_by("before", "hour_ts").alias("close_before"),
            F.max_by("after", "hour_ts").alias("close_after"),
        )
    )
    is_leading = F.col("close_before").isNull()
    is_trailing = F.col("close_after").isNull()
    gap_kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return gaps.select(
        "ticker",
        "first_hour",
        "last_hour",
        "n_hours",
        gap_kind.alias("gap_kind"),
        "close_before",
        "close_after",
    )


def point_in_time_returns(bars: DataFrame, period: Period) -> DataFrame:
    """Compute hourly closes and scaled moves using only bars at or before each hour.

    Each bar is bucketed into the first hour at which it was available, so the as-of lookup is an aggregation and a
    forward fill instead of a range join. Bars after the period collapse into a null placeholder to retain their ticker.
    """
    is_available = F.col("bar_ts") <= F.lit(period.end)
    available_at = F.greatest(
        F.when(is_available, hour_ceiling(F.col("bar_ts"))), F.lit(period.start)
    )
    latest_bar = F.max(
        F.when(is_available, F.struct("bar_ts", "load_order", "close_price"))
    )
    points = bars.groupBy("ticker", available_at.alias("hour_ts")).agg(
        latest_bar.alias("bar")
    )

    ticker_window = Window.partitionBy("ticker").orderBy("hour_ts")
    close = F.col("bar.close_price")
    point_spans = timeseries.build_spans(
        points, ["ticker"], "bar", period.start, period.end
    )
    moves = timeseries.forward_fill(point_spans, ["ticker"], "bar").select(
        "ticker",
        "hour_ts",
        close.alias("close_price"),
        (F.unix_seconds("hour_ts") - F.unix_seconds("bar.bar_ts")).alias("age_seconds"),
        (close - F.lag(close).over(ticker_window)).alias("past_move"),
    )
    running_range = F.max("past_move").over(ticker_window) - F.min("past_move").over(
        ticker_window
    )
    return moves.withColumn("move_scaled", F.try_divide("past_move", running_range))


def sweep_thresholds(labels: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count the hours that would be labelled up, steady and down per ticker and threshold."""

    def count_labels(threshold: float):
        label = movement_label(F.col("return_scaled"), threshold)
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(label == 1).alias("n_up"),
            F.count_if(label == 0).alias("n_steady"),
            F.count_if(label == -1).alias("n_down"),
        )

    label_counts = labels.groupBy("ticker").agg(
        F.array(*map(count_labels, thresholds)).alias("balances")
    )
    return label_counts.select("ticker", F.inline("balances"))


def estimate_steady_thresholds(
    labels: DataFrame, steady_shares: Sequence[float]
) -> DataFrame:
    """Estimate, across all tickers, the threshold at which each given share of hours would be labelled steady."""
    shares = F.lit(list(steady_shares))
    quantiles = labels.agg(
        F.count("return_scaled").alias("n"),
        F.percentile_approx(F.abs("return_scaled"), shares, QUANTILE_ACCURACY).alias(
            "threshold"
        ),
    )
    share_thresholds = F.inline(F.arrays_zip(shares.alias("steady_share"), "threshold"))
    return quantiles.select("n", share_thresholds).select(
        "steady_share", "n", "threshold"
    )
