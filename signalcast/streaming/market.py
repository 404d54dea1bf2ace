"""Streaming queries for prices, orders, search interest and logged forecasts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalcast.functions.times import format_week_start
from signalcast.operators import (
    forecasts,
    interest,
    metrics,
    orders,
    prices,
    timeseries,
)
from signalcast.operators.orders import STANDARD_FORMAT, OrderFormat
from signalcast.operators.rows import keep_latest
from signalcast.operators.signals import TICKER_HOUR_KEYS, VOLUME_SIGNALS
from signalcast.session import run_concurrently
from signalcast.storage.table import StoredTable
from signalcast.storage.workspace import materialize
from signalcast.streaming import runner

VOLUME = "volume"
HOURLY_CLOSES = "hourly_closes"
PRICE_VOLUME = "price_volume"
INTEREST_SCORES = "interest_scores"
DAILY_ACCURACY = "daily_accuracy"


def sum_volume(
    trade_orders: DataFrame,
    store: str,
    layout: OrderFormat = STANDARD_FORMAT,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate the hourly volume of all order exports into ``<store>/volume``."""
    table = StoredTable.by_week(trade_orders.sparkSession, f"{store}/{VOLUME}")
    compute_volume = partial(orders.hourly_volume, layout=layout)
    return runner.accumulate(
        trade_orders, store, table, compute_volume, orders.add_volume, every
    )


def _get_weekly_endpoints(points: DataFrame) -> DataFrame:
    """Return the first and last data point per ticker and week."""
    week_window = Window.partitionBy("ticker", format_week_start(F.col("hour_ts")))
    is_endpoint = F.col("hour_ts").isin(
        F.min("hour_ts").over(week_window), F.max("hour_ts").over(week_window)
    )
    return (
        keep_latest(points, TICKER_HOUR_KEYS)
        .withColumn("is_edge", is_endpoint)
        .where("is_edge")
        .drop("is_edge")
    )


def fill_closes(
    price_bars: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a gap-filled series from each ticker's first to last on-the-hour bar in ``<store>/hourly_closes``.

    A micro-batch recomputes only the hours between each of its bars and the two adjacent bars. An adjacent bar is
    either in the same week or the first or last bar of another week, so the rest of the history is not scanned.
    """
    spark = price_bars.sparkSession
    observed_table = StoredTable.by_week(spark, f"{store}/observed_hours")
    endpoints_table = StoredTable(spark, f"{store}/week_edges", F.year("hour_ts"))
    closes_table = StoredTable.by_week(spark, f"{store}/{HOURLY_CLOSES}")
    deduplicate = partial(keep_latest, keys=TICKER_HOUR_KEYS)

    def upsert_closes(batch_df: DataFrame, _: int) -> None:
        new_bars = materialize(deduplicate(batch_df))
        run_concurrently(
            spark,
            [
                partial(observed_table.merge, new_bars, deduplicate),
                partial(endpoints_table.merge, new_bars, _get_weekly_endpoints),
            ],
        )
        stored_bars = observed_table.read(
            observed_table.partitions_of(new_bars)
        ).unionByName(endpoints_table.read())
        candidate_bars = deduplicate(
            stored_bars.join(
                new_bars.select("ticker").distinct(), "ticker", "left_semi"
            )
        )
        points = candidate_bars.join(
            new_bars.select(*TICKER_HOUR_KEYS, F.lit(True).alias("is_new")),
            TICKER_HOUR_KEYS,
            "left",
        )
        next_is_new = F.lead("is_new").over(
            Window.partitionBy("ticker").orderBy("hour_ts")
        )
        flagged_points = points.withColumn(
            "is_changed", F.coalesce("is_new", next_is_new)
        )
        changed_spans = timeseries.build_spans(
            flagged_points, ["ticker"], "close_price"
        ).where("is_changed")
        closes_table.upsert(
            timeseries.interpolate(changed_spans, ["ticker"], "close_price"),
            TICKER_HOUR_KEYS,
        )

    return runner.start(
        prices.filter_hourly_bars(prices.parse_valid_bars(price_bars)),
        store,
        upsert_closes,
        every,
    )


def _aggregate_close_and_volume(rows: DataFrame) -> DataFrame:
    latest_close = F.max_by("close_price", "load_order").alias("close_price")
    return rows.groupBy(*TICKER_HOUR_KEYS).agg(
        latest_close, F.max("load_order").alias("load_order"), *orders.volume_aggs()
    )


def join_price_volume(
    price_bars: DataFrame,
    trade_orders: DataFrame,
    store: str,
    layout: OrderFormat = STANDARD_FORMAT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each observed hour's close and the volume leading up to it in ``<store>/price_volume``.

    Either feed may lag the other indefinitely, so a stream-stream join would have to keep every raw row in state.
    Instead, both feeds merge into one stored row per ticker and hour, which is published once it has a price.
    """
    output_table = StoredTable.by_week(
        price_bars.sparkSession, f"{store}/{PRICE_VOLUME}"
    )
    state_table = StoredTable.by_week(price_bars.sparkSession, f"{store}/all_hours")
    bars = prices.filter_hourly_bars(prices.parse_valid_bars(price_bars))
    volume = orders.with_order_volume(
        orders.closed_orders(trade_orders, layout)
    ).withColumnRenamed("pair", "ticker")
    combined_df = bars.unionByName(
        volume.select(*TICKER_HOUR_KEYS, *VOLUME_SIGNALS), allowMissingColumns=True
    )

    def merge_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(_aggregate_close_and_volume(batch_df))
        if not runner.is_applied(state_table, batch_id):
            state_table.merge(
                updates_df, _aggregate_close_and_volume, {runner.LAST_BATCH: batch_id}
            )
        affected_partitions = state_table.partitions_of(updates_df)
        priced_df = (
            state_table.read(affected_partitions)
            .where(F.col("close_price").isNotNull())
            .fillna(0, list(VOLUME_SIGNALS))
        )
        output_table.write(
            priced_df.select(*TICKER_HOUR_KEYS, "close_price", *VOLUME_SIGNALS),
            affected_partitions,
        )

    return runner.start(combined_df, store, merge_and_publish, every)


def score_interest(
    interest_hourly: DataFrame, daily: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Weight arriving hourly interest by the ``daily`` readings, in ``<store>/interest_scores``.

    The table keeps each score's ``load_order``, so a revision wins whenever it arrives and Spark needs no state.
    """
    table = StoredTable.by_week(
        interest_hourly.sparkSession, f"{store}/{INTEREST_SCORES}"
    )
    keys = interest.SERIES_HOUR_KEYS

    def merge_scores(batch_df: DataFrame, _: int) -> None:
        weighted_df = interest.with_daily_weight(keep_latest(batch_df, keys), daily)
        scores = weighted_df.select(
            *keys, interest.score(F.col("interest")).alias("score"), "load_order"
        )
        table.merge(scores, partial(keep_latest, keys=keys))

    return runner.start(
        interest.get_valid_readings(interest_hourly).drop("is_partial"),
        store,
        merge_scores,
        every,
    )


def _aggregate_daily_accuracy(days: DataFrame) -> DataFrame:
    totals = days.groupBy("model_name", "forecast_day").agg(
        *(F.sum(name).alias(name) for name in ("n", "n_correct"))
    )
    return totals.withColumn("accuracy", F.col("n_correct") / F.col("n"))


def track_accuracy(
    forecast_log: DataFrame, labels: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each model's accuracy per forecast day in ``<store>/daily_accuracy``.

    Each micro-batch is joined to the labels as a static DataFrame, because Spark can only split a skewed hour
    in a batch join.
    """
    table = StoredTable(
        forecast_log.sparkSession,
        f"{store}/{DAILY_ACCURACY}",
        F.trunc("forecast_day", "month"),
    )
    outcomes = materialize(forecasts.get_outcomes(labels))

    def compute_daily_accuracy(batch_df: DataFrame) -> DataFrame:
        labeled_df = forecasts.join_class_outcomes(batch_df, outcomes)
        return metrics.accuracy(
            labeled_df, ["model_name", F.to_date("hour_ts").alias("forecast_day")]
        )

    return runner.accumulate(
        forecast_log,
        store,
        table,
        compute_daily_accuracy,
        _aggregate_daily_accuracy,
        every,
    )
