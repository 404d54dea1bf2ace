"""The two forecasting models: the event model (large move or not) and the movement model (up, flat or down)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.functions.classes import CLASS_NAMES, class_index, event_label, argmax
from signalcast.models import boosting
from signalcast.models.model import Model
from signalcast.models.params import EVENT_PARAMS, MOVEMENT_PARAMS, BoostingParams
from signalcast.operators import metrics
from signalcast.operators.lags import Signals
from signalcast.operators.signals import (
    EVENT_SIGNAL,
    TICKER_HOUR_KEYS,
    MovementSources,
    movement_signals,
)
from signalcast.operators.timeseries import split_name
from signalcast.period import HOUR, Period
from signalcast.storage.workspace import materialize

PROBABILITY_COLUMNS = [f"p_{name}" for name in CLASS_NAMES]


def _is_held_out(test_start: datetime) -> Column:
    return F.col("hour_ts") >= F.lit(test_start)


def build_event_examples(
    labels: DataFrame, news: Signals, test_start: datetime
) -> Signals:
    """Build the event model's training set, with one example per labelled ticker and hour.

    All tickers share the same features in a given hour, so examples are aggregated into hourly class counts.
    The training set is equivalent, but its size is independent of the number of tickers.
    """
    is_event = event_label(F.col("label")) == 1
    counts_df = labels.groupBy("hour_ts").agg(
        F.array(F.count_if(~is_event), F.count_if(is_event)).alias("counts")
    )
    joined_df = news.rows.join(counts_df, "hour_ts", "left")
    class_counts = F.coalesce("counts", F.lit([0, 0])).alias("class_counts")
    return replace(
        news,
        rows=joined_df.select(
            "hour_ts",
            "signals",
            class_counts,
            _is_held_out(test_start).alias("held_out"),
        ),
    )


def fit_event_model(
    labels: DataFrame,
    news: Signals,
    test_start: datetime,
    params: BoostingParams = EVENT_PARAMS,
) -> boosting.FitResult:
    """Train the event model on the hours before ``test_start``."""
    return boosting.fit(build_event_examples(labels, news, test_start), 2, params)


def event_score() -> Column:
    """Return the probability of a large move from the event model's ``probs``."""
    return F.col("probs")[1].alias("event_score")


def event_forecasts(labels: DataFrame, fit_result: boosting.FitResult) -> DataFrame:
    """Return every labelled hour with its split, event label and model score."""
    scores_df = fit_result.scores().select(
        "hour_ts", split_name(F.col("held_out")).alias("split_name"), event_score()
    )
    return labels.join(scores_df, "hour_ts").select(
        "ticker",
        "hour_ts",
        "split_name",
        event_label(F.col("label")).alias("event_label"),
        "event_score",
    )


def build_movement_examples(signals: Signals, test_start: datetime) -> Signals:
    """Build one example per row of ``signals``, which must have a ``label`` column."""
    one_hot = [
        (class_index(F.col("label")) == index).cast("bigint")
        for index in range(len(CLASS_NAMES))
    ]
    targets = {"class_counts": F.array(*one_hot), "held_out": _is_held_out(test_start)}
    return replace(signals, rows=signals.rows.withColumns(targets))


def fit_movement_model(
    signals: Signals, test_start: datetime, params: BoostingParams = MOVEMENT_PARAMS
) -> boosting.FitResult:
    """Train the movement model on the hours before ``test_start``."""
    return boosting.fit(
        build_movement_examples(signals, test_start), len(CLASS_NAMES), params
    )


def prediction_columns() -> list[Column]:
    """Expand the movement model's ``probs`` into one column per class, plus ``predicted_class``."""
    probabilities = [
        F.col("probs")[index].alias(name)
        for index, name in enumerate(PROBABILITY_COLUMNS)
    ]
    return [*probabilities, argmax(F.col("probs")).alias("predicted_class")]


def movement_forecasts(scored_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return scored rows with their true class, predictions and ``extra_cols`` (the split name by default)."""
    return scored_df.select(
        "ticker",
        "hour_ts",
        *(extra_cols or [split_name(F.col("held_out")).alias("split_name")]),
        class_index(F.col("label")).alias("class_index"),
        *prediction_columns(),
    )


def format_published_forecasts(scored_df: DataFrame) -> DataFrame:
    """Project rows with ``close_price``, ``event_score`` and ``probs`` onto the published forecast schema."""
    target_ts = (F.col("hour_ts") + F.lit(HOUR)).alias("target_ts")
    return scored_df.select(
        *TICKER_HOUR_KEYS,
        target_ts,
        "close_price",
        "event_score",
        *prediction_columns(),
    )


def forecast_hours(
    event_model: Model,
    movement_model: Model,
    labels: DataFrame,
    news: Signals,
    sources: MovementSources,
    period: Period,
) -> DataFrame:
    """Forecast each ticker's next-hour move with both models, scoring only ``period`` and its lookback window."""
    input_period = Period(period.start - movement_model.lags * HOUR, period.end)
    recent_news = news.where(
        Period(input_period.start - event_model.lags * HOUR, period.end).contains(
            F.col("hour_ts")
        )
    )
    scores_df = event_model.score(recent_news).select("hour_ts", event_score())
    hours_df = materialize(
        labels.where(input_period.contains(F.col("hour_ts"))).join(scores_df, "hour_ts")
    )

    events_df = hours_df.select(
        *TICKER_HOUR_KEYS, F.col("event_score").alias(EVENT_SIGNAL)
    )
    scored_df = movement_model.score(
        movement_signals(hours_df, replace(sources, events=events_df), input_period)
    )
    return format_published_forecasts(
        scored_df.where(period.contains(F.col("hour_ts"))).join(
            hours_df, TICKER_HOUR_KEYS
        )
    )


def event_roc_cases(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build binary ROC samples from the output of ``event_forecasts``."""
    return metrics.build_binary_samples(
        forecasts, keys, "event_score", F.col("event_label") == 1
    )


def movement_roc_cases(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one-vs-rest ROC samples from the output of ``movement_forecasts``."""
    return metrics.build_one_vs_rest_samples(
        forecasts, keys, F.array(*PROBABILITY_COLUMNS), "class_index"
    )


def movement_summary(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy and ``micro_auc`` per group from the output of ``movement_forecasts``."""
    auc_df = metrics.roc_auc(movement_roc_cases(forecasts, keys), keys).select(
        *keys, F.col("auc").alias("micro_auc")
    )
    return metrics.accuracy(forecasts, keys, "class_index").join(auc_df, list(keys))
