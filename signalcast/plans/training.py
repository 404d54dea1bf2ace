"""Jobs that train a model, save it and score every hour."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from signalcast import defaults
from signalcast.functions.classes import CLASS_NAMES
from signalcast.models import boosting, forecasters, per_series
from signalcast.models.model import Model
from signalcast.models.params import EVENT_PARAMS, MOVEMENT_PARAMS, BoostingParams
from signalcast.operators import metrics
from signalcast.operators.lags import Signals
from signalcast.period import Period
from signalcast.session import run_concurrently
from signalcast.sources.inputs import InputConfig
from signalcast.storage import sinks
from signalcast.storage.workspace import materialize

EVENT_MODEL = "event_model"
EVENT_SCORES = "event_scores"
MOVEMENT_MODEL = "movement_model"
MOVEMENT_FORECASTS = "movement_forecasts"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters, time period, label threshold and train/test split for a model."""

    params: BoostingParams
    period: Period = defaults.PERIOD
    threshold: float = defaults.MOVE_THRESHOLD
    test_share: float = defaults.TEST_FRACTION

    @property
    def test_start(self) -> datetime:
        """Start of the test split. All tickers cover the same hours, so they share one cutoff."""
        return self.period.tail_start(self.test_share)

    def labels(self, spark: SparkSession, inputs: InputConfig) -> DataFrame:
        return inputs.labels(spark, self.period, self.threshold)

    def movement_signals(self, spark: SparkSession, inputs: InputConfig) -> Signals:
        return inputs.movement_signals(spark, self.period, self.threshold)

    def save(self, spark: SparkSession, model: Model, path: str) -> None:
        """Save a model with the metadata needed to rebuild its features at scoring time."""
        metadata = {
            "start": self.period.start.isoformat(),
            "end": self.period.end.isoformat(),
            "threshold": self.threshold,
        }
        replace(model, notes=metadata).save(spark, path)


EVENT_CONFIG = TrainingConfig(EVENT_PARAMS)
MOVEMENT_CONFIG = TrainingConfig(MOVEMENT_PARAMS)


@dataclass(frozen=True)
class TrainingResult:
    """A saved model with its persisted training history and forecasts."""

    model: Model
    history: DataFrame
    forecasts: DataFrame


def _store(
    fit: boosting.FitResult,
    forecasts: DataFrame,
    setup: TrainingConfig,
    output: str,
    model_name: str,
    forecast_table: str,
) -> TrainingResult:
    spark = forecasts.sparkSession
    _, history, saved_forecasts = run_concurrently(
        spark,
        [
            lambda: setup.save(spark, fit.model, f"{output}/{model_name}"),
            lambda: sinks.save(fit.history_table(), output, f"{model_name}_history"),
            lambda: sinks.save(forecasts, output, forecast_table),
        ],
    )
    return TrainingResult(fit.model, history, saved_forecasts)


def train_event_model(
    spark: SparkSession,
    inputs: InputConfig,
    output: str,
    setup: TrainingConfig = EVENT_CONFIG,
) -> TrainingResult:
    """Train a classifier that predicts large price moves from headline counts.

    Writes ``event_model``, its ROC AUC per round in ``event_model_history``, and ``event_scores``, which the
    movement model can use as an input signal.
    """
    labels = materialize(
        setup.labels(spark, inputs).select("ticker", "hour_ts", "label")
    )
    fit = forecasters.fit_event_model(
        labels, inputs.news_signals(spark, setup.period), setup.test_start, setup.params
    )
    return _store(
        fit,
        forecasters.event_forecasts(labels, fit),
        setup,
        output,
        EVENT_MODEL,
        EVENT_SCORES,
    )


def train_movement_model(
    spark: SparkSession,
    inputs: InputConfig,
    output: str,
    setup: TrainingConfig = MOVEMENT_CONFIG,
) -> TrainingResult:
    """Train a classifier that predicts price direction from returns and any other configured sources.

    Writes ``movement_model``, its errors per round in ``movement_model_history``, the ``movement_forecasts``,
    and their ``movement_accuracy`` over all rows.
    """
    fit = forecasters.fit_movement_model(
        setup.movement_signals(spark, inputs), setup.test_start, setup.params
    )
    forecasts = forecasters.movement_forecasts(fit.scores())
    result = _store(fit, forecasts, setup, output, MOVEMENT_MODEL, MOVEMENT_FORECASTS)
    sinks.save(
        metrics.accuracy(result.forecasts, [], "class_index"),
        output,
        "movement_accuracy",
    )
    return result


def train_pair_models(
    spark: SparkSession,
    inputs: InputConfig,
    output: str,
    setup: TrainingConfig = MOVEMENT_CONFIG,
) -> DataFrame:
    """Train a movement model per ticker, save them in ``<output>/pair_models``, and return their forecasts."""
    examples = forecasters.build_movement_examples(
        setup.movement_signals(spark, inputs), setup.test_start
    )
    scored = per_series.fit_and_score(
        examples, len(CLASS_NAMES), setup.params, f"{output}/pair_models"
    )
    return forecasters.movement_forecasts(scored)
