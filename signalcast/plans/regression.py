"""Regression job that forecasts the magnitude of price moves as well as their direction."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.operators.signals import (
    RETURN_SIGNAL,
    TICKER_HOUR_KEYS,
    as_training_vectors,
)
from signalcast.operators.timeseries import split_name
from signalcast.period import Period
from signalcast.sources.inputs import InputConfig
from signalcast.storage import files, sinks
from signalcast.storage.workspace import materialize

RETURN_MODEL = "return_model"
PREDICTED = "predicted_return"


def train_return_model(
    spark: SparkSession,
    inputs: InputConfig,
    output: str,
    period: Period = defaults.PERIOD,
    test_share: float = defaults.TEST_FRACTION,
    penalty: float = 0.02,
    l1_share: float = 0.05,
) -> DataFrame:
    """Fit one elastic-net regression of the scaled return on the movement features, and score every hour.

    Only training rows with a non-null return are fitted. Each output row includes ``model_rmse`` and the zero-return
    baseline ``random_walk_rmse`` for its ticker and split. The MLlib model and its feature names are saved to
    ``<output>/return_model``, which must not exist yet, and the forecasts to ``<output>/return_forecasts``.
    """
    signals = inputs.movement_signals(spark, period)
    features = signals.lag_features(
        materialize(signals.segments(spark.sparkContext.defaultParallelism))
    )
    is_test = F.col("hour_ts") >= F.lit(period.tail_start(test_share))
    actual = F.col(RETURN_SIGNAL)

    train_df = features.where(~is_test & actual.isNotNull()).select(
        "features", RETURN_SIGNAL
    )
    if train_df.isEmpty():
        # MLlib requires at least one row. An all-zero row yields the random walk baseline.
        train_df = spark.range(1).select(
            F.array_repeat(F.lit(0.0), signals.n_features), F.lit(0.0)
        )
        train_df = train_df.toDF("features", RETURN_SIGNAL)
        penalty = 0.0
    estimator = LinearRegression(labelCol=RETURN_SIGNAL, predictionCol=PREDICTED)
    model = (
        estimator.setRegParam(penalty)
        .setElasticNetParam(l1_share)
        .fit(as_training_vectors(train_df))
    )
    model.save(f"{output}/{RETURN_MODEL}")
    files.publish_json(
        spark, f"{output}/{RETURN_MODEL}/feature_names.json", signals.feature_names
    )

    def rmse(predicted: Column | float) -> Column:
        return F.sqrt(
            F.avg((actual - predicted) ** 2).over(
                Window.partitionBy("ticker", "split_name")
            )
        )

    scored = model.transform(as_training_vectors(features))
    forecasts = scored.select(
        *TICKER_HOUR_KEYS,
        split_name(is_test).alias("split_name"),
        RETURN_SIGNAL,
        PREDICTED,
    )
    with_metrics = forecasts.withColumns(
        {"model_rmse": rmse(F.col(PREDICTED)), "random_walk_rmse": rmse(0.0)}
    )
    return sinks.save(with_metrics, output, "return_forecasts")
