"""Evaluate logged forecasts against actual outcomes. The log is not deduplicated: an hour logged twice counts twice.

The outcomes have one row per ticker and hour, so a hot key in the log causes no join fan-out, and Spark's
adaptive skew join spreads it over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalcast.functions.classes import (
    CLASS_NAMES,
    class_index,
    class_name,
    has_all_classes,
    argmax,
)
from signalcast.functions.numbers import is_finite

STEADY_CLASS_INDEX = CLASS_NAMES.index("steady")


def get_predicted_classes(forecast_log: DataFrame) -> DataFrame:
    """Return each entry's most probable class with its name and probability; all null if ``class_probs`` is invalid."""
    probs = F.when(has_all_classes(F.col("class_probs")), F.col("class_probs"))
    predictions = forecast_log.select("entry_id", probs.alias("probs")).withColumn(
        "predicted_class", argmax(F.col("probs"))
    )
    return predictions.select(
        "entry_id",
        "predicted_class",
        class_name(F.col("predicted_class")).alias("direction"),
        F.array_max("probs").alias("confidence"),
    )


def get_outcomes(labels: DataFrame) -> DataFrame:
    """Return each labelled hour's ``true_class``, with the class of the preceding one as ``previous_class``."""
    true_class = class_index(F.col("label"))
    previous_class = F.lag(true_class, 1, STEADY_CLASS_INDEX).over(
        Window.partitionBy("ticker").orderBy("hour_ts")
    )
    return labels.select(
        "ticker",
        "hour_ts",
        true_class.alias("true_class"),
        previous_class.alias("previous_class"),
    )


def join_event_outcomes(forecast_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner-join the entries with a finite ``event_prob`` to ``outcomes`` and add ``is_event``."""
    joined = forecast_log.where(is_finite(F.col("event_prob"))).join(
        outcomes, ["ticker", "hour_ts"]
    )
    return joined.withColumn("is_event", F.col("true_class") != STEADY_CLASS_INDEX)


def join_class_outcomes(forecast_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner-join the entries with three finite ``class_probs`` to ``outcomes`` and add ``predicted_class``."""
    valid_forecasts = forecast_log.where(has_all_classes(F.col("class_probs")))
    predictions = valid_forecasts.withColumn(
        "predicted_class", argmax(F.col("class_probs"))
    )
    return predictions.join(outcomes, ["ticker", "hour_ts"])


def compare_to_baselines(class_outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare accuracy on ``join_class_outcomes`` rows to random walk (always steady) and persistence (previous class)."""
    predictions = {
        "model": F.col("predicted_class"),
        "random_walk": F.lit(STEADY_CLASS_INDEX),
        "persistence": F.col("previous_class"),
    }
    correct_counts = class_outcomes.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *(
            F.count_if(prediction == F.col("true_class")).alias(name)
            for name, prediction in predictions.items()
        ),
    )
    return correct_counts.select(
        *keys,
        "n",
        *((F.col(name) / F.col("n")).alias(f"{name}_accuracy") for name in predictions),
        (F.col("model") > F.greatest("random_walk", "persistence")).alias(
            "beats_baselines"
        ),
    )
