"""Queries that evaluate logged forecasts against actual price moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.operators import forecasts, metrics
from signalcast.queries.prices import hourly_price_labels
from signalcast.sources.tables import load_table
from signalcast.storage.workspace import materialize

MODEL_SPLIT_KEYS = ["model_name", "split_name"]


def _load_log_and_outcomes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "forecast_log"), forecasts.get_outcomes(
        hourly_price_labels(spark, data_dir)
    )


def _load_event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.join_event_outcomes(*_load_log_and_outcomes(spark, data_dir))


def _load_class_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.join_class_outcomes(*_load_log_and_outcomes(spark, data_dir))


def _load_event_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.build_binary_samples(
        _load_event_outcomes(spark, data_dir),
        MODEL_SPLIT_KEYS,
        "event_prob",
        F.col("is_event"),
    )


def _load_class_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.build_one_vs_rest_samples(
        _load_class_outcomes(spark, data_dir),
        MODEL_SPLIT_KEYS,
        F.col("class_probs"),
        "true_class",
    )


def predicted_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the predicted class from each logged forecast's probabilities."""
    return forecasts.get_predicted_classes(load_table(spark, data_dir, "forecast_log"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of the logged event probabilities per model and split."""
    return metrics.roc_curve(_load_event_samples(spark, data_dir), MODEL_SPLIT_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the logged event probabilities per model and split."""
    return metrics.roc_auc(_load_event_samples(spark, data_dir), MODEL_SPLIT_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the event ROC AUC to within 0.003, using sketches to avoid shuffling the scores."""
    return metrics.sketched_roc_auc(
        _load_event_outcomes(spark, data_dir),
        MODEL_SPLIT_KEYS,
        "event_prob",
        F.col("is_event"),
    )


def class_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC curve of each movement class, and the micro-averaged curve over all three."""
    samples = metrics.with_curve_names(_load_class_samples(spark, data_dir))
    return metrics.roc_curve(samples, [*MODEL_SPLIT_KEYS, "curve_name"]).drop(
        "tp", "fp"
    )


def per_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC of each movement class."""
    return metrics.roc_auc(
        _load_class_samples(spark, data_dir), [*MODEL_SPLIT_KEYS, "class_index"]
    )


def micro_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the micro-averaged ROC AUC over all (forecast, class) pairs."""
    auc_df = metrics.roc_auc(_load_class_samples(spark, data_dir), MODEL_SPLIT_KEYS)
    return auc_df.select(*MODEL_SPLIT_KEYS, F.col("n_pos").alias("n"), "auc")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movement forecast accuracy per model, split and pair."""
    return metrics.accuracy(
        _load_class_outcomes(spark, data_dir), [*MODEL_SPLIT_KEYS, "ticker"]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of movement classes per model and split."""
    return metrics.confusion_matrix(
        _load_class_outcomes(spark, data_dir), MODEL_SPLIT_KEYS
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the random walk and persistence (repeat last move) baselines on the same hours."""
    return forecasts.compare_to_baselines(
        _load_class_outcomes(spark, data_dir), MODEL_SPLIT_KEYS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and average precision, as class imbalance makes accuracy misleading."""
    forecast_log, outcomes = _load_log_and_outcomes(spark, data_dir)
    return metrics.classification_report(
        forecasts.join_class_outcomes(forecast_log, materialize(outcomes)),
        MODEL_SPLIT_KEYS,
        F.col("class_probs"),
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged event probabilities with the observed frequency of large moves, in ten bins."""
    return metrics.compute_calibration(
        _load_event_samples(spark, data_dir), MODEL_SPLIT_KEYS
    )
