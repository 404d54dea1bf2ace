from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from signalcast.functions.classes import argmax
from signalcast.operators import metrics
from signalcast.operators.rows import with_range_slices
from tests.building import create_df, collect_sorted
from tests.comparing import pairwise_auc

SCORES_SCHEMA = "name string, score double, positive boolean"


@pytest.fixture(scope="module")
def groups() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Scores and labels per group: narrow-range, distinct or heavily tied scores, and rare or no positives."""
    rng = np.random.default_rng(3)
    labels = rng.random(4000) < 0.3
    scores = rng.normal(size=4000) + labels
    return {
        "crowded": (0.5 + scores * 1e-12, labels),
        "distinct": (scores * 1e6, labels),
        "rare": (scores, np.arange(4000) < 3),
        "tied": (np.round(scores).clip(0), labels),
        "unmixed": (scores[:5], np.zeros(5, bool)),
    }


def create_scores_df(spark, groups):
    rows = [
        (name, float(score), bool(label))
        for name, scores_and_labels in groups.items()
        for score, label in zip(*scores_and_labels)
    ]
    return create_df(spark, SCORES_SCHEMA, rows).repartition(7)


def cases(spark, groups):
    return metrics.build_binary_samples(
        create_scores_df(spark, groups), ["name"], "score", F.col("positive")
    )


@pytest.fixture
def many_slices(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "23")


def test_large_group_is_split_into_range_partitions(spark, groups, many_slices):
    partitioned_df = with_range_slices(
        create_scores_df(spark, groups).where("name = 'distinct'"),
        ["name"],
        F.desc("score"),
    )
    assert (
        max(
            size
            for _, size in collect_sorted(partitioned_df.groupBy("slice_no").count())
        )
        < 400
    )


@pytest.mark.parametrize("largest_group", [None, 4000])
def test_auc_matches_pairwise_reference(spark, groups, many_slices, largest_group):
    auc_by_group = dict(
        collect_sorted(
            metrics.roc_auc(cases(spark, groups), ["name"], largest_group),
            "name",
            "auc",
        )
    )
    assert auc_by_group == pytest.approx(
        {
            name: pairwise_auc(*scores_and_labels)
            for name, scores_and_labels in groups.items()
        }
    )


def test_auc_matches_mllib(spark, groups):
    tied_df = (
        create_scores_df(spark, groups)
        .where("name = 'tied'")
        .withColumn("label", F.col("positive").cast("double"))
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = (
        metrics.roc_auc(
            metrics.build_binary_samples(tied_df, ["name"], "score", F.col("positive")),
            ["name"],
        )
        .first()
        .auc
    )
    assert auc == pytest.approx(evaluator.evaluate(tied_df))


def test_roc_curve_counts_samples_at_or_above_each_threshold(
    spark, groups, many_slices
):
    expected = [
        (
            name,
            threshold,
            (labels & (scores >= threshold)).sum(),
            (~labels & (scores >= threshold)).sum(),
        )
        for name, (scores, labels) in groups.items()
        for threshold in np.unique(scores)
    ]
    assert (
        collect_sorted(
            metrics.roc_curve(cases(spark, groups), ["name"]),
            "name",
            "threshold",
            "tp",
            "fp",
        )
        == expected
    )


def test_approximate_auc_is_within_error_bound_across_distributions(spark, groups):
    estimates_df = metrics.sketched_roc_auc(
        create_scores_df(spark, groups), ["name"], "score", F.col("positive")
    )
    for name, n_pos, n_neg, estimate in collect_sorted(estimates_df):
        scores, labels = groups[name]
        assert (n_pos, n_neg) == (labels.sum(), (~labels).sum())
        assert estimate == pytest.approx(pairwise_auc(scores, labels), abs=0.003)


def test_multiclass_metrics_match_hand_computed_values(spark):
    rows = [
        (0, [0.6, 0.3, 0.1]),
        (1, [0.4, 0.4, 0.2]),
        (2, [0.1, 0.2, 0.7]),
        (1, [0.2, 0.5, 0.3]),
        (0, [0.3, 0.2, 0.5]),
    ]
    forecasts_df = create_df(spark, "true_class int, probs array<double>", rows)
    samples_df = metrics.with_curve_names(
        metrics.build_one_vs_rest_samples(
            forecasts_df, [], F.col("probs"), "true_class"
        )
    )
    auc_by_curve = dict(
        collect_sorted(metrics.roc_auc(samples_df, ["curve_name"]), "curve_name", "auc")
    )
    assert auc_by_curve == pytest.approx(
        {"steady": 5 / 6, "up": 1, "down": 1, "micro": 0.9}
    )
    predictions_df = forecasts_df.withColumn("predicted_class", argmax(F.col("probs")))
    assert collect_sorted(metrics.accuracy(predictions_df, [])) == [(5, 3, 0.6)]
