from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from signalcast.models import tasks, trees
from signalcast.models.params import ERROR, BoostingParams
from signalcast.models.trees import LEAF, Trees

PARAMS = BoostingParams(
    ERROR, max_depth=4, learning_rate=0.1, max_rounds=4, patience=4, min_gain=0
)
N_SERIES = 20
N_HOURS = 100
N_SIGNALS = 41
LAGS = 3
CUTS = np.tile(np.arange(PARAMS.max_bins - 1.0), (N_SIGNALS, 1))
PROBLEM = tasks.TrainingContext(
    PARAMS, 3, LAGS, CUTS, shared=tuple(range(1, N_SIGNALS)), max_count=1
)


def segments(examples_per_hour: int = 1) -> pa.Table:
    """Generate two segments per series. Only the first signal differs between series."""
    rng = np.random.default_rng(0)
    shared_histories = [
        rng.integers(0, PARAMS.max_bins, (n_hours + LAGS, N_SIGNALS - 1))
        for n_hours in (N_HOURS - 30, 30)
    ]
    return pa.Table.from_pylist(
        [
            {
                "seed": seed,
                "class_counts": (examples_per_hour * np.eye(3, dtype=int))[
                    rng.integers(0, 3, len(shared_history) - LAGS)
                ].tolist(),
                "held_out": [hour < 5 for hour in range(len(shared_history) - LAGS)],
                "history": np.column_stack(
                    [rng.random(len(shared_history)) * PARAMS.max_bins, shared_history]
                ).ravel(),
            }
            for seed, shared_history in enumerate(shared_histories * N_SERIES)
        ]
    )


def generate_random_trees(
    rng: np.random.Generator, depth: int, n_features: int
) -> Trees:
    """Generate two randomly shaped trees and one single-leaf tree."""
    round_trees = Trees.blank(3, depth)
    round_trees.value[:], round_trees.threshold[:] = rng.random(
        round_trees.value.shape
    ), rng.integers(0, 255, round_trees.value.shape)
    for split_features in round_trees.feature[:2]:
        for node in range(2**depth - 1):
            if not node or (
                split_features[(node - 1) // 2] != LEAF and rng.random() < 0.9
            ):
                split_features[node] = rng.integers(n_features)
    return round_trees


def predict_leaf_value(
    round_trees: Trees, tree_index: int, features: np.ndarray
) -> float:
    node = 0
    while round_trees.feature[tree_index, node] != LEAF:
        node = (
            2 * node
            + 1
            + int(
                features[round_trees.feature[tree_index, node]]
                > round_trees.threshold[tree_index, node]
            )
        )
    return round_trees.value[tree_index, node]


@pytest.mark.parametrize(
    ("depth", "lags", "hours_per_chunk"), [(1, 1, 64), (8, 24, 1_000), (10, 70, 37)]
)
def test_segment_scoring_matches_row_by_row_traversal(
    monkeypatch, depth, lags, hours_per_chunk
):
    monkeypatch.setattr(trees, "HOURS_PER_CHUNK", hours_per_chunk)
    rng = np.random.default_rng(depth)
    values = [*np.arange(-1, 256, 0.5), np.nan, np.inf, -np.inf]
    histories = [
        rng.choice(values, (n_hours + lags, 3)) / [1, 1, 40] for n_hours in (1, 200, 64)
    ]
    model = [generate_random_trees(rng, depth, 3 * lags) for _ in range(2)]
    features = [
        history[hour + 1 :].ravel()
        for history in histories
        for hour in range(len(history) - lags)
    ]
    margins = [
        [
            sum(
                predict_leaf_value(round_trees, tree_index, row)
                for round_trees in model
            )
            for tree_index in range(3)
        ]
        for row in features
    ]

    scores = tasks.score_segments(
        model, pa.array([history.ravel() for history in histories]), 3, lags
    )
    assert scores.value_lengths().to_pylist() == [1, 200, 64]
    assert (
        scores.flatten().to_pylist()
        == trees.margins_to_probabilities(np.array(margins)).tolist()
    )


def test_stored_segments_deduplicate_shared_signals():
    (stored_batch,) = tasks.BoostingRound(PROBLEM, 1, []).advance(
        PROBLEM.encode(segments().to_batches(7))
    )
    assert (
        stored_batch.drop_columns("margins").nbytes
        < N_SERIES * N_HOURS * len(PROBLEM.shared) / 4
    )


def test_shared_signal_and_single_example_optimizations_do_not_change_model():
    unoptimized_context = replace(PROBLEM, shared=(), max_count=1_000)
    assert tasks.fit_in_task(PROBLEM, segments()).equals(
        tasks.fit_in_task(unoptimized_context, segments())
    )


@pytest.mark.parametrize(
    ("n_features", "max_bins"), [(0, 2), (1, 32), (2, 256), (35, 5), (64, 32)]
)
def test_histogram_sums_weights_per_bin_on_large_input(n_features, max_bins):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, max_bins, (70_000, n_features), np.uint8)
    weights = rng.integers(-9, 9, 70_000)
    expected = [
        (np.bincount(column, weights, max_bins) * (1 + 2j)).tolist()
        for column in bins.T
    ]
    assert (
        trees.build_histogram(bins, weights * (1 + 2j), max_bins).tolist() == expected
    )


def test_single_example_derivatives_use_eight_bytes_in_shuffle():
    parts = pa.Table.from_batches(
        tasks.BoostingRound(PROBLEM, 1, []).parts(
            PROBLEM.encode(segments().to_batches())
        )
    )
    assert {
        len(part["slopes"]) / len(part["moments"]) for part in parts.to_pylist()
    } == {8}


@pytest.mark.parametrize("count", [15, 16, 17, 999])
def test_derivatives_preserve_precision_for_any_example_count(count):
    context = replace(PROBLEM, params=replace(PARAMS, row_share=1), max_count=count)
    full_precision_model = tasks.fit_in_task(
        replace(context, max_count=2**40), segments(count)
    )
    assert tasks.fit_in_task(context, segments(count)).equals(full_precision_model)
