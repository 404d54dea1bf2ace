from __future__ import annotations

import os
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalcast.models import boosting, per_series, tasks
from signalcast.models.model import FeatureMismatchError, Model
from signalcast.models.params import AUC, ERROR, BoostingParams
from signalcast.operators import metrics
from signalcast.operators.lags import Signals
from signalcast.period import HOUR
from signalcast.storage.workspace import get_shared_folder
from tests.building import utc_ts, create_df, collect_sorted
from tests.comparing import assert_same_rows, pairwise_auc

TRAINING_SCHEMA = "ticker string, hour_ts timestamp, signals array<double>, class_counts array<bigint>, held_out boolean"
N_HOURS, N_TRAIN, LAGS = 800, 650, 3
PARAMS = BoostingParams(
    ERROR,
    max_depth=3,
    learning_rate=0.1,
    max_rounds=6,
    patience=6,
    row_share=0.5,
    feature_share=0.6,
    min_gain=1,
)


def examples(
    spark, n_classes: int, tickers=("A", "B"), spoil_held_out: bool = False
) -> Signals:
    """Generate examples with noisy labels derived from signal ``a`` lagged two hours; ``b`` is noise and ``flat`` is constant."""
    rows = []
    for ticker in tickers:
        rng = np.random.default_rng(ord(ticker))
        signals = np.column_stack(
            [rng.integers(-4, 5, (N_HOURS, 2)), np.zeros(N_HOURS)]
        )
        clean_labels = np.digitize(np.roll(signals[:, 0], 2), [-1.5, 1.5])
        labels = (
            np.where(
                rng.random(N_HOURS) < 0.3, rng.integers(0, 3, N_HOURS), clean_labels
            )
            % n_classes
        )
        if spoil_held_out:
            signals[N_TRAIN:], labels[N_TRAIN:] = 99, 0
        rows += [
            (
                ticker,
                utc_ts("2019-01-01") + hour * HOUR,
                list(signals[hour]),
                list(np.eye(n_classes, dtype=int)[label]),
                hour >= N_TRAIN,
            )
            for hour, label in enumerate(labels)
        ]
    return Signals(
        create_df(spark, TRAINING_SCHEMA, rows), ("ticker",), ("a", "b", "flat"), LAGS
    )


def columns(df, *column_names: str) -> list[np.ndarray]:
    return [
        np.array(column)
        for column in zip(*collect_sorted(df, "ticker", "hour_ts", *column_names))
    ][2:]


def fit_predict_brute_force_tree(
    features, gradients, hessians, node_mask, params, depth
) -> np.ndarray:
    """Fit a tree to the rows in ``node_mask`` by exhaustive split search and return every row's leaf value."""

    def loss_reduction(mask: np.ndarray) -> float:
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + params.l2)

    best_gain, best_left_mask = params.min_gain, None
    for column in features.T if depth else []:
        for left_mask in (column <= threshold for threshold in np.unique(column)):
            gain = (
                loss_reduction(node_mask & left_mask)
                + loss_reduction(node_mask & ~left_mask)
                - loss_reduction(node_mask)
            )
            min_child_weight = min(
                hessians[node_mask & left_mask].sum(),
                hessians[node_mask & ~left_mask].sum(),
            )
            if gain > best_gain + 1e-9 and min_child_weight >= params.min_leaf_weight:
                best_gain, best_left_mask = gain, left_mask
    if best_left_mask is None:
        return np.full(
            len(features),
            -params.learning_rate
            * gradients[node_mask].sum()
            / (hessians[node_mask].sum() + params.l2),
        )
    child_predictions = (
        fit_predict_brute_force_tree(
            features, gradients, hessians, node_mask & child_mask, params, depth - 1
        )
        for child_mask in (best_left_mask, ~best_left_mask)
    )
    return np.where(best_left_mask, *child_predictions)


@pytest.mark.parametrize("n_classes", [2, 3])
def test_fit_without_sampling_matches_reference_boosting(spark, n_classes):
    params = replace(
        PARAMS, max_rounds=3, row_share=1, feature_share=1, learning_rate=0.5
    )
    signals = examples(spark, n_classes)
    features, one_hot, held_out = columns(
        signals.lag_features(), "features", "class_counts", "held_out"
    )

    margins = np.zeros(one_hot.shape)
    for _ in range(params.max_rounds + 1):
        probs = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        for class_index in [1] if n_classes == 2 else range(3):
            gradients = (probs - one_hot)[:, class_index]
            hessians = ((n_classes - 1) * probs * (1 - probs))[:, class_index]
            margins[:, class_index] += fit_predict_brute_force_tree(
                features, gradients, hessians, ~held_out, params, params.max_depth
            )

    np.testing.assert_allclose(
        columns(boosting.fit(signals, n_classes, params).scores(), "probs")[0],
        probs,
        atol=1e-5,
    )


@pytest.fixture(scope="module")
def fit(spark) -> boosting.FitResult:
    return boosting.fit(examples(spark, 3), 3, PARAMS, n_tasks=1)


@pytest.mark.parametrize(("n_tasks", "subtree_bytes"), [(3, 0), (11, 11 * 1500)])
def test_model_is_independent_of_partitioning(
    spark, fit, monkeypatch, n_tasks, subtree_bytes
):
    monkeypatch.setattr(boosting, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    repartitioned = examples(spark, 3).transform(lambda df: df.repartition(5))
    distributed_fit = boosting.fit(repartitioned, 3, PARAMS, n_tasks, subtree_bytes)
    assert distributed_fit.model.nodes.equals(fit.model.nodes)
    assert distributed_fit.history.rounds == fit.history.rounds


def make_shared_signals(spark, tickers: str) -> Signals:
    """Build examples where all tickers except ``B`` share signal ``a``. ``C`` starts late, so its first lags are 0."""
    replicated_df = examples(spark, 3, "A").rows.withColumn(
        "ticker", F.explode(F.lit(sorted(set(tickers) - {"B"})))
    )
    ticker_signal = F.pmod(F.xxhash64("ticker", "hour_ts"), F.lit(9)).cast("double")
    df = replicated_df.withColumn(
        "signals", F.array(F.col("signals")[0], ticker_signal, F.lit(0.0))
    )
    df = df.where("ticker != 'C' OR hour_ts >= '2019-01-05'").union(
        examples(spark, 3, "B").rows
    )
    return Signals(df, ("ticker",), ("a", "b", "flat"), LAGS, frozenset(["a", "flat"]))


@pytest.mark.parametrize("subtree_bytes", [0, 8_000, tasks.SUBTREE_BYTES])
def test_declaring_shared_signals_does_not_change_model(spark, subtree_bytes):
    signals = make_shared_signals(spark, "ABCDE")
    params = replace(PARAMS, max_rounds=3)
    baseline_fit = boosting.fit(
        replace(signals, shared=frozenset()), 3, params, n_tasks=1
    )
    shared_fit = boosting.fit(signals, 3, params, 2, subtree_bytes)
    assert shared_fit.model.nodes.equals(baseline_fit.model.nodes)
    assert shared_fit.history.rounds == baseline_fit.history.rounds


def test_deduplicating_shared_signals_reduces_scans_per_round(spark, monkeypatch):
    original_scan, scanned_rounds = boosting._scan, []

    def spy_scan(*args):
        scanned_rounds.append(args[-1].number)
        return original_scan(*args)

    monkeypatch.setattr(boosting, "_scan", spy_scan)
    signals = replace(make_shared_signals(spark, "ABCDEFGHIJKL"), lags=24)
    # Without deduplication, the 72 features of the 7,704 training rows would take 555 kB.
    boosting.fit(
        signals,
        3,
        replace(PARAMS, max_rounds=2, row_share=1, feature_share=1),
        1,
        450_000,
    )
    assert scanned_rounds == [1, 2, 3]


def test_deeper_tree_levels_read_only_cached_round_sample(spark, fit, monkeypatch):
    df_class = type(fit.segments)
    rounds_read = []
    cached_dfs = []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        mapped_df = original_map_in_arrow(df, func, schema)
        if "margins" in df.columns:
            rounds_read.append(func.__self__.number)
            assert not any(
                previous_df.storageLevel.useMemory for previous_df in cached_dfs
            )
            cached_dfs.append(mapped_df)
        return mapped_df

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    level_wise_fit = boosting.fit(
        examples(spark, 3), 3, PARAMS, n_tasks=2, subtree_bytes=0
    )
    assert rounds_read == [1, 1, 2, 3, 4, 5, 6, 7]
    assert not any(df.storageLevel.useMemory for df in cached_dfs)
    assert level_wise_fit.model.nodes.equals(fit.model.nodes)


@pytest.mark.parametrize("subtree_bytes", [6_000, tasks.SUBTREE_BYTES])
def test_chunking_sample_does_not_change_model(spark, fit, monkeypatch, subtree_bytes):
    monkeypatch.setattr(tasks, "PIECE_BYTES", 1_000)
    chunked_fit = boosting.fit(examples(spark, 3), 3, PARAMS, 1, subtree_bytes)
    assert chunked_fit.model.nodes.equals(fit.model.nodes)
    assert chunked_fit.history.rounds == fit.history.rounds


@pytest.mark.parametrize(("n_classes", "metric"), [(2, AUC), (3, ERROR)])
def test_small_dataset_matches_distributed_fit_without_per_round_jobs(
    spark, monkeypatch, n_classes, metric
):
    signals = examples(spark, n_classes)
    params = replace(PARAMS, metric=metric, max_rounds=50, patience=2)
    distributed_fit = boosting.fit(signals, n_classes, params, n_tasks=2)
    monkeypatch.setattr(
        boosting, "_scan", lambda *_: pytest.fail("a round ran as a job of its own")
    )
    single_task_fit = boosting.fit(signals, n_classes, params)
    assert single_task_fit.model.nodes.equals(distributed_fit.model.nodes)
    assert collect_sorted(single_task_fit.history_table()) == collect_sorted(
        distributed_fit.history_table()
    )


def test_large_unbalanced_tree_is_built_in_one_scan_without_per_level_copies():
    n_hours, n_signals = 500_000, 64
    is_rare = (
        np.random.default_rng(0).integers(0, 50, (n_hours + 1, n_signals), np.uint8)
        == 0
    )
    is_event = is_rare[1:, :8].any(axis=1)
    arrays = {
        "class_counts": np.column_stack([~is_event, is_event]),
        "held_out": np.zeros(n_hours, bool),
        "bins": is_rare,
        "margins": np.zeros(n_hours),
    }
    encoded_batch = pa.record_batch(
        {"seed": [0], **{name: [values.tobytes()] for name, values in arrays.items()}}
    )
    params = replace(PARAMS, max_depth=8, row_share=1, feature_share=1)
    boosting_round = tasks.BoostingRound(
        tasks.TrainingContext(params, 2, 1, np.zeros((n_signals, 1)), max_count=1),
        1,
        [],
    )
    parts = list(boosting_round.parts([encoded_batch]))

    tracemalloc.start()
    try:
        splits = pa.Table.from_batches(boosting_round.findings(parts)).drop_columns(
            "metrics"
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    boosting_round.enter(tasks.Split(**split) for split in splits.to_pylist())
    assert not boosting_round.open_nodes and set(range(8)) <= set(
        boosting_round.trees.feature[0]
    )
    assert peak_bytes < 2.5 * sum(part.nbytes for part in parts)


def test_large_fit_task_count_rounds_up_to_multiple_of_cores(spark, fit):
    n_cores = spark.sparkContext.defaultParallelism
    hours_per_task = boosting.MAX_BYTES_PER_TASK // (
        len(fit.examples.names) + boosting.WORKING_BYTES_PER_HOUR
    )
    task_counts = [
        boosting._estimate_task_count(fit.examples, min_tasks * hours_per_task)
        for min_tasks in (n_cores, n_cores + 1, 2 * n_cores)
    ]
    assert task_counts == [n_cores, 2 * n_cores, 2 * n_cores]


def test_temp_files_do_not_accumulate_across_rounds(spark, monkeypatch):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    roots = [get_shared_folder(spark), *local_dirs]

    def list_data_files() -> set[str]:
        entries = (
            (folder, name)
            for root in roots
            for folder, _, names in os.walk(root)
            for name in names
        )
        return {
            f"{folder}/{name}"
            for folder, name in entries
            if name.startswith("part-") or name.endswith(".data")
        }

    original_scan = boosting._scan
    initial_files = list_data_files()
    file_counts = []

    def spy_scan(*args):
        file_counts.append(len(list_data_files() - initial_files))
        return original_scan(*args)

    monkeypatch.setattr(boosting, "_scan", spy_scan)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 1)
    boosting.fit(
        examples(spark, 3), 3, replace(PARAMS, max_rounds=10, patience=10), n_tasks=2
    )
    assert min(file_counts[-3:]) <= file_counts[0]


def test_held_out_rows_are_excluded_from_training(spark, fit):
    assert boosting.fit(
        examples(spark, 3, spoil_held_out=True), 3, PARAMS
    ).model.nodes.equals(fit.model.nodes)


def test_held_out_scores_skip_training_segments(fit):
    has_held_out_rows = F.array_contains("hours.held_out", True)
    guarded_history = F.when(has_held_out_rows, F.col("history")).otherwise(
        F.raise_error("a train segment was scored")
    )
    guarded_fit = replace(
        fit, segments=fit.segments.withColumn("history", guarded_history)
    )
    assert_same_rows(guarded_fit.held_out_scores(), fit.scores().where("held_out"))


def test_weighted_examples_match_duplicated_examples(spark):
    params = replace(PARAMS, max_rounds=3, row_share=1)
    base_signals = examples(spark, 2, ["A"])
    duplicated = base_signals.transform(
        lambda df: df.union(df.withColumn("ticker", F.lit("copy")))
    )
    weighted = base_signals.transform(
        lambda df: df.withColumn(
            "class_counts", F.transform("class_counts", lambda n: n * 2)
        )
    )
    np.testing.assert_allclose(
        *(
            boosting.fit(signals, 2, params).model.nodes["value"]
            for signals in (weighted, duplicated)
        )
    )


def test_history_matches_error_of_model_truncated_at_each_round(fit):
    history = collect_sorted(fit.history_table())
    assert [row[:3] for row in history] == [
        (number, 2 * N_TRAIN, 2 * (N_HOURS - N_TRAIN)) for number in range(1, 7)
    ]
    for round_no in (1, 5):
        truncated_model = replace(
            fit.model, params=replace(PARAMS, scoring_rounds=round_no)
        )
        probs, one_hot, held_out = columns(
            truncated_model.score(fit.examples), "probs", "class_counts", "held_out"
        )
        misclassified = probs.argmax(axis=1) != one_hot.argmax(axis=1)
        assert history[round_no - 1][3:5] == pytest.approx(
            (misclassified[~held_out].mean(), misclassified[held_out].mean())
        )
    assert history[-1][4] < 0.3


def test_saved_model_keeps_all_rounds_and_scores_with_first_fifty(spark, tmp_path):
    signals = examples(spark, 3, ["A"])
    params = replace(PARAMS, max_rounds=53, patience=53)
    boosting.fit(signals, 3, params).model.save(spark, f"{tmp_path}/all")
    loaded_model = Model.load(spark, f"{tmp_path}/all")
    assert set(loaded_model.nodes["round_no"].to_pylist()) == set(range(1, 54))
    expected_df = per_series.fit_and_score(
        signals, 3, replace(params, max_rounds=50), f"{tmp_path}/fifty"
    )
    assert_same_rows(loaded_model.score(signals), expected_df)


@pytest.mark.parametrize("unsliced_rows", [metrics.UNSLICED_ROWS, 0])
def test_training_stops_early_when_held_out_auc_plateaus(
    spark, monkeypatch, unsliced_rows
):
    monkeypatch.setattr(metrics, "UNSLICED_ROWS", unsliced_rows)
    early_stopped_fit = boosting.fit(
        examples(spark, 2), 2, replace(PARAMS, metric=AUC, max_rounds=50, patience=2)
    )
    held_out_aucs = [auc for _, auc in early_stopped_fit.history.rounds]
    assert (
        len(held_out_aucs)
        == np.argmax(held_out_aucs) + 3
        == max(early_stopped_fit.model.nodes["round_no"].to_pylist())
    )
    probs, one_hot, held_out = columns(
        early_stopped_fit.scores(), "probs", "class_counts", "held_out"
    )
    assert held_out_aucs[-1] == pytest.approx(
        pairwise_auc(probs[held_out, 1], one_hot[held_out, 1])
    )


@pytest.mark.parametrize(
    ("errors", "n_rounds", "best_round"),
    [([5, 4, 4, 5, 1, 1], 4, 2), ([5, 6, 4, 5, 3, 2], 6, 6), ([None] * 6, 3, 1)],
)
def test_patience_resets_only_on_strict_improvement(errors, n_rounds, best_round):
    history = tasks.TrainingHistory(replace(PARAMS, patience=2))
    while not history.finished:
        history.record(None, errors[len(history.rounds)])
    assert (len(history.rounds), history.best_round) == (n_rounds, best_round)


def test_loaded_model_reproduces_scores_and_rejects_mismatched_features(
    spark, fit, tmp_path
):
    fit.model.save(spark, str(tmp_path))
    loaded_model = Model.load(spark, str(tmp_path))
    assert_same_rows(loaded_model.score(fit.examples), fit.scores())
    for mismatched_signals in (
        fit.examples.only(["b", "a", "flat"]),
        fit.examples.only(["a"]),
        replace(fit.examples, lags=2),
    ):
        with pytest.raises(FeatureMismatchError):
            loaded_model.score(mismatched_signals)


def test_top_features_are_ranked_by_split_count(spark, fit):
    split_features = [
        fit.model.feature_names[feature]
        for feature in fit.model.nodes["feature"].to_pylist()
        if feature >= 0
    ]
    expected = sorted(
        set(split_features), key=lambda name: (-split_features.count(name), name)
    )[:4]
    assert "a_2" in split_features and not any(
        name.startswith("flat") for name in split_features
    )
    assert collect_sorted(fit.model.top_features(spark, 4)) == [
        (rank, name, name[0], int(name[2]), split_features.count(name))
        for rank, name in enumerate(expected, 1)
    ]


def test_per_ticker_model_matches_standalone_fit(spark, tmp_path):
    class_counts = F.when(F.col("ticker") == "C", F.lit([0, 0, 1])).otherwise(
        F.col("class_counts")
    )
    signals = examples(spark, 3, "ABC").transform(
        lambda df: df.withColumn("class_counts", class_counts)
    )
    scored_df = per_series.fit_and_score(signals, 3, PARAMS, str(tmp_path))

    standalone_fit = boosting.fit(examples(spark, 3, "B"), 3, PARAMS)
    assert_same_rows(scored_df.where("ticker = 'B'"), standalone_fit.scores())
    assert_same_rows(
        per_series.load(spark, str(tmp_path), "B").score(standalone_fit.examples),
        standalone_fit.scores(),
    )
    assert (
        columns(scored_df.where("ticker = 'C'"), "probs")[0].argmax(axis=1) == 2
    ).all()


@pytest.mark.parametrize(
    "change",
    [{"max_depth": 0}, {"row_share": 0}, {"learning_rate": 1.1}, {"metric": "gain"}],
)
def test_rejects_invalid_hyperparameters(change):
    with pytest.raises(ValueError, match="invalid model settings"):
        replace(PARAMS, **change)
