"""Distributed training of a single model, tracking the held-out metric after each round.

MLlib's boosted trees support only binary classification and have neither patience-based early stopping nor warm
starts, so this module implements the boosting loop as Spark jobs:

1. Each signal's bin bounds are computed with aggregations and window functions.
2. Segments of hours are partitioned across tasks at one byte per signal value. The lag matrix is never materialized.
   From the first checkpoint on, each task stores a single copy of the signals shared by its series.
3. For each tree level, tasks build gradient histograms per node, a shuffle by node merges them, and only the
   selected splits are collected. Once a node is small enough, its rows are shuffled instead of its histograms, and
   the receiving task builds the rest of the subtree (Panda et al. 2009). Signals shared by all series are aggregated
   and shuffled once per hour rather than once per series and hour.
4. Gradients are recomputed every round. The root-level scan also adds the latest trees to the stored margins and
   evaluates the model. Margins are checkpointed every few rounds, so losing an executor costs one task retry.
5. If a round needs multiple scans, its sample is cached with its gradients, and deeper levels read only the cache.
6. Shuffle files, samples and checkpoints are freed when no longer needed, so disk usage does not grow across rounds.

Data that Spark has aggregated to fit in a single subtree task, such as hourly counts, takes a few milliseconds per
round. In that case all rounds run in one job, since the overhead of a job per round would dominate the runtime.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalcast.models import tasks
from signalcast.models.model import Model
from signalcast.models.params import AUC, BoostingParams
from signalcast.operators import metrics
from signalcast.operators.lags import Signals
from signalcast.operators.rows import create_literal_df
from signalcast.session import run_concurrently
from signalcast.storage.workspace import (
    LoopCheckpoint,
    collect_and_free,
    materialize_and_free,
)

# Each task emits one histogram per node, so large tasks are preferred, but a task's data must still fit in memory.
MIN_HOURS_PER_TASK = 2_000
MAX_BYTES_PER_TASK = 128 * 2**20
WORKING_BYTES_PER_HOUR = 200

# Between checkpoints, each scan re-evaluates up to this many rounds of trees, which is cheaper than rewriting the data.
ROUNDS_PER_CHECKPOINT = 8

# Maximum number of upstream tasks whose histograms are merged by a single task.
MERGE_FAN_IN = 64

# Candidate bin bounds are rounded to this many significant bits to limit their cardinality per signal.
BOUND_BITS = 10


def compute_bin_bounds(
    examples: Signals, max_bins: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(signal, bounds)`` with the quantiles of each signal over the training rows, grouped by ``keys``.

    All lags of a signal share its bounds. Values are rounded up and counted instead of using a quantile sketch, so
    the bounds do not depend on the partitioning.
    """
    value = F.col("value")
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.abs(value))) - BOUND_BITS)
    rounded = F.coalesce(F.ceil(F.try_divide(value, step)) * step, value).alias("bound")
    value_counts = (
        examples.rows.where(~F.col("held_out"))
        .select(*keys, F.posexplode("signals").alias("signal", "value"))
        .groupBy(*keys, "signal", rounded)
        .count()
    )
    signal_window = Window.partitionBy(*keys, "signal")
    cum_count = F.sum("count").over(signal_window.orderBy("bound"))
    total = F.sum("count").over(signal_window)
    is_bin_edge = F.floor(cum_count * max_bins / total) > F.floor(
        (cum_count - F.col("count")) * max_bins / total
    )
    is_low_cardinality = F.count("*").over(signal_window) <= max_bins
    bounds = value_counts.withColumn(
        "chosen", (is_bin_edge | is_low_cardinality) & (cum_count < total)
    ).where("chosen")
    return bounds.groupBy(*keys, "signal").agg(
        F.sort_array(F.collect_list("bound")).alias("bounds")
    )


def training_columns(examples: Signals) -> list:
    """Return the segment columns used in training. The per-segment seed makes row sampling independent of partitioning."""
    return [
        F.xxhash64(*examples.keys, "segment").alias("seed"),
        "hours.class_counts",
        "hours.held_out",
        "history",
    ]


@dataclass(frozen=True)
class FitResult:
    """A trained model and its training history."""

    model: Model
    history: tasks.TrainingHistory
    n_train: int
    n_test: int
    examples: Signals
    segments: DataFrame

    def scores(self) -> DataFrame:
        """Return the training and held-out rows with their predicted ``probs``."""
        return self.model.score(self.examples, self.segments)

    def held_out_scores(self) -> DataFrame:
        """Return the held-out rows with their predicted ``probs``, skipping segments with no held-out rows."""
        held_out_segments = self.segments.where(
            F.array_contains("hours.held_out", True)
        )
        return self.model.score(self.examples, held_out_segments).where("held_out")

    def history_table(self) -> DataFrame:
        """Return one row per round with the model's train and test metrics as of that round."""
        metric = self.model.params.metric
        rows = [
            (
                round_no,
                self.n_train,
                self.n_test,
                *round_metrics,
                round_no == self.history.best_round,
            )
            for round_no, round_metrics in enumerate(self.history.rounds, 1)
        ]
        metric_fields = f"train_{metric} double, test_{metric} double"
        schema = f"round_no int, n_train bigint, n_test bigint, {metric_fields}, is_best boolean"
        return create_literal_df(self.segments.sparkSession, rows, schema)


def _estimate_task_count(examples: Signals, n_hours: int) -> int:
    """Choose a task count based on memory and cores. Counts above the core count round up to a multiple to avoid idle cores."""
    n_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    min_tasks_for_memory = math.ceil(
        n_hours * (len(examples.names) + WORKING_BYTES_PER_HOUR) / MAX_BYTES_PER_TASK
    )
    if min_tasks_for_memory > n_cores:
        return math.ceil(min_tasks_for_memory / n_cores) * n_cores
    return max(
        1, min(n_cores, math.ceil(n_hours / MIN_HOURS_PER_TASK)), min_tasks_for_memory
    )


class _RoundSample:
    """The current round's sample, cached if the current or previous round needs multiple scans."""

    def __init__(self) -> None:
        self._cached, self._went_deeper = None, False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._free()

    def parts(self, encoded: DataFrame, current: tasks.BoostingRound) -> DataFrame:
        """Return each task's partial results for the open nodes and the metrics."""
        was_multi_scan, self._went_deeper = self._went_deeper, not current.at_roots
        if current.at_roots:
            self._free()
            if not was_multi_scan:
                return encoded.mapInArrow(current.parts, tasks.PARTIAL_SCHEMA)
        if self._cached is None:
            self._cached = encoded.mapInArrow(
                current.draw, tasks.PARTIAL_SCHEMA
            ).cache()
        active_sample = (
            self._cached
            if current.at_roots
            else self._cached.where(F.col("slot").isin(current.open_outputs))
        )
        return active_sample.mapInArrow(current.divide, tasks.PARTIAL_SCHEMA)

    def _free(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None


def _scan(
    n_tasks: int,
    n_hours: int,
    sample: _RoundSample,
    encoded: DataFrame,
    current: tasks.BoostingRound,
) -> list[dict]:
    """Compute the results for a round's open nodes in one pass over the data or the round's sample."""
    metric_results = []
    if (
        current.measuring
        and current.problem.params.metric == AUC
        and n_hours > metrics.UNSLICED_ROWS
    ):
        auc_scores = metrics.roc_auc(
            encoded.mapInArrow(current.cases, tasks.CASE_SCHEMA), ["held_out"]
        )
        auc_by_split = dict(collect_and_free(auc_scores.select("held_out", "auc")))
        metric_results, current.measuring = [
            {"metrics": [auc_by_split.get(0), auc_by_split.get(1)]}
        ], False

    partials = sample.parts(encoded, current)
    n_slots = len(current.open_nodes)
    n_reducers = min(n_slots, encoded.sparkSession.sparkContext.defaultParallelism)
    n_sources = n_tasks
    source_id = F.spark_partition_id()
    while n_sources > MERGE_FAN_IN:
        n_sources = math.ceil(n_sources / MERGE_FAN_IN)
        keyed_partials = partials.withColumn(
            "merger", (source_id % n_sources * n_reducers + F.col("slot") % n_reducers)
        )
        shuffled_partials = keyed_partials.repartitionById(
            n_sources * n_reducers, "merger"
        ).sortWithinPartitions("slot")
        partials = shuffled_partials.mapInArrow(tasks.merge_parts, tasks.PARTIAL_SCHEMA)
        source_id = F.floor(F.spark_partition_id() / n_reducers).cast("int")
    partials_by_slot = partials.repartitionById(
        n_reducers, "slot"
    ).sortWithinPartitions("slot")
    node_results = collect_and_free(
        partials_by_slot.mapInArrow(current.findings, tasks.NODE_RESULT_SCHEMA)
    )
    return metric_results + [row.asDict() for row in node_results]


def _advance(
    state: LoopCheckpoint, encoded: DataFrame, current: tasks.BoostingRound
) -> DataFrame:
    return state.store(encoded.mapInArrow(current.advance, tasks.ENCODED_SCHEMA))


def _fits_in_one_task(examples: Signals, n_hours: int, subtree_bytes: int) -> bool:
    """Return whether the full feature matrix fits in a single subtree task."""
    n_bytes = n_hours * (examples.n_features + WORKING_BYTES_PER_HOUR)
    return 0 < n_bytes <= subtree_bytes and n_hours <= metrics.UNSLICED_ROWS


def _boost_in_one_job(
    context: tasks.TrainingContext, binned: DataFrame
) -> tuple[tasks.TrainingHistory, pa.Table]:
    schema = f"{tasks.NODE_SCHEMA}, metrics array<double>"
    nodes_with_metrics = (
        binned.repartition(1)
        .mapInArrow(partial(tasks.measured_nodes, context), schema)
        .toArrow()
    )
    metrics_by_round = dict(
        zip(
            nodes_with_metrics["round_no"].to_pylist(),
            nodes_with_metrics["metrics"].to_pylist(),
        )
    )
    history = tasks.TrainingHistory(context.params)
    for round_no in sorted(metrics_by_round):
        history.record(*metrics_by_round[round_no])
    return history, nodes_with_metrics.drop_columns("metrics")


def fit(
    examples: Signals,
    n_classes: int,
    params: BoostingParams,
    n_tasks: int | None = None,
    subtree_bytes: int = tasks.SUBTREE_BYTES,
) -> FitResult:
    """Train a model on ``examples``, whose rows must include ``class_counts`` and ``held_out``.

    ``class_counts`` is the number of examples of each class that share the row's features. Held-out rows are used
    only for early stopping, never for fitting. ``n_tasks`` and ``subtree_bytes`` affect performance but not the model.
    """
    if not examples.names:
        raise ValueError("a model needs at least one signal")
    if params.metric == AUC and n_classes != 2:
        raise ValueError("only a two-class model can stop on its ROC area")
    spark = examples.rows.sparkSession
    segments = materialize_and_free(examples.segments())
    examples = examples.read_from(segments)

    weight = F.aggregate(
        "class_counts", F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    agg_exprs = (
        F.count("*"),
        F.sum(weight),
        F.sum(F.when(F.col("held_out"), weight)),
        F.max(weight),
    )
    stats = examples.rows.agg(*agg_exprs).fillna(0)
    signal_bounds = compute_bin_bounds(examples, params.max_bins)
    (n_hours, n_examples, n_test, max_count), bounds = run_concurrently(
        spark, [stats.first, signal_bounds.collect]
    )
    use_single_job = not n_tasks and _fits_in_one_task(examples, n_hours, subtree_bytes)
    n_tasks = (
        1 if use_single_job else n_tasks or _estimate_task_count(examples, n_hours)
    )
    cuts = tasks.build_cut_matrix(bounds, len(examples.names), params.max_bins)
    shared_indices = tuple(
        index for index, name in enumerate(examples.names) if name in examples.shared
    )
    context = tasks.TrainingContext(
        params,
        n_classes,
        examples.lags,
        cuts,
        subtree_bytes // n_tasks,
        shared_indices,
        max_count,
    )

    binned = segments.select(*training_columns(examples)).mapInArrow(
        context.encode, tasks.ENCODED_SCHEMA
    )
    if use_single_job:
        history, nodes = _boost_in_one_job(context, binned)
    else:
        with LoopCheckpoint(spark) as state, _RoundSample() as sample:
            encoded = state.store(binned.repartition(n_tasks))
            scan = partial(_scan, n_tasks, n_hours, sample)
            history, nodes = tasks.run_boosting(
                context, encoded, scan, partial(_advance, state), ROUNDS_PER_CHECKPOINT
            )
    model = Model(examples.names, examples.lags, n_classes, params, nodes)
    return FitResult(model, history, n_examples - n_test, n_test, examples, segments)
