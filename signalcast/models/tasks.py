"""Executor-side training and scoring for one partition of segments. Input and output are Arrow batches."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from signalcast.models import trees
from signalcast.models.params import AUC, BoostingParams
from signalcast.models.trees import (
    LEAF,
    FeatureSubset,
    NodeKey,
    TrainingRows,
    Split,
    Trees,
)

Batches = Iterable[pa.RecordBatch]
Encoded = TypeVar("Encoded")

ENCODED_SCHEMA = (
    "seed bigint, shared_digest binary, class_counts binary, held_out binary, bins binary, "
    "shared_bins binary, margins binary"
)
PARTIAL_SCHEMA = "slot int, sums binary, slopes binary, bins binary, moments binary, shared_bins binary, cases binary"
# Columns that are concatenated when partial aggregates are merged.
PARTIAL_FIELDS = (*TrainingRows._fields, "cases")
# Each result row holds either a split or the train and held-out ``metrics``.
NODE_RESULT_SCHEMA = (
    "output bigint, node bigint, feature bigint, last_left_bin bigint, "
    "value double, left_value double, right_value double, metrics array<double>"
)
CASE_SCHEMA = "held_out double, score double, positives double, negatives double"
NODE_SCHEMA = "round_no bigint, output bigint, node bigint, feature int, threshold double, value double"

# If a node's rows fit within this size, they are sent to a single task that builds the entire subtree.
SUBTREE_BYTES = 128 * 2**20

# Approximate chunk size in which a task builds and reads its partition of a round's sample.
PIECE_BYTES = 2 * 2**20


def _flatten_to_numpy(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _binary_to_numpy(column: pa.Array, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Return a zero-copy view of a binary column's concatenated values."""
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], dtype)


@dataclass(frozen=True)
class TrainingContext:
    """Configuration shared by all tasks in a training run.

    ``cuts`` holds each signal's upper bin bounds, padded with infinity. A task emits its rows for a node if they
    fit in ``part_bytes``, and only their histogram otherwise. ``shared`` lists the signals that series may have
    in common, and ``max_count`` is the maximum number of examples per hour.
    """

    params: BoostingParams
    n_classes: int
    lags: int
    cuts: np.ndarray
    part_bytes: int = SUBTREE_BYTES
    shared: tuple[int, ...] = ()
    max_count: int = np.iinfo(np.int64).max

    @property
    def n_signals(self) -> int:
        return len(self.cuts)

    @property
    def own(self) -> np.ndarray:
        """The indices of the signals that are not ``shared``."""
        return np.delete(np.arange(self.n_signals), list(self.shared))

    @property
    def count_type(self) -> np.dtype:
        """The smallest signed dtype that can hold an hour's example count."""
        return np.min_scalar_type(-self.max_count - 1)

    @property
    def slope_type(self) -> type:
        """The smallest dtype that holds an hour's gradient and Hessian exactly. Sums always use ``complex128``."""
        is_exact = self.max_count / trees.DERIVATIVE_STEP <= 2 ** (
            np.finfo(np.float32).nmant + 1
        )
        return np.complex64 if is_exact else np.complex128

    def encode(self, segments: Batches) -> Iterator[pa.RecordBatch]:
        """Bin each segment's ``history`` into one byte per value and initialize its margins to 0.

        Segments get the same ``shared_digest`` if their shared signals have identical bins for every hour.
        """
        for batch in segments:
            values = _flatten_to_numpy(batch["history"]).reshape(-1, self.n_signals)
            bins = np.column_stack(
                [
                    np.searchsorted(*pair).astype(np.uint8)
                    for pair in zip(self.cuts, values.T)
                ]
            )
            n_rows = batch["history"].value_lengths().to_numpy() // self.n_signals
            n_hours = n_rows - self.lags
            shared_bins = _pack_by_segment(bins[:, list(self.shared)], n_rows)
            digests = [
                hashlib.sha256(segment_bins).digest()
                for segment_bins in shared_bins.to_pylist()
            ]
            counts = (
                _flatten_to_numpy(batch["class_counts"].flatten())
                .astype(self.count_type)
                .reshape(-1, self.n_classes)
            )
            yield pa.record_batch(
                {
                    "seed": batch["seed"],
                    "shared_digest": pa.array(digests, pa.binary()),
                    "class_counts": _pack_by_segment(counts, n_hours),
                    "held_out": _pack_by_segment(
                        _flatten_to_numpy(batch["held_out"]), n_hours
                    ),
                    "bins": _pack_by_segment(bins[:, self.own], n_rows),
                    "shared_bins": shared_bins,
                    "margins": _pack_by_segment(
                        np.zeros((len(counts), trees.n_outputs(self.n_classes))),
                        n_hours,
                    ),
                }
            )


def _to_binary_array(data: bytes, lengths: np.typing.ArrayLike) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array whose values have the given ``lengths``."""
    offsets = pa.array(
        np.cumulative_sum(lengths, dtype=np.int64, include_initial=True), pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def _pack_by_segment(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return _to_binary_array(rows.tobytes(), sizes * rows[:1].nbytes)


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value and the dictionary code of every value."""
    codes = values.dictionary_encode().indices.to_numpy().astype(np.intp)
    return np.unique(codes, return_index=True)[1], codes


class _Shard:
    """A task's encoded segments as arrays with one entry per hour. ``bins`` has one row per signal."""

    def __init__(
        self,
        problem: TrainingContext,
        batch: pa.RecordBatch,
        unapplied: Sequence[Trees],
    ) -> None:
        self.batch = batch
        self.problem = problem
        self.params = problem.params
        self.unapplied = unapplied
        self.sizes = pc.binary_length(batch["held_out"]).to_numpy()
        self.starts = trees.get_feature_offsets(self.sizes, problem.lags)
        self.counts = _binary_to_numpy(
            batch["class_counts"], problem.count_type
        ).reshape(-1, problem.n_classes)
        self.held_out = _binary_to_numpy(batch["held_out"], bool)
        self.bins = np.empty(
            (problem.n_signals, (self.sizes + problem.lags).sum()), np.uint8
        )
        if problem.shared:
            self.leaders, self.groups = _factorize(batch["shared_digest"])
            blocks = [
                self._shared_block(segment_index)
                for segment_index in self.leaders.tolist()
            ]
            np.concatenate(
                [blocks[group] for group in self.groups.tolist()], axis=1, out=self.bins
            )
        self.bins[problem.own] = (
            _binary_to_numpy(batch["bins"], np.uint8).reshape(self.bins.shape[1], -1).T
        )

    def _shared_block(self, segment_index: int) -> np.ndarray:
        """Build a segment's slice of ``bins`` with only the shared signals populated."""
        shared = list(self.problem.shared)
        block = np.zeros(
            (self.problem.n_signals, self.sizes[segment_index] + self.problem.lags),
            np.uint8,
        )
        block[shared] = (
            _binary_to_numpy(
                self.batch["shared_bins"].slice(segment_index, 1), np.uint8
            )
            .reshape(-1, len(shared))
            .T
        )
        return block

    def distinct_shared_bins(self) -> pa.Array:
        """Deduplicate ``shared_bins``, keeping the value only for the task's first segment with each digest."""
        keep_mask = np.zeros(len(self.sizes), bool)
        keep_mask[self.leaders if self.problem.shared else []] = True
        return pc.if_else(keep_mask, self.batch["shared_bins"], b"")

    def margins(self) -> np.ndarray:
        """Return the stored margins updated with the ``unapplied`` rounds."""
        stored_margins = _binary_to_numpy(self.batch["margins"], float).reshape(
            len(self.starts), -1
        )
        return trees.update_margins(
            stored_margins, self.unapplied, self.bins, self.starts
        )

    def sample(self, round_no: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Subsample a round's training rows using per-segment seeds. Return hour indices, class counts and moments.

        A row's moment is the index of the task's first hour with the same shared features. Rows are sorted by it.
        """
        seeds = self.batch["seed"].to_numpy().view(np.uint64)
        segment_ends = self.sizes.cumsum()
        segment_starts = segment_ends - self.sizes
        counts = self.counts.copy()
        counts[np.flatnonzero(self.held_out)] = 0
        cells = np.flatnonzero(counts != 0)
        sampled_counts = counts.take(cells)
        cell_ends = cells.searchsorted(segment_ends * self.problem.n_classes).tolist()
        for seed, start, end in zip(seeds.tolist(), [0, *cell_ends], cell_ends):
            if start < end:
                # A scalar trial count gives the same draws as a constant array and is much faster.
                trials = 1 if self.problem.max_count == 1 else sampled_counts[start:end]
                rng = np.random.default_rng([self.params.seed, round_no, seed])
                sampled_counts[start:end] = rng.binomial(
                    trials, self.params.row_share, end - start
                )
        counts.put(cells, sampled_counts)
        hours = np.flatnonzero(trees.row_sums(counts) > 0)
        if not self.problem.shared:
            return hours, counts.take(hours, 0), np.zeros_like(hours)
        moments = hours + (
            segment_starts[self.leaders[self.groups]] - segment_starts
        ).repeat(self.sizes).take(hours)
        moments, hours = np.divmod(np.sort(moments * len(counts) + hours), len(counts))
        return hours, counts.take(hours, 0), moments

    def gather(self, hours: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the bins of the given ``features``, with one row per entry in ``hours``."""
        starts = self.starts.take(hours)
        feature_bins = np.empty((len(hours), len(features)), np.uint8)
        lags, signals = np.divmod(features, self.problem.n_signals)
        for column, lag, signal in zip(feature_bins.T, lags.tolist(), signals.tolist()):
            column[:] = self.bins[signal, lag:].take(starts)
        return feature_bins

    def rows(
        self,
        hours: np.ndarray,
        moments: np.ndarray,
        derivatives: np.ndarray,
        features: FeatureSubset,
    ) -> TrainingRows:
        """Build training rows for a subset of a ``sample``, preserving its order."""
        is_first = np.diff(moments, prepend=-1) != 0
        shared_bins = self.gather(moments[is_first], features.shared)
        return TrainingRows(
            derivatives,
            self.gather(hours, features.own),
            is_first.cumsum() - 1,
            shared_bins,
        )

    def cases(self, probs: np.ndarray) -> np.ndarray:
        """Build ``CASE_SCHEMA`` evaluation rows: one per hour for AUC, else one per split with errors as positives."""
        if self.params.metric == AUC:
            return np.column_stack([self.held_out, probs[:, 1], self.counts[:, ::-1]])
        n_correct = self.counts.take(
            np.arange(0, self.counts.size, self.problem.n_classes)
            + probs.argmax(axis=1)
        )
        totals = (
            np.bincount(self.held_out, weights, 2)
            for weights in (trees.row_sums(self.counts) - n_correct, n_correct)
        )
        return np.column_stack([[0, 1], [0, 0], *totals])


def _compute_metric(name: str, cases: np.ndarray) -> float | None:
    rank = np.unique(cases[:, 1], return_inverse=True)[1]
    positives = np.bincount(rank, cases[:, 2])
    negatives = np.bincount(rank, cases[:, 3])
    if name == AUC:
        numerator = positives @ (negatives.cumsum() - negatives / 2)
        denominator = positives.sum() * negatives.sum()
    else:
        numerator = positives.sum()
        denominator = positives.sum() + negatives.sum()
    return float(numerator / denominator) if denominator else None


def _build_partial(slot: int, **arrays: bytes) -> pa.RecordBatch:
    buffers = dict.fromkeys(("sums", *PARTIAL_FIELDS), b"") | arrays
    columns = {
        name: _to_binary_array(data, [len(data)]) for name, data in buffers.items()
    }
    return pa.record_batch({"slot": pa.array([slot], pa.int32()), **columns})


def _packed_size(
    derivatives: np.ndarray, moments: np.ndarray, features: FeatureSubset
) -> int:
    """Return the ``_pack_rows`` output size in bytes for the given ``derivatives`` and sorted ``moments``."""
    n_moments = np.count_nonzero(np.diff(moments, prepend=-1))
    return (
        derivatives.nbytes
        + len(moments) * (len(features.own) + 1)
        + n_moments * len(features.shared)
    )


def _pack_rows(rows: TrainingRows) -> dict[str, bytes]:
    """Serialize rows sorted by moment for a partial aggregate, storing ``moments`` as a first-occurrence mask."""
    is_first = np.diff(rows.moments, prepend=-1) != 0
    compact_rows = rows._replace(
        moments=is_first, shared_bins=rows.shared_bins.take(rows.moments[is_first], 0)
    )
    return {name: values.tobytes() for name, values in compact_rows._asdict().items()}


def _unpack_rows(
    partial: dict, features: FeatureSubset, derivative_dtype: type
) -> TrainingRows:
    is_first = np.frombuffer(partial["moments"], bool)
    n_shared = len(features.shared)
    bins = np.frombuffer(partial["bins"], np.uint8).reshape(
        len(is_first), len(features.own)
    )
    shared_bins = np.frombuffer(partial["shared_bins"], np.uint8).reshape(
        np.count_nonzero(is_first), n_shared
    )
    return TrainingRows(
        np.frombuffer(partial["slopes"], derivative_dtype),
        bins,
        is_first.cumsum() - 1,
        shared_bins,
    )


def _deduplicate_timestamps(rows: TrainingRows) -> TrainingRows:
    """Deduplicate ``shared_bins`` rows merged from multiple tasks and remap ``moments`` to match."""
    first_indices, codes = _factorize(
        _pack_by_segment(rows.shared_bins, np.ones(len(rows.shared_bins), int))
    )
    return rows._replace(
        moments=codes.take(rows.moments), shared_bins=rows.shared_bins[first_indices]
    )


class _NodeAccumulator:
    """Buffers a task's rows for one node, falling back to a histogram once they exceed ``part_bytes``."""

    def __init__(
        self, problem: TrainingContext, slot: int, features: FeatureSubset
    ) -> None:
        self.problem = problem
        self.slot = slot
        self.features = features
        self.held, self.n_bytes, self.sums = [], 0, 0

    def add(self, rows: TrainingRows) -> None:
        self.held.append(rows)
        self.n_bytes += _packed_size(rows.slopes, rows.moments, self.features)
        while self.held and self.n_bytes > self.problem.part_bytes:
            self.sums += self.held.pop().sums(
                self.features, self.problem.params.max_bins
            )

    def parts(self) -> list[pa.RecordBatch]:
        return [
            _build_partial(self.slot, **_pack_rows(rows)) for rows in self.held
        ] or [_build_partial(self.slot, sums=self.sums.tobytes())]


def _merge_partials(parts: Batches) -> Iterator[dict]:
    for slot, group in groupby(
        (partial for batch in parts for partial in batch.to_pylist()),
        itemgetter("slot"),
    ):
        histogram, buffers = b"", {name: [] for name in PARTIAL_FIELDS}
        for partial in group:
            if partial["sums"]:
                histogram = (
                    np.frombuffer(partial["sums"])
                    + (np.frombuffer(histogram) if histogram else 0)
                ).tobytes()
            for name in PARTIAL_FIELDS:
                buffers[name].append(partial.pop(name))
        yield {
            "slot": slot,
            "sums": histogram,
            **{name: b"".join(buffers.pop(name)) for name in PARTIAL_FIELDS},
        }


def merge_parts(parts: Batches) -> Iterator[pa.RecordBatch]:
    """Merge consecutive partial aggregates with the same slot by summing histograms and concatenating rows."""
    return (_build_partial(**partial) for partial in _merge_partials(parts))


class BoostingRound:
    """One boosting round, which fits one tree per output to the gradients of the model so far.

    ``unapplied`` holds the most recent rounds, which the stored margins do not include yet. The root-level scan
    also evaluates the model so far, using the slot after those of the open nodes.
    """

    def __init__(
        self, problem: TrainingContext, round_no: int, unapplied: Sequence[Trees]
    ) -> None:
        self.problem = problem
        self.number = round_no
        self.unapplied = unapplied
        self.trees = Trees.blank(problem.n_classes, problem.params.max_depth)
        self.open_nodes: list[NodeKey] = [
            (output, 0) for output in range(len(self.trees.value))
        ]
        self.measuring = round_no > 1

    @property
    def at_roots(self) -> bool:
        return (0, 0) in self.open_nodes

    @property
    def open_outputs(self) -> list[int]:
        return sorted({output for output, _ in self.open_nodes})

    def enter(self, splits: Iterable[Split]) -> None:
        """Apply the splits at and below the open nodes, then open the children that still need expanding."""
        frontier = set()
        for split in sorted(splits):
            node = split[:2]
            frontier.discard(node)
            self.trees.value[node] = split.value
            if split.feature != LEAF:
                self.trees.feature[node], self.trees.threshold[node] = (
                    split.feature,
                    split.last_left_bin,
                )
                self.trees.value[split.output, split.children] = (
                    split.left_value,
                    split.right_value,
                )
            if split.opens_children(self.problem.params.max_depth):
                frontier.update((split.output, child) for child in split.children)
        self.open_nodes, self.measuring = sorted(frontier), False

    def _shards(self, encoded: Batches) -> list[_Shard]:
        batches = list(encoded)
        return (
            [_Shard(self.problem, pa.concat_batches(batches), self.unapplied)]
            if batches
            else []
        )

    def _features(self, output: int) -> FeatureSubset:
        problem = self.problem
        feature_indices = trees.sample_features(
            problem.params, problem.n_signals * problem.lags, self.number, output
        )
        return FeatureSubset(
            feature_indices,
            np.isin(feature_indices % problem.n_signals, problem.shared),
        )

    def draw(self, encoded: Batches) -> Iterator[pa.RecordBatch]:
        """Yield this task's sampled derivatives and features, with the output as ``slot``, then any evaluation rows."""
        for shard in self._shards(encoded):
            hours, counts, moments = shard.sample(self.number)
            probs = trees.margins_to_probabilities(shard.margins())
            sampled_probs = probs.T.take(hours, 1).T
            for output in self.open_outputs:
                derivatives = trees.compute_derivatives(
                    sampled_probs, counts, output
                ).astype(self.problem.slope_type, copy=False)
                features = self._features(output)
                n_chunks = (
                    1 + _packed_size(derivatives, moments, features) // PIECE_BYTES
                )
                for chunk in zip(
                    *(
                        np.array_split(values, n_chunks)
                        for values in (hours, moments, derivatives)
                    )
                ):
                    yield _build_partial(
                        output, **_pack_rows(shard.rows(*chunk, features))
                    )
            if self.measuring:
                yield _build_partial(
                    len(self.open_nodes), cases=shard.cases(probs).tobytes()
                )

    def divide(self, sample: Batches) -> Iterator[pa.RecordBatch]:
        """Yield this task's partial aggregates for each open node (``slot`` indexes ``open_nodes``) and the metrics."""
        for output, chunks in groupby(
            (chunk for batch in sample for chunk in batch.to_pylist()),
            itemgetter("slot"),
        ):
            if slots := {
                node: slot
                for slot, (tree, node) in enumerate(self.open_nodes)
                if tree == output
            }:
                features = self._features(output)
                accumulators = [
                    _NodeAccumulator(self.problem, slot, features)
                    for slot in slots.values()
                ]
                for chunk in chunks:
                    sampled_rows = _unpack_rows(
                        chunk, features, self.problem.slope_type
                    )
                    rows_per_node = self.trees.rows_at(
                        output, list(slots), sampled_rows, features
                    )
                    for accumulator, rows in zip(accumulators, rows_per_node):
                        accumulator.add(rows)
                yield from (
                    partial
                    for accumulator in accumulators
                    for partial in accumulator.parts()
                )
            elif self.measuring:
                yield from (
                    _build_partial(len(self.open_nodes), cases=chunk["cases"])
                    for chunk in chunks
                )

    def parts(self, encoded: Batches) -> Iterator[pa.RecordBatch]:
        """Run ``draw`` and ``divide`` in a single pass, for a sample that is not reused."""
        return self.divide(self.draw(encoded))

    def _splits(self, node: NodeKey, partial: dict) -> Iterable[Split]:
        params = self.problem.params
        features = self._features(node[0])
        rows = _deduplicate_timestamps(
            _unpack_rows(partial, features, self.problem.slope_type)
        )
        histogram = rows.sums(features, params.max_bins)
        if not partial["sums"]:
            return trees.grow_subtree(
                node,
                histogram,
                rows,
                np.arange(len(rows.slopes), dtype=np.int32),
                features,
                params,
            )
        histogram += np.frombuffer(partial["sums"], complex).reshape(histogram.shape)
        return [trees.find_best_split(node, histogram, features.numbers, params)]

    def findings(self, parts: Batches) -> Iterator[pa.RecordBatch]:
        """Reduce partial aggregates to splits or metrics, one slot at a time. ``parts`` must be sorted by slot."""
        types = [pa.int64()] * 4 + [pa.float64()] * 3 + [pa.list_(pa.float64())]
        schema = pa.schema(zip([*Split._fields, "metrics"], types))
        for partial in _merge_partials(parts):
            if partial["slot"] < len(self.open_nodes):
                results = [
                    split._asdict()
                    for split in self._splits(self.open_nodes[partial["slot"]], partial)
                ]
            else:
                cases, metric_name = (
                    np.frombuffer(partial["cases"]).reshape(-1, 4),
                    self.problem.params.metric,
                )
                results = [
                    {
                        "metrics": [
                            _compute_metric(metric_name, cases[cases[:, 0] == held_out])
                            for held_out in (0, 1)
                        ]
                    }
                ]
            yield pa.RecordBatch.from_pylist(results, schema)

    def cases(self, encoded: Batches) -> Iterator[pa.RecordBatch]:
        """Yield evaluation rows for the model so far. Used when there are too many to merge into one slot."""
        for shard in self._shards(encoded):
            cases = shard.cases(trees.margins_to_probabilities(shard.margins()))
            yield pa.record_batch(
                list(cases.T), ["held_out", "score", "positives", "negatives"]
            )

    def advance(self, encoded: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the segments with the unapplied rounds added to their margins.

        Shared signals are deduplicated, so these segments must stay in the same partition and in order.
        """
        for shard in self._shards(encoded):
            base_batch = shard.batch.drop_columns(["shared_bins", "margins"])
            shared_bins = shard.distinct_shared_bins()
            margins = _pack_by_segment(shard.margins(), shard.sizes)
            yield base_batch.append_column("shared_bins", shared_bins).append_column(
                "margins", margins
            )

    def nodes(self) -> pa.Table:
        """Return this round's tree nodes, with thresholds converted from bin indices to signal values."""
        feature = self.trees.feature
        exists = np.ones(feature.shape, bool)
        exists[:, 1:] = np.repeat(
            feature[:, : feature.shape[1] // 2] != LEAF, 2, axis=1
        )
        index = np.nonzero(exists)
        thresholds = self.problem.cuts[
            feature[index] % self.problem.n_signals,
            self.trees.threshold[index].astype(np.intp),
        ]
        return pa.table(
            {
                "round_no": np.full(len(thresholds), self.number),
                "output": index[0],
                "node": index[1],
                "feature": feature[index],
                "threshold": np.where(feature[index] == LEAF, 0.0, thresholds),
                "value": self.trees.value[index],
            }
        )


class TrainingHistory:
    """Tracks per-round train and held-out metrics for early stopping."""

    def __init__(self, params: BoostingParams) -> None:
        self._params = params
        self.rounds: list[tuple[float | None, float | None]] = []
        self.best_round = 1

    @property
    def finished(self) -> bool:
        n_rounds = len(self.rounds)
        return (
            n_rounds >= self._params.max_rounds
            or n_rounds - self.best_round >= self._params.patience
        )

    @property
    def as_scored(self) -> tuple[float | None, float | None]:
        """The metrics after ``scoring_rounds`` rounds, or after the last round if fewer were trained."""
        return self.rounds[: self._params.scoring_rounds][-1]

    def record(self, train: float | None, held_out: float | None) -> None:
        self.rounds.append((train, held_out))
        if self._params.improves(held_out, self.rounds[self.best_round - 1][1]):
            self.best_round = len(self.rounds)


def run_boosting(
    problem: TrainingContext,
    encoded: Encoded,
    scan: Callable[[Encoded, BoostingRound], list[dict]],
    update_margins: Callable[[Encoded, BoostingRound], Encoded],
    advance_every: int,
) -> tuple[TrainingHistory, pa.Table]:
    """Train until early stopping or ``max_rounds``, and return the training history and the nodes of all rounds.

    ``scan`` returns the results for a round's open nodes. ``update_margins`` stores margins as of a round's start.
    """
    history = TrainingHistory(problem.params)
    nodes = []
    current_round = BoostingRound(problem, 1, [])
    while True:
        results = scan(encoded, current_round)
        for metrics in filter(None, (result["metrics"] for result in results)):
            history.record(*metrics)
        if history.finished:
            return history, pa.concat_tables(nodes)
        current_round.enter(
            Split(*itemgetter(*Split._fields)(result))
            for result in results
            if not result["metrics"]
        )
        if not current_round.open_nodes:
            nodes.append(current_round.nodes())
            current_round = BoostingRound(
                problem,
                current_round.number + 1,
                [*current_round.unapplied, current_round.trees],
            )
            if len(current_round.unapplied) == advance_every:
                encoded = update_margins(encoded, current_round)
                current_round = BoostingRound(problem, current_round.number, [])


def _boost_in_task(
    problem: TrainingContext, encoded: Batches
) -> tuple[TrainingHistory, pa.Table]:
    def scan(batches: Batches, current_round: BoostingRound) -> list[dict]:
        return [
            result
            for batch in current_round.findings(current_round.parts(batches))
            for result in batch.to_pylist()
        ]

    return run_boosting(
        problem,
        list(encoded),
        scan,
        lambda batches, current_round: list(current_round.advance(batches)),
        advance_every=1,
    )


def fit_in_task(problem: TrainingContext, segments: pa.Table) -> pa.Table:
    """Train a model and return its nodes. All segments are local to this task, so histograms need no shuffle."""
    return _boost_in_task(problem, problem.encode(segments.to_batches()))[1]


def measured_nodes(
    problem: TrainingContext, encoded: Batches
) -> Iterator[pa.RecordBatch]:
    """Train a model on this task's encoded segments alone and yield its nodes, each with its round's ``metrics``."""
    history, nodes = _boost_in_task(problem, encoded)
    metrics = pa.array(history.rounds, pa.list_(pa.float64())).take(
        nodes["round_no"].to_numpy() - 1
    )
    yield from nodes.append_column("metrics", metrics).combine_chunks().to_batches()


def build_cut_matrix(
    cuts: Iterable[tuple[int, list[float]]], n_signals: int, max_bins: int
) -> np.ndarray:
    """Build ``TrainingContext.cuts`` from (signal, ascending bounds) pairs."""
    matrix = np.full((n_signals, max_bins - 1), np.inf)
    for signal, bounds in cuts:
        matrix[signal, : len(bounds)] = bounds
    return matrix


def get_scoring_trees(
    nodes: pa.Table, n_classes: int, params: BoostingParams
) -> list[Trees]:
    """Rebuild the trees for a model's scoring rounds from its node table."""
    columns = {
        name: nodes[name].to_numpy()
        for name in ("round_no", "output", "node", "feature", "threshold", "value")
    }
    n_rounds = min(columns["round_no"].max(), params.scoring_rounds)
    rounds = [Trees.blank(n_classes, params.max_depth) for _ in range(n_rounds)]
    for round_no, round_trees in enumerate(rounds, 1):
        in_round = columns["round_no"] == round_no
        for name, values in vars(round_trees).items():
            values[columns["output"][in_round], columns["node"][in_round]] = columns[
                name
            ][in_round]
    return rounds


def score_segments(
    model: Sequence[Trees], history: pa.Array, n_signals: int, lags: int
) -> pa.Array:
    """Predict hourly class probabilities from each segment's ``history``."""
    sizes = history.value_lengths().to_numpy() // n_signals - lags
    starts = trees.get_feature_offsets(sizes, lags)
    rounds, bins = trees.bin_by_thresholds(
        model, _flatten_to_numpy(history).reshape(-1, n_signals).T
    )
    margins = trees.update_margins(
        np.zeros((len(starts), len(model[0].value))), rounds, bins, starts
    )
    probs = trees.margins_to_probabilities(margins)
    hourly_probs = pa.ListArray.from_arrays(
        np.arange(len(probs) + 1, dtype=np.int32) * probs.shape[1], probs.ravel()
    )
    return pa.ListArray.from_arrays(
        np.cumulative_sum(sizes, dtype=np.int32, include_initial=True), hourly_probs
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
