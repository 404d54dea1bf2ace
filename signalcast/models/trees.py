"""The array arithmetic that tasks do for boosting: routing rows, summing gradients and choosing a split.

The method is second-order gradient boosting on binned features (Friedman 2001; Chen and Guestrin 2016).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from signalcast.models import params as params_module
from signalcast.models.params import BoostingParams

LEAF = -1

# Derivatives are rounded to multiples of this. Their sums are then exact, so that a model depends neither on how
# the rows are partitioned nor on which tasks were retried.
DERIVATIVE_STEP = 2.0**-20

# Histograms take this many values at a time, and trees this many hours, which keeps the work within the cache.
VALUES_PER_CHUNK = 2**14
HOURS_PER_CHUNK = 2**18

# Large histograms count this many features at a time, which bounds the tables of their pairs.
FEATURES_PER_PASS = 32

BYTE_VALUES = 2**8

# Bits are packed eight bytes at a time: these are the lowest bit of each byte, and the place of each bit in a byte.
BYTE_LSB_MASK = np.uint64(0x0101_0101_0101_0101)
BIT_POSITIONS = np.arange(8, dtype=np.uint64)[:, None]

# An output, and a node of its tree.
NodeKey = tuple[int, int]


class BitPackedHours:
    """Consecutive hours as bit masks, so that a split's question costs a few bit operations per hour.

    ``bins`` has a row per signal, newest first, and starts at the first hour's first lag. Each signal is held as
    one mask per binary digit of its bins (O'Neil and Quass 1997). The hours are cut into eight stretches, one for
    each bit of a byte, so that a lag is a slice of whole bytes.
    """

    def __init__(self, bins: np.ndarray, n_hours: int) -> None:
        self._bins = bins
        self._digits = {}
        self.n_hours = n_hours
        self.n_bytes = 8 * math.ceil(n_hours / 64)
        self._n_older = 8 * math.ceil((bins.shape[1] - n_hours) / 8)

    def _digits_of(self, signal: int) -> list[np.ndarray]:
        if signal not in self._digits:
            series = np.zeros(8 * self.n_bytes + self._n_older, np.uint8)
            series[: self._bins.shape[1]] = self._bins[signal]
            firsts = range(0, 8 * self.n_bytes, self.n_bytes)
            words = np.array(
                [
                    series[first : first + self.n_bytes + self._n_older]
                    for first in firsts
                ]
            ).view(np.uint64)
            digits = (
                (words >> digit) & BYTE_LSB_MASK
                for digit in range(int(series.max()).bit_length())
            )
            self._digits[signal] = [
                np.bitwise_or.reduce(bits << BIT_POSITIONS).view(np.uint8)
                for bits in digits
            ]
        return self._digits[signal]

    def above(self, feature: int, last_left_bin: int) -> np.ndarray:
        """The mask of the hours whose ``feature`` lies in a higher bin, found from the lowest digit upwards."""
        lag, signal = divmod(feature, len(self._bins))
        digits, higher = self._digits_of(signal), None
        for digit, mask in enumerate(
            digits if last_left_bin.bit_length() <= len(digits) else []
        ):
            is_set = mask[lag : lag + self.n_bytes]
            if not (last_left_bin >> digit) & 1:
                higher = is_set if higher is None else is_set | higher
            elif higher is not None:
                higher = is_set & higher
        return self.none() if higher is None else higher

    def none(self) -> np.ndarray:
        return np.zeros(self.n_bytes, np.uint8)

    def unpacked(self, mask: np.ndarray) -> np.ndarray:
        """1 for each hour in the ``mask``, and 0 for the others."""
        return (
            ((mask.view(np.uint64) >> BIT_POSITIONS) & BYTE_LSB_MASK)
            .view(np.uint8)
            .ravel()[: self.n_hours]
        )


@dataclass
class Trees:
    """One round's trees, indexed by output and node; node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A row goes to the first child if its ``feature`` is at most the ``threshold``. Two classes need one output.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def blank(cls, n_classes: int, max_depth: int) -> Trees:
        shape = (n_outputs(n_classes), 2 ** (max_depth + 1) - 1)
        return cls(np.full(shape, LEAF, np.int32), np.zeros(shape), np.zeros(shape))

    def values_at(self, tree: int, hours: BitPackedHours) -> np.ndarray:
        """The value of the leaf that each of the ``hours`` reaches."""
        is_split = self.feature[tree] != LEAF
        splits = np.flatnonzero(is_split)
        features = self.feature[tree, splits].tolist()
        thresholds = self.threshold[tree, splits].astype(int).tolist()
        depth = int(splits.max(initial=-1) + 1).bit_length()
        reaching = {0: ~hours.none()}
        turns = [hours.none() for _ in range(depth)]
        for node, feature, last_left_bin in zip(splits.tolist(), features, thresholds):
            here = reaching.pop(node)
            right = here & hours.above(feature, last_left_bin)
            reaching[2 * node + 1], reaching[2 * node + 2] = here ^ right, right
            turns[(node + 1).bit_length() - 1] |= right
        # An hour's turns spell a place on the lowest level, to which the leaves above hand their values down.
        values = self.value[tree, :1]
        places = np.zeros(hours.n_hours, np.min_scalar_type(2**depth - 1))
        for level, turned_right in enumerate(turns):
            parents, children = (
                slice(2**n - 1, 2 ** (n + 1) - 1) for n in (level, level + 1)
            )
            values = np.where(
                is_split[parents].repeat(2),
                self.value[tree, children],
                values.repeat(2),
            )
            places += places
            places += hours.unpacked(turned_right)
        return values[places]

    def rows_at(
        self,
        tree: int,
        nodes: Sequence[int],
        rows: TrainingRows,
        features: FeatureSubset,
    ) -> Iterator[TrainingRows]:
        """For each of ``nodes``, those of ``rows`` that reach it. Branches that lead to none are not followed."""
        places = {0: np.arange(len(rows.slopes))}
        above = {
            ((node + 1) >> steps) - 1
            for node in nodes
            for steps in range(1, (node + 1).bit_length())
        }
        for node in sorted(above):
            split = self.feature[tree, node], int(self.threshold[tree, node])
            places[2 * node + 1], places[2 * node + 2] = rows.sides(
                places.pop(node), *split, features
            )
        return (rows.take(places[node]) if node else rows for node in nodes)


def update_margins(
    margins: np.ndarray, rounds: Sequence[Trees], bins: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """The margins of the hours with these ``feature_starts`` after further ``rounds``, whose thresholds are bins."""
    n_starts = int(starts.max(initial=-1)) + 1
    sums = np.zeros((margins.shape[1], n_starts))
    for output_sums, before in zip(sums, margins.T):
        output_sums[starts] = before
    n_older = bins.shape[1] - n_starts
    for first in range(0, n_starts, HOURS_PER_CHUNK):
        end = min(first + HOURS_PER_CHUNK, n_starts)
        hours = BitPackedHours(bins[:, first : end + n_older], end - first)
        for grown in rounds:
            for tree, output_sums in enumerate(sums):
                output_sums[first:end] += grown.values_at(tree, hours)
    return sums.take(starts, 1).T


def bin_by_thresholds(
    rounds: Sequence[Trees], values: np.ndarray
) -> tuple[list[Trees], np.ndarray]:
    """Trees and ``values``, a row per signal, in the bins that the trees' own thresholds bound."""
    feature = np.stack([grown.feature for grown in rounds])
    threshold = np.stack([grown.threshold for grown in rounds])
    splits = np.flatnonzero(feature != LEAF)
    bins = np.zeros(values.shape, np.uint8)
    signals = feature.take(splits) % len(values)
    for signal in np.unique(signals):
        own = splits[signals == signal]
        series = np.ascontiguousarray(values[signal])
        bounds, threshold.flat[own] = np.unique(
            threshold.take(own), return_inverse=True
        )
        for bound in bounds:
            bins[signal] += (series > bound).view(np.uint8)
    return [
        replace(grown, threshold=last_left_bins)
        for grown, last_left_bins in zip(rounds, threshold)
    ], bins


class FeatureSubset(NamedTuple):
    """A tree's features in ascending order, and which of them are lags of shared signals."""

    numbers: np.ndarray
    is_shared: np.ndarray

    @property
    def own(self) -> np.ndarray:
        return self.numbers[~self.is_shared]

    @property
    def shared(self) -> np.ndarray:
        return self.numbers[self.is_shared]


class TrainingRows(NamedTuple):
    """Rows with their ``derivatives`` and the ``bins`` of their own features.

    The bins of the shared features are held once for all series, in the ``shared_bins`` of a row's ``moment``.
    """

    slopes: np.ndarray
    bins: np.ndarray
    moments: np.ndarray
    shared_bins: np.ndarray

    def take(self, places: np.ndarray) -> TrainingRows:
        return TrainingRows(
            self.slopes.take(places),
            self.bins.take(places, 0),
            self.moments.take(places),
            self.shared_bins,
        )

    def bins_of(
        self, feature: int, features: FeatureSubset, places: np.ndarray
    ) -> np.ndarray:
        if feature in features.own:
            return self.bins[:, features.own.searchsorted(feature)][places]
        return self.shared_bins[:, features.shared.searchsorted(feature)].take(
            self.moments[places]
        )

    def sides(
        self,
        places: np.ndarray,
        feature: int,
        last_left_bin: int,
        features: FeatureSubset,
    ) -> list[np.ndarray]:
        """Those of ``places`` that a split sends to the first child, and those that it sends to the second."""
        goes_right = self.bins_of(feature, features, places) > last_left_bin
        return [places.compress(~goes_right), places.compress(goes_right)]

    def sums(self, features: FeatureSubset, max_bins: int) -> np.ndarray:
        """The ``histogram`` over all features. For the shared ones, the rows of a moment count as one."""
        per_moment = np.zeros(len(self.shared_bins), complex)
        slopes = self.slopes.astype(complex, copy=False)
        np.add.at(per_moment, self.moments, slopes)
        present = np.flatnonzero(per_moment != 0)
        sums = np.empty((len(features.numbers), max_bins), complex)
        sums[features.is_shared] = build_histogram(
            self.shared_bins.take(present, 0), per_moment[present], max_bins
        )
        sums[~features.is_shared] = build_histogram(self.bins, slopes, max_bins)
        return sums


class Split(NamedTuple):
    """The decision for one node; ``feature`` is ``LEAF`` if no split pays."""

    output: int
    node: int
    feature: int
    last_left_bin: int
    value: float
    left_value: float
    right_value: float

    @property
    def children(self) -> list[int]:
        return [2 * self.node + 1, 2 * self.node + 2]

    def opens_children(self, max_depth: int) -> bool:
        """Whether the node gets children that may be split in turn."""
        return self.feature != LEAF and (self.node + 1).bit_length() < max_depth


def n_outputs(n_classes: int) -> int:
    return 1 if n_classes == 2 else n_classes


def row_sums(values: np.ndarray) -> np.ndarray:
    """The sum of each row. With few columns, adding those is much faster than summing along the rows."""
    return reduce(np.add, values.T)


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Softmax over the outputs; a single output is the log-odds of class 1."""
    if margins.shape[1] == 1:
        margins = np.column_stack([np.zeros(len(margins)), margins])
    raised = np.exp(margins - reduce(np.maximum, margins.T)[:, None])
    return raised / row_sums(raised)[:, None]


def get_feature_offsets(n_hours: np.ndarray, lags: int) -> np.ndarray:
    """For the histories of segments of ``n_hours`` each, laid end to end: the place of each hour's first lag."""
    return np.arange(n_hours.sum()) + np.repeat(
        np.arange(len(n_hours)) * lags + 1, n_hours
    )


def sample_features(
    params: BoostingParams, n_features: int, round_no: int, output: int
) -> np.ndarray:
    """A tree's features. Every task draws the same ones from the seed."""
    shuffled = np.random.default_rng([params.seed, round_no, output]).permutation(
        n_features
    )
    return np.sort(shuffled[: max(1, round(params.feature_share * n_features))])


def compute_derivatives(
    probs: np.ndarray, counts: np.ndarray, output: int
) -> np.ndarray:
    """The cross-entropy's first and second derivative per row, as the real and imaginary part of one number.

    One addition then sums both. Where all classes step at once, the second derivative is doubled as a bound.
    """
    target, bound = (1, 1) if probs.shape[1] == 2 else (output, 2)
    chance = probs[:, target]
    per_example = (
        np.round((chance + 1j * bound * chance * (1 - chance)) / DERIVATIVE_STEP)
        * DERIVATIVE_STEP
    )
    return per_example * row_sums(counts) - counts[:, target]


def build_histogram(bins: np.ndarray, slopes: np.ndarray, max_bins: int) -> np.ndarray:
    """Sum the rows' ``derivatives`` per feature and bin; ``bins`` has a row's bin for each feature."""
    n_features = bins.shape[1]
    if not n_features:
        return np.zeros((0, max_bins), complex)
    if n_features > 1 and len(bins) > max_bins * BYTE_VALUES:
        return _build_histogram_by_pairs(bins, slopes, max_bins)
    sums = np.zeros(n_features * max_bins, complex)
    first_cells = np.arange(n_features) * max_bins
    chunk = max(1, VALUES_PER_CHUNK // n_features)
    for row in range(0, len(bins), chunk):
        np.add.at(
            sums,
            (bins[row : row + chunk] + first_cells).ravel(),
            slopes[row : row + chunk].repeat(n_features),
        )
    return sums.reshape(n_features, max_bins)


def _build_histogram_by_pairs(
    bins: np.ndarray, slopes: np.ndarray, max_bins: int
) -> np.ndarray:
    """The ``histogram`` of many rows in half the additions: two neighbouring bins are read as one number."""
    n_paired, sums = bins.shape[1] // 2 * 2, []
    for first in range(0, n_paired, FEATURES_PER_PASS):
        pairs = bins[:, first : min(first + FEATURES_PER_PASS, n_paired)].view("<u2")
        joint = np.zeros((pairs.shape[1], max_bins * BYTE_VALUES), complex)
        for row in range(0, len(bins), VALUES_PER_CHUNK):
            rows = slice(row, row + VALUES_PER_CHUNK)
            for pair_sums, cells in zip(joint, pairs[rows].T):
                np.add.at(pair_sums, cells.astype(np.intp), slopes[rows])
        for table in joint.reshape(-1, max_bins, BYTE_VALUES)[:, :, :max_bins]:
            sums += [table.sum(axis=0), table.sum(axis=1)]
    return np.vstack([*sums, build_histogram(bins[:, n_paired:], slopes, max_bins)])


def find_best_split(
    node: NodeKey, sums: np.ndarray, features: np.ndarray, params: BoostingParams
) -> Split:
    """The split with the largest loss reduction, from a node's ``histogram`` over all its rows."""

    def shrunk(first: np.ndarray) -> np.ndarray:
        return first - np.clip(first, -params.l1, params.l1) if params.l1 else first

    def reduction(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return shrunk(first) ** 2 / (second + params.l2)

    def leaf_value(side: np.ndarray) -> float:
        return float(
            -params.learning_rate * shrunk(side.real) / (side.imag + params.l2)
        )

    through = sums.cumsum(axis=1)
    whole = through[0, -1]
    left = through.real.copy(), through.imag.copy()
    right = whole.real - left[0], whole.imag - left[1]
    gains = reduction(*left) + reduction(*right) - reduction(whole.real, whole.imag)
    gains[np.minimum(left[1], right[1]) < params.min_leaf_weight] = -np.inf
    best = np.unravel_index(gains.argmax(), gains.shape)
    feature = int(features[best[0]]) if gains[best] > params.min_gain else LEAF
    return Split(
        *node,
        feature,
        int(best[1]),
        *map(leaf_value, (whole, through[best], whole - through[best])),
    )


def grow_subtree(
    node: NodeKey,
    sums: np.ndarray,
    rows: TrainingRows,
    places: np.ndarray,
    features: FeatureSubset,
    params: BoostingParams,
) -> Iterator[Split]:
    """All splits at and below a node that holds the ``rows`` at ``places``.

    The larger child's histogram is a difference, so its rows are neither copied nor summed.
    """
    split = find_best_split(node, sums, features.numbers, params)
    yield split
    if split.opens_children(params.max_depth):
        sides = rows.sides(places, split.feature, split.last_left_bin, features)
        children = sorted(zip(split.children, sides), key=lambda child: len(child[1]))
        smaller = rows.take(children[0][1]).sums(features, params.max_bins)
        for (child, child_places), child_sums in zip(
            children, (smaller, sums - smaller)
        ):
            yield from grow_subtree(
                (node[0], child), child_sums, rows, child_places, features, params
            )


# Tasks receive this code with their closures, so executors need only NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(params_module)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
