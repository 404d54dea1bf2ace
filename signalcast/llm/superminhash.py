"""Compute shingle sets and their SuperMinHash signatures (O. Ertl, 2017) for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from signalcast.llm.batches import sizes_to_offsets, positions_within_runs

# SplitMix64 generator constants.
INCREMENT = 0x9E3779B97F4A7C15
FIRST_FACTOR = 0xBF58476D1CE4E5B9
SECOND_FACTOR = 0x94D049BB133111EB

FRACTION_BITS = 40
EMPTY_SLOT = np.iinfo(np.uint64).max
# Below this rank, replaying earlier swaps is cheaper than materializing the full permutation.
RETRACED_RANKS = 24


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(FIRST_FACTOR)
    values = (values ^ values >> 27) * np.uint64(SECOND_FACTOR)
    return values ^ values >> 31


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ASCII-lowercased word and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = pc.dictionary_encode(
        tokens.flatten().filter(is_word).cast(pa.large_binary())
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return hashes[words.indices.to_numpy()], np.bincount(
        text_indices, minlength=len(texts)
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. Shorter non-blank texts get one."""
    word_hashes, n_words = _hash_words(texts)
    # Zero-pad each text to complete the shingle of a short text and keep shingles from crossing text boundaries.
    offsets = sizes_to_offsets(n_words + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.repeat(offsets[:-1], n_words) + positions_within_runs(n_words)] = (
        word_hashes
    )
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles = _mix_bits(shingles + padded[shift : shift + offsets[-1]])
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(offsets, n_shingles)
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_shingles
    ]


class LazyPermutations:
    """One Fisher-Yates shuffle of ``size`` slots per element, all advanced one rank at a time.

    Early ranks store only their swap indices. The full permutation table is materialized only for elements still
    active after those ranks, which belong to small sets, so a long text uses one byte per shingle instead of ``size``.
    """

    def __init__(self, size: int) -> None:
        self._slots = np.arange(size, dtype=np.min_scalar_type(size - 1))
        self._picks: list[np.ndarray] = []
        self._table = self._starts = None

    def draw(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        """Return the slots at ``swap_indices``, replacing each with the slot at index ``rank``."""
        if rank < RETRACED_RANKS:
            self._picks.append(swap_indices.astype(self._slots.dtype))
            slots = self._picks[rank].copy()
            for prev_rank in reversed(range(rank)):
                slots[slots == self._picks[prev_rank]] = prev_rank
            return slots
        if self._table is None:
            self._table, self._starts = np.tile(
                self._slots, len(swap_indices)
            ), np.arange(len(swap_indices)) * len(self._slots)
            for prev_rank, prev_indices in enumerate(self._picks):
                self._replace(prev_rank, prev_indices)
        return self._replace(rank, swap_indices)

    def _replace(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        slots = self._table[self._starts + swap_indices]
        self._table[self._starts + swap_indices] = self._table[self._starts + rank]
        return slots

    def keep(self, active_mask: np.ndarray) -> None:
        """Keep only the elements selected by ``active_mask``."""
        if self._table is None:
            self._picks = [swap_indices[active_mask] for swap_indices in self._picks]
        else:
            self._starts = self._starts[active_mask]


def compute_signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Return a signature of ``size`` values per set. Each value's collision probability is the Jaccard similarity.

    Each element has its own permutation of the slots, and its candidate value for the slot at rank j is j plus a
    random fraction; each slot keeps its minimum. Since no element can rank first in every slot, the variance is lower
    than with independent MinHashes. A set terminates early once all its slots are filled, because later ranks can
    only produce larger values.
    """
    n_elements = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), n_elements)
    signatures = np.full((len(sets), size), EMPTY_SLOT, np.uint64)
    permutations = LazyPermutations(size)
    has_empty_slots = n_elements > 0
    for rank in range(size):
        if not len(elements):
            break
        random_bits = _mix_bits(elements + np.uint64((rank + 1) * INCREMENT % 2**64))
        swap_indices = rank + (
            (random_bits >> FRACTION_BITS).view(np.int64) * (size - rank)
            >> (64 - FRACTION_BITS)
        )
        candidates = np.uint64(rank << FRACTION_BITS) | random_bits & np.uint64(
            2**FRACTION_BITS - 1
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * size + permutations.draw(rank, swap_indices),
            candidates,
        )

        has_empty_slots[has_empty_slots] = (
            signatures[has_empty_slots].max(axis=1) == EMPTY_SLOT
        )
        if not (active_mask := has_empty_slots[set_indices]).all():
            elements = elements[active_mask]
            set_indices = set_indices[active_mask]
            permutations.keep(active_mask)
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one 64-bit LSH bucket key per signature and band. Different bands share no buckets."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = _mix_bits(np.arange(n_bands, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = _mix_bits(keys + bands[:, :, row])
    return keys.view(np.int64)
