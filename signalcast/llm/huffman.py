"""Canonical, length-limited Huffman coding for token ids.

Documents are byte-aligned. Each document's ids are split into blocks, and a checkpoint stores each block's bit offset.
Blocks can therefore be decoded independently, so decoding is vectorized across a batch with one table lookup per step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from signalcast.llm.batches import sizes_to_offsets, positions_within_runs

BLOCK_TOKENS = 256
# A code plus its bit offset within the first byte (up to 7) must fit in 32 bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be 1 to {MAX_CODE_BITS}, and enough for {len(used_ids)} different ids"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], np.zeros(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[ids_by_count], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def block_counts(n_tokens: np.ndarray) -> np.ndarray:
    return (n_tokens + BLOCK_TOKENS - 1) // BLOCK_TOKENS


class EncodedDocuments(NamedTuple):
    """A batch of encoded documents: per-document sizes, plus checkpoints and bytes concatenated in document order."""

    n_tokens: np.ndarray
    n_bytes: np.ndarray
    checkpoints: np.ndarray
    data: np.ndarray


class HuffmanCode:
    """A canonical Huffman code. Codes are ordered by length and then by id, so ``lengths`` fully defines them."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = np.asarray(lengths, np.uint8)
        self._bits = int(self._lengths.max(initial=1))
        used_ids = np.flatnonzero(self._lengths)
        sorted_ids = used_ids[np.argsort(self._lengths[used_ids], kind="stable")]
        spans = 1 << (self._bits - self._lengths[sorted_ids].astype(np.int64))
        # Codes are left-aligned in 64-bit words.
        self._codes = np.zeros(len(self._lengths), np.uint64)
        self._codes[sorted_ids] = sizes_to_offsets(spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._bits)
        # Decoding table indexed by the next ``_bits`` bits. Each entry is ``token_id << 5 | code_length``.
        self._table = np.zeros(2**self._bits, np.uint32)
        self._table[: spans.sum()] = np.repeat(
            (sorted_ids << 5 | self._lengths[sorted_ids]).astype(np.uint32), spans
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedDocuments:
        """Encode the documents delimited by ``offsets`` in ``ids``. Each must contain at least one id."""
        ids = ids.astype(np.intp)
        n_tokens = np.diff(offsets)
        widths = self._lengths.take(ids)
        if not widths.all():
            raise ValueError(
                "an id has no code; the counts were taken from other documents"
            )
        n_bits = np.add.reduceat(widths, offsets[:-1], dtype=np.int64)
        if n_bits.max() >= 2**32:
            raise ValueError(
                "a checkpoint cannot reach beyond 512 MiB of one coded document"
            )
        widths[offsets[1:] - 1] += (-n_bits % 8).astype(np.uint8)
        bit_offsets = sizes_to_offsets(widths)[:-1]
        n_bytes = (n_bits + 7) // 8

        # Sum the codes that start in the same 32-bit word, and carry overflow bits into the next word.
        shifts = bit_offsets.astype(np.uint8) & 31
        word_starts = np.flatnonzero(np.concatenate([[True], shifts[1:] < shifts[:-1]]))
        sums = np.add.reduceat(self._codes.take(ids) >> shifts, word_starts)
        words = np.zeros(len(sums) + 1, np.uint32)
        words[:-1] = sums >> np.uint64(32)
        words[1:] |= sums.astype(np.uint32)

        n_blocks = block_counts(n_tokens)
        doc_starts = np.repeat(offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[doc_starts + BLOCK_TOKENS * positions_within_runs(n_blocks)]
            - bit_offsets[doc_starts]
        )
        return EncodedDocuments(
            n_tokens,
            n_bytes,
            checkpoints.astype("<u4"),
            words.astype(">u4").view(np.uint8)[: n_bytes.sum()],
        )

    def decode_blocks(
        self, data: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode arbitrary blocks of ``data`` to token ids, given each block's bit offset and token count."""
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        windows = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
        cursors = bit_offsets.astype(np.int64)
        entries = np.empty((sizes.max(), len(sizes)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(cursors >> 3, mode="clip") << (
                cursors.astype(np.uint32) & 7
            )
            self._table.take(
                lookahead >> (32 - self._bits), out=step_entries, mode="clip"
            )
            cursors += step_entries & 31
        return entries.T[np.arange(len(entries)) < sizes[:, None]] >> 5

    def decode(self, encoded: EncodedDocuments) -> np.ndarray:
        """Decode all documents and return their concatenated token ids."""
        n_blocks = block_counts(encoded.n_tokens)
        bit_offsets = (
            8 * np.repeat(sizes_to_offsets(encoded.n_bytes)[:-1], n_blocks)
            + encoded.checkpoints
        )
        remaining = np.repeat(
            encoded.n_tokens, n_blocks
        ) - BLOCK_TOKENS * positions_within_runs(n_blocks)
        return self.decode_blocks(
            encoded.data, bit_offsets, np.minimum(remaining, BLOCK_TOKENS)
        )
