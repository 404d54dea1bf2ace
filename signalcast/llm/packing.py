"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed the capacity.

The whole corpus is treated as one bin packing problem. Spark builds a histogram of piece lengths, ``packing_plan``
solves the problem on that histogram, and each piece is then assigned a slot based on its global rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.functions.arrays import array_literal, count_at_most, evaluate_once
from signalcast.llm.batches import (
    Batches,
    map_batches,
    sizes_to_offsets,
    pack,
    positions_within_runs,
    unpack,
)
from signalcast.llm.frames import materialize
from signalcast.llm.packing_plan import Pattern, plan_packing
from signalcast.llm.ranges import with_row_index
from signalcast.llm.tokenizing import Encoder, Vocabulary, select_id_and_text

CAPACITY = 2048
LARGE_PIECE_FRACTIONS = (1 / 3, 1 / 4, 1 / 6)
N_GROUPS = 128

# A run is a range of slots for equal-length pieces across consecutive sequences, with ``abreast`` slots per sequence.
RUN_FIELDS = ("first_position", "length", "first_sequence", "offset", "abreast")
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)


def _split_tokens(tokens: pa.RecordBatch, dtype: str, capacity: int) -> pa.RecordBatch:
    ids, offsets = unpack(tokens["ids"], dtype)
    n_full, remainder = np.divmod(np.diff(offsets) - 1, capacity)
    doc_index = np.repeat(np.arange(len(tokens)), n_full + 1)
    piece_index = positions_within_runs(n_full + 1)
    lengths = np.where(piece_index == 0, remainder[doc_index] + 1, capacity)
    bounds = sizes_to_offsets(lengths)
    ids_uint32 = ids.astype("<u4")
    checksums = [zlib.crc32(ids_uint32[start:end]) for start, end in pairwise(bounds)]
    columns = [
        tokens["doc_id"].take(doc_index),
        piece_index,
        bounds[:-1] - offsets[doc_index],
        lengths,
        checksums,
        pack(ids, bounds),
    ]
    return pa.record_batch(columns, schema=PIECE_SCHEMA)


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces of ``capacity`` tokens. Only a document's first piece may be shorter.

    ``ids`` are packed as ``vocabulary.dtype``; ``ids_crc32`` is their checksum as little-endian 32-bit integers.
    """
    encoder = Encoder(docs.sparkSession, vocabulary)
    dtype = vocabulary.dtype

    def tokenize_and_split(batches: Batches) -> Batches:
        return (
            _split_tokens(tokens, dtype, capacity)
            for tokens in encoder.encode_batches(batches)
        )

    return map_batches(select_id_and_text(docs), tokenize_and_split, PIECE_SCHEMA)


def _locate_piece(position_col: str, patterns: Sequence[Pattern]) -> Column:
    """Return a piece's sequence id and offset from ``position_col``, its global rank by ascending length."""
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, multiplicity in pattern.contents:
            runs.append((length, first_sequence, offset, multiplicity, pattern.count))
            offset += length * multiplicity
        first_sequence += pattern.count
    runs.sort()
    starts = list(
        accumulate(
            (multiplicity * count for *_, multiplicity, count in runs), initial=0
        )
    )
    run_records = [
        dict(zip(RUN_FIELDS, (start, *run))) for start, run in zip(starts, runs)
    ]
    run_array = array_literal(
        run_records,
        f"array<struct<{', '.join(f'{name} long' for name in RUN_FIELDS)}>>",
    )

    def get_slot(run: Column) -> Column:
        index_in_run = F.col(position_col) - run["first_position"]
        sequence_id = run["first_sequence"] + F.call_function(
            "div", index_in_run, run["abreast"]
        )
        offset = run["offset"] + index_in_run % run["abreast"] * run["length"]
        return F.struct(sequence_id.alias("sequence_id"), offset.alias("offset"))

    return evaluate_once(
        F.get(
            run_array,
            count_at_most(
                array_literal(starts, "array<long>"), len(starts), F.col(position_col)
            )
            - 1,
        ),
        get_slot,
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    large_shares: Sequence[float] = LARGE_PIECE_FRACTIONS,
    n_groups: int = N_GROUPS,
) -> DataFrame:
    """Return the rows of ``split_documents`` with a ``sequence_id`` and ``offset``. Pieces are contiguous from offset 0.

    Every token is packed; a null or empty text produces only the end-of-text token. Duplicate rows are each packed,
    and null document ids are preserved. Equal-length pieces are assigned slots in hash order, so sequences mix
    unrelated documents deterministically. Other columns are ignored, and empty input produces no rows.
    """
    if capacity < 1 or n_groups < 1 or not large_shares:
        raise ValueError(
            "packing needs a positive capacity and n_groups, and at least one of large_shares"
        )
    pieces = materialize(split_documents(docs, vocabulary, capacity), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    patterns = plan_packing(histogram, large_shares, n_groups)
    ranked = with_row_index(
        pieces.withColumn("draw", F.xxhash64("doc_id", "piece", "ids_crc32")),
        ["length", "draw"],
    )
    assigned = ranked.withColumn("seat", _locate_piece("position", patterns))
    return assigned.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "seat.sequence_id",
        "seat.offset",
        "ids",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output by sequence into ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
