from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from signalcast.llm import packing, packing_plan, queries
from tests.building import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    library_ids,
    with_conflicting_columns,
)


def validate_and_count_sequences(
    histogram: np.ndarray, patterns: list[packing_plan.Pattern]
) -> int:
    """Assert that the plan packs every piece exactly once within capacity, and return its sequence count."""
    packed_histogram = np.zeros_like(histogram)
    for pattern in patterns:
        assert pattern.count > 0
        assert (
            0
            <= pattern.room
            == len(histogram)
            - 1
            - sum(length * n_pieces for length, n_pieces in pattern.contents)
        )
        for length, n_pieces in pattern.contents:
            packed_histogram[length] += n_pieces * pattern.count
    np.testing.assert_array_equal(packed_histogram, histogram)
    return sum(pattern.count for pattern in patterns)


def count_planned_sequences(histogram: np.ndarray) -> int:
    return validate_and_count_sequences(
        histogram,
        packing_plan.plan_packing(
            histogram, packing.LARGE_PIECE_FRACTIONS, packing.N_GROUPS
        ),
    )


def compute_expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text, *_ in rows:
        token_ids = np.array(library_ids(text), "<u4")
        ends = list(reversed(range(len(token_ids), 0, -capacity)))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    return pieces


def assert_valid_packing(packed_df, rows: list[tuple], capacity: int) -> None:
    assert Counter(
        collect_sorted(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == compute_expected_pieces(rows, capacity)
    placements = collect_sorted(packed_df, "sequence_id", "offset", "length")
    for _, sequence in groupby(placements, lambda placement: placement[0]):
        _, offsets, lengths = zip(*sequence)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert len({placement[0] for placement in placements}) <= math.ceil(
        1.01 * sum(placement[2] for placement in placements) / capacity
    )


def test_linear_grouping_builds_equal_sized_groups_and_rounds_lengths_up():
    histogram = np.bincount([1, 4, 5, 5, 5, 5, 8, 9, 9, 9])
    groups = packing_plan.group_linearly(histogram, shortest=4, n_groups=3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [[9, 3]],
        8: [[8, 1], [5, 2]],
        5: [[5, 2], [4, 1]],
    }


def test_plan_is_optimal_on_best_fit_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**10
    assert count_planned_sequences(histogram) == 9 * 10**10
    assert (
        validate_and_count_sequences(histogram, packing_plan.best_fit([], histogram))
        == 11 * 10**10
    )


@pytest.mark.parametrize("seed", range(12))
def test_random_histograms_are_fully_packed(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.choice([1, 7, 60, 300]))
    lengths = rng.integers(1, capacity + 1, rng.choice([0, 1, 30, 2000]))
    histogram = np.bincount(lengths, minlength=capacity + 1) * rng.choice([1, 10**9])
    assert (
        count_planned_sequences(histogram)
        <= 1.02
        * validate_and_count_sequences(histogram, packing_plan.best_fit([], histogram))
        + 1
    )


def test_packs_and_assembles_edge_case_documents(spark, vocabulary):
    packed_df = packing.pack_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        vocabulary,
        capacity=256,
    )
    assert_valid_packing(packed_df, EDGE_CASE_DOCUMENTS, 256)
    sequences = {
        row[0]: row[1:] for row in collect_sorted(packing.assemble_sequences(packed_df))
    }
    for doc_id, _, _, length, checksum, sequence_id, offset in collect_sorted(
        packed_df.drop("ids")
    ):
        token_bytes, doc_ids, offsets = sequences[sequence_id]
        assert (
            zlib.crc32(
                np.frombuffer(token_bytes, vocabulary.dtype)[
                    offset : offset + length
                ].astype("<u4")
            )
            == checksum
        )
        assert doc_ids[offsets.index(offset)] == doc_id


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        collect_sorted(
            packing.assemble_sequences(
                packing.pack_documents(create_documents_df(spark, []), vocabulary)
            )
        )
        == []
    )


def test_sample_data_packs_within_one_percent_of_lower_bound(spark, medium_dir):
    rows = collect_sorted(
        queries.load(spark, medium_dir, "documents"), "doc_id", "text"
    )
    assert_valid_packing(queries.packed_sequences(spark, medium_dir), rows, 2048)
