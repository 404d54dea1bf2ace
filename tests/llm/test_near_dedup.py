from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from signalcast.llm import components, near_dedup, queries, superminhash
from signalcast.llm.near_dedup import SimilarityConfig
from tests.building import create_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_row,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def deduplicate_brute_force(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple[str, ...]]:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_size = similarity.shingle_words
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [
        (doc_id, get_shingles(text)) for doc_id, text, *_ in rows if doc_id is not None
    ]
    cluster_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        n_shared = len(left_shingles & right_shingles)
        if n_shared and 100 * n_shared >= similarity.percent * (
            len(left_shingles) + len(right_shingles) - n_shared
        ):
            min_cluster, max_cluster = sorted(
                (cluster_ids[left_id], cluster_ids[right_id])
            )
            cluster_ids = {
                doc_id: min_cluster if cluster == max_cluster else cluster
                for doc_id, cluster in cluster_ids.items()
            }
    rows_with_id = sorted(
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )
    return (
        sorted(
            (None, len(get_shingles(text)), None, True)
            for doc_id, text, *_ in rows
            if doc_id is None
        )
        + rows_with_id
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(6)}"
    return " ".join(words)


@pytest.mark.parametrize("retraced_ranks", [0, 1, 5, 24])
def test_early_termination_matches_full_signature(retraced_ranks, monkeypatch):
    monkeypatch.setattr(superminhash, "RETRACED_RANKS", retraced_ranks)
    signature_size, rng = 24, np.random.default_rng(0)
    sets = [rng.integers(0, 2**64, count, np.uint64) for count in (1, 0, 3, 20, 300)]
    for elements, signature in zip(
        sets, superminhash.compute_signatures(sets, signature_size)
    ):
        expected = [superminhash.EMPTY_SLOT] * signature_size
        for element in elements:
            slots = list(range(signature_size))
            hashes = superminhash._mix_bits(
                element
                + np.arange(1, signature_size + 1, dtype=np.uint64)
                * superminhash.INCREMENT
            )
            for rank, hash_value in enumerate(hashes.tolist()):
                swap_index = rank + ((hash_value >> 40) * (signature_size - rank) >> 24)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], rank << 40 | hash_value % 2**40
                )
        assert signature.tolist() == expected


def test_signature_peak_memory_is_bounded_for_long_text():
    sets = [np.arange(200_000, dtype=np.uint64), np.arange(1, dtype=np.uint64)]
    tracemalloc.start()
    superminhash.compute_signatures(sets, 256)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 * len(sets[0])


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**64, (1500, 40), np.uint64)
    left_signatures, right_signatures = (
        superminhash.compute_signatures(list(subsets), 128)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.65 * 0.5 * 0.5 / 128
    )


def test_connected_components_maps_chains_and_hubs_to_smallest_node(
    spark, setting, monkeypatch
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(components, "MAX_NODES_IN_MEMORY", 40)
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
        (800, 801),
        (801, 800),
    ]
    result_df = components.connected_components(
        create_df(spark, "node long, parent long", edges).repartition(3)
    )
    nodes_by_root = {0: range(1, 200), 500: [*range(501, 700), 999], 800: [801]}
    assert collect_sorted(result_df) == sorted(
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    )


def test_handles_edge_cases_short_texts_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(22)]
    # 17 of 20 shingles is exactly 85 percent; 16 of 19 is just below.
    texts = [
        words,
        words[:19],
        words[::-1][:21],
        words[::-1][:18],
        ["ONE"],
        ["one", "one"],
        ["É"],
        ["é"],
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        make_document_row(doc_id, " ".join(text))
        for doc_id, text in enumerate(texts, 100)
    ]
    rows.append(make_document_row(None, "one"))
    actual = collect_sorted(
        near_dedup.find_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, rows)),
            TRIGRAM_SIMILARITY,
        )
    )
    assert actual == deduplicate_brute_force(rows, TRIGRAM_SIMILARITY)
    assert [(row[0], row[2]) for row in actual if not row[3]] == [
        (8, 7),
        (101, 100),
        (104, 4),
    ]


def test_tiling_skewed_buckets_preserves_all_matches(
    spark, monkeypatch, nothing_broadcast
):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 16)
    rng = random.Random(0)
    base_text = generate_random_text(0, 120)
    # The anchor documents are dissimilar to all others, and each variant has a near-duplicate that matches only it.
    variants = [apply_random_edits(base_text, 5, rng) for _ in range(60)]
    texts = variants + [
        apply_random_edits(text, rng.randint(1, 4), rng)
        for text in variants + [base_text] * 80
    ]
    texts += [f"{base_text} {generate_random_text(seed, 40)}" for seed in range(1, 30)]
    rows = [make_document_row(*entry) for entry in enumerate(texts)]
    expected = deduplicate_brute_force(rows, TRIGRAM_SIMILARITY)
    assert Counter(Counter(row[2] for row in expected).values())[2] > 30
    assert (
        collect_sorted(
            near_dedup.find_near_duplicates(
                create_documents_df(spark, rows), TRIGRAM_SIMILARITY
            )
        )
        == expected
    )


def test_matches_brute_force_on_sample_data(spark, small_dir):
    rows = collect_sorted(queries.load(spark, small_dir, "documents"), "doc_id", "text")
    assert collect_sorted(
        queries.near_copies(spark, small_dir)
    ) == deduplicate_brute_force(rows, TRIGRAM_SIMILARITY)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(near_dedup.find_near_duplicates(create_documents_df(spark, [])))
        == []
    )


def test_lsh_band_size_is_derived_from_similarity_threshold():
    assert (SimilarityConfig().band_rows, TRIGRAM_SIMILARITY.band_rows) == (5, 7)
    with pytest.raises(ValueError, match="enough bands"):
        SimilarityConfig(percent=10)
