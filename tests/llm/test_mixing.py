from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from signalcast.llm import mixing, queries
from tests.building import create_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "a10", "a2", "～", "\U0001f30a", None]
    weights = mixing.assign_cyclic_weights(
        create_df(spark, SIZES_SCHEMA, [(0, name, 1) for name in reversed(names)])
    )
    assert dict(collect_sorted(weights)) == dict(zip(names, [1, 2, 3, 1, 2, 3, 1, 2]))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = create_df(
        spark,
        SIZES_SCHEMA,
        [
            (1, "big", 840),
            (2, "middle", 150),
            (3, "tiny", 10),
            (4, "mute", 0),
            (5, "out", 0),
        ],
    )
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("big", 1.0), ("middle", 2.0), ("tiny", 3.0), ("mute", 1.0), ("absent", 9.0)],
    )
    assert collect_sorted(
        mixing.plan_mix(sizes, weights).report(sizes), "source", "target", "taken"
    ) == [
        ("big", 520, 840),
        ("middle", 450, 450),
        ("mute", 0, 0),
        ("out", 0, 0),
        ("tiny", 30, 30),
    ]


def test_threshold_sampling_matches_hash_sort_and_smaller_budget_yields_subset(
    spark, nothing_broadcast
):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice(["hot"] * 8 + ["cold", None]), rng.randrange(50))
        for doc_id in range(12_000)
    ]
    sizes = create_df(spark, SIZES_SCHEMA, rows)
    mix = mixing.plan_mix(
        sizes,
        create_df(spark, WEIGHTS_SCHEMA, [("hot", 3.0), ("cold", 1.0), (None, 1.0)]),
        budgets=[0.3, 1],
    )
    copies_per_budget = []
    for budget in mix.budgets:
        report = (
            mix.report(sizes, budget)
            .withColumn("draw", mixing._sampling_hash(0))
            .toPandas()
            .sort_values("draw")
        )
        source_groups = report.groupby("source", dropna=False)
        assert source_groups.target.first().sum() == pytest.approx(
            budget * report["size"].sum()
        )
        for _, group in source_groups:
            epochs, remainder = divmod(group.target.iloc[0], group["size"].sum())
            nearest_total = min(
                accumulate(group["size"], initial=0),
                key=lambda total: abs(total - remainder),
            )
            assert group.taken.sum() == epochs * group["size"].sum() + nearest_total
            assert group.copies.is_monotonic_decreasing
        copies_per_budget.append(report.copies.to_numpy())
    assert (copies_per_budget[0] <= copies_per_budget[1]).all()


def test_mix_preserves_edge_case_rows_and_matches_reported_copy_counts(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    sizes = mixing.compute_document_sizes(docs)
    mix = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))
    report = collect_sorted(mix.report(sizes), "doc_id", "source", "size", "copies")
    expected = Counter(
        (row[0], row[3], len(split_words(row[1]))) for row in EDGE_CASE_DOCUMENTS
    )
    assert Counter(row[:3] for row in report) == expected
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns and collect_sorted(
        mixed_df.select("epochs", "threshold").distinct()
    ) == [("theirs",) * 2]
    assert Counter(collect_sorted(mixed_df, "doc_id", "source")) == Counter(
        row[:2] for row in report for _ in range(row[3])
    )


def test_empty_input_returns_empty_mix(spark):
    sizes = mixing.compute_document_sizes(create_documents_df(spark, []))
    assert (
        collect_sorted(
            mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes)).report(sizes)
        )
        == []
    )


def test_each_source_is_within_half_a_document_of_target_on_sample_data(
    spark, medium_dir
):
    source_groups = queries.source_mix(spark, medium_dir).groupBy(
        "source", "source_size", "target"
    )
    rows = collect_sorted(
        source_groups.agg(F.sum("taken"), F.max("size"), F.max("copies"))
    )
    assert sum(row[1] for row in rows) == pytest.approx(sum(row[2] for row in rows))
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2 and max_copies <= 3
        for *_, target, sampled_size, max_doc_size, max_copies in rows
    )
