from __future__ import annotations

import random
import re
from collections import Counter

from signalcast.llm import quality_rules, queries
from tests.building import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_row,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)


def compute_expected_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b ", "#\n", "\r\n", "é\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    # Boundary cases: 18 of 60 words repeated is exactly at the 30% threshold; 18 of 59 exceeds it.
    texts += [
        f"{generate_random_text(1, 9)} {generate_random_text(2, n_words)} {generate_random_text(1, 9)}"
        for n_words in (42, 41)
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        make_document_row(doc_id, text) for doc_id, text in enumerate(texts, 100)
    ]
    evaluated_df = quality_rules.evaluate_rules(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    actual = collect_sorted(
        evaluated_df, "doc_id", *quality_rules.BASE_COUNTS, "base_failed", "kept"
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (row[0], *compute_expected_base_metrics(row[1])) for row in rows
    )
    assert {row[-2:] for row in actual} == {
        (True, False),
        (False, True),
        (False, False),
    }


def test_thresholds_are_per_group_with_language_fallback_for_small_groups(
    spark, nothing_broadcast
):
    def generate_code_like_text(seed: int) -> str:
        return generate_random_text(seed, 60).replace(" ", " | ")

    def generate_long_word_text(seed: int) -> str:
        return generate_random_text(seed, 60, (9, 15))

    rows = [
        make_document_row(seed, generate_random_text(seed, 60), "en", "news")
        for seed in range(400)
    ]
    rows += [
        make_document_row(seed, generate_code_like_text(seed), "en", None)
        for seed in range(1000, 1110)
    ]
    rows += [
        make_document_row(seed, generate_long_word_text(seed), "de", "news")
        for seed in range(2000, 2110)
    ]
    rows += [
        make_document_row(-1, generate_code_like_text(1), "en", "news"),
        make_document_row(-2, generate_long_word_text(2), "en", "news"),
        make_document_row(-3, generate_random_text(3, 60), "de", "small"),
        make_document_row(-4, generate_long_word_text(4), "de", "small"),
        make_document_row(-5, generate_random_text(5, 60), "rare", "small"),
        make_document_row(-6, generate_random_text(6, 60).upper(), "rare", "small"),
    ]
    assert collect_sorted(
        quality_rules.evaluate_rules(create_documents_df(spark, rows)).filter(
            "NOT kept"
        ),
        "doc_id",
        "failed_rules",
    ) == [
        (-6, ["capital_share"]),
        (-3, ["word_length"]),
        (-2, ["word_length"]),
        (-1, ["symbols_per_word"]),
    ]


def test_filter_preserves_columns_and_rows_with_null_ids(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    filtered_df = quality_rules.filter_by_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id") == [
        (None,),
        (None,),
        (-6,),
        (7,),
        (7,),
        (8,),
        (2**63 - 1,),
    ]


def test_handles_empty_input_and_all_documents_failing_base_rules(spark):
    assert (
        collect_sorted(quality_rules.evaluate_rules(create_documents_df(spark, [])))
        == []
    )
    assert collect_sorted(
        quality_rules.evaluate_rules(
            create_documents_df(spark, [make_document_row(1, None)])
        )
    ) == [(1, 0, 0, 0, 0, 0, True, False, [])]


def test_keeps_clean_and_rejects_low_quality_sample_documents(spark, medium_dir):
    evaluated_df = queries.adaptive_quality_rules(spark, medium_dir).filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(
        collect_sorted(
            evaluated_df.join(queries.load(spark, medium_dir, "labels"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
