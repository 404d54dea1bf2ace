from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalcast.llm import exact_dedup, queries
from tests.building import collect_sorted
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_row,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)

SHARED_PREFIX = generate_random_text(0, 30)
SHARED_PREFIX_DOCUMENTS = [
    make_document_row(doc_id, SHARED_PREFIX + ("" if doc_id % 2 else str(doc_id % 300)))
    for doc_id in range(10, 2000)
]
AMBIGUOUS_ID_DOCUMENTS = [
    *(
        make_document_row(20, text)
        for text in ("one", "first text", "first  text", "second text")
    ),
    *(
        make_document_row(None, text)
        for text in ("second text", "no id", "no\tid")
        for _ in range(10)
    ),
]


def run_reference_query(docs) -> pa.Table:
    connection = duckdb.connect()
    connection.register("documents", docs.toArrow())
    return pa.table(connection.sql(queries.EXACT_COPIES_SQL))


def test_matches_reference_sql_on_sample_data(spark, medium_dir):
    assert_same_rows(
        queries.exact_copies(spark, medium_dir),
        run_reference_query(queries.load(spark, medium_dir, "documents")),
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS + AMBIGUOUS_ID_DOCUMENTS, SHARED_PREFIX_DOCUMENTS, []],
    ids=["odd", "crowded", "empty"],
)
def test_matches_reference_sql_on_edge_cases(spark, rows):
    docs = create_documents_df(spark, rows)
    assert_same_rows(
        exact_dedup.find_exact_duplicates(with_conflicting_columns(docs)),
        run_reference_query(docs),
    )


def test_matching_is_sensitive_to_leading_whitespace_case_and_last_byte(spark):
    texts = [
        "a b",
        "a \n\tb",
        " a b",
        "A b",
        "a b",
        SHARED_PREFIX + "x",
        SHARED_PREFIX + "y",
    ]
    result_df = exact_dedup.find_exact_duplicates(
        create_documents_df(
            spark, [make_document_row(*entry) for entry in enumerate(texts)]
        )
    )
    assert collect_sorted(
        result_df.filter("group_size > 1"), "doc_id", "keep_id", "kept"
    ) == [(0, 0, True), (1, 0, False)]


def test_duplicates_and_shared_prefixes_do_not_skew_range_partitions(spark):
    partition_sizes = collect_sorted(
        exact_dedup._partition_by_range(
            create_documents_df(spark, SHARED_PREFIX_DOCUMENTS)
        )
        .groupBy("range")
        .count(),
        "count",
    )
    assert (
        len(partition_sizes) == 8
        and partition_sizes[-1][0] < len(SHARED_PREFIX_DOCUMENTS) / 5
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.length(column) * 0)
    docs = create_documents_df(spark, SHARED_PREFIX_DOCUMENTS)
    assert_same_rows(exact_dedup.find_exact_duplicates(docs), run_reference_query(docs))


def test_drop_exact_duplicates_keeps_one_row_per_text(spark, nothing_broadcast):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS + AMBIGUOUS_ID_DOCUMENTS)
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (doc_id, split_words(text))
        for doc_id, text in collect_sorted(deduplicated_df, "doc_id", "text")
    ]
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        -6,
        1,
        3,
        4,
        5,
        7,
        20,
        20,
        2**63 - 1,
    ]
    assert actual[1] == (None, ["no", "id"]) and actual[8:10] == [
        (20, ["first", "text"]),
        (20, ["second", "text"]),
    ]
