from __future__ import annotations

from collections import Counter

import corpus_pipeline
from signalcast.llm.frames import materialize
from tests.building import create_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_row,
    create_documents_df,
    library_ids,
    generate_random_text,
    with_conflicting_columns,
)


def write_tables(spark, data_dir, docs_df, labels: list[tuple]) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        make_document_row(
            seed, generate_random_text(seed, 200), source="web" if seed % 9 else "books"
        )
        for seed in range(100, 160)
    ]
    low_quality_rows = [
        make_document_row(seed, generate_random_text(seed, 200).replace(" ", " ### "))
        for seed in range(200, 220)
    ]
    duplicate_rows = [
        make_document_row(300, generate_random_text(100, 200).replace(" ", "  ")),
        make_document_row(301, generate_random_text(101, 200) + " One more line."),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, clean_rows + low_quality_rows + duplicate_rows + EDGE_CASE_DOCUMENTS
        )
    )
    data_dir = write_tables(
        spark,
        tmp_path,
        docs_df,
        [(row[0], int(row in clean_rows)) for row in clean_rows + low_quality_rows],
    )

    id_counts = [Counter(row[0] for row in collect_sorted(docs_df, "doc_id"))]
    columns = docs_df.columns
    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage_fn(spark, docs_df, data_dir), stage_name)
        assert docs_df.columns == columns
        id_counts.append(Counter(row[0] for row in collect_sorted(docs_df, "doc_id")))
    assert id_counts[0] - id_counts[1] == Counter(range(200, 220))
    assert id_counts[1] - id_counts[2] == Counter([None, 2, 7, 8, 300])
    assert id_counts[2] - id_counts[3] == Counter([301])
    assert set(id_counts[4]) <= set(id_counts[3]) and {
        id_counts[4][row[0]] for row in clean_rows if row[3] == "books"
    } == {3}

    expected_token_counts = Counter()
    for doc_id, text in collect_sorted(docs_df, "doc_id", "text"):
        expected_token_counts[doc_id] += len(library_ids(text))
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert (
        dict(collect_sorted(packed_df.groupBy("doc_id").sum("length")))
        == expected_token_counts
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        collect_sorted(
            corpus_pipeline.run(
                spark, write_tables(spark, tmp_path, create_documents_df(spark, []), [])
            )
        )
        == []
    )
