from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalcast.llm import quality_classifier, queries, rule_fitting
from signalcast.llm.quality_classifier import FEATURES, RuleEnsemble
from signalcast.llm.rule_fitting import Condition
from tests.building import create_df, collect_sorted
from tests.comparing import pairwise_auc
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document_row,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_lasso_solution_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(3000, bool), rng.random((3000, 12)) < 0.4])
    labels = rng.random(3000) < 1 / (
        1 + np.exp(1 - 3 * design_matrix[:, 1] + 2 * design_matrix[:, 2])
    )
    penalties = np.array([0] + [30.0] * 12)
    weights = rule_fitting.lasso_logistic(
        design_matrix, labels.astype(float), penalties
    )
    gradient = design_matrix.T @ (1 / (1 + np.exp(-(design_matrix @ weights))) - labels)
    assert (
        list(np.flatnonzero(weights)) == [0, 1, 2] and np.abs(gradient[3:]).max() < 30
    )
    np.testing.assert_allclose(gradient[:3], [0, -30, 30], atol=0.2)


def test_fit_recovers_true_conjunction_as_top_rule_of_sparse_model():
    features = np.random.default_rng(0).random((2000, 5))
    labels = (features[:, 1] > 0.6) & (features[:, 3] <= 0.3)
    _, weights = rule_fitting.fit_rules(
        features, labels.astype(float), n_trees=30, depth=3, penalty=0.5, seed=0
    )
    top_rule = max(weights, key=lambda rule: abs(weights[rule]))
    assert [
        (*condition[:2], round(condition.threshold, 1)) for condition in top_rule
    ] == [(1, True, 0.6), (3, False, 0.3)]
    assert len(weights) < 10


def test_rules_compile_to_single_pass_column_expressions(spark):
    few_words = Condition(FEATURES.index("n_words"), False, 2)
    high_symbol_ratio = Condition(FEATURES.index("symbols_per_word"), True, 0.5)
    model = RuleEnsemble(
        1.0, {(few_words,): -0.5, (few_words, high_symbol_ratio): -2.0}
    )
    assert model.describe() == [
        "-2.00 if n_words <= 2 and symbols_per_word > 0.5",
        "-0.50 if n_words <= 2",
    ]
    docs_df = create_documents_df(
        spark,
        [
            make_document_row(*entry)
            for entry in enumerate(["a# b# c#", "a# b", "a# b#", None])
        ],
    ).checkpoint()
    scores = [
        score for _, score in collect_sorted(model.score(docs_df), "doc_id", "score")
    ]
    np.testing.assert_allclose(scores, 1 / (1 + np.exp([-1, -0.5, 1.5, -0.5])))
    plan = model.keep_good(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Exchange", plan) and plan.count("[#*$%&|<>]") == 1


def test_model_trained_on_edge_cases_round_trips_and_filters_documents(spark, tmp_path):
    rows = [
        make_document_row(
            seed,
            generate_random_text(seed, 60).replace(" ", " " if seed % 4 else " ## "),
        )
        for seed in range(100, 200)
    ]
    labels = [(seed, int(seed % 4 > 0)) for seed in range(100, 200)] + [
        (100, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + rows[:5] + EDGE_CASE_DOCUMENTS)
    )
    model = quality_classifier.train(
        docs_df,
        create_df(spark, LABELS_SCHEMA, labels).withColumn("text", F.lit("theirs")),
    )
    model.save(spark, f"{tmp_path}/rules.json")
    assert RuleEnsemble.load(spark, f"{tmp_path}/rules.json") == model
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df) == collect_sorted(
        docs_df.filter("text IS NULL OR text NOT LIKE '%##%'")
    )


def test_training_sample_is_capped_and_empty_training_set_rejects_nothing(spark):
    docs_df = create_documents_df(
        spark, [make_document_row(doc_id, "text") for doc_id in range(500)]
    )
    all_negative_model = quality_classifier.train(
        docs_df, docs_df.selectExpr("doc_id", "0 AS quality"), max_examples=10
    )
    assert all_negative_model == RuleEnsemble(pytest.approx(np.log(1.5 / 10.5)), {})
    empty_model = quality_classifier.train(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        empty_model.keep_good(docs_df).count() == 500
        and collect_sorted(empty_model.score(create_documents_df(spark, []))) == []
    )


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = queries.load(spark, medium_dir, "labels")
    scores_df = queries.quality_scores(spark, medium_dir)
    held_out_pdf = scores_df.filter("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        held_out_pdf.predicted == held_out_pdf.quality
    ).mean() >= 0.97 and pairwise_auc(held_out_pdf.score, held_out_pdf.quality) >= 0.97

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.load(spark, medium_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted(scores_df)
