"""Iterative refinement of the keyword dictionary using the event model."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.functions.arrays import array_literal
from signalcast.models import boosting, forecasters
from signalcast.operators import dictionary, news, screening
from signalcast.operators.rows import create_literal_df
from signalcast.operators.signals import news_signals
from signalcast.period import HOUR, Period
from signalcast.plans.training import EVENT_CONFIG, TrainingConfig
from signalcast.session import run_concurrently
from signalcast.sources.inputs import InputConfig
from signalcast.sources.tables import SCHEMAS, to_ddl
from signalcast.storage import sinks
from signalcast.storage.workspace import materialize

DISCOVERED_CATEGORY = "discovered"
LOG_SCHEMA = "step_no int, keyword string, action string, n_splits bigint, validation_auc double, accepted boolean"

# Minimum z-score of a word's association with the model residuals for it to become a candidate.
MIN_Z_SCORE = 3.0


def _select_candidate_words(
    word_counts: DataFrame,
    fit: boosting.FitResult,
    tried_words: Collection[str],
    limit: int,
) -> list[str]:
    """Return the untried words most predictive of the large moves the model missed in its training set."""
    n_non_events = F.col("class_counts")[0]
    n_events = F.col("class_counts")[1]
    residual = n_events - (n_non_events + n_events) * F.col("probs")[1]
    residuals = materialize(
        fit.scores()
        .where(~F.col("held_out"))
        .select("hour_ts", residual.alias("surprise"))
    )
    untried_counts = word_counts.where(
        ~F.array_contains(
            array_literal(sorted(tried_words), "array<string>"), F.col("word")
        )
    )
    significant_words = screening.compute_word_z_scores(
        untried_counts, residuals
    ).where(F.col("z") >= MIN_Z_SCORE)
    return [
        row.word for row in significant_words.orderBy(F.desc("z"), "word").take(limit)
    ]


def _build_revised_terms(
    terms: DataFrame, original_keywords: Sequence[str], selected_keywords: Sequence[str]
) -> DataFrame:
    """Build the dictionary for ``selected_keywords``, preserving the terms and categories of existing keywords."""
    next_id = terms.agg(F.max("term_id")).first()[0] + 1
    indexed_new_words = enumerate(
        (word for word in selected_keywords if word not in original_keywords), next_id
    )
    new_rows = [
        (term_id, DISCOVERED_CATEGORY, word) for term_id, word in indexed_new_words
    ]
    retained_terms = terms.where(
        F.array_contains(
            array_literal(list(selected_keywords), "array<string>"), F.lower("term")
        )
    )
    return retained_terms.unionByName(
        create_literal_df(
            terms.sparkSession, new_rows, to_ddl(SCHEMAS["keyword_terms"])
        )
    )


@dataclass(frozen=True)
class _Trial:
    """A keyword list and the event model trained on it."""

    keywords: list[str]
    fit: boosting.FitResult
    splits: Counter

    @classmethod
    def run(
        cls,
        keywords: list[str],
        labels: DataFrame,
        counts: DataFrame,
        setup: TrainingConfig,
    ) -> _Trial:
        signals = news_signals(counts, keywords, setup.period)
        fit = forecasters.fit_event_model(
            labels, signals, setup.test_start, setup.params
        )
        splits_per_keyword = (
            fit.model.split_counts(labels.sparkSession)
            .groupBy("signal_name")
            .agg(F.sum("n_splits"))
        )
        return cls(keywords, fit, Counter(dict(splits_per_keyword.collect())))

    @property
    def auc(self) -> float | None:
        return self.fit.history.as_scored[1]

    def beats(self, other: _Trial, margin: float) -> bool:
        return self.auc is not None and self.auc >= other.auc + margin

    def log_rows(
        self, step_no: int, previous_keywords: Sequence[str], accepted: bool
    ) -> list[tuple]:
        actions = dict.fromkeys(previous_keywords, "dropped")
        actions.update(
            {
                keyword: "kept" if keyword in actions else "added"
                for keyword in self.keywords
            }
        )
        return [
            (step_no, word, action, self.splits[word], self.auc, accepted)
            for word, action in actions.items()
        ]


def refine_dictionary(
    spark: SparkSession,
    inputs: InputConfig,
    output: str,
    setup: TrainingConfig = EVENT_CONFIG,
    words_per_step: int = 5,
    min_improvement: float = 0.002,
) -> DataFrame:
    """Drop keywords unused by the event model, add candidate words, and retrain until ROC AUC stops improving.

    Each step is validated on the tail of the training period, so the test set stays unseen. The first step that
    does not raise validation AUC by ``min_improvement`` is rejected and ends the search. The best dictionary is
    written to ``<output>/refined_terms``. The returned log, also saved as ``<output>/refinement_log``, has one row
    per step and keyword with its ``action`` (kept, added or dropped); step 0 is the input dictionary.
    """
    if min_improvement <= 0:
        raise ValueError(
            "the search ends only if each step has to improve by a positive amount"
        )
    train_period = Period(setup.period.start, setup.test_start - HOUR)
    train_config = replace(setup, period=train_period)

    def materialize_train_rows(hourly_df: DataFrame) -> DataFrame:
        return materialize(hourly_df.where(train_period.contains(F.col("hour_ts"))))

    terms = inputs.terms(spark)
    articles = inputs.articles_around(spark, train_period)
    tables = [
        setup.labels(spark, inputs),
        inputs.keyword_counts(spark, train_period),
        news.hourly_word_counts(articles),
    ]
    labels, counts, word_counts = run_concurrently(
        spark, [partial(materialize_train_rows, df) for df in tables]
    )

    baseline = best = _Trial.run(
        dictionary.collect_keywords(terms), labels, counts, train_config
    )
    log = baseline.log_rows(0, baseline.keywords, accepted=True)
    tried_words = set(baseline.keywords)
    for step_no in itertools.count(1):
        candidates = _select_candidate_words(
            word_counts, best.fit, tried_words, words_per_step
        )
        proposed_keywords = [
            keyword for keyword in best.keywords if best.splits[keyword]
        ] + candidates
        if not proposed_keywords or proposed_keywords == best.keywords:
            break
        if candidates:
            tried_words.update(candidates)
            counts = counts.unionByName(
                materialize_train_rows(
                    news.hourly_counts(
                        articles, dictionary.build_matcher_from_list(spark, candidates)
                    )
                )
            )

        trial = _Trial.run(proposed_keywords, labels, counts, train_config)
        accepted = trial.beats(best, min_improvement)
        log += trial.log_rows(step_no, best.keywords, accepted)
        if not accepted:
            break
        best = trial

    sinks.save(
        _build_revised_terms(terms, baseline.keywords, best.keywords),
        output,
        "refined_terms",
    )
    return sinks.save(
        create_literal_df(spark, log, LOG_SCHEMA), output, "refinement_log"
    )
