"""An interpretable rule-based quality classifier that scores texts with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.llm import text
from signalcast.llm.frames import join_lookup, materialize, unique_column_name
from signalcast.llm.rule_fitting import Condition, Conjunction, fit_rules
from signalcast.storage import files

FEATURES = ["n_words", *text.RATIOS]
MIN_SCORE = 0.7


def _counts(features: list[str]) -> Column:
    return text.counts(
        "text",
        [
            "n_words",
            *text.get_required_counts(name for name in features if name in text.RATIOS),
        ],
    )


def _feature_column(counts: Column, name: str) -> Column:
    return (
        text.ratio(counts, name) if name in text.RATIOS else counts[name].cast("double")
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model: the log odds of a good text are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Conjunction, float]

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""

        def format_condition(condition: Condition) -> str:
            return f"{FEATURES[condition.feature]} {'>' if condition.above else '<='} {condition.threshold:.4g}"

        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(format_condition, rule))}"
            for rule, weight in ranked
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a new JSON file, referencing features by name."""
        rules = [
            {
                "weight": weight,
                "conditions": [(FEATURES[feature], *bound) for feature, *bound in rule],
            }
            for rule, weight in self.weights.items()
        ]
        files.publish_json(spark, path, {"intercept": self.intercept, "rules": rules})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleEnsemble:
        saved = files.read_json(spark, path)
        weights = {
            tuple(
                Condition(FEATURES.index(name), *bound)
                for name, *bound in rule["conditions"]
            ): rule["weight"]
            for rule in saved["rules"]
        }
        return cls(saved["intercept"], weights)

    def _compiled(self, counts: Column) -> Column:
        def to_predicate(condition: Condition) -> Column:
            value = _feature_column(counts, FEATURES[condition.feature])
            return (
                value > condition.threshold
                if condition.above
                else value <= condition.threshold
            )

        terms = (
            F.when(reduce(and_, map(to_predicate, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability that each text is good, without a shuffle and computing only the features the rules use.

        The score depends only on the full text, so identical texts and duplicate rows get the same score. Null text
        is scored as empty text, whose features are all 0. An existing ``name`` column is replaced; others are preserved.
        """
        used_features = sorted(
            {FEATURES[condition.feature] for rule in self.weights for condition in rule}
        )
        counts_col = unique_column_name(docs, f"{name}_counts")
        return (
            docs.withColumn(counts_col, _counts(used_features))
            .withColumn(name, self._compiled(F.col(counts_col)))
            .drop(counts_col)
        )

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``min_score``, unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) >= min_score)
            .drop(score_col)
        )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample the labels of up to ``max_examples`` documents, selecting those with the smallest hashes."""
    valid = labels.filter(F.col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    deduplicated = materialize(
        valid.groupBy("doc_id").agg(F.min("quality").alias("quality")), "labels"
    )
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    # Prefilter so that each task doesn't send its own ``max_examples`` rows to the task that applies the global limit.
    prefiltered = deduplicated.filter(
        sample_key * deduplicated.count() < 2 * max_examples + 100
    )
    return materialize(
        prefiltered.orderBy(sample_key, "doc_id").limit(max_examples), "chosen-labels"
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 0.5,
    seed: int = 0,
) -> RuleEnsemble:
    """Train a quality classifier from ``labels`` (``doc_id``, and ``quality`` as 1 for good or 0 for bad).

    Spark computes features for a sample of at most ``max_examples`` labelled texts; the texts are never collected.
    Rules are extracted from the paths of ``n_trees`` boosted trees, and a higher lasso ``penalty`` keeps fewer of them.

    Null labels and labels with a null or unmatched id are ignored. A duplicate id counts as one example, which is
    bad if any of its labels is bad. Unless both classes are present, there are no rules and all texts get the same
    score. With no examples that score is 0.75, so nothing is rejected without evidence. Other columns are ignored.
    """
    sampled_labels = _sample_labels(docs, labels, max_examples, seed)
    labelled = join_lookup(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], spread_by="doc_id"
    )
    with_counts = labelled.select(
        "doc_id", "quality", _counts(FEATURES).alias("counts")
    )
    examples = with_counts.groupBy("doc_id", "quality").agg(
        F.max("counts").alias("counts")
    )
    feature_columns = (
        _feature_column(F.col("counts"), name).alias(name) for name in FEATURES
    )
    sample = (
        examples.select("doc_id", "quality", *feature_columns)
        .toArrow()
        .sort_by("doc_id")
    )

    targets = sample["quality"].to_numpy().astype(float)
    if targets.all() or not targets.any():
        return RuleEnsemble(
            math.log((targets.sum() + 1.5) / (len(targets) - targets.sum() + 0.5)), {}
        )
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return RuleEnsemble(*fit_rules(features, targets, n_trees, depth, penalty, seed))
