"""Quality rules whose thresholds follow each language and source, in built-in functions only.

A fixed cut-off suits one kind of text: German words are longer than English ones, and a forum on programming has
more symbols than a newspaper. Here each group's own quartiles decide what is far out for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.llm import text
from signalcast.llm.frames import filter_by_id, join_lookup, materialize

GROUP_KEYS = ["lang", "source"]
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SKETCH_SIZE = 1024

# What ``grouping_id`` says at each level of a rollup over language and source.
PER_GROUP, PER_LANGUAGE, WHOLE_CORPUS = 0, 1, 3


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose ``ratio`` (one of ``text.RATIOS``) is far above their group's, or also far below.

    ``least_spread`` stands in for a smaller interquartile range. Without it, a group in which most texts have no
    symbol at all would lose every text that has one.
    """

    ratio: str
    least_spread: float
    two_sided: bool = False


RULES = (
    Rule("word_length", 0.75, two_sided=True),
    Rule("symbols_per_word", 0.03),
    Rule("capital_share", 0.1),
    Rule("dup_line_share", 0.12),
    Rule("stutter_share", 0.06),
)


@dataclass(frozen=True)
class RuleSettings:
    """How strict the rules are.

    - ``min_words``, ``max_repeat_percent``: the base rules, which no group can loosen.
    - ``spreads``: thresholds lie this many interquartile ranges outside the quartiles. Unlike a fixed percentile,
      that takes nothing from a clean group, and junk cannot shift it far while it is under a quarter of the group.
    - ``min_group``: a group with fewer texts uses its language's merged sketches, or else those of the corpus.
    """

    rules: Sequence[Rule] = RULES
    min_words: int = 20
    max_repeat_percent: int = 30
    spreads: float = 3.0
    min_group: int = 100


def compute_metrics(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Each document's group, base counts, ratios and ``base_failed``."""
    ratios = [rule.ratio for rule in settings.rules]
    counted = docs.select(
        "doc_id",
        *GROUP_KEYS,
        text.counts("text", BASE_COUNTS + text.get_required_counts(ratios)).alias("n"),
    )
    too_short = F.col("n.n_words") < settings.min_words
    repetitive = 100 * F.col("n.n_repeat_words") > settings.max_repeat_percent * F.col(
        "n.n_words"
    )
    return counted.select(
        "doc_id",
        *GROUP_KEYS,
        *(f"n.{name}" for name in BASE_COUNTS),
        (too_short | repetitive).alias("base_failed"),
        *(text.ratio(F.col("n"), name).alias(name) for name in ratios),
    )


def _outlier_bounds(rule: Rule, spreads: float) -> dict[str, Column]:
    lower, upper = (
        F.kll_sketch_get_quantile_double(rule.ratio, F.lit(rank))
        for rank in (0.25, 0.75)
    )
    reach = spreads * F.greatest(upper - lower, F.lit(rule.least_spread))
    return {
        f"min_{rule.ratio}": lower - reach if rule.two_sided else F.lit(0.0),
        f"max_{rule.ratio}": upper + reach,
    }


def compute_thresholds(
    measured: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """``min_<ratio>`` and ``max_<ratio>`` per language and source, from all texts that pass the base rules.

    Each task adds its texts to KLL sketches, so a group of any size sends one small row per task.
    """
    ratios = [rule.ratio for rule in settings.rules]
    sketches = (
        F.kll_sketch_agg_double(name, SKETCH_SIZE).alias(name) for name in ratios
    )
    per_group = (
        measured.filter(~F.col("base_failed"))
        .groupBy(*GROUP_KEYS)
        .agg(F.count("*").alias("n"), *sketches)
    )
    merged = per_group.rollup(*GROUP_KEYS).agg(
        F.grouping_id().alias("level"),
        (F.sum("n") >= settings.min_group).alias("enough"),
        *(F.kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in ratios),
    )
    fences = {
        name: fence
        for rule in settings.rules
        for name, fence in _outlier_bounds(rule, settings.spreads).items()
    }
    usable = F.col("enough") | (F.col("level") == WHOLE_CORPUS)
    levels = materialize(
        merged.select(
            *GROUP_KEYS, "level", F.when(usable, F.array(*fences.values())).alias("own")
        ),
        "fences",
    )

    corpus = levels.filter(F.col("level") == WHOLE_CORPUS).select("own").scalar()
    languages = levels.filter(F.col("level") == PER_LANGUAGE).select(
        "lang", F.col("own").alias("of_language")
    )
    groups = join_lookup(
        levels.filter(F.col("level") == PER_GROUP),
        languages,
        ["lang"],
        spread_by="source",
    )
    chosen = groups.select(
        *GROUP_KEYS, F.coalesce("own", "of_language", corpus).alias("fences")
    )
    return chosen.select(
        *GROUP_KEYS,
        *(F.col("fences")[place].alias(name) for place, name in enumerate(fences)),
    )


def evaluate_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the base counts, ``base_failed``, ``kept`` and the ``failed_rules``.

    Texts are read once and whole, however long. Null and empty texts count 0 and fail the base rules. A null
    language or source is a group like any other, and a null id is passed on. A value equal to a threshold passes.
    Repeated rows each count and each get a row, other columns are ignored, and no documents give no rows.
    """
    measured = materialize(compute_metrics(docs, settings), "text-measures")
    limits = materialize(compute_thresholds(measured, settings), "thresholds")
    broken = (
        F.when(
            ~F.col(rule.ratio).between(
                F.col(f"min_{rule.ratio}"), F.col(f"max_{rule.ratio}")
            ),
            rule.ratio,
        )
        for rule in settings.rules
    )
    failed_rules = F.array_compact(F.array(*broken))
    kept = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    joined = join_lookup(measured, limits, GROUP_KEYS, spread_by="doc_id", how="left")
    return joined.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        kept.alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def filter_by_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """``docs``, with all its columns, less every id of which ``judge`` rejects a row. Rows without an id stay."""
    rejected = evaluate_rules(docs, settings).filter(~F.col("kept")).select("doc_id")
    return filter_by_id(docs, materialize(rejected, "rejected-ids"), "anti")
