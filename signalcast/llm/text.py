"""Word splitting and text statistics as built-in column expressions. Null text is treated as empty."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalcast.functions.arrays import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8

# Length-independent text metrics, each defined by its (numerator, denominator) count names.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    return F.regexp_replace(null_to_empty(text), IRREGULAR_WHITESPACE_PATTERN, " ")


def _skip(items: Column, count: int) -> Column:
    return F.slice(items, count + 1, F.size(items))


def _ngrams(tokens: Column, n: int) -> Column:
    """Return word n-grams as strings. They are built by recursive doubling, so ``n`` must be a power of two."""
    if n == 1:
        return tokens

    def concat_halves(halves: Column) -> Column:
        joined = F.zip_with(
            halves,
            _skip(halves, n // 2),
            lambda left, right: F.concat(left, F.lit(" "), right),
        )
        return F.slice(joined, 1, F.greatest(F.size(halves) - n // 2, F.lit(0)))

    return evaluate_once(_ngrams(tokens, n // 2), concat_halves)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams, including their first occurrence."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, index - 1)["window"],
                F.get(sorted_ngrams, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        lengths = F.zip_with(
            starts,
            _skip(starts, 1),
            lambda start, next_start: F.least(
                next_start - start, F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    def count_repeated(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            evaluate_once(
                evaluate_once(F.sort_array(indexed), find_duplicate_starts),
                count_covered,
            )
        )

    return evaluate_once(_ngrams(tokens, REPEAT_WINDOW_WORDS), count_repeated)


def counts(text: Column | str, names: Iterable[str]) -> Column:
    """Return a struct of the named text counts as longs. Lines are split on ``\\n``, and blank lines are ignored.

    The result is a single-row generator, which stops Catalyst from inlining the counts into every filter on its fields.
    """
    text = null_to_empty(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_stutters": F.size(
                F.filter(tokens, lambda word, index: word == F.get(tokens, index - 1))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_punctuation": F.regexp_count(text, F.lit(r"[.,;:!?]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit(r"[0-9]")),
        }
        return F.struct(
            *(
                count_exprs[name].cast("long").alias(name)
                for name in dict.fromkeys(names)
            )
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    text_counts = evaluate_once(
        split_words(text),
        lambda tokens: evaluate_once(
            non_blank_lines, lambda lines: build_counts(tokens, lines)
        ),
    )
    return F.explode(F.array(text_counts))


def get_required_counts(ratios: Iterable[str]) -> list[str]:
    return [count_name for name in ratios for count_name in RATIOS[name]]


def ratio(text_counts: Column, name: str) -> Column:
    """Compute one of ``RATIOS`` from a ``counts`` struct, returning 0 when the denominator is zero."""
    numerator, denominator = RATIOS[name]
    return text_counts[numerator] / F.greatest(text_counts[denominator], F.lit(1))
