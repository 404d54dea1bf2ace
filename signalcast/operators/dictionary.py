"""Build the keyword dictionary ``(term_id, category, term)`` and match its entries against text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from signalcast.functions.arrays import array_literal, evaluate_once
from signalcast.functions.text import mark_word_boundaries
from signalcast.operators.rows import (
    collect_bounded,
    with_running_totals,
    create_literal_df,
    with_computed,
)

# Up to this many entries are inlined in the query plan and checked one by one; larger dictionaries use a join.
MAX_INLINE_ENTRIES = 2_000

# Maximum length of the prefix used as the join key between text positions and dictionary entries.
JOIN_KEY_LENGTH = 4

# A model has one feature per signal and lag, so by default more signals than this are treated as an error.
MAX_SIGNALS = 10_000


def from_list(listed: DataFrame) -> DataFrame:
    """Build a dictionary without categories from ``(line_no, keyword)`` rows."""
    return listed.select(
        F.col("line_no").cast("bigint").alias("term_id"),
        F.lit(None).cast("string").alias("category"),
        F.col("keyword").alias("term"),
    )


def from_categories(mappings: DataFrame, column: str) -> DataFrame:
    """Build a dictionary from a map column of category to terms, numbering the terms in source order."""

    def to_term_structs(entry: Column) -> Column:
        return F.transform(
            entry["value"],
            lambda term: F.struct(entry["key"].alias("category"), term.alias("term")),
        )

    exploded = mappings.select(
        F.posexplode(F.flatten(F.transform(F.map_entries(column), to_term_structs)))
    )
    return exploded.select((F.col("pos") + 1).cast("bigint").alias("term_id"), "col.*")


def _normalize_terms(terms: DataFrame) -> DataFrame:
    return terms.where(F.col("term") != "").withColumn("keyword", F.lower("term"))


def keywords(terms: DataFrame) -> DataFrame:
    """Return the distinct lower-cased terms with their lowest ``term_id``. Whitespace is preserved."""
    deduplicated = (
        _normalize_terms(terms)
        .groupBy("keyword")
        .agg(F.min("term_id").alias("term_id"))
    )
    return deduplicated.select("term_id", "keyword")


def collect_keywords(terms: DataFrame, max_signals: int = MAX_SIGNALS) -> list[str]:
    """Collect the keywords in ``term_id`` order, which is also their order in a feature vector."""
    return [
        row.keyword
        for row in sorted(
            collect_bounded(keywords(terms), max_signals, "keywords for one model")
        )
    ]


def list_terms(terms: DataFrame, category: str | None = None) -> DataFrame:
    """List terms with their position in the category and their model keyword index, optionally for one category."""
    normalized = _normalize_terms(
        terms if category is None else terms.where(F.col("category") == category)
    )
    positions = with_running_totals(
        keywords(terms).withColumn("one", F.lit(1)),
        [],
        F.col("term_id"),
        {"position": "one"},
    )
    return normalized.join(positions.select("keyword", "position"), "keyword").select(
        "term_id",
        "category",
        F.row_number()
        .over(Window.partitionBy("category").orderBy("term_id"))
        .alias("term_no"),
        "term",
        "keyword",
        (F.col("position") - 1).cast("int").alias("keyword_index"),
    )


class Matcher:
    """Finds the entries whose ``needle`` occurs in a text as a literal substring, including overlapping matches.

    The size of ``entries`` is checked once. A small list is matched inline during the scan, with no shuffle. A large
    one requires a join, so streaming queries match each micro-batch as a static DataFrame.
    """

    def __init__(self, entries: DataFrame) -> None:
        self._entries = entries
        collected = entries.limit(MAX_INLINE_ENTRIES + 1).collect()
        self._inline = (
            [row.asDict() for row in collected]
            if len(collected) <= MAX_INLINE_ENTRIES
            else None
        )

    def with_hits(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add ``hits``: the matching entries as structs, sorted by their columns; empty if there are none."""
        hits_type = ArrayType(self._entries.schema)
        if self._inline is None:
            keyed = rows.withColumn("text_key", F.unhex(F.sha2(text, 256)))
            matched = keyed.join(self._hits_by_text(rows, text), "text_key", "left")
            return matched.select(
                *rows.columns,
                F.coalesce("hits", array_literal([], hits_type)).alias("hits"),
            )

        entries = F.sort_array(array_literal(self._inline, hits_type))

        def find_matches(text_value: Column) -> Column:
            return F.filter(entries, lambda entry: text_value.contains(entry["needle"]))

        return with_computed(rows, hits=evaluate_once(text, find_matches))

    def _hits_by_text(self, rows: DataFrame, text: Column) -> DataFrame:
        """Match each distinct text by equi-joining the substring at each position to the entries on their prefix."""
        length = F.length("needle")
        max_length, key_lengths = self._entries.agg(
            F.max(length), F.collect_set(F.least(length, F.lit(JOIN_KEY_LENGTH)))
        ).first()
        substrings = F.regexp_extract_all(
            "text", F.lit(f"(?s)(?=(.{{1,{max_length}}}))."), 1
        )
        text_prefixes = (
            rows.select(text.alias("text"))
            .distinct()
            .withColumn("digest", F.sha2("text", 256))
            .select("digest", F.explode(substrings).alias("ahead"))
            .withColumn(
                "start",
                F.explode(F.array(*(F.substring("ahead", 1, n) for n in key_lengths))),
            )
        )
        entry_prefixes = self._entries.select(
            F.substring("needle", 1, JOIN_KEY_LENGTH).alias("start"),
            F.struct("*").alias("entry"),
        )
        matches = text_prefixes.join(entry_prefixes, "start").where(
            F.col("ahead").startswith(F.col("entry.needle"))
        )
        hits = matches.groupBy("digest").agg(
            F.sort_array(F.collect_set("entry")).alias("hits")
        )
        # Deriving the join key after the aggregation forces a separate shuffle on this side. Without it, Spark
        # cannot split partitions on the other side that are skewed by duplicate texts.
        return hits.select(F.unhex("digest").alias("text_key"), "hits")


def build_keyword_matcher(terms: DataFrame) -> Matcher:
    """Build a matcher for lower-cased titles. Hits are in ``term_id`` order, with the keyword as ``needle``."""
    return Matcher(keywords(terms).withColumnRenamed("keyword", "needle"))


def build_matcher_from_list(spark: SparkSession, listed: Sequence[str]) -> Matcher:
    """Like ``build_keyword_matcher``, but for an in-memory keyword list, such as that of a saved model."""
    return Matcher(
        create_literal_df(spark, list(enumerate(listed)), "place int, needle string")
    )


def build_category_matcher(terms: DataFrame) -> Matcher:
    """Build a matcher for lower-cased titles. Hits include a ``category``."""
    return Matcher(
        _normalize_terms(terms).select("category", F.col("keyword").alias("needle"))
    )


def get_search_terms(terms: DataFrame) -> DataFrame:
    """Return each category's distinct terms, trimmed and lower-cased."""
    cleaned = terms.select("category", F.lower(F.trim("term")).alias("term"))
    return cleaned.where(F.col("term") != "").distinct()


def build_search_matcher(terms: DataFrame) -> Matcher:
    """Build a matcher for lower-cased titles, for use with ``with_whole_word_hits``. Hits include a ``category``."""
    term = F.col("term")
    return Matcher(
        get_search_terms(terms).select(
            "category", term.alias("needle"), mark_word_boundaries(term).alias("marked")
        )
    )


def with_whole_word_hits(rows: DataFrame, matcher: Matcher, text: Column) -> DataFrame:
    """Add the ``hits`` that have no adjacent letter or digit, using a matcher from ``build_search_matcher``."""

    def filter_whole_words(marked_text: Column) -> Column:
        return F.filter("hits", lambda hit: marked_text.contains(hit["marked"]))

    word_hits = F.when(
        F.size("hits") > 0,
        evaluate_once(mark_word_boundaries(text), filter_whole_words),
    ).otherwise(F.col("hits"))
    return with_computed(matcher.with_hits(rows, text), hits=word_hits)
