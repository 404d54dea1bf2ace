"""Keyword counts and other headline statistics.

Keywords match as substrings of the lower-cased title, at most once per article row. Articles are bucketed into
the hour ending after their crawl time. Duplicate deliveries are counted each time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.functions.text import distinct_words
from signalcast.functions.times import (
    hour_ending,
    to_epoch_hour,
    hours,
    parse_iso_timestamp,
)
from signalcast.operators import dictionary
from signalcast.operators.dictionary import Matcher
from signalcast.operators.rows import top_per_group, with_computed
from signalcast.period import Period
from signalcast.storage.workspace import materialize

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# The quantile sketch's rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def with_crawl_time(articles: DataFrame) -> DataFrame:
    """Add ``crawled_at``, which is null if the crawl time cannot be parsed."""
    return with_computed(articles, crawled_at=parse_iso_timestamp(F.col("crawled")))


def filter_valid_crawl_times(articles: DataFrame) -> DataFrame:
    """Add ``crawled_at`` and keep only articles with a valid crawl time."""
    return with_crawl_time(articles).where(F.col("crawled_at").isNotNull())


def crawl_time_prefilter(
    since: datetime | None, until: datetime | None = None
) -> Column:
    """Build a predicate on the raw crawl time string that matches a superset of the articles in the time range.

    The strings sort by local date, which is within a day of the UTC date. Unlike a filter on the parsed
    timestamp, this predicate is pushed down to the Parquet scan, which can then skip the rest of an archive.
    """
    day = timedelta(days=1)
    raw_crawl_time = F.col("crawled")
    since_filter = (
        raw_crawl_time >= (since - day).date().isoformat() if since else F.lit(True)
    )
    return (
        since_filter & (raw_crawl_time < (until + 2 * day).date().isoformat())
        if until
        else since_filter
    )


def build_term_document_matrix(articles: DataFrame, matcher: Matcher) -> DataFrame:
    """Build a sparse term-document matrix: each article row with the list of keywords in its title."""
    return matcher.with_hits(articles, F.lower("title")).select(
        "article_id",
        F.lower("title").alias("title_lower"),
        F.col("hits.needle").alias("keywords"),
        hour_ending(parse_iso_timestamp(F.col("crawled"))).alias("crawled_hour"),
        hour_ending(parse_iso_timestamp(F.col("published"))).alias("published_hour"),
    )


def keyword_mentions(articles: DataFrame, matcher: Matcher) -> DataFrame:
    """Explode each article row with a valid crawl time into one row per ``keyword`` in its title."""
    matched = matcher.with_hits(filter_valid_crawl_times(articles), F.lower("title"))
    return matched.withColumn("keyword", F.explode("hits.needle")).drop("hits")


def crawl_hour() -> Column:
    """Return the end of an article's crawl hour as ``hour_ts``."""
    return hour_ending(F.col("crawled_at")).alias("hour_ts")


def hourly_counts(articles: DataFrame, matcher: Matcher) -> DataFrame:
    """Count matching headlines per hour as ``(hour_ts, keyword, n)``. Zero counts are omitted."""
    return (
        keyword_mentions(articles, matcher)
        .groupBy(crawl_hour(), "keyword")
        .agg(F.count("*").alias("n"))
    )


def compute_hourly_reach(articles: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute ``hourly_counts`` plus the distinct article count, ``n_articles``."""
    per_hour = keyword_mentions(articles, matcher).groupBy(crawl_hour(), "keyword")
    return per_hour.agg(
        F.count("*").alias("n"), F.count_distinct("article_id").alias("n_articles")
    )


def compute_keyword_support(
    counts: DataFrame, terms: DataFrame, period: Period, min_total: int = 0
) -> DataFrame:
    """Count each keyword's occurrences within the period and flag those that reach ``min_total`` as ``kept``."""
    totals = (
        counts.where(period.contains(F.col("hour_ts")))
        .groupBy("keyword")
        .agg(
            F.sum("n").alias("n_total"),
            F.count("*").alias("n_hours"),
            F.max("n").alias("n_peak"),
        )
    )
    support = (
        dictionary.keywords(terms)
        .select("keyword")
        .join(totals, "keyword", "left")
        .fillna(0)
    )
    return support.withColumn("kept", F.col("n_total") >= min_total)


def detect_bursts(
    counts: DataFrame,
    baseline_hours: int = 7 * 24,
    min_count: int = 3,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Find the hours in which a keyword's count spikes above its trailing mean, ``usual_n``.

    ``surprise`` is the Poisson z-score. Add-one smoothing of the baseline total keeps it finite when the window
    has no mentions. The first ``baseline_hours`` of the input are excluded because their baseline window is
    incomplete.
    """
    counts = materialize(counts)
    warmup_end = counts.select(F.min("hour_ts") + hours(baseline_hours)).scalar()
    baseline_window = (
        Window.partitionBy("keyword")
        .orderBy(to_epoch_hour(F.col("hour_ts")))
        .rangeBetween(-baseline_hours, -1)
    )
    baseline = (
        F.coalesce(F.sum("n").over(baseline_window), F.lit(0)) + 1
    ) / baseline_hours
    z_score = (F.col("n") - F.col("usual_n")) / F.sqrt("usual_n")
    scored = counts.withColumn("usual_n", baseline).withColumn("surprise", z_score)
    eligible = scored.where(F.col("hour_ts") >= warmup_end)
    return eligible.where(
        (F.col("n") >= min_count) & (F.col("surprise") >= min_z_score)
    )


def _with_categories(articles: DataFrame, terms: DataFrame) -> DataFrame:
    matched = dictionary.build_category_matcher(terms).with_hits(
        articles, F.lower("title")
    )
    return with_computed(matched, categories=F.array_distinct("hits.category")).drop(
        "hits"
    )


def compute_category_shares(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each category's hourly headline count and its share of all headlines in that hour.

    Articles are pre-aggregated by category set so that one scan yields both the category and total counts.
    """
    per_category_set = (
        _with_categories(filter_valid_crawl_times(articles), terms)
        .groupBy(crawl_hour(), "categories")
        .count()
    )
    with_totals = per_category_set.withColumn(
        "n_all", F.sum("count").over(Window.partitionBy("hour_ts"))
    )
    per_category = (
        with_totals.withColumn("category", F.explode("categories"))
        .groupBy("hour_ts", "category")
        .agg(F.sum("count").alias("n"), F.max("n_all").alias("n_all"))
    )
    return per_category.withColumn("news_share", F.col("n") / F.col("n_all"))


def compute_duplicate_inflation(mentions: DataFrame) -> DataFrame:
    """Compare row counts with distinct article and title counts per keyword and day."""
    counts = mentions.groupBy(
        "keyword", F.to_date("crawled_at").alias("crawl_day")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("article_id").alias("n_articles"),
        F.count_distinct(F.lower("title")).alias("n_titles"),
    )
    return counts.withColumn("inflation", F.try_divide("n_rows", "n_articles"))


def estimate_monthly_reach(mentions: DataFrame) -> DataFrame:
    """Estimate distinct article and site counts per keyword and month using HyperLogLog."""

    def estimate_distinct(values: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(values, DISTINCT_SKETCH_BITS))

    # Hash the site first because the sketch ignores empty strings.
    site_hash = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    return mentions.groupBy(
        "keyword", F.trunc(F.to_date("crawled_at"), "month").alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        estimate_distinct(F.col("article_id")).alias("articles_estimate"),
        estimate_distinct(site_hash).alias("sites_estimate"),
    )


def estimate_crawl_delays(articles: DataFrame) -> DataFrame:
    """Estimate percentiles of the publication-to-crawl delay per site, in whole seconds."""
    delay_micros = F.unix_micros(parse_iso_timestamp(F.col("crawled"))) - F.unix_micros(
        parse_iso_timestamp(F.col("published"))
    )
    delays = with_computed(
        articles.where(F.col("site").isNotNull()),
        delay=F.unix_seconds(F.timestamp_micros(delay_micros)),
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        delays.where(F.col("delay").isNotNull())
        .groupBy("site")
        .agg(
            F.count("*").alias("n"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def find_cooccurring_words(
    articles: DataFrame, terms: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return the ``top_n`` non-dictionary words per category, ranked by headline count.

    Word counts are partially aggregated in each task, so exact counts cost no more than a sketch would.
    """
    categorized = _with_categories(articles, terms).where(F.size("categories") > 0)
    words = categorized.select(
        "categories", F.explode(distinct_words(F.lower("title"))).alias("word")
    )
    word_counts = (
        words.withColumn("category", F.explode("categories"))
        .groupBy("category", "word")
        .agg(F.count("*").alias("n_estimate"))
    )
    non_dictionary_words = word_counts.join(
        dictionary.get_search_terms(terms).select(F.col("term").alias("word")),
        "word",
        "left_anti",
    )
    top_words = top_per_group(
        non_dictionary_words, ["category"], [F.desc("n_estimate"), "word"], top_n
    )
    return top_words.select("category", "place", "word", "n_estimate")


def hourly_word_counts(articles: DataFrame) -> DataFrame:
    """Count the headlines containing each word per hour as ``(hour_ts, word, n)``."""
    words = filter_valid_crawl_times(articles).select(
        crawl_hour(), F.explode(distinct_words(F.lower("title"))).alias("word")
    )
    return words.groupBy("hour_ts", "word").agg(F.count("*").alias("n"))
