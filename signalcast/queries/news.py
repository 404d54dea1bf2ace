"""Queries over articles and the keyword dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalcast.defaults import PERIOD
from signalcast.operators import dictionary, news, search
from signalcast.plans import news as jobs
from signalcast.sources.inputs import InputConfig
from signalcast.sources.tables import load_table, table_path
from signalcast.storage.workspace import new_temp_path

COLLECTION_TIME = "2019-04-09 00:00"


def _get_table_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "news_articles"), table_path(data_dir, "keyword_terms")


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "news_articles"), load_table(
        spark, data_dir, "keyword_terms"
    )


def _load_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    articles, terms = _load_tables(spark, data_dir)
    return news.keyword_mentions(articles, dictionary.build_keyword_matcher(terms))


def keyword_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dictionary terms by category, with each term's position among the model's keywords."""
    return dictionary.list_terms(load_table(spark, data_dir, "keyword_terms"))


def article_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article row with the keywords matched in its headline."""
    articles, terms = _load_tables(spark, data_dir)
    return news.build_term_document_matrix(
        articles, dictionary.build_keyword_matcher(terms)
    )


def news_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headlines containing each keyword per crawl hour."""
    return jobs.count_keywords(
        spark, *_get_table_paths(data_dir), new_temp_path(spark, "keyword-counts")
    )


def keyword_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's frequency in the modelling period and whether it is retained as a feature."""
    inputs = InputConfig.under(data_dir)
    return news.compute_keyword_support(
        inputs.keyword_counts(spark, PERIOD), inputs.terms(spark), PERIOD
    )


def headline_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a keyword's headline count spikes relative to the preceding week."""
    return news.detect_bursts(InputConfig.under(data_dir).keyword_counts(spark))


def category_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's hourly share of all headlines."""
    return news.compute_category_shares(*_load_tables(spark, data_dir))


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redelivered articles and duplicate headlines inflate each keyword's daily count."""
    return news.compute_duplicate_inflation(_load_mentions(spark, data_dir))


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles and sites per keyword and month."""
    return news.estimate_monthly_reach(_load_mentions(spark, data_dir))


def approx_crawl_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between publication and crawling for each site."""
    return news.estimate_crawl_delays(load_table(spark, data_dir, "news_articles"))


def approx_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 25 words that co-occur with each category's keywords, as candidates for the dictionary."""
    return news.find_cooccurring_words(*_load_tables(spark, data_dir))


def article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the archive for each category's English news articles, including the matched words and phrases."""
    return jobs.search_archive(spark, *_get_table_paths(data_dir)).select(
        *search.HIT_COLUMNS
    )


def article_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five articles by crawl time in each category's archive."""
    return search.get_earliest_hits(
        jobs.search_archive(spark, *_get_table_paths(data_dir))
    )


def collect_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles collected for each category in one scheduled run."""
    batch = jobs.collect(
        spark,
        *_get_table_paths(data_dir),
        new_temp_path(spark, "collection"),
        COLLECTION_TIME,
    )
    return batch.select("category", "batch_start", "article_id", "crawled_at", "title")


def backfill_news_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly collection over the archive, reporting what each run collects and how much is new."""
    return jobs.backfill(
        spark, *_get_table_paths(data_dir), new_temp_path(spark, "collection-runs")
    )


def collected_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the output files of all collection runs and compute hourly keyword counts."""
    return jobs.collect_and_count(
        spark, *_get_table_paths(data_dir), new_temp_path(spark, "news-chain")
    )
