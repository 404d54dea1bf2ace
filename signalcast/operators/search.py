"""Article search by each category's words and phrases, matching the behavior of news collection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.functions.times import hour_ceiling, from_epoch_hour, to_epoch_hour
from signalcast.operators.dictionary import Matcher, with_whole_word_hits
from signalcast.operators.rows import top_per_group
from signalcast.period import HOUR, hours_since_epoch

HIT_COLUMNS = ("category", "article_id", "crawled_at", "terms")


@dataclass(frozen=True)
class SearchScope:
    """Article filters for a search. Comparisons are case-insensitive and do not trim whitespace."""

    language: str = "english"
    site_type: str = "news"
    locations: tuple[str, ...] = ("united states", "united kingdom", "australia")

    def admits(self) -> Column:
        allowed_locations = [location.lower() for location in self.locations]
        return (
            (F.lower("lang") == self.language.lower())
            & (F.lower("site_type") == self.site_type.lower())
            & F.exists(
                "locations", lambda location: F.lower(location).isin(allowed_locations)
            )
        )


ENGLISH_NEWS = SearchScope()


def search_articles(
    articles: DataFrame, matcher: Matcher, scope: SearchScope = ENGLISH_NEWS
) -> DataFrame:
    """Return one row per in-scope article row and ``category`` whose ``terms`` match whole words in the title.

    ``matcher`` comes from ``dictionary.build_search_matcher``. All article columns are preserved.
    """
    matched = with_whole_word_hits(
        articles.where(scope.admits()), matcher, F.lower("title")
    )
    per_category = matched.withColumn(
        "category", F.explode(F.array_distinct("hits.category"))
    )
    category_hits = F.filter(
        "hits", lambda hit: hit["category"].eqNullSafe(F.col("category"))
    )
    return per_category.withColumn("terms", category_hits["needle"]).drop("hits")


def get_earliest_hits(hits: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` hits per category, ordered by crawl time and then article ID."""
    timestamped = hits.where(F.col("crawled_at").isNotNull()).select(
        "category", "article_id", "crawled_at"
    )
    earliest = top_per_group(
        timestamped, ["category"], ["crawled_at", "article_id"], limit
    )
    return earliest.select("category", "place", "article_id", "crawled_at")


def explode_runs(
    hits: DataFrame,
    lookback_hours: int,
    after: datetime | None,
    through: datetime | None,
) -> DataFrame:
    """Explode each hit into one row per hourly ``run_ts`` in ``(after, through]`` whose lookback window covers it."""
    if lookback_hours < 1:
        raise ValueError(f"the lookback is at least one hour, got {lookback_hours}")
    first_run = to_epoch_hour(hour_ceiling(F.col("crawled_at")))
    last_run = first_run + (lookback_hours - 1)
    if after:
        hits = hits.where(
            F.col("crawled_at") > F.lit(after + (1 - lookback_hours) * HOUR)
        )
        first_run = F.greatest(first_run, F.lit(hours_since_epoch(after) + 1))
    if through:
        hits = hits.where(F.col("crawled_at") <= F.lit(through))
        last_run = F.least(last_run, F.lit(hours_since_epoch(through)))
    exploded = hits.where(first_run <= last_run).withColumn(
        "run_ts", F.explode(F.sequence(first_run, last_run))
    )
    return exploded.withColumn("run_ts", from_epoch_hour(F.col("run_ts")))


def build_run_report(run_hits: DataFrame) -> DataFrame:
    """Count rows, distinct articles and first-seen articles per run and category."""
    # Aggregate duplicates first, so each window partition has at most one row per hour.
    per_article = run_hits.groupBy("category", "article_id", "run_ts").count()
    first_run = F.min("run_ts").over(Window.partitionBy("category", "article_id"))
    return (
        per_article.withColumn("is_new", F.col("run_ts") == first_run)
        .groupBy("run_ts", "category")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_articles"),
            F.count_if("is_new").alias("n_new"),
        )
    )
