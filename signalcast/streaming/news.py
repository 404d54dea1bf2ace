"""Streaming queries for news articles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalcast import defaults
from signalcast.functions.arrays import collect_map, values_at
from signalcast.functions.times import from_epoch_hour, to_epoch_hour, format_week_start
from signalcast.models import forecasters
from signalcast.models.model import Model
from signalcast.operators import dictionary, lags, news, search
from signalcast.operators.search import ENGLISH_NEWS, SearchScope
from signalcast.operators.signals import news_signals
from signalcast.period import Period
from signalcast.sources.inputs import STORED_ARTICLES
from signalcast.storage import sinks
from signalcast.storage.table import StoredTable
from signalcast.storage.workspace import materialize
from signalcast.streaming import runner

ARTICLES = STORED_ARTICLES
KEYWORD_COUNTS = "keyword_counts"
KEYWORD_LAGS = "keyword_lags"
EVENT_SCORES = "event_scores"

ARTICLE_KEYS = ["category", "article_id", "crawled_at"]
COUNT_KEYS = ["hour_ts", "keyword"]


def ingest_articles(
    articles: DataFrame,
    terms: DataFrame,
    store: str,
    scope: SearchScope = ENGLISH_NEWS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each category's new articles to ``<store>/articles``, partitioned by category and week.

    A duplicate has the same crawl time as its original, so deduplication reads only that week's partition, however
    late the duplicate arrives. Rows without a parseable crawl time are written to ``<store>/unreadable``.
    """
    partition_key = F.concat_ws("@", "category", format_week_start(F.col("crawled_at")))
    table = StoredTable(articles.sparkSession, f"{store}/{ARTICLES}", partition_key)
    matcher = dictionary.build_search_matcher(terms)

    def append_new_articles(batch_df: DataFrame, batch_id: int) -> None:
        has_crawl_time = F.col("crawled_at").isNotNull()
        sinks.save(
            batch_df.where(~has_crawl_time).drop("crawled_at"),
            store,
            f"unreadable/batch={batch_id}",
        )
        matched_df = search.search_articles(
            batch_df.where(has_crawl_time), matcher, scope
        ).dropDuplicates(ARTICLE_KEYS)
        if table.exists():
            matched_df = materialize(matched_df)
            existing_df = table.read(table.partitions_of(matched_df))
            matched_df = matched_df.join(
                existing_df,
                [matched_df[key].eqNullSafe(existing_df[key]) for key in ARTICLE_KEYS],
                "left_anti",
            )
        table.write(matched_df)
        table.compact()

    return runner.start(
        news.with_crawl_time(articles), store, append_new_articles, every
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNT_KEYS).agg(F.sum("n").alias("n"))


def count_keywords(
    articles: DataFrame, terms: DataFrame, store: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate the hourly keyword counts of all articles into ``<store>/keyword_counts``."""
    table = StoredTable.by_week(articles.sparkSession, f"{store}/{KEYWORD_COUNTS}")
    compute_counts = partial(
        news.hourly_counts, matcher=dictionary.build_keyword_matcher(terms)
    )
    return runner.accumulate(
        articles.select("title", "crawled"),
        store,
        table,
        compute_counts,
        _sum_counts,
        every,
    )


def _get_latest_lags(counts: DataFrame, keywords: DataFrame, n_lags: int) -> DataFrame:
    """Return each keyword's counts for the ``n_lags`` hours ending at the latest hour across all keywords."""
    epoch_hour = to_epoch_hour(F.col("hour_ts"))
    latest_hour = F.lit(counts.agg(F.max(epoch_hour)).first()[0]).cast("bigint")
    counts_by_age = counts.groupBy(
        "keyword", (latest_hour - epoch_hour).alias("age")
    ).agg(F.sum("n").alias("n"))
    lag_array = values_at(
        F.sequence(F.lit(0), F.lit(n_lags - 1)),
        collect_map(F.col("age").cast("int"), "n"),
        missing=0,
    )
    lags_df = (
        counts_by_age.where(F.col("age") < n_lags)
        .groupBy("keyword")
        .agg(lag_array.alias("lags"))
    )
    zeros = F.array_repeat(F.lit(0).cast("bigint"), n_lags)
    return (
        keywords.where(latest_hour.isNotNull())
        .join(lags_df, "keyword", "left")
        .select(
            "keyword",
            from_epoch_hour(latest_hour + 1).alias("hour_ts"),
            F.coalesce("lags", zeros).alias("lags"),
        )
    )


def publish_lags(
    articles: DataFrame,
    terms: DataFrame,
    store: str,
    n_lags: int = defaults.LAG_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each keyword's latest hourly counts, newest first, to ``<store>/keyword_lags``.

    The latest hour never decreases, so older counts can be discarded and the published table is the only state.
    """
    table = StoredTable(articles.sparkSession, f"{store}/{KEYWORD_LAGS}")
    matcher = dictionary.build_keyword_matcher(terms)
    keywords = dictionary.keywords(terms)

    def update_lags(batch_df: DataFrame, batch_id: int) -> None:
        if runner.is_applied(table, batch_id):
            return
        counts = news.hourly_counts(batch_df, matcher)
        if table.exists():
            published_df = table.read().select(
                "keyword", "hour_ts", F.posexplode("lags").alias("age", "n")
            )
            lag_hour = from_epoch_hour(
                to_epoch_hour(F.col("hour_ts")) - 1 - F.col("age")
            )
            counts = counts.unionByName(
                published_df.select(lag_hour.alias("hour_ts"), "keyword", "n")
            )
        table.overwrite(
            _get_latest_lags(materialize(counts), keywords, n_lags),
            {runner.LAST_BATCH: batch_id},
        )

    return runner.start(articles.select("title", "crawled"), store, update_lags, every)


def score_events(
    articles: DataFrame,
    model_path: str,
    period: Period,
    store: str,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a saved event model's score for every hour of the period in ``<store>/event_scores``.

    The keywords and their order are the model's own. A batch rescores only the segments of hours whose lags
    its counts reach.
    """
    spark = articles.sparkSession
    model = Model.load(spark, model_path)
    matcher = dictionary.build_matcher_from_list(spark, model.signal_names)
    counts_table = StoredTable.by_week(spark, f"{store}/{KEYWORD_COUNTS}")
    scores_table = StoredTable.by_week(spark, f"{store}/{EVENT_SCORES}")

    def rescore_segments(batch_df: DataFrame, batch_id: int) -> None:
        new_counts = materialize(
            news.hourly_counts(batch_df, matcher).where(
                period.contains(F.col("hour_ts"))
            )
        )
        if not runner.is_applied(counts_table, batch_id):
            counts_table.merge(new_counts, _sum_counts, {runner.LAST_BATCH: batch_id})
        signals = news_signals(counts_table.read(), model.signal_names, period)
        segments = signals.segments()
        if scores_table.exists():
            affected_segments = new_counts.select(
                lags.explode_affected_segments(model.lags).alias("segment")
            ).distinct()
            segments = segments.join(affected_segments, "segment", "left_semi")
        segments = materialize(segments)
        n_hits = (
            F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x)
            .cast("bigint")
            .alias("n_hits")
        )
        hit_counts = signals.lag_features(segments).select("hour_ts", n_hits)
        scores = model.score(signals, segments).select(
            "hour_ts", forecasters.event_score()
        )
        scores_table.upsert(hit_counts.join(scores, "hour_ts"), ["hour_ts"])

    return runner.start(
        articles.select("title", "crawled"), store, rescore_segments, every
    )
