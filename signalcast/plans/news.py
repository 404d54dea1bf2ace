"""News article jobs: keyword counts, scheduled collection and backfill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.functions.times import to_epoch_hour, hours
from signalcast.operators import dictionary, news, search
from signalcast.operators.search import ENGLISH_NEWS, SearchScope
from signalcast.period import EPOCH, HOUR, Period, as_utc
from signalcast.plans import loading
from signalcast.sources.inputs import InputConfig, read_articles, read_terms
from signalcast.storage import sinks
from signalcast.storage.table import StoredTable
from signalcast.storage.workspace import materialize, new_temp_path

COLLECTED_FOLDER = "collected"

# A backfill commits one quarter (13 weeks) of hourly runs at a time.
RUNS_PER_COMMIT = 13 * 7 * 24


def count_keywords(
    spark: SparkSession, articles: str, keywords: str, output: str
) -> DataFrame:
    """Count matching headlines per hour and keyword, and save the counts as ``<output>/keyword_counts``."""
    matcher = dictionary.build_keyword_matcher(read_terms(spark, keywords))
    return sinks.save(
        news.hourly_counts(read_articles(spark, articles), matcher),
        output,
        "keyword_counts",
    )


def prune_keywords(
    spark: SparkSession,
    inputs: InputConfig,
    output: str,
    min_total: int = 0,
    period: Period = defaults.PERIOD,
) -> DataFrame:
    """Compute each keyword's support, and save the terms with sufficient support as ``<output>/kept_terms``."""
    terms = inputs.terms(spark)
    support = materialize(
        news.compute_keyword_support(
            inputs.keyword_counts(spark, period), terms, period, min_total
        )
    )
    retained_terms = terms.join(
        support.where("kept"), F.lower("term") == F.col("keyword"), "left_semi"
    )
    sinks.save(retained_terms, output, "kept_terms")
    return support


def search_archive(
    spark: SparkSession, articles: str, keywords: str, scope: SearchScope = ENGLISH_NEWS
) -> DataFrame:
    """Search all articles for every category. Hits have the article columns plus ``crawled_at`` and ``terms``."""
    matcher = dictionary.build_search_matcher(read_terms(spark, keywords))
    return search.search_articles(
        news.with_crawl_time(read_articles(spark, articles)), matcher, scope
    )


def collect(
    spark: SparkSession,
    articles: str,
    keywords: str,
    output: str,
    as_of: datetime | str,
    lookback_hours: int = defaults.LOOKBACK_HOURS,
    scope: SearchScope = ENGLISH_NEWS,
) -> DataFrame:
    """Run one collection: write each category's articles crawled since ``as_of`` minus the lookback.

    Articles are written to ``<output>/batch=<start>/category=<name>`` as JSON Lines, sorted by crawl time. A rerun
    overwrites its entire batch, including categories that are now empty, and leaves other batches unchanged.
    """
    start = as_utc(as_of) - lookback_hours * HOUR
    hits = search_archive(spark, articles, keywords, scope)
    recent_hits = hits.where(
        news.crawl_time_prefilter(start) & (F.col("crawled_at") > F.lit(start))
    )
    batch = materialize(recent_hits.withColumn("batch_start", F.lit(start)))
    sort_columns = ("category", "crawled_at", "article_id")
    writer = sinks.build_sorted_writer(
        sinks.range_partition(batch, *sort_columns), *sort_columns
    )
    path = sinks.prepare_output_path(spark, output, f"batch={start:%Y-%m-%d_%H_%M_%S}")
    writer.json(path, timestampFormat=sinks.JSON_TIME_FORMAT, ignoreNullFields=False)
    return batch


def collect_runs(
    spark: SparkSession,
    articles: str,
    keywords: str,
    output: str,
    lookback_hours: int = defaults.LOOKBACK_HOURS,
    scope: SearchScope = ENGLISH_NEWS,
) -> None:
    """Apply the ``collect`` filter to each delivery as of its ``fetched_at``, and write to ``<output>/collected``.

    All runs execute as one Spark job, so ``batch_start`` is a JSON field rather than a partition directory.
    """
    hits = search_archive(spark, articles, keywords, scope)
    batched_hits = hits.withColumn(
        "batch_start", F.col("fetched_at") - hours(lookback_hours)
    )
    writer = batched_hits.where(
        F.col("crawled_at") > F.col("batch_start")
    ).write.partitionBy("category")
    path = sinks.prepare_output_path(spark, output, COLLECTED_FOLDER)
    writer.json(path, timestampFormat=sinks.JSON_TIME_FORMAT, ignoreNullFields=False)


def count_collected(
    spark: SparkSession,
    collected: str,
    keywords: str,
    output: str,
    fractional_seconds: bool = False,
) -> DataFrame:
    """Merge collected articles into ``<output>/merged``, and count keywords over the full merged table.

    ``collected`` is any input accepted by ``merge-batches``. In ``<output>/keyword_counts``, ``n`` counts matching
    rows (one per article, category and run) and ``n_articles`` counts distinct articles.
    """
    merged = loading.merge_batches(
        spark, collected, output, fractional_seconds=fractional_seconds
    )
    matcher = dictionary.build_keyword_matcher(read_terms(spark, keywords))
    return sinks.save(
        news.compute_hourly_reach(merged, matcher), output, "keyword_counts"
    )


def collect_and_count(
    spark: SparkSession,
    articles: str,
    keywords: str,
    output: str,
    lookback_hours: int = defaults.LOOKBACK_HOURS,
    scope: SearchScope = ENGLISH_NEWS,
) -> DataFrame:
    """Run the full news pipeline: collect each delivery's articles, merge the output files and count keywords."""
    collect_runs(spark, articles, keywords, output, lookback_hours, scope)
    return count_collected(spark, f"{output}/{COLLECTED_FOLDER}", keywords, output)


def filter_pending_hits(
    hits: DataFrame,
    last_committed_run: datetime | None,
    end_run: datetime | None,
    lookback_hours: int,
) -> DataFrame:
    """Return a superset of the hits for runs between the two bounds. Both are pushed down to the archive scan."""
    since = last_committed_run and last_committed_run - lookback_hours * HOUR
    candidates = hits.where(
        news.crawl_time_prefilter(since, end_run) & F.col("crawled_at").isNotNull()
    )
    return candidates.select(*search.HIT_COLUMNS)


def backfill(
    spark: SparkSession,
    articles: str,
    keywords: str,
    table: str,
    until: datetime | str | None = None,
    lookback_hours: int = defaults.LOOKBACK_HOURS,
    scope: SearchScope = ENGLISH_NEWS,
) -> DataFrame:
    """Backfill the hourly collection from the archive through ``until`` (inclusive), and return a per-run report.

    Each selected hit is appended to ``table`` with its ``category`` and ``run_ts``; article text is not copied.
    Runs are committed in time order. Each commit records the last completed run, so a later call resumes from it.
    """
    target = StoredTable.by_week(spark, table, "run_ts")
    checkpoint = target.notes().get("finished_run")
    last_committed_run = checkpoint and as_utc(checkpoint)
    end_run = until and as_utc(until)
    candidates = filter_pending_hits(
        search_archive(spark, articles, keywords, scope),
        last_committed_run,
        end_run,
        lookback_hours,
    )
    # Partition the hits by quarter so each commit reads only the partitions its lookback windows overlap.
    with_quarter = candidates.withColumn(
        "quarter", F.floor(to_epoch_hour(F.col("crawled_at")) / RUNS_PER_COMMIT)
    )
    hits = sinks.save(
        with_quarter, new_temp_path(spark, "backfill"), "hits", ["quarter"]
    )

    pending_hits = search.explode_runs(
        hits, lookback_hours, last_committed_run, end_run
    )
    run_hour = to_epoch_hour(F.col("run_ts"))
    commit_ranges = pending_hits.groupBy(F.floor(run_hour / RUNS_PER_COMMIT)).agg(
        F.min(run_hour), F.max(run_hour)
    )
    for quarter, first_hour, last_hour in sorted(commit_ranges.collect()):
        window_hits = hits.where(
            F.col("quarter").between(
                (first_hour - lookback_hours) // RUNS_PER_COMMIT, quarter
            )
        )
        after = EPOCH + (first_hour - 1) * HOUR
        through = EPOCH + last_hour * HOUR
        batch = search.explode_runs(
            window_hits.drop("quarter"), lookback_hours, after, through
        )
        target.write(batch, notes={"finished_run": through.isoformat()})
    return search.build_run_report(target.read() if target.exists() else pending_hits)
