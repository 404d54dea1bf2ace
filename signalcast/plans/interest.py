"""Batch jobs that score, rescale and export search interest data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast.operators import downloads, interest, wide
from signalcast.operators.rows import build_skew_predicate, keep_latest
from signalcast.operators.signals import SCORE_SUFFIX
from signalcast.period import Period
from signalcast.session import run_concurrently
from signalcast.sources import inputs
from signalcast.sources.tables import read_table
from signalcast.storage import sinks
from signalcast.storage.workspace import materialize

INTEREST_SCORES = "interest_scores"


def write_scores(
    hourly: DataFrame, daily: DataFrame, output: str, file_name: str | None = None
) -> DataFrame:
    """Compute interest scores and write them per region, as monthly files or as a single file named ``file_name``."""
    scores = materialize(interest.normalize(hourly, daily))
    columns = wide.build_column_lists(
        daily.select(*interest.SERIES_KEYS).distinct(), "geo"
    )
    names = F.transform(
        "keywords", lambda keyword: F.concat(keyword, F.lit(SCORE_SUFFIX))
    ).alias("names")
    pivoted = wide.pivot_to_arrays(scores, ["geo"], "score", columns)
    sinks.write_wide_csv(
        pivoted,
        columns.select("geo", names),
        output,
        INTEREST_SCORES,
        ["geo"],
        monthly=not file_name,
    )
    if file_name:
        sinks.rename_owner_files(
            scores.sparkSession, f"{output}/{INTEREST_SCORES}", lambda _: file_name
        )
    return scores


def save_scores(
    spark: SparkSession, hourly: str, daily: str, output: str, as_geo: str | None = None
) -> DataFrame:
    """Weight hourly by daily interest and write ``<output>/interest_scores``, a wide CSV table per region.

    ``as_geo`` names the region of files that were downloaded for a single one and have no region folders.
    """
    readings = inputs.read_hourly_interest(
        spark, hourly, as_geo
    ), inputs.read_daily_interest(spark, daily, as_geo)
    return write_scores(*readings, output)


def rescale_downloads(
    spark: SparkSession, hourly: str, daily: str, output: str | None = None
) -> DataFrame:
    """Rescale each download in an ``interest_hourly`` table to the daily scale, saving to ``output`` if set."""
    scaled = downloads.rescale(
        read_table(spark, hourly, "interest_hourly"),
        inputs.read_daily_interest(spark, daily),
    )
    return sinks.save(scaled, output, "scaled_interest") if output else scaled


def export_categories(
    spark: SparkSession,
    hourly: str,
    keywords: str,
    output: str,
    start: datetime | str,
    end: datetime | str,
    geo: str | None = None,
    category: str | None = None,
    as_geo: str | None = None,
) -> DataFrame:
    """Export hourly interest for the dictionary terms and return it pivoted per category.

    Writes one CSV per region and term to ``<output>/by_keyword``, with ``is_partial``, and a wide CSV table per
    category and region to ``<output>/by_category``, without it. Uncategorized terms are listed under ``all``.
    """
    readings = inputs.read_hourly_interest(spark, hourly, as_geo).where(
        Period(start, end).contains(F.col("hour_ts"))
    )
    members = interest.get_category_members(
        inputs.read_terms(spark, keywords).fillna({"category": "all"})
    )
    if geo is not None:
        readings = readings.where(F.col("geo") == geo)
    if category is not None:
        members = members.where(F.col("category") == category)

    # One shuffle both deduplicates a series and co-locates its rows for writing. Partition by a hash of the keys:
    # if a key column were a constant such as ``as_geo``, Spark would reshuffle and split the series across files.
    matched = readings.join(members, "keyword", "left_semi").withColumn(
        "series", F.xxhash64(*interest.SERIES_KEYS)
    )
    is_skewed = build_skew_predicate(readings, interest.SERIES_KEYS)
    latest = keep_latest(
        matched,
        ["series", *interest.SERIES_HOUR_KEYS],
        gather_by=["series"],
        is_crowded=is_skewed,
    )
    deduplicated = materialize(
        latest.select(*interest.SERIES_HOUR_KEYS, "interest", "is_partial")
    )
    pivoted = materialize(interest.align_categories(deduplicated, members))
    headers = wide.build_column_lists(members, "category", "term_id").withColumnRenamed(
        "keywords", "names"
    )
    run_concurrently(
        spark,
        [
            lambda: sinks.write_hourly_csv(
                deduplicated, output, "by_keyword", interest.SERIES_KEYS, gathered=True
            ),
            lambda: sinks.write_wide_csv(
                pivoted, headers, output, "by_category", ["category", "geo"]
            ),
        ],
    )
    return pivoted.withColumnRenamed("values", "interests")
