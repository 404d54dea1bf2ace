"""Readers for job inputs. Each path may point to Parquet data or to the feed's raw text files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.operators import dictionary, interest, news, orders, prices, signals
from signalcast.operators.lags import Signals
from signalcast.period import HOUR, Period
from signalcast.sources import feeds, saved
from signalcast.sources.deliveries import StreamingFolder, Delivery, Folder, LandedFiles
from signalcast.sources.tables import (
    read_table,
    require_columns,
    stream_table,
    table_path,
)
from signalcast.storage import files
from signalcast.storage.table import StoredTable

STORED_ARTICLES = "articles"


def is_parquet(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or (
        files.first_data_file(spark, path) or ""
    ).endswith(".parquet")


def require_readable(records: DataFrame, path: str) -> DataFrame:
    """Raise if a folder contains files but none can be parsed, so it is not mistaken for empty input."""
    readable = records.where(F.col("status") != feeds.BROKEN)
    if files.first_data_file(records.sparkSession, path) and readable.isEmpty():
        raise ValueError(
            f"{path} holds no file that can be read as this input; check the files' names and headers"
        )
    return records


def _read_valid_rows(
    spark: SparkSession, path: str, parse: Callable[[Delivery], DataFrame]
) -> DataFrame:
    return feeds.filter_valid_rows(require_readable(parse(Folder(spark, path)), path))


def _select_with_load_order(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *columns, F.struct("landed_at", "file_path", "line_no").alias("load_order")
    )


def read_bars(
    spark: SparkSession, path: str, since: datetime | None = None
) -> DataFrame:
    """Read valid minute bars from a ``price_bars`` table, price files with headers or the upserted bars table."""
    if (table := StoredTable(spark, path)).exists():
        bars = table.read().select("ticker", "bar_ts", "close_price", "load_order")
    elif is_parquet(spark, path):
        raw = read_table(spark, path, "price_bars")
        bars = prices.parse_valid_bars(
            raw.where(F.col("bar_date") >= int(f"{since:%Y%m%d}")) if since else raw
        )
    else:
        bars = _select_with_load_order(
            _read_valid_rows(spark, path, feeds.price_records),
            "ticker",
            "bar_ts",
            "close_price",
        )
    return bars.where(F.col("bar_ts") >= F.lit(since)) if since else bars


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read orders from a ``trade_orders`` table or semicolon-delimited files, whose mtime becomes ``exported_at``."""
    if is_parquet(spark, path):
        return read_table(spark, path, "trade_orders")
    df = _read_valid_rows(spark, path, feeds.order_records)
    return df.withColumnRenamed("landed_at", "exported_at").drop(
        "file_id", "file_path", "line_no"
    )


def find_article_store(spark: SparkSession, path: str) -> StoredTable | None:
    """Return the article stream's table if ``path`` points to it or to the stream's store, otherwise ``None``."""
    tables = (
        StoredTable(spark, folder) for folder in (path, f"{path}/{STORED_ARTICLES}")
    )
    return next((table for table in tables if table.exists()), None)


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read articles from a ``news_articles`` table, the article stream's store or a folder of JSON files.

    In a folder, ``merged*.json`` arrays take precedence. The unmerged source files are read only if there are none.
    """
    if table := find_article_store(spark, path):
        return table.read().select(*feeds.ARTICLE_FIELDS)
    if is_parquet(spark, path):
        return read_table(spark, path, "news_articles")
    use_unmerged = (
        Folder(spark, path).listing().where(feeds.MERGED_FILES.name_matches()).isEmpty()
    )
    parse = (
        partial(feeds.unmerged_records, fractional_seconds=True)
        if use_unmerged
        else feeds.article_records
    )
    return _read_valid_rows(spark, path, parse).select(*feeds.ARTICLE_FIELDS)


def stream_articles(spark: SparkSession, path: str) -> DataFrame:
    """Stream articles from a ``news_articles`` Parquet table or a folder of merged or unmerged JSON files."""
    if is_parquet(spark, path):
        return stream_table(spark, path, "news_articles")
    source = StreamingFolder(spark, path)
    merged = feeds.article_records(source)
    unmerged = feeds.unmerged_records(source, fractional_seconds=True)
    return feeds.filter_valid_rows(
        merged.unionByName(unmerged, allowMissingColumns=True)
    ).select(*feeds.ARTICLE_FIELDS)


def stream_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream a ``landed_files`` Parquet table or a landing zone laid out as ``<feed>/<delivery>/...``."""
    if is_parquet(spark, path):
        return stream_table(spark, path, "landed_files")
    return StreamingFolder(spark, path, landing_zone=True).as_table()


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Read the dictionary from a ``keyword_terms`` table, a JSON map of categories to terms, or a list of terms."""
    if is_parquet(spark, path):
        return read_table(spark, path, "keyword_terms")
    if path.endswith(".json"):
        categories = F.from_json(
            "value", "map<string, array<string>>", {"mode": "FAILFAST"}
        ).alias("categories")
        return dictionary.from_categories(
            spark.read.text(path, wholetext=True).select(categories), "categories"
        )
    return dictionary.from_list(
        feeds.filter_valid_rows(feeds.keyword_records(Folder(spark, path)))
    )


def _override_geo(df: DataFrame, as_geo: str | None) -> DataFrame:
    return df if as_geo is None else df.withColumn("geo", F.lit(as_geo))


def read_hourly_interest(
    spark: SparkSession, path: str, as_geo: str | None = None
) -> DataFrame:
    """Read hourly interest from an ``interest_hourly`` table, ``<geo>/<keyword>.csv`` files or the upserted table.

    ``as_geo`` sets the region for single-region downloads that have no region folders.
    """
    if (table := StoredTable(spark, path)).exists():
        return table.read()
    if is_parquet(spark, path):
        return interest.get_valid_readings(read_table(spark, path, "interest_hourly"))
    df = _override_geo(
        _read_valid_rows(spark, path, feeds.hourly_interest_records), as_geo
    )
    return _select_with_load_order(
        df, *interest.SERIES_HOUR_KEYS, "interest", "is_partial"
    )


def read_daily_interest(
    spark: SparkSession, path: str, as_geo: str | None = None
) -> DataFrame:
    """Read daily interest from an ``interest_daily`` table or one ``<geo>/<keyword>`` folder per series."""
    if is_parquet(spark, path):
        return interest.get_valid_readings(read_table(spark, path, "interest_daily"))
    df = _override_geo(
        _read_valid_rows(spark, path, feeds.daily_interest_records), as_geo
    )
    return _select_with_load_order(df, *interest.SERIES_DAY_KEYS, "interest")


def read_delivery(
    spark: SparkSession, path: str, landing_zone: bool = False
) -> Delivery:
    """Return a ``Delivery`` for a ``landed_files`` table, a single feed's folder or a ``landing_zone`` of all feeds."""
    if is_parquet(spark, path):
        return LandedFiles(read_table(spark, path, "landed_files"))
    return Folder(spark, path, landing_zone)


def _read_saved(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    read_csv: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Read a signal table from batch output (Parquet or wide CSV) or a streaming or update job's ``StoredTable``."""
    table = StoredTable(spark, path)
    if table.exists():
        df = table.read()
    else:
        df = (
            read_csv(spark, path)
            if read_csv and not is_parquet(spark, path)
            else spark.read.parquet(path)
        )
    require_columns(df, columns, path)
    return df.select(*columns)


@dataclass(frozen=True)
class InputConfig:
    """Input paths and options for the models. A saved signal table takes precedence over its raw source.

    ``geo`` is the region whose search interest the models use. ``as_geo`` and ``as_pair`` set the region of interest
    files and the pair of a saved volume file when their paths do not include them. A model with more than
    ``max_signals`` keywords or interest series is rejected.
    """

    bars: str | None = None
    keywords: str | None = None
    articles: str | None = None
    interest_hourly: str | None = None
    interest_daily: str | None = None
    orders: str | None = None
    forecast_log: str | None = None
    saved_bars: str | None = None
    saved_counts: str | None = None
    saved_interest: str | None = None
    saved_volume: str | None = None
    saved_event_scores: str | None = None
    geo: str = defaults.MODEL_GEO
    as_geo: str | None = None
    as_pair: str | None = None
    max_signals: int = dictionary.MAX_SIGNALS

    @classmethod
    def under(cls, data_dir: str) -> InputConfig:
        """Build a config for raw tables stored under their default names in ``data_dir``."""
        return cls(
            bars=table_path(data_dir, "price_bars"),
            keywords=table_path(data_dir, "keyword_terms"),
            articles=table_path(data_dir, "news_articles"),
            interest_hourly=table_path(data_dir, "interest_hourly"),
            interest_daily=table_path(data_dir, "interest_daily"),
            orders=table_path(data_dir, "trade_orders"),
            forecast_log=table_path(data_dir, "forecast_log"),
        )

    def required(self, name: str) -> str:
        path = getattr(self, name)
        if path is None:
            raise ValueError(f"this job needs the input '{name}'")
        return path

    def price_bars(self, spark: SparkSession) -> DataFrame:
        if self.saved_bars:
            return _read_saved(
                spark,
                self.saved_bars,
                ["ticker", "bar_ts", "close_price", "load_order"],
            )
        return read_bars(spark, self.required("bars"))

    def labels(
        self,
        spark: SparkSession,
        period: Period,
        threshold: float = defaults.MOVE_THRESHOLD,
    ) -> DataFrame:
        return prices.label_hours(self.price_bars(spark), period, threshold)

    def terms(self, spark: SparkSession) -> DataFrame:
        return read_terms(spark, self.required("keywords"))

    def articles_around(self, spark: SparkSession, period: Period | None) -> DataFrame:
        """Read articles, prefiltered to a superset of those counted in ``period`` if one is given."""
        articles = read_articles(spark, self.required("articles"))
        return (
            articles.where(news.crawl_time_prefilter(period.start - HOUR, period.end))
            if period
            else articles
        )

    def keyword_counts(
        self, spark: SparkSession, period: Period | None = None
    ) -> DataFrame:
        """Return hourly keyword counts, optionally filtered to ``period``."""
        if self.saved_counts:
            counts = _read_saved(spark, self.saved_counts, ["hour_ts", "keyword", "n"])
        else:
            matcher = dictionary.build_keyword_matcher(self.terms(spark))
            counts = news.hourly_counts(self.articles_around(spark, period), matcher)
        return counts.where(period.contains(F.col("hour_ts"))) if period else counts

    def news_signals(self, spark: SparkSession, period: Period) -> Signals:
        keywords = dictionary.collect_keywords(self.terms(spark), self.max_signals)
        return signals.news_signals(
            self.keyword_counts(spark, period), keywords, period
        )

    def interest_readings(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Return the hourly and daily interest readings for the configured region."""
        hourly_path = self.required("interest_hourly")
        daily_path = self.required("interest_daily")
        return (
            self._in_region(
                read_hourly_interest(spark, hourly_path, self.as_geo), hourly_path
            ),
            self._in_region(
                read_daily_interest(spark, daily_path, self.as_geo), daily_path
            ),
        )

    def _in_region(self, df: DataFrame, path: str) -> DataFrame:
        """Filter to ``geo``. Raise if non-empty text input has no match, since its region is inferred from paths."""
        region_df = df.where(F.col("geo") == self.geo)
        if (
            not is_parquet(df.sparkSession, path)
            and region_df.isEmpty()
            and not df.isEmpty()
        ):
            raise ValueError(
                f"{path} holds nothing for the region {self.geo}; name the region of its files as as_geo"
            )
        return region_df

    def interest_scores(self, spark: SparkSession) -> DataFrame | None:
        """Return interest scores for the configured region, or ``None`` if no source is set."""
        columns = [*interest.SERIES_HOUR_KEYS, "score"]
        if self.saved_interest:
            read_csv = partial(saved.read_scores_csv, as_geo=self.as_geo)
            return self._in_region(
                _read_saved(spark, self.saved_interest, columns, read_csv),
                self.saved_interest,
            )
        return (
            interest.normalize(*self.interest_readings(spark)).select(*columns)
            if self.interest_hourly
            else None
        )

    def volume(self, spark: SparkSession) -> DataFrame | None:
        if self.saved_volume:
            columns = [*orders.VOLUME_KEYS, *orders.VOLUME_COLUMNS]
            return _read_saved(
                spark,
                self.saved_volume,
                columns,
                partial(saved.read_volume_csv, as_pair=self.as_pair),
            )
        return (
            orders.hourly_volume(read_orders(spark, self.orders))
            if self.orders
            else None
        )

    def event_probs(self, spark: SparkSession) -> DataFrame | None:
        if self.saved_event_scores:
            scores = _read_saved(
                spark,
                self.saved_event_scores,
                [*signals.TICKER_HOUR_KEYS, "event_score"],
            )
            return scores.withColumnRenamed("event_score", signals.EVENT_SIGNAL)
        if self.forecast_log:
            return signals.get_latest_event_probs(
                read_table(spark, self.forecast_log, "forecast_log")
            )
        return None

    def movement_sources(self, spark: SparkSession) -> signals.MovementSources:
        sources = (
            self.interest_scores(spark),
            self.event_probs(spark),
            self.volume(spark),
        )
        return signals.MovementSources(*sources, self.max_signals)

    def movement_signals(
        self,
        spark: SparkSession,
        period: Period,
        threshold: float = defaults.MOVE_THRESHOLD,
    ) -> Signals:
        return signals.movement_signals(
            self.labels(spark, period, threshold), self.movement_sources(spark), period
        )
