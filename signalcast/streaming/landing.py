"""Streaming ingestion of all landed files into one long-format table of hourly signals."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalcast.operators import dictionary, interest, news, orders, prices
from signalcast.operators.interest import SERIES_KEYS, SERIES_DAY_KEYS, SERIES_HOUR_KEYS
from signalcast.operators.orders import STANDARD_FORMAT, OrderFormat
from signalcast.operators.rows import keep_latest
from signalcast.operators.signals import SCORE_SUFFIX
from signalcast.session import run_concurrently
from signalcast.sources import feeds
from signalcast.sources.deliveries import LandedFiles
from signalcast.storage import sinks
from signalcast.storage.table import StoredTable
from signalcast.storage.workspace import materialize
from signalcast.streaming import runner

SIGNALS = "signals"
SIGNAL_KEYS = ["source_name", "owner_name", "hour_ts", "signal_name"]
ADDITIVE_SOURCES = ("volume", "news")
STREAMED_FEEDS = ("prices", "orders", "hourly", "daily", "articles", "batches")
DAILY_PARTITIONS = 32


def _as_signals(
    rows: DataFrame, source: str, owner: Column, signal: Column, value_col: str
) -> DataFrame:
    key_columns = {
        "source_name": F.lit(source),
        "owner_name": owner,
        "signal_name": signal,
    }
    signals_df = rows.withColumns(
        {**key_columns, "signal_value": F.col(value_col).cast("double")}
    )
    return signals_df.select(
        *SIGNAL_KEYS,
        "signal_value",
        *([] if source in ADDITIVE_SOURCES else ["load_order"]),
    )


def _aggregate_signals(rows: DataFrame) -> DataFrame:
    """Aggregate by signal key, summing volumes and counts and keeping the latest prices and scores."""
    latest_value = F.max_by("signal_value", "load_order")
    value = F.when(
        F.col("source_name").isin(*ADDITIVE_SOURCES), F.sum("signal_value")
    ).otherwise(latest_value)
    return rows.groupBy(*SIGNAL_KEYS).agg(
        value.alias("signal_value"), F.max("load_order").alias("load_order")
    )


class _SignalBatchHandler:
    """Micro-batch handler for ``follow_landed_files``."""

    def __init__(self, terms: DataFrame, store: str, layout: OrderFormat) -> None:
        self._spark = terms.sparkSession
        self._store = store
        self._layout = layout
        self._matcher = dictionary.build_keyword_matcher(terms)
        self._signals = StoredTable.by_week(self._spark, f"{store}/{SIGNALS}")
        self._hourly = StoredTable.by_week(self._spark, f"{store}/hourly_interest")
        series_partition = F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(DAILY_PARTITIONS))
        self._daily = StoredTable(
            self._spark, f"{store}/daily_interest", series_partition
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if runner.is_applied(self._signals, batch_id):
            return
        landed_files = LandedFiles(batch_df)
        parsed_dfs = (
            feeds.READERS[name].parse(landed_files).drop("body_text")
            for name in STREAMED_FEEDS
        )
        feed_dfs = dict(
            zip(
                STREAMED_FEEDS,
                run_concurrently(
                    self._spark, [partial(materialize, df) for df in parsed_dfs]
                ),
            )
        )
        quarantine_df = reduce(DataFrame.union, map(feeds.faults, feed_dfs.values()))
        sinks.save(
            quarantine_df.hint("rebalance"), self._store, f"quarantine/batch={batch_id}"
        )

        signal_dfs = [
            self._closes(feed_dfs["prices"]),
            self._volume(feed_dfs["orders"]),
            self._counts(feed_dfs["articles"], feed_dfs["batches"]),
            self._scores(feed_dfs["hourly"], feed_dfs["daily"], batch_id),
        ]
        updates_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), signal_dfs
        )
        self._signals.merge(
            updates_df, _aggregate_signals, {runner.LAST_BATCH: batch_id}
        )

    def _closes(self, records: DataFrame) -> DataFrame:
        bars = prices.filter_hourly_bars(
            feeds.select_with_load_order(records, "ticker", "bar_ts", "close_price")
        )
        return _as_signals(
            bars, "price", F.col("ticker"), F.lit("close_price"), "close_price"
        )

    def _volume(self, records: DataFrame) -> DataFrame:
        volume = orders.hourly_volume(feeds.filter_valid_rows(records), self._layout)
        volume_by_side = volume.unpivot(
            orders.VOLUME_KEYS, orders.VOLUME_COLUMNS, "side", "units"
        ).dropna(subset="units")
        return _as_signals(
            volume_by_side, "volume", F.col("pair"), F.col("side"), "units"
        )

    def _counts(
        self, article_records: DataFrame, batch_records: DataFrame
    ) -> DataFrame:
        articles = feeds.filter_valid_rows(
            article_records.unionByName(batch_records, allowMissingColumns=True)
        )
        return _as_signals(
            news.hourly_counts(articles, self._matcher),
            "news",
            F.lit("all"),
            F.col("keyword"),
            "n",
        )

    def _scores(
        self, hourly_records: DataFrame, daily_records: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert the new readings and recompute the score for every affected hour."""
        hourly = feeds.select_with_load_order(
            hourly_records, *SERIES_HOUR_KEYS, "interest"
        )
        daily = feeds.select_with_load_order(
            daily_records, *SERIES_DAY_KEYS, "interest"
        )
        self._hourly.merge(hourly, partial(keep_latest, keys=SERIES_HOUR_KEYS))
        self._daily.merge(daily, partial(keep_latest, keys=SERIES_DAY_KEYS))

        stored_daily = self._daily.read(
            self._daily.partitions_of(
                hourly.select(*SERIES_KEYS).union(daily.select(*SERIES_KEYS))
            )
        )
        hourly_weights = interest.with_daily_weight(
            hourly.select(*SERIES_HOUR_KEYS).distinct(), stored_daily
        )
        weights = materialize(
            hourly_weights.unionByName(
                interest.get_affected_weights(daily, stored_daily)
            ).distinct()
        )
        weighted_df = weights.join(
            self._hourly.read(self._hourly.partitions_of(weights)),
            SERIES_HOUR_KEYS,
            "left",
        )
        # Recomputed scores use the batch ID instead of a file ID as their load order.
        batch_order = F.lit(batch_id).cast("bigint").alias("file_id")
        score_columns = {
            "score": interest.score(F.coalesce("interest", F.lit(0))),
            "load_order": F.struct(batch_order),
        }
        signal_name = F.concat("keyword", F.lit(SCORE_SUFFIX))
        return _as_signals(
            weighted_df.withColumns(score_columns),
            "interest",
            F.col("geo"),
            signal_name,
            "score",
        )


def follow_landed_files(
    landed_files: DataFrame,
    terms: DataFrame,
    store: str,
    layout: OrderFormat = STANDARD_FORMAT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly closes, volume, interest scores and keyword counts in ``<store>/signals`` as feed files land.

    A late-arriving file updates every hour it affects. Corrupt files and rejected lines are written to
    ``<store>/quarantine`` with their paths and never fail the stream.
    """
    return runner.start(
        landed_files, store, _SignalBatchHandler(terms, store, layout), every
    )
