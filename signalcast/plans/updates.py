"""Jobs that incrementally update stored tables.

Each job initializes its table from historical data if the table does not exist yet, then applies the new input
and returns the table contents. Every step is a single atomic, idempotent commit. Changes are reported relative
to the initial load, so they do not depend on how the new input was batched.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.functions.arrays import array_literal, count_at_most
from signalcast.functions.times import format_week_start
from signalcast.operators import dictionary, interest, news, orders, prices
from signalcast.operators.orders import STANDARD_FORMAT, OrderFormat
from signalcast.operators.rows import keep_latest
from signalcast.period import Period, as_utc
from signalcast.sources import feeds, inputs
from signalcast.storage.stages import pin_settings
from signalcast.storage.table import StoredTable
from signalcast.storage.workspace import materialize

BAR_KEYS = ["ticker", "bar_ts"]
EXPORT_KEYS = ["pair", "exported_at"]

# Orders are range-partitioned by ID because each export contains recent orders. This is the target number of
# ranges per table, subject to the size limits below.
ID_RANGES = 24
MIN_ORDERS_PER_RANGE = 10_000
MAX_ORDERS_PER_RANGE = 20_000_000
SAMPLED_IDS_PER_RANGE = 64

MAX_SERIES_BUCKETS = 256
TICKER_PARTITIONS = 256


def _with_null_load_order(rows: DataFrame) -> DataFrame:
    """Set the ``load_order`` fields to null so raw table rows rank below all landed rows (nulls sort first)."""
    null_file_fields = [
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("bigint").alias("file_id"),
    ]
    null_load_order = F.struct(
        *null_file_fields, F.lit(None).cast("int").alias("line_no")
    )
    return rows.withColumn(
        "load_order", F.when(F.col("load_order").isNotNull(), null_load_order)
    )


def _open_series_table(
    spark: SparkSession,
    path: str,
    time_column: str,
    series: Sequence[str],
    first_rows: DataFrame,
) -> tuple[StoredTable, dict[str, int]]:
    """Return a table partitioned by week and series hash bucket, and the metadata that records its bucket count.

    A new table gets about sqrt(number of series) buckets, which balances the data rewritten by a correction against
    the number of partition directories.
    """
    target = StoredTable(spark, path)
    if target.exists():
        n_buckets = target.notes()["n_buckets"]
    else:
        n_buckets = min(
            MAX_SERIES_BUCKETS,
            math.isqrt(first_rows.select(*series).distinct().count()) + 1,
        )
    partition_expr = F.concat_ws(
        "@",
        format_week_start(F.col(time_column)),
        F.pmod(F.xxhash64(*series), F.lit(n_buckets)),
    )
    return StoredTable(spark, path, partition_expr), {"n_buckets": n_buckets}


def _deduplicate_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*BAR_KEYS).agg(
        F.max_by("close_price", "load_order").alias("close_price"),
        F.max("load_order").alias("load_order"),
        F.max("first_close").alias("first_close"),
    )


def _classify_change(is_new: Column, is_changed: Column) -> Column:
    return (
        F.when(is_new, "inserted")
        .when(is_changed, "updated")
        .otherwise("kept")
        .alias("change_kind")
    )


def _read_landed_bars(spark: SparkSession, delivered: str) -> DataFrame:
    return feeds.select_with_load_order(
        feeds.price_records(inputs.read_delivery(spark, delivered)),
        *BAR_KEYS,
        "close_price",
    )


def upsert_bars(
    spark: SparkSession, delivered: str, table: str, history: str | None = None
) -> DataFrame:
    """Upsert delivered prices into the minute bar table, keeping the latest record per key by load order."""
    updates = _read_landed_bars(spark, delivered)
    history_df = (
        inputs.read_bars(spark, history)
        if history and not StoredTable(spark, table).exists()
        else None
    )
    target, metadata = _open_series_table(
        spark, table, "bar_ts", ["ticker"], history_df or updates
    )
    if history_df:
        initial_df = _with_null_load_order(keep_latest(history_df, BAR_KEYS))
        target.write(
            initial_df.withColumn("first_close", F.col("close_price")), notes=metadata
        )
    target.merge_keys(
        updates.withColumn("first_close", F.lit(None).cast("double")),
        BAR_KEYS,
        _deduplicate_bars,
        metadata,
    )

    first_close = F.col("first_close")
    change_kind = _classify_change(
        first_close.isNull(), first_close != F.col("close_price")
    )
    return target.read().select(*BAR_KEYS, "close_price", change_kind)


def upsert_interest(
    spark: SparkSession, delivered: str, table: str, history: str | None = None
) -> DataFrame:
    """Upsert delivered hourly interest into the series table, keeping the latest record per key by load order."""
    keys = interest.SERIES_HOUR_KEYS
    value_columns = ["interest", "is_partial"]
    records = feeds.hourly_interest_records(inputs.read_delivery(spark, delivered))
    updates = feeds.select_with_load_order(records, *keys, *value_columns)
    is_initial_load = history and not StoredTable(spark, table).exists()
    history_df = (
        inputs.read_hourly_interest(spark, history) if is_initial_load else None
    )
    target, metadata = _open_series_table(
        spark, table, "hour_ts", interest.SERIES_KEYS, history_df or updates
    )
    # A partition holds only one week of one bucket of hourly series, so its write task can also deduplicate it.
    dedupe_by_partition = partial(keep_latest, keys=["part", *keys], gather_by=["part"])
    if history_df:
        initial_df = dedupe_by_partition(
            target.with_part(history_df.select(*updates.columns))
        )
        target.write(_with_null_load_order(initial_df), notes=metadata, gathered=True)
    dedupe_unskewed = partial(dedupe_by_partition, is_crowded=F.lit(False))
    target.merge_keys(
        updates,
        keys,
        partial(keep_latest, keys=keys),
        metadata,
        combine_by_part=dedupe_unskewed,
    )
    return target.read().select(
        *keys, "interest", F.col("load_order.file_id").alias("source_file_id")
    )


def _read_exports(
    spark: SparkSession, path: str, after: str | None, through: str | None
) -> DataFrame:
    df = inputs.read_orders(spark, path)
    if after:
        df = df.where(F.col("exported_at") > F.lit(as_utc(after)))
    return df.where(F.col("exported_at") <= F.lit(as_utc(through))) if through else df


def _get_id_range_start(range_starts: Sequence[int]) -> Column:
    """Return the largest range start that is <= ``order_id``. ``range_starts`` must be sorted ascending."""
    starts_array = array_literal(list(range_starts), "array<bigint>")
    return F.element_at(
        starts_array, count_at_most(starts_array, len(range_starts), F.col("order_id"))
    )


def _find_range_splits(
    ids: DataFrame, range_starts: Sequence[int], range_size: int
) -> list[tuple[int, int]]:
    """Return (range start, split point) pairs for ranges that hold more than twice ``range_size`` IDs.

    Split points are sample quantiles, so the ranges are roughly equal in size regardless of the ID distribution.
    """
    sample_interval = max(1, range_size // SAMPLED_IDS_PER_RANGE)
    samples_per_range = range_size // sample_interval
    range_window = Window.partitionBy("range")
    sample = ids.where(
        F.pmod(F.xxhash64("order_id"), F.lit(sample_interval)) == 0
    ).distinct()
    ranked = sample.withColumn("range", _get_id_range_start(range_starts)).withColumns(
        {
            "before": F.row_number().over(range_window.orderBy("order_id")) - 1,
            "n": F.count("*").over(range_window),
        }
    )
    is_split_point = (F.col("before") % samples_per_range == 0) & F.col(
        "before"
    ).between(1, F.col("n") - samples_per_range)
    return [
        tuple(row)
        for row in ranked.where(is_split_point).select("range", "order_id").collect()
    ]


def upsert_order_states(
    spark: SparkSession,
    exports: str,
    table: str,
    after: str | None = None,
    through: str | None = None,
    layout: OrderFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Upsert each order's state from the exports with ``after < exported_at <= through``.

    ID ranges that the new orders would make too large are split before the merge.
    """
    states = materialize(
        orders.get_latest_order_states(
            _read_exports(spark, exports, after, through), layout
        )
    )
    ids = states.select("order_id")
    n_orders = states.count()
    range_starts = [-(2**63)]
    if (target := StoredTable(spark, table)).exists():
        range_starts = target.notes()["range_starts"]
        n_orders = n_orders + target.read().count()
        ids = ids.union(
            target.read(
                StoredTable(
                    spark, table, _get_id_range_start(range_starts)
                ).partitions_of(ids)
            ).select("order_id")
        )
    splits = _find_range_splits(
        ids,
        range_starts,
        min(max(n_orders // ID_RANGES, MIN_ORDERS_PER_RANGE), MAX_ORDERS_PER_RANGE),
    )

    metadata = {
        "range_starts": sorted([*range_starts, *(start for _, start in splits)])
    }
    target = StoredTable(spark, table, _get_id_range_start(metadata["range_starts"]))
    if target.exists() and (
        oversized_partitions := {str(start) for start, _ in splits}
    ):
        target.write(target.read(oversized_partitions), oversized_partitions, metadata)
    target.merge_keys(states, ["order_id"], orders.merge_states, metadata)
    return target.read()


def _sum_volume(volume: DataFrame) -> DataFrame:
    flag_aggs = [
        F.max(name).alias(name) for name in ("from_first_run", "from_later_run")
    ]
    return volume.groupBy(*orders.VOLUME_KEYS).agg(*orders.volume_aggs(), *flag_aggs)


def refresh_volume(
    spark: SparkSession,
    exports: str,
    table: str,
    after: str | None = None,
    through: str | None = None,
    layout: OrderFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Add the exports with ``after < exported_at <= through`` to the stored hourly volume.

    An export is one file, identified by pair and export time. The list of applied exports is committed atomically
    with the aggregates, so no export is counted twice.
    """
    target = StoredTable.by_week(spark, table)
    is_initial_load = not target.exists()
    closed_orders = orders.closed_orders(
        _read_exports(spark, exports, after, through), layout, keep=["exported_at"]
    )
    new_volume = (
        orders.with_order_volume(closed_orders)
        .groupBy(*EXPORT_KEYS, "hour_ts")
        .agg(*orders.volume_aggs())
    )
    new_volume = materialize(
        new_volume
        if is_initial_load
        else new_volume.join(target.attached("exports"), EXPORT_KEYS, "left_anti")
    )

    new_exports = new_volume.select(*EXPORT_KEYS).distinct()
    applied_exports_ref = target.attach(
        new_exports
        if is_initial_load
        else new_exports.union(target.attached("exports"))
    )
    origin_flags = {
        "from_first_run": F.lit(is_initial_load),
        "from_later_run": F.lit(not is_initial_load),
    }
    target.merge(
        new_volume.drop("exported_at").withColumns(origin_flags),
        _sum_volume,
        {"exports": applied_exports_ref},
    )

    change_kind = _classify_change(~F.col("from_first_run"), F.col("from_later_run"))
    return target.read().select(
        *orders.VOLUME_KEYS, *orders.VOLUME_COLUMNS, change_kind
    )


def refresh_labels(
    spark: SparkSession,
    delivered: str,
    output: str,
    history: str,
    period: Period = defaults.PERIOD,
    threshold: float = defaults.MOVE_THRESHOLD,
) -> DataFrame:
    """Recompute ``<output>/labels`` for the tickers present in the delivered bars.

    A single new bar can rescale all of a ticker's hourly returns, so the sampled bars are persisted in
    ``<output>/sampled_bars`` and the minute-level history is read only once.
    """
    pin_settings(spark, output, {"period": period, "threshold": threshold})
    ticker_bucket = F.pmod(F.xxhash64("ticker"), F.lit(TICKER_PARTITIONS))
    sampled_table, labels_table = (
        StoredTable(spark, f"{output}/{name}", ticker_bucket)
        for name in ("sampled_bars", "labels")
    )
    keys = ["ticker", "hour_ts"]

    def compute_labels(bars: DataFrame) -> DataFrame:
        return prices.label_hours(bars, period, threshold).select(
            *keys, "close_price", "return_scaled", "label"
        )

    if not labels_table.exists():
        sampled_table.overwrite(
            _with_null_load_order(
                prices.sample_hours(inputs.read_bars(spark, history), period)
            )
        )
        labels_table.write(
            compute_labels(sampled_table.read()).withColumn("old_label", F.col("label"))
        )

    updates = materialize(
        prices.sample_hours(_read_landed_bars(spark, delivered), period)
    )
    sampled_table.merge(updates, partial(prices.sample_hours, period=period))

    affected_partitions = labels_table.partitions_of(updates)
    new_labels = compute_labels(
        sampled_table.read(affected_partitions).join(
            updates.select("ticker").distinct(), "ticker", "left_semi"
        )
    )
    labels_table.upsert(
        new_labels.join(
            labels_table.read(affected_partitions).select(*keys, "old_label"),
            keys,
            "left",
        ),
        keys,
    )
    return labels_table.read().withColumn(
        "relabelled", ~F.col("label").eqNullSafe(F.col("old_label"))
    )


def refresh_counts(
    spark: SparkSession, articles: str, keywords: str, delivered: str, table: str
) -> DataFrame:
    """Sync the counts, initialized from ``keywords``, with the most recently delivered keyword list.

    The table is partitioned by keyword: retained keywords are not rewritten, partitions of removed keywords are
    dropped in the commit, and articles are read only if the list contains new keywords.
    """
    target = StoredTable(spark, table, F.md5("keyword"))

    def compute_counts(terms: DataFrame, change_kind: str) -> DataFrame:
        counts = news.hourly_counts(
            inputs.read_articles(spark, articles),
            dictionary.build_keyword_matcher(terms),
        )
        return counts.withColumn("change_kind", F.lit(change_kind))

    if not target.exists():
        terms = inputs.read_terms(spark, keywords)
        initial_keywords_ref = target.attach(
            dictionary.keywords(terms).select("keyword")
        )
        target.write(
            compute_counts(terms, "kept"), notes={"keywords": initial_keywords_ref}
        )

    delivery = inputs.read_delivery(spark, delivered)
    latest_file_id = (
        delivery.texts(feeds.KEYWORD_FILES)
        .agg(F.max_by("file_id", F.struct("landed_at", "file_id")))
        .first()[0]
    )
    if latest_file_id is not None:
        latest_keywords = materialize(
            feeds.filter_valid_rows(feeds.keyword_records(delivery)).where(
                F.col("file_id") == latest_file_id
            )
        )
        existing_keywords = target.attached("keywords")
        added_terms = dictionary.from_list(
            latest_keywords.join(existing_keywords, "keyword", "left_anti")
        )
        dropped_partitions = target.partitions_of(
            existing_keywords.join(latest_keywords, "keyword", "left_anti")
        )
        new_rows = (
            target.read([])
            if added_terms.isEmpty()
            else compute_counts(added_terms, "inserted")
        )
        target.write(
            new_rows,
            dropped_partitions,
            {"keywords": target.attach(latest_keywords.select("keyword"))},
        )
    return target.read()
