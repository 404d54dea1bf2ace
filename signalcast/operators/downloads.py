"""Identify the individual downloads in an hourly interest table and rescale them to a common scale.

Hourly interest is fetched one time range at a time, each relative to its own peak. A download is a run of rows of
one series whose hours are consecutive in load order, with no gaps or backward jumps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.functions.times import MICROS_PER_HOUR, hours
from signalcast.operators.interest import (
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_HOUR_KEYS,
    get_valid_readings,
)
from signalcast.operators.rows import (
    build_skew_predicate,
    keep_latest,
    with_range_slices,
)
from signalcast.storage.workspace import materialize

SLICE_KEYS = [*SERIES_KEYS, "slice_no"]
DAY_KEYS = [*SERIES_KEYS, "day_start"]

# Rows with a null timestamp also belong to a download. This sentinel is their ``day_start`` join key.
MISSING_DAY_SENTINEL = -(2**63)


def _with_run_start(sliced: DataFrame) -> DataFrame:
    """Add the slice's ``first_line`` and the ``start`` of each row's run, which is null for the slice's first run."""
    slice_window = Window.partitionBy(*SLICE_KEYS).orderBy("line_id")
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = F.when(
        F.col("hour_ts") != F.lag("hour_ts").over(slice_window) + hours(1),
        F.col("line_id"),
    )
    return sliced.withColumn("start", start).withColumns(
        {
            "start": F.max("start").over(slice_window),
            "first_line": F.min("line_id").over(full_window),
        }
    )


def with_download_id(raw: DataFrame, is_skewed: Column | None = None) -> DataFrame:
    """Add ``download_id``, the lowest ``line_id`` of each raw row's download.

    A skewed series (by default, one too large for a task) is range-partitioned into slices by load order to avoid
    sorting it in a single task. Each slice's first run is then linked to the preceding slices, using one summary
    row per slice. Any other series is a single slice and needs no linking.
    """
    raw = raw.dropna(subset=SERIES_KEYS)
    is_skewed = (
        build_skew_predicate(raw, SERIES_KEYS) if is_skewed is None else is_skewed
    )
    # With a constant slice number, Spark would finish later aggregations in the sort task, adding to its memory use.
    unskewed = raw.where(~is_skewed).withColumn("slice_no", F.hash(*SERIES_KEYS))
    unskewed_runs = _with_run_start(unskewed).withColumn("opening", F.col("first_line"))
    skewed_runs = materialize(
        _with_run_start(
            with_range_slices(raw.where(is_skewed), SERIES_KEYS, F.col("line_id"))
        )
    )

    slices = skewed_runs.groupBy(*SLICE_KEYS).agg(
        F.min("line_id").alias("first_line"),
        F.min_by("hour_ts", "line_id").alias("first_hour"),
        F.max_by("hour_ts", "line_id").alias("last_hour"),
        F.max("start").alias("last_start"),
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("slice_no")
    continues_run = F.col("first_hour").eqNullSafe(
        F.lag("last_hour").over(series_window) + hours(1)
    )
    run_start = F.when(
        continues_run, F.lag("last_start").over(series_window)
    ).otherwise(F.col("first_line"))
    links = slices.withColumn("opening", run_start).select(
        *SLICE_KEYS, F.max("opening").over(series_window).alias("opening")
    )
    # Safe to broadcast at any scale: there are fewer skewed series, and fewer slice boundaries, than shuffle partitions.
    linked_runs = skewed_runs.join(F.broadcast(links), SLICE_KEYS)
    return unskewed_runs.unionByName(linked_runs).select(
        *raw.columns, F.coalesce("start", "opening").alias("download_id")
    )


def _with_day_start(hourly: DataFrame) -> DataFrame:
    """Add ``day_start``, a key shared by at most 24 timestamps: those on the same date that are whole hours apart."""
    start = F.unix_micros("hour_ts") - F.hour("hour_ts") * MICROS_PER_HOUR
    return hourly.withColumn(
        "day_start", F.coalesce(start, F.lit(MISSING_DAY_SENTINEL))
    )


def _compute_daily_scale_factors(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Per ``DAY_KEYS``, return downloads that may hold the latest values, with ``scale_factor`` and that day's ``last_line``."""
    is_complete = ~F.col("is_partial").eqNullSafe(True)
    per_day = hourly.groupBy(
        *DAY_KEYS, F.to_date("hour_ts").alias("day_date"), "download_id"
    ).agg(
        F.count_if(is_complete).alias("n"),
        F.sum(F.when(is_complete, F.col("interest"))).alias("own"),
        F.max("load_order").alias("last_line"),
        F.expr("bit_or(shiftleft(1, hour(hour_ts)))").alias("hours_held"),
    )
    daily_values = keep_latest(
        daily.select(*SERIES_DAY_KEYS, "interest", "load_order"), SERIES_DAY_KEYS
    )
    by_download = Window.partitionBy("download_id")
    matched_sum = F.when(F.col("interest").isNotNull(), F.col("own"))
    factor = F.try_divide(
        F.sum(F.col("n") * F.col("interest")).over(by_download),
        F.sum(matched_sum).over(by_download),
    )
    scale_factors = per_day.join(daily_values, SERIES_DAY_KEYS, "left").select(
        *DAY_KEYS,
        "hours_held",
        "download_id",
        "last_line",
        factor.alias("scale_factor"),
    )
    # Deduplicate downloads that cover the same hours, keeping the latest, so repeats do not skew their day's key.
    return keep_latest(scale_factors, [*DAY_KEYS, "hours_held"], "last_line").drop(
        "hours_held"
    )


def rescale(raw_hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Multiply each series' latest hourly values by the ``scale_factor`` of their source download.

    The factor makes a download's complete hours sum to the total of their corresponding daily values. It is null
    if no such hour has a daily value, or if those hours sum to 0.
    """
    raw = raw_hourly.dropna(subset=SERIES_KEYS)
    is_skewed = build_skew_predicate(raw, SERIES_KEYS)
    downloads = _compute_daily_scale_factors(
        _with_day_start(get_valid_readings(with_download_id(raw, is_skewed))), daily
    ).alias("downloads")
    hourly = _with_day_start(get_valid_readings(raw)).drop("is_partial")
    current = keep_latest(
        hourly, [*DAY_KEYS, "hour_ts"], gather_by=DAY_KEYS, is_crowded=is_skewed
    ).alias("current")

    # Join on the day keys and the download's line range, which reuses the partitioning by day and avoids a shuffle.
    same_day = [
        F.col(f"current.{name}") == F.col(f"downloads.{name}") for name in DAY_KEYS
    ]
    in_download = F.col("load_order").between(F.col("download_id"), F.col("last_line"))
    return current.join(downloads, [*same_day, in_download], "left").select(
        *(f"current.{name}" for name in SERIES_HOUR_KEYS),
        "download_id",
        "scale_factor",
        (F.col("interest") * F.col("scale_factor")).alias("scaled_interest"),
    )
