"""Gap filling and chronological train/test splits for hourly time series.

Inputs have at most one row per series and hour, so window partition size is bounded by the time range rather than
the raw row count. Missing hours are generated from the preceding point, without joining a calendar table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast import defaults
from signalcast.functions.times import from_epoch_hour, to_epoch_hour
from signalcast.period import share_as_decimal, hours_since_epoch

# Long gaps are filled in chunks of this many hours to keep array sizes bounded.
HOURS_PER_RUN = 1024


def build_spans(
    points: DataFrame,
    keys: Sequence[str],
    value: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Add the hour range each point covers, ``span_first`` to ``span_last``, and the next point's value.

    A span ends one hour before the next point. Each series covers its first through its last point, extended
    back to ``since`` and forward to ``until`` where needed.
    """
    window = Window.partitionBy(*keys).orderBy("hour_ts")
    point_hour = to_epoch_hour(F.col("hour_ts"))
    first_hour, last_hour = point_hour, point_hour
    if since:
        first_hour = F.least(
            point_hour,
            F.when(F.lag("hour_ts").over(window).isNull(), hours_since_epoch(since)),
        )
    if until:
        last_hour = F.greatest(point_hour, F.lit(hours_since_epoch(until)))
    return points.withColumns(
        {
            "span_first": first_hour,
            "span_last": F.coalesce(F.lead(point_hour).over(window) - 1, last_hour),
            "next_value": F.lead(value).over(window),
        }
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    """Explode spans into hourly rows, with the offset from the span's point and the distance between points."""
    chunks = spans.withColumn(
        "run", F.explode(F.sequence("span_first", "span_last", F.lit(HOURS_PER_RUN)))
    )
    chunk_end = F.least(F.col("run") + (HOURS_PER_RUN - 1), F.col("span_last"))
    point_hour = to_epoch_hour(F.col("hour_ts"))
    return (
        chunks.withColumn("hour_no", F.explode(F.sequence("run", chunk_end)))
        .withColumns(
            {
                "hour_ts": from_epoch_hour(F.col("hour_no")),
                "hours_on": F.col("hour_no") - point_hour,
                "hours_apart": F.col("span_last") + 1 - point_hour,
            }
        )
        .drop("span_first", "span_last", "run", "hour_no")
    )


def interpolate(spans: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Linearly interpolate the output of ``build_spans``.

    Values are null before a series' first point and constant after its last. ``observed`` distinguishes original
    points from filled hours.
    """
    point_value = F.col(value)
    offset = F.col("hours_on")
    slope = F.coalesce(
        (F.col("next_value") - point_value) / F.col("hours_apart"), F.lit(0.0)
    )
    return _explode_spans(spans).select(
        *keys,
        "hour_ts",
        F.when(offset == 0, point_value)
        .when(offset > 0, slope * offset + point_value)
        .alias(value),
        ((offset == 0) & point_value.isNotNull()).alias("observed"),
    )


def forward_fill(spans: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Forward-fill the output of ``build_spans``. Values are null before a series' first point."""
    return _explode_spans(spans).select(
        *keys, "hour_ts", F.when(F.col("hours_on") >= 0, F.col(value)).alias(value)
    )


def split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def chronological_split(
    hourly: DataFrame,
    keys: Sequence[str],
    test_fraction: float = defaults.TEST_FRACTION,
) -> DataFrame:
    """Number each series' hours in ``row_no`` and assign the last ``ceil(test_fraction * n)`` to the ``test`` split."""
    window = Window.partitionBy(*keys)
    n_hours = F.count("*").over(window)
    row_no = F.row_number().over(window.orderBy("hour_ts"))
    n_train = n_hours - F.ceil(n_hours * F.lit(share_as_decimal(test_fraction)))
    return hourly.withColumns(
        {"row_no": row_no, "split_name": split_name(row_no > n_train)}
    )
