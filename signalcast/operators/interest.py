"""Search interest transformations. A series is keyed by exact ``geo`` and ``keyword`` values.

*Readings* are rows of a series with a time (``hour_ts`` or ``day_date``), a numeric ``interest`` and a
``load_order``. Readings for the same time are deduplicated by keeping the highest ``load_order``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalcast.functions.numbers import parse_search_interest
from signalcast.functions.times import to_epoch_hour, is_on_the_hour
from signalcast.operators import wide
from signalcast.operators.rows import keep_latest, with_computed
from signalcast.operators.timeseries import forward_fill, build_spans

SERIES_KEYS = ["geo", "keyword"]
SERIES_HOUR_KEYS = [*SERIES_KEYS, "hour_ts"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "day_date"]


def get_valid_readings(raw: DataFrame) -> DataFrame:
    """Return the rows of a raw hourly or daily table whose ``interest`` can be parsed."""
    parsed = with_computed(raw, interest=parse_search_interest(F.col("interest")))
    return parsed.where(F.col("interest").isNotNull()).withColumnRenamed(
        "line_id", "load_order"
    )


def _build_day_spans(daily: DataFrame, until: datetime | None = None) -> DataFrame:
    days = keep_latest(daily, SERIES_DAY_KEYS).select(
        *SERIES_KEYS,
        F.col("day_date").cast("timestamp").alias("hour_ts"),
        F.col("interest").alias("daily_value"),
    )
    return build_spans(days, SERIES_KEYS, "daily_value", until=until)


def expand_daily_weights(daily: DataFrame, until: datetime | None = None) -> DataFrame:
    """Expand ``daily_value`` to every hour from 00:00 of a series' first day through 00:00 of its last day.

    Missing days are forward-filled, as are the hours up to ``until``, if that is later.
    """
    return forward_fill(_build_day_spans(daily, until), SERIES_KEYS, "daily_value")


def get_affected_weights(revised: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the ``expand_daily_weights`` rows affected by the ``revised`` days: their own and each preceding day's."""
    revised_keys = revised.select(
        *SERIES_KEYS,
        F.col("day_date").cast("timestamp").alias("hour_ts"),
        F.lit(True).alias("is_new"),
    )
    is_next_revised = F.lead("is_new").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("hour_ts")
    )
    flagged = _build_day_spans(daily).join(
        revised_keys.distinct(), SERIES_HOUR_KEYS, "left"
    )
    affected = flagged.withColumn(
        "is_affected", F.coalesce("is_new", is_next_revised)
    ).where("is_affected")
    return forward_fill(affected, SERIES_KEYS, "daily_value")


def with_daily_weight(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Keep the rows ``expand_daily_weights`` covers and add ``daily_value``. Joins by day to avoid generating hourly rows."""
    midnights = F.explode(F.sequence("span_first", "span_last", F.lit(24))).alias(
        "midnight"
    )
    days = _build_day_spans(daily).select(
        *SERIES_KEYS, "daily_value", "span_last", midnights
    )
    epoch_hour = to_epoch_hour(F.col("hour_ts"))
    joined = hourly.withColumn(
        "midnight", epoch_hour - F.pmod(epoch_hour, F.lit(24))
    ).join(days, [*SERIES_KEYS, "midnight"])
    is_covered = is_on_the_hour(F.col("hour_ts")) & (epoch_hour <= F.col("span_last"))
    return joined.where(is_covered).select(*hourly.columns, "daily_value")


def score(hourly_value: Column) -> Column:
    """Weight an hourly value, which is relative to its download, by the daily value to give the series a common scale."""
    return (F.col("daily_value") * hourly_value).cast("double")


def normalize(
    hourly: DataFrame, daily: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Compute one ``score`` per series and hour of ``expand_daily_weights``. An hour without a reading scores 0."""
    values = keep_latest(hourly, SERIES_HOUR_KEYS).select(
        *SERIES_HOUR_KEYS, F.col("interest").alias("hourly_value")
    )
    weighted = (
        expand_daily_weights(daily, until)
        .join(values, SERIES_HOUR_KEYS, "left")
        .fillna(0, ["hourly_value"])
    )
    return weighted.withColumn("score", score(F.col("hourly_value")))


def get_category_members(terms: DataFrame) -> DataFrame:
    """Return each category's distinct, unnormalized terms as ``keyword``, with their lowest ``term_id``."""
    grouped = terms.where(F.col("term") != "").groupBy(
        "category", F.col("term").alias("keyword")
    )
    return grouped.agg(F.min("term_id").alias("term_id"))


def align_categories(latest_readings: DataFrame, members: DataFrame) -> DataFrame:
    """Pivot deduplicated readings into one ``values`` array per category, geo and hour, in ``term_id`` order."""
    categorized = latest_readings.join(members.select("category", "keyword"), "keyword")
    return wide.pivot_to_arrays(
        categorized,
        ["category", "geo"],
        "interest",
        wide.build_column_lists(members, "category", "term_id"),
    )
