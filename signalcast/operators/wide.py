"""Long-to-wide pivots. Values are stored in one array column, so the schema does not depend on the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalcast.functions.arrays import collect_map, array_literal, values_at


def build_hourly_vectors(
    long_df: DataFrame, value: str, keywords: Sequence[str]
) -> DataFrame:
    """Pivot one row per hour and keyword to ``(hour_ts, vector)``, in ``keywords`` order. Missing values become 0."""
    keyword_array = array_literal(list(keywords), "array<string>")
    vector = values_at(
        keyword_array, collect_map("keyword", F.col(value).cast("double")), missing=0.0
    )
    return (
        long_df.where(F.array_contains(keyword_array, F.col("keyword")))
        .groupBy("hour_ts")
        .agg(vector.alias("vector"))
    )


def vector_or_zeros(width: int) -> Column:
    """Return ``vector``, or zeros where a left join with ``build_hourly_vectors`` output found no match."""
    return F.coalesce("vector", F.array_repeat(F.lit(0.0), width))


def build_column_lists(
    members: DataFrame, group_key: str, order_by: str = "keyword"
) -> DataFrame:
    """Collect one row per group and keyword into ``(group_key, keywords)``, each group's wide-table columns."""
    ordered = F.sort_array(
        F.collect_list(F.struct(F.col(order_by).alias("place"), "keyword"))
    )
    return members.groupBy(group_key).agg(ordered["keyword"].alias("keywords"))


def pivot_to_arrays(
    long_df: DataFrame, keys: Sequence[str], value: str, column_lists: DataFrame
) -> DataFrame:
    """Pivot to a ``values`` array per ``keys`` and hour, in ``build_column_lists`` order. Missing values stay null."""
    hourly_maps = long_df.groupBy(*keys, "hour_ts").agg(
        collect_map("keyword", value).alias("known")
    )
    values = values_at(F.col("keywords"), F.col("known"))
    return hourly_maps.join(column_lists, column_lists.columns[0]).select(
        *keys, "hour_ts", values.alias("values")
    )
