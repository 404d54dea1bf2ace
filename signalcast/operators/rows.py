"""Row-level DataFrame utilities that are robust to key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from signalcast.functions.arrays import array_literal
from signalcast.storage.workspace import materialize

# Any task can handle this many rows, so smaller groups need no skew handling, regardless of their share of the input.
MIN_LARGE_GROUP = 100_000


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter it pushes below the projection, which would
    parse the same string two or three times. Filters on a generator's output are not pushed down.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(computed)),
    )


def build_skew_predicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Count rows per key and return a predicate matching groups larger than an average shuffle partition.

    There are fewer skewed groups than partitions, regardless of input size. Only their key hashes are collected.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    group_sizes = rows.groupBy(key_hash.alias("group")).count()
    avg_partition_size = group_sizes.agg(F.sum("count") / n_partitions).scalar()
    skewed_groups = group_sizes.where(
        F.col("count") > F.greatest(avg_partition_size, F.lit(MIN_LARGE_GROUP))
    )
    return key_hash.isin([row.group for row in skewed_groups.collect()])


def keep_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: str = "load_order",
    gather_by: Sequence[str] = (),
    is_crowded: Column | None = None,
) -> DataFrame:
    """Keep the row with the highest ``order`` per key. Partial aggregation deduplicates before the shuffle.

    If ``gather_by`` (a prefix of ``keys``) is given, repartition by those columns instead, so that each such group
    is in one partition for the next step. Only rows matching ``is_crowded`` (by default, those in skewed groups)
    are deduplicated before the repartition.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if not gather_by:
        latest_aggs = [
            (F.max(order) if name == order else F.max_by(name, order)).alias(name)
            for name in value_cols
        ]
        return rows.groupBy(*keys).agg(*latest_aggs).select(*rows.columns)

    is_crowded = (
        build_skew_predicate(rows, gather_by) if is_crowded is None else is_crowded
    )
    pre_aggregated = rows.where(~is_crowded).union(
        keep_latest(rows.where(is_crowded), keys, order)
    )
    # Aggregating a struct takes a single sort. With separate columns, each task would build two hash tables.
    latest_struct = F.max_by(F.struct(*value_cols), order).alias("winner")
    latest = pre_aggregated.repartition(*gather_by).groupBy(*keys).agg(latest_struct)
    return latest.select(*keys, "winner.*").select(*rows.columns)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their 1-based rank in ``place``.

    Spark also applies the row number limit within each task, so only each task's top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= count)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ``ValueError`` rather than truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows by embedding them as a literal in the query plan."""
    row_type = DataType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(array_literal(records, ArrayType(row_type)))
    )


def with_range_slices(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Range-partition by ``keys`` and ``order`` into task-sized slices, adding the partition ID as ``slice_no``."""
    return rows.repartitionByRange(*keys, order).withColumn(
        "slice_no", F.spark_partition_id()
    )


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Column, sums: Mapping[str, str]
) -> DataFrame:
    """Add running totals within groups of any size, sorted by ``order``, which must be unique within a group.

    For each ``name: column`` in ``sums``, add the running total as ``name`` and the group total as ``name_total``.
    Each range slice is summed independently and then offset by the totals of the preceding slices.
    """
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    sliced = materialize(with_range_slices(rows, keys, order))
    slice_keys = [*keys, "slice_no"]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    slice_sums = sliced.groupBy(*slice_keys).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    offsets = slice_sums.select(
        *slice_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in sums
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
    )
    running_totals = {
        name: F.col(name) + F.sum(column).over(cumulative_window)
        for name, column in sums.items()
    }
    return sliced.join(offsets, slice_keys).withColumns(running_totals).drop("slice_no")
