"""Shard documents by Hilbert curve clustering on several metadata columns.

A lexicographic sort enables data skipping on the first column only. A contiguous range of the curve preserves
locality in all columns, so a filter on any one of them prunes most shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalcast.llm.frames import unique_column_name
from signalcast.llm.ranges import Ranges, with_row_index
from signalcast.storage import files

MIN_ROW_SIZE = 100


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point, given its ``bits``-bit coordinate in each dimension.

    Implements the transform from J. Skilling, "Programming the Hilbert curve" (2004).
    """
    level_axis_pairs = product(reversed(range(bits)), range(len(coordinates)))
    steps = F.array(
        *(
            F.struct(F.lit(2**level).alias("bit"), F.lit(axis).alias("axis"))
            for level, axis in level_axis_pairs
        )
    )

    def is_bit_set(axes: Column, step: Column) -> Column:
        return F.get(axes, step["axis"]).bitwiseAND(step["bit"]) != 0

    def invert_or_swap(axes: Column, step: Column) -> Column:
        """Invert the first axis's lower bits if the step's bit is set, otherwise swap them with the step's axis."""
        lower_bits = step["bit"] - 1
        differing_bits = (
            axes[0].bitwiseXOR(F.get(axes, step["axis"])).bitwiseAND(lower_bits)
        )

        def update_axis(value: Column, axis: Column) -> Column:
            invert_mask = F.when(axis == 0, lower_bits)
            swap_mask = F.when(axis.isin(0, step["axis"]), differing_bits)
            return value.bitwiseXOR(
                F.coalesce(
                    F.when(is_bit_set(axes, step), invert_mask).otherwise(swap_mask),
                    F.lit(0),
                )
            )

        return F.transform(axes, update_axis)

    def interleave(axes: Column) -> Column:
        """Interleave the bits and decode the resulting Gray code by XORing each with the previous decoded bit."""
        zero = F.lit(0).cast("long")
        return F.aggregate(
            steps,
            zero,
            lambda acc, step: 2 * acc + (acc + is_bit_set(axes, step).cast("int")) % 2,
        )

    return F.aggregate(steps, F.array(*coordinates), invert_or_swap, interleave)


def curve_index(docs: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    """Return each row's Hilbert index. Dimensions are bucketed by quantile to handle string and skewed columns."""
    if not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "a curve needs 1 to 16 bits per dimension, and 1 to 63 bits in all"
        )
    return hilbert_index(
        [Ranges.sample(docs, [name], 2**bits).number() for name in dimensions], bits
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    size_hint: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0). Shards are curve ranges whose row counts differ by at most one.

    ``size_hint`` names a column with each row's approximate size. It does not affect the result, but prevents task
    skew where the curve clusters the largest rows.

    Nulls sort first in each dimension. Ties within a cell are broken by id, so a dense cell can span tasks and
    shards; duplicate rows each get a slot. Texts of any length pass through unchanged. Existing ``shard`` or
    ``slot`` columns are overwritten and all others are kept. With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    curve_col = unique_column_name(docs, "curve")
    position_col = unique_column_name(docs, "position")
    n_rows = max(docs.count(), 1)
    row_weight = F.greatest(size_hint, F.lit(MIN_ROW_SIZE)) if size_hint else 1
    curve_df = docs.withColumn(curve_col, curve_index(docs, dimensions, bits))
    indexed_df = with_row_index(
        curve_df, [curve_col, "doc_id"], position_col, row_weight
    )
    shard_sql = f"({position_col} * {n_shards} DIV {n_rows})"
    shard_start_sql = f"(({shard_sql} * {n_rows} + {n_shards - 1}) DIV {n_shards})"
    shard_cols = {
        "shard": F.expr(shard_sql).cast("int"),
        "slot": F.col(position_col) - F.expr(shard_start_sql),
    }
    return indexed_df.withColumns(shard_cols).drop(curve_col, position_col)


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
    size_hint: str | None = None,
) -> None:
    """Write the shards from ``assign_shards`` as Parquet to the new directory ``path``, with min/max statistics."""
    spark = docs.sparkSession
    sharded_df = assign_shards(docs, dimensions, n_shards, bits, size_hint)
    writer = sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.parquet(f"{path}/rows", compression="zstd")
    min_max_aggs = (
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    )
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{path}/rows")
    written_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"), *min_max_aggs
    ).write.parquet(f"{path}/bounds")
    files.publish_json(spark, f"{path}/schema.json", sharded_df.schema.jsonValue())


def find_overlapping_shards(
    spark: SparkSession, path: str, filters: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the shards that may have rows matching ``filters``, a map of dimension to inclusive (min, max) range."""
    bounds_df = spark.read.parquet(f"{path}/bounds")
    for name, (lower, upper) in filters.items():
        bounds_df = bounds_df.filter(
            (F.col(f"max_{name}") >= lower) & (F.col(f"min_{name}") <= upper)
        )
    return sorted(row.shard for row in bounds_df.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, filters: Mapping[str, tuple[Any, Any]] | None = None
) -> DataFrame:
    """Read all rows, or only those within the ranges in ``filters``, pruning shards that do not overlap them."""
    schema = StructType.fromJson(files.read_json(spark, f"{path}/schema.json"))
    df = spark.read.schema(schema).parquet(f"{path}/rows")
    if filters:
        df = df.filter(
            F.col("shard").isin(find_overlapping_shards(spark, path, filters))
        )
        for name, (lower, upper) in filters.items():
            df = df.filter(F.col(name).between(lower, upper))
    return df
