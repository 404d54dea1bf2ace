"""Range partitioning and global row ordering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from signalcast.functions.arrays import array_literal, count_at_most
from signalcast.llm.frames import get_shuffle_partitions, unique_column_name

SAMPLED_KEYS_PER_RANGE = 100
MAX_SAMPLED_KEYS = 1_000_000


@dataclass(frozen=True)
class Ranges:
    """Partitions rows by ``keys`` into ``count`` ranges, with ``splitters`` as ascending boundaries. Nulls sort first.

    Unlike with ``repartitionByRange``, the boundaries are fixed values. Range assignment is therefore deterministic
    across jobs and retries, and boundaries can be sampled from narrow rows and then applied to wide ones.
    """

    keys: Sequence[str]
    splitters: Column
    count: int

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        n_ranges: int | None = None,
        load: Column | int = 1,
    ) -> Ranges:
        """Build ranges with roughly equal total ``load``, by default one per shuffle partition. Keys must be short."""
        n_ranges = n_ranges or get_shuffle_partitions(df)
        sample_size = min(n_ranges * SAMPLED_KEYS_PER_RANGE, MAX_SAMPLED_KEYS)
        load_per_key = (df.select(F.sum(F.lit(load))).first()[0] or 0) / sample_size
        # Unlike ``sample``, a filter is pushed below projections, so expensive keys are computed only for sampled rows.
        sampled_df = df.filter(F.rand(seed=0) * load_per_key < load).select(
            F.struct(*keys).alias("key")
        )
        sorted_keys_df = sampled_df.agg(
            F.sort_array(F.collect_list("key")).alias("keys")
        )
        boundary_indices = F.slice(
            F.sequence(F.lit(1).cast("long"), F.lit(n_ranges).cast("long")),
            1,
            n_ranges - 1,
        )
        boundaries = F.transform(
            boundary_indices,
            lambda i: F.get("keys", (i * F.size("keys") / n_ranges).cast("int")),
        )
        boundaries_json = sorted_keys_df.select(
            F.to_json(F.array_compact(boundaries))
        ).first()[0]
        splitters = F.from_json(
            F.lit(boundaries_json), ArrayType(sampled_df.schema["key"].dataType)
        )
        return cls(keys, F.sort_array(splitters), n_ranges)

    def number(self) -> Column:
        """Return each row's range id: the number of boundaries less than or equal to its key."""
        return count_at_most(self.splitters, self.count, F.struct(*self.keys))

    def deal(self, df: DataFrame, name: str) -> DataFrame:
        """Add the range id as column ``name`` and repartition using it as the partition id."""
        return df.withColumn(name, self.number()).repartitionById(self.count, name)


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "position",
    load: Column | int = 1,
) -> DataFrame:
    """Add a zero-based global row index sorted by ``order_by``, with one shuffle. Ties get consecutive indices.

    The ``order_by`` columns are scanned twice more, to choose ranges of equal ``load`` and to count their rows.
    """
    partitioner = Ranges.sample(df, order_by, load=load)
    range_col = unique_column_name(df, "range")
    row_counts = dict(
        df.groupBy(partitioner.number().alias(range_col)).count().collect()
    )
    offsets = list(
        accumulate(
            (row_counts.get(range_id, 0) for range_id in range(partitioner.count)),
            initial=0,
        )
    )
    offset = F.get(array_literal(offsets, "array<bigint>"), F.col(range_col))
    local_row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(*order_by)
    )
    return (
        partitioner.deal(df, range_col)
        .withColumn(name, offset + local_row_number - 1)
        .drop(range_col)
    )
